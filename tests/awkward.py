"""Small test tables with many edge cases. All data is synthetic, including the corrupted text."""

import math
import random
from datetime import date, datetime, timedelta

PROVINCES = (
    ["North"] * 8 + ["Süd"] * 5 + ["north", "North ", "Su\u0308d", "SÜD", "", " ", None]
)
INVALID_DATES = [
    "2020/03/04",
    "2020-02-30",
    "2020",
    "2020-03",
    "2020-03-04T10",
    "0000-01-01",
]
INVALID_DATES += [
    "+2020-03-04",
    "\t2020-03-04",
    "2020-03-04\n",
    "٢٠٢٠-03-04",
    "",
    " ",
    None,
]
INVALID_NUMBERS = [
    "3,5",
    "NaN",
    "Infinity",
    "1e999",
    "7d",
    "0x1p3",
    "-",
    ".",
    "1 2",
    "\t5",
    "",
    None,
]
EDGE_CASE_NUMBERS = ["1", "1.0", " 1 ", "+1e0", "0", "-0", ".5", "5.", "1.250E+01"]
EDGE_CASE_TEXT = [
    "a,b",
    'say "hi"',
    '"',
    "two\nlines",
    "cr\rlf\r\n",
    "back\\",
    " pad ",
    "#1",
    "",
    None,
]
WORDS = [
    "ka",
    "ka",
    "ka",
    "Ka",
    "ka.",
    "(ka)",
    "bé",
    "be\u0301",
    "BÉ!",
    "o'no",
    "--",
    "7",
    "zu",
]
WORDS += ["a\u200bb", "\U0001d4b3", "\uff5e", "\ufeffka"]
SEPARATORS = [" ", " ", "  ", "\t", "\u00a0", "\u3000", "\x1c", "\x85", "\u2028"]


def generate_edge_case_rows() -> dict[str, list[tuple]]:
    """Generate deterministic rows for every source table, keyed by table name."""
    generator = _RowGenerator(random.Random(7))
    return {
        "patient_info": generator.with_copies(generator.patients()),
        "patient_uploads": generator.uploads(),
        "weather": generator.with_copies(generator.weather()),
        "search_trend": generator.with_copies(generator.searches()),
        "book_lines": generator.book_lines(),
        "stopwords": [
            (word,) for word in ["ka", "ka", "", " zu", "Bé", "7 --", "zu\n7"]
        ],
        "documents": generator.documents(),
        "ratings": _generate_ratings(),
        "triangles": _generate_triangles(),
        "story_lines": generator.book_lines(),
    }


class _RowGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.dice = rng
        self.pick = rng.choice

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        """Add duplicates and shuffle. One row makes up about a third of the result, to add skew."""
        with_duplicates = (
            rows + self.dice.sample(rows, 30) + [rows[0]] * (len(rows) // 2)
        )
        return self.dice.sample(with_duplicates, len(with_duplicates))

    def day(self, n_days: int = 70) -> str | None:
        day = date(2019, 12, 20) + timedelta(self.dice.randrange(n_days))
        date_strings = [f"{day}"] * 7 + [
            f" {day} ",
            f"{day.year}-{day.month}-{day.day}",
        ]
        return self.pick([*date_strings, self.pick(INVALID_DATES)])

    def number(self, low: int, high: int) -> str | None:
        # Multiples of 0.25 sum exactly in floating point, so equal means are equal in every engine.
        valid_number = str(self.dice.randint(4 * low, 4 * high) / 4)
        return self.pick(
            [valid_number] * 7
            + [self.pick(EDGE_CASE_NUMBERS)] * 2
            + [self.pick(INVALID_NUMBERS)]
        )

    def stamp(self) -> datetime:
        timestamp_parts = [
            (1, 9, 23, 59),
            (3, 8, 2, 30),
            (3, 31, 23, 59),
            (4, 1, 0, 0),
            (7, 1, 0, 0),
        ]
        return datetime(2020, *self.pick(timestamp_parts))

    def case(self, n_ids: int) -> tuple:
        patient_id, infector_id = (f"p{self.dice.randrange(n_ids)}" for _ in range(2))
        return (
            self.pick([patient_id] * 12 + [f" {patient_id}", "", None]),
            self.pick(["female", "female", "male", "male", "MALE", None]),
            self.pick(["0s", "30s", "70s", "100s", "110s", "30", None]),
            self.pick([*PROVINCES, "Only cases"]),
            self.pick(["Alt", "Neu", None]),
            self.pick(EDGE_CASE_TEXT),
            self.pick(
                [infector_id] * 3
                + [None] * 6
                + [patient_id, "nobody", f"{infector_id}, p1"]
            ),
            *(self.day() for _ in range(2)),
            *(self.pick([self.day(), None]) for _ in range(2)),
            self.pick(["released", "released", "deceased", "isolated", None]),
        )

    def patients(self) -> list[tuple]:
        cases = [
            (
                "p0",
                "male",
                "30s",
                "North",
                "Alt",
                "x",
                "p1",
                None,
                "2020-01-20",
                *[None] * 3,
            )
        ]
        cases += [self.case(n_ids=300) for _ in range(400)]
        edges = [("r1", "r2"), ("r2", "r3"), ("r3", "r1"), ("r0", "r1")]
        edges += [(f"c{i}", f"c{i + 1}") for i in range(45)]
        cases += [
            (patient_id, *[None] * 5, infector_id, *[None] * 5)
            for patient_id, infector_id in edges
        ]
        boundary_dates = {
            "Dawn": "0001-01-01",
            "Reform": "1582-10-10",
            "Dusk": "9999-12-31",
        }
        for province, day in boundary_dates.items():
            cases.append((None, None, None, province, *[None] * 4, day, *[None] * 3))
        return [(*case, self.stamp()) for case in cases]

    def uploads(self) -> list[tuple]:
        def format_csv_field(text: str | None) -> str:
            text = " ".join((text or "").splitlines())
            must_quote = "," in text or '"' in text or self.dice.random() < 0.03
            return '"' + text.replace('"', '""') + '"' if must_quote else text

        def generate_csv_line() -> str:
            valid = ",".join(map(format_csv_field, self.case(n_ids=340)))
            malformed = [
                "",
                " ",
                valid[:9],
                valid + ",x",
                valid + '"',
                f'a"b{valid}',
                f'"a"b{valid}',
            ]
            return self.pick(
                [valid] * 14 + [*malformed, valid.replace(",", ";"), "," * 11]
            )

        timestamps = [self.stamp() for _ in range(8)]
        return [
            (file_id, line_no, uploaded_at, generate_csv_line())
            for file_id, uploaded_at in enumerate(timestamps)
            for line_no in range(1, 31)
        ]

    def weather(self) -> list[tuple]:
        rows = [("w1", "North", "2020-01-10", "2.5", "0", "5", "0", self.stamp())]
        rows.append(("w9", "Dawn", "0001-01-01", None, None, None, None, self.stamp()))
        rows.append(("w8", "Dusk", "9999-12-30", "1", None, None, None, self.stamp()))
        for _ in range(500):
            station = self.pick(
                ["w1", "w2", "w3", "w4", "w5", "W1"] * 3 + ["", " ", None]
            )
            measures = [
                self.number(*bounds) for bounds in [(-3, 3), (-9, -2), (2, 9), (0, 1)]
            ]
            province = self.pick([*PROVINCES, "Only weather"])
            rows.append((station, province, self.day(90), *measures, self.stamp()))
        return rows

    def searches(self) -> list[tuple]:
        rows = [("2020-01-15", "North", "Alt", "1", "2", "1", "1.5")]
        rows += [
            (day, "Early", "Alt", "1", "1", "1", "3")
            for day in ("2019-3-7", "2019-03-08")
        ]
        for _ in range(500):
            location = self.pick(PROVINCES), self.pick(
                ["Alt", "Alt", "Alt", "Neu", "", None]
            )
            rows.append((self.day(), *location, *(self.number(0, 2) for _ in range(4))))
        return rows

    def prose(self) -> str:
        n_words = self.pick([0, 0, 1, 3, 8, 20])
        words = self.dice.choices([*WORDS, f"w{self.dice.randrange(60)}"], k=n_words)
        return self.pick(["", "", " "]) + "".join(
            word + self.pick(SEPARATORS) for word in words
        )

    def book_lines(self) -> list[tuple]:
        lines = [
            (book_id, line_no, self.prose())
            for book_id in (2, 10, 3)
            for line_no in range(1, 60)
        ]
        lines += [
            (1, line_no, self.pick(["", " ", "\u00a0"])) for line_no in range(1, 15)
        ]
        return [
            (4, 1, "\ufeffka opens\nthe\rfile"),
            *self.dice.sample(lines, len(lines)),
        ]

    def documents(self) -> list[tuple]:
        texts = [self.pick([self.prose()] * 9 + [None]) for _ in range(80)]
        return [
            (doc_id, text, self.pick(["en", "en", "EN", None]))
            for doc_id, text in enumerate(texts)
        ]


def _generate_ratings() -> list[tuple]:
    ratings = [
        7.8,
        -7.8,
        0.0,
        -0.5,
        10.0,
        78.0,
        0.001,
        1e-4,
        9999999.0,
        1e7,
        2.5e9,
        2e23,
        2.0**-44,
    ]
    ratings += [
        2147483647.9,
        2147483648.0,
        -2147483648.9,
        math.nan,
        math.inf,
        -math.inf,
        None,
    ]
    names = [
        "Ann",
        " 6.25 ",
        "-4",
        "1e2",
        "\U0001d4b3",
        "\uff5e",
        "9",
        " ",
        *INVALID_NUMBERS,
    ]
    ids = [-1, 2**53 + 1, *range(1, 19)]
    return list(zip(ids, names, ratings, strict=True))


def _generate_triangles() -> list[tuple]:
    large = 10**18
    long_min = -(2**63)
    int_max = 2**31 - 1
    triangles = [
        (3, 4, 5),
        (3, 6, 10),
        (13, 12, 5),
        (-3, 4, -5),
        (0, 0, 0),
        (3, None, 5),
        (None,) * 3,
    ]
    triangles += [
        (3 * large, 4 * large, 5 * large),
        (3 * large, 4 * large, 5 * large + 1),
        (large, 1, large),
    ]
    triangles += [
        (long_min, 0, long_min),
        (long_min,) * 3,
        (2**32, 0, 0),
        (int_max, int_max, 0),
        (large, None, large),
    ]
    return [(triangle_id, *sides) for triangle_id, sides in enumerate(triangles)]
