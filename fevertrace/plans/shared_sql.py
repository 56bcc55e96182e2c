"""DuckDB SQL fragments shared by the ``*_sql`` modules. Each source table is a same-named view."""

# Matches a token delimited by the 29 whitespace characters that Python's str.split() splits on.
WORD = (
    r"[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)
OUTBREAK_START = "DATE '2020-01-01'"


def as_date(text: str) -> str:
    """Return SQL that parses a string column as a date, or null if invalid."""
    return f"""CASE WHEN regexp_full_match({text}, ' *[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} *')
        AND trim({text}) NOT LIKE '0000%' THEN try_cast(trim({text}) AS DATE) END"""


def as_number(text: str) -> str:
    """Return SQL that parses a string column as a finite double, or null if invalid."""
    return f"""CASE
        WHEN regexp_full_match({text}, ' *[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)? *')
        AND isfinite(try_cast(trim({text}) AS DOUBLE)) THEN try_cast(trim({text}) AS DOUBLE) END"""


def pearson(x: str, y: str) -> str:
    """Return SQL for the Pearson correlation of complete pairs, or null unless both inputs vary."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def mean(x: str) -> str:
    """Return SQL for the mean, avoiding floating-point error when all values are equal."""
    return f"CASE WHEN min({x}) = max({x}) THEN min({x}) ELSE avg({x}) END"


def month(date_col: str) -> str:
    """Return SQL that formats a date as ``yyyy-MM``."""
    return f"left({date_col}::VARCHAR, 7)"


def lower(text: str) -> str:
    """Return SQL for full Unicode lowercasing; DuckDB lacks the dotted I and final sigma rules."""
    dotted_i_replaced = f"replace({text}, 'İ', 'i' || chr(775))"
    return rf"lower(regexp_replace({dotted_i_replaced}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def typed(
    table: str, dates: tuple[str, ...] = (), numbers: tuple[str, ...] = ()
) -> str:
    """Build a query on ``table`` that casts the given string columns in place."""
    casts = [f"{as_date(name)} AS {name}" for name in dates]
    casts += [f"{as_number(name)} AS {name}" for name in numbers]
    return f"SELECT * REPLACE ({', '.join(casts)}) FROM {table}"


TERM_NAMES = ("cold", "flu", "pneumonia", "coronavirus")
CASE_DATE_COLUMNS = (
    "symptom_onset_date",
    "confirmed_date",
    "released_date",
    "deceased_date",
)
WEATHER_MEASURES = ("avg_temp", "min_temp", "max_temp", "precipitation")

CASES_CTE = f"cases AS ({typed('patient_info', CASE_DATE_COLUMNS)})"
READINGS_CTE = f"readings AS ({typed('weather', ('weather_date',), WEATHER_MEASURES)})"
SEARCHES_CTE = f"searches AS ({typed('search_trend', ('search_date',), TERM_NAMES)})"
CASE_END_DATE = """least(CASE WHEN released_date >= confirmed_date THEN released_date END,
    CASE WHEN deceased_date >= confirmed_date THEN deceased_date END)"""

# Unpivots searches to one row per input row and term. Requires SEARCHES_CTE.
VOLUMES_CTE = f"""volumes AS (
    SELECT search_date, province, city, unnest({list(TERM_NAMES)}) AS term,
           unnest([cold, flu, pneumonia, coronavirus]) AS volume
    FROM searches)"""

_PAIR_NAMES = """
    unnest(['cold', 'cold', 'cold', 'flu', 'flu', 'pneumonia']) AS col_a,
    unnest(['flu', 'pneumonia', 'coronavirus', 'pneumonia', 'coronavirus', 'coronavirus']) AS col_b
"""
# Lists the six term pairs and explodes each search row by pair. Requires SEARCHES_CTE.
TERM_PAIRS_CTE = f"""
pair_names AS (SELECT {_PAIR_NAMES}),
term_pairs AS (
    SELECT search_date, province, city, {_PAIR_NAMES},
           unnest([cold, cold, cold, flu, flu, pneumonia]) AS x,
           unnest([flu, pneumonia, coronavirus, pneumonia, coronavirus, coronavirus]) AS y
    FROM searches)"""
PEARSON_NULLS_AS_ZERO = pearson("coalesce(x, 0)", "coalesce(y, 0)")

WORDS_CTE = f"""words AS (
    SELECT book_id, line_no, generate_subscripts(found, 1)::INTEGER AS word_no,
           unnest(found) AS word
    FROM (SELECT *, regexp_extract_all(line_text, '{WORD}') AS found FROM book_lines))"""
NOT_A_STOP_WORD = "word NOT IN (SELECT word FROM stopwords)"
