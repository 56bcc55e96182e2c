"""Format-preserving pseudonymisation of PII using a keyed Feistel network.

Each valid value is parsed into a mixed-radix array of symbols. The network maps it to another array
with the same radices, which is written back in the original format. Pseudonyms are therefore valid
values themselves, and the mapping is consistent across documents, collision-free and reversible
with the key. Only built-in Spark functions are used, in one pass with no shuffle or lookup table.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    date_add,
    date_format,
    datediff,
    floor,
    format_string,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    reverse,
    sha2,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from fevertrace.llm.columns import let, with_struct_fields

FEISTEL_ROUNDS = 10
DATE_EPOCH = date(1900, 1, 1)
# Encodes the 73,049 days in the years 1900 to 2099 as two symbols.
DAY_RADICES = (17, 4297)
UNISSUED_SSN_AREA = 666
CARD_DIGITS, PHONE_DIGITS = (13, 19), (8, 15)
# Only the trailing digits of a phone number are permuted. The rest are the country or area code.
SUBSCRIBER_DIGITS = 7

# Number boundaries: no adjacent letter or digit, and no digit on the other side of a separator.
_BEFORE = r"(?<![0-9A-Za-z_])(?<![0-9][./-])"
_AFTER = r"(?![0-9A-Za-z_]|[./-][0-9])"
_LOCAL_PART_CHAR = "[0-9A-Za-z._%+-]"


@dataclass(frozen=True)
class PiiFormat:
    """The regex, parser and formatter for one kind of PII.

    ``read`` parses a match into symbols, radices and a tweak, or returns null if it is invalid.
    ``write`` substitutes new symbols into a match. The tweak is the preserved part of the value
    and varies the permutation.
    """

    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def pseudonymise(
    docs: DataFrame, key: str, kinds: Collection[str] | None = None
) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and add the replacement count as ``n_replaced``.

    ``kinds`` selects entries from ``PII_FORMATS`` (all by default):

    - ``email``: letters and digits before the ``@`` are replaced; case and domain are preserved.
    - ``card``: 13 to 19 digits that pass the Luhn check. The pseudonym also passes it and keeps
      the first digit.
    - ``ssn``: ``AAA-GG-SSSS`` with a valid area, group and serial number.
    - ``date``: a valid date from 1900 to 2099, as ``yyyy-MM-dd``, ``dd.MM.yyyy`` or ``MM/dd/yyyy``.
    - ``ipv4``: four octets up to 255, each of which keeps its number of digits.
    - ``phone``: an international or North American number; the last seven digits are replaced.

    A value gets the same pseudonym regardless of spacing or formatting. Invalid values are left
    unchanged. Texts are processed in full and keep their length. Null or empty texts are returned
    unchanged with a count of 0. Duplicate rows get identical results, and empty input produces
    empty output.

    The key appears in the query plan; set ``spark.sql.redaction.string.regex`` to redact it in logs.
    """
    return with_struct_fields(docs, _replace_pii(key, kinds, range(FEISTEL_ROUNDS)))


def depseudonymise(
    docs: DataFrame, key: str, kinds: Collection[str] | None = None
) -> DataFrame:
    """Reverse ``pseudonymise``, given the same key and kinds."""
    return with_struct_fields(
        docs, _replace_pii(key, kinds, range(FEISTEL_ROUNDS)[::-1])
    )


def feistel_permute(
    symbols: Column, radices: Column, secret: Column, rounds: Sequence[int]
) -> Column:
    """Apply a keyed permutation to a symbol array. Reversing the round order gives the inverse.

    The two halves are the even and odd indices. Each round subtracts every symbol in one half from
    a keyed hash of the other half, modulo the symbol's radix, so a round is its own inverse.
    """

    def apply_round(state: Column, round_no: Column) -> Column:
        fixed_half = F.filter(state, lambda _, i: (i + round_no) % 2 == 1)
        digest = sha2(concat_ws(":", secret, round_no, fixed_half.cast("string")), 384)

        def apply_mask(seed: Column) -> Column:
            return transform(
                state,
                lambda symbol, i: when((i + round_no) % 2 == 1, symbol).otherwise(
                    pmod(xxhash64(seed, i) % radices[i] - symbol, radices[i])
                ),
            )

        return let(digest, apply_mask).cast("array<int>")

    return aggregate(lit(list(rounds)), symbols.cast("array<int>"), apply_round)


def _replace_pii(
    key: str, kinds: Collection[str] | None, rounds: Sequence[int]
) -> Column:
    unknown_kinds = set(kinds or ()) - PII_FORMATS.keys()
    formats = {
        kind: fmt for kind, fmt in PII_FORMATS.items() if kinds is None or kind in kinds
    }
    if not key or unknown_kinds or not formats:
        raise ValueError(
            f"pseudonyms need a key, and kinds out of {', '.join(PII_FORMATS)}"
        )
    text = col("text")
    pattern = "|".join(fmt.pattern for fmt in formats.values())

    def rewrite_text(matches: Column) -> Column:
        def apply_pseudonyms(pseudonyms: Column) -> Column:
            replacements = zip_with(
                pseudonyms, matches, lambda new, old: coalesce(new, old)
            )
            n_replaced = zeroifnull(array_size(array_compact(pseudonyms)))
            rewritten = when(
                n_replaced > 0, _replace_matches(text, pattern, replacements)
            ).otherwise(text)
            return struct(rewritten.alias("text"), n_replaced.alias("n_replaced"))

        pseudonyms = transform(
            matches, lambda value: _pseudonymise_match(value, formats, key, rounds)
        )
        return let(pseudonyms, apply_pseudonyms)

    matches = when(text.rlike("[0-9@]"), regexp_extract_all(text, lit(pattern), 0))
    return let(matches, rewrite_text)


def _pseudonymise_match(
    value: Column, formats: dict[str, PiiFormat], key: str, rounds: Sequence[int]
) -> Column:
    """Return the pseudonym for a regex match, or null if the match is not a valid value."""

    def pseudonymise_as(kind: str, fmt: PiiFormat) -> Column:
        def permute_and_format(parsed: Column) -> Column:
            secret = concat_ws(":", lit(key), lit(kind), parsed.tweak)
            permuted = feistel_permute(parsed.symbols, parsed.radices, secret, rounds)
            return when(
                parsed.isNotNull(), let(permuted, lambda new: fmt.write(value, new))
            )

        return when(
            value.rlike(rf"\A(?:{fmt.pattern})\z"),
            let(fmt.read(value), permute_and_format),
        )

    return coalesce(*[pseudonymise_as(kind, fmt) for kind, fmt in formats.items()])


def _build_parsed_value(
    is_valid: Column, symbols: Column, radices: Column, tweak: Column
) -> Column:
    fields = symbols.alias("symbols"), radices.alias("radices"), tweak.alias("tweak")
    return when(is_valid, struct(*fields))


def _extract_integers(value: Column, pattern: str = "[0-9]+") -> Column:
    return regexp_extract_all(value, lit(pattern), 0).cast("array<int>")


def _replace_matches(value: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    parts = zip_with(
        split(value, pattern), replacements, lambda part, new: concat_ws("", part, new)
    )
    return array_join(parts, "")


def _luhn_check_digit(payload: Column) -> Column:
    """Compute the Luhn check digit, doubling and digit-summing every other digit from the right."""
    weighted = transform(
        reverse(payload),
        lambda digit, i: when(i % 2 == 1, digit)
        .when(digit < 5, 2 * digit)
        .otherwise(2 * digit - 9),
    )
    return pmod(aggregate(weighted, lit(0), lambda acc, digit: acc - digit), lit(10))


def _parse_card(value: Column) -> Column:
    digits = _extract_integers(value, "[0-9]")
    n = size(digits)
    is_valid = n.between(*CARD_DIGITS) & (
        _luhn_check_digit(F.slice(digits, 1, n - 1)) == digits[n - 1]
    )
    tweak = concat_ws(":", digits[0], n)
    return _build_parsed_value(
        is_valid, F.slice(digits, 2, n - 2), array_repeat(lit(10), n - 2), tweak
    )


def _format_card(value: Column, symbols: Column) -> Column:
    payload = concat(array(left(value, lit(1)).cast("int")), symbols)
    return _replace_matches(
        value, "[0-9]", concat(payload, array(_luhn_check_digit(payload)))
    )


def _parse_phone(value: Column) -> Column:
    digits = _extract_integers(value, "[0-9]")
    subscriber = F.slice(digits, -SUBSCRIBER_DIGITS, SUBSCRIBER_DIGITS)
    # Use the preceding three digits as the tweak: they are present with or without a country code.
    area_code = F.slice(reverse(digits), SUBSCRIBER_DIGITS + 1, 3).cast("string")
    radices = lit([10] * SUBSCRIBER_DIGITS)
    return _build_parsed_value(
        size(digits).between(*PHONE_DIGITS), subscriber, radices, area_code
    )


def _format_phone(value: Column, symbols: Column) -> Column:
    digits = _extract_integers(value, "[0-9]")
    prefix = F.slice(digits, 1, size(digits) - SUBSCRIBER_DIGITS)
    return _replace_matches(value, "[0-9]", concat(prefix, symbols))


def _parse_ssn(value: Column) -> Column:
    area, group, serial = (_extract_integers(value)[i] for i in range(3))
    is_valid = (
        area.between(1, 899) & (area != UNISSUED_SSN_AREA) & (group > 0) & (serial > 0)
    )
    symbols = array(
        area - 1 - (area > UNISSUED_SSN_AREA).cast("int"), group - 1, serial - 1
    )
    return _build_parsed_value(is_valid, symbols, lit([898, 99, 9999]), lit(""))


def _format_ssn(_: Column, symbols: Column) -> Column:
    area, group, serial = (symbols[i] + 1 for i in range(3))
    issued_area = area + (area >= UNISSUED_SSN_AREA).cast("int")
    return format_string("%03d-%02d-%04d", issued_area, group, serial)


def _min_octet_of_same_width(octet: Column) -> Column:
    return when(octet >= 100, 100).when(octet >= 10, 10).otherwise(0)


def _parse_ipv4(value: Column) -> Column:
    octets = _extract_integers(value)
    is_valid = (array_max(octets) <= 255) & ~value.rlike(r"\b0[0-9]")
    symbols = transform(octets, lambda octet: octet - _min_octet_of_same_width(octet))
    radices = transform(
        octets, lambda n: when(n >= 100, 156).when(n >= 10, 90).otherwise(10)
    )
    return _build_parsed_value(is_valid, symbols, radices, radices.cast("string"))


def _format_ipv4(value: Column, symbols: Column) -> Column:
    octets = zip_with(
        _extract_integers(value),
        symbols,
        lambda old, new: _min_octet_of_same_width(old) + new,
    )
    return _replace_matches(value, "[0-9]+", octets)


def _convert_by_date_format(value: Column, convert: Callable[[str], Column]) -> Column:
    date_formats = {"-": "yyyy-MM-dd", ".": "dd.MM.yyyy", "/": "MM/dd/yyyy"}
    branches = [
        when(value.contains(sep), convert(fmt)) for sep, fmt in date_formats.items()
    ]
    return coalesce(*branches)


def _parse_date(value: Column) -> Column:
    def parse(fmt: str) -> Column:
        parts = [
            value.substr(fmt.index(part) + 1, len(part))
            for part in ("yyyy", "MM", "dd")
        ]
        return concat_ws("-", *parts).try_cast("date")

    day_offset = datediff(_convert_by_date_format(value, parse), lit(DATE_EPOCH))
    high, low = DAY_RADICES
    symbols = array(floor(day_offset / low), day_offset % low)
    return _build_parsed_value(
        day_offset.between(0, high * low - 1), symbols, lit([high, low]), lit("")
    )


def _format_date(value: Column, symbols: Column) -> Column:
    new_date = date_add(lit(DATE_EPOCH), symbols[0] * DAY_RADICES[1] + symbols[1])
    return _convert_by_date_format(value, lambda fmt: date_format(new_date, fmt))


def _extract_local_part_chars(value: Column) -> Column:
    return regexp_extract_all(substring_index(value, "@", 1), lit("[0-9A-Za-z]"), 0)


def _char_class_base(character: Column) -> Column:
    return (
        when(character >= "a", ord("a"))
        .when(character >= "A", ord("A"))
        .otherwise(ord("0"))
    )


def _parse_email(value: Column) -> Column:
    characters = _extract_local_part_chars(value)
    symbols = transform(characters, lambda char: F.ascii(char) - _char_class_base(char))
    radices = transform(characters, lambda char: when(char >= "A", 26).otherwise(10))
    domain = lower(substring_index(value, "@", -1))
    return _build_parsed_value(size(characters) > 0, symbols, radices, domain)


def _format_email(value: Column, symbols: Column) -> Column:
    characters = zip_with(
        _extract_local_part_chars(value),
        symbols,
        lambda old, new: F.char(_char_class_base(old) + new),
    )
    local_part = _replace_matches(
        substring_index(value, "@", 1), "[0-9A-Za-z]", characters
    )
    return concat_ws("@", local_part, substring_index(value, "@", -1))


def _with_boundaries(pattern: str, or_before: str = "(?!)") -> str:
    return f"(?=[0-9(+]){_BEFORE}(?:{pattern})(?:{_AFTER}|(?={or_before}))"


# If two formats match at the same position, the first takes precedence. No pattern depends on specific
# digits or letters, so pseudonymised text matches at the same positions, which makes it reversible.
PII_FORMATS = {
    "email": PiiFormat(
        rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}++@(?:[0-9A-Za-z-]++\.){{1,8}}[A-Za-z]{{2,24}}",
        _parse_email,
        _format_email,
    ),
    "card": PiiFormat(
        _with_boundaries(
            r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}"
        ),
        _parse_card,
        _format_card,
    ),
    "ssn": PiiFormat(
        _with_boundaries("[0-9]{3}-[0-9]{2}-[0-9]{4}"), _parse_ssn, _format_ssn
    ),
    "date": PiiFormat(
        _with_boundaries(
            r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}(?:\.[0-9]{2}\.|/[0-9]{2}/)[0-9]{4}",
            or_before="T[0-9]{2}:",
        ),
        _parse_date,
        _format_date,
    ),
    "ipv4": PiiFormat(
        _with_boundaries(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}", or_before="/"),
        _parse_ipv4,
        _format_ipv4,
    ),
    "phone": PiiFormat(
        _with_boundaries(
            r"(?:\+?[0-9][ .-]|\+[0-9])?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[.-][0-9]{4}"
            r"|\+[0-9](?:[ ()-]{0,2}[0-9]){7,14}"
        ),
        _parse_phone,
        _format_phone,
    ),
}
