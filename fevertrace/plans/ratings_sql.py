"""DuckDB SQL equivalents of the queries in ``ratings``."""

from fevertrace.plans.shared_sql import as_number

_RATING_INT = "try_cast(trunc(rating) AS INTEGER)"
# DuckDB also emits the shortest round-trip digits, but uses different thresholds for scientific notation.
_DIGITS = "trim(regexp_replace(abs(rating)::VARCHAR, '[.]|e.*', '', 'g'), '0')"
_EXPONENT = f"round(log10(abs(rating) / ('0.' || {_DIGITS})::DOUBLE))::INTEGER - 1"
_RATING_TEXT = f"""CASE
    WHEN isnan(rating) THEN 'NaN'
    WHEN isinf(rating) THEN if(rating > 0, 'Infinity', '-Infinity')
    WHEN rating = 0 OR abs(rating) >= 0.001 AND abs(rating) < 1e7 THEN rating::VARCHAR
    ELSE if(rating < 0, '-', '') || {_DIGITS}[1] || '.'
         || coalesce(nullif({_DIGITS}[2:], ''), '0') || 'E' || ({_EXPONENT}) END"""

STORED_RATINGS = "SELECT * FROM ratings"

SQUARE_ROOT = f"""
SELECT person_id, CASE WHEN rating < 0 THEN 'NaN'::DOUBLE ELSE sqrt(rating) END AS root_rating,
       CASE WHEN number < 0 THEN 'NaN'::DOUBLE ELSE sqrt(number) END AS root_name
FROM (SELECT *, {as_number("person_name")} AS number FROM ratings)
"""

MEANS_OF_TEXT = f"""
SELECT count(*) FILTER (isfinite(rating)) AS n_ratings,
       avg(rating) FILTER (isfinite(rating)) AS mean_rating,
       count(number) AS n_names, avg(number) AS mean_name
FROM (SELECT *, {as_number("person_name")} AS number FROM ratings)
"""

NUMERIC_CASTS = f"""
SELECT person_id, person_id::DOUBLE AS id_double, {_RATING_INT} AS rating_int,
       {_RATING_TEXT} AS rating_text
FROM ratings
"""

RATINGS_WITH_DOUBLE_IDS = (
    "SELECT * REPLACE (person_id::DOUBLE AS person_id) FROM ratings"
)
RATINGS_AS_WHOLE_NUMBERS = f"SELECT * REPLACE ({_RATING_INT} AS rating) FROM ratings"
RATINGS_AS_TEXT = f"SELECT * REPLACE ({_RATING_TEXT} AS rating) FROM ratings"

CLAMP_COLUMN = """
SELECT person_id, CASE WHEN rating ISNULL OR isnan(rating) THEN rating
                       ELSE least(greatest(rating / 10, 0), 1) END AS score
FROM ratings
"""

RIGHT_TRIANGLE_FLAG = """
SELECT triangle_id,
       side_a::HUGEINT * side_a = side_c::HUGEINT * side_c - side_b::HUGEINT * side_b AS is_right
FROM triangles
"""
