"""DuckDB SQL equivalents of the queries in ``cohorts``."""

from fevertrace.plans.shared_sql import SEARCHES_CTE, TERM_NAMES, typed

_COHORTS_CTE = f"""
WITH volumes AS ({typed("search_trend", numbers=TERM_NAMES)}),
a AS (SELECT * FROM volumes WHERE cold >= 1),
b AS (SELECT * FROM volumes WHERE coronavirus >= 1)
"""

HIGH_COLD_ROWS = f"{_COHORTS_CTE} SELECT * FROM a"
HIGH_COLD_AND_FLU_ROWS = f"{_COHORTS_CTE} SELECT * FROM a WHERE flu >= 1"
COHORT_UNION = f"{_COHORTS_CTE} SELECT * FROM a UNION ALL SELECT * FROM b"
COHORT_INTERSECTION = f"{_COHORTS_CTE} SELECT * FROM a INTERSECT SELECT * FROM b"
COHORT_DIFFERENCE = f"{_COHORTS_CTE} SELECT * FROM a EXCEPT SELECT * FROM b"

COHORT_SET_ROWS = f"""
SELECT 'union_all' AS set_name, * FROM ({COHORT_UNION})
UNION ALL SELECT 'intersect', * FROM ({COHORT_INTERSECTION})
UNION ALL SELECT 'a_only', * FROM ({COHORT_DIFFERENCE})
"""

COHORT_SET_COUNTS = f"""
{_COHORTS_CTE}
SELECT (SELECT count(*) FROM a) AS n_a, (SELECT count(*) FROM b) AS n_b,
       (SELECT count(*) FROM (FROM a UNION ALL FROM b)) AS n_union_all,
       (SELECT count(*) FROM (FROM a INTERSECT FROM b)) AS n_intersect,
       (SELECT count(*) FROM (FROM a EXCEPT FROM b)) AS n_a_only
"""

COHORT_DATE_RANGES = f"WITH {SEARCHES_CTE} " + " UNION ALL ".join(
    f"""SELECT '{cohort}' AS cohort, min(search_date) AS min_date, max(search_date) AS max_date
        FROM searches WHERE {condition}"""
    for cohort, condition in [
        ("high_cold", "cold >= 1"),
        ("high_coronavirus", "coronavirus >= 1"),
        ("both", "cold >= 1 AND coronavirus >= 1"),
    ]
)

COHORT_COOCCURRENCE = f"WITH {SEARCHES_CTE} " + " UNION ALL ".join(
    f"SELECT '{term_a}' AS col_a, '{term_b}' AS col_b, * FROM searches WHERE {term_a} >= 1 AND {term_b} >= 1"
    for term_a in ("cold", "coronavirus")
    for term_b in ("flu", "pneumonia")
)
