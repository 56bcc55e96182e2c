"""DuckDB SQL equivalents of the plans in ``searches``."""

from fevertrace.plans.shared_sql import (
    OUTBREAK_START,
    PEARSON_NULLS_AS_ZERO,
    SEARCHES_CTE,
    TERM_NAMES,
    TERM_PAIRS_CTE,
    VOLUMES_CTE,
    pearson,
    typed,
)

_PERIOD = f"""CASE WHEN search_date < {OUTBREAK_START} THEN 'pre'
                   WHEN search_date >= {OUTBREAK_START} THEN 'post' END"""
_HAS_LOCATION_AND_DATE = "province NOTNULL AND city NOTNULL AND search_date NOTNULL"

FILTER_BY_DATE = (
    f"WITH {SEARCHES_CTE} SELECT * FROM searches WHERE search_date < DATE '2019-03-08'"
)

PAIRWISE_CORR = f"""
WITH {SEARCHES_CTE}, {TERM_PAIRS_CTE},
found AS (SELECT col_a, col_b, {PEARSON_NULLS_AS_ZERO} AS r FROM term_pairs GROUP BY 1, 2)
SELECT * FROM pair_names LEFT JOIN found USING (col_a, col_b)
"""

PERIOD_CORR = f"""
WITH {SEARCHES_CTE}, {TERM_PAIRS_CTE},
found AS (SELECT {_PERIOD} AS period, col_a, col_b, {PEARSON_NULLS_AS_ZERO} AS r
          FROM term_pairs GROUP BY 1, 2, 3)
SELECT * FROM (SELECT unnest(['pre', 'post']) AS period, * FROM pair_names)
LEFT JOIN found USING (period, col_a, col_b)
"""

CITY_PAIRWISE_CORR = f"""
WITH {SEARCHES_CTE}, {TERM_PAIRS_CTE},
complete AS (SELECT province, city, col_a, col_b, x + 0 * y AS u, y + 0 * x AS v FROM term_pairs)
SELECT province, city, col_a, col_b, count(u) AS n_pairs, {pearson("u", "v")} AS r
FROM complete WHERE province NOTNULL AND city NOTNULL GROUP BY 1, 2, 3, 4
"""

_AVERAGE_RANKS = ", ".join(
    f"rank() OVER (ORDER BY {term}) + (count(*) OVER (PARTITION BY {term}) - 1) / 2 AS {term}"
    for term in TERM_NAMES
)

RANK_CORR = f"""
WITH searches AS (
    SELECT * REPLACE ({_AVERAGE_RANKS}) FROM ({typed("search_trend", numbers=TERM_NAMES)})
    WHERE cold NOTNULL AND flu NOTNULL AND pneumonia NOTNULL AND coronavirus NOTNULL),
{TERM_PAIRS_CTE}
SELECT col_a, col_b, count(x) AS n_rows, {pearson("x", "y")} AS rho
FROM pair_names LEFT JOIN term_pairs USING (col_a, col_b) GROUP BY 1, 2
"""

ROLLING_SEARCH_CORR = f"""
WITH {SEARCHES_CTE},
used AS (SELECT * FROM searches WHERE {_HAS_LOCATION_AND_DATE} AND cold NOTNULL AND coronavirus NOTNULL)
SELECT province, city, days.search_date, count(*) AS n_pairs, {pearson("cold", "coronavirus")} AS r
FROM (SELECT DISTINCT province, city, search_date FROM used) AS days
JOIN used USING (province, city)
WHERE days.search_date - used.search_date BETWEEN 0 AND 27 GROUP BY 1, 2, 3
"""

EXACT_PERIOD_QUANTILES = f"""
WITH {SEARCHES_CTE}, {VOLUMES_CTE},
found AS (SELECT {_PERIOD} AS period, term, count(*) AS n, list(volume ORDER BY volume) AS sorted
          FROM volumes WHERE volume NOTNULL GROUP BY 1, 2),
wanted AS (SELECT period, unnest({list(TERM_NAMES)}) AS term
           FROM (SELECT unnest(['pre', 'post']) AS period))
SELECT period, term AS column_name, coalesce(n, 0) AS n, sorted[(n + 3) // 4] AS p25,
       sorted[(n + 1) // 2] AS p50, sorted[(9 * n + 9) // 10] AS p90
FROM wanted LEFT JOIN found USING (period, term)
"""

SERIES_GAP_ROWS = f"""
WITH {SEARCHES_CTE}
SELECT search_date, province, city, (cold + flu) + pneumonia AS sum_others,
       sum_others - coronavirus AS sum_minus_focus,
       (sum_others > coronavirus)::INTEGER AS sum_greater
FROM searches WHERE search_date >= {OUTBREAK_START}
"""

SERIES_GAP_STATS = f"""
SELECT count(*) AS n_rows, count(sum_minus_focus) AS n_complete,
       count(*) FILTER (sum_greater = 1) AS n_sum_greater,
       max(sum_minus_focus) AS max_sum_minus_focus, -avg(sum_minus_focus) AS mean_focus_minus_sum
FROM ({SERIES_GAP_ROWS})
"""

SEARCH_SPIKE_EPISODES = f"""
WITH {SEARCHES_CTE}, {VOLUMES_CTE},
high AS (
    SELECT *, search_date - (dense_rank() OVER (PARTITION BY province, city, term
                                                ORDER BY search_date))::INTEGER AS run
    FROM volumes WHERE {_HAS_LOCATION_AND_DATE} AND volume >= 1)
SELECT province, city, term, min(search_date) AS start_date, max(search_date) AS end_date,
       count(DISTINCT search_date)::INTEGER AS n_days, max(volume) AS peak,
       first(search_date ORDER BY volume DESC, search_date) AS peak_date
FROM high GROUP BY province, city, term, run
"""

SEARCH_CHANGE_POINT = f"""
WITH {SEARCHES_CTE},
used AS (SELECT * FROM searches WHERE {_HAS_LOCATION_AND_DATE} AND coronavirus NOTNULL),
sides AS (
    SELECT province, city, change_date,
           CASE WHEN search_date < change_date THEN coronavirus END AS early,
           CASE WHEN search_date >= change_date THEN coronavirus END AS late
    FROM (SELECT DISTINCT province, city, search_date AS change_date FROM used)
    JOIN used USING (province, city)),
splits AS (
    SELECT province, city, change_date, count(early) AS n_before, count(late) AS n_after,
           avg(early) AS mean_before, avg(late) AS mean_after,
           var_pop(early) * count(early) + var_pop(late) * count(late) AS squares
    FROM sides GROUP BY 1, 2, 3
    HAVING count(early) > 0 AND min(coalesce(early, late)) < max(coalesce(early, late))),
best AS (SELECT * FROM splits
         QUALIFY squares <= min(squares) OVER (PARTITION BY province, city) * (1 + 1e-9))
SELECT * EXCLUDE (squares) FROM best
QUALIFY row_number() OVER (PARTITION BY province, city ORDER BY change_date) = 1
"""
