"""Equivalent DuckDB SQL batch queries for the jobs in ``backfills``."""

from fevertrace.jobs.readings_sql import CURRENT_READINGS
from fevertrace.plans.books_sql import CONTENT_WORD_COUNTS
from fevertrace.plans.shared_sql import (
    CASES_CTE,
    OUTBREAK_START,
    PEARSON_NULLS_AS_ZERO,
    READINGS_CTE,
    SEARCHES_CTE,
    TERM_PAIRS_CTE,
    month,
)

STREAM_WORD_COUNTS = CONTENT_WORD_COUNTS
STREAM_LATEST_WEATHER = CURRENT_READINGS

STREAM_DAILY_CASE_COUNTS = f"""
WITH {CASES_CTE}
SELECT province, confirmed_date, count(*) AS n_cases,
       count(*) FILTER (reported_at::DATE - confirmed_date > 7) AS n_late,
       max(reported_at) AS last_reported_at
FROM cases WHERE confirmed_date NOTNULL GROUP BY 1, 2
"""

STREAM_MONTHLY_CORR = f"""
WITH {SEARCHES_CTE}, {TERM_PAIRS_CTE}
SELECT {month("search_date")} AS year_month, col_a, col_b, count(*) AS n_rows,
       {PEARSON_NULLS_AS_ZERO} AS r
FROM term_pairs WHERE search_date NOTNULL GROUP BY 1, 2, 3
"""

STREAM_SEARCH_ALERTS = f"""
WITH {SEARCHES_CTE}
SELECT DISTINCT province, city, search_date FROM searches
WHERE coronavirus >= 1 AND pneumonia >= 1
  AND province NOTNULL AND city NOTNULL AND search_date NOTNULL
"""

STREAM_SEARCH_WEATHER_JOIN = f"""
WITH {SEARCHES_CTE}, {READINGS_CTE},
searched AS (
    SELECT province, search_date AS panel_date, count(*) AS n_searches,
           avg(coronavirus) AS mean_search
    FROM searches WHERE coronavirus NOTNULL GROUP BY 1, 2),
measured AS (
    SELECT province, weather_date AS panel_date, count(*) AS n_readings, avg(avg_temp) AS mean_temp
    FROM readings WHERE avg_temp NOTNULL GROUP BY 1, 2)
SELECT province, panel_date, n_searches, n_readings, mean_search, mean_temp
FROM searched JOIN measured USING (province, panel_date)
WHERE panel_date >= {OUTBREAK_START}
"""
