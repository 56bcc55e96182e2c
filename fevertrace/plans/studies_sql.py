"""DuckDB SQL equivalents of the plans in ``studies``."""

from itertools import combinations

from fevertrace.plans.audits_sql import PROVINCE_SPELLING_MAP
from fevertrace.plans.shared_sql import (
    CASES_CTE,
    WEATHER_MEASURES,
    OUTBREAK_START,
    READINGS_CTE,
    SEARCHES_CTE,
    TERM_NAMES,
    VOLUMES_CTE,
    mean,
    month,
    pearson,
)

_OUTBREAK_SEARCHES_CTE = f"""outbreak AS (
    SELECT search_date, province, city, coronavirus FROM searches
    WHERE search_date >= {OUTBREAK_START} AND coronavirus NOTNULL)"""
_DAILY_CASES_CTE = """daily_cases AS (
    SELECT province, confirmed_date AS panel_date, count(*) AS n_cases FROM cases GROUP BY 1, 2)"""
_DAILY_WEATHER_CTE = f"""daily_weather AS (
    SELECT province, weather_date AS panel_date, count(*) AS n_weather,
           {mean("avg_temp")} AS mean_temp
    FROM readings GROUP BY 1, 2)"""
_DAILY_SEARCHES_CTE = f"""daily_searches AS (
    SELECT province, search_date AS panel_date, count(*) AS n_searches,
           {mean("coronavirus")} AS mean_search
    FROM searches GROUP BY 1, 2)"""

SEARCH_TEMPERATURE_JOIN = f"""
WITH {SEARCHES_CTE}, {READINGS_CTE}, {_OUTBREAK_SEARCHES_CTE},
days AS (SELECT weather_date AS search_date, {mean("avg_temp")} AS mean_temp
         FROM readings WHERE avg_temp NOTNULL GROUP BY 1)
SELECT * FROM outbreak JOIN days USING (search_date)
"""

SEARCH_CASE_JOIN = f"""
WITH {SEARCHES_CTE}, {CASES_CTE}, {_OUTBREAK_SEARCHES_CTE},
days AS (SELECT confirmed_date AS search_date, count(*) AS n_cases FROM cases GROUP BY 1)
SELECT * FROM outbreak JOIN days USING (search_date)
"""

DAILY_MEAN_CORR = f"""
SELECT count(*) AS n_pairs, {pearson("coronavirus", "mean_temp")} AS r
FROM ({SEARCH_TEMPERATURE_JOIN})
"""

DAILY_COUNT_CORR = f"""
SELECT count(*) AS n_pairs, {pearson("coronavirus", "n_cases")} AS r FROM ({SEARCH_CASE_JOIN})
"""

LAGGED_SEARCH_CASE_CORR = f"""
WITH {SEARCHES_CTE}, {CASES_CTE}, {_DAILY_SEARCHES_CTE}, {_DAILY_CASES_CTE}
SELECT province, (c.panel_date - s.panel_date)::INTEGER AS lag_days, count(*) AS n_pairs,
       {pearson("mean_search", "n_cases")} AS r
FROM daily_searches AS s JOIN daily_cases AS c USING (province)
WHERE s.panel_date >= {OUTBREAK_START} AND mean_search NOTNULL
  AND abs(c.panel_date - s.panel_date) <= 14
GROUP BY 1, 2
"""

CASE_TEMPERATURE_DAYS = f"""
WITH {CASES_CTE}, {READINGS_CTE}, {_DAILY_CASES_CTE}, {_DAILY_WEATHER_CTE}
SELECT province, panel_date, n_cases, mean_temp
FROM daily_cases JOIN daily_weather USING (province, panel_date) WHERE mean_temp NOTNULL
"""

PROVINCE_CASE_TEMPERATURE_CORR = f"""
SELECT province, count(*) AS n_pairs, sum(days.n_cases)::BIGINT AS n_cases,
       {pearson("days.n_cases", "mean_temp")} AS r
FROM ({CASE_TEMPERATURE_DAYS}) AS days GROUP BY 1
"""

_MONTHS_CTE = f"""
counts AS (SELECT province, {month("confirmed_date")} AS year_month, count(*) AS n_cases
           FROM cases GROUP BY 1, 2),
means AS (SELECT province, {month("weather_date")} AS year_month, {mean("avg_temp")} AS mean_temp
          FROM readings GROUP BY 1, 2),
months AS (SELECT * FROM counts JOIN means USING (province, year_month))"""
_MONTH_CORR = f"""
SELECT count(*) AS n_pairs, {pearson("n_cases", "coalesce(mean_temp, 0)")} AS r FROM months"""

PROVINCE_MONTH_PANEL = (
    f"WITH {CASES_CTE}, {READINGS_CTE}, {_MONTHS_CTE} SELECT * FROM months"
)
AREA_MONTH_CORR = f"WITH {CASES_CTE}, {READINGS_CTE}, {_MONTHS_CTE} {_MONTH_CORR}"

RESPELLED_AREA_MONTH_CORR = f"""
WITH standards AS ({PROVINCE_SPELLING_MAP}),
cases AS (WITH {CASES_CTE} SELECT standard_province AS province, confirmed_date
          FROM cases JOIN standards USING (province)),
readings AS (WITH {READINGS_CTE} SELECT standard_province AS province, weather_date, avg_temp
             FROM readings JOIN standards USING (province)),
{_MONTHS_CTE} {_MONTH_CORR}
"""

DAILY_PANEL = f"""
WITH {CASES_CTE}, {READINGS_CTE}, {SEARCHES_CTE}, {_DAILY_CASES_CTE}, {_DAILY_WEATHER_CTE}, {_DAILY_SEARCHES_CTE}
SELECT province, panel_date, coalesce(n_cases, 0) AS n_cases, coalesce(n_weather, 0) AS n_weather,
       coalesce(n_searches, 0) AS n_searches, mean_temp, mean_search
FROM daily_cases FULL JOIN daily_weather USING (province, panel_date)
FULL JOIN daily_searches USING (province, panel_date)
WHERE province NOTNULL AND panel_date NOTNULL
"""

WEEKLY_CHANGE_CORR = f"""
WITH days AS (SELECT * FROM ({DAILY_PANEL}) WHERE panel_date >= {OUTBREAK_START}),
changes AS (
    SELECT days.province, days.n_cases - old.n_cases AS cases,
           days.mean_search - old.mean_search AS searches,
           days.mean_temp - old.mean_temp AS temperature
    FROM days JOIN days AS old
      ON old.province = days.province AND old.panel_date = days.panel_date - 7)
""" + " UNION ALL ".join(
    f"""SELECT province, '{a}' AS col_a, '{b}' AS col_b, count(x) AS n_pairs,
               {pearson("x", "y")} AS r
        FROM (SELECT province, round({a} + 0 * {b}, 9) AS x, round({b} + 0 * {a}, 9) AS y
              FROM changes)
        GROUP BY 1""" for a, b in combinations(["cases", "searches", "temperature"], 2)
)

SEARCH_WEATHER_CORR = f"""
WITH {SEARCHES_CTE}, {VOLUMES_CTE}, {READINGS_CTE},
terms AS (
    SELECT province, search_date AS panel_date, term, {mean("volume")} AS x FROM volumes
    WHERE volume NOTNULL GROUP BY 1, 2, 3),
measures AS (
    SELECT province, weather_date AS panel_date, measure, {mean("amount")} AS y
    FROM (UNPIVOT readings ON {", ".join(WEATHER_MEASURES)} INTO NAME measure VALUE amount)
    GROUP BY 1, 2, 3),
pairs AS (
    FROM terms JOIN measures USING (province, panel_date)
    WHERE province <> '' AND panel_date >= {OUTBREAK_START})
SELECT term, measure, count(x) AS n_pairs, {pearson("x", "y")} AS r
FROM (FROM unnest({list(TERM_NAMES)}) t(term), unnest({list(WEATHER_MEASURES)}) m(measure))
LEFT JOIN pairs USING (term, measure) GROUP BY 1, 2
"""
