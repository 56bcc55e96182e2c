"""DuckDB SQL equivalents of the ``weather`` plans."""

from fevertrace.plans.shared_sql import OUTBREAK_START, READINGS_CTE

DAILY_TEMPERATURE = f"""
WITH {READINGS_CTE}
SELECT weather_date, count(*) AS n_readings, count(DISTINCT province) AS n_provinces,
       avg(avg_temp) AS mean_temp
FROM readings WHERE weather_date >= {OUTBREAK_START} AND avg_temp NOTNULL GROUP BY 1
"""

WEATHER_REPORTING_GAPS = f"""
WITH {READINGS_CTE},
covered AS (
    SELECT station, weather_date,
           lag(weather_date) OVER (PARTITION BY station ORDER BY weather_date) AS previous
    FROM readings WHERE station NOTNULL AND weather_date NOTNULL AND avg_temp NOTNULL)
SELECT station, previous + 1 AS gap_start, weather_date - 1 AS gap_end,
       (weather_date - previous - 1)::INTEGER AS n_days
FROM covered WHERE weather_date - previous > 1
"""
