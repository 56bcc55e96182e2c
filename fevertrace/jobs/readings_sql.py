"""DuckDB SQL equivalents of the ``readings`` jobs."""

from fevertrace.plans.shared_sql import READINGS_CTE, month

WEATHER_VALIDATED_LOAD = f"""
WITH {READINGS_CTE}
SELECT station, province, weather_date, avg_temp,
       CASE WHEN coalesce(trim(station, ' '), '') = '' OR coalesce(trim(province, ' '), '') = ''
                THEN 'no_place'
            WHEN weather_date ISNULL THEN 'no_date'
            WHEN avg_temp ISNULL THEN 'no_temperature'
            WHEN avg_temp < min_temp OR avg_temp > max_temp THEN 'out_of_range'
            ELSE 'ok' END AS status
FROM readings
"""

CURRENT_READINGS = f"""
WITH {READINGS_CTE}
SELECT station, weather_date, province, avg_temp, reported_at
FROM readings WHERE station NOTNULL AND weather_date NOTNULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY station, weather_date
    ORDER BY reported_at DESC, avg_temp DESC NULLS LAST, province DESC NULLS LAST)
"""

MONTHLY_TEMPERATURE_REFRESH = f"""
SELECT province, {month("weather_date")} AS year_month, count(*) AS n_readings,
       avg(avg_temp) AS mean_temp
FROM ({CURRENT_READINGS}) WHERE province NOTNULL AND avg_temp NOTNULL GROUP BY 1, 2
"""
