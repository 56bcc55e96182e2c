"""DuckDB SQL equivalents of the queries in ``extracts``."""

from fevertrace.plans.shared_sql import (
    CASES_CTE,
    OUTBREAK_START,
    READINGS_CTE,
    SEARCHES_CTE,
    as_date,
    as_number,
    month,
)

CASE_PLACES = "SELECT patient_id, province, city FROM patient_info"

EARLIEST_REPORTS = """
SELECT * FROM patient_info ORDER BY reported_at, COLUMNS(*) NULLS FIRST LIMIT 20
"""

STATED_CONFIRMATION_DATES = (
    "SELECT confirmed_date FROM patient_info WHERE confirmed_date NOTNULL"
)

PARSED_CONFIRMATION_DATES = f"""
SELECT patient_id, date_text, {as_date("date_text")} AS confirmed_date
FROM (SELECT patient_id, confirmed_date AS date_text FROM patient_info)
"""

CONFIRMATION_MONTHS = f"""
WITH {CASES_CTE}
SELECT patient_id, province, {month("confirmed_date")} AS year_month
FROM cases WHERE confirmed_date NOTNULL
"""

TYPED_WEATHER = f"WITH {READINGS_CTE} SELECT * FROM readings"

PARSED_TEMPERATURES = f"""
SELECT station, weather_date, temp_text, {as_number("temp_text")} AS avg_temp
FROM (SELECT station, weather_date, avg_temp AS temp_text FROM weather)
"""

READINGS_WITH_TEMPERATURE = f"""
WITH {READINGS_CTE}
SELECT station, province, weather_date, avg_temp FROM readings WHERE avg_temp NOTNULL
"""

TEMPERATURE_RANGES = f"""
WITH {READINGS_CTE}
SELECT station, weather_date, max_temp - min_temp AS temp_range,
       (max_temp + min_temp) / 2 AS mid_temp
FROM readings
"""

FOCUS_SEARCHES_BY_DATE = f"""
WITH {SEARCHES_CTE}
SELECT search_date, coronavirus FROM searches
WHERE search_date >= {OUTBREAK_START} AND coronavirus NOTNULL
"""

SEARCH_DIFFERENCES = f"""
WITH {SEARCHES_CTE}
SELECT search_date, province, city, total - coronavirus AS sum_minus_focus,
       coronavirus - total AS focus_minus_sum,
       coronavirus / nullif(total + coronavirus, 0) AS focus_share
FROM (SELECT *, (cold + flu) + pneumonia AS total FROM searches)
"""

SEARCH_LEAD_FLAGS = f"""
WITH {SEARCHES_CTE}
SELECT search_date, province, city,
       ((cold + flu) + pneumonia > coronavirus)::INTEGER AS sum_greater
FROM searches
"""
