"""DuckDB SQL equivalents of the ``totals`` plans."""

from fevertrace.plans.shared_sql import (
    CASES_CTE,
    READINGS_CTE,
    SEARCHES_CTE,
    TERM_NAMES,
    month,
    pearson,
)

CASE_PROVINCES = "SELECT DISTINCT province FROM patient_info"

CASES_PER_DAY = f"""
WITH {CASES_CTE}
SELECT confirmed_date, count(*) AS n_cases FROM cases WHERE confirmed_date NOTNULL GROUP BY 1
"""

CASES_PER_PROVINCE_MONTH = f"""
WITH {CASES_CTE}
SELECT province, {month("confirmed_date")} AS year_month, count(*) AS n_cases
FROM cases WHERE province NOTNULL AND confirmed_date NOTNULL GROUP BY 1, 2
"""

BUSIEST_CITIES = """
SELECT province, city, count(*) AS n_cases,
       (row_number() OVER (ORDER BY count(*) DESC, province, city))::INTEGER AS place
FROM patient_info WHERE province NOTNULL AND city NOTNULL GROUP BY 1, 2 QUALIFY place <= 25
"""

READINGS_PER_DAY = f"""
WITH {READINGS_CTE}
SELECT weather_date, count(*) AS n_readings FROM readings WHERE weather_date NOTNULL GROUP BY 1
"""

TEMPERATURE_PER_DAY = f"""
WITH {READINGS_CTE}
SELECT weather_date, avg(avg_temp) AS mean_temp FROM readings WHERE weather_date NOTNULL GROUP BY 1
"""

TEMPERATURE_PER_STATION = f"""
WITH {READINGS_CTE} SELECT station, avg(avg_temp) AS mean_temp FROM readings GROUP BY 1
"""

TEMPERATURE_PER_PROVINCE_MONTH = f"""
WITH {READINGS_CTE}
SELECT province, {month("weather_date")} AS year_month, avg(avg_temp) AS mean_temp
FROM readings WHERE province NOTNULL AND weather_date NOTNULL GROUP BY 1, 2
"""

PRECIPITATION_PER_STATION = f"""
WITH {READINGS_CTE} SELECT station, sum(precipitation) AS total_precipitation FROM readings GROUP BY 1
"""

HOTTEST_DAY_PER_PROVINCE = f"""
WITH {READINGS_CTE}
SELECT province, max_temp AS record_temp, weather_date AS record_date
FROM readings WHERE province NOTNULL AND weather_date NOTNULL AND max_temp NOTNULL
QUALIFY row_number() OVER (PARTITION BY province ORDER BY max_temp DESC, weather_date DESC) = 1
"""

TEMPERATURE_PRECIPITATION_CORR = f"""
WITH {READINGS_CTE}
SELECT count(*) AS n_pairs, {pearson("coalesce(avg_temp, 0)", "coalesce(precipitation, 0)")} AS r
FROM readings
"""

SEARCH_TOTALS = f"WITH {SEARCHES_CTE} " + " UNION ALL ".join(
    f"SELECT '{term}' AS term, sum({term}) AS total FROM searches"
    for term in TERM_NAMES
)

SEARCH_EXTREMES = f"WITH {SEARCHES_CTE} " + " UNION ALL ".join(
    f"SELECT '{term}' AS term, min({term}) AS lowest, max({term}) AS highest FROM searches"
    for term in TERM_NAMES
)

HIGH_SEARCH_COUNTS = f"WITH {SEARCHES_CTE} " + " UNION ALL ".join(
    f"SELECT '{term}' AS term, count(*) AS n_high FROM searches WHERE {term} >= 1"
    for term in TERM_NAMES
)
