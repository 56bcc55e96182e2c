"""DuckDB SQL reference queries for ``audits``."""

from fevertrace.plans.shared_sql import (
    CASES_CTE,
    CASE_DATE_COLUMNS,
    WEATHER_MEASURES,
    READINGS_CTE,
    TERM_NAMES,
    as_date,
    as_number,
    lower,
)

_PRIMARY_DATE_COLUMNS = {
    "patient_info": "confirmed_date",
    "weather": "weather_date",
    "search_trend": "search_date",
}
_DATE_COLUMNS = {
    "patient_info": CASE_DATE_COLUMNS,
    "weather": ["weather_date"],
    "search_trend": ["search_date"],
}
_NUMERIC_COLUMNS = {"weather": WEATHER_MEASURES, "search_trend": TERM_NAMES}
_CASE_DETAIL_COLUMNS = (
    "sex",
    "age",
    "province",
    "city",
    "infection_case",
    "infected_by",
    "outcome",
)
_TEXT_COLUMNS = {
    "patient_info": ("patient_id", *_CASE_DETAIL_COLUMNS, *CASE_DATE_COLUMNS),
    "weather": ("station", "province", "weather_date", *WEATHER_MEASURES),
    "search_trend": ("search_date", "province", "city", *TERM_NAMES),
}

ROW_COUNT = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS n_rows FROM {table}"
    for table in _PRIMARY_DATE_COLUMNS
)

NULL_AUDIT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS n_before, count({date_col}) AS n_after,
               count(*) - count({date_col}) AS n_dropped
        FROM {table}"""
    for table, date_col in _PRIMARY_DATE_COLUMNS.items()
)

DATE_COVERAGE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, min(day) AS min_date, max(day) AS max_date
        FROM (SELECT {as_date(date_col)} AS day FROM {table})"""
    for table, date_col in _PRIMARY_DATE_COLUMNS.items()
)

GLOBAL_MEAN = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(x) AS n,
               sum(x) AS total, avg(x) AS mean
        FROM (SELECT {as_number(column)} AS x FROM {table})"""
    for table, columns in _NUMERIC_COLUMNS.items()
    for column in columns
)

COLUMN_PROFILE = " UNION ALL ".join(
    f"""(WITH top AS (SELECT {column} AS text, count(*) AS n FROM {table} WHERE {column} NOTNULL
                      GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1)
         SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
                count(*) - count({column}) AS n_null,
                count(*) FILTER (trim({column}, ' ') = '') AS n_blank,
                count(DISTINCT {column}) AS n_distinct,
                max(length({column}))::INTEGER AS max_length,
                (SELECT text FROM top) AS top_value,
                coalesce((SELECT n FROM top), 0) AS top_count
         FROM {table})"""
    for table, columns in _TEXT_COLUMNS.items()
    for column in columns
)

CAST_LOSS_AUDIT = " UNION ALL ".join(
    f"""(WITH parsed AS (SELECT {column} AS text, {parse(column)} AS x FROM {table})
         SELECT '{table}' AS table_name, '{column}' AS column_name, '{target_type}' AS target_type,
                count(*) - count(text) AS n_null, count(x) AS n_readable,
                count(text) - count(x) AS n_lost,
                (SELECT text FROM parsed WHERE text NOTNULL AND x ISNULL
                 GROUP BY text ORDER BY count(*) DESC, text LIMIT 1) AS top_lost_text
         FROM parsed)"""
    for target_type, parse, columns_by_table in [
        ("date", as_date, _DATE_COLUMNS),
        ("double", as_number, _NUMERIC_COLUMNS),
    ]
    for table, columns in columns_by_table.items()
    for column in columns
)

_KEY_AND_VALUE_COLUMNS = {
    "patient_info": (["patient_id"], (*_CASE_DETAIL_COLUMNS, *CASE_DATE_COLUMNS)),
    "weather": (["station", as_date("weather_date")], ("province", *WEATHER_MEASURES)),
    "search_trend": (["province", "city", as_date("search_date")], TERM_NAMES),
}

GRAIN_AUDIT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS n_rows,
               ((SELECT count(*) FROM {table}) - coalesce(sum(n), 0))::BIGINT AS n_keyless,
               count(*) AS n_keys, count(*) FILTER (n > 1) AS n_repeated_keys,
               count(*) FILTER (n_versions > 1) AS n_conflicting_keys,
               coalesce(max(n), 0) AS max_rows_per_key
        FROM (SELECT count(*) AS n, count(DISTINCT [{", ".join(value_cols)}]) AS n_versions
              FROM {table} WHERE {" AND ".join(f"{key} NOTNULL" for key in keys)}
              GROUP BY {", ".join(keys)})"""
    for table, (keys, value_cols) in _KEY_AND_VALUE_COLUMNS.items()
)

KEY_OVERLAP = """
SELECT (SELECT count(*) FROM (SELECT DISTINCT province FROM patient_info)) AS n_left,
       (SELECT count(*) FROM (SELECT DISTINCT province FROM weather)) AS n_right,
       (SELECT count(*) FROM (SELECT province FROM patient_info
                              INTERSECT SELECT province FROM weather)) AS n_both
"""

KEY_DIFFERENCE = """
SELECT 'patient_info' AS side, province AS key_value
FROM (SELECT province FROM patient_info EXCEPT SELECT province FROM weather)
UNION ALL
SELECT 'weather', province
FROM (SELECT province FROM weather EXCEPT SELECT province FROM patient_info)
"""

PROVINCE_SPELLING_MAP = f"""
WITH spellings AS (
    SELECT province, count(*) AS n_rows
    FROM (SELECT province FROM patient_info UNION ALL SELECT province FROM weather
          UNION ALL SELECT province FROM search_trend)
    WHERE trim(province, ' ') <> '' GROUP BY 1)
SELECT province,
       first_value(province) OVER (PARTITION BY nfc_normalize({lower("trim(province, ' ')")})
                                   ORDER BY n_rows DESC, province) AS standard_province,
       n_rows
FROM spellings
"""

PATIENT_DATE_ORDER_AUDIT = f"""
WITH {CASES_CTE}
SELECT patient_id, reported_at, 'onset_after_confirmed' AS problem,
       (symptom_onset_date - confirmed_date)::INTEGER AS days_apart
FROM cases WHERE symptom_onset_date > confirmed_date
UNION ALL
SELECT patient_id, reported_at, 'released_before_confirmed',
       (confirmed_date - released_date)::INTEGER
FROM cases WHERE released_date < confirmed_date
UNION ALL
SELECT patient_id, reported_at, 'deceased_before_confirmed',
       (confirmed_date - deceased_date)::INTEGER
FROM cases WHERE deceased_date < confirmed_date
UNION ALL
SELECT patient_id, reported_at, 'released_and_deceased',
       abs(released_date - deceased_date)::INTEGER
FROM cases WHERE released_date NOTNULL AND deceased_date NOTNULL
"""

JOIN_LOSS_AUDIT = f"""
WITH {CASES_CTE}, {READINGS_CTE},
days AS (SELECT province, weather_date AS confirmed_date, count(avg_temp) AS n_temperatures
         FROM readings GROUP BY 1, 2)
SELECT province,
       CASE WHEN province ISNULL THEN 'no_province'
            WHEN confirmed_date ISNULL THEN 'no_date'
            WHEN province NOT IN (SELECT province FROM weather WHERE province NOTNULL)
                THEN 'unknown_province'
            WHEN n_temperatures ISNULL THEN 'no_reading'
            WHEN n_temperatures = 0 THEN 'no_temperature'
            ELSE 'joined' END AS fate,
       count(*) AS n_cases
FROM cases LEFT JOIN days USING (province, confirmed_date) GROUP BY 1, 2
"""
