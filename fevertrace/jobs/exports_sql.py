"""DuckDB SQL reference queries for the jobs in ``exports``."""

from fevertrace.plans.extracts_sql import TYPED_WEATHER
from fevertrace.plans.shared_sql import CASES_CTE, CASE_DATE_COLUMNS
from fevertrace.plans.studies_sql import DAILY_PANEL
from fevertrace.plans.totals_sql import CASES_PER_DAY
from fevertrace.sources.tables import PATIENTS, STUDY_TABLES

TABLE_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, '{column}' AS column_name, {column_no} AS column_no,
               'string' AS data_type, count(*) AS n_rows
        FROM {table.name}"""
    for table in STUDY_TABLES
    for column_no, column in enumerate(table.exported, start=1)
)

SEARCH_CSV_EXPORT = "SELECT * FROM search_trend"

TYPED_PATIENT_CSV_EXPORT = f"""
WITH {CASES_CTE}
SELECT * EXCLUDE (reported_at) REPLACE ({", ".join(f"{d}::VARCHAR AS {d}" for d in CASE_DATE_COLUMNS)})
FROM cases
"""

DAILY_CASES_CSV_EXPORT = CASES_PER_DAY
TYPED_PATIENT_EXPORT = f"WITH {CASES_CTE} SELECT * FROM cases"
TYPED_WEATHER_EXPORT = TYPED_WEATHER
PROVINCE_DAY_PANEL = DAILY_PANEL

FORMAT_ROUND_TRIP = f"WITH {CASES_CTE} " + " UNION ALL ".join(
    f"""SELECT '{file_format}' AS file_format, '{column}' AS column_name,
               '{date_type if column in CASE_DATE_COLUMNS else "string"}' AS data_type, count(*) AS n_rows,
               count(*) FILTER (trim({column}::VARCHAR, ' ') <> '') AS n_non_null
        FROM cases"""
    for file_format, date_type in [("csv", "string"), ("parquet", "date")]
    for column in PATIENTS.exported
)
