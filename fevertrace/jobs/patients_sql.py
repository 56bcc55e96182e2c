"""DuckDB SQL equivalents of the ``patients`` jobs."""

from fevertrace.plans.shared_sql import CASE_DATE_COLUMNS, typed
from fevertrace.sources.tables import PATIENTS

_CSV_LINE_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * len(PATIENTS.exported))
_FIELD_EXPRS = ", ".join(f"""nullif(CASE WHEN starts_with(fields.{name}, '"')
                    THEN replace(fields.{name}[2:-2], '""', '"') ELSE fields.{name} END, '')
        AS {name}""" for name in PATIENTS.exported)
_UPLOADS_CTE = f"""uploads AS (
    SELECT file_id, line_no, uploaded_at,
           if(regexp_full_match(line_text, '{_CSV_LINE_PATTERN}'), 'ok', 'malformed') AS status, {_FIELD_EXPRS}
    FROM (SELECT *, regexp_extract(line_text, '^{_CSV_LINE_PATTERN}$', {PATIENTS.exported}) AS fields
          FROM patient_uploads WHERE line_no <> 1 AND line_text <> ''))"""

PATIENT_CSV_INGEST = f"""
WITH {_UPLOADS_CTE} SELECT * EXCLUDE (uploaded_at) FROM ({typed("uploads", CASE_DATE_COLUMNS)})
"""

_VERSIONS_CTE = """versions AS (
    SELECT *, reported_at AS updated_at, false AS is_upload FROM patient_info
    UNION ALL BY NAME
    SELECT *, uploaded_at AS updated_at, true AS is_upload FROM uploads WHERE status = 'ok')"""
_TIEBREAK_ORDER = ", ".join(
    f"{name} DESC NULLS LAST"
    for name in ["is_upload", "file_id", "line_no", *PATIENTS.exported]
)

PATIENT_UPSERT = f"""
WITH {_UPLOADS_CTE}, {_VERSIONS_CTE}
SELECT patient_id, province, confirmed_date, released_date, deceased_date, outcome, updated_at,
       CASE WHEN bool_and(is_upload) OVER (PARTITION BY patient_id) THEN 'inserted'
            WHEN is_upload THEN 'updated' ELSE 'kept' END AS action
FROM versions WHERE patient_id NOTNULL
QUALIFY 1 = row_number() OVER (PARTITION BY patient_id ORDER BY updated_at DESC, {_TIEBREAK_ORDER})
"""

PATIENT_HISTORY = f"""
WITH {_UPLOADS_CTE}, {_VERSIONS_CTE},
counted AS (
    SELECT *, [province, confirmed_date, released_date, deceased_date, outcome] AS state
    FROM versions WHERE patient_id NOTNULL
    QUALIFY 1 = row_number() OVER (PARTITION BY patient_id, updated_at ORDER BY {_TIEBREAK_ORDER})),
changes AS (
    SELECT * FROM counted
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY patient_id ORDER BY updated_at))
SELECT patient_id, (row_number() OVER in_order)::INTEGER AS version_no,
       province, confirmed_date, released_date, deceased_date, outcome,
       updated_at AS valid_from, lead(updated_at) OVER in_order AS valid_to
FROM changes WINDOW in_order AS (PARTITION BY patient_id ORDER BY updated_at)
"""
