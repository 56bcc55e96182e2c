"""DuckDB SQL equivalents of the ``reports`` jobs."""

from fevertrace.plans.studies_sql import (
    AREA_MONTH_CORR,
    DAILY_COUNT_CORR,
    DAILY_MEAN_CORR,
    SEARCH_WEATHER_CORR,
)
from fevertrace.plans.surveillance_sql import WEEKLY_BULLETIN

MAPPED_CSV_STUDY = SEARCH_WEATHER_CORR
TYPED_STORE_BULLETIN = WEEKLY_BULLETIN

OUTBREAK_STUDY_REPORT = f"""
SELECT 'search_temperature' AS study, * FROM ({DAILY_MEAN_CORR})
UNION ALL SELECT 'search_cases', * FROM ({DAILY_COUNT_CORR})
UNION ALL SELECT 'cases_temperature', * FROM ({AREA_MONTH_CORR})
"""
