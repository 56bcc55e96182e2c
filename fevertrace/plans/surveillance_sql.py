"""DuckDB SQL equivalents of the ``surveillance`` plans."""

from fevertrace.plans.shared_sql import (
    CASE_END_DATE,
    CASES_CTE,
    OUTBREAK_START,
    READINGS_CTE,
    SEARCHES_CTE,
    TERM_NAMES,
    VOLUMES_CTE,
)

_HAS_REQUIRED_COLUMNS = (
    "patient_id NOTNULL AND province NOTNULL AND confirmed_date NOTNULL"
)


def _week_start(date_expr: str) -> str:
    return f"({date_expr} - (isodow({date_expr}) - 1)::INTEGER)"


def _qualify_latest_report(*tiebreakers: str) -> str:
    order_by = ", ".join(
        f"{name} DESC NULLS LAST" for name in ("reported_at", *tiebreakers)
    )
    return (
        f"QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY {order_by}) = 1"
    )


ACTIVE_CASE_CENSUS = f"""
WITH {CASES_CTE},
patients AS (
    SELECT *, coalesce(outcome IN ('released', 'deceased'), false) AND ended ISNULL AS is_untimed
    FROM (SELECT *, {CASE_END_DATE} AS ended FROM cases WHERE {_HAS_REQUIRED_COLUMNS})
    {_qualify_latest_report("confirmed_date", "ended", "province", "outcome")}),
calendar AS (
    SELECT province, first_day + unnest(range(last_day - first_day + 1))::INTEGER AS census_date
    FROM (SELECT province, min(confirmed_date) AS first_day FROM patients GROUP BY 1),
         (SELECT max(confirmed_date) AS last_day FROM patients))
SELECT province, census_date,
       count(*) FILTER (NOT is_untimed AND (ended ISNULL OR census_date < ended)) AS n_active,
       count(*) FILTER (is_untimed) AS n_untimed
FROM calendar JOIN patients USING (province) WHERE confirmed_date <= census_date GROUP BY 1, 2
"""

REPRODUCTION_NUMBER = f"""
WITH {CASES_CTE},
patients AS (
    SELECT *, {_week_start("confirmed_date")} AS week_start FROM cases WHERE {_HAS_REQUIRED_COLUMNS}
    {_qualify_latest_report("confirmed_date", "province", "infected_by")}),
shares AS (
    SELECT (p.confirmed_date - s.confirmed_date)::INTEGER AS k,
           count(*) / sum(count(*)) OVER () AS w
    FROM patients p JOIN patients s ON p.infected_by = s.patient_id WHERE k > 0 GROUP BY 1),
pressures AS (
    SELECT province, {_week_start("(confirmed_date + k)")} AS week_start, sum(w) AS total
    FROM patients, shares
    WHERE confirmed_date + k <= (SELECT max(confirmed_date) FROM patients) GROUP BY 1, 2),
counts AS (SELECT province, week_start, count(*) AS n FROM patients GROUP BY 1, 2),
weeks AS (
    SELECT province, first_week + unnest(range(0, last_week - first_week + 1, 7))::INTEGER
        AS week_start
    FROM (SELECT province, min(week_start) AS first_week, max(week_start) AS last_week
          FROM patients GROUP BY 1))
SELECT province, week_start, coalesce(n, 0) AS n_cases, coalesce(total, 0) AS pressure,
       n_cases / total AS reproduction
FROM weeks LEFT JOIN counts USING (province, week_start)
LEFT JOIN pressures USING (province, week_start)
"""

SEARCH_WARNING_BACKTEST = f"""
WITH {CASES_CTE}, {SEARCHES_CTE}, {VOLUMES_CTE},
daily AS (SELECT province, confirmed_date, count(*) AS n FROM cases
          WHERE confirmed_date NOTNULL GROUP BY 1, 2),
scores AS (
    SELECT term, province, search_date, max(volume) AS score FROM volumes
    WHERE volume NOTNULL
      AND search_date BETWEEN {OUTBREAK_START} AND (SELECT max(confirmed_date) - 7 FROM cases)
    GROUP BY 1, 2, 3),
observations AS (
    SELECT term, score,
           sum(if(confirmed_date - search_date BETWEEN 1 AND 7, n, 0))
               > 2 * sum(if(search_date - confirmed_date BETWEEN 0 AND 6, n, 0)) AS is_surge
    FROM scores JOIN daily USING (province) GROUP BY term, province, search_date, score),
contests AS (
    SELECT term, avg((sign(surge.score - calm.score) + 1) / 2) AS auc
    FROM observations surge JOIN observations calm USING (term)
    WHERE surge.is_surge AND NOT calm.is_surge GROUP BY 1)
SELECT term, count(score) AS n_observations, count(*) FILTER (is_surge) AS n_surges,
       count(*) FILTER (score >= 1) AS n_warnings,
       count(*) FILTER (is_surge AND score >= 1) AS n_hits, any_value(auc) AS auc
FROM (SELECT unnest({list(TERM_NAMES)}) AS term)
LEFT JOIN observations USING (term) LEFT JOIN contests USING (term) GROUP BY 1
"""

EXCESS_SEARCHES = f"""
WITH {SEARCHES_CTE}, {VOLUMES_CTE},
placed AS (SELECT *, week(search_date) AS week_no FROM volumes
           WHERE province NOTNULL AND city NOTNULL AND volume NOTNULL),
outbreak AS (
    SELECT province, city, term, week_no, {_week_start("search_date")} AS week_start,
           avg(volume) AS observed
    FROM placed WHERE search_date >= {OUTBREAK_START} GROUP BY ALL),
baselines AS (
    SELECT province, city, term, week_no, count(*) AS n, avg(volume) AS expected,
           CASE WHEN count(DISTINCT volume) > 1 THEN stddev_samp(volume) END AS spread
    FROM placed WHERE isoyear(search_date) < 2020 GROUP BY ALL)
SELECT province, city, term, week_start, observed, coalesce(n, 0) AS n_baseline, expected,
       (observed - expected) / spread AS excess_z
FROM outbreak LEFT JOIN baselines USING (province, city, term, week_no)
"""

WEEKLY_BULLETIN = f"""
WITH {CASES_CTE}, {READINGS_CTE}, {SEARCHES_CTE},
dated AS (
    SELECT province, unnest([confirmed_date, released_date, deceased_date]) AS happened,
           unnest(['confirmed', 'released', 'deceased']) AS event FROM cases
    UNION ALL BY NAME SELECT province, weather_date AS happened, avg_temp FROM readings
    UNION ALL BY NAME SELECT province, search_date AS happened, coronavirus FROM searches),
weeks AS (
    SELECT province, {_week_start("happened")} AS week_start,
           count(*) FILTER (event = 'confirmed') AS n_confirmed,
           count(*) FILTER (event = 'released') AS n_released,
           count(*) FILTER (event = 'deceased') AS n_deceased,
           avg(avg_temp) AS mean_temp, avg(coronavirus) AS mean_search
    FROM dated WHERE province NOTNULL AND happened >= {OUTBREAK_START}
    GROUP BY 1, 2 HAVING count(event) > 0)
SELECT this.* EXCLUDE (mean_temp, mean_search),
       this.n_confirmed / nullif(earlier.n_confirmed, 0) AS growth, this.mean_temp, this.mean_search
FROM weeks this
LEFT JOIN weeks earlier ON earlier.province = this.province
    AND earlier.week_start = this.week_start - 7
"""
