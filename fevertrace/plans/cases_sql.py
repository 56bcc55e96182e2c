"""DuckDB SQL equivalents of the queries in ``cases``."""

from fevertrace.plans.shared_sql import CASE_END_DATE, CASES_CTE, READINGS_CTE

EPIDEMIC_CURVE = f"""
WITH {CASES_CTE},
counts AS (SELECT province, confirmed_date, count(*) AS n FROM cases
           WHERE province NOTNULL AND confirmed_date NOTNULL GROUP BY 1, 2),
calendar AS (
    SELECT province, first_day + unnest(range(last_day - first_day + 1))::INTEGER AS confirmed_date
    FROM (SELECT province, min(confirmed_date) AS first_day, max(confirmed_date) AS last_day
          FROM counts GROUP BY 1))
SELECT province, confirmed_date, coalesce(n, 0) AS n_cases,
       (sum(n) OVER (PARTITION BY province ORDER BY confirmed_date))::BIGINT AS total_cases,
       sum(coalesce(n, 0)) OVER (PARTITION BY province ORDER BY confirmed_date ROWS 6 PRECEDING) / 7
           AS mean_7d
FROM calendar LEFT JOIN counts USING (province, confirmed_date)
"""

CASE_WEATHER_EXPOSURE = f"""
WITH {CASES_CTE}, {READINGS_CTE},
exposures AS (
    SELECT province, confirmed_date, count(avg_temp) AS n, avg(avg_temp) AS mean_temp
    FROM (SELECT DISTINCT province, confirmed_date FROM cases) JOIN readings USING (province)
    WHERE confirmed_date - weather_date BETWEEN 1 AND 14 GROUP BY 1, 2)
SELECT patient_id, province, confirmed_date, coalesce(n, 0) AS n_readings, mean_temp
FROM cases LEFT JOIN exposures USING (province, confirmed_date)
"""

CASE_DURATION_STATS = f"""
WITH {CASES_CTE},
durations AS (
    SELECT province, unnest(['to_confirmation', 'to_release', 'to_death']) AS stage,
           unnest([confirmed_date - symptom_onset_date, released_date - confirmed_date,
                   deceased_date - confirmed_date])::INTEGER AS n_days
    FROM cases)
SELECT province, stage, count(*) AS n, avg(n_days) AS mean_days,
       list(n_days ORDER BY n_days)[(count(*) + 1) // 2] AS median_days, max(n_days) AS max_days
FROM durations WHERE n_days >= 0 GROUP BY 1, 2
"""

CASE_OUTCOME_CURVE = f"""
WITH {CASES_CTE},
versions AS (
    SELECT *, {CASE_END_DATE} AS ended,
           CASE WHEN ended = deceased_date THEN 'deceased' WHEN ended NOTNULL THEN 'released'
                WHEN outcome IN ('released', 'deceased') THEN outcome END AS ending
    FROM cases WHERE patient_id NOTNULL AND confirmed_date NOTNULL),
patients AS (
    SELECT *, ended ISNULL AND ending NOTNULL AS untimed FROM versions
    QUALIFY 1 = row_number() OVER (PARTITION BY patient_id ORDER BY reported_at DESC,
        confirmed_date DESC, ended DESC NULLS LAST, ending DESC NULLS LAST, age DESC NULLS LAST)),
watched AS (
    SELECT age, untimed, CASE WHEN ended <= DATE '2020-06-30' THEN ending END AS seen,
           if(untimed, 0, least(ended, DATE '2020-06-30') - confirmed_date)::INTEGER AS length,
           if(untimed, 0, 1 / avg(if(untimed, 0, 1)) OVER (PARTITION BY age, ending)) AS w
    FROM patients
    WHERE regexp_full_match(age, '([1-9]|10)?0s') AND confirmed_date <= DATE '2020-06-30'),
days AS (
    SELECT age, n_days, count(*) FILTER (NOT untimed) AS n_open,
           count(*) FILTER (length = n_days AND seen = 'released') AS n_released,
           count(*) FILTER (length = n_days AND seen = 'deceased') AS n_deceased,
           coalesce(sum(w) FILTER (length = n_days AND seen = 'released') / sum(w), 0) AS releases,
           coalesce(sum(w) FILTER (length = n_days AND seen = 'deceased') / sum(w), 0) AS deaths
    FROM (SELECT DISTINCT age, length AS n_days FROM watched) JOIN watched USING (age)
    WHERE length >= n_days GROUP BY 1, 2),
weighted AS (
    SELECT *, coalesce(product(1 - releases - deaths) OVER earlier, 1) AS still_open
    FROM days WINDOW earlier AS (PARTITION BY age ORDER BY n_days
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT age, n_days, n_open, n_released, n_deceased,
       sum(still_open * releases) OVER so_far AS share_released,
       sum(still_open * deaths) OVER so_far AS share_deceased, n_untimed
FROM weighted
JOIN (SELECT age, count(*) FILTER (untimed) AS n_untimed FROM watched GROUP BY 1) USING (age)
WINDOW so_far AS (PARTITION BY age ORDER BY n_days)
"""

REPORTING_DELAYS = f"""
WITH {CASES_CTE},
delays AS (
    SELECT province, (reported_at::DATE - confirmed_date)::INTEGER AS n_days,
           cume_dist() OVER (PARTITION BY province ORDER BY n_days) AS share_arrived
    FROM cases WHERE province NOTNULL AND confirmed_date NOTNULL)
SELECT province, n_days, count(*) AS n_reports, share_arrived FROM delays GROUP BY ALL
"""
