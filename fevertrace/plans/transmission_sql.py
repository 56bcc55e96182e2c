"""DuckDB SQL equivalents of the ``transmission`` plans."""

from fevertrace.plans.shared_sql import CASES_CTE, month

_LINKS_CTE = """links AS (
    SELECT DISTINCT patient_id, infected_by FROM patient_info
    WHERE infected_by <> patient_id AND infected_by IN (SELECT patient_id FROM patient_info))"""

TRANSMISSION_CHAINS = f"""
WITH RECURSIVE {_LINKS_CTE},
patients AS (
    SELECT patient_id, min(links.infected_by) AS source_id
    FROM patient_info LEFT JOIN links USING (patient_id) WHERE patient_id NOTNULL GROUP BY 1),
chains(patient_id, root_id, generation) AS (
    SELECT patient_id, patient_id, 0 FROM patients WHERE source_id ISNULL
    UNION ALL
    SELECT patients.patient_id, root_id, generation + 1
    FROM chains JOIN patients ON patients.source_id = chains.patient_id)
SELECT * FROM patients LEFT JOIN chains USING (patient_id)
"""

OUTBREAK_CLUSTERS = f"""
WITH RECURSIVE {CASES_CTE}, {_LINKS_CTE},
edges(one, other) AS (FROM links UNION SELECT infected_by, patient_id FROM links),
reached(patient_id, origin) AS (
    SELECT one, one FROM edges GROUP BY one HAVING one < min(other)
    UNION
    SELECT other, origin FROM reached JOIN edges ON one = patient_id WHERE origin < other),
members AS (SELECT patient_id, min(origin) AS cluster_id FROM reached GROUP BY 1)
SELECT cluster_id, count(DISTINCT patient_id) AS n_patients,
       count(DISTINCT province) AS n_provinces, min(confirmed_date) AS first_date,
       max(confirmed_date) AS last_date
FROM members JOIN cases USING (patient_id) GROUP BY 1
"""

_SOURCES_CTE = "sources AS (SELECT patient_id, min(infected_by) AS source_id FROM links GROUP BY 1)"

OFFSPRING_DISTRIBUTION = f"""
WITH {_LINKS_CTE}, {_SOURCES_CTE}
SELECT n_infected, count(*) AS n_patients
FROM (SELECT count(sources.patient_id) AS n_infected
      FROM (SELECT DISTINCT patient_id AS source_id FROM patient_info WHERE patient_id NOTNULL)
      LEFT JOIN sources USING (source_id) GROUP BY source_id)
GROUP BY 1
"""

_INFECTIONS_CTE = f"""
WITH {CASES_CTE}, {_LINKS_CTE}, {_SOURCES_CTE},
firsts AS (
    SELECT patient_id, confirmed_date, province FROM cases WHERE confirmed_date NOTNULL
    QUALIFY 1 = row_number() OVER (PARTITION BY patient_id
                                   ORDER BY confirmed_date, province NULLS LAST)),
infections AS (
    SELECT * FROM sources JOIN firsts USING (patient_id)
    JOIN firsts AS origins(source_id, source_date, source_province) USING (source_id))
"""

SERIAL_INTERVALS = f"""
{_INFECTIONS_CTE}
SELECT {month("source_date")} AS year_month, count(*) AS n_infections,
       count(*) FILTER (confirmed_date < source_date) AS n_reversed,
       avg(confirmed_date - source_date) AS mean_days,
       stddev_samp(confirmed_date - source_date) AS sd_days
FROM infections GROUP BY 1
"""

TRANSMISSION_FLOWS = f"""
{_INFECTIONS_CTE}
SELECT source_province, province, count(*) AS n_infections, min(confirmed_date) AS first_date
FROM infections WHERE source_province NOTNULL AND province NOTNULL GROUP BY 1, 2
"""
