"""Transmission graph analysis. Ids match as exact strings; unknown ids and self-links are ignored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnull,
    lit,
    stddev_samp,
    when,
)

from fevertrace.functions.dates import year_month
from fevertrace.functions.generators import explode_records
from fevertrace.operators.graph import connected_components, find_roots
from fevertrace.operators.joins import Lookup
from fevertrace.operators.missing import drop_incomplete_rows
from fevertrace.operators.ranking import top_k
from fevertrace.operators.reshape import union_by_name
from fevertrace.sources.folders import leaves_only_result, materialise
from fevertrace.sources.tables import PATIENTS, DataLocation

LINK_COLUMNS = ("patient_id", "infected_by")


def get_referenced_ids(reports: DataFrame) -> DataFrame:
    """Return each distinct patient or source ``id``, with an ``is_patient`` flag."""
    id_records = [
        {"id": col(name), "is_patient": name == "patient_id"} for name in LINK_COLUMNS
    ]
    references = reports.select(explode_records(id_records)).dropna()
    return materialise(
        references.groupBy("id").agg(bool_or("is_patient").alias("is_patient"))
    )


def get_valid_links(reports: DataFrame, ids: DataFrame) -> DataFrame:
    """Return a ``node, parent`` link for each report whose source is another known patient."""
    # There are far fewer unknown ids than patients, so an anti join keeps the lookup side small.
    unknown_ids = ids.where(~col("is_patient")).select(col("id").alias("parent"))
    links = (
        reports.select(*LINK_COLUMNS)
        .toDF("node", "parent")
        .where(col("node") != col("parent"))
    )
    valid_links = Lookup(unknown_ids, ["parent"], is_stored=True).attach(links, "anti")
    return valid_links.select("node", "parent")


def deduplicate_links(reports: DataFrame, ids: DataFrame) -> DataFrame:
    """Deduplicate the valid links by patient, keeping the smallest source id."""
    return (
        get_valid_links(reports, ids)
        .groupBy("node")
        .agg(F.min("parent").alias("parent"))
    )


@leaves_only_result
def transmission_chains(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return each patient's source, root case and generation (distance from the root).

    If a patient has several sources, the smallest id is used. A patient with none is their own root.
    Root and generation are null if the chain of sources leads into a cycle.
    """
    reports = PATIENTS.raw(spark, data_dir, *LINK_COLUMNS)
    ids = get_referenced_ids(reports)
    patients = ids.where("is_patient").select(col("id").alias("patient_id"))
    chains = find_roots(deduplicate_links(reports, ids)).withColumnRenamed(
        "node", "patient_id"
    )
    is_root = isnull("parent")
    return patients.join(chains, "patient_id", "left").select(
        "patient_id",
        col("parent").alias("source_id"),
        when(is_root, col("patient_id")).otherwise(col("root")).alias("root_id"),
        when(is_root, 0).otherwise(col("depth")).cast("int").alias("generation"),
    )


@leaves_only_result
def outbreak_clusters(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return the size, province count and date range of each connected component of patients.

    The smallest patient id in a component is its ``cluster_id``.
    """
    reports = PATIENTS.raw(spark, data_dir, *LINK_COLUMNS)
    components = connected_components(
        get_valid_links(reports, get_referenced_ids(reports))
    )
    members = Lookup(components.toDF("patient_id", "cluster_id"), ["patient_id"])
    cases = PATIENTS.typed(spark, data_dir, "patient_id", "province", "confirmed_date")
    # Member rows count each patient exactly once; report rows supply the provinces and dates.
    combined = union_by_name([members.table, members.attach(cases).drop("patient_id")])
    return combined.groupBy("cluster_id").agg(
        count("patient_id").alias("n_patients"),
        count_distinct("province").alias("n_provinces"),
        F.min("confirmed_date").alias("first_date"),
        F.max("confirmed_date").alias("last_date"),
    )


def offspring_distribution(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Count patients by the number of people they infected, including zero.

    A long tail shows that a few patients cause much of the spread.
    """
    reports = PATIENTS.raw(spark, data_dir, *LINK_COLUMNS)
    ids = get_referenced_ids(reports)
    patients = ids.where("is_patient").select("id", lit(0).alias("infections"))
    infections = deduplicate_links(reports, ids).select("parent", lit(1))
    return (
        patients.union(infections)
        .groupBy("id")
        .agg(F.sum("infections").alias("n_infected"))
        .groupBy("n_infected")
        .agg(count("*").alias("n_patients"))
    )


def _load_infection_pairs(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Load patient-source pairs with the date and province of each side's first confirmation."""
    reports = PATIENTS.raw(spark, data_dir, *LINK_COLUMNS)
    cases = PATIENTS.typed(spark, data_dir, "patient_id", "confirmed_date", "province")
    valid_cases = drop_incomplete_rows(cases, "patient_id", "confirmed_date")
    order_by = ["confirmed_date", asc_nulls_last("province")]
    first_reports = materialise(
        top_k(valid_cases, order_by, 1, by=["patient_id"]).drop("place")
    )
    links = materialise(deduplicate_links(reports, get_referenced_ids(reports)))
    infected = links.join(first_reports.withColumnRenamed("patient_id", "node"), "node")
    sources = first_reports.toDF("parent", "source_date", "source_province")
    return Lookup(sources, ["parent"], is_stored=True).attach(infected, same_keys=links)


def serial_intervals(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Summarise the days from a source's confirmation to the infected patient's, by source month.

    Shorter intervals mean faster spread or faster tracing. If the source was confirmed later, the
    interval is negative and is counted in ``n_reversed``.
    """
    interval_days = datediff("confirmed_date", "source_date")
    return (
        _load_infection_pairs(spark, data_dir)
        .groupBy(year_month(col("source_date")).alias("year_month"))
        .agg(
            count("*").alias("n_infections"),
            count_if(interval_days < 0).alias("n_reversed"),
            avg(interval_days).alias("mean_days"),
            stddev_samp(interval_days).alias("sd_days"),
        )
    )


def transmission_flows(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Count infections between and within provinces, with the earliest date for each pair."""
    return (
        _load_infection_pairs(spark, data_dir)
        .dropna(subset=["source_province", "province"])
        .groupBy("source_province", "province")
        .agg(
            count("*").alias("n_infections"),
            F.min("confirmed_date").alias("first_date"),
        )
    )
