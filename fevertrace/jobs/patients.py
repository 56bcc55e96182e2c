"""Jobs that ingest CSV uploads of new and corrected cases and merge them by patient."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    isnotnull,
    isnull,
    lit,
    nullif,
    pmod,
    struct,
    when,
    xxhash64,
)

from fevertrace.functions.generators import evaluate_once
from fevertrace.functions.records import parse_csv_fields
from fevertrace.operators.history import build_state_history
from fevertrace.operators.joins import Lookup
from fevertrace.operators.missing import drop_incomplete_rows
from fevertrace.operators.ranking import get_max_row_per_key
from fevertrace.operators.reshape import (
    SHARD,
    repartition_into_shards,
    shard_by_key,
    union_by_name,
    union_with_labels,
)
from fevertrace.sources.folders import materialise, new_temp_path, publishing
from fevertrace.sources.tables import (
    ARRIVAL_TIME_COLUMN,
    PATIENTS,
    UPLOADS,
    DataLocation,
)
from fevertrace.sources.versioned import VersionedTable

HEADER_LINE = 1
LINE_ID = ("file_id", "line_no")
DETAILS = PATIENTS.exported[1:]
# A patient's current version is the maximum in this ordering. Stored reports have a null file_id
# and nulls sort first, so an upload takes precedence over a report with the same timestamp.
VERSION_ORDER = ("updated_at", *LINE_ID, *DETAILS)
STATE = ("province", "confirmed_date", "released_date", "deceased_date", "outcome")
HISTORY_COLUMNS = ("patient_id", "updated_at", *LINE_ID, *STATE)
BUCKET = "bucket"
MIN_BUCKETS, REPORTS_PER_BUCKET = 16, 10_000_000
# Registry rows are wide (full reports), so each task sorts fewer rows than the default.
REGISTER_SHARD_ROWS = 200_000
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Exceeds the maximum of 32 input files that Spark assigns to one task by default.
MAX_OPEN_FILES = 64


def parse_uploads(uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split uploads into well-formed rows with string fields and raw malformed lines.

    Headers and empty lines are dropped. Empty fields become null.
    """
    field_names = PATIENTS.exported
    lines = uploads.where((col("line_no") != HEADER_LINE) & (col("line_text") != ""))
    parsed = lines.withColumn(
        "fields", evaluate_once(parse_csv_fields(col("line_text"), len(field_names)))
    )
    columns = [
        nullif(parsed.fields[i], lit("")).alias(name)
        for i, name in enumerate(field_names)
    ]
    return (
        parsed.where(isnotnull("fields")).select(*LINE_ID, "uploaded_at", *columns),
        parsed.where(isnull("fields")).select(*LINE_ID, "line_text"),
    )


def ingest_uploads(uploads: DataFrame, output_dir: str) -> None:
    """Publish typed rows to ``cases`` and malformed lines to ``quarantine`` in a new directory."""
    well_formed, malformed = parse_uploads(uploads)
    with publishing(uploads.sparkSession, output_dir) as staging_dir:
        PATIENTS.parse(well_formed).write.parquet(f"{staging_dir}/cases")
        malformed.write.parquet(f"{staging_dir}/quarantine")


def patient_csv_ingest(
    spark: SparkSession, data_dir: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Ingest the uploads and return each line as ``ok`` (with typed fields) or ``malformed``."""
    path = output_dir or new_temp_path(spark, "patient-ingest")
    ingest_uploads(UPLOADS.raw(spark, data_dir), path)
    outputs = {
        "ok": spark.read.parquet(f"{path}/cases"),
        "malformed": spark.read.parquet(f"{path}/quarantine"),
    }
    return union_with_labels(outputs, "status").select(
        *LINE_ID, "status", *PATIENTS.exported
    )


def _with_bucket(rows: DataFrame, n_buckets: int) -> DataFrame:
    return rows.withColumn(
        BUCKET, pmod(xxhash64("patient_id"), lit(n_buckets)).cast("int")
    )


def _repartition_by_bucket(rows: DataFrame, n_buckets: int) -> DataFrame:
    """Partition rows to write few files per bucket, splitting large buckets across tasks."""
    bucketed = _with_bucket(rows, n_buckets)
    # Each shard already maps to a single bucket, so sharded input needs no rebalance.
    return (
        bucketed.drop(SHARD)
        if SHARD in rows.columns
        else bucketed.hint("rebalance", BUCKET)
    )


@contextmanager
def _concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily let each task keep one writer open per bucket, avoiding a sort before writing."""
    previous_value = spark.conf.get(OPEN_FILES_SETTING)
    spark.conf.set(OPEN_FILES_SETTING, MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_SETTING, previous_value)


def _compute_bucket_count(reports: DataFrame) -> int:
    return max(MIN_BUCKETS, reports.count() // REPORTS_PER_BUCKET)


def _uploads_to_versions(uploads: DataFrame) -> DataFrame:
    well_formed, _ = parse_uploads(uploads)
    return drop_incomplete_rows(well_formed, "patient_id").withColumnRenamed(
        "uploaded_at", "updated_at"
    )


def _reports_to_versions(reports: DataFrame) -> DataFrame:
    versions = drop_incomplete_rows(reports, "patient_id").withColumnRenamed(
        ARRIVAL_TIME_COLUMN, "updated_at"
    )
    return versions.withColumns(dict.fromkeys(LINE_ID, lit(None).cast("bigint")))


class PatientRegistry:
    """A stored table holding the latest version of each patient (SCD Type 1).

    A newer version replaces the entire row, including with nulls. Each row records its source
    upload line, so merges are idempotent. The table is bucketed by a hash of the patient id, and a
    merge rewrites only the affected buckets.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path, BUCKET)

    def load_reports(self, reports: DataFrame) -> None:
        """Initialise the registry from the stored case reports."""
        n_buckets = _compute_bucket_count(reports)
        versions = _reports_to_versions(reports).withColumn("was_reported", lit(True))
        regular_df, skewed_df = shard_by_key(
            versions, "patient_id", n_buckets, REGISTER_SHARD_ROWS
        )
        latest = get_max_row_per_key(regular_df, [SHARD, "patient_id"], VERSION_ORDER)
        current = _repartition_by_bucket(latest, n_buckets)
        if skewed_df is not None:
            latest = get_max_row_per_key(skewed_df, ["patient_id"], VERSION_ORDER)
            current = union_by_name(
                [current, _repartition_by_bucket(latest, n_buckets)]
            )
        with _concurrent_output_writers(self.table.spark):
            self.table.replace(current, n_buckets=n_buckets)

    def merge_uploads(self, uploads: DataFrame) -> None:
        """Upsert uploads, inserting new patients and updating those with a newer version."""
        n_buckets = self.table.manifest().properties["n_buckets"]
        versions = _uploads_to_versions(uploads).withColumn("was_reported", lit(False))
        changes = materialise(_with_bucket(_get_latest_versions(versions), n_buckets))
        changed_ids = Lookup(
            changes.select("patient_id"), ["patient_id"], is_stored=True
        )
        n_changes = changed_ids.summary.n_rows
        affected_buckets = [
            str(row[0]) for row in changes.select(BUCKET).distinct().collect()
        ]

        def apply_changes(target_df: DataFrame, n_target_rows: int) -> DataFrame:
            # Each side has one row per patient, so no hot key detection is needed.
            rows_per_bucket = (n_target_rows + n_changes) // max(
                len(affected_buckets), 1
            )
            n_shards = n_buckets * (rows_per_bucket // REGISTER_SHARD_ROWS + 1)
            sharded = repartition_into_shards(
                union_by_name([target_df, changes]), "patient_id", n_shards
            )
            return _repartition_by_bucket(
                _get_latest_versions(sharded, within=[SHARD]), n_buckets
            )

        def upsert(target_df: DataFrame) -> DataFrame:
            if not changed_ids.is_small:
                return apply_changes(target_df, target_df.count())
            # For a small upload, unmatched patients stay in their buckets without a shuffle.
            merged_df = apply_changes(changed_ids.attach(target_df, "semi"), n_changes)
            return union_by_name([changed_ids.attach(target_df, "anti"), merged_df])

        with _concurrent_output_writers(self.table.spark):
            self.table.update(upsert, affected_buckets)

    def read(self) -> DataFrame:
        """Return the current rows, with an ``action`` of ``inserted``, ``updated`` or ``kept``."""
        action = (
            when(~col("was_reported"), "inserted")
            .when(isnotnull("file_id"), "updated")
            .otherwise("kept")
        )
        return (
            self.table.read().withColumn("action", action).drop("was_reported", BUCKET)
        )


class PatientHistory:
    """The history of each patient's states with their validity periods (SCD Type 2).

    A backdated upload can split an existing period, and the subsequent state can only be recovered
    from the source versions, so those are stored too. A merge rewrites only the affected buckets.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.versions = VersionedTable(spark, f"{path}/versions", BUCKET)
        self.periods = VersionedTable(spark, f"{path}/periods", BUCKET)

    def load_reports(self, reports: DataFrame) -> None:
        """Initialise the history from the stored case reports."""
        n_buckets = _compute_bucket_count(reports)
        versions = _deduplicate_by_timestamp(
            _reports_to_versions(reports), VERSION_ORDER, n_buckets
        )
        self.versions.replace(versions, n_buckets=n_buckets)
        self._rebuild(None, n_buckets)

    def merge_uploads(self, uploads: DataFrame) -> None:
        """Merge uploads, including late-arriving ones.

        The merge is idempotent, so an interrupted run can be recovered by running it again.
        """
        n_buckets = self.versions.manifest().properties["n_buckets"]
        changes = _with_bucket(
            _uploads_to_versions(uploads).select(*HISTORY_COLUMNS), n_buckets
        )
        affected_buckets = self.versions.merge(
            changes,
            lambda versions: _deduplicate_by_timestamp(versions, LINE_ID, n_buckets),
        )
        self._rebuild(affected_buckets, n_buckets)

    def read(self, as_of: datetime | None = None) -> DataFrame:
        """Return all validity periods, or a point-in-time snapshot if ``as_of`` is given."""
        periods = self.periods.read().drop(BUCKET)
        if as_of is None:
            return periods
        as_of_ts = lit(as_of.isoformat()).cast("timestamp_ntz")
        not_expired = isnull("valid_to") | (as_of_ts < col("valid_to"))
        return periods.where((col("valid_from") <= as_of_ts) & not_expired)

    def _rebuild(self, buckets: list[str] | None, n_buckets: int) -> None:
        versions = self.versions.read(buckets)
        periods = build_state_history(
            versions, "patient_id", "updated_at", STATE, n_buckets
        )
        self.periods.replace(_sort_for_storage(periods, n_buckets), buckets)


def _deduplicate_by_timestamp(
    versions: DataFrame, order_by: Sequence[str], n_buckets: int
) -> DataFrame:
    keys = ["patient_id", "updated_at"]
    regular_df, skewed_df = shard_by_key(versions, "patient_id", n_buckets)
    deduped_df = get_max_row_per_key(regular_df, [SHARD, *keys], order_by)
    if skewed_df is not None:
        deduped_df = union_by_name(
            [deduped_df, get_max_row_per_key(skewed_df, keys, order_by)]
        )
    return _sort_for_storage(deduped_df.select(*HISTORY_COLUMNS), n_buckets)


def _sort_for_storage(sharded: DataFrame, n_buckets: int) -> DataFrame:
    """Sort each partition by bucket and state for better file and shuffle compression."""
    return _with_bucket(sharded, n_buckets).sortWithinPartitions(BUCKET, *STATE)


def _get_latest_versions(versions: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    return (
        drop_incomplete_rows(versions, "patient_id")
        .groupBy("patient_id", *within)
        .agg(
            F.max(struct(*VERSION_ORDER)).alias("current"),
            bool_or("was_reported").alias("was_reported"),
        )
        .select("patient_id", "current.*", "was_reported", *within)
    )


def patient_upsert(
    spark: SparkSession, data_dir: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Build the registry from the reports, upsert the uploads and return each patient's status."""
    registry = PatientRegistry(
        spark, output_dir or new_temp_path(spark, "patient-register")
    )
    registry.load_reports(PATIENTS.raw(spark, data_dir))
    registry.merge_uploads(UPLOADS.raw(spark, data_dir))
    return registry.read().select("patient_id", *STATE, "updated_at", "action")


def patient_history(
    spark: SparkSession, data_dir: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Build the history from the reports, merge the uploads and return each patient's states."""
    history = PatientHistory(
        spark, output_dir or new_temp_path(spark, "patient-history")
    )
    history.load_reports(PATIENTS.raw(spark, data_dir))
    history.merge_uploads(UPLOADS.raw(spark, data_dir))
    return history.read()
