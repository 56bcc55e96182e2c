"""Test that streaming jobs match batch results regardless of batching, crashes and restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fevertrace.sources.tables import BOOK_LINES, PATIENTS, SEARCHES, STOPWORDS, WEATHER
from fevertrace.sources.versioned import VersionedTable
from fevertrace.streaming import backfills, backfills_sql, monitors, replay
from fevertrace.streaming.replay import StreamReplay, run_available_now
from tests.support import assert_matches_sql


class CrashRecoveryHarness:
    """Feed input tables to a streaming job in two halves, simulating a crash in between."""

    def __init__(self, spark, data_dir, work_dir):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = work_dir
        self.output = f"{work_dir}/output"

    def run(self, job, *tables):
        self.deliver(tables[0], half=1)
        run_available_now(job(*map(self.stream, tables), self.output))
        self.forget_that_the_batch_finished()
        self.deliver(tables[0], half=0)
        for table in tables[1:]:
            self.deliver(table, half=0)
            self.deliver(table, half=1)
        run_available_now(job(*map(self.stream, tables), self.output))

    def inbox(self, table):
        (self.folder / table.name).mkdir(exist_ok=True)
        return self.folder / table.name

    def deliver(self, table, half):
        arrow_table = pq.read_table(table.path(self.data_dir))
        pq.write_table(arrow_table[half::2], self.inbox(table) / f"{half}.parquet")

    def stream(self, table):
        return self.spark.readStream.schema(table.schema).parquet(
            str(self.inbox(table))
        )

    def forget_that_the_batch_finished(self):
        """Delete the commit log to simulate a crash after the sink write, so the batch reruns."""
        commit_files = list(self.folder.glob("output/_checkpoint/commits/*"))
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()

    def assert_result(self, sql, read_output):
        assert_matches_sql(read_output(self.spark, self.output), sql, self.data_dir)


def without_month(spark, path):
    return VersionedTable(spark, path).read().drop("year_month")


@pytest.fixture
def rehearsal(spark, folders, tmp_path):
    return CrashRecoveryHarness(spark, folders["awkward"], tmp_path)


def test_word_counts_recover_from_crash(spark, rehearsal):
    stop_words_df = STOPWORDS.raw(spark, rehearsal.data_dir)
    rehearsal.run(
        lambda lines, path: monitors.track_word_counts(lines, stop_words_df, path),
        BOOK_LINES,
    )
    rehearsal.assert_result(backfills_sql.STREAM_WORD_COUNTS, monitors.read_word_counts)


def test_daily_cases_recover_from_crash(rehearsal):
    rehearsal.run(monitors.track_daily_cases, PATIENTS)
    rehearsal.assert_result(backfills_sql.STREAM_DAILY_CASE_COUNTS, without_month)


def test_latest_weather_recovers_from_crash(rehearsal):
    rehearsal.run(monitors.track_latest_weather, WEATHER)
    rehearsal.assert_result(
        backfills_sql.STREAM_LATEST_WEATHER, monitors.read_latest_weather
    )


def test_monthly_correlations_recover_from_crash(rehearsal):
    rehearsal.run(monitors.track_monthly_correlations, SEARCHES)
    rehearsal.assert_result(
        backfills_sql.STREAM_MONTHLY_CORR, monitors.read_monthly_correlations
    )


def test_alerts_are_emitted_exactly_once_across_crash(rehearsal):
    rehearsal.run(monitors.raise_search_alerts, SEARCHES)
    rehearsal.assert_result(
        backfills_sql.STREAM_SEARCH_ALERTS, monitors.read_search_alerts
    )
    assert not (rehearsal.folder / "output/_checkpoint/state").exists()


def test_searches_join_weather_arriving_after_crash(rehearsal):
    rehearsal.run(monitors.track_search_weather, SEARCHES, WEATHER)
    rehearsal.assert_result(
        backfills_sql.STREAM_SEARCH_WEATHER_JOIN, monitors.read_search_weather
    )


def test_interrupted_backfill_resumes_from_failed_batch(
    spark, folders, tmp_path, monkeypatch
):
    original_merge = VersionedTable.merge
    attempted_batches = []

    def flaky_merge(table, changes, combine, batch):
        attempted_batches.append(batch)
        assert len(attempted_batches) != 2, "power cut"
        original_merge(table, changes, combine, batch)

    monkeypatch.setattr(VersionedTable, "merge", flaky_merge)
    with pytest.raises(StreamingQueryException, match="power cut"):
        backfills.stream_word_counts(spark, folders["awkward"], str(tmp_path))
    counts_df = backfills.stream_word_counts(spark, folders["awkward"], str(tmp_path))
    assert attempted_batches == [0, 1, 1, 2]
    assert_matches_sql(counts_df, backfills_sql.STREAM_WORD_COUNTS, folders["awkward"])


@pytest.mark.parametrize("n_files", [1, 6])
def test_replay_delivers_all_rows_in_multiple_batches(
    spark, folders, tmp_path, n_files
):
    source_df = WEATHER.raw(spark, folders["awkward"])
    source_df.repartition(n_files).write.parquet(WEATHER.path(str(tmp_path)))
    batch_sizes = []
    stream = StreamReplay(spark, str(tmp_path)).stream(WEATHER)
    run_available_now(
        stream.writeStream.foreachBatch(
            lambda batch_df, _: batch_sizes.append(batch_df.count())
        )
    )
    assert len(batch_sizes) == 3
    assert sum(batch_sizes) == source_df.count()


def test_large_replay_limits_batch_size(spark, folders, tmp_path, monkeypatch):
    monkeypatch.setattr(replay, "MAX_BATCH_BYTES", 100)
    WEATHER.raw(spark, folders["awkward"]).repartition(6).write.parquet(
        WEATHER.path(str(tmp_path))
    )
    batch_ids = []
    stream = StreamReplay(spark, str(tmp_path)).stream(WEATHER)
    run_available_now(
        stream.writeStream.foreachBatch(lambda _, batch_id: batch_ids.append(batch_id))
    )
    assert len(batch_ids) == 6


@pytest.mark.parametrize("table", [BOOK_LINES, WEATHER], ids=lambda table: table.name)
def test_single_late_row_does_not_rewrite_existing_files(
    spark, folders, tmp_path, table
):
    harness = CrashRecoveryHarness(spark, folders["sample"], tmp_path)

    def run_and_list_files():
        stream = harness.stream(table)
        stop_words_df = STOPWORDS.raw(spark, folders["sample"])
        if table is WEATHER:
            run_available_now(monitors.track_latest_weather(stream, harness.output))
        else:
            run_available_now(
                monitors.track_word_counts(stream, stop_words_df, harness.output)
            )
        return set(tmp_path.glob("output/**/part-*"))

    harness.deliver(table, half=0)
    before = run_and_list_files()
    late_row = pq.read_table(table.path(folders["sample"]))[:1]
    pq.write_table(late_row, harness.inbox(table) / "late.parquet")
    after = run_and_list_files()
    assert before < after and len(after - before) == 1
