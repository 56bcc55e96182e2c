"""Test file I/O, folder utilities and versioned tables. The edge-case text is synthetic."""

from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, spark_partition_id

from fevertrace.sources import files, folders, versioned
from fevertrace.sources.versioned import VersionedTable
from tests.awkward import EDGE_CASE_TEXT
from tests.support import create_arrow_table, assert_rows, create_df


def test_create_dataframe_infers_schema_from_values(spark):
    df = files.create_dataframe(
        spark, [("Ann", 1, 8.5), ("Bo", 2, None)], ["name", "id", "rating"]
    )
    assert df.dtypes == [("name", "string"), ("id", "bigint"), ("rating", "double")]
    assert_rows(df, [("Ann", 1, 8.5), ("Bo", 2, None)])


@pytest.mark.parametrize("write", [files.write_csv, files.write_single_csv])
def test_csv_round_trip_preserves_values(spark, tmp_path, write):
    values = [
        *EDGE_CASE_TEXT,
        "\r",
        "\x00",
        "\t",
        '""',
        '\\"',
        "a",
        "b",
        files.BYTE_ORDER_MARK,
    ]
    rows = [(a, b) for a in values for b in values]
    write(create_df(spark, "a string, b string", rows), f"{tmp_path}/out")
    assert_rows(files.read_csv(spark, f"{tmp_path}/out"), rows)


def test_single_csv_writes_one_file_with_header(spark, tmp_path):
    files.write_single_csv(spark.range(0, 100, 1, 8), f"{tmp_path}/out")
    (part_file,) = (tmp_path / "out").glob("part-*")
    header, *lines = part_file.read_text().splitlines()
    assert (header, sorted(map(int, lines))) == ("id", list(range(100)))


def test_single_csv_is_written_and_read_in_bounded_sections(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "RECORDS_PER_SECTION", 40)
    values = [
        files.BYTE_ORDER_MARK,
        *EDGE_CASE_TEXT,
        None,
        "",
        "\r",
        "\r\n",
        '"\n"',
        "\x00",
        '\\"',
    ]
    rows = [(a, b) for a in values for b in values]
    df = create_df(spark, "a string, b string", rows)
    sections = files.write_single_csv(df, f"file://{tmp_path}/a b")
    assert {path.name for path in tmp_path.rglob("*")} == {
        "a b",
        "_SUCCESS",
        files.SINGLE_FILE,
    }
    actual = files.read_csv_sections(spark, f"{tmp_path}/a b", sections)
    assert actual.dtypes == df.dtypes
    assert_rows(actual, rows)
    assert all(
        n <= 40 for _, n in actual.groupBy(spark_partition_id()).count().collect()
    )


def test_single_csv_is_not_published_if_writes_are_lost(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("pyspark.RDD.foreach", lambda *_: None)
    with pytest.raises(OSError, match="several tasks"):
        files.write_single_csv(spark.range(9), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("n_rows", [0, 100])
def test_single_csv_works_without_mounted_file_system(
    spark, tmp_path, monkeypatch, n_rows
):
    monkeypatch.setattr(files, "mounted_path", lambda *_: None)
    assert (
        files.write_single_csv(spark.range(0, n_rows, 1, 8), f"{tmp_path}/out") is None
    )
    (part_file,) = (tmp_path / "out").glob("part-*")
    header, *lines = part_file.read_text().splitlines()
    assert (header, sorted(map(int, lines))) == ("id", list(range(n_rows)))


def test_read_csv_returns_strings_unless_schema_is_given(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(b"day,n\r\n2020-03-04,7\r\n")
    assert_rows(files.read_csv(spark, str(tmp_path)), [("2020-03-04", "7")])
    assert_rows(
        files.read_csv(spark, str(tmp_path), "day date, n int"), [(date(2020, 3, 4), 7)]
    )


def test_overwritten_parquet_file_is_read_with_new_schema(spark, tmp_path):
    for name in ("old", "newer"):
        pq.write_table(
            create_arrow_table(f"{name} int", [(1,)]), tmp_path / "one.parquet"
        )
        assert files.read_parquet(spark, f"{tmp_path}/one.parquet").columns == [name]


def test_text_round_trip_preserves_blank_lines_and_leading_bom(spark, tmp_path):
    lines = [(files.BYTE_ORDER_MARK + "ka",)] * 20 + [("",), ("  in ",)]
    files.write_lines(create_df(spark, "line string", lines), "line", f"{tmp_path}/out")
    assert_rows(files.read_lines(spark, f"{tmp_path}/out"), lines)


@pytest.mark.parametrize(
    "write", [files.write_csv, files.write_single_csv, files.store_parquet]
)
def test_writers_reject_existing_folder(spark, tmp_path, write):
    (tmp_path / "precious").touch()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write(spark.range(3), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["precious"]


def create_stub_session(master, conf):
    """Return a stub SparkSession for the given master, with no checkpoint directory set."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_configured_checkpoint_dir():
    session = create_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert folders.get_shared_folder(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(create_stub_session("yarn", {}))


def test_scratch_folder_is_deleted_on_error(spark):
    with pytest.raises(KeyError), folders.scratch_folder(spark, "trial") as scratch_dir:
        folders.write_text_file(spark, f"{scratch_dir}/note", "é")
        assert folders.read_text_file(spark, f"{scratch_dir}/note") == "é"
        raise KeyError
    assert scratch_dir.startswith(folders.get_shared_folder(spark))
    assert not folders.exists(spark, scratch_dir)


def test_intermediate_files_are_cleaned_up_on_success_and_error(spark):
    @folders.leaves_only_result
    def get_lower_half(n):
        df, metrics = folders.materialise_with_metrics(
            spark.range(n), F.max("id").alias("last")
        )
        return df.where(col("id") < metrics.last / 2)

    def list_shared_folder():
        return set(folders.list_folder(spark, folders.get_shared_folder(spark)))

    before = list_shared_folder()
    with pytest.raises(TypeError):
        get_lower_half(0)
    assert_rows(get_lower_half(5), [(0,), (1,)])
    assert len(list_shared_folder() - before) == 1


def counts(spark, *rows):
    return create_df(spark, "month string, n bigint", rows)


def add_up(rows):
    return rows.groupBy("month").agg(F.sum("n").alias("n"))


@pytest.fixture
def table(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), partition_by="month")
    versioned_table.replace(counts(spark, ("01", 1), ("a/b c", 2)))
    return versioned_table


def list_data_files(folder):
    return set(folder.glob("**/part-*"))


def read_as_plain_parquet(table):
    return table.spark.read.parquet(table.path).select("month", "n")


def test_merge_rewrites_only_affected_partitions(spark, table, tmp_path):
    before = list_data_files(tmp_path)
    assert table.merge(counts(spark, ("a/b c", 5)), add_up) == ["a/b c"]
    assert {file.parent.name for file in before & list_data_files(tmp_path)} == {
        "month=01"
    }
    assert_rows(table.read(), [("01", 1), ("a/b c", 7)])
    assert_rows(read_as_plain_parquet(table), [("01", 1), ("a/b c", 7)])
    assert_rows(table.read(["01"]), [("01", 1)])


def test_merge_is_idempotent_per_batch_id(spark, table):
    for batch_id in (0, 0, 1, 0):
        table.merge(counts(spark, ("01", 10)), add_up, batch_id)
    assert_rows(table.read(), [("01", 21), ("a/b c", 2)])


def test_empty_replace_clears_partition_for_all_readers(spark, table):
    table.replace(counts(spark), ["01"])
    assert_rows(table.read(), [("a/b c", 2)])
    assert_rows(read_as_plain_parquet(table), [("a/b c", 2)])


@pytest.mark.parametrize("n_moves", range(5))
def test_replace_is_atomic_on_crash_between_renames(spark, table, monkeypatch, n_moves):
    old_rows = [("01", 1), ("a/b c", 2)]
    new_rows = [("a/b c", 7), ("x", 8)]
    remaining_moves = iter(range(n_moves))

    def failing_move(*args, original_move=folders.move):
        assert next(remaining_moves, None) is not None, "power cut"
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(
        AssertionError, match="power cut"
    ):
        patch.setattr(folders, "move", failing_move)
        table.replace(counts(spark, *new_rows))
    expected = new_rows if n_moves else old_rows
    assert_rows(table.read(), expected)
    table.merge(counts(spark, ("y", 9)), add_up)
    assert_rows(read_as_plain_parquet(table), [*expected, ("y", 9)])


def test_failed_update_leaves_table_unchanged(spark, table):
    with pytest.raises(SparkRuntimeException, match="executor lost"):
        table.update(
            lambda rows: rows.withColumn("n", raise_error("executor lost").cast("long"))
        )
    assert_rows(table.read(), [("01", 1), ("a/b c", 2)])
    table.replace(counts(spark, ("03", 3)))
    assert_rows(table.read(), [("03", 3)])


def test_update_fails_if_concurrent_writer_commits_first(spark, table):
    def commit_concurrent_write(rows):
        table.replace(counts(spark, ("03", 3)))
        return rows

    with pytest.raises(FileExistsError):
        table.update(commit_concurrent_write)
    assert_rows(table.read(), [("03", 3)])


def test_cleanup_deletes_only_replaced_files_from_current_run(
    spark, table, tmp_path, monkeypatch
):
    table.merge(counts(spark, ("01", 1)), add_up)
    assert not list_data_files(tmp_path / "_versions")
    previous_run_files = {file.name for file in list_data_files(tmp_path / "month=01")}
    monkeypatch.setattr(versioned, "THIS_RUN", "a later run")
    for _ in range(2):
        table.merge(counts(spark, ("01", 1)), add_up)
    assert {
        file.name for file in list_data_files(tmp_path / "_versions")
    } == previous_run_files


def test_small_merges_stay_pending_until_compaction_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_PENDING", 2)
    table = VersionedTable(spark, str(tmp_path), max_pending_share=0.5)
    all_keys_df = counts(spark, *[(str(key), 1) for key in range(5000)])
    table.merge(all_keys_df, add_up, 0)
    before = list_data_files(tmp_path)
    for batch_id in (1, 2, 2, 3):
        assert table.merge(counts(spark, ("7", 10)), add_up, batch_id) == []
    assert (
        before < list_data_files(tmp_path)
        and len(list_data_files(tmp_path / "_versions")) == 1
    )
    assert_rows(table.read(combine=add_up).where("n > 1"), [("7", 31)])
    with pytest.raises(ValueError, match="pending"):
        table.read()

    table.merge(all_keys_df, add_up, 4)
    assert not list_data_files(tmp_path / "_versions")
    assert_rows(read_as_plain_parquet(table).groupBy("n").count(), [(2, 4999), (32, 1)])


def test_table_creation_rejects_non_empty_folder(spark, tmp_path):
    (tmp_path / "precious").touch()
    with pytest.raises(FileExistsError, match="precious"):
        VersionedTable(spark, str(tmp_path)).replace(counts(spark, ("01", 1)))
    assert [path.name for path in tmp_path.iterdir()] == ["precious"]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, f"{tmp_path}/none").read()
