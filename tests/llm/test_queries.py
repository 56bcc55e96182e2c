"""Integration tests for the queries and the corpus pipeline on the provided tables."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, size

import corpus_pipeline
from fevertrace.llm import queries
from fevertrace.llm.pseudonyms import depseudonymise
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    in_order,
    with_conflicting_columns,
)
from tests.llm.test_neighbours import brute_force_knn, compute_recall
from tests.support import assert_matches_sql, create_df, sql_beside, fetch_sql_rows


@pytest.fixture(scope="module")
def docs(spark, larger_dir):
    return queries.read_table(spark, larger_dir, "documents")


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_overlap,
        queries.near_copy_groups,
        queries.near_copy_link_counts,
    ],
)
def test_result_matches_reference_sql(spark, larger_dir, query):
    assert_matches_sql(query(spark, larger_dir), sql_beside(query), larger_dir)


def test_detects_every_licence_notice(spark, larger_dir, docs):
    result = queries.document_licences(spark, larger_dir).where(size("licences") > 0)
    expected = docs.where(col("text").rlike("(?i)license|rights reserved"))
    assert in_order(result, "doc_id") == in_order(expected, "doc_id") != []


def test_neighbour_recall(spark, larger_dir):
    pdf = queries.read_table(spark, larger_dir, "embeddings").toPandas()
    expected = brute_force_knn(
        pdf.vec_id.to_numpy(), np.stack(pdf.embedding).astype(float), 20, 20
    )
    assert (
        compute_recall(
            queries.embedding_neighbours(spark, larger_dir).collect(), expected
        )
        >= 0.95
    )


def test_produces_forty_shards_balanced_by_bytes(spark, larger_dir):
    shard_sizes = dict(
        queries.document_shards(spark, larger_dir)
        .groupBy("shard")
        .sum("size")
        .collect()
    )
    assert sorted(shard_sizes) == list(range(40)) and max(
        shard_sizes.values()
    ) < 1.01 * min(shard_sizes.values())


def test_every_source_reaches_its_target(spark, larger_dir, docs):
    mixture_df = queries.source_mixture(spark, larger_dir).join(docs, "doc_id")
    totals = sorted(mixture_df.groupBy("source", "target").sum("taken").collect())
    assert all(abs(sampled - target) <= 0.5 for _, target, sampled in totals)
    assert [row.target / totals[2].target for row in totals[:4]] == pytest.approx(
        [5, 2, 1, 5]
    )


def test_pseudonyms_use_key_from_session_config(spark, larger_dir, docs):
    with pytest.warns(UserWarning, match="anyone can undo"):
        queries.document_pseudonyms(spark, larger_dir)
    session = spark.newSession()
    session.conf.set(queries.SECRET_CONFIG_KEY, "made-up key")
    pseudonymised_df = queries.document_pseudonyms(session, larger_dir)
    assert pseudonymised_df.where("n_replaced > 0").count() > 20
    assert in_order(
        depseudonymise(pseudonymised_df, "made-up key"), "text"
    ) == in_order(docs, "text")


def test_language_detection_accuracy_on_held_out_documents(spark, larger_dir, docs):
    result = (
        queries.document_languages(spark, larger_dir)
        .where("held_out")
        .join(docs, "doc_id")
    )
    assert (
        result.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        >= 0.98
    )


def test_pipeline_applies_each_stage_and_resumes_from_checkpoints(
    spark, larger_dir, docs, tmp_path, monkeypatch
):
    result = corpus_pipeline.run(spark, larger_dir, str(tmp_path))
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    readable_ids, deduplicated_ids, decontaminated_ids, mixture_ids = (
        in_order(df, "doc_id") for df in stage_dfs
    )

    duplicate_groups = fetch_sql_rows(larger_dir, sql_beside(queries.near_copy_groups))
    overlaps = fetch_sql_rows(larger_dir, sql_beside(queries.benchmark_overlap))
    contaminated_ids = {row[0] for row in overlaps if row[-1]}
    assert readable_ids == in_order(docs, "doc_id")
    assert deduplicated_ids == sorted({row[2] for row in duplicate_groups})
    assert (
        decontaminated_ids
        == sorted(set(deduplicated_ids) - contaminated_ids)
        != deduplicated_ids
    )
    assert set(mixture_ids) < set(decontaminated_ids) and set(
        Counter(mixture_ids).values()
    ) == {1, 2}
    assert to_multiset(result.drop("shard", "slot")) == to_multiset(stage_dfs[-1])
    assert result.select("shard").distinct().count() == 40

    failing_stages = [
        (name, lambda *_: pytest.fail("ran again"))
        for name, _ in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    assert to_multiset(
        corpus_pipeline.run(spark, larger_dir, str(tmp_path))
    ) == to_multiset(result)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_rows_and_empty_tables(spark, tmp_path, rows):
    docs = with_conflicting_columns(documents(spark, rows), "score", "items")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark = create_df(
        spark, "item_id bigint, text string", [(None, None), (1, "word")]
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    output_rows = to_multiset(
        corpus_pipeline.run(spark, str(tmp_path)).drop("shard", "slot")
    )
    assert set(output_rows) <= set(to_multiset(docs)) and bool(output_rows) == bool(
        rows
    )
    assert not {row[0] for row in output_rows} & {900, 901, 902, 903, 904}
