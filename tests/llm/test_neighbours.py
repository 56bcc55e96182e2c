"""Test the forest nearest-neighbour search against a brute-force baseline."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from fevertrace.llm import neighbours
from fevertrace.llm.neighbours import Forest, nearest_neighbours
from tests.llm.corpus import to_multiset, with_conflicting_columns


def vectors(spark, rows):
    ids, embeddings = zip(*rows, strict=True)
    columns = {
        "vec_id": pa.array(ids),
        "embedding": pa.array(embeddings, pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns))


def brute_force_knn(ids, matrix, k, query_interval):
    """Yield exact top-k ``(query_id, rank, vec_id, score)`` for ids divisible by the interval."""
    for query in np.flatnonzero(ids % query_interval == 0):
        scores = np.cumsum(matrix * matrix[query], axis=1)[:, -1]
        top_k = [row for row in np.lexsort((ids, -scores))[: k + 1] if row != query][:k]
        yield from (
            (ids[query], rank, ids[row], scores[row])
            for rank, row in enumerate(top_k, 1)
        )


def compute_recall(actual, expected):
    expected_pairs = {(query, neighbour) for query, _, neighbour, _ in expected}
    return len(expected_pairs & {(row.query_id, row.vec_id) for row in actual}) / len(
        expected_pairs
    )


def generate_vectors(kind, n=3000, dimensions=24):
    rng = np.random.default_rng(5)
    noise = rng.standard_normal((n, dimensions))
    if kind == "clustered":
        return rng.standard_normal((40, dimensions))[np.arange(n) % 40] + 0.1 * noise
    if kind == "uneven norms":
        return noise * rng.lognormal(size=(n, 1))
    if kind == "hot vector":
        noise[::3] = noise[0]
    return noise


@pytest.mark.parametrize("kind", ["random", "clustered", "uneven norms", "hot vector"])
def test_recall_over_many_shards_and_blocks(spark, monkeypatch, kind):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 600)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 50)
    matrix = generate_vectors(kind)
    df = vectors(spark, enumerate(matrix))
    result = nearest_neighbours(df, df.where("vec_id % 23 = 0")).collect()
    expected = list(brute_force_knn(np.arange(len(matrix)), matrix, 20, 23))
    assert len(result) == len(expected) and compute_recall(result, expected) >= 0.95

    by_query = defaultdict(list)
    for row in sorted(result):
        assert row.score == pytest.approx(
            matrix[row.query_id] @ matrix[row.vec_id], rel=1e-12
        )
        by_query[row.query_id].append((-row.score, row.vec_id))
    assert all(ranking == sorted(ranking) for ranking in by_query.values())


def test_full_recall_matches_brute_force_and_breaks_ties_by_smaller_id(spark):
    matrix = np.random.default_rng(1).choice([-1.0, 1.0, 2.0], (400, 4))
    df = vectors(spark, enumerate(matrix))
    result = nearest_neighbours(df, df.where("vec_id % 10 = 0"), k=7, recall=1)
    assert to_multiset(result) == to_multiset(
        brute_force_knn(np.arange(400), matrix, 7, 10)
    )


def test_later_search_rounds_keep_ties_at_score_threshold(
    spark, monkeypatch, at_any_size
):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 10)
    matrix = np.random.default_rng(1).choice([-1.0, 1.0, 2.0], (400, 4))
    df = vectors(spark, enumerate(matrix))
    result = nearest_neighbours(
        df, df.where("vec_id % 10 = 0"), k=7, recall=1, n_trees=4
    )
    assert to_multiset(result) == to_multiset(
        brute_force_knn(np.arange(400), matrix, 7, 10)
    )


def test_skewed_id_is_split_across_tasks_and_deduplicated(spark, monkeypatch):
    def size_limited_matrix(rows, original=neighbours._matrix):
        if len(rows) > 100:
            raise MemoryError(f"one task got {len(rows)} vectors")
        return original(rows)

    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 50)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 50)
    monkeypatch.setattr(neighbours, "_matrix", size_limited_matrix)
    rows = [
        (0, [1, 0]),
        (1, [2, 0]),
        *[(2, [3, 0])] * 300,
        *[(3, [x, 1]) for x in range(300)],
    ]
    df = vectors(spark, rows)
    result = nearest_neighbours(
        df, df.where("vec_id IN (0, 3)"), k=2, recall=1, n_trees=4
    )
    assert sorted(result.collect()) == [
        (0, 1, 3, 299),
        (0, 2, 2, 3),
        (3, 1, 2, 897),
        (3, 2, 1, 598),
    ]


@pytest.fixture
def met(monkeypatch):
    """Record the indices of the candidate rows visited by any query."""
    visited = set()

    def spy_within(forest, keys, depth, original=Forest._within):
        visited.update((rows := original(forest, keys, depth)).tolist())
        return rows

    monkeypatch.setattr(Forest, "_within", spy_within)
    return visited


def test_high_score_threshold_stops_search_early(met):
    matrix = generate_vectors("random")
    matrix[1] = matrix[0] + 0.1 * matrix[1]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    ids = np.arange(len(matrix))
    result = Forest.grow(ids, matrix, 64, 0).search(
        ids[:1], matrix[:1], 10, 0.95, floors=0.9
    )
    assert result["vec_id"].to_pylist() == [1]
    assert len(met) < len(matrix) / 20


def test_query_with_close_neighbours_stops_early(met):
    matrix = generate_vectors("clustered")
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    ids = np.arange(len(matrix))
    result = Forest.grow(ids, matrix, 64, 0).search(ids[:1], matrix[:1], 10, 0.95)
    assert result["vec_id"].to_pylist() == [
        row[2] for row in brute_force_knn(ids, matrix, 10, 10**6)
    ]
    assert len(met) < len(matrix) / 20


def test_search_visits_each_tree_entry_once(monkeypatch):
    visited = []

    def spy_within(*args, original=Forest._within):
        visited.extend((rows := original(*args)).tolist())
        return rows

    monkeypatch.setattr(Forest, "_within", spy_within)
    matrix = generate_vectors("random")
    ids = np.arange(len(matrix))
    Forest.grow(ids, matrix, 1, 0).search(ids[:1], matrix[:1], 10, 1)
    assert sorted(visited) == ids.tolist()


@pytest.mark.parametrize("kind", ["random", "clustered", "uneven norms", "hot vector"])
def test_batched_search_matches_single_queries_with_duplicate_ids(monkeypatch, kind):
    matrix = generate_vectors(kind)
    ids = np.arange(len(matrix)) % 2000
    min_scores = np.where(ids[:70] % 2, -math.inf, 12.0)
    forest = Forest.grow(ids, matrix, 16, 0)
    batched = forest.search(ids[:70], matrix[:70], 10, 0.6, min_scores)
    monkeypatch.setattr(neighbours, "BATCH_QUERIES", 1)
    monkeypatch.setattr(neighbours, "MAX_COPIED_SHARE", math.inf)
    assert batched.equals(forest.search(ids[:70], matrix[:70], 10, 0.6, min_scores))


def test_edge_case_rows_and_conflicting_columns(spark):
    invalid_embeddings = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1]]
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [-3, 1]),
        (3, [2, 5]),
        (3, [4, 0]),
        (4, [1e-200, 0]),
    ]
    rows += [
        (None, [9, 9]),
        (5, [1, 1, 1]),
        (6, [1] * 5000),
        *enumerate(invalid_embeddings, 10),
    ]
    df = with_conflicting_columns(
        vectors(spark, rows), "score", "shard", "rank", "query_id"
    )
    result = nearest_neighbours(df, df.where("vec_id = 1 OR vec_id > 4"))
    assert sorted(result.collect()) == [
        (1, 1, 3, 4.0),
        (1, 2, 4, 1e-200),
        (1, 3, 2, -3.0),
    ]


def test_empty_tables(spark):
    df = vectors(spark, [(1, [1.0]), (2, [2.0])])
    assert nearest_neighbours(df.limit(0), df).collect() == []
    assert nearest_neighbours(df, df.limit(0)).collect() == []
