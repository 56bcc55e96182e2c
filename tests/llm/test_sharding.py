"""Test that bin packing matches item-by-item best-fit decreasing and never splits a group."""

import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from fevertrace.llm.bin_packing import (
    Bin,
    BinTree,
    best_fit_decreasing,
    compute_balanced_capacity,
)
from fevertrace.llm.sharding import _build_shard_plan, assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_appends_columns,
    to_multiset,
    documents,
    create_docs_from_texts,
    with_conflicting_columns,
)

SIZES = st.lists(st.integers(1, 60), max_size=80)


def pack_reference(sizes, capacity):
    bins = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [items for items in bins if sum(items) + size <= capacity]
        if candidate_bins:
            max(candidate_bins, key=sum).append(size)
        else:
            bins.append([size])
    return bins


def pack_into_bins(sizes, capacity=None, max_bins=None):
    histogram = sorted(Counter(sizes).items(), reverse=True)
    bins = defaultdict(list)
    capacity = capacity or compute_balanced_capacity(histogram, max_bins)
    for entry_index, count, bin_id in best_fit_decreasing(
        histogram, capacity, max_bins
    ):
        bins[bin_id] += [histogram[entry_index][0]] * count
    return [bins[bin_id] for bin_id in range(len(bins))]


def group_sizes_by_shard(sharded_df, group_col="text"):
    """Return group sizes per shard, asserting that slots have no gaps and groups are contiguous."""
    shards, row_keys = defaultdict(Counter), []
    for row in sharded_df.orderBy("shard", "slot").collect():
        assert row.slot == sum(shard == row.shard for shard, _ in row_keys)
        shards[row.shard][row[group_col]] += len((row.text or "").encode()) + 16
        row_keys.append((row.shard, row[group_col]))
    run_groups = [
        key[1]
        for key, prev_key in zip(row_keys, [None, *row_keys], strict=False)
        if key != prev_key
    ]
    assert len(run_groups) == len(set(run_groups))
    return [list(shards[shard_id].values()) for shard_id in range(len(shards))]


@settings(deadline=None)
@given(sizes=SIZES, capacity=st.integers(1, 100))
def test_histogram_packing_matches_reference(sizes, capacity):
    assert pack_into_bins(sizes, capacity) == pack_reference(sizes, capacity)


@settings(deadline=None)
@given(sizes=SIZES.filter(len), n_bins=st.integers(1, 12))
def test_fixed_bin_count_loads_differ_by_at_most_largest_item(sizes, n_bins):
    loads = list(map(sum, pack_into_bins(sizes, max_bins=n_bins)))
    assert sum(loads) == sum(sizes) and len(loads) <= n_bins
    assert max(loads) - min(loads + [0] * (n_bins - len(loads))) <= max(sizes)


def test_bin_tree_stays_balanced():
    tree = BinTree()
    for free_space in range(2000):
        tree.add(Bin(free_space, 0))
    for free_space in range(0, 2000, 2):
        tree.remove(Bin(free_space, 0))
    assert tree.height <= 1.45 * math.log2(1000)
    assert (tree.tightest(500), tree.tightest(2000), tree.roomiest()) == (
        (501, 0),
        None,
        (1999, 0),
    )


def test_packs_groups_into_fixed_capacity_shards(spark, at_any_size):
    rng = random.Random(3)
    texts = [rng.choice("aé") * rng.randint(0, 200) for _ in range(300)] + ["hot"] * 150
    group_sizes = [n * (len(text.encode()) + 16) for text, n in Counter(texts).items()]
    sharded_df = assign_shards(create_docs_from_texts(spark, texts), capacity=1500)
    assert group_sizes_by_shard(sharded_df) == pack_reference(group_sizes, 1500)


def test_skewed_group_gets_own_shard_and_others_are_balanced(spark):
    docs = create_docs_from_texts(
        spark, ["x" * (i % 97) + str(i) for i in range(600)] + ["hot" * 30] * 300
    )
    sharded_df = assign_shards(docs, n_shards=10)
    skewed_size, *other_sizes = map(sum, group_sizes_by_shard(sharded_df))
    assert (
        skewed_size == 300 * 106
        and len(other_sizes) == 9
        and max(other_sizes) - min(other_sizes) < 30
    )
    assert to_multiset(assign_shards(docs.repartition(7), n_shards=10)) == to_multiset(
        sharded_df
    )


def test_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "Shard", "group_size"
    )
    sharded_df = assign_shards(docs, n_shards=3)
    assert_appends_columns(sharded_df, docs, "shard", "slot")
    assert len(group_sizes_by_shard(sharded_df)) == 3
    by_source_df = assign_shards(docs, col("source"), n_shards=40)
    assert len(group_sizes_by_shard(by_source_df, "source")) == 4


def test_empty_table_and_invalid_limits(spark):
    assert assign_shards(create_docs_from_texts(spark, []), n_shards=40).collect() == []
    for limits in ({}, {"capacity": 0}, {"capacity": 9, "n_shards": 2}):
        with pytest.raises(ValueError, match="capacity"):
            assign_shards(create_docs_from_texts(spark, []), **limits)


def test_shard_files_are_written_in_slot_order(spark, tmp_path, as_if_large):
    docs = create_docs_from_texts(spark, map(str, range(100, 400)))
    write_shards(assign_shards(docs, n_shards=3), f"{tmp_path}/s")
    for shard in range(3):
        files = sorted(Path(tmp_path, "s", f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(100))


@pytest.mark.parametrize("capacity, n_shards", [(None, 40), (10**7, None)])
def test_shard_plan_scales_with_shard_count_not_distinct_sizes(capacity, n_shards):
    sizes = range(20_000, 0, -1)
    plan = _build_shard_plan(
        ((size, 3, 2) for size in sizes), 3 * sum(sizes), capacity, n_shards
    )
    assert len(plan.starts) <= 4 * (plan.shards.max() + 1)
    assignments = plan.locate(np.arange(6 * len(sizes)))
    shards, slots = (assignments.field(name).to_numpy() for name in ("shard", "slot"))
    loads = np.bincount(shards, np.repeat(sizes, 6) / 2)
    assert loads.max() <= (capacity or 1.001 * loads.mean())
    assert (shards[::2] == shards[1::2]).all()
    for shard, n_rows in enumerate(np.bincount(shards)):
        assert slots[shards == shard].tolist() == list(range(n_rows))
