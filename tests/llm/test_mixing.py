"""Tests that data mixing meets source targets in fixed-size, evenly interleaved blocks."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fevertrace.llm import mixing
from fevertrace.llm.mixing import (
    allocate_capped_shares,
    mix_documents,
    plan_mixture,
    build_source_schedule,
)
from fevertrace.llm.queries import rotating_weights
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    prose,
    with_conflicting_columns,
)

WEIGHTS = {"web": 1, "books": 2, "code": 5}


def generate_skewed_rows():
    rng = random.Random(2)
    sources = ["web"] * 200 + ["books"] * 60 + ["code"] * 10 + ["spam"] * 10
    return [
        (i, prose(i, rng.randint(0, 40)), None, source)
        for i, source in enumerate(sources)
    ]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(0, 90)), max_size=8),
    st.integers(0, 300),
)
def test_capped_shares_match_iterative_redistribution(sources, total):
    capped = set()
    while True:
        uncapped_weight = sum(
            weight for i, (weight, _) in enumerate(sources) if i not in capped
        )
        scale = (total - sum(sources[i][1] for i in capped)) / (uncapped_weight or 1)
        expected = [
            cap if i in capped else scale * w for i, (w, cap) in enumerate(sources)
        ]
        over_cap = {i for i, (_, cap) in enumerate(sources) if expected[i] > cap}
        if not over_cap:
            break
        capped |= over_cap
    weights, caps = np.array(sources, float).reshape(-1, 2).T
    assert allocate_capped_shares(weights, caps, total) == pytest.approx(expected)


@pytest.mark.parametrize("n_blocks", [[1], [500, 0, 201, 1, 77], [3, 5]])
def test_schedule_matches_sequential_bit_reversal_reference(spark, n_blocks):
    n_bits = (sum(n_blocks) - 1).bit_length()
    upper_bounds = [end * 2**n_bits // sum(n_blocks) for end in accumulate(n_blocks)]
    expected, ranks = [], Counter()
    for slot in range(2**n_bits):
        reversed_slot = int(f"{slot:0{n_bits}b}"[::-1], 2)
        source = sum(reversed_slot >= end for end in upper_bounds)
        if ranks[source] < n_blocks[source]:
            expected.append((slot, source, ranks[source]))
        ranks[source] += 1
    actual = sorted(build_source_schedule(spark, np.array(n_blocks)).collect())
    assert actual == expected and len(actual) == sum(n_blocks)
    for source, n in enumerate(n_blocks):
        running_count = np.cumsum([row.source_no == source for row in actual])
        assert (
            np.abs(
                running_count - np.arange(1, len(actual) + 1) * n / len(actual)
            ).max()
            < 4
        )


def test_blocks_are_full_and_sources_meet_targets(spark, at_any_size):
    docs = documents(spark, generate_skewed_rows())
    mixture = plan_mixture(docs, WEIGHTS, block_words=16)
    usage = mixture.usage().collect()
    sources = {row.source: row for row in mixture.sources.collect()}
    total_words = sum(row.size for row in usage)
    code_words = sources["code"].source_size
    remaining_words = total_words - 3 * code_words
    targets = {
        "code": 3 * code_words,
        "books": remaining_words * 2 / 3,
        "web": remaining_words / 3,
        "spam": 0,
    }
    for name, target in targets.items():
        source_rows = [row for row in usage if row.source == name]
        epochs = target / sources[name].source_size
        assert sources[name].target == pytest.approx(target)
        assert sum(row.taken for row in source_rows) == round(target)
        assert all(
            np.floor(epochs) * r.size <= r.taken <= np.ceil(epochs) * r.size
            for r in source_rows
        )

    block_sizes = defaultdict(int)
    doc_offsets = defaultdict(int)
    for chunk in mixture.pieces.orderBy("slot", "position").collect():
        assert chunk.position == block_sizes[chunk.slot]
        assert chunk.first_word == doc_offsets[chunk.doc_id, chunk.epoch]
        block_sizes[chunk.slot] += chunk.n_words
        doc_offsets[chunk.doc_id, chunk.epoch] += chunk.n_words
    assert (
        max(block_sizes.values()) == 16
        and sum(n < 16 for n in block_sizes.values()) <= 3
    )


def test_shuffle_order_depends_on_seed_not_partitioning(spark):
    docs = documents(spark, generate_skewed_rows())
    baseline, repartitioned, reseeded = (
        to_multiset(
            plan_mixture(df, WEIGHTS, seed=seed)
            .usage()
            .select("doc_id", "taken", "first_slot")
        )
        for df, seed in [(docs, 0), (docs.repartition(7), 0), (docs, 1)]
    )
    assert baseline == repartitioned != reseeded


def test_upsamples_and_downsamples_whole_documents(spark, at_any_size):
    rows = [(i, prose(i, 10), None, "web") for i in range(9)]
    rows += [(9, prose(9, 10), None, "code")] * 2
    mixed = mix_documents(
        documents(spark, [*rows, (10, prose(10, 10), None, "books")]), WEIGHTS
    )
    doc_counts = Counter(row.doc_id for row in mixed.collect())
    assert (doc_counts.pop(9), doc_counts.pop(10), list(doc_counts.values())) == (
        6,
        3,
        [1, 1, 1],
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "taken", "target", "source_no", "slot"
    )
    mixture = plan_mixture(docs, rotating_weights)
    assert [row.source for row in sorted(mixture.sources.collect())] == [
        "",
        "books",
        "web",
        None,
    ]
    expected_sizes = [
        (row[0], len((row[1] or "").encode().split())) for row in EDGE_CASE_ROWS
    ]
    assert to_multiset(mixture.usage().select("doc_id", "size")) == to_multiset(
        expected_sizes
    )

    mixed = mix_documents(docs, rotating_weights)
    assert mixed.dtypes == docs.dtypes and set(to_multiset(mixed)) <= set(
        to_multiset(docs)
    )
    doc_counts = Counter(row.doc_id for row in mixed.collect())
    assert [doc_counts[i] for i in (None, 900, 901, 903, 906, 908, 909)] == [
        3,
        0,
        0,
        3,
        1,
        6,
        6,
    ]


def test_handles_empty_corpus_and_rejects_invalid_input(spark, monkeypatch):
    assert mix_documents(documents(spark, []), WEIGHTS).collect() == []
    blank_docs = documents(spark, [(1, " ", None, "web"), (2, None, None, "code")])
    assert to_multiset(
        plan_mixture(blank_docs, WEIGHTS).usage().select("target", "taken")
    ) == {(0, 0): 2}
    with pytest.raises(ValueError, match="weights"):
        plan_mixture(blank_docs, {"web": -1})
    monkeypatch.setattr(mixing, "MAX_SOURCES", 1)
    with pytest.raises(ValueError, match="sources"):
        plan_mixture(blank_docs, WEIGHTS)
