"""Tests that the Jaccard similarity join matches a brute-force comparison on every code path."""

import random
from fractions import Fraction

import pyarrow as pa
import pytest

from fevertrace.llm import jaccard, shingle_sets, signature_trees
from fevertrace.llm.jaccard import drop_near_duplicates, similarity_groups
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_row_subset,
    to_multiset,
    documents,
    in_order,
    prose,
    create_docs_from_texts,
    with_conflicting_columns,
    words,
)


def brute_force_clusters(rows, shingle_size=5, threshold_pct=80):
    tokenized = [(row[1] or "").encode().lower().split() for row in rows]
    shingles = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]
    neighbours = [
        [
            j
            for j, b in enumerate(shingles)
            if i != j and a and 100 * len(a & b) >= threshold_pct * len(a | b)
        ]
        for i, a in enumerate(shingles)
    ]
    for i, row in enumerate(rows):
        visited, frontier = {i}, {i}
        while frontier := {j for node in frontier for j in neighbours[node]} - visited:
            visited |= frontier
        component_id = min({rows[j][0] for j in visited} - {None}, default=None)
        yield row[0], len(shingles[i]), component_id, len(neighbours[i])


def generate_near_duplicate_corpus(seed):
    """Generate near-threshold clusters, a transitive chain, shared boilerplate and short texts."""
    rng, texts = random.Random(seed), []
    for cluster, (n_words, n_members) in enumerate(
        [(90, 90), (40, 25), (300, 8), (9, 6)]
    ):
        for _ in range(n_members):
            tokens = words(cluster, n_words)[: n_words - rng.randint(0, n_words // 8)]
            for _ in range(rng.randint(0, 2)):
                tokens[rng.randrange(len(tokens))] = rng.choice(
                    ["x", "Y", f"z{rng.random()}"]
                )
            texts.append(rng.choice([" ", "\n", " \t"]).join(tokens))
    texts += [" ".join(words("chain", 400)[i : i + 100]) for i in range(0, 300, 10)]
    texts += [
        f"{prose('footer', 60)} {prose(i, rng.randint(1, 14))}" for i in range(40)
    ]
    texts += [" ".join(rng.choices("abA", k=rng.randint(0, 8))) for _ in range(40)]
    rng.shuffle(texts)
    return list(enumerate(texts, start=-5))


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 55)])
def test_clusters_and_link_counts_match_brute_force(spark, width, percent):
    rows = generate_near_duplicate_corpus(1)
    result = similarity_groups(
        documents(spark, rows), width, percent / 100, count_links=True
    )
    assert to_multiset(result) == to_multiset(
        brute_force_clusters(rows, width, percent)
    )


@pytest.mark.parametrize("n_columns", [3, 4], ids=["groups", "counts"])
def test_matches_brute_force_with_hot_shingles_and_large_blocks(
    spark, as_if_large, monkeypatch, n_columns
):
    monkeypatch.setattr(jaccard, "TILE_PROFILES", 4)
    monkeypatch.setattr(jaccard, "FIRST_REACH", 1)
    monkeypatch.setattr(jaccard, "ROWS_PER_BATCH", 20)
    monkeypatch.setattr(shingle_sets, "PROBE_INTERVAL", 4)
    monkeypatch.setattr(shingle_sets, "MIN_HOT_PROBES", 12)
    monkeypatch.setattr(shingle_sets, "POSTINGS_PER_BUCKET", 50)
    monkeypatch.setattr(signature_trees, "WORDS_PER_BATCH", 4)
    rows = generate_near_duplicate_corpus(2)
    result = similarity_groups(documents(spark, rows), count_links=n_columns == 4)
    assert to_multiset(result) == to_multiset(
        row[:n_columns] for row in brute_force_clusters(rows)
    )


def test_tile_pair_count_scales_linearly_with_near_duplicates(spark, monkeypatch):
    pair_counts = []

    def spy_tile_pairs(*args, original=jaccard._tile_pairs):
        pair_counts.append((pairs := original(*args)).count())
        return pairs

    monkeypatch.setattr(jaccard, "TILE_PROFILES", 2)
    monkeypatch.setattr(jaccard, "_tile_pairs", spy_tile_pairs)
    tokens = words("page", 600)
    docs = create_docs_from_texts(
        spark, [" ".join(tokens[:i] + tokens[i + 1 :]) for i in range(600)]
    )
    assert to_multiset(similarity_groups(docs).select("component_id")) == {(0,): 600}
    assert len(pair_counts) == 2 and sum(pair_counts) < 10 * 600 < 300**2 / 2


def test_similarity_threshold_is_inclusive(spark):
    # Nested sets of 100, 80 and 79 shingles, then a separate pair with 100 and 79.
    texts = [prose(1, 104), prose(1, 84), prose(1, 83), prose(2, 104), prose(2, 83)]
    result = similarity_groups(create_docs_from_texts(spark, texts), count_links=True)
    assert in_order(result, "component_id", "n_links") == [
        (0, 1),
        (0, 2),
        (0, 1),
        (3, 0),
        (4, 0),
    ]


def test_only_candidate_texts_emit_full_shingle_sets(spark, monkeypatch):
    candidate_texts = []

    def spy_shared_tokens(candidates, *args, original=jaccard.shared_tokens):
        candidate_texts.extend(row.text for row in candidates.collect())
        return original(candidates, *args)

    monkeypatch.setattr(jaccard, "shared_tokens", spy_shared_tokens)
    unrelated = [f"{prose(seed, 600)} {prose('footer', 20)}" for seed in range(30)]
    near_duplicates = [prose("page", 200), prose("page", 190)]
    rows = list(enumerate([*unrelated, unrelated[0], *near_duplicates]))
    result = similarity_groups(documents(spark, rows), count_links=True)
    assert to_multiset(result) == to_multiset(brute_force_clusters(rows))
    assert sorted(candidate_texts) == sorted(near_duplicates)


@pytest.mark.parametrize("margin", [0, 5], ids=["no shingles", "all shingles"])
def test_prefilter_keeps_pairs_at_threshold_for_any_margin(spark, monkeypatch, margin):
    monkeypatch.setattr(shingle_sets, "SCREEN_MARGIN", margin)
    # In each pair, exactly 20% of the longer text's shingles are unique to it.
    paired_texts = [
        prose(n, n_shingles + 4) for n in range(1, 30) for n_shingles in (5 * n, 4 * n)
    ]
    result = similarity_groups(create_docs_from_texts(spark, paired_texts))
    assert in_order(result, "component_id") == [
        i - i % 2 for i in range(len(paired_texts))
    ]


def test_copies_differing_only_by_suffix_collapse_to_one_profile(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "link_tiles", None)
    docs = create_docs_from_texts(
        spark, [f"{prose('page', 60)} stamp{i // 2}" for i in range(3000)]
    )
    assert to_multiset(similarity_groups(docs, count_links=True).drop("doc_id")) == {
        (57, 0, 2999): 3000
    }


def test_tree_traversal_prunes_unrelated_nodes(monkeypatch):
    pair_counts = []

    def spy_may_link(left, right, pairs, threshold, original=signature_trees.may_link):
        pair_counts.append(pairs.shape[1])
        return original(left, right, pairs, threshold)

    monkeypatch.setattr(signature_trees, "may_link", spy_may_link)
    common_fields = {"weights": [20], "size": 21, "shared": 20, "is_right": False}
    profiles = [
        {"tokens": [i % 128], "earlier_blocks": [i], **common_fields}
        for i in range(256)
    ]
    src, dst = signature_trees.link_tiles(
        pa.RecordBatch.from_pylist(profiles), Fraction(4, 5)
    )
    assert sorted(map(sorted, zip(src, dst, strict=True))) == [
        [i, i + 128] for i in range(128)
    ]
    assert sum(pair_counts) < 256 * 255 / 2 / 20


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (5, prose("long", 59_000)),
        (950, prose("unnamed", 31)),
        (951, "WORD"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "component_id", "n_links"
    )
    assert to_multiset(similarity_groups(docs, count_links=True)) == to_multiset(
        brute_force_clusters(rows)
    )
    deduplicated = drop_near_duplicates(docs)
    assert_row_subset(deduplicated, docs)
    assert in_order(deduplicated, "doc_id") == [
        None,
        5,
        *range(900, 906),
        907,
        908,
        909,
        909,
        950,
    ]


def test_keeps_one_document_per_cluster(spark, as_if_large):
    rows = generate_near_duplicate_corpus(3)
    expected = sorted(
        {component_id for _, _, component_id, _ in brute_force_clusters(rows)}
    )
    assert in_order(drop_near_duplicates(documents(spark, rows)), "doc_id") == expected


def test_handles_empty_table_and_rejects_invalid_threshold(spark):
    assert drop_near_duplicates(create_docs_from_texts(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        similarity_groups(create_docs_from_texts(spark, []), threshold=0)
