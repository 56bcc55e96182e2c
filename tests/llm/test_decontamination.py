"""Tests that benchmark passages are detected by exact n-gram match and nothing else is removed."""

import random
import re
from dataclasses import replace

import pyarrow as pa
import pytest

from fevertrace.llm.decontamination import (
    WindowSet,
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_appends_columns,
    assert_row_subset,
    documents,
    in_order,
    prose,
    create_docs_from_texts,
    with_conflicting_columns,
    words,
)
from tests.support import create_df, get_physical_plan

ITEM_SCHEMA = "item_id bigint, text string"
RESULT_COLUMNS = ("n_words", "n_hit", "items", "spans", "contaminated")


def brute_force_contamination(text, items, window_size):
    def tokenize(content):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (content or "").encode().lower()
        )

    doc_tokens = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, content in items:
        item_tokens = tokenize(content)
        n = min(len(item_tokens), window_size)
        windows = [item_tokens[i : i + n] for i in range(len(item_tokens) - n + 1) if n]
        for i in range(len(doc_tokens)):
            if doc_tokens[i : i + n] in windows:
                hit_positions.update(range(i, i + n))
                matched_ids.add(item_id)
    ids = sorted(str(item_id) for item_id in matched_ids - {None})
    return (
        len(doc_tokens),
        len(hit_positions),
        ids,
        0 < len(doc_tokens) <= 20 * len(hit_positions),
    )


@pytest.mark.parametrize("max_part_bytes", [10**6, 250])
def test_matches_brute_force_with_single_or_multiple_parts(spark, max_part_bytes):
    rng = random.Random(1)

    def random_text(n):
        return "".join(
            rng.choice("aAbcdeÉ") + rng.choice([" ", ", ", "\n"]) for _ in range(n)
        )

    items = [(i % 11, random_text(rng.randint(2, 8))) for i in range(14)]
    items += [(None, "e e e"), (20, ""), (21, None), (22, "?!"), (100, items[0][1])]
    texts = [random_text(rng.randint(0, 60)) for _ in range(150)] + [None]
    benchmark = create_df(spark, ITEM_SCHEMA, items)
    result = find_contamination(
        create_docs_from_texts(spark, texts), benchmark, 4, 5, max_part_bytes
    )
    assert in_order(result, "n_words", "n_hit", "items", "contaminated") == [
        brute_force_contamination(text, items, 4) for text in texts
    ]


def test_flags_five_percent_overlap_and_ignores_twelve_word_match(spark):
    item_tokens = words("item", 20)
    excerpt = " ".join(item_tokens[3:16])
    texts = [
        f"{prose(1, 247)} {excerpt}",
        f"{excerpt} {prose(2, 248)}",
        " ".join(item_tokens[:12]),
    ]
    docs = create_docs_from_texts(spark, texts)
    benchmark = create_df(spark, ITEM_SCHEMA, [(7, " ".join(item_tokens))])
    assert in_order(find_contamination(docs, benchmark), "n_hit", "contaminated") == [
        (13, True),
        (13, False),
        (0, False),
    ]
    assert in_order(drop_contaminated(docs, benchmark), "doc_id") == [1, 2]


def test_windows_and_spans_do_not_cross_document_boundaries():
    windows = WindowSet.of_items(pa.array(["1"]), pa.array(["red fox"]), 13)
    _, items, spans = windows.scan(pa.array(["a red", "fox", "red fox", "red fox"]))
    assert items == [[], [], ["1"], ["1"]]
    assert spans.value_lengths().to_pylist() == [0, 0, 1, 1]


def test_hash_collision_is_not_a_match():
    windows = WindowSet.of_items(pa.array(["1"]), pa.array(["red fox"]), 13)
    colliding = replace(windows, content=b"odd owl ")
    assert colliding.scan(pa.array(["red fox"]))[1] == [[]]


@pytest.mark.parametrize("max_part_bytes", [10**6, 30])
def test_removes_spans_by_byte_offset(spark, max_part_bytes):
    benchmark = create_df(
        spark, ITEM_SCHEMA, [(1, "über red fox"), (2, "fox runs"), (3, "far")]
    )
    docs = create_docs_from_texts(
        spark, ["É: über RED, fox runs far! Ñ fox runs.", "far", "fox", "", None]
    )
    cleaned = remove_contaminated_spans(docs, benchmark, max_part_bytes=max_part_bytes)
    assert in_order(cleaned, "text") == ["É: ! Ñ .", "", "fox", "", None]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "N_HIT", "items", "item_id"
    )
    suffix = " ".join(words("long", 60_000)[-13:])
    benchmark = create_df(
        spark, ITEM_SCHEMA, [(1, suffix), (2, prose("twice", 30))] * 2
    )
    result = find_contamination(docs, benchmark)
    assert_appends_columns(result, docs, *RESULT_COLUMNS)
    assert in_order(result.where("n_hit > 0"), "doc_id", "items") == [
        (906, ["1"]),
        (908, ["2"]),
        (908, ["2"]),
    ]
    clean_docs = drop_contaminated(docs, benchmark)
    assert_row_subset(clean_docs, docs)
    assert clean_docs.count() == len(EDGE_CASE_ROWS) - 2


def test_handles_empty_tables(spark):
    docs = create_docs_from_texts(spark, ["red fox"])
    benchmark = create_df(spark, ITEM_SCHEMA, [(1, "red fox")])
    assert find_contamination(docs.limit(0), benchmark).collect() == []
    assert in_order(
        find_contamination(docs, benchmark.limit(0)), "n_words", "n_hit"
    ) == [(2, 0)]


def test_scans_documents_once_without_shuffle(spark, larger_dir):
    docs = spark.read.parquet(f"{larger_dir}/documents.parquet")
    result = find_contamination(docs, create_df(spark, ITEM_SCHEMA, [(1, "red fox")]))
    plan = get_physical_plan(result.where("contaminated"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
