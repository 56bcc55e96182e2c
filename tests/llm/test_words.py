"""Test vectorised tokenisation and hashing against a regex and tuple-based reference."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fevertrace.llm.arrays import (
    deduplicate_lists,
    list_sums,
    lengths_to_offsets,
    slices_by_weight,
)
from fevertrace.llm.words import (
    WHITESPACE_SPLIT_TABLE,
    ALPHANUMERIC_TABLE,
    Words,
    shingles,
)

TEXTS = st.lists(
    st.none() | st.text("aAb é\0\n\x1c,\U0001f600", max_size=40), max_size=6
)
PATTERNS = {
    WHITESPACE_SPLIT_TABLE: rb"[^\x20\x09-\x0D]+",
    ALPHANUMERIC_TABLE: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@pytest.mark.parametrize("table", PATTERNS, ids=["spaces", "punctuation"])
@settings(deadline=None)
@given(texts=TEXTS, width=st.integers(1, 4))
def test_shingle_hashes_match_iff_words_match(table, texts, width):
    tokenised = [
        re.findall(PATTERNS[table], (text or "").encode().lower()) for text in texts
    ]
    expected = [
        [
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        ]
        for tokens in tokenised
    ]
    words = Words.split(pa.array(["cut off", *texts], pa.string())[1:], table)
    hashes, offsets = shingles(words, width)
    ngrams = [ngram for text_ngrams in expected for ngram in text_ngrams]
    assert words.squeezed()[0].split(b" ")[:-1] == [
        word for tokens in tokenised for word in tokens
    ]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


def test_long_word_hash_depends_on_every_byte_and_its_position():
    variants = ["a" * i + "b" + "a" * (99 - i) for i in range(100)]
    variants += ["a" * n for n in range(1, 99)]
    assert len(
        set(Words.split(pa.array(variants), WHITESPACE_SPLIT_TABLE).hashes())
    ) == len(variants)


@settings(deadline=None)
@given(lists=st.lists(st.lists(st.integers(0, 4), max_size=5), max_size=5))
def test_list_operations_handle_empty_lists(lists):
    values = np.array([value for sublist in lists for value in sublist], np.int64)
    offsets = lengths_to_offsets(np.array(list(map(len, lists)), np.int64))
    distinct_values, distinct_offsets = deduplicate_lists(values, offsets)
    assert list_sums(values, offsets).tolist() == list(map(sum, lists))
    assert [
        sublist.tolist()
        for sublist in np.split(distinct_values, distinct_offsets)[1:-1]
    ] == [sorted(set(sublist)) for sublist in lists]


def test_oversized_row_ends_its_slice():
    slices = slices_by_weight(np.array([4, 4, 4, 50, 1, 1]), 10)
    assert list(slices) == [slice(0, 3), slice(3, 4), slice(4, 6)]
