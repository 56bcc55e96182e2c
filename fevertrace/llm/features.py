"""Hashed text features and size-bounded sampling of labelled training data."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    size,
    xxhash64,
)

from fevertrace.llm.arrays import (
    deduplicate_lists,
    from_list_array,
    list_sums,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    mix64,
    to_list_array,
)
from fevertrace.llm.columns import apply_text_udf
from fevertrace.llm.words import (
    WHITESPACE_SPLIT_TABLE,
    ALPHANUMERIC_TABLE,
    Words,
    concat_texts,
    shingles,
)
from fevertrace.operators.ranking import get_max_row_per_key
from fevertrace.sources.folders import materialise

FEATURE_BITS = 20
N_FEATURES = 2**FEATURE_BITS
# Each sparse entry takes 8 bytes when collected for training, so this caps a sample at 64 MiB.
MAX_ENTRIES = 2**23
MAX_SHAPE_LENGTH = 12
PHRASE_WORDS = 3
# Character classes for word shapes: lower-case and non-ASCII bytes map to "a", upper-case letters
# to "A" and digits to "0".
SHAPE_TRANSLATION_TABLE = bytes.maketrans(
    bytes(
        [*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *b"0123456789"]
    )
    + bytes(range(0x80, 0x100)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 0x80,
)


@dataclass(frozen=True)
class SparseRows:
    """A CSR sparse matrix with one row per text. Row ``i`` starts at entry ``offsets[i]``."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return list_sums(weights[self.columns] * self.values, self.offsets)

    def column_sums(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Return the sum of each column, weighted by ``row_weights``."""
        weighted_values = np.repeat(row_weights, np.diff(self.offsets)) * self.values
        return np.bincount(self.columns, weighted_values, n_columns)

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        lengths = np.diff(self.offsets)[row_indices]
        entry_indices = concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            self.columns[entry_indices],
            self.values[entry_indices],
            lengths_to_offsets(lengths),
        )

    def keep(self, feature_indices: np.ndarray) -> "SparseRows":
        """Select the given features and reindex them as consecutive columns from 0."""
        index_map = np.full(N_FEATURES, -1)
        index_map[feature_indices] = np.arange(len(feature_indices))
        columns = index_map[self.columns]
        is_selected = columns >= 0
        offsets = lengths_to_offsets(list_sums(is_selected, self.offsets))
        return SparseRows(columns[is_selected], self.values[is_selected], offsets)


def word_presence(texts: pa.Array) -> SparseRows:
    """Return binary bag-of-words features, so a word's value is independent of text length."""
    words = Words.split(texts, ALPHANUMERIC_TABLE)
    columns, offsets = deduplicate_lists(
        _to_feature_indices(words.hashes()), words.offsets
    )
    return SparseRows(columns, np.ones(len(columns), np.float32), offsets)


def style_features(texts: pa.Array) -> SparseRows:
    """Return hashed features for each text's words, word shapes, length and repetition.

    Words and word shapes are weighted by the square root of their relative frequency. A shape
    encodes the word's length and the character classes of its first byte and last two bytes.
    Length and repetition are bucketed and one-hot encoded.
    """
    words = Words.split(texts, WHITESPACE_SPLIT_TABLE)
    char_classes = concat_texts(texts, SHAPE_TRANSLATION_TABLE)[0]
    shapes = np.minimum(words.ends - words.starts, MAX_SHAPE_LENGTH)
    for position in (
        words.starts,
        np.maximum(words.ends - 2, words.starts),
        words.ends - 1,
    ):
        shapes = shapes << 8 | char_classes[position]

    phrases, phrase_offsets = shingles(words, PHRASE_WORDS)
    n_distinct = np.diff(deduplicate_lists(phrases, phrase_offsets)[1])
    diversity_bucket = np.rint(10 * n_distinct / np.maximum(np.diff(phrase_offsets), 1))
    length_bucket = np.rint(np.log2(words.counts + 1))

    word_rows = lengths_to_parent_indices(words.counts)
    text_rows = np.arange(len(texts))
    feature_groups = [(word_rows, words.hashes()), (word_rows, shapes)]
    feature_groups += [(text_rows, diversity_bucket), (text_rows, length_bucket)]
    keys, values = [], []
    for salt, (rows, raw_features) in enumerate(feature_groups):
        columns = _to_feature_indices(
            mix64(raw_features.astype(np.uint64) + np.uint64(salt << 48))
        )
        unique_keys, counts = np.unique(
            rows << FEATURE_BITS | columns, return_counts=True
        )
        keys.append(unique_keys)
        values.append(np.sqrt(counts / np.bincount(rows)[unique_keys >> FEATURE_BITS]))
    keys = np.concatenate(keys)
    values = np.concatenate(values, dtype=np.float32)
    order = np.argsort(keys, kind="stable")
    lengths = np.bincount(keys >> FEATURE_BITS, minlength=len(texts))
    return SparseRows(
        keys[order] % N_FEATURES, values[order], lengths_to_offsets(lengths)
    )


def collect_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    featurise: Callable[[pa.Array], SparseRows],
    max_examples: int,
    max_entries: int,
) -> tuple[SparseRows, np.ndarray]:
    """Collect the features and labels of a sample of labelled texts. Null labels become NaN.

    ``labels`` has ``doc_id`` followed by numeric columns. Rows are sampled in order of id hash, up
    to ``max_examples`` rows and ``max_entries`` sparse entries in total. Rows with no label or no
    text are dropped. Texts that share an id are deduplicated, keeping the largest text hash.
    """
    label_cols = [f"label_{i}" for i in range(len(labels.columns) - 1)]
    sort_keys = [xxhash64("doc_id"), *label_cols]
    sampled_labels = (
        labels.toDF("doc_id", *label_cols)
        .dropna(subset="doc_id")
        .dropna("all", subset=label_cols)
    )
    sampled_labels = sampled_labels.orderBy(*sort_keys).limit(max_examples)
    indexed_labels = materialise(
        sampled_labels.withColumn("example", monotonically_increasing_id())
    )

    def featurise_to_lists(texts: pa.Array) -> list[pa.Array]:
        rows = featurise(texts)
        return [
            to_list_array(values, rows.offsets)
            for values in (rows.columns, rows.values)
        ]

    texts = (
        docs.select("doc_id", "text").dropna().join(broadcast(indexed_labels), "doc_id")
    )
    featurised = texts.select(
        "example",
        *[col(name).cast("double") for name in label_cols],
        xxhash64("text").alias("text_hash"),
        apply_text_udf(
            featurise_to_lists, "columns array<int>, values array<float>", "text"
        ).alias("features"),
    ).select("example", "text_hash", "features.*", *label_cols)
    examples = materialise(get_max_row_per_key(featurised, ["example"], ["text_hash"]))

    sizes = (
        examples.select("example", size("columns").alias("n"))
        .toArrow()
        .sort_by("example")
    )
    ids_within_limit = sizes["example"].to_numpy()[
        np.cumsum(sizes["n"].to_numpy()) <= max_entries
    ]
    sample = examples.where(
        col("example") <= int(ids_within_limit.max(initial=-1))
    ).toArrow()
    sample = sample.sort_by("example")
    columns, offsets = from_list_array(sample["columns"])
    features = SparseRows(columns, from_list_array(sample["values"])[0], offsets)
    return features, np.column_stack([sample[name].to_numpy() for name in label_cols])


def _to_feature_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
