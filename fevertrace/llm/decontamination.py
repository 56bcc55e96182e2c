"""Benchmark decontamination: detect and remove test passages from training documents.

The benchmark's word windows (n-grams) are broadcast as a hash set. Every window of every document
is looked up in it, and each hit is verified against the actual words to rule out hash collisions.
This takes a single pass with no shuffle.

A word is a run of letters, digits and non-ASCII characters, with A-Z lower-cased. Each benchmark
item produces sliding windows of ``width`` words. A shorter item produces a single window, and an
empty item produces none.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_union,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    greatest,
    isnull,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from fevertrace.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    to_list_array,
)
from fevertrace.llm.columns import (
    BYTES_PER_ROW,
    broadcast,
    apply_text_udf,
    flatten_struct,
    temp_column_name,
)
from fevertrace.llm.words import ALPHANUMERIC_TABLE, Words, shingles, iter_window_hashes
from fevertrace.operators.joins import Lookup
from fevertrace.operators.ranking import add_running_totals
from fevertrace.operators.reshape import union_by_name
from fevertrace.sources.folders import materialise

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
# Benchmark text per broadcast. The resulting hash set uses about six times as much memory.
MAX_PART_BYTES = 32 * 2**20
FILTER_SLOTS_PER_WINDOW = 16
SPAN_SCHEMA = (
    "struct<first_word: bigint, end_word: bigint, first_byte: int, end_byte: int>"
)
HITS_SCHEMA = f"n_words bigint, items array<string>, spans array<{SPAN_SCHEMA}>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    max_part_bytes: int = MAX_PART_BYTES,
) -> DataFrame:
    """Annotate each document with the overlap between its ``text`` and a benchmark.

    The benchmark has the columns ``item_id`` and ``text``. ``n_hit`` counts how many of a
    document's ``n_words`` words are covered by a matching window. ``spans`` holds the runs of those
    words as half-open word and UTF-8 byte ranges, and ``items`` holds the sorted ids of the matched
    benchmark items. A document is ``contaminated`` if it has hits and they cover at least
    ``min_hit_percent`` of its words.

    Texts are never truncated; a null or empty text has no words. Duplicate documents get identical
    results, and item ids are deduplicated. An item with a null id produces hits but is not listed.
    An empty benchmark flags no documents, and an empty input returns no rows.

    A benchmark larger than ``max_part_bytes`` is broadcast in parts. This gives the same result,
    but costs one pass over the documents per part and a join to combine the hits.
    """
    return flatten_struct(
        *_scan_documents(docs, benchmark, width, min_hit_percent, max_part_bytes)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination`` and return the rest unchanged."""
    scanned_df, result_col = _scan_documents(docs, benchmark, **options)
    return scanned_df.where(~col(result_col).contaminated).drop(result_col)


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Remove the spans found by ``find_contamination`` from ``text``, keeping every document."""
    scanned_df, result_col = _scan_documents(docs, benchmark, **options)
    spans = col(result_col).spans
    text_bytes = col("text").cast("binary")
    clean_segments = zip_with(
        array_prepend(spans.end_byte, 0),
        array_append(spans.first_byte, F.length(text_bytes)),
        lambda start, end: substring(text_bytes, start + 1, end - start).cast("string"),
    )
    clean_text = when(size(spans) > 0, array_join(clean_segments, "")).otherwise(
        col("text")
    )
    return scanned_df.withColumn("text", clean_text).drop(result_col)


def _scan_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    max_part_bytes: int = MAX_PART_BYTES,
) -> tuple[DataFrame, str]:
    """Add a struct column of contamination results, and return the DataFrame and column name."""
    result_col = temp_column_name()
    join_key = temp_column_name()
    other_hits_col = temp_column_name()
    hits = col(result_col)
    *other_parts, last_part = _split_benchmark(benchmark, max_part_bytes)
    if other_parts:
        keyed_df = docs.withColumn(join_key, sha2("text", 256))
        other_hits_df = _find_hits_by_text(
            keyed_df.select(join_key, "text"), other_parts, width
        ).toDF(join_key, other_hits_col)
        docs = Lookup(other_hits_df, [join_key]).attach(keyed_df, "left")
    scanned_df = docs.withColumn(result_col, _find_hits(last_part, width))
    if other_parts:
        merged_hits = when(isnull(other_hits_col), hits).otherwise(
            _merge_hits(hits, col(other_hits_col))
        )
        scanned_df = scanned_df.withColumn(result_col, merged_hits).drop(
            join_key, other_hits_col
        )

    n_hit = aggregate(
        hits.spans,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    result = struct(
        hits.n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        hits["items"].alias("items"),
        hits.spans.alias("spans"),
        ((n_hit > 0) & (100 * n_hit >= min_hit_percent * hits.n_words)).alias(
            "contaminated"
        ),
    )
    return scanned_df.withColumn(result_col, result), result_col


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split the benchmark into parts that are each below ``max_bytes``, excluding their last item."""
    sized_df = benchmark.where(col("text").isNotNull()).select(
        col("item_id").cast("string"),
        "text",
        (octet_length(concat_ws("", "item_id", "text")) + BYTES_PER_ROW).alias(
            "n_bytes"
        ),
    )
    total_bytes = sized_df.agg(zeroifnull(F.sum("n_bytes"))).first()[0]
    if total_bytes <= max_bytes:
        return [sized_df]
    cumulative_df = materialise(
        add_running_totals(sized_df, [xxhash64("item_id", "text")], "n_bytes")
    )
    starts = range(0, total_bytes, max_bytes)
    return [
        cumulative_df.where(col("before").between(start, start + max_bytes - 1))
        for start in starts
    ]


def _find_hits(part: DataFrame, width: int) -> Column:
    items = part.select("item_id", "text").toArrow()
    columns = (column.combine_chunks() for column in items.columns)
    broadcast_windows = broadcast(
        part.sparkSession, WindowSet.of_items(*columns, width)
    )
    return apply_text_udf(
        lambda texts: broadcast_windows.value.scan(texts), HITS_SCHEMA, "text"
    )


def _find_hits_by_text(
    texts_df: DataFrame, parts: list[DataFrame], width: int
) -> DataFrame:
    """Collect the matched items and spans from all parts, for each text key that has hits."""
    keyed_df = texts_df.toDF("key", "text")
    scan_dfs = (
        keyed_df.select("key", _find_hits(part, width).alias("hits")) for part in parts
    )
    hits_df = union_by_name(
        materialise(df.where(size("hits.spans") > 0).distinct()) for df in scan_dfs
    )
    agg_exprs = [
        flatten(collect_list(f"hits.{name}")).alias(name) for name in ("items", "spans")
    ]
    return hits_df.groupBy("key").agg(struct(*agg_exprs))


def _merge_hits(left: Column, right: Column) -> Column:
    """Combine the hits from two benchmark parts, merging adjacent or overlapping spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        last_span = try_element_at(acc, lit(-1))
        extended_span = last_span
        for field in ("end_word", "end_byte"):
            extended_span = extended_span.withField(
                field, greatest(last_span[field], span[field])
            )
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended_span)
        appended = array_append(acc, span)
        return when(span.first_word <= last_span.end_word, merged).otherwise(appended)

    sorted_spans = sort_array(concat(left.spans, right.spans))
    spans = aggregate(sorted_spans, array().cast(f"array<{SPAN_SCHEMA}>"), merge_span)
    items = sort_array(array_union(left["items"], right["items"]))
    return left.withField("items", items).withField("spans", spans)


@dataclass(frozen=True)
class WindowSet:
    """An index of the distinct word windows in a set of benchmark items, sorted by hash.

    The text of window ``i`` is ``content[starts[i]:ends[i]]``, and the items containing it are
    ``items[item_offsets[i]:item_offsets[i + 1]]``. ``flags`` is a prefilter on the leading hash
    bits that rejects most non-matching windows without a binary search.
    """

    hashes: np.ndarray
    flags: np.ndarray
    content: bytes
    starts: np.ndarray
    ends: np.ndarray
    items: np.ndarray
    item_offsets: np.ndarray
    item_ids: pa.Array
    lengths: frozenset[int]

    @classmethod
    def of_items(cls, item_ids: pa.Array, texts: pa.Array, width: int) -> "WindowSet":
        """Build the window index from benchmark item ids and texts."""
        words = Words.split(texts, ALPHANUMERIC_TABLE)
        hashes, offsets = shingles(words, width)
        order = np.argsort(hashes)
        hashes = hashes[order]
        items = lengths_to_parent_indices(np.diff(offsets))[order]
        first_words = concat_ranges(words.offsets[:-1], np.diff(offsets))[order]
        lengths = np.minimum(words.counts, width)
        content, positions = words.squeezed()
        starts = positions[first_words]
        ends = positions[first_words + lengths[items]]

        is_first = np.ones(len(hashes), bool)
        for i in (np.flatnonzero(hashes[1:] == hashes[:-1]) + 1).tolist():
            is_first[i] = (
                content[starts[i] : ends[i]] != content[starts[i - 1] : ends[i - 1]]
            )
        flags = np.zeros(
            2 ** (FILTER_SLOTS_PER_WINDOW * len(hashes) // 2 + 1).bit_length(), bool
        )
        flags[_leading_bits(hashes, len(flags))] = True
        return cls(
            hashes[is_first],
            flags,
            content,
            starts[is_first].astype(np.int32),
            ends[is_first].astype(np.int32),
            items.astype(np.int32),
            np.append(np.flatnonzero(is_first), len(items)).astype(np.int32),
            item_ids,
            frozenset(lengths[lengths > 0].tolist()),
        )

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, list[list[str]], pa.Array]:
        """Return the word count, matched item ids and hit spans of each text."""
        words = Words.split(texts, ALPHANUMERIC_TABLE)
        # Add a padding slot after each text so that spans cannot cross text boundaries.
        deltas = np.zeros(len(words.starts) + len(texts), np.int32)
        matched_ids = [set() for _ in range(len(texts))]
        for length, text_indices, first_words, window_indices in self._occurrences(
            words
        ):
            np.add.at(deltas, first_words + text_indices, 1)
            np.add.at(deltas, first_words + text_indices + length, -1)
            for text_index, item_ids in self._items_by_text(
                text_indices, window_indices
            ):
                matched_ids[text_index].update(item_ids)
        return (
            words.counts,
            [sorted(ids) for ids in matched_ids],
            _extract_hit_spans(words, np.cumsum(deltas) > 0),
        )

    def _occurrences(self, words: Words) -> Iterator[tuple]:
        """Yield each window length with the text, first-word and window indices of verified hits."""
        content, positions = words.squeezed()
        for length, hashes in iter_window_hashes(
            words.hashes(), max(self.lengths, default=0)
        ):
            if length not in self.lengths:
                continue
            candidates = np.flatnonzero(
                self.flags[_leading_bits(hashes, len(self.flags))]
            )
            lower_bounds = np.searchsorted(self.hashes, hashes[candidates], "left")
            n_matches = (
                np.searchsorted(self.hashes, hashes[candidates], "right") - lower_bounds
            )
            first_words = np.repeat(candidates, n_matches)
            window_indices = concat_ranges(lower_bounds, n_matches)
            text_indices = words.text_of(first_words)
            doc_slices = map(
                slice, positions[first_words], positions[first_words + length]
            )
            benchmark_slices = map(
                slice, self.starts[window_indices], self.ends[window_indices]
            )
            is_equal = [
                content[a] == self.content[b]
                for a, b in zip(doc_slices, benchmark_slices, strict=True)
            ]
            is_hit = np.array(is_equal, bool) & (
                first_words + length <= words.offsets[text_indices + 1]
            )
            yield length, text_indices[is_hit], first_words[is_hit], window_indices[
                is_hit
            ]

    def _items_by_text(
        self, text_indices: np.ndarray, window_indices: np.ndarray
    ) -> Iterator[tuple[int, list]]:
        unique_indices, group_starts = np.unique(text_indices, return_index=True)
        for text_index, group in zip(
            unique_indices.tolist(),
            np.split(window_indices, group_starts[1:]),
            strict=False,
        ):
            windows = np.unique(group)
            starts = self.item_offsets[windows]
            items = self.items[
                concat_ranges(starts, self.item_offsets[windows + 1] - starts)
            ]
            yield text_index, self.item_ids.take(
                np.unique(items)
            ).drop_null().to_pylist()


def _leading_bits(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    return (hashes >> np.uint64(65 - n_slots.bit_length())).view(np.int64)


def _extract_hit_spans(words: Words, is_hit: np.ndarray) -> pa.ListArray:
    """Convert a per-word hit mask, with one padding slot after each text, into spans per text."""
    padded_offsets = words.offsets + np.arange(len(words.offsets))
    edges = np.flatnonzero(np.diff(is_hit, prepend=False))
    text_indices = np.searchsorted(padded_offsets, edges[::2], "right") - 1
    first_words = edges[::2] - text_indices
    end_words = edges[1::2] - text_indices
    spans = {
        "first_word": first_words - words.offsets[text_indices],
        "end_word": end_words - words.offsets[text_indices],
        "first_byte": words.starts[first_words] - words.text_starts[text_indices],
        "end_byte": words.ends[end_words - 1] - words.text_starts[text_indices],
    }
    n_spans = np.bincount(text_indices, minlength=len(words.counts))
    return to_list_array(
        pa.record_batch(spans).to_struct_array(), lengths_to_offsets(n_spans)
    )
