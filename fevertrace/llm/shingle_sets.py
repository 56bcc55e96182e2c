"""Build the shingle sets of a corpus and compress them to their shared shingles.

A shingle unique to one set counts towards that set's size but not towards any overlap, so it can be
dropped. Shingles that occur in exactly the same sets are merged into one token, weighted by their
count. A pair of near-duplicates thus reduces to a few tokens, and most other texts to almost none.

A set is keyed by its size and a 64-bit ``fingerprint`` of its shingles, so duplicates share a key.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from fevertrace.llm.arrays import (
    deduplicate_lists,
    list_sums,
    lengths_to_offsets,
    is_run_start,
    lengths_to_parent_indices,
    run_offsets,
    mix64,
    to_list_array,
)
from fevertrace.llm.columns import broadcast, apply_text_udf, chunk_texts
from fevertrace.llm.words import WHITESPACE_SPLIT_TABLE, Words, shingles

SET_KEY = ("fingerprint", "size")
# A posting is a (set, shingle) pair. A task holds at most about one bucket in memory at a time.
POSTINGS_PER_BUCKET = 2**21
# A task flushes its buffer once it holds this many postings per bucket.
POSTINGS_PER_PARCEL = 2**12
# Number of emitted set keys that each task caches to skip duplicates before the shuffle.
REMEMBERED_SETS = 2**18
# One in this many postings is sampled as a probe. Probes are only used to detect hot shingles,
# which affects partitioning but not the result.
PROBE_INTERVAL = 2**10
MIN_HOT_PROBES = 16
MAX_HOT_SHINGLES = 2**21
# Screening samples this multiple of the largest fraction of unique shingles a matching set can
# have. This affects how many sets are pruned early, but not which sets match.
SCREEN_MARGIN = 1.5
DESCRIPTION = "fingerprint bigint, size int, n_screened int, probes array<bigint>"
PARCEL = (
    "bucket bigint, fingerprint binary, size binary, n_shingles binary, shingle binary"
)
TOKEN = "fingerprint bigint, size int, n_sets bigint, token bigint, weight bigint"


@dataclass(frozen=True)
class Sets:
    """A columnar batch of shingle sets, each holding all or a subset of its shingles."""

    fingerprints: np.ndarray
    sizes: np.ndarray
    lengths: np.ndarray
    shingles: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> "Sets":
        """Build the full shingle set of each text."""
        hashes, offsets = deduplicate_lists(
            *shingles(Words.split(texts, WHITESPACE_SPLIT_TABLE), width)
        )
        hashes = mix64(hashes)
        sizes = np.diff(offsets).astype(np.int32)
        return cls(list_sums(mix64(hashes), offsets), sizes, sizes, hashes)

    @classmethod
    def of_parcels(cls, packed_rows: pa.Table) -> "Sets":
        """Deserialise the rows produced by ``Sets.parcels``."""
        dtypes = (np.uint64, np.int32, np.int32, np.uint64)
        buffers = (b"".join(column.to_pylist()) for column in packed_rows.columns[1:])
        return cls(*map(np.frombuffer, buffers, dtypes))

    @classmethod
    def concatenate(cls, batches: Iterable["Sets"]) -> "Sets":
        """Concatenate multiple batches of sets into one."""
        columns = zip(*(vars(batch).values() for batch in batches), strict=True)
        return cls(*map(np.concatenate, columns))

    def where(self, mask: np.ndarray) -> "Sets":
        """Filter the sets by a boolean mask."""
        selected_shingles = self.shingles[np.repeat(mask, self.lengths)]
        return Sets(
            self.fingerprints[mask],
            self.sizes[mask],
            self.lengths[mask],
            selected_shingles,
        )

    def lowest(self, share: float) -> "Sets":
        """Return the same sets with only the shingles in the lowest ``share`` of the hash range."""
        if share >= 1:
            return self
        is_sampled = self.shingles < np.uint64(share * 2**64)
        lengths = list_sums(is_sampled, lengths_to_offsets(self.lengths)).astype(
            np.int32
        )
        return Sets(self.fingerprints, self.sizes, lengths, self.shingles[is_sampled])

    def parcels(self, buckets: np.ndarray) -> pa.RecordBatch:
        """Serialise to one row per bucket, holding the bucket's shingles and their set keys."""
        order = np.argsort(buckets, kind="stable")
        buckets = buckets[order]
        set_indices = lengths_to_parent_indices(self.lengths, np.int32)[order]
        set_offsets = run_offsets(buckets, set_indices)
        run_set_indices = set_indices[set_offsets[:-1]]
        bucket_offsets = run_offsets(buckets[set_offsets[:-1]])
        return pa.record_batch(
            {
                "bucket": buckets[set_offsets[bucket_offsets[:-1]]].astype(np.int64),
                "fingerprint": _to_binary_array(
                    self.fingerprints[run_set_indices], bucket_offsets
                ),
                "size": _to_binary_array(self.sizes[run_set_indices], bucket_offsets),
                "n_shingles": _to_binary_array(
                    np.diff(set_offsets).astype(np.int32), bucket_offsets
                ),
                "shingle": _to_binary_array(
                    self.shingles[order], set_offsets[bucket_offsets]
                ),
            }
        )


@dataclass(frozen=True)
class HotShingles:
    """Sorted shingles too frequent for one task, with the estimated number of sets for each."""

    shingles: np.ndarray
    n_sets: np.ndarray

    def estimate(self, hashes: np.ndarray) -> np.ndarray:
        """Return the estimated number of sets containing each shingle, or 0 if it is not hot."""
        if len(self.shingles) == 0:
            return np.zeros(len(hashes), np.int64)
        indices = np.minimum(
            np.searchsorted(self.shingles, hashes), len(self.shingles) - 1
        )
        return np.where(self.shingles[indices] == hashes, self.n_sets[indices], 0)


def compute_screening_fraction(threshold: Fraction) -> float:
    """Return the fraction of shingles needed to prune most sets that have no near-duplicate."""
    return min(SCREEN_MARGIN * float(1 - threshold), 1.0)


def summarise_shingle_set(text: str, width: int, share: float) -> Column:
    """Return a struct with the ``fingerprint``, ``size`` and ``probes`` of a text's shingle set.

    Its ``n_screened`` field counts the shingles in the lowest ``share`` of the hash range.
    """

    def summarise_batch(texts: pa.Array) -> tuple:
        sets = Sets.of_texts(texts, width)
        posting_hashes = mix64(sets.shingles ^ np.repeat(sets.fingerprints, sets.sizes))
        is_probe = posting_hashes < np.uint64(2**64 // PROBE_INTERVAL - 1)
        n_probes = list_sums(is_probe, lengths_to_offsets(sets.sizes))
        probes = to_list_array(
            sets.shingles[is_probe].view(np.int64), lengths_to_offsets(n_probes)
        )
        return (
            sets.fingerprints.view(np.int64),
            sets.sizes,
            sets.lowest(share).lengths,
            probes,
        )

    return apply_text_udf(summarise_batch, DESCRIPTION, text)


def compute_overlap_bounds(
    texts: DataFrame, sets: DataFrame, width: int, share: float
) -> DataFrame:
    """Add ``max_overlap``, an upper bound on each set's overlap with any other set.

    ``texts`` has a single text column, and ``sets`` is the materialised ``summarise_shingle_set``
    output for each distinct set. Only the lowest ``share`` of the hash range is shuffled. Shingles
    in that range that are unique to one set cannot overlap, and all others are assumed to, so the
    bound always holds.
    """
    tokens_df = _tokenise_buckets(texts, sets, width, share)
    shared_counts_df = tokens_df.groupBy(*SET_KEY).agg(F.sum("weight").alias("shared"))
    n_unique = col("n_screened") - zeroifnull("shared")
    return sets.join(shared_counts_df, list(SET_KEY), "left").select(
        *sets.columns, (col("size") - n_unique).alias("max_overlap")
    )


def shared_tokens(texts: DataFrame, sets: DataFrame, width: int) -> DataFrame:
    """Return the tokens of each set that shares a shingle with another set, rarest first.

    Inputs are the same as for ``compute_overlap_bounds``. The result has the set key, ``tokens``
    and their ``weights``, which sum to ``shared``. All sets use the same global token order.
    """
    sorted_entries = sort_array(collect_list(struct("n_sets", "token", "weight")))
    return (
        _tokenise_buckets(texts, sets, width, share=1.0)
        .repartition(*SET_KEY)
        .groupBy(*SET_KEY, "n_sets", "token")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(*SET_KEY)
        .agg(F.sum("weight").alias("shared"), sorted_entries.alias("entries"))
        .select(*SET_KEY, "shared", "entries.token", "entries.weight")
        .withColumnsRenamed({"token": "tokens", "weight": "weights"})
    )


def _tokenise_buckets(
    texts: DataFrame, sets: DataFrame, width: int, share: float
) -> DataFrame:
    """Bucket the shingles in the lowest ``share`` of the hash range and tokenise each bucket."""
    spark = texts.sparkSession
    totals = sets.agg(F.sum("size"), F.sum(size("probes"))).first()
    n_postings, n_probes = (total or 0 for total in totals)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(math.ceil(share * n_postings / POSTINGS_PER_BUCKET), n_partitions)
    flush_size = min(n_buckets * POSTINGS_PER_PARCEL, POSTINGS_PER_BUCKET)
    broadcast_hot_shingles = broadcast(spark, _find_hot_shingles(sets, n_probes))

    def pack_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for set_batch in _iter_shingle_sets(batches, width, share, flush_size):
            yield set_batch.parcels(
                _assign_buckets(set_batch, broadcast_hot_shingles.value, n_buckets)
            )

    def tokenise_bucket(packed_rows: pa.Table) -> pa.Table:
        return _build_bucket_tokens(
            _deduplicate_sets(Sets.of_parcels(packed_rows)),
            broadcast_hot_shingles.value,
        )

    return (
        texts.mapInArrow(pack_postings, PARCEL)
        .groupBy("bucket")
        .applyInArrow(tokenise_bucket, TOKEN)
    )


def _find_hot_shingles(sets: DataFrame, n_probes: int) -> HotShingles:
    """Collect the hot shingles to the driver, using the probes to estimate their frequency.

    Each must account for at least ``1 / MAX_HOT_SHINGLES`` of all probes, which caps the result at
    ``MAX_HOT_SHINGLES`` entries.
    """
    min_count = max(MIN_HOT_PROBES, math.ceil(n_probes / MAX_HOT_SHINGLES))
    counts_df = (
        sets.select(explode("probes").alias("shingle")).groupBy("shingle").count()
    )
    hot_counts = counts_df.where(col("count") >= min_count).toArrow()
    hashes = hot_counts["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return HotShingles(
        hashes[order], hot_counts["count"].to_numpy()[order] * PROBE_INTERVAL
    )


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int, share: float, flush_size: int
) -> Iterator[Sets]:
    """Yield a partition's hash-sampled shingle sets in batches, skipping recent duplicates."""
    seen_keys, buffer, n_buffered = set(), [], 0
    for texts in (chunk for batch in batches for chunk in chunk_texts(batch.column(0))):
        sets = Sets.of_texts(texts, width).lowest(share)
        is_new = []
        if len(seen_keys) > REMEMBERED_SETS:
            seen_keys.clear()
        for key in zip(sets.fingerprints.tolist(), sets.sizes.tolist(), strict=True):
            is_new.append(key not in seen_keys)
            seen_keys.add(key)
        buffer.append(sets.where(np.array(is_new)))
        n_buffered += len(buffer[-1].shingles)
        if n_buffered >= flush_size:
            yield Sets.concatenate(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield Sets.concatenate(buffer)


def _assign_buckets(
    sets: Sets, hot_shingles: HotShingles, n_buckets: int
) -> np.ndarray:
    """Bucket each posting by its shingle, or by its set if the shingle is hot, to avoid skew."""
    is_hot = hot_shingles.estimate(sets.shingles) > 0
    keys = np.where(is_hot, np.repeat(sets.fingerprints, sets.lengths), sets.shingles)
    return (keys % np.uint64(n_buckets)).astype(np.min_scalar_type(n_buckets))


def _deduplicate_sets(sets: Sets) -> Sets:
    key_order = np.lexsort((sets.sizes, sets.fingerprints))
    is_first = np.empty(len(sets.sizes), bool)
    is_first[key_order] = is_run_start(
        sets.fingerprints[key_order], sets.sizes[key_order]
    )
    return sets.where(is_first)


def _find_shared_postings(
    sets: Sets, hot_shingles: HotShingles
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and set indices of postings whose shingle is hot or shared."""
    order = np.argsort(sets.shingles)
    hashes = sets.shingles[order]
    is_first = is_run_start(hashes)
    is_shared = ~(is_first & np.append(is_first[1:], True))
    indices = np.minimum(
        np.searchsorted(hashes, hot_shingles.shingles), len(hashes) - 1
    )
    is_shared[indices[hashes[indices] == hot_shingles.shingles]] = True
    return (
        hashes[is_shared],
        lengths_to_parent_indices(sets.lengths, np.int32)[order[is_shared]],
    )


def _build_bucket_tokens(sets: Sets, hot_shingles: HotShingles) -> pa.Table:
    """Build the weighted tokens of one bucket.

    A hot shingle's postings are spread across buckets, so it is kept as its own token.
    """
    hashes, set_indices = _find_shared_postings(sets, hot_shingles)
    shingle_offsets = run_offsets(hashes)
    distinct_hashes = hashes[shingle_offsets[:-1]]
    set_counts = np.diff(shingle_offsets)
    posting_list_hashes = list_sums(
        mix64(sets.fingerprints + sets.sizes.astype(np.uint64))[set_indices],
        shingle_offsets,
    )
    hot_counts = hot_shingles.estimate(distinct_hashes)
    tokens = np.repeat(
        np.where(hot_counts > 0, distinct_hashes, posting_list_hashes), set_counts
    )
    n_sets = np.repeat(np.where(hot_counts > 0, hot_counts, set_counts), set_counts)

    order = np.lexsort((tokens, set_indices))
    token_offsets = run_offsets(set_indices[order], tokens[order])
    first_indices = order[token_offsets[:-1]]
    return pa.table(
        {
            "fingerprint": sets.fingerprints[set_indices[first_indices]].view(np.int64),
            "size": sets.sizes[set_indices[first_indices]],
            "n_sets": n_sets[first_indices],
            "token": tokens[first_indices].view(np.int64),
            "weight": np.diff(token_offsets),
        }
    )


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each list as raw bytes, which Spark can shuffle without decoding the elements."""
    buffers = [(offsets * values.itemsize).astype(np.int32), values]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )
