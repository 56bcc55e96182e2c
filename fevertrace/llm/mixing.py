"""Mix data sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled once per required epoch, concatenated and split into blocks
with a fixed word count. The schedule maps each slot's van der Corput point to a source using the
cumulative source shares, and a source's n-th slot is assigned its n-th block. As a result, any
contiguous range of slots approximates the source proportions, not just the full run.

Document size is measured in words, delimited by ASCII whitespace.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from fevertrace.llm.arrays import lengths_to_offsets
from fevertrace.llm.columns import apply_text_udf, temp_column_name
from fevertrace.llm.words import WHITESPACE_SPLIT_TABLE, Words
from fevertrace.operators.joins import Lookup
from fevertrace.operators.ranking import add_running_totals
from fevertrace.sources.folders import materialise

BLOCK_WORDS = 2048
MAX_SOURCES = 2**18
Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]


@dataclass(frozen=True)
class Mixture:
    """A data mixture plan.

    ``sources`` has one row per ``source``, with its ``source_no``, ``source_size`` and ``target``.
    ``documents`` has each input row's ``row_no``, ``doc_id``, ``source_no`` and ``size``.
    ``pieces`` lists the document spans in each ``slot``: ``n_words`` words of a row, starting at
    ``first_word``, placed at offset ``position``. Training reads the slots in ascending order.
    """

    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row with its source statistics, words ``taken`` and ``first_slot``."""
        usage_by_row = self.pieces.groupBy("row_no").agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        return (
            self.documents.join(usage_by_row, "row_no", "left")
            .join(broadcast(self.sources), "source_no")
            .withColumn("taken", zeroifnull("taken"))
        )


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 3,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of documents (``doc_id, source, text``) with ``budget`` times their word count.

    ``weights`` is either a mapping from source to weight (missing sources get 0) or a function that
    takes the list of sources in code point order. A source's target is its weighted share of the
    words, capped at ``max_epochs`` times its size; any excess is redistributed to the other sources
    by weight. Targets are rounded to the nearest word, so only a source's last block can be partial.

    A null source is treated as its own source and sorts last. Null or blank texts have size 0 and
    are never sampled, and long texts span multiple blocks. Duplicate rows are separate documents.
    The shuffle uses a seeded hash of the id (which may be null) and the text, so it is
    deterministic. Other columns are ignored, and empty input produces an empty mixture. Raises
    ``ValueError`` if there are more than ``MAX_SOURCES`` sources.
    """
    spark = docs.sparkSession
    doc_sizes = materialise(
        docs.select(
            monotonically_increasing_id().alias("row_no"),
            "doc_id",
            col("source").cast("string").alias("source"),
            _row_fingerprint().alias("identity"),
            apply_text_udf(_count_words, "size bigint", "text")["size"].alias("size"),
        )
    )
    source_plan = _plan_sources(doc_sizes, weights, budget, max_epochs)
    sources = spark.createDataFrame(source_plan)
    source_lookup = broadcast(sources.select(col("source").alias("name"), "source_no"))
    documents = doc_sizes.join(
        source_lookup, col("source").eqNullSafe(col("name"))
    ).drop("source", "name")

    n_blocks = -(-source_plan["quota"].to_numpy() // block_words)
    blocks = _split_into_blocks(documents, sources, block_words, seed)
    pieces = blocks.join(build_source_schedule(spark, n_blocks), ["source_no", "block"])
    source_stats = sources.select("source_no", "source", "source_size", "target")
    return Mixture(source_stats, documents, pieces)


def mix_documents(docs: DataFrame, weights: Weights, **settings: float) -> DataFrame:
    """Return each document, unmodified, as many times as ``plan_mixture`` samples it.

    The document that straddles a source's target is counted if at least half of it is sampled.
    """
    key_col = temp_column_name()
    counts_col = temp_column_name()
    mixture = plan_mixture(docs, weights, **settings)
    usage = mixture.usage()
    n_uses = zeroifnull(F.round(try_divide("taken", "size"))).cast("int")
    # Duplicate rows are indistinguishable, so one representative is emitted per use of any of them.
    counts_by_key = usage.groupBy(col("identity").alias(key_col)).agg(
        struct(count("*").alias("n_rows"), F.max(n_uses).alias("n_uses")).alias(
            counts_col
        )
    )
    is_duplicate = col(counts_col).n_rows > 1
    resample_lookup = Lookup(
        counts_by_key.where(is_duplicate | (col(counts_col).n_uses != 1)),
        [key_col],
        statistics=[count_if(is_duplicate).alias("n_repeated")],
    )
    doc_keys = mixture.documents.withColumnRenamed("identity", key_col)
    docs_with_counts = resample_lookup.attach(
        docs.withColumn(key_col, _row_fingerprint()), "left", doc_keys
    )
    unique_docs = docs_with_counts.where(isnull(counts_col) | ~is_duplicate)
    mixed = _replicate_rows(unique_docs, coalesce(col(counts_col).n_uses, lit(1)))
    if resample_lookup.summary.n_repeated:
        sampled_keys = _replicate_rows(usage, n_uses).select(
            col("identity").alias(key_col)
        )
        representatives = Lookup(
            docs_with_counts.where(is_duplicate).dropDuplicates([key_col]), [key_col]
        )
        mixed = mixed.union(representatives.attach(sampled_keys))
    return mixed.drop(key_col, counts_col)


def allocate_capped_shares(
    weights: np.ndarray, caps: np.ndarray, total: float
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess over a cap (water-filling)."""
    shares = np.zeros(len(weights))
    active = np.flatnonzero(weights > 0)
    order = active[np.argsort(caps[active] / weights[active], kind="stable")]
    # Allocation per unit of weight for a source and all later ones, if all earlier ones are capped.
    remaining_weight = np.cumsum(weights[order][::-1])[::-1]
    levels = (total - np.cumsum(caps[order]) + caps[order]) / remaining_weight
    within_cap = np.flatnonzero(levels * weights[order] <= caps[order])
    level = levels[within_cap[0]] if len(within_cap) else math.inf
    shares[order] = np.minimum(level * weights[order], caps[order])
    return shares


def build_source_schedule(spark: SparkSession, n_blocks: np.ndarray) -> DataFrame:
    """Return a ``slot, source_no, block`` row for every block of every source.

    The first 2^m points are exactly the multiples of 2^-m, so using 2^m slots guarantees that each
    source gets enough. Slots assigned to a source after its last block are dropped. A slot's rank
    within its source is computed from the slot number, so even large sources need no sort.
    """
    total = int(n_blocks.sum())
    n_bits = max(total - 1, 0).bit_length()
    bounds = np.array(
        [(n << n_bits) // max(total, 1) for n in lengths_to_offsets(n_blocks).tolist()]
    )

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch["id"].to_numpy()
            source = np.searchsorted(bounds, _reverse_bits(slots, n_bits), "right") - 1
            n_below_end, n_below_start = _count_earlier_points(
                slots, bounds[[source + 1, source]], n_bits
            )
            rank = n_below_end - n_below_start
            columns = {
                "slot": slots,
                "source_no": source.astype(np.int32),
                "block": rank,
            }
            yield pa.record_batch(columns).filter(rank < n_blocks[source])

    slots = spark.range(2**n_bits if total else 0)
    return slots.mapInArrow(assign_slots, "slot bigint, source_no int, block bigint")


def _reverse_bits(slots: np.ndarray, n_bits: int) -> np.ndarray:
    """Return the van der Corput point of each slot, scaled by 2^n_bits."""
    points = np.zeros_like(slots)
    for bit in range(n_bits):
        points |= (slots >> bit & 1) << (n_bits - 1 - bit)
    return points


def _count_earlier_points(
    slots: np.ndarray, bounds: np.ndarray, n_bits: int
) -> np.ndarray:
    """For each slot, count the earlier slots whose point is below the given bound.

    Each set bit in a slot number corresponds to a run of earlier slots with the same higher bits
    and that bit cleared. The points in a run are evenly spaced, so one division counts them.
    """
    counts = np.zeros_like(bounds)
    min_point = np.zeros_like(slots)
    for bit in reversed(range(n_bits)):
        is_set = slots >> bit & 1
        spacing = 2 ** (n_bits - bit)
        counts += is_set * -((min_point - bounds) // spacing)
        min_point += is_set * (spacing // 2)
    return counts


def _row_fingerprint() -> Column:
    """Build a key from the id and a content hash, shared only by duplicate rows."""
    return struct(
        col("doc_id").alias("id"), xxhash64("source", "text").alias("content")
    )


def _count_words(texts: pa.Array) -> list[np.ndarray]:
    return [Words.split(texts, WHITESPACE_SPLIT_TABLE).counts]


def _plan_sources(
    doc_sizes: DataFrame, weights: Weights, budget: float, max_epochs: float
) -> pa.Table:
    """Compute each source's statistics and its start offset in the concatenation of all epochs."""
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = totals.limit(MAX_SOURCES + 1).toArrow().sort_by("source")
    if len(sources) > MAX_SOURCES:
        raise ValueError(
            f"a mix has at most {MAX_SOURCES} sources; group them more coarsely"
        )
    names = sources["source"].to_pylist()
    sizes = sources["source_size"].to_numpy()
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    if not all(0 <= weight < math.inf for weight in source_weights):
        raise ValueError("weights must be finite and not negative")
    caps = max_epochs * sizes.astype(float)
    targets = allocate_capped_shares(
        np.array(source_weights, float), caps, budget * sizes.sum()
    )
    quotas = np.rint(targets).astype(np.int64)
    n_epochs = -(-quotas // np.maximum(sizes, 1))
    return pa.table(
        {
            "source_no": np.arange(len(names), dtype=np.int32),
            "source": sources["source"],
            "source_size": sizes,
            "target": targets,
            "quota": quotas,
            "n_epochs": n_epochs,
            "source_start": lengths_to_offsets(n_epochs * sizes)[:-1],
        }
    )


def _split_into_blocks(
    documents: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return the document spans that make up each ``block`` of each source, up to its quota."""
    doc_epochs = (
        documents.join(broadcast(sources.where(col("n_epochs") > 0)), "source_no")
        .where(col("size") > 0)
        .withColumn("epoch", explode(sequence(lit(0), col("n_epochs") - 1)))
        .withColumn("draw", xxhash64("identity", "epoch", lit(seed)))
        .select(
            "source_no",
            "epoch",
            "draw",
            "row_no",
            "doc_id",
            "size",
            "source_start",
            "quota",
        )
    )
    start = col("before") - col("source_start")
    block_range = expr(
        f"sequence(start div {block_words}, (end - 1) div {block_words})"
    )
    block_start = col("block") * block_words
    piece_start = greatest("start", block_start)
    return (
        add_running_totals(doc_epochs, ["source_no", "epoch", "draw", "row_no"], "size")
        .withColumns({"start": start, "end": least(start + col("size"), "quota")})
        .where(col("start") < col("end"))
        .withColumn("block", explode(block_range))
        .select(
            "source_no",
            "block",
            (piece_start - block_start).alias("position"),
            "row_no",
            "doc_id",
            "epoch",
            (piece_start - col("start")).alias("first_word"),
            (least("end", block_start + block_words) - piece_start).alias("n_words"),
        )
    )


def _replicate_rows(rows: DataFrame, n_copies: Column) -> DataFrame:
    copy_col = temp_column_name()
    return rows.withColumn(copy_col, explode(array_repeat(lit(0), n_copies))).drop(
        copy_col
    )
