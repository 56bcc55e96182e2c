"""Topic modelling with latent Dirichlet allocation (LDA), fitted by expectation maximisation (EM).

Each pass distributes every document-word count across the topics, then aggregates by word and by
document. Both sets of topic counts are DataFrames, so the vocabulary and corpus can be any size.

The input is partitioned once into tiles of bounded size. In each pass, a tile receives the topic
counts of its words and documents and returns partial sums for the next pass. These counts are never
collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    log1p,
    pmod,
    posexplode,
    signum,
    spark_partition_id,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fevertrace.operators.ranking import top_k
from fevertrace.operators.reshape import union_by_name
from fevertrace.sources.folders import (
    leaves_only_result,
    materialise,
    materialise_with_metrics,
)

# Dirichlet pseudo-counts for the topic-word and document-topic distributions.
WORD_PRIOR, TOPIC_PRIOR = 0.05, 0.1
# EM is initialised by clustering this many documents, each feature-hashed to a fixed-length vector.
N_SEEDS, SKETCH_LENGTH = 512, 1024
N_STARTS, STEPS_PER_START = 10, 15
# Larger tiles amortise shuffling a word's topic counts, but each tile must fit in a task's memory.
COUNTS_PER_TILE = 4_000_000


@dataclass(frozen=True)
class TopicModel:
    """``words`` has ``topic, word, weight``; ``mixes`` has the document id and ``topic, weight``."""

    words: DataFrame
    mixes: DataFrame


def fit_topic_model(
    counts: DataFrame,
    document: str,
    n_topics: int,
    n_leading_words: int = 10,
    n_passes: int = 8,
    seed: int = 0,
) -> TopicModel:
    """Fit an LDA model to a DataFrame of ``document, word, n`` without nulls.

    A word's weight is its probability in the topic; a topic's is its proportion of the document.
    """
    topic_counts_df = _fit_topic_counts(
        counts.select(document, "word", "n"), document, n_topics, n_passes, seed
    )
    topic_counts = [col(f"n_{topic}") for topic in range(n_topics)]
    totals = topic_counts_df.agg(*_total_count_exprs(n_topics)).first()

    def explode_by_topic(key: str, weights: list[Column]) -> DataFrame:
        exploded = posexplode(array(*weights)).alias("topic", "weight")
        return topic_counts_df.where(isnotnull(key)).select(key, exploded)

    words_df = explode_by_topic(
        "word", _word_probabilities(topic_counts, totals)
    ).select("topic", "word", "weight")
    smoothed_length = sum(topic_counts) + n_topics * TOPIC_PRIOR
    return TopicModel(
        top_k(words_df, [desc("weight"), "word"], n_leading_words, by=["topic"]).drop(
            "place"
        ),
        explode_by_topic(
            document, [(n + TOPIC_PRIOR) / smoothed_length for n in topic_counts]
        ),
    )


@leaves_only_result
def _fit_topic_counts(
    counts: DataFrame, document: str, n_topics: int, n_passes: int, seed: int
) -> DataFrame:
    """Run EM and return one row per word and one per document, with expected counts ``n_<topic>``."""
    counts, metrics = materialise_with_metrics(counts, count("*").alias("n_rows"))
    n_cores = counts.sparkSession.sparkContext.defaultParallelism
    n_tiles = max(n_cores, math.ceil(metrics.n_rows / COUNTS_PER_TILE))
    tiles_df, slots_df = _partition_into_tiles(counts, document, n_tiles)

    topic_cols = [f"n_{topic}" for topic in range(n_topics)]
    seeded_df = counts.join(
        broadcast(_select_seed_documents(counts, document, n_topics, seed)), document
    )
    initial_sums = [
        F.sum(col("n") * (col("start") == topic).cast("double")).alias(name)
        for topic, name in enumerate(topic_cols)
    ]
    initial_df = seeded_df.groupingSets([[document], ["word"]], document, "word").agg(
        *initial_sums
    )
    topic_counts_df, totals = _aggregate_tile_updates(
        union_by_name([slots_df, initial_df]), document, topic_cols
    )
    for _ in range(n_passes):
        updates_df = _compute_tile_updates(
            tiles_df, topic_counts_df, totals, document, topic_cols
        )
        topic_counts_df, totals = _aggregate_tile_updates(
            updates_df, document, topic_cols
        )
    return topic_counts_df.drop("_slots")


def _partition_into_tiles(
    counts: DataFrame, document: str, n_tiles: int
) -> tuple[DataFrame, DataFrame]:
    """Return each ``_tile`` with its counts, and the local ``_slot`` index of its words and documents.

    ``_cells`` is a compressed sparse count matrix indexed by slot. A long document can span many tiles.
    """

    def encode_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (buffered := list(batches)):
            return
        partition = pa.Table.from_batches(buffered)
        documents = partition[document].combine_chunks().dictionary_encode()
        words = partition["word"].combine_chunks().dictionary_encode()
        word_slots = words.indices.to_numpy() + len(documents.dictionary)
        cells = pa.table(
            {"document": documents.indices, "word": word_slots, "n": partition["n"]}
        )
        sink = pa.BufferOutputStream()
        pq.write_table(
            cells.take(np.lexsort([documents.indices, word_slots])),
            sink,
            compression="zstd",
            use_dictionary=["n"],
            column_encoding=dict.fromkeys(["document", "word"], "DELTA_BINARY_PACKED"),
        )
        columns = {
            document: documents.dictionary,
            "word": words.dictionary,
            "_cells": [sink.getvalue().to_pybytes()],
        }
        tables = [pa.table({name: values}) for name, values in columns.items()]
        output = pa.concat_tables(tables, promote_options="default")
        output = output.append_column(
            "_tile", pa.repeat(partition["_tile"][0], len(output))
        )
        slot_ids = pa.array(np.arange(len(output), dtype=np.int32))
        yield from output.append_column("_slot", slot_ids).to_batches()

    partitioned_df = counts.dropna().repartitionByRange(n_tiles, document, "word")
    key_ddl = counts.select(document, "word").schema.toNullable().toDDL()
    tiled_df = partitioned_df.withColumn("_tile", spark_partition_id())
    encoded_df = materialise(
        tiled_df.mapInArrow(
            encode_tile, f"{key_ddl}, _cells binary, _tile int, _slot int"
        )
    )
    is_slot = isnull("_cells")
    return encoded_df.where(~is_slot).select("_tile", "_cells"), encoded_df.where(
        is_slot
    ).drop("_cells")


def _compute_tile_updates(
    tiles_df: DataFrame,
    topic_counts_df: DataFrame,
    totals: Row,
    document: str,
    topic_cols: list[str],
) -> DataFrame:
    """Run the E-step, returning each tile's partial topic counts for its words and documents."""

    def run_e_step(tile: pa.Table, slots: pa.Table) -> pa.Table:
        cells = pq.ParquetFile(pa.BufferReader(tile["_cells"][0].as_buffer())).read()
        documents, words = (
            cells[key].to_numpy().astype(np.intp) for key in ("document", "word")
        )
        slots = slots.sort_by("_slot")
        factors = [slots[name].to_numpy() for name in topic_cols]
        scale = cells["n"].to_numpy() / sum(
            factor[words] * factor[documents] for factor in factors
        )
        updates = slots.drop_columns(topic_cols)
        for name, factor in zip(topic_cols, factors, strict=True):
            expected = factor[words] * factor[documents] * scale
            sums = np.bincount(documents, expected, len(slots)) + np.bincount(
                words, expected, len(slots)
            )
            updates = updates.append_column(name, pa.array(sums))
        return updates

    word_probs = _word_probabilities([col(name) for name in topic_cols], totals)
    weights = [
        when(isnull("word"), col(name) + TOPIC_PRIOR).otherwise(prob).alias(name)
        for name, prob in zip(topic_cols, word_probs, strict=True)
    ]
    weights_df = topic_counts_df.select(inline("_slots"), document, "word", *weights)
    return (
        tiles_df.groupBy("_tile")
        .cogroup(weights_df.groupBy("_tile"))
        .applyInArrow(run_e_step, weights_df.schema)
    )


def _aggregate_tile_updates(
    updates_df: DataFrame, document: str, topic_cols: list[str]
) -> tuple[DataFrame, Row]:
    """Return the summed counts and tile ``_slots`` of each word and document, plus global totals."""
    sums = [zeroifnull(F.sum(name)).alias(name) for name in topic_cols]
    slots = collect_list(when(isnotnull("_tile"), struct("_tile", "_slot")))
    topic_counts_df = updates_df.groupBy("word", document).agg(
        *sums, slots.alias("_slots")
    )
    return materialise_with_metrics(
        topic_counts_df, *_total_count_exprs(len(topic_cols))
    )


def _total_count_exprs(n_topics: int) -> list[Column]:
    """Build aggregates for vocabulary size and topic totals.

    The totals are halved because each count appears in both a word row and a document row.
    """
    topic_totals = [
        (zeroifnull(F.sum(f"n_{t}")) / 2).alias(f"n_{t}") for t in range(n_topics)
    ]
    return [count("word").alias("n_words"), *topic_totals]


def _word_probabilities(topic_counts: list[Column], totals: Row) -> list[Column]:
    total_prior = max(totals.n_words, 1) * WORD_PRIOR
    return [
        (n + WORD_PRIOR) / (totals[f"n_{t}"] + total_prior)
        for t, n in enumerate(topic_counts)
    ]


def _select_seed_documents(
    counts: DataFrame, document: str, n_topics: int, seed: int
) -> DataFrame:
    """Assign a ``start`` topic to sampled documents. Random initialisation converges far more slowly."""
    shuffled_df = (
        counts.select(document).distinct().orderBy(xxhash64(document, lit(seed)))
    )
    doc_freq = count("*").over(Window.partitionBy("word"))
    word_hash = xxhash64("word")
    signed_tfidf = signum(word_hash) * sqrt("n") * log1p(N_SEEDS / col("n_users"))
    hashed_features = (
        counts.join(broadcast(shuffled_df.limit(N_SEEDS)), document)
        .withColumn("n_users", doc_freq)
        .groupBy(document, pmod(word_hash, lit(SKETCH_LENGTH)).alias("cell"))
        # Down-weight words found in only one sampled document: they say little about similarity.
        .agg(
            F.sum(signed_tfidf * when(col("n_users") > 1, 1).otherwise(0.01)).alias(
                "weight"
            )
        )
        .toArrow()
        .sort_by(document)
    )
    documents = hashed_features[document].combine_chunks().dictionary_encode()
    sketches = np.zeros((len(documents.dictionary), SKETCH_LENGTH))
    sketches[documents.indices, hashed_features["cell"]] = np.round(
        hashed_features["weight"], 6
    )
    initial_topics = (
        _group(sketches, n_topics, np.random.default_rng(seed))
        if len(hashed_features)
        else []
    )
    seed_columns = {
        document: documents.dictionary,
        "start": pa.array(initial_topics, pa.int32()),
    }
    return counts.sparkSession.createDataFrame(pa.table(seed_columns))


def _group(sketches: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Return cluster labels from the best of several k-means++ restarts using cosine similarity."""

    def l2_normalise(vectors: np.ndarray) -> np.ndarray:
        return vectors / np.maximum(
            np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12
        )

    def run_kmeans() -> np.ndarray:
        similarity = np.empty((len(points), 0))
        for _ in range(k):
            sampling_weights = (1 - similarity.max(axis=1, initial=0)) ** 2 + 1e-12
            centroid = rng.choice(points, p=sampling_weights / sampling_weights.sum())
            similarity = np.column_stack([similarity, points @ centroid])
        for _ in range(STEPS_PER_START):
            similarity = (
                points @ l2_normalise(np.eye(k)[similarity.argmax(axis=1)].T @ points).T
            )
        return similarity

    points = l2_normalise(sketches)
    runs = (run_kmeans() for _ in range(N_STARTS))
    return max(runs, key=lambda similarity: similarity.max(axis=1).sum()).argmax(axis=1)
