"""Queries that run each operator with standard settings on the full tables in a data directory."""

import warnings
from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size

from fevertrace.llm.decontamination import find_contamination
from fevertrace.llm.jaccard import similarity_groups
from fevertrace.llm.languages import fit_language_filter, identify_languages
from fevertrace.llm.licences import scan_licences
from fevertrace.llm.mixing import Source, plan_mixture
from fevertrace.llm.neighbours import nearest_neighbours
from fevertrace.llm.pseudonyms import pseudonymise
from fevertrace.llm.sharding import assign_shards, record_size, text_digest

N_SHARDS = 40
QUERY_INTERVAL = 20
SOURCE_WEIGHTS = (5, 2, 1)
SECRET_CONFIG_KEY = "spark.fevertrace.pseudonymSecret"
# For demos only: this key is public, so anyone can reverse the pseudonyms generated with it.
DEMO_KEY = "not-a-secret"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of ``<table_name>.parquet`` from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def rotating_weights(sources: Sequence[Source]) -> list[int]:
    """Return one weight per source, cycling through 5, 2, 1."""
    return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))


def is_held_out() -> Column:
    """Return a predicate for the third of the documents held out to evaluate accuracy."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences, their strictest terms and matched sentence ids."""
    scanned_docs = scan_licences(read_table(spark, data_dir, "documents"))
    return scanned_docs.select("doc_id", "licences", "terms", "sentence_ids")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each ``vec_id`` divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.where(col("vec_id") % QUERY_INTERVAL == 0)
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, co-locating identical texts."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        record_size().alias("size"),
        crc32("text").alias("text_crc32"),
        text_digest().alias("digest"),
    )
    return assign_shards(records, col("digest"), col("size"), n_shards=N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping word count and matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mixture of up to 3 epochs."""
    mixture = plan_mixture(read_table(spark, data_dir, "documents"), rotating_weights)
    return mixture.usage().select(
        "doc_id", "size", "source_size", "target", "taken", "first_slot"
    )


def document_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each text using the key in ``spark.fevertrace.pseudonymSecret``."""
    secret_key = spark.conf.get(SECRET_CONFIG_KEY, DEMO_KEY)
    if secret_key == DEMO_KEY:
        warnings.warn(
            f"set {SECRET_CONFIG_KEY}, or anyone can undo these pseudonyms",
            stacklevel=2,
        )
    docs = read_table(spark, data_dir, "documents")
    return pseudonymise(docs, secret_key).select("doc_id", "text", "n_replaced")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on the non-held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_filter(docs.where(~is_held_out()))
    held_out = is_held_out().alias("held_out")
    return identify_languages(docs, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 over 5-word shingles."""
    return similarity_groups(read_table(spark, data_dir, "documents"))


def near_copy_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``near_copy_groups`` plus each document's number of direct near-duplicate matches."""
    return similarity_groups(read_table(spark, data_dir, "documents"), count_links=True)
