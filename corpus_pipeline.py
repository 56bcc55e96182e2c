"""Five-stage pipeline from raw documents to training shards, persisting each stage's output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Every stage processes texts of any length without truncation, passes extra columns through
unchanged, and returns an empty DataFrame for empty input. Only the last stage adds columns,
overwriting any existing columns with the same names.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fevertrace.jobs.steps import write_if_absent
from fevertrace.llm.decontamination import drop_contaminated
from fevertrace.llm.jaccard import drop_near_duplicates
from fevertrace.llm.languages import fit_language_filter, filter_by_language
from fevertrace.llm.mixing import mix_documents
from fevertrace.llm.queries import N_SHARDS, read_table, rotating_weights
from fevertrace.llm.sharding import assign_shards
from fevertrace.session import build_session
from fevertrace.sources.folders import new_temp_path


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language filter on the labelled documents and drop documents in other languages.

    Null and empty texts are also dropped. A null ``lang`` only excludes a document from training.
    """
    return filter_by_language(docs, fit_language_filter(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact and near-duplicate documents, keeping the smallest id in each group.

    Null ids sort last, and one copy of identical rows is kept. Texts without words never match.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark.

    Null and empty texts are kept. Nothing is dropped if the benchmark is empty.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (at most 3x) each source to reach its target weight.

    Null is treated as a separate source. Texts without words are dropped, and duplicate rows are
    counted separately.
    """
    return mix_documents(docs, rotating_weights)


def pack_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and a slot, keeping duplicate texts together.

    Null texts form one group. A text that exceeds the shard capacity gets its own shard.
    """
    return assign_shards(docs, n_shards=N_SHARDS)


STAGES = [
    ("language_id", filter_languages),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", pack_shards),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage is written to its own subdirectory of ``output_dir``. An interrupted run resumes
    after the last completed stage.
    """
    output_dir = output_dir or new_temp_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        write_if_absent(
            spark, f"{output_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_dir", help="the folder that gets a subfolder for each stage"
    )
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.output_dir)
