"""Corpus analysis: word positions, word frequencies and stop word removal.

Word counts are partially aggregated before the shuffle, so frequent words do not become hot keys.
The stop word list has no broadcast hint: Spark broadcasts it if its files are small, and otherwise
joins it to the aggregated counts, which have one row per word.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    asc,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    inline,
    isnull,
    lag,
    lit,
    log,
    log2,
    max_by,
    min_by,
    posexplode,
    posexplode_outer,
    rint,
    size,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from fevertrace.functions.generators import evaluate_once
from fevertrace.functions.text import fold_word, has_word, split_words
from fevertrace.operators.joins import Lookup
from fevertrace.operators.ranking import SortOrder, assign_range_buckets, top_k
from fevertrace.sources.folders import materialise, materialise_with_metrics

BIGRAM_COLUMNS = ("first_word", "second_word")


def explode_words(
    lines_df: DataFrame, text_col: str, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per word, with its line's ``keep_cols`` and its 1-based ``word_no``."""
    words_df = lines_df.select(
        *keep_cols, posexplode(split_words(col(text_col))).alias("word_no", "word")
    )
    return words_df.withColumn("word_no", col("word_no") + 1)


def get_first_words(
    lines_df: DataFrame, text_col: str, line_order: Sequence[str], k: int
) -> DataFrame:
    """Return the first ``k`` words in reading order, exploding only the first ``k`` non-blank lines."""
    first_lines_df = (
        lines_df.where(has_word(col(text_col))).orderBy(*line_order).limit(k)
    )
    words_df = explode_words(first_lines_df, text_col, line_order)
    return top_k(words_df, [*line_order, "word_no"], k).select(
        "place", *line_order, "word"
    )


def count_words(
    lines_df: DataFrame, text_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences of each ``word`` as ``n``, overall or per group."""
    words_df = lines_df.select(*by, explode(split_words(col(text_col))).alias("word"))
    return words_df.groupBy(*by, "word").agg(count("*").alias("n"))


def remove_stop_words(counts_df: DataFrame, stop_words_df: DataFrame) -> DataFrame:
    """Drop rows whose ``word`` exactly matches a stop word."""
    return counts_df.join(stop_words_df, "word", "anti").select(*counts_df.columns)


def frequency_order() -> SortOrder:
    """Return a sort order by descending frequency, breaking ties by word in code point order."""
    return [desc("n"), asc("word")]


def normalise_word_counts(
    counts_df: DataFrame, stop_words_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Merge the counts of words that differ in case or surrounding punctuation; drop stop words.

    ``n_forms`` is the number of rows merged. Stop words are normalised in the same way.
    """
    normalised_word = fold_word(col("word"))
    merged_df = (
        counts_df.withColumn("word", evaluate_once(normalised_word))
        .where(col("word") != "")
        .groupBy(*by, "word")
        .agg(F.sum("n").alias("n"), count("*").alias("n_forms"))
    )
    return remove_stop_words(
        merged_df, stop_words_df.withColumn("word", normalised_word)
    )


def profile_texts(
    lines_df: DataFrame, text_col: str, by: str, stop_words_df: DataFrame
) -> DataFrame:
    """Return line and word counts, vocabulary size and stop word share for each group of lines."""
    # The outer explode emits a null word for each blank line, so lines are counted in the same pass.
    words_df = lines_df.select(
        by, posexplode_outer(split_words(col(text_col))).alias("position", "word")
    )
    counts_df = words_df.groupBy(by, "word").agg(
        count("word").alias("n"), count_if(zeroifnull("position") == 0).alias("n_lines")
    )
    stop_flags_df = stop_words_df.select("word", lit(True).alias("is_stop")).distinct()
    n_stop = F.sum(when(col("is_stop"), col("n")).otherwise(0))
    n_blank_lines = F.sum(when(isnull("word"), col("n_lines")).otherwise(0))
    return (
        counts_df.join(stop_flags_df, "word", "left")
        .groupBy(by)
        .agg(
            F.sum("n_lines").alias("n_lines"),
            n_blank_lines.alias("n_blank_lines"),
            F.sum("n").alias("n_words"),
            count("word").alias("n_distinct_words"),
            n_stop.alias("n_stop"),
            try_divide(n_stop, F.sum("n")).alias("stop_share"),
        )
    )


def find_common_words(
    documents_df: DataFrame, text_col: str, by: str, min_share: float
) -> DataFrame:
    """Return the words that occur in at least ``min_share`` of a group's non-blank documents."""
    words = col("words")
    # Append each document's distinct words to get term and document frequencies in one pass.
    exploded_df = documents_df.select(
        by, split_words(col(text_col)).alias("words")
    ).select(
        by,
        size(words).alias("length"),
        posexplode(concat(words, array_distinct(words))).alias("position", "word"),
    )
    is_occurrence = col("position") < col("length")
    counts_df = exploded_df.groupBy(by, "word").agg(
        count_if(~is_occurrence).alias("n_documents"),
        count_if(is_occurrence).alias("n"),
    )
    # Join on a struct so that null keys match.
    group_key = struct(by).alias("_group")
    group_sizes_df = (
        documents_df.where(has_word(col(text_col)))
        .groupBy(group_key)
        .agg(count("*").alias("_size"))
    )
    document_share = col("n_documents") / col("_size")
    return (
        Lookup(group_sizes_df, ["_group"])
        .attach(counts_df.select("*", group_key))
        .select(*counts_df.columns, document_share.alias("document_share"))
        .where(col("document_share") >= min_share)
    )


def add_tf_idf(counts_df: DataFrame, document_col: str) -> DataFrame:
    """Add each word's document frequency as ``n_documents`` and per-document TF-IDF as ``score``."""
    counts_df = materialise(counts_df)
    total_documents = counts_df.select(document_col).distinct().count()
    doc_freq_lookup = Lookup(
        counts_df.groupBy("word").agg(count("*").alias("n_documents")), ["word"]
    )
    # Round so that mathematically equal scores, such as 2 * ln(2) and ln(4), compare as equal.
    score = rint(col("n") * log(total_documents / col("n_documents")) * 1e9) / 1e9
    return doc_freq_lookup.attach(counts_df).select(
        *counts_df.columns, "n_documents", score.alias("score")
    )


def extract_bigrams(
    lines_df: DataFrame, text_col: str, document_col: str, line_no_col: str
) -> DataFrame:
    """Return the document, ``first_word`` and ``second_word`` for each pair of adjacent words.

    To find bigrams that span lines, only the first and last word of each line are range-partitioned
    and sorted, so documents can be arbitrarily long.
    """
    words, n = col("words"), size("words")
    tokenised_df = lines_df.where(has_word(col(text_col))).withColumn(
        "words", evaluate_once(split_words(col(text_col)))
    )
    line_bigrams = arrays_zip(F.slice(words, 1, n - 1), F.slice(words, 2, n - 1))
    boundaries_df = tokenised_df.select(
        document_col,
        line_no_col,
        words[0].alias("opening"),
        words[n - 1].alias("closing"),
    )
    line_boundaries_df = assign_range_buckets(
        boundaries_df, [document_col, line_no_col]
    )
    range_boundaries_df = line_boundaries_df.groupBy(document_col, "_range").agg(
        min_by("opening", line_no_col).alias("opening"),
        max_by("closing", line_no_col).alias("closing"),
    )

    def get_boundary_bigrams(
        segments_df: DataFrame, partition_keys: Sequence[str], order_col: str
    ) -> DataFrame:
        previous_word = lag("closing").over(
            Window.partitionBy(*partition_keys).orderBy(order_col)
        )
        return segments_df.select(
            document_col, previous_word.alias("before"), "opening"
        ).dropna(subset="before")

    return (
        tokenised_df.select(document_col, inline(line_bigrams).alias(*BIGRAM_COLUMNS))
        .union(
            get_boundary_bigrams(
                line_boundaries_df, [document_col, "_range"], line_no_col
            )
        )
        .union(get_boundary_bigrams(range_boundaries_df, [document_col], "_range"))
    )


def score_collocations(
    bigrams_df: DataFrame, document_col: str, min_count: int
) -> DataFrame:
    """Return ``n``, ``n_documents`` and the pointwise mutual information ``pmi`` of each bigram.

    Bigrams seen fewer than ``min_count`` times are omitted but still count towards the marginals.
    """
    n = col("n")
    per_document_df = bigrams_df.groupBy(*BIGRAM_COLUMNS, document_col).agg(
        count("*").alias("n")
    )
    counts_df, metrics = materialise_with_metrics(
        per_document_df.groupBy(*BIGRAM_COLUMNS).agg(
            F.sum(n).alias("n"), count("*").alias("n_documents")
        ),
        zeroifnull(F.sum(n)).alias("n"),
    )
    frequent_df = scored_df = counts_df.where(n >= min_count)
    for word_col in BIGRAM_COLUMNS:
        marginals_df = counts_df.groupBy(word_col).agg(
            F.sum(n).alias(f"n_{word_col}"), F.max(n).alias("most")
        )
        marginal_lookup = Lookup(
            marginals_df.where(col("most") >= min_count).drop("most"), [word_col]
        )
        scored_df = marginal_lookup.attach(scored_df, same_keys=frequent_df)
    marginal_product = col("n_first_word").cast("double") * col("n_second_word")
    return scored_df.select(
        *counts_df.columns, log2(n * float(metrics.n) / marginal_product).alias("pmi")
    )
