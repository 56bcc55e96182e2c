"""Text analyses of the book corpus. Lines are tokenised on whitespace, preserving case and punctuation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, desc, size

from fevertrace.functions.text import split_words
from fevertrace.models.topics import fit_topic_model
from fevertrace.operators import words
from fevertrace.operators.ranking import top_k
from fevertrace.operators.reshape import union_with_labels
from fevertrace.operators.sketches import find_frequent_values
from fevertrace.sources.folders import leaves_only_result
from fevertrace.sources.tables import (
    BOOK_LINES,
    DOCUMENTS,
    STOPWORDS,
    STORY_LINES,
    DataLocation,
    Table,
)

N_TOP_WORDS = 25
READING_ORDER = ("book_id", "line_no")


def words_by_line(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return each line's word count and its words joined by single spaces."""
    tokenised_df = BOOK_LINES.raw(spark, data_dir).withColumn(
        "words", split_words(col("line_text"))
    )
    return tokenised_df.select(
        *READING_ORDER,
        size("words").alias("n_words"),
        array_join("words", " ").alias("words")
    )


def explode_tokens(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return one row per token, with its book, line and position in the line."""
    return words.explode_words(
        BOOK_LINES.raw(spark, data_dir), "line_text", READING_ORDER
    )


def first_words(spark: SparkSession, data_dir: DataLocation, k: int = 10) -> DataFrame:
    """Return the first ``k`` words in reading order, as a preview of the tokenised text."""
    return words.get_first_words(
        BOOK_LINES.raw(spark, data_dir), "line_text", READING_ORDER, k
    )


def word_counts(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Count the occurrences of each word in the corpus."""
    return words.count_words(BOOK_LINES.raw(spark, data_dir), "line_text")


def sorted_word_counts(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return the word counts sorted by descending frequency."""
    return word_counts(spark, data_dir).orderBy(*words.frequency_order())


def content_word_counts(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return the word counts, excluding stop words."""
    return words.remove_stop_words(
        word_counts(spark, data_dir), STOPWORDS.raw(spark, data_dir)
    )


def top_words_folded(
    spark: SparkSession, data_dir: DataLocation, k: int = N_TOP_WORDS
) -> DataFrame:
    """Return the ``k`` most frequent non-stop words, ignoring case and surrounding punctuation."""
    normalised_df = words.normalise_word_counts(
        word_counts(spark, data_dir), STOPWORDS.raw(spark, data_dir)
    )
    return top_k(normalised_df, words.frequency_order(), k)


def _count_words_per_book(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    return words.count_words(
        BOOK_LINES.raw(spark, data_dir), "line_text", by=["book_id"]
    )


def top_words_per_book(
    spark: SparkSession, data_dir: DataLocation, k: int = N_TOP_WORDS
) -> DataFrame:
    """Return the ``k`` most frequent words in each book, excluding stop words."""
    counts_df = _count_words_per_book(spark, data_dir)
    stop_words_df = STOPWORDS.raw(spark, data_dir)
    content_words_df = words.remove_stop_words(counts_df, stop_words_df)
    return top_k(content_words_df, words.frequency_order(), k, by=["book_id"])


def distinctive_words_per_book(
    spark: SparkSession, data_dir: DataLocation, k: int = 10
) -> DataFrame:
    """Return each book's top ``k`` words by TF-IDF, keeping only positive scores."""
    counts_df = _count_words_per_book(spark, data_dir)
    scored_df = words.add_tf_idf(counts_df, "book_id").where(col("score") > 0)
    ranked_df = top_k(scored_df, [desc("score"), "word"], k, by=["book_id"])
    return ranked_df.withColumnRenamed("n_documents", "n_books")


def book_text_profile(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Profile each book's length, vocabulary size and share of stop words."""
    lines_df = BOOK_LINES.raw(spark, data_dir)
    stop_words_df = STOPWORDS.raw(spark, data_dir)
    return words.profile_texts(lines_df, "line_text", "book_id", stop_words_df)


def approx_frequent_words(
    spark: SparkSession, data_dir: DataLocation, min_share: float = 0.001
) -> DataFrame:
    """Find words that make up at least ``min_share`` of the corpus, without shuffling the vocabulary."""
    tokens_df = words.explode_words(BOOK_LINES.raw(spark, data_dir), "line_text")
    return find_frequent_values(tokens_df, "word", min_share).withColumnRenamed(
        "total", "total_words"
    )


def stopword_candidates(
    spark: SparkSession, data_dir: DataLocation, min_share: float = 0.5
) -> DataFrame:
    """Suggest stop words per language: those found in at least ``min_share`` of its documents."""
    return words.find_common_words(
        DOCUMENTS.spread(spark, data_dir), "text", "lang", min_share
    )


@leaves_only_result
def word_collocations(
    spark: SparkSession, data_dir: DataLocation, min_count: int = 2
) -> DataFrame:
    """Return bigrams that occur at least ``min_count`` times and contain no stop words.

    Bigrams may span line breaks. ``pmi`` is the pointwise mutual information, in base 2.
    """
    lines_df = BOOK_LINES.raw(spark, data_dir)
    stop_words_df = STOPWORDS.raw(spark, data_dir)
    bigrams_df = words.extract_bigrams(lines_df, "line_text", *READING_ORDER)
    collocations_df = words.score_collocations(bigrams_df, "book_id", min_count)
    for word_col in words.BIGRAM_COLUMNS:
        collocations_df = collocations_df.join(
            stop_words_df.toDF(word_col), word_col, "anti"
        )
    return collocations_df.select(
        *words.BIGRAM_COLUMNS, "n", col("n_documents").alias("n_books"), "pmi"
    )


def book_topics(
    spark: SparkSession, data_dir: DataLocation, n_topics: int = 8, n_words: int = 10
) -> DataFrame:
    """Fit a topic model to the books, normalising words so that all stop word variants are removed.

    Rows with ``kind`` topic_word hold each topic's top words and their probabilities. Rows with
    ``kind`` book_topic hold each book's topic distribution. ``place`` ranks both by descending
    ``weight``.
    """
    return _build_topic_report(BOOK_LINES, spark, data_dir, n_topics, n_words)


def story_topics(
    spark: SparkSession, data_dir: DataLocation, n_topics: int = 8, n_words: int = 10
) -> DataFrame:
    """Fit a topic model to the short story corpus. See ``book_topics`` for the output format."""
    return _build_topic_report(STORY_LINES, spark, data_dir, n_topics, n_words)


def _build_topic_report(
    lines_table: Table,
    spark: SparkSession,
    data_dir: DataLocation,
    n_topics: int,
    n_words: int,
) -> DataFrame:
    raw_counts_df = words.count_words(
        lines_table.raw(spark, data_dir), "line_text", by=["book_id"]
    )
    counts_df = words.normalise_word_counts(
        raw_counts_df, STOPWORDS.raw(spark, data_dir), by=["book_id"]
    )
    topics = fit_topic_model(counts_df, "book_id", n_topics, n_words)
    ranked_by_kind = {
        "topic_word": top_k(
            topics.words, [desc("weight"), "word"], n_words, by=["topic"]
        ),
        "book_topic": top_k(
            topics.mixes, [desc("weight"), "topic"], n_topics, by=["book_id"]
        ),
    }
    report_df = union_with_labels(ranked_by_kind, "kind")
    return report_df.select("kind", "topic", "word", "book_id", "weight", "place")
