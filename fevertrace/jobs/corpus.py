"""Jobs that export the books as plain text and compute word frequency rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fevertrace.operators.ranking import add_row_numbers, top_k
from fevertrace.operators.words import frequency_order, count_words, remove_stop_words
from fevertrace.plans.books import N_TOP_WORDS, word_counts
from fevertrace.sources.files import read_lines, store_parquet, write_lines
from fevertrace.sources.folders import new_temp_path
from fevertrace.sources.tables import BOOK_LINES, STOPWORDS, DataLocation


def rank_words_in_files(
    spark: SparkSession,
    books_path: str,
    stop_list_path: str | None = None,
    k: int = N_TOP_WORDS,
) -> DataFrame:
    """Return the ``k`` most frequent words in UTF-8 text files.

    If ``stop_list_path`` is given, the stop words it lists (one per line) are excluded.
    """
    counts = count_words(read_lines(spark, books_path), "value")
    if stop_list_path is not None:
        counts = remove_stop_words(counts, read_lines(spark, stop_list_path, "word"))
    return top_k(counts, frequency_order(), k)


def export_books(
    spark: SparkSession, data_dir: DataLocation, output_dir: str | None = None
) -> str:
    """Write the book lines as text files and return the output directory."""
    path = output_dir or new_temp_path(spark, "books")
    write_lines(BOOK_LINES.raw(spark, data_dir), "line_text", path)
    return path


def export_stop_list(
    spark: SparkSession, data_dir: DataLocation, output_dir: str | None = None
) -> str:
    """Write the stop list as a text file and return the output directory."""
    path = output_dir or new_temp_path(spark, "stop-list")
    # An entry containing a line break never matches a word, but it would be read back from the
    # file as separate stop words.
    stop_words = STOPWORDS.raw(spark, data_dir).where(~col("word").rlike(r"[\r\n]"))
    write_lines(stop_words, "word", path)
    return path


def book_text_export(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Export the books as text and read back one ``value`` per line, including blank lines."""
    return read_lines(spark, export_books(spark, data_dir))


def top_words(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return the most frequent words in the books, read from exported text files."""
    return rank_words_in_files(spark, export_books(spark, data_dir))


def top_words_no_stopwords(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return the most frequent non-stop words, reading the books and stop list from text files."""
    return rank_words_in_files(
        spark, export_books(spark, data_dir), export_stop_list(spark, data_dir)
    )


def word_frequency_table(
    spark: SparkSession, data_dir: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Rank the full vocabulary by frequency and write it to Parquet files named in rank order."""
    ranked = add_row_numbers(word_counts(spark, data_dir), frequency_order())
    return store_parquet(ranked, output_dir or new_temp_path(spark, "word-frequencies"))
