"""Helpers for building small synthetic corpora and asserting on the results."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Column names that the operators use internally, plus one that needs quoting.
INTERNAL_COLUMN_NAMES = (
    *(
        "size",
        "count",
        "group",
        "before",
        "place",
        "key",
        "draw",
        "block",
        "identity",
        "name",
    ),
    *(
        "_range",
        "_salt",
        "value",
        "tokens",
        "example",
        "features",
        "row_no",
        "dotted.name",
    ),
)


def words(
    seed: object, n: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    """Generate n random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 11))) for _ in range(n)]


def prose(seed: object, n: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz") -> str:
    return " ".join(words(seed, n, alphabet))


EDGE_CASE_ROWS = [
    (900, None, "aa", "web"),
    (901, "", "aa", "web"),
    (902, " \t\r\n ", None, None),
    (903, "word", "aa", None),
    (904, "12 34 !!", "aa", ""),
    (905, "nul\0byte \N{NO-BREAK SPACE}É\U0001f600 x y", "aa", "web"),
    (906, prose("long", 60_000), "aa", "books"),
    (907, "x" * 400_000, "aa", "books"),
    (908, prose("twice", 30), "aa", "web"),
    (908, prose("twice", 30), "aa", "web"),
    (909, prose("one of two", 30), "aa", "web"),
    (909, prose("other of two", 30), "aa", "web"),
    (None, prose("unnamed", 30), "aa", "web"),
    (None, None, None, None),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition documents DataFrame, padding missing trailing columns with null."""
    padded_rows = [(*row, *[None] * (4 - len(row))) for row in rows]
    return create_df(spark, DOCUMENT_SCHEMA, padded_rows).repartition(3)


def create_docs_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return documents(spark, enumerate(texts))


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add a placeholder column for each internal column name and each given name."""
    return docs.select(
        "*", *[lit("mine").alias(name) for name in {*INTERNAL_COLUMN_NAMES, *names}]
    )


def in_order(df: DataFrame, *columns: str) -> list:
    """Collect columns ordered by doc_id, as scalars for one column or tuples for several."""
    rows = df.orderBy("doc_id").select(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_appends_columns(
    result: DataFrame, docs: DataFrame, *new_columns: str
) -> None:
    """Assert that the new columns come last and all other columns and rows are unchanged."""
    assert result.columns == [*docs.drop(*new_columns).columns, *new_columns]
    assert to_multiset(result.drop(*new_columns)) == to_multiset(
        docs.drop(*new_columns)
    )
    assert all("mine" not in row for row in result.select(*new_columns).collect())


def assert_row_subset(result: DataFrame, docs: DataFrame) -> None:
    """Assert that the result has the input's schema and a subset of its rows."""
    assert result.dtypes == docs.dtypes
    assert to_multiset(result) <= to_multiset(docs)
