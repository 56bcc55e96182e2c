"""Text tokenisation, and normalisation of words and names for comparison."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    pandas_udf,
    regexp_extract,
    regexp_extract_all,
)
from pyspark.sql.types import StringType

# Matches any character except the 29 that Python's str.split() treats as whitespace.
WORD_CHAR_PATTERN = r"[^\p{IsWhite_Space}\x1C-\x1F]"
# Matches from the first Unicode letter, mark or number in a string to the last.
WORD_CORE_PATTERN = r"(?s)[\p{L}\p{M}\p{N}](?:.*[\p{L}\p{M}\p{N}])?"


def split_words(text: Column) -> Column:
    """Tokenise on whitespace, preserving case, punctuation and Unicode form."""
    return regexp_extract_all(text, lit(WORD_CHAR_PATTERN + "+"), 0)


def has_word(text: Column) -> Column:
    """Return whether ``split_words`` would produce at least one token."""
    return text.rlike(WORD_CHAR_PATTERN)


def fold_word(word: Column) -> Column:
    """Lowercase a word and strip surrounding punctuation. The result may be an empty string."""
    return lower(regexp_extract(word, WORD_CORE_PATTERN, 0))


@pandas_udf(StringType())
def spelling_key(name: pd.Series) -> pd.Series:
    """Build a matching key by trimming spaces, lowercasing and applying NFC normalisation.

    Spark has no Unicode normalisation, so this is a pandas UDF. Deduplicate the names first.
    """
    return name.str.strip(" ").str.lower().str.normalize("NFC")
