"""DuckDB SQL reference queries for the jobs in ``corpus``."""

from fevertrace.plans.books_sql import CONTENT_WORD_COUNTS, WORD_COUNTS

_WORD_RANK = "row_number() OVER (ORDER BY n DESC, word)"

BOOK_TEXT_EXPORT = r"""
SELECT unnest(regexp_extract_all(line_text || chr(10), '([^\r\n]*)(\r\n|\r|\n)', 1)) AS value
FROM book_lines
"""

TOP_WORDS = f"SELECT *, ({_WORD_RANK})::INTEGER AS place FROM ({WORD_COUNTS}) QUALIFY place <= 25"

TOP_WORDS_NO_STOPWORDS = f"""
SELECT *, ({_WORD_RANK})::INTEGER AS place FROM ({CONTENT_WORD_COUNTS}) QUALIFY place <= 25
"""

WORD_FREQUENCY_TABLE = f"SELECT *, {_WORD_RANK} AS place FROM ({WORD_COUNTS})"
