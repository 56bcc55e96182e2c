"""DuckDB SQL equivalents of the queries in ``books``."""

from fevertrace.plans.shared_sql import NOT_A_STOP_WORD, WORD, WORDS_CTE, lower

NORMALISED_WORD = lower(
    r"regexp_replace(word, '^[^\pL\pM\pN]+|[^\pL\pM\pN]+$', '', 'g')"
)

WORDS_BY_LINE = f"""
SELECT book_id, line_no, len(found)::INTEGER AS n_words,
       coalesce(array_to_string(found, ' '), '') AS words
FROM (SELECT *, regexp_extract_all(line_text, '{WORD}') AS found FROM book_lines)
"""

EXPLODE_TOKENS = f"WITH {WORDS_CTE} SELECT * FROM words"

FIRST_WORDS = f"""
WITH {WORDS_CTE}
SELECT (row_number() OVER (ORDER BY book_id, line_no, word_no))::INTEGER AS place,
       book_id, line_no, word
FROM words QUALIFY place <= 10
"""

WORD_COUNTS = f"WITH {WORDS_CTE} SELECT word, count(*) AS n FROM words GROUP BY 1"
SORTED_WORD_COUNTS = f"{WORD_COUNTS} ORDER BY n DESC, word"
CONTENT_WORD_COUNTS = f"SELECT * FROM ({WORD_COUNTS}) WHERE {NOT_A_STOP_WORD}"

TOP_WORDS_FOLDED = f"""
WITH {WORDS_CTE},
folded AS (SELECT {NORMALISED_WORD} AS form, count(*) AS n, count(DISTINCT word) AS n_forms
           FROM words GROUP BY 1)
SELECT form AS word, n, n_forms, (row_number() OVER (ORDER BY n DESC, form))::INTEGER AS place
FROM folded WHERE form <> '' AND form NOT IN (SELECT {NORMALISED_WORD} FROM stopwords)
QUALIFY place <= 25
"""

TOP_WORDS_PER_BOOK = f"""
WITH {WORDS_CTE}
SELECT book_id, word, count(*) AS n,
       (row_number() OVER (PARTITION BY book_id ORDER BY count(*) DESC, word))::INTEGER AS place
FROM words WHERE {NOT_A_STOP_WORD} GROUP BY 1, 2 QUALIFY place <= 25
"""

BOOK_TEXT_PROFILE = f"""
WITH {WORDS_CTE}
SELECT book_id, count(DISTINCT line_no) AS n_lines, count(*) - count(word) AS n_blank_lines,
       count(word) AS n_words, count(DISTINCT word) AS n_distinct_words,
       count(*) FILTER (is_stop) AS n_stop, n_stop / nullif(n_words, 0) AS stop_share
FROM book_lines
LEFT JOIN (SELECT *, NOT {NOT_A_STOP_WORD} AS is_stop FROM words) USING (book_id, line_no)
GROUP BY 1
"""

STOPWORD_CANDIDATES = f"""
WITH words AS (SELECT doc_id, lang, unnest(regexp_extract_all(text, '{WORD}')) AS word
               FROM documents),
sizes AS (SELECT lang, count(DISTINCT doc_id) AS size FROM words GROUP BY 1)
SELECT words.lang, word, count(DISTINCT doc_id) AS n_documents, count(*) AS n,
       n_documents / size AS document_share
FROM words JOIN sizes ON words.lang IS NOT DISTINCT FROM sizes.lang
GROUP BY words.lang, word, size HAVING 2 * n_documents >= size
"""

DISTINCTIVE_WORDS_PER_BOOK = f"""
WITH {WORDS_CTE},
counts AS (SELECT book_id, word, count(*) AS n FROM words GROUP BY 1, 2),
scored AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS n_books,
           round(n * ln(count(DISTINCT book_id) OVER () / n_books), 9) AS score
    FROM counts)
SELECT *, (row_number() OVER (PARTITION BY book_id ORDER BY score DESC, word))::INTEGER AS place
FROM scored WHERE score > 0 QUALIFY place <= 10
"""

WORD_COLLOCATIONS = f"""
WITH {WORDS_CTE},
pairs AS (
    SELECT book_id, word AS first_word,
           lead(word) OVER (PARTITION BY book_id ORDER BY line_no, word_no) AS second_word
    FROM words QUALIFY second_word NOTNULL),
scored AS (
    SELECT first_word, second_word, count(*) AS n, count(DISTINCT book_id) AS n_books,
           log2(n * sum(n) OVER () / sum(n) OVER (PARTITION BY first_word)
                / sum(n) OVER (PARTITION BY second_word)) AS pmi
    FROM pairs GROUP BY 1, 2)
SELECT * FROM scored
WHERE n >= 2 AND first_word NOT IN (FROM stopwords) AND second_word NOT IN (FROM stopwords)
"""
