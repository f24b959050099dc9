"""DuckDB SQL for the corpus queries over decoded text."""

from kithlex.plans._shared_sql import (
    ASCII_WORDS_EXPR,
    SPACE_WORDS_EXPR,
    UNICODE_WORDS_EXPR,
)

_FOLDED_WORDS_EXPR = (
    r"[lower(run) FOR run IN regexp_extract_all(line, '[\p{L}\p{M}\p{Nd}]+')]"
)

_WORDS_CTE = f"""
words AS (
  SELECT dataset, line_no, unnest(cut) AS word, generate_subscripts(cut, 1) AS place
  FROM (SELECT *, {ASCII_WORDS_EXPR} AS cut FROM book_lines)),
counts AS (SELECT dataset, word, count(*) AS n FROM words GROUP BY ALL),
postings AS (SELECT DISTINCT word, dataset, line_no FROM words)"""


def _count(words_expr: str) -> str:
    return f"""
SELECT word, count(*) AS n FROM (SELECT unnest({words_expr}) AS word FROM book_lines) GROUP BY word"""


TEXT_LINES_SQL = "SELECT line FROM book_lines WHERE line IS NOT NULL"

WORD_COUNT_SQL = _count(SPACE_WORDS_EXPR)

WORD_COUNT_SPACE_SQL = WORD_COUNT_SQL

WORD_COUNT_UNICODE_WS_SQL = _count(UNICODE_WORDS_EXPR)

WORD_COUNT_ASCII_WS_SQL = _count(ASCII_WORDS_EXPR)

WORD_COUNT_FOLDED_SQL = _count(_FOLDED_WORDS_EXPR)

WORD_COUNT_BY_DATASET_SQL = f"""
SELECT dataset, word, count(*) AS n
FROM (SELECT dataset, unnest({SPACE_WORDS_EXPR}) AS word FROM book_lines) GROUP BY ALL"""

WORD_COUNT_TSV_SQL = f"""
SELECT row_number() OVER (ORDER BY word) AS line_no, concat(word, chr(9), n) AS line
FROM ({WORD_COUNT_ASCII_WS_SQL})"""

DOCUMENT_WORD_COUNT_SQL = r"""
SELECT word, count(*) AS n, count(DISTINCT doc_id) AS n_documents
FROM (SELECT doc_id,
             unnest(regexp_split_to_array(regexp_replace(text, '(\r\n|\r|\n)$', ''),
                                          '\r\n|[ \r\n]')) AS word
      FROM documents WHERE text <> '')
GROUP BY word"""

TOKENIZER_DISAGREEMENT_SQL = f"""
SELECT word, coalesce(s.n, 0) AS n_space, coalesce(a.n, 0) AS n_ascii_ws,
       coalesce(u.n, 0) AS n_unicode_ws
FROM ({WORD_COUNT_SPACE_SQL}) s
FULL JOIN ({WORD_COUNT_ASCII_WS_SQL}) a USING (word)
FULL JOIN ({WORD_COUNT_UNICODE_WS_SQL}) u USING (word)
WHERE n_space <> n_ascii_ws OR n_space <> n_unicode_ws"""

TOP_WORDS_BY_DATASET_SQL = f"""WITH {_WORDS_CTE}
SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY n DESC, word) AS word_rank,
       word, n, n / sum(n) OVER (PARTITION BY dataset) AS word_share
FROM counts QUALIFY word_rank <= 10"""

DISTINCTIVE_WORDS_SQL = f"""WITH {_WORDS_CTE},
scored AS (
  SELECT *, n * ln((SELECT count(DISTINCT dataset) FROM counts) / n_datasets) AS score
  FROM (SELECT *, count(*) OVER (PARTITION BY word) AS n_datasets FROM counts))
SELECT dataset,
       row_number() OVER (PARTITION BY dataset ORDER BY round(score, 6) DESC, word) AS word_rank,
       word, n, n_datasets, score
FROM scored QUALIFY word_rank <= 10"""

WORD_FREQUENCY_RANKS_SQL = f"""
SELECT word, n, row_number() OVER by_rank AS word_rank,
       sum(n) OVER by_rank / sum(n) OVER () AS coverage
FROM ({WORD_COUNT_ASCII_WS_SQL}) WINDOW by_rank AS (ORDER BY n DESC, word)"""

DATASET_SIZES_SQL = f"""WITH {_WORDS_CTE},
sizes AS (
  SELECT dataset, count(line) AS n_lines, coalesce(sum(strlen(line)), 0)::BIGINT AS n_bytes
  FROM book_lines GROUP BY dataset)
SELECT dataset, n_lines, n_bytes, coalesce(sum(n), 0)::BIGINT AS n_words, count(n) AS n_distinct,
       count(*) FILTER (n = 1) AS n_once
FROM sizes LEFT JOIN counts USING (dataset) GROUP BY ALL"""

INVERTED_INDEX_SQL = f"""WITH {_WORDS_CTE}
SELECT word, dataset, (place - 1) // 1000 + 1 AS block_no, count(*) AS n_lines,
       string_agg(line_no, ',' ORDER BY line_no) AS line_nos
FROM (SELECT *, row_number() OVER (PARTITION BY word, dataset ORDER BY line_no) AS place
      FROM postings)
GROUP BY ALL"""

BIGRAM_COUNTS_SQL = f"""WITH {_WORDS_CTE}
SELECT first_word, second_word, count(*) AS n
FROM (SELECT word AS first_word,
             lead(word) OVER (PARTITION BY dataset ORDER BY line_no, place) AS second_word
      FROM words)
WHERE second_word IS NOT NULL GROUP BY ALL"""

RELATED_WORDS_SQL = f"""WITH {_WORDS_CTE},
pairs AS (
  SELECT x.word, y.word AS related_word, count(*) AS n_lines
  FROM postings x JOIN postings y USING (dataset, line_no) WHERE x.word <> y.word GROUP BY ALL)
SELECT word,
       row_number() OVER (PARTITION BY word ORDER BY n_lines DESC, related_word) AS related_rank,
       related_word, n_lines
FROM pairs QUALIFY related_rank <= 10"""
