"""Word-count queries over ``text_lines``, the stored partial counts and the documents.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators import sketches as K
from tallyloom.operators import words as W
from tallyloom.operators.partials import latest_writes
from tallyloom.session import new_run, new_work_dir
from tallyloom.sources.tables import read_table

TEXT = "text_lines"


def _text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TEXT)


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token occurrence with its line and 0-based position."""
    return W.line_tokens(_text(spark, tables_dir))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every token over all text lines."""
    return W.word_count(_text(spark, tables_dir))


def word_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts per source file."""
    return W.word_count(_text(spark, tables_dir), by=["source_file"])


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred most frequent tokens with their rank."""
    return W.top_words(W.word_count(_text(spark, tables_dir)), 100)


def distinct_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, token occurrences and distinct tokens of the text lines."""
    return W.corpus_stats(_text(spark, tables_dir))


# Counter budget of the frequent-token sketch: estimated counts stay within
# about 3.5 / 100000 of all token occurrences.
TOP_WORDS_TRACKED = 100_000


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(n_words)``: estimated number of distinct tokens, from a HyperLogLog++ sketch."""
    words = W.tokenize_words(_text(spark, tables_dir))
    return K.distinct_estimate(words, "word", "n_words", rsd=0.005)


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """``(word, n_est)``: about the ``k`` most frequent tokens, from one frequent-items sketch."""
    words = W.tokenize_words(_text(spark, tables_dir))
    return K.frequent_values(words, "word", k, TOP_WORDS_TRACKED)


def stored_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, n)`` rows of the latest write of every batch in ``token_count_partials``."""
    partials = latest_writes(read_table(spark, tables_dir, "token_count_partials"))
    return partials.select(F.col("token").alias("word"), "n")


def merge_token_count_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals from stored per-batch counts, a rerun batch replacing its earlier write."""
    return W.merge_word_counts(stored_token_counts(spark, tables_dir))


def counts_with_history(history: DataFrame, current: DataFrame) -> DataFrame:
    """``(word, n)``: stored counts plus current counts, summed per word."""
    return W.merge_word_counts(history.select("word", "n").unionByName(current.select("word", "n")))


def word_counts_with_history(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Running totals: stored per-batch counts plus the counts of the current text lines.

    The totals are written as the ``table`` of a new run below ``out`` (by
    default a new work folder) and returned as written;
    :func:`tallyloom.session.newest_run` finds the last run.
    """
    totals = counts_with_history(stored_token_counts(spark, tables_dir), word_count(spark, tables_dir))
    table = new_run(out or new_work_dir(spark, "word_totals")) + "/table"
    totals.write.parquet(table)
    return spark.read.parquet(table)


def documents_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every token over the documents' texts."""
    return W.word_count(read_table(spark, tables_dir, "documents"), line_col="text")


def documents_word_count_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token occurrences per language of the documents; a null language is its own group."""
    return W.word_count(read_table(spark, tables_dir, "documents"), line_col="text", by=["lang"])


# ------------------------------------------------------- reference SQL (DuckDB)
#
# Independent statements of what the queries above return, for DuckDB over the
# tables registered as views under their names.

# Tokens: maximal runs of characters other than space, tab, LF, CR, form feed.
TOKENS_SQL = r"regexp_extract_all({col}, '[^ \t\n\r\f]+')"

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n
FROM (SELECT unnest({TOKENS_SQL.format(col='line')}) AS word FROM text_lines)
GROUP BY word
"""

WORD_COUNT_BY_FILE_SQL = f"""
SELECT source_file, word, count(*) AS n
FROM (SELECT source_file, unnest({TOKENS_SQL.format(col='line')}) AS word FROM text_lines)
GROUP BY source_file, word
"""

SEARCH_INDEX_SQL = f"""
WITH counts AS ({WORD_COUNT_BY_FILE_SQL})
SELECT word, source_file, n, count(*) OVER (PARTITION BY word) AS n_files,
       n * ln((SELECT count(DISTINCT source_file) FROM text_lines) / count(*) OVER (PARTITION BY word)) AS weight
FROM counts
"""

LINE_TOKENS_SQL = f"""
SELECT line_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS word
FROM (SELECT line_id, {TOKENS_SQL.format(col='line')} AS toks FROM text_lines)
"""

TOP_WORDS_SQL = f"""
SELECT word, n, CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank
FROM ({WORD_COUNT_SQL}) ORDER BY n DESC, word LIMIT 100
"""

DISTINCT_WORD_COUNT_SQL = f"""
SELECT (SELECT count(*) FROM text_lines) AS n_lines,
       (SELECT CAST(sum(len({TOKENS_SQL.format(col='line')})) AS BIGINT) FROM text_lines) AS n_tokens,
       (SELECT count(DISTINCT word) FROM (SELECT unnest({TOKENS_SQL.format(col='line')}) AS word FROM text_lines)) AS n_words
"""

LATEST_TOKEN_COUNTS_SQL = """
SELECT p.token AS word, p.n FROM token_count_partials p
JOIN (SELECT batch_id, max(written_at) AS w FROM token_count_partials GROUP BY batch_id) m
  ON p.batch_id = m.batch_id AND p.written_at = m.w
"""

MERGED_TOKEN_COUNTS_SQL = f"""
SELECT word, CAST(sum(n) AS BIGINT) AS n FROM ({LATEST_TOKEN_COUNTS_SQL}) GROUP BY word
"""

WORD_COUNTS_WITH_HISTORY_SQL = f"""
SELECT word, CAST(sum(n) AS BIGINT) AS n
FROM ({LATEST_TOKEN_COUNTS_SQL} UNION ALL {WORD_COUNT_SQL}) GROUP BY word
"""

DOCUMENTS_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n
FROM (SELECT unnest({TOKENS_SQL.format(col='text')}) AS word FROM documents WHERE text IS NOT NULL)
GROUP BY word
"""

DOCUMENTS_WORD_COUNT_BY_LANG_SQL = f"""
SELECT lang, word, count(*) AS n
FROM (SELECT lang, unnest({TOKENS_SQL.format(col='text')}) AS word FROM documents WHERE text IS NOT NULL)
GROUP BY lang, word
"""
