"""Word counting over text lines.

Tokens are whitespace-separated runs (see :mod:`tallyloom.functions.text`).
Counting is a hash aggregation with partial aggregation before the shuffle, so
a very frequent token costs one row per task, not one row per occurrence.
Partial tables (per file, per batch) merge by summing, which gives the same
totals as a direct count over all lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import tokens
from tallyloom.operators.results import top_k


def tokenize_words(df: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """``(keep..., word)``: one row per token occurrence."""
    return df.select(*keep, F.explode(tokens(F.col(line_col))).alias("word"))


def line_tokens(df: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """``(id, pos, word)``: each token with its 0-based index in its line."""
    out = df.select(F.col(id_col), F.posexplode(tokens(F.col(line_col))).alias("pos", "word"))
    return out.select(id_col, F.col("pos").cast("int").alias("pos"), "word")


def word_count(df: DataFrame, line_col: str = "line", by: Sequence[str] = ()) -> DataFrame:
    """``(by..., word, n)``: token occurrences, per ``by`` group when given."""
    words = tokenize_words(df, line_col, keep=by)
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def search_index(lines: DataFrame, n_files: int) -> DataFrame:
    """``(word, source_file, n, n_files, weight)``: the files that hold each word, and how telling it is for them.

    ``weight`` is ``n * ln(all files / files with the word)``, so a word that every
    one of the ``n_files`` files holds weighs nothing.  Files are counted per
    task first.  The join on the word is the only step that brings a word's files
    together, and adaptive execution splits it for a word in very many files.
    """
    counts = word_count(lines, by=["source_file"])
    files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    weight = F.col("n") * F.log(F.lit(float(n_files)) / F.col("n_files"))
    return counts.join(files, "word").select("word", "source_file", "n", "n_files", weight.alias("weight"))


def merge_word_counts(partials: DataFrame, word_col: str = "word", n_col: str = "n") -> DataFrame:
    """``(word, n)``: partial counts summed per word."""
    return partials.groupBy(F.col(word_col).alias("word")).agg(F.sum(n_col).cast("bigint").alias("n"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """``(word, n, rank)``: the ``k`` most frequent words, ties by word bytes."""
    return top_k(counts, "word", "n", k)


def corpus_stats(df: DataFrame, line_col: str = "line") -> DataFrame:
    """``(n_lines, n_tokens, n_words)``: rows, token occurrences and distinct tokens, in one query.

    ``posexplode_outer`` keeps one row for a line without tokens, so lines are
    counted as rows whose position is 0 or null.
    """
    rows = df.select(F.posexplode_outer(tokens(F.col(line_col))).alias("pos", "word"))
    return rows.agg(
        F.count(F.when(F.coalesce(F.col("pos"), F.lit(0)) == 0, F.lit(1))).alias("n_lines"),
        F.count("word").alias("n_tokens"),
        F.count_distinct("word").alias("n_words"),
    )
