"""Approximate summaries built from mergeable sketches in one pass.

Each task folds its rows into a fixed-size sketch; sketches from all tasks are
merged into one.  The shuffle carries sketches, not rows, so the memory and
network cost per task is bounded by the sketch size however large the input
or however skewed its keys.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``); ``rsd`` is the
  relative standard error.
* Frequent values use Spark's frequent-items sketch (``approx_top_k``).  With
  ``tracked`` counters the error of every estimated count is at most a few
  times ``total / tracked``, so ``tracked`` is chosen from the error the caller
  can accept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_estimate(df: DataFrame, col: str, alias: str, rsd: float = 0.01) -> DataFrame:
    """One row: the estimated number of distinct non-null values of ``col`` as a double."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("double").alias(alias))


def frequent_values(df: DataFrame, col: str, k: int, tracked: int, alias: str | None = None) -> DataFrame:
    """``(col, n_est)``: up to ``k`` values with the largest estimated counts.

    Null values are not counted.  ``tracked`` is the sketch's counter budget:
    estimated counts are within about ``3.5 * total / tracked`` of the truth.
    """
    name = alias or col
    top = df.where(F.col(col).isNotNull()).agg(
        F.expr(f"approx_top_k(`{col}`, {int(k)}, {int(tracked)})").alias("top")
    )
    entries = top.select(F.explode("top").alias("e"))
    return entries.select(F.col("e.item").alias(name), F.col("e.count").cast("double").alias("n_est"))
