"""Numbers for values and ranks for rows, without a task that sees all values or all rows of a key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.session import cut_lineage

# Buckets used to number the vocabulary; the offset table has this many rows.
ID_BUCKETS = 1024
# ``monotonically_increasing_id`` keeps the partition above this many bits and the position below.
_POSITION_BITS = 33


def dense_ids(values: DataFrame, col: str) -> DataFrame:
    """``(col, id)``: each distinct non-null value with an integer id in ``0..V-1``, the same on every run."""
    distinct = values.where(F.col(col).isNotNull()).select(col).distinct()
    bucketed = distinct.withColumn("_b", F.pmod(F.xxhash64(F.col(col)), F.lit(ID_BUCKETS)).cast("int"))
    numbered = bucketed.withColumn(
        "_r", F.row_number().over(Window.partitionBy("_b").orderBy(F.col(col))) - 1
    )
    sizes = bucketed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    # One row per bucket: a running sum over at most ID_BUCKETS rows.
    offsets = sizes.select("_b", (F.sum("_n").over(Window.orderBy("_b")) - F.col("_n")).alias("_o"))
    ids = numbered.join(F.broadcast(offsets), "_b").select(col, (F.col("_o") + F.col("_r")).alias("id"))
    return ids


def ranked_within(rows: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """``rows`` with ``rank``, from 1 within each non-null ``key`` in ``order``, which must leave no ties.

    The rows are sorted over range partitions, so a key with very many rows
    fills several.  A row's rank is its position among the key's rows in its
    partition plus the number of those in earlier partitions.
    """
    by = [F.col(key), *order]
    placed = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_at", F.monotonically_increasing_id())
    placed = cut_lineage(placed).withColumn("_part", F.shiftright("_at", _POSITION_BITS))
    runs = placed.groupBy(key, "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    # One row per key and partition.
    earlier = F.sum("_n").over(Window.partitionBy(key).orderBy("_part")) - F.col("_n")
    starts = runs.select(key, "_part", (F.col("_first") - earlier).alias("_start"))
    joined = placed.join(starts, [key, "_part"])
    return joined.select(*rows.columns, (F.col("_at") - F.col("_start") + 1).alias("rank"))
