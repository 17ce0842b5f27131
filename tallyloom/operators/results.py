"""Result shaping: ordering, capped and ranked top lists, and text listings.

Top lists use ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: every task keeps its own best k rows and one task
merges them, so no full sort or full shuffle happens.  Ties always break by the
key in ascending UTF-8 byte order (Spark's string order), which makes every
capped result deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_by_key(df: DataFrame, *keys: str | Column) -> DataFrame:
    """``df`` ordered by ``keys`` ascending (byte order for strings)."""
    return df.orderBy(*keys)


def limit_groups(counts: DataFrame, key: str, value: str = "n", limit: int | None = 100) -> DataFrame:
    """At most ``limit`` rows with the highest ``value``, ties by ``key``; ``None`` keeps all."""
    ordered = counts.orderBy(F.col(value).desc(), F.col(key).asc())
    return ordered if limit is None else ordered.limit(limit)


def top_k(counts: DataFrame, key: str, value: str = "n", k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest ``value`` with ``rank`` 1..k; ties by ``key``.

    The rank is numbered after the limit, over at most ``k`` rows.
    """
    best = limit_groups(counts, key, value, k)
    w = Window.orderBy(F.col(value).desc(), F.col(key).asc())
    return best.withColumn("rank", F.row_number().over(w).cast("int"))


def pair_listing(rel: DataFrame) -> DataFrame:
    """``(item, neighbor, key, value)`` export rows of relative frequencies.

    Per item one total row (``neighbor`` null, key ``item,*``, value the total)
    and per pair one row (key ``item,neighbor``, value the unreduced fraction
    ``n/total``).  Ordering by item then neighbor with nulls first puts each
    total row before its pairs.
    """
    pairs = rel.select(
        "item",
        "neighbor",
        F.concat(F.col("item"), F.lit(","), F.col("neighbor")).alias("key"),
        F.concat(F.col("n").cast("string"), F.lit("/"), F.col("total").cast("string")).alias("value"),
    )
    totals = (
        rel.groupBy("item")
        .agg(F.sum("n").cast("bigint").alias("total"))
        .select(
            "item",
            F.lit(None).cast("string").alias("neighbor"),
            F.concat(F.col("item"), F.lit(",*")).alias("key"),
            F.col("total").cast("string").alias("value"),
        )
    )
    return pairs.unionByName(totals)


def listing_order() -> list[Column]:
    """Order of :func:`pair_listing` rows: item, its total row, then neighbors."""
    return [F.col("item").asc(), F.col("neighbor").asc_nulls_first()]


def stripe_text(stripe: Column, total: Column, style: str = "spaced") -> Column:
    """Render a neighbor-count map as ``(y n/total)`` entries in neighbor byte order.

    ``spaced`` puts one space after every entry, the last included;
    ``compact`` puts nothing between entries.
    """
    if style not in ("spaced", "compact"):
        raise ValueError(f"unknown stripe style {style!r}")
    entries = F.sort_array(F.map_entries(stripe))
    suffix = " " if style == "spaced" else ""
    rendered = F.transform(
        entries,
        lambda e: F.concat(
            F.lit("("),
            e["key"],
            F.lit(" "),
            e["value"].cast("string"),
            F.lit("/"),
            total.cast("string"),
            F.lit(")" + suffix),
        ),
    )
    return F.array_join(rendered, "")


def stripe_listing(dists: DataFrame, style: str = "spaced") -> DataFrame:
    """``(item, value)``: one rendered stripe per item."""
    return dists.select("item", stripe_text(F.col("stripe"), F.col("total"), style).alias("value"))
