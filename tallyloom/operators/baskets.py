"""Items that often share a basket, and how well some of them predict another."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.session import written


def frequent_sets(baskets: DataFrame, n_baskets: int, percent: int = 1) -> DataFrame:
    """``(items, n)``: each set of items that at least ``percent`` % of all baskets hold, of any size.

    ``items`` of a basket may repeat, which changes nothing; in the result they
    are in ascending order.  Null baskets hold nothing and lower the least count
    by their share.

    Sets grow by one item per round, from rare items to frequent ones.  Between
    rounds only the items that can still join a set are kept beside it, and
    baskets that are then equal become one row with their number, so later
    rounds stay small however many baskets there are.
    """
    least = max(-(-n_baskets * percent // 100), 1)
    known = baskets.where(F.col("items").isNotNull()).count()
    # Half a basket below the least count keeps the share of null baskets from raising it.
    least = math.ceil((least - 0.5) / max(n_baskets, 1) * known)
    # ``n`` baskets hold all of ``items``, and of the items that may join them those in ``rest``.
    rows = baskets.select(F.slice("items", 1, 0).alias("items"), F.array_distinct("items").alias("rest"), F.lit(1).alias("n"))
    rounds = []
    while True:
        joining = rows.select("items", F.explode("rest").alias("item"), "n").groupBy("items", "item").agg(F.sum("n").alias("n"))
        joining = written(joining.where(F.col("n") >= least), "frequent-sets")
        rounds.append(joining.select(F.sort_array(F.concat("items", F.array("item"))).alias("items"), "n"))
        if joining.isEmpty():
            return reduce(DataFrame.unionByName, rounds)
        rows = next_rows(rows, joining)


def next_rows(rows: DataFrame, joining: DataFrame) -> DataFrame:
    """``(items, rest, n)`` of the next round of :func:`frequent_sets`, from those of this one.

    ``joining`` holds, as ``(items, item, n)``, which items form a frequent set with
    ``items``.  Each such set gets as ``rest`` the more frequent ones that may join it.
    """
    by_count = F.sort_array(F.collect_list(F.struct("n", "item")))
    order = joining.groupBy("items").agg(by_count.alias("order")).select("items", F.col("order.item").alias("order"))
    kept = rows.join(order, "items").select("items", F.array_intersect("order", "rest").alias("rest"), "n")
    merged = written(kept.where(F.size("rest") > 1).groupBy("items", "rest").agg(F.sum("n").alias("n")), "basket-rests")
    longer = merged.select("items", "rest", "n", F.posexplode("rest").alias("at", "item")).where(F.col("at") < F.size("rest") - 1)
    return longer.select(F.concat("items", F.array("item")).alias("items"), F.expr("slice(rest, at + 2, size(rest))").alias("rest"), "n")


def basket_rules(sets: DataFrame, n_baskets: int) -> DataFrame:
    """``(antecedent, consequent, n, confidence, lift)`` for each set of two or more items and each item in it.

    ``sets`` is the result of :func:`frequent_sets`: all parts of a set are in it too.
    """
    rules = sets.where(F.size("items") > 1).select("items", "n", F.explode("items").alias("consequent"))
    rules = rules.select(F.array_except("items", F.array("consequent")).alias("antecedent"), "consequent", "n")
    known = sets.select(F.col("items").alias("antecedent"), F.col("n").alias("n_antecedent"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("n").alias("n_consequent"))
    confidence = F.col("n") / F.col("n_antecedent")
    return (
        rules.join(known, "antecedent")
        .join(single, "consequent")
        .select("antecedent", "consequent", "n", confidence.alias("confidence"), (confidence * n_baskets / F.col("n_consequent")).alias("lift"))
    )
