"""Mixing sources to target weights along a training curriculum.

Each source has a weight that changes linearly from the start of training to
its end.  The integral of that weight over time says how much of the source's
share has been asked for at any moment.  A source's documents stand in a fixed
random order, pass after pass, so each has a place in the words the source
delivers; inverting the integral turns that place into the moment of training at
which the document is due.  Sorting by that moment gives the training order.

Everything is a DataFrame expression.  The order inside a source is by hash:
256 ranges of it are summed per source, so the places of all documents follow
from one narrow row per source, however many rows a source has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.tables import WORD, small_side, written

MAX_PASSES = 3
_RANGES = 256
# Weight at the start and at the end of training, dealt to the sources in turn; the means are 5, 2 and 1.
SCHEDULE = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))


def word_count(text: Column) -> Column:
    """The number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _range_and_rest(doc_id: Column) -> tuple[Column, Column]:
    """Which of the ranges a document falls in by hash, and how far into it (0 to 1)."""
    h = F.xxhash64(F.lit("order"), doc_id)
    return F.pmod(h, F.lit(_RANGES)).cast("int"), F.pmod(F.shiftright(h, 8), F.lit(1 << 40)) / F.lit(float(1 << 40))


def source_targets(sizes: DataFrame, schedule: tuple[tuple[float, float], ...] = SCHEDULE) -> DataFrame:
    """One row per source of ``(doc_id, source, size)``: its size, target, schedule and summed ranges.

    Sources in order of code points, null last, take the entries of
    ``schedule`` in turn.  They share the size of all documents by mean weight.
    A target stops at ``MAX_PASSES`` times the source's size, and what is over
    goes to the others by weight.
    """
    ranges = sizes.groupBy("source", _range_and_rest(F.col("doc_id"))[0].alias("range")).agg(F.sum("size").alias("size"))
    ends = F.transform(
        F.sequence(F.lit(0), F.lit(_RANGES - 1)), lambda i: F.coalesce(F.try_element_at("by_range", i), F.lit(0))
    )
    sources = ranges.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.map_from_entries(F.collect_list(F.struct("range", "size"))).alias("by_range")
    )
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(schedule) + 1
    weights = F.array(*[F.struct(F.lit(a).alias("first"), F.lit(b).alias("last")) for a, b in schedule])
    weighted = (
        sources.select("source", "source_size", ends.alias("sums"), F.element_at(weights, turn).alias("w"))
        .withColumn("weight", (F.col("w.first") + F.col("w.last")) / 2)
        .withColumn("most", F.col("source_size") * MAX_PASSES)
    )
    # Sources that reach their most come first: those that can take the least per weight.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    left = total - F.coalesce(F.sum("most").over(before), F.lit(0))
    levelled = weighted.withColumn("level", left / F.sum("weight").over(onward))
    # The level at the first source that does not reach its most holds for all after it; theirs are never higher.
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(Window.partitionBy())
    target = F.least(level * F.col("weight"), F.col("most").cast("double"))
    return levelled.select("source", "source_size", target.alias("target"), "w", "sums")


def _due(share: Column, first: Column, last: Column) -> Column:
    """The moment (0 to 1) by which a weight moving from ``first`` to ``last`` has asked for ``share`` of its total.

    Solves ``first * t + (last - first) * t * t / 2 = share * (first + last) / 2``
    in the form that also holds for a constant weight.
    """
    asked = share * (first + last)
    return asked / (first + F.sqrt(first * first + (last - first) * asked))


def mix(docs: DataFrame, schedule: tuple[tuple[float, float], ...] = SCHEDULE) -> DataFrame:
    """``docs`` with ``mix``: its size in words, its source's size and target, and the moments it is due.

    ``mix.due`` has one entry per time that the document is taken, at most
    ``MAX_PASSES``; it is empty for a document that is left out.  A document is
    taken once per pass in which its middle lies inside the target, so the
    words taken from a source miss the target by part of one document.  The
    order comes from a hash of ``doc_id``, so reruns agree.  A null source is a
    source of its own, and a document without words is never taken.
    """
    size = word_count(F.col("text"))
    sizes = docs.select("doc_id", "source", size.alias("size"))
    targets = written(source_targets(sizes, schedule), "mixture").select(
        F.struct("source", "source_size", "target", "w", "sums").alias("_plan")
    )
    joined = docs.join(small_side(targets, 2_000), docs["source"].eqNullSafe(F.col("_plan.source")), "left")
    part, rest = _range_and_rest(docs["doc_id"])
    plan = F.col("_plan")

    def due(p: Column, n: Column) -> Column:
        start = F.aggregate(F.slice(p["sums"], 1, part), F.lit(0).cast("long"), lambda a, x: a + x)
        place = start + rest * F.greatest(p["sums"][part] - n, F.lit(0)) + n / 2
        places = F.transform(F.sequence(F.lit(0), F.lit(MAX_PASSES - 1)), lambda k: place + k * p["source_size"])
        taken = F.filter(places, lambda x: (n > 0) & (x < p["target"]))
        return F.struct(
            n.alias("size"),
            p["source_size"].alias("source_size"),
            p["target"].alias("target"),
            F.transform(taken, lambda x: _due(x / p["target"], p["w"]["first"], p["w"]["last"])).alias("due"),
        )

    # The size goes through a lambda so that each text is counted once.
    return joined.select(*[docs[c] for c in docs.columns], F.transform(F.array(size), lambda n: due(plan, n))[0].alias("mix"))


def training_order(mixed: DataFrame) -> DataFrame:
    """The documents of :func:`mix` in the order of training, a row for each time that one is taken."""
    columns = [c for c in mixed.columns if c != "mix"]
    return mixed.select(*columns, F.explode("mix.due").alias("_due")).orderBy("_due", "doc_id").select(*columns)
