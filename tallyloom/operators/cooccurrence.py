"""Item co-occurrence: which items follow an item before it repeats.

An occurrence's *neighbors* are the later items of its sequence before the next
occurrence of the same item; repeated neighbors count each time, an item never
pairs with itself and pairs never cross sequences.  For item x, ``total`` is
the number of its neighbor events and ``n(x, y)`` those with neighbor y.

Two physical forms produce neighbor events:

* **Rows holding a whole sequence** (a basket line, a text line): the
  neighborhood is cut out of the array in the row with ``slice`` and
  ``array_position``.  No shuffle is needed, except for sequences too long for
  one task, whose positions are dealt to several.
* **Sequences spread over many rows** (a user's events, a conversation's
  turns), which may be arbitrarily long: a position j with item y is a
  neighbor of exactly one occurrence of x, the last x before j, and only when
  x occurs before j at all.  So the events are the rows joined to the *first*
  occurrence of every other item in their sequence that precedes them.  This
  never gathers a sequence into one row or one task; a hot sequence becomes a
  skewed join key that adaptive execution splits.

Counting is an aggregation with map-side partial aggregation; totals are summed
over the already-aggregated counts, which hold at most one row per distinct
(item, neighbor), and joined to them.  The relative frequencies of whole
sequences come from packed pairs instead, which take far less space in a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.text import split_items
from tallyloom.operators.numbering import dense_ids
from tallyloom.operators.pair_cells import PACKED, block_totals, cell_frequencies, packed_pairs, packed_totals
from tallyloom.operators.products import cell_product
from tallyloom.session import written

# Items of the longest sequence that one task expands alone, into at most half its square of pairs.
LONG_SEQUENCE = 2000


def item_sequences(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """``(id, items)``: each basket line as an ordered array split on single spaces."""
    return lines.select(F.col(id_col), split_items(F.col(line_col)).alias("items"))


def _long_blocks(rows: DataFrame) -> DataFrame:
    """The ``rows`` with a long sequence ``_items``, once for each ``_step`` positions from ``_from`` on.

    A sequence of n items makes up to n * n / 2 pairs.  Where that is more than
    one task should make, the positions are cut into blocks, and each block
    takes a copy of the sequence to a task of its own.
    """
    size = F.size("_items")
    step = F.greatest(F.lit(1), F.floor(F.lit(LONG_SEQUENCE**2) / size)).cast("int")
    return (
        rows.where(size > LONG_SEQUENCE)
        .select("*", F.xxhash64("_items").alias("_hash"), step.alias("_step"))
        .select("*", F.explode(F.sequence(F.lit(0), size - 1, F.col("_step"))).alias("_from"))
        .repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_hash", "_from")
    )


def _positions(seqs: DataFrame, keep: Sequence[str], items_col: str) -> DataFrame:
    """One row per position, ``(_items, pos, item)``; those of a long sequence are dealt to several tasks.

    Short sequences stay in the task that read them, so the input is read once for each kind.
    """
    rows = seqs.select(*keep, F.col(items_col).alias("_items"))
    short = rows.where(F.size("_items") <= LONG_SEQUENCE).select(*keep, "_items", F.posexplode("_items").alias("pos", "item"))
    block = F.slice("_items", F.col("_from") + 1, F.col("_step"))
    long = _long_blocks(rows).select(*keep, "_items", "_from", F.posexplode(block).alias("k", "item"))
    return short.unionByName(long.select(*keep, "_items", (F.col("_from") + F.col("k")).alias("pos"), "item"))


def _occurrences(seqs: DataFrame, keep: Sequence[str], items_col: str) -> DataFrame:
    """One row per occurrence with its neighborhood array, occurrences without neighbors kept."""
    occ = _positions(seqs, keep, items_col)
    tail = F.slice(F.col("_items"), F.col("pos") + 2, F.size(F.col("_items")))
    occ = occ.select(*keep, "pos", "item", tail.alias("_tail"))
    stop = F.array_position(F.col("_tail"), F.col("item"))
    neighbors = F.when(stop > 0, F.slice(F.col("_tail"), F.lit(1), (stop - 1).cast("int"))).otherwise(
        F.col("_tail")
    )
    return occ.select(*keep, "pos", "item", neighbors.alias("neighbors"))


def neighbor_pairs(seqs: DataFrame, id_col: str = "line_id", items_col: str = "items") -> DataFrame:
    """``(id, pos, item, neighbor_pos, neighbor)``: one row per neighbor event, 0-based positions."""
    occ = _occurrences(seqs, [id_col], items_col)
    ev = occ.select(id_col, "pos", "item", F.posexplode("neighbors").alias("k", "neighbor"))
    return ev.select(
        id_col,
        F.col("pos").cast("int").alias("pos"),
        "item",
        (F.col("pos") + 1 + F.col("k")).cast("int").alias("neighbor_pos"),
        "neighbor",
    )


def neighbor_events(seqs: DataFrame, items_col: str = "items") -> DataFrame:
    """``(item, neighbor)``: one row per neighbor event of array sequences, without positions."""
    occ = _occurrences(seqs, [], items_col)
    return occ.select("item", F.explode("neighbors").alias("neighbor"))


def ordered_neighbor_events(
    rows: DataFrame, seq_col: str, order_cols: Sequence[str], item_col: str
) -> DataFrame:
    """``(item, neighbor)`` events of sequences stored one element per row.

    ``rows`` holds one row per element; ``order_cols`` order a sequence (ties
    beyond them are broken by the item itself).  Rows with a null sequence,
    order value or item are left out; repeated rows count each time.
    """
    cols = [seq_col, *order_cols, item_col]
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    kept = rows.where(present)
    elems = kept.select(
        F.col(seq_col).alias("seq"),
        F.struct(*[F.col(c) for c in order_cols], F.col(item_col)).alias("at"),
        F.col(item_col).alias("item"),
    )
    firsts = elems.groupBy("seq", "item").agg(F.min("at").alias("first_at"))
    e = elems.alias("e")
    f = firsts.alias("f")
    joined = e.join(
        f,
        (F.col("e.seq") == F.col("f.seq"))
        & (F.col("f.item") != F.col("e.item"))
        & (F.col("f.first_at") < F.col("e.at")),
        "inner",
    )
    return joined.select(F.col("f.item").alias("item"), F.col("e.item").alias("neighbor"))


def neighbor_event_count(seqs: DataFrame, items_col: str = "items") -> int:
    """Number of neighbor events of array sequences, summed over occurrences without expanding them."""
    occ = _occurrences(seqs, [], items_col)
    return occ.select(F.sum(F.size("neighbors"))).first()[0] or 0


def occurrence_stripes(seqs: DataFrame, id_col: str = "line_id", items_col: str = "items") -> DataFrame:
    """``(id, pos, item, stripe)``: per occurrence with neighbors, a map of neighbor counts.

    Counting happens inside the row in O(k log k): the neighborhood is sorted,
    each position is flagged when it starts a run of equal neighbors, and run
    lengths are the gaps between run starts.  No lambda refers to a column
    outside its own arguments, so the optimizer cannot re-evaluate the sort
    once per element.
    """
    occ = _occurrences(seqs, [id_col], items_col).where(F.size("neighbors") > 0)
    occ = occ.select(id_col, "pos", "item", F.sort_array("neighbors").alias("s"))
    s = F.col("s")
    n = F.size(s)
    previous = F.concat(F.array(F.lit(None).cast("string")), F.slice(s, F.lit(1), n - 1))
    flags = F.zip_with(s, previous, lambda a, b: F.coalesce(a != b, F.lit(True)))
    occ = occ.select(id_col, "pos", "item", "s", flags.alias("flags"))
    flags_c = F.col("flags")
    starts = F.filter(F.transform(flags_c, lambda f, i: F.when(f, i)), lambda x: x.isNotNull())
    keys = F.filter(F.zip_with(s, flags_c, lambda a, f: F.when(f, a)), lambda x: x.isNotNull())
    occ = occ.select(id_col, "pos", "item", F.size("s").alias("k"), starts.alias("starts"), keys.alias("keys"))
    st = F.col("starts")
    ends = F.concat(F.slice(st, F.lit(2), F.col("k")), F.array(F.col("k")))
    counts = F.zip_with(ends, st, lambda e, b: (e - b).cast("bigint"))
    stripe = F.when(F.col("k") > 0, F.map_from_arrays(F.col("keys"), counts)).otherwise(
        F.create_map().cast("map<string,bigint>")
    )
    return occ.select(id_col, F.col("pos").cast("int").alias("pos"), "item", stripe.alias("stripe"))


def pair_counts(events: DataFrame) -> DataFrame:
    """``(item, neighbor, n)``: the sparse directed co-occurrence matrix."""
    return events.groupBy("item", "neighbor").agg(F.count(F.lit(1)).alias("n"))


def item_totals(events: DataFrame) -> DataFrame:
    """``(item, total)``: neighbor events per item (not the item's own frequency)."""
    return events.groupBy("item").agg(F.count(F.lit(1)).alias("total"))


def merge_stripes(stripes: DataFrame) -> DataFrame:
    """``(item, neighbor, n)``: stripes added key by key, the stripes form of :func:`pair_counts`."""
    # ``inline`` of the entry array, rather than ``explode`` of the map itself,
    # evaluates the stripe once per row (ten times faster on long stripes).
    entries = stripes.select("item", F.inline(F.map_entries("stripe"))).select(
        "item", F.col("key").alias("neighbor"), F.col("value").alias("c")
    )
    return entries.groupBy("item", "neighbor").agg(F.sum("c").cast("bigint").alias("n"))


def relative_frequencies(counts: DataFrame) -> DataFrame:
    """``(item, neighbor, n, total, freq)`` from pair counts; ``freq`` sums to 1 per item."""
    # Totals are summed per task before they are shuffled, so an item with very
    # many neighbors never has to fit in one task, as it would in a window.
    totals = counts.groupBy("item").agg(F.sum("n").cast("bigint").alias("total"))
    out = counts.join(totals, "item").select("item", "neighbor", "n", "total")
    return out.withColumn("freq", F.col("n").cast("double") / F.col("total").cast("double"))


def sequence_frequencies(seqs: DataFrame, items_col: str = "items", pairs_per_cell: int = 1 << 25) -> DataFrame:
    """``(item, neighbor, n, total, freq)`` of array sequences, as :func:`relative_frequencies` of their pair counts.

    For sequences with far more pairs than items: the pairs are shuffled once,
    packed, and the result is not.  Items must hold no space.  A cell takes about
    ``pairs_per_cell`` neighbor events, or fewer if there would be fewer cells
    than the cluster has cores.
    """
    spark = seqs.sparkSession
    rows = seqs.select(F.col(items_col).alias("_items"))
    short = rows.where(F.size("_items").between(2, LONG_SEQUENCE)).select("_items", F.lit(0).alias("_from"), F.size("_items").alias("_step"))
    dealt = short.unionByName(_long_blocks(rows).select("_items", "_from", "_step")).toDF("items", "begin", "step")
    totals = dealt.mapInArrow(block_totals, "item string, total long").groupBy("item").agg(F.sum("total").alias("total"))
    totals = written(totals, "neighbor-totals")
    events = totals.agg(F.sum("total")).first()[0] or 0
    side = math.ceil(math.sqrt(max(events / pairs_per_cell, 2 * spark.sparkContext.defaultParallelism)))
    every = F.explode(F.sequence(F.lit(0), F.lit(side - 1)))
    sums = totals.mapInArrow(packed_totals(side), PACKED).withColumn("col", every)
    cells = dealt.mapInArrow(packed_pairs(side), PACKED).unionByName(sums).repartition(2 * side * side, "row", "col")
    schema = "item string, neighbor string, n long, total long, freq double"
    return cells.groupBy("row", "col").applyInArrow(cell_frequencies, schema)


def distributions(counts: DataFrame) -> DataFrame:
    """``(item, stripe, total)``: each item's neighbor counts folded into one map, keys sorted."""
    entries = F.sort_array(F.collect_list(F.struct(F.col("neighbor"), F.col("n"))))
    out = counts.groupBy("item").agg(entries.alias("entries"), F.sum("n").cast("bigint").alias("total"))
    return out.select("item", F.map_from_entries("entries").alias("stripe"), "total")


def most_likely_next(counts: DataFrame) -> DataFrame:
    """``(item, neighbor, n, total, freq)``: per item its most frequent neighbor.

    Ties go to the neighbor first in UTF-8 byte order.  One aggregation: the
    minimum of ``(-n, neighbor)`` picks the row.
    """
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("neighbor")))
    out = counts.groupBy("item").agg(best.alias("b"), F.sum("n").cast("bigint").alias("total"))
    return out.select(
        "item",
        F.col("b.neighbor").alias("neighbor"),
        (-F.col("b.neg_n")).alias("n"),
        "total",
        ((-F.col("b.neg_n")).cast("double") / F.col("total").cast("double")).alias("freq"),
    )


def top_neighbors(rel: DataFrame, k: int = 3) -> DataFrame:
    """``(item, rank, neighbor, n, total, freq)``: each item's ``k`` most frequent neighbors.

    Ranks are by n descending, then neighbor bytes.  The ``row_number <= k``
    filter lets Spark apply a per-group limit before the shuffle.
    """
    w = Window.partitionBy("item").orderBy(F.col("n").desc(), F.col("neighbor").asc())
    ranked = rel.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("item", "rank", "neighbor", "n", "total", "freq")


def two_step_frequencies(rel: DataFrame, pairs_per_side: int = 2_000_000) -> DataFrame:
    """``(item, target, prob2)``: sum over y of P(x, y) * P(y, z), for every reachable z.

    ``rel`` holds P as ``(item, neighbor, freq)``.  A cell takes about
    ``pairs_per_side`` pairs for its rows and as many for its columns, or fewer
    if there would be fewer cells than the cluster has cores.
    """
    spark = rel.sparkSession
    rel = written(rel.select("item", "neighbor", "freq"), "one-step")
    names = rel.select(F.col("item").alias("name")).unionByName(rel.select(F.col("neighbor").alias("name")))
    ids = written(dense_ids(names, "name").select("name", F.col("id").cast("int").alias("id")), "item-numbers")
    side = max(math.ceil(rel.count() / pairs_per_side), math.ceil(math.sqrt(2 * spark.sparkContext.defaultParallelism)))
    part = F.pmod("id", F.lit(side))
    numbered = rel.join(ids.toDF("item", "id"), "item").join(ids.toDF("neighbor", "other"), "neighbor")
    rows = numbered.groupBy("id", F.pmod("other", F.lit(side)).alias("part")).agg(
        F.collect_list("other").alias("others"), F.collect_list("freq").alias("freqs")
    )
    rows = written(rows, "one-step-rows").withColumn("name", F.lit(None).cast("string"))
    every = F.explode(F.sequence(F.lit(0), F.lit(side - 1)))
    columns = ["id", "others", "freqs", "name"]
    first = rows.select(F.lit("first").alias("kind"), part.alias("row"), every.alias("col"), *columns)
    second = rows.select(F.lit("second").alias("kind"), every.alias("row"), F.col("part").alias("col"), *columns)
    unnamed = [F.lit(None).cast(t).alias(c) for c, t in (("others", "array<int>"), ("freqs", "array<double>"))]
    own = ids.select("id", *unnamed, "name")
    by_row = own.select(F.lit("name").alias("kind"), part.alias("row"), every.alias("col"), *columns)
    by_col = own.select(F.lit("name").alias("kind"), every.alias("row"), part.alias("col"), *columns)
    cells = first.unionByName(second).unionByName(by_row).unionByName(by_col.where("row != col"))
    dealt = cells.repartition(2 * side * side, "row", "col")
    return dealt.groupBy("row", "col").applyInArrow(cell_product, "item string, target string, prob2 double")


def lines_of_texts(docs: DataFrame, text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """One row per LF-separated line of each text; null text gives none."""
    return docs.select(*keep, F.explode(F.split(F.col(text_col), "\n", -1)).alias("line"))


def events_from_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(item, neighbor)`` events of basket-style lines (split on single spaces)."""
    seqs = lines.select(split_items(F.col(line_col)).alias("items"))
    return neighbor_events(seqs, "items")
