"""Next-item prediction from relative frequencies, scored on held-out lines.

The predictor is the co-occurrence table itself: after item x it proposes x's
neighbors in order of their count (ties by neighbor bytes).  Scoring uses
lines the table never saw.  Every line goes to exactly one side of the split,
chosen by a hash of its id, so the split is the same on every run and every
retry, and needs no shuffle.  Each held-out neighbor event is looked up in the
ranking with one join on (item, neighbor) after the held-out events are
counted per pair, so the join carries one row per distinct pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.numbering import ranked_within

# Buckets of the hash split; the held-out share is resolved to 1/10000.
SPLIT_BUCKETS = 10_000


def held_out(id_col: str, share: float, seed: int = 17) -> Column:
    """True for the rows whose id hashes into the held-out ``share``."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(SPLIT_BUCKETS))
    return bucket < F.lit(int(round(share * SPLIT_BUCKETS)))


def neighbor_ranking(counts: DataFrame) -> DataFrame:
    """``(item, neighbor, rank)``: each item's neighbors by count descending, ties by neighbor bytes."""
    ranked = ranked_within(counts, "item", [F.col("n").desc(), F.col("neighbor").asc()])
    return ranked.select("item", "neighbor", "rank")


def ranking_scores(ranking: DataFrame, held_out_counts: DataFrame, ks: Sequence[int] = (1, 3, 10)) -> DataFrame:
    """One row: held-out events, hit rate at each k, mean reciprocal rank and item coverage.

    A held-out event whose neighbor the ranking does not list for its item is
    a miss with reciprocal rank 0; ``coverage`` is the share of held-out events
    whose item has any ranked neighbor.
    """
    known = ranking.select("item").distinct().withColumn("known", F.lit(True))
    scored = held_out_counts.join(ranking, ["item", "neighbor"], "left").join(known, "item", "left")
    m = F.col("n").cast("double")
    aggs = [F.sum("n").alias("n_events")]
    aggs += [F.sum(F.when(F.col("rank") <= k, m).otherwise(0.0)).alias(f"hits_{k}") for k in ks]
    aggs += [
        F.sum(F.coalesce(m / F.col("rank"), F.lit(0.0))).alias("rr"),
        F.sum(F.when(F.col("known"), m).otherwise(0.0)).alias("covered"),
    ]
    t = scored.agg(*aggs)
    total = F.col("n_events").cast("double")
    out = [F.coalesce(F.col("n_events"), F.lit(0)).cast("bigint").alias("n_events")]
    out += [(F.col(f"hits_{k}") / total).alias(f"hit_at_{k}") for k in ks]
    out += [(F.col("rr") / total).alias("mrr"), (F.col("covered") / total).alias("coverage")]
    return t.select(*out)
