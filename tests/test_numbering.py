"""Ranks over range partitions, and long sequences expanded by several tasks, equal plain versions."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from tallyloom.operators import cooccurrence as C
from tallyloom.operators.graphs import damped_chain_ranks
from tallyloom.operators.numbering import ranked_within
from tests.support import assert_same_rows


def test_ranks_of_a_key_that_fills_several_partitions(spark):
    rng = random.Random(3)
    rows = [("hot" if i % 3 else f"k{i % 7}", rng.randrange(5), f"v{i}") for i in range(4000)]
    df = spark.createDataFrame(rows, "k string, n int, v string").repartition(6)
    found = ranked_within(df, "k", [F.col("n").desc(), F.col("v").asc()])
    expected = []
    for key in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == key), key=lambda r: (-r[1], r[2]))
        expected += [(*r, i + 1) for i, r in enumerate(mine)]
    assert_same_rows(found.collect(), expected)
    assert ranked_within(df.limit(0), "k", [F.col("v").asc()]).count() == 0


def _plain_pairs(items):
    pairs = Counter()
    for i, x in enumerate(items):
        for y in items[i + 1 :]:
            if y == x:
                break
            pairs[x, y] += 1
    return pairs


def test_a_long_sequence_is_expanded_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(C, "LONG_SEQUENCE", 20)
    rng = random.Random(4)
    lines = [[f"i{rng.randrange(60)}" for _ in range(n)] for n in (0, 1, 20, 21, 300, 900)]
    seqs = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id long, items array<string>")
    pairs = C.neighbor_pairs(seqs)
    expected = sum((_plain_pairs(s) for s in lines), Counter())
    counted = pairs.groupBy("item", "neighbor").count().collect()
    assert_same_rows(counted, [(*p, n) for p, n in expected.items()])
    assert_same_rows(C.merge_stripes(C.occurrence_stripes(seqs)).collect(), [(*p, n) for p, n in expected.items()])
    assert pairs.where(F.expr("neighbor_pos <= pos")).count() == 0
    tasks = pairs.where("line_id = 5").select(F.spark_partition_id()).distinct().count()
    assert tasks > 1


def test_two_steps_do_not_depend_on_the_grid(spark):
    rng = random.Random(5)
    rows = {(f"i{rng.randrange(30)}", "hub" if i % 3 == 0 else f"i{rng.randrange(30)}"): rng.random() for i in range(300)}
    rows |= {("hub", f"i{i}"): 1 / 30 for i in range(30)}
    rel = spark.createDataFrame([(*k, v) for k, v in rows.items()], "item string, neighbor string, freq double")
    expected = Counter()
    for (x, y), p in rows.items():
        for (y2, z), q in rows.items():
            if y == y2:
                expected[x, z] += p * q
    for size in (50, 10**6):
        assert_same_rows(C.two_step_frequencies(rel, size).collect(), [(*k, v) for k, v in expected.items()])
    assert C.two_step_frequencies(rel.limit(0)).count() == 0


def test_two_steps_shuffle_no_products(spark):
    """What a cell adds up and names is the result: it is neither shuffled nor joined again."""
    rel = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 0.5), ("b", "a", 0.5)], "item string, neighbor string, freq double")
    steps = C.two_step_frequencies(rel)
    after, cells, _ = steps._jdf.queryExecution().executedPlan().toString().partition("FlatMapGroupsInArrow")
    assert cells and "Exchange" not in after and "Join" not in after
    assert_same_rows(steps.collect(), [("a", "c", 0.5), ("a", "a", 0.5), ("b", "b", 0.5)])


def test_chain_ranks_settle_in_few_rounds(spark):
    # Two groups of items that are hardly linked settle slowly; "end" has no successor.
    rng = random.Random(6)
    rows = []
    for i in range(60):
        group = 30 * (i // 30)
        rows += [(f"n{i}", f"n{group + t}", 0.2) for t in rng.sample(range(30), 5)]
    rows[0], rows[-1] = ("n0", "n59", 0.2), ("n59", "end", 0.2)
    chain = spark.createDataFrame(rows, "item string, neighbor string, freq double")
    ranks = damped_chain_ranks(chain, max_rounds=60)
    found = {r.node: r["rank"] for r in ranks.collect()}
    y = dict.fromkeys(found, 1 / len(found))
    for _ in range(400):
        held = y["end"] / len(y)
        y = {n: 0.15 / len(y) + 0.85 * (held + sum(y[a] * p for a, b, p in rows if b == n)) for n in y}
    assert all(abs(found[n] - y[n]) < 1e-11 for n in y)
