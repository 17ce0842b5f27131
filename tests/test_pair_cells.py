"""Neighbor frequencies over a grid of cells: the same as a plain count, from a small shuffle."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from tallyloom.operators import cooccurrence as C
from tallyloom.plans.items import documents_word_pair_frequencies


def _plain(lines):
    pairs = Counter()
    for items in lines:
        for i, x in enumerate(items or []):
            stop = items.index(x, i + 1) if x in items[i + 1 :] else len(items)
            pairs.update((x, y) for y in items[i + 1 : stop])
    totals = Counter()
    for (x, _), n in pairs.items():
        totals[x] += n
    return {(x, y, n, totals[x], n / totals[x]) for (x, y), n in pairs.items()}


def test_equals_plain_count(spark, monkeypatch):
    monkeypatch.setattr(C, "LONG_SEQUENCE", 40)
    rng = random.Random(3)
    words = ["", "a", "b", "\t", "é", "日本", "\x00", "x\ny", *(f"w{i}" for i in range(60))]
    lines = [[rng.choice(words) for _ in range(rng.choice([0, 1, 2, 9, 40, 41, 150]))] for _ in range(200)]
    lines += [None, [""], ["a", "a"], ["only", "once"]]
    seqs = spark.createDataFrame([(x,) for x in lines], "items array<string>")
    for per_cell in (1 << 25, 5000):
        found = C.sequence_frequencies(seqs, pairs_per_cell=per_cell).collect()
        assert len(found) == len(set(found))
        assert set(map(tuple, found)) == _plain(lines)
    assert C.sequence_frequencies(seqs.limit(0)).collect() == []


def test_pairs_take_little_space_in_the_shuffle(spark, sf0001):
    """Pairs reach the shuffle packed, not as rows to aggregate or join."""
    found = documents_word_pair_frequencies(spark, sf0001)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan
    assert found.select(F.sum("n")).first()[0] > 0
