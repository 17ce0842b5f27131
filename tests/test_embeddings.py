"""Item vectors: dense ids are exact, and items with shared predecessors end up close."""

from __future__ import annotations

import numpy as np

from tallyloom.operators import cooccurrence as C
from tallyloom.operators import embeddings as V


def test_dense_ids_are_a_numbering(spark):
    values = [(f"w{i % 37}",) for i in range(500)] + [(None,), ("",), ("é",)]
    df = spark.createDataFrame(values, "v string")
    ids = {r.v: r.id for r in V.dense_ids(df, "v").collect()}
    assert set(ids) == {f"w{i}" for i in range(37)} | {"", "é"}
    assert sorted(ids.values()) == list(range(len(ids)))
    assert ids == {r.v: r.id for r in V.dense_ids(df, "v").collect()}


def _cos(a, b):
    a, b = np.asarray(a), np.asarray(b)
    return float(a @ b / (np.linalg.norm(a) * np.linalg.norm(b)))


def test_shared_predecessors_give_close_followers(spark):
    # Made-up basket lines: "p" and "q" always come after a1..a4, "r" after b1..b4.
    lines = []
    for i in range(40):
        lines.append(f"a{i % 4 + 1} p")
        lines.append(f"a{(i + 1) % 4 + 1} q")
        lines.append(f"b{i % 4 + 1} r")
        lines.append(f"b{(i + 2) % 4 + 1} s")
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id bigint, line string")
    counts = C.pair_counts(C.neighbor_events(C.item_sequences(df)))
    vecs = {r.item: r for r in V.item_vectors(counts, dim=4, iterations=15).collect()}
    f = {k: v.follower_vector for k, v in vecs.items()}
    assert _cos(f["p"], f["q"]) > _cos(f["p"], f["r"]) + 0.3
    assert _cos(f["r"], f["s"]) > _cos(f["q"], f["s"]) + 0.3
    # Items that never follow anything have no follower vector, and vice versa.
    assert vecs["a1"].follower_vector is None and vecs["a1"].leader_vector is not None
    assert vecs["p"].leader_vector is None


def test_pair_counts_are_made_once(spark):
    made = spark.sparkContext.accumulator(0)

    def seen(row):
        made.add(1)
        return row

    pairs = spark.sparkContext.parallelize([("a", "b", 2), ("b", "c", 1), ("a", "c", 3)], 1).map(seen)
    vectors = V.item_vectors(spark.createDataFrame(pairs, "item string, neighbor string, n bigint"), dim=2, iterations=1)
    assert vectors.count() == 3
    assert made.value == 3
