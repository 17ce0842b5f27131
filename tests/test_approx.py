"""Sketch-based summaries stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyloom.operators import sketches as K
from tallyloom.operators import words as W
from tallyloom.plans import items, logs, words


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_distinct_estimates(spark, tables):
    hosts = logs.approx_distinct_hosts(spark, tables).first()["n_hosts"]
    exact = logs._records(spark, tables, "host", policy="drop").select("host").distinct().count()
    assert abs(hosts - exact) <= 0.05 * exact
    n_words = words.approx_distinct_words(spark, tables).first()["n_words"]
    exact = W.tokenize_words(words._text(spark, tables)).select("word").distinct().count()
    assert abs(n_words - exact) <= 0.02 * exact


def _check_top(got: dict, exact: dict, k: int) -> None:
    total = sum(exact.values())
    kth = sorted(exact.values(), reverse=True)[k - 1] if len(exact) >= k else 0
    assert len(got) <= k
    assert all(abs(got[w] - exact[w]) <= 1e-4 * total for w in got)
    assert all(w in got for w, c in exact.items() if c > kth + 2e-4 * total)
    assert all(exact[w] >= kth - 2e-4 * total for w in got)


def test_top_words_and_endpoints(spark, tables):
    exact = {r.word: r.n for r in W.word_count(words._text(spark, tables)).collect()}
    _check_top({r.word: r.n_est for r in words.approx_top_words(spark, tables).collect()}, exact, 100)
    exact = {r[0]: r[1] for r in logs._records(spark, tables, "endpoint").groupBy("endpoint").count().collect()}
    _check_top({r.endpoint: r.n_est for r in logs.approx_top_endpoints(spark, tables).collect()}, exact, 10)


def test_heavy_pairs(spark, tables):
    counts = {(r.item, r.neighbor): r.n for r in items.basket_pair_counts(spark, tables).collect()}
    total = sum(counts.values())
    got = {(r.item, r.neighbor): r.n_est for r in items.approx_heavy_pairs(spark, tables).collect()}
    assert all(p in got for p, n in counts.items() if n >= 1e-3 * total)
    assert all(counts[p] - 5e-4 * total <= got[p] <= counts[p] and counts[p] >= 5e-4 * total for p in got)


def test_sketches_on_small_rows(spark):
    rows = [("a",), ("a",), ("b",), (None,), ("a",), ("c",), ("b",), ("",)]
    df = spark.createDataFrame(rows, "v string")
    top = {r.v: r.n_est for r in K.frequent_values(df, "v", 2, 64).collect()}
    assert top == {"a": 3.0, "b": 2.0}
    assert K.distinct_estimate(df, "v", "n").first()["n"] == 4.0
    empty = df.where(F.lit(False))
    assert K.distinct_estimate(empty, "v", "n").first()["n"] == 0.0
    assert K.frequent_values(empty, "v", 2, 64).count() == 0


def test_heavy_pairs_small_rows(spark):
    seqs = spark.createDataFrame([(1, ["x", "y", "x", "z"]), (2, ["x", "y"]), (3, []), (4, ["y"])], "line_id bigint, items array<string>")
    # events: x->y (twice), y->x, y->z, x->z: E = 5; at a 30% share only x->y (2/5) stays.
    got = [tuple(r) for r in items.heavy_pairs(seqs, share=0.3).collect()]
    assert got == [("x", "y", 2.0)]
