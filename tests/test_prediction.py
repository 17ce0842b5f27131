"""Next-item scoring agrees with a direct Python computation."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tallyloom.operators import cooccurrence as C
from tallyloom.operators import prediction as M
from tallyloom.plans import items
from tallyloom.sources.tables import read_table


def _python_scores(train: Counter, test: Counter, ks=(1, 3, 10)):
    ranked = {}
    for (x, y), n in train.items():
        ranked.setdefault(x, []).append((-n, y.encode("utf-8"), y))
    rank = {(x, e[2]): i + 1 for x, lst in ranked.items() for i, e in enumerate(sorted(lst))}
    total = sum(test.values())
    out = {"n_events": total}
    for k in ks:
        out[f"hit_at_{k}"] = sum(m for p, m in test.items() if rank.get(p, 10**9) <= k) / total
    out["mrr"] = sum(m / rank[p] for p, m in test.items() if p in rank) / total
    out["coverage"] = sum(m for (x, _), m in test.items() if x in ranked) / total
    return out


def test_scores_small(spark):
    train = Counter({("a", "b"): 3, ("a", "c"): 3, ("a", "d"): 1, ("b", "a"): 2})
    # "z" was never seen in training, ("a", "e") was never a pair.
    test = Counter({("a", "c"): 2, ("a", "d"): 1, ("a", "e"): 1, ("z", "a"): 1, ("b", "a"): 5})
    tdf = spark.createDataFrame([(*k, v) for k, v in train.items()], "item string, neighbor string, n bigint")
    hdf = spark.createDataFrame([(*k, v) for k, v in test.items()], "item string, neighbor string, n bigint")
    got = M.ranking_scores(M.neighbor_ranking(tdf), hdf).first().asDict()
    want = _python_scores(train, test)
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_next_item_model_on_tables(spark, sf001):
    lines = read_table(spark, sf001, "item_seq_lines")
    flag = M.held_out("line_id", 0.2)
    # Every line lands on exactly one side.
    assert lines.where(flag).count() + lines.where(~flag).count() == lines.count()

    def counts(df):
        rows = C.pair_counts(C.neighbor_events(C.item_sequences(df))).collect()
        return Counter({(r.item, r.neighbor): r.n for r in rows})

    want = _python_scores(counts(lines.where(~flag)), counts(lines.where(flag)))
    got = items.next_item_model(spark, sf001).first().asDict()
    assert got["held_out_share"] == 0.2
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)
    assert lines.where(flag).select(F.count("*")).first()[0] > 0
