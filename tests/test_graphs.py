"""Iterative graph queries agree with direct computations on small graphs and on the tables."""

from __future__ import annotations

import numpy as np

from tallyloom.operators import graphs as G
from tallyloom.plans import items


def _union_find_components(pairs):
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
    groups = {}
    for n in list(parent):
        groups.setdefault(find(n), []).append(n)
    out = {}
    for members in groups.values():
        smallest = min(members, key=lambda s: s.encode("utf-8"))
        for n in members:
            out[n] = (smallest, len(members))
    return out


def _power_iteration(rel):
    nodes = sorted({r[0] for r in rel} | {r[1] for r in rel})
    idx = {n: i for i, n in enumerate(nodes)}
    p = np.zeros((len(nodes), len(nodes)))
    for item, neighbor, freq in rel:
        p[idx[item], idx[neighbor]] = freq
    dangling = p.sum(axis=1) == 0
    n = len(nodes)
    x = np.full(n, 1.0 / n)
    for _ in range(5000):
        x2 = 0.15 / n + 0.85 * (x @ p + x[dangling].sum() / n)
        if np.abs(x2 - x).sum() < 1e-16:
            break
        x = x2
    return {node: x[idx[node]] for node in nodes}


def test_components_small(spark):
    # A path (long diameter), a star, a pair with non-ASCII names, and self-pairs that add nothing.
    pairs = [(f"p{i:02d}", f"p{i + 1:02d}") for i in range(20)]
    pairs += [("hub", f"s{i}") for i in range(5)] + [("s3", "hub")]
    pairs += [("é", "z"), ("z", "é"), ("solo", "solo")]
    df = spark.createDataFrame(pairs, "item string, neighbor string")
    got = {r.node: (r.component, r.component_size) for r in G.connected_components(G.undirected_edges(df)).collect()}
    assert got == _union_find_components([p for p in pairs if p[0] != p[1]])
    assert got["é"] == ("z", 2)


def test_ranks_small(spark):
    # "c" has no successors; "d" is only reached, never left.
    rel = [("a", "b", 0.5), ("a", "c", 0.5), ("b", "a", 1.0), ("e", "d", 1.0)]
    df = spark.createDataFrame(rel, "item string, neighbor string, freq double")
    got = {r.node: r.rank for r in G.damped_chain_ranks(df).collect()}
    want = _power_iteration(rel)
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-10 for k in want)
    assert abs(sum(got.values()) - 1.0) < 1e-12


def test_graph_queries_on_tables(spark, sf0001):
    rel = [(r.item, r.neighbor, r.freq) for r in items.basket_relative_frequencies(spark, sf0001).collect()]
    want = _power_iteration(rel)
    got = {r.item: r.rank for r in items.item_chain_stationary_distribution(spark, sf0001).collect()}
    assert set(got) == set(want) and all(abs(got[k] - want[k]) < 1e-10 for k in want)
    comps = {r.item: (r.component, r.component_size) for r in items.item_cooccurrence_components(spark, sf0001).collect()}
    assert comps == _union_find_components([(a, b) for a, b, _ in rel])
