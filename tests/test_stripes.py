"""Stripes, per-item distributions and two-step frequencies agree with direct Python computations."""

from __future__ import annotations

from collections import Counter

import pytest

from tallyloom.operators import cooccurrence as C
from tallyloom.plans import items
from tallyloom.sources.tables import read_table


def _py_items(line):
    if line is None:
        return None
    if line.endswith("\r"):
        line = line[:-1]
    t = line.rstrip(" ")
    if t == "" and line != "":
        return []
    return t.split(" ")


def _py_stripes(lines):
    out = {}
    for line_id, line in lines:
        seq = _py_items(line) or []
        for i, x in enumerate(seq):
            stripe = Counter()
            for y in seq[i + 1 :]:
                if y == x:
                    break
                stripe[y] += 1
            if stripe:
                out[(line_id, i)] = (x, dict(stripe))
    return out


def test_stripes_small_rows(spark):
    # Odd rows: repeats, empty inner items, trailing spaces, CR, a line of spaces, a null line.
    rows = [(1, "a b a c b"), (2, " a  b "), (3, "x x x"), (4, "a b\r"), (5, "   "), (6, None), (7, "")]
    df = spark.createDataFrame(rows, "line_id bigint, line string")
    got = {(r.line_id, r.pos): (r.item, dict(r.stripe)) for r in C.occurrence_stripes(C.item_sequences(df)).collect()}
    assert got == _py_stripes(rows)


@pytest.fixture(params=["sf0001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_stripes_and_distributions_on_tables(spark, tables):
    lines = [(r.line_id, r.line) for r in read_table(spark, tables, "item_seq_lines").collect()]
    want = _py_stripes(lines)
    got = {(r.line_id, r.pos): (r.item, dict(r.stripe)) for r in items.occurrence_stripes(spark, tables).collect()}
    assert got == want
    merged = {}
    for x, stripe in want.values():
        merged.setdefault(x, Counter()).update(stripe)
    dists = {r.item: (dict(r.stripe), r.total) for r in items.item_distributions(spark, tables).collect()}
    assert dists == {x: (dict(c), sum(c.values())) for x, c in merged.items()}


def test_two_step_salted_equals_plain(spark):
    # A hot intermediate "h" with many predecessors and successors, plus a plain chain.
    rows = [(f"x{i}", "h", 0.5) for i in range(30)] + [("h", f"z{j}", 1.0 / 20) for j in range(20)]
    rows += [("a", "b", 1.0), ("b", "c", 1.0)] + [(f"x{i}", f"x{i + 1}", 0.5) for i in range(29)]
    rel = spark.createDataFrame(rows, "item string, neighbor string, freq double")
    want = {}
    for x, y, p1 in rows:
        for y2, z, p2 in rows:
            if y2 == y:
                want[(x, z)] = want.get((x, z), 0.0) + p1 * p2
    for per_task in (1_000_000, 10):
        got = {(r.item, r.target): r.prob2 for r in C.two_step_frequencies(rel, per_task).collect()}
        assert got.keys() == want.keys()
        assert all(abs(got[k] - want[k]) < 1e-12 for k in want)
