"""Frequent item sets and their rules, against a search through all subsets of made-up baskets."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from tallyloom.operators.baskets import basket_rules, frequent_sets, next_rows
from tallyloom.plans import jobs
from tests.support import assert_same_rows


def _plain(baskets: list[list[str]], percent: int) -> tuple[dict, list[tuple]]:
    counts = Counter(s for b in baskets for k in range(1, len(set(b)) + 1) for s in combinations(sorted(set(b)), k))
    sets = {s: n for s, n in counts.items() if 100 * n >= percent * len(baskets)}
    rules = []
    for s, n in sets.items():
        for y in s if len(s) > 1 else ():
            rest = tuple(x for x in s if x != y)
            rules.append((rest, y, n, n / sets[rest], n / sets[rest] * len(baskets) / sets[(y,)]))
    return sets, rules


def test_sets_and_rules_of_any_size(spark):
    rng = random.Random(2)
    # Six items that always come together, an empty item, and baskets without any.
    baskets = [[*"uvwxyz"] if i % 9 == 0 else rng.choices(["", "a", "b", "c", "é", "B"], k=rng.randrange(6)) for i in range(700)]
    table = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    for percent in (1, 7):
        expected, rules = _plain(baskets, percent)
        sets = frequent_sets(table, len(baskets), percent).cache()
        assert {tuple(r["items"]): r.n for r in sets.collect()} == expected
        assert max(map(len, expected)) == 6
        assert_same_rows(basket_rules(sets, len(baskets)).collect(), rules)
    assert frequent_sets(table.where("size(items) > 99"), 0).count() == 0


def test_null_baskets_lower_the_least_count(spark):
    baskets = [["a", "b"]] * 3 + [["a", "a"], ["c"], []] + [None] * 4
    sets = frequent_sets(spark.createDataFrame([(b,) for b in baskets], "items array<string>"), len(baskets), 50)
    assert {tuple(r["items"]): r.n for r in sets.collect()} == {("a",): 4, ("b",): 3, ("a", "b"): 3}


def test_rounds_do_not_grow_with_the_baskets(spark):
    """Baskets that differ only in rare items are one row from the first round on."""
    for times in (10, 500):
        rows = [([], [f"rare{i}", *"cab"], 1) for i in range(times)] + [([], ["b", f"other{i}"], 1) for i in range(times)]
        joining = [([], "a", times), ([], "b", 2 * times), ([], "c", times)]
        found = next_rows(
            spark.createDataFrame(rows, "items array<string>, rest array<string>, n long"),
            spark.createDataFrame(joining, "items array<string>, item string, n long"),
        )
        assert sorted(map(tuple, found.collect())) == [(["a"], ["c", "b"], times), (["c"], ["b"], times)]


def test_job_reads_lines_and_writes_sets(spark, tmp_path):
    (tmp_path / "in.txt").write_bytes(b"b a a\r\na b c\n\n  \n")
    done = jobs.basket_rules_job(spark, str(tmp_path / "in.txt"), str(tmp_path / "out"), "text")
    _, rules = _plain([["b", "a"], ["a", "b", "c"], [""], []], 1)
    assert_same_rows(done.result.collect(), rules)
    assert spark.read.parquet(done.paths["sets"]).where("size(items) = 1").count() == 4
