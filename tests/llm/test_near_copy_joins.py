"""Joins of the near-copy search whose sides are larger than Spark estimates."""

from __future__ import annotations

import re

from tallyloom.llm.near_copies import links
from tallyloom.llm.tables import small_side


def _inner_broadcasts(df) -> list[str]:
    return re.findall(r"BroadcastHashJoin.*Inner", df._jdf.queryExecution().executedPlan().toString())


def test_cells_are_joined_by_shuffles(spark):
    """Every fingerprint takes up to 33 cells, so a small table of fingerprints gives a large one of cells."""
    found = links(spark.range(0, 200).selectExpr("xxhash64(id) AS fp").unionByName(spark.range(0, 3).toDF("fp")))
    assert _inner_broadcasts(found) == []
    assert {(r.hi, r.lo) for r in found.collect()} == {(1, 0), (2, 0), (2, 1)}

def test_a_side_with_too_many_rows_is_shuffled(spark):
    ids = spark.range(0, 100)
    assert _inner_broadcasts(ids.join(small_side(ids, 99), "id")) == []
    assert len(_inner_broadcasts(ids.join(small_side(ids, 100), "id"))) == 1
