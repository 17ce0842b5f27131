"""Stored partial results written in batches, where a rerun batch replaces its earlier write.

A partial table holds one row per key per write of a batch, with the write's
time in ``written_at``.  Only each batch's latest write counts.  The latest
write time per batch is a small aggregate (one row per batch); the rows of
that write are kept with a left-semi join on (batch, time).  Adaptive
execution broadcasts the small side when its measured size allows and splits a
batch that holds a large share of the rows otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_writes(partials: DataFrame, batch_col: str = "batch_id", written_col: str = "written_at") -> DataFrame:
    """Rows of each batch's latest write; earlier writes of a batch are ignored."""
    latest = partials.groupBy(batch_col).agg(F.max(written_col).alias(written_col))
    return partials.join(latest, [batch_col, written_col], "left_semi")
