"""Bounded training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def bounded_sample(rows: DataFrame, key: str, label: str, bound: int) -> DataFrame:
    """About ``bound`` rows of each value of ``label``, all of them where there are fewer.

    A row is in or out by the hash of ``key``, so reruns agree.  The driver
    reads one count per label value; the rows stay where they are.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    chosen = F.lit(False)
    for value, n in counts.items():
        share = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(_STEPS)) < int(_STEPS * min(1.0, bound / n))
        chosen = chosen | (F.col(label).eqNullSafe(F.lit(value)) & share)
    return rows.where(chosen)
