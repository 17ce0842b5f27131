"""Helpers that the operators share: text normalisation, row locators, written steps, checked broadcasts."""

from __future__ import annotations

import string
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.session import shuffled, written

# What separates words: a space, and the control characters from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other character as it is."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def place() -> Column:
    """The file and row that hold a row of a :func:`file_backed` frame."""
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def file_backed(df: DataFrame) -> DataFrame:
    """``df`` if its rows come straight from files, else a written copy: :func:`place` then names them for good."""
    try:
        df.select(place())
        return df
    except AnalysisException:
        return written(df, "placed")


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside the ``with`` block only."""
    before = {k: spark.conf.get(k, None) for k in values}
    try:
        for k, v in values.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def small_side(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else for a shuffled join.

    For narrow rows that are already written, so that counting them is cheap.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else shuffled(df)
