"""Near copies by SimHash, found through the bit counts of fingerprint segments.

A fingerprint has 64 bits: each is set if it is set in over half of the hashes
of the text's word shingles.  Two fingerprints link if they differ in at most
``MAX_BITS`` = 2 bits.

Each fingerprint is cut into 16 segments of four bits and mapped to the number
of bits set in each.  The Manhattan distance of two such points is never above
the number of bits in which the fingerprints differ, so linked fingerprints are
points at distance 2 or less.  Every such pair of points meets in a grid cell
that is at most one step from either.  Each point is therefore put in its own
cell and the up to 32 around it, a join on the cell brings candidates together,
and the differing bits decide.

Many fingerprints in one cell would make the join quadratic.  Those of a cell
with more than ``CROWDED`` go to the finest grid instead, with segments of one
bit.  There the distance is exact: whatever shares a cell links, so linking
each to the smallest fingerprint of the cell joins them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.tables import WORD, ascii_lower, small_side, written
from tallyloom.operators.graphs import connected_components
from tallyloom.session import shuffled

MAX_BITS = 2
CROWDED = 64
_SLICE = 1 << 16


def _majority(hashes: np.ndarray) -> int:
    """The signed number whose bits are each set in over half of ``hashes``; 0 for none."""
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _SLICE):
        part = np.ascontiguousarray(hashes[start : start + _SLICE], dtype="<i8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = batch.column("hashes")
        values, ends = hashes.values.to_numpy(), hashes.offsets.to_numpy()
        fps = pa.array([_majority(values[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), fps], ["doc_id", "fp"])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fp)``: the SimHash of every row's whole text as a signed 64-bit number.

    Words are split at spaces and the characters from tab to carriage return,
    with A to Z in lower case.  A text of fewer than ``shingle_words`` words is
    one shingle, and a text without words (null too) has fingerprint 0.
    """
    words = F.regexp_extract_all(ascii_lower(F.coalesce("text", F.lit(""))), F.lit(WORD), F.lit(0))

    def hashes(w: Column) -> Column:
        last = F.greatest(F.size(w) - shingle_words, F.lit(0))
        each = F.transform(
            F.sequence(F.lit(1), last + 1), lambda i: F.xxhash64(F.array_join(F.slice(w, i, shingle_words), " "))
        )
        return F.when(F.size(w) > 0, each).otherwise(F.array().cast("array<long>"))

    # The words go through a lambda so that they are split once a row, not once a shingle.
    hashed = docs.select("doc_id", F.transform(F.array(words), hashes)[0].alias("hashes"))
    return hashed.mapInArrow(_fingerprint_batches, "doc_id long, fp long")


def _points(fps: DataFrame) -> DataFrame:
    """``(fp, cell)``: every fingerprint in its own cell and in those one step away.

    A cell is one number whose hexadecimal digits are the bit counts of the 16
    segments.
    """
    # Counts of two bits each, then of four; the first sum is spelled in bits, as it may need the sign bit.
    odd, even = F.lit(0x5555555555555555), F.shiftrightunsigned("fp", 1)
    both = F.shiftleft(F.col("fp").bitwiseAND(even).bitwiseAND(odd), 1)
    pairs = F.col("fp").bitwiseXOR(even).bitwiseAND(odd).bitwiseOR(both)
    low = F.lit(0x3333333333333333)
    own = pairs.bitwiseAND(low) + F.shiftrightunsigned(pairs, 2).bitwiseAND(low)
    cells = [F.col("own")]
    for segment in range(16):
        count = F.shiftrightunsigned("own", 4 * segment).bitwiseAND(F.lit(15))
        step = F.shiftleft(F.lit(1).cast("long"), 4 * segment)
        cells += [F.when(count < 4, F.col("own") + step), F.when(count > 0, F.col("own") - step)]
    return (
        fps.select("fp", own.alias("own"))
        .select("fp", F.explode(F.array_compact(F.array(*cells))).alias("cell"))
    )


def links(fps: DataFrame) -> DataFrame:
    """``(hi, lo)`` pairs that join all of the distinct fingerprints ``fps`` that differ in at most 2 bits."""
    points = _points(fps)
    crowded = written(points.groupBy("cell").count().where(F.col("count") > CROWDED).select("cell"), "crowded")
    crowded = small_side(crowded)
    sparse = points.join(crowded, "cell", "left_anti")
    a, b = sparse.withColumnRenamed("fp", "lo"), sparse.withColumnRenamed("fp", "hi")
    near = a.join(shuffled(b), "cell").where(
        (F.col("lo") < F.col("hi")) & (F.bit_count(F.col("lo").bitwiseXOR(F.col("hi"))) <= MAX_BITS)
    )
    dense = points.join(crowded, "cell", "left_semi").select("fp").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.shiftleft(F.lit(1).cast("long"), i) for i in range(64)])
    finest = dense.select("fp", F.explode(flips).alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("cell")
    )
    smallest = finest.groupBy("cell").agg(F.min("fp").alias("lo"), F.count(F.lit(1)).alias("n")).where("n > 1")
    hubs = finest.join(shuffled(smallest), "cell").where("fp != lo").select(F.col("fp").alias("hi"), "lo")
    return near.select("hi", "lo").unionByName(hubs).distinct()


def near_copies(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``fingerprint`` is in 16 hexadecimal digits.  ``component_id`` is the
    smallest ``doc_id`` that is reachable over links, the row's own included.
    Rows with equal fingerprints are linked, so only distinct fingerprints are
    compared.
    """
    rows = written(fingerprints(docs, shingle_words), "fingerprints")
    groups = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    components = connected_components(links(groups.select("fp"))).select(F.col("node").alias("fp"), "component")
    members = written(groups.join(shuffled(components), "fp", "left").withColumn("component", F.coalesce("component", "fp")), "members")
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = written(members.join(shuffled(smallest), "component").select("fp", "component_id"), "labels")
    return rows.join(shuffled(labels), "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
