"""Exact copies, found by a stream whose keyed state lives on disk and never expires.

Documents arrive as a log of digests.  A streaming aggregation keeps, for each
digest, how many rows had it and which of them stays: its ``doc_id`` and the
file and row that hold its text.  The state is in RocksDB, so it may outgrow
memory, and a task that is lost restores it from the shared checkpoint.  Rows
are combined per task before they are shuffled, so a text that makes up a third
of all rows costs one row per task.

Equal digests are only hits.  The texts of all rows of a hit are then compared
in full with the text of the row that stays, and rows that differ are grouped
by their text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.llm.tables import ascii_lower, file_backed, place, settings, small_side, written
from tallyloom.session import new_work_dir

_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Each partition has a store of its own; without this each reserves several MB of disk.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # All stores of an executor share this much memory, however many partitions it holds.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    # A store is done with after its one batch; else an executor holds the stores of all its partitions open.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def _keyed_state(spark: SparkSession, source: str, schema: StructType) -> DataFrame:
    """``(digest, n, stays)`` after streaming every row under ``source``, read from the final state."""
    checkpoint = new_work_dir(spark, "digest-state")
    groups = (
        spark.readStream.schema(schema)
        .parquet(source)
        .groupBy("digest")
        .agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("doc_id", "at")).alias("stays"))
    )
    with settings(spark, _STATE_ON_DISK):
        groups.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint).trigger(
            availableNow=True
        ).start().awaitTermination()
        state = spark.read.format("statestore").load(checkpoint)
        return written(
            state.select("key.digest", F.col("value.count").alias("n"), F.col("value.max").alias("stays")), "digests"
        )


def exact_copies(docs: DataFrame, digest: Callable[[Column], Column] = lambda sha256: sha256) -> DataFrame:
    """``(doc_id, at, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Texts are equal when they are identical after lower-casing A to Z; null
    counts as empty.  Of equal texts the row with the largest ``doc_id`` stays,
    and of rows that repeat that ``doc_id`` the one that lies last.  ``at`` is
    the file and row that hold the text.  ``digest`` may shorten the SHA-256
    that the state is keyed by; the comparison of whole texts keeps the result
    the same.
    """
    spark = docs.sparkSession
    text = ascii_lower(F.coalesce("text", F.lit("")))
    rows = (
        file_backed(docs)
        .select("doc_id", text.alias("text"), place().alias("at"))
        .withColumn("sha256", F.unhex(F.sha2("text", 256)))
        .withColumn("digest", digest(F.col("sha256")))
    )
    source = new_work_dir(spark, "arrivals")
    rows.drop("text").write.parquet(source)
    arrivals = spark.read.schema(rows.drop("text").schema).parquet(source)
    hits = _keyed_state(spark, source, arrivals.schema).where("n > 1")

    members = rows.join(small_side(hits), "digest")
    staying = members.where("at = stays.at").select("digest", F.col("text").alias("staying_text"))
    different = written(
        members.where("at != stays.at")
        .join(staying, "digest")
        .where("text != staying_text")
        .select("at", "doc_id", "digest", "text"),
        "different-texts",
    )
    regrouped = different.join(
        different.groupBy("text").agg(F.count(F.lit(1)).alias("own_n"), F.max(F.struct("doc_id", "at")).alias("own_stays")),
        "text",
    ).select("at", "own_n", "own_stays")
    moved = different.groupBy("digest").agg(F.count(F.lit(1)).alias("moved"))
    sized = hits.join(moved, "digest", "left").select("digest", (F.col("n") - F.coalesce("moved", F.lit(0))).alias("n"), "stays")

    stays = F.coalesce("own_stays", "stays", F.struct("doc_id", "at"))
    return (
        arrivals.join(small_side(sized), "digest", "left")
        .join(regrouped, "at", "left")
        .select(
            "doc_id",
            "at",
            stays["doc_id"].alias("keep_id"),
            F.coalesce("own_n", "n", F.lit(1)).alias("group_size"),
            (stays["at"] == F.col("at")).alias("kept"),
            F.lower(F.hex("sha256")).alias("text_sha256"),
        )
    )
