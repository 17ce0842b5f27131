"""From raw documents to token ids for training, in five stages.

Every stage reads what the one before it wrote, so a failed run can go on from
the last stage that finished.  The first four return the columns of the
documents they were given; the last returns token ids.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.bpe import encode_documents
from tallyloom.llm.copies import exact_copies
from tallyloom.llm.mixture import mix, training_order
from tallyloom.llm.near_copies import near_copies
from tallyloom.llm.quality import score_quality, train_quality_model
from tallyloom.llm.queries import read_tokenizer
from tallyloom.llm.tables import file_backed, place, small_side, written
from tallyloom.session import new_work_dir
from tallyloom.sources.tables import read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def any_columns(stage: Stage) -> Stage:
    """``stage`` for documents with further columns of any name: they are numbered inside, and named again after it."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        names = [c if c in ("doc_id", "text", "source", "lang") else f"further_{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), tables_dir).toDF(*docs.columns)

    return run_stage


@any_columns
def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the quality classifier keeps."""
    model = train_quality_model(docs, read_table(spark, tables_dir, "labels"))
    return score_quality(docs, model, tuple(docs.columns)).where("kept").select(*docs.columns)


@any_columns
def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of equal texts."""
    docs = file_backed(docs)
    dropped = written(exact_copies(docs).where("NOT kept").select("at"), "dropped-copies")
    return docs.select(*docs.columns, place().alias("at")).join(small_side(dropped), "at", "left_anti").select(*docs.columns)


@any_columns
def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    dropped = written(near_copies(docs).where("doc_id != component_id").select("doc_id"), "dropped-near-copies")
    return docs.join(small_side(dropped), "doc_id", "left_anti").select(*docs.columns)


@any_columns
def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents in training order; one is repeated as often as its source needs, at most three times."""
    return training_order(mix(docs))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``(doc_id, n_tokens, ids)``, the ids as little-endian unsigned 32-bit integers."""
    encoded = encode_documents(docs, read_tokenizer(), decode=False)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("keep good documents", keep_good),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result of all stages on the documents in ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
