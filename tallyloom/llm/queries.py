"""The operators of this package applied to a folder of tables, with the settings for production.

Each function takes ``(spark, tables_dir)`` and covers its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.alignment import align_documents, score_links
from tallyloom.llm.bpe import encode_documents
from tallyloom.llm.copies import exact_copies
from tallyloom.llm.languages import predict_languages, train_language_model
from tallyloom.llm.licences import find_licences, train_licence_model
from tallyloom.llm.line_rules import judge_documents
from tallyloom.llm.mixture import mix
from tallyloom.llm.near_copies import near_copies
from tallyloom.llm.packing import pack_documents
from tallyloom.llm.phrases import collocations, frequent_phrases
from tallyloom.llm.quality import score_quality, train_quality_model
from tallyloom.llm.toxicity import score_toxicity, train_toxicity_model
from tallyloom.llm.web_archive import archive_pages
from tallyloom.sources.tables import read_table


def _fold(folds: int) -> Column:
    """The fold of a document, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _vocabulary(name: str, folder: str | None = None) -> bytes:
    """The content of a vocabulary file in ``folder``, or in the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def read_tokenizer(folder: str | None = None) -> str:
    """The content of ``word_bpe_49k.json`` in ``folder``, or in the one that ``TOKENIZER_DIR`` names."""
    return _vocabulary("word_bpe_49k.json", folder).decode()


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them; ``held_out`` marks the rest."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_language_model(docs.where(_fold(5) != 0))
    predicted = predict_languages(docs, model)
    return predicted.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def document_line_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the line rules find in every document, without the cleaned text."""
    return judge_documents(read_table(spark, tables_dir, "documents")).drop("clean_text")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from those that have a label."""
    docs = read_table(spark, tables_dir, "documents")
    return score_quality(docs, train_quality_model(docs, read_table(spark, tables_dir, "labels")))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's tokens and of the text they decode to."""
    encoded = encode_documents(read_table(spark, tables_dir, "documents"), read_tokenizer())
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, learned from three quarters of the labels; ``held_out`` marks the rest."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_toxicity_model(docs.where(_fold(4) != 2), read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "flagged"
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document a training mix takes, and when."""
    mixed = mix(read_table(spark, tables_dir, "documents"))
    size, times = F.col("mix.size"), F.size("mix.due")
    return mixed.select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (size * times).alias("taken"), F.get("mix.due", F.lit(0)).alias("first_due")
    ).orderBy("first_due", "doc_id")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact copies among the documents, and which of each group stays."""
    return exact_copies(read_table(spark, tables_dir, "documents")).drop("at")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    docs = read_table(spark, tables_dir, "documents")
    return find_licences(docs, train_licence_model(docs))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the web archives of all pages hold, read back record by record."""
    return archive_pages(read_table(spark, tables_dir, "pages"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The groups of near copies among the documents."""
    return near_copies(read_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training windows, with a checksum of its tokens."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), read_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a sentence-piece vocabulary meet in every document.

    The groups come as a digest of their text, which is empty without tokens.
    """
    docs = read_table(spark, tables_dir, "documents")
    aligned = align_documents(docs, _vocabulary("byte_bpe_50k.json").decode(), _vocabulary("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    scored = score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixed phrases of each language in the documents, the strongest first."""
    return collocations(frequent_phrases(read_table(spark, tables_dir, "documents")))
