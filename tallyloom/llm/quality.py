"""Document quality by co-training: two classifiers that see different sides of a document teach each other.

One sees the text: the shapes of its characters and how much it repeats.  The
other sees what is known about the page: source, language, length and layout.
Each round both label the unlabelled documents that they are surest of, for the
other to learn from.  In the end each view is calibrated on labels that neither
learned from, and a small model combines the two.

Training uses bounded samples; the driver receives their feature vectors (2 KB
each) and no text.  Scoring runs in Spark tasks over every document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from tallyloom.llm.features import code_points, ngram_buckets, word_hashes
from tallyloom.llm.linear import Logistic, fit_logistic, sigmoid
from tallyloom.llm.sampling import bounded_sample

_SHAPE_BITS = 8
_META_BUCKETS = 64
_TEXT_SIZE = (1 << _SHAPE_BITS) + 2
_SLICE = 1 << 20


@lru_cache(maxsize=1)
def _shape_table() -> np.ndarray:
    """A class for each code point: small letter, capital, digit, white space, or the ASCII mark itself."""
    table = np.full(0x110000, 4, dtype=np.uint8)
    for c in range(0x110000):
        ch = chr(c)
        if ch.isalpha():
            table[c] = 1 if ch.isupper() else 0
        elif ch.isdigit():
            table[c] = 2
        elif ch.isspace():
            table[c] = 3
        elif c < 128:
            table[c] = c
    return table


def text_features(text: str) -> np.ndarray:
    """How often each hashed triple of character shapes occurs, and two shares of repeated words."""
    shapes = _shape_table()[code_points(text)]
    counts = np.zeros(1 << _SHAPE_BITS)
    for start in range(0, len(shapes), _SLICE):
        counts += np.bincount(ngram_buckets(shapes[start : start + _SLICE + 2], 3, _SHAPE_BITS), minlength=len(counts))
    words = word_hashes(text)
    n = max(len(words), 1)
    # Long texts repeat more words than short ones, so distinct words are counted in runs of 100, the last one from the end.
    runs = words.reshape(1, -1)
    if len(words) >= 100:
        runs = np.concatenate([words[: len(words) // 100 * 100].reshape(-1, 100), words[None, -100:]])
    distinct = (np.diff(np.sort(runs, axis=1), axis=1) != 0).sum() + len(runs)
    return np.concatenate(
        [np.sqrt(counts / max(counts.sum(), 1)), [distinct / max(runs.size, 1), (words[1:] == words[:-1]).sum() / n]]
    )


def page_features(source: str | None, lang: str | None, text: str) -> np.ndarray:
    """Hashed source and language, and the length and number of lines on a logarithmic scale."""
    out = np.zeros(_META_BUCKETS + 3)
    for field in (f"source={source}", f"lang={lang}"):
        out[zlib.crc32(field.encode()) % _META_BUCKETS] = 1
    lines = text.count("\n") + 1
    out[_META_BUCKETS:] = np.log1p([len(text), lines, len(text) / lines])
    return out


def _features(batch: pd.DataFrame) -> np.ndarray:
    """A row per document: the features of the text, then those of the page."""
    rows = [
        np.concatenate([text_features(t or ""), page_features(s, g, t or "")])
        for t, s, g in zip(batch["text"], batch["source"], batch["lang"])
    ]
    return np.array(rows).reshape(len(batch), _TEXT_SIZE + _META_BUCKETS + 3)


@dataclass(frozen=True)
class QualityModel:
    """A classifier per view, their combination, and the score from which a document is kept."""

    views: tuple[Logistic, Logistic]
    combined: Logistic
    threshold: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability that each document is good."""
        return sigmoid(self.combined.logit(_logits(self.views, features)))


def _split(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return features[:, :_TEXT_SIZE], features[:, _TEXT_SIZE:]


def _logits(views: tuple[Logistic, Logistic], features: np.ndarray) -> np.ndarray:
    return np.stack([np.clip(v.logit(x), -20, 20) for v, x in zip(views, _split(features))], axis=1)


def co_train(
    labelled: np.ndarray, quality: np.ndarray, unlabelled: np.ndarray, rounds: int = 3, sure: float = 0.98, keep_good: float = 0.999
) -> QualityModel:
    """Learn from labelled and unlabelled feature rows.

    A quarter of the labels is held back for calibration.  A view passes on an
    unlabelled row where its calibrated probability is at least ``sure`` either
    way; a view that is never sure passes on none.  The threshold is the
    highest, up to 0.5, that keeps the share ``keep_good`` of good rows.
    """
    held = np.arange(len(quality)) % 4 == 3
    own, calibration = (labelled[~held], quality[~held]), (labelled[held], quality[held])
    if len(np.unique(own[1])) < 2 or len(np.unique(calibration[1])) < 2:
        calibration = own = labelled, quality
    pseudo = [np.full(len(unlabelled), np.nan), np.full(len(unlabelled), np.nan)]
    for _ in range(rounds):
        views = []
        for k, told in enumerate(pseudo):
            known = ~np.isnan(told)
            x = np.concatenate([_split(own[0])[k], _split(unlabelled)[k][known]])
            views.append(fit_logistic(x, np.concatenate([own[1], told[known]])))
        logits, unsure = _logits(tuple(views), calibration[0]), _logits(tuple(views), unlabelled)
        for k in (0, 1):
            p = sigmoid(fit_logistic(logits[:, [k]], calibration[1]).logit(unsure[:, [k]]))
            pseudo[1 - k] = np.where(p >= sure, 1.0, np.where(p <= 1 - sure, 0.0, np.nan))
    combined = fit_logistic(logits, calibration[1])
    good = sigmoid(combined.logit(_logits(tuple(views), labelled[quality == 1])))
    return QualityModel(tuple(views), combined, float(min(0.5, np.quantile(good, 1 - keep_good))))


def train_quality_model(docs: DataFrame, labels: DataFrame, per_class: int = 1500, unlabelled: int = 3000) -> QualityModel | None:
    """Learn from ``docs`` with a ``quality`` of 0 or 1 in ``labels`` by ``doc_id``, and from others without.

    ``per_class`` and ``unlabelled`` bound the documents learned from.  Returns
    None unless both classes occur.
    """
    marks = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("long").alias("quality"))
    ids = docs.select("doc_id").distinct().join(marks, "doc_id", "left").select("doc_id", F.coalesce("quality", F.lit(-1)).alias("quality"))
    known = bounded_sample(ids.where("quality >= 0"), "doc_id", "quality", per_class)
    chosen = known.unionByName(bounded_sample(ids.where("quality < 0"), "doc_id", "quality", unlabelled))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [r.tobytes() for r in _features(batch).astype(np.float32)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"], "features": rows})

    rows = (
        docs.select("doc_id", "text", "source", "lang")
        .join(F.broadcast(chosen), "doc_id")
        .mapInPandas(extract, "doc_id long, quality long, features binary")
        .toPandas()
        .sort_values("doc_id")
    )
    x = np.array([np.frombuffer(b, dtype=np.float32) for b in rows["features"]], dtype=np.float64)
    y = rows["quality"].to_numpy()
    if len(np.unique(y[y >= 0])) < 2:
        return None
    return co_train(x[y >= 0], y[y >= 0].astype(float), x[y < 0])


def score_quality(docs: DataFrame, model: QualityModel | None, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``carry`` of every row of ``docs``, with ``score`` and ``kept``.

    Null text counts as empty, and a null source or language as a value of its
    own.  Without a model all rows are kept, with score 1.
    """
    if model is None:
        return docs.select(*carry, F.lit(1.0).alias("score"), F.lit(True).alias("kept"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = list(dict.fromkeys([*carry, "text", "source", "lang"]))
    schema = StructType([*[docs.schema[c] for c in carry], StructField("score", DoubleType()), StructField("kept", BooleanType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = shared.value.score(_features(batch.select(["text", "source", "lang"]).to_pandas()))
            found = [pa.array(p), pa.array(p >= shared.value.threshold)]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in carry], *found], [*carry, "score", "kept"])

    return docs.select(*columns).mapInArrow(score, schema)
