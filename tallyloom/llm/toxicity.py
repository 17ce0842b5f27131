"""Toxic documents, found by a convolutional classifier over hashed word embeddings.

A word is looked up by the hashes of the whole word and of its first letters,
so that other endings of an insult count too.  Filters of one, two and three words slide over
the text; the strongest response of each filter anywhere in the text decides,
so one insult in a long document counts as much as in a short one.

The network is trained in numpy on a bounded sample.  Only words that several
toxic documents of one language hold have an embedding, so a language with few
documents has its insults too; all others are zeros, so unseen words can't raise
a score.  Scores are calibrated to probabilities on documents
that the network did not learn from, and each language gets the threshold that
separates its own documents best.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.features import word_keys
from tallyloom.llm.linear import Logistic, fit_logistic, sigmoid
from tallyloom.llm.sampling import bounded_sample

BITS = 31
STEMS = (4, 5, 6, 7)
WIDTHS = (1, 2, 3)
FILTERS = 4
_EMBEDDING = 8
_SLICE = 1 << 16


@dataclass
class ToxicityModel:
    """``keys`` are sorted buckets; row ``i + 1`` of ``embeddings`` belongs to ``keys[i]``, row 0 to all others."""

    keys: np.ndarray
    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    calibration: Logistic | None = None
    thresholds: dict[str, float] | None = None

    def rows(self, keys: np.ndarray) -> np.ndarray:
        """The embedding rows of each word's keys, with two empty words at the end, so that every filter fits."""
        at = np.searchsorted(self.keys, keys)
        known = self.keys[np.minimum(at, len(self.keys) - 1)] == keys
        return np.concatenate([np.where(known, at + 1, 0), np.zeros((2, keys.shape[1]), dtype=at.dtype)])

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of every filter, and the word at which it begins."""
        n = len(rows) - 2
        words = self.embeddings[rows].sum(axis=1)
        values, places = [], []
        for w in self.filters:
            response = sum(words[k : n + k] @ part for k, part in enumerate(w))
            best = response.argmax(axis=0)
            places.append(best)
            values.append(response[best, np.arange(FILTERS)])
        return np.concatenate(values) + self.biases, np.concatenate(places)

    def logit(self, keys: np.ndarray) -> float:
        """The network's output before calibration; a long text is pooled slice by slice."""
        best = np.full(len(self.biases), -np.inf)
        for start in range(0, max(len(keys), 1), _SLICE):
            part = keys[start : start + _SLICE + max(WIDTHS) - 1]
            best = np.maximum(best, self.pooled(self.rows(part))[0] if len(part) else self.biases)
        return float(np.maximum(best, 0) @ self.output[:-1] + self.output[-1])


def _telling_keys(docs: list[np.ndarray], toxic: np.ndarray, langs: np.ndarray, min_docs: int) -> np.ndarray:
    """The keys that at least ``min_docs`` toxic documents of one language hold, sorted."""
    by_lang: dict[str | None, list[np.ndarray]] = {}
    for own, is_toxic, lang in zip(docs, toxic, langs):
        if is_toxic:
            by_lang.setdefault(lang, []).append(np.unique(own))
    chosen = [np.empty(0, dtype=np.int32)]
    for held in by_lang.values():
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        chosen.append(keys[(counts >= min_docs) & (keys >= 0)])
    return np.unique(np.concatenate(chosen))


def train_network(docs: list[np.ndarray], toxic: np.ndarray, langs: np.ndarray, min_docs: int = 3, epochs: int = 12) -> ToxicityModel:
    """Train on the word keys of each document; a key needs ``min_docs`` toxic documents of one language."""
    keys = _telling_keys(docs, toxic, langs, min_docs)
    rng = np.random.default_rng(7)
    n_filters = FILTERS * len(WIDTHS)
    model = ToxicityModel(
        keys if len(keys) else np.array([0]),
        rng.normal(0, 0.1, (max(len(keys), 1) + 1, _EMBEDDING)),
        [rng.normal(0, 0.5, (k, _EMBEDDING, FILTERS)) for k in WIDTHS],
        np.zeros(n_filters),
        np.append(np.full(n_filters, 0.5), -1.0),
    )
    model.embeddings[0] = 0
    rows = [model.rows(d) for d in docs]
    usable = np.array([i for i, r in enumerate(rows) if len(r) > 2], dtype=int)
    parameters = [model.embeddings, *model.filters, model.biases, model.output]
    first, second = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    step = 0
    for _ in range(epochs if len(usable) else 0):
        for batch in np.array_split(rng.permutation(usable), max(1, len(usable) // 32)):
            grads = [np.zeros_like(p) for p in parameters]
            for i in batch:
                response, places = model.pooled(rows[i])
                active = np.maximum(response, 0)
                error = (sigmoid(active @ model.output[:-1] + model.output[-1]) - toxic[i]) / len(batch)
                grads[-1] += error * np.append(active, 1.0)
                back = np.where(active > 0, error * model.output[:-1], 0)
                grads[-2] += back
                for f in np.flatnonzero(back):
                    w, own = divmod(f, FILTERS)
                    used = rows[i][places[f] : places[f] + WIDTHS[w]]
                    grads[1 + w][:, :, own] += back[f] * model.embeddings[used].sum(axis=1)
                    np.add.at(grads[0], used, back[f] * model.filters[w][:, None, :, own])
            grads[0][0] = 0
            step += 1
            for p, g, m, v in zip(parameters, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def _best_threshold(p: np.ndarray, toxic: np.ndarray, default: float = 0.3) -> float:
    """The score that separates best by F1, halfway to the next lower one; ``default`` without both classes."""
    if len(np.unique(toxic)) < 2:
        return default
    order = np.argsort(-p, kind="stable")
    hits = np.cumsum(toxic[order])
    best = int(np.argmax(2 * hits / (np.arange(1, len(p) + 1) + toxic.sum())))
    return float((p[order[best]] + p[order[min(best + 1, len(p) - 1)]]) / 2)


def train_toxicity_model(docs: DataFrame, labels: DataFrame, per_class: int = 1000) -> ToxicityModel | None:
    """Learn from ``docs`` whose ``toxic`` is 0 or 1 in ``labels`` by ``doc_id``; None unless both occur.

    ``per_class`` bounds the toxic documents learned from, and twice as many
    others.  The driver receives the word hashes of the sample.
    """
    marks = labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    marks = docs.select("doc_id").distinct().join(marks, "doc_id")
    toxic_sample = bounded_sample(marks.where("toxic = 1"), "doc_id", "toxic", per_class)
    chosen = toxic_sample.unionByName(bounded_sample(marks.where("toxic = 0"), "doc_id", "toxic", 2 * per_class))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [word_keys(t or "", STEMS, BITS).astype(np.int32).tobytes() for t in batch["text"]]
            yield batch[["doc_id", "lang", "toxic"]].assign(words=words)

    rows = (
        docs.select("doc_id", "text", "lang")
        .join(F.broadcast(chosen), "doc_id")
        .mapInPandas(extract, "doc_id long, lang string, toxic long, words binary")
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    toxic = rows["toxic"].to_numpy().astype(float)
    if len(np.unique(toxic)) < 2:
        return None
    words = [np.frombuffer(b, dtype=np.int32).reshape(-1, 1 + len(STEMS)) for b in rows["words"]]
    langs = rows["lang"].to_numpy()
    held = np.arange(len(words)) % 4 == 3
    if len(np.unique(toxic[held])) < 2 or len(np.unique(toxic[~held])) < 2:
        held = np.ones(len(words), dtype=bool)
        model = train_network(words, toxic, langs)
    else:
        model = train_network([w for w, h in zip(words, held) if not h], toxic[~held], langs[~held])
    logits = np.array([[model.logit(w)] for w, h in zip(words, held) if h])
    # The sample holds more toxic documents than the corpus; each row counts for those it stands for.
    shares = {r["toxic"]: r["count"] for r in marks.groupBy("toxic").count().collect()}
    stands_for = np.array([shares[int(t)] / (toxic == t).sum() for t in toxic[held]])
    model.calibration = fit_logistic(logits, toxic[held], stands_for)
    p, langs = sigmoid(model.calibration.logit(logits)), langs[held]
    model.thresholds = {g: _best_threshold(p[langs == g], toxic[held][langs == g]) for g in set(langs) if g is not None}
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``(doc_id, score, flagged)`` for every row of ``docs``.

    ``score`` comes from the whole text alone.  ``flagged`` compares it with
    the threshold of the document's language, 0.3 for one not learned.  A text
    without words scores like one in which no filter responds.  Without a model
    every score is 0.
    """
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(False).alias("flagged"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = shared.value
        for batch in batches:
            logits = [[own.logit(word_keys(t or "", STEMS, BITS))] for t in batch["text"]]
            p = sigmoid(own.calibration.logit(np.array(logits).reshape(-1, 1)))
            limits = np.array([own.thresholds.get(g, 0.3) for g in batch["lang"]])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": p, "flagged": p >= limits})

    return docs.select("doc_id", "text", "lang").mapInPandas(score, "doc_id long, score double, flagged boolean")
