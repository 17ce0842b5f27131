"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts n-grams inside Spark tasks and adds them up per language and
bucket; the driver receives at most ``languages x 2 ** bits`` sums and turns
them into one matrix of log-probabilities.  Scoring broadcasts that matrix
(128 KB per language) and looks up the rows of a text's n-grams.

Texts of any length count whole: a long one is scored in slices.  A null text
and one without a letter are ``und`` with score 0.  Ties go to the language
that sorts first.  Without a training row every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.features import letters_only, ngram_buckets
from tallyloom.llm.sampling import bounded_sample

ORDERS = (1, 2, 3)
BITS = 15
_SLICE = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """``log_probs[bucket, k]`` and ``priors[k]`` belong to ``languages[k]``."""

    languages: tuple[str, ...]
    log_probs: np.ndarray
    priors: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language of ``text`` and its posterior probability."""
        codes = letters_only(text or "")
        if not codes.any() or not self.languages:
            return "und", 0.0
        total = np.zeros(len(self.languages))
        for start in range(0, len(codes), _SLICE):
            for n in ORDERS:
                buckets = ngram_buckets(codes[start : start + _SLICE + n - 1], n, BITS)
                total += self.log_probs[buckets].sum(axis=0, dtype=np.float64)
        # Each letter is in one n-gram of every order: the orders are averaged, not counted as separate evidence.
        total = self.priors + total / len(ORDERS)
        p = np.exp(total - total.max())
        best = int(p.argmax())
        return self.languages[best], float(p[best] / p.sum())


def _count_ngrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"]):
            own = counts.setdefault(lang, np.zeros((1 << BITS) + 1, dtype=np.int64))
            own[-1] += 1
            codes = letters_only(text)
            for n in ORDERS:
                own[:-1] += np.bincount(ngram_buckets(codes, n, BITS), minlength=1 << BITS)
    for lang, own in counts.items():
        bucket = np.flatnonzero(own)
        yield pd.DataFrame({"lang": lang, "bucket": bucket, "n": own[bucket]})


def train_language_model(labelled: DataFrame, docs_per_language: int = 4000, smoothing: float = 0.5) -> LanguageModel:
    """Learn from ``(doc_id, text, lang)``; rows without text or lang are left out.

    ``docs_per_language`` bounds the rows learned from per language.
    """
    rows = labelled.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sample = bounded_sample(rows, "doc_id", "lang", docs_per_language).select("text", "lang")
    sums = (
        sample.mapInPandas(_count_ngrams, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = tuple(sorted(sums["lang"].unique()))
    counts = np.zeros(((1 << BITS) + 1, len(languages)))
    counts[sums["bucket"], [languages.index(x) for x in sums["lang"]]] = sums["n"]
    docs, counts = counts[-1], counts[:-1] + smoothing
    return LanguageModel(
        languages, np.log(counts / counts.sum(axis=0)).astype(np.float32), np.log(docs / max(docs.sum(), 1))
    )


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs``, from its ``text`` alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.predict(t) for t in batch["text"]]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "lang_pred": [x[0] for x in found], "score": [x[1] for x in found]}
            )

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, lang_pred string, score double")
