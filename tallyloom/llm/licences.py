"""Licence notices in documents, found paragraph by paragraph.

A logistic regression over word pairs and single words says which family of
licences a paragraph belongs to, if any.  It learns from the notices in
``licence_notices.json``, whole and with words lost or foreign words around
them, against paragraphs of the corpus as the unknown class.  How sure it must
be is calibrated on corpus paragraphs that it did not learn from.  Its family is
confirmed if the paragraph also holds most of one of that family's notices.

A document that holds too little of every notice to confirm a prediction is
passed over after one look at its hashed words.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from importlib.resources import files
from itertools import groupby
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.features import word_hashes
from tallyloom.llm.linear import Logistic, fit_logistic, sigmoid
from tallyloom.llm.sampling import bounded_sample

_PAIR = np.uint64(0x9E3779B97F4A7C15)
MIN_OVERLAP = 0.6
# A notice of a few words may name its family just before or after what it shares with others.
_BESIDE = 1


def notices() -> dict[str, list[str]]:
    """The known notices by licence family."""
    return json.loads(files("tallyloom.llm").joinpath("licence_notices.json").read_text(encoding="utf-8"))


def _pairs(words: np.ndarray) -> np.ndarray:
    """The hashes of the pairs of neighboring words."""
    return words[:-1] * _PAIR + words[1:]


def _grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the words of ``text`` and of its pairs of neighboring words."""
    words = word_hashes(text)
    return words, _pairs(words)


def _densest(hits: np.ndarray) -> tuple[int, int]:
    """Start and end of the run of ``hits`` in which true values outnumber false ones the most."""
    total = np.concatenate([[0], np.cumsum(np.where(hits, 1, -1))])
    end = int(np.argmax(total - np.minimum.accumulate(total)))
    return int(np.argmin(total[: end + 1])), end


@dataclass(frozen=True)
class LicenceModel:
    """One regression per family over the presence of ``grams``, and the probability each must reach."""

    families: tuple[str, ...]
    grams: np.ndarray
    regressions: tuple[Logistic, ...]
    threshold: float
    templates: tuple[tuple[np.ndarray, ...], ...]

    @cached_property
    def pairs(self) -> np.ndarray:
        """Every pair that is in a notice, sorted."""
        return np.unique(np.concatenate([t for own in self.templates for t in own]))

    def features(self, words: np.ndarray) -> np.ndarray:
        """Whether each known word and pair is among ``words``, and the share of them that are known."""
        known = np.isin(words, self.grams).mean() if len(words) else 0.0
        return np.append(np.isin(self.grams, np.concatenate([words, _pairs(words)])), known).astype(float)

    def probabilities(self, words: np.ndarray) -> np.ndarray:
        """Per family, the probability that ``words`` are one of its notices."""
        x = self.features(words)[None, :]
        return np.array([sigmoid(r.logit(x))[0] for r in self.regressions])

    def judge(self, words: np.ndarray) -> Iterator[tuple[int, float, float, int, int]]:
        """``(family, probability, overlap, first, last)`` of each family with a confirmed notice in ``words``.

        The runs of words in which notices are densest are classified one by
        one, so other text or another licence beside them doesn't hide them.
        The most likely family counts, whichever notice led to the run.
        """
        pairs, runs = _pairs(words), set()
        for template in (t for own in self.templates for t in own):
            if np.isin(template, pairs).mean() >= MIN_OVERLAP:
                runs.add(_densest(np.isin(pairs, template)))
        found: dict[int, tuple[float, float, int, int]] = {}
        for first, last in runs:
            run = words[max(first - _BESIDE, 0) : last + 1 + _BESIDE]
            p = self.probabilities(run)
            family = int(p.argmax())
            overlap = max(float(np.isin(t, _pairs(run)).mean()) for t in self.templates[family])
            if p[family] >= self.threshold and overlap >= MIN_OVERLAP:
                found[family] = max(found.get(family, (0.0, 0.0, 0, 0)), (overlap, float(p[family]), first, last))
        for family, (overlap, p, first, last) in sorted(found.items()):
            yield family, p, overlap, first, last

    @cached_property
    def shares(self) -> np.ndarray:
        """Per notice, the share of it that each of ``pairs`` makes up."""
        notices = [t for own in self.templates for t in own]
        return np.array([np.bincount(np.searchsorted(self.pairs, t), minlength=len(self.pairs)) / len(t) for t in notices])

    def may_hold(self, words: np.ndarray) -> bool:
        """Whether ``words`` hold enough of any notice for a prediction to be confirmed."""
        pairs = _pairs(words)
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        present = np.zeros(len(self.pairs))
        present[at[self.pairs[at] == pairs]] = 1
        return bool((self.shares @ present).max() >= MIN_OVERLAP - 1e-9)

    def find(self, text: str) -> Iterator[tuple[int, str, str, float, float]]:
        """``(line, paragraph, family, probability, overlap)`` of each confirmed notice; lines count from 1.

        A notice on one line is found there; one that is wrapped is found in
        its paragraph and comes with all lines that it touches.
        """
        if not self.may_hold(word_hashes(text)):
            return
        lines = text.split("\n")
        for blank, numbered in groupby(enumerate(lines), lambda x: not x[1].strip()):
            if blank:
                continue
            numbers = [n for n, _ in numbered]
            by_line = [word_hashes(lines[n]) for n in numbers]
            words = np.concatenate(by_line)
            if not self.may_hold(words):
                continue
            seen = set()
            for n, own in zip(numbers, by_line):
                for family, p, overlap, _, _ in self.judge(own) if self.may_hold(own) else ():
                    seen.add((n, family))
                    yield n + 1, lines[n], self.families[family], p, overlap
            if len(numbers) == 1:
                continue
            line_of = np.repeat(numbers, [len(own) for own in by_line])
            for family, p, overlap, first, last in self.judge(words):
                top, end = int(line_of[first]), int(line_of[last])
                if not any((n, family) in seen for n in range(top, end + 1)):
                    yield top + 1, "\n".join(lines[top : end + 1]), self.families[family], p, overlap


def _variants(notice: str, background: list[str], rng: np.random.Generator) -> Iterator[str]:
    """The notice as it is, with up to a tenth of its words lost, and between foreign words."""
    words = notice.split()
    yield notice
    for _ in range(12):
        kept = [w for w in words if rng.random() > 0.1 * rng.random()]
        yield " ".join(kept)
        around = background[rng.integers(len(background))].split()[:12] if background else []
        cut = int(rng.integers(len(around) + 1))
        yield " ".join(around[:cut] + kept + around[cut:])


def _paragraphs(text: str) -> list[str]:
    """The runs of lines of ``text`` between blank ones."""
    return ["\n".join(own) for blank, own in groupby(text.split("\n"), lambda x: not x.strip()) if not blank]


def _other_paragraphs(docs: DataFrame, model: LicenceModel, bound: int) -> pd.DataFrame:
    """``(opening, features)`` of about ``bound`` paragraphs that hold no notice, one each from anywhere in a document.

    Paragraphs stay in the tasks; what comes back has a fixed size per paragraph.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                if own := _paragraphs(text):
                    chosen = own[crc32(str(doc_id).encode()) % len(own)]
                    words = word_hashes(chosen)
                    if not shared.value.may_hold(words):
                        opening = " ".join(w[:40] for w in chosen.split(maxsplit=12)[:12])
                        rows.append((doc_id, opening, shared.value.features(words).astype("<f4").tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "opening", "features"])

    texts = docs.where("text IS NOT NULL").select("doc_id", "text", F.lit(0).alias("all"))
    sample = bounded_sample(texts, "doc_id", "all", bound).drop("all")
    found = sample.mapInPandas(describe, "doc_id long, opening string, features binary").toPandas()
    return found.sort_values(["doc_id", "opening"]).drop(columns="doc_id")


def train_licence_model(docs: DataFrame, paragraphs: int = 2000, false_share: float = 0.001) -> LicenceModel:
    """Learn the notices against about ``paragraphs`` paragraphs of ``docs``.

    The threshold lets pass at most ``false_share`` of the paragraphs held back.
    """
    known = notices()
    families = tuple(sorted(known))
    templates = tuple(tuple(_grams(n)[1] for n in known[f]) for f in families)
    grams = np.unique(np.concatenate([np.concatenate(_grams(n)) for own in known.values() for n in own]))
    blank = LicenceModel(families, grams, (), 1.0, templates)
    others = _other_paragraphs(docs, blank, paragraphs)
    background = np.array([np.frombuffer(f, "<f4") for f in others["features"]], float).reshape(len(others), len(grams) + 1)
    rng, openings = np.random.default_rng(11), others["opening"].tolist()
    examples = [(v, k) for k, f in enumerate(families) for n in known[f] for v in _variants(n, openings, rng)]
    learned, held = background[::2], background[1::2]
    x = np.concatenate([[blank.features(word_hashes(v)) for v, _ in examples], learned])
    y = np.array([*(k for _, k in examples), *[-1] * len(learned)])
    regressions = tuple(fit_logistic(x, (y == k).astype(float), penalty=1e-2) for k in range(len(families)))
    scores = np.max([sigmoid(r.logit(held)) for r in regressions], axis=0)
    threshold = max(0.5, float(np.quantile(scores, 1 - false_share))) if len(held) else 0.5
    return LicenceModel(families, grams, regressions, threshold, templates)


def find_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """``(doc_id, line, notice, family, probability, overlap)`` for every notice in the whole text of ``docs``.

    A paragraph is a run of lines up to a blank one.  ``line`` is where the
    notice begins.  Documents without a notice, null and empty texts have no row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["doc_id", "line", "notice", "family", "probability", "overlap"]
        for batch in batches:
            rows = [(i, *found) for i, t in zip(batch["doc_id"], batch["text"]) for found in shared.value.find(t or "")]
            yield pd.DataFrame(rows, columns=names)

    schema = "doc_id long, line long, notice string, family string, probability double, overlap double"
    return docs.select("doc_id", "text").mapInPandas(find, schema)
