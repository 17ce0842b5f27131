"""Phrase mining, against a plain count of all phrases."""

from __future__ import annotations

import os
import random
import re
import string
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tallyloom.llm import phrases as P
from tallyloom.llm.queries import document_phrases
from tallyloom.session import written
from tests.llm.support import ODD_TEXTS, documents

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_counts(texts, langs):
    """Per language, how often each phrase of up to five words occurs, and all words under the empty one."""
    counts = {}
    for text, lang in zip(texts, langs):
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(FOLD)):
            words = re.findall("[^ \t]+", piece)
            own[()] += len(words)
            own.update(tuple(words[i : i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    return counts


def plain_collocations(texts, langs, least, top):
    out = []
    for lang, f in plain_counts(texts, langs).items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {(p[i:j], a) for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}
        rows = []
        for p, a in found.items():
            if (p, a) not in inside:
                cuts = [(1000 * a * f[()] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, f[()], -score))
    return sorted(out)


def test_equals_plain_version(spark):
    rng = random.Random(4)
    words = ["a", "b", "A", "of", "the", "x'y", "é", "É", "日本", "\x00", "a\x85b", "z" * 300]
    marks = [" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", ";"]
    texts = [*ODD_TEXTS, *("".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randint(1, 90))) for _ in range(400))]
    texts += ["once upon a time there was. " * 60_000, "no break here " * 100_000]
    langs = [rng.choice(["en", "de", None, "und"]) for _ in texts]
    found = P.collocations(P.frequent_phrases(documents(spark, texts, langs).repartition(5), least=12), top=150)
    assert sorted(map(tuple, found.collect())) == plain_collocations(texts, langs, 12, 150)


def test_shared_fingerprints_are_told_apart(monkeypatch):
    monkeypatch.setattr(P, "_mixed", lambda h: h & np.uint64(3))
    texts = ["a b c a b", "b c, a b", "c c c"]
    powers = P._powers(P._BASE, 100), P._powers(P._INVERSE, 100)
    block = P.Block([t.encode() for t in texts], 7, powers)
    chosen = {}
    for n in (1, 2):
        fps, whole = block.fingerprints(n)
        chosen[n] = np.flatnonzero(whole), fps[whole]
    expected = plain_counts(texts, ["en"] * 3)["en"]
    assert {k[0].decode(): n for k, n in block.counts(chosen).items() if n} == {" ".join(p): n for p, n in expected.items() if 0 < len(p) < 3}


def test_each_phrase_is_returned_from_one_part(spark, monkeypatch):
    steps = {}
    monkeypatch.setattr(P, "written", lambda df, purpose: steps.setdefault(purpose, df) if purpose == "phrase-texts" else written(df, purpose))
    docs = documents(spark, ["one two three"] * 400, ["en"] * 400).repartition(8)
    counts = {(r.phrase, r.n) for r in P.frequent_phrases(docs).collect()}
    assert counts == {("", 1200), *((p, 400) for p in ("one", "two", "three", "one two", "two three", "one two three"))}
    assert steps["phrase-texts"].where("words > 0").count() == 6


def test_texts_that_change_parts_between_passes(spark):
    anywhere = F.udf(lambda: random.SystemRandom().randrange(1000), "int").asNondeterministic()
    texts = [f"w{i // 3} x{i // 3} end" for i in range(300)]
    docs = documents(spark, texts, ["en"] * 300).repartition(8, anywhere())
    found = {(r.phrase, r.n) for r in P.frequent_phrases(docs, least=3).collect()}
    expected = plain_counts(texts, ["en"] * 300)["en"]
    assert found == {(" ".join(p), n) for p, n in expected.items() if n >= 3}


def test_long_words_of_mirrored_patterns_and_long_language_names(spark):
    pattern = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    mirrored = pattern.translate(str.maketrans("ab", "ba"))
    docs = documents(spark, [pattern] * 3 + [mirrored] * 4 + ["same"] * 7, ["language-a"] * 10 + ["language-b"] * 4)
    found = {(r.lang, r.phrase): r.n for r in P.frequent_phrases(docs.coalesce(1), least=3).where("words > 0").collect()}
    assert found == {("language-a", pattern): 3, ("language-a", mirrored): 4, ("language-a", "same"): 3, ("language-b", "same"): 4}


def test_no_documents(spark):
    assert P.collocations(P.frequent_phrases(documents(spark, []))).collect() == []


def test_query_covers_whole_table(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("text", "lang").collect()
    expected = plain_collocations([d.text for d in docs], [d.lang for d in docs], 100, 2000)
    assert sorted(map(tuple, document_phrases(spark, sf0001).collect())) == expected
