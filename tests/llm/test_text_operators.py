"""Operators that judge or encode one document at a time, against plain versions and held-out rows."""

from __future__ import annotations

import os
import random
import re
import textwrap
from collections import Counter
from dataclasses import replace

import pytest
from tokenizers import Tokenizer

from tallyloom.llm.bpe import WordBpe, encode_documents
from tallyloom.llm.languages import predict_languages, train_language_model
from tallyloom.llm.licences import find_licences, notices, train_licence_model
from tallyloom.llm.line_rules import judge_documents
from tallyloom.llm.quality import score_quality, train_quality_model
from tallyloom.llm.queries import read_tokenizer
from tallyloom.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.support import ODD_TEXTS, documents

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = {"aa": "ka mo ti ru sel von".split(), "bb": "öst jun glir maf pey dut".split()}


def _prose(rng, lang, n=60):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n)) + "."


def test_tokens_equal_those_of_the_library(spark):
    rng = random.Random(1)
    parts = ["a", "the", "in", "!", " ", "\n", "Straße", "ΟΔΟΣ", "don't", "12", "<|endoftext|>", "汉", "é", " ", "🙂"]
    texts = ODD_TEXTS + ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(200)]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    rows = {r.doc_id: r for r in encode_documents(documents(spark, texts), read_tokenizer()).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert bytes(rows[i].ids) == b"".join(x.to_bytes(4, "little") for x in ids)
        assert rows[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_a_word_is_encoded_once_whatever_stands_beside_it(monkeypatch):
    encoded, encode_words = [], WordBpe.encode_words

    def noted(self, words):
        words = list(words)
        encoded.extend(words)
        return encode_words(self, words)

    monkeypatch.setattr(WordBpe, "encode_words", noted)
    bpe = WordBpe(read_tokenizer())
    bpe.encode_batch(["alpha, beta"])
    bpe.encode_batch(["(Alpha) beta. 汉 alpha"])
    assert "alpha" in encoded and len(encoded) == len({*encoded})


def test_languages_of_held_out_documents(spark):
    rng = random.Random(2)
    langs = [rng.choice(["aa", "bb"]) for _ in range(120)]
    docs = documents(spark, [_prose(rng, g) for g in langs], langs)
    model = train_language_model(docs.where("doc_id >= 40"))
    assert [r.lang_pred for r in predict_languages(docs, model).orderBy("doc_id").collect()] == langs
    odd = {r.doc_id: r for r in predict_languages(documents(spark, ODD_TEXTS), model).collect()}
    assert [odd[i].lang_pred for i in (0, 1, 2, 8)] == ["und"] * 4
    assert all(0 <= r.score <= 1 for r in odd.values())


def test_language_model_without_rows(spark):
    model = train_language_model(documents(spark, ["a b"]).where("doc_id < 0"))
    assert [(r.lang_pred, r.score) for r in predict_languages(documents(spark, ["a b"]), model).collect()] == [("und", 0.0)]


def _measures(text):
    words = WORDS.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORDS.search(x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_line_rules_measure_like_a_plain_version(spark):
    rng = random.Random(3)
    texts = ODD_TEXTS + [" ".join(rng.choices(["a", "b", "c\n", "d|"], k=rng.randint(0, 300))) for _ in range(40)]
    rows = {r.doc_id: r for r in judge_documents(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _measures(text)


def test_line_rules_drop_bad_lines_and_documents(spark):
    rng = random.Random(4)
    good, menu = _prose(rng, "aa"), "Home | News | Sport | Weather | Contact | Help | About | Jobs"
    texts = [good, good + "\n" + menu + "\nAll rights reserved.", "\n".join(menu + f" {i}" for i in range(9))]
    rows = judge_documents(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [True, True, False]
    assert [r.clean_text for r in rows] == [good, good, ""]


def test_line_rules_keep_long_lines_with_a_mention(spark):
    rng = random.Random(10)
    mentions = ["a cookie recipe", "licensed under", "click here", "© 2020", "a | b | c | d", "x > y > z > w"]
    texts = [f"{_prose(rng, 'aa')} {m} {_prose(rng, 'bb')}" for m in mentions]
    rows = judge_documents(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.kept, r.clean_text) for r in rows] == [(True, t) for t in texts]


def _labels(spark, column, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"doc_id long, {column} int")


def test_quality_of_held_out_documents(spark):
    rng = random.Random(5)
    good = [rng.random() < 0.7 for _ in range(240)]
    texts = [_prose(rng, "aa") if g else _prose(rng, "aa").upper().replace(" ", "!! ") for g in good]
    docs = documents(spark, texts)
    labels = _labels(spark, "quality", map(int, good)).where("doc_id >= 80")
    model = train_quality_model(docs, labels)
    found = score_quality(docs, model).orderBy("doc_id").collect()
    assert sum(r.kept == g for r, g in zip(found, good)) >= 235
    assert all(r.kept for r, g in zip(found, good) if g)
    assert score_quality(documents(spark, ODD_TEXTS), model).where("score BETWEEN 0 AND 1").count() == len(ODD_TEXTS)
    assert train_quality_model(docs, labels.where("quality = 1")) is None
    assert score_quality(docs, None).where("kept").count() == 240


def test_toxicity_of_held_out_documents(spark):
    rng = random.Random(6)
    toxic = [rng.random() < 0.3 for _ in range(400)]
    texts = []
    for t in toxic:
        words = _prose(rng, "aa").split()
        # Made-up insults.
        words.insert(rng.randrange(len(words)), rng.choice(["zorgfink", "blemwit"]) if t else "calm")
        texts.append(" ".join(words))
    docs = documents(spark, texts, ["aa"] * 400)
    model = train_toxicity_model(docs, _labels(spark, "toxic", map(int, toxic)).where("doc_id >= 100"))
    found = score_toxicity(docs, model).where("doc_id < 100").orderBy("doc_id").collect()
    assert sum((r.score >= 0.3) == t for r, t in zip(found, toxic)) >= 97
    odd = score_toxicity(documents(spark, ODD_TEXTS), model).collect()
    assert len(odd) == len(ODD_TEXTS) and all(r.score < 0.3 for r in odd)


def test_toxicity_in_a_language_with_few_documents(spark):
    rng = random.Random(8)
    # Made-up insults; the second language has a hundredth of the documents.
    insults = {"aa": "zorgfink", "bb": "blemwit"}
    rows = [("aa", i % 20 == 0) for i in range(2000)] + [("bb", i % 4 == 0) for i in range(32)]
    texts = [f"{_prose(rng, g, 6)} {insults[g] if t else 'calm'} {_prose(rng, g, 6)}" for g, t in rows]
    docs = documents(spark, texts, [g for g, _ in rows])
    model = train_toxicity_model(docs, _labels(spark, "toxic", [int(t) for _, t in rows]))
    new = [f"{_prose(rng, 'bb', 6)} {w} {_prose(rng, 'bb', 6)}" for w in ["blemwit", "calm"] * 10]
    found = score_toxicity(documents(spark, new, ["bb"] * 20), model).orderBy("doc_id").collect()
    assert [r.score >= 0.3 for r in found] == [True, False] * 10


def test_licence_notices_are_found_where_they_stand(spark):
    rng = random.Random(7)
    plain = [_prose(rng, "bb") for _ in range(60)]
    notice = "Released under the MIT License."
    docs = documents(spark, [*plain, plain[0] + "\n" + notice, "Licensed under the Apache License, Version 2.0.", *ODD_TEXTS])
    found = find_licences(docs, train_licence_model(docs)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.line, r.family) for r in found] == [(60, 2, "MIT"), (61, 1, "Apache")]


def test_wrapped_and_double_licence_notices(spark):
    rng = random.Random(9)
    plain = [_prose(rng, "bb") for _ in range(60)]
    long = [(family, n) for family, own in notices().items() for n in own if len(n) > 100]
    wrapped = ["\n".join([plain[0], "", *(f"# {x}" for x in textwrap.wrap(n, 78)), plain[1]]) for _, n in long]
    both = "Released under the MIT License. Licensed under the Apache License, Version 2.0."
    docs = documents(spark, [*plain, *wrapped, both])
    found = find_licences(docs, train_licence_model(docs)).collect()
    assert {(r.doc_id - 60, r.family) for r in found} == {
        *((i, family) for i, (family, _) in enumerate(long)), (len(long), "MIT"), (len(long), "Apache")
    }


def test_the_classifier_decides_on_the_licence_family(spark):
    rng = random.Random(3)
    plain = documents(spark, [_prose(rng, "bb") for _ in range(80)])
    model = train_licence_model(plain)
    every = [(family, n) for family, own in notices().items() for n in own]
    for family, n in every:
        assert [f for _, _, f, _, _ in model.find(n)] == [family], n
    # Without the regressions' say, the family would be wrong, and no notice may pass an impossible threshold.
    blind = replace(model, regressions=model.regressions[:1] * len(model.families))
    assert sum([f for _, _, f, _, _ in blind.find(n)] == [family] for family, n in every) < len(every) / 4
    assert not any(list(replace(model, threshold=1.1).find(n)) for _, n in every)
    assert find_licences(plain.where("doc_id < 0"), train_licence_model(plain.where("doc_id < 0"))).count() == 0


@pytest.mark.parametrize("operator", [judge_documents, lambda d: encode_documents(d, read_tokenizer()), lambda d: score_quality(d, None)])
def test_empty_table(spark, operator):
    assert operator(documents(spark, ["a"]).where("doc_id < 0")).count() == 0
