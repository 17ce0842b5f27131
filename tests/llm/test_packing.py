"""Packing, against brute force on small streams and the tokenizers library on whole documents."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyloom.llm.packing import best_cuts, pack_documents, possible_cuts
from tallyloom.llm.queries import packed_documents, read_tokenizer
from tests.llm.support import ODD_TEXTS, documents

PIECES = ["the", "The", "isn't", "x12", " ", "  ", "\n", ". ", "! ", "?", "é", "ß", "İ", "—", "“", "ﬁ", "日本", "🙂", "́", "<|endoftext|>", "<|", "\x00", "A", "²"]


def least_cost(places, penalties, window):
    tail = max(0, places[-1] - window)
    cost = [0]
    for j in range(1, len(places)):
        options = []
        for i in range(j):
            length = places[j] - places[i]
            if length <= window:
                short = places[i] >= tail and length & (length - 1) == 0
                options.append(cost[i] + (0 if short else window - length) + penalties[j])
        cost.append(min(options))
    return cost[-1]


def test_cuts_cost_as_little_as_any_choice():
    rng = random.Random(5)
    for _ in range(200):
        window = rng.choice([4, 8, 16, 64])
        document_ends = np.cumsum([rng.randint(1, 60) for _ in range(rng.randint(1, 10))])
        total = int(document_ends[-1])
        sentence_ends = np.array(sorted(rng.sample(range(1, total + 1), total // 4)), dtype=int)
        places, penalties = possible_cuts(sentence_ends, document_ends, window)
        cuts = best_cuts(places, penalties, window).tolist()
        price, tail, paid = dict(zip(places.tolist(), penalties.tolist())), max(0, total - window), 0
        for a, b in zip(cuts, cuts[1:]):
            short = a >= tail and (b - a) & (b - a - 1) == 0
            paid += price[b] + (0 if short else window - (b - a))
        assert cuts[0] == 0 and cuts[-1] == total and max(np.diff(cuts)) <= window
        assert paid == least_cost(places.tolist(), penalties.tolist(), window)


@pytest.mark.parametrize("lot", [50, 1 << 22])
def test_every_token_lies_in_one_place(spark, lot):
    rng = random.Random(3)
    texts = [*ODD_TEXTS, *("".join(rng.choices(PIECES, k=rng.randint(1, 80))) for _ in range(300)), "a. " * 400_000]
    library = Tokenizer.from_str(read_tokenizer())
    rows = pack_documents(documents(spark, texts), read_tokenizer(), window=256, lot=lot).collect()
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        windows[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        own = sorted(pieces[i], key=lambda r: r.start)
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 2], text
        assert {r.doc_tokens for r in own} == {len(ids)}
    for own in windows.values():
        own.sort()
        assert [o for o, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]]
        assert sum(n for _, n in own) <= 256


def test_no_documents(spark):
    assert pack_documents(documents(spark, []), read_tokenizer()).collect() == []


def test_query_packs_whole_table_with_little_padding(spark, sf0001):
    rows = packed_documents(spark, sf0001).collect()
    library = Tokenizer.from_str(read_tokenizer())
    texts = dict(spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("doc_id", "text").collect())
    filled = defaultdict(int)
    for r in rows:
        filled[r.sequence_id] += r.length
    padded = sum(0 if n & (n - 1) == 0 else 4096 - n for n in filled.values())
    assert padded < 0.01 * sum(filled.values())
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows[:50]:
        ids = [*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
