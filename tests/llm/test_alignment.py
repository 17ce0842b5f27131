"""Token alignment, against a plain version that walks over bytes and calls the tokenizers' own libraries."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from tallyloom.llm.alignment import align_documents, score_links
from tallyloom.llm.queries import aligned_tokenizers
from tests.llm.support import ODD_TEXTS, documents

PIECES = ["the ", "The", "isn't", "x12", " ", "   ", "\n", "\n\n", "\t", ". ", "!", "é", "ß", "—", "ﬁ", "日本", "🙂", "́", "▁", "<s>", "<|endoftext|>", "\x00", "<0x41>"]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_alignments(texts):
    """Per text: tokens of A and B, groups, links as a list of pairs."""
    a = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    out = []
    for text in texts:
        if not text:
            out.append(([], [], [], []))
            continue
        raw = (" " + text).encode()
        first = a.encode(" " + text, add_special_tokens=False)
        ids_a, sizes_a = first.ids, [len(t) for t in first.tokens]  # one symbol a byte
        ids_b = b.encode(text)
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, b.id_to_piece(ids_b))]
        if b"".join(bytes_b) != raw:
            out.append(([], [], [], []))
            continue
        owner_a = [i for i, n in enumerate(sizes_a) for _ in range(n)]
        owner_b = [i for i, t in enumerate(bytes_b) for _ in t]
        links = sorted(set(zip(owner_a, owner_b)))
        groups, start = [], 0
        for at in range(1, len(raw) + 1):
            if at == len(raw) or (owner_a[at] != owner_a[at - 1] and owner_b[at] != owner_b[at - 1]):
                groups.append((sorted(set(owner_a[start:at])), sorted(set(owner_b[start:at]))))
                start = at
        named = [([ids_a[i] for i in x], [ids_b[i] for i in y]) for x, y in groups]
        out.append((ids_a, ids_b, named, [(ids_a[i], ids_b[j]) for i, j in links]))
    return out


def expected_rows(texts):
    plain = plain_alignments(texts)
    counts = Counter(pair for *_, links in plain for pair in links)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(highest.get(b, 0), n)
    rows = []
    for ids_a, ids_b, groups, links in plain:
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        best = sum(counts[p] == highest[p[1]] for p in links)
        rows.append((len(ids_a), len(ids_b), len(groups), len(links), best, sum(counts[p] for p in links), text))
    return rows


def test_equals_plain_version(spark):
    rng = random.Random(2)
    texts = [*ODD_TEXTS, *("".join(rng.choices(PIECES, k=rng.randint(1, 60))) for _ in range(300)), "long  text. " * 100_000]
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as f, open(vocabulary("piece_bpe_32k.model"), "rb") as g:
        aligned = align_documents(documents(spark, texts), f.read(), g.read())
    rows = sorted(score_links(aligned).collect())
    got = [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in rows]
    for text, x, y in zip(texts, got, expected_rows(texts), strict=True):
        assert x == y, (text or "")[:200]


def test_no_documents(spark):
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as f, open(vocabulary("piece_bpe_32k.model"), "rb") as g:
        assert score_links(align_documents(documents(spark, []), f.read(), g.read())).collect() == []


def test_query_covers_whole_table(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).orderBy("doc_id").collect()
    rows = aligned_tokenizers(spark, sf0001).orderBy("doc_id").collect()
    for doc, row, (*numbers, groups) in zip(docs, rows, expected_rows([d.text for d in docs]), strict=True):
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        assert tuple(row) == (doc.doc_id, *numbers, digest)
