"""Operators that compare or mix documents, against brute-force versions."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import random
import string
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tallyloom.llm.copies import exact_copies
from tallyloom.llm.mixture import mix, training_order
from tallyloom.llm.near_copies import links, near_copies
from tallyloom.llm.web_archive import archive_pages, normalise_archives, read_archives, write_stream_archives
from tests.llm.support import ODD_TEXTS, documents
from tests.llm.test_text_operators import WORDS

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@pytest.mark.parametrize("digest", [lambda sha: sha, lambda sha: F.substring(sha, 1, 0)], ids=["whole digest", "equal digests"])
def test_exact_copies(spark, digest):
    texts = ODD_TEXTS + ["copy"] * 30 + ["Copy"] * 5
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[(t or "").translate(LOWER)].append(i)
    expected = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    found = exact_copies(documents(spark, texts), digest).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == expected
    assert len(found) == len(texts)


def test_repeated_rows_keep_one(spark):
    docs = documents(spark, ["a b", "a b"]).withColumn("doc_id", F.lit(7).cast("long"))
    assert sorted(r.kept for r in exact_copies(docs).collect()) == [False, True]
    assert exact_copies(docs.where("doc_id < 0")).count() == 0


def test_exact_copies_leave_no_state_store_open(spark):
    stores = spark._jvm.org.apache.spark.sql.execution.streaming.state.RocksDBMemoryManager
    before = stores.getNumRocksDBInstances(True)
    assert exact_copies(documents(spark, ["a b", "c d", "a b"])).where("kept").count() == 2
    assert stores.getNumRocksDBInstances(True) <= before


def _fingerprint(text):
    words = WORDS.findall((text or "").translate(LOWER))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(fps):
    """The smallest position that each fingerprint reaches over links of up to two bits."""
    seen = [None] * len(fps)
    for i in range(len(fps)):
        todo = [i] if seen[i] is None else []
        while todo:
            j = todo.pop()
            if seen[j] is None:
                seen[j] = i
                todo += [k for k in range(len(fps)) if seen[k] is None and (fps[j] ^ fps[k]).bit_count() <= 2]
    return seen


def test_near_copies(spark):
    rng = random.Random(1)
    base = [f"w{rng.randrange(500)}" for _ in range(400)]
    texts = ODD_TEXTS + [" ".join(base[:i] + ["other"] + base[i + 1 :]) for i in range(0, 400, 10)]
    fps = [_fingerprint(t) for t in texts]
    found = near_copies(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.fingerprint for r in found] == [f"{f:016x}" for f in fps]
    assert [r.component_id for r in found] == _components(fps)


def test_links_in_crowded_cells_join_what_is_near(spark):
    rng = random.Random(2)
    around = [0 if i < 600 else (1 << 63) | 0xFFFF for i in range(1200)]
    fps = sorted({a ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for a in around})
    signed = np.array(fps, dtype=np.uint64).view(np.int64).tolist()
    pairs = links(spark.createDataFrame([(x,) for x in signed], "fp long")).collect()
    place = {x: i for i, x in enumerate(signed)}
    parent = list(range(len(fps)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for p in pairs:
        a, b = root(place[p.hi]), root(place[p.lo])
        assert (fps[place[p.hi]] ^ fps[place[p.lo]]).bit_count() <= 2
        parent[max(a, b)] = min(a, b)
    assert [root(i) for i in range(len(fps))] == _components(fps)


def test_mixture_meets_its_targets(spark):
    rng = random.Random(3)
    sources = [rng.choice(["a", "a", "a", "b", "c", None]) for _ in range(900)]
    texts = [" ".join(["w"] * rng.randint(0, 30)) for _ in sources]
    mixed = mix(documents(spark, texts, sources=sources))
    rows = mixed.select("doc_id", "source", "mix.*").collect()
    sizes = defaultdict(int)
    for s, t in zip(sources, texts):
        sizes[s] += len(t.split())
    weights, targets, left = {"a": 5, "b": 2, "c": 1, None: 5}, {}, sum(sizes.values())
    while over := [s for s in weights if s not in targets and left * weights[s] / sum(w for x, w in weights.items() if x not in targets) > 3 * sizes[s]]:
        targets |= {s: 3 * sizes[s] for s in over}
        left = sum(sizes.values()) - sum(targets.values())
    rest = sum(w for s, w in weights.items() if s not in targets)
    targets |= {s: left * w / rest for s, w in weights.items() if s not in targets}
    taken = defaultdict(int)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        assert len(r.due) <= 3 and all(0 <= t <= 1 for t in r.due)
        taken[r.source] += r.size * len(r.due)
    assert all(abs(taken[s] - targets[s]) <= 30 for s in targets)
    assert training_order(mixed).count() == sum(len(r.due) for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, mixed.select("doc_id", "source", "mix.*").collect()))


def test_mixture_of_nothing(spark):
    assert mix(documents(spark, ["a"]).where("doc_id < 0")).count() == 0
    assert [r.mix.due for r in mix(documents(spark, [None, ""])).collect()] == [[], []]


def test_archives_hold_every_page(spark):
    pages = [(i, f"http://a.test/{i}\n", t) for i, t in enumerate([*ODD_TEXTS, "\r\n\r\n", "WARC/1.1\r\n"])]
    groups = defaultdict(list)
    for i, _, t in pages:
        groups[(t or "").encode()].append(i)
    expected = set()
    for payload, ids in groups.items():
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected |= {(i, len(payload), digest, "revisit", max(ids)) for i in ids if i != max(ids)}
        expected.add((max(ids), len(payload), digest, "response", None))
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    assert {tuple(r) for r in archive_pages(table).collect()} == expected
    assert archive_pages(table.where("page_id < 0")).count() == 0
    twice = archive_pages(table.union(table)).groupBy("page_id", "record_type").count()
    assert {r["count"] for r in twice.where("record_type = 'response'").collect()} == {1}
    assert twice.agg(F.sum("count")).first()[0] == 2 * len(pages)


def test_archives_are_dated_spread_and_checked(spark, tmp_path):
    table = spark.range(64).selectExpr("id AS page_id", "'http://a.test/' || id AS url", "'page ' || id AS html").repartition(8)
    records = write_stream_archives(table, f"file:{tmp_path}/streams")
    archives = normalise_archives(records, f"file:{tmp_path}/streams", f"file:{tmp_path}/members")
    read = read_archives(archives, f"file:{tmp_path}/members")
    assert read.select(F.spark_partition_id()).distinct().count() > 2
    path = next((tmp_path / "members").glob("*.warc.gz"))
    content = gzip.decompress(path.read_bytes())
    assert content.count(b"WARC-Date: 20") == content.count(b"WARC-Type")
    # Damaged for this test: one letter of each payload, in a single member that the index names.
    damaged = gzip.compress(content.split(b"WARC/1.1\r\n")[1].join([b"WARC/1.1\r\n", b""]).replace(b"\r\n\r\npage", b"\r\n\r\nPage"))
    path.write_bytes(damaged)
    index = path.with_name(path.name + ".index")
    index.write_text(json.dumps({"id": "", "offset": 0, "length": len(damaged)}) + "\n")
    with pytest.raises(Exception, match="damaged payload"):
        read.collect()


def test_pipeline_stages_hand_on_documents(spark, sf0001):
    docs = documents(spark, ODD_TEXTS + ["some more text to keep here"] * 3)
    # Names that the stages use for their own columns.
    for name in ("at", "mix", "digest", "kept", "fingerprint"):
        docs = docs.withColumn(name, F.lit(7))
    columns, empty = docs.columns, docs.where("doc_id < 0")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, sf0001), "stage")
        assert docs.columns == columns
        assert docs.where("at != 7 OR mix != 7 OR kept != 7").count() == 0
        empty = corpus_pipeline.written(stage(spark, empty, sf0001), "stage")
        assert (empty.columns, empty.count()) == (columns, 0)
    assert docs.count() > 0
    assert corpus_pipeline.encode(spark, docs, sf0001).columns == ["doc_id", "n_tokens", "ids"]
    assert corpus_pipeline.encode(spark, empty, sf0001).count() == 0


def test_pipeline_runs_on_all_documents(spark, sf0001):
    assert corpus_pipeline.run(spark, sf0001).count() > 0
