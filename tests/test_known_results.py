"""Small inputs with results worked out by hand: baskets, odd sequences and an access log."""

from __future__ import annotations

import glob
import os

import pytest

from tallyloom.functions.text import tokens
from tallyloom.operators import cooccurrence as C
from tallyloom.operators import logs as L
from tallyloom.plans import jobs

BASKETS = """\
B12 C31 D76 A12 B76 B12 D76 C31 A10 B12 D76
C31 D76 B12 A12 C31 D76 B12 A12 D76 A12 D76
"""
WORDS = {"A10": 1, "A12": 4, "B12": 5, "B76": 1, "C31": 4, "D76": 7}
# How often each neighbor follows an item.
NEIGHBORS = {
    "A10": {"B12": 1, "D76": 1},
    "A12": {"A10": 1, "B12": 3, "B76": 1, "C31": 2, "D76": 5},
    "B12": {"A10": 1, "A12": 4, "B76": 1, "C31": 3, "D76": 6},
    "B76": {"A10": 1, "B12": 2, "C31": 1, "D76": 2},
    "C31": {"A10": 1, "A12": 4, "B12": 4, "B76": 1, "D76": 7},
    "D76": {"A10": 1, "A12": 4, "B12": 4, "B76": 1, "C31": 2},
}


def _written(folder):
    """The lines of a folder of text, in the order of its files."""
    files = sorted(glob.glob(os.path.join(folder, "part-*")))
    return [line for f in files for line in open(f, encoding="utf-8").read().splitlines()]


def _stripe(row, separator):
    total = sum(row.values())
    return separator.join(f"({y} {n}/{total})" for y, n in row.items())


def _pair_lines():
    for item, row in NEIGHBORS.items():
        total = sum(row.values())
        yield f"{item},*\t{total}"
        yield from (f"{item},{y}\t{n}/{total}" for y, n in row.items())


@pytest.mark.parametrize(
    "job, expected",
    [
        (jobs.word_count_job, [f"{w}\t{n}" for w, n in WORDS.items()]),
        (jobs.combined_word_count_job, [f"{w}\t{n}" for w, n in WORDS.items()]),
        (jobs.pair_frequency_job, list(_pair_lines())),
        (jobs.stripe_frequency_job, [f"{x}\t{_stripe(row, ' ')} " for x, row in NEIGHBORS.items()]),
        (jobs.hybrid_frequency_job, [f"{x}\t{_stripe(row, '')}" for x, row in NEIGHBORS.items()]),
    ],
)
def test_jobs_write_known_lines_in_key_order(spark, tmp_path, job, expected):
    (tmp_path / "baskets.txt").write_text(BASKETS)
    done = job(spark, str(tmp_path / "baskets.txt"), str(tmp_path / "out"), "text")
    assert _written(done.paths["text"]) == expected


def test_fractions_of_odd_sequences(spark):
    expected = {
        "a b b a c": {("a", "b", 2, 3), ("a", "c", 1, 3), ("b", "a", 1, 2), ("b", "c", 1, 2)},
        "a a b": {("a", "b", 1, 1)},
        "a": set(),
        "a a": set(),
        "": set(),
        "  ": set(),
        None: set(),
        "a b  ": {("a", "b", 1, 1)},
        "a  b": {("a", "", 1, 2), ("a", "b", 1, 2), ("", "b", 1, 1)},
        "a ! b": {("a", "!", 1, 2), ("a", "b", 1, 2), ("!", "b", 1, 1)},
        "x,y *": {("x,y", "*", 1, 1)},
    }
    for line, rows in expected.items():
        lines = spark.createDataFrame([(line,)], "line string")
        found = C.relative_frequencies(C.pair_counts(C.events_from_lines(lines))).collect()
        assert {(r.item, r.neighbor, r.n, r.total) for r in found} == rows, line


def test_tokens_end_at_common_blanks_only(spark):
    line = spark.createDataFrame([(" a\tb\x0bc\xa0d\fe  ",)], "line string")
    assert line.select(tokens("line")).first()[0] == ["a", "b\x0bc\xa0d", "e"]


# Made-up requests.
LOG = """\
a.example - - [01/Jan/2024:00:00:01 +0000] "GET /x HTTP/1.1" 200 10
a.example - - [01/Jan/2024:00:00:02 +0000] "GET /x HTTP/1.1" 200 15
a.example - - [01/Jan/2024:00:00:03 +0000] "GET /x HTTP/1.1" 304 -
b.example id u1 [01/Jan/2024:00:00:04 -0800] "POST /x?q=1 HTTP/1.0" 404 7
b.example - - [01/Jan/2024:00:00:05 +0000] "HEAD /y HTTP/1.1" 200 0
c.example - - [01/Jan/2024:00:00:06 +0000] "-" 408 -
d.example junk 9
"""


@pytest.mark.parametrize("end", ["", "\r"], ids=["LF", "CRLF"])
def test_small_access_log(spark, end):
    lines = spark.createDataFrame([(i, x + end) for i, x in enumerate(LOG.splitlines())], "line_id long, line string")
    report = {(r.section, r.key): r.value for r in L.log_report(L.access_log_records(lines)).collect()}
    assert report == {
        ("status", "0"): 3,
        ("status", "200"): 3,
        ("status", "404"): 1,
        ("top_endpoint", ""): 3,
        ("top_endpoint", "/x"): 2,
        ("top_endpoint", "/x?q=1"): 1,
        ("top_endpoint", "/y"): 1,
        ("mean_size", ""): 4,
    }
    means = L.host_size_sums(L.host_size_records(L.classify_sizes(lines))).collect()
    assert {r.host: r.avg_bytes for r in means} == {"a.example": 12.0, "b.example": 3.0, "d.example": 9.0}
