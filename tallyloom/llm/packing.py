"""Packing documents into training windows, in their order, by dynamic programming.

The documents of a task form one stream of tokens.  It may be cut at the end of
a document, at the end of a sentence, or, at a higher price, inside one.  The
chosen cuts are those with the least padding plus penalties over the stream.

The least cost up to a cut is the least ``cost(i) + padding(i, j)`` over all
earlier cuts ``i`` at most one window back.  Padding grows by one with each
token less, so the order of two earlier cuts never changes as ``j`` moves on, and
a queue that holds only rising candidates finds the best of them in constant
time.

Windows are padded to their full length, but one whose length is a power of two
may stay short.  Only the end of a stream needs that: there, every token is a
possible cut.
"""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallyloom.llm.byte_pairs import WordEncoder, word_ranks

WINDOW = 4096
END_OF_DOCUMENT = 2
# What a cut costs, in tokens of padding.
SENTENCE_CUT = 4
WORD_CUT = 64
# A longer sentence may also be cut inside, once for each stretch of this length.
_STRETCH = 256
# Tokens that are packed together; the last window of each lot is the only short one.
_LOT = 1 << 22

SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def possible_cuts(sentence_ends: np.ndarray, document_ends: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """``(places, penalties)``: where a stream may be cut, from 0 to its end, and at what price."""
    total = int(document_ends[-1])
    known = np.union1d(np.concatenate([[0], sentence_ends]), document_ends)
    inside = np.arange(0, total, min(_STRETCH, window))
    after = np.searchsorted(known, inside, side="right")
    gap = known[np.minimum(after, len(known) - 1)] - known[after - 1]
    inside = inside[gap > min(_STRETCH, window)]
    last = np.arange(max(0, total - window), total)
    places = np.union1d(np.union1d(known, inside), last)
    penalties = np.full(len(places), WORD_CUT)
    penalties[np.searchsorted(places, sentence_ends)] = SENTENCE_CUT
    penalties[np.searchsorted(places, document_ends)] = 0
    return places, penalties


def best_cuts(places: np.ndarray, penalties: np.ndarray, window: int) -> np.ndarray:
    """The cheapest choice among ``places`` with at most ``window`` tokens between two cuts; both ends are in it."""
    at, price = places.tolist(), penalties.tolist()
    total = at[-1]
    tail = len(at) - 1 - min(window, total)  # from here on, every place is a possible cut
    cost, came = [0] * len(at), [0] * len(at)
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (cost + place, index), rising
    for j in range(1, len(at)):
        here = at[j]
        while at[queue[0][1]] < here - window:
            queue.popleft()
        best, origin = queue[0]
        best += window - here
        if j > tail:
            length = 1
            while length < window and (i := j - length) >= tail:
                if cost[i] < best:
                    best, origin = cost[i], i
                length *= 2
        best += price[j]
        cost[j], came[j] = best, origin
        best += here
        while queue and queue[-1][0] >= best:
            queue.pop()
        queue.append((best, j))
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(came[cuts[-1]])
    return places[cuts[::-1]]


def _pack(doc_ids: pa.Array, tokens: list[np.ndarray], ends_sentence: np.ndarray, window: int, first: int) -> tuple[pa.RecordBatch, int]:
    """The pieces of one lot of documents, and the number of windows that they fill."""
    stream = np.concatenate(tokens)
    document_ends = np.cumsum([len(t) for t in tokens])
    cuts = best_cuts(*possible_cuts(np.flatnonzero(ends_sentence[stream]) + 1, document_ends, window), window)
    edges = np.union1d(cuts, document_ends)
    starts, stops = edges[:-1], edges[1:]
    document = np.searchsorted(document_ends, starts, side="right")
    sequence = np.searchsorted(cuts, starts, side="right") - 1
    document_starts = document_ends - [len(t) for t in tokens]
    offsets = pa.py_buffer((edges * 4).astype("<i8"))
    ids = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, offsets, pa.py_buffer(stream)]).cast(pa.binary())
    columns = [
        doc_ids.take(pa.array(document)),
        *(
            pa.array(x, pa.int64())
            for x in (
                starts - document_starts[document],
                stops - starts,
                (document_ends - document_starts)[document],
                first + sequence,
                starts - cuts[sequence],
            )
        ),
        ids,
    ]
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in SCHEMA.split(", ")]), len(cuts) - 1


def pack_documents(docs: DataFrame, tokenizer_json: str, window: int = WINDOW, lot: int = _LOT) -> DataFrame:
    """The pieces of all documents and their places in training windows of at most ``window`` tokens.

    One row per piece: ``start`` and ``length`` in its document of
    ``doc_tokens`` tokens, its ``offset`` in window ``sequence_id``, and its
    ``ids`` as little-endian unsigned 32-bit integers.  The pieces of a window
    fill it from 0 on without gaps; what is missing to ``window`` is padding,
    unless the window's length is a power of two.  ``window`` must be one too.

    Documents stay in the order of their rows within a task, and equal rows are
    packed like any others.  Each ends in the id ``END_OF_DOCUMENT``, so a null
    or empty text has one token.  A very long text is cut like the rest.
    ``lot`` bounds the tokens that a task holds, save for one document's.
    ``tokenizer_json`` is the content of the vocabulary file, which tasks get by
    broadcast (a few MB).
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, word_ranks(tokenizer_json)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(*shared.value)
        vocab = json.loads(shared.value[0])["model"]["vocab"]
        ends_sentence = np.zeros(encoder.size, dtype=bool)
        ends_sentence[[i for t, i in vocab.items() if re.fullmatch(r"[^\w\s]*[.!?][^\w\s]*</w>", t)]] = True
        next_sequence = TaskContext.get().partitionId() << 40
        doc_ids, tokens, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                doc_ids.append(doc_id)
                tokens.append(np.append(encoder.encode(text or ""), np.array([END_OF_DOCUMENT], "<u4")))
                size += len(tokens[-1])
                if size >= lot:
                    packed, n = _pack(pa.array(doc_ids, pa.int64()), tokens, ends_sentence, window, next_sequence)
                    yield packed
                    next_sequence += n
                    doc_ids, tokens, size = [], [], 0
        if tokens:
            yield _pack(pa.array(doc_ids, pa.int64()), tokens, ends_sentence, window, next_sequence)[0]

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)
