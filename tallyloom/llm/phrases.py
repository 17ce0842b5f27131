"""Phrases whose words stand together more often than chance would put them, found by rolling fingerprints.

The words of a text lie in one run of bytes with single spaces between.  A prefix
polynomial over that run gives the fingerprint of any phrase in it from two of
its values (Rabin and Karp).

A phrase can only be frequent if all of its parts are.  Phrases are therefore
counted in rounds: single words, then pairs of frequent words, then longer runs
of frequent pairs.  A round sends each task's distinct fingerprints and their
counts through a shuffle.  It keeps the frequent ones with their counts and the
first part of the texts that has them, and gives the next round a bit map of
fixed size.  A bit may stand for several phrases, which lets some rare ones
through but never loses one.

The last round reads the texts again for the words behind the frequent
fingerprints.  Each phrase is returned from the first part that has it, not from
every part, so that the rows grow with the phrases alone.  Fingerprints that
turn out to stand for several phrases, or that their part no longer has, are
counted once more by the phrase itself: in a block of text all occurrences are
compared word by word.  Phrases that agree in all 64 bits and never meet in such
a part would be added up; with a billion phrases, a million of them frequent, the
odds of one such pair are about 1 in 18,000.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.tables import small_side, written

LONGEST = 5
MAP_BITS = 26
_BLOCK_BYTES = 1 << 20
# Fingerprints that a task holds before it passes on their counts.
_HELD = 1 << 22

_UPPER, _LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
_FOLD = bytes.maketrans(_UPPER, _LOWER)
# Blanks end a word (1); these marks and line ends also end the piece that a phrase must lie in (2).
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_KINDS = bytes(2 if b in _BREAKS else 1 if b in b" \t" else 0 for b in range(256))

# Sets the places of one fingerprint in different parts of the texts apart.
_PART_STEP = 0x9E3779

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n`` - 1, modulo 2 to the 64."""
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def _mixed(polynomial: np.ndarray) -> np.ndarray:
    """Fingerprints whose every bit depends on the whole ``polynomial``."""
    h = (polynomial ^ (polynomial >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Block:
    """The words of some texts of one language, with fingerprints of their phrases."""

    def __init__(self, texts: list[bytes], seed: int, powers: tuple[np.ndarray, np.ndarray]):
        raw = b"\n" + b"\n".join(texts) + b"\n"
        kinds = np.frombuffer(raw.translate(_KINDS), np.uint8)
        edges = np.flatnonzero(np.diff(kinds == 0)) + 1
        starts, ends = edges[::2], edges[1::2]
        self.words = len(starts)
        self._pieces = np.cumsum(kinds == 2, dtype=np.int32)[starts]
        # Each word with one space behind it.
        kept = kinds == 0
        kept[ends] = True
        data = np.frombuffer(raw.translate(_FOLD), np.uint8).copy()
        data[ends] = 0x20
        self._data = data[kept]
        self._ends = np.cumsum(ends - starts + 1) - 1
        self._starts = self._ends - (ends - starts)
        self._seed = np.uint64(seed)
        # Letters also weigh by their place in the word: plain polynomials mix up some long words of two letters.
        sizes = ends - starts + 1
        weights = _mixed(np.arange(1, sizes.max(initial=0) + 1, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
        letters = self._data * weights[np.arange(len(self._data)) - np.repeat(self._starts, sizes)]
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * powers[0][: len(self._data)])])
        self._back = powers[1][self._starts]

    def fingerprints(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """For each word that has ``n`` - 1 after it: the phrase's fingerprint, and whether one piece holds it."""
        count = max(self.words - n + 1, 0)
        last = slice(n - 1, n - 1 + count)
        polynomial = (self._sums[self._ends[last]] - self._sums[self._starts[:count]]) * self._back[:count]
        return _mixed(polynomial ^ self._seed), self._pieces[:count] == self._pieces[last]

    def _codes(self) -> np.ndarray:
        """A number per word that equal words share."""
        inner = np.ones(len(self._data), bool)
        inner[self._ends] = False
        offsets = np.concatenate([[0], np.cumsum(self._ends - self._starts)]).astype("<i8")
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._data[inner])]
        words = pa.Array.from_buffers(pa.large_binary(), self.words, buffers)
        return words.dictionary_encode().indices.to_numpy()

    def text(self, first: int, n: int) -> bytes:
        """The phrase of ``n`` words from word ``first`` on, with single spaces between."""
        return self._data[self._starts[first] : self._ends[first + n - 1]].tobytes()

    def counts(self, chosen: dict[int, tuple[np.ndarray, np.ndarray]]) -> Counter[tuple[bytes, int, int]]:
        """Occurrences of each ``(phrase, words, fingerprint)``.

        ``chosen`` has, for each length, the first words of those that count and their fingerprints.
        """
        codes, out = self._codes(), Counter()
        for n, (at, fps) in chosen.items():
            distinct, points, group, sizes = np.unique(fps, return_index=True, return_inverse=True, return_counts=True)
            shown = at[points][group]
            same = np.ones(len(at), bool)
            for k in range(n):
                same &= codes[at + k] == codes[shown + k]
            sizes = sizes - np.bincount(group[~same], minlength=len(sizes))
            out.update({(self.text(i, n), n, fp): size for i, fp, size in zip(at[points].tolist(), distinct.tolist(), sizes.tolist())})
            for i, fp in zip(at[~same].tolist(), fps[~same].tolist()):
                out[self.text(i, n), n, fp] += 1
        return out


def _marked(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the bit of each place is set; places go by their last ``MAP_BITS`` bits."""
    places = places & np.uint64((1 << MAP_BITS) - 1)
    return (bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 == 1


class _Maps:
    """Which fingerprints may be frequent, by the number of words: 1, 2, or more."""

    def __init__(self, maps: list[bytes]):
        self._maps = [np.frombuffer(m, np.uint8) for m in maps]

    def frequent(self, fps: np.ndarray, n: int) -> np.ndarray:
        return _marked(self._maps[min(n, 3) - 1], fps)

    def candidates(self, block: Block, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(n, first words, fingerprints)`` of the phrases whose parts are all frequent, one round beyond the maps."""
        parts = None
        for n in range(1, longest + 1):
            fps, whole = block.fingerprints(n)
            if n > 1:
                # The parts without the last and without the first word.
                whole = whole & parts[: len(fps)] & parts[1 : len(fps) + 1]
            at = np.flatnonzero(whole)
            yield n, at, fps[at]
            if n < 3 and len(self._maps) >= n:
                parts = np.zeros(len(whole), bool)
                parts[at] = self.frequent(fps[at], n)
            else:
                parts = whole


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Block]]:
    """The texts of each language in blocks of about ``_BLOCK_BYTES``."""
    waiting, sizes = defaultdict(list), defaultdict(int)
    powers = _powers(_BASE, 2 * _BLOCK_BYTES), _powers(_INVERSE, 2 * _BLOCK_BYTES)

    def made(lang: str) -> tuple[str, Block]:
        nonlocal powers
        texts, sizes[lang] = waiting.pop(lang), 0
        if (size := sum(map(len, texts)) + len(texts) + 1) > len(powers[0]):
            powers = _powers(_BASE, size), _powers(_INVERSE, size)
        seed = int.from_bytes(blake2b(lang.encode(), digest_size=8).digest())
        return lang, Block(texts, seed, powers)

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            for part in _parts((text or "").encode()):
                waiting[lang].append(part)
                sizes[lang] += len(part)
                if sizes[lang] >= _BLOCK_BYTES:
                    yield made(lang)
    for lang in list(waiting):
        yield made(lang)


def _parts(text: bytes) -> Iterator[bytes]:
    """``text`` in parts of about ``_BLOCK_BYTES``, cut at line ends or full stops, which no phrase spans."""
    start = 0
    while len(text) - start > _BLOCK_BYTES:
        found = [i for mark in (b"\n", b".", b",") if (i := text.find(mark, start + _BLOCK_BYTES // 2)) >= 0]
        if not found:
            break
        yield text[start : min(found)]
        start = min(found)
    yield text[start:]


def _fingerprint_counts(docs: DataFrame, lengths: range, maps: list[bytes]) -> DataFrame:
    """``(fp, n, part)``: how often each phrase of ``lengths`` words occurs in a part of the texts."""
    shared = docs.sparkSession.sparkContext.broadcast(maps)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, part = _Maps(shared.value), TaskContext.get().partitionId()
        held, size = [], 0

        def passed_on() -> pa.RecordBatch:
            fps, n = np.unique(np.concatenate(held), return_counts=True)
            parts = np.full(len(fps), part, np.int32)
            return pa.RecordBatch.from_arrays([pa.array(fps.view(np.int64)), pa.array(n), pa.array(parts)], ["fp", "n", "part"])

        for _, block in _blocks(batches):
            for n, _, fps in known.candidates(block, lengths[-1]):
                if n in lengths:
                    held.append(fps)
                    size += len(fps)
            if size >= _HELD:
                yield passed_on()
                held, size = [], 0
        if held:
            yield passed_on()

    return docs.mapInArrow(count, "fp long, n long, part int")


def _bit_map(fingerprints: DataFrame, place: Column) -> bytes:
    """A bit per ``place`` that one of the ``fingerprints`` falls on; always of the same size."""
    place = place.bitwiseAND(F.lit((1 << MAP_BITS) - 1))
    parts = fingerprints.groupBy(F.shiftright(place, 15).alias("part")).agg(F.bitmap_construct_agg(place.bitwiseAND(F.lit(32767))))
    bits = bytearray(1 << (MAP_BITS - 3))
    for part, own in parts.collect():  # at most 2 ** (MAP_BITS - 15) rows of 4 KB
        bits[part << 12 : (part + 1) << 12] = own
    return bytes(bits)


def _home_map(fingerprints: DataFrame, part: Column) -> bytes:
    """Marks each of the ``fingerprints`` as wanted from ``part`` of the texts."""
    return _bit_map(fingerprints, F.shiftright("fp", 20).bitwiseXOR(part.cast("long") * _PART_STEP))


def _phrase_texts(docs: DataFrame, maps: list[bytes], homes: bytes, longest: int, everywhere: bool = False) -> DataFrame:
    """``(lang, phrase, words, n, fp)``: phrases that ``homes`` wants from a part of the texts, with their occurrences there.

    With ``everywhere``, all parts return what is wanted from part 0.  Rows with 0
    ``words`` count all words of a language in a part.
    """
    shared = docs.sparkSession.sparkContext.broadcast([*maps, homes])

    def materialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *frequent, wanted = shared.value
        known, wanted = _Maps(frequent), np.frombuffer(wanted, np.uint8)
        here = np.uint64(0 if everywhere else TaskContext.get().partitionId() * _PART_STEP)
        found: dict[str, Counter] = defaultdict(Counter)

        def passed_on() -> pa.RecordBatch:
            rows = [(lang, text.decode(), words, n, fp) for lang, own in found.items() for (text, words, fp), n in own.items()]
            found.clear()
            *columns, fps = zip(*rows)
            fps = np.array(fps, np.uint64).view(np.int64)
            return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(fps)], ["lang", "phrase", "words", "n", "fp"])

        for lang, block in _blocks(batches):
            chosen = {}
            for n, at, fps in known.candidates(block, longest):
                good = known.frequent(fps, n) & _marked(wanted, (fps >> np.uint64(20)) ^ here)
                if good.any():
                    chosen[n] = at[good], fps[good]
            own = found[lang]
            if chosen:
                own.update(block.counts(chosen))
            own[b"", 0, 0] += block.words
            if len(own) >= _HELD // 8:
                yield passed_on()
        if found:
            yield passed_on()

    return docs.mapInArrow(materialise, "lang string, phrase string, words long, n long, fp long")


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = LONGEST) -> DataFrame:
    """``(lang, phrase, words, n)``: phrases of up to ``longest`` words that occur at least ``least`` times.

    A to Z are in lower case.  Words end at spaces and tabs, and no phrase spans
    one of the marks ``.,;:!?`` or a line end; overlapping occurrences all
    count.  Languages are apart, and a null one is ``und``.  The row of each
    language with 0 ``words`` and an empty phrase counts all of its words.  Null
    and empty texts add nothing, and repeated rows count each time.  A very long
    text is read in parts that no phrase spans.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    maps, rounds = [], []
    for lengths in (range(1, 2), range(2, 3), range(3, longest + 1)):
        if lengths:
            counts = _fingerprint_counts(docs, lengths, maps).groupBy("fp").agg(F.sum("n").alias("n"), F.min("part").alias("part"))
            rounds.append(written(counts.where(F.col("n") >= least), "frequent-fingerprints"))
            maps.append(_bit_map(rounds[-1], F.col("fp")))
    frequent = reduce(DataFrame.union, rounds)

    found = written(_phrase_texts(docs, maps, _home_map(frequent, F.col("part")), longest), "phrase-texts")
    texts = found.where("words > 0").groupBy("fp").agg(F.collect_set(F.struct("lang", "phrase", "words")).alias("texts"))
    known = written(frequent.join(texts, "fp", "left"), "known-phrases")
    one = F.coalesce(F.size("texts"), F.lit(0)) == 1
    totals = found.where("words = 0").groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    phrases = totals.union(known.where(one).select(F.inline("texts"), "n"))

    unclear = known.where(~one).select("fp")
    if unclear.isEmpty():
        return phrases
    again = _phrase_texts(docs, maps, _home_map(unclear, F.lit(0)), longest, everywhere=True).where("words > 0")
    again = again.join(unclear, "fp", "left_semi").groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return phrases.union(again.where(F.col("n") >= least))


def _exact(*factors: str | Column) -> Column:
    """The product of whole numbers, in up to 38 digits."""
    product = F.lit(1).cast("decimal(1,0)")
    for f in factors:
        product = (product * (F.col(f) if isinstance(f, str) else f).cast("decimal(19,0)")).cast("decimal(38,0)")
    return product


def collocations(phrases: DataFrame, top: int = 2000) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of each language that chance explains least.

    Takes the result of :func:`frequent_phrases`.  A phrase that occurs ``a``
    times is cut in two after each of its words.  With ``l`` and ``r``
    occurrences of the two parts and ``n`` words in all, a cut scores
    ``floor(1000 * a * n / (l * r))``; the lowest score counts, of equal ones
    that of the shortest first part.  A phrase that always stands inside the same
    longer one is left out.  Ranks go by score, then ``a``, then the phrase.
    """
    phrases = written(phrases, "frequent-phrases")
    totals = small_side(phrases.where("words = 0").select("lang", F.col("n").alias("total")))
    several = phrases.where("words > 1").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))

    def part(first: Column, size: Column) -> Column:
        return F.array_join(F.slice("w", first, size), " ")

    cut = F.col("cut")
    cuts = several.select("lang", "phrase", "a", "w", F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), cut).alias("left"), part(cut + 1, F.size("w")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    scored = cuts.join(totals, "lang").withColumn("above", _exact(F.lit(1000), "a", "total")).withColumn("below", _exact("l", "r"))
    lowest = scored.groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct(F.expr("above div below").alias("score"), "cut", "l", "r")).alias("at"))

    size = F.col("size")
    inner = (
        several.where(F.size("w") > 2)
        .select("lang", "a", "w", F.explode(F.sequence(F.lit(2), F.size("w") - 1)).alias("size"))
        .select("lang", "a", "w", "size", F.explode(F.sequence(F.lit(1), F.size("w") - size + 1)).alias("first"))
        .groupBy("lang", part(F.col("first"), size).alias("phrase"))
        .agg(F.max("a").alias("a"))
    )
    best = Window.partitionBy("lang").orderBy(F.col("at.score").desc(), F.col("a").desc(), "phrase")
    ranked = lowest.join(inner, ["lang", "phrase", "a"], "left_anti").withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "at.l", "at.r", F.col("total").alias("n"), "at.score"
    )
