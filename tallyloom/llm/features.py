"""Text as numpy arrays: code points, hashed character n-grams and hashed words.

Everything here works on one text at a time inside a Spark task.  Hashes are
fixed functions of the text, so a model trained in one process scores alike in
every other.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_MULTIPLIER = np.uint64(0x100000001B3)
_MIXER = np.uint64(0x9E3779B97F4A7C15)
_POWER_PERIOD = 64


@lru_cache(maxsize=1)
def _letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


@lru_cache(maxsize=1)
def _powers() -> np.ndarray:
    return np.cumprod(np.full(_POWER_PERIOD, _MULTIPLIER, dtype=np.uint64))


def _mixed(h: np.ndarray, bits: int) -> np.ndarray:
    """Spread ``h`` over ``2 ** bits`` buckets."""
    h = (h ^ (h >> np.uint64(31))) * _MIXER
    return (h >> np.uint64(64 - bits)).astype(np.int64)


def code_points(text: str) -> np.ndarray:
    """The code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


def letters_only(text: str) -> np.ndarray:
    """Lower-cased code points with every run of other characters as a single 0, at both ends too."""
    codes = code_points(text.lower())
    codes = np.where(_letter_table()[codes], codes, 0)
    codes = np.concatenate([[0], codes, [0]]).astype(np.uint64)
    keep = codes != 0
    keep[1:] |= codes[:-1] != 0
    keep[0] = True
    return codes[keep]


def ngram_buckets(codes: np.ndarray, n: int, bits: int) -> np.ndarray:
    """The bucket of every run of ``n`` consecutive codes; none if there are fewer."""
    size = len(codes) - n + 1
    if size <= 0:
        return np.empty(0, dtype=np.int64)
    h = np.full(size, n, dtype=np.uint64)
    for i in range(n):
        h = h * _MULTIPLIER + codes[i : i + size].astype(np.uint64)
    return _mixed(h, bits)


def _by_word(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The letters of ``text`` times a power for their place in the word, those places, and where words start and how long they are."""
    codes = letters_only(text)
    inside = codes != 0
    first = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    letters = codes[inside]
    # One 0 stands between two words, so word k has k + 1 of them before it.
    starts = first - np.arange(1, len(first) + 1)
    lengths = np.diff(np.append(starts, len(letters)))
    offset = np.arange(len(letters)) - np.repeat(starts, lengths)
    return letters * _powers()[offset % _POWER_PERIOD], offset, starts, lengths


def _hash_sums(terms: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return (np.add.reduceat(terms, starts) + lengths.astype(np.uint64)) * _MULTIPLIER


def word_hashes(text: str) -> np.ndarray:
    """The 64-bit hash of every word, which is a run of letters in lower case."""
    terms, _, starts, lengths = _by_word(text)
    return _hash_sums(terms, starts, lengths) if len(starts) else np.empty(0, dtype=np.uint64)


def word_keys(text: str, stems: tuple[int, ...], bits: int) -> np.ndarray:
    """A row per word: the bucket of the word, then of its first letters for each length in ``stems``.

    The bucket is -1 for a stem that isn't shorter than the word.
    """
    terms, offset, starts, lengths = _by_word(text)
    out = np.full((len(starts), 1 + len(stems)), -1, dtype=np.int64)
    if len(starts):
        out[:, 0] = _mixed(_hash_sums(terms, starts, lengths), bits)
        for k, size in enumerate(stems, 1):
            stem = _hash_sums(np.where(offset < size, terms, 0), starts, np.full(len(starts), size))
            out[:, k] = np.where(lengths > size, _mixed(~stem, bits), -1)
    return out
