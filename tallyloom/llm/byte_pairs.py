"""Byte-pair vocabularies as rank tables, for encoding text at full speed inside tasks.

A ``tokenizers`` JSON file lists merges in order.  Joining always the pair whose
result has the lowest rank gives the same tokens, because a token that its own
merges can't build never arises; such tokens are left out of the table.  That
lets a compiled encoder run vocabularies that it has no reader for.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Stands for the end of a word.  Texts are in lower case by then, so it is free.
_WORD_END = b"A"
_PART_CHARS = 1 << 20


def _symbol_bytes() -> dict[str, int]:
    """The byte that each byte-level symbol stands for: itself if visible, else the next from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return {chr(b if b in visible else next(spare)): b for b in range(256)}


def token_bytes(spec: dict, word_end: bytes = b"") -> dict[int, bytes]:
    """The bytes of each id of a byte-level vocabulary; ``word_end`` stands for its end-of-word suffix."""
    symbols, suffix = _symbol_bytes(), spec["model"]["end_of_word_suffix"] or ""
    special = {t["id"] for t in spec["added_tokens"]}
    out = {}
    for token, i in spec["model"]["vocab"].items():
        if i not in special:
            ended = bool(suffix) and token.endswith(suffix)
            out[i] = bytes(symbols[c] for c in (token.removesuffix(suffix) if ended else token)) + word_end * ended
    return out


def _builds(token: bytes, merges: dict[tuple[bytes, bytes], int], word_end: bytes) -> bool:
    """Whether the merges join the bytes of ``token`` to one token."""
    parts = [token[i : i + 1] for i in range(len(token))]
    if word_end and parts[-1] == word_end:
        parts[-2:] = [parts[-2] + word_end]
    while len(parts) > 1:
        rank, i = min((merges.get(pair, len(merges)), i) for i, pair in enumerate(zip(parts, parts[1:])))
        if rank == len(merges):
            return False
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return True


def rank_table(spec: dict, word_end: bytes = b"") -> dict[bytes, int]:
    """``{bytes: id}`` of a byte-level vocabulary whose ids rise in the order of its merges."""
    tokens = token_bytes(spec, word_end)
    ids = spec["model"]["vocab"]
    merges = {(tokens[ids[a]], tokens[ids[b]]): rank for rank, (a, b) in enumerate(spec["model"]["merges"])}
    order = [ids[a + b] for a, b in spec["model"]["merges"]]
    if order != sorted(order):
        raise ValueError("the ids of this vocabulary don't rise in the order of its merges")
    if word_end:
        tokens = {i: b for i, b in tokens.items() if b != word_end and word_end not in b[:-1]}
    return {b: i for i, b in tokens.items() if _builds(b, merges, word_end)}


def word_ranks(tokenizer_json: str) -> dict[bytes, int]:
    """The rank table that a :class:`WordEncoder` takes: made once, for all tasks."""
    return rank_table(json.loads(tokenizer_json), _WORD_END)


def _characters(kind: str) -> str:
    """The letters (``L``) or numbers (``N``) up to U+024F, for a character class."""
    return "".join(re.escape(chr(c)) for c in range(0x250) if unicodedata.category(chr(c))[0] == kind)


class WordEncoder:
    """Token ids of texts by a vocabulary whose words end in a marked symbol.

    Text of Latin letters and common punctuation is split here and encoded by
    the compiled rank encoder.  Any other text, and text with special tokens,
    goes through the ``tokenizers`` library itself.
    """

    def __init__(self, tokenizer_json: str, ranks: dict[bytes, int]):
        self._library = Tokenizer.from_str(tokenizer_json)
        self._library.no_truncation()
        self._library.no_padding()
        self.size = self._library.get_vocab_size()
        self._special = [t.content for t in self._library.get_added_tokens_decoder().values()]
        letters, numbers = _characters("L"), _characters("N")
        self._words = re.compile(rf"'(?:s|t|re|ve|m|ll|d)|[{letters}]+|[{numbers}]|[^\s{letters}{numbers}]+")
        # Dashes, quotation marks, dots and the euro sign are like ASCII punctuation here.
        self._simple = re.compile("[\x00-ɏ‐-‧€]*").fullmatch
        self._ranks = tiktoken.Encoding("words", pat_str="[^A]+A", mergeable_ranks=ranks, special_tokens={})

    def _parts(self, text: str) -> Iterator[str]:
        """``text`` cut at spaces into parts of about ``_PART_CHARS``; no token spans a space."""
        start = 0
        while len(text) - start > _PART_CHARS and (cut := text.find(" ", start + _PART_CHARS)) >= 0:
            yield text[start:cut]
            start = cut
        yield text[start:]

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text`` as unsigned 32-bit integers."""
        ids: list[int] = []
        for part in self._parts(text):
            if self._simple(part) and not any(s in part for s in self._special):
                if words := self._words.findall(part.lower()):
                    ids += self._ranks.encode_ordinary("A".join(words) + "A")
            else:
                ids += self._library.encode(part, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4")
