"""Byte-pair encoding of whole corpora, sharing the work of common word prefixes.

A text is a sequence of words.  Each distinct word is encoded once, and known for
as long as it keeps turning up.  New words go into a trie.  A depth-first walk keeps, for each prefix on
the way, the last token of its encoding: it is the only token that ends there
and may follow the last token of what precedes it.  So a prefix that many words
share is encoded once, and a word of any length takes linear time.

The vocabulary file is a ``tokenizers`` JSON file whose words end in a marked
symbol, with byte-level symbols, lower-casing and white space dropped.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

_BATCH_CHARS = 1 << 18
_TRIE_WORDS = 1 << 12
# Encoded words that are kept for later batches, as far as they were used lately.
_KNOWN_WORDS = 1 << 17
# Up to U+024F the Unicode versions of Python and of the tokenizers library agree.
# This finds what stands between spaces or line ends and has other characters, neighbours together.
_OTHER = "[^ \n\u0250-\U0010ffff]*+[\u0250-\U0010ffff][^ \n]*+"
_OTHER_RUNS = re.compile(f"(?<![^ \n])({_OTHER}(?:[ \n]{_OTHER})*+)")


def _byte_symbols() -> str:
    """The character that stands for each byte: itself if visible, else the next from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return "".join(chr(b if b in visible else next(spare)) for b in range(256))


class _Answers(dict):
    """What a function of two numbers returns, computed once per pair."""

    def __init__(self, function: Callable[[int, int], bool]):
        self._function = function

    def __missing__(self, pair: tuple[int, int]) -> bool:
        self[pair] = answer = self._function(*pair)
        return answer


class WordBpe:
    """Encoder and decoder for one vocabulary file's content."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        # The library only normalises and splits here, so it gets no vocabulary.
        no_words = {"type": "WordLevel", "vocab": {}, "unk_token": ""}
        self._tokenizer = Tokenizer.from_str(json.dumps({**spec, "added_tokens": [], "post_processor": None, "model": no_words}))
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._words = regex.compile(split)
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self._symbols = dict(enumerate(_byte_symbols()))
        self._ranks: dict[tuple[int, int], int] = {}
        # By token: the two that merge into it, and the rank of that merge.
        self._halves: dict[int, tuple[int, int, int]] = {}
        for rank, (a, b) in enumerate(model["merges"]):
            pair = self.ids[a], self.ids[b]
            self._ranks.setdefault(pair, rank)
            self._halves.setdefault(self.ids[a + b], (*pair, rank))
        self._follows = _Answers(self._may_follow)
        self._tails = {t[i:] for t in self.ids for i in range(len(t))}
        self._longest = max(map(len, self.ids))
        self._known: dict[str, bytes] = {}
        self._earlier: dict[str, bytes] = {}

    @cached_property
    def texts(self) -> dict[int, str]:
        """The text of each token; only decoding needs it."""
        return {i: t for t, i in [*self.ids.items(), *self.special.items()]}

    def _edge(self, token: int, side: int) -> Iterator[tuple[int, float]]:
        """The parts that lie on one side of ``token`` while it is merged, each with the rank that ends it."""
        until = float("inf")
        while (halves := self._halves.get(token)) is not None:
            yield token, until
            token, until = halves[side], halves[2]
        yield token, until

    def _may_follow(self, before: int, token: int) -> bool:
        """Whether no merge joins the two tokens while each is being merged.

        A merge across the border wins if it ranks before the merge that ends
        the part on its left, and not after the one that ends the part on its
        right: of equal pairs, the leftmost merges first.
        """
        left = list(self._edge(token, 0))
        for a, a_until in self._edge(before, 1):
            for b, b_until in left:
                rank = self._ranks.get((a, b))
                if rank is not None and rank < a_until and rank <= b_until:
                    return False
        return True

    def _trie(self, words: Iterable[str]) -> dict:
        """Nested dictionaries by symbol; the marked last symbol leads to the word."""
        root: dict = {}
        for word in words:
            *inner, last = word
            node = root
            for symbol in inner:
                if (child := node.get(symbol)) is None:
                    child = node[symbol] = {}
                node = child
            node[last + self.end] = word
        return root

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Each distinct word, given as symbols, with its token ids."""
        ids, tails, longest, follows = self.ids, self._tails, self._longest, self._follows
        # By prefix length: the last token, where it starts, and the latest symbols.
        path = [(-1, 0, "")]
        todo = [(0, symbol, node) for symbol, node in self._trie(words).items()]
        while todo:
            depth, symbol, node = todo.pop()
            del path[depth + 1 :]
            text = path[depth][2] + symbol
            # Exactly one token that ends here is right.  Mostly the last one grew by this symbol.
            start = path[depth][1]
            token = ids.get(text[start - depth - len(symbol) :])
            if token is None or start and not follows[path[start][0], token]:
                # Else it is found from the shortest on.
                size, token, start = len(symbol), -1, depth
                while start >= 0 and (tail := text[-size:]) in tails:
                    if (t := ids.get(tail)) is not None and (start == 0 or follows[path[start][0], t]):
                        token = t
                        break
                    size += 1
                    start -= 1
            if isinstance(node, str):
                encoded = [token]
                while start:
                    token, start, _ = path[start]
                    encoded.append(token)
                yield node, array("I", reversed(encoded)).tobytes()
            else:
                path.append((token, start, text[-longest:]))
                depth += 1
                todo.extend([(depth, s, child) for s, child in node.items()])

    def _split(self, text: str) -> list[str]:
        """The words of ``text``, normalised."""
        words = []
        # No word spans a space or a line end, so what stands between them can be split on its own.
        for i, run in enumerate(_OTHER_RUNS.split(text)):
            if i % 2 == 0:
                words += self._words.findall(run.lower())
            else:
                normal = self._tokenizer.normalizer.normalize_str(run)
                words += [normal[a:b] for _, (a, b) in self._tokenizer.pre_tokenizer.pre_tokenize_str(normal)]
        return words

    def _learn(self, words: set[str]) -> None:
        """Encode the words that are not known yet."""
        if len(self._known) > _KNOWN_WORDS:
            self._earlier, self._known = self._known, {}
        if len(self._follows) > _KNOWN_WORDS * 4:
            self._follows.clear()
        unknown = words.difference(self._known)
        self._known.update({w: self._earlier[w] for w in unknown if w in self._earlier})
        new = sorted(unknown.difference(self._earlier))
        for i in range(0, len(new), _TRIE_WORDS):
            part = new[i : i + _TRIE_WORDS]
            # Each byte as its symbol; the line ends between the words become symbols too.
            symbols = "\n".join(part).encode().decode("latin-1").translate(self._symbols).split(self._symbols[ord("\n")])
            encoded = dict(self.encode_words(symbols))
            self._known.update(zip(part, map(encoded.__getitem__, symbols)))

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        split = [[p if p in self.special else self._split(p) for p in self._special.split(t)] for t in texts]
        self._learn({w for parts in split for p in parts if isinstance(p, list) for w in p})
        return [
            b"".join(
                self.special[p].to_bytes(4, "little") if isinstance(p, str) else b"".join(map(self._known.__getitem__, p))
                for p in parts
            )
            for parts in split
        ]

    def decode(self, ids: bytes) -> str:
        """The text of a sequence of ids: their tokens with a space between."""
        return " ".join(map(self.texts.__getitem__, array("I", ids)))


def _by_chars(texts: Iterable[str]) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``_BATCH_CHARS`` characters, at least one text each."""
    chunk, size = [], 0
    for t in texts:
        chunk.append(t)
        size += len(t)
        if size >= _BATCH_CHARS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def encode_documents(docs: DataFrame, tokenizer_json: str, decode: bool = True) -> DataFrame:
    """``(doc_id, ids, decoded)`` for every row of ``docs``, from its whole ``text``.

    ``ids`` is binary, four little-endian bytes a token; ``decoded`` is the
    text that the ids decode to, and is left out without ``decode``.  A null text
    encodes like an empty one, to no tokens, and rows that repeat are encoded
    each time.  ``tokenizer_json`` is the content of the vocabulary file, which
    tasks get by broadcast (a few MB).
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe(shared.value)
        for batch in batches:
            start = 0
            for chunk in _by_chars(t.as_py() or "" for t in batch.column("text")):
                ids = bpe.encode_batch(chunk)
                columns = {"doc_id": batch.column("doc_id").slice(start, len(chunk)), "ids": pa.array(ids, pa.binary())}
                if decode:
                    columns["decoded"] = pa.array(map(bpe.decode, ids), pa.string())
                yield pa.RecordBatch.from_pydict(columns)
                start += len(chunk)

    schema = "doc_id long, ids binary" + ", decoded string" * decode
    return docs.select("doc_id", "text").mapInArrow(encode, schema)
