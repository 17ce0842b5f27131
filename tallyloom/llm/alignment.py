"""Where two tokenizers cut the same text, and which of their tokens belong together.

The text of a document is a run of bytes, and either tokenizer covers it with
tokens.  Tokens of both that end at the same byte close a *group*: the shortest
stretch that both cut out of the text.  Inside a group, each token is *linked*
to those of the other tokenizer that share a byte with it.

Everything about a block of documents is a step over Arrow columns.  The token
lists are flattened, and running sums of token sizes give the byte at which each
token ends; a block's documents lie one after another, so an end belongs to one
document only.  A hash join on these ends finds the common ones.  Its rows, in
order, are the stretches between two neighbouring ends of any kind, and each of
them is one link.  Links are then counted per document.

How often two tokens are linked in the whole corpus is summed by Spark from
these counts.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.byte_pairs import rank_table
from tallyloom.llm.tables import small_side, written

# How a byte-level vocabulary splits text into words.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_BLOCK_CHARS = 1 << 20

SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "links array<struct<a: int, b: int, n: int>>"
)


class _Tokens:
    """For each id of a vocabulary: the bytes of its token, their number, and the id in decimal."""

    def __init__(self, tokens: list[bytes]):
        self.bytes = pa.array(tokens, pa.large_binary())
        self.sizes = pa.array(map(len, tokens), pa.int64())
        self.names = pa.array(map(str, range(len(tokens))))


class ByteLevelTokenizer:
    """Ids by the rank table of a byte-level vocabulary; special strings in a text are plain text."""

    def __init__(self, ranks: dict[bytes, int]):
        self._encoder = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        tokens = {i: t for t, i in ranks.items()}
        self.tokens = _Tokens([tokens.get(i, b"") for i in range(max(tokens) + 1)])

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``, which starts with a space."""
        return self._encoder.encode_ordinary(text)


class PieceTokenizer:
    """Ids by a ``sentencepiece`` model that adds a space in front of a text."""

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.tokens = _Tokens([self._bytes(i) for i in range(self._model.get_piece_size())])

    def _bytes(self, i: int) -> bytes:
        piece = self._model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``, which starts with a space."""
        return self._model.encode(text[1:])


def _parts(text: str) -> Iterator[str]:
    """``text`` in parts of about ``_BLOCK_CHARS``, each but the first cut off where a space follows something else.

    No token of either kind holds a space after another character.
    """
    start, end = 0, _BLOCK_CHARS
    while (end := text.find(" ", end)) >= 0:
        if not text[end - 1].isspace():
            yield text[start:end]
            start, end = end, end + _BLOCK_CHARS
        else:
            end += 1
    yield text[start:]


def _encoded(texts: list[str], tokenizer: ByteLevelTokenizer | PieceTokenizer) -> pa.ListArray:
    """The ids of each text."""
    ids, sizes = [], [0]
    for text in texts:
        own = [np.array(tokenizer.encode(part), "<i4") for part in _parts(text)]
        sizes.append(sum(map(len, own)))
        ids += own
    return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(np.concatenate(ids)))


def _spells(lists: pa.ListArray, tokens: _Tokens, texts: list[bytes]) -> list[bool]:
    """For each text, whether the tokens of its list spell it."""
    spelled = tokens.bytes.take(lists.flatten())
    if not len(spelled):
        return [not text for text in texts]
    ends = np.frombuffer(spelled.buffers()[1], "<i8", len(spelled) + 1)
    edges = ends[lists.offsets.to_numpy()].tolist()
    data = spelled.buffers()[2].to_pybytes()
    return [data[a:b] == text for a, b, text in zip(edges, edges[1:], texts)]


def _ends(lists: pa.ListArray, tokens: _Tokens) -> tuple[pa.Array, pa.Array]:
    """The flat ids of ``lists``, and the byte of the block at which each token ends."""
    ids = pc.list_flatten(lists)
    return ids, pc.cumulative_sum(tokens.sizes.take(ids))


def _joined(tokens: _Tokens, ids: pa.Array, ends: pa.Array, group_ends: np.ndarray) -> pa.Array:
    """For each group, the decimal ids of its tokens with commas between."""
    offsets = np.concatenate([[0], np.searchsorted(ends.to_numpy(), group_ends) + 1])
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), tokens.names.take(ids)), ",")


def _counted(links: pa.Table, documents: int) -> pa.ListArray:
    """For each of the ``documents``, its distinct pairs of linked tokens and the links of each."""
    counts = links.group_by(["doc", "a", "b"], use_threads=False).aggregate([([], "count_all")]).sort_by("doc").combine_chunks()
    offsets = np.searchsorted(counts["doc"].to_numpy(), np.arange(documents + 1))
    columns = [counts[c].cast(pa.int32()).combine_chunks() for c in ("a", "b", "count_all")]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(columns, ["a", "b", "n"]))


def align_block(doc_ids: pa.Array, texts: list[str], a: ByteLevelTokenizer, b: PieceTokenizer) -> pa.RecordBatch:
    """The alignment of each text, as :func:`align_documents` describes it."""
    spaced = [" " + t if t else "" for t in texts]
    raw = [t.encode() for t in spaced]
    lists = [_encoded(spaced, k) for k in (a, b)]
    good = [x and y for x, y in zip(*(_spells(ids, k.tokens, raw) for ids, k in zip(lists, (a, b))))]
    if not all(good):
        lists = [pa.array([x if ok else [] for x, ok in zip(ids.to_pylist(), good)], ids.type) for ids in lists]
    (a_ids, a_ends), (b_ids, b_ends) = (_ends(ids, k.tokens) for ids, k in zip(lists, (a, b)))

    ends = (
        pa.table({"end": a_ends, "a": a_ids})
        .join(pa.table({"end": b_ends, "b": b_ids}), "end", join_type="full outer", use_threads=False)
        .sort_by("end")
    )
    group_ends = ends["end"].filter(pc.and_(pc.is_valid(ends["a"]), pc.is_valid(ends["b"]))).to_numpy()
    groups = pc.binary_join_element_wise(
        _joined(a.tokens, a_ids, a_ends, group_ends), _joined(b.tokens, b_ids, b_ends, group_ends), "|"
    )

    document_ends = np.cumsum([0, *(len(t) if ok else 0 for t, ok in zip(raw, good))])
    group_offsets = np.searchsorted(group_ends, document_ends, side="right")
    n_links = np.diff(np.searchsorted(ends["end"].to_numpy(), document_ends, side="right"))
    # Of the tokens of each kind, the next one to end is the one that holds the stretch.
    links = pa.table(
        {
            "doc": np.repeat(np.arange(len(texts)), n_links),
            "a": pc.fill_null_backward(ends["a"]),
            "b": pc.fill_null_backward(ends["b"]),
        }
    )
    columns = {
        "doc_id": doc_ids,
        "n_a": pc.list_value_length(lists[0]).cast(pa.int64()),
        "n_b": pc.list_value_length(lists[1]).cast(pa.int64()),
        "n_groups": pa.array(np.diff(group_offsets), pa.int64()),
        "n_links": pa.array(n_links, pa.int64()),
        "groups": pc.binary_join(pa.ListArray.from_arrays(pa.array(group_offsets, pa.int32()), groups), ";"),
        "links": _counted(links, len(texts)),
    }
    return pa.RecordBatch.from_pydict(columns)


def align_documents(docs: DataFrame, byte_level_json: str, piece_model: bytes) -> DataFrame:
    """How the tokens of tokenizer A and tokenizer B meet in every text of ``docs``.

    Both encode the text with a space in front.  Per row: ``doc_id``, the tokens
    of either (``n_a``, ``n_b``), the ``groups`` as text (``a1,a2|b1;a3|b2,b3``:
    ids of A and of B in order) and their number, and the ``links`` as distinct
    pairs with their counts, and their number.

    A null or empty text has no tokens, nor has one that a tokenizer does not
    spell out again byte for byte; all numbers are then 0, and the lists are
    empty.  A very long text is encoded in parts that no token spans.  Rows that
    repeat are aligned each time.  ``byte_level_json`` and ``piece_model`` are
    the contents of the two vocabulary files, which tasks get by broadcast (a
    few MB).
    """
    shared = docs.sparkSession.sparkContext.broadcast((rank_table(json.loads(byte_level_json)), piece_model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = ByteLevelTokenizer(shared.value[0]), PieceTokenizer(shared.value[1])
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            start, size = 0, 0
            for end, text in enumerate(texts, 1):
                size += len(text)
                if size >= _BLOCK_CHARS or end == len(texts):
                    yield align_block(batch.column("doc_id").slice(start, end - start), texts[start:end], a, b)
                    start, size = end, 0

    return docs.select("doc_id", "text").mapInArrow(align, SCHEMA)


def score_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with how usual its links are in the corpus, in place of the links themselves.

    A pair's count is the number of links in all rows of ``aligned`` that join
    its two tokens.  ``n_best`` is the number of a row's links whose count is the
    highest that their B token has, and ``count_sum`` adds the counts of all its
    links.  ``aligned`` is written once, as its rows are read twice.
    """
    rows = written(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    pairs = rows.select("row", F.inline("links"))
    counts = pairs.groupBy("a", "b").agg(F.sum("n").alias("count"))
    counts = written(counts, "pair-counts")
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    known = written(counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best")), "pairs")
    scores = (
        pairs.join(small_side(known, 4_000_000), ["a", "b"])
        .groupBy("row")
        .agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    )
    return (
        rows.drop("links")
        .join(scores, "row", "left")
        .withColumns({c: F.coalesce(c, F.lit(0)).cast("long") for c in ("n_best", "count_sum")})
        .drop("row")
    )
