"""The product of two sparse matrices over a square grid of cells, with a name for each row and column.

The result is cut into cells by the numbers of its rows and columns.  A cell
gets the matrix rows of its own rows, the part of all matrix rows that lies in
its columns, and the names of both, so that only copies of the matrix are
shuffled: neither the products nor the result are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_OUT_ROWS = 1 << 16
# A row or column is well filled if at least one in so many of its places is.
_FILLED = 8
# Places of a full matrix that are worked on at once.
_BLOCK = 1 << 18


class _Rows:
    """Sparse matrix rows: ``keys`` ascending, and the columns and values of row ``k`` from ``ends[k]`` to ``ends[k + 1]``."""

    def __init__(self, parts: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]):
        keys, sizes, columns, values = (np.concatenate(p) for p in zip(*parts))
        each = np.repeat(keys, sizes)
        order = np.argsort(each, kind="stable")
        self.columns, self.values = columns[order], values[order]
        self.keys, counts = np.unique(each, return_counts=True)
        self.ends = np.concatenate([[0], np.cumsum(counts)])


def _full(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int, width: int) -> np.ndarray:
    """The matrix with ``values`` at these places, summed where places repeat, and 0 elsewhere."""
    return np.bincount(rows * width + columns, values, height * width).reshape(height, width)


def _well_filled(at: np.ndarray, height: int, lengths: np.ndarray, width: int) -> np.ndarray:
    """Which rows of the second matrix are well filled, as is the column of the first that meets them.

    ``at`` has the row of the second matrix that each value of the first meets,
    ``height`` the number of rows of the first, ``lengths`` how many values each row
    of the second has in its ``width`` columns.
    """
    return (np.bincount(at, minlength=len(lengths)) * _FILLED >= height) & (lengths * _FILLED >= width)


def _products(first: _Rows, second: _Rows, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each row of the product that isn't empty: its key, its columns and its values.

    ``second`` has columns below ``width``.  Where a column of ``first`` and the row
    of ``second`` that it meets are both well filled, they are multiplied as full
    matrices: that takes more products, but far less time for each.
    """
    at = np.minimum(np.searchsorted(second.keys, first.columns).astype(np.int32), len(second.keys) - 1)
    met = second.keys[at] == first.columns
    lengths = np.diff(second.ends)
    filled = _well_filled(at[met], len(first.keys), lengths, width)
    place, height = np.cumsum(filled) - 1, int(filled.sum())
    own = np.repeat(filled, lengths)
    full = _full(np.repeat(np.arange(height), lengths[filled]), second.columns[own], second.values[own], height, width)
    in_full, in_rest = met & filled[at], met & ~filled[at]
    step = max(_BLOCK // max(width, height), 1)
    for k, key in enumerate(first.keys):
        if height and k % step == 0:
            ends = first.ends[k : k + step + 1]
            block = np.arange(ends[0], ends[-1])[in_full[ends[0] : ends[-1]]]
            rows = np.searchsorted(ends, block, "right") - 1
            sums = _full(rows, place[at[block]], first.values[block], len(ends) - 1, height) @ full
        own = slice(first.ends[k], first.ends[k + 1])
        met_rows, p = at[own][in_rest[own]], first.values[own][in_rest[own]]
        sizes = lengths[met_rows]
        total = int(sizes.sum())
        places = np.repeat(second.ends[met_rows] - np.cumsum(sizes) + sizes, sizes) + np.arange(total)
        columns, values = second.columns[places], np.repeat(p, sizes) * second.values[places]
        if height or width <= 8 * total:
            row = np.bincount(columns, values, width)
            if height:
                row = row + sums[k % step]
            found = np.flatnonzero(row)
            values = row[found]
        else:
            found, place_of = np.unique(columns, return_inverse=True)
            values = np.bincount(place_of, values)
        if len(found):
            yield key, found, values


def cell_product(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of one cell, with names."""
    parts, ids, names = defaultdict(list), [], []
    for batch in batches:
        for kind in ("first", "second"):
            rows = batch.filter(pc.equal(batch["kind"], kind))
            if rows.num_rows:
                sizes = pc.list_value_length(rows["others"]).to_numpy()
                flat = [rows[c].flatten().to_numpy() for c in ("others", "freqs")]
                parts[kind].append((rows["id"].to_numpy(), sizes, *flat))
        named = batch.filter(pc.equal(batch["kind"], "name"))
        ids.append(named["id"].to_numpy())
        names.append(named["name"])
    if len(parts) < 2:
        return
    ids, names = np.concatenate(ids), pa.chunked_array(names, pa.string()).combine_chunks()
    order = np.argsort(ids)
    ids = ids[order]
    first, second = _Rows(parts.pop("first")), _Rows(parts.pop("second"))
    columns, places = np.unique(second.columns, return_inverse=True)
    second.columns = places.astype(np.int32)
    del places
    column_names = order[np.searchsorted(ids, columns)]

    def batch_of(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys = order[np.searchsorted(ids, [key for key, _, _ in found])]
        items = np.repeat(keys, [len(c) for _, c, _ in found])
        targets, values = (np.concatenate([f[i] for f in found]) for i in (1, 2))
        named = [names.take(pa.array(x)) for x in (items, column_names[targets])]
        return pa.RecordBatch.from_arrays([*named, pa.array(values)], ["item", "target", "prob2"])

    held, size = [], 0
    for row in _products(first, second, len(columns)):
        held.append(row)
        size += len(row[1])
        if size >= _OUT_ROWS:
            yield batch_of(held)
            held, size = [], 0
    if held:
        yield batch_of(held)
