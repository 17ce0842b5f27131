"""Products of two sparse matrices, against those of full ones."""

from __future__ import annotations

import numpy as np
import pytest

from tallyloom.operators import products as P


def _rows(places: np.ndarray, values: np.ndarray) -> P._Rows:
    """Matrix rows with one value per place, where places may repeat."""
    keys, columns = places.T
    return P._Rows([(keys, np.ones(len(keys), int), columns, values)])


@pytest.mark.parametrize("block", [1, 100, 1 << 18])
@pytest.mark.parametrize("n_common", [0, 5, 60])
def test_common_and_rare_items_in_one_product(monkeypatch, block, n_common):
    monkeypatch.setattr(P, "_BLOCK", block)
    rng = np.random.default_rng(7)
    filled = rng.random((2, 60, 60)) < 0.03
    filled[0][:, :n_common] |= rng.random((60, n_common)) < 0.6
    filled[1][:n_common] |= rng.random((n_common, 60)) < 0.6
    sides, full = [], []
    for side in filled:
        places = np.argwhere(side)
        places = np.concatenate([places, places[:9]])
        values = rng.random(len(places))
        sides.append(_rows(places, values))
        full.append(np.zeros((60, 60)))
        np.add.at(full[-1], tuple(places.T), values)
    found = np.zeros((60, 60))
    for key, columns, values in P._products(*sides, 60):
        assert len(columns) and (values > 0).all()
        found[key, columns] = values
    np.testing.assert_allclose(found, full[0] @ full[1], rtol=1e-12)


def test_only_well_filled_rows_are_made_full():
    """Full rows take no more than eight times the space of their values."""
    at = np.repeat([0, 1, 2, 3], [80, 80, 2, 10])
    assert P._well_filled(at, 80, np.array([100, 3, 100, 13]), 100).tolist() == [True, False, False, True]
