"""Unit tests for the numerical code that runs inside tasks. No Spark session is needed."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hopweave.functions.matrices import from_lists, from_packed, to_lists, to_packed
from hopweave.model.block import Block, Pooled, assign_local_ids
from hopweave.model.dropout import DropoutMasks, DropoutRates
from hopweave.model.network import Architecture, LayerShape

IDS = st.integers(-(2**63), 2**63 - 1) | st.integers(0, 9)


@given(known=st.lists(IDS, unique=True), ids=st.lists(IDS))
def test_local_ids_keep_known_nodes_first_and_map_back_to_global_ids(known, ids):
    node_ids, local_ids = assign_local_ids(
        np.array(known, np.int64), np.array(ids, np.int64)
    )
    assert node_ids.tolist() == known + sorted(set(ids) - set(known))
    assert node_ids[local_ids].tolist() == ids


@settings(deadline=None)
@given(
    pieces=st.lists(st.integers(1, 6), min_size=1, max_size=5),
    scale=st.sampled_from([1, 5000]),
)
def test_merged_partial_aggregates_match_single_pass_pooling(pieces, scale):
    shape, n_edges = LayerShape(3, 2, 4), sum(pieces)
    signal = scale * np.random.default_rng(n_edges).normal(
        size=(n_edges, shape.signal_width)
    )
    signal[:, 2:4] = signal[0, 2:4]
    expected = Block(np.arange(n_edges), np.array([n_edges])).attend(shape, 0.2, signal)
    partials = Block(np.arange(n_edges), np.array(pieces)).attend(shape, 0.2, signal)
    merged = Pooled.from_rows(partials.to_rows(), 2).merge(np.array([0]))
    np.testing.assert_allclose(merged.to_rows(), expected.to_rows(), rtol=1e-10)


@pytest.mark.parametrize("rate", [0.1, 0.5])
def test_dropout_matches_rate_and_is_deterministic_per_node(rate):
    ids = np.arange(-1000, 1000)
    rates = DropoutRates(hidden=rate)
    factors = (
        DropoutMasks(rates, (42, 1, 0), ids).for_inputs(1, len(ids), 100).factors()
    )
    np.testing.assert_allclose(np.unique(factors), [0, 1 / (1 - rate)], rtol=1e-6)
    assert abs((factors == 0).mean(axis=0) - rate).max() < 0.05
    assert abs(np.corrcoef(factors.T) - np.eye(100)).max() < 0.12
    reordered = DropoutMasks(rates, (42, 1, 0), ids[::-1].copy()).for_inputs(
        1, len(ids), 100
    )
    assert (reordered.factors()[::-1] == factors).all()
    assert (
        DropoutMasks(rates, (42, 2, 0), ids).for_inputs(1, len(ids), 100).factors()
        != factors
    ).any()


def test_hidden_dropout_does_not_mask_input_features():
    assert (
        DropoutMasks(DropoutRates(hidden=0.5), (1,), np.arange(4)).for_inputs(0, 4, 3)
        is None
    )


def test_architecture_requires_compatible_layer_shapes():
    assert Architecture.stack(602, 4, [128, 41]).n_parameters == 1_178_604
    with pytest.raises(ValueError, match="layer 0 gives 6 values"):
        Architecture((LayerShape(2, 2, 3), LayerShape(5, 2, 3)))


def test_matrices_round_trip_through_arrow_including_slices():
    matrix = np.arange(12.0).reshape(4, 3)
    assert (from_lists(to_lists(matrix)[1:3]) == matrix[1:3]).all()
    assert (from_packed(to_packed(matrix.T)[1:], np.float64) == matrix.T[1:]).all()
    assert (
        to_lists(matrix.reshape(2, 2, 3)).to_pylist()
        == matrix.reshape(2, 2, 3).tolist()
    )
