"""Training updates must avoid redundant computation and unnecessary memory use."""

import gc
import tracemalloc

import numpy as np
import pytest

from hopweave.model import node_pass


def measure_peak_memory(func, *args):
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_elu_reuses_one_buffer_for_all_rows(monkeypatch):
    outputs = np.random.default_rng(0).normal(size=(200, 512))
    expected = np.where(outputs > 0, outputs, np.exp(outputs) - 1)
    exp_inputs = []
    exp = np.exp
    monkeypatch.setattr(
        np,
        "exp",
        lambda values, **kwargs: exp_inputs.append(values) or exp(values, **kwargs),
    )
    np.testing.assert_array_equal(node_pass._elu(outputs), expected)
    assert len(exp_inputs) > 1
    assert all(np.shares_memory(exp_inputs[0], values) for values in exp_inputs)
