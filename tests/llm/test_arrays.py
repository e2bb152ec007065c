import numpy as np
import pytest

from hopweave.llm import arrays


@pytest.mark.parametrize("n_values", [0, 1, 2, 4096, 5000])
@pytest.mark.parametrize(
    "mask", [0, 7, 2**32 - 1, 2**64 - 1, 2**63 + 255, 2**64 - 2**52 + 3]
)
def test_stable_argsort_and_factorize_are_exact_across_bit_masks(n_values, mask):
    values = np.random.default_rng(0).integers(
        0, 2**64, n_values, np.uint64
    ) & np.uint64(mask)
    assert (
        arrays.stable_argsort(values).tolist()
        == np.argsort(values, kind="stable").tolist()
    )
    uniques, codes = arrays.factorize(values)
    assert uniques.tolist() == list(dict.fromkeys(values.tolist()))
    assert uniques[codes].tolist() == values.tolist()
