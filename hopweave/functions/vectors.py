"""Native Spark SQL expressions for scalars and vectors.

Each function takes column names or SQL expressions and returns a SQL string for ``selectExpr``,
``where`` or ``expr``. The expressions are therefore composable and run entirely in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

INFINITY = "double('inf')"


def is_set(mask: str) -> str:
    """Cast a numeric or boolean mask to boolean, treating null as false."""
    return f"coalesce(boolean({mask}), false)"


def is_valid_label(label: str, n_classes: int) -> str:
    return f"coalesce({label} BETWEEN 0 AND {n_classes - 1}, false)"


def is_finite(value: str) -> str:
    """Check that a value is not null, NaN or infinite. Spark orders NaN above infinity."""
    return f"coalesce(abs({value}) < {INFINITY}, false)"


def all_finite(vector: str) -> str:
    """Check that a vector is non-empty and all its elements are finite.

    ``array_contains`` returns null if there is no match and the array has a null element. Unlike
    ``forall``, these functions support whole-stage code generation.
    """
    max_below_inf = f"array_max({vector}) < {INFINITY}"
    has_neg_inf = f"array_contains({vector}, float('-inf'))"
    return f"coalesce({max_below_inf} AND NOT {has_neg_inf}, false)"


def is_finite_vector(vector: str, width: int) -> str:
    return f"(array_size({vector}) <=> {width} AND {all_finite(vector)})"


def is_finite_matrix(matrix: str, n_rows: int, width: int) -> str:
    width_checks = " AND ".join(
        f"array_size(get({matrix}, {row})) <=> {width}" for row in range(n_rows)
    )
    return f"(array_size({matrix}) <=> {n_rows} AND {width_checks} AND {all_finite(f'flatten({matrix})')})"


def leaky_relu(value: str, negative_slope: float) -> str:
    return f"({value}) * if(({value}) > 0, 1D, {negative_slope}D)"


def concat_heads(heads: str) -> str:
    """Concatenate the attention head outputs, as in the hidden layers."""
    return f"flatten({heads})"


def mean_heads(heads: str, n_heads: int, width: int) -> str:
    """Average the attention head outputs element-wise in double precision, as in the output layer."""
    total = " + ".join(
        f"double(get(get({heads}, {head}), _place))" for head in range(n_heads)
    )
    return f"transform(sequence(0, {width - 1}), _place -> ({total}) / {n_heads})"


def log_softmax(scores: str) -> str:
    """Compute log-probabilities, subtracting the maximum score first to avoid overflow."""
    log_sum_exp = f"ln(aggregate({scores}, 0D, (_mass, _y) -> _mass + exp(_y - _peak)))"
    log_probs = f"transform({scores}, _y -> _y - _peak - _log_mass)"
    return _let(
        "_peak",
        f"double(array_max({scores}))",
        _let("_log_mass", log_sum_exp, log_probs),
    )


def argmax(scores: str) -> str:
    """Return the 0-based index of the largest element, taking the first on ties."""
    return f"int(array_position({scores}, array_max({scores})) - 1)"


def uniform(keys: Sequence[object]) -> str:
    """Hash the keys to a uniform value in [0, 1) that is stable across task retries."""
    return f"(shiftrightunsigned(xxhash64({', '.join(map(str, keys))}), 11) / {2**53}D)"


def dropout_mask(vector: str, rate: float, keys: Sequence[object]) -> str:
    """Build a mask that keeps each element with probability ``1 - rate``, seeded by the keys and its index."""
    return f"transform({vector}, (_x, _i) -> {uniform([*keys, '_i'])} >= {rate}D)"


def apply_dropout(vector: str, mask: str, rate: float) -> str:
    """Zero the elements where the mask is false and rescale the rest to preserve the expected value."""
    return f"zip_with({vector}, {mask}, (_x, _kept) -> if(_kept, _x / {1 - rate}D, 0D))"


def _let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body`` so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
