"""The cube method of balanced sampling (Deville and Tillé, 2004), applied to the documents in one task.

Each document has an inclusion probability. The flight phase updates the probabilities in a random
walk that preserves their expected values, their sum and their size-weighted sum, until nearly all
are 0 or 1. The landing phase rounds the rest.
"""

from __future__ import annotations

import numpy as np

# Maximum number of undecided documents after the flight phase. The landing phase enumerates all their roundings.
LANDING_SIZE = 12


def is_undecided(probs: np.ndarray) -> np.ndarray:
    return (probs > 0) & (probs < 1)


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return the inclusion probabilities after the flight phase.

    Each step moves forward or backward along a direction until a probability reaches 0 or 1. The
    longest undecided document is balanced against all the others, so it is decided while they can
    still offset its word count, leaving short documents for the landing phase.
    """
    probs = probs.astype(float)
    sizes = sizes.astype(float)
    active = np.argsort(-sizes, kind="stable")
    active = active[is_undecided(probs[active])]
    while len(active) > LANDING_SIZE:
        active_probs = probs[active]
        direction = _flight_direction(active_probs, sizes[active])
        rate_to_one = direction / (1 - active_probs)
        rate_to_zero = direction / -active_probs
        max_step = 1 / max(rate_to_one.max(), rate_to_zero.max())
        min_step = 1 / min(rate_to_one.min(), rate_to_zero.min())
        active_probs += direction * (
            min_step if rng.random() * (max_step - min_step) < max_step else max_step
        )
        is_decided = np.abs(active_probs - 0.5) > 0.5 - 1e-12
        active_probs[is_decided] = active_probs[is_decided] > 0.5
        probs[active] = active_probs
        active = active[~is_decided]
    return probs


def _flight_direction(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Project the unit vector of the first document not fixed by the constraints onto their null space.

    ``sizes`` must be in descending order. Each document's adjustment is weighted by its Bernoulli variance.
    """
    weights = probs * (1 - probs)
    weights /= weights.sum()
    deviations = sizes - sizes[-1]
    deviations -= weights @ deviations
    slopes = weights * deviations / (weights @ deviations**2 or 1)
    # Two constraints fix at most two documents, so checking the first three is enough.
    pivot = np.argmax(weights[:3] + slopes[:3] * deviations[:3] < 1 - 1e-6)
    direction = -weights - slopes * deviations[pivot]
    direction[pivot] += 1
    return direction


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the undecided probabilities, sampling a rounding by its likelihood with a penalty for imbalance.

    Balance takes priority, so the inclusion probabilities of these few documents are not preserved exactly.
    """
    active = np.flatnonzero(is_undecided(probs))
    if not len(active):
        return probs
    active_probs = probs[active]
    active_sizes = sizes[active]
    roundings = (
        np.arange(2 ** len(active_probs))[:, None] >> np.arange(len(active_probs)) & 1
    )
    size_errors = np.abs((roundings - active_probs) @ active_sizes)
    # Exceeding the minimum size error by this many words costs as much as being off by one document.
    tolerance = size_errors.min() / 10 + max(active_sizes.mean(), 1) / 100
    imbalance = ((size_errors - size_errors.min()) / tolerance) ** 2 + (
        roundings - active_probs
    ).sum(axis=1) ** 2
    log_probs = np.log(np.where(roundings, active_probs, 1 - active_probs)).sum(axis=1)
    rounded = probs.copy()
    rounded[active] = roundings[
        np.argmax(log_probs - imbalance + rng.gumbel(size=len(roundings)))
    ]
    return rounded
