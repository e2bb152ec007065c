"""Random choices that follow from 64-bit keys, so that reruns and retried tasks repeat them."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator (Steele et al., OOPSLA 2014).
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

# Words are made this many at a time, which keeps them in the processor's cache.
_CACHE_BLOCK_WORDS = 1 << 14

# The five primes of the XXH64 hash.
_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)


def extend_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """SQL's ``xxhash64(..., value)`` of a bigint, from ``xxhash64(...)``. The 64-bit arguments broadcast."""
    words = values.view(np.uint64) * _PRIMES[1]
    words = (hashes.view(np.uint64) + _PRIMES[4] + 8) ^ (
        (words << 31 | words >> 33) * _PRIMES[0]
    )
    words = (words << 27 | words >> 37) * _PRIMES[0] + _PRIMES[3]
    words = (words ^ words >> 33) * _PRIMES[1]
    words = (words ^ words >> 29) * _PRIMES[2]
    return (words ^ words >> 32).view(np.int64)


def random_uint64(keys: np.ndarray, counters: np.ndarray) -> np.ndarray:
    """The word at each counter of each key's stream. The 64-bit arguments broadcast."""
    words = keys.view(np.uint64) + counters.view(np.uint64) * _INCREMENT
    words ^= words >> 30
    words *= _FIRST_MULTIPLIER
    words ^= words >> 27
    words *= _SECOND_MULTIPLIER
    words ^= words >> 31
    return words


def bernoulli_mask(keys: np.ndarray, width: int, chance: float) -> np.ndarray:
    """For each key a row of independent flags, each true with the given chance."""
    bits = 1 if chance == 0.5 else 16
    counters = np.arange(-(-width * bits // 64))
    if bits == 1:
        return np.unpackbits(
            random_uint64(keys[:, None], counters).view(np.uint8), axis=1, count=width
        ).view(bool)
    flags = np.empty((len(keys), width), bool)
    step = max(1, _CACHE_BLOCK_WORDS // len(counters))
    for first in range(0, len(keys), step):
        words = random_uint64(keys[first : first + step, None], counters)
        np.less(
            words.view(np.uint16)[:, :width],
            round(chance * 2**16),
            out=flags[first : first + step],
        )
    return flags


def random_subsets(keys: np.ndarray, sizes: np.ndarray, n_chosen: int) -> np.ndarray:
    """For each key, an ascending uniform choice of distinct numbers below its size (Floyd's algorithm)."""
    chosen = np.empty((n_chosen, len(keys)), np.int64)
    for step, words in enumerate(random_uint64(keys, np.arange(n_chosen)[:, None])):
        top = sizes - n_chosen + step
        pick = (words >> 1).view(np.int64) % (top + 1)
        chosen[step] = np.where((chosen[:step] == pick).any(axis=0), top, pick)
    return np.sort(chosen.T, axis=1)
