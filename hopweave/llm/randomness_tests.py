"""Statistical tests that distinguish random tokens from words, names and identifiers.

A token's encoding is the smallest known alphabet that contains all its characters. Four statistics
measure how far it is from a uniform, independent sample of that alphabet:

* chi-squared uniformity over individual characters,
* chi-squared uniformity over two pooled cells: characters common in text, and all others,
* the number of runs of digits, uppercase, lowercase and symbols, or of vowels and consonants,
* the serial correlation between the alphabet indices of adjacent characters.

Passing these tests proves little for a short token, since ordinary text passes too. Each test
therefore also reports the shift expected for ordinary text of that length, and the token's
``evidence`` is the z-score against the null hypothesis that it is ordinary text.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

from hopweave.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums

# Critical z-score: a random token fails a given test with a probability of about 0.001.
_REJECTION_SCORE = 3.3

# The most frequent letters and digits in ordinary text.
_COMMON_CHARS = "adehilnorstADEHILNORST012"

# Approximate serial correlation of non-random tokens, in which similar characters tend to cluster.
_NONRANDOM_CORRELATION = 0.1

# Per-token z-scores under the randomness hypothesis, and their expected values for non-random tokens.
type Scores = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Encoding:
    """An alphabet split into character classes, with baseline statistics for non-random tokens.

    ``coincidence`` is the probability that two characters of a non-random token are equal,
    ``commonness`` that a character is a common one, and ``switching`` that adjacent characters belong
    to different classes. All three are conservatively biased towards random, giving fewer discoveries.
    """

    name: str
    classes: tuple[str, ...]
    coincidence: float
    commonness: float
    switching: float

    @property
    def alphabet(self) -> str:
        return "".join(self.classes)


_VOWELS = "aeiou"
_CONSONANTS = "bcdfghjklmnpqrstvwxyz"

# Ordered by alphabet size. Ordinary numbers look random too, so decimal tokens never gain evidence.
ENCODINGS = (
    Encoding("decimal", ("01234", "56789"), 0.1, 0.3, 0.5),
    Encoding("hex", (digits, "abcdef"), 0.1, 0.5, 0.25),
    Encoding("upper hex", (digits, "ABCDEF"), 0.1, 0.5, 0.25),
    Encoding("lower letters", (_VOWELS, _CONSONANTS), 0.06, 0.6, 0.5),
    Encoding("upper letters", (_VOWELS.upper(), _CONSONANTS.upper()), 0.06, 0.6, 0.5),
    Encoding("base32", (ascii_uppercase, "234567"), 0.06, 0.6, 0.1),
    Encoding("lower base36", (digits, ascii_lowercase), 0.06, 0.6, 0.15),
    Encoding("upper base36", (digits, ascii_uppercase), 0.06, 0.6, 0.15),
    Encoding("letters", (ascii_uppercase, ascii_lowercase), 0.045, 0.65, 0.35),
    Encoding("base62", (digits, ascii_uppercase, ascii_lowercase), 0.045, 0.65, 0.35),
    Encoding(
        "base64", (ascii_uppercase, ascii_lowercase, digits, "+/"), 0.045, 0.65, 0.35
    ),
    Encoding(
        "base64url", (ascii_uppercase, ascii_lowercase, digits, "-_"), 0.045, 0.65, 0.35
    ),
)

# Maps each byte to a bitmask of the encodings whose alphabet contains it.
_ENCODING_BITS = np.array(
    [
        sum(
            (chr(byte) in encoding.alphabet) << i
            for i, encoding in enumerate(ENCODINGS)
        )
        for byte in range(256)
    ]
)


def score_tokens(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's index in ``ENCODINGS`` (-1 if none matches) and its evidence of randomness.

    Tokens must be at least two bytes long. The evidence is 0 if a token has no encoding or fails any test.
    """
    lengths = ends - starts
    bitmasks = np.bitwise_and.reduceat(
        _ENCODING_BITS[data[concat_ranges(starts, lengths)]],
        lengths_to_offsets(lengths)[:-1],
    )
    encoding_ids = np.where(
        bitmasks > 0, np.bitwise_count((bitmasks & -bitmasks) - 1).astype(np.int64), -1
    )
    evidence = np.zeros(len(starts))
    for encoding_id in np.unique(encoding_ids[encoding_ids >= 0]):
        in_encoding = encoding_ids == encoding_id
        characters = data[concat_ranges(starts[in_encoding], lengths[in_encoding])]
        scores, shifts = run_test_battery(
            ENCODINGS[encoding_id], characters, lengths[in_encoding]
        )
        # Stouffer's method, with each test weighted by its power at the token's length.
        weight_norm = np.linalg.norm(shifts, axis=0)
        combined = ((shifts - scores) * shifts).sum(axis=0) / np.maximum(
            weight_norm, 1e-6
        )
        evidence[in_encoding] = np.where(
            (np.abs(scores) < _REJECTION_SCORE).all(axis=0), combined.clip(0), 0
        )
    return encoding_ids, evidence


def run_test_battery(
    encoding: Encoding, characters: np.ndarray, lengths: np.ndarray
) -> Scores:
    """Run all tests on tokens of one encoding and return the scores and shifts, one row per test."""
    byte_to_index = np.zeros(256, np.int64)
    byte_to_index[list(encoding.alphabet.encode())] = np.arange(len(encoding.alphabet))
    values = byte_to_index[characters]
    bounds = lengths_to_offsets(lengths)
    results = [
        test(encoding, values, bounds)
        for test in (
            _uniformity_test,
            _pooled_uniformity_test,
            _runs_test,
            _serial_correlation_test,
        )
    ]
    scores, shifts = np.array(results).swapaxes(0, 1)
    return scores, shifts


def _uniformity_test(
    encoding: Encoding, values: np.ndarray, bounds: np.ndarray
) -> Scores:
    """Run Pearson's chi-squared test. Cell counts are too small for the usual distribution, but the
    equivalent number of equal pairs is approximately Poisson, so its square root is near normal.
    """
    alphabet_size = len(encoding.alphabet)
    lengths = np.diff(bounds)
    cells = np.repeat(np.arange(len(lengths)) * alphabet_size, lengths) + values
    observed = np.bincount(cells, minlength=len(lengths) * alphabet_size).reshape(
        -1, alphabet_size
    )
    chi_squared = (observed**2).sum(axis=1) * alphabet_size / lengths - lengths
    n_equal_pairs = lengths * ((chi_squared + lengths) / alphabet_size - 1) / 2
    n_pairs = lengths * (lengths - 1) / 2

    def to_z_score(n_equal: np.ndarray) -> np.ndarray:
        return 2 * (np.sqrt(n_equal + 3 / 8) - np.sqrt(n_pairs / alphabet_size + 3 / 8))

    return to_z_score(n_equal_pairs), to_z_score(n_pairs * encoding.coincidence)


def _pooled_uniformity_test(
    encoding: Encoding, values: np.ndarray, bounds: np.ndarray
) -> Scores:
    """Test the proportion of common characters with the variance-stabilised signed root of chi-squared (1 df)."""
    is_common = np.array(
        [character in _COMMON_CHARS for character in encoding.alphabet]
    )
    lengths = np.diff(bounds)
    proportions = segment_sums(is_common[values], bounds) / lengths
    return _proportion_scores(
        proportions, is_common.mean(), encoding.commonness, lengths
    )


def _runs_test(encoding: Encoding, values: np.ndarray, bounds: np.ndarray) -> Scores:
    """Test the number of character-class runs, measured as the transition rate between adjacent characters."""
    class_sizes = np.array([len(chars) for chars in encoding.classes])
    class_ids = np.repeat(np.arange(len(class_sizes)), class_sizes)[values]
    is_transition = np.diff(class_ids, prepend=0) != 0
    is_transition[bounds[:-1]] = False
    n_adjacent_pairs = np.diff(bounds) - 1

    class_probs = class_sizes / class_sizes.sum()
    same_class_prob = (class_probs**2).sum()
    # Consecutive transitions share a character, which inflates the variance if class sizes differ.
    variance_inflation = 1 + 2 * ((class_probs**3).sum() - same_class_prob**2) / (
        same_class_prob * (1 - same_class_prob)
    )
    transition_rates = segment_sums(is_transition, bounds) / n_adjacent_pairs
    return _proportion_scores(
        transition_rates,
        1 - same_class_prob,
        encoding.switching,
        n_adjacent_pairs / variance_inflation,
    )


def _serial_correlation_test(
    encoding: Encoding, values: np.ndarray, bounds: np.ndarray
) -> Scores:
    """Test the lag-1 autocorrelation, standardised by the alphabet's mean and variance."""
    alphabet_size = len(encoding.alphabet)
    centred = 2 * values - (alphabet_size - 1)
    products = centred * np.roll(centred, 1)
    products[bounds[:-1]] = 0
    sqrt_n = np.sqrt(np.diff(bounds) - 1)
    is_nonuniform = encoding.coincidence * alphabet_size > 1
    return (
        segment_sums(products, bounds) * 3 / (alphabet_size**2 - 1) / sqrt_n,
        is_nonuniform * _NONRANDOM_CORRELATION * sqrt_n,
    )


def _proportion_scores(
    observed: np.ndarray,
    random_prob: float,
    nonrandom_prob: float,
    n_trials: np.ndarray,
) -> Scores:
    """Convert proportions to z-scores with the arcsine square root transform, whose result is
    approximately normal with a variance that depends only on the number of trials."""
    scale = 2 * np.sqrt(n_trials)
    baseline = np.arcsin(np.sqrt(random_prob))
    return scale * (np.arcsin(np.sqrt(observed)) - baseline), scale * (
        np.arcsin(np.sqrt(nonrandom_prob)) - baseline
    )
