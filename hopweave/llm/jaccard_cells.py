"""Candidate filtering and verification for one tile pair within a cell of the grouped prefix join.

Sets are encoded as bitsets over the shingles that occur in the tiles, so an intersection size is a
popcount.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from hopweave.llm.arrays import flatten_lists
from hopweave.operators.components import min_connected_node

# Number of 64-bit words of bitset intersections to hold in memory at once.
_CHUNK_WORDS = 1 << 20


def min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum number of shared shingles a set of each size needs to meet the threshold."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def filter_groups(groups: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the groups with a candidate pair in this cell, either with another group or among their own members."""
    pair_mask = _tile_pair_mask(groups)
    np.fill_diagonal(pair_mask, groups["n_members"].to_numpy() > 1)
    pair_mask = _filter_candidate_pairs(groups, pair_mask, threshold)
    return groups.select(["cell", "group_id", "own"]).filter(pair_mask.any(axis=0))


def verify_members(members: pa.Table, threshold: Fraction) -> pa.Table:
    """Expand candidate group pairs into member pairs and keep those that meet the Jaccard threshold."""
    _, first_indices, group_indices = np.unique(
        members["group_id"].to_numpy(), return_index=True, return_inverse=True
    )
    all_pairs = np.tri(len(first_indices), dtype=bool)
    candidate_mask = _filter_candidate_pairs(
        members.select(["n_shingles", "prefix", "own"]).take(first_indices),
        all_pairs,
        threshold,
    )
    left, right = np.nonzero(
        candidate_mask[np.ix_(group_indices, group_indices)] & _tile_pair_mask(members)
    )

    overlaps = np.zeros(len(left), np.int64)
    for chunk, intersections in _iter_intersections(
        _to_bitsets(*flatten_lists(members["shared"])), left, right
    ):
        overlaps[chunk] = np.bitwise_count(intersections).sum(axis=1)
    sizes = members["n_shingles"].to_numpy()
    is_match = _meets_threshold(overlaps, sizes[left], sizes[right], threshold)
    left, right = left[is_match], right[is_match]

    n_links = np.zeros(len(members), np.int64)
    np.add.at(
        n_links,
        np.append(left, right),
        members["n_documents"].to_numpy()[np.append(right, left)],
    )
    profiles = members["profile"].to_numpy()
    representatives = profiles[min_connected_node(left, right, len(members))]
    has_links = n_links > 0
    return pa.table(
        {
            "profile": profiles[has_links],
            "partner": representatives[has_links],
            "n_links": n_links[has_links],
        }
    )


def _tile_pair_mask(rows: pa.Table) -> np.ndarray:
    """Return a mask selecting each row pair once, within a single tile or across the two tiles."""
    tiles = rows["tile"].to_numpy()
    return (
        np.tri(len(rows), k=-1, dtype=bool)
        if rows["diagonal"][0].as_py()
        else tiles[:, None] > tiles
    )


def _filter_candidate_pairs(
    groups: pa.Table, pair_mask: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a symmetric mask of the group pairs in ``pair_mask`` that may match and belong to this cell.

    The overlap of two sets is at most their prefix overlap plus the length of the longer suffix. Each
    pair is assigned to the cell of its smallest common prefix shingle, so it is verified exactly once.
    """
    sizes = groups["n_shingles"].to_numpy()
    left_indices, right_indices = np.nonzero(
        pair_mask
        & _meets_threshold(
            np.minimum(sizes[:, None], sizes), sizes[:, None], sizes, threshold
        )
    )
    prefixes, lengths = flatten_lists(groups["prefix"])
    cell_shingles = np.unique(flatten_lists(groups["own"])[0])
    bitsets = _to_bitsets(
        np.append(prefixes, cell_shingles), np.append(lengths, len(cell_shingles))
    )
    suffix_lengths = min_overlap(sizes, threshold) - 1

    candidate_mask = np.zeros_like(pair_mask)
    for chunk, intersections in _iter_intersections(
        bitsets, left_indices, right_indices
    ):
        left = left_indices[chunk]
        right = right_indices[chunk]
        max_overlaps = np.bitwise_count(intersections).sum(
            axis=1, dtype=np.int64
        ) + np.maximum(suffix_lengths[left], suffix_lengths[right])
        word_indices = (intersections != 0).argmax(axis=1)
        first_words = intersections[np.arange(len(intersections)), word_indices]
        belongs_to_cell = first_words & -first_words & bitsets[-1, word_indices] != 0
        candidate_mask[left, right] = belongs_to_cell & _meets_threshold(
            max_overlaps, sizes[left], sizes[right], threshold
        )
    return candidate_mask | candidate_mask.T


def _meets_threshold(
    overlaps: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    return (
        overlaps * threshold.denominator
        >= (left_sizes + right_sizes - overlaps) * threshold.numerator
    )


def _to_bitsets(shingles: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Encode each set as a bitset row, with shingles in ascending order from the least significant bit."""
    unique_shingles, bit_indices = np.unique(shingles, return_inverse=True)
    width = len(unique_shingles) // 64 + 1
    bitsets = np.zeros(len(lengths) * width, np.uint64)
    word_indices = np.repeat(np.arange(len(lengths)) * width, lengths) + (
        bit_indices >> 6
    )
    np.add.at(bitsets, word_indices, np.uint64(1) << (bit_indices & 63).view(np.uint64))
    return bitsets.reshape(-1, width)


def _iter_intersections(
    bitsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    chunk_size = max(_CHUNK_WORDS // bitsets.shape[1], 1)
    for start in range(0, len(left), chunk_size):
        chunk = slice(start, start + chunk_size)
        yield chunk, bitsets[left[chunk]] & bitsets[right[chunk]]
