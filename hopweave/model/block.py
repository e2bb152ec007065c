"""The message-passing step of an attention layer, over the bounded set of edges in one task.

A node's *signal* is the message it sends along its out-edges: a source term per head, a destination
term per head, then its value vector. A destination's *reply* is its backward-pass message: per head,
the softmax's max score and denominator, the dot product of its pooled vector with that vector's
gradient, and then the gradient itself. Per-edge arrays have shape heads x edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from hopweave.functions.matrices import prepare_for_gather, put_rows, take_rows
from hopweave.model.network import LayerShape

# Gather this many elements at a time so the vectors fit in the CPU cache.
_GATHER_SIZE = 1 << 17


class Pooled(NamedTuple):
    """Attention-weighted values and the softmax normaliser, per destination and head.

    The normaliser is stored as the max score, ``peak``, and the sum of ``exp(score - peak)``, ``mass``.
    Combining them into a single log-sum-exp would lose precision when scores reach the thousands.
    """

    values: np.ndarray
    peak: np.ndarray
    mass: np.ndarray

    @classmethod
    def from_rows(cls, rows: np.ndarray, n_heads: int) -> Pooled:
        max_score, sum_exp, values = np.split(rows, [n_heads, 2 * n_heads], axis=1)
        return cls(values.reshape(len(rows), n_heads, -1), max_score, sum_exp)

    def to_rows(self) -> np.ndarray:
        return np.hstack(
            [self.peak, self.mass, self.values.reshape(len(self.values), -1)]
        )

    def merge(self, starts: np.ndarray) -> Pooled:
        """Merge the row segments beginning at ``starts``. Each row is a partial aggregate of a node's edges."""
        sizes = np.diff(starts, append=len(self.values))
        max_score = np.maximum.reduceat(self.peak, starts)
        partial_sums = self.mass * np.exp(
            self.peak - np.repeat(max_score, sizes, axis=0)
        )
        sum_exp = np.add.reduceat(partial_sums, starts)
        weights = partial_sums / np.repeat(sum_exp, sizes, axis=0)
        return Pooled(
            _weighted_sums(sizes, np.arange(len(weights)), weights.T, self.values),
            max_score,
            sum_exp,
        )


class Attention(NamedTuple):
    """Per head: each edge's unnormalised weight and LeakyReLU slope, and each destination's normaliser."""

    weights: np.ndarray
    slopes: np.ndarray
    peak: np.ndarray
    mass: np.ndarray


class Block:
    """Edges with local node ids, sorted by destination. Destination nodes are a prefix of the source nodes.

    Destination ``i`` has ``degrees[i]`` edges, at least one. ``copies`` is each edge's multiplicity.
    """

    def __init__(
        self, src: np.ndarray, degrees: np.ndarray, copies: np.ndarray | float = 1.0
    ):
        self.src = src.astype(np.intp)
        self.dst = np.repeat(np.arange(len(degrees)), degrees)
        self.degrees = degrees
        self.starts = np.cumsum(degrees) - degrees
        self.copies = copies

    def attention(
        self, shape: LayerShape, negative_slope: float, signal: np.ndarray
    ) -> Attention:
        """Compute the softmax weights and normaliser over each destination's edges."""
        scores, slopes = self._scores(shape, negative_slope, signal)
        max_score = np.maximum.reduceat(scores, self.starts, axis=1)
        weights = np.exp(scores - max_score.take(self.dst, axis=1)) * self.copies
        sum_exp = np.add.reduceat(weights, self.starts, axis=1)
        return Attention(weights, slopes, max_score, sum_exp)

    def attend(
        self,
        shape: LayerShape,
        negative_slope: float,
        signal: np.ndarray,
        dropout_scale: np.ndarray | float = 1.0,
        inputs: np.ndarray | None = None,
        cached_attention: Attention | None = None,
    ) -> Pooled:
        """Compute the attention-weighted average of source values for each destination.

        ``dropout_scale`` holds the attention dropout factor per head and edge. If the layer's ``inputs``
        are given, the signal need not contain a copy of them. Pass ``cached_attention`` to avoid recomputing it.
        """
        weights, _, max_score, sum_exp = cached_attention or self.attention(
            shape, negative_slope, signal
        )
        attention = weights * dropout_scale / sum_exp.take(self.dst, axis=1)
        values = _weighted_sums(
            self.degrees, self.src, attention, _values(shape, signal, inputs)
        )
        return Pooled(values, max_score.T, sum_exp.T)

    def attend_backward(
        self,
        shape: LayerShape,
        negative_slope: float,
        signal: np.ndarray,
        reply: np.ndarray,
        dropout_scale: np.ndarray | float = 1.0,
        terms_only: bool = False,
    ) -> np.ndarray:
        """Return this block's contribution to the gradient of each node's signal, or only of its attention terms."""
        reply_parts = np.split(
            reply.reshape(len(reply), shape.n_heads, -1), [3], axis=2
        )
        term_grad, value_grad = self.gradient_halves(
            shape, negative_slope, signal, *reply_parts, dropout_scale, terms_only
        )
        return term_grad if terms_only else np.hstack([term_grad, value_grad])

    def gradient_halves(
        self,
        shape: LayerShape,
        negative_slope: float,
        signal: np.ndarray,
        softmax_stats: np.ndarray,
        pooled_grad: np.ndarray,
        dropout_scale: np.ndarray | float = 1.0,
        terms_only: bool = False,
        inputs: np.ndarray | None = None,
        cached_attention: Attention | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Like ``attend_backward``, but take a split reply and return the term and value gradients separately.

        A block that contains all edges of its destinations can reuse ``cached_attention`` from its forward pass.
        """
        max_score, sum_exp, pooled_dot = softmax_stats.T
        if cached_attention:
            weights = cached_attention.weights
            slopes = cached_attention.slopes
        else:
            scores, slopes = self._scores(shape, negative_slope, signal)
            weights = np.exp(scores - max_score.take(self.dst, axis=1)) * self.copies
        attention = weights / sum_exp.take(self.dst, axis=1)
        dots = _edge_dot_products(
            self.degrees, self.src, pooled_grad, _values(shape, signal, inputs)
        )
        score_grad = attention * (
            dots * dropout_scale - pooled_dot.take(self.dst, axis=1)
        )
        # Score gradients sum to zero per destination, so its term matters only where an edge's slope
        # differs from the max score's. Using relative slopes avoids cancellation error in a zero gradient.
        relative_slopes = slopes - np.array([negative_slope, 1.0], signal.dtype).take(
            max_score > 0
        ).take(self.dst, axis=1)
        term_sums = np.zeros((2, shape.n_heads, len(signal)), signal.dtype)
        for head, head_grad in enumerate(score_grad):
            term_sums[0, head] = np.bincount(
                self.src, head_grad * slopes[head], len(signal)
            )
            term_sums[1, head, : len(self.degrees)] = np.bincount(
                self.dst, head_grad * relative_slopes[head]
            )
        term_grad = term_sums.reshape(-1, len(signal)).T.copy()
        if terms_only:
            return term_grad, None
        order = np.argsort(self.src)
        out_degrees = np.bincount(self.src, minlength=len(signal))
        weights = (attention * dropout_scale).take(order, axis=1)
        aggregate = _sums_over_heads if shape.pools_inputs else _weighted_sums
        value_grad = aggregate(out_degrees, self.dst[order], weights, pooled_grad)
        return term_grad, value_grad.reshape(len(signal), -1)

    def source_gradient(
        self,
        shape: LayerShape,
        negative_slope: float,
        signal: np.ndarray,
        dst_terms: np.ndarray,
        reply: np.ndarray,
    ) -> np.ndarray:
        """Like ``attend_backward``, but for reversed edges: return the source-side gradient of the block's own nodes.

        ``signal`` is required only for those nodes. The gradient of their destination terms is left at zero.
        """
        n_heads = shape.n_heads
        reply = reply.reshape(len(reply), n_heads, -1)
        max_score, sum_exp, pooled_dot = reply[:, :, :3].T.take(self.src, axis=2)
        pooled_grad = np.ascontiguousarray(reply[:, :, 3:])
        raw_scores = signal[:, :n_heads].T.take(self.dst, axis=1) + dst_terms.T.take(
            self.src, axis=1
        )
        slopes = np.array([negative_slope, 1.0], raw_scores.dtype).take(raw_scores > 0)
        attention = np.exp(raw_scores * slopes - max_score) * self.copies / sum_exp
        node_values = np.broadcast_to(
            _values(shape, signal), (len(signal), *pooled_grad.shape[1:])
        )
        score_grad = attention * (
            _edge_dot_products(self.degrees, self.src, node_values, pooled_grad)
            - pooled_dot
        )
        src_term_grad = np.add.reduceat(score_grad * slopes, self.starts, axis=1).T
        term_grad = np.hstack([src_term_grad, np.zeros_like(src_term_grad)])
        value_grad = _weighted_sums(self.degrees, self.src, attention, pooled_grad)
        value_grad = (
            value_grad.sum(axis=1)
            if shape.pools_inputs
            else value_grad.reshape(len(signal), -1)
        )
        return np.hstack([term_grad, value_grad])

    def _scores(
        self, shape: LayerShape, negative_slope: float, signal: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each edge's score after LeakyReLU, and the slope that was applied."""
        src_terms, dst_terms = np.split(
            np.ascontiguousarray(signal[:, : 2 * shape.n_heads].T), 2
        )
        raw_scores = src_terms.take(self.src, axis=1) + dst_terms.take(self.dst, axis=1)
        slopes = np.array([negative_slope, 1.0], raw_scores.dtype).take(raw_scores > 0)
        return raw_scores * slopes, slopes


def assign_local_ids(
    existing_ids: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``existing_ids`` followed by the sorted new ids, and each id's index in that array."""
    unique_ids, inverse = np.unique(
        np.concatenate([existing_ids, ids]), return_inverse=True
    )
    is_new = np.ones(len(unique_ids), bool)
    is_new[inverse[: len(existing_ids)]] = False
    local_ids = np.cumsum(is_new, dtype=np.int32) + (len(existing_ids) - 1)
    local_ids[inverse[: len(existing_ids)]] = np.arange(len(existing_ids))
    return (
        np.concatenate([existing_ids, unique_ids[is_new]]),
        local_ids[inverse[len(existing_ids) :]],
    )


def sum_runs(rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum the row segments beginning at ``starts``; much faster than ``np.add.reduceat``."""
    sizes = np.diff(starts, append=len(rows))
    ones = np.ones((1, len(rows)), rows.dtype)
    return _weighted_sums(sizes, np.arange(len(rows)), ones, rows[:, None])[:, 0]


def _values(
    shape: LayerShape, signal: np.ndarray, inputs: np.ndarray | None = None
) -> np.ndarray:
    """Return a signal's value vectors: nodes x heads x width, or nodes x 1 x inputs if shared across heads."""
    if shape.pools_inputs and inputs is not None:
        return inputs[:, None]
    n_groups = 1 if shape.pools_inputs else shape.n_heads
    return signal[:, 2 * shape.n_heads :].reshape(len(signal), n_groups, -1)


def _iter_degree_buckets(
    degrees: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of equal-degree nodes and their edge indices (nodes x degree) for dense matrix products."""
    starts = np.cumsum(degrees) - degrees
    order = np.argsort(degrees, kind="stable")
    for nodes in np.split(order, np.flatnonzero(np.diff(degrees[order])) + 1):
        degree = int(degrees[nodes[0]])
        if degree:
            batch_size = max(1, _GATHER_SIZE // (degree * width))
            for offset in range(0, len(nodes), batch_size):
                batch = nodes[offset : offset + batch_size]
                yield batch, starts[batch, None] + np.arange(degree)


def _weighted_sums(
    degrees: np.ndarray, neighbor: np.ndarray, weights: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Compute the edge-weighted sum of neighbour values for each node and head."""
    n_heads, (_, n_groups, width) = len(weights), values.shape
    values = prepare_for_gather(values)
    weights = np.ascontiguousarray(weights.T)
    sums = np.zeros((len(degrees), n_heads, width), values.dtype)
    for nodes, edges in _iter_degree_buckets(degrees, n_groups * width):
        left = weights.take(edges, axis=0).swapaxes(1, 2)
        left = left.reshape(len(nodes), n_groups, n_heads // n_groups, -1)
        right = take_rows(values, neighbor[edges]).swapaxes(1, 2)
        sums[nodes] = (left @ right).reshape(-1, n_heads, width)
    return sums


def _sums_over_heads(
    degrees: np.ndarray, neighbor: np.ndarray, weights: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Compute ``_weighted_sums`` reduced over heads in one pass, treating each (edge, head) pair as an edge."""
    n_heads = len(weights)
    rows = (neighbor[:, None] * n_heads + np.arange(n_heads)).ravel()
    return _weighted_sums(
        degrees * n_heads,
        rows,
        weights.T.reshape(1, -1),
        values.reshape(-1, 1, values.shape[2]),
    )


def _edge_dot_products(
    degrees: np.ndarray,
    neighbor: np.ndarray,
    node_vectors: np.ndarray,
    values: np.ndarray,
) -> np.ndarray:
    """Compute the dot product of the node's vector and its neighbour's value for each head and edge."""
    n_heads, (_, n_groups, width) = node_vectors.shape[1], values.shape
    values = prepare_for_gather(values)
    dots = np.empty((len(neighbor), n_heads), values.dtype)
    for nodes, edges in _iter_degree_buckets(degrees, n_groups * width):
        left = take_rows(values, neighbor[edges]).swapaxes(1, 2)
        right = (
            node_vectors[nodes].reshape(len(nodes), n_groups, -1, width).swapaxes(2, 3)
        )
        put_rows(dots, edges, (left @ right).swapaxes(1, 2).reshape(-1, n_heads))
    return dots.T
