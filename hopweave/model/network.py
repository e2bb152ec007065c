"""The parameters of a multi-head graph attention network (Velickovic et al., ICLR 2018)."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Approximate cost of gathering and pooling one edge's inputs for one head, measured in node projections.
_PROJECTIONS_PER_POOLED_EDGE = 16


class LayerShape(NamedTuple):
    """The dimensions of one layer. ``width`` is the number of outputs per head."""

    n_inputs: int
    n_heads: int
    width: int

    @property
    def n_outputs(self) -> int:
        return self.n_heads * self.width

    @property
    def pools_inputs(self) -> bool:
        """Whether neighbours are averaged before the projection instead of after it.

        Both orders give the same result, so the narrower vector is sent to reduce data transfer.
        """
        return self.n_inputs < self.n_outputs

    @property
    def signal_width(self) -> int:
        """The length of the message vector that a node sends along its outgoing edges."""
        return 2 * self.n_heads + (
            self.n_inputs if self.pools_inputs else self.n_outputs
        )

    def for_block(
        self, n_sources: int, n_destinations: int, n_edges: int
    ) -> LayerShape:
        """Return this shape, forcing input pooling if that is cheaper for a task-local block of edges.

        A sampled block has many more sources than destinations, and pooling first projects only the destinations.
        """
        pooling_cost = (
            2 * n_destinations * self.n_outputs
            + _PROJECTIONS_PER_POOLED_EDGE * n_edges * self.n_heads
        )
        return (
            _PoolingShape(*self) if pooling_cost < n_sources * self.n_outputs else self
        )

    def tensor_shape(self, name: str) -> tuple[int, int]:
        if name.startswith("w_"):
            return self.n_inputs, self.n_outputs
        return self.n_heads, self.width


class _PoolingShape(LayerShape):
    """A layer shape that always pools inputs before projecting, regardless of their width."""

    pools_inputs = True


class Layer(NamedTuple):
    """One layer's tensors, ordered as in the flat parameter vector.

    The ``w_`` matrices are inputs x (heads * width), with heads concatenated. The rest are heads x width.
    """

    a_dst: np.ndarray
    a_src: np.ndarray
    bias: np.ndarray
    w_dst: np.ndarray
    w_res: np.ndarray
    w_src: np.ndarray

    @property
    def shape(self) -> LayerShape:
        return LayerShape(len(self.w_src), *self.bias.shape)


@dataclass(frozen=True)
class Architecture:
    """A stack of layers without its parameter values."""

    shapes: tuple[LayerShape, ...]
    negative_slope: float = 0.2

    def __post_init__(self) -> None:
        if not self.shapes or min(min(shape) for shape in self.shapes) < 1:
            raise ValueError(
                f"a network needs layers of positive sizes, not {self.shapes}"
            )
        for index, (current_shape, next_shape) in enumerate(
            zip(self.shapes, self.shapes[1:])
        ):
            if current_shape.n_outputs != next_shape.n_inputs:
                raise ValueError(
                    f"layer {index} gives {current_shape.n_outputs} values "
                    f"but layer {index + 1} takes {next_shape.n_inputs}"
                )

    @classmethod
    def stack(
        cls,
        n_inputs: int,
        n_heads: int,
        widths: Sequence[int],
        negative_slope: float = 0.2,
    ) -> Architecture:
        """Build layers with the same head count, each taking the previous layer's concatenated heads as input."""
        input_sizes = [n_inputs, *(n_heads * width for width in widths)]
        shapes = (
            LayerShape(size, n_heads, width) for size, width in zip(input_sizes, widths)
        )
        return cls(tuple(shapes), negative_slope)

    @property
    def n_inputs(self) -> int:
        return self.shapes[0].n_inputs

    @property
    def n_classes(self) -> int:
        return self.shapes[-1].width

    @property
    def n_parameters(self) -> int:
        return sum(math.prod(shape) for _, _, shape in self.tensors())

    def tensors(self) -> Iterator[tuple[int, str, tuple[int, int]]]:
        """Yield each tensor's layer index, name and shape, in the order of the flat parameter vector."""
        for index, shape in enumerate(self.shapes):
            for name in Layer._fields:
                yield index, name, shape.tensor_shape(name)

    def require_inputs(self, feature_width: int) -> None:
        if self.n_inputs != feature_width:
            raise ValueError(
                f"the model takes {self.n_inputs} features but the nodes have {feature_width}"
            )


class Network:
    """An architecture and its flat parameter vector. ``layers`` holds per-tensor views into the vector.

    Gradients have the same layout as the weights, so they are also stored as a ``Network``.
    """

    def __init__(self, architecture: Architecture, values: np.ndarray):
        if values.shape != (architecture.n_parameters,):
            raise ValueError(
                f"expected {architecture.n_parameters} values, not {values.shape}"
            )
        self.architecture = architecture
        self.values = values
        views: list[list[np.ndarray]] = [[] for _ in architecture.shapes]
        start = 0
        for index, _, shape in architecture.tensors():
            stop = start + math.prod(shape)
            views[index].append(values[start:stop].reshape(shape))
            start = stop
        self.layers = [Layer(*tensors) for tensors in views]

    @classmethod
    def random(cls, architecture: Architecture, seed: int) -> Network:
        """Initialise a float32 network with Glorot-normal weights (ReLU gain) and zero biases."""
        rng = np.random.default_rng(seed)
        tensors = []
        for _, name, (rows, columns) in architecture.tensors():
            fan_in = rows * columns if name.startswith("a_") else rows
            std = 0 if name == "bias" else 2 / math.sqrt(fan_in + columns)
            tensors.append(rng.normal(0, std, rows * columns))
        return cls(architecture, np.concatenate(tensors).astype(np.float32))

    def with_values(self, values: np.ndarray) -> Network:
        return Network(self.architecture, values)

    def astype(self, dtype: type) -> Network:
        """Return a copy cast to ``dtype``, which sets the precision of all computations that use it."""
        return self.with_values(self.values.astype(dtype))

    def slice(self, start: int, stop: int) -> Network:
        """Return layers ``start`` to ``stop - 1`` as a new network."""
        shapes = self.architecture.shapes[start:stop]
        tensors = [tensor for layer in self.layers[start:stop] for tensor in layer]
        architecture = Architecture(shapes, self.architecture.negative_slope)
        return Network(architecture, np.concatenate(tensors, axis=None))

    def fingerprint(self) -> str:
        """Return a short hash of the architecture and weights."""
        content = repr(self.architecture).encode() + self.values.tobytes()
        return hashlib.sha256(content).hexdigest()[:16]
