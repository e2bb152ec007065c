"""Deterministic dropout masks, seeded by node id and independent of partitioning."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from hopweave.functions.randomness import bernoulli_mask, random_uint64
from hopweave.model.block import Block

_INPUT_SITE, _ATTENTION_SITE = 0, 1


@dataclass(frozen=True)
class DropoutRates:
    """Dropout probabilities for hidden states, all layer inputs, and attention weights."""

    hidden: float = 0.0
    feature: float = 0.0
    attention: float = 0.0


class Mask(NamedTuple):
    """A boolean keep mask and its keep probability."""

    flags: np.ndarray
    chance: float

    def factors(self, rows: slice = slice(None)) -> np.ndarray:
        return self.flags[rows] * np.float32(1 / self.chance)


@dataclass(frozen=True)
class DropoutMasks:
    """Dropout masks for the mini-batch identified by ``key``, with nodes in local id order."""

    rates: DropoutRates
    key: tuple[int, ...]
    node_ids: np.ndarray

    def for_inputs(self, layer: int, n_nodes: int, width: int) -> Mask | None:
        """Return a layer's input mask, which combines hidden and feature dropout."""
        keep_prob = (1 - self.rates.feature) * (1 - self.rates.hidden if layer else 1)
        if keep_prob == 1:
            return None
        return Mask(
            bernoulli_mask(
                self._node_keys(layer, _INPUT_SITE, n_nodes), width, keep_prob
            ),
            keep_prob,
        )

    def for_attention(
        self, layer: int, block: Block, n_heads: int
    ) -> np.ndarray | float:
        """Return dropout scale factors for a block's attention weights, with shape heads x edges."""
        keep_prob = 1 - self.rates.attention
        if keep_prob == 1:
            return 1.0
        node_keys = self._node_keys(layer, _ATTENTION_SITE, len(block.degrees))
        edge_keys = random_uint64(
            node_keys[block.dst], np.arange(len(block.dst)) - block.starts[block.dst]
        )
        return Mask(
            bernoulli_mask(edge_keys, n_heads, keep_prob).T, keep_prob
        ).factors()

    def _node_keys(self, layer: int, site: int, n_nodes: int) -> np.ndarray:
        seed = np.random.SeedSequence([*self.key, layer, site]).generate_state(
            1, np.uint64
        )
        return random_uint64(seed, self.node_ids[:n_nodes])
