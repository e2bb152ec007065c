"""Full-graph forward and backward propagation, without neighbour sampling.

Each layer is one message exchange over the graph's tiles. The gradient takes one more pass over the
in-edges per layer and, after the first layer, one over the out-edges. Each pass writes its new per-node
columns once. Tasks recompute the hidden states from them, which is much cheaper than storing the far
wider states. Scoring has no backward pass, so it keeps a layer's vectors only until the next layer's
are written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hopweave.functions.matrices import from_lists, from_packed, to_lists, to_packed
from hopweave.model.block import Pooled, sum_runs
from hopweave.model.network import Network
from hopweave.model.node_pass import (
    BackwardPass,
    ForwardPass,
    first_message_gradient,
    needs_terms_only,
)
from hopweave.operators.graph import training_label
from hopweave.operators.node_files import NodeFiles
from hopweave.operators.parameters import (
    VECTOR_SCHEMA,
    BroadcastNetwork,
    sum_vectors,
    make_vector_row,
)
from hopweave.operators.tiles import EdgeStep, NodeStep, Tile, Tiles
from hopweave.sources.storage import checkpoint, scratch_folder, session_folder


@dataclass(frozen=True)
class Readout:
    """The last layer's output columns, defined by a schema and a function that computes them.

    ``wide`` columns are larger than the data they are computed from, so they are not checkpointed.
    """

    schema: str
    columns: Callable[[ForwardPass], dict[str, pa.Array]]
    wide: bool = False


PREDICTIONS = Readout(
    "log_probs array<double>, pred int",
    lambda forward: {
        "log_probs": to_lists(forward.log_probs().astype(np.float64)),
        "pred": pa.array(forward.scores().argmax(axis=1), pa.int32()),
    },
)
STATES = Readout(
    "state array<double>",
    lambda forward: {"state": to_lists(np.asarray(forward.states(), np.float64))},
    wide=True,
)
MESSAGES = Readout(
    "messages array<array<double>>",
    lambda forward: {"messages": to_lists(np.asarray(forward.messages(), np.float64))},
    wide=True,
)


@dataclass(frozen=True)
class LossGradient:
    """The mean negative log-likelihood of the training nodes and its gradient with respect to the weights."""

    n_nodes: int
    n_correct: int
    loss: float
    gradient: Network


@dataclass(frozen=True)
class TrainingInputs:
    """Node features and training labels, written once and reused across gradient computations."""

    files: NodeFiles
    feature_type: type

    @classmethod
    def write(
        cls, tiles: Tiles, nodes: DataFrame, n_classes: int, folder: str
    ) -> TrainingInputs:
        def pack(rows: pa.Table) -> pa.Table:
            return rows.drop_columns("features").append_column(
                "features", to_packed(from_lists(rows["features"]))
            )

        dtypes = {"array<float>": np.float32, "array<double>": np.float64}
        labelled = nodes.selectExpr(
            "node_id", "features", f"{training_label(n_classes)} AS label"
        )
        return cls(
            NodeFiles.write(labelled, tiles.n_tiles, folder, pack),
            dtypes[dict(nodes.dtypes)["features"]],
        )


@dataclass(frozen=True)
class _ScoringLayer:
    """Runs one layer inside a task, storing all the per-node data needed to complete its forward pass."""

    shared: BroadcastNetwork
    index: int

    def begun(self, nodes: pa.Table, inputs: np.ndarray) -> pa.Table:
        """Append the signals and, unless they contain the inputs, either the inputs or the residuals.

        The inputs are used when they are float32 and smaller than the residuals.
        """
        forward = ForwardPass(self._network(), inputs)
        (layer,) = forward.network.layers
        nodes = nodes.append_column("signal", to_packed(forward.signal(0)))
        if layer.shape.pools_inputs:
            return nodes
        if inputs.dtype == np.float32 and inputs[0].nbytes < layer.w_res[0].nbytes:
            return nodes.append_column("features", to_packed(inputs))
        return nodes.append_column(
            "_residual", to_packed(forward.inputs[0] @ layer.w_res)
        )

    def finished(
        self, files: NodeFiles, results: pa.Table
    ) -> tuple[pa.Table, ForwardPass]:
        """Return the stored rows and the completed forward pass for the nodes in an exchange's ``results``."""
        rows = files.rows(results["node_id"].to_numpy())
        dtype = self.shared.dtype
        n_heads = self.shared.architecture.shapes[self.index].n_heads
        residual = None
        if "_residual" in rows.column_names:
            inputs = np.empty((len(rows), 0))
            residual = from_packed(rows["_residual"], dtype)
        elif "features" in rows.column_names:
            inputs = from_packed(rows["features"], np.float32)
        else:
            inputs = from_packed(rows["signal"], dtype)[:, 2 * n_heads :]
        forward = ForwardPass(self._network(), inputs)
        forward.receive(
            Pooled.from_rows(
                from_packed(results[f"pooled_{self.index}"], dtype), n_heads
            ),
            residual,
        )
        return rows, forward

    def _network(self) -> Network:
        return self.shared.get().slice(self.index, self.index + 1)


@dataclass(frozen=True)
class _ForwardRecomputer:
    """Recomputes the nodes' forward and backward passes inside a task, up to the last completed exchange."""

    shared: BroadcastNetwork
    inputs: TrainingInputs
    stored: tuple[NodeFiles, ...] = ()

    def after(self, files: NodeFiles) -> _ForwardRecomputer:
        return replace(self, stored=(*self.stored, files))

    def forward_step(self) -> EdgeStep:
        """Build the edge step that pools the most recently stored signals."""
        return _forward_step(self.shared, len(self.stored) - 1, self.stored[-1])

    def completed(self, rows: pa.Table) -> pa.Table:
        """Enrich ``rows`` with all stored columns for their nodes."""
        tables = [
            *(
                files.rows(rows["node_id"].to_numpy())
                for files in (self.inputs.files, *self.stored)
            ),
            rows,
        ]
        return pa.table(
            {name: table[name] for table in tables for name in table.column_names}
        )

    def with_signal(self, rows: pa.Table) -> pa.Table:
        forward = self.forward(self.completed(rows))
        return rows.append_column(
            "signal", to_packed(forward.signal(len(forward.pooled)))
        )

    def with_reply(self, rows: pa.Table) -> pa.Table:
        backward = self.backward(self.completed(rows))
        n_heads = self.shared.architecture.shapes[backward.index].n_heads
        signals = self.stored[backward.index].vectors(
            rows["node_id"].to_numpy(), "signal", self.shared.dtype
        )
        replies = np.hstack(
            [signals[:, n_heads : 2 * n_heads], backward.reply().reshape(len(rows), -1)]
        )
        return rows.append_column("reply", to_packed(replies))

    def forward(self, rows: pa.Table) -> ForwardPass:
        forward = ForwardPass(
            self.shared.get(), from_packed(rows["features"], self.inputs.feature_type)
        )
        for index, shape in enumerate(self.shared.architecture.shapes):
            if f"pooled_{index}" in rows.column_names:
                pooled = from_packed(rows[f"pooled_{index}"], self.shared.dtype)
                forward.receive(Pooled.from_rows(pooled, shape.n_heads))
        return forward

    def backward(self, rows: pa.Table) -> BackwardPass:
        backward = BackwardPass(self.forward(rows), rows["label"].to_numpy())
        while f"gradient_{backward.index}" in rows.column_names:
            backward.receive(
                from_packed(rows[f"gradient_{backward.index}"], self.shared.dtype)
            )
        return backward


def propagate(
    tiles: Tiles | Sequence[Tiles],
    nodes: DataFrame,
    network: Network,
    readout: Readout,
    folder: str | None = None,
) -> DataFrame:
    """Apply the network to the nodes' ``features`` and replace that column with the readout's columns.

    All other columns pass through. Given a sequence of tiles, each layer uses its own edges, whose
    endpoints must be destinations of the previous layer; the last layer's destinations are returned.
    If given, ``folder`` holds the last layer's vectors and must exist for as long as the result is used.
    """
    spark = nodes.sparkSession
    if folder is None and not readout.wide:
        with scratch_folder(spark, "vectors") as scratch:
            return checkpoint(propagate(tiles, nodes, network, readout, scratch))
    folder = folder or session_folder(spark, "vectors")
    tilings = [tiles] * len(network.layers) if isinstance(tiles, Tiles) else tiles
    last_layer = _ScoringLayer(
        BroadcastNetwork(spark, network), len(network.layers) - 1
    )
    files = _store_layer_inputs(tilings, nodes, last_layer, folder)
    schema = nodes.drop("features").schema.toNullable()

    def apply_readout(_: int, results: pa.Table) -> pa.Table:
        rows, forward = last_layer.finished(files, results)
        return pa.table(
            {name: rows[name] for name in schema.names} | readout.columns(forward)
        )

    step = _forward_step(last_layer.shared, last_layer.index, files)
    return tilings[-1].exchange(
        step, NodeStep(f"{schema.toDDL()}, {readout.schema}", apply_readout), folder
    )


def loss_gradient(
    tiles: Tiles, inputs: TrainingInputs, network: Network
) -> LossGradient | None:
    """Compute the full-batch loss and gradient, or return ``None`` if there are no training nodes."""
    spark = tiles.edges.sparkSession
    with BroadcastNetwork(spark, network) as broadcast_network, scratch_folder(
        spark, "vectors"
    ) as folder:
        recomputer = _store_layer_signals(
            tiles, _ForwardRecomputer(broadcast_network, inputs), folder
        )
        edges, step = tiles, recomputer.forward_step()
        for index in reversed(range(1, len(network.layers))):
            recomputer = recomputer.after(
                edges.exchange_to_files(step, recomputer.with_reply, folder)
            )
            dst_grad_files = tiles.exchange_to_files(
                _dst_gradient_step(recomputer, index), lambda rows: rows, folder
            )
            edges, step = tiles.reversed, _src_gradient_step(
                recomputer, index, dst_grad_files
            )
        recomputer = recomputer.after(
            edges.exchange_to_files(step, lambda rows: rows, folder)
        )
        sums = sum_vectors(
            _compute_tile_gradients(tiles, recomputer),
            tiles.n_tiles,
            len(network.values) + 3,
            np.float64,
        )
    n_nodes, n_correct, loss_sum = sums[-3:].tolist()
    if not n_nodes:
        return None
    gradient = network.with_values(sums[:-3] / n_nodes)
    return LossGradient(int(n_nodes), int(n_correct), loss_sum / n_nodes, gradient)


def _store_layer_inputs(
    tilings: Sequence[Tiles], nodes: DataFrame, layer: _ScoringLayer, folder: str
) -> NodeFiles:
    """Write a layer's inputs by running the preceding layers, then clean up their intermediate files."""
    passthrough_cols = nodes.drop("features").columns

    def prepare_from_features(rows: pa.Table) -> pa.Table:
        return layer.begun(rows.select(passthrough_cols), from_lists(rows["features"]))

    if not layer.index:
        return NodeFiles.write(nodes, tilings[0].n_tiles, folder, prepare_from_features)
    prev_layer = replace(layer, index=layer.index - 1)
    with scratch_folder(nodes.sparkSession, "vectors") as scratch:
        prev_files = _store_layer_inputs(tilings, nodes, prev_layer, scratch)

        def prepare_from_states(results: pa.Table) -> pa.Table:
            rows, forward = prev_layer.finished(prev_files, results)
            return layer.begun(rows.select(passthrough_cols), forward.states())

        step = _forward_step(prev_layer.shared, prev_layer.index, prev_files)
        return tilings[prev_layer.index].exchange_to_files(
            step, prepare_from_states, folder
        )


def _store_layer_signals(
    tiles: Tiles, recomputer: _ForwardRecomputer, folder: str
) -> _ForwardRecomputer:
    """Write every layer's signals, which requires running the exchanges of all layers but the last."""
    with_signal = recomputer.with_signal

    def compute_first_signals(rows: pa.Table) -> pa.Table:
        return with_signal(rows.select(["node_id"]))

    recomputer = recomputer.after(
        recomputer.inputs.files.derived(
            tiles.edges.sparkSession, folder, compute_first_signals
        )
    )
    for _ in recomputer.shared.architecture.shapes[:-1]:
        recomputer = recomputer.after(
            tiles.exchange_to_files(
                recomputer.forward_step(), recomputer.with_signal, folder
            )
        )
    return recomputer


def _forward_step(
    broadcast_network: BroadcastNetwork, index: int, files: NodeFiles
) -> EdgeStep:
    """Build the edge step that pools a layer's stored signals."""
    architecture = broadcast_network.architecture
    dtype = broadcast_network.dtype
    shape = architecture.shapes[index]

    def attend(strip: Tile) -> np.ndarray:
        signals = files.vectors(strip.node_ids, "signal", dtype)
        return strip.block.attend(shape, architecture.negative_slope, signals).to_rows()

    def merge(rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return Pooled.from_rows(rows, shape.n_heads).merge(starts).to_rows()

    return EdgeStep(f"pooled_{index}", dtype, shape.signal_width, attend, merge)


def _dst_gradient_step(recomputer: _ForwardRecomputer, index: int) -> EdgeStep:
    """Build the edge step that computes the gradient of the destination attention terms.

    It uses each node's own backward message (``reply``) and the signals of its sources.
    """
    architecture = recomputer.shared.architecture
    dtype = recomputer.shared.dtype
    shape = architecture.shapes[index]
    slope = architecture.negative_slope

    def compute_dst_gradient(strip: Tile) -> np.ndarray:
        signals = recomputer.stored[index].vectors(strip.node_ids, "signal", dtype)
        replies = recomputer.stored[-1].vectors(strip.destinations, "reply", dtype)[
            :, shape.n_heads :
        ]
        terms_grad = strip.block.attend_backward(
            shape, slope, signals, replies, terms_only=True
        )
        return terms_grad[: len(replies), shape.n_heads :]

    return EdgeStep(
        "by_dst_terms", dtype, shape.signal_width, compute_dst_gradient, sum_runs
    )


def _src_gradient_step(
    recomputer: _ForwardRecomputer, index: int, dst_grad_files: NodeFiles
) -> EdgeStep:
    """Build the edge step that computes the full signal gradient from the backward messages on out-edges."""
    architecture = recomputer.shared.architecture
    dtype = recomputer.shared.dtype
    shape = architecture.shapes[index]
    slope = architecture.negative_slope
    n_heads = shape.n_heads

    def compute_signal_gradient(strip: Tile) -> np.ndarray:
        block = strip.block
        signals = recomputer.stored[index].vectors(strip.destinations, "signal", dtype)
        dst_terms, replies = np.split(
            recomputer.stored[-1].vectors(strip.node_ids, "reply", dtype),
            [n_heads],
            axis=1,
        )
        gradient = block.source_gradient(shape, slope, signals, dst_terms, replies)
        if strip.is_home:
            gradient[:, n_heads : 2 * n_heads] = dst_grad_files.vectors(
                strip.destinations, "by_dst_terms", dtype
            )
        return gradient

    reply_width = n_heads * (
        4 + (shape.n_inputs if shape.pools_inputs else shape.width)
    )
    return EdgeStep(
        f"gradient_{index}", dtype, reply_width, compute_signal_gradient, sum_runs
    )


def _compute_tile_gradients(tiles: Tiles, recomputer: _ForwardRecomputer) -> DataFrame:
    """Compute each tile's partial weight gradient and sum the results within each task.

    Each vector ends with the training node count, the correct prediction count and the loss sum.
    Backpropagation stops at the first layer, so an edge's contribution to its endpoints' signal gradients
    is accumulated directly into the weight gradient and never has to be sent to those nodes.
    """
    architecture = recomputer.shared.architecture
    dtype = recomputer.shared.dtype
    inputs = recomputer.inputs
    shape = architecture.shapes[0]
    slope = architecture.negative_slope
    terms_only = needs_terms_only(architecture, 0)

    def compute_partial_gradient(tile: Tile, strips: Iterator[Tile]) -> pa.Table:
        backward = recomputer.backward(
            recomputer.completed(pa.table({"node_id": tile.destinations}))
        )
        replies, weight_grad = backward.reply(), 0.0
        for strip in strips:
            strip_replies, replies = np.split(replies, [len(strip.destinations)])
            signals = recomputer.stored[0].vectors(strip.node_ids, "signal", dtype)
            if shape.pools_inputs:
                features = signals[:, 2 * shape.n_heads :]
            else:
                features = inputs.files.vectors(
                    strip.node_ids, "features", inputs.feature_type
                )
            weight_grad += features.T @ strip.block.attend_backward(
                shape, slope, signals, strip_replies, terms_only=terms_only
            )
        sums = np.append(
            first_message_gradient(backward.forward.network, weight_grad).values,
            np.zeros(3),
        )
        if tile.is_home:
            backward.receive(
                np.zeros((len(tile.destinations), weight_grad.shape[1]), dtype)
            )
            sums += np.append(
                backward.gradient.values,
                [backward.n_labelled, backward.n_correct, backward.loss_sum],
            )
        return make_vector_row(tile.number, sums)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := list(filter(len, batches)):
            total = sum(
                from_packed(batch["vector"], np.float64).sum(axis=0)
                for batch in non_empty_batches
            )
            yield from make_vector_row(
                non_empty_batches[0]["number"][0].as_py(), total
            ).to_batches()

    partial_grads = tiles.reduce(
        compute_partial_gradient,
        VECTOR_SCHEMA,
        dtype,
        shape.signal_width + shape.n_inputs,
    )
    return partial_grads.mapInArrow(sum_partition, VECTOR_SCHEMA)
