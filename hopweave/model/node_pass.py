"""Node-level operations of the attention layers: projections, activations, loss and their gradients."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from hopweave.columns import NO_LABEL
from hopweave.model.block import Pooled
from hopweave.model.dropout import DropoutMasks, Mask
from hopweave.model.network import Architecture, Layer, LayerShape, Network

# Element-wise operations run in chunks of this many elements so the data stays in the CPU cache.
_CACHE_BLOCK_ELEMENTS = 1 << 15


class ForwardPass:
    """Runs the forward pass for a set of nodes.

    For each layer, ``signal`` builds the messages to send along the edges and ``receive`` consumes
    the aggregated result. Only destination nodes, which are the leading rows, continue to the next layer.
    """

    def __init__(
        self,
        network: Network,
        features: np.ndarray,
        dropout: DropoutMasks | None = None,
    ):
        self.network = network
        self.dropout = dropout
        self.inputs: list[np.ndarray] = []
        self.masks: list[Mask | None] = []
        self.pooled: list[Pooled] = []
        self._enter(
            features.astype(
                network.values.dtype, copy=bool(dropout and dropout.rates.feature)
            )
        )

    def signal(self, index: int, with_inputs: bool = True) -> np.ndarray:
        """Build a layer's outgoing messages. The inputs can be omitted if the block reads them directly."""
        layer = self.network.layers[index]
        inputs = self.inputs[index]
        shape = self.network.architecture.shapes[index]
        projected = inputs @ message_matrix(layer, shape)
        return (
            np.hstack([projected, inputs])
            if shape.pools_inputs and with_inputs
            else projected
        )

    def receive(self, pooled: Pooled, residual: np.ndarray | None = None) -> None:
        """Compute the layer's outputs. A layer that pools projections needs no inputs if ``residual`` is given."""
        layer = self.network.layers[len(self.pooled)]
        self_inputs = self.inputs[-1][: len(pooled.values)]
        shape = self.network.architecture.shapes[len(self.pooled)]
        self.pooled.append(pooled)
        if _should_copy_inputs(shape):
            # Fuse the message, residual and bias into one matmul per head.
            matrix = np.vstack([layer.w_src, layer.w_res, layer.bias.ravel()])
            outputs = _per_head_matmul(
                _concat_self_inputs(pooled, self_inputs), _split_heads(layer, matrix)
            ).reshape(len(self_inputs), -1)
        else:
            messages = (
                _per_head_matmul(pooled.values, _split_heads(layer, layer.w_src))
                if shape.pools_inputs
                else pooled.values
            )
            outputs = self_inputs @ layer.w_res if residual is None else residual.copy()
            outputs += messages.reshape(len(self_inputs), -1)
            outputs += layer.bias.ravel()
        if len(self.pooled) < len(self.network.layers):
            self._enter(_elu(outputs))
        else:
            self._outputs = outputs

    def messages(self) -> np.ndarray:
        """Return the last layer's attention-weighted projections, shaped nodes x heads x width."""
        layer = self.network.layers[-1]
        values = self.pooled[-1].values
        shape = self.network.architecture.shapes[-1]
        return (
            _per_head_matmul(values, _split_heads(layer, layer.w_src))
            if shape.pools_inputs
            else values
        )

    def states(self) -> np.ndarray:
        """Return the last layer's outputs as hidden states, with heads concatenated and ELU applied."""
        return _elu(self._outputs.copy())

    def scores(self) -> np.ndarray:
        """Return the class logits: the last layer's outputs averaged over the heads."""
        shape = self.network.architecture.shapes[-1]
        return self._outputs.reshape(-1, shape.n_heads, shape.width).mean(axis=1)

    def log_probs(self) -> np.ndarray:
        logits = self.scores()
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def _enter(self, inputs: np.ndarray) -> None:
        mask = (
            self.dropout.for_inputs(len(self.inputs), *inputs.shape)
            if self.dropout
            else None
        )
        if mask:
            for rows in _iter_row_chunks(inputs):
                inputs[rows] *= mask.factors(rows)
        self.inputs.append(inputs)
        self.masks.append(mask)


class BackwardPass:
    """Backpropagates the summed negative log-likelihood of a completed forward pass.

    For each layer in reverse order, ``reply`` builds the messages from destinations back to sources and
    ``receive`` consumes the gradient of the forward messages. Nodes with ``NO_LABEL`` add no loss.
    ``grad_x`` and ``_by_x`` denote the gradient of the loss with respect to ``x``.
    """

    def __init__(self, forward: ForwardPass, labels: np.ndarray):
        self.forward = forward
        self.gradient = forward.network.with_values(
            np.zeros_like(forward.network.values)
        )
        self.index = len(forward.network.layers) - 1
        log_probs = forward.log_probs()
        labelled = np.flatnonzero(labels != NO_LABEL)
        self.n_labelled = len(labelled)
        self.loss_sum = -float(log_probs[labelled, labels[labelled]].sum())
        self.n_correct = int((forward.scores().argmax(axis=1) == labels).sum())
        grad_logits = np.exp(log_probs) * (labels != NO_LABEL)[:, None]
        grad_logits[labelled, labels[labelled]] -= 1
        n_heads = forward.network.architecture.shapes[-1].n_heads
        self._by_output = np.tile(grad_logits / n_heads, n_heads)

    def reply(self) -> np.ndarray:
        return np.dstack(self.reply_halves())

    def reply_halves(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the three softmax statistics and the gradient as separate arrays, for task-local edges."""
        layer = self.forward.network.layers[self.index]
        pooled = self.forward.pooled[self.index]
        gradient = self._by_output.reshape(-1, *layer.bias.shape)
        if self.forward.network.architecture.shapes[self.index].pools_inputs:
            gradient = _per_head_matmul(
                gradient, _split_heads(layer, layer.w_src).swapaxes(1, 2)
            )
        grad_dot_pooled = np.einsum("nhd,nhd->nh", gradient, pooled.values)
        return np.dstack([pooled.peak, pooled.mass, grad_dot_pooled]), gradient

    def receive(self, grad_messages: np.ndarray) -> None:
        n_heads = self.forward.network.architecture.shapes[self.index].n_heads
        self.receive_halves(
            grad_messages[:, : 2 * n_heads], grad_messages[:, 2 * n_heads :].copy()
        )

    def receive_halves(
        self, grad_terms: np.ndarray, grad_values: np.ndarray | None
    ) -> None:
        """Backpropagate one layer from its attention term and value gradients. May overwrite ``grad_values``."""
        layer = self.forward.network.layers[self.index]
        gradient = self.gradient.layers[self.index]
        inputs = self.forward.inputs[self.index]
        grad_output = self._by_output
        shape = self.forward.network.architecture.shapes[self.index]
        n_dst, n_heads = len(grad_output), shape.n_heads
        matrix = message_matrix(layer, shape)
        grad_projected = (
            grad_terms if shape.pools_inputs else np.hstack([grad_terms, grad_values])
        )
        grad_matrix = inputs.T @ grad_projected

        grad_src, grad_dst, grad_value_weights = np.split(
            grad_matrix, [n_heads, 2 * n_heads], axis=1
        )
        gradient.w_src[:], gradient.a_src[:] = _term_gradients(
            layer.w_src, layer.a_src, grad_src
        )
        gradient.w_dst[:], gradient.a_dst[:] = _term_gradients(
            layer.w_dst, layer.a_dst, grad_dst
        )
        if _should_copy_inputs(shape):
            grad_stacked = _per_head_matmul_gradient(
                layer,
                _concat_self_inputs(self.forward.pooled[self.index], inputs[:n_dst]),
                grad_output,
            )
            grad_value_weights, gradient.w_res[:], gradient.bias.flat = np.split(
                grad_stacked, [len(matrix), -1]
            )
        else:
            gradient.w_res[:], gradient.bias.flat = inputs[
                :n_dst
            ].T @ grad_output, grad_output.sum(axis=0)
            if shape.pools_inputs:
                grad_value_weights = _per_head_matmul_gradient(
                    layer, self.forward.pooled[self.index].values, grad_output
                )
        gradient.w_src[:] += grad_value_weights

        if self.index:
            grad_input = (
                _add_product(grad_values, grad_terms, matrix.T)
                if shape.pools_inputs
                else grad_projected @ matrix.T
            )
            grad_input[:n_dst] += grad_output @ layer.w_res.T
            self._by_output = _activation_backward(
                grad_input, inputs, self.forward.masks[self.index]
            )
        self.index -= 1


def needs_terms_only(architecture: Architecture, index: int) -> bool:
    """Return whether a layer's value vectors are the raw features, which need no gradient."""
    return index == 0 and architecture.shapes[0].pools_inputs


def term_matrix(layer: Layer) -> np.ndarray:
    """Return the matrix that maps a layer's inputs directly to its source and destination attention terms."""
    pairs = (layer.w_src, layer.a_src), (layer.w_dst, layer.a_dst)
    return np.hstack(
        [np.einsum("hfd,hd->fh", _split_heads(layer, w), a) for w, a in pairs]
    )


def message_matrix(layer: Layer, shape: LayerShape) -> np.ndarray:
    """Return the attention term matrix, with the projection weights appended unless the layer pools inputs."""
    terms = term_matrix(layer)
    return terms if shape.pools_inputs else np.hstack([terms, layer.w_src])


def first_message_gradient(network: Network, grad_matrix: np.ndarray) -> Network:
    """Backpropagate the gradient of the first layer's ``message_matrix`` to the network weights."""
    network_gradient = network.with_values(np.zeros_like(network.values))
    layer = network.layers[0]
    gradient = network_gradient.layers[0]
    grad_src, grad_dst, grad_value_weights = np.split(
        grad_matrix, [layer.shape.n_heads, 2 * layer.shape.n_heads], axis=1
    )
    gradient.w_src[:], gradient.a_src[:] = _term_gradients(
        layer.w_src, layer.a_src, grad_src
    )
    gradient.w_dst[:], gradient.a_dst[:] = _term_gradients(
        layer.w_dst, layer.a_dst, grad_dst
    )
    if not layer.shape.pools_inputs:
        gradient.w_src[:] += grad_value_weights
    return network_gradient


def _term_gradients(
    w: np.ndarray, a: np.ndarray, grad_term_matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    grad_w = (grad_term_matrix[:, :, None] * a).reshape(w.shape)
    return grad_w, np.einsum(
        "fhd,fh->hd", w.reshape(len(w), *a.shape), grad_term_matrix
    )


def _split_heads(layer: Layer, matrix: np.ndarray) -> np.ndarray:
    """View rows x (heads * width) as heads x rows x width."""
    return matrix.reshape(len(matrix), *layer.bias.shape).swapaxes(0, 1)


def _per_head_matmul(vectors: np.ndarray, matrices: np.ndarray) -> np.ndarray:
    """Multiply nodes x heads x a vectors by each head's own a x b matrix."""
    result = np.empty((*vectors.shape[:2], matrices.shape[2]), vectors.dtype)
    np.matmul(vectors.swapaxes(0, 1), matrices, out=result.swapaxes(0, 1))
    return result


def _per_head_matmul_gradient(
    layer: Layer, vectors: np.ndarray, grad_output: np.ndarray
) -> np.ndarray:
    """Return the gradient with respect to the matrices in ``_per_head_matmul``, with heads concatenated."""
    return np.hstack(vectors.transpose(1, 2, 0) @ _split_heads(layer, grad_output))


def _add_product(out: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add ``left @ right`` to ``out`` in place, without materialising the full product."""
    right = np.ascontiguousarray(right)
    for rows in _iter_row_chunks(out):
        out[rows] += left[rows] @ right
    return out


def _should_copy_inputs(shape: LayerShape) -> bool:
    """Return whether to use ``_concat_self_inputs``. Only inputs narrower than a head are cheap to copy per head."""
    return shape.n_inputs < shape.width


def _concat_self_inputs(pooled: Pooled, self_inputs: np.ndarray) -> np.ndarray:
    """Concatenate the pooled inputs, the node's own inputs and a 1 for the bias, per node and head."""
    n_nodes, n_heads, width = pooled.values.shape
    result = np.empty((n_nodes, n_heads, 2 * width + 1), self_inputs.dtype)
    result[:, :, :width], result[:, :, width:-1], result[:, :, -1] = (
        pooled.values,
        self_inputs[:, None],
        1,
    )
    return result


def _iter_row_chunks(matrix: np.ndarray) -> Iterator[slice]:
    chunk_rows = max(1, _CACHE_BLOCK_ELEMENTS // matrix.shape[1])
    return (
        slice(start, start + chunk_rows) for start in range(0, len(matrix), chunk_rows)
    )


def _iter_negative_parts(matrix: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each ``_iter_row_chunks`` slice with its ``minimum(x, 0)``, in a reused buffer the caller may overwrite."""
    zeros = buffer = None
    for rows in _iter_row_chunks(matrix):
        chunk = matrix[rows]
        if zeros is None:
            # NumPy vectorises the minimum of two arrays, but not that of an array and a scalar.
            zeros = np.zeros_like(chunk)
            buffer = np.empty_like(chunk)
        yield rows, np.minimum(chunk, zeros[: len(chunk)], out=buffer[: len(chunk)])


def _elu(outputs: np.ndarray) -> np.ndarray:
    """Apply the exponential linear unit (ELU) in place."""
    for rows, negative_part in _iter_negative_parts(outputs):
        np.exp(negative_part, out=negative_part)
        negative_part -= 1
        np.maximum(outputs[rows], negative_part, out=outputs[rows])
    return outputs


def _activation_backward(
    gradient: np.ndarray, activations: np.ndarray, mask: Mask | None
) -> np.ndarray:
    """Backpropagate through dropout and ELU in place, recovering their derivatives from the activations."""
    for rows, derivatives in _iter_negative_parts(activations):
        derivatives += mask.factors(rows) if mask else 1
        gradient[rows] *= derivatives
    return gradient
