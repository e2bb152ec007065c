"""Single-machine reference implementation of the graph and network. Shares no code with the library."""

from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow.parquet as pq

TENSORS = ("a_dst", "a_src", "bias", "w_dst", "w_res", "w_src")


@dataclass
class LocalGraph:
    nodes: dict[int, dict]
    sources: dict[int, list[int]]

    @classmethod
    def read(cls, data_dir):
        nodes = {
            row["node_id"]: row
            for row in pq.read_table(f"{data_dir}/graph_nodes.parquet").to_pylist()
            if len(row["feat"] or []) == 32
            and np.isfinite(np.array(row["feat"], float)).all()
        }
        edges = pq.read_table(f"{data_dir}/graph_edges.parquet").to_pydict()
        return cls.of(nodes, zip(edges["src_node_id"], edges["dst_node_id"]))

    @classmethod
    def of(cls, nodes, edges):
        sources = {node: [node] for node in nodes}
        for src, dst in edges:
            if src != dst and src in nodes and dst in nodes:
                sources[dst].append(src)
        return cls(
            nodes, {node: sorted(neighbors) for node, neighbors in sources.items()}
        )

    def members(self, split):
        rows = self.nodes.items()
        return sorted(
            node
            for node, row in rows
            if row[f"{split}_mask"] and row["label"] in range(12)
        )

    def batches(self, size=1024):
        seeds = self.members("train")
        return [seeds[start : start + size] for start in range(0, len(seeds), size)]

    def states(self, layers, sources_by_layer=None):
        """Return each destination node's final-layer output before activation, shaped (heads, width)."""
        inputs = {
            node: np.array(row["feat"], float) for node, row in self.nodes.items()
        }
        for layer, sources in zip(
            layers, sources_by_layer or [self.sources] * len(layers)
        ):
            outputs = _apply_layer(layer, inputs, sources)
            inputs = {node: elu(output).ravel() for node, output in outputs.items()}
        return outputs

    def log_probs(self, layers, sources_by_layer=None):
        log_probs_by_node = {}
        for node, output in self.states(layers, sources_by_layer).items():
            logits = output.mean(axis=0) - output.mean(axis=0).real.max()
            log_probs_by_node[node] = logits - np.log(np.exp(logits).sum())
        return log_probs_by_node

    def loss(self, layers, seeds, sources_by_layer=None):
        log_probs = self.log_probs(layers, sources_by_layer)
        return -np.mean([log_probs[seed][self.nodes[seed]["label"]] for seed in seeds])

    def n_correct(self, layers, split):
        log_probs = self.log_probs(layers)
        return sum(
            log_probs[node].argmax() == self.nodes[node]["label"]
            for node in self.members(split)
        )

    def slope(self, layers, direction, seeds, sources_by_layer=None):
        """Return the complex-step derivative of the loss along a flat direction, to machine precision."""
        perturbed_layers = unflatten(flatten(layers) + 1e-30j * direction, layers)
        return self.loss(perturbed_layers, seeds, sources_by_layer).imag / 1e-30

    def assert_gradient(self, layers, gradient, seeds, sources_by_layer=None):
        """Check a flattened gradient along one random direction per tensor."""
        rng, start = np.random.default_rng(0), 0
        for size in (layer[name].size for layer in layers for name in TENSORS):
            direction = np.zeros(len(gradient))
            direction[start : start + size] = rng.normal(size=size)
            expected = self.slope(layers, direction, seeds, sources_by_layer)
            np.testing.assert_allclose(
                np.dot(gradient, direction), expected, rtol=1e-9, atol=1e-10
            )
            start += size
        assert start == len(gradient)

    def assert_draw(self, node, sample, fan_out):
        """Check that a sample of in-edge sources is sorted, correctly sized and drawn without replacement."""
        assert list(sample) == sorted(sample)
        assert len(sample) == min(fan_out, len(self.sources[node]))
        assert not Counter(sample) - Counter(self.sources[node])

    def assert_fair(self, samples, predicate):
        """Check that ``(node, sample)`` pairs include edges matching ``predicate`` at the expected rate."""
        observed = expected = 0
        for node, sample in samples:
            observed += sum(predicate(src, node) for src in sample)
            expected += len(sample) * np.mean(
                [predicate(src, node) for src in self.sources[node]]
            )
        assert abs(observed - expected) <= 5 * expected**0.5 + 5


def elu(values):
    return np.where(
        values.real > 0, values, np.exp(np.where(values.real > 0, 0, values)) - 1
    )


def read_layers(path, model):
    layers = defaultdict(dict)
    for row in pq.read_table(path, filters=[("model", "=", model)]).to_pylist():
        layers[row["layer"]][row["tensor"]] = np.reshape(row["weights"], row["shape"])
    return [layers[index] for index in range(len(layers))]


def read_dataset_layers(data_dir, model):
    return read_layers(f"{data_dir}/model_weights.parquet", model)


def flatten(layers):
    return np.concatenate([layer[name].ravel() for layer in layers for name in TENSORS])


def unflatten(values, template):
    chunks = iter(
        np.split(
            values,
            np.cumsum([layer[name].size for layer in template for name in TENSORS]),
        )
    )
    return [
        {name: next(chunks).reshape(layer[name].shape) for name in TENSORS}
        for layer in template
    ]


def group_sources(edges):
    sources = defaultdict(list)
    for src, dst in edges:
        sources[dst].append(src)
    return dict(sources)


def _apply_layer(layer, inputs, sources):
    shape = layer["bias"].shape
    projections = {
        node: (vector @ layer["w_src"]).reshape(shape)
        for node, vector in inputs.items()
    }
    outputs = {}
    for node, neighbors in sources.items():
        src_projections = np.array([projections[src] for src in neighbors])
        dst_scores = (
            (inputs[node] @ layer["w_dst"]).reshape(shape) * layer["a_dst"]
        ).sum(axis=1)
        raw_scores = (src_projections * layer["a_src"]).sum(axis=2) + dst_scores
        scores = np.where(raw_scores.real > 0, raw_scores, 0.2 * raw_scores)
        weights = np.exp(scores - scores.real.max(axis=0))
        message = (src_projections * (weights / weights.sum(axis=0))[:, :, None]).sum(
            axis=0
        )
        outputs[node] = (
            message + (inputs[node] @ layer["w_res"]).reshape(shape) + layer["bias"]
        )
    return outputs
