"""Inspect, export or run a fixed network over one epoch of sampled training batches."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hopweave.functions.matrices import to_lists
from hopweave.limits import ceil_div
from hopweave.model.dropout import DropoutRates
from hopweave.model.network import Network
from hopweave.operators.graph import Graph
from hopweave.operators.minibatches import BatchSampler, PartLayout
from hopweave.operators.neighborhoods import gather_features
from hopweave.operators.ordering import batch_length_sql
from hopweave.operators.parameters import BroadcastNetwork
from hopweave.operators.parts import Part, map_parts
from hopweave.operators.sampling import collect_blocks
from hopweave.operators.shards import pack_batches
from hopweave.sources.storage import checkpoint
from hopweave.sources.tables import read_table, write_table

# Number of consecutive batches per exported file and folder.
_MAX_BATCHES_PER_FILE = 16
_BATCHES_PER_FOLDER = 4096


class SampledEpoch:
    """Training nodes batched by ascending id, with the same neighbor samples that training uses."""

    def __init__(
        self,
        graph: Graph,
        batch_size: int = 1024,
        fan_outs: Sequence[int] = (10, 25),
        seed: int = 42,
        epoch: int = 1,
    ):
        self._graph, self._epoch = graph, epoch
        self._batches = BatchSampler(graph, batch_size, fan_outs, seed)

    def blocks(self) -> DataFrame:
        """Return one row per batch and layer, with the sampled edges as aligned ``src_ids`` and ``dst_ids``."""
        sampler = self._batches
        layout = PartLayout.ids_only(sampler.batch_size, sampler.fan_outs)
        blocks = collect_blocks(sampler.draws(sampler.turns(self._epoch), layout))
        n_seeds_expr = (
            f"{batch_length_sql(sampler.n_seeds, sampler.batch_size)} AS n_seeds"
        )
        return blocks.selectExpr(
            "batch_id", "layer", n_seeds_expr, "n_dst", "src_ids", "dst_ids"
        )

    def forward(self, network: Network) -> DataFrame:
        """Return each seed's ``log_probs`` without dropout, and its sampled neighbors in the last two layers.

        ``sources`` holds its sample in the last layer and ``own_sources`` its sample in the previous
        layer. ``hop_sources`` holds the previous layer's sample for each entry of ``sources``.
        """
        if len(network.layers) < 2:
            raise ValueError("two hops of draws need a network of at least two layers")
        broadcast_network = BroadcastNetwork(
            self._graph.spark, network.astype(np.float64)
        )

        def score_seeds(part: Part) -> pa.Table:
            n_seeds = len(part.labels)
            sources = part.sources(-1)
            prev_sources = part.sources(-2)
            return pa.table(
                {
                    "node_id": part.node_ids[:n_seeds],
                    "batch_id": np.full(n_seeds, part.batch_id),
                    "sources": sources,
                    "own_sources": prev_sources[:n_seeds],
                    "hop_sources": pa.ListArray.from_arrays(
                        sources.offsets, prev_sources.take(part.blocks[-1].src)
                    ),
                    "log_probs": to_lists(
                        part.forward(broadcast_network.get()).log_probs()
                    ),
                }
            )

        schema = (
            "node_id bigint, batch_id bigint, sources array<bigint>, own_sources array<bigint>, "
            "hop_sources array<array<bigint>>, log_probs array<double>"
        )
        steps, layout = self._division(network)
        parts = self._batches.parts(self._batches.draws(steps, layout), steps, layout)
        return map_parts(parts, self._graph.feature_width, score_seeds, schema)

    def gradients(self, network: Network) -> DataFrame:
        """Return each batch's mean ``loss`` over its seeds, without dropout, and the flattened ``gradient``.

        ``blocks`` holds the per-layer ``src_ids`` and ``dst_ids`` of the single sample used to compute both.
        """
        broadcast_network = BroadcastNetwork(
            self._graph.spark, network.astype(np.float64)
        )

        def compute_sums(part: Part) -> pa.Table:
            result = part.backward(broadcast_network.get(), DropoutRates(), 0)
            stats = {
                "batch_id": [part.batch_id],
                "n": [result.n_labelled],
                "loss": [result.loss_sum],
            }
            return pa.table({**stats, "sums": to_lists(result.gradient.values[None])})

        sum_expr = f"""aggregate(
            collect_list(sums),
            array_repeat(0D, {len(network.values)}),
            (total, part) -> zip_with(total, part, (a, b) -> a + b))"""
        schema = "batch_id bigint, n bigint, loss double, sums array<double>"
        steps, layout = self._division(network)
        samples = checkpoint(self._batches.draws(steps, layout), free_shuffles=True)
        blocks = collect_blocks(self._batches.by_batch(samples))
        blocks_by_layer = expr(
            "sort_array(collect_list(struct(layer, src_ids, dst_ids))) AS blocks"
        )
        return (
            map_parts(
                self._batches.parts(samples, steps, layout),
                self._graph.feature_width,
                compute_sums,
                schema,
            )
            .groupBy("batch_id")
            .agg(
                expr("sum(n) AS n"),
                expr("sum(loss) AS loss"),
                expr(f"{sum_expr} AS sums"),
            )
            .selectExpr(
                "batch_id",
                "int(n) AS n_seeds",
                "loss / n AS loss",
                "transform(sums, x -> x / n) AS gradient",
            )
            .join(
                blocks.groupBy("batch_id").agg(blocks_by_layer).hint("merge"),
                "batch_id",
            )
        )

    def export(self, output: str) -> DataFrame:
        """Write self-contained batches for any trainer, and return a manifest of what was written.

        ``batches`` has one row per batch: the seeds' ``labels``, and the ``node_ids`` and ``blocks`` from
        ``BatchSampler.indexed``. ``inputs`` has one row per batch and ``local_id`` with the node's
        ``features``. Use ``read_exported_batch`` to load a single batch.
        """
        labels = pack_batches(
            self._batches.seeds, ["batch_id"], {"labels": "label"}
        ).drop("n_rows")
        batches = self._batches.indexed(self._epoch).join(
            labels.hint("merge"), "batch_id"
        )
        batches = _write_by_batch(self._in_runs(batches), f"{output}/batches")
        inputs = self._in_runs(batches).selectExpr(
            "batch_id", "posexplode(node_ids) AS (local_id, node_id)"
        )
        _write_by_batch(
            gather_features(self._graph, inputs), f"{output}/inputs", "local_id"
        )
        layers = range(len(self._batches.fan_outs))
        return batches.selectExpr(
            "batch_id",
            "slice(node_ids, 1, size(labels)) AS seed_ids",
            "labels",
            *(
                f"size(blocks[{layer}].src_local) AS n_edges_{layer}"
                for layer in layers
            ),
            "size(blocks[0].in_degrees) AS n_frontier",
            "size(node_ids) AS n_inputs",
        )

    def _in_runs(self, df: DataFrame) -> DataFrame:
        """Repartition so each file holds a contiguous range of batches, letting readers skip the other files."""
        n_batches = max(1, self._batches.n_batches)
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        batches_per_file = min(_MAX_BATCHES_PER_FILE, ceil_div(n_batches, parallelism))
        return df.repartitionById(
            ceil_div(n_batches, batches_per_file),
            expr(f"int(batch_id DIV {batches_per_file})"),
        )

    def _division(self, network: Network) -> tuple[range, PartLayout]:
        sampler = self._batches
        layout = PartLayout.of(
            self._graph, network.architecture, sampler.batch_size, sampler.fan_outs
        )
        return sampler.turns(self._epoch), layout


def read_exported_batch(
    spark: SparkSession, output: str, batch_id: int
) -> tuple[DataFrame, DataFrame]:
    """Read one batch from the ``batches`` and ``inputs`` tables, scanning only the partition that contains it."""
    predicate = (
        f"batch_group = {batch_id // _BATCHES_PER_FOLDER} AND batch_id = {batch_id}"
    )
    batch, inputs = (
        read_table(spark, f"{output}/{name}").filter(predicate)
        for name in ("batches", "inputs")
    )
    return batch.drop("batch_group"), inputs.drop("batch_group")


def _write_by_batch(df: DataFrame, path: str, *sort_cols: str) -> DataFrame:
    grouped = df.selectExpr("*", f"batch_id DIV {_BATCHES_PER_FOLDER} AS batch_group")
    return write_table(
        grouped.sortWithinPartitions("batch_group", "batch_id", *sort_cols),
        path,
        ["batch_group"],
    )
