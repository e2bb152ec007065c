"""Load and save networks in a weights table with one row per model, layer and tensor."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hopweave.model.network import Architecture, Layer, LayerShape, Network
from hopweave.sources.tables import write_table

_ARROW_SCHEMA = pa.schema(
    {
        "tensor_key": pa.string(),
        "model": pa.string(),
        "layer": pa.int32(),
        "tensor": pa.string(),
        "shape": pa.list_(pa.int32()),
        "weights": pa.list_(pa.float32()),
    }
)


def load_network(
    weights: DataFrame, model: str, negative_slope: float = 0.2
) -> Network:
    """Load the named model in double precision, inferring its layer count and shapes from the rows.

    Raises ``ValueError`` if a tensor is missing or duplicated, or has the wrong shape or non-finite values.
    """
    rows = weights.filter(col("model") == model).drop("tensor_key", "model").toArrow()
    keys = list(zip(rows["layer"].to_pylist(), rows["tensor"].to_pylist()))
    if not keys:
        raise ValueError(f"there is no model named {model!r}")
    layers = range(max(layer for layer, _ in keys) + 1)
    if sorted(keys) != [
        (layer, tensor) for layer in layers for tensor in Layer._fields
    ]:
        raise ValueError(
            f"every layer of model {model!r} needs each of {Layer._fields} once"
        )

    shapes = dict(zip(keys, map(tuple, rows["shape"].to_pylist())))
    weights_by_key = dict(zip(keys, rows["weights"]))
    layer_shapes = (
        LayerShape(shapes[layer, "w_src"][0], *shapes[layer, "bias"])
        for layer in layers
    )
    architecture = Architecture(tuple(layer_shapes), negative_slope)
    tensors = []
    for layer, tensor, shape in architecture.tensors():
        values = weights_by_key[layer, tensor].values.to_numpy(zero_copy_only=False)
        if shapes[layer, tensor] != shape or len(values) != shape[0] * shape[1]:
            raise ValueError(
                f"tensor {model}/{layer}/{tensor} should have shape {shape}"
            )
        if not np.isfinite(values).all():
            raise ValueError(
                f"tensor {model}/{layer}/{tensor} has values that are not finite"
            )
        tensors.append(values)
    return Network(architecture, np.concatenate(tensors, dtype=np.float64))


def to_weight_rows(spark: SparkSession, network: Network, model: str) -> DataFrame:
    """Serialize the network to the schema ``load_network`` reads, as row-major float32 arrays."""
    rows = [
        (
            f"{model}/{index}/{name}",
            model,
            index,
            name,
            tensor.shape,
            np.float32(tensor.ravel()),
        )
        for index, layer in enumerate(network.layers)
        for name, tensor in layer._asdict().items()
    ]
    return spark.createDataFrame(pa.table(list(zip(*rows)), schema=_ARROW_SCHEMA))


def save_network(
    spark: SparkSession, network: Network, model: str, path: str
) -> DataFrame:
    """Overwrite the weights table at ``path`` so that it contains only this model."""
    return write_table(to_weight_rows(spark, network, model).coalesce(1), path)
