"""Access to the standard tables in a data directory and the output paths of their jobs."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hopweave.model.network import Network
from hopweave.operators.graph import Graph, build_graph, usable_nodes
from hopweave.session import in_parallel
from hopweave.sources.landing import write_lines
from hopweave.sources.storage import get_path_fingerprint, output_folder, scratch_folder
from hopweave.sources.tables import table_version, write_table
from hopweave.sources.weights import load_network

# Feature and class counts of the stored graph and the CSV export, and the head count of external scorers.
N_FEATURES, N_CLASSES = 32, 12
EXPORT_FEATURES, EXPORT_CLASSES = 602, 41
SCORER_HEADS = 4

BATCH_SIZE = 1024
FAN_OUTS = (10, 25)

GRAPH_TABLES = ("graph_nodes", "graph_edges")

_NODE_FIELDS_SCHEMA = "feat array<float>, label int, train_mask tinyint, val_mask tinyint, test_mask tinyint"
_LINES_SCHEMA = "file_name string, line_no bigint, raw_line string"

# Explicit schemas avoid one Spark job per table. Unlisted tables fall back to schema inference.
SCHEMAS = {
    "graph_nodes": f"node_id bigint, {_NODE_FIELDS_SCHEMA}",
    "graph_edges": "src_node_id bigint, dst_node_id bigint",
    "node_lines": _LINES_SCHEMA,
    "edge_lines": _LINES_SCHEMA,
    "node_updates": f"update_id bigint, node_id bigint, changed_at timestamp_ntz, {_NODE_FIELDS_SCHEMA}",
    "head_scores": "node_id bigint, scorer string, heads array<array<float>>",
    "step_reports": (
        "run_id bigint, epoch int, worker int, step int, num_samples int, loss double, "
        "train_acc double, elapsed_s double, logged_at timestamp_ntz"
    ),
    "model_weights": (
        "tensor_key string, model string, layer int, tensor string, shape array<int>, weights array<float>"
    ),
}


@dataclass(frozen=True)
class Dataset:
    """A directory that stores each table as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self._path(name))

    def usable_nodes(self) -> DataFrame:
        return usable_nodes(self.table("graph_nodes"), N_FEATURES)

    def graph(self) -> Graph:
        return build_graph(
            self.table("graph_nodes"), self.table("graph_edges"), N_FEATURES, N_CLASSES
        )

    def version(self, *names: str) -> str:
        """Return a fingerprint that changes whenever any of the named tables' files change."""
        return " ".join(
            get_path_fingerprint(self.spark, self._path(name)) for name in names
        )

    def network(self, model: str) -> Network:
        return load_network(self.table("model_weights"), model)

    def graph_and_network(self, model: str) -> tuple[Graph, Network]:
        graph, network = in_parallel(
            self.spark, self.graph, lambda: self.network(model)
        )
        return graph, network

    @contextmanager
    def csv_files(self, *names: str) -> Iterator[list[str]]:
        """Write each table's raw lines back to CSV files and yield one temporary directory per table."""
        with scratch_folder(self.spark, "csv") as temp_dir:
            paths = {name: f"{temp_dir}/{name}" for name in names}
            in_parallel(
                self.spark,
                *(
                    partial(write_lines, self.table(name), paths[name])
                    for name in names
                ),
            )
            yield list(paths.values())

    def output(self, job_name: str) -> str:
        """Return a job's output directory. It is stable across runs, so a rerun overwrites its tables."""
        return (
            f"{output_folder(self.spark)}/output-{_digest(str(self.folder))}/{job_name}"
        )

    @contextmanager
    def restartable(self, job_name: str, *input_tables: str) -> Iterator[str]:
        """Yield the state directory for a job run that spans the ``with`` block.

        An interrupted run gets the same directory on retry, in any session, as long as its input
        tables are unchanged. The job's ``last_run`` table records the directory of the last
        completed run.
        """
        last_run_path = f"{self.output(job_name)}/last_run"
        run_number = table_version(self.spark, last_run_path) + 1
        run_dir = f"{self.output(job_name)}/run-{run_number:08d}-{_digest(self.version(*input_tables))}"
        yield run_dir
        write_table(self.spark.sql("SELECT ? AS folder", [run_dir]), last_run_path)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:12]
