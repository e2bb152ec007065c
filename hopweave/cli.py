"""The command line: load a graph, train on it, score it, or run one of the ready-made queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from hopweave.operators.graph import Graph, build_graph
from hopweave.plans import experiments, inference
from hopweave.plans.ingest import graph_from_csv
from hopweave.plans.preparation import load_prepared_graph, prepare_graph
from hopweave.plans.settings import TrainingSettings
from hopweave.queries import (
    batches,
    csv_files,
    graph,
    metrics,
    sampling,
    scoring,
    streams,
    training,
)
from hopweave.session import start_session
from hopweave.sources.tables import read_table, write_table
from hopweave.sources.weights import load_network

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: func
    for module in (
        csv_files,
        graph,
        batches,
        sampling,
        scoring,
        training,
        metrics,
        streams,
    )
    for name, func in inspect.getmembers(module, inspect.isfunction)
    if func.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hopweave").setLevel(logging.INFO)
    options.run(start_session(options.master), options).show()


def _prepare(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    nodes, edges = map(spark.read.parquet, (options.nodes, options.edges))
    tables = prepare_graph(nodes, edges, options.features, options.output)
    rejected = tables["rejected_nodes"].selectExpr("reason", "1L AS n")
    rejected = rejected.union(tables["rejected_edges"].select("reason", "n_edges"))
    return rejected.groupBy("reason").sum("n").toDF("reason", "n_rejected")


def _train(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    settings_kwargs = {
        field.name: getattr(options, field.name) for field in fields(TrainingSettings)
    }
    settings = TrainingSettings(**settings_kwargs)
    input_graph = _load_graph(spark, options)
    return experiments.train(input_graph, settings, options.output, options.resumable)


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    network = load_network(
        read_table(spark, options.weights), options.model, options.negative_slope
    )
    return inference.score_to_table(
        _load_graph(spark, options), network, f"{options.output}/predictions"
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    result = QUERIES[options.name](spark, options.data_dir)
    return write_table(result, options.output) if options.output else result


def _load_graph(spark: SparkSession, options: argparse.Namespace) -> Graph:
    dimensions = options.features, options.classes
    if options.csv:
        return graph_from_csv(
            spark, *options.csv, f"{options.output}/graph", *dimensions
        )
    if options.parquet:
        return build_graph(*map(spark.read.parquet, options.parquet), *dimensions)
    return load_prepared_graph(spark, options.prepared, *dimensions)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hopweave", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True)

    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--features", type=int, help="features per node; default: the commonest number"
    )
    common_parser.add_argument(
        "--output", required=True, help="folder for the tables that are written"
    )
    source_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    source_parser.add_argument(
        "--classes",
        type=int,
        help="labels from 0 to below this are classes; default: all",
    )
    format_group = source_parser.add_mutually_exclusive_group(required=True)
    format_group.add_argument(
        "--csv", nargs=2, metavar=("NODES", "EDGES"), help="headerless CSV files"
    )
    format_group.add_argument(
        "--parquet", nargs=2, metavar=("NODES", "EDGES"), help="node and edge tables"
    )
    format_group.add_argument(
        "--prepared", metavar="FOLDER", help="the output of the prepare command"
    )

    prepare = subparsers.add_parser(
        "prepare", parents=[common_parser], help="clean and store a Parquet graph"
    )
    prepare.add_argument("nodes")
    prepare.add_argument("edges")
    prepare.set_defaults(run=_prepare)

    train = subparsers.add_parser(
        "train", parents=[source_parser], help="train, store and evaluate a classifier"
    )
    train.add_argument(
        "--resumable",
        action="store_true",
        help="save after every epoch; go on from there",
    )
    for field in fields(TrainingSettings):
        kwargs = (
            {"type": int, "nargs": "+"}
            if field.name == "fan_outs"
            else {"type": type(field.default)}
        )
        flag = f"--{field.name.replace('_', '-')}"
        train.add_argument(
            flag, default=field.default, help="default: %(default)s", **kwargs
        )
    train.set_defaults(run=_train)

    score = subparsers.add_parser(
        "score", parents=[source_parser], help="store a prediction for every node"
    )
    score.add_argument(
        "--weights", required=True, help="a weights table that the train command wrote"
    )
    score.add_argument("--model", default=experiments.TRAINED_MODEL)
    score.add_argument(
        "--negative-slope", type=float, default=TrainingSettings.negative_slope
    )
    score.set_defaults(run=_score)

    query = subparsers.add_parser(
        "query", help="run a ready-made query over a folder of standard tables"
    )
    query.add_argument("name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES))
    query.add_argument("data_dir")
    query.add_argument("--output", help="a table to replace with the result")
    query.set_defaults(run=_query)
    return parser
