import pytest

from hopweave.cli import main
from hopweave.sources.tables import read_table
from hopweave.sources.weights import load_network
from tests.brute_force import LocalGraph


def test_prepare_train_and_score(spark, small_dir, tmp_path, capsys):
    table_paths = [
        f"{small_dir}/graph_nodes.parquet",
        f"{small_dir}/graph_edges.parquet",
    ]
    common_args = ["--features", "32", "--output", str(tmp_path)]
    main(["prepare", *table_paths, *common_args])
    assert "unknown_end" in capsys.readouterr().out

    train_args = [
        "--epochs",
        "2",
        "--width",
        "4",
        "--fan-outs",
        "2",
        "3",
        "--resumable",
    ]
    main(
        [
            "train",
            "--prepared",
            str(tmp_path),
            "--classes",
            "12",
            *train_args,
            *common_args,
        ]
    )
    assert "accuracy" in capsys.readouterr().out
    assert read_table(spark, f"{tmp_path}/history").count() == 2

    main(
        [
            "score",
            "--parquet",
            *table_paths,
            "--classes",
            "12",
            "--weights",
            f"{tmp_path}/weights",
            *common_args,
        ]
    )
    assert read_table(spark, f"{tmp_path}/predictions").count() == len(
        LocalGraph.read(small_dir).nodes
    )


def test_train_infers_dimensions_and_writes_nothing_on_feature_width_mismatch(
    spark, small_dir, tmp_path
):
    table_paths = [
        f"{small_dir}/graph_nodes.parquet",
        f"{small_dir}/graph_edges.parquet",
    ]
    command = [
        "train",
        "--parquet",
        *table_paths,
        "--epochs",
        "1",
        "--width",
        "4",
        "--output",
        str(tmp_path),
    ]
    with pytest.raises(ValueError, match="no usable node"):
        main([*command, "--features", "602"])
    assert not list(tmp_path.iterdir())
    main(command)
    assert (
        load_network(
            read_table(spark, f"{tmp_path}/weights"), "trained"
        ).architecture.n_inputs
        == 32
    )


def test_train_infers_dimensions_from_csv(spark, tmp_path):
    (tmp_path / "nodes.csv").write_text(
        "1,0.5,1,0,1,0,0\n2,1,0.5,4,1,0,0\n3,9,9,1,0,0\n"
    )
    (tmp_path / "edges.csv").write_text("1,2\n")
    csv_paths = [f"{tmp_path}/nodes.csv", f"{tmp_path}/edges.csv"]
    main(
        [
            "train",
            "--csv",
            *csv_paths,
            "--epochs",
            "1",
            "--width",
            "3",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    network = load_network(read_table(spark, f"{tmp_path}/out/weights"), "trained")
    assert network.architecture.shapes == ((2, 4, 3), (12, 4, 5))


def test_runs_query_by_name(spark, small_dir, tmp_path):
    main(["query", "graph_stats", small_dir, "--output", str(tmp_path)])
    assert read_table(spark, str(tmp_path)).first().feature_width == 32
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", small_dir])
