"""Tests for file and wide-table ingestion and quarantining. The corrupt lines are synthetic."""

import pytest

from hopweave.operators.wide_rows import assemble_features, cast_numeric
from hopweave.queries.dataset import Dataset
from hopweave.sources.csv_export import file_name, assign_column_names, read_lines
from hopweave.sources.tables import read_table
from tests.comparison import assert_same_rows


def test_archived_lines_and_file_names_round_trip_through_csv(spark, odd_dir):
    dataset = Dataset(spark, odd_dir)
    archived_df = dataset.table("node_lines").drop("line_no").filter("raw_line <> ''")
    with dataset.csv_files("node_lines") as csv_paths:
        reloaded_df = read_lines(spark.read, *csv_paths).filter("raw_line <> ''")
        reloaded_df = reloaded_df.selectExpr(
            f"{file_name('file_path')} AS file_name", "raw_line"
        )
        assert_same_rows(reloaded_df.toArrow(), archived_df.toArrow())


def test_names_and_assembles_columns_from_spark_csv_reader(spark, tmp_path):
    (tmp_path / "nodes.csv").write_text(
        "7," + ",".join(str(i / 4) for i in range(12)) + ",3,True,0,2\n"
    )
    named_df = assign_column_names(spark.read.csv(str(tmp_path), inferSchema=True))
    reordered_df = named_df.select(*(f"`{name}`" for name in sorted(named_df.columns)))
    assert assemble_features(reordered_df).collect() == [
        (7, [i / 4 for i in range(12)], 3, True, False, True)
    ]
    with pytest.raises(ValueError, match="no room for features"):
        assign_column_names(spark.range(1))


def test_cast_numeric_preserves_supported_types(spark):
    df = spark.sql("SELECT 1.5D AS a, 2.5F AS b, 3L AS c, 4 AS d, -1Y AS e, true AS f")
    assert_same_rows(cast_numeric(df, {}).toArrow(), df.toArrow())


@pytest.mark.parametrize(
    "value", ["'1'", "1.5BD", "1S", "timestamp'2024-01-01'", "array(1)"]
)
def test_cast_numeric_rejects_unsupported_type_and_reports_column_name(spark, value):
    with pytest.raises(TypeError, match="stranger"):
        cast_numeric(
            spark.sql(f"SELECT 1 AS fine, {value} AS stranger"), {"stranger": "int"}
        )
