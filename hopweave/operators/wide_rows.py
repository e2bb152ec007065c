"""Type casting and feature vector assembly for wide node tables (one column per feature)."""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, posexplode

from hopweave.columns import MASKS, SPLITS
from hopweave.functions.vectors import INFINITY, is_finite
from hopweave.operators.graph import usable_nodes

# Column types with an equivalent tensor dtype.
NUMERIC_TYPES = ("double", "float", "bigint", "int", "tinyint", "boolean")

# The smallest magnitude that overflows to infinity as a 32-bit float.
_FLOAT_OVERFLOW = 2.0**128 - 2.0**103


def feature_columns(wide_df: DataFrame) -> list[str]:
    """Return the ``feat_<n>`` columns in numeric order, so that ``feat_2`` comes before ``feat_10``."""
    names = [name for name in wide_df.columns if re.fullmatch(r"feat_[0-9]+", name)]
    return sorted(names, key=lambda name: int(name.removeprefix("feat_")))


def declared_types(wide_df: DataFrame) -> dict[str, str]:
    """Return the storage type of each column: a 64-bit id, 32-bit features, one-byte label and masks."""
    feature_types = dict.fromkeys(feature_columns(wide_df), "float")
    return {
        "node_id": "bigint",
        **feature_types,
        **dict.fromkeys(("label", *MASKS), "tinyint"),
    }


def assemble_features(wide_df: DataFrame) -> DataFrame:
    """Convert to the standard node schema, keeping only rows with an id and finite 32-bit features."""
    feature_cols = feature_columns(wide_df)
    if not feature_cols:
        raise ValueError("the table has no feat_<n> columns")
    renamed = wide_df.withColumnsRenamed(
        {f"mask[{split}]": mask for split, mask in zip(SPLITS, MASKS)}
    )
    # Wrapping the array in a generator evaluates it once instead of once per filter predicate.
    vector_expr = f"explode(array(CAST(array({', '.join(feature_cols)}) AS array<float>))) AS features"
    return usable_nodes(
        renamed.selectExpr("node_id", vector_expr, "label", *MASKS), len(feature_cols)
    )


def cast_numeric(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the given columns. Values that overflow the target type become null instead of wrapping.

    Raises ``TypeError`` listing any columns whose source or target type is not in ``NUMERIC_TYPES``.
    Nulls are preserved, as are NaN and infinities if the target type supports them.
    """
    conversions = _resolve_conversions(df, types).items()
    return df.selectExpr(
        *(f"{_cast_sql(f'`{name}`', *pair)} AS `{name}`" for name, pair in conversions)
    )


def conversion_report(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Report each column's null, overflow and non-finite counts and value range under ``cast_numeric``.

    Columns with the same conversion are unpivoted together, which keeps the query plan small
    regardless of table width.
    """
    column_groups = defaultdict(list)
    for name, pair in _resolve_conversions(df, types).items():
        column_groups[pair].append(name)
    return reduce(
        DataFrame.union,
        (
            _report_column_group(df, names, *pair)
            for pair, names in column_groups.items()
        ),
    )


def _resolve_conversions(
    df: DataFrame, types: Mapping[str, str]
) -> dict[str, tuple[str, str]]:
    if missing := sorted(set(types) - set(df.columns)):
        raise ValueError(f"the table lacks the columns {missing}")
    conversions = {
        name: (source_type, types.get(name, source_type))
        for name, source_type in df.dtypes
    }
    unsupported = {
        name: dtype
        for name, pair in conversions.items()
        for dtype in pair
        if dtype not in NUMERIC_TYPES
    }
    if unsupported:
        raise TypeError(
            f"columns must be one of {NUMERIC_TYPES}, but these are not: {unsupported}"
        )
    return conversions


def _cast_sql(expr: str, source_type: str, target_type: str) -> str:
    if (source_type, target_type) == ("double", "float"):
        overflows = f"abs({expr}) >= {_FLOAT_OVERFLOW}D AND abs({expr}) <= {sys.float_info.max}D"
        return f"if({overflows}, NULL, float({expr}))"
    return f"try_cast({expr} AS {target_type})"


def _report_column_group(
    df: DataFrame, names: list[str], source_type: str, target_type: str
) -> DataFrame:
    quoted_cols = ", ".join(f"`{name}`" for name in names)
    finite_expr = f"if({is_finite('converted')}, converted, NULL)"
    stats = (
        df.selectExpr(f"posexplode(array({quoted_cols})) AS (place, cell)")
        .selectExpr(
            "*", f"double({_cast_sql('cell', source_type, target_type)}) AS converted"
        )
        .groupBy("place")
        .agg(
            F.expr("count_if(cell IS NULL) AS n_null"),
            F.expr("count_if(cell IS NOT NULL AND converted IS NULL) AS n_overflow"),
            F.expr(f"count_if(abs(double(cell)) >= {INFINITY}) AS n_not_finite"),
            F.expr(f"min({finite_expr}) AS min_value"),
            F.expr(f"max({finite_expr}) AS max_value"),
        )
    )
    columns = df.sparkSession.range(0, 1, 1, 1).select(
        posexplode(lit(names)).alias("place", "col_name"),
        lit(target_type).alias("col_type"),
    )
    return (
        columns.join(stats, "place", "left")
        .drop("place")
        .fillna(0, ["n_null", "n_overflow", "n_not_finite"])
    )
