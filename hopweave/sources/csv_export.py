"""Schema and line parsers for headerless CSV graph exports, with rejection reasons for malformed lines.

A node line contains an id, the features, a label and three masks. An edge line contains a source
and a destination. Fields are comma-delimited with no quoting, and surrounding spaces are ignored.

Files are read as text and parsed with built-in expressions, because Spark's CSV reader would accept
``NaN`` or ``1d`` as numbers and cannot report why a line is malformed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from hopweave.columns import DST, MASKS, NODE_COLUMNS, SPLITS, SRC
from hopweave.functions.vectors import all_finite

DEFAULT_N_FEATURES = 602

# Statuses for well-formed lines and ignored blank lines. Any other status is a rejection reason.
OK, BLANK = "ok", "blank"

# Regular expressions for field values.
_INTEGER = r"[+-]?[0-9]++"
_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_BOOLEAN = r"(?i:true|false)"
_TRUTHY_MASK = r"(?i:true)|[-+.0]*+[1-9].*+"

# Candidate types for schema inference, narrowest first.
_TYPES = ("int", "bigint", "double", "boolean")


def column_names(n_features: int = DEFAULT_N_FEATURES) -> list[str]:
    """Return the column names of a node line in field order."""
    feature_cols = [f"feat_{i}" for i in range(1, n_features + 1)]
    return ["node_id", *feature_cols, "label", *(f"mask[{split}]" for split in SPLITS)]


def column_name(index: str, n_features: int = DEFAULT_N_FEATURES) -> str:
    """Return a SQL expression for the column name at a zero-based index."""
    return f"split('{','.join(column_names(n_features))}', ',')[{index}]"


def assign_column_names(df: DataFrame) -> DataFrame:
    """Assign column names by position to a node table parsed by another reader."""
    n_features = len(df.columns) - len(column_names(0))
    if n_features < 1:
        raise ValueError(f"{len(df.columns)} columns leave no room for features")
    return df.toDF(*column_names(n_features))


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Recursively read text files into ``file_path`` and ``raw_line`` columns, as a batch or a stream."""
    lines = reader.option("recursiveFileLookup", "true").text(path)
    return lines.selectExpr("_metadata.file_path", "value AS raw_line")


def file_name(file_path: str) -> str:
    """Return a SQL expression for the file name. A ``file_name=<name>`` partition is one logical file."""
    partition_value = (
        f"nullif(regexp_extract({file_path}, '/file_name=([^/]*)/[^/]*$'), '')"
    )
    # Decode twice: the name was escaped once as a partition value and again as part of a URI.
    return _unescape(
        f"nvl({_unescape(partition_value)}, substring_index({file_path}, '/', -1))"
    )


def parse_node_lines(
    lines: DataFrame, n_features: int | None = DEFAULT_N_FEATURES
) -> DataFrame:
    """Add ``status`` and the typed node columns, which are only valid when the status is ``ok``.

    Other lines get the first matching status among ``blank``, ``field_count``, ``bad_id``, ``bad_feature``,
    ``bad_label`` and ``bad_mask``. ``n_features=None`` allows any positive number of features.
    """
    n_non_features = len(column_names(0))
    width = n_features or f"greatest(size(fields) - {n_non_features}, 1)"
    label, *masks = (
        f"get(fields, {width} + {offset})" for offset in range(1, len(MASKS) + 2)
    )
    # With input restricted to these characters, the float cast accepts exactly the valid numbers.
    only_numeric_chars = r"array_join(feature_fields, ',') RLIKE r'^[-+,.0-9eE ]*+\z'"
    masks_valid = " AND ".join(
        _matches(mask, f"{_NUMBER}|{_BOOLEAN}|") for mask in masks
    )
    status = f"""CASE
        WHEN trim(raw_line) = '' THEN '{BLANK}'
        WHEN size(fields) <> {width} + {n_non_features} THEN 'field_count'
        WHEN node_id IS NULL THEN 'bad_id'
        WHEN NOT {all_finite("features")} THEN 'bad_feature'
        WHEN label IS NULL AND trim({label}) <> '' THEN 'bad_label'
        WHEN NOT ({masks_valid}) THEN 'bad_mask'
        ELSE '{OK}' END"""
    return (
        lines.selectExpr("*", "split(raw_line, ',') AS fields")
        .selectExpr("*", f"slice(fields, 2, {width}) AS feature_fields")
        .selectExpr(
            "*",
            f"{_parse_integer_sql('fields[0]', 'bigint')} AS node_id",
            f"if({only_numeric_chars}, try_cast(feature_fields AS array<float>), NULL) AS features",
            f"{_parse_integer_sql(label, 'int')} AS label",
            *(
                f"{_matches(field, _TRUTHY_MASK)} AS {mask}"
                for field, mask in zip(masks, MASKS)
            ),
        )
        .selectExpr(*lines.columns, f"{status} AS status", *NODE_COLUMNS)
    )


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Add both endpoints and ``status``: the first match among ``blank``, ``field_count``, ``bad_id``, ``ok``."""
    status = f"""CASE
        WHEN trim(raw_line) = '' THEN '{BLANK}'
        WHEN size(fields) <> 2 THEN 'field_count'
        WHEN {SRC} IS NULL OR {DST} IS NULL THEN 'bad_id'
        ELSE '{OK}' END"""
    endpoints = (
        f"{_parse_integer_sql(f'get(fields, {i})', 'bigint')} AS {name}"
        for i, name in enumerate((SRC, DST))
    )
    return (
        lines.selectExpr("*", "split(raw_line, ',', 3) AS fields")
        .selectExpr("*", *endpoints)
        .selectExpr(*lines.columns, f"{status} AS status", SRC, DST)
    )


def parse_feature_widths(lines: DataFrame) -> DataFrame:
    """Return each non-blank node line's ``status``, ``label`` and feature ``width`` (null if malformed)."""
    # Emit the status through a generator so it is evaluated once, not recomputed in the filter.
    row_expr = f"named_struct('status', status, 'width', if(status = '{OK}', size(features), NULL), 'label', label)"
    return (
        parse_node_lines(lines, None)
        .selectExpr(f"inline(array({row_expr}))")
        .filter(f"status <> '{BLANK}'")
    )


def filter_well_formed(parsed: DataFrame) -> DataFrame:
    return parsed.filter(f"status = '{OK}'")


def malformed(parsed: DataFrame) -> DataFrame:
    """Return the malformed, non-blank lines in the quarantine table schema."""
    return to_quarantine_rows(
        parsed.filter(f"status NOT IN ('{OK}', '{BLANK}')"), "status"
    )


def to_quarantine_rows(lines: DataFrame, reason_expr: str) -> DataFrame:
    """Select ``file_name``, ``reason`` (from the given SQL expression) and ``raw_line``."""
    return lines.selectExpr(
        f"{file_name('file_path')} AS file_name", f"{reason_expr} AS reason", "raw_line"
    )


def count_statuses(parsed: DataFrame) -> DataFrame:
    """Return the line count and minimum ``line_no`` per file and status."""
    return parsed.groupBy("file_name", "status").agg(
        F.expr("count(*) AS n_lines"), F.expr("min(line_no) AS first_line_no")
    )


def infer_column_types(
    lines: DataFrame, n_features: int = DEFAULT_N_FEATURES
) -> DataFrame:
    """Infer the narrowest type compatible with all non-empty values, per node file and column.

    Every line with the expected field count is included, so a header row makes all columns strings.
    """

    def bitmask(*types: str) -> int:
        return sum(1 << _TYPES.index(name) for name in types)

    compatible_types = f"""CASE
        WHEN field = '' THEN NULL
        WHEN NOT {_matches("field", _NUMBER)}
            THEN if({_matches("field", _BOOLEAN)}, {bitmask("boolean")}, 0)
        WHEN contains(field, '.') OR {_parse_integer_sql("field", "bigint")} IS NULL THEN {bitmask("double")}
        WHEN bigint(field) NOT BETWEEN {-(2**31)} AND {2**31 - 1} THEN {bitmask("bigint", "double")}
        ELSE {bitmask("int", "bigint", "double")} END"""
    narrowest_type_cases = " ".join(
        f"WHEN fits & {bitmask(name)} > 0 THEN '{name}'" for name in _TYPES
    )
    fields = f"if(size(fields) = {len(column_names(n_features))}, fields, NULL)"
    return (
        lines.selectExpr("file_name", "split(raw_line, ',') AS fields")
        .selectExpr("file_name", f"posexplode({fields}) AS (col_index, padded)")
        .selectExpr("file_name", "col_index", "trim(padded) AS field")
        .selectExpr("*", f"{compatible_types} AS fitting")
        .groupBy("file_name", "col_index")
        .agg(
            F.expr("bit_and(fitting) AS fits"),
            F.expr("count_if(fitting IS NULL) AS n_empty"),
        )
        .selectExpr(
            "file_name",
            "col_index",
            f"{column_name('col_index', n_features)} AS col_name",
            f"CASE {narrowest_type_cases} ELSE 'string' END AS col_type",
            "n_empty",
        )
    )


def _matches(field: str, pattern: str) -> str:
    return f"({field} RLIKE r'^ *+(?:{pattern}) *+\\z')"


def _parse_integer_sql(field: str, sql_type: str) -> str:
    """Return a SQL expression that parses the field as the given integer type, yielding null if invalid."""
    return f"if({_matches(field, _INTEGER)}, try_cast({field} AS {sql_type}), NULL)"


def _unescape(expr: str) -> str:
    return f"try_url_decode(replace({expr}, '+', '%2B'))"
