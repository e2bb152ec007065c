"""DataFrame helpers shared by the operators: document keys and tokenization into SQL arrays."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    transform,
    translate,
    xxhash64,
)

DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, content: bigint NOT NULL>"


def document_key(*extra_cols: str) -> Column:
    """Build a key from ``doc_id`` and a content hash, to identify documents with null or duplicate ids."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text", *extra_cols).alias("content"),
    )


def join_document_results(
    docs: DataFrame, results: DataFrame, key: Column
) -> DataFrame:
    """Deduplicate ``docs`` by ``key`` and inner join them to ``results`` on its ``document`` column.

    The other result columns are added, replacing any columns of the same name. Duplicates are dropped
    before the shuffle, and the join reuses its partitioning, so the text is shuffled only once.
    """
    key_col = "_" * (max(map(len, docs.columns)) + 1)
    deduplicated = (
        docs.withColumn(key_col, key)
        .drop(*results.drop("document").columns)
        .dropDuplicates([key_col])
    )
    return deduplicated.join(
        results.withColumnRenamed("document", key_col).hint("merge"), key_col
    ).drop(key_col)


def alphanumeric_words(text_col: str) -> Column:
    """Tokenize text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    lowercased = translate(
        coalesce(text_col, lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(r"[a-z0-9\x{80}-\x{10FFFF}]+"), 0)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it in a loop."""
    return transform(array(value), lambda x: func(x))[0]
