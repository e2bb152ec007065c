"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact, mix.

Each stage takes the session, the previous stage's output and the data directory. All stages except
the last preserve the input schema. Every stage passes extra columns through regardless of their
names or null values, processes texts without truncation, and returns an empty DataFrame for empty
input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, contains, length, lit, when

from hopweave.llm.decontamination import drop_contaminated
from hopweave.llm.jaccard_join import drop_near_duplicates
from hopweave.llm.mixing import cyclic_weights, mix
from hopweave.llm.quality_rules import CIVIL, filter_by_policy
from hopweave.llm.secret_scan import MASK, redact_secrets
from hopweave.operators.skew import ensure_min_partitions
from hopweave.queries.dataset import Dataset
from hopweave.session import start_session
from hopweave.sources.storage import OUTPUT_SETTING
from hopweave.sources.tables import write_table


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules flag as low quality or abusive.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_policy(ensure_min_partitions(docs), CIVIL)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents match at a Jaccard similarity of at least 0.8 on five-word shingles. Texts without words
    never match and are kept. Duplicate rows collapse to one, and null ids rank last.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or an entire shorter item.

    Null and empty texts are kept. Each row is checked on its own text, even if its id is null or duplicated.
    """
    return drop_contaminated(
        docs, Dataset(spark, data_dir).table("benchmark"), window_words=10
    )


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars`` for the redacted texts.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    n_chars = when(contains("text", lit(MASK)), length("text")).otherwise(
        col("n_chars")
    )
    return redact_secrets(ensure_min_partitions(docs)).withColumn("n_chars", n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample the sources with cyclic weights 1, 2, 3 and return one row per sampled ``copy``.

    The null source sorts last. Null and empty texts have size 0, and duplicate rows are sampled individually.
    """
    return mix(docs, cyclic_weights(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage writes a Parquet table that the next one reads."""
    dataset = Dataset(spark, data_dir)
    docs = dataset.table("documents")
    for name, stage in STAGES:
        docs = write_table(
            stage(spark, docs, data_dir), f"{dataset.output('corpus_pipeline')}/{name}"
        )
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline under spark-submit and show the output row count per source."""
    parser = argparse.ArgumentParser(
        description="From raw documents to a training mix."
    )
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a folder for the tables of the stages")
    options = parser.parse_args(argv)
    spark = start_session(settings={OUTPUT_SETTING: options.output})
    run(spark, options.data_dir).groupBy("source").count().orderBy("source").show()


if __name__ == "__main__":
    main()
