"""Predefined reports that run the corpus operators on the tables in a data directory.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; ``labels`` has ``doc_id``,
``quality`` and ``toxic`` for a subset of documents; ``benchmark`` has ``item_id`` and ``text``; ``pages``
has ``page_id``, ``url`` and ``html``. Each report has one row per document or page. Where an operator
returns texts or lists, the report includes a SHA-256 digest for comparing runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from hopweave.llm.decontamination import find_contamination
from hopweave.llm.html_text import extract_main_text
from hopweave.llm.importance import fit_log_ratios, importance_sample
from hopweave.llm.jaccard_join import jaccard_join
from hopweave.llm.language_model import train_language_model
from hopweave.llm.license_rules import FAMILY_NAME_RULES, RULES
from hopweave.llm.licenses import detect_licenses
from hopweave.llm.mixing import cyclic_weights, plan_mix
from hopweave.llm.quality_rules import CIVIL, MINIMAL, apply_policy, evaluate_quality
from hopweave.llm.secret_scan import RANDOM_KIND, find_secrets
from hopweave.llm.substring_dedup import remove_repeats
from hopweave.operators.skew import (
    ROW_OVERHEAD_BYTES,
    with_join_hint,
    ensure_min_partitions,
)
from hopweave.queries.dataset import Dataset


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized mix with source weights cycling through 1, 2, 3 and at most 3x upsampling."""
    docs = _load_texts(spark, data_dir)
    plan = plan_mix(docs, cyclic_weights(docs))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents similar to those labelled high-quality and non-toxic.

    The sampling fraction is the fraction of quality labels that are positive.
    """
    dataset = Dataset(spark, data_dir)
    labels = dataset.table("labels")
    docs = _load_texts(spark, data_dir)
    n_labels, sample_fraction = labels.selectExpr(
        "count(*)", "coalesce(avg(int(quality = 1)), 1)"
    ).first()
    target_ids = labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select(
        "doc_id"
    )
    target_docs = docs.join(
        with_join_hint(target_ids, n_labels * ROW_OVERHEAD_BYTES), "doc_id", "left_semi"
    )
    return importance_sample(
        docs, fit_log_ratios(target_docs, docs), sample_fraction
    ).drop("document")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with counts and a digest of signature matches."""

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda secret: secret["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    signature_matches = F.filter(
        "secrets", lambda secret: secret["kind"] != RANDOM_KIND
    )
    return find_secrets(_load_texts(spark, data_dir)).select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        sha2(format_spans(signature_matches), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(RANDOM_KIND),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages = extract_main_text(_load_texts(spark, data_dir, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trigram model on about 6/7 of the documents, save it, and score all documents."""
    docs = _load_texts(spark, data_dir).selectExpr(
        "doc_id", "text", "crc32(string(doc_id)) % 7 <=> 2 AS held_out"
    )
    model = train_language_model(
        docs.filter("NOT held_out"), Dataset(spark, data_dir).output("language_model")
    )
    return model.score(docs).selectExpr(
        *("doc_id", "held_out", "lm.n_tokens", "lm.n_known"),
        f"{model.n_training_tokens}L AS train_tokens",
        *("lm.unigram_score AS base_score", "lm.score", "lm.perplexity"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's key metrics, whether it fails ``MINIMAL``, and its result under ``CIVIL``."""
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return apply_policy(evaluate_quality(_load_texts(spark, data_dir)), CIVIL).select(
        "doc_id",
        *(f"measures.{name}" for name in metric_names),
        (MINIMAL.violations() != 0).alias("base_failed"),
        *("kept", "failures", "policy"),
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 4-word shingles have a Jaccard similarity of at least 0.85."""
    docs = Dataset(spark, data_dir).table("documents")
    return jaccard_join(docs, shingle_words=4, similarity=0.85, count_links=False).drop(
        "document"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching items."""
    docs, benchmark = map(Dataset(spark, data_dir).table, ("documents", "benchmark"))
    return find_contamination(docs, benchmark, window_words=10).selectExpr(
        *("doc_id", "n_words", "n_hit"),
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(array_sort(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents; report removed word counts and a digest of the rest."""
    normalized_text = trim(regexp_replace("text", r"[\t-\r ]{2,}|[\t-\r]", " "))
    deduplicated = remove_repeats(
        Dataset(spark, data_dir).table("documents"), min_words=13
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses and its MIT, Apache or GPL family mentions, including suppressed ones."""
    family_rule_ids = ", ".join(str(RULES.index(rule)) for rule in FAMILY_NAME_RULES)
    scanned = detect_licenses(
        Dataset(spark, data_dir).table("documents").select("doc_id", "text")
    )
    return scanned.selectExpr(
        "*", f"filter(detections, d -> d.rule IN ({family_rule_ids})) AS named"
    ).selectExpr(
        *("doc_id", "n_words"),
        "bigint(size(named)) AS n_base",
        "array_min(named.start) AS first_word",
        "array_max(named.start) AS last_word",
        "array_join(array_sort(array_distinct(named.label)), ',') AS base_labels",
        "array_join(array_sort(array_union(named.label, licenses)), ',') AS labels",
        "license_score AS score",
    )


def _load_texts(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return ensure_min_partitions(Dataset(spark, data_dir).table(table))
