"""Detect benchmark contamination in training documents by winnowing, using only Spark SQL functions.

Both sides keep only the minimum hash of the ``gram_words``-word n-grams in each window (Schleimer,
Wilkerson and Aiken, 2003). The selection depends only on the window, so a window shared by a document
and a benchmark item yields the same fingerprint at the same word in both. The two sides are joined
on fingerprints, and each seed match is extended word by word in both directions, which also rules
out hash collisions. A match counts only if it extends to a full window.

Documents are scanned once and never shuffled. A bitmap of the benchmark's hashes, bounded in size
regardless of the benchmark, filters out nearly all document fingerprints before the join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    concat,
    expr,
    least,
    lit,
    sequence,
    shiftleft,
    size,
    struct,
    transform,
    when,
)

from hopweave.llm.documents import alphanumeric_words, bind, document_key
from hopweave.operators.skew import (
    ROW_OVERHEAD_BYTES,
    join_lookup,
    repeat_rows,
    with_join_hint,
)
from hopweave.sources.storage import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)

# A fingerprint packs a 32-bit hash (high bits) with the 1-based position of its first word (low bits).
_POSITION_BITS = 32

# Maximum number of bitmap slots, each a row of 64 bits. Keeps the broadcast under 64 MiB.
_N_SLOTS = 1 << 20

# Upper bound on the per-word storage overhead in an array of strings.
_WORD_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class Winnowing:
    """A fingerprinting scheme that detects every shared sequence of ``window_words`` consecutive words."""

    gram_words: int
    window_words: int

    def fingerprints(self, words: Column) -> Column:
        """Return the minimum fingerprint of each window, deduplicated. Hash ties resolve to the leftmost."""
        width = self.window_words - self.gram_words + 1

        def fingerprint_at(position: Column) -> Column:
            gram_hash = F.hash(F.slice(words, position, self.gram_words))
            return shiftleft(gram_hash.cast("bigint"), _POSITION_BITS).bitwiseOR(
                position
            )

        def sliding_min(grams: Column) -> Column:
            return transform(
                _window_starts(grams, width),
                lambda start: array_min(F.slice(grams, start, width)),
            )

        return array_distinct(
            bind(
                transform(_window_starts(words, self.gram_words), fingerprint_at),
                sliding_min,
            )
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 6
) -> DataFrame:
    """Find every window of ``window_words`` words that a document shares with a benchmark item.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_hit`` (the number of words in
    matching windows), their ``spans`` (0-based word offsets ``start`` and exclusive ``end``), the
    sorted ``item_ids`` and the ``document`` key. Matching ignores ASCII case and ASCII punctuation.
    A shorter item is treated as a single window. ``gram_words`` affects only performance.

    Null and empty texts have no words on either side, and long texts are not truncated. Duplicate
    documents produce identical rows, and duplicate items count once. Items with a null id still match
    but are omitted from ``item_ids``; documents with a null id are handled normally. Empty ``docs``
    yields an empty result, and an empty benchmark yields no hits. Other columns are ignored.
    """
    if not 1 <= gram_words <= window_words:
        raise ValueError(
            f"a gram must have from 1 to {window_words} words, not {gram_words}"
        )
    items = (
        benchmark.select("item_id", alphanumeric_words("text").alias("words"))
        .withColumn("needed", least(size("words"), lit(window_words)))
        .withColumn("gram", least("needed", lit(gram_words)))
        .filter("needed > 0")
    )
    # Items shorter than the n-gram size need fingerprints of their own length.
    schemes = [
        Winnowing(*row) for row in items.groupBy("gram").agg(F.min("needed")).collect()
    ]
    schemes = schemes or [Winnowing(gram_words, window_words)]

    context = "concat(item_before, item_after)"
    overhead = f"{3 * ROW_OVERHEAD_BYTES} + {_WORD_OVERHEAD_BYTES}L * size({context})"
    anchors, metrics = checkpoint_with_metrics(
        _build_item_anchors(items, schemes, window_words),
        n_bytes=f"sum(octet_length(concat_ws('', item_id, {context})) + {overhead})",
    )
    candidates = checkpoint(
        _scan_candidate_fingerprints(docs, anchors, schemes, window_words)
    )
    hits = _extend_seeds(
        join_lookup(
            candidates.filter("position > 0"),
            anchors,
            "gram_hash",
            metrics["n_bytes"] or 0,
        )
    )
    return _aggregate_hits_by_document(
        candidates.filter("position = 0").select("document", "n_words"), hits
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 6
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags and return the rest unchanged.

    Item ids are not needed here. Discarding them deduplicates passages shared by thousands of items,
    such as test instructions, so that each is looked up only once.
    """
    items_without_ids = benchmark.selectExpr("bigint(NULL) AS item_id", "text")
    contamination = find_contamination(
        docs, items_without_ids, window_words, gram_words
    )
    contaminated_keys, n_keys = checkpoint_with_count(
        contamination.filter("n_hit > 0").select("document")
    )
    keyed_docs = docs.select(document_key().alias("document"), struct("*").alias("row"))
    return keyed_docs.join(
        with_join_hint(contaminated_keys, n_keys * 2 * ROW_OVERHEAD_BYTES),
        "document",
        "left_anti",
    ).select("row.*")


def _build_item_anchors(
    items: DataFrame, schemes: list[Winnowing], window_words: int
) -> DataFrame:
    cases = (
        when(col("gram") == scheme.gram_words, scheme.fingerprints(col("words")))
        for scheme in schemes
    )
    return (
        _explode_with_context(
            items.withColumn("fingerprints", coalesce(*cases)), window_words
        )
        .selectExpr(
            "gram_hash",
            "item_id",
            "needed",
            "before AS item_before",
            "after AS item_after",
        )
        .distinct()
    )


def _scan_candidate_fingerprints(
    docs: DataFrame, anchors: DataFrame, schemes: list[Winnowing], window_words: int
) -> DataFrame:
    """Return the document fingerprints that pass the bitmap filter, plus a sentinel row at position 0 per document."""
    tokenized = docs.select(
        document_key().alias("document"), alphanumeric_words("text").alias("words")
    )
    fingerprints = concat(
        expr("array(0L)"), *(scheme.fingerprints(col("words")) for scheme in schemes)
    )
    exploded = _explode_with_context(
        tokenized.withColumns({"n_words": size("words"), "fingerprints": fingerprints}),
        window_words,
    )

    slot = expr(f"pmod(shiftright(gram_hash, 6), {_N_SLOTS}) AS slot")
    bit_mask = "shiftleft(1L, int(gram_hash & 63))"
    bitmap = anchors.groupBy(slot).agg(expr(f"bit_or({bit_mask}) AS bits"))
    joined = exploded.select("*", slot).join(bitmap.hint("broadcast"), "slot", "left")
    return joined.filter(f"position = 0 OR bits & {bit_mask} <> 0").drop("slot", "bits")


def _explode_with_context(df: DataFrame, window_words: int) -> DataFrame:
    """Explode to one row per fingerprint with its context words.

    ``before`` holds the preceding words, nearest first. ``after`` starts at the fingerprint's position.
    """
    context_start = f"greatest(position - {window_words - 1}, 1)"
    return (
        df.selectExpr("*", "explode_outer(fingerprints) AS fingerprint")
        .selectExpr(
            "*",
            f"shiftright(fingerprint, {_POSITION_BITS}) AS gram_hash",
            f"int(fingerprint & {2**_POSITION_BITS - 1}) AS position",
        )
        .selectExpr(
            "*",
            f"reverse(slice(words, {context_start}, greatest(position - {context_start}, 0))) AS before",
            f"slice(words, greatest(position, 1), {window_words}) AS after",
        )
        .drop("words", "fingerprints", "fingerprint")
    )


def _extend_seeds(seeds: DataFrame) -> DataFrame:
    """Extend seed matches and return those that cover a full window, with their 0-based word ``span``."""

    def match_length_expr(side: str) -> str:
        word_matches = f"zip_with({side}, item_{side}, (ours, theirs) -> coalesce(ours = theirs, false))"
        return f"array_position(array_append({word_matches}, false), false) - 1 AS n_{side}"

    return (
        seeds.selectExpr(
            "document",
            "item_id",
            "position - 1 AS seed",
            "needed",
            match_length_expr("before"),
            match_length_expr("after"),
        )
        .filter("n_before + n_after >= needed")
        .selectExpr(
            "document",
            "item_id",
            "named_struct('start', seed - n_before, 'end', seed + n_after) AS span",
        )
    )


def _aggregate_hits_by_document(docs: DataFrame, hits: DataFrame) -> DataFrame:
    hit_words = "array_sort(array_distinct(flatten(transform(collect_set(span), s -> sequence(s.start, s.end - 1)))))"
    span_starts = "filter(hit_words, (word, i) -> get(hit_words, i - 1) IS DISTINCT FROM word - 1)"
    inclusive_ends = "filter(hit_words, (word, i) -> get(hit_words, i + 1) IS DISTINCT FROM word + 1)"
    per_document, metrics = checkpoint_with_metrics(
        docs.unionByName(hits, allowMissingColumns=True)
        .groupBy("document")
        .agg(
            expr("count(n_words) AS n_rows"),
            expr("bigint(max(n_words)) AS n_words"),
            expr(f"{hit_words} AS hit_words"),
            expr("array_sort(collect_set(item_id)) AS item_ids"),
        ),
        n_rows="nvl(max(n_rows), 0)",
    )
    return repeat_rows(per_document, "n_rows", metrics["n_rows"]).selectExpr(
        "document.doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        f"zip_with({span_starts}, {inclusive_ends}, (start, last) -> named_struct('start', start, 'end', last + 1)) AS spans",
        "item_ids",
        "document",
    )


def _window_starts(values: Column, length: int) -> Column:
    """Return the 1-based start positions of all sliding windows of ``length`` elements."""
    n_windows = size(values) - (length - 1)
    return when(n_windows > 0, sequence(lit(1), n_windows)).otherwise(
        array().cast("array<int>")
    )
