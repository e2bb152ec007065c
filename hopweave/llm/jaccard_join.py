"""Exact Jaccard similarity self-join on word shingles, implemented as a grouped prefix join.

The algorithm is GroupJoin (Bouros, Ge and Mamoulis, 2012):

1. Shingles are sorted by ascending document frequency. Two documents can match only if their short
   prefixes in that order overlap. Shingles unique to one document are only counted, so most
   documents are pruned here because their prefix contains nothing else.
2. Documents with the same set size and shared shingles are interchangeable and collapse into one
   *profile*, which handles any number of duplicates. Profiles with the same size and prefix form a *group*.
3. Group pairs are filtered by prefix, then expanded into member pairs and verified
   (``jaccard_links``).
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, first

from hopweave.functions.matrices import to_contiguous_array
from hopweave.llm.arrays import lists, lengths_to_offsets, concat_ranges
from hopweave.llm.blocks import BlockUpdate, DocumentBlocks, Postings
from hopweave.llm.documents import (
    DOCUMENT_KEY_TYPE,
    document_key,
    join_document_results,
)
from hopweave.llm.jaccard_cells import min_overlap
from hopweave.llm.jaccard_links import LOOKUP_ROW_BYTES, LinkSearch
from hopweave.llm.words import Words, sequence_hashes, window_hashes
from hopweave.operators.components import component_labels
from hopweave.operators.skew import join_lookup
from hopweave.sources.storage import checkpoint, checkpoint_with_metrics


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    its connected component), ``n_links`` to other rows, and the ``document`` key. A-Z are lowercased,
    and shingles and sets are compared by 64-bit hash. With ``count_links=False``, ``n_links`` is
    omitted and the cost of a near-duplicate cluster is linear in its size rather than quadratic.

    A text shorter than ``shingle_words`` forms a single shingle; long texts are not truncated. Null or
    empty texts never match. The threshold is inclusive, and duplicate rows are linked like any other
    identical texts. Rows with a null id are linked normally, but a non-null id always takes precedence
    as ``component_id``. Empty input gives empty output. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "a shingle needs a word, and the similarity must be above 0 and at most 1"
        )
    threshold = Fraction(similarity).limit_denominator(10_000)
    shingle_sets = checkpoint(
        _build_shingle_sets(docs, shingle_words, threshold), free_shuffles=True
    )
    profiles, metrics = checkpoint_with_metrics(
        _aggregate_profiles(shingle_sets),
        n_profiles="count(*)",
        n_postings="coalesce(sum(size(prefix)), 0)",
    )
    search = LinkSearch(profiles, metrics["n_postings"], threshold)
    links = search.all_links() if count_links else search.connecting_links()
    max_bytes = metrics["n_profiles"] * LOOKUP_ROW_BYTES
    components = _assign_components(profiles, links, threshold, max_bytes)
    return join_lookup(
        shingle_sets.drop("prefix", "shared"), components, "profile", max_bytes, "left"
    ).selectExpr(
        "document.doc_id",
        "n_shingles",
        "coalesce(component_id, document.doc_id) AS component_id",
        *(["coalesce(n_links, 0) AS n_links"] if count_links else []),
        "document",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep one unchanged copy of the document with the smallest id in each ``jaccard_join`` component."""
    representatives = jaccard_join(
        docs, shingle_words, similarity, count_links=False
    ).filter("doc_id <=> component_id")
    representative_keys = checkpoint(
        representatives.select("document").distinct(), free_shuffles=True
    )
    return join_document_results(docs, representative_keys, document_key())


def _build_shingle_sets(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Compute each document's shingle count and, unless it is pruned, its ``profile``, ``prefix`` and ``shared`` shingles."""

    def count_doc_frequencies(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        postings = _build_shingle_postings(block, shingle_words)
        return postings.keys, postings.holders()

    def build_block_sets(block: pa.Table, update: BlockUpdate) -> pa.Table:
        postings = _build_shingle_postings(block, shingle_words)
        frequencies = update.applied_to(postings.holders())[postings.places]
        sizes = np.bincount(postings.owners, minlength=len(block))
        n_shared = np.bincount(postings.owners[frequencies > 1], minlength=len(block))
        prefix_lengths = np.clip(
            n_shared - min_overlap(sizes, threshold) + 1, 0, n_shared
        )

        keep_mask = (frequencies > 1) & (prefix_lengths > 0)[postings.owners]
        shared = postings.keys[postings.places[keep_mask]].view(np.int64)
        offsets = lengths_to_offsets(n_shared * (prefix_lengths > 0))
        frequency_order = np.lexsort(
            (frequencies[keep_mask], postings.owners[keep_mask])
        )
        prefixes = shared[
            np.sort(frequency_order[concat_ranges(offsets[:-1], prefix_lengths)])
        ]
        columns = [
            block["document"],
            sizes,
            lists(lengths_to_offsets(prefix_lengths), prefixes),
            lists(offsets, shared),
        ]
        return pa.table(columns, ["document", "n_shingles", "prefix", "shared"])

    blocks = DocumentBlocks.of(docs)
    schema = f"document {DOCUMENT_KEY_TYPE}, n_shingles bigint, prefix array<bigint>, shared array<bigint>"
    shingle_sets = blocks.visit(
        build_block_sets,
        schema,
        blocks.tally(count_doc_frequencies, np.add, short_keys=True),
    )
    return shingle_sets.selectExpr(
        "*", "if(size(prefix) > 0, xxhash64(n_shingles, shared), NULL) AS profile"
    )


def _build_shingle_postings(block: pa.Table, shingle_words: int) -> Postings:
    words = Words.of(to_contiguous_array(block["text"])).lowered()
    hashes = words.hashes()
    starts = words.window_starts(shingle_words)
    shingles = [window_hashes(hashes, shingle_words)[starts]]
    doc_indices = [words.owners()[starts]]
    for length in range(1, shingle_words):
        short_doc_indices = np.flatnonzero(words.counts == length)
        shingles.append(
            sequence_hashes(
                hashes[words.bounds[short_doc_indices] + offset]
                for offset in range(length)
            )
        )
        doc_indices.append(short_doc_indices)
    return Postings.of(np.concatenate(shingles), np.concatenate(doc_indices))


def _aggregate_profiles(shingle_sets: DataFrame) -> DataFrame:
    profile_aggs = (
        first(name).alias(name) for name in ("n_shingles", "prefix", "shared")
    )
    return (
        shingle_sets.filter("profile IS NOT NULL")
        .groupBy("profile")
        .agg(
            *profile_aggs,
            expr("count(*) AS n_documents"),
            expr("min(document.doc_id) AS first_id"),
        )
        .selectExpr("*", "xxhash64(n_shingles, prefix) AS group_id")
    )


def _assign_components(
    profiles: DataFrame, links: DataFrame, threshold: Fraction, max_bytes: int
) -> DataFrame:
    """Return ``component_id`` and per-document ``n_links`` for each profile with at least one link."""
    # The intersection of two documents with the same profile is exactly its shared shingles.
    self_match_expr = f"{threshold.denominator}L * size(shared) >= {threshold.numerator} * (2 * n_shingles - size(shared))"
    intra_profile_links = profiles.selectExpr(
        "profile", "first_id", f"if({self_match_expr}, n_documents - 1, 0) AS n_links"
    )
    labels = component_labels(links, "profile", "partner").withColumnRenamed(
        "node_id", "profile"
    )
    linked_profiles = checkpoint(
        intra_profile_links.unionByName(links.drop("partner"), allowMissingColumns=True)
        .unionByName(labels, allowMissingColumns=True)
        .groupBy("profile")
        .agg(
            expr("min(first_id) AS first_id"),
            expr("sum(n_links) AS n_links"),
            expr("coalesce(min(component), profile) AS component"),
        )
        .filter("n_links > 0")
    )
    component_ids = linked_profiles.groupBy("component").agg(
        expr("min(first_id) AS component_id")
    )
    return join_lookup(linked_profiles, component_ids, "component", max_bytes).select(
        "profile", "component_id", "n_links"
    )
