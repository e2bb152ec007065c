"""Extract the main text of web pages with a two-pass, rule-based block classifier (after Pomikálek, 2011).

The first pass classifies each block by its length, link density, stop-word density and
surrounding markup. Short and near-good blocks cannot be classified in isolation, so the second
pass labels them from their nearest good or bad neighbours.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from hopweave.llm.html_blocks import Block, split_blocks
from hopweave.llm.stop_words import STOP_WORDS
from hopweave.llm.words import apply_text_udf

GOOD = "good"
NEAR_GOOD = "near good"
SHORT = "short"
BAD = "bad"

# Headings that start a comments section. A bare "Comments" may also be a heading within an article.
_COMMENTS = (
    "(?:comments?|responses?|repl(?:y|ies)|kommentare?|commentaires?|comentarios?)"
)
_COMMENTS_HEADING = re.compile(
    rf"(?:\d+|leave a|add a|readers?'?|user) {_COMMENTS}:?|{_COMMENTS} ?\(\d+\)"
    "|(?P<bare>comments|kommentare|commentaires|comentarios):?",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class BlockRules:
    """First-pass classification thresholds. Lengths are in characters; densities are fractions."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    max_link_density: float = 0.25
    max_article_link_density: float = 0.6
    min_article_share: float = 0.25
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add a ``text`` column with the main content blocks of ``html`` in page order, joined by two newlines.

    HTML entities are decoded and whitespace within a block is collapsed. Null or empty pages, and
    pages without main text, produce an empty string. Malformed markup is parsed on a best-effort
    basis, and there is no limit on page length. Rows are processed independently, so duplicates are
    preserved and empty input gives empty output. Other columns pass through, including nulls; an
    existing ``text`` column is replaced.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        raw_pages = html_batch.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pa.array(
            [
                extract_page_text(html.decode(errors="replace"), rules)
                for html in raw_pages
            ],
            pa.string(),
        )

    return pages.withColumn("text", apply_text_udf(extract_batch, "string", "html"))


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    blocks, in_article = _select_content_region(
        _truncate_at_comments(split_blocks(html), rules), rules
    )
    labels = [classify_block(block, rules, in_article) for block in blocks]
    if not in_article and GOOD not in labels:
        # Fall back to near-good blocks when the page has no good ones.
        labels = [GOOD if label == NEAR_GOOD else label for label in labels]
    # Treat siblings of a good paragraph like paragraphs inside an article.
    content_sections = {
        block.section for block, label in zip(blocks, labels) if label == GOOD
    } - {None}
    for i, block in enumerate(blocks):
        if (
            block.section in content_sections
            and labels[i] != GOOD
            and not _is_boilerplate(block, rules, in_article)
        ):
            labels[i] = NEAR_GOOD
    keep_mask = propagate_labels(labels, in_article)
    return "\n\n".join(block.text for block, keep in zip(blocks, keep_mask) if keep)


def classify_block(block: Block, rules: BlockRules, in_article: bool) -> str:
    """Return the first-pass label. In an article only link density rejects a block, as it may be a table or code."""
    if _is_boilerplate(block, rules, in_article):
        return BAD
    if block.heading:
        return NEAR_GOOD
    if len(block.text) < rules.short_length:
        return SHORT
    words = block.text.lower().split()
    stop_density = sum(
        word.rstrip(".,;:?!") in rules.stop_words for word in words
    ) / len(words)
    if stop_density >= rules.high_stop_density and len(block.text) >= rules.long_length:
        return GOOD
    return NEAR_GOOD if in_article or stop_density >= rules.low_stop_density else BAD


def propagate_labels(labels: list[str], in_article: bool) -> list[bool]:
    """Resolve ambiguous labels (the second pass) and return a mask of the blocks to keep.

    A near-good block needs a good neighbour on one side. A short block then needs one on both
    sides, or on one side inside an article. Article boundaries count as good, page boundaries as bad.
    """
    boundary_label = GOOD if in_article else BAD
    for ambiguous_label, min_good in ((NEAR_GOOD, 1), (SHORT, 1 if in_article else 2)):
        neighbours = zip(
            _forward_fill_labels(labels, boundary_label),
            reversed(_forward_fill_labels(labels[::-1], boundary_label)),
        )
        labels = [
            (
                label
                if label != ambiguous_label
                else GOOD if neighbour_labels.count(GOOD) >= min_good else BAD
            )
            for label, neighbour_labels in zip(labels, neighbours)
        ]
    return [label == GOOD for label in labels]


def _is_boilerplate(block: Block, rules: BlockRules, in_article: bool) -> bool:
    link_density = block.link_chars / len(block.text)
    if in_article:
        return link_density > rules.max_article_link_density
    return link_density > rules.max_link_density or "©" in block.text


def _forward_fill_labels(labels: list[str], boundary_label: str) -> list[str]:
    """Return the nearest preceding good or bad label for each block."""
    filled = [boundary_label]
    for label in labels:
        filled.append(label if label in (GOOD, BAD) else filled[-1])
    return filled[:-1]


def _truncate_at_comments(blocks: list[Block], rules: BlockRules) -> list[Block]:
    """Truncate the blocks at the first comments-section heading that follows body text."""
    seen_body_text = False
    for i, block in enumerate(blocks):
        if not block.heading:
            seen_body_text = seen_body_text or classify_block(
                block, rules, in_article=False
            ) in (GOOD, NEAR_GOOD)
        elif seen_body_text and (match := _COMMENTS_HEADING.fullmatch(block.text)):
            if not (match["bare"] and block.article_depth):
                return blocks[:i]
    return blocks


def _select_content_region(
    blocks: list[Block], rules: BlockRules
) -> tuple[list[Block], bool]:
    """Select the article's blocks if they include the title or enough of the text, otherwise all blocks.

    The check prevents a teaser marked up as an article from replacing the real content.
    """
    n_chars = sum(len(block.text) - block.link_chars for block in blocks)
    for depth in range(
        max((block.article_depth for block in blocks), default=0), 0, -1
    ):
        article_blocks = [block for block in blocks if block.article_depth >= depth]
        n_article_chars = sum(
            len(block.text) - block.link_chars for block in article_blocks
        )
        if n_article_chars >= rules.min_article_share * n_chars or any(
            b.heading == "h1" for b in article_blocks
        ):
            return article_blocks, True
    return blocks, False
