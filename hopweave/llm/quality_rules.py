"""Rule-based quality filtering that separates metric computation from policy decisions.

Scanning the texts is the expensive step, so it happens once. The resulting quality table holds each
document's metrics and a bitmask of failed rules. A policy is a versioned set of those rules, so
applying a different policy or measuring a rule's impact needs only the quality table.

Null or empty texts have 0 for all metrics and fail ``too_few_words``. Long texts are not truncated.
Rows are evaluated independently, so null ids and duplicate rows need no special handling, and empty
input produces an empty result. Other columns pass through, but the added columns overwrite existing
columns of the same name.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    getbit,
    lit,
    struct,
    when,
)

from hopweave.llm.quality_measures import METRICS, compute_metrics
from hopweave.llm.stop_words import STOP_WORDS

# Common insults in English, German, French and Spanish; a starting point for a custom blocklist.
BLOCKED_WORDS = frozenset(
    """asshole assholes bastard bastards bitch cretin disgusting dumb dumbass fuck fucking idiot idiotic idiots
    imbecile imbeciles loser losers moron morons pathetic scum scumbag shit stupid worthless
    abschaum arschloch dummkopf idioten scheiße trottel vollidiot
    abruti connard connasse crétin imbécile merde salaud
    cabrón estúpida estúpido gilipollas idiota imbécil mierda""".split()
)


@dataclass(frozen=True)
class Rule:
    """A SQL predicate on the metrics that flags low-quality documents. Bit positions are never reused."""

    bit: int
    name: str
    fails_if: str

    def failure_bit(self) -> str:
        """Return a SQL expression on the quality table that gives the rule's bit flag on failure, else 0."""
        condition = re.sub(rf"\b({'|'.join(METRICS)})\b", r"measures.\1", self.fails_if)
        return f"if({condition}, {1 << self.bit}L, 0L)"


RULES = (
    Rule(0, "too_few_words", "n_words < 20"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "short_words", "word_chars < 2.5 * n_words"),
    Rule(3, "long_words", "word_chars > 12 * n_words"),
    Rule(4, "many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule(5, "few_letter_words", "100 * n_letter_words < 70 * n_words"),
    Rule(6, "shouting", "100 * n_capitals > 50 * n_letters"),
    Rule(7, "many_digits", "100 * n_digits > 40 * word_chars"),
    Rule(8, "no_stop_words", "n_words >= 50 AND 100 * n_stop_words < 2 * n_words"),
    Rule(
        9, "one_word_dominates", "n_words >= 50 AND 100 * top_word_count > 30 * n_words"
    ),
    Rule(10, "small_vocabulary", "n_distinct_words * n_distinct_words < 2 * n_words"),
    Rule(11, "repeated_lines", "100 * n_dup_line_words > 30 * n_words"),
    Rule(12, "bullet_list", "n_lines >= 5 AND 100 * n_bullet_lines > 90 * n_lines"),
    Rule(13, "cut_off_lines", "n_lines >= 3 AND 100 * n_ellipsis_lines > 30 * n_lines"),
    Rule(14, "under_fifty_words", "n_words < 50"),
    Rule(15, "many_duplicate_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule(16, "unfinished_lines", "100 * n_closed_lines < 12 * n_lines"),
    Rule(17, "abusive", "n_blocked_words >= 2 AND 1000 * n_blocked_words >= n_words"),
)


@dataclass(frozen=True)
class Policy:
    """A set of rules that a document must pass, versioned so that decisions can be audited."""

    version: str
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        return sum({1 << rule.bit for rule in self.rules})

    def violations(self) -> Column:
        """Return the ``failures`` bitmask restricted to this policy's rules."""
        return col("failures").bitwiseAND(lit(self.mask))


MINIMAL = Policy("minimal-1", RULES[:2])
STANDARD = Policy("standard-1", RULES[:14])
CIVIL = Policy(
    "civil-1", (*STANDARD.rules, RULES[17])
)  # also rejects abusive texts, regardless of quality
STRICT = Policy("strict-1", RULES[:18])


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
    blocked_words: Collection[str] = BLOCKED_WORDS,
) -> DataFrame:
    """Add ``measures`` (a struct of metrics for ``text``) and ``failures`` (a bitmask of failed rules)."""
    return with_failures(
        docs.withColumn("measures", compute_metrics(stop_words, blocked_words)), rules
    )


def with_failures(quality_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Compute ``failures`` from the stored metrics, for example after a threshold change."""
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not set(bits) <= set(range(63)):
        raise ValueError("every rule needs a bit of its own, from 0 to 62")
    return quality_df.withColumn(
        "failures", expr(" | ".join(["0L", *(rule.failure_bit() for rule in rules)]))
    )


def apply_policy(quality_df: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the ``kept`` flag, the ``policy`` version and the names of the policy's ``failed_rules``."""
    failed_names = (
        when(getbit("failures", lit(rule.bit)) == 1, rule.name) for rule in policy.rules
    )
    return quality_df.withColumns(
        {
            "kept": policy.violations() == 0,
            "policy": lit(policy.version),
            "failed_rules": array_compact(array(*failed_names)).cast("array<string>"),
        }
    )


def filter_by_policy(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return the rows that pass the policy, with their columns unchanged."""
    quality_df = evaluate_quality(
        docs.select(struct("*").alias("document"), "text"), policy.rules
    )
    return quality_df.filter(policy.violations() == 0).select("document.*")


def rule_ablation(
    quality_df: DataFrame, policy: Policy = STANDARD, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Report each rule's impact under a policy. Empty input produces no rows.

    ``n_failed`` counts the documents that fail the rule. ``n_decisive`` and ``decisive_words`` count
    the documents and words whose outcome depends on that rule alone: they would be kept if an
    ``enforced`` rule were removed, or rejected if an unenforced rule were added. ``implied`` is the
    bitmask of other rules failed by every document that fails this one.
    """
    rule_structs = ", ".join(f"('{rule.name}', {1 << rule.bit}L)" for rule in rules)
    fails_rule = "failures & bit <> 0"
    is_decisive = f"failures & (bit | {policy.mask}L) = bit"
    return (
        _aggregate_failure_patterns(quality_df)
        .selectExpr("*", f"inline(array({rule_structs})) AS (rule, bit)")
        .groupBy("rule", expr(f"bit & {policy.mask}L <> 0").alias("enforced"))
        .agg(
            expr(f"sum(if({fails_rule}, n_documents, 0)) AS n_failed"),
            expr(f"sum(if({is_decisive}, n_documents, 0)) AS n_decisive"),
            expr(f"sum(if({is_decisive}, n_words, 0)) AS decisive_words"),
            expr(
                f"coalesce(bit_and(failures & ~bit) FILTER (WHERE {fails_rule}), 0) AS implied"
            ),
        )
    )


def compare_policies(
    quality_df: DataFrame, old_policy: Policy, new_policy: Policy
) -> DataFrame:
    """Count documents and words for each observed combination of ``kept_before`` and ``kept_after``."""
    group_cols = (old_policy.violations() == 0).alias("kept_before"), (
        new_policy.violations() == 0
    ).alias("kept_after")
    agg_exprs = F.sum("n_documents").alias("n_documents"), F.sum("n_words").alias(
        "n_words"
    )
    return _aggregate_failure_patterns(quality_df).groupBy(*group_cols).agg(*agg_exprs)


def _aggregate_failure_patterns(quality_df: DataFrame) -> DataFrame:
    """Count documents and words per distinct ``failures`` bitmask."""
    agg_exprs = expr("count(*) AS n_documents"), expr(
        "sum(measures.n_words) AS n_words"
    )
    return quality_df.groupBy("failures").agg(*agg_exprs)
