"""Detect license statements with prioritized pattern rules, using only Spark SQL functions.

Each text is tokenized into words. A single set intersection finds the rule keywords it contains, and
only the rules for those keywords are evaluated, so most texts skip regex matching entirely.
Overlapping detections are then resolved in two steps:

1. Containment. A detection inside another is suppressed: "lesser general public license" does not also
   count as "general public license". For identical spans, the higher-priority rule is kept.
2. Priority. Among the rest, a detection that overlaps one from a higher-priority rule is suppressed.

Rules are prioritized by descending confidence, with ties broken by list order. All of this is a single
per-row expression, so no shuffle is needed.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    concat,
    flatten,
    from_json,
    get,
    lit,
    map_keys,
    regexp_like,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

from hopweave.llm.documents import alphanumeric_words, bind
from hopweave.llm.license_rules import RULES, LicenseRule

_RULE_TYPE = "struct<rule: int, priority: int, label: string, confidence: double, pattern: string>"


def detect_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Detect license statements in ``text`` and add the following columns.

    * ``n_words``: the word count. Words are runs of ASCII letters (lowercased), digits and other scripts.
    * ``detections``: all matches, sorted by ``start``. Each has zero-based word offsets ``start`` and
      ``end`` (exclusive), ``rule`` (an index into ``rules``), ``label``, ``confidence`` and a ``kept`` flag.
    * ``licenses``: the sorted distinct labels of the kept detections.
    * ``license_score``: their maximum confidence, or 0 if there are none.

    Null or empty text has no words and no detections; long text is not truncated. Rows are processed
    independently, so duplicates are preserved and empty input gives empty output. Other columns pass
    through unchanged, including nulls; the added columns replace any with the same name.
    """
    # Temporarily store the words in ``detections`` to avoid overwriting any other input column.
    words = col("detections")
    columns = {
        "n_words": size(words).cast("bigint"),
        "detections": bind(_matches(words, rules), _resolve_overlaps),
    }
    kept_detections = F.filter("detections", lambda detection: detection["kept"])
    return (
        docs.withColumn("detections", alphanumeric_words("text"))
        .withColumns(columns)
        .withColumn("licenses", array_sort(array_distinct(kept_detections["label"])))
        .withColumn(
            "license_score",
            coalesce(array_max(kept_detections["confidence"]), lit(0.0)),
        )
    )


def _matches(words: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return all matches of the rules that have a keyword in ``words``, sorted by start offset."""
    rules_by_keyword: dict[str, list[dict]] = {}
    ranked_rules = sorted(enumerate(rules), key=lambda entry: -entry[1].confidence)
    for priority, (index, rule) in enumerate(ranked_rules):
        pattern = f"(?<= )(?:{rule.pattern})(?= )"
        entry = dict(
            rule=index,
            priority=priority,
            label=rule.label,
            confidence=rule.confidence,
            pattern=pattern,
        )
        for keyword in rule.keywords:
            rules_by_keyword.setdefault(keyword, []).append(entry)
    rule_lookup = from_json(
        lit(json.dumps(rules_by_keyword)), f"map<string, array<{_RULE_TYPE}>>"
    )

    def apply_rules(candidate_rules: Column) -> Column:
        text = concat(lit(" "), array_join(words, " "), lit(" "))
        return bind(
            when(size(candidate_rules) > 0, text),
            lambda text: find_matches(candidate_rules, text),
        )

    def find_matches(candidate_rules: Column, text: Column) -> Column:
        matching_rules = F.filter(
            candidate_rules, lambda rule: regexp_like(text, rule["pattern"])
        )
        return flatten(
            transform(matching_rules, lambda rule: _find_match_intervals(text, rule))
        )

    keywords = array_intersect(words, map_keys(rule_lookup))
    candidate_rules = array_distinct(
        flatten(transform(keywords, lambda keyword: rule_lookup[keyword]))
    )
    return sort_array(bind(candidate_rules, apply_rules))


def _find_match_intervals(text: Column, rule: Column) -> Column:
    """Find the word intervals that a rule matches by wrapping each match in brackets and locating them."""

    def extract_intervals(marked_words: Column) -> Column:
        indices = sequence(lit(0), size(marked_words) - 1)
        first_indices = F.filter(
            indices, lambda index: marked_words[index].startswith("[")
        )
        last_indices = F.filter(
            indices, lambda index: marked_words[index].endswith("]")
        )
        return zip_with(first_indices, last_indices, build_detection)

    def build_detection(first: Column, last: Column) -> Column:
        rule_fields = (
            rule[name].alias(name)
            for name in ("priority", "rule", "label", "confidence")
        )
        return struct(
            first.cast("bigint").alias("start"),
            (last + 1).cast("bigint").alias("end"),
            *rule_fields,
        )

    return bind(
        split(trim(regexp_replace(text, rule["pattern"], lit("[$0]"))), " "),
        extract_intervals,
    )


def _resolve_overlaps(matches: Column) -> Column:
    """Set each match's ``kept`` flag. Sorting per-word entries avoids comparing all pairs of matches."""

    def containment_key(match: Column) -> list[Column]:
        return [-match["end"], match["start"], match["priority"]]

    def priority_key(match: Column) -> list[Column]:
        return [~match["kept"], match["priority"]]

    # Under the containment key, a match that outranks another on that match's first word contains it.
    outermost = _suppress_by_rank(
        transform(matches, lambda match: match.withField("kept", lit(True))),
        containment_key,
        False,
    )
    resolved = bind(
        outermost, lambda remaining: _suppress_by_rank(remaining, priority_key, True)
    )
    return transform(resolved, lambda match: match.dropFields("priority"))


def _suppress_by_rank(
    matches: Column, rank_key: Callable[[Column], list[Column]], check_all_words: bool
) -> Column:
    """Clear ``kept`` on matches outranked on their first word, or on any word if ``check_all_words`` is set.

    Among the matches that cover a word, the one with the smallest ``rank_key`` ranks first.
    """

    def expand_to_word_entries(match: Column, match_index: Column) -> Column:
        rank_fields = [
            part.alias(f"rank_{i}") for i, part in enumerate(rank_key(match))
        ]
        return transform(
            sequence(match["start"], match["end"] - 1),
            lambda word: struct(
                word.alias("word"),
                *rank_fields,
                match_index.alias("number"),
                match.alias("match"),
            ),
        )

    def flag_entries(ranked_entries: Column) -> Column:
        def flag_entry(entry: Column, index: Column) -> Column:
            is_outranked = get(ranked_entries, index - 1)["word"].eqNullSafe(
                entry["word"]
            )
            should_check = lit(check_all_words) | (
                entry["word"] == entry["match"]["start"]
            )
            match = entry["match"].withField(
                "kept", entry["match"]["kept"] & ~(is_outranked & should_check)
            )
            return struct(entry["number"].alias("number"), match.alias("match"))

        return sort_array(transform(ranked_entries, flag_entry))

    def deduplicate_matches(sorted_entries: Column) -> Column:
        def is_first(entry: Column, index: Column) -> Column:
            return ~get(sorted_entries, index - 1)["number"].eqNullSafe(entry["number"])

        return F.filter(sorted_entries, is_first)["match"]

    return bind(
        bind(
            sort_array(flatten(transform(matches, expand_to_word_entries))),
            flag_entries,
        ),
        deduplicate_matches,
    )
