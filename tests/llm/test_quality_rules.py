import pytest

from hopweave.llm import quality_rules
from hopweave.llm.quality_rules import (
    CIVIL,
    MINIMAL,
    RULES,
    STANDARD,
    STRICT,
    Rule,
    apply_policy,
    evaluate_quality,
)
from tests.llm.corpora import (
    by_id,
    make_numbered_documents,
    generate_prose,
    with_clashing_columns,
)

CLEAN_TEXT = generate_prose(0, 200)
WORDS = CLEAN_TEXT.split()

# Synthetic texts, each designed to fail the named rule.
FAILING_TEXT_BY_RULE = {
    "too_few_words": " ".join(WORDS[:19]),
    "repeated_passages": f"{CLEAN_TEXT} {' '.join(WORDS[:40])}",
    "short_words": " ".join(word[:2] for word in WORDS),
    "long_words": " ".join(word * 4 for word in WORDS),
    "many_symbols": " | ".join(WORDS),
    "few_letter_words": " -- ".join(WORDS),
    "shouting": CLEAN_TEXT.upper(),
    "many_digits": " ".join(f"{word}{i:07}" for i, word in enumerate(WORDS)),
    "no_stop_words": " ".join(f"x{word}" for word in WORDS),
    "one_word_dominates": " buy ".join(WORDS),
    "small_vocabulary": "this and that " * 30,
    "repeated_lines": f"{CLEAN_TEXT}\n{CLEAN_TEXT}",
    "bullet_list": "\n".join(f"• {line}" for line in CLEAN_TEXT.split("\n")),
    "cut_off_lines": CLEAN_TEXT.replace(".\n", "…\n"),
    "under_fifty_words": " ".join(WORDS[:49]),
    "many_duplicate_lines": CLEAN_TEXT + "\nReply." * 9,
    "unfinished_lines": CLEAN_TEXT.replace(".", ""),
    "abusive": f"{CLEAN_TEXT} You stupid Idiot!",
}


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    """Return quality evaluation results read back from Parquet, without the text column."""
    path = str(tmp_path_factory.mktemp("quality") / "ledger")
    evaluate_quality(
        make_numbered_documents(spark, [CLEAN_TEXT, *FAILING_TEXT_BY_RULE.values()])
    ).drop("text").write.parquet(path)
    return spark.read.parquet(path)


def test_each_rule_flags_its_failing_text_and_passes_clean_text(ledger):
    clean_failures, *failures_per_text = by_id(
        apply_policy(ledger, STRICT), "failed_rules"
    )
    assert clean_failures == []
    assert [
        name
        for name, failures in zip(FAILING_TEXT_BY_RULE, failures_per_text)
        if name in failures
    ] == [rule.name for rule in RULES]


def test_policies_differ_only_by_rule_bitmask(ledger):
    for policy in (MINIMAL, STANDARD, CIVIL, STRICT):
        for row in apply_policy(ledger, policy).collect():
            assert (row.kept, row.policy) == (
                not row.failures & policy.mask,
                policy.version,
            )
    transitions = {
        row[:2]: row.n_documents
        for row in quality_rules.compare_policies(ledger, STANDARD, STRICT).collect()
    }
    assert transitions == {(True, True): 1, (True, False): 4, (False, False): 14}


def test_ablation_matches_toggling_each_rule(ledger):
    rows = ledger.collect()
    report = {
        row.rule: row for row in quality_rules.rule_ablation(ledger, STANDARD).collect()
    }
    for rule in RULES:
        rule_mask, toggled_mask = 1 << rule.bit, STANDARD.mask ^ 1 << rule.bit
        changed = [
            row
            for row in rows
            if bool(row.failures & STANDARD.mask) != bool(row.failures & toggled_mask)
        ]
        n_failed = sum(bool(row.failures & rule_mask) for row in rows)
        expected = (
            rule in STANDARD.rules,
            n_failed,
            len(changed),
            sum(row.measures.n_words for row in changed),
        )
        assert report[rule.name][1:5] == expected
    assert report["too_few_words"].implied >> 14 & 1


def test_new_threshold_is_evaluated_from_stored_metrics(ledger):
    reevaluated_df = quality_rules.with_failures(
        ledger, [Rule(40, "very_long", "n_words > 300")]
    )
    assert all(
        row.failures == (row.measures.n_words > 300) << 40
        for row in reevaluated_df.collect()
    )
    with pytest.raises(ValueError, match="bit of its own"):
        quality_rules.with_failures(ledger, [RULES[0], RULES[0]])


def test_threshold_boundaries_are_exact(spark):
    boundary_text = " ".join([*WORDS[:85], *WORDS[:15]])
    texts = [
        " ".join(WORDS[:20]),
        boundary_text,
        boundary_text.replace(WORDS[50] + " " + WORDS[51], "joined"),
    ]
    assert by_id(
        apply_policy(evaluate_quality(make_numbered_documents(spark, texts)), MINIMAL),
        "kept",
    ) == [True, True, False]


def test_filter_by_policy_preserves_input_columns(spark):
    docs = with_clashing_columns(
        make_numbered_documents(
            spark, [CLEAN_TEXT, None, "", FAILING_TEXT_BY_RULE["shouting"]]
        )
    )
    assert (
        quality_rules.filter_by_policy(docs).collect()
        == docs.filter("doc_id = 0").collect()
    )


def test_standard_policy_agrees_with_sample_labels(spark, medium_dir):
    docs, labels = (
        spark.read.parquet(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    evaluated_df = apply_policy(evaluate_quality(docs.join(labels, "doc_id"))).filter(
        MINIMAL.violations() == 0
    )
    assert evaluated_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.99


def test_civil_policy_rejects_only_toxic_documents_among_those_passing_standard(
    spark, medium_dir
):
    docs, labels = (
        spark.read.parquet(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    evaluated_df = apply_policy(
        evaluate_quality(docs.join(labels, "doc_id")), CIVIL
    ).filter(STANDARD.violations() == 0)
    assert {row.toxic for row in evaluated_df.filter("NOT kept").collect()} == {1}
