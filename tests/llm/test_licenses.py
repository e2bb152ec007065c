import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hopweave.llm.license_rules import RULES, LicenseRule
from hopweave.llm.licenses import detect_licenses
from tests.llm import brute_force
from tests.llm.corpora import by_id, make_numbered_documents, generate_prose

LICENSES_BY_STATEMENT = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "See the GNU Lesser General Public License for details": ["lgpl"],
    "under the terms of the GNU Affero General\n * Public License v3.0": ["agpl-3.0"],
    "GNU General Public License as published by the Free Software Foundation; either version 2": [
        "gpl-2.0"
    ],
    "SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "and/or other materials provided with the distribution.\n\nTHIS SOFTWARE IS PROVIDED": [
        "bsd-2-clause"
    ],
    "The name may not be used to endorse or promote products derived from this software": [
        "bsd-3-clause"
    ],
    "MPL 1.1 (the License); you may not use this file except in compliance with the License": [
        "mpl-1.1"
    ],
    "Dual: GPLv2 or MPL-2.0": ["gpl-2.0", "mpl-2.0"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "https://creativecommons.org/licenses/by-nc-sa/": ["cc-by-nc-sa"],
    "© 2020. Tous droits réservés.": ["all-rights-reserved"],
    "Er kam mit einer license plate; submit licenses; the Apache helicopter; general public": [],
    generate_prose(0, 500): [],
}


def detections(text, rules):
    """Return the expected (start, end, rule, kept) tuples by applying every rule and comparing all match pairs."""
    padded_text = f" {' '.join(brute_force.alphanumeric_words(text))} "
    spans = [
        (
            padded_text[: match.start()].count(" ") - 1,
            padded_text[: match.end()].count(" "),
            (-rule.confidence, rule_index),
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(f"(?<= )(?:{rule.pattern})(?= )", padded_text)
    ]

    def contains(outer, inner):
        return (
            outer[0] <= inner[0]
            and outer[1] >= inner[1]
            and (outer[:2] != inner[:2] or outer[2] < inner[2])
        )

    outermost = [
        span for span in spans if not any(contains(other, span) for other in spans)
    ]
    unsuppressed = [
        a
        for a in outermost
        if not any(b[0] < a[1] and a[0] < b[1] and b[2] < a[2] for b in outermost)
    ]
    return sorted(
        (span[0], span[1], span[2][1], span in unsuppressed) for span in spans
    )


def test_statements_get_their_most_specific_label(spark):
    assert by_id(
        detect_licenses(make_numbered_documents(spark, LICENSES_BY_STATEMENT)),
        "licenses",
    ) == list(LICENSES_BY_STATEMENT.values())


def test_overlap_suppression_matches_brute_force(spark):
    rng = random.Random(4)
    patterns = [" ".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(14)]
    rules = [
        LicenseRule(p, (p[0],), p, rng.choice((0.5, 0.7, 0.9)))
        for p in [*patterns, *patterns[:3]]
    ]
    texts = [" ".join(rng.choices("abcd", k=rng.randint(0, 25))) for _ in range(200)]
    for text, actual in zip(
        texts,
        by_id(
            detect_licenses(make_numbered_documents(spark, texts), rules), "detections"
        ),
    ):
        assert sorted(
            (span.start, span.end, span.rule, span.kept) for span in actual
        ) == detections(text, rules)


@settings(max_examples=12, deadline=None, derandomize=True)
@given(st.data())
@pytest.mark.parametrize("first", range(0, len(RULES), 20))
def test_keyword_prefilter_has_no_false_negatives(first, data):
    for rule in RULES[first : first + 20]:
        example = data.draw(st.from_regex(rule.pattern, fullmatch=True))
        assert set(rule.keywords) & set(example.split()), rule


def test_handles_thousands_of_detections_in_one_text(spark):
    [row] = detect_licenses(
        make_numbered_documents(spark, ["under the MIT license. " * 20_000])
    ).collect()
    assert (len(row.detections), sum(span.kept for span in row.detections)) == (
        40_000,
        20_000,
    )


def test_query_plan_has_no_python_udf_or_shuffle(spark, small_dir, capsys):
    detect_licenses(spark.read.parquet(f"{small_dir}/documents.parquet")).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
