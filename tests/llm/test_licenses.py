"""Tests for license signatures: the rule table, keyword prefilters and overlap resolution."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm import queries
from tastemill.llm.licenses import (
    parse_signatures,
    scan_licenses,
    load_default_signatures,
)
from tests.llm.corpus import (
    documents,
    numbered,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import bag, get_physical_plan

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "Photo: CC-BY. Text: CC BY-NC-SA 3.0": ["cc-by", "cc-by-nc-sa-3.0"],
    "Released under the MIT Licence.": ["mit"],
    "/* Licensed under the Apache\n * License, Version 2.0 */": ["apache-2.0"],
    "// SPDX-License-Identifier: LGPL-2.1-or-later": ["lgpl-2.1-or-later"],
    "see https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa-4.0"],
    "the GNU Lesser General Public License": ["lgpl"],
    "under the terms of the GNU General Public License as published by the Free Software"
    " Foundation; either version 2 of the License, or (at your option) any later version.": [
        "gpl-2.0-or-later"
    ],
    "Creative Commons Attribution-NonCommercial-NoDerivatives": ["cc-by-nc-nd"],
    "Copyright (c) 2020 Somebody. All Rights Reserved.": [
        "all-rights-reserved",
        "copyright",
    ],
    "Tous droits réservés.": ["all-rights-reserved"],
    "This file is NOT licensed under the MIT License.": ["denied"],
    "Er kam mit dem Apache-Hubschrauber; submit license plates by cc.": [],
}


def run_license_scan(spark, texts, signatures=None):
    return scan_licenses(numbered(spark, texts), signatures).orderBy("doc_id").collect()


def test_common_notices_get_most_specific_label(spark):
    rows = run_license_scan(spark, NOTICES)
    assert {row.text: row.licenses for row in rows} == NOTICES
    assert [row.license_score for row in rows[-2:]] == [0.05, 0]


def test_resolves_overlaps_by_priority_containment_and_order(spark):
    table = "[9 1.0]\nhigh cc DD\n[5 0.5]\nlong AA bb cc\ntwin aa BB cc\ninner BB\nbeside CC xx"
    rows = run_license_scan(
        spark, ["aa bb cc xx", "zz aa bb cc dd"], parse_signatures(table)
    )
    assert [row.licenses for row in rows] == [["beside", "long"], ["high", "inner"]]
    assert [
        (d.label, d.first_word, d.last_word, d.kept) for d in rows[1].detections
    ] == [
        ("long", 1, 3, False),
        ("twin", 1, 3, False),
        ("inner", 2, 2, True),
        ("high", 3, 4, True),
    ]


def test_keyword_prefilter_has_no_false_negatives():
    signatures = load_default_signatures()
    assert len({rule.pattern for rule in signatures}) == len(signatures) > 250
    for rule in signatures:

        @settings(max_examples=12, database=None)
        @given(st.from_regex(re.compile(rule.pattern, re.ASCII), fullmatch=True))
        def check_match(text):
            assert rule.keywords & set(text.split(" ")), rule
            label = re.fullmatch(rule.pattern, text).expand(rule.label)
            assert re.fullmatch(r"[a-z0-9.-]+", label)

        check_match()


def test_rule_requires_keyword_and_section():
    for table in ("[1 0.5]\nlabel no keyword", "label KEYWORD"):
        with pytest.raises(ValueError):
            parse_signatures(table)


def test_scan_preserves_rows_and_handles_empty_input(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()), "licenses")
    output_columns = "n_words", "detections", "licenses", "license_score"
    assert bag(scan_licenses(docs).drop(*output_columns)) == bag(
        docs.drop(*output_columns)
    )
    assert run_license_scan(spark, []) == []


def test_report_base_phrase_counts_match_brute_force(spark, tmp_path):
    phrases = [
        *queries.BASE_LICENSE_PHRASES.values(),
        "CC-BY",
        "nc",
        "by",
        "cc",
        "GNU General",
    ]
    phrases.append("émit license")
    rng = random.Random(0)
    texts = [
        rng.choice(" _\n.é").join(rng.choices(phrases, k=n % 9)) for n in range(300)
    ]
    rows = [
        *make_edge_case_rows(),
        *[(1000, text, None) for text in [*texts, *NOTICES, "cc by " * 20_000]],
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    expected = []
    for doc_id, text, _ in rows:
        lowered = (text or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        matches = {
            index: label
            for label, phrase in queries.BASE_LICENSE_PHRASES.items()
            for index in range(len(words))
            if words[index : index + len(phrase.split())] == phrase.split()
        }
        bounds = min(matches, default=None), max(matches, default=None)
        labels = ",".join(sorted(set(matches.values())))
        expected.append((doc_id, len(words), len(matches), *bounds, labels))
    report = queries.license_report(spark, str(tmp_path))
    assert "Exchange" not in get_physical_plan(report)
    assert bag(row[:6] for row in report.collect()) == bag(expected)
    for row in report.filter("n_base > 0").collect():
        assert (
            set(row.base_labels.split(",")) <= set(row.labels.split(","))
            and 0 < row.score <= 1
        )
