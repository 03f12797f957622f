"""Test license detection rules. All notices are synthetic."""

import re

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    lower_ascii,
    with_extra_columns,
    write_corpus,
)
from tests.support import read_rows, collect_sorted_rows
from wagemill.llm.licenses import (
    Detection,
    Rule,
    LicenseScanner,
    read_rules,
    resolve_overlaps,
    scan_licenses,
)
from wagemill.llm.queries import license_scan

RULES = read_rules()
SCANNER = LicenseScanner(RULES)
FAMILIES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


@settings(deadline=None, max_examples=12, suppress_health_check=list(HealthCheck))
@given(data=st.data())
@pytest.mark.parametrize("tier", dict.fromkeys(rule.tier for rule in RULES))
def test_keyword_prefilter_has_no_false_negatives(tier, data):
    for rule in RULES:
        if rule.tier == tier:
            example = data.draw(
                st.from_regex(
                    rule.pattern.replace(r"\S+", "x").replace(r"\d", "2"),
                    fullmatch=True,
                )
            )
            assert f" {rule.keyword}" in f" {example}", rule


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Released under the MIT License.", ["mit"]),
        ("// SPDX-License-Identifier: GPL-2.0-or-later", ["gpl-2.0-or-later"]),
        (" * Licensed under the Apache\n * License, Version 2.0", ["apache-2.0"]),
        (
            "Licensed under CC BY-NC-SA 4.0. All rights reserved.",
            ["all-rights-reserved", "cc-by-nc-sa"],
        ),
        ("the GNU Lesser General Public License", ["lgpl"]),
        ("the GNU Affero General Public License, version 3", ["agpl-3.0"]),
        (
            "GNU General Public License as published by the Free Software Foundation; either version 2 of the "
            "License, or (at your option) any later version.",
            ["gpl-2.0-or-later"],
        ),
        ("See https://creativecommons.org/licenses/by-sa/4.0/", ["cc-by-sa"]),
        ("This is not licensed under the MIT License but under GPLv3.", ["gpl-3.0"]),
        ("Tous droits réservés.", ["all-rights-reserved"]),
        (
            "The film takes artistic license. We submit license forms and permit licenses.",
            [],
        ),
    ],
)
def test_detects_most_specific_license(text, expected):
    _, _, licenses, scores = SCANNER.scan(pa.array(["", text, "no notice"]))
    assert licenses == [[], expected, []] and (scores > 0).tolist() == [
        False,
        bool(expected),
        False,
    ]


@given(st.sets(st.tuples(st.integers(0, 8), st.integers(1, 5), st.integers(1, 3))))
def test_detection_is_suppressed_iff_contained_in_equal_or_higher_priority_match(spans):
    detections = [
        Detection(Rule("x", "x", "x", "x", priority, 1), start, start + size)
        for start, size, priority in spans
    ]

    def suppresses(outer: Detection, inner: Detection) -> bool:
        return (
            outer.rule.priority >= inner.rule.priority
            and outer.start <= inner.start
            and inner.end <= outer.end
        )

    assert dict(resolve_overlaps(detections)) == {
        detection: any(
            suppresses(other, detection) for other in detections if other != detection
        )
        for detection in detections
    }


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs = with_extra_columns(
        create_df(spark, [(None, "GPL"), (None, "GPL"), (1, None)]), "score", "other"
    )
    assert collect_sorted_rows(scan_licenses(docs), "doc_id", "score", "other") == [
        (None, 0.35, "other")
    ] * 2 + [(1, 0, "other")]
    assert scan_licenses(create_df(spark, [])).collect() == []


def test_report_counts_license_family_mentions_even_when_suppressed(
    spark, sample_dir, tmp_path
):
    tricky_texts = [
        "MIT-license, mit\nLICENSE; not licensed under the Apache License",
        "mit",
        "license",
        "émit license",
    ]
    tricky_texts += [
        "Lesser General_Public License",
        "mit licenses",
        "x " * 50_000 + "mit license " * 3000,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *tricky_texts,
        *(row["text"] for row in read_rows(sample_dir, "documents")),
    ]
    report = collect_sorted_rows(
        license_scan(spark, write_corpus(tmp_path, documents=enumerate(texts)))
    )
    assert len(report) == len(texts)
    for (_, *match_stats, labels, score), text in zip(report, texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
        family_by_position = {
            i - phrase.count(" "): label
            for i, word in enumerate(words)
            if word == "license"
            for phrase, label in FAMILIES.items()
            if words[max(i - phrase.count(" "), 0) : i + 1] == phrase.split()
        }
        families = sorted(set(family_by_position.values()))
        assert match_stats == [
            len(words),
            len(family_by_position),
            min(family_by_position, default=None),
            max(family_by_position, default=None),
            ",".join(families),
        ]
        assert set(families) <= set(labels.split(",")) and 0 <= score <= 1
