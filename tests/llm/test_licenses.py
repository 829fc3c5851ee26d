import re

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meterloom.llm.license_rules import RULES
from meterloom.llm.licenses import (
    Detection,
    LicenseScanner,
    resolve_overlaps,
    scan_licenses,
)
from tests.compare import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df

SCANNER = LicenseScanner(RULES)


def scan_texts(texts):
    return SCANNER.scan(pa.record_batch({"doc_id": [0] * len(texts), "text": texts}))[
        "detections"
    ]


# These notices are synthetic test data and do not describe this library's license.
@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Released under the MIT License.", ["mit"]),
        ("See the GNU Lesser General Public\n# License for details.", ["lgpl"]),
        ("the GNU General Public License, version 3.", ["gpl-3.0"]),
        (
            "GNU General Public License as published by the Free Software Foundation; either version 2 of the"
            " License, or (at your option) any later version.",
            ["gpl-2.0-or-later"],
        ),
        ("LGPLv2.1 or AGPLv3", ["lgpl-2.1", "agpl-3.0"]),
        ("Apache License, Version 2.0", ["apache-2.0"]),
        ("CC BY-NC-SA 4.0, but the logo is CC-BY", ["cc-by-nc-sa-4.0", "cc-by"]),
        (
            "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
            ["cc-by-nc-nd-4.0"],
        ),
        ("https://creativecommons.org/licenses/by-sa/3.0/", ["cc-by-sa-3.0"]),
        ("// SPDX-License-Identifier: GPL-2.0-or-later", ["gpl-2.0-or-later"]),
        (
            "Copyright (c) 2019 Somebody. Tous droits réservés.",
            ["copyright", "all-rights-reserved"],
        ),
        (
            "They submit licenses; the Apache helicopter; a 50cc bypass; MITé license.",
            [],
        ),
    ],
)
def test_keeps_only_most_specific_detection(text, labels):
    assert [
        detection.label
        for detection in scan_texts([text])[0]
        if not detection.suppressed
    ] == labels


@given(st.tuples(*[st.from_regex(rule.pattern, fullmatch=True) for rule in RULES]))
@settings(
    max_examples=25,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
def test_keyword_prefilter_has_no_false_negatives(examples):
    assert len(RULES) > 250
    for rule_index, detections in enumerate(scan_texts(list(examples))):
        rule_labels = [
            detection.label for detection in detections if detection.rule == rule_index
        ]
        assert rule_labels and re.fullmatch(r"[a-z0-9.-]+", rule_labels[0]), (
            RULES[rule_index],
            examples[rule_index],
        )


def test_resolves_overlaps_by_priority_then_containment():
    outer = (0, 6, 0, "", 1)
    inner = (1, 3, 1, "", 1)
    same_span = (0, 6, 2, "", 1)
    partial_overlap = (5, 8, 3, "", 1)
    long_low_priority = (10, 20, 4, "", 1)
    short_high_priority = (12, 13, 5, "", 2)
    detections = [
        Detection(*fields)
        for fields in (
            outer,
            inner,
            same_span,
            partial_overlap,
            long_low_priority,
            short_high_priority,
        )
    ]
    assert [
        detection.rule
        for detection in resolve_overlaps(detections)
        if not detection.suppressed
    ] == [0, 3, 5]


def test_scans_full_text_of_every_row(spark):
    data = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, f"{EDGE_CASE_TEXTS[-1]} MIT-License")] * 2,
    ]
    results = rows(scan_licenses(make_documents_df(spark, data)))
    assert results[:2] == [(None, 40_002, [(40_000, 40_002, 3, "mit", 1, False)])] * 2
    assert results[2:] == [
        (i, n, []) for i, n in enumerate([0, 0, 0, 1, 1, 1, 5, 1, 3_000, 40_000])
    ]
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
