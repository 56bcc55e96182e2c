"""Tests for detecting licence notices and texts in synthetic documents with fictional authors."""

import pytest

from fevertrace.llm.licence_rules import (
    RULES,
    SENTENCE_PATTERNS,
    LICENCE_TERMS,
    LicenceRule,
)
from fevertrace.llm.licences import (
    LicenceCatalogue,
    filter_by_licence_terms,
    scan_licences,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_appends_columns,
    assert_row_subset,
    documents,
    in_order,
    prose,
    create_docs_from_texts,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

BSD = """/* Copyright (c) 2020 Some Author. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 *
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
ADVERTISING_CLAUSE = " * 3. All advertising materials mentioning features or use of this software do so.\n"
ENDORSEMENT_CLAUSE = """ * 4. No name may be used to endorse or promote products derived from this
 *    software without specific prior written permission.
"""
WARRANTY_DISCLAIMER = (
    '\nTHE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
)
MIT_GRANT = "Permission is hereby granted, free of charge, to any person\nobtaining a copy of it. "
MIT_CONDITION = (
    "The above copyright notice and this permission notice shall be included. "
)
GPL = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by the Free Software
# Foundation, either version {} of the License, or (at your option) any later version."""
CASES = {
    "Released under the MIT License.": (["MIT"], "permissive"),
    "no full stop\nLICENCED   UNDER the mit licence": (["MIT"], "permissive"),
    "Licensed under the Apache License, Version 2.0.": (["Apache-2.0"], "permissive"),
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "non-commercial"),
    "Shared under CC BY-NC-SA 3.0.": (["CC-BY-NC-SA-3.0"], "non-commercial"),
    "Available under Creative Commons Attribution-ShareAlike.": (
        ["CC-BY-SA"],
        "copyleft",
    ),
    "License: CC-BY-4.0": (["CC-BY-4.0"], "permissive"),
    "Licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: GPL-2.0-or-later": (["GPL-2.0-or-later"], "copyleft"),
    "Distributed under the AGPLv3.": (["AGPL-3.0-only"], "copyleft"),
    "It is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    GPL.format("", 3): (["GPL-3.0-or-later"], "copyleft"),
    GPL.format("Lesser ", 2.1): (["LGPL-2.1-or-later"], "copyleft"),
    "All rights reserved.": (["All-Rights-Reserved"], "proprietary"),
    "All rights reserved.\nLicensed under the MIT License.": (["MIT"], "permissive"),
    BSD + WARRANTY_DISCLAIMER: (["BSD-2-Clause"], "permissive"),
    BSD + ENDORSEMENT_CLAUSE + WARRANTY_DISCLAIMER: (["BSD-3-Clause"], "permissive"),
    BSD + ADVERTISING_CLAUSE + ENDORSEMENT_CLAUSE: (["BSD-4-Clause"], "permissive"),
    MIT_GRANT + MIT_CONDITION + WARRANTY_DISCLAIMER: (["MIT"], "permissive"),
    MIT_CONDITION + MIT_GRANT: ([], "unknown"),
    MIT_GRANT + "It must not be sold. " + MIT_CONDITION: ([], "unknown"),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "Licensed under the Imaginary License.": ([], "unknown"),
    "Released under MIT. Text. Released under GPLv2. Released under MIT.": (
        ["MIT", "GPL-2.0-only"],
        "copyleft",
    ),
    "She studied at MIT, under a tree, and has a driving licence.": ([], "unstated"),
}


@pytest.fixture(scope="module")
def findings(spark):
    return in_order(
        scan_licences(create_docs_from_texts(spark, CASES)), "licences", "terms"
    )


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_licences_and_terms(findings, number):
    text, expected = list(CASES.items())[number]
    assert findings[number] == expected, text


def test_rules_use_exactly_the_defined_patterns_and_terms():
    used_patterns = {
        name.removesuffix("?") for rule in RULES for name in rule.sentences.split()
    }
    assert used_patterns == SENTENCE_PATTERNS.keys() and {
        rule.terms for rule in RULES
    } == set(LICENCE_TERMS)


def test_first_matching_rule_takes_precedence_in_custom_catalogue(spark):
    rules = [
        LicenceRule("Both", "copyleft", "take give"),
        LicenceRule("Take", "permissive", "take"),
    ]
    patterns = {"take": "you may take", "give": "you must give"}
    docs = create_docs_from_texts(spark, ["You may take it. You must give it back!"])
    for ordered_rules, expected_licence in [(rules, "Both"), (rules[::-1], "Take")]:
        row = scan_licences(
            docs, LicenceCatalogue(patterns, ordered_rules, ["you"])
        ).first()
        assert (row.licences, row.sentence_ids) == (
            [expected_licence],
            ["take", "give"],
        )


def test_handles_edge_case_rows_conflicting_columns_and_empty_table(spark):
    rows = [*EDGE_CASE_ROWS, (950, f"{prose(1, 60_000)} All rights reserved")]
    docs = with_conflicting_columns(documents(spark, rows), "terms")
    result = scan_licences(docs)
    assert_appends_columns(result, docs, "licences", "terms", "sentence_ids")
    assert in_order(result, "licences", "terms")[:-1] == [([], "unstated")] * len(
        EDGE_CASE_ROWS
    )
    filtered_docs = filter_by_licence_terms(docs, ["unstated", "permissive"])
    assert_row_subset(filtered_docs, docs)
    assert filtered_docs.count() == len(EDGE_CASE_ROWS)
    assert scan_licences(create_docs_from_texts(spark, [])).collect() == []


def test_scan_does_not_shuffle(spark, larger_dir):
    docs = spark.read.parquet(f"{larger_dir}/documents.parquet")
    assert "Exchange" not in get_physical_plan(scan_licences(docs))
