"""Tests for license scanning. Notices are synthetic or deliberately altered from real ones."""

import textwrap

import pytest
from pyspark.sql.functions import lit

from flowloom.llm.licenses.matching import LicenseMatcher, tokenize
from flowloom.llm.licenses.scan import scan_licenses
from flowloom.llm.licenses.templates import (
    DEFAULT_TEMPLATES,
    LICENSE_GRANTS,
    LICENSE_NAMES,
    Template,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text

MATCHER = LicenseMatcher(DEFAULT_TEMPLATES)


def strip_brackets(wording: str) -> str:
    return wording.replace("[", "").replace("]", "")


def test_detects_every_template_when_line_wrapped_inside_other_text(spark):
    texts = [
        f"{random_text(seed, 300)} "
        + textwrap.indent(textwrap.fill(strip_brackets(template.wording), 40), " * ")
        + f" {random_text(-seed, 300)}"
        for seed, template in enumerate(DEFAULT_TEMPLATES)
    ]
    rows = collect_sorted_rows(
        scan_licenses(make_documents(spark, dict(enumerate(texts)))),
        "doc_id",
        "licenses",
    )
    assert [licenses for _, licenses in rows] == [
        [template.license] for template in DEFAULT_TEMPLATES
    ]


@pytest.mark.parametrize(
    "text, licenses",
    [
        ("Released under the MIT License.", ["MIT"]),
        ("(c) Example Ltd, ALL RIGHTS RESERVED", ["Proprietary"]),
        ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        ("Licensed under CC BY 4.0.", ["CC-BY-4.0"]),
        ("Use it under the GNU General Public License, version 2.", ["GPL-2.0"]),
        (
            "Under the MIT license or the Apache License, Version 2.0.",
            ["Apache-2.0", "MIT"],
        ),
        ("No warranty. Licensed under the MIT License.", ["MIT"]),
        (
            "Generated file, do not edit. SPDX-License-Identifier: Apache-2.0",
            ["Apache-2.0"],
        ),
        ("Do not copy; all rights reserved.", ["Proprietary"]),
        ("This work is not licensed under the MIT License.", []),
        ("Take note. It is no longer licensed under the MIT License.", []),
        ("This work is licensed under the Apache License, Version 1.1.", []),
        (
            "This work is licensed under the GNU General Public License, version 2.5.",
            [],
        ),
        (
            strip_brackets(LICENSE_GRANTS["MIT"]).replace(
                "without restriction", "without commercial use"
            ),
            [],
        ),
        ("A driving license is needed to rent a car.", []),
    ],
)
def test_confirmation_depends_on_exact_wording(text, licenses):
    findings = MATCHER.findings(tokenize(text))
    assert (
        sorted(
            finding["license"]
            for finding in findings
            if finding["status"] != "unconfirmed"
        )
        == licenses
    )


GPL_2_ONLY = (
    "This program is free software; you can redistribute it and/or modify it under the terms of"
    " the GNU General Public License version 2 as published by the Free Software Foundation."
)
UNCONFIRMED_LICENSE_TEXTS = [
    strip_brackets(LICENSE_GRANTS["LGPL-3.0"]).replace("version 3", "version 2.1"),
    "This work is licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 3.0.",
    "This work is not licensed under the MIT License.",
]


@pytest.mark.parametrize(
    "text, license",
    [
        (GPL_2_ONLY, "GPL-2.0"),
        (f"All rights reserved. {UNCONFIRMED_LICENSE_TEXTS[0]}", "Proprietary"),
        (f"{UNCONFIRMED_LICENSE_TEXTS[1]} Its code has the MIT License.", "MIT"),
    ],
)
def test_detects_notice_when_other_templates_rank_higher(text, license):
    (finding,) = MATCHER.findings(tokenize(text))
    assert (
        finding["license"] == license
        and finding["status"] != "unconfirmed"
        and finding["rank"] > 3
    )


@pytest.mark.parametrize("other", UNCONFIRMED_LICENSE_TEXTS)
def test_unconfirmed_match_does_not_mask_valid_notice(other):
    for license, wording in [*DEFAULT_TEMPLATES, ("MIT", "Code: MIT License.")]:
        for text in (
            f"{strip_brackets(wording)} {other}",
            f"{other} {strip_brackets(wording)}",
        ):
            findings = MATCHER.findings(tokenize(text))
            confirmed = {
                finding["license"]
                for finding in findings
                if finding["status"] != "unconfirmed"
            }
            assert confirmed == {license}, text


def test_reports_word_level_diff():
    (verbatim,) = MATCHER.findings(tokenize(strip_brackets(LICENSE_GRANTS["MIT"])))
    assert (verbatim["status"], verbatim["rank"]) == ("verbatim", 1) and verbatim[
        "saved_bytes"
    ] > 150
    (modified,) = MATCHER.findings(
        tokenize(
            strip_brackets(LICENSE_GRANTS["MIT"]).replace("free of charge", "for a fee")
        )
    )
    assert (modified["license"], modified["status"]) == ("MIT", "unconfirmed")
    assert (modified["missing"], modified["added"]) == (
        ["free", "of", "charge"],
        ["for", "a", "fee"],
    )


def test_handles_edge_case_rows_and_notice_at_end_of_long_text(spark):
    long_text = f"{random_text(1, 100_000)}.\nAll rights reserved."
    docs = make_documents(
        spark, dict(enumerate(EDGE_CASE_TEXTS)), *[(None, long_text)] * 2
    )
    rows = scan_licenses(docs.withColumn("notices", lit(1))).collect()
    assert [row.licenses for row in rows] == [[]] * len(EDGE_CASE_TEXTS) + [
        ["Proprietary"]
    ] * 2
    (notice,) = rows[-1].notices
    assert long_text[notice.block_start : notice.block_end] == "All rights reserved."
    assert scan_licenses(make_documents(spark, {})).collect() == []


def test_custom_templates(spark):
    templates = [Template("House", "Shared under the house rules of the institute")]
    docs = make_documents(
        spark, {1: "Shared under the house rules of the Institute!", 2: "house rules"}
    )
    assert collect_sorted_rows(
        scan_licenses(docs, templates, cues="house"), "doc_id", "licenses"
    ) == [
        (1, ["House"]),
        (2, []),
    ]


def test_detects_license_names_without_other_cues(spark):
    cases = [
        (f"Released under {name}.", license)
        for license, names in LICENSE_NAMES.items()
        for name in names
    ]
    cases += [
        ("This work is released under Apache-2.0.", "Apache-2.0"),
        ("Distributed under the BSD 3-Clause terms.", "BSD-3-Clause"),
        ("Terms: bsd_2.0\n * CLAUSE", "BSD-2-Clause"),
        (f"{random_text(1, 500)} under MPL\u20112 {random_text(2, 500)}", "MPL-2.0"),
    ]
    docs = make_documents(
        spark, {doc_id: text for doc_id, (text, _) in enumerate(cases)}
    )
    assert collect_sorted_rows(scan_licenses(docs), "doc_id", "licenses") == [
        (doc_id, [license]) for doc_id, (_, license) in enumerate(cases)
    ]


def test_cues_are_derived_from_custom_templates(spark):
    templates = [Template("House", "Shared under the [Öz Bilgi rules 1.5]")]
    docs = make_documents(
        spark, {1: "By ÖZ-BILGİ RULES 1.5.0", 2: "By Öz Bilgi rules 1.6"}
    )
    assert collect_sorted_rows(
        scan_licenses(docs, templates), "doc_id", "licenses"
    ) == [(1, ["House"]), (2, [])]
