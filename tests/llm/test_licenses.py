import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    normalize_rows,
    create_documents_df,
    enumerate_texts,
    generate_text,
)
from txguard.llm import license_notices
from txguard.llm.licenses import fit_license_model, scan_licenses


@pytest.fixture(scope="module")
def model(spark):
    return fit_license_model(spark)


def detect_licenses(spark, model, texts: list[str]) -> list[list[str]]:
    result_df = scan_licenses(create_documents_df(spark, enumerate_texts(texts)), model)
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    return [row.licenses for row in result_df.orderBy("doc_id").collect()]


def test_held_out_accuracy(model):
    assert model.held_out_accuracy > 0.97
    assert model.unseen_wording_accuracy > 0.7


def test_detects_every_notice_embedded_in_document(spark, model):
    cases = [
        (family, text)
        for family, texts in license_notices.NOTICES.items()
        for text in texts
    ]
    texts = [f"{generate_text(1)}.\n{text}.\n{generate_text(2)}" for _, text in cases]
    assert detect_licenses(spark, model, texts) == [[family] for family, _ in cases]


def test_generalizes_to_unseen_wording(spark, model):
    cases = {
        "# This program is free software: you can redistribute it and/or modify\n"
        "# it under the terms of the GNU General Public License as published by\n"
        "# the Free Software Foundation.": ["GPL"],
        "Copyright 2031 Example Ltd. ALL RIGHTS RESERVED": ["Proprietary"],
        "Code: licensed under the MIT license.\n"
        "Text: licensed under CC BY-SA 4.0.": ["CC-BY-SA", "MIT"],
        "Licensed under the Frobnitz License.": ["unknown"],
        "This work is licensed under the Eclipse Public License.": ["unknown"],
        "The pilot got a license last spring.": [],
        "Workers marched for their rights.": [],
    }
    assert detect_licenses(spark, model, list(cases)) == list(cases.values())


def test_detects_name_only_notices(spark, model):
    cases = {
        "Released under the GNU GPL v3": ["GPL"],
        "CC BY-NC 4.0": ["CC-BY-NC"],
        "Creative Commons Attribution-ShareAlike 4.0": ["CC-BY-SA"],
        "Photo: CC0 1.0 Universal": ["Public-Domain"],
        "My cousin studied law at MIT.": [],
        "Wir fahren mit dem Zug.": [],
    }
    assert detect_licenses(spark, model, list(cases)) == list(cases.values())


def test_detects_every_license_name_in_unseen_wording(spark, model):
    cases = [
        (family, name)
        for family, names in license_notices.LICENSE_NAMES.items()
        for name in names
    ]
    texts = [
        f"Our course notes are licensed to you under the {name} 2.1."
        for _, name in cases
    ]
    assert detect_licenses(spark, model, texts) == [[family] for family, _ in cases]


def test_restrictive_license_is_not_classified_as_more_permissive(spark, model):
    cases = {
        "Released under Creative Commons Attribution Non-Commercial Share Alike 2.5": [
            "CC-BY-NC"
        ],
        "Released under Creative Commons Attribution-NoDerivs 3.0": ["CC-BY-ND"],
        "Licensed under CC BY 4.0 for noncommercial use only": ["unknown"],
        "Licensed under CC BY-SA-NC": ["unknown"],
        "Licensed under the Affero GPL": ["unknown"],
    }
    assert detect_licenses(spark, model, list(cases)) == list(cases.values())


def test_handles_dual_licensing_and_negation(spark, model):
    cases = {
        "Released under the MPL 2.0 or the LGPLv3, as you prefer": ["LGPL", "MPL"],
        "SPDX-License-Identifier: GPL-2.0-only OR BSD-2-Clause": ["BSD", "GPL"],
        "Our artwork is not licensed under the ISC License": [],
    }
    assert detect_licenses(spark, model, list(cases)) == list(cases.values())


def test_ignores_licenses_referenced_within_full_license_text(spark, model):
    """Use synthetic terms between the title and closing words of a real license."""
    title = "  GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007"
    terms = "You may combine it with a work licensed under the GNU Affero General Public License."
    ending = "Or use the GNU Lesser General\nPublic License instead of this License."
    notice = "All rights reserved."
    other_title = "Mozilla Public License Version 2.0"
    cases = {
        (title, terms, ending): ["GPL"],
        (notice, title, terms, ending): ["GPL", "Proprietary"],
        (title, terms, ending, notice, title, terms, ending): ["GPL", "Proprietary"],
        (title, terms): ["AGPL", "GPL"],
        (other_title, terms, title, ending): ["AGPL", "GPL", "MPL"],
    }
    assert detect_licenses(spark, model, list(map("\n\n".join, cases))) == list(
        cases.values()
    )


def test_handles_edge_case_rows(spark, model):
    notice = f"{generate_text(8, 20_000)}\n\nAll rights reserved."
    licensed_rows = [(None, notice), (None, notice), (5, notice)]
    result_df = scan_licenses(
        create_documents_df(spark, EDGE_CASE_ROWS + licensed_rows), model
    ).select("doc_id", "licenses")
    expected = [(i, []) for i, _ in EDGE_CASE_ROWS] + [
        (i, ["Proprietary"]) for i, _ in licensed_rows
    ]
    assert normalize_rows(result_df.collect()) == normalize_rows(expected)
    assert scan_licenses(create_documents_df(spark, []), model).collect() == []
