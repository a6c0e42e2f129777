"""Tests for license detection on common notices. Copyright holders and surrounding text are fictional."""

from feedlens.llm.licenses import scan_licenses
from tests.llm.corpora import make_documents_df, make_edge_case_rows

BSD_2 = """Copyright (c) 2020 Some One. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer.
"""
THIRD_CLAUSE = """3. Neither the name of the holder nor the names of its contributors may
   be used to endorse or promote products derived from this software without permission."""
MIT_GRANT = "# Permission is hereby granted, free of charge, to any\n# person obtaining a copy.\n"
MIT_NOTICE = (
    "# The above copyright notice and this permission notice shall be included in all."
)

LICENSE_CASES = {
    "Some prose.\nReleased under the MIT License.": (["MIT"], "permissive"),
    "a heading\nLICENSED UNDER THE APACHE LICENCE, VERSION 2.0": (
        ["Apache-2.0"],
        "permissive",
    ),
    "It is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0"],
        "copyleft",
    ),
    "Distributed under the GPLv2.": (["GPL-2.0"], "copyleft"),
    "Licensed under the GNU Lesser General Public License v2.1.": (
        ["LGPL-2.1"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: AGPL-3.0-only": (["AGPL-3.0"], "copyleft"),
    "Licensed under CC BY-NC 4.0. More prose.": (["CC-BY-NC-4.0"], "restricted"),
    "Available under Creative Commons Attribution-ShareAlike 4.0.": (
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    "Prose. © Some One, all rights reserved.": (["All-Rights-Reserved"], "proprietary"),
    "Licensed under the Teapot License.": (["Unknown"], "unknown"),
    "This is not licensed under the MIT License.": ([], "none"),
    "She studied under MIT staff and got a driving licence.": ([], "none"),
    BSD_2: (["BSD-2-Clause"], "permissive"),
    BSD_2 + THIRD_CLAUSE: (["BSD-3-Clause"], "permissive"),
    BSD_2 + "Something else. " + THIRD_CLAUSE: (["BSD-2-Clause"], "permissive"),
    MIT_GRANT + MIT_NOTICE: (["MIT"], "permissive"),
    MIT_NOTICE + "\n" + MIT_GRANT: (["MIT-0"], "permissive"),
    "License: CC0\nLicense: CC0\nPictures: all rights reserved": (
        ["CC0-1.0", "All-Rights-Reserved"],
        "proprietary",
    ),
    "Filler under a line.\n" * 20_000
    + "Released under the ISC license": (["ISC"], "permissive"),
}


def test_detects_licenses_from_sentence_sequence(spark):
    actual = scan_licenses(make_documents_df(spark, enumerate(LICENSE_CASES))).collect()
    assert [(row.licenses, row.category) for row in actual] == list(
        LICENSE_CASES.values()
    )


def test_returns_matched_sentence_ids_in_order(spark):
    row = scan_licenses(make_documents_df(spark, [(1, BSD_2)])).first()
    assert row.sentence_ids == [
        "rights_reserved",
        "bsd_grant",
        "bsd_source",
        "bsd_binary",
    ]


def test_handles_edge_case_rows(spark):
    actual = scan_licenses(make_documents_df(spark, make_edge_case_rows())).collect()
    assert actual == [(doc_id, [], "none", []) for doc_id, _ in make_edge_case_rows()]


def test_handles_empty_input(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
