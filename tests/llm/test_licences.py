"""Tests for licence detection. All repositories and copyright holders are fictional."""

import math
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    random_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from trackside.llm.licence_templates import ALL_RIGHTS_RESERVED, standard_templates
from trackside.llm.licences import LICENCE_KEYWORD_PATTERN, UNRECOGNISED, scan_licences

FILES_SCHEMA = "doc_id bigint, repository string, path string, text string"
MIT = """Copyright (c) 2019 Nobody Inparticular

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
"""
GNU = """/* Copyright 2001 Example Works. All rights reserved.
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU {} Public License as published by
 * the Free Software Foundation; either version {} of the License, or
 * (at your option) any later version.
 */
int main() {{ return 0; }}
"""


def test_every_template_contains_a_licence_keyword():
    assert all(
        re.search(LICENCE_KEYWORD_PATTERN, text, re.IGNORECASE)
        for _, text in standard_templates()
    )


def test_classifies_licence_texts(spark):
    cases = [
        *((text, licence) for licence, text in standard_templates()),
        (MIT, "MIT"),
        (GNU.format("General", "2"), "GPL-2.0"),
        (GNU.format("General", "3"), "GPL-3.0"),
        (GNU.format("Lesser General", "2.1"), "LGPL-2.1"),
        (GNU.format("Affero General", "3").replace("\n", "\r\n"), "AGPL-3.0"),
        ("// SPDX-License-Identifier: BSD-3-Clause\ncode", "BSD-3-Clause"),
        (f"{random_text(1, 90_000)}\nLicensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("Copyright 2020 Example Works. All rights reserved.", ALL_RIGHTS_RESERVED),
        ("She lost her driving license and took the general public bus.", None),
        ("License\n\nSee elsewhere.", None),
        *((text, None) for text in EDGE_CASE_TEXTS),
    ]
    rows = [(n, "r", f"{n}.c", text) for n, (text, _) in enumerate(cases)]
    licence_by_doc = dict(
        collect_sorted_tuples(
            scan_licences(spark.createDataFrame(rows, FILES_SCHEMA)),
            "doc_id",
            "licence",
        )
    )
    assert [licence_by_doc[n] for n in range(len(cases))] == [
        licence for _, licence in cases
    ]


def test_similarity_matches_tf_idf_cosine(spark):
    templates = [
        ("A", "license red green red"),
        ("B", "license blue green"),
        ("C", "license grey"),
    ]
    text = "license red green pink"

    def count_terms(content: str) -> Counter:
        words = content.split()
        return Counter([*words, *zip(words, words[1:], strict=False)])

    def compute_tf_idf(content: str) -> dict:
        doc_frequency = {
            term: sum(term in count_terms(t) for _, t in templates) or 1.5
            for term in count_terms(content)
        }
        return {
            t: (1 + math.log(n)) * (1 + math.log(3 / doc_frequency[t]))
            for t, n in count_terms(content).items()
        }

    doc_vector = compute_tf_idf(text)
    template_vector = compute_tf_idf(templates[0][1])
    cosine = sum(
        weight * template_vector.get(term, 0) for term, weight in doc_vector.items()
    )
    cosine /= math.hypot(*doc_vector.values()) * math.hypot(*template_vector.values())
    row = scan_licences(
        spark.createDataFrame([(1, "r", "a", text)], FILES_SCHEMA), templates
    ).first()
    assert (row.licence, row.similarity) == ("A", pytest.approx(cosine))


@pytest.mark.parametrize(
    "settings", [{}, {"spark.trackside.broadcastBytes": "0"}], ids=["small", "large"]
)
def test_files_inherit_from_the_nearest_licence_file(spark, configure, settings):
    configure(settings)
    gpl = (
        f"GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\n{random_text(1, 5000)}"
    )
    no_licence = (None, "none", None)
    cases = [
        ("r", "LICENSE", MIT, "MIT", "licence_file", "LICENSE"),
        *[("r", "src/deep/a.c", "code", "MIT", "inherited", "LICENSE")] * 2,
        ("r", "src/license.py", "code", "MIT", "inherited", "LICENSE"),
        (
            "r",
            "src/b.c",
            "All rights reserved.",
            ALL_RIGHTS_RESERVED,
            "notice",
            "src/b.c",
        ),
        ("r", "lib/COPYING.txt", gpl, "GPL-3.0", "licence_file", "lib/COPYING.txt"),
        ("r", "./lib//x/c.c", None, "GPL-3.0", "inherited", "lib/COPYING.txt"),
        ("r", "library/d.c", "", "MIT", "inherited", "LICENSE"),
        ("r", "own/LICENCE", None, UNRECOGNISED, "licence_file", "own/LICENCE"),
        ("r", "own/e.c", "code", UNRECOGNISED, "inherited", "own/LICENCE"),
        ("t", "LICENSE-MIT", "MIT License", "MIT", "licence_file", "LICENSE-MIT"),
        ("t", "LICENSE-ISC", "ISC License", "ISC", "licence_file", "LICENSE-ISC"),
        ("t", "f.c", "code", "ISC", "inherited", "LICENSE-ISC"),
        ("other", "src/a.c", "code", *no_licence),
        (None, "LICENSE", MIT, "MIT", "licence_file", "LICENSE"),
        (None, "a.c", "code", *no_licence),
        ("r", None, "code", *no_licence),
    ]
    files = with_conflicting_columns(
        spark.createDataFrame([(None, *c[:3]) for c in cases], FILES_SCHEMA)
    )
    result = scan_licences(files.selectExpr("*", "1 AS licence", "2 AS directory"))
    expected = sort_rows(
        (repository, path, *licence_fields)
        for repository, path, _, *licence_fields in cases
    )
    assert (
        collect_sorted_tuples(
            result, "repository", "path", "licence", "basis", "stated_in"
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(spark.createDataFrame([], FILES_SCHEMA)).isEmpty()
