"""Test licence matching and inheritance. All files and copyright holders are synthetic."""

import math
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from riskloom.llm.license_templates import ALL_RIGHTS_RESERVED, FULL_TEXTS
from riskloom.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.support import generate_text, table, generate_words

FILE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "path": pa.string(), "text": pa.string()}
)
APACHE_HEADER = """# Copyright 2021 Example Makers. All rights reserved.
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
import os
"""
LGPL_HEADER = """/* This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version. */
int main(void) { return answer_of(everything, in_the, known_universe); }
"""
UNTITLED_BSD = """Copyright (c) 2020, Example Makers
All rights reserved.

Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

* Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

* Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
# Each case is (path, text, expected licence, path of the file that declares it).
LICENSE_CASES = [
    (
        "a/LICENSE",
        "MIT License\n\nCopyright (c) 2020 Example Makers",
        "MIT",
        "a/LICENSE",
    ),
    ("a/main.py", "print(1)", "MIT", "a/LICENSE"),
    ("a/main.py", "print(1)", "MIT", "a/LICENSE"),
    ("a/src/deep/er/empty.py", "", "MIT", "a/LICENSE"),
    ("./a//src/null.py", None, "MIT", "a/LICENSE"),
    ("a/src/own.py", APACHE_HEADER, "Apache-2.0", "a/src/own.py"),
    ("a/src/own.c", LGPL_HEADER, "LGPL-2.1", "a/src/own.c"),
    ("a/src/license.py", "x = 1", "MIT", "a/LICENSE"),
    (
        "a/vendor/COPYING",
        "GNU GENERAL PUBLIC LICENSE\nVersion 3",
        "GPL-3.0",
        "a/vendor/COPYING",
    ),
    ("a/vendor/lib/x.c", "int x;", "GPL-3.0", "a/vendor/COPYING"),
    ("a/vendored/x.c", "int x;", "MIT", "a/LICENSE"),
    ("a/odd/LICENSE.txt", generate_text(1, 50), UNRECOGNISED, "a/odd/LICENSE.txt"),
    ("a/odd/x.c", "int x;", UNRECOGNISED, "a/odd/LICENSE.txt"),
    ("b/LICENSE-MIT", "MIT License", "MIT", "b/LICENSE-MIT"),
    ("b/LICENSE-ISC", "ISC License", "ISC", "b/LICENSE-ISC"),
    ("b/tie.c", "int x;", "ISC", "b/LICENSE-ISC"),
    (
        "c/tag.go",
        "// SPDX-License-Identifier: BSD-3-Clause\npackage c",
        "BSD-3-Clause",
        "c/tag.go",
    ),
    (
        "c/long.txt",
        f"{generate_text(2, 200_000)}\nLicensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        "c/long.txt",
    ),
    (
        "c/closed.txt",
        "Copyright 2020 Example Makers. All rights reserved.",
        ALL_RIGHTS_RESERVED,
        "c/closed.txt",
    ),
    ("c/story.txt", "The sailor lost a license under the bridge.", None, None),
    (None, "Released under the MIT License.", "MIT", None),
    (None, "plain", None, None),
]


def test_detects_declared_and_inherited_licenses(spark):
    files = table(
        spark,
        [
            (doc_id, path, text)
            for doc_id, (path, text, _, _) in enumerate(LICENSE_CASES)
        ],
        FILE_SCHEMA,
    )
    files = files.withColumns(
        dict.fromkeys(["license", "directory", "text_hash"], lit("extra"))
    )
    rows = scan_licenses(files).orderBy("doc_id").collect()
    assert [(row.path, row.license, row.stated_in) for row in rows] == [
        (path, *rest) for path, _, *rest in LICENSE_CASES
    ]
    origins = [
        "none" if name is None else "own" if path == source else "inherited"
        for path, _, name, source in LICENSE_CASES
    ]
    assert [row.origin for row in rows] == origins


def test_full_license_texts_are_detected_and_inherited(spark):
    third_clause = (
        "* Neither the name of Example Makers nor the names of its contributors may be used to endorse or\n"
        "promote products derived from this software without specific prior written permission.\n"
    )
    cases = [
        ("BSD-2-Clause", UNTITLED_BSD),
        (
            "BSD-3-Clause",
            UNTITLED_BSD.replace("THIS SOFTWARE IS", f"{third_clause}THIS SOFTWARE IS"),
        ),
        *FULL_TEXTS.items(),
    ]
    # Synthetic versions of the restricted CC licences, which differ only slightly from CC-BY-4.0.
    for name, term in (
        ("CC-BY-NC-4.0", "NonCommercial"),
        ("CC-BY-ND-4.0", "NoDerivatives"),
    ):
        cases.append(
            (
                name,
                FULL_TEXTS["CC-BY-4.0"].replace(
                    "Attribution 4.0", f"Attribution-{term} 4.0"
                ),
            )
        )
    files = [(2 * n, f"r{n}/LICENSE", text) for n, (_, text) in enumerate(cases)]
    files += [(2 * n + 1, f"r{n}/src/x.c", "int x;") for n in range(len(cases))]
    actual = [
        row.license
        for row in scan_licenses(table(spark, files, FILE_SCHEMA))
        .orderBy("doc_id")
        .collect()
    ]
    assert actual[::2] == actual[1::2] == [name for name, _ in cases]


def test_similarity_matches_dense_tfidf_cosine(spark):
    templates = [(f"L{n}", generate_text(n, 12)) for n in range(6)]
    texts = [
        " ".join(
            generate_words(n % 6, 4 + n % 9) * (1 + n % 2)
            + generate_words(100 + n, n % 5)
        )
        for n in range(90)
    ]
    doc_freq = Counter(term for _, text in templates for term in set(text.split()))

    def vectorize(text):
        weights = {
            t: math.sqrt(n) * (1 + math.log(7 / (1 + doc_freq[t])))
            for t, n in Counter(text.split()).items()
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    def find_best_match(text):
        cosine, name = max(
            (sum(w * vectorize(template)[t] for t, w in vectorize(text).items()), n)
            for n, template in templates
        )
        return (name, pytest.approx(cosine)) if cosine >= 0.7 else (None, None)

    files = table(
        spark, [(n, f"r/{n}", text) for n, text in enumerate(texts)], FILE_SCHEMA
    )
    rows = scan_licenses(files, templates, 0.7).orderBy("doc_id").collect()
    assert [(row.license, row.similarity) for row in rows] == list(
        map(find_best_match, texts)
    )
    assert 10 < sum(row.license is None for row in rows) < 80


def test_handles_duplicate_rows_with_null_ids_and_empty_input(spark, capsys):
    result = scan_licenses(
        table(spark, [(None, "r/LICENSE", "ISC License")] * 2, FILE_SCHEMA)
    )
    assert [(row.license, row.similarity) for row in result.collect()] == [
        ("ISC", 1.0)
    ] * 2
    result.explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)
    assert scan_licenses(table(spark, [], FILE_SCHEMA)).collect() == []
