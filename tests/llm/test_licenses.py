"""Tests for license detection and inheritance. Repositories, files and copyright holders are fictional."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from candlemill.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from candlemill.llm.licenses import scan_licenses
from candlemill.runtime import create_local_df
from tests.llm.corpus import collect_by_id, generate_text, with_conflicting_columns

SCHEMA = "doc_id long, repo string, path string, text string"

APACHE_HEADER = """/*
 * Copyright 2021 Example Makers. All rights reserved.
 *
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 *
 *     http://www.apache.org/licenses/LICENSE-2.0
 */
int main() {}"""

GPL_HEADER = """# Frobnicate is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version."""

BSD_TEXT = """Copyright (c) 2020, Example Makers
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice.
"""

THIRD_CLAUSE = """
3. Neither the name of Example Makers nor the names of its contributors may be used to endorse
   or promote products derived from this software without specific prior written permission.
"""


def run_license_scan(spark, files, **options):
    rows = [(doc_id, *file) for doc_id, file in enumerate(files)]
    return collect_by_id(
        scan_licenses(create_local_df(spark, rows, SCHEMA).repartition(3), **options)
    )


def test_detects_common_license_notices(spark):
    expected = {
        APACHE_HEADER: "Apache-2.0",
        GPL_HEADER: "GPL-2.0",
        BSD_TEXT: "BSD-2-Clause",
        BSD_TEXT + THIRD_CLAUSE: "BSD-3-Clause",
        "// SPDX-License-Identifier: MPL-2.0": "MPL-2.0",
        "This project is licensed under the MIT licence.": "MIT",
        f"{generate_text(1, 100_000)}\nLicensed under CC BY-NC 4.0.\n{generate_text(2, 50)}": "CC-BY-NC-4.0",
        "(c) 2020 Example Makers. All rights reserved.": ALL_RIGHTS_RESERVED,
        "She renewed her driving license under protest.": None,
        "The rights of the tenant are reserved for a later chapter.": None,
        **{template: license_id for license_id, template in TEMPLATES},
    }
    assert [
        row.license
        for row in run_license_scan(spark, [("r", "a.c", text) for text in expected])
    ] == list(expected.values())


def test_similarity_matches_tf_idf_cosine(spark):
    templates = [
        ("A", "free license for all people"),
        ("B", "license for paying people"),
        ("B", "paying license"),
    ]
    notice = "a free free license for all"

    def count_terms(text):
        words = re.findall(r"\w+", text)
        return Counter([*words, *pairwise(words)])

    def idf(term):
        matching_licenses = {
            license_id
            for license_id, template in templates
            if term in count_terms(template)
        }
        return math.log(3 / len(matching_licenses)) if matching_licenses else 1

    def vectorize(text):
        return Counter(
            {
                term: (1 + math.log(count)) * idf(term)
                for term, count in count_terms(text).items()
            }
        )

    notice_vec = vectorize(notice)
    template_vec = vectorize(templates[0][1])
    cosine = (
        sum(notice_vec[term] * template_vec[term] for term in notice_vec)
        / math.hypot(*notice_vec.values())
        / math.hypot(*template_vec.values())
    )
    [row] = run_license_scan(
        spark, [("r", "a", notice)], templates=templates, min_similarity=0.1
    )
    assert (row.license, row.similarity) == ("A", pytest.approx(cosine))


def test_inherits_from_nearest_license_file(spark):
    cases = [
        (("r", "LICENSE", "MIT License"), ("MIT", "license_file", "LICENSE")),
        (("r", "./src//deep/a.py", None), ("MIT", "inherited", "LICENSE")),
        (("r", "src/b.py", "All rights reserved."), ("MIT", "inherited", "LICENSE")),
        (
            ("r", "src/license.c", APACHE_HEADER),
            ("Apache-2.0", "header", "src/license.c"),
        ),
        (
            ("r", "lib/COPYING.txt", GPL_HEADER),
            ("GPL-2.0", "license_file", "lib/COPYING.txt"),
        ),
        (("r", "lib/x/y.py", ""), ("GPL-2.0", "inherited", "lib/COPYING.txt")),
        (("r", "library/y.py", ""), ("MIT", "inherited", "LICENSE")),
        (
            ("r", "closed/LICENSE.md", "Ask us first."),
            (None, "license_file", "closed/LICENSE.md"),
        ),
        (("r", "closed/z.py", ""), (None, "inherited", "closed/LICENSE.md")),
        (("other", "src/a.py", ""), (None, "none", None)),
        ((None, "LICENSE", "MIT License"), ("MIT", "license_file", "LICENSE")),
        ((None, "a.py", ""), (None, "none", None)),
        (("r", None, "text"), (None, "none", None)),
        (("r", "", "text"), ("MIT", "inherited", "LICENSE")),
    ]
    rows = run_license_scan(spark, [file for file, _ in cases])
    assert [(row.license, row.origin, row.license_path) for row in rows] == [
        expected for _, expected in cases
    ]


def test_inheritance_matches_brute_force_ancestor_lookup(spark, cluster_like):
    rng = random.Random(0)

    def sample_location():
        return rng.choice("rrrs"), "".join(
            f"{segment}/" for segment in rng.choices("abc", k=rng.randint(1, 5))
        )

    declared_licenses = {
        sample_location(): rng.choice(["MIT", "ISC"]) for _ in range(25)
    }
    locations = [sample_location() for _ in range(400)]
    files = [(repo, f"{folder}f.txt", "") for repo, folder in locations]
    files += [
        (repo, f"{folder}LICENSE", f"{license_id} License")
        for (repo, folder), license_id in declared_licenses.items()
    ]
    for (repo, folder), row in zip(locations, run_license_scan(spark, files)):
        ancestors = [
            license_dir
            for license_repo, license_dir in declared_licenses
            if license_repo == repo and folder.startswith(license_dir)
        ]
        assert row.license == (
            declared_licenses[repo, max(ancestors, key=len)] if ancestors else None
        )


def test_handles_ties_duplicate_rows_extra_columns_and_empty_input(spark):
    rows = [
        (1, "r", "LICENSE-B", "MIT License"),
        (1, "r", "LICENSE-A", "MIT License"),
        *[(None, "r", "a", "")] * 2,
    ]
    files_df = with_conflicting_columns(
        create_local_df(spark, rows, SCHEMA), "license", "folder", "match"
    )
    assert [row.license_path for row in collect_by_id(scan_licenses(files_df))][2:] == [
        "LICENSE-A"
    ] * 2
    assert scan_licenses(files_df.limit(0)).count() == 0
