"""Test license detection on synthetic files, and license inheritance against a parent directory traversal."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from cohortlens.llm.license_templates import TEMPLATES, LicenseTemplate
from cohortlens.llm.licenses import (
    MIN_SIMILARITY,
    TemplateIndex,
    _terms_by_position,
    scan_licenses,
)
from cohortlens.llm.queries import document_licenses
from tests.llm.corpus import (
    documents,
    create_dataframe,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_as_map

FILES_SCHEMA = "doc_id bigint, path string, text string"
TEMPLATE_INDEX = TemplateIndex(TEMPLATES)
MIT = "Released under the MIT License."
GPL = "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007"

GPL_2_HEADER = """/* frobnicate.c
 * Copyright (C) 2031 Nobody Inc. All rights reserved.
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 */
int main() { return 0; }"""


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (GPL_2_HEADER, "GPL-2.0"),
        (GPL_2_HEADER.replace("version 2", "version 3"), "GPL-3.0"),
        (
            GPL_2_HEADER.replace("version 2", "version 2.1").replace(
                "GNU", "GNU Lesser"
            ),
            "LGPL-2.1",
        ),
        ("// SPDX-License-Identifier: BSD-3-Clause\nint x;", "BSD-3-Clause"),
        (
            f"{prose(1, 20_000)}\nLicensed under CC BY-NC 4.0.\n{prose(2)}",
            "CC-BY-NC-4.0",
        ),
        (
            f"{prose(3, 5)} This page is licenced under CC BY 4.0. {prose(4, 5)}",
            "CC-BY-4.0",
        ),
        ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
        (
            "  Apache License\n  Version 2.0, January 2004\n  http://www.apache.org/licenses/\n\nTERMS",
            "Apache-2.0",
        ),
        ("Released under the GNU GPLv3", "GPL-3.0"),
        ("GNU LIBRARY GENERAL PUBLIC LICENSE\nVersion 2, June 1991", "LGPL-2.0"),
        ("MOZILLA PUBLIC LICENSE\nVersion 1.1\n\nAll Rights Reserved.", "MPL-1.1"),
        (
            "Text is available under the Creative Commons Attribution-ShareAlike License 3.0;",
            "CC-BY-SA-3.0",
        ),
        (
            "This work is licensed under a Creative Commons Attribution 4.0 International License.",
            "CC-BY-4.0",
        ),
        ("Licensed under CC BY-NC-ND 4.0.", "CC-BY-NC-ND-4.0"),
        ("(c) Nobody. All rights reserved.", "LicenseRef-Proprietary"),
        ("She lost her driving license in Boston, near MIT.", None),
        ("See the license.", None),
        ("Distributed under the terms of this License.", "NOASSERTION"),
        (
            GPL_2_HEADER.replace("version 2", "version 1").replace(
                "All rights reserved.", ""
            ),
            "NOASSERTION",
        ),
        ("Licensed under the Frobnicator License.", "NOASSERTION"),
        (prose(5), None),
    ],
    ids=lambda value: str(value)[:20],
)
def test_detects_notices_at_any_position_and_ignores_mentions(text, expected):
    match = TEMPLATE_INDEX.best_match(text, MIN_SIMILARITY)
    assert (match and match.license) == expected


# The project and owner names are fictional.
@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Foo is licensed under the MIT License.", "MIT"),
        (
            "Frob Nicator Deluxe is released under the permissive MIT license by its authors",
            "MIT",
        ),
        (
            """// Copyright (c) Nobody, Inc. All rights reserved.
            // This source code is licensed under the MIT license found in the
            // LICENSE file in the root directory of this source tree.""",
            "MIT",
        ),
        (
            "Frob and its plugins are provided under the Artistic License 2.0, see the wiki",
            "Artistic-2.0",
        ),
        (
            "Photos by Nobody Else are licensed under CC BY-NC-SA 4.0 unless noted otherwise",
            "CC-BY-NC-SA-4.0",
        ),
        (
            "Frob Kit is released under the GNU Lesser General Public License v3 since last spring",
            "LGPL-3.0",
        ),
        (
            "Copyright 2031 Nobody Frobnicating Company, all rights reserved",
            "LicenseRef-Proprietary",
        ),
        ("Frob Kit is not licensed under the MIT License.", None),
        ("Frob Kit is no longer distributed under the terms of the MIT License.", None),
        ("Our lawyers spent a week reading the MIT License and its history.", None),
        (
            "Frob is licensed under the Frobnicator License by people from MIT.",
            "NOASSERTION",
        ),
        ("This file is not licensed under the MIT License.", None),
        (
            "Frob is not under the MIT License but is released under the GNU GPLv3",
            "GPL-3.0",
        ),
        (
            "All rights reserved. Licensed under the Business Source License 1.1",
            "NOASSERTION",
        ),
        ("Use of this source code is governed by a Frob-style license.", "NOASSERTION"),
        (
            f"{MIT} The server is licensed under the Business Source License 1.1.",
            "MIT AND NOASSERTION",
        ),
        ("# SPDX-License-Identifier: MIT AND GPL-3.0-only", "GPL-3.0 AND MIT"),
        ("/* SPDX-License-Identifier: SSPL-1.0 */", "NOASSERTION"),
        ("<!-- SPDX-License-Identifier: MIT and MIT-Frob -->", "MIT AND NOASSERTION"),
        (
            "SPDX-License-Identifier: GPL-2.0+ WITH Linux-syscall-note",
            "GPL-2.0 WITH Linux-syscall-note",
        ),
        (
            "SPDX-License-Identifier: (MIT OR Apache-2.0) AND LGPL-2.1-or-later",
            "((MIT OR Apache-2.0) AND LGPL-2.1)",
        ),
        (f"SPDX-License-Identifier: MIT OR ISC\n\n{GPL}", "(MIT OR ISC) AND GPL-3.0"),
    ],
    ids=lambda value: str(value)[:20],
)
def test_detects_notices_embedded_in_other_text(text, expected):
    match = TEMPLATE_INDEX.best_match(text, MIN_SIMILARITY)
    assert (match and match.license) == expected


def test_every_template_is_its_own_best_match():
    assert [
        TEMPLATE_INDEX.best_match(template.text, 0.99).license for template in TEMPLATES
    ] == [license_id for license_id, *_ in TEMPLATES]


def test_sparse_cosine_similarity_matches_dense():
    texts = ["red red green", "green blue", "black", "red blue blue blue white"]
    terms = sorted({word for text in texts for word in text.split()})
    idf = [
        1 + math.log(4 / (1 + sum(term in text for text in texts[:3])))
        for term in terms
    ]
    counts = np.array([[text.split().count(term) for term in terms] for text in texts])
    vectors = (counts > 0) * (1 + np.log(np.maximum(counts, 1))) * idf
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = TemplateIndex([LicenseTemplate(text, text) for text in texts[:3]])
    assert index.similarities(texts[3]) == pytest.approx(vectors[:3] @ vectors[3])


def test_window_pruning_keeps_all_brute_force_matches():
    rng, match_count = random.Random(2), 0
    templates = rng.sample(
        [template for template in TEMPLATES if len(template.text) < 80], 25
    )
    index = TemplateIndex(templates)
    terms_by_template = [
        list(_terms_by_position(template.text.lower()).values())
        for template in templates
    ]
    for _ in range(30):
        concatenated_terms = [
            term
            for template_terms in rng.sample(terms_by_template, 3)
            for term in template_terms
        ]
        terms = [
            noisy_term
            for term in concatenated_terms
            for noisy_term in rng.choices([[term], [], [term, "frob"]], [8, 1, 1])[0]
        ]
        all_windows = {
            (
                template_id,
                start,
                max(
                    position for position in window if terms[position] in template_terms
                )
                + 1,
            )
            for template_id, template_terms in enumerate(terms_by_template)
            for start in range(len(terms))
            for window in (
                range(len(terms))[start : start + len(template_terms) + extra]
                for extra in range(3)
            )
            if terms[start] in template_terms
        }
        matching_windows = {
            window
            for window in all_windows
            if index._window_similarity(terms, *window) >= MIN_SIMILARITY
        }
        assert (
            matching_windows <= set(index._windows(terms, MIN_SIMILARITY)) < all_windows
        )
        match_count += len(matching_windows)
    assert match_count > 60


def test_documents_inherit_licenses_using_custom_path_expression(spark, tmp_path):
    rows = [
        (1, MIT, "en", "web"),
        (2, "x", "en", "web"),
        (3, GPL, "en", "book"),
        (4, "x", "en", "book"),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents")
    result_df = document_licenses(
        spark, str(tmp_path), "source || IF(doc_id = 1, '/LICENSE', '/text')"
    )
    assert collect_as_map(result_df, "doc_id", "license") == {
        1: "MIT",
        2: "MIT",
        3: "GPL-3.0",
        4: None,
    }


def test_nearest_license_file_takes_precedence(spark):
    expected = {
        ("app/LICENSE", MIT): ("MIT", None),
        ("app/src/deep/a.py", None): ("MIT", "/app/"),
        ("/app//./b.py", ""): ("MIT", "/app/"),
        ("app/src/c.c", GPL_2_HEADER): ("GPL-2.0", None),
        ("app/src/license.py", GPL): ("GPL-3.0", None),
        ("app/both/COPYING", GPL): ("GPL-3.0", None),
        ("app/both/License-MIT.md", MIT): ("MIT", None),
        ("app/both/d.c", "x"): ("GPL-3.0 AND MIT", "/app/both/"),
        ("app/vendor/LICENCE.txt", "Ask first."): ("NOASSERTION", "/app/vendor/"),
        ("app/vendor/e.c", "x"): ("NOASSERTION", "/app/vendor/"),
        ("app/one/LICENSE.GPL", GPL): ("GPL-3.0", None),
        ("app/one/g.c", "x"): ("GPL-3.0", "/app/one/"),
        ("app/two/COPYING3", GPL): ("GPL-3.0", None),
        ("app/two/DUAL-LICENSE", "SPDX-License-Identifier: MIT OR ISC"): (
            "(MIT OR ISC)",
            None,
        ),
        ("app/two/h.c", "x"): ("(MIT OR ISC) AND GPL-3.0", "/app/two/"),
        ("app/tools/license_check.py", "x"): ("MIT", "/app/"),
        ("app/tools/server.c", "// SPDX-License-Identifier: SSPL-1.0"): (
            "NOASSERTION",
            None,
        ),
        ("app2/f.c", "x"): (None, None),
        ("", "x"): (None, None),
        (None, MIT): ("MIT", None),
    }
    rows = [(doc_id, *file) for file in expected for doc_id in (1, 1, None)]
    result_df = scan_licenses(
        with_conflicting_columns(create_dataframe(spark, rows, FILES_SCHEMA))
    ).drop("declared_license", "similarity")
    assert Counter(result_df.collect()) == Counter(
        (doc_id, path, *expected[path, text]) for doc_id, path, text in rows
    )


@pytest.mark.parametrize("gap", [" ", "\n", "\n\n", "\n\nBundled parts:\n\n"])
def test_combines_multiple_notices(gap):
    text = gap.join([MIT, GPL_2_HEADER, "Licensed under CC BY-NC 4.0.", MIT])
    assert (
        TEMPLATE_INDEX.best_match(text, MIN_SIMILARITY).license
        == "CC-BY-NC-4.0 AND GPL-2.0 AND MIT"
    )


def test_ignores_license_referenced_in_terms_of_another():
    terms = """You have permission to link or combine any covered work with a work licensed
        under version 3 of the GNU Affero General Public License into a single combined work."""
    assert (
        TEMPLATE_INDEX.best_match(f"{GPL}\n\n{terms}", MIN_SIMILARITY).license
        == "GPL-3.0"
    )


def test_deduplicates_inherited_licenses(spark):
    rows = [
        (1, "a/LICENSE", f"{MIT}\n\n{GPL}"),
        (2, "a/COPYING", MIT),
        (3, "a/b.c", "x"),
    ]
    result_df = scan_licenses(create_dataframe(spark, rows, FILES_SCHEMA)).orderBy(
        "doc_id"
    )
    assert [row.license for row in result_df.collect()] == [
        "GPL-3.0 AND MIT",
        "MIT",
        "GPL-3.0 AND MIT",
    ]


def test_inheritance_in_random_tree_with_skewed_folder(spark, scattered):
    rng = random.Random(6)
    folders = [
        tuple(rng.choices(["a", "ab", "b c"], k=rng.randint(0, 5))) for _ in range(400)
    ] + [("a", "a")] * 300
    license_by_folder = {
        folder: rng.choice([MIT, GPL]) for folder in [(), *rng.sample(folders, 40)]
    }
    rows = [(n, "/".join([*folder, "file"]), "") for n, folder in enumerate(folders)]
    rows += [
        (-1, "/".join([*folder, "LICENSE"]), text)
        for folder, text in license_by_folder.items()
    ]

    def find_nearest_license(folder):
        return (
            {MIT: "MIT", GPL: "GPL-3.0"}[license_by_folder[folder]]
            if folder in license_by_folder
            else find_nearest_license(folder[:-1])
        )

    result_df = (
        scan_licenses(create_dataframe(spark, rows, FILES_SCHEMA))
        .filter("doc_id >= 0")
        .orderBy("doc_id")
    )
    assert [row.license for row in result_df.collect()] == list(
        map(find_nearest_license, folders)
    )
