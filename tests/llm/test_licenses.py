"""Tests for license detection on synthetic license notices."""

import random
import re
from pathlib import Path

import pytest

from partlife.llm.licenses import scan_licenses
from partlife.llm.queries import license_scan
from tests.comparing import get_physical_plan, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    read_sample_column,
)
from tests.llm.plain_licenses import find_license_names, sentences_of

PERMISSION = """ * Redistribution and use in source and binary forms, with or
 * without modification, are permitted provided that the following conditions are met:
"""
SOURCE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
ENDORSEMENT = """ * 3. No name may be used to endorse or promote products derived from this
 *    software without specific prior written permission.
"""
ADVERTISING = """ * 3. All advertising materials mentioning features or use of this software must
 *    display this: This product includes software developed by Nobody.
"""
AS_IS = " * This software is provided as is, and any warranties are disclaimed.\n"
NON_COMMERCIAL = "Commercial use is strictly prohibited. "
MIT = """# Copyright (c) 2020 Nobody
#
# Permission is hereby granted, free of charge, to any person
# obtaining a copy of this software, to deal in it.
# The above copyright notice and this permission notice shall be included in all copies.
# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.
"""

NOTICES = {
    PERMISSION + SOURCE + BINARY + ENDORSEMENT: ["BSD-3-Clause"],
    PERMISSION + SOURCE + BINARY: ["BSD-2-Clause"],
    PERMISSION + BINARY + SOURCE: [],
    PERMISSION + SOURCE + "Redistribution for a fee is forbidden. " + BINARY: [],
    PERMISSION + SOURCE + BINARY + ADVERTISING + ENDORSEMENT: ["BSD-4-Clause"],
    "All rights reserved. " + PERMISSION + SOURCE + BINARY + AS_IS: ["BSD-2-Clause"],
    PERMISSION
    + SOURCE
    + BINARY
    + " * 3. Pay me.\n"
    + AS_IS: ["LicenseRef-Modified-BSD"],
    MIT: ["MIT"],
    MIT.replace("# The above", NON_COMMERCIAL + "The above"): [],
    MIT.replace("# THE SOFTWARE", "Платите мне. THE SOFTWARE"): [],
    MIT + "Rides are fun. " + NON_COMMERCIAL: ["MIT", "LicenseRef-Added-Restriction"],
    "You can modify it under the terms of the GNU General Public License as published by\n"
    "the Free Software Foundation, either version 3 of the License, or (at your option)\n"
    "any later version.": ["GPL-3.0-or-later"],
    "Released under the GNU Lesser General Public Licence, ver. 2.1.": [
        "LGPL-2.1-only"
    ],
    "License: GPLv2+": ["GPL-2.0-or-later"],
    "This file is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": [
        "MPL-2.0"
    ],
    "// SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
    "Shared under a Creative Commons Attribution-ShareAlike 4.0 licence.": [
        "CC-BY-SA-4.0"
    ],
    "This is not licensed under the MIT License.": [],
    "We discussed the MIT License over lunch.": [],
    generate_text(50_000) + "\nLicensed under CC BY-NC-ND 3.0.": ["CC-BY-NC-ND-3.0"],
}


def test_detects_licenses_in_notices(spark):
    actual = collect_by_doc_id(
        scan_licenses(create_documents_df(spark, list(NOTICES))), "licenses"
    )
    assert actual == dict(enumerate(NOTICES.values()))


def test_sentences_are_listed_in_order(spark):
    documents_df = create_documents_df(
        spark, [MIT + "Rides are fun. Ask for a license first."]
    )
    assert scan_licenses(documents_df).first().sentence_ids == [
        "copyright",
        "mit-permission",
        "mit-notice",
        "as-is",
        "unknown",
        "unknown",
    ]


def test_generated_notices_match_python_reference(spark):
    rng = random.Random(0)
    fragments = [
        *list(NOTICES)[:-1],
        PERMISSION,
        SOURCE,
        BINARY,
        ADVERTISING,
        AS_IS,
        NON_COMMERCIAL,
        "ii. ",
    ]
    fragments += [f"{generate_text(9)}. ", "\n\n", "\n\nThe Artistic License\n\n"]
    fragments += ["This package is provided as is, without warranty. "]
    fragments += ["It is to state the conditions under which a package may be copied. "]
    texts = [" ".join(rng.choices(fragments, k=rng.randint(1, 7))) for _ in range(150)]
    texts.append(" ".join(fragments[n] for n in (-3, -1, -5, -2)))
    expected = [
        (
            doc_id,
            find_license_names(sentences),
            [sentence_id for sentence_id, _ in sentences],
        )
        for doc_id, sentences in enumerate(map(sentences_of, texts))
    ]
    assert rows_of(scan_licenses(create_documents_df(spark, texts))) == expected
    assert expected[-1][1] == ["LicenseRef-Modified-Artistic-1.0-Perl"]


def test_identifies_canonical_license_texts_and_flags_modified_ones(spark):
    gnu_licenses = (
        "GPL-1.0 GPL-2.0 GPL-3.0 LGPL-2.0 LGPL-2.1 LGPL-3.0 GFDL-1.2 GFDL-1.3".split()
    )
    spdx_by_filename = {
        name.removesuffix(".0"): f"{name}-only" for name in gnu_licenses
    }
    spdx_by_filename |= {
        name: name for name in ("MPL-1.1", "MPL-2.0", "Apache-2.0", "CC0-1.0")
    }
    spdx_by_path = {
        Path("/usr/share/common-licenses", filename): name
        for filename, name in spdx_by_filename.items()
    }
    if not all(path.exists() for path in spdx_by_path):
        pytest.skip("This system has no copies of the common licences")
    expected = {}
    for path, name in spdx_by_path.items():
        text = path.read_text()
        middle = text.index(" the ", len(text) // 2)
        expected[text] = expected["# " + text.replace("\n", "\n# ")] = [name]
        expected[f"{text[:middle]} half{text[middle:]}"] = [
            f"LicenseRef-Modified-{name}"
        ]
    actual = collect_by_doc_id(
        scan_licenses(create_documents_df(spark, list(expected))), "licenses"
    )
    assert actual == dict(enumerate(expected.values()))


def test_supports_custom_sentence_patterns_and_rules(spark):
    sentence_patterns = {"beer": "buy me a beer"}
    rules = [("Beerware", ["beer"])]
    result_df = scan_licenses(
        create_documents_df(spark, ["BUY me\na beer!"]),
        sentence_patterns,
        rules,
        ["beer"],
    )
    assert result_df.first().licenses == ["Beerware"]


def test_edge_case_rows_have_no_license(odd_documents, no_documents):
    actual = rows_of(scan_licenses(odd_documents), "licenses", "sentence_ids")
    assert actual == [([], [])] * (len(EDGE_CASE_TEXTS) + 1)
    assert scan_licenses(no_documents).collect() == []


def test_scans_sample_without_python_udfs_or_shuffle(spark, sample_dir):
    license_phrases = {
        "Apache-2.0": "Apache License, Version 2.0",
        "MIT": "MIT License",
        "GPL-3.0-only": "General Public License, version 3",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
    }
    result_df = license_scan(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    assert collect_by_doc_id(result_df, "licenses") == {
        doc_id: ",".join(
            name for name, phrase in license_phrases.items() if phrase in text
        )
        for doc_id, text in read_sample_column(sample_dir).items()
    }
