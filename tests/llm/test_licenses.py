import random
import re
from itertools import groupby, pairwise

import pytest

from tests.comparison import collect_sorted_rows, run_sql
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text
from wellstar.llm.jobs import document_licenses
from wellstar.llm.license_rules import (
    AMBIGUOUS_SENTENCE_IDS,
    FREE_CATEGORIES,
    RULES,
    LicenseRule,
)
from wellstar.llm.licenses import scan_licenses

# Abridged standard license notices with a fictional copyright holder.
MIT = [
    "Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software.",
    "The above copyright notice and this permission notice shall be included in all copies.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
]
BSD = [
    "Copyright (c) 2020 Example Works. All rights reserved.",
    "Redistribution and use in source and binary forms, with or without\n * modification, are permitted:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. Neither the name of Example Works nor the names of its contributors may be used to endorse or\n"
    "promote products derived from this software without specific prior written permission.",
    'THIS SOFTWARE IS PROVIDED BY THE AUTHORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.',
]
GNU = """// This library is free software; you can redistribute it and/or modify it under the terms of the
// GNU Lesser General Public License as published by the Free Software Foundation; either
// version 2.1 of the License, or (at your option) any later version.
//
// This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY."""
LIABILITY_DISCLAIMER = (
    "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM."
)
APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at the usual address."""
ADVERTISING_CLAUSE = """3. All advertising materials mentioning features or use of this software must display the
following acknowledgement: This product includes software developed by Example Works, Inc. and friends."""

NOTICES = {
    "\n# ".join(MIT): ["MIT"],
    " ".join(MIT[::-1]): [],
    f"{MIT[0]} No license is given for military use. {MIT[1]}": ["Restricted-Terms"],
    f"{MIT[0]} {MIT[1]} The Software shall be used for Good, not Evil. {MIT[2]}": [],
    f"The weather was fine. {' '.join(MIT)} {LIABILITY_DISCLAIMER} It rained.": ["MIT"],
    f"{APACHE} Software distributed under the License comes with no promise.": [
        "Apache-2.0"
    ],
    "Licensed under either the Apache License 2.0 or the MIT license, at your option.": [
        "Apache-2.0",
        "MIT",
    ],
    "Released under the MIT License. See the LICENSE file for details.": ["MIT"],
    "Kaffee mit Milch\nLicense: GPL-3.0-only\nTee mit Zitrone": ["GPL-3.0-only"],
    "\n * ".join(BSD): ["BSD-3-Clause"],
    "\n".join(BSD[:4] + BSD[5:]): ["BSD-2-Clause"],
    GNU: ["LGPL-2.1-or-later"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "SPDX-License-Identifier: AGPL-3.0-or-later": ["AGPL-3.0-or-later"],
    "Distributed under GPLv2": ["GPL-2.0-only"],
    "junk junk\nLicensed under the Apache Licence, Version 2.0.": ["Apache-2.0"],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Available under a Creative Commons Attribution-ShareAlike 4.0 International License.": [
        "CC-BY-SA-4.0"
    ],
    "License: MIT. Data: licensed under CC BY-NC 4.0. Released under MIT.": [
        "CC-BY-NC-4.0",
        "MIT",
    ],
    "This is not licensed under the MIT License.": [],
    "Licensed under Mitchell's terms.": [],
    "© 2021 Example Works. All rights reserved.": ["All-Rights-Reserved"],
    f"{generate_text(1, 60_000)}\nReleased under the MIT License.": ["MIT"],
}


def test_detects_licenses_by_sentence_sequence(spark):
    scanned_df = scan_licenses(make_documents_df(spark, enumerate(NOTICES)))
    expected = [
        (n, licenses, (licenses or ["unknown"])[0])
        for n, licenses in enumerate(NOTICES.values())
    ]
    assert collect_sorted_rows(scanned_df, "doc_id", "licenses", "license") == expected


def test_restricted_text_is_not_classified_as_free(spark):
    def make_mit_notice(extra_clause):
        return f"{MIT[0]} {MIT[1]} {extra_clause} {MIT[2]}"

    noncommercial = ("Noncommercial-Terms", "noncommercial")
    unknown = ("unknown", "unknown")
    gpl = ("GPL-3.0-only", "copyleft")
    restricted = ("Restricted-Terms", "restricted")
    expected = {
        "SPDX-License-Identifier: MIT AND GPL-3.0-only": gpl,
        "Licensed under the MIT License and the GNU General Public License version 3.": gpl,
        "This code isn't licensed under the MIT License.": unknown,
        "This file may not be distributed under the MIT License.": unknown,
        make_mit_notice(
            "The Software may not be used for commercial purposes."
        ): noncommercial,
        make_mit_notice("No license is given for commercial use."): noncommercial,
        "\n".join([*BSD[:4], ADVERTISING_CLAUSE, *BSD[4:]]): (
            "BSD-4-Clause",
            "advertising_clause",
        ),
        "Licensed under the Apache License 2.0 with the Commons Clause.": (
            "Commons-Clause",
            "noncommercial",
        ),
        "SPDX-License-Identifier: GPL-2.0+": ("GPL-2.0-or-later", "copyleft"),
        "SPDX-License-Identifier: MIT AND LicenseRef-House": unknown,
        "License: MIT, LGPL": ("GPL-Family", "copyleft"),
        "Nothing here is released under MIT or Apache 2.0.": unknown,
        "Licensed under the MIT License, except for the images.": unknown,
        "Licensed under the MIT License. Licensees owe a yearly fee.": unknown,
        "Licensed under the MIT License for non-commercial projects.": noncommercial,
        f"License: MIT.\n\n{make_mit_notice('Send us a postcard.')}": unknown,
        f"{' '.join(MIT)} It rained. Use for training is strictly prohibited.": restricted,
        "Released under MIT. Not to be used for weapons.": restricted,
        "Released under CC0. It may only be used by schools.": restricted,
        "The data is released under the House Terms. It rained. The code is licensed under MIT.": unknown,
        "SPDX-License-Identifier: LicenseRef-House\nSPDX-License-Identifier: MIT": unknown,
        "Licensed under the MIT License; the images are proprietary.": restricted,
        "Do not redistribute! License: ISC": restricted,
    }
    scanned_df = scan_licenses(make_documents_df(spark, enumerate(expected)))
    assert (
        dict(collect_sorted_rows(scanned_df, "text", "struct(license, category)"))
        == expected
    )


HEDGED_GRANTS = {
    "Unlike projects licensed under the MIT License, this one is closed.": "unknown",
    "If this were licensed under MIT, you could share it.": "unknown",
    "The code will be released under Apache 2.0 next year.": "unknown",
    "This used to be licensed under the MIT License.": "unknown",
    "Licensed under the Apache License 2.0 until the end of 2024.": "unknown",
    "License: MIT (revoked)": "unknown",
    "It was released under the MIT License, which no longer applies.": "unknown",
    "License: MIT, although that doesn't cover the data.": "unknown",
    "Released under the MIT License, which applies only to the build scripts.": "unknown",
    "Released under MIT on condition that you register with us.": "unknown",
    "Only the examples are licensed under the MIT License.": "unknown",
    "Portions of this file are licensed under the Apache License 2.0.": "unknown",
    "Except for the images, this page is licensed under CC BY 4.0.": "unknown",
    "Licensed under the MIT License. It rained. That license has been withdrawn.": "unknown",
    "Licensed under the MIT License. Military use is banned.": "restricted",
    "Licensed under CC BY 4.0. No AI training.": "restricted",
    "License: ISC. Not for resale.": "restricted",
    "Released under MIT. Companies must pay a yearly fee.": "restricted",
    "Released under MIT. You are not allowed to redistribute it.": "restricted",
    "Released under MIT. Any reproduction requires our written consent.": "restricted",
    "Released under MIT. Please don't redistribute it.": "restricted",
}
PLAIN_GRANTS = [
    "Except where otherwise noted, content on this site is licensed under CC BY 4.0.",
    "This file is part of Example Works, which is released under the MIT License.",
    "The library was released under the MIT License in 2019.",
    "Licensed under the MIT License. You must pay attention to the version. Nothing is for sale.",
    f"{APACHE} It only rained until noon.",
]


def test_only_unqualified_grants_are_classified_as_permissive(spark):
    expected = HEDGED_GRANTS | dict.fromkeys(PLAIN_GRANTS, "permissive")
    assert (
        dict(
            collect_sorted_rows(
                scan_licenses(make_documents_df(spark, enumerate(expected))),
                "text",
                "category",
            )
        )
        == expected
    )


def match_licenses_reference(ids):
    """Compute the expected license scan columns from known sentence IDs."""
    ids = [
        name for name, run in groupby(ids) for _ in ([name] if name == "other" else run)
    ]
    ids = [
        name
        for index, name in enumerate(ids)
        if name != "other" or 0 < index < len(ids) - 1
    ]
    reduced = list(ids)
    for rule in RULES:
        start = 0
        while start < len(reduced):
            end = start
            for step in rule.sentences.split():
                if reduced[end : end + 1] == [step.rstrip("?")]:
                    end += 1
                elif not step.endswith("?"):
                    break
            else:
                reduced[start:end] = [rule]
            start += 1
    matched_rules = [rule for rule in RULES if rule in reduced]
    is_ambiguous = set(reduced) & set(AMBIGUOUS_SENTENCE_IDS) or any(
        a in RULES and b == "unknown" for a, b in pairwise(reduced)
    )
    primary_license = ("unknown",) * 2 if ids else (None,) * 2
    if matched_rules and not (
        is_ambiguous and matched_rules[0].category in FREE_CATEGORIES
    ):
        primary_license = matched_rules[0][:2]
    return ids, [rule.license for rule in matched_rules], *primary_license


def test_random_sentence_sequences_match_reference(spark):
    mit = list(zip(MIT, ["mit_permission", "mit_notice", "mit_as_is"]))
    clauses = [
        "bsd_permission",
        "bsd_source",
        "bsd_binary",
        "bsd_no_endorsement",
        "bsd_as_is",
    ]
    bsd = list(zip(BSD, ["copyright all_rights_reserved", *clauses]))
    extra_parts = [
        (ADVERTISING_CLAUSE, "bsd_advertising bsd_acknowledgement"),
        (LIABILITY_DISCLAIMER, "no_liability"),
        (APACHE, "grants_Apache-2.0 apache_compliance apache_copy"),
        (GNU, "grants_LGPL-2.1 or_later gnu_no_warranty"),
        (
            "SPDX-License-Identifier: ISC OR GPL-2.0+",
            "grants_ISC grants_GPL-2.0 or_later",
        ),
        ("Released under CC0, but ask first.", "grants_CC0-1.0 qualifies_grant"),
        ("It wasn't offered under the ISC licence.", "denies_grant"),
        ("Commercial use requires a licence.", "no_commercial_use"),
        ("Ask us about licensing.", "unknown"),
        ("The river rose. Dogs are allowed.", "other other"),
    ]
    rng, rows, expected = random.Random(0), [], []
    for doc_id in range(600):
        notices = rng.choices(
            [mit, bsd, bsd[:4] + bsd[5:], bsd[:4] + extra_parts[:1] + bsd[4:]],
            k=doc_id % 3,
        )
        parts = [part for notice in notices for part in notice if rng.random() < 0.95]
        for part in rng.choices(extra_parts, k=rng.randrange(4)):
            parts.insert(rng.randint(0, len(parts)), part)
        rows.append(
            (
                doc_id,
                "\n#\n".join(rng.choice([str, str.upper])(text) for text, _ in parts),
            )
        )
        expected.append(
            (
                doc_id,
                *match_licenses_reference(
                    name for _, ids in parts for name in ids.split()
                ),
            )
        )
    assert len({row[3] for row in expected}) > 10
    assert (
        collect_sorted_rows(scan_licenses(make_documents_df(spark, rows)).drop("text"))
        == expected
    )


def test_long_sentence_is_not_truncated(spark):
    text = (
        "Licensed under MIT"
        + " and the Apache 2.0 license" * 20_000
        + " and not for commercial use"
    )
    assert collect_sorted_rows(
        scan_licenses(make_documents_df(spark, [(1, text)])), "category"
    ) == [("noncommercial",)]


def test_detects_notices_without_license_keyword_across_separators(spark):
    notices = {
        "Distributed under the terms of the Apache 2.0": "Apache-2.0",
        "Provided under the terms and conditions of MIT": "MIT",
        "Offered under an ISC grant": "ISC",
        "Subject to the terms of the MPL 2.0": "MPL-2.0",
        "Released under LGPLv3": "LGPL-3.0-only",
        "Released under GPLv2! Or at your option any later version": "GPL-2.0-or-later",
        "Available under CC BY 4.0": "CC-BY-4.0",
        "Published under Creative Commons Attribution 3.0": "CC-BY-3.0",
        "This is free and unencumbered software released into the public domain": "Unlicense",
    }
    separators = [" ", "\n * ", "\r\n// ", "_", " — "]
    expected = [
        (text.replace(" ", sep), name)
        for text, name in notices.items()
        for sep in separators
    ]
    scanned_df = scan_licenses(
        make_documents_df(spark, [(None, text) for text, _ in expected])
    )
    assert collect_sorted_rows(scanned_df, "text", "license") == sorted(expected)


def test_ignores_license_keywords_in_unrelated_text(spark):
    texts = [
        "Kaffee mit Milch.",
        "Sooner or later it rains.",
        "An Apache server at MIT.",
        "An eggplant.",
    ]
    assert collect_sorted_rows(
        scan_licenses(make_documents_df(spark, enumerate(texts))), "license"
    ) == [(None,)] * len(texts)


def test_custom_sentences_match_without_legal_keywords(spark):
    docs_df = make_documents_df(
        spark, [(1, "Hello. Do what\n# you like!"), (2, "Hello."), (3, None)]
    )
    scanned_df = scan_licenses(
        docs_df,
        {"free": "do what you like"},
        [LicenseRule("House-2.0", "permissive", "free")],
    )
    assert collect_sorted_rows(scanned_df, "doc_id", "sentence_ids", "license") == [
        (1, ["free"], "House-2.0"),
        (2, [], None),
        (3, [], None),
    ]


def test_license_is_null_without_licensing_sentences(spark):
    scanned_df = scan_licenses(
        corpora.with_clashing_columns(
            make_documents_df(spark, EDGE_CASE_DOCUMENTS), "License", "ids"
        )
    )
    expected = corpora.sort_rows(
        (doc_id, [], [], None, None) for doc_id, _ in EDGE_CASE_DOCUMENTS
    )
    assert (
        collect_sorted_rows(
            scanned_df, "doc_id", "sentence_ids", "licenses", "license", "category"
        )
        == expected
    )
    corpora.assert_clashing_columns_preserved(scanned_df)
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()


def test_supports_custom_sentences_and_rules(spark):
    docs_df = make_documents_df(
        spark,
        [
            (
                1,
                "Reading needs no permission! Resale rights stay with us. Licence to kill.",
            )
        ],
    )
    sentences = {"read": "reading needs no permission", "keep": "rights stay with us"}
    scanned_df = scan_licenses(
        docs_df, sentences, [LicenseRule("House-1.0", "proprietary", "read keep")]
    )
    assert collect_sorted_rows(scanned_df, "sentence_ids", "license", "category") == [
        (["read", "keep", "unknown"], "House-1.0", "proprietary")
    ]
    with pytest.raises(ValueError, match="unknown sentences"):
        scan_licenses(docs_df, sentences)


def test_job_identifies_all_notices_without_python_udfs_or_shuffle(
    spark, larger_sample_dir
):
    scanned_df = document_licenses(spark, larger_sample_dir)
    assert not re.search(
        f"Exchange|{corpora.PYTHON_OPERATOR_PATTERN}",
        corpora.get_executed_plan(scanned_df),
    )
    expected = run_sql(
        larger_sample_dir,
        "SELECT doc_id FROM documents WHERE regexp_matches(text, '(?i)licens|rights reserved')",
    )
    detected_ids = [
        doc_id
        for (doc_id,) in collect_sorted_rows(
            scanned_df.filter("license <> 'unknown'"), "doc_id"
        )
    ]
    assert detected_ids and detected_ids == sorted(expected["doc_id"].to_pylist())
