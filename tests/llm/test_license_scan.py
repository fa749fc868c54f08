"""Tests for patience alignment and license notice detection on synthetic documents."""

from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadtally.llm.license_scan import scan_licenses
from roadtally.llm.license_templates import (
    BSD_TWO_CLAUSES,
    ISC_TEXT,
    MIT_TEXT,
    TEMPLATES,
    Template,
)
from roadtally.llm.patience import align, longest_increasing_subsequence
from roadtally.llm.queries import document_licenses
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    sort_by_id,
    documents,
    generate_prose,
    read_stored_rows,
)

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "All-Rights-Reserved",
}


@settings(deadline=None)
@given(st.permutations(range(8)))
def test_increasing_subsequence_has_maximum_length(values):
    subsequence = longest_increasing_subsequence(list(enumerate(values)))
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(subsequence))
    assert not any(
        list(longer) == sorted(longer)
        for longer in combinations(values, len(subsequence) + 1)
    )


@settings(deadline=None)
@given(st.text("abcdef", max_size=20), st.text("abcdef", max_size=20))
def test_alignment_pairs_equal_words_in_order(left, right):
    pairs = align(left, right)
    assert all(left[i] == right[j] for i, j in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))
    assert len(align(left, left)) == len(left)


def test_repeated_word_is_aligned_when_unique_within_gap():
    assert align("1a2X3a4", "5a6X7a8") == [(1, 1), (3, 3), (5, 5)]
    assert align("1XYZ2", "3ZXY4") == [(1, 2), (2, 3)]


def test_each_template_matches_only_its_own_license(spark):
    texts = [
        f"{generate_prose(1, 30)}. {template.text.upper()} {generate_prose(2, 30)}"
        for template in TEMPLATES
    ]
    rows = sort_by_id(scan_licenses(documents(spark, texts)))
    assert [(row.license, row.coverage, len(row.notices)) for row in rows] == [
        (template.license, 1, 1) for template in TEMPLATES
    ]


def test_detects_reworded_notices_without_false_positives(spark):
    cases = {
        "Distributed under the terms of the MIT licence": ("MIT", 0.8),
        MIT_TEXT.replace("Software", "Library").replace("\n", "\n * "): (
            "MIT",
            pytest.approx(0.94, abs=0.01),
        ),
        " ".join(reversed(MIT_TEXT.split())): (None, 0),
        "Released under the BSD License": (None, 0),
        "Er kam mit dem Zug, released under the bridge": (None, 0),
        "Licensed under the Apache License, Version 1.1": (None, 0),
        "All seats reserved": (None, 0),
    }
    rows = sort_by_id(scan_licenses(documents(spark, list(cases))))
    assert [(row.license, row.coverage) for row in rows] == list(cases.values())


def test_full_license_match_tolerates_one_missing_or_respelled_word(spark):
    cases = {
        MIT_TEXT.replace("sublicense", word): "MIT"
        for word in ("sub license", "sub-license", "sublicence")
    }
    for name, text in {
        "MIT": MIT_TEXT,
        "ISC": ISC_TEXT,
        "BSD-2-Clause": BSD_TWO_CLAUSES,
    }.items():
        words = text.split()
        cases |= {" ".join(words[:i] + words[i + 1 :]): name for i in range(len(words))}
    rows = sort_by_id(scan_licenses(documents(spark, list(cases))))
    assert [(row.license, len(row.notices)) for row in rows] == [
        (name, 1) for name in cases.values()
    ]
    assert min(row.coverage for row in rows) > 0.9


def test_match_spans_inserted_clause_but_not_scattered_words_or_adjacent_notices(spark):
    clause = (
        "General Public License as published by the Free Software Foundation, version"
    )
    cases = {
        f"licensed under the GNU {clause} 3": ["GPL-3.0"],
        f"licensed under the GNU Lesser {clause} 3. All rights reserved": [
            "LGPL-3.0",
            "All-Rights-Reserved",
        ],
        "Licensed under the Apache License, Version 1.1, as you can read further down in section 2": [],
        "All visitors have equal rights, but the front seats are reserved": [],
        "Licensed under CC BY-NC 4.0. The maps are licensed under CC BY-SA 3.0": [
            "CC-BY-NC-4.0",
            "CC-BY-SA-3.0",
        ],
    }
    rows = sort_by_id(scan_licenses(documents(spark, list(cases))))
    assert [[notice.license for notice in row.notices] for row in rows] == list(
        cases.values()
    )


def test_locates_all_notices_in_long_text_and_breaks_ties_by_position(spark):
    notices = [
        "Licensed under CC BY-SA 4.0",
        *["All rights reserved"] * 2,
        "Licensed under CC BY-NC 3.0",
    ]
    text = f"{generate_prose(0, 100_000)} {'. '.join(notices)}"
    (row,) = scan_licenses(documents(spark, [text])).collect()
    assert [
        text.encode()[notice.start : notice.end].decode() for notice in row.notices
    ] == notices
    assert row.license == "CC-BY-SA-4.0"


def test_scan_handles_edge_cases_and_column_collisions_and_rejects_invalid_templates(
    spark,
):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, "All rights", "reserved"], [None] * 9
    ).withColumn("license", F.lit(1))
    assert [
        (row.license, row.coverage, row.notices)
        for row in scan_licenses(docs).collect()
    ] == [(None, 0, [])] * 9
    assert scan_licenses(docs.limit(0)).collect() == []
    with pytest.raises(ValueError, match="key words"):
        scan_licenses(docs, [Template("Own", "absent", "Use freely")])


def test_query_detects_declared_licenses_with_few_false_positives(spark, sample_dir):
    expected = {
        row["doc_id"]: ",".join(
            sorted(name for notice, name in NOTICES.items() if notice in row["text"])
        )
        for row in read_stored_rows(sample_dir, "documents")
    }
    actual = {
        row.doc_id: row.licenses
        for row in document_licenses(spark, sample_dir).collect()
    }
    assert all(
        actual[doc_id] == licenses for doc_id, licenses in expected.items() if licenses
    )
    assert (
        0 < sum(map(bool, actual.values())) <= 1.1 * sum(map(bool, expected.values()))
    )


def test_spdx_tags_distinguish_similar_licenses(spark):
    names = [
        "MIT",
        "GPL-3.0",
        "LGPL-3.0",
        "LGPL-2.1",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "CC-BY-4.0",
        "CC-BY-NC-SA-4.0",
    ]
    texts = [
        f"// SPDX-License-Identifier: {name}\nint main;"
        for name in [*names, "CC0-1.0", "Zlib"]
    ]
    assert [
        row.license for row in sort_by_id(scan_licenses(documents(spark, texts)))
    ] == [*names, "CC0-1.0", None]
