import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from advertmill.llm import queries
from advertmill.llm.license_templates import TEMPLATES
from advertmill.llm.licenses import license_notices, patience_alignment, scan_licenses
from tests.helpers import evaluate_column_function
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

LICENSE_TEXTS = [
    (name, template.replace("{", "").replace("}", "")) for name, template in TEMPLATES
]
MIT_GRANT = next(license_text for name, license_text in LICENSE_TEXTS if name == "MIT")
EXPECTED_LICENSE_BY_LINE = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def test_alignment_of_unique_words_matches_longest_increasing_subsequence():
    rng = random.Random(0)
    for _ in range(50):
        text = rng.sample("abcdefgh", 8)
        expected_length = max(
            size
            for size in range(9)
            for subsequence in combinations(text, size)
            if list(subsequence) == sorted(subsequence)
        )
        assert len(patience_alignment(text, "abcdefgh")) == expected_length


def test_alignment_pairs_equal_words_in_order():
    rng = random.Random(1)
    for _ in range(200):
        text, template = (
            rng.choices("abcdefghij", k=rng.randrange(25)) for _ in range(2)
        )
        pairs = patience_alignment(text, template)
        assert all(
            text[text_idx] == template[template_idx] for text_idx, template_idx in pairs
        )
        assert all(
            prev[0] < curr[0] and prev[1] < curr[1] for prev, curr in pairwise(pairs)
        )


def test_repeated_word_is_anchor_when_unique_within_gap():
    assert patience_alignment("1x2A3x4", "5x6A7x8") == [(1, 1), (3, 3), (5, 5)]
    assert patience_alignment("1x2x3", "4x5x6") == []


def test_detects_every_template_embedded_in_text(spark):
    texts = [
        f"the of {generate_text(1, 30)}. {license_text.upper()} The {generate_text(2, 30)}"
        for _, license_text in LICENSE_TEXTS
    ]
    actual = [
        [(notice.license, notice.coverage) for notice in notices]
        for notices in evaluate_column_function(spark, license_notices, texts)
    ]
    assert actual == [[(name, 1.0)] for name, _ in LICENSE_TEXTS]


def test_edits_reduce_coverage_and_truncated_notice_is_not_detected(spark):
    words = MIT_GRANT.replace("/", " ").split()
    edited = " ".join(
        "changed also" if i % 10 == 5 else word for i, word in enumerate(words)
    )
    (notice,), truncated_notices = evaluate_column_function(
        spark, license_notices, [edited, MIT_GRANT[:300]]
    )
    assert (notice.license, notice.coverage) == (
        "MIT",
        pytest.approx(1 - len(words[5::10]) / len(words)),
    )
    assert truncated_notices == []


def test_locates_all_notices_in_long_text(spark):
    lines = [
        *EXPECTED_LICENSE_BY_LINE,
        "released under\n * the MIT licence.",
        "All rights reserved.",
        "All rights reserved.",
    ]
    text = f"İ🙂 {generate_text(0, 200_000)} {' '.join(lines)}"
    (notices,) = evaluate_column_function(spark, license_notices, [text])
    assert [text[notice.start : notice.end] for notice in notices] == [
        line.removeprefix("This work is ")[:-1] for line in lines
    ]


def test_edge_case_texts_and_unsupported_licenses_return_no_notices(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Released under the Zlib License.",
        "Kaffee mit Milch",
        "All seats are reserved, rights too",
    ]
    assert evaluate_column_function(spark, license_notices, texts) == [[]] * len(texts)


def test_handles_ties_duplicate_rows_null_ids_and_empty_input(spark):
    dual_license_text = "Released under the MIT License. Licensed under CC BY 4.0"
    docs = with_conflicting_columns(
        documents(spark, [(1, dual_license_text), (1, dual_license_text), (None, None)])
    )
    actual = Counter(
        (row.doc_id, row.license, row.coverage) for row in scan_licenses(docs).collect()
    )
    assert actual == {(1, "MIT", 1.0): 2, (None, None, 0.0): 1}
    assert scan_licenses(docs.limit(0)).count() == 0


def test_query_matches_substring_search(spark, sample_dir):
    actual = {
        row.doc_id: set(row.licenses.split())
        for row in queries.license_scan(spark, sample_dir).collect()
    }
    rows = read_sample_rows(sample_dir)
    assert actual == {
        row["doc_id"]: {
            name
            for line, name in EXPECTED_LICENSE_BY_LINE.items()
            if line in row["text"]
        }
        for row in rows
    }
