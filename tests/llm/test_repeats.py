import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from advertmill.llm import queries
from advertmill.llm.repeats import remove_duplicate_substrings
from advertmill.llm.run_index import LANE, RunIndex
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)


def brute_force_remove_repeats(rows, min_bytes):
    """Map each document ID to its original byte length, removed spans and remaining bytes."""
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        data, spans = (text or "").encode(), []
        for start in range(len(data) - min_bytes + 1):
            if (window := data[start : start + min_bytes]) in seen:
                spans.append(
                    (
                        spans.pop()[0] if spans and start <= spans[-1][1] else start,
                        start + min_bytes,
                    )
                )
            seen.add(window)
        offsets = [0, *(offset for span in spans for offset in span), len(data)]
        results[doc_id] = (
            len(data),
            spans,
            b"".join(
                data[a:b] for a, b in zip(offsets[::2], offsets[1::2], strict=True)
            ),
        )
    return results


def run(spark, rows, **options):
    actual = remove_duplicate_substrings(
        with_conflicting_columns(documents(spark, rows)), **options
    ).collect()
    assert len(actual) == len(rows)
    return {
        row.doc_id: (row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in actual
    }


@pytest.mark.parametrize("alphabet", [b"ab", b"\x00\x01abc\xff", bytes(range(256))])
def test_matching_statistics_point_to_lexicographic_predecessor(alphabet):
    rng = random.Random(0)
    text = (
        bytes(rng.choices(alphabet, k=45)) * 6
        + bytes(rng.choices(alphabet, k=3 * LANE))
    )[: 3 * LANE]
    pointers, lengths = RunIndex.of(
        np.frombuffer(text, np.uint8), 50
    ).matching_statistics()
    rotations = sorted(
        (text[start:] + text[:start], start) for start in range(len(text))
    )
    for (prev_rotation, prev_start), (rotation, start) in zip(
        [rotations[-1], *rotations], rotations
    ):
        assert pointers[start] == prev_start
        assert min(lengths[start], 50) == len(
            os.path.commonprefix([prev_rotation[:50], rotation[:50]])
        )


def test_index_size_is_nearly_constant_for_repeated_text():
    passage = generate_text(0, 400).encode()[: 8 * LANE]
    single_index, repeated_index = (
        RunIndex.of(np.frombuffer(passage * n + b"$" * LANE, np.uint8), 100)
        for n in (1, 50)
    )
    assert len(repeated_index.first_rows) < 1.05 * len(single_index.first_rows)


@pytest.mark.parametrize("copies_per_shard", [4096, 4])
def test_shared_passages_duplicates_and_periodic_texts_match_brute_force(
    spark, copies_per_shard
):
    rng = random.Random(1)
    passage = generate_text(1, 80)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ab" * 9000,
        "é漢🙂" * 90,
        generate_text(2, 60_000) + passage + generate_text(2, 700),
    ]
    excerpts = [
        passage[rng.randrange(300) :][: rng.randrange(60, 250)] for _ in range(150)
    ]
    texts += [
        generate_text(n, 30) + excerpt + generate_text(-n, 9)
        for n, excerpt in enumerate(excerpts)
    ]
    texts += [generate_text(500, 99)[:size] for size in (99, 99, 100, 100, 101)] + [
        generate_text(501, 200)
    ] * 80
    texts += [
        generate_text(502, 40)[:60],
        generate_text(502, 40)[60:120],
        generate_text(502, 40),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    assert run(
        spark, rows, copies_per_shard=copies_per_shard
    ) == brute_force_remove_repeats(rows, 100)


@pytest.mark.parametrize("min_bytes", [2, 13])
def test_short_windows_over_binary_alphabet_match_brute_force(spark, min_bytes):
    rng = random.Random(min_bytes)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(90)))) for n in range(100)]
    assert run(
        spark, rows, min_bytes=min_bytes, copies_per_shard=64
    ) == brute_force_remove_repeats(rows, min_bytes)


def test_only_first_duplicate_keeps_text_and_null_ids_sort_last(spark):
    text = generate_text(3, 50)
    actual = remove_duplicate_substrings(
        documents(spark, [(None, text), (5, text), (5, text)])
    ).collect()
    assert Counter((row.doc_id, row.kept) for row in actual) == Counter(
        [(5, text.encode()), (5, b""), (None, b"")]
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None), (2, "short"), (3, generate_text(4, 100))]],
    ids=["empty", "no repeats"],
)
def test_input_without_duplicate_substrings_is_unchanged(spark, rows):
    assert run(spark, rows) == brute_force_remove_repeats(rows, 100)


def test_query_matches_brute_force(spark, sample_dir):
    reference = brute_force_remove_repeats(
        [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)], 100
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, (n_bytes, spans, remaining) in reference.items()
    ]
    assert (
        sorted(map(tuple, queries.repeated_passages(spark, sample_dir).collect()))
        == expected
    )
