import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from advertmill.llm import queries
from advertmill.llm.simhash import (
    drop_near_duplicates,
    cluster_by_simhash,
    trie_self_join,
)
from advertmill.operators.graphs import connected_components
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)


def compute_reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.uint64(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & 1).sum() > len(hashes)
    )


def within_hamming_distance(max_distance):
    return lambda a, b: (a ^ b).bit_count() <= max_distance


def test_edge_case_and_long_texts_match_reference_simhash(spark):
    long_text = generate_text(0, 250_000)
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, "x y z x y z x", long_text, long_text.upper() + " more"]
        )
    )
    fingerprints = {
        doc_id: compute_reference_simhash(text) for doc_id, text in texts.items()
    }
    components, _ = find_connected_components(fingerprints, within_hamming_distance(2))
    actual = cluster_by_simhash(documents(spark, texts.items())).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in actual} == fingerprints
    assert {row.doc_id: row.component_id for row in actual} == components
    assert components[2] == 0 and components[12] == 11


@pytest.mark.parametrize(
    ("distance", "leaves_per_task"), [(2, 1 << 16), (3, 1 << 16), (2, 150)]
)
def test_trie_self_join_components_match_brute_force(spark, distance, leaves_per_task):
    rng = random.Random(distance)
    # A third of the fingerprints share a prefix, skewing one trie node; most others are a few bit flips from another.
    values = [
        0,
        2**63,
        2**64 - 1,
        *(rng.getrandbits(bits) for bits in [64] * 60 + [56] * 200),
    ]
    for _ in range(400):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    fingerprints = dict(enumerate(set(values)))
    signed_rows = [
        (value - (value >> 63 << 64), node) for node, value in fingerprints.items()
    ]
    edges_df = trie_self_join(
        documents(spark, signed_rows, "fingerprint long, node long"),
        distance,
        leaves_per_task,
    )
    actual = {node: node for node in fingerprints} | dict(
        map(tuple, connected_components(edges_df).collect())
    )
    assert (
        actual
        == find_connected_components(fingerprints, within_hamming_distance(distance))[0]
    )


def test_keeps_one_row_per_cluster_with_duplicate_rows_null_ids_and_conflicting_columns(
    spark,
):
    text = generate_text(1, 3000)
    rows = [
        (4, text),
        (4, text),
        (7, text + " end"),
        (None, text),
        (4, "same id"),
        (None, "no id"),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(
        [(4, text), (4, "same id"), (None, "no id")]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: compute_reference_simhash(row["text"])
        for row in read_sample_rows(sample_dir)
    }
    components, _ = find_connected_components(fingerprints, within_hamming_distance(2))
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert sorted(
        map(tuple, queries.simhash_near_dedup(spark, sample_dir).collect())
    ) == sorted(expected)
