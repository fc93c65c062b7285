import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken

from advertmill.llm import queries
from advertmill.llm.bpe import Vocabulary, decode, encode
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

VOCABULARY = queries.load_default_vocabulary()
FRAGMENTS = [
    "'",
    "'ll",
    "'s",
    "l",
    "re",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\x1c",
    " ",
    "7",
    "2024",
    "!",
    "é",
    "🙂",
    "word",
]


def make_reference_encoder(vocabulary=VOCABULARY):
    options = {
        "pat_str": vocabulary.pattern,
        "mergeable_ranks": vocabulary.ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("whole", **options).encode_ordinary


def assert_round_trip(spark, texts, vocabulary=VOCABULARY, **options):
    encoded_df = encode(
        with_conflicting_columns(documents(spark, enumerate(texts))),
        vocabulary,
        **options,
    )
    actual = sorted(
        encoded_df.withColumn("decoded", decode("ids", vocabulary)).collect()
    )
    reference_encode = make_reference_encoder(vocabulary)
    mismatched_ids = [
        row.doc_id
        for row, text in zip(actual, texts, strict=True)
        if row.ids != reference_encode(text or "")
    ]
    assert not mismatched_ids
    assert [row.decoded for row in actual] == [(text or "").encode() for text in texts]


@pytest.mark.parametrize(("chunk_chars", "overlap_chars"), [(7, 0), (16, 5), (50, 80)])
def test_token_ids_are_independent_of_chunk_boundaries(
    spark, chunk_chars, overlap_chars
):
    rng = random.Random(chunk_chars)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(120))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>" * 9,
        "a" + " " * 300 + "b",
        "x" + "\n" * 300,
        "!" * 200 + "'s end",
    ]
    assert_round_trip(
        spark, texts, chunk_chars=chunk_chars, overlap_chars=overlap_chars
    )


def test_round_trip_when_chunks_agree_on_false_token_boundary(spark):
    three_digit_vocabulary = Vocabulary(VOCABULARY.ranks, r"\d{1,3}|\D+")
    texts = ["x" * offset + "1234567890" * 20 + " end" for offset in range(3)]
    assert_round_trip(
        spark, texts, three_digit_vocabulary, chunk_chars=30, overlap_chars=15
    )


def test_round_trip_with_very_long_texts_and_pretokens(spark):
    assert_round_trip(spark, [generate_text(0, 300_000), "ab" * 50_000, "漢字" * 9000])


def test_unicode_tokenization_matches_tiktoken(spark):
    characters = [
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert_round_trip(
        spark,
        [
            "".join(f"{char}'s\n\n{char}" for char in characters[n::200])
            for n in range(200)
        ],
    )


def test_encodes_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, generate_text(1, 40)),
        (1, generate_text(1, 40)),
        (1, generate_text(2, 40)),
        (None, generate_text(3, 40)),
        (None, "short"),
    ]
    actual = encode(documents(spark, rows), VOCABULARY, chunk_chars=32).collect()
    reference_encode = make_reference_encoder()
    assert Counter((row.doc_id, *row.ids) for row in actual) == Counter(
        (doc_id, *reference_encode(text)) for doc_id, text in rows
    )


def test_decode_preserves_partial_utf8_and_nulls(spark):
    df = documents(
        spark,
        [(0, [VOCABULARY.ranks[b"\xc3"]]), (1, None)],
        "place int, ids array<int>",
    )
    assert dict(
        map(tuple, df.select("place", decode("ids", VOCABULARY)).collect())
    ) == {0: b"\xc3", 1: None}


def test_empty_input_returns_no_rows(spark):
    assert_round_trip(spark, [])


def test_query_matches_tiktoken(spark, sample_dir):
    reference_encode = make_reference_encoder()
    expected = []
    for row in read_sample_rows(sample_dir):
        token_ids = np.array(reference_encode(row["text"]), "<u4")
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (token_ids, row["text"].encode())
        )
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert sorted(
        map(tuple, queries.bpe_round_trip(spark, sample_dir).collect())
    ) == sorted(expected)
