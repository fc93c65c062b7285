import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from advertmill.llm import queries
from advertmill.llm.language_model import score_documents
from tests.helpers import recording_plans, get_shuffled_columns
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)


def tokenize_text(text):
    return [*(text or "").encode().lower().split(), "end"]


def events(text):
    """Return a (contexts, token) pair for each token, with contexts ordered shortest first."""
    padded = ["start", "start", *tokenize_text(text)]
    return [
        ([tuple(padded[i - n : i]) for n in range(3)], padded[i])
        for i in range(2, len(padded))
    ]


class ReferenceNgramModel:
    def __init__(self, texts):
        self.grams = Counter(
            (context, token)
            for text in texts
            for contexts, token in events(text)
            for context in contexts
        )
        self.contexts = Counter(context for context, _ in self.grams.elements())
        self.n_words = sum(context == () for context, _ in self.grams)

    def estimates(self, text, deleted):
        """Yield each token's weight bucket and the per-order probabilities to interpolate."""
        excluded = ReferenceNgramModel([text] if deleted else [])
        for contexts, token in events(text):
            bucket = 0
            estimates = [1 / (self.n_words + 1), 0, 0, 0]
            for order, context in enumerate(contexts, start=1):
                if context_count := self.contexts[context] - excluded.contexts[context]:
                    bucket = 64 * order + context_count.bit_length()
                    estimates[order] = (
                        self.grams[context, token] - excluded.grams[context, token]
                    ) / context_count
            yield bucket, estimates

    def base_row(self, text):
        counts = [self.grams[(), token] for token in tokenize_text(text)]
        n_tokens = self.contexts[()]
        base_score = sum(
            math.log10((count + 1) / (n_tokens + self.n_words + 1)) for count in counts
        )
        return len(counts), sum(map(bool, counts)), n_tokens, pytest.approx(base_score)


def base_row(row):
    return row.n_tokens, row.n_known, row.train_tokens, row.base_score


def chained(seed):
    """Generate second-order Markov text in which most words are determined by the previous two."""
    rng, words = random.Random(seed), [0, 1]
    for _ in range(60):
        words.append(
            (3 * words[-2] + words[-1] + 1) % 23
            if rng.random() < 0.7
            else int(rng.expovariate(0.05))
        )
    return " ".join(f"W{word}" for word in words)


TEXTS = [
    *map(chained, range(150)),
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    "the the " * 3000,
    generate_text(0, 5000),
]
TRAINING_TEXTS = [text for doc_id, text in enumerate(TEXTS) if doc_id % 3]


@pytest.fixture(scope="module")
def scoring(spark):
    return score_documents(
        with_conflicting_columns(documents(spark, enumerate(TEXTS))),
        col("doc_id") % 3 != 0,
    )


def test_scores_match_interpolated_reference_estimates(scoring):
    reference = ReferenceNgramModel(TRAINING_TEXTS)
    actual = sorted(scoring.scores.collect())
    assert [row.doc_id for row in actual] == list(range(len(TEXTS)))
    for row, text in zip(actual, TEXTS, strict=True):
        assert base_row(row) == reference.base_row(text)
        interpolated = (
            scoring.weights[bucket] @ estimates
            for bucket, estimates in reference.estimates(text, deleted=False)
        )
        assert row.score == pytest.approx(sum(map(math.log10, interpolated)))
    assert sum(row.score for row in actual[:150:3]) > 0.8 * sum(
        row.base_score for row in actual[:150:3]
    )


def test_weights_match_reference_leave_one_out_em(scoring):
    reference = ReferenceNgramModel(TRAINING_TEXTS)
    held_out = [
        event
        for text in TRAINING_TEXTS
        for event in reference.estimates(text, deleted=True)
    ]
    for bucket, _ in Counter(bucket for bucket, _ in held_out).most_common(6):
        estimates, weights = np.array(
            [probs for event_bucket, probs in held_out if event_bucket == bucket]
        ), np.full(4, 0.25)
        for _ in range(300):
            weights = (estimates * weights / (estimates @ weights)[:, None]).mean(
                axis=0
            )
        expected, actual = (
            np.log(estimates @ mixture).mean()
            for mixture in (weights, scoring.weights[bucket])
        )
        assert actual == pytest.approx(expected, abs=0.01)


def test_weights_sum_to_one_and_exclude_unseen_contexts(scoring):
    assert scoring.weights.sum(axis=1) == pytest.approx(1)
    assert all(
        np.count_nonzero(row) == bucket // 64 + 1
        for bucket, row in enumerate(scoring.weights)
    )


def test_counts_include_duplicate_rows_and_null_ids(spark):
    docs = documents(spark, [(1, "a b"), (1, "a b"), (None, "a")])
    actual = score_documents(docs, lit(True), order=2).scores.collect()
    assert Counter((row.doc_id, row.n_known, row.train_tokens) for row in actual) == {
        (1, 3, 8): 2,
        (None, 2, 8): 1,
    }


def test_shuffles_only_counts_and_leaves_catalog_unchanged(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "b c"), (2, None), (3, "")]
    tables_before = spark.catalog.listTables()
    with recording_plans(spark) as plans:
        actual = score_documents(
            documents(spark, rows), lit(True), order=2
        ).scores.collect()
    assert "values" in get_shuffled_columns(
        plans
    ) and "rows" not in get_shuffled_columns(plans)
    assert spark.catalog.listTables() == tables_before
    assert Counter((row.doc_id, row.n_known) for row in actual) == {
        (1, 3): 2,
        (None, 3): 1,
        (2, 1): 1,
        (3, 1): 1,
    }


@pytest.mark.parametrize("rows", [[], [(1, "a b")]], ids=["no rows", "no training"])
def test_all_tokens_are_unknown_without_training_data(spark, rows):
    actual = score_documents(
        documents(spark, rows), lit(None), order=2
    ).scores.collect()
    assert [(*base_row(row), row.score) for row in actual] == [
        (3, 0, 0, 0.0, 0.0)
    ] * len(rows)


def test_query_counts_all_training_documents_and_beats_baseline_on_held_out_set(
    spark, sample_dir
):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir)}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceNgramModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    )
    actual = queries.language_model_scores(spark, sample_dir).collect()
    assert {row.doc_id: base_row(row) for row in actual} == {
        doc_id: reference.base_row(text) for doc_id, text in texts.items()
    }
    assert {row.doc_id for row in actual if row.held_out} == held_out_ids
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
