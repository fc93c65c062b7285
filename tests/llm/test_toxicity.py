"""Tests for toxicity scoring. All insults and their obfuscated variants are synthetic test data."""

import math
from collections import Counter

import pytest

from advertmill.llm import queries
from advertmill.llm.lexicon import ENGLISH, Lexicon
from advertmill.llm.toxicity import THRESHOLD, drop_toxic, train_lexicon, toxicity
from tests.helpers import evaluate_column_function
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
LEXICON = Lexicon(
    {"idiot": 2.0, "stupid*": 1.0, "loser": 1.0, "trash": 0.5, "go away": 0.25},
    ["trash can*"],
)


def evidence(spark, texts):
    """Return the total weight of matched terms in each text by inverting its toxicity score."""
    scores = evaluate_column_function(
        spark, lambda text: toxicity(text, LEXICON), texts
    )
    return [round(-4 * math.log(1 - math.sqrt(score))) / 4 for score in scores]


def test_detects_obfuscated_terms(spark):
    idiot_variants = [
        "IDIOT!",
        "1d10t",
        "іdіоt",
        "ＩＤＩＯＴ",
        "𝐢𝐝𝐢𝐨𝐭",
        "id\u200bi\u00adot",
        "i\u0336diot",
    ]
    idiot_variants += ["id!ot", "@idiot$$$"]
    other_variants = ["$tup1d", "5TUPIDITY", "1o$3r", "lοsеr"]
    assert evidence(spark, idiot_variants + other_variants) == [2] * len(
        idiot_variants
    ) + [1] * len(other_variants)


def test_matches_whole_words_and_skips_allowlisted_phrases(spark):
    cases = {
        "closer idiots": 0,
        "idiot idiot": 4,
        "Go,\n  away": 0.25,
        "the trash cans": 0,
        "tr4sh-c4n": 0,
        "trash trash can trash": 1,
        "trash can idiot": 2,
        "go": 0,
        "away": 0,
    }
    assert evidence(spark, list(cases)) == list(cases.values())


def test_score_decreases_with_length_and_long_texts_are_not_truncated(spark):
    scores = evaluate_column_function(
        spark,
        lambda text: toxicity(text, LEXICON),
        ["x " * n + "idiot" for n in (199, 999, 999_999)],
    )
    assert scores == pytest.approx(
        [math.expm1(-2 / (1 + n / 200)) ** 2 for n in (200, 1000, 1_000_000)]
    )


def test_edge_case_texts_and_empty_lexicon_score_zero(spark):
    assert evaluate_column_function(spark, toxicity, EDGE_CASE_TEXTS) == [0] * len(
        EDGE_CASE_TEXTS
    )
    assert evaluate_column_function(
        spark, lambda text: toxicity(text, Lexicon({})), ["idiot"]
    ) == [0]


def test_drop_toxic_filters_rows_independently_and_preserves_columns(spark):
    clean_rows = [(1, "fine"), (1, "fine"), (None, None)]
    docs = with_conflicting_columns(
        documents(spark, [*clean_rows, (1, "you moron"), (None, "idiots")])
    )
    filtered_df = drop_toxic(docs)
    assert filtered_df.columns == docs.columns
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(clean_rows)
    assert drop_toxic(docs.limit(0)).count() == 0


def test_training_learns_new_terms_and_stems_but_ignores_benign_words_in_duplicates(
    spark,
):
    benign_text = generate_text(1, 40)
    toxic_texts = [
        f"{generate_text(n, 60)} zorv{'xyw'[n % 3]} qux" for n in range(100, 140)
    ] + [f"{benign_text} qux zorvx"] * 20
    clean_texts = [
        generate_text(n, 60) + " clown" * (n % 2) for n in range(200, 500)
    ] + EDGE_CASE_TEXTS
    labels = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts + clean_texts))
    ]
    labels += [(0, 0), (70, None), (None, 1), (9999, 1)]
    lexicon = train_lexicon(
        documents(spark, enumerate(toxic_texts + clean_texts)),
        documents(spark, labels, LABELS_SCHEMA),
    )
    texts = [
        f"{generate_text(7, 60)} qux zorvz zorvy",
        benign_text[:12],
        "clown clown",
        generate_text(8, 60),
    ]
    scores = evaluate_column_function(
        spark, lambda text: toxicity(text, lexicon), texts
    )
    assert [score >= THRESHOLD for score in scores] == [True, False, False, False]


def test_training_learns_stems_of_very_long_word(spark):
    texts = ["xyz" * 333_333] * 3 + [generate_text(n, 50) for n in range(30)]
    labels_df = documents(
        spark,
        [(doc_id, int(doc_id < 3)) for doc_id in range(len(texts))],
        LABELS_SCHEMA,
    )
    lexicon = train_lexicon(documents(spark, enumerate(texts)), labels_df)
    assert evaluate_column_function(
        spark, lambda text: toxicity(text, lexicon) >= THRESHOLD, texts[2:4]
    ) == [True, False]


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_training_without_toxic_examples_returns_default_lexicon(spark, labels):
    assert (
        train_lexicon(
            documents(spark, [(1, "text")]), documents(spark, labels, LABELS_SCHEMA)
        )
        == ENGLISH
    )


def test_query_predicts_held_out_labels(spark, large_sample_dir):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_sample_rows(large_sample_dir, "labels")
    }
    actual = queries.toxicity_scores(spark, large_sample_dir).collect()
    assert len(actual) == len(read_sample_rows(large_sample_dir))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in actual
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in actual
        if row.held_out and row.doc_id in labels
    )
    assert confusion_matrix[0, 1] <= 0.002 * confusion_matrix[0, 0]
    # Allow for false negatives: 5% of texts labelled toxic are repetitive junk with no insults left.
    assert confusion_matrix[1, 0] <= 0.07 * confusion_matrix[1, 1]
