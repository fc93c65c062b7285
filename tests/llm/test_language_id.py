from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from advertmill.llm import queries
from advertmill.llm.language_id import (
    identify_languages,
    train_language_identifier,
    viterbi,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"
# Synthetic languages. The first two share a script and half their letters.
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijké", "cy": "абвгдежз", "ha": "漢字山川"}


def generate_language_text(language, seed, n_words):
    return generate_text(seed, n_words, ALPHABETS[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_language_text(language, n, 200), language)
        for language in ALPHABETS
        for n in range(10)
    ]
    rows += [(None, "aa"), ("", "bb"), (generate_language_text("aa", 0, 9000), None)]
    return train_language_identifier(
        with_conflicting_columns(documents(spark, rows, LABELLED_SCHEMA))
    )


def run_language_id(spark, texts, model, **options):
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    return sorted(identify_languages(docs, model, **options).collect())


def test_viterbi_matches_brute_force():
    lengths = np.array([6, 0, 1, 7, 3])
    scores = np.random.default_rng(0).normal(size=(lengths.sum(), 3))
    expected = []
    for emissions in np.split(scores, np.cumsum(lengths)[:-1]):
        path_scores = {
            path: sum(emissions[step, state] for step, state in enumerate(path))
            - sum(a != b for a, b in pairwise(path))
            for path in product(range(3), repeat=len(emissions))
        }
        expected += max(path_scores, key=path_scores.get)
    assert viterbi(scores, lengths, 1.0).tolist() == expected


def test_segments_multilingual_text_at_language_boundaries(spark, model):
    segments = [
        ("aa", "Abba " + generate_language_text("aa", 50, 30) + " dab"),
        ("bb", "kéji " + generate_language_text("bb", 51, 90)),
        ("cy", "ДАВЕ"),
    ]
    text = "🙂 " + ", ".join(segment for _, segment in segments) + "漢字。"
    (prediction,) = run_language_id(spark, [text], model)
    assert [(span.lang, text[span.start : span.end]) for span in prediction.spans] == [
        *segments,
        ("ha", "漢字"),
    ]
    assert prediction.lang == "bb" and 0.65 < prediction.score < 0.8


def test_switch_penalty_controls_single_word_spans(spark, model):
    text = "abba dab cab kéji bad dada acba"
    assert [
        len(run_language_id(spark, [text], model, switch_penalty=penalty)[0].spans)
        for penalty in (10, 1)
    ] == [1, 3]


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "123 ... ½ 🙂",
        "αβγ",
        generate_language_text("aa", 1, 20_000)
        + " "
        + generate_language_text("bb", 1, 30_000),
    ]
    actual = run_language_id(spark, texts, model)
    assert [row.lang == "und" for row in actual] == [
        not any(map(str.isalpha, text or "")) for text in texts
    ]
    assert all(
        0 <= row.score <= 1 and (row.lang in ALPHABETS or row[2:] == (0, []))
        for row in actual
    )
    assert actual[-1].lang == "bb"


def test_handles_ties_duplicate_rows_and_null_ids(spark):
    tied_model = train_language_identifier(
        documents(spark, [("same words", "yy"), ("same words", "xx")], LABELLED_SCHEMA)
    )
    actual = identify_languages(
        documents(spark, [(1, "same"), (1, "same"), (None, "same")]), tied_model
    ).collect()
    assert Counter(row[:3] for row in actual) == {
        (1, "xx", 0.5): 2,
        (None, "xx", 0.5): 1,
    }


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert run_language_id(spark, [], model) == []
    assert (
        run_language_id(
            spark,
            ["words"],
            train_language_identifier(documents(spark, [], LABELLED_SCHEMA)),
        )[0].lang
        == "und"
    )


def test_query_predicts_held_out_languages(spark, sample_dir):
    languages = {row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir)}
    actual = queries.detect_document_languages(spark, sample_dir).collect()
    assert len(actual) == len(languages)
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in actual if row.held_out]
        )
        > 0.97
    )
