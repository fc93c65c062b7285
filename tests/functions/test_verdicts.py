from advertmill.functions.verdicts import (
    is_invalid,
    parse_probability,
    soft_404_evidence,
    states_qualifications,
)
from tests.helpers import assert_column_results


def test_keywords_match_only_visible_text_of_successful_fetches(spark):
    cases = {
        (200, "<h2>QUALIFICATIONS</h2>"): True,
        (200, "<p>disqualifications</p>"): True,
        (200, "<title>50 years of bread</title>"): True,
        (200, "<p>What you&#39;ll need</p>"): True,
        (200, "<b>years</b><i>of</i>"): True,
        (202, "<p>qualifications</p>"): True,
        (999, "<p>qualifications</p>"): True,
        (200, "<p>What you’ll need</p>"): False,
        (200, "<p>years <b>of</b></p>"): False,
        (200, "<p>years&nbsp;of</p>"): False,
        (200, '<script>"</p>qualifications"</script>'): False,
        (200, "<!-- qualifications -->"): False,
        (200, '<a href="/qualifications">x</a>'): False,
        (404, "<p>qualifications</p>"): False,
        (None, "<p>qualifications</p>"): False,
        (200, None): False,
    }
    assert_column_results(spark, states_qualifications, cases, "int", "string")


def test_parse_probability_accepts_only_decimal_numbers(spark):
    valid = {
        "0.9\n": 0.9,
        "\xa0.7": 0.7,
        "1.": 1.0,
        "9e-1": 0.9,
        "+85": 85.0,
        "-0.1": -0.1,
    }
    invalid = (
        None,
        "",
        ".",
        "85%",
        "0,8",
        "0.9f",
        "1d",
        "nan",
        "inf",
        "1_0",
        "0x1",
        "0.1\n0.2",
        "٠.٥",
    )
    assert_column_results(spark, parse_probability, valid | dict.fromkeys(invalid))


def test_is_invalid_returns_null_when_inconclusive(spark):
    cases = {
        (200, 0.5): 0,
        (200, 0.51): 1,
        (200, 85.0): 1,
        (200, None): None,
        (202, 0.0): 1,
        (503, None): 1,
        (None, 0.9): 1,
        (None, 0.1): None,
        (None, None): None,
    }
    assert_column_results(spark, is_invalid, cases, "int", "double")


def test_soft_404_score_is_max_phrase_weight_not_sum(spark):
    cases = {
        "Expired. Page not found. No longer available.": ("no longer available", 0.9),
        "unexpired": ("expired", 0.4),
        "page&nbsp;not found": (None, 0.0),
        "": (None, 0.0),
        None: None,
    }
    assert_column_results(spark, soft_404_evidence, cases)


def test_soft_404_evidence_accepts_custom_phrases(spark):
    phrases = {"Closed": 0.2, "vergeben": 1}
    cases = {
        "closed": ("Closed", 0.2),
        "closed, VERGEBEN": ("vergeben", 1.0),
        "page not found": (None, 0.0),
    }
    assert_column_results(spark, lambda html: soft_404_evidence(html, phrases), cases)
