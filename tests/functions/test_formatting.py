from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from advertmill.functions.formatting import (
    format_advert_header,
    format_location,
    anonymize_company,
    description_to_html,
    insert_treatments,
    qualification_list,
    treatment_element,
    years_asked,
)
from tests import brute_force
from tests.helpers import assert_column_results, evaluate_column_function

NAMES = st.sampled_from(["a", "A.", "É a", "."])


def text_strategy(*fragments: str):
    return st.lists(st.sampled_from(fragments), max_size=14).map("".join)


def test_anonymize_company_replaces_whole_phrase_matches(spark):
    cases = {
        ("Elm hires. Join ELM!\nelm's team", " Elm\xa0"): (
            "The hiring company hires. Join the hiring company!\nThe hiring company's team",
            3,
        ),
        ("At Elm Inc. Elm Inc. leads", "Elm Inc."): (
            "At the hiring company The hiring company leads",
            2,
        ),
        ("ask ÉCOLE (A+) $1\\E", "école (a+) $1\\e"): ("ask the hiring company", 1),
        ("the company", "Company"): ("the the hiring company", 1),
        ("Elms 2Elm 𐐁Elm Elmé", "Elm"): ("Elms 2Elm 𐐁Elm Elmé", 0),
        ("a b", " "): ("a b", 0),
        ("a b", None): ("a b", 0),
        ("", "Elm"): ("", 0),
        (None, "Elm"): (None, 0),
    }
    assert_column_results(spark, anonymize_company, cases)


@given(
    st.lists(
        st.tuples(text_strategy(*"aAé.. \n?", "a."), NAMES), min_size=80, max_size=80
    )
)
def test_anonymize_company_matches_brute_force(spark, cases):
    assert evaluate_column_function(spark, anonymize_company, cases) == [
        brute_force.anonymize(*case) for case in cases
    ]


def test_description_to_html_renders_headings_lists_and_paragraphs(spark):
    cases = {
        "# A\r\n##  B\n#### C\n** D **": "<h2>A</h2><h2>B</h2><h3>C</h3><h3>D</h3>",
        "* a\n  - b\n• c": "<ul><li>a</li><li>b</li><li>c</li></ul>",
        "* a\n\n* b\n---\n* c": "<ul><li>a</li></ul><ul><li>b</li></ul><ul><li>c</li></ul>",
        "#x\n**a*b**\n--\n<b> & c": "<p>#x</p><p>**a*b**</p><p>--</p><p>&lt;b&gt; &amp; c</p>",
        None: "",
    }
    assert_column_results(spark, description_to_html, cases)


@given(
    st.lists(
        text_strategy(*"\n\n#*-• a<\r\xa0\x85", "**", "* ", "## ", "---"),
        min_size=100,
        max_size=100,
    )
)
def test_description_to_html_matches_brute_force(spark, texts):
    assert evaluate_column_function(spark, description_to_html, texts) == [
        brute_force.body_html(text) for text in texts
    ]


def test_advert_header_omits_country(spark):
    cases = {
        ("Baker", "Elmby, WA, US"): "<h2>Baker - Elmby, WA</h2>",
        (" R&D ", "US"): "<h2>R&amp;D</h2>",
        ("", "US, us,US"): "<h2>US, us</h2>",
        (" ", " , "): None,
        (None, None): None,
    }
    assert_column_results(
        spark,
        lambda title, location: format_advert_header(title, format_location(location)),
        cases,
    )


def test_treatment_element_renders_div_or_paragraph_by_arm(spark):
    cases = {
        (0, ""): '<p id="treat0"></p>',
        (4, "<b>5%</b>"): '<div id="treat4"><b>5%</b></div>',
    }
    assert_column_results(spark, treatment_element, cases, "long", "string")


def test_treatments_are_inserted_after_first_list_following_keyword(spark):
    cases = {
        "<ul>😀</ul>Years of\n<UL>b</UL><ul>c</ul>": (
            "<ul>😀</ul>Years of\n<UL>b</UL>$1<ul>c</ul>",
            True,
        ),
        "<ul>qualifications</ul>": ("<ul>qualifications</ul>$1", True),
        "<ul>a</ul>qualifications": ("<ul>a</ul>qualifications$1", False),
        "": ("$1", False),
    }
    assert_column_results(spark, lambda html: insert_treatments(html, lit("$1")), cases)


def test_qualification_list_extracts_first_list_after_keyword_heading(spark):
    cases = {
        "* 2 years of x\n* y\nQualifications\ntext\n\n* a\r\n - a\n•  b\n\n* c": [
            "a",
            "a",
            "b",
        ],
        "* years of\n* a": [],
        "* a\nQualifications": [],
        None: [],
    }
    assert_column_results(spark, qualification_list, cases)


def test_years_asked(spark):
    cases = {
        "3+ YEARS": 3,
        "a 10-12 year": 10,
        "1 year, 5 years": 1,
        "100 years": None,
        "2years": None,
        "": None,
    }
    assert_column_results(spark, years_asked, cases)
