import pytest
from hypothesis import given
from hypothesis import strategies as st

from advertmill.functions.html import decode_entities, escape_html, visible_text
from tests.helpers import assert_column_results, evaluate_column_function


def test_joins_text_nodes_with_single_space(spark):
    cases = {
        None: None,
        "": "",
        "<p></p><br>": "",
        " plain\n": " plain\n",
        "<b>years</b><i>of</i>": "years of",
        "<p>years <b>of</b></p>": "years  of",
        "<p>a</p>\n<p>b</p>": "a \n b",
        "<!DOCTYPE html><?xml x?><title>T</title>": "T",
    }
    assert_column_results(spark, visible_text, cases)


def test_excludes_hidden_content(spark):
    cases = {
        'a<script>"</p>x"</script>b': "a b",
        "a<SCRIPT type='x>y'>x</SCRIPT >b": "a b",
        "a<script>x</scripted>y</script>b": "a b",
        "a<scripted>x</scripted>": "a x",
        "a<style>p>b{}</style>b": "a b",
        "a<!-- x > <script> -->b": "a b",
        "a<script><!--</script>b": "a b",
        "a<template><template>x</template>y<!-- </template> --></template>b": "a b",
    }
    assert_column_results(spark, visible_text, cases)


def test_excludes_templates_at_any_nesting_depth(spark):
    nested_html = "a" + "<template>x" * 1000 + "page not found</TEMPLATE>" * 1000 + "b"
    unbalanced_html = "a</template>b<template id='</template>'>x<template></template>y</template></template>c<template>z"
    assert evaluate_column_function(
        spark, visible_text, [nested_html, unbalanced_html, "<templates>a"]
    ) == ["a b", "a b c", "a"]


def test_handles_malformed_html(spark):
    # These synthetic pages are intentionally malformed.
    cases = {
        "1 < 2 <3 <é <": "1 < 2 <3 <é <",
        "<img alt=\"pay > 5\" title = '>'>x": "x",
        "<a href=it's>x</a>": "x",
        "a<script>never closed": "a",
        "a<template><p>never closed": "a",
        "a<!-- never closed": "a",
        "a<b class=never": "a",
        'a<b class="never>closed': "a",
    }
    assert_column_results(spark, visible_text, cases)


def test_decodes_entities_once_after_stripping_tags(spark):
    cases = {
        "&lt;b&gt;x&lt;/b&gt;": "<b>x</b>",
        "&amp;lt; &#38;lt; &amp;#39; &&#35;39;": "&lt; &lt; &#39; &#39;",
        "&#39;&#x27;&#X27;&#0039;&apos;": "'''''",
        "&#128077;&#xFEFF;&nbsp;&eacute;&#150;": "👍\N{ZERO WIDTH NO-BREAK SPACE}\xa0é–",
        "&#0;&#xD800;&#99999999;": "\N{REPLACEMENT CHARACTER}" * 3,
        "R&D &unknown; &amp &; &#; &": "R&D &unknown; &amp &; &#; &",
        "&#99999999999999999999999;&#x100000000000000041;": "\N{REPLACEMENT CHARACTER}"
        * 2,
        "&#150;&#0150;&#x96;&#00000000000150;&#129;": "––––\x81",
        "&am<b>p;": "&am p;",
    }
    assert_column_results(spark, visible_text, cases)


@pytest.mark.parametrize(
    ("start", "repeated", "expected"),
    [
        ("", "<i>", "end"),
        ("<script>", "a<b ", ""),
        ("<a ", 'b="c" ', ""),
        ("", "<!-- -", ""),
        ("", "<template>", ""),
    ],
)
def test_large_page_avoids_stack_overflow_and_quadratic_time(
    spark, start, repeated, expected
):
    assert evaluate_column_function(
        spark, visible_text, [start + repeated * 200_000 + "end"]
    ) == [expected]


@given(st.lists(st.text("ab &#;<>x39é😀\n"), min_size=60, max_size=60))
def test_escaped_text_round_trips(spark, texts):
    assert (
        evaluate_column_function(
            spark, lambda text: visible_text(escape_html(text)), texts
        )
        == texts
    )
    assert (
        evaluate_column_function(
            spark, lambda text: decode_entities(escape_html(text)), texts
        )
        == texts
    )
