"""HTML text extraction, entity decoding and escaping."""

import json
from html import unescape
from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    get,
    greatest,
    length,
    lit,
    log2,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_element_at,
    unhex,
    when,
)

from advertmill.functions.text import bind

# Every repeated group below is possessive. Java matches these iteratively, so a page of any length is matched in
# linear time and without deep recursion. Unclosed markup extends to the end of the page.
_NAME_END = r"(?![^\s/>])"
_TAG_END = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+>?"""
_TAG = rf"/?[A-Za-z]{_TAG_END}"
# Fast path: most tags have no attribute value and cannot open a hidden element.
_PLAIN_TAG = r"[/a-r][^>=]*+>"
_COMMENT = r"!--(?:[^-]++|-(?!->))*+(?:-->)?"
_DECLARATION = r"[!?/][^>]*+>?"
_CODE = "|".join(
    rf"(?i:{name}){_NAME_END}{_TAG_END}(?:[^<]++|<(?!/(?i:{name}){_NAME_END}))*+"
    for name in ("script", "style")
)
_MARKUP = rf"<(?:{_PLAIN_TAG}|(?=[sS])(?:{_CODE})|{_TAG}|{_COMMENT}|{_DECLARATION})"
_MARKUP_RUN = f"{_MARKUP}(?:{_MARKUP})*+"
_TEMPLATE = rf"(?i:template){_NAME_END}"
_TEMPLATE_SEGMENT = (
    rf"(?:</?{_TEMPLATE}{_TAG_END})?(?:[^<]++|(?!</?{_TEMPLATE})(?:{_MARKUP}|<))*+"
)

# The HTML 4 entities plus `apos`. Spark map lookups are linear scans, so the common names come first.
_COMMON_ENTITIES = (
    "amp",
    "nbsp",
    "quot",
    "lt",
    "gt",
    "apos",
    "copy",
    "middot",
    "rsquo",
    "ndash",
)
_ENTITIES = {
    name: unescape(f"&{name};") for name in (*_COMMON_ENTITIES, *name2codepoint)
}
# Browsers interpret numeric entities in this range as Windows-1252.
_WINDOWS_1252_CODES = range(128, 160)


def visible_text(html: Column) -> Column:
    """Extract a page's text nodes, joined by a single space and with entities decoded.

    Comments and the contents of script, style and template elements are excluded. Whitespace is preserved.
    """
    # A sentinel tag at each end adds exactly one leading and one trailing space, which are then removed.
    padded = regexp_replace(
        concat(lit("<i>"), _strip_templates(html), lit("<i>")), _MARKUP_RUN, " "
    )
    return bind(
        decode_entities(padded), lambda text: substring(text, 2, length(text) - 2)
    )


def _strip_templates(html: Column) -> Column:
    """Remove template contents by splitting before each template tag and keeping segments at nesting depth 0."""

    def keep_top_level(segments: Column) -> Column:
        def get_depth_delta(segment: Column) -> Column:
            return segment.rlike(rf"\A<{_TEMPLATE}").cast("int") - segment.rlike(
                rf"\A</{_TEMPLATE}"
            ).cast("int")

        depths_expr = _compute_nesting_depths(transform(segments, get_depth_delta))
        return bind(
            depths_expr,
            lambda depths: array_join(
                F.filter(segments, lambda _, i: depths[i] == 0), ""
            ),
        )

    all_segments = regexp_extract_all(html, lit(_TEMPLATE_SEGMENT), 0)
    # Substring checks rule out most pages faster than a regex would.
    may_have_template = (
        html.contains("<te") | html.contains("<tE") | html.contains("<T")
    )
    return when(may_have_template, bind(all_segments, keep_top_level)).otherwise(html)


def _compute_nesting_depths(deltas: Column) -> Column:
    """Compute the running sum of the depth deltas, ignoring decrements at depth zero.

    A span of deltas maps a depth d to max(d + change, floor). This is a prefix scan: each pass merges the span at
    every index with the preceding span, so only O(log n) passes are needed.
    """

    def make_span(change: Column, floor: Column) -> Column:
        return struct(change.alias("change"), floor.alias("floor"))

    def scan_pass(acc: Column, exponent: Column) -> Column:
        def merge_with_previous(span: Column, index: Column) -> Column:
            prev = coalesce(
                get(acc, index - F.pow(2, exponent).cast("int")),
                make_span(lit(0), lit(0)),
            )
            return make_span(
                prev["change"] + span["change"],
                greatest(prev["floor"] + span["change"], span["floor"]),
            )

        return transform(acc, merge_with_previous)

    passes = sequence(lit(0), log2(size(deltas)).cast("int"))
    spans = aggregate(
        passes,
        transform(deltas, lambda x: make_span(x, greatest(x, lit(0)))),
        scan_pass,
    )
    return transform(spans, lambda span: span["floor"])


def decode_entities(text: Column) -> Column:
    """Decode named, decimal and hexadecimal entities in a single pass. Unknown entities are left unchanged."""

    def decode_leading_entity(segment: Column) -> Column:
        def replace_entity(name: Column) -> Column:
            remainder = substr(segment, length(name) + 2)
            return when(name != segment, concat(_decode_entity(name), remainder))

        return coalesce(
            bind(substring_index(segment, ";", 1), replace_entity),
            concat(lit("&"), segment),
        )

    segments = transform(
        split(text, "&"),
        lambda segment, index: when(index == 0, segment).otherwise(
            decode_leading_entity(segment)
        ),
    )
    return array_join(segments, "")


def _decode_entity(name: Column) -> Column:
    # Truncating to eight significant digits is safe: any number that long is already outside the Unicode range.
    digits = regexp_extract(name, r"\A#[xX]?0*(\p{XDigit}{1,8})", 1)
    code = (
        when(name.rlike(r"\A#[0-9]++\z"), digits)
        .when(name.rlike(r"\A#[xX]\p{XDigit}++\z"), conv(digits, 16, 10))
        .cast("long")
    )
    entity_map = from_json(lit(json.dumps(_ENTITIES)), "map<string, string>")
    return coalesce(try_element_at(entity_map, name), bind(code, _decode_code_point))


def _decode_code_point(code: Column) -> Column:
    is_invalid = (code == 0) | code.between(0xD800, 0xDFFF) | (code > 0x10FFFF)
    first, *_, last = _WINDOWS_1252_CODES
    windows_1252_chars = lit(
        unescape("".join(f"&#{number};" for number in _WINDOWS_1252_CODES))
    )
    return (
        when(is_invalid, "\N{REPLACEMENT CHARACTER}")
        .when(
            code.between(first, last),
            substr(windows_1252_chars, code - first + 1, lit(1)),
        )
        .otherwise(
            decode(unhex(concat(lit("0000FEFF"), lpad(F.hex(code), 8, "0"))), "UTF-32")
        )
    )


def escape_html(text: Column) -> Column:
    """Escape &, < and > as HTML entities."""
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = replace(text, lit(character), lit(entity))
    return text
