"""Rule-based conversion of loosely formatted job-board Markdown to advert HTML."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_size,
    btrim,
    coalesce,
    concat,
    concat_ws,
    format_string,
    get,
    instr,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_extract_all,
    replace,
    right,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from advertmill import settings
from advertmill.functions.html import escape_html
from advertmill.functions.job_markup import location_parts
from advertmill.functions.text import (
    WORD_END,
    WORD_START,
    bind,
    contains_any,
    empty_to_null,
    escape_regex,
    strip,
    split_trimmed_lines,
)

COMPANY_PLACEHOLDER = "the hiring company"

# The arm whose message is rendered in a separate box instead of a paragraph.
BOXED_ARM = 4

_BULLETS = ("* ", "- ", "• ")


def anonymize_company(text: Column, company: Column) -> Column:
    """Mask a company name in the text; see `hide_names`. A null or blank company leaves the text unchanged."""
    return hide_names(text, escape_regex(empty_to_null(strip(company))))


def hide_names(text: Column, names_pattern: Column) -> Column:
    """Replace whole-word matches of the pattern `names`, in any case, with "the hiring company".

    The phrase gets a capital at the start of the text, of a line and of a sentence. The result is a struct
    of the new `text` and the count `n_replaced`.
    """
    never_match = lit("(?!)")
    # Running the lookahead for a name first skips the slower lookbehind at almost every position.
    pattern = format_string(
        f"(?iu)(?=%1$s){WORD_START}(?:%1$s){WORD_END}",
        coalesce(names_pattern, never_match),
    )

    def join_segments(segments: Column, matches: Column) -> Column:
        def append_placeholder(segment: Column, index: Column) -> Column:
            preceding_chars = right(
                concat_ws("", get(matches, index - 1), segment), lit(2)
            )
            starts_sentence = ((index == 0) & (segment == "")) | preceding_chars.rlike(
                r"(?:\n|[.!?] )\z"
            )
            placeholder = when(
                starts_sentence, COMPANY_PLACEHOLDER.capitalize()
            ).otherwise(COMPANY_PLACEHOLDER)
            return when(index == size(segments) - 1, segment).otherwise(
                concat(segment, placeholder)
            )

        return struct(
            array_join(transform(segments, append_placeholder), "").alias("text"),
            coalesce(array_size(segments) - 1, lit(0)).alias("n_replaced"),
        )

    def replace_matches(segments: Column) -> Column:
        # A name such as "Elm, Inc." can end a sentence. This only matters if the next match is one space away.
        matches = when(
            array_contains(segments, " "), regexp_extract_all(text, pattern, 0)
        )
        return bind(
            matches, lambda bound_matches: join_segments(segments, bound_matches)
        )

    return bind(split(text, pattern), replace_matches)


def description_to_html(description: Column) -> Column:
    """Render headings, lists and paragraphs as an HTML body fragment, dropping dividers and blank lines."""
    elements = array_join(
        transform(split_trimmed_lines(escape_html(description)), _line_to_html), "\n"
    )
    # Each bullet was wrapped in its own list, so merge the lists on adjacent lines.
    return replace(replace(elements, lit("</ul>\n<ul>")), lit("\n"))


def _line_to_html(line: Column) -> Column:
    def wrap(opening_tag: str, text: Column, closing_tag: str) -> Column:
        return concat(lit(opening_tag), text, lit(closing_tag))

    return (
        when(_is_bullet(line), wrap("<ul><li>", _strip_marker(line), "</li></ul>"))
        .when(line.rlike(r"\A(?:-{3,}+)?\z"), "")
        .when(line.rlike(r"\A##? "), wrap("<h2>", _strip_marker(line), "</h2>"))
        .when(line.rlike(r"\A###++ "), wrap("<h3>", _strip_marker(line), "</h3>"))
        .when(
            line.rlike(r"\A\*\*[^*]++\*\*\z"),
            wrap("<h3>", strip(btrim(line, lit("*"))), "</h3>"),
        )
        .otherwise(wrap("<p>", line, "</p>"))
    )


def _is_bullet(line: Column) -> Column:
    return substring(line, 1, 2).isin(*_BULLETS)


def _strip_marker(line: Column) -> Column:
    return strip(substr(line, instr(line, " ")))


def format_location(location: Column) -> Column:
    """Return the location without the country, or null if nothing remains."""
    return bind(
        array_join(location_parts(location, drop_country=True), ", "), empty_to_null
    )


def format_advert_header(title: Column, location: Column) -> Column:
    """Build an h2 element with "title - location", omitting a missing part. Return null if both are missing."""
    header_text = concat_ws(" - ", empty_to_null(strip(title)), location)
    return concat(
        lit("<h2>"), escape_html(bind(header_text, empty_to_null)), lit("</h2>")
    )


def treatment_element(arm: Column, message: Column) -> Column:
    """Build the HTML element for an arm's message. The page displays the element matching the reader's arm."""
    tag = when(arm == BOXED_ARM, "div").otherwise("p")
    return format_string('<%1$s id="treat%2$s">%3$s</%1$s>', tag, arm, message)


def insert_treatments(
    html: Column, treatment_block: Column, keywords: Sequence[str] = settings.KEYWORDS
) -> Column:
    """Insert the treatment block after the first `</ul>` that follows a keyword, or append it if there is none.

    Returns a struct with the updated `html` and an `anchored` flag indicating whether such a list was found.
    """
    keyword_pattern = "|".join(map(re.escape, keywords))
    # A lookahead on the first letter rejects most positions at half the cost.
    initials = re.escape("".join(sorted({keyword[0] for keyword in keywords})))
    anchor_pattern = rf"(?isu)\A(?>.*?(?=[{initials}])(?:{keyword_pattern})).*?</ul>"

    def insert(body: Column) -> Column:
        def insert_at(offset: Column) -> Column:
            position = when(offset > 0, offset).otherwise(length(body)) + 1
            treated_html = overlay(body, treatment_block, position, lit(0))
            return struct(treated_html.alias("html"), (offset > 0).alias("anchored"))

        return bind(length(regexp_extract(body, anchor_pattern, 0)), insert_at)

    return bind(html, insert)


def qualification_list(
    description: Column, keywords: Sequence[str] = settings.KEYWORDS
) -> Column:
    """Extract the items of the first bullet list after the first non-bullet line that contains a keyword."""

    def classify_line(line: Column) -> Column:
        return (
            when(_is_bullet(line), "b")
            .when(contains_any(line, keywords), "k")
            .otherwise(".")
        )

    def extract_items(lines: Column) -> Column:
        def slice_bullets(line_types: Column) -> Column:
            prefix, bullet_run = (
                regexp_extract(line_types, r"\A([^k]*+k[^b]*+)(b+)", group)
                for group in (1, 2)
            )
            return F.slice(lines, length(prefix) + 1, length(bullet_run))

        # Encode each line's type as one character: "b" for a bullet, "k" for a keyword, "." for anything else.
        bullets = bind(array_join(transform(lines, classify_line), ""), slice_bullets)
        return transform(bullets, _strip_marker)

    return bind(split_trimmed_lines(description), extract_items)


def years_asked(item: Column) -> Column:
    """Extract N from the first "N years", "N+ years" or "N-M years" in a requirement, or null if none matches."""
    years_pattern = r"(?i)(?<![0-9])([0-9]{1,2})(?:\+|-[0-9]{1,2})? year"
    return regexp_extract(item, years_pattern, 1).try_cast("int")
