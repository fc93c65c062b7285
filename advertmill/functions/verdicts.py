"""Checks on fetched employer pages: publishing eligibility and expired job detection."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, regexp_extract, struct, when

from advertmill import settings
from advertmill.functions.html import visible_text
from advertmill.functions.text import WHITE_SPACE, bind, contains_any

_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def page_ok(response_code: Column) -> Column:
    """Check whether the server responded without an HTTP error. Less strict than `is_invalid`: 202 passes."""
    return response_code.isNotNull() & ~response_code.between(400, 599)


def states_qualifications(
    response_code: Column, html: Column, keywords: Sequence[str] = settings.KEYWORDS
) -> Column:
    """Check whether the page loaded and its visible text contains a keyword. Never returns null."""
    return page_ok(response_code) & contains_any(visible_text(html), keywords)


def parse_probability(reply: Column) -> Column:
    """Parse a model reply consisting only of a decimal number, or return null. The range is not validated."""
    return regexp_extract(
        reply, rf"\A{WHITE_SPACE}*+({_DECIMAL}){WHITE_SPACE}*+\z", 1
    ).try_cast("double")


def soft_404_evidence(
    html: Column, phrases: Mapping[str, float] = settings.SOFT_404_PHRASES
) -> Column:
    """Return a struct with the highest-weighted `phrase` in the page's visible text and its `score`.

    Ties are broken by the order of `phrases`. A page with no matching phrase scores 0; a null page yields null.
    """

    def make_evidence(phrase: str | None, weight: float) -> Column:
        return struct(
            lit(phrase).cast("string").alias("phrase"),
            lit(float(weight)).alias("score"),
        )

    def find_best_match(text: Column) -> Column:
        ranked = sorted(phrases.items(), key=lambda entry: -entry[1])
        matches = (
            when(text.contains(phrase.lower()), make_evidence(phrase, weight))
            for phrase, weight in ranked
        )
        return coalesce(*matches, when(text.isNotNull(), make_evidence(None, 0)))

    return bind(lower(visible_text(html)), find_best_match)


def is_invalid(
    response_code: Column,
    probability: Column,
    threshold: float = settings.SOFT_404_THRESHOLD,
) -> Column:
    """Return 1 if the status code is not 200 or the page is a likely soft 404, 0 if neither, or null if unknown."""
    return ((response_code != 200) | (probability > threshold)).cast("tinyint")
