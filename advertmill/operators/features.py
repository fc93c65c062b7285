"""Extract model feature tokens from pages, listings and link checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    length,
    lit,
    lower,
    regexp_extract,
    struct,
    trim,
    try_divide,
    when,
)

from advertmill import settings
from advertmill.functions.html import visible_text
from advertmill.functions.text import contains_any, words
from advertmill.functions.times import days_between
from advertmill.functions.urls import host_of
from advertmill.operators.current import FETCH_ORDER
from advertmill.operators.learning import log2_bucket, feature_token
from advertmill.operators.ordered import (
    OrderedGroups,
    first_after,
    last_before,
    sum_before,
)
from advertmill.operators.responses import is_success


def page_tokens(html: Column) -> Column:
    """Return the distinct words in the page's visible text."""
    return array_distinct(words(visible_text(html)))


def link_tokens(url: Column) -> list[Column]:
    """Return tokens for the host and for host plus first path segment, which names the employer on a shared ATS."""
    return [
        feature_token("host", host_of(url)),
        feature_token("folder", regexp_extract(url, r"://([^/?#]*/[^/?#]*)", 1)),
    ]


def listing_tokens() -> Column:
    """Return feature tokens for a listing's employer page, using only the listing's own columns."""
    description = col("description")
    return array(
        *link_tokens(col("job_url_direct")),
        feature_token("company", lower(trim("company"))),
        feature_token("site", col("site")),
        feature_token(
            "keyword",
            when(description.isNotNull(), contains_any(description, settings.KEYWORDS)),
        ),
        feature_token("length", log2_bucket(length(description))),
    )


def build_link_check_examples(page_snapshots: DataFrame) -> DataFrame:
    """Build one example per HTTP 200 fetch, with link history `tokens` and a `label` of 1 if the next check failed.

    Tokens use only the current and earlier fetches. `next_at` is the time of the check that provides the label.
    """
    checks = page_snapshots.where(col("response_code").isNotNull()).select(
        "url", *FETCH_ORDER, "response_code"
    )
    check = struct("response_code", "fetched_at")
    history = OrderedGroups.of(checks, "url", FETCH_ORDER).scan(
        n_checks=sum_before(lit(1)),
        n_failures=sum_before((~is_success()).cast("int")),
        previous=last_before(check),
        next=first_after(check),
    )
    tokens = array(
        *link_tokens(col("url")),
        feature_token("checks", log2_bucket(col("n_checks"))),
        feature_token(
            "failure_tenths", ceil(try_divide(10 * col("n_failures"), "n_checks"))
        ),
        feature_token("previous_code", col("previous.response_code")),
        feature_token(
            "days_unchecked",
            log2_bucket(days_between(col("previous.fetched_at"), col("fetched_at"))),
        ),
    )
    return history.rows.where(is_success()).select(
        "fetch_id",
        "url",
        "fetched_at",
        col("next.fetched_at").alias("next_at"),
        (col("next.response_code") != 200).cast("int").alias("label"),
        tokens.alias("tokens"),
    )
