"""Selecting the latest record per key from history tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from advertmill.operators.keyed import get_latest_by_key
from advertmill.sources.tables import parallelize_scan

FETCH_ORDER = ("fetched_at", "fetch_id")


def current_listings(listings: DataFrame) -> DataFrame:
    """Return the most recently scraped version of each listing."""
    return get_latest_by_key(listings, "id", ["scraped_at"])


def current_pages(page_snapshots: DataFrame) -> DataFrame:
    """Return the latest fetch of each URL, even if it failed and an earlier fetch succeeded."""
    return get_latest_by_key(page_snapshots, "url", FETCH_ORDER)


def get_latest_verdicts(page_snapshots: DataFrame, **checks: Column) -> DataFrame:
    """Return the url and response_code of each URL's latest fetch, with the results of `checks` on that fetch.

    HTML makes up most of a crawl's size, so checks are evaluated during the scan and the HTML is dropped before any
    shuffle. This also evaluates them on superseded fetches, so each check should test the response code first.
    """
    check_cols = (check.alias(name) for name, check in checks.items())
    check_results = parallelize_scan(page_snapshots, "fetch_id").select(
        "url", *FETCH_ORDER, "response_code", *check_cols
    )
    return current_pages(check_results).drop(*FETCH_ORDER)


def get_latest_job_html(format_replies: DataFrame) -> DataFrame:
    """Return the formatting model's latest reply for each listing as (id, job_html)."""
    replies = get_latest_by_key(format_replies, "listing_id", ["reply_id"])
    return replies.select(col("listing_id").alias("id"), col("reply").alias("job_html"))
