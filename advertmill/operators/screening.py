"""Filter listings to those whose employer page contains qualification keywords.

Each page is scanned once, regardless of how many listings link to it, and only its flags are passed to the join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from advertmill import settings
from advertmill.functions.verdicts import page_ok, states_qualifications
from advertmill.operators.current import get_latest_verdicts
from advertmill.operators.keyed import lookup


def filter_with_direct_link(listings: DataFrame) -> DataFrame:
    """Return listings with a non-null employer URL. Empty strings are kept."""
    return listings.where(col("job_url_direct").isNotNull())


def filter_linked_pages(pages: DataFrame, listings: DataFrame) -> DataFrame:
    """Filter the current `pages` to those referenced by a listing.

    If the listings are small enough to broadcast, Spark applies this filter before shuffling the crawled pages.
    """
    return pages.join(
        listings.select(col("job_url_direct").alias("url")).distinct(),
        "url",
        "left_semi",
    )


def flag_keywords(
    pages: DataFrame, keywords: Sequence[str] = settings.KEYWORDS
) -> DataFrame:
    """Add `page_ok`, the `qualifications` flag (0 or 1) and, for flagged pages only, `original_html`."""
    response_code = col("response_code")
    html = col("html")
    flagged = pages.withColumns(
        {
            "page_ok": page_ok(response_code),
            "qualifications": states_qualifications(response_code, html, keywords).cast(
                "long"
            ),
        }
    )
    return flagged.withColumn("original_html", when(col("qualifications") == 1, html))


def screen_links(
    page_snapshots: DataFrame, keywords: Sequence[str] = settings.KEYWORDS
) -> DataFrame:
    """Return the `page_ok` and `qualifications` flags from the latest fetch of each `url`."""
    flags = {name: col(name) for name in ("page_ok", "qualifications")}
    return get_latest_verdicts(flag_keywords(page_snapshots, keywords), **flags).drop(
        "response_code"
    )


def get_qualifying_links(
    page_snapshots: DataFrame, keywords: Sequence[str] = settings.KEYWORDS
) -> DataFrame:
    """Return each `url` whose latest fetch succeeded and contains qualification keywords."""
    return (
        screen_links(page_snapshots, keywords)
        .where(col("qualifications") == 1)
        .select("url")
    )


def join_job_pages(
    listings: DataFrame, pages: DataFrame, how: str = "left"
) -> DataFrame:
    """Join listings to `pages` on the employer URL. `pages` must have one row per `url`."""
    return lookup(
        listings,
        pages.withColumnRenamed("url", "job_url_direct"),
        "job_url_direct",
        how,
    )


def screen_listings(listings: DataFrame, links: DataFrame) -> DataFrame:
    """Add the flags from `screen_links` to every listing, defaulting to false and 0 if no page matches."""
    return join_job_pages(listings, links).fillna(
        {"page_ok": False, "qualifications": 0}
    )


def qualified(listings: DataFrame, links: DataFrame) -> DataFrame:
    """Filter the current listings to those whose employer URL is in the qualifying `links`.

    Only ids and URLs are shuffled by URL. The descriptions remain partitioned by id.
    """
    qualified_ids = join_job_pages(
        filter_with_direct_link(listings), links, "left_semi"
    ).select("id")
    return listings.join(qualified_ids, "id", "left_semi")


def count_qualified(screened: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count flagged listings as `n_qualified`, overall or per group."""
    return screened.groupBy(*group_cols).agg(
        count_if(col("qualifications") == 1).alias("n_qualified")
    )
