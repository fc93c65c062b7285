"""Match user-entered searches against the listing feed."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lower, row_number

from advertmill import settings
from advertmill.functions.text import fill_template, slug
from advertmill.functions.times import timestamp_ntz_literal, parse_since, whole_hours
from advertmill.operators.current import current_listings
from advertmill.operators.keyed import lookup
from advertmill.operators.substrings import join_on_substring
from advertmill.sources.workspace import stage


def derive_search_parameters(
    searches: DataFrame, run_time: datetime = settings.RUN_TIME
) -> DataFrame:
    """Derive each search's start date (null if invalid), lookback hours, search phrase and export file name."""
    since = parse_since(col("since_text"))
    search_params = searches.select(
        "search_id",
        since.alias("since"),
        whole_hours(since.cast("timestamp_ntz"), timestamp_ntz_literal(run_time)).alias(
            "hours_old"
        ),
        fill_template("{occupation} jobs near {location} since {since_text}").alias(
            "search_phrase"
        ),
        slug(col("occupation")).alias("occupation_slug"),
        slug(col("location")).alias("location_slug"),
    )
    run_date = f"{run_time.month}-{run_time.day}-{run_time.year}"
    export_name = fill_template(
        run_date + "_{occupation_slug}_{location_slug}_jobs.csv"
    )
    return search_params.withColumn("export_name", export_name)


def match_searches(
    feed: DataFrame, searches: DataFrame, boards: Sequence[str] = settings.BOARDS
) -> DataFrame:
    """Return each search_id with the id, site, date_posted and job_url_direct of every matching current listing.

    A listing matches if it is on one of `boards`, its title and location contain the search's occupation and
    location (case-insensitive), and it was posted on or after the search's start date. Substring matching runs
    once per distinct title and location, before joining back to the listings, and every join is an equi-join.
    """
    criteria = searches.select(
        "search_id",
        lower("occupation").alias("_occupation"),
        lower("location").alias("_place"),
        parse_since(col("since_text")).alias("_since"),
    ).where(col("_since").isNotNull())
    normalized_cols = lower("title").alias("_title"), lower("location").alias(
        "_location"
    )
    board_listings = current_listings(feed).where(col("site").isin(*boards))
    listings = stage(
        board_listings.select(
            "id", "site", "date_posted", "job_url_direct", *normalized_cols
        )
    )
    title_matches = join_on_substring(
        listings.select("_title"), criteria.select("_occupation")
    )
    location_matches = join_on_substring(
        listings.select("_location"), criteria.select("_place")
    )

    listing_keys = listings.select("_title", "_location").distinct()
    with_terms = lookup(
        lookup(listing_keys, title_matches, "_title", "inner"),
        location_matches,
        "_location",
        "inner",
    )
    matched_keys = with_terms.join(criteria, ["_occupation", "_place"]).drop(
        "_occupation", "_place"
    )
    matches = lookup(listings, matched_keys, listing_keys.columns, "inner").where(
        col("date_posted") >= col("_since")
    )
    return matches.select("search_id", "id", "site", "date_posted", "job_url_direct")


def cap_results(
    matches: DataFrame, limit: int = settings.RESULTS_PER_BOARD
) -> DataFrame:
    """Return the newest `limit` matches per search and board with their `result_rank`, breaking ties by lowest id.

    Spark applies the limit within each task before the shuffle, so a search that matches most of the feed
    shuffles no more rows than any other.
    """
    rank_window = Window.partitionBy("search_id", "site").orderBy(
        desc("date_posted"), "id"
    )
    ranked = matches.withColumn("result_rank", row_number().over(rank_window))
    return ranked.where(col("result_rank") <= limit)
