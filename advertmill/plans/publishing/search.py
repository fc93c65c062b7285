"""Search validation, listing matching and search funnel metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from advertmill import settings
from advertmill.operators.screening import (
    filter_linked_pages,
    screen_listings,
    screen_links,
)
from advertmill.operators.search import (
    cap_results,
    derive_search_parameters,
    match_searches,
)
from advertmill.sources.tables import read_table
from advertmill.sources.workspace import stage


def search_requests(
    spark: SparkSession, input_dir: str, *, run_time: datetime = settings.RUN_TIME
) -> DataFrame:
    """Validate each search and derive its lookback hours, search phrase and export file name."""
    return derive_search_parameters(read_table(spark, input_dir, "searches"), run_time)


def search_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each search to the current listings that match on board, occupation, location and age."""
    matches = match_searches(
        read_table(spark, input_dir, "listings"),
        read_table(spark, input_dir, "searches"),
    )
    return matches.select("search_id", "id", "site", "date_posted")


def capped_search_results(
    spark: SparkSession, input_dir: str, *, cap: int = settings.RESULTS_PER_BOARD
) -> DataFrame:
    """Return up to `cap` of the most recent matches per search and board."""
    return cap_results(search_matches(spark, input_dir), cap)


def search_funnel(
    spark: SparkSession, input_dir: str, *, cap: int = settings.RESULTS_PER_BOARD
) -> DataFrame:
    """Count listings per search at each funnel stage: matched, within the cap, linked, reachable and qualified."""
    searches = read_table(spark, input_dir, "searches")
    matches = stage(match_searches(read_table(spark, input_dir, "listings"), searches))
    capped_matches = stage(
        cap_results(matches, cap).select("search_id", "job_url_direct")
    )
    screened_links = filter_linked_pages(
        screen_links(read_table(spark, input_dir, "page_snapshots")), capped_matches
    )
    capped_counts = (
        screen_listings(capped_matches, screened_links)
        .groupBy("search_id")
        .agg(
            count("*").alias("n_kept"),
            count("job_url_direct").alias("n_linked"),
            count_if("page_ok").alias("n_reachable"),
            F.sum("qualifications").alias("n_qualified"),
        )
    )
    match_counts = matches.groupBy("search_id").agg(count("*").alias("n_matched"))
    funnel_counts = match_counts.join(capped_counts, "search_id", "left")
    return (
        searches.select("search_id").join(funnel_counts, "search_id", "left").fillna(0)
    )
