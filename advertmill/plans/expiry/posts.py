"""Reports on posts to take down or republish, and on the impact of dead links."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, date_diff, lit, when, zeroifnull

from advertmill import settings
from advertmill.functions.times import whole_hours
from advertmill.operators.current import FETCH_ORDER, current_pages
from advertmill.operators.dead_views import count_views_by_link_state
from advertmill.operators.duplicates import find_duplicate_posts
from advertmill.operators.expiry import (
    PRIVATE,
    PUBLISHED,
    attach_post_pages,
    attach_replies,
    select_link_checks,
    paginate_posts,
    flatten_post_links,
    filter_by_status,
)
from advertmill.operators.exposures import get_advert_views
from advertmill.operators.keyed import lookup
from advertmill.operators.ordered import as_of_join, first_after
from advertmill.operators.responses import get_confirmed_closures, is_success
from advertmill.sources.tables import read_table


def post_pages(
    spark: SparkSession, input_dir: str, *, per_page: int = settings.POSTS_PER_PAGE
) -> DataFrame:
    """Paginate the posts of each status by descending id, so that a paginated scan covers every post."""
    return paginate_posts(
        flatten_post_links(read_table(spark, input_dir, "posts")).drop("footnote"),
        per_page,
    )


def duplicate_posts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate posts of the same job and identify which one to keep."""
    return find_duplicate_posts(read_table(spark, input_dir, "posts"))


def revived_posts(
    spark: SparkSession,
    input_dir: str,
    *,
    threshold: float = settings.SOFT_404_THRESHOLD
) -> DataFrame:
    """Find private posts whose employer link is live again, with its response code as of the takedown."""
    fetches = read_table(spark, input_dir, "page_snapshots")
    replies = read_table(spark, input_dir, "soft404_replies")
    scored_pages = attach_replies(current_pages(fetches).where(is_success()), replies)
    live_links = scored_pages.where(col("prob_soft_404") <= threshold).select(
        "url", col("fetched_at").alias("live_at")
    )
    private_posts = filter_by_status(read_table(spark, input_dir, "posts"), PRIVATE)
    post_links = flatten_post_links(
        private_posts, col("modified_gmt").alias("private_since")
    )
    revived = attach_post_pages(post_links, live_links, "inner").where(
        col("live_at") > col("private_since")
    )
    return as_of_join(
        revived,
        select_link_checks(fetches),
        "footnote",
        "private_since",
        FETCH_ORDER,
        "check",
    ).select(
        "post_id",
        "footnote",
        "private_since",
        "live_at",
        col("check.response_code").alias("code_when_closed"),
    )


def lapsed_posts(
    spark: SparkSession, input_dir: str, *, run_time: datetime = settings.RUN_TIME
) -> DataFrame:
    """Find published posts past their search-engine expiry date, and count their views after that date."""
    expired_posts = (
        flatten_post_links(
            filter_by_status(read_table(spark, input_dir, "posts"), PUBLISHED),
            "link",
            "date_gmt",
        )
        .withColumn(
            "valid_through", date_add(col("date_gmt").cast("date"), settings.VALID_DAYS)
        )
        .withColumn("days_over", date_diff(lit(run_time.date()), "valid_through"))
        .where(col("days_over") > 0)
    )
    views = get_advert_views(read_table(spark, input_dir, "visits"))
    # Pre-aggregate by day so that even the busiest page contributes only one row per day to the join.
    daily_counts = views.groupBy("link", col("ts").cast("date").alias("day")).count()
    views_after_expiry = when(
        col("day") > col("valid_through"), col("count")
    ).otherwise(0)
    return (
        lookup(expired_posts, daily_counts, "link")
        .groupBy("post_id", "valid_through", "days_over")
        .agg(F.sum(views_after_expiry).alias("n_views_after"))
    )


def advert_lifecycle(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each post's lifecycle: first scrape, views, first link failure and takedown.

    `hours_dead` is how long the advert remained published after its link first failed.
    """
    posts = flatten_post_links(
        read_table(spark, input_dir, "posts"),
        "link",
        col("date_gmt").alias("posted_at"),
    )
    failures = select_link_checks(read_table(spark, input_dir, "page_snapshots")).where(
        col("response_code") != 200
    )
    first_scrapes = (
        read_table(spark, input_dir, "listings")
        .groupBy(col("job_url_direct").alias("footnote"))
        .agg(F.min("scraped_at").alias("first_scraped_at"))
    )
    view_stats = (
        get_advert_views(read_table(spark, input_dir, "visits"))
        .groupBy("link")
        .agg(F.min("ts").alias("first_view_at"), count("*").alias("n_views"))
    )
    enriched = as_of_join(
        posts,
        failures,
        "footnote",
        "posted_at",
        FETCH_ORDER,
        "failure",
        pick=first_after,
    )
    enriched = lookup(lookup(enriched, first_scrapes, "footnote"), view_stats, "link")
    failed_at = col("failure.fetched_at")
    closed_at = col("closed_at")
    return enriched.join(
        get_confirmed_closures(read_table(spark, input_dir, "update_receipts")),
        "post_id",
        "left",
    ).select(
        "post_id",
        "first_scraped_at",
        "posted_at",
        "first_view_at",
        zeroifnull("n_views").alias("n_views"),
        failed_at.alias("first_dead_at"),
        closed_at,
        when(closed_at >= failed_at, whole_hours(failed_at, closed_at)).alias(
            "hours_dead"
        ),
    )


def views_on_dead_links(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each post's views by the last known state of its employer link at the time of the view."""
    posts = flatten_post_links(read_table(spark, input_dir, "posts"), "link")
    visits = read_table(spark, input_dir, "visits")
    return count_views_by_link_state(
        posts, visits, read_table(spark, input_dir, "page_snapshots")
    )
