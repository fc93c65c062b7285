"""Exact traffic metrics from the page-view log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    row_number,
    trunc,
    when,
)

from advertmill.functions.text import is_non_empty
from advertmill.functions.urls import host_of
from advertmill.operators.exposures import get_advert_views
from advertmill.operators.keyed import lookup
from advertmill.sources.tables import read_table


def top_adverts_daily(
    spark: SparkSession, input_dir: str, *, top: int = 10
) -> DataFrame:
    """Return each day's top adverts, ranked by distinct visitors and then by views."""
    visits = read_table(spark, input_dir, "visits")
    # A single shuffle by page, day and visitor covers both deduplication and the distinct visitor count. This spreads
    # a hot page across all tasks, including its anonymous views, which each form their own group.
    partition_cols = ["link", "view_date", "visitor_id", "anonymous_id"]
    anonymous_id = when(col("visitor_id").isNull(), col("visit_id"))
    keyed_visits = visits.withColumns(
        {"view_date": col("ts").cast("date"), "anonymous_id": anonymous_id}
    )
    is_first_view = (
        row_number().over(Window.partitionBy(*partition_cols).orderBy("visit_id")) == 1
    )
    daily_counts = (
        get_advert_views(
            keyed_visits,
            "view_date",
            "visitor_id",
            "anonymous_id",
            within=partition_cols,
        )
        .withColumn("is_new_visitor", is_first_view & col("visitor_id").isNotNull())
        .groupBy("view_date", "link")
        .agg(
            count_if("is_new_visitor").alias("n_visitors"), count("*").alias("n_views")
        )
    )
    posts = read_table(spark, input_dir, "posts").select(
        col("id").alias("post_id"), "link"
    )
    # Spark applies the top-N limit within each task before the shuffle, so no task receives an entire day's rows.
    rank_window = Window.partitionBy("view_date").orderBy(
        desc("n_visitors"), desc("n_views"), "post_id"
    )
    return (
        lookup(daily_counts, posts, "link", "inner")
        .select(
            "view_date",
            row_number().over(rank_window).alias("day_rank"),
            "post_id",
            "n_visitors",
            "n_views",
        )
        .where(col("day_rank") <= top)
    )


def referrer_traffic(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report weekly views, distinct visitors and share of views by referrer."""
    referrer = col("referrer")
    source = (
        when(~is_non_empty(referrer), "(direct)")
        .when(referrer.contains("://"), host_of(referrer))
        .otherwise("(other)")
    )
    week_start = trunc(col("ts").cast("date"), "week")
    views = (
        read_table(spark, input_dir, "visits")
        .select(
            "visit_id",
            "visitor_id",
            week_start.alias("week_start"),
            source.alias("source"),
        )
        .distinct()
    )
    source_counts = views.groupBy("week_start", "source").agg(
        count("*").alias("n_views"), count_distinct("visitor_id").alias("n_visitors")
    )
    return (
        lookup(
            source_counts, views.groupBy("week_start").count(), "week_start", "inner"
        )
        .withColumn("view_share", col("n_views") / col("count"))
        .drop("count")
    )
