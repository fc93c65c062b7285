"""Sessionize page views: group a visitor's consecutive views that are at most a given inactivity gap apart.

Sessions are built from per-page view counts: visitor_id, session_start, session_end, page and n_views. This schema
represents both a single view and a page of a completed session, so new views can be merged incrementally into
stored sessions without rereading historical views.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from advertmill.functions.times import time_bucket, interval_seconds
from advertmill.operators.keyed import lookup

SESSION_GAP_SECONDS = 30 * 60
SESSION_KEY = ("visitor_id", "session_start", "session_end")


def views_to_sessions(views: DataFrame) -> DataFrame:
    """Convert each deduplicated view (visitor_id, ts, page) to a single-view session."""
    bounds = (col("ts").alias(name) for name in ("session_start", "session_end"))
    return views.select(
        "visitor_id", *bounds, "page", lit(1).cast("long").alias("n_views")
    )


def merge_sessions(
    page_counts: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge a visitor's sessions that overlap or are at most `gap_seconds` apart, and sum their views per page.

    Sessions are grouped into time buckets of `gap_seconds`. Those that start in the same bucket always merge, so
    the window processes one row per visitor and bucket: at most 48 a day by default, even for a busy gateway.
    """
    bucketed = page_counts.withColumn(
        "period", time_bucket(col("session_start"), timedelta(seconds=gap_seconds))
    )
    bucket_bounds = bucketed.groupBy("visitor_id", "period").agg(
        F.min("session_start").alias("first"), F.max("session_end").alias("last")
    )
    visitor_window = Window.partitionBy("visitor_id").orderBy("period")
    prev_end = F.max("last").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        bucket_bounds.withColumn(
            "opens",
            coalesce(
                col("first") > prev_end + interval_seconds(gap_seconds), lit(True)
            ),
        )
        .withColumn(
            "session_start",
            F.max(when(col("opens"), col("first"))).over(visitor_window),
        )
        .withColumn(
            "session_end",
            F.max("last").over(Window.partitionBy("visitor_id", "session_start")),
        )
    )
    return (
        lookup(
            bucketed.drop("session_start", "session_end"),
            merged,
            ["visitor_id", "period"],
            "inner",
        )
        .groupBy(*SESSION_KEY, "page")
        .agg(F.sum("n_views").alias("n_views"))
    )


def summarize_sessions(page_counts: DataFrame) -> DataFrame:
    """Count the views, distinct pages and reloads (repeat views of a page) in each session."""
    reloads = when(col("page").isNotNull(), col("n_views") - 1).otherwise(0)
    return page_counts.groupBy(*SESSION_KEY).agg(
        F.sum("n_views").alias("n_views"),
        count("page").alias("n_pages"),
        F.sum(reloads).alias("n_reloads"),
    )
