"""Incremental sessionization of streaming page views."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence

from advertmill.functions.times import interval_seconds
from advertmill.functions.urls import page_of
from advertmill.operators.keyed import lookup
from advertmill.operators.sessions import (
    SESSION_KEY,
    SESSION_GAP_SECONDS,
    merge_sessions,
    summarize_sessions,
    views_to_sessions,
)
from advertmill.sources.stores import KeyedTable, LogTable
from advertmill.sources.workspace import checkpoint
from advertmill.streaming.runner import run_batches, deduplicate_against_log


def track_sessions(
    visits: DataFrame,
    output_dir: str,
    *,
    gap: int = SESSION_GAP_SECONDS,
    interval: str | None = None,
) -> DataFrame:
    """Sessionize page views and count reloads, each of which reassigns the arm under per-view assignment.

    A late-arriving view can extend a session or merge two. Each batch therefore retracts the stored sessions within
    `gap` seconds of its views and re-merges them with those views. State is one aggregate row per session and page,
    so even for a gateway's never-ending session, the per-batch cost is bounded by the number of pages on the site.
    """
    spark = visits.sparkSession
    state_dir = f"{output_dir}/live_sessions"
    identified_visits = visits.where(col("visitor_id").isNotNull())
    views = identified_visits.select(
        "visit_id",
        "visitor_id",
        "ts",
        "received_at",
        page_of(col("page_url")).alias("page"),
    )

    view_log = LogTable(spark, f"{state_dir}/views", views.schema, by_day="received_at")
    template_df = views_to_sessions(views)
    page_counts = KeyedTable(
        spark,
        f"{state_dir}/tallies",
        [*SESSION_KEY, "page"],
        template_df.schema,
        by_day="session_end",
    )
    sessions = KeyedTable(
        spark,
        f"{state_dir}/sessions",
        SESSION_KEY,
        summarize_sessions(template_df).schema,
        by_day="session_end",
    )
    # Sessions are partitioned by end date. Index the few that span midnight so views from earlier days can find them.
    overnight_index = KeyedTable(
        spark,
        f"{state_dir}/overnight",
        SESSION_KEY,
        template_df.select(*SESSION_KEY).schema,
    )
    ts = col("ts")
    start = col("session_start")
    end = col("session_end")
    gap_interval = interval_seconds(gap)

    def get_overnight_keys(df: DataFrame) -> DataFrame:
        return (
            df.where(start.cast("date") < end.cast("date"))
            .select(*SESSION_KEY)
            .distinct()
        )

    def filter_within_gap(stored_df: DataFrame, time_ranges: DataFrame) -> DataFrame:
        is_within_gap = (end >= col("first") - gap_interval) & (
            start <= col("last") + gap_interval
        )
        return (
            lookup(stored_df, time_ranges, "visitor_id", "inner")
            .where(is_within_gap)
            .drop("first", "last")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_views = view_log.append(
            deduplicate_against_log(batch_df, view_log, "visit_id"), batch_id
        )
        time_ranges = new_views.groupBy("visitor_id").agg(
            F.min(ts).alias("first"), F.max(ts).alias("last")
        )
        overnight_sessions = filter_within_gap(
            overnight_index.read(
                matching=time_ranges.select("visitor_id"), before=batch_id
            ),
            time_ranges,
        )
        view_days = new_views.select(
            explode(
                sequence(
                    (ts - gap_interval).cast("date"), (ts + gap_interval).cast("date")
                )
            )
        )
        affected_days = overnight_sessions.select(end.cast("date")).union(view_days)
        retracted_df = checkpoint(
            filter_within_gap(
                page_counts.read_days(affected_days, before=batch_id), time_ranges
            )
        )
        merged_df = checkpoint(
            merge_sessions(retracted_df.unionByName(views_to_sessions(new_views)), gap)
        )
        sessions.upsert(
            summarize_sessions(merged_df),
            batch_id,
            removed=retracted_df.select(*SESSION_KEY).distinct(),
        )
        overnight_index.upsert(
            get_overnight_keys(merged_df),
            batch_id,
            removed=get_overnight_keys(retracted_df),
        )
        page_counts.upsert(merged_df, batch_id, removed=retracted_df)

    run_batches(views, process_batch, state_dir, interval)
    return sessions.read()
