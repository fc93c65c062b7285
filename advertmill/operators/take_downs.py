"""Process the site's receipts for takedown (set-to-private) requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from advertmill.operators.expiry import PRIVATE
from advertmill.operators.keyed import lookup
from advertmill.operators.outboxes import queue_closures
from advertmill.operators.responses import (
    get_confirmed_closures,
    compute_failure_streaks,
    is_transient_error,
)
from advertmill.sources.stores import SnapshotTable
from advertmill.sources.workspace import checkpoint


def find_unconfirmed_takedowns(
    invalid_posts: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Return the posts with no confirmed takedown since they were last modified."""
    joined = invalid_posts.join(get_confirmed_closures(receipts), "post_id", "left")
    return joined.where(
        col("closed_at").isNull() | (col("closed_at") <= col("modified_gmt"))
    ).drop("closed_at")


def route_failures(
    receipts: DataFrame, output_dir: str, max_attempts: int, posts_url: str
) -> DataFrame:
    """Route posts whose latest request failed to `status_outbox` (retry) or `update_review`, and return them."""
    streaks = compute_failure_streaks(receipts, "post_id", ("sent_at", "receipt_id"))
    is_retryable = is_transient_error(col("last_code")) & (
        col("n_failures") < max_attempts
    )
    action = when(is_retryable, "retry").otherwise("review")
    failures = checkpoint(
        streaks.where(col("n_failures") > 0).select(
            "post_id",
            "n_failures",
            "failing_since",
            "last_code",
            action.alias("action"),
        )
    )
    should_retry = col("action") == "retry"
    queue_closures(
        failures.where(should_retry),
        ["failing_since", "n_failures"],
        output_dir,
        posts_url,
    )
    SnapshotTable(receipts.sparkSession, f"{output_dir}/update_review").publish(
        failures.where(~should_retry)
    )
    return failures


def apply_receipts(posts: DataFrame, receipts: DataFrame, output_dir: str) -> DataFrame:
    """Write the `posts` and `orphan_receipts` snapshots; return post_id, status, modified_gmt and updated."""
    spark = posts.sparkSession
    orphan_receipts = lookup(
        receipts, posts.select(col("id").alias("post_id")), "post_id", "left_anti"
    )
    SnapshotTable(spark, f"{output_dir}/orphan_receipts").publish(
        orphan_receipts.distinct()
    )

    is_updated = coalesce(col("closed_at") > col("modified_gmt"), lit(False))
    column_updates = {
        "status": when(is_updated, PRIVATE).otherwise(col("status")),
        "modified_gmt": greatest("modified_gmt", "closed_at"),
        "updated": is_updated,
    }
    closures = get_confirmed_closures(receipts).withColumnRenamed("post_id", "id")
    merged = (
        posts.join(closures, "id", "left").withColumns(column_updates).drop("closed_at")
    )
    snapshot = SnapshotTable(spark, f"{output_dir}/posts").publish(merged)
    return snapshot.select(
        col("id").alias("post_id"), "status", "modified_gmt", "updated"
    )
