"""Process the site's receipts for takedown (set-to-private) requests."""

from pyspark.sql import DataFrame, SparkSession

from advertmill import settings
from advertmill.operators.responses import get_receipt_outcomes
from advertmill.operators.take_downs import apply_receipts, route_failures
from advertmill.sources.tables import read_table_with_extra_columns, read_table
from advertmill.sources.workspace import new_scratch_path


def update_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether each takedown request succeeded, with the truncated response body for failures."""
    return get_receipt_outcomes(read_table(spark, input_dir, "update_receipts"))


def update_retry_queue(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    most_attempts: int = settings.MAX_ATTEMPTS,
    posts_url: str = settings.POSTS_URL,
) -> DataFrame:
    """Route posts whose latest takedown request failed to retry or manual review.

    Transient errors (no response, 429 or 5xx) are requeued in `status_outbox`, once per failure, until the
    failure count reaches `most_attempts`. All other failures are written to `update_review` for manual review.
    """
    receipts = read_table(spark, input_dir, "update_receipts")
    return route_failures(
        receipts, output_dir or new_scratch_path(spark), most_attempts, posts_url
    )


def apply_update_receipts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a snapshot of all `posts` with confirmed takedowns applied.

    A receipt applies only if it is newer than the post's last modification, so a manually republished post
    remains published. Receipts for unknown posts are written to `orphan_receipts`.
    """
    posts = read_table_with_extra_columns(spark, input_dir, "posts")
    receipts = read_table(spark, input_dir, "update_receipts")
    return apply_receipts(posts, receipts, output_dir or new_scratch_path(spark))
