"""Jobs that reconcile submitted drafts and detect outdated posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from advertmill import settings
from advertmill.operators.expiry import PUBLISHED, flatten_post_links, filter_by_status
from advertmill.operators.postings import (
    get_draft_states,
    find_outdated_postings,
    get_confirmed_postings,
)
from advertmill.sources.stores import SnapshotTable
from advertmill.sources.tables import read_table
from advertmill.sources.workspace import new_scratch_path, stage


def reconcile_drafts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    max_attempts: int = settings.MAX_ATTEMPTS,
) -> DataFrame:
    """Reconcile create-draft receipts with the site's posts so that a lost response never causes a duplicate post.

    Overwrites the `draft_retries` queue and the `draft_review` table, so listings that now have a post are removed.
    """
    output_dir = output_dir or new_scratch_path(spark)
    input_tables = (
        read_table(spark, input_dir, name)
        for name in ("draft_receipts", "posts", "listings")
    )
    draft_states = stage(get_draft_states(*input_tables, max_attempts))
    for state, table in (("retry", "draft_retries"), ("review", "draft_review")):
        SnapshotTable(spark, f"{output_dir}/{table}").publish(
            draft_states.where(col("state") == state).drop("post_id")
        )
    return draft_states


def outdated_posts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find published posts whose listing title, location or description has changed since posting."""
    published_posts = flatten_post_links(
        filter_by_status(read_table(spark, input_dir, "posts"), PUBLISHED)
    )
    confirmed_postings = get_confirmed_postings(
        read_table(spark, input_dir, "draft_receipts")
    ).join(published_posts, "post_id", "left_semi")
    return find_outdated_postings(
        confirmed_postings, read_table(spark, input_dir, "listings")
    )
