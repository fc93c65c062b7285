"""Screen listings as their exports land."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from advertmill import settings
from advertmill.operators.keyed import get_earliest_by_key
from advertmill.operators.screening import (
    join_job_pages,
    get_qualifying_links,
    filter_with_direct_link,
)
from advertmill.sources.stores import KeyedTable
from advertmill.sources.workspace import stage
from advertmill.streaming.runner import run_batches


def queue_qualified_listings(
    listings: DataFrame,
    page_snapshots: DataFrame,
    output_dir: str,
    *,
    keywords: Sequence[str] = settings.KEYWORDS,
    interval: str | None = None,
) -> DataFrame:
    """Queue each listing for drafting the first time it qualifies, ignoring subsequent scrapes.

    `page_snapshots` is a static DataFrame. Its pages are screened once at job startup, not in every batch.
    """
    job_dir = f"{output_dir}/live_drafts"
    qualifying_links = stage(get_qualifying_links(page_snapshots, keywords))
    scrapes = filter_with_direct_link(listings).select(
        "id", "scraped_at", "site", "title", "job_url_direct"
    )
    queue = KeyedTable(
        listings.sparkSession, f"{job_dir}/queue", ["id"], scrapes.schema
    )

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        earliest_df = get_earliest_by_key(
            join_job_pages(batch_df, qualifying_links, "left_semi"),
            "id",
            ["scraped_at"],
        )
        queued_df = queue.read(matching=batch_df.select("id").distinct())
        queue.upsert(earliest_df.join(queued_df, "id", "left_anti"), batch_number)

    run_batches(scrapes, process_batch, job_dir, interval)
    return queue.read()
