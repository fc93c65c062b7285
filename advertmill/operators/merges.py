"""Merge landed batches into current-state tables.

The tables are bucketed by key. A merge reads only the buckets that its batch touches and writes only changed rows.
Merges are idempotent and do not depend on batch boundaries or batch order, so an interrupted load can be completed
by rerunning it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from advertmill.operators.current import FETCH_ORDER, current_listings
from advertmill.operators.keyed import get_latest_by_key
from advertmill.operators.responses import is_success
from advertmill.sources.stores import KeyedTable


def merge_listings(batch: DataFrame, path: str) -> DataFrame:
    """Merge scraped rows into the listing table under `path`, and return that table.

    The table holds all columns of each id's latest scrape, plus first_seen, last_seen and n_scrapes. A separate
    narrow table of scrape timestamps deduplicates reloaded scrapes, so each is counted once.
    """
    spark = batch.sparkSession
    scrapes = KeyedTable(spark, f"{path}/scrapes", ["id", "scraped_at"])
    current = KeyedTable(spark, f"{path}/current", ["id"])

    ids = batch.select("id").distinct()
    scrapes.upsert(batch.select("id", "scraped_at").distinct())
    scrape_stats = (
        scrapes.read(matching=ids)
        .groupBy("id")
        .agg(
            F.min("scraped_at").alias("first_seen"),
            F.max("scraped_at").alias("last_seen"),
            count("*").alias("n_scrapes"),
        )
    )
    if current.exists():
        existing = current.read(matching=ids).drop(
            "first_seen", "last_seen", "n_scrapes"
        )
        batch = existing.unionByName(batch, allowMissingColumns=True)
    current.upsert(current_listings(batch).join(scrape_stats, "id"))
    return current.read()


def merge_fetches(batch: DataFrame, path: str) -> DataFrame:
    """Merge crawl results into the page table under `path`, and return that table.

    The table holds each url's latest fetch and `last_ok_at`, the time of its latest HTTP 200 response. Those
    timestamps are stored separately, so a merge compares only narrow columns and never reads the stored HTML.
    """
    latest_fetches = get_latest_by_key(batch, "url", FETCH_ORDER)
    latest_successes = (
        batch.where(is_success())
        .groupBy("url")
        .agg(F.max("fetched_at").alias("last_ok_at"))
    )
    successes = KeyedTable(
        batch.sparkSession, f"{path}/successes", ["url"], latest_successes.schema
    )
    current = KeyedTable(
        batch.sparkSession, f"{path}/current", ["url"], latest_fetches.schema
    )
    upsert_latest(successes, latest_successes, ["last_ok_at"])
    upsert_latest(current, latest_fetches, FETCH_ORDER)
    return current.read().join(successes.read(), "url", "left")


def upsert_latest(
    table: KeyedTable,
    updates: DataFrame,
    order_by: Sequence[str],
    version: int | None = None,
) -> None:
    """Upsert the `updates` that are new or sort after the stored row by `order_by`. Expects one row per key."""
    sort_key = struct(*order_by)
    existing = table.read(matching=updates.select(*table.keys)).select(
        *table.keys, sort_key.alias("_stored")
    )
    joined = updates.join(existing, table.keys, "left")
    table.upsert(
        joined.where(col("_stored").isNull() | (sort_key > col("_stored"))).drop(
            "_stored"
        ),
        version,
    )
