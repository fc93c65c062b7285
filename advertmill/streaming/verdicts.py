"""Incremental evaluation of fetched pages, with results persisted across runs."""

import hashlib
import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from advertmill import settings
from advertmill.functions.verdicts import soft_404_evidence
from advertmill.operators.current import FETCH_ORDER, current_pages
from advertmill.operators.merges import upsert_latest
from advertmill.operators.screening import flag_keywords
from advertmill.sources.stores import KeyedTable
from advertmill.sources.workspace import stage
from advertmill.streaming.runner import run_batches


def judge_fetches(
    page_snapshots: DataFrame,
    output_dir: str,
    *,
    keywords: Sequence[str] = settings.KEYWORDS,
    phrases: Mapping[str, float] = settings.SOFT_404_PHRASES,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the qualifications flag and soft-404 `score` for the latest fetch of each URL.

    Each crawl file is processed once, on arrival, so a daily run scans only that day's HTML regardless of history
    size. New crawl data must therefore arrive as new files. Late-arriving fetches are ordered by fetch time. Each
    combination of keywords and phrases has its own table, so changing them reprocesses the whole crawl.
    """
    rules_hash = hashlib.sha256(
        json.dumps([sorted(keywords), sorted(phrases.items())]).encode()
    ).hexdigest()[:16]
    state_dir = f"{output_dir}/page_verdicts_{rules_hash}"
    score = soft_404_evidence(col("html"), phrases)["score"].alias("score")
    scored_df = flag_keywords(page_snapshots, keywords).select(
        "url", *FETCH_ORDER, "response_code", "page_ok", "qualifications", score
    )
    verdicts = KeyedTable(
        page_snapshots.sparkSession, f"{state_dir}/current", ["url"], scored_df.schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_latest(verdicts, stage(current_pages(batch_df)), FETCH_ORDER, batch_id)

    run_batches(scored_df, process_batch, state_dir, interval)
    return verdicts.read()
