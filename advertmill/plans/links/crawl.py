"""Jobs that schedule and run the employer link crawl and analyze its latest results."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, sha2, unhex, when

from advertmill import settings
from advertmill.functions.html import visible_text
from advertmill.functions.text import is_non_empty
from advertmill.functions.times import timestamp_ntz_literal
from advertmill.functions.urls import host_of, is_http_url
from advertmill.operators.calls import CallLog, Fetcher, CallLimits, fetch
from advertmill.operators.current import (
    current_listings,
    current_pages,
    get_latest_verdicts,
)
from advertmill.operators.expiry import PUBLISHED, filter_by_status
from advertmill.operators.graphs import resolve_chains
from advertmill.operators.keyed import lookup
from advertmill.operators.ordered import (
    OrderedGroups,
    assign_incremental_ids,
    sum_before,
)
from advertmill.operators.responses import is_success
from advertmill.sources.stores import SnapshotTable
from advertmill.sources.tables import read_table
from advertmill.sources.workspace import checkpoint, new_scratch_path


def fetch_schedule(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_time: datetime = settings.RUN_TIME,
    ttl_hours: int = 24,
) -> DataFrame:
    """Write the URLs that are due for a fetch to `fetch_schedule`, numbered per host for rate limiting.

    A URL from a current listing or published post is due unless it returned a response in the last `ttl_hours`.
    Within each host, URLs that were never fetched come first, followed by the least recently fetched.
    """
    listing_urls = current_listings(read_table(spark, input_dir, "listings")).select(
        col("job_url_direct").alias("url")
    )
    post_urls = filter_by_status(
        read_table(spark, input_dir, "posts"), PUBLISHED
    ).select("meta.footnotes")
    is_stale = col("fetched_at") < timestamp_ntz_literal(
        run_time - timedelta(hours=ttl_hours)
    )
    due_urls = (
        listing_urls.union(post_urls)
        .where(is_http_url(col("url")))
        .distinct()
        .join(
            current_pages(read_table(spark, input_dir, "page_snapshots")), "url", "left"
        )
        .where(col("response_code").isNull() | is_stale)
        .select(
            "url",
            host_of(col("url")).alias("host"),
            col("fetched_at").alias("last_fetched_at"),
        )
    )
    ranked_urls = (
        OrderedGroups.of(due_urls, "host", ["last_fetched_at", "url"])
        .scan(n_ahead=sum_before(lit(1)))
        .rows
    )
    schedule = ranked_urls.withColumn("slot", col("n_ahead") + 1).drop("n_ahead")
    return SnapshotTable(
        spark, f"{output_dir or new_scratch_path(spark)}/fetch_schedule"
    ).publish(schedule)


def fetch_due_links(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    fetcher: Fetcher,
    concurrency: int = settings.CONCURRENT_CALLS,
    requests_per_second: float = settings.REQUESTS_PER_SECOND,
    batch_size: int = settings.CALLS_PER_BATCH,
    run_time: datetime = settings.RUN_TIME,
) -> DataFrame:
    """Fetch the scheduled URLs, write the results to `new_page_snapshots` and return them.

    `fetcher(url)` returns the status code, the final URL after redirects, and the body. Any exception it raises
    is recorded in that URL's `fetch_error` and does not fail the job. Each host's URLs are fetched sequentially,
    in schedule order. A rerun with the same `run_time` fetches only the URLs that have no result yet.
    """
    schedule = fetch_schedule(spark, input_dir, output_dir, run_time=run_time)
    limits = CallLimits(concurrency, requests_per_second, batch_size)
    fetch_results = fetch(
        schedule,
        fetcher,
        CallLog.of_run(f"{output_dir}/fetch_results", run_time),
        limits,
    )
    new_snapshots = assign_incremental_ids(
        fetch_results,
        ["url"],
        read_table(spark, input_dir, "page_snapshots"),
        "fetch_id",
    )
    return SnapshotTable(spark, f"{output_dir}/new_page_snapshots").publish(
        new_snapshots
    )


def host_health(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize fetch outcomes per host: successful, blocked, gone, server error or no response."""
    response_code = col("response_code")
    outcome_conditions = {
        "n_ok": response_code == 200,
        "n_blocked": response_code.isin(401, 403, 429),
        "n_gone": response_code.isin(404, 410),
        "n_server_error": response_code.between(500, 599),
        "n_no_answer": response_code.isNull(),
    }
    url_stats = (
        read_table(spark, input_dir, "page_snapshots")
        .groupBy("url")
        .agg(
            count("*").alias("n_fetches"),
            *(
                count_if(condition).alias(name)
                for name, condition in outcome_conditions.items()
            ),
            F.max(when(is_success(), col("fetched_at"))).alias("last_ok_at"),
        )
    )
    n_fetches = F.sum("n_fetches")
    return url_stats.groupBy(host_of(col("url")).alias("host")).agg(
        n_fetches.alias("n_fetches"),
        count("*").alias("n_urls"),
        *(F.sum(name).alias(name) for name in outcome_conditions),
        (n_fetches - sum(map(F.sum, outcome_conditions))).alias("n_other"),
        (F.sum("n_ok") / n_fetches).alias("ok_share"),
        F.max("last_ok_at").alias("last_ok_at"),
    )


def shared_error_pages(
    spark: SparkSession, input_dir: str, *, min_urls: int = 3
) -> DataFrame:
    """Detect likely soft 404s without a model by finding URLs on the same host with identical visible text.

    Texts are compared by SHA-256 hash.
    """
    digest = when(is_success(), unhex(sha2(visible_text(col("html")), 256)))
    pages = get_latest_verdicts(
        read_table(spark, input_dir, "page_snapshots"), text=digest
    ).dropna()
    page_hashes = checkpoint(
        pages.select("url", host_of(col("url")).alias("host"), "text")
    )
    hash_counts = page_hashes.groupBy("host", "text").agg(
        count("*").alias("n_urls"), F.min("url").alias("first_url")
    )
    return lookup(
        page_hashes,
        hash_counts.where(col("n_urls") >= min_urls),
        ["host", "text"],
        "inner",
    ).drop("text")


def redirect_targets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each redirect chain to its final URL and detect redirect loops."""
    pages = current_pages(read_table(spark, input_dir, "page_snapshots"))
    redirects = pages.where(
        is_non_empty(col("final_url")) & (col("final_url") != col("url"))
    )
    resolved_redirects = resolve_chains(
        redirects.select(col("url").alias("node"), col("final_url").alias("target"))
    )
    response_codes = pages.select(col("url").alias("target"), "response_code")
    return lookup(resolved_redirects, response_codes, "target").select(
        col("node").alias("url"),
        col("target").alias("target_url"),
        "hops",
        col("response_code").alias("target_code"),
        col("target").isNull().alias("in_loop"),
    )
