"""LLM advert formatting: building requests, calling the model and validating its replies."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, inline, length, lit, struct, when

from advertmill import settings
from advertmill.functions.text import fill_template, is_non_empty
from advertmill.operators.calls import CallLog, Model, CallLimits, enrich, new_replies
from advertmill.operators.current import get_latest_job_html, current_listings
from advertmill.operators.keyed import get_latest_by_key, lookup
from advertmill.operators.reply_checks import audit_replies, compute_word_drift
from advertmill.plans.publishing.screening import qualified_listings
from advertmill.sources.stores import SnapshotTable
from advertmill.sources.tables import read_table, spread
from advertmill.sources.workspace import checkpoint, new_scratch_path

_SIZE_PERCENTILES = (50, 90, 99)


def format_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    template: str = settings.FORMAT_TEMPLATE,
    token_limit: int = settings.TOKEN_LIMIT,
) -> DataFrame:
    """Build a formatting request for each qualified listing, flagging pending and oversized requests.

    Writes pending requests within the token limit to `format_batch`, and oversized ones to `format_over_limit`.
    Requests are never truncated.
    """
    output_dir = output_dir or new_scratch_path(spark)
    replies = read_table(spark, input_dir, "format_replies").withColumn(
        "answered", is_non_empty(col("reply"))
    )
    reply_status = get_latest_by_key(replies, "listing_id", ["reply_id"]).select(
        col("listing_id").alias("id"), "answered"
    )
    est_tokens = ceil(length("request") / settings.CHARACTERS_PER_TOKEN)
    requests = checkpoint(
        qualified_listings(spark, input_dir)
        .select("id", fill_template(template).alias("request"))
        .join(reply_status, "id", "left")
        .select(
            "id",
            "request",
            est_tokens.alias("est_tokens"),
            (est_tokens > token_limit).alias("over_limit"),
            (~col("answered").eqNullSafe(True)).alias("pending"),
        )
    )
    is_over_limit = col("over_limit")
    SnapshotTable(spark, f"{output_dir}/format_batch").publish(
        requests.where(col("pending") & ~is_over_limit).select("id", "request")
    )
    SnapshotTable(spark, f"{output_dir}/format_over_limit").publish(
        requests.where(is_over_limit).drop("over_limit")
    )
    return requests


def ask_formatting_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    model: Model,
    concurrency: int = settings.CONCURRENT_CALLS,
    batch_size: int = settings.CALLS_PER_BATCH,
    run_time: datetime = settings.RUN_TIME,
    template: str = settings.FORMAT_TEMPLATE,
    token_limit: int = settings.TOKEN_LIMIT,
) -> DataFrame:
    """Send pending formatting requests to the LLM, write the replies to `new_format_replies` and return them.

    A failed request produces a null reply and stays pending. Its error message is logged in `format_answers`.
    """
    requests = format_requests(
        spark, input_dir, output_dir, template=template, token_limit=token_limit
    )
    pending_requests = requests.where(
        col("pending") & ~col("over_limit")
    ).withColumnRenamed("id", "listing_id")
    call_log = CallLog(f"{output_dir}/format_answers", run_time)
    responses = enrich(
        pending_requests,
        model,
        call_log,
        CallLimits(concurrency, calls_per_wave=batch_size),
    )
    replies = new_replies(
        pending_requests,
        "listing_id",
        responses,
        read_table(spark, input_dir, "format_replies"),
    )
    return SnapshotTable(spark, f"{output_dir}/new_format_replies").publish(replies)


def format_reply_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each LLM reply against the formatting rules.

    Writes invalid replies and their validation flags to `reply_quarantine`.
    """
    replies = spread(read_table(spark, input_dir, "format_replies"))
    companies = current_listings(read_table(spark, input_dir, "listings")).selectExpr(
        "id AS listing_id", "company"
    )
    audited = audit_replies(lookup(replies, companies, "listing_id")).drop(
        "company", "failed_checks"
    )
    is_invalid = ~col("passes")
    audited = checkpoint(audited.withColumn("reply", when(is_invalid, col("reply"))))
    SnapshotTable(
        spark, f"{output_dir or new_scratch_path(spark)}/reply_quarantine"
    ).publish(audited.where(is_invalid))
    return audited.drop("replied_at", "reply")


def format_word_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how much text the LLM removed from or added to each description."""
    listings = current_listings(read_table(spark, input_dir, "listings"))
    formatted_listings = listings.join(
        get_latest_job_html(read_table(spark, input_dir, "format_replies")), "id"
    )
    comparable_listings = formatted_listings.where(
        col("description").isNotNull() & col("job_html").isNotNull()
    )
    return compute_word_drift(
        comparable_listings, read_table(spark, input_dir, "treatments")
    )


def page_size_quantiles(
    spark: SparkSession, input_dir: str, *, token_limit: int = settings.TOKEN_LIMIT
) -> DataFrame:
    """Compute the median and upper percentiles of page and description lengths for LLM token budgeting.

    Percentiles come from a histogram with one row per distinct length. Texts of n distinct lengths total at least
    n^2 / 2 characters, so even 100 TB of text produces at most about 14 million rows.
    """
    pages = read_table(spark, input_dir, "page_snapshots").withColumn(
        "size", length("html")
    )
    listings = current_listings(
        read_table(spark, input_dir, "listings").withColumn(
            "size", length("description")
        )
    )
    sizes = pages.select(lit("page").alias("kind"), "size").union(
        listings.select(lit("description"), "size")
    )
    size = col("size").cast("long")
    count = col("count")
    kind_window = Window.partitionBy("kind")
    histogram = sizes.dropna().groupBy("kind", "size").count()
    cumulative_counts = histogram.withColumns(
        {
            "up_to": F.sum(count).over(kind_window.orderBy("size")),
            "total": F.sum(count).over(kind_window),
        }
    )
    percentiles = (
        struct(
            lit(pct).alias("pct"),
            F.min(when(col("up_to") * 100 >= col("total") * pct, size)).alias(
                "approx_size"
            ),
        )
        for pct in _SIZE_PERCENTILES
    )
    return (
        cumulative_counts.groupBy("kind")
        .agg(
            F.sum(count).alias("n_values"),
            F.max(size).alias("max_size"),
            F.sum(
                when(
                    size > token_limit * settings.CHARACTERS_PER_TOKEN, count
                ).otherwise(0)
            ).alias("n_over_limit"),
            array(*percentiles).alias("percentiles"),
        )
        .select("*", inline("percentiles"))
        .select("kind", "pct", "n_values", "max_size", "n_over_limit", "approx_size")
    )
