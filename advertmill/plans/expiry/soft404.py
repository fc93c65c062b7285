"""Soft 404 detection (pages that load although the job is gone) using an LLM, phrase matching and a classifier."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from advertmill import settings
from advertmill.functions.text import fill_template
from advertmill.functions.times import timestamp_ntz_literal
from advertmill.functions.verdicts import soft_404_evidence
from advertmill.operators import learning
from advertmill.operators.calls import (
    CallLog,
    Model,
    CallLimits,
    enrich,
    new_replies,
    request_key,
)
from advertmill.operators.current import current_pages
from advertmill.operators.expiry import (
    PUBLISHED,
    attach_replies,
    flatten_post_links,
    summarize_replies,
    filter_by_status,
)
from advertmill.operators.features import page_tokens
from advertmill.sources.stores import SnapshotTable
from advertmill.sources.tables import read_table, spread
from advertmill.sources.workspace import new_scratch_path, stage


def soft404_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    template: str = settings.SOFT_404_TEMPLATE,
) -> DataFrame:
    """Build one LLM request per distinct page linked from a published post, and mark which ones to send.

    The state is `decided` if the HTTP status already invalidates the page's posts, `answered` if the LLM has
    scored this fetch, and `send` otherwise. Writes the `send` requests to `soft404_batch`.
    """
    post_links = flatten_post_links(
        filter_by_status(read_table(spark, input_dir, "posts"), PUBLISHED)
    )
    post_counts = post_links.groupBy(col("footnote").alias("url")).agg(
        count("*").alias("n_posts")
    )
    snapshots = read_table(spark, input_dir, "page_snapshots")
    pages_with_replies = attach_replies(
        current_pages(snapshots).join(post_counts, "url"),
        read_table(spark, input_dir, "soft404_replies"),
    )
    state = (
        when(col("response_code") != 200, "decided")
        .when(col("prob_soft_404").isNotNull(), "answered")
        .otherwise("send")
    )
    page_states = stage(
        pages_with_replies.select("url", "fetch_id", "n_posts", state.alias("state"))
    )
    # Superseded fetches are dropped map-side before the only shuffle of HTML. A small URL set also filters the scan.
    latest_pages = current_pages(snapshots).join(
        page_states.select("url"), "url", "left_semi"
    )
    pages = latest_pages.select("url", "html").dropna().join(page_states, "url")
    requests = stage(
        pages.select(
            "url",
            "fetch_id",
            "n_posts",
            fill_template(template).alias("request"),
            "state",
        )
    )
    batch = requests.where(col("state") == "send").select("url", "fetch_id", "request")
    SnapshotTable(
        spark, f"{output_dir or new_scratch_path(spark)}/soft404_batch"
    ).publish(batch)
    return requests


def ask_soft404_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    model: Model,
    concurrency: int = settings.CONCURRENT_CALLS,
    batch_size: int = settings.CALLS_PER_BATCH,
    run_time: datetime = settings.RUN_TIME,
    template: str = settings.SOFT_404_TEMPLATE,
) -> DataFrame:
    """Send pending soft 404 requests to the LLM, write the replies to `new_soft404_replies` and return them.

    A failed request produces a null reply and stays pending. Its error message is logged in `soft404_answers`.
    """
    requests = soft404_requests(spark, input_dir, output_dir, template=template).where(
        col("state") == "send"
    )
    call_log = CallLog(f"{output_dir}/soft404_answers", run_time)
    responses = enrich(
        requests, model, call_log, CallLimits(concurrency, calls_per_wave=batch_size)
    )
    replies = new_replies(
        requests, "fetch_id", responses, read_table(spark, input_dir, "soft404_replies")
    )
    return SnapshotTable(spark, f"{output_dir}/new_soft404_replies").publish(replies)


def batch_enrichment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    model: Model,
    concurrency: int = settings.CONCURRENT_CALLS,
    batch_size: int = settings.CALLS_PER_BATCH,
) -> DataFrame:
    """Call the model once per distinct page and return the reply or error for each.

    `model` maps a page's HTML to a reply. Results are saved to `page_answers` after every `batch_size` calls, and
    later runs skip pages that already have a result.
    """
    pages = _read_fetched_pages(spark, input_dir).select(col("html").alias("request"))
    responses = enrich(
        pages,
        model,
        CallLog(f"{output_dir}/page_answers"),
        CallLimits(concurrency, calls_per_wave=batch_size),
    )
    fetch_counts = pages.groupBy(request_key(col("request")).alias("request_key")).agg(
        count("*").alias("n_fetches")
    )
    return fetch_counts.join(responses, "request_key", "left").select(
        "request_key", "n_fetches", "reply", "error"
    )


def soft404_probabilities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse free-text LLM replies into probabilities, flagging unparseable, out-of-range and conflicting ones."""
    return summarize_replies(read_table(spark, input_dir, "soft404_replies"))


def soft404_phrase_scores(
    spark: SparkSession,
    input_dir: str,
    *,
    phrases: Mapping[str, float] = settings.SOFT_404_PHRASES,
) -> DataFrame:
    """Score each fetched page by the highest-weighted soft 404 phrase in its visible text."""
    pages = spread(read_table(spark, input_dir, "page_snapshots"))
    return pages.withColumn("evidence", soft_404_evidence(col("html"), phrases)).select(
        "fetch_id", "evidence.*"
    )


def soft404_rule_agreement(
    spark: SparkSession,
    input_dir: str,
    *,
    threshold: float = settings.SOFT_404_THRESHOLD,
) -> DataFrame:
    """Cross-tabulate phrase rule and LLM verdicts to assess whether the rule could replace paid LLM calls."""
    pages = spread(
        _read_fetched_pages(spark, input_dir).where(col("response_code") == 200)
    )
    scored_pages = pages.select(
        "fetch_id", "url", soft_404_evidence(col("html"))["score"].alias("score")
    )
    rule_verdict, model_verdict = (
        when(score > threshold, "gone")
        .when(score <= threshold, "live")
        .otherwise("unknown")
        for score in (col("score"), col("prob_soft_404"))
    )
    verdict_counts = (
        attach_replies(scored_pages, read_table(spark, input_dir, "soft404_replies"))
        .groupBy(
            rule_verdict.alias("rule_verdict"), model_verdict.alias("model_verdict")
        )
        .agg(count("*").alias("n_fetches"), count_distinct("url").alias("n_urls"))
    )
    # The unpartitioned window is safe: there are at most six verdict combinations.
    return verdict_counts.withColumn(
        "share", col("n_fetches") / F.sum("n_fetches").over(Window.partitionBy())
    )


def soft404_classifier(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    train_before: datetime = settings.TRAINING_CUTOFF,
) -> DataFrame:
    """Train a soft 404 text classifier on labels from past LLM replies, and score new pages without the LLM.

    Trains on fetches before `train_before`, saves the classifier and scores the later fetches.
    """
    pages = spread(_read_fetched_pages(spark, input_dir))
    features = pages.select(
        "fetch_id", "fetched_at", page_tokens(col("html")).alias("tokens")
    )
    probability = col("prob_soft_404")
    label = when(
        probability.between(0, 1),
        (probability > settings.SOFT_404_THRESHOLD).cast("int"),
    )
    examples = attach_replies(
        features, read_table(spark, input_dir, "soft404_replies")
    ).withColumn("label", label)
    is_train = col("fetched_at") < timestamp_ntz_literal(train_before)
    model_path = f"{output_dir or new_scratch_path(spark)}/soft404_model"
    model = learning.train_model(examples.where(is_train), model_path, penalty=0.001)
    return learning.score(
        model, examples.where(~is_train).select("fetch_id", "label", "tokens")
    )


def _read_fetched_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "page_snapshots").where(col("html").isNotNull())
