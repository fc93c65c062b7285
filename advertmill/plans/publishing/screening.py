"""Jobs that screen employer pages for qualification keywords and report on screening yield and misses."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    lower,
    struct,
    try_divide,
    when,
)

from advertmill import settings
from advertmill.functions.html import visible_text
from advertmill.functions.text import bind, contains_any
from advertmill.functions.times import timestamp_ntz_literal
from advertmill.functions.verdicts import page_ok
from advertmill.operators import learning
from advertmill.operators.current import current_listings, get_latest_verdicts
from advertmill.operators.features import listing_tokens
from advertmill.operators.keyed import lookup
from advertmill.operators.screening import (
    join_job_pages,
    count_qualified,
    flag_keywords,
    qualified,
    get_qualifying_links,
    screen_listings,
    screen_links,
    filter_with_direct_link,
)
from advertmill.sources.tables import read_table, spread
from advertmill.sources.workspace import checkpoint, new_scratch_path


def page_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the visible text of every fetched page."""
    pages = spread(read_table(spark, input_dir, "page_snapshots"))
    return pages.select("fetch_id", visible_text(col("html")).alias("page_text"))


def keyword_flags(
    spark: SparkSession, input_dir: str, *, keywords: Sequence[str] = settings.KEYWORDS
) -> DataFrame:
    """Flag fetches whose visible text contains a qualification keyword, retaining the HTML only for matches."""
    flagged_pages = flag_keywords(
        spread(read_table(spark, input_dir, "page_snapshots")), keywords
    )
    return flagged_pages.select(
        "fetch_id", "url", "page_ok", "qualifications", "original_html"
    )


def qualified_listings(
    spark: SparkSession, input_dir: str, *, keywords: Sequence[str] = settings.KEYWORDS
) -> DataFrame:
    """Return the listings whose employer page contains a qualification keyword."""
    listings, snapshots = _read_listings_and_snapshots(spark, input_dir)
    matched_listings = qualified(listings, get_qualifying_links(snapshots, keywords))
    return matched_listings.select(
        "id", "title", "company", "location", "description", "job_url_direct"
    )


def qualified_counts(
    spark: SparkSession, input_dir: str, *, keywords: Sequence[str] = settings.KEYWORDS
) -> DataFrame:
    """Count qualified listings per board and posting date to measure the daily supply of adverts."""
    listings, snapshots = _read_listings_and_snapshots(spark, input_dir)
    return count_qualified(
        screen_listings(listings, screen_links(snapshots, keywords)),
        ["site", "date_posted"],
    )


def board_yield(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each board's qualified listings and the qualified links that are exclusive to that board."""
    listings, snapshots = _read_listings_and_snapshots(spark, input_dir)
    listing_counts = listings.groupBy("job_url_direct", "site").count()
    site_counts = listing_counts.groupBy("job_url_direct").agg(
        count("*").alias("n_sites")
    )
    qualified_links = join_job_pages(
        site_counts, get_qualifying_links(snapshots), "left_semi"
    )
    is_qualified = col("n_sites").isNotNull()
    return (
        lookup(listing_counts, qualified_links, "job_url_direct")
        .groupBy("site")
        .agg(
            F.sum("count").alias("n_listings"),
            F.sum(
                when(col("job_url_direct").isNotNull(), col("count")).otherwise(0)
            ).alias("n_linked"),
            F.sum(when(is_qualified, col("count")).otherwise(0)).alias("n_qualified"),
            count_if(is_qualified).alias("n_links"),
            count_if(col("n_sites") == 1).alias("n_sole_links"),
        )
    )


def keyword_yield(
    spark: SparkSession, input_dir: str, *, keywords: Sequence[str] = settings.KEYWORDS
) -> DataFrame:
    """Count the current pages that match each keyword, and those that match only that keyword."""
    is_readable = page_ok(col("response_code")) & col("html").isNotNull()
    matched_keywords = bind(
        lower(visible_text(col("html"))),
        lambda text: array_compact(
            array(
                *(when(text.contains(keyword.lower()), keyword) for keyword in keywords)
            )
        ),
    )
    keyword_counts = (
        struct(
            lit(keyword).alias("keyword"),
            count_if(array_contains("found", keyword)).alias("n_pages"),
            count_if(col("found") == array(lit(keyword))).alias("n_only"),
        )
        for keyword in keywords
    )
    return (
        get_latest_verdicts(
            read_table(spark, input_dir, "page_snapshots"),
            found=when(is_readable, matched_keywords),
        )
        .where(col("found").isNotNull())
        .agg(array(*keyword_counts).alias("tallies"), count("*").alias("n_all"))
        .select(inline("tallies"), "n_all")
        .select(
            "keyword",
            "n_pages",
            "n_only",
            try_divide("n_pages", "n_all").alias("page_share"),
        )
    )


def screening_misses(
    spark: SparkSession, input_dir: str, *, keywords: Sequence[str] = settings.KEYWORDS
) -> DataFrame:
    """Return listings that fail screening despite a keyword match in their description, with the failure reason."""
    listings, snapshots = _read_listings_and_snapshots(spark, input_dir)
    response_code = col("response_code")
    html = col("html")
    page_outcome = (
        when(response_code.isNull(), "fetch_failed")
        .when(~page_ok(response_code), "http_error")
        .when(contains_any(visible_text(html), keywords), "qualified")
        .when(contains_any(html, keywords), "hidden_in_markup")
        .otherwise("no_keyword")
    )
    candidates = listings.where(contains_any(col("description"), keywords)).select(
        "id", "site", "job_url_direct"
    )
    reason = coalesce(
        "reason",
        when(col("job_url_direct").isNull(), "no_link").otherwise("not_fetched"),
    )
    candidate_outcomes = join_job_pages(
        candidates,
        get_latest_verdicts(snapshots, reason=page_outcome).drop("response_code"),
    )
    return candidate_outcomes.withColumn("reason", reason).where(
        col("reason") != "qualified"
    )


def qualification_predictor(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    train_before: datetime = settings.TRAINING_CUTOFF,
) -> DataFrame:
    """Predict from listing features alone whether the employer page will pass screening, to prioritize fetches.

    Trains on listings last scraped before `train_before`, saves the model and scores the later listings.
    """
    listings, snapshots = _read_listings_and_snapshots(spark, input_dir)
    tokens = listing_tokens().alias("tokens")
    features = filter_with_direct_link(listings).select(
        "id", "scraped_at", "job_url_direct", tokens
    )
    labels = screen_links(snapshots).select(
        "url", col("qualifications").cast("int").alias("label")
    )
    examples = checkpoint(join_job_pages(features, labels))
    is_train = col("scraped_at") < timestamp_ntz_literal(train_before)
    model_path = f"{output_dir or new_scratch_path(spark)}/qualification_model"
    model = learning.train_model(examples.where(is_train), model_path, penalty=0.001)
    return learning.score(
        model, examples.where(~is_train).select("id", "label", "tokens")
    )


def _read_listings_and_snapshots(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    return current_listings(read_table(spark, input_dir, "listings")), read_table(
        spark, input_dir, "page_snapshots"
    )
