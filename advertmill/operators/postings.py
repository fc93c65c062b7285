"""Trace posts to their source listings using the site's receipts for create-draft requests."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    get,
    lit,
    max_by,
    posexplode,
    regexp_extract_all,
    struct,
    when,
)

from advertmill import settings
from advertmill.functions.times import time_bucket, interval_seconds
from advertmill.operators.current import current_listings
from advertmill.operators.expiry import flatten_post_links
from advertmill.operators.histories import (
    changed_fields,
    build_comparison_struct,
    build_field_versions,
)
from advertmill.operators.keyed import get_earliest_by_key, lookup
from advertmill.operators.ordered import as_of_join, max_before
from advertmill.operators.responses import is_transient_error

HTTP_CREATED = 201
# A post created within this window after a request is attributed to it, even if no response confirmed the post.
LOST_RESPONSE_WINDOW_SECONDS = 60

_RECEIPT_ORDER = ("sent_at", "receipt_id")
_DISPLAYED_FIELDS = ("title", "location", "description")


def get_confirmed_postings(draft_receipts: DataFrame) -> DataFrame:
    """Return post_id, listing_id and posted_at from the earliest receipt that confirms each post."""
    first_receipts = get_earliest_by_key(
        draft_receipts.where(_is_creation_confirmed()), "post_id", _RECEIPT_ORDER
    )
    return first_receipts.select(
        "post_id", "listing_id", col("sent_at").alias("posted_at")
    )


def enrich_as_of_posting(
    postings: DataFrame, listings: DataFrame, format_replies: DataFrame
) -> DataFrame:
    """Enrich confirmed postings with the title, company, location and advert `arms` as of the posting time."""
    scrapes = listings.select(
        col("id").alias("listing_id"), "scraped_at", "title", "company", "location"
    ).distinct()
    arms = array_distinct(regexp_extract_all("reply", lit('id="treat(-?[0-9]++)"'), 1))
    replies = format_replies.select(
        "listing_id", "reply_id", "replied_at", arms.alias("arms")
    )
    with_listing = _join_listing_as_of_posting(postings, scrapes)
    enriched = as_of_join(
        with_listing,
        replies,
        "listing_id",
        "posted_at",
        ("replied_at", "reply_id"),
        "advert",
        max_before,
    )
    return enriched.select(
        *postings.columns,
        "listing.title",
        "listing.company",
        "listing.location",
        "advert.arms"
    )


def find_outdated_postings(postings: DataFrame, listings: DataFrame) -> DataFrame:
    """Return confirmed postings whose listing text now differs, with first change time, changed fields and new values."""
    versions = build_field_versions(listings, _DISPLAYED_FIELDS).select(
        "id", "scraped_at", "valid_to", "fields"
    )
    posted_versions = _join_listing_as_of_posting(
        postings, versions.withColumnRenamed("id", "listing_id")
    )
    superseded = posted_versions.where(col("listing.valid_to").isNotNull())
    current_versions = current_listings(listings).select(
        col("id").alias("listing_id"), *_DISPLAYED_FIELDS
    )
    changed = changed_fields(
        build_comparison_struct(_DISPLAYED_FIELDS),
        col("listing.fields"),
        _DISPLAYED_FIELDS,
    )
    compared = lookup(superseded, current_versions, "listing_id", "inner").select(
        *postings.columns,
        col("listing.valid_to").alias("first_changed_at"),
        changed.alias("changed"),
        *_DISPLAYED_FIELDS
    )
    return compared.where(col("changed") != "")


def get_draft_states(
    draft_receipts: DataFrame,
    posts: DataFrame,
    listings: DataFrame,
    max_attempts: int = settings.MAX_ATTEMPTS,
) -> DataFrame:
    """Return n_attempts, last_code, `state` and post_id (if any) for each listing with receipts.

    The state is `created` if a receipt confirms an existing post, and `found` if an unconfirmed post has the listing's
    link and appeared just after an attempt. Otherwise it is `retry` for a retryable transient error, or `review`.
    """
    receipts = draft_receipts.distinct()
    response_code = col("response_code")
    attempt_stats = receipts.groupBy("listing_id").agg(
        count("*").alias("n_attempts"),
        max_by(response_code, struct(*_RECEIPT_ORDER)).alias("last_code"),
        bool_or(response_code.eqNullSafe(HTTP_CREATED)).alias("was_made"),
    )
    confirmed = draft_receipts.where(_is_creation_confirmed())
    site_posts = flatten_post_links(posts, "date_gmt")
    existing = lookup(confirmed, site_posts, "post_id", "left_semi")
    created = existing.groupBy("listing_id").agg(F.min("post_id").alias("created"))
    traceable_posts = site_posts.dropna(subset=["footnote", "date_gmt"])
    unconfirmed_posts = lookup(
        traceable_posts, confirmed.select("post_id").distinct(), "post_id", "left_anti"
    )

    links = listings.select(
        col("id").alias("listing_id"), col("job_url_direct").alias("footnote")
    ).distinct()
    candidate_links = lookup(
        links, unconfirmed_posts.select("footnote").distinct(), "footnote", "left_semi"
    )
    unresolved_attempts = lookup(
        receipts.select("listing_id", "sent_at").distinct(),
        created,
        "listing_id",
        "left_anti",
    )
    found = _match_attempts_to_posts(
        lookup(unresolved_attempts, candidate_links, "listing_id", "inner"),
        unconfirmed_posts,
    )

    is_retryable = (
        (col("n_attempts") < max_attempts)
        & ~col("was_made")
        & is_transient_error(col("last_code"))
    )
    state = (
        when(col("created").isNotNull(), "created")
        .when(col("found").isNotNull(), "found")
        .when(is_retryable, "retry")
        .otherwise("review")
    )
    return (
        attempt_stats.join(created, "listing_id", "left")
        .join(found, "listing_id", "left")
        .withColumns({"state": state, "post_id": coalesce("created", "found")})
        .drop("was_made", "created", "found")
    )


def _is_creation_confirmed() -> Column:
    return (col("response_code") == HTTP_CREATED) & col("post_id").isNotNull()


def _join_listing_as_of_posting(postings: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Add the latest scrape at or before each posting as the struct `listing`. `scrapes` must be deduplicated."""
    with_tiebreak = scrapes.withColumn("tiebreak", lit(0))
    return as_of_join(
        postings,
        with_tiebreak,
        "listing_id",
        "posted_at",
        ("scraped_at", "tiebreak"),
        "listing",
    )


def _match_attempts_to_posts(attempts: DataFrame, posts: DataFrame) -> DataFrame:
    """Return `found` for each listing_id: the lowest post id created soon after an attempt with the same footnote.

    Avoids a many-to-many join, since one link may have many attempts and many posts. Time buckets are as long as the
    lost-response window, so an attempt's window covers the end of its bucket and the start of the next. Each part is
    resolved by a running minimum over the timestamps in one bucket.
    """
    bucket = time_bucket(col("time"), timedelta(seconds=LOST_RESPONSE_WINDOW_SECONDS))
    interval = array(
        "sent_at", col("sent_at") + interval_seconds(LOST_RESPONSE_WINDOW_SECONDS)
    )
    endpoints = attempts.select(
        "listing_id", "footnote", posexplode(interval).alias("end", "time")
    )
    post_events = posts.select("footnote", col("date_gmt").alias("time"), "post_id")
    timeline = post_events.unionByName(
        endpoints.select("footnote", "time"), allowMissingColumns=True
    )
    bucket_window = Window.partitionBy("footnote", bucket)
    running_mins = array(
        *(
            F.min("post_id").over(bucket_window.orderBy(direction("time")))
            for direction in (desc, asc)
        )
    )
    min_post_ids = (
        timeline.groupBy("footnote", "time")
        .agg(F.min("post_id").alias("post_id"))
        .withColumn("lowest", running_mins)
    )
    matches = lookup(endpoints, min_post_ids, ["footnote", "time"], "inner")
    return matches.groupBy("listing_id").agg(F.min(get("lowest", "end")).alias("found"))
