"""Classify posts by the state of their employer link and unpublish those whose job has expired."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    max_by,
    when,
)

from advertmill import settings
from advertmill.functions.text import empty_to_null
from advertmill.functions.verdicts import (
    is_invalid,
    parse_probability,
    soft_404_evidence,
)
from advertmill.operators.current import FETCH_ORDER, current_pages, get_latest_verdicts
from advertmill.operators.keyed import lookup
from advertmill.operators.ordered import OrderedGroups, sum_after

PUBLISHED = "publish"
PRIVATE = "private"


def filter_by_status(posts: DataFrame, status: str) -> DataFrame:
    """Return the posts whose status exactly matches `status`."""
    return posts.where(col("status") == status)


def flatten_post_links(posts: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Flatten nested posts to post_id, status, `footnote` and `extra_cols`.

    The footnote is the employer link. It is null if the link is missing or an empty string.
    """
    footnote = empty_to_null(col("meta.footnotes"))
    return posts.select(
        col("id").alias("post_id"), "status", footnote.alias("footnote"), *extra_cols
    )


def paginate_posts(
    links: DataFrame, per_page: int = settings.POSTS_PER_PAGE
) -> DataFrame:
    """Add the `page_no` and `page_position` of each flattened post within its status, ordered by id descending."""
    ranked = (
        OrderedGroups.of(links, "status", ["post_id"])
        .scan(n_newer=sum_after(lit(1)))
        .rows
    )
    n_newer = col("n_newer")
    page_cols = {
        "page_no": floor(n_newer / per_page) + 1,
        "page_position": (n_newer % per_page + 1).cast("int"),
    }
    return ranked.withColumns(page_cols).drop("n_newer")


def summarize_replies(
    soft404_replies: DataFrame, threshold: float = settings.SOFT_404_THRESHOLD
) -> DataFrame:
    """Return the probability from the model's latest reply for each fetch, with reply quality indicators."""
    probability = col("value")
    summary = (
        soft404_replies.withColumn("value", parse_probability(col("reply")))
        .groupBy("fetch_id")
        .agg(
            max_by(probability, "reply_id").alias("prob_soft_404"),
            count("*").alias("n_replies"),
            count_if(probability.isNull()).alias("n_unreadable"),
            (
                (F.max(probability) > threshold) & (F.min(probability) <= threshold)
            ).alias("disagree"),
        )
    )
    out_of_range = (~col("prob_soft_404").between(0, 1)).alias("out_of_range")
    return summary.select(
        "fetch_id",
        "prob_soft_404",
        out_of_range,
        "n_replies",
        "n_unreadable",
        "disagree",
    ).fillna(False)


def attach_replies(pages: DataFrame, soft404_replies: DataFrame) -> DataFrame:
    """Add the model's `prob_soft_404` to each fetch; null if the latest reply is missing or unparseable."""
    return pages.join(
        summarize_replies(soft404_replies).select("fetch_id", "prob_soft_404"),
        "fetch_id",
        "left",
    )


def attach_post_pages(
    links: DataFrame, pages: DataFrame, how: str = "left"
) -> DataFrame:
    """Join posts to `pages`, which has one row per `url`, matching `footnote` to `url`."""
    return lookup(links, pages.withColumnRenamed("url", "footnote"), "footnote", how)


def select_link_checks(page_snapshots: DataFrame) -> DataFrame:
    """Select each fetch's timestamp, id and response code, with its url aliased to the `footnote` join key."""
    return page_snapshots.select(
        col("url").alias("footnote"), *FETCH_ORDER, "response_code"
    )


def classify_by_model(
    links: DataFrame,
    page_snapshots: DataFrame,
    soft404_replies: DataFrame,
    threshold: float = settings.SOFT_404_THRESHOLD,
) -> DataFrame:
    """Add `response_code`, `prob_soft_404` and `is_invalid` to flattened posts, based on their current pages."""
    pages_with_replies = attach_replies(current_pages(page_snapshots), soft404_replies)
    scores = pages_with_replies.select("url", "response_code", "prob_soft_404")
    return flag_invalid(attach_post_pages(links, scores), "prob_soft_404", threshold)


def classify_by_phrases(
    links: DataFrame,
    page_snapshots: DataFrame,
    phrases: Mapping[str, float] = settings.SOFT_404_PHRASES,
    threshold: float = settings.SOFT_404_THRESHOLD,
) -> DataFrame:
    """Classify posts like `classify_by_model`, using a `score` from soft-404 phrase matches."""
    scores = get_latest_verdicts(
        page_snapshots, score=soft_404_evidence(col("html"), phrases)["score"]
    )
    return classify_by_scores(links, scores, threshold)


def classify_by_scores(
    links: DataFrame, scores: DataFrame, threshold: float = settings.SOFT_404_THRESHOLD
) -> DataFrame:
    """Classify posts like `classify_by_phrases`, given the response_code and score of each `url`'s current page."""
    return flag_invalid(
        attach_post_pages(links, scores.select("url", "response_code", "score")),
        "score",
        threshold,
    )


def flag_invalid(
    posts: DataFrame, score_col: str, threshold: float = settings.SOFT_404_THRESHOLD
) -> DataFrame:
    """Add `is_invalid` and the resulting `new_status`. An unknown verdict leaves the status unchanged."""
    flagged = posts.withColumn(
        "is_invalid", is_invalid(col("response_code"), col(score_col), threshold)
    )
    return flagged.withColumn(
        "new_status", when(col("is_invalid") == 1, PRIVATE).otherwise(col("status"))
    )


def filter_invalid_posts(verdicts: DataFrame) -> DataFrame:
    """Return the posts flagged as invalid."""
    return verdicts.where(col("is_invalid") == 1)


def apply_expiry(posts: DataFrame, invalid_posts: DataFrame) -> DataFrame:
    """Return the nested posts with those in `invalid_posts` set to private and the old status as `previous_status`."""
    status_updates = invalid_posts.select(
        col("post_id").alias("id"), lit(PRIVATE).alias("_new_status")
    )
    status_cols = {
        "status": coalesce("_new_status", "status"),
        "previous_status": col("status"),
    }
    return (
        posts.join(status_updates, "id", "left")
        .withColumns(status_cols)
        .drop("_new_status")
    )
