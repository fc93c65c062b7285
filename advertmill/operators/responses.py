"""Summarize HTTP response histories: the site's status-change receipts and employer link checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, left, lit, max_by, struct, when

from advertmill.operators.keyed import lookup

MAX_DETAIL_LENGTH = 200


def is_success() -> Column:
    """Check whether `response_code` is exactly 200. A missing response counts as a failure, so this is never null."""
    return col("response_code").eqNullSafe(200)


def is_transient_error(response_code: Column) -> Column:
    """Check whether a request is retryable: it got no response, a 429 or a 5xx error."""
    return (
        response_code.isNull()
        | (response_code == 429)
        | response_code.between(500, 599)
    )


def get_receipt_outcomes(receipts: DataFrame) -> DataFrame:
    """Return each receipt's `ok` flag and, for failures, the truncated response body as `detail`."""
    detail = when(
        ~is_success(), left(coalesce("body", lit("")), lit(MAX_DETAIL_LENGTH))
    )
    return receipts.select(
        "receipt_id",
        "post_id",
        "response_code",
        is_success().alias("ok"),
        detail.alias("detail"),
    ).distinct()


def get_confirmed_closures(receipts: DataFrame) -> DataFrame:
    """Return post_id and the latest closed_at for each post that the site confirmed was made private."""
    return (
        receipts.where(is_success())
        .groupBy("post_id")
        .agg(F.max("sent_at").alias("closed_at"))
    )


def compute_failure_streaks(
    responses: DataFrame, key: str, order_by: tuple[str, str]
) -> DataFrame:
    """Summarize each key's latest response and its consecutive failures since the last success.

    `order_by` names the response time and id columns. Returns last_code, last_at, `last_success` (a struct of
    the `order_by` columns), n_failures and failing_since. Duplicate rows count once. Uses two aggregations and a
    lookup instead of a window, so no single task processes a key's entire history.
    """
    time_col = order_by[0]
    sort_key = struct(*order_by)
    latest_by_key = responses.groupBy(key).agg(
        max_by("response_code", sort_key).alias("last_code"),
        F.max(time_col).alias("last_at"),
        F.max(when(is_success(), sort_key)).alias("last_success"),
    )
    streaks = (
        _get_failures_since_last_success(responses, latest_by_key, key, order_by)
        .select(key, *order_by)
        .distinct()
        .groupBy(key)
        .agg(count("*").alias("n_failures"), F.min(time_col).alias("failing_since"))
    )
    return latest_by_key.join(streaks, key, "left").fillna({"n_failures": 0})


def _get_failures_since_last_success(
    responses: DataFrame, latest_by_key: DataFrame, key: str, order_by: tuple[str, str]
) -> DataFrame:
    """For each key in `latest_by_key`, return its failures after `last_success`, or all of them if it has no success."""
    failures = lookup(
        responses.where(~is_success()),
        latest_by_key.select(key, "last_success"),
        key,
        "inner",
    )
    last_success = col("last_success")
    return failures.where(
        last_success.isNull() | (struct(*order_by) > last_success)
    ).drop(last_success)
