"""Experiment outcomes from browser events: the arm drawn for a view, and whether the visitor then clicked Continue.

A broken page can reuse one survey id across many views and clicks. To avoid a many-to-many join on that id, the
two logs are aggregated or unioned into one sequence first.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, posexplode, when

from advertmill import settings
from advertmill.functions.times import time_bucket, interval_seconds
from advertmill.operators.keyed import get_earliest_by_key, lookup
from advertmill.operators.ordered import as_of_join, count_events_in_intervals

BEACON_ORDER = ("ts", "beacon_id")


def has_valid_survey_id() -> Column:
    """Check whether `survey_id` is exactly ten digits with no leading zero."""
    return coalesce(col("survey_id").rlike(r"\A[1-9][0-9]{9}\z"), lit(False))


def reject_reason() -> Column:
    """Return the name of a beacon's first malformed field, or null if the beacon is valid."""
    arms = [str(arm) for arm in range(len(settings.ARM_SHARES))]
    has_valid_arm = coalesce(col("treatment_group").isin(arms), lit(False))
    return when(~has_valid_survey_id(), "survey_id").when(
        ~has_valid_arm, "treatment_group"
    )


def filter_valid_beacons(beacons: DataFrame) -> DataFrame:
    """Return the valid beacons with `survey_id` and `proposed_group` cast to long. Does not deduplicate."""
    return beacons.where(reject_reason().isNull()).select(
        "beacon_id",
        "visitor_id",
        "ts",
        col("survey_id").try_cast("long").alias("survey_id"),
        col("treatment_group").try_cast("long").alias("proposed_group"),
        "post_url",
        "job_ad_url",
    )


def parse_clicks(continue_events: DataFrame) -> DataFrame:
    """Cast each click's `survey_id` to long, or to null if it is malformed. Does not deduplicate."""
    return continue_events.withColumn(
        "survey_id", when(has_valid_survey_id(), col("survey_id").try_cast("long"))
    )


def get_first_beacon_assignments(beacons: DataFrame) -> DataFrame:
    """Return the arm assignment proposed by each visitor's first valid beacon."""
    first_beacons = get_earliest_by_key(beacons, "visitor_id", BEACON_ORDER).select(
        "visitor_id", "proposed_group", "ts"
    )
    return first_beacons.withColumnsRenamed(
        {"proposed_group": "treatment_group", "ts": "assigned_at"}
    )


def attribute_clicks(
    clicks: DataFrame,
    beacons: DataFrame,
    window_seconds: int = settings.ATTRIBUTION_WINDOW_SECONDS,
) -> DataFrame:
    """Attribute each click to the latest `beacon` with its survey id in the preceding `window_seconds`, or null."""
    joined = as_of_join(clicks, beacons, "survey_id", "ts", BEACON_ORDER, "beacon")
    return joined.withColumn(
        "beacon",
        when(
            col("ts") <= col("beacon.ts") + interval_seconds(window_seconds),
            col("beacon"),
        ),
    )


def count_clicks(
    beacons: DataFrame,
    clicks: DataFrame,
    window_seconds: int = settings.ATTRIBUTION_WINDOW_SECONDS,
) -> DataFrame:
    """Count the clicks with each beacon's survey id in the following `window_seconds`.

    Returns n_presses and first_press_at per beacon. Both inputs must be deduplicated.
    """
    intervals = beacons.select(
        "survey_id",
        "beacon_id",
        "visitor_id",
        col("ts").alias("start"),
        (col("ts") + interval_seconds(window_seconds)).alias("end"),
    )
    click_counts = count_events_in_intervals(
        intervals, clicks, "survey_id", ("ts", "continue_id")
    ).drop("survey_id", "end")
    return click_counts.withColumnsRenamed(
        {"start": "ts", "n_events": "n_presses", "first_event_at": "first_press_at"}
    )


def experiment_units(
    beacons: DataFrame,
    clicks: DataFrame,
    assignments: DataFrame,
    window_seconds: int = settings.ATTRIBUTION_WINDOW_SECONDS,
) -> DataFrame:
    """Return each new visitor's first valid beacon, with its `treatment_group` and whether they `continued`.

    Visitors with an existing assignment are excluded, since they have already been exposed to a treatment message.
    """
    first_beacons = get_earliest_by_key(beacons, "visitor_id", BEACON_ORDER).join(
        assignments, "visitor_id", "left_anti"
    )

    # Time buckets are as long as the attribution window, so a unit's window covers the end of its bucket and the start
    # of the next. Two clicks thus determine every outcome in a bucket: its last click and the next bucket's first.
    bucket = time_bucket(col("ts"), timedelta(seconds=window_seconds))
    boundary_clicks = (
        clicks.where(col("survey_id").isNotNull())
        .select(
            "survey_id",
            "ts",
            posexplode(array(bucket, bucket - 1)).alias("periods_later", "period"),
        )
        .groupBy("survey_id", "period")
        .agg(
            F.max(when(col("periods_later") == 0, col("ts"))).alias("last_press"),
            F.min(when(col("periods_later") == 1, col("ts"))).alias("next_press"),
        )
    )
    continued = (col("last_press") >= col("ts")) | (
        col("next_press") <= col("ts") + interval_seconds(window_seconds)
    )
    return lookup(
        first_beacons.withColumn("period", bucket),
        boundary_clicks,
        ["survey_id", "period"],
    ).select(
        "visitor_id",
        "beacon_id",
        "ts",
        "post_url",
        "job_ad_url",
        col("proposed_group").alias("treatment_group"),
        coalesce(continued, lit(False)).alias("continued"),
    )
