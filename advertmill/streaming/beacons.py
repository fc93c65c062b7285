"""Streaming experiment monitoring based on browser beacons."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, explode, sequence, when

from advertmill import settings
from advertmill.functions.times import hour_start, time_bucket, interval_seconds
from advertmill.operators.keyed import lookup
from advertmill.operators.outcomes import (
    count_clicks,
    reject_reason,
    parse_clicks,
    filter_valid_beacons,
)
from advertmill.sources.stores import KeyedTable, LogTable
from advertmill.streaming.runner import run_batches, deduplicate_against_log

_COUNTS_SCHEMA = "hour_start TIMESTAMP_NTZ, arm STRING, n_beacons BIGINT"
_MATCHES_SCHEMA = "beacon_id BIGINT, visitor_id BIGINT, ts TIMESTAMP_NTZ, n_presses BIGINT, first_press_at TIMESTAMP_NTZ"


def count_arms(
    exposure_beacons: DataFrame, output_dir: str, *, interval: str | None = None
) -> DataFrame:
    """Maintain hourly counts of beacons per arm and of invalid beacons, to detect faulty randomization early."""
    spark = exposure_beacons.sparkSession
    job_dir = f"{output_dir}/live_arm_counts"
    arm = when(reject_reason().isNull(), col("treatment_group")).otherwise("invalid")
    beacons = exposure_beacons.select(
        "beacon_id", hour_start(col("ts")).alias("hour_start"), arm.alias("arm")
    )
    group_keys = ["hour_start", "arm"]
    beacon_log = LogTable(
        spark, f"{job_dir}/beacons", beacons.schema, by_day="hour_start"
    )
    counts = KeyedTable(
        spark, f"{job_dir}/counts", group_keys, _COUNTS_SCHEMA, by_day="hour_start"
    )

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        new_beacons = beacon_log.append(
            deduplicate_against_log(batch_df, beacon_log, "beacon_id"), batch_number
        )
        batch_counts = new_beacons.groupBy(*group_keys).agg(
            count("*").alias("n_beacons")
        )
        combined_counts = counts.read(
            matching=batch_counts.select(*group_keys)
        ).unionByName(batch_counts)
        counts.upsert(
            combined_counts.groupBy(*group_keys).agg(
                F.sum("n_beacons").alias("n_beacons")
            ),
            batch_number,
        )

    run_batches(beacons, process_batch, job_dir, interval)
    return counts.read()


def match_presses(
    exposure_beacons: DataFrame,
    continue_events: DataFrame,
    output_dir: str,
    *,
    wait: int = settings.ATTRIBUTION_WINDOW_SECONDS,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each valid beacon's Continue click count and first click time, regardless of arrival order.

    Both streams are appended to one event log. Each batch recomputes only the beacons that its events can affect.
    """
    spark = exposure_beacons.sparkSession
    job_dir = f"{output_dir}/live_presses"
    event_log = LogTable(spark, f"{job_dir}/events", by_day="ts")
    matches = KeyedTable(
        spark, f"{job_dir}/matches", ["beacon_id", "ts"], _MATCHES_SCHEMA, by_day="ts"
    )
    # Bucket time into periods as long as the attribution window (`wait`). An event can only affect beacons in the
    # same or the previous period, and clicks for those beacons occur no later than the next period.
    ts, period_seconds = col("ts"), max(wait, 1)
    period = time_bucket(ts, timedelta(seconds=period_seconds))
    date_range = sequence(
        *(
            (ts + interval_seconds(offset * period_seconds)).cast("date")
            for offset in (-2, 2)
        )
    )

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        new_events = event_log.append(batch_df, batch_number)
        candidate_periods = (
            new_events.withColumn("period", explode(sequence(period - 1, period + 1)))
            .groupBy("survey_id", "period")
            .agg(bool_or(col("period") <= period).alias("is_affected"))
        )
        history = event_log.read(
            days_of=new_events.select(explode(date_range).alias("ts"))
        )
        candidates = lookup(
            history.withColumn("period", period),
            candidate_periods,
            ["survey_id", "period"],
            "inner",
        ).distinct()
        beacons = candidates.where(col("beacon_id").isNotNull() & col("is_affected"))
        matches.upsert(
            count_clicks(
                beacons, candidates.where(col("continue_id").isNotNull()), wait
            ),
            batch_number,
        )

    views = filter_valid_beacons(exposure_beacons).select(
        "survey_id", "ts", "beacon_id", "visitor_id"
    )
    clicks = parse_clicks(continue_events).where(col("survey_id").isNotNull())
    run_batches(
        views.unionByName(clicks, allowMissingColumns=True),
        process_batch,
        job_dir,
        interval,
    )
    return matches.read()
