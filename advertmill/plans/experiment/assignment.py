"""Assign page views to experiment arms, and write the exposure logs and sticky visitor assignments.

Logs and assignments are append-only: existing views and visitor assignments are never rewritten.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from advertmill import settings
from advertmill.operators.exposures import (
    assign_per_view,
    assign_sticky,
    deduplicate_views,
    get_initial_assignments,
    propose_arms,
    resolve_treatment,
    append_new_assignments,
)
from advertmill.operators.keyed import find_hot_keys
from advertmill.operators.outcomes import (
    get_first_beacon_assignments,
    reject_reason,
    filter_valid_beacons,
)
from advertmill.sources.stores import LogTable
from advertmill.sources.tables import read_table
from advertmill.sources.workspace import new_scratch_path

_VIEW_COLUMNS = ("visit_id", "visitor_id", "ts", "survey_id")
_EXPOSURE_COLUMNS = ("treatment_group", "post_url", "job_ad_url", "message")


def per_view_exposures(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = settings.SEED,
) -> DataFrame:
    """Assign each page view a random arm and survey id, and append to `per_view_exposures`, partitioned by day."""
    proposals = propose_arms(
        deduplicate_views(read_table(spark, input_dir, "visits")), seed
    )
    exposures = resolve_treatment(
        assign_per_view(proposals), read_table(spark, input_dir, "treatments")
    )
    path = f"{output_dir or new_scratch_path(spark)}/per_view_exposures"
    return _append_new_exposures(
        exposures.select(*_VIEW_COLUMNS, *_EXPOSURE_COLUMNS), path
    )


def sticky_exposures(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = settings.SEED,
) -> DataFrame:
    """Assign each page view its visitor's sticky arm, and append to `sticky_exposures`, partitioned by day.

    Stored assignments take precedence. New visitors get the arm of their earliest view and are added to `assignments`.
    """
    output_dir = output_dir or new_scratch_path(spark)
    assignments = assignment_upsert(spark, input_dir, output_dir, seed=seed)
    visits = read_table(spark, input_dir, "visits")
    assigned = assign_sticky(
        propose_arms(deduplicate_views(visits), seed),
        assignments,
        find_hot_keys(visits, "visitor_id"),
    )
    exposures = resolve_treatment(assigned, read_table(spark, input_dir, "treatments"))
    return _append_new_exposures(
        exposures.select(*_VIEW_COLUMNS, "proposed_group", *_EXPOSURE_COLUMNS),
        f"{output_dir}/sticky_exposures",
    )


def assignment_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = settings.SEED,
) -> DataFrame:
    """Insert new visitors into a stored copy of `assignments`, leaving existing assignments unchanged."""
    candidates = get_initial_assignments(read_table(spark, input_dir, "visits"), seed)
    return _append_new_assignments(
        spark, input_dir, output_dir or new_scratch_path(spark), candidates
    )


def beacon_intake(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest browser beacons and assign each valid one its visitor's sticky arm.

    Writes valid beacons to `beacon_exposures`, invalid ones with their raw fields and rejection reason to
    `beacon_quarantine`, and new visitors to `assignments`. A rejected beacon never creates an assignment.
    """
    output_dir = output_dir or new_scratch_path(spark)
    raw_beacons = read_table(spark, input_dir, "exposure_beacons")
    valid = filter_valid_beacons(raw_beacons)
    assignments = _append_new_assignments(
        spark, input_dir, output_dir, get_first_beacon_assignments(valid)
    )
    assigned = assign_sticky(
        valid.distinct(),
        assignments,
        find_hot_keys(raw_beacons, "visitor_id"),
        "beacon_id",
    )
    exposures = assigned.withColumnRenamed("treatment_group", "shown_group")
    malformed = raw_beacons.withColumn("reject_reason", reject_reason()).where(
        col("reject_reason").isNotNull()
    )

    accepted = LogTable(spark, f"{output_dir}/beacon_exposures").append_new(
        exposures, ["beacon_id"]
    )
    rejected = LogTable(spark, f"{output_dir}/beacon_quarantine").append_new(
        malformed.distinct(), ["beacon_id"]
    )
    return rejected.select("beacon_id", "visitor_id", "reject_reason").unionByName(
        accepted.drop("ts", "post_url", "job_ad_url"), allowMissingColumns=True
    )


def _append_new_assignments(
    spark: SparkSession, input_dir: str, output_dir: str, candidates: DataFrame
) -> DataFrame:
    all_assignments = append_new_assignments(
        read_table(spark, input_dir, "assignments"), candidates
    )
    return LogTable(spark, f"{output_dir}/assignments").append_new(
        all_assignments, ["visitor_id"]
    )


def _append_new_exposures(exposures: DataFrame, path: str) -> DataFrame:
    return LogTable(exposures.sparkSession, path, by_day="ts").append_new(
        exposures, ["visit_id"]
    )
