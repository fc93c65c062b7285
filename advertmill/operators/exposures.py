"""Assign page views to experiment arms, either per view or with a sticky assignment per visitor."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, rank, row_number, when

from advertmill import settings
from advertmill.functions.draws import assign_arm, generate_survey_id
from advertmill.functions.urls import page_of
from advertmill.operators.keyed import (
    broadcast_if_small,
    get_earliest_by_key,
    salted_lookup,
)

VIEW_COLUMNS = ("visit_id", "visitor_id", "ts", "referrer", "page_url")
TIME_ORDER = ("ts", "visit_id")
ARRIVAL_ORDER = ("received_at", "visit_id")


def deduplicate_views(visits: DataFrame) -> DataFrame:
    """Return one row per view. Rows with the same visit_id are duplicates, so a plain distinct is enough."""
    return visits.select(*VIEW_COLUMNS).distinct()


def with_page_link(visits: DataFrame) -> DataFrame:
    """Keep rows with a page_url and add it as `link`, normalized to match a post's link."""
    return visits.where(col("page_url").isNotNull()).withColumn(
        "link", page_of(col("page_url"))
    )


def get_advert_views(
    visits: DataFrame, *extra_cols: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return deduplicated page views with visit_id, ts, link and `extra_cols`.

    `within` may name some of these columns that form small groups. The rows are the same, but are partitioned by those
    columns and sorted by visit_id, so a downstream window over those groups needs no extra shuffle or sort.
    """
    views = with_page_link(visits).select("visit_id", "ts", "link", *extra_cols)
    if not within:
        return views.distinct()
    window = Window.partitionBy(*within).orderBy(
        *(name for name in views.columns if name not in within)
    )
    # Duplicates share a rank, which equals the row number of the first occurrence.
    is_duplicate = row_number().over(window) > rank().over(window)
    return (
        views.withColumn("is_copy", is_duplicate).where(~col("is_copy")).drop("is_copy")
    )


def propose_arms(views: DataFrame, seed: int = settings.SEED) -> DataFrame:
    """Convert views to exposure records, generating a `survey_id` and a `proposed_group` for each.

    In the exposure log, the referrer is named `post_url` and the viewed page `job_ad_url`.
    """
    visit_id = col("visit_id")
    proposals = views.withColumns(
        {
            "survey_id": generate_survey_id(visit_id, seed),
            "proposed_group": assign_arm(visit_id, seed),
        }
    )
    return proposals.withColumnsRenamed(
        {"referrer": "post_url", "page_url": "job_ad_url"}
    )


def assign_per_view(proposals: DataFrame) -> DataFrame:
    """Use each view's proposed arm as its `treatment_group`."""
    return proposals.withColumnRenamed("proposed_group", "treatment_group")


def assign_sticky(
    proposals: DataFrame,
    assignments: DataFrame,
    hot_visitors: Sequence[int] = (),
    row_id: str = "visit_id",
) -> DataFrame:
    """Set each view's `treatment_group` to its visitor's arm, falling back to the proposed arm for unknown visitors.

    Views from `hot_visitors`, such as shared gateways, are salted to spread them across all tasks.
    """
    arms = assignments.select("visitor_id", "treatment_group")
    joined = salted_lookup(proposals, arms, "visitor_id", hot_visitors, row_id)
    return joined.withColumn(
        "treatment_group", coalesce("treatment_group", "proposed_group")
    )


def get_initial_assignments(
    visits: DataFrame, seed: int = settings.SEED, order_by: Sequence[str] = TIME_ORDER
) -> DataFrame:
    """Derive an assignment from each visitor's first view: visitor_id, treatment_group and assigned_at."""
    first_views = get_earliest_by_key(
        visits.where(col("visitor_id").isNotNull()), "visitor_id", order_by
    )
    arm = assign_arm(col("visit_id"), seed)
    return first_views.select(
        "visitor_id", arm.alias("treatment_group"), col("ts").alias("assigned_at")
    )


def append_new_assignments(assignments: DataFrame, candidates: DataFrame) -> DataFrame:
    """Append candidates for unassigned visitors, flagged with `is_new`. Stored assignments are unchanged."""
    unassigned = candidates.join(assignments, "visitor_id", "left_anti")
    return assignments.withColumn("is_new", lit(False)).unionByName(
        unassigned.withColumn("is_new", lit(True))
    )


def resolve_assignments(candidates: DataFrame, assignments: DataFrame) -> DataFrame:
    """Replace each candidate's arm with the stored one. Unassigned visitors keep theirs and are flagged `is_new`."""
    stored = assignments.select(
        "visitor_id",
        col("treatment_group").alias("stored_group"),
        lit(False).alias("is_new"),
    )
    joined = candidates.join(stored, "visitor_id", "left").fillna({"is_new": True})
    arm = when(col("is_new"), col("treatment_group")).otherwise(col("stored_group"))
    return joined.withColumn("treatment_group", arm).drop("stored_group")


def resolve_treatment(exposures: DataFrame, treatments: DataFrame) -> DataFrame:
    """Add the assigned arm's `message`, which is null for arms that display no message."""
    return exposures.join(
        broadcast_if_small(treatments, settings.MAX_BROADCAST_ARMS),
        "treatment_group",
        "left",
    )
