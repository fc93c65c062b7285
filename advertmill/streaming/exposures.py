"""Streaming assignment of page views to experiment arms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from advertmill import settings
from advertmill.operators.exposures import (
    ARRIVAL_ORDER,
    assign_per_view,
    assign_sticky,
    get_initial_assignments,
    propose_arms,
    resolve_treatment,
    resolve_assignments,
)
from advertmill.operators.keyed import find_hot_keys
from advertmill.sources.stores import KeyedTable, LogTable
from advertmill.sources.workspace import checkpoint
from advertmill.streaming.runner import run_batches, deduplicate_against_log


def log_per_view_exposures(
    visits: DataFrame,
    treatments: DataFrame,
    output_dir: str,
    *,
    seed: int = settings.SEED,
    interval: str | None = None,
) -> DataFrame:
    """Assign an arm, a survey id and a message to each incoming view, and log the exposure exactly once."""

    def build_exposures(views: DataFrame) -> DataFrame:
        return resolve_treatment(assign_per_view(propose_arms(views, seed)), treatments)

    job_dir = f"{output_dir}/live_per_view"
    exposure_log = LogTable(
        visits.sparkSession,
        f"{job_dir}/exposures",
        build_exposures(visits).schema,
        by_day="received_at",
    )

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        exposure_log.append(
            build_exposures(
                deduplicate_against_log(batch_df, exposure_log, "visit_id")
            ),
            batch_number,
        )

    run_batches(visits, process_batch, job_dir, interval)
    return exposure_log.read()


def log_sticky_exposures(
    visits: DataFrame,
    assignments: DataFrame,
    treatments: DataFrame,
    output_dir: str,
    *,
    seed: int = settings.SEED,
    interval: str | None = None,
) -> DataFrame:
    """Assign each visitor a sticky arm as views arrive, and log every exposure exactly once.

    State is initialized from a copy of `assignments`. New visitors keep the arm of their first view by arrival
    order, since an assignment cannot change once shown. Assignments are stored in a table and joined to each
    batch, because keyed streaming state would send all views from a high-traffic gateway to one task.
    """

    def build_exposures(
        views: DataFrame, known_assignments: DataFrame, hot_visitors: Sequence[int] = ()
    ) -> DataFrame:
        return resolve_treatment(
            assign_sticky(propose_arms(views, seed), known_assignments, hot_visitors),
            treatments,
        )

    job_dir = f"{output_dir}/live_sticky"
    assignment_table = KeyedTable(
        visits.sparkSession, f"{job_dir}/assignments", ["visitor_id"]
    )
    exposure_log = LogTable(
        visits.sparkSession,
        f"{job_dir}/exposures",
        build_exposures(visits, assignments).schema,
        by_day="received_at",
    )

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        # Both have one row per visitor. Checkpoint them to avoid rereading the batch and assignments on each use.
        proposed = checkpoint(get_initial_assignments(batch_df, seed, ARRIVAL_ORDER))
        resolved = checkpoint(
            resolve_assignments(
                proposed, assignment_table.read(matching=proposed.select("visitor_id"))
            )
        )
        assignment_table.upsert(resolved.where("is_new").drop("is_new"), batch_number)
        new_views = deduplicate_against_log(batch_df, exposure_log, "visit_id")
        exposure_log.append(
            build_exposures(new_views, resolved, find_hot_keys(batch_df, "visitor_id")),
            batch_number,
        )

    assignment_table.upsert(assignments, number=0)
    run_batches(visits, process_batch, job_dir, interval)
    return exposure_log.read()
