"""Monitor employer links as crawl results arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from advertmill.operators.current import FETCH_ORDER
from advertmill.operators.keyed import lookup
from advertmill.operators.responses import compute_failure_streaks
from advertmill.sources.stores import KeyedTable
from advertmill.sources.workspace import stage
from advertmill.streaming.runner import run_batches


def monitor_links(
    page_snapshots: DataFrame,
    output_dir: str,
    *,
    failures_to_confirm: int = 3,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each link's state, marking it dead only after `failures_to_confirm` consecutive failed checks.

    Late fetches are ordered by event time, not arrival time. Only a link's last success and subsequent failures can
    affect its state, so only those are retained. Each batch recomputes its links from that history and its own rows.
    """
    spark = page_snapshots.sparkSession
    job_dir = f"{output_dir}/live_links"
    responses = page_snapshots.where(col("response_code").isNotNull()).select(
        "url", *FETCH_ORDER, "response_code"
    )

    def compute_link_states(checks: DataFrame) -> DataFrame:
        return compute_failure_streaks(checks, "url", FETCH_ORDER).select(
            "url",
            "last_code",
            col("last_at").alias("last_checked_at"),
            col("n_failures").alias("failing_streak"),
            "failing_since",
            (col("n_failures") >= failures_to_confirm).alias("confirmed_dead"),
            "last_success",
        )

    history_table = KeyedTable(
        spark, f"{job_dir}/evidence", ["url", "fetch_id"], responses.schema
    )
    state_table = KeyedTable(
        spark, f"{job_dir}/states", ["url"], compute_link_states(responses).schema
    )

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        history = history_table.read(
            matching=batch_df.select("url").distinct(), before=batch_number
        )
        checks = stage(
            history.withColumn("is_new", lit(False)).unionByName(
                batch_df.withColumn("is_new", lit(True))
            )
        )
        link_states = stage(compute_link_states(checks))
        state_table.upsert(link_states, batch_number)
        enriched_checks = lookup(
            checks, link_states.select("url", "last_success"), "url"
        )
        is_outdated = coalesce(struct(*FETCH_ORDER) < col("last_success"), lit(False))
        new_checks = enriched_checks.where(col("is_new") & ~is_outdated).select(
            *responses.columns
        )
        history_table.upsert(
            new_checks,
            batch_number,
            removed=enriched_checks.where(~col("is_new") & is_outdated),
        )

    run_batches(responses, process_batch, job_dir, interval)
    return state_table.read().drop("last_success")
