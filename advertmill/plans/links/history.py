"""Availability, survival analysis and failure prediction for employer links, based on the crawl history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, product, when

from advertmill import settings
from advertmill.functions.times import timestamp_ntz_literal, days_between
from advertmill.functions.verdicts import is_invalid
from advertmill.operators import learning
from advertmill.operators.expiry import attach_replies
from advertmill.operators.features import build_link_check_examples
from advertmill.operators.histories import build_link_state_history
from advertmill.operators.keyed import lookup
from advertmill.sources.tables import read_table
from advertmill.sources.workspace import checkpoint, new_scratch_path


def link_state_intervals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive each link's uptime and downtime intervals from the crawl history."""
    return build_link_state_history(read_table(spark, input_dir, "page_snapshots"))


def link_survival(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate a Kaplan-Meier survival curve by link age in days, to help choose the expiry sweep frequency.

    A link's lifetime runs from its first valid fetch to the first invalid fetch after that. Links that never
    fail are right-censored at their last fetch.
    """
    responses = read_table(spark, input_dir, "page_snapshots").where(
        col("response_code").isNotNull()
    )
    is_failure = is_invalid(col("response_code"), col("prob_soft_404")).eqNullSafe(1)
    checks = attach_replies(
        responses, read_table(spark, input_dir, "soft404_replies")
    ).select("url", "fetched_at", is_failure.alias("bad"))
    fetched_at = col("fetched_at")
    start_times = checks.groupBy("url").agg(
        F.min(when(~col("bad"), fetched_at)).alias("start")
    )
    lifetimes = (
        lookup(checks, start_times.where(col("start").isNotNull()), "url", "inner")
        .groupBy("url", "start")
        .agg(
            F.min(when(col("bad") & (fetched_at > col("start")), fetched_at)).alias(
                "death"
            ),
            F.max(fetched_at).alias("last"),
        )
    )
    counts_by_age = lifetimes.groupBy(
        days_between(col("start"), coalesce("death", "last")).alias("age_days")
    ).agg(
        count("death").alias("n_died"),
        count_if(col("death").isNull()).alias("n_censored"),
    )
    # There is one row per day of age, so these unpartitioned windows are bounded by the history's length in days.
    at_risk = F.sum(col("n_died") + col("n_censored")).over(
        Window.orderBy(desc("age_days"))
    )
    survival = product(1 - col("n_died") / col("n_at_risk")).over(
        Window.orderBy("age_days")
    )
    return counts_by_age.withColumn("n_at_risk", at_risk).select(
        "age_days", "n_at_risk", "n_died", "n_censored", survival.alias("survival")
    )


def link_failure_risk(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    train_before: datetime = settings.TRAINING_CUTOFF,
) -> DataFrame:
    """Predict which working links will fail their next check so that the expiry sweep can prioritize them.

    Trains on fetches whose next check occurred before `train_before`, saves the model and scores the
    fetches at or after that cutoff.
    """
    examples = checkpoint(
        build_link_check_examples(read_table(spark, input_dir, "page_snapshots"))
    )
    model_path = f"{output_dir or new_scratch_path(spark)}/link_failure_model"
    model = learning.train_model(
        examples.where(col("next_at") < timestamp_ntz_literal(train_before)),
        model_path,
        penalty=0.0005,
    )
    scoring_examples = examples.where(
        col("fetched_at") >= timestamp_ntz_literal(train_before)
    )
    return learning.score(
        model, scoring_examples.select("fetch_id", "url", "label", "tokens")
    )
