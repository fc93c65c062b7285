"""Validate the randomization against the experiment's design assumptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count,
    count_distinct,
    count_if,
    get,
    size,
)

from advertmill import settings
from advertmill.functions.draws import assign_arm
from advertmill.operators.exposures import TIME_ORDER
from advertmill.operators.keyed import get_earliest_by_key
from advertmill.operators.outcomes import has_valid_survey_id, filter_valid_beacons
from advertmill.sources.tables import read_table

# Critical value for four degrees of freedom at a significance level of 0.001 per daily test.
CHI_SQUARE_CRITICAL_VALUE = 18.467

_ARMS = range(len(settings.ARM_SHARES))


def arm_balance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run a daily chi-square test for sample ratio mismatch in the arms proposed by browsers."""
    beacons = filter_valid_beacons(read_table(spark, input_dir, "exposure_beacons"))
    daily_counts = (
        beacons.select(
            "beacon_id", col("ts").cast("date").alias("view_date"), "proposed_group"
        )
        .distinct()
        .groupBy("view_date")
        .agg(
            count("*").alias("n_beacons"),
            *(
                count_if(col("proposed_group") == arm).alias(f"n_arm{arm}")
                for arm in _ARMS
            ),
        )
    )
    expected = [col("n_beacons") * share for share in settings.ARM_SHARES]
    chi_square = sum(
        (col(f"n_arm{arm}") - expected[arm]) ** 2 / expected[arm] for arm in _ARMS
    )
    return daily_counts.withColumns(
        {"chi_square": chi_square, "suspect": chi_square > CHI_SQUARE_CRITICAL_VALUE}
    )


def arm_contamination(
    spark: SparkSession, input_dir: str, *, seed: int = settings.SEED
) -> DataFrame:
    """Count visitors by number of arms seen, and views outside their first arm, under per-view randomization."""
    identified_visits = read_table(spark, input_dir, "visits").where(
        col("visitor_id").isNotNull()
    )
    views = (
        identified_visits.select("visitor_id", *TIME_ORDER)
        .distinct()
        .withColumn("arm", assign_arm(col("visit_id"), seed))
    )
    views_by_arm = array(*(count_if(col("arm") == arm) for arm in _ARMS))
    visitors = get_earliest_by_key(
        views, "visitor_id", TIME_ORDER, n_views=count("*"), by_arm=views_by_arm
    )
    return visitors.groupBy(
        col("arm").alias("first_group"),
        size(array_remove("by_arm", 0)).alias("n_arms_seen"),
    ).agg(
        count("*").alias("n_visitors"),
        F.sum("n_views").alias("n_views"),
        F.sum(col("n_views") - get("by_arm", col("arm").cast("int"))).alias(
            "n_switched_views"
        ),
    )


def survey_id_collisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find survey ids that were generated for multiple views and so cannot uniquely identify a response."""
    beacons = read_table(spark, input_dir, "exposure_beacons").where(
        has_valid_survey_id()
    )
    return (
        beacons.select("survey_id", "beacon_id", "visitor_id", "ts")
        .distinct()
        .groupBy("survey_id")
        .agg(
            count("*").alias("n_beacons"),
            count_distinct("visitor_id").alias("n_visitors"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .where(col("n_beacons") > 1)
    )
