"""Approximate page-view metrics using mergeable sketches, computed in one pass without shuffling visitor ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    lit,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from advertmill.functions.urls import page_of
from advertmill.operators.keyed import HOT_KEY_SHARE, find_frequent_keys
from advertmill.sources.stores import SnapshotTable
from advertmill.sources.tables import coalesce_to_cores, read_table
from advertmill.sources.workspace import new_scratch_path

# The theta sketch retains the 2^14 smallest hashes. It is exact up to that many visitors, has a
# standard error of 0.8% above that, and is unaffected by row order and duplicates.
_HLL_LG_CONFIG_K = 14
_WINDOW_DAYS = (1, 7, 28)


def approx_advert_reach(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct visitors to each page of the site."""
    return (
        _read_identified_visits(spark, input_dir)
        .where(col("page_url").isNotNull())
        .groupBy(page_of(col("page_url")).alias("page"))
        .agg(
            F.min("ts").alias("first_view_at"),
            F.max("ts").alias("last_view_at"),
            theta_sketch_estimate(
                theta_sketch_agg("visitor_id", _HLL_LG_CONFIG_K)
            ).alias("approx_visitors"),
        )
    )


def approx_rolling_reach(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily, 7-day and 28-day distinct visitors to track experiment enrollment.

    Merges the views into `daily_visitors`, one sketch per day, and computes each rolling window from the sketches.
    Later runs therefore need only the new views, and reprocessing views is idempotent.
    """
    daily_sketches = (
        _read_identified_visits(spark, input_dir)
        .groupBy(col("ts").cast("date").alias("view_date"))
        .agg(theta_sketch_agg("visitor_id", _HLL_LG_CONFIG_K).alias("sketch"))
    )
    table = SnapshotTable(
        spark,
        f"{output_dir or new_scratch_path(spark)}/daily_visitors",
        daily_sketches.schema,
    )
    if table.exists():
        merged_sketch = theta_union_agg("sketch", _HLL_LG_CONFIG_K).alias("sketch")
        daily_sketches = (
            table.read()
            .unionByName(daily_sketches)
            .groupBy("view_date")
            .agg(merged_sketch)
        )

    day_offset = explode(sequence(lit(0), lit(max(_WINDOW_DAYS) - 1))).alias(
        "days_later"
    )
    rolling_estimates = (
        theta_sketch_estimate(
            theta_union_agg(
                when(col("days_later") < days, col("sketch")), _HLL_LG_CONFIG_K
            )
        ).alias(f"visitors_{days}d")
        for days in _WINDOW_DAYS
    )
    return (
        table.publish(daily_sketches)
        .select("*", day_offset)
        .groupBy(date_add("view_date", "days_later").alias("view_date"))
        .agg(*rolling_estimates)
        .where(col("visitors_1d") > 0)
    )


def heavy_visitors(
    spark: SparkSession, input_dir: str, *, share: float = HOT_KEY_SHARE
) -> DataFrame:
    """Find heavy hitters, such as gateways and crawlers, that account for `share` of all log rows.

    All traffic from such a visitor would be assigned to one arm. Duplicate rows count because they also add load.
    """
    return find_frequent_keys(
        read_table(spark, input_dir, "visits"), "visitor_id", share
    )


def _read_identified_visits(spark: SparkSession, input_dir: str) -> DataFrame:
    return coalesce_to_cores(
        read_table(spark, input_dir, "visits").where(col("visitor_id").isNotNull())
    )
