"""Estimate each message's effect on the Continue click-through rate.

The unit of analysis is a new visitor at their first valid beacon, because later views are not independent of
the message the visitor has already seen.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    count_if,
    lit,
    size,
    weekday,
    when,
)

from advertmill import settings
from advertmill.functions.formatting import qualification_list
from advertmill.functions.text import is_non_empty
from advertmill.functions.times import seconds_between
from advertmill.functions.urls import page_of
from advertmill.operators import estimation
from advertmill.operators.current import current_listings
from advertmill.operators.expiry import flatten_post_links
from advertmill.operators.exposures import assign_sticky, append_new_assignments
from advertmill.operators.fixed_effects import fit_two_way_fixed_effects
from advertmill.operators.keyed import find_hot_keys, lookup, salted_lookup
from advertmill.operators.outcomes import (
    attribute_clicks,
    experiment_units,
    get_first_beacon_assignments,
    parse_clicks,
    filter_valid_beacons,
)
from advertmill.operators.postings import enrich_as_of_posting, get_confirmed_postings
from advertmill.sources.stores import SnapshotTable
from advertmill.sources.tables import read_table
from advertmill.sources.workspace import new_scratch_path, stage


def continue_attribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Attribute each Continue click to the view that led to it and to the arm the visitor was shown."""
    beacons = filter_valid_beacons(read_table(spark, input_dir, "exposure_beacons"))
    clicks = parse_clicks(read_table(spark, input_dir, "continue_events")).distinct()
    attributed = attribute_clicks(
        clicks, beacons.drop("proposed_group", "post_url").distinct()
    ).select(
        "continue_id",
        "beacon.beacon_id",
        "beacon.visitor_id",
        "beacon.job_ad_url",
        seconds_between(col("beacon.ts"), col("ts")).alias("wait_seconds"),
    )
    assignments = append_new_assignments(
        read_table(spark, input_dir, "assignments"),
        get_first_beacon_assignments(beacons),
    )
    return lookup(
        attributed,
        assignments.select("visitor_id", col("treatment_group").alias("shown_group")),
        "visitor_id",
    )


def experiment_dataset(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the `experiment_dataset` analysis table: each accepted exposure, its advert as posted, and its outcome.

    `message_present` indicates whether the advert contained the element for the arm shown. Unmatched fields are null.
    """
    postings = get_confirmed_postings(read_table(spark, input_dir, "draft_receipts"))
    history_tables = (
        read_table(spark, input_dir, name) for name in ("listings", "format_replies")
    )
    pages = (
        read_table(spark, input_dir, "posts")
        .groupBy("link")
        .agg(F.min("id").alias("post_id"))
    )
    adverts = stage(
        pages.join(enrich_as_of_posting(postings, *history_tables), "post_id", "left")
    )

    beacons = filter_valid_beacons(read_table(spark, input_dir, "exposure_beacons"))
    assignments = append_new_assignments(
        read_table(spark, input_dir, "assignments"),
        get_first_beacon_assignments(beacons),
    )
    clicks = (
        parse_clicks(read_table(spark, input_dir, "continue_events"))
        .select("survey_id", "ts")
        .distinct()
    )
    attributed = attribute_clicks(
        clicks, beacons.select("survey_id", "ts", "beacon_id").distinct()
    )
    clicked_beacons = attributed.select(
        "beacon.beacon_id", lit(True).alias("continued")
    ).distinct()

    link = page_of(col("job_ad_url")).alias("link")
    views = beacons.select("beacon_id", "visitor_id", "ts", "proposed_group", link)
    outcomes = (
        views.distinct()
        .join(clicked_beacons, "beacon_id", "left")
        .fillna({"continued": False})
    )
    assigned = assign_sticky(
        outcomes, assignments, find_hot_keys(views, "visitor_id"), "beacon_id"
    )
    arm = col("treatment_group")
    dataset = salted_lookup(
        assigned, adverts, "link", find_hot_keys(views, "link"), "beacon_id"
    ).select(
        "beacon_id",
        "visitor_id",
        "ts",
        arm.alias("shown_group"),
        *adverts.drop("link", "arms").columns,
        array_contains("arms", arm.cast("string")).alias("message_present"),
        "continued",
    )
    return SnapshotTable(
        spark, f"{output_dir or new_scratch_path(spark)}/experiment_dataset"
    ).publish(dataset)


def treatment_effects(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each message's effect relative to the control arm, and write the units to `experiment_units`."""
    table = SnapshotTable(
        spark, f"{output_dir or new_scratch_path(spark)}/experiment_units"
    )
    return estimation.compute_rate_differences(
        table.publish(_load_experiment_units(spark, input_dir))
    )


def effect_bootstrap_intervals(
    spark: SparkSession,
    input_dir: str,
    *,
    resamples: int = 20_000,
    seed: int = settings.SEED,
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each message's effect."""
    return estimation.bootstrap_intervals(
        _load_experiment_units(spark, input_dir), resamples, seed
    )


def advert_adjusted_effects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each message's effect, controlling for advert and day fixed effects."""
    advert = page_of(coalesce("job_ad_url", lit("")))
    return fit_two_way_fixed_effects(
        _load_experiment_units(spark, input_dir), advert, col("ts").cast("date")
    )


def continue_logit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a logistic regression of Continue clicks on treatment arm, referral and weekend indicators."""
    indicators = {
        f"arm_{arm}": col("treatment_group") == arm for arm in estimation.TREATED_ARMS
    } | {
        "referred": is_non_empty(col("post_url")),
        "weekend": weekday(col("ts").cast("date")) >= 5,
    }
    return estimation.fit_logistic_regression(
        _load_experiment_units(spark, input_dir), indicators
    )


def effects_by_requirements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the pooled treatment effect, segmented by the number of requirements in the advert.

    Adverts are joined to listings on the employer URL. If several match, the highest requirement count is used.
    """
    n_items = col("n_items")
    counts_by_employer_link = (
        current_listings(read_table(spark, input_dir, "listings"))
        .groupBy(col("job_url_direct").alias("footnote"))
        .agg(F.max(size(qualification_list(col("description")))).alias("n_items"))
    )
    posts = flatten_post_links(read_table(spark, input_dir, "posts"), "link")
    matched_posts = lookup(posts, counts_by_employer_link, "footnote", "inner")
    counts_by_advert = matched_posts.groupBy("link").agg(
        F.max(n_items).alias("n_items")
    )
    units = _load_experiment_units(spark, input_dir).withColumn(
        "link", page_of(col("job_ad_url"))
    )

    band = (
        when(n_items >= 6, "6+")
        .when(n_items >= 4, "4-5")
        .when(n_items >= 1, "1-3")
        .otherwise("unknown")
    )
    is_control = col("treatment_group") == estimation.CONTROL_ARM
    continued = col("continued").cast("int")
    return (
        lookup(units, counts_by_advert, "link")
        .groupBy(band.alias("band"))
        .agg(
            count_if(is_control).alias("n_control"),
            count_if(~is_control).alias("n_treated"),
            avg(when(is_control, continued)).alias("control_rate"),
            avg(when(~is_control, continued)).alias("treated_rate"),
        )
        .withColumn("effect", col("treated_rate") - col("control_rate"))
    )


def _load_experiment_units(spark: SparkSession, input_dir: str) -> DataFrame:
    return experiment_units(
        filter_valid_beacons(read_table(spark, input_dir, "exposure_beacons")),
        parse_clicks(read_table(spark, input_dir, "continue_events")),
        read_table(spark, input_dir, "assignments"),
    )
