"""Reports on the scraped listing feed."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from advertmill.functions.text import is_blank
from advertmill.functions.urls import is_http_url
from advertmill.operators.current import current_listings
from advertmill.operators.duplicates import cluster_vacancies
from advertmill.operators.histories import build_listing_versions
from advertmill.operators.keyed import get_earliest_by_key
from advertmill.sources.stores import SnapshotTable
from advertmill.sources.tables import read_table
from advertmill.sources.workspace import new_scratch_path


def listing_feed_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count duplicate rows, new listings and data quality failures per board and scrape date."""
    listings = read_table(spark, input_dir, "listings").withColumn(
        "scrape_date", col("scraped_at").cast("date")
    )
    url = col("job_url_direct")
    date_posted = col("date_posted")
    blank_checks = (
        is_blank(col(name)) for name in ("title", "company", "location", "description")
    )
    quality_flags = {
        "n_no_link": url.isNull(),
        "n_bad_link": ~is_http_url(url),
        "n_incomplete": reduce(operator.or_, blank_checks),
        "n_bad_date": date_posted.isNull() | (date_posted > col("scrape_date")),
    }
    group_keys = ["site", "scrape_date"]
    scrape_counts = (
        listings.withColumns(quality_flags)
        .groupBy("id", "scraped_at", *group_keys, *quality_flags)
        .count()
    )
    daily_counts = scrape_counts.groupBy(*group_keys).agg(
        F.sum("count").alias("n_rows"),
        F.sum(col("count") - 1).alias("n_repeats"),
        *(count_if(name).alias(name) for name in quality_flags),
    )
    new_counts = (
        get_earliest_by_key(listings, "id", ["scraped_at"])
        .groupBy(*group_keys)
        .agg(count("*").alias("n_new"))
    )
    return (
        daily_counts.join(new_counts, group_keys, "left")
        .fillna({"n_new": 0})
        .select(*group_keys, "n_rows", "n_repeats", "n_new", *quality_flags)
    )


def listing_change_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each listing's version history to `listing_history` so that outdated posts can be refreshed."""
    history_table = SnapshotTable(
        spark, f"{output_dir or new_scratch_path(spark)}/listing_history"
    )
    return history_table.publish(
        build_listing_versions(read_table(spark, input_dir, "listings"))
    )


def vacancy_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster duplicate listings across boards and reposts so that each vacancy is published once."""
    return cluster_vacancies(current_listings(read_table(spark, input_dir, "listings")))
