"""Count each post's views by the last known state of its employer link at view time.

An advert here is a distinct pair of a page (`link`) and an employer link (`footnote`). A page normally has one
advert, and each view is as-of joined to the preceding link check. When many adverts share a page, that join would
duplicate every view per advert. Such adverts are counted per link state interval (up or down) instead,
provided they have fewer intervals than views. Both strategies are exact.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    struct,
    when,
    zeroifnull,
)

from advertmill.functions.times import timestamp_ntz_literal
from advertmill.operators.current import FETCH_ORDER
from advertmill.operators.expiry import select_link_checks
from advertmill.operators.exposures import get_advert_views, with_page_link
from advertmill.operators.histories import build_link_state_history
from advertmill.operators.keyed import find_hot_keys, lookup, salted_lookup
from advertmill.operators.ordered import as_of_join, count_events_in_intervals
from advertmill.sources.workspace import stage


def count_views_by_link_state(
    posts: DataFrame, visits: DataFrame, page_snapshots: DataFrame
) -> DataFrame:
    """Return post_id, n_views, n_live, n_dead and n_unknown for each flattened post that has views."""
    # A struct join key makes the comparison null-safe when the employer link is missing.
    posts = posts.withColumn("advert", struct("link", "footnote"))
    adverts = posts.select("link", "footnote").distinct()
    shared_pages = (
        adverts.groupBy("link").count().where(col("count") > 1).select("link")
    )
    if shared_pages.isEmpty():
        counts = _count_with_as_of_join(adverts, visits, page_snapshots)
    else:
        shared_views = stage(
            lookup(get_advert_views(visits), shared_pages, "link", "left_semi")
        )
        periods = stage(
            build_link_state_history(page_snapshots).withColumnRenamed(
                "url", "footnote"
            )
        )
        view_counts = shared_views.groupBy("link").agg(count("*").alias("n_views"))
        period_counts = periods.groupBy("footnote").agg(count("*").alias("n_periods"))
        advert_stats = lookup(
            lookup(adverts, view_counts, "link", "inner"), period_counts, "footnote"
        )
        high_traffic = stage(
            advert_stats.where(zeroifnull("n_periods") < col("n_views"))
        )
        remaining = adverts.exceptAll(high_traffic.select(*adverts.columns))
        counts = _count_with_as_of_join(remaining, visits, page_snapshots).union(
            _count_by_period(high_traffic, shared_views, periods)
        )

    n_unknown = col("n_views") - col("n_live") - col("n_dead")
    post_counts = lookup(posts, counts, "advert", "inner")
    return post_counts.select(
        "post_id", "n_views", "n_live", "n_dead", n_unknown.alias("n_unknown")
    )


def _count_with_as_of_join(
    adverts: DataFrame, visits: DataFrame, page_snapshots: DataFrame
) -> DataFrame:
    checks = select_link_checks(page_snapshots).where(col("response_code").isNotNull())
    hot_pages = find_hot_keys(with_page_link(visits), "link")
    views = salted_lookup(
        get_advert_views(visits), adverts, "link", hot_pages, "visit_id", "inner"
    ).drop("visit_id")
    response_code = col("check.response_code")
    return (
        as_of_join(views, checks, "footnote", "ts", FETCH_ORDER, "check")
        .groupBy(struct("link", "footnote").alias("advert"))
        .agg(
            count("*").alias("n_views"),
            count_if(response_code == 200).alias("n_live"),
            count_if(response_code != 200).alias("n_dead"),
        )
    )


def _count_by_period(
    adverts: DataFrame, views: DataFrame, periods: DataFrame
) -> DataFrame:
    inclusive_end = coalesce(
        col("valid_to") - expr("INTERVAL 1 MICROSECOND"),
        timestamp_ntz_literal(datetime.max),
    )
    intervals = adverts.join(periods, "footnote").select(
        "link",
        "footnote",
        "state",
        col("valid_from").alias("start"),
        inclusive_end.alias("end"),
    )
    counts = count_events_in_intervals(
        intervals.where(col("start") <= col("end")), views, "link", ("ts", "visit_id")
    )
    n_live, n_dead = (
        F.sum(when(col("state") == state, col("n_events")).otherwise(0))
        for state in ("up", "down")
    )
    return (
        counts.unionByName(adverts, allowMissingColumns=True)
        .groupBy(struct("link", "footnote").alias("advert"))
        .agg(
            F.max("n_views").alias("n_views"),
            n_live.alias("n_live"),
            n_dead.alias("n_dead"),
        )
    )
