import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, md5, spark_partition_id, struct, when

from advertmill.operators.current import current_pages
from advertmill.operators.keyed import (
    broadcast_if_small,
    get_earliest_by_key,
    find_hot_keys,
    get_latest_by_key,
    lookup,
    salted_lookup,
)
from advertmill.operators.search import cap_results
from advertmill.sources.tables import create_literal_table, read_table
from tests.helpers import get_physical_plan, collect_sorted_rows


@pytest.fixture
def cluster_like(spark):
    """Return a session with automatic broadcast joins disabled and an 8 KB skewed partition threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 24)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    return session


def test_deduplication_preserves_nulls_in_selected_row(spark):
    versions = [("a", 1, 9, "old"), ("a", 2, 1, "tie"), ("a", 2, 2, None)]
    df = create_literal_table(spark, versions, "k STRING, t INT, n INT, `v.x` STRING")
    assert collect_sorted_rows(
        get_latest_by_key(df, "k", ["t", "n"], seen=F.count("*"))
    ) == [("a", 2, 2, None, 3)]
    assert collect_sorted_rows(get_earliest_by_key(df, "k", ["t"])) == [
        ("a", 1, 9, "old")
    ]


def test_lookup_keeps_null_keys_and_joins_across_integer_widths(spark):
    df = create_literal_table(
        spark, [("x", 1), ("y", None), ("z", 3)], "name STRING, k BIGINT"
    )
    lookup_df = create_literal_table(
        spark, [(1, "one"), (None, "none")], "k INT, word STRING"
    )
    assert collect_sorted_rows(lookup(df, lookup_df, "k")) == [
        ("x", 1, "one"),
        ("y", None, None),
        ("z", 3, None),
    ]
    assert collect_sorted_rows(lookup(df, lookup_df, "k", "left_anti")) == [
        ("y", None),
        ("z", 3),
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_uses_skew_join_between_aggregations_on_join_key(cluster_like, how):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    value = md5(col("id").cast("string"))
    df = cluster_like.range(30_000, numPartitions=6).select(
        key.alias("k"), value.alias("v")
    )
    aggregated = (
        lookup(df, df.groupBy("k").count(), "k", how)
        .groupBy("k")
        .agg(F.max(struct("*")))
    )
    assert len(aggregated.collect()) == 20_001
    assert "skew=true" in get_physical_plan(aggregated)


def test_salting_distributes_hot_and_null_keys_without_aqe(cluster_like):
    cluster_like.conf.set("spark.sql.adaptive.enabled", False)
    key = when(col("id") % 3 == 0, "hot").when(
        col("id") % 3 == 1, col("id").cast("string")
    )
    df = cluster_like.range(9000).withColumn("k", key)
    lookup_df = df.groupBy("k").count()
    assert find_hot_keys(df, "k") == ["hot"]
    result = salted_lookup(df, lookup_df, "k", ["hot"], "id")
    assert (
        collect_sorted_rows(result)
        == collect_sorted_rows(salted_lookup(df, lookup_df, "k", [], "id"))
        == collect_sorted_rows(lookup(df, lookup_df, "k"))
    )
    assert (
        max(
            count
            for _, count in collect_sorted_rows(
                result.groupBy(spark_partition_id()).count()
            )
        )
        < 1000
    )


def test_broadcasts_only_tables_within_row_limit(cluster_like):
    def get_join_plan(n_rows):
        return get_physical_plan(
            cluster_like.range(50).join(
                broadcast_if_small(cluster_like.range(n_rows), 5), "id"
            )
        )

    assert "BroadcastHashJoin" in get_join_plan(5)
    assert "Broadcast" not in get_join_plan(6)


def test_unused_columns_are_pruned(spark, sample_dir):
    response_codes = current_pages(
        read_table(spark, sample_dir, "page_snapshots")
    ).select("url", "response_code")
    assert "html" not in get_physical_plan(response_codes)
    assert "partial_max_by" in get_physical_plan(response_codes)


def test_search_result_limit_applies_before_shuffle(spark, sample_dir):
    matches = read_table(spark, sample_dir, "listings").withColumn(
        "search_id", length("id")
    )
    assert "row_number(), 20, Partial" in get_physical_plan(cap_results(matches))
