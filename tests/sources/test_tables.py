from advertmill.sources.tables import parallelize_scan
from tests.helpers import get_physical_plan, collect_sorted_rows


def test_parallelizes_single_split_without_shuffle_or_row_loss(spark, output_dir):
    spark.range(0, 300, numPartitions=1).selectExpr(
        "nullif(id % 100, 0) AS k"
    ).write.parquet(output_dir)
    df = spark.read.parquet(output_dir)
    parallelized_df = parallelize_scan(df, "k")
    assert collect_sorted_rows(parallelized_df) == collect_sorted_rows(df)
    assert (
        parallelized_df.rdd.getNumPartitions() == 4
        and "Exchange" not in get_physical_plan(parallelized_df)
    )


def test_scan_with_enough_partitions_is_unchanged(spark):
    df = spark.range(0, 300, numPartitions=3)
    assert parallelize_scan(df, "id") is df
