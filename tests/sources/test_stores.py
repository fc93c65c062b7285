from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql.functions import col, raise_error

from advertmill.sources import stores
from advertmill.sources.stores import KeyedTable, LogTable, SnapshotTable
from advertmill.sources.tables import create_literal_table
from advertmill.sources.workspace import get_shared_folder, stage
from tests.helpers import make_timestamp, collect_sorted_rows


def make_key_value_df(spark, **values):
    return create_literal_table(spark, values.items(), "k STRING, v INT")


def test_failed_write_preserves_previous_snapshot(spark, output_dir):
    SnapshotTable(spark, output_dir).publish(make_key_value_df(spark, a=1))
    failing_df = (
        make_key_value_df(spark, b=2)
        .repartition(1)
        .withColumn("v", raise_error("made to fail").cast("int"))
    )
    with pytest.raises(Exception, match="made to fail"):
        SnapshotTable(spark, output_dir).publish(failing_df)
    current_df = SnapshotTable(spark, output_dir).read()
    assert collect_sorted_rows(current_df) == [("a", 1)]
    assert collect_sorted_rows(
        SnapshotTable(spark, output_dir).publish(
            current_df.withColumn("v", col("v") + 1)
        )
    ) == [("a", 2)]


def test_uncommitted_files_are_ignored(spark, output_dir):
    log = LogTable(spark, output_dir)
    log.append(make_key_value_df(spark, a=1), number=1)
    next(Path(output_dir).glob("*/_SUCCESS")).unlink()
    log = LogTable(spark, output_dir)
    assert not log.exists()
    log.append(make_key_value_df(spark, a=1), number=1)
    assert collect_sorted_rows(log.read()) == [("a", 1)]


def test_log_table_skips_replayed_batches_and_existing_keys(spark, output_dir):
    log = LogTable(spark, output_dir)
    log.append(make_key_value_df(spark, a=1), number=1)
    assert collect_sorted_rows(log.append(make_key_value_df(spark, z=9), number=1)) == [
        ("a", 1)
    ]
    assert collect_sorted_rows(
        log.append_new(make_key_value_df(spark, a=5, b=2), ["k"])
    ) == [("a", 1), ("b", 2)]


def get_scanned_partitions(df):
    """Return the partition value of each of the DataFrame's input files."""
    return [
        Path(file).parent.name.partition("=")[2].removesuffix("-whole")
        for file in df.inputFiles()
    ]


def test_small_batch_prunes_day_partitions_and_buckets_after_many_writes(
    spark, output_dir
):
    def make_batch(*days):
        return create_literal_table(
            spark,
            [(f"key {day}", make_timestamp(days=day)) for day in days],
            "k STRING, t TIMESTAMP_NTZ",
        )

    log = LogTable(spark, f"{output_dir}/log", by_day="t")
    state = KeyedTable(spark, f"{output_dir}/state", ["k"])
    for day in range(50):
        log.append(make_batch(day))
        state.upsert(make_batch(-1, day))
    with mock.patch.object(
        stores._BaseTable, "_list", side_effect=AssertionError("listed again")
    ):
        new_df = log.without_stored(make_batch(0, 49, 50), ["k"])
        matched_df = state.read(matching=make_batch(-1).select("k"))
    assert collect_sorted_rows(new_df.select("k")) == [("key 50",)]
    assert sorted(get_scanned_partitions(new_df)) == ["2026-02-14", "2026-04-04"]
    assert collect_sorted_rows(matched_df) == [("key -1", make_timestamp(days=-1))]
    assert (
        len(set(get_scanned_partitions(matched_df))) == 1
        and len(get_scanned_partitions(matched_df)) <= state.compact_every
    )
    assert {
        partition_dir.name for partition_dir in Path(output_dir).glob("state/*/*-whole")
    } == {f"table_bucket_of_16={get_scanned_partitions(matched_df)[0]}-whole"}
    assert state.read().count() == 51


def test_table_preserves_buckets_across_sessions_and_rejects_partitioning_mismatch(
    spark, output_dir
):
    KeyedTable(spark, output_dir, ["k"]).upsert(make_key_value_df(spark, a=1, b=2, c=3))
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 37)
    assert (
        KeyedTable(other_session, output_dir, ["k"])
        .read(matching=make_key_value_df(other_session, a=0, c=0).select("k"))
        .count()
        == 2
    )
    with pytest.raises(ValueError, match="not partitioned by"):
        LogTable(spark, output_dir, by_day="t").read()


@pytest.mark.parametrize("compact_every", [2, 16])
def test_keyed_table_keeps_latest_row_per_key(spark, output_dir, compact_every):
    table = KeyedTable(spark, output_dir, ["k"], compact_every=compact_every)
    table.upsert(make_key_value_df(spark, a=1, b=1, c=1, d=1))
    table.upsert(
        make_key_value_df(spark, a=None), removed=make_key_value_df(spark, a=0, b=0)
    )
    table.upsert(make_key_value_df(spark, e=3), removed=make_key_value_df(spark, c=0))
    table.upsert(make_key_value_df(spark, e=9), number=3)
    reopened = KeyedTable(spark, output_dir, ["k"])
    assert collect_sorted_rows(reopened.read()) == [("a", None), ("d", 1), ("e", 3)]
    assert collect_sorted_rows(
        reopened.read(matching=make_key_value_df(spark, b=0, d=0).select("k"))
    ) == [("d", 1)]
    assert collect_sorted_rows(reopened.read(before=3)) == [
        ("a", None),
        ("c", 1),
        ("d", 1),
    ]
    reopened.upsert(
        make_key_value_df(spark, f=4), removed=make_key_value_df(spark, a=0, c=0, d=0)
    )
    assert collect_sorted_rows(reopened.read()) == [("e", 3), ("f", 4)]


def test_missing_table_reads_as_empty_only_with_explicit_schema(spark, output_dir):
    assert LogTable(spark, output_dir, "k STRING").read().collect() == []
    with pytest.raises(FileNotFoundError):
        LogTable(spark, output_dir).read()


def test_intermediate_tables_are_staged_in_checkpoint_dir(spark):
    files = stage(make_key_value_df(spark, a=1)).inputFiles()
    assert files
    assert all(
        file.startswith(spark.conf.get("spark.checkpoint.dir")) for file in files
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
