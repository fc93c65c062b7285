"""Read the input tables. Each is a Parquet file or folder named `<table>.parquet` inside the input folder."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from advertmill.sources.schemas import SCHEMAS

_MAX_READERS_PER_SPLIT = 4


def read_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{input_dir}/{table}.parquet")


def read_table_with_extra_columns(
    spark: SparkSession, input_dir: str, table: str
) -> DataFrame:
    """Read a table with its declared schema, followed by any extra columns found in its files."""
    path = f"{input_dir}/{table}.parquet"
    declared_schema = StructType.fromDDL(SCHEMAS[table])
    merged_schema = spark.read.option("mergeSchema", True).parquet(path).schema
    extra_fields = [
        field
        for field in merged_schema
        if field.name.lower() not in declared_schema.names
    ]
    return spark.read.schema(StructType([*declared_schema, *extra_fields])).parquet(
        path
    )


def stream_table(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the files that land in a table's folder as a stream, oldest first."""
    # By default, Spark ignores files more than a week older than the newest it has seen. This value is
    # large enough to effectively disable that limit.
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", f"{2**62}ms")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob pattern so that the path can be either a single file or a folder.
    return reader.parquet(f"{input_dir}/{{{table}.parquet}}")


def is_small_scan(df: DataFrame) -> bool:
    """Return whether a scan has fewer input splits than there are cores."""
    return df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive text processing. Large scans are not shuffled."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if is_small_scan(df)
        else df
    )


def parallelize_scan(df: DataFrame, key: str) -> DataFrame:
    """Like `spread`, but without a shuffle: several tasks read each split and each keeps one hash shard of `key`.

    Every row belongs to exactly one shard. Use this when processing a row costs far more than reading it. A scan
    that already uses more than half of the cores is returned unchanged.
    """
    n_splits = max(df.select(key).rdd.getNumPartitions(), 1)
    n_readers = min(
        df.sparkSession.sparkContext.defaultParallelism // n_splits,
        _MAX_READERS_PER_SPLIT,
    )
    if n_readers < 2:
        return df
    shard = pmod(xxhash64(key), lit(n_readers))
    return reduce(
        DataFrame.union, (df.where(shard == shard_id) for shard_id in range(n_readers))
    )


def coalesce_to_cores(df: DataFrame) -> DataFrame:
    """Coalesce a scan to about one task per core, without a shuffle.

    In an aggregation, each task builds a partial sketch per key and a single task merges them, so the task count
    must not grow with the input size.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.coalesce(max(shuffle_partitions, spark.sparkContext.defaultParallelism))


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so that reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
