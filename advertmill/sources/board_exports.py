"""Read job board listing exports, which vary in file format and schema."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, struct, to_json, when
from pyspark.sql.types import StructType

from advertmill.sources.csv_exports import CSV_OPTIONS
from advertmill.sources.schemas import SCHEMAS
from advertmill.sources.stores import SnapshotTable

JSON_OPTIONS = {"timestampNTZFormat": CSV_OPTIONS["timestampNTZFormat"]}

_TEXT_OPTIONS = {"csv": CSV_OPTIONS, "json": JSON_OPTIONS}
_FILE_PATH_COLUMN = "_metadata.file_path"


@dataclass(frozen=True)
class BoardExport:
    """The path, file format (csv, json or parquet) and schema of one job board's export."""

    path: str
    file_format: str
    schema: StructType | str = SCHEMAS["listings"]


class CombinedFeed(NamedTuple):
    """The valid listings from all boards, and the malformed records (source_file, raw_record)."""

    listings: DataFrame
    unreadable: DataFrame


def union_boards(*feeds: DataFrame) -> DataFrame:
    """Union feeds by column name, filling missing columns with null and keeping duplicates."""
    return reduce(
        lambda acc, feed: acc.unionByName(feed, allowMissingColumns=True), feeds
    )


def combine_board_exports(
    spark: SparkSession, exports: Sequence[BoardExport], path: str
) -> CombinedFeed:
    """Read all exports in one pass and write them to `path`, with malformed records in a separate partition.

    A record is malformed if it cannot be parsed or is missing `id`, `site` or `scraped_at`.
    """
    records = union_boards(*(_read_export(spark, export) for export in exports))
    data_columns = records.drop("source_file", "raw_record").columns
    is_incomplete = (
        col("id").isNull() | col("site").isNull() | col("scraped_at").isNull()
    )
    raw_record = coalesce(
        "raw_record", when(is_incomplete, to_json(struct(*data_columns)))
    )
    classified_df = records.withColumn("raw_record", raw_record).withColumn(
        "record", when(col("raw_record").isNull(), "listing").otherwise("unreadable")
    )
    snapshot_df = SnapshotTable(spark, path, partition_by="record").publish(
        classified_df
    )
    return CombinedFeed(
        snapshot_df.where(col("record") == "listing").select(*data_columns),
        snapshot_df.where(col("record") == "unreadable").select(
            "source_file", "raw_record"
        ),
    )


def _read_export(spark: SparkSession, export: BoardExport) -> DataFrame:
    schema = (
        StructType.fromDDL(export.schema)
        if isinstance(export.schema, str)
        else export.schema
    )
    if export.file_format == "parquet":
        return _read_parquet(spark, export.path, schema)
    reader = spark.read.options(
        **_TEXT_OPTIONS[export.file_format], columnNameOfCorruptRecord="raw_record"
    )
    read_schema = StructType(list(schema)).add("raw_record", "string")
    return reader.load(export.path, export.file_format, read_schema).withColumn(
        "source_file", col(_FILE_PATH_COLUMN)
    )


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet files, reporting a file as corrupt if it yields no rows or fewer than its footer declares."""
    source_file = col(_FILE_PATH_COLUMN).alias("source_file")
    records = (
        spark.read.schema(schema)
        .option("ignoreCorruptFiles", True)
        .parquet(path)
        .select("*", source_file)
    )
    footer_counts = records.groupBy("source_file").count()
    # A plain count reads only the footers. Counting an expression over all columns forces every row to be decoded.
    decoded_counts = records.groupBy("source_file").agg(
        count(to_json(struct("*"))).alias("count")
    )
    all_files = spark.read.format("binaryFile").load(path).select(source_file)
    corrupt_files = all_files.join(
        footer_counts.intersect(decoded_counts), "source_file", "left_anti"
    )
    return union_boards(
        records,
        corrupt_files.withColumn("raw_record", lit("(the file is empty or damaged)")),
    )
