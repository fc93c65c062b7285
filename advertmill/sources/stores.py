"""Output tables that tolerate interrupted writes and reruns.

A table is a folder of numbered parts, `table_part=<number>-<suffix>`. Each write creates a new part, which is
committed once Spark writes its `_SUCCESS` marker. An interrupted write therefore leaves the table unchanged, and
files are never overwritten or deleted. Tables assume a single writer, so each instance lists the folder once,
caches the result and then tracks only its own writes.

Within a part, rows may be partitioned by day or by a hash of their key, so that a batch reads only the partitions
its rows map to.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from advertmill.sources.workspace import list_paths, stage

_PART_COLUMN = "table_part"
_DAY_COLUMN = "table_day"
_BUCKET_COLUMN_PREFIX = "table_bucket_of_"
_MIN_BUCKETS = 16
_FULL_SNAPSHOT_SUFFIX = "-whole"
_REMOVED = "_removed"
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class _PartitionFolder(NamedTuple):
    """The folder that one write added to one partition."""

    number: int
    path: str


class _BaseTable:
    """Base class for tables. If `schema` is omitted, it comes from the last write or else the latest files."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        *,
        partition_by: str | None = None,
        file_format: str = "parquet",
        options: Mapping[str, object] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by
        self._format = file_format
        self._options = dict(options or {})

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._parts)

    def next_number(self) -> int:
        """Return the sequence number of the next write, starting at 1."""
        return max(self._parts, default=0) + 1

    @cached_property
    def _parts(self) -> dict[int, str]:
        """Folder names of committed parts by write number, from the latest full snapshot onward."""
        parts = sorted(
            re.findall(
                rf"/({_PART_COLUMN}=(\d+)-[\w-]+)/_SUCCESS",
                self._list(f"{_PART_COLUMN}=*/_SUCCESS"),
            )
        )
        start = max(
            (
                index
                for index, (name, _) in enumerate(parts)
                if name.endswith(_FULL_SNAPSHOT_SUFFIX)
            ),
            default=0,
        )
        return {int(number): name for name, number in parts[start:]}

    def _list(self, pattern: str) -> str:
        return list_paths(self.spark, f"{self.path}/{pattern}")

    def _write(self, df: DataFrame, number: int, suffix: str = "") -> None:
        parts = self._parts
        part_name = f"{_PART_COLUMN}={number:010d}-{uuid4().hex[:12]}{suffix}"
        writer = df.write.options(**self._options).option(_SUCCESS_MARKER_SETTING, True)
        writer.save(
            f"{self.path}/{part_name}", self._format, partitionBy=self.partition_by
        )
        parts[number] = part_name

    def _known_schema(self, latest_path: str | None) -> StructType:
        if self.schema is None:
            if latest_path is None:
                raise FileNotFoundError(f"no complete table at {self.path}")
            self.schema = (
                self.spark.read.options(**self._options)
                .load(latest_path, self._format)
                .schema
            )
        return self.schema

    def _load(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given folders, with a column identifying each row's part."""
        schema = StructType(list(schema)).add(_PART_COLUMN, "string")
        if not paths:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(1).select(*null_columns).limit(0)
        df = self.spark.read.options(**self._options, basePath=self.path).load(
            list(paths), self._format, schema
        )
        return df.select(*(f"`{name}`" for name in schema.names))


class SnapshotTable(_BaseTable):
    """A table in which each write is a full snapshot that supersedes the previous one."""

    def publish(self, df: DataFrame) -> DataFrame:
        """Write a new snapshot and read it back. `df` may be derived from the current snapshot."""
        self._write(df, self.next_number(), _FULL_SNAPSHOT_SUFFIX)
        self.schema = df.schema
        return self.read()

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        latest_path = (
            f"{self.path}/{self._parts[max(self._parts)]}" if self._parts else None
        )
        return self._load(
            [latest_path] if latest_path else [], self._known_schema(latest_path)
        ).drop(_PART_COLUMN)


class _IncrementalTable(_BaseTable):
    """A table written incrementally. `by_day` names a timestamp column whose date is the partition key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        *,
        by_day: str | None = None,
    ):
        super().__init__(spark, path, schema, partition_by=by_day and _DAY_COLUMN)
        self._partition = by_day and coalesce(
            col(by_day).cast("date").cast("string"), lit("none")
        )

    def exists(self) -> bool:
        """Return whether any committed write produced data files."""
        return bool(self._folders)

    @cached_property
    def _first_listing(self) -> str:
        return self._list_folders(f"{_PART_COLUMN}=*")

    @cached_property
    def _folders(self) -> dict[str, list[_PartitionFolder]]:
        """The committed folders of each partition, oldest first."""
        folders = defaultdict(list)
        for partition, folder in self._complete(self._first_listing):
            folders[partition].append(folder)
        return folders

    def _list_folders(self, part_pattern: str) -> str:
        return self._list(
            f"{part_pattern}/[a-z]*" if self.partition_by else part_pattern
        )

    def _complete(self, listing: str) -> list[tuple[str, _PartitionFolder]]:
        if self.partition_by and re.search(
            rf"/{_PART_COLUMN}=[\w-]+/(?!{self.partition_by}=)", listing
        ):
            raise ValueError(
                f"the table at {self.path} is not partitioned by {self.partition_by}"
            )
        matches = re.findall(
            rf"/(({_PART_COLUMN}=(\d+)-[\w-]+)(?:/\w+=([^,}}]+))?)", listing
        )
        return [
            (
                partition.removesuffix(_FULL_SNAPSHOT_SUFFIX),
                _PartitionFolder(int(number), f"{self.path}/{folder}"),
            )
            for folder, part_name, number, partition in sorted(matches)
            if self._parts.get(int(number)) == part_name
        ]

    def _partitions_of(self, df: DataFrame | None) -> list[str]:
        """Return the existing partitions (days or hash buckets) that `df` maps to, or all of them if it is None."""
        if df is None or not self.partition_by or not self._folders:
            return list(self._folders)
        partition_rows = df.select(self._partition).distinct().collect()
        return [
            partition for (partition,) in partition_rows if partition in self._folders
        ]

    def _row_schema(self) -> StructType:
        latest = max((folders[-1] for folders in self._folders.values()), default=None)
        return StructType(
            [
                field
                for field in self._known_schema(latest and latest.path)
                if field.name != _REMOVED
            ]
        )

    def _add(self, df: DataFrame, number: int, whole: Sequence[str] = ()) -> None:
        """Write a part. For the partitions listed in `whole`, it supersedes all earlier parts."""
        folders = self._folders
        if self.partition_by:
            partition = self._partition
            partition_value = when(
                partition.isin(*whole), concat(partition, lit(_FULL_SNAPSHOT_SUFFIX))
            ).otherwise(partition)
            # Rebalance to avoid small files while still splitting skewed partitions across tasks.
            df = df.withColumn(self.partition_by, partition_value).hint(
                "rebalance", self.partition_by
            )
        self._write(df, number)
        part_name = self._parts[number]
        for partition, folder in self._complete(
            self._list_folders(part_name) if self.partition_by else f"/{part_name}"
        ):
            folders[partition].append(folder)


class LogTable(_IncrementalTable):
    """An append-only table, such as an outbox."""

    def read(self, days_of: DataFrame | None = None) -> DataFrame:
        """Read the full log, or only the day partitions that the rows of `days_of` map to."""
        return self._rows(
            folder.path
            for day in self._partitions_of(days_of)
            for folder in self._folders[day]
        )

    def append(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Append `df` and read back the appended rows.

        The write is skipped if `number` is already committed, which makes batch replays idempotent.
        """
        self.schema, number = df.schema, (
            self.next_number() if number is None else number
        )
        if number not in self._parts:
            self._add(df, number)
        return self._rows([f"{self.path}/{self._parts[number]}"])

    def extend(self, batches: Iterable[DataFrame]) -> None:
        """Append batches in order, committing each before starting the next, without reading them back."""
        for df in batches:
            self.schema = df.schema
            self._add(df, self.next_number())

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Append the rows with new keys and return the full table. Keys must be unique within `df`."""
        self.schema = df.schema
        self._add(self.without_stored(df, keys), self.next_number())
        return self.read()

    def without_stored(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not yet in the table. Rows sharing a key must be in the same day partition."""
        if not self.exists():
            return df
        return df.join(
            self.read(days_of=df).select(*keys), list(keys), "left_anti"
        ).select(df["*"])

    def _rows(self, paths: Iterable[str]) -> DataFrame:
        return self._load(list(paths), self._row_schema()).drop(_PART_COLUMN)


class KeyedTable(_IncrementalTable):
    """A merge-on-read table. Writes store only changed rows, and reads return the latest version of each key.

    It is partitioned by the date of the key column `by_day` if given, and otherwise by a hash of the first key column.
    The bucket count is the first writing session's shuffle partition count, with a minimum of `_MIN_BUCKETS`. After
    `compact_every` writes, a partition is compacted on its next write, which bounds read amplification.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str | None = None,
        *,
        by_day: str | None = None,
        compact_every: int = 16,
    ):
        super().__init__(spark, path, schema, by_day=by_day)
        self.keys = list(keys)
        self.compact_every = compact_every
        if not by_day:
            self.partition_by = _BUCKET_COLUMN_PREFIX
            bucket_match = re.search(
                rf"/{_BUCKET_COLUMN_PREFIX}(\d+)=", self._first_listing
            )
            default_buckets = max(
                int(spark.conf.get("spark.sql.shuffle.partitions")), _MIN_BUCKETS
            )
            n_buckets = int(bucket_match[1]) if bucket_match else default_buckets
            self.partition_by += str(n_buckets)
            self._partition = pmod(
                xxhash64(col(keys[0]).cast("string")), lit(n_buckets)
            ).cast("string")

    def read(
        self, matching: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered by a semi join on the key columns in `matching`.

        With `before`, read the table as it was before that write number. A replayed batch must start from that state.
        """
        versions = self._versions(self._partitions_of(matching), before)
        if matching is not None:
            versions = versions.join(matching, matching.columns, "left_semi").select(
                versions["*"]
            )
        return self._newest(versions)

    def read_days(self, days_of: DataFrame, before: int | None = None) -> DataFrame:
        """Like `read`, but return all rows in the day partitions that the rows of `days_of` map to."""
        return self._newest(self._versions(self._partitions_of(days_of), before))

    def upsert(
        self, df: DataFrame, number: int | None = None, removed: DataFrame | None = None
    ) -> None:
        """Upsert the rows of `df`, and delete the keys in `removed` unless they also appear in `df`.

        The write is skipped if `number` is already committed, which makes batch replays idempotent.
        """
        self.schema, number = df.schema, (
            self.next_number() if number is None else number
        )
        if number in self._parts:
            return
        changes = df.withColumn(_REMOVED, lit(False))
        if removed is not None:
            tombstones = removed.select(*self.keys, lit(True).alias(_REMOVED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        to_compact = {
            partition
            for partition in self._folders
            if len(self._live(partition)) >= self.compact_every
        }
        if to_compact:
            changes = stage(changes)
            to_compact.intersection_update(self._partitions_of(changes))
            needs_compaction = self._partition.isin(*to_compact)
            incoming = changes.where(needs_compaction).withColumn(
                _PART_COLUMN, lit(f"{number:010d}")
            )
            compacted = self._newest(
                self._versions(to_compact).unionByName(incoming)
            ).withColumn(_REMOVED, lit(False))
            # Keep the tombstones so that a partition emptied by deletes still gets a folder.
            changes = changes.where(~needs_compaction | col(_REMOVED)).unionByName(
                compacted
            )
        self._add(changes, number, whole=list(to_compact))

    def _live(self, partition: str, before: int | None = None) -> list[str]:
        """Return a partition's folder paths, newest first, back to and including its latest compaction."""
        paths = []
        for number, path in reversed(self._folders[partition]):
            if before is None or number < before:
                paths.append(path)
                if path.endswith(_FULL_SNAPSHOT_SUFFIX):
                    break
        return paths

    def _versions(
        self, partitions: Iterable[str], before: int | None = None
    ) -> DataFrame:
        paths = [
            path for partition in partitions for path in self._live(partition, before)
        ]
        return self._load(paths, self._row_schema().add(_REMOVED, "boolean"))

    def _newest(self, versions: DataFrame) -> DataFrame:
        columns = [name for name in versions.columns if name != _PART_COLUMN]
        version_order = struct(_PART_COLUMN, ~col(_REMOVED))
        latest_values = (
            max_by(f"`{name}`", version_order).alias(name)
            for name in columns
            if name not in self.keys
        )
        current_df = (
            versions.groupBy(*self.keys).agg(*latest_values).where(~col(_REMOVED))
        )
        return current_df.select(*(f"`{name}`" for name in columns if name != _REMOVED))
