"""Materialize intermediate results in the cluster's shared folder so that they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may leave the setting out."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _get_local_folder(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _get_local_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="advertmill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/advertmill-{uuid4().hex}"


def list_paths(spark: SparkSession, pattern: str) -> str:
    """Return the paths matching a glob as a single string, `{a,b}`, to avoid one JVM call per path."""
    apache = spark._jvm.org.apache
    glob_path = apache.hadoop.fs.Path(pattern)
    statuses = glob_path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(
        glob_path
    )
    return apache.commons.lang3.ArrayUtils.toString(
        apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit even if an exception is raised."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared folder and truncate its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Like `checkpoint`, but materialize `rows` as a Parquet table.

    Downstream steps benefit from column pruning, and Spark plans their joins using the table's actual size. The
    upstream shuffle files are no longer needed once the table is written, so Spark cleans them up immediately.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    original_cleanup_setting = spark.conf.get(_RELEASE_SHUFFLES)
    spark.conf.set(_RELEASE_SHUFFLES, True)
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, original_cleanup_setting)
    return spark.read.schema(rows.schema).parquet(path)


def stage_in_buckets(rows: DataFrame, key: str) -> DataFrame:
    """Like `stage`, but bucket by `key`, one bucket per shuffle partition, so grouping by it needs no shuffle.

    Spark reads bucketing metadata only from the catalog, so the table is registered there until it has been loaded.
    It is an external table, so dropping it leaves the files in place.
    """
    spark = rows.sparkSession
    table_name = f"advertmill_{uuid4().hex}"
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = min(
        shuffle_partitions,
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    with session_settings(spark, {_RELEASE_SHUFFLES: "true"}):
        rows.write.bucketBy(n_buckets, key).saveAsTable(
            table_name, "parquet", path=new_scratch_path(spark), compression="zstd"
        )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
