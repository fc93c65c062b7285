"""Calling an external service, such as a language model or the site's API, once per request.

Responses and errors are persisted before use, and a request with a stored result is skipped unless the caller asks
for a retry. Results are checkpointed in batches, so an interrupted run repeats at most the batch in progress. Spark
may also rerun a lost executor's task, so delivery is at-least-once, with rare duplicates.
"""

import math
import re
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    sha2,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from advertmill import settings
from advertmill.functions.times import timestamp_ntz_literal
from advertmill.operators.keyed import get_latest_by_key, lookup
from advertmill.operators.ordered import assign_incremental_ids, add_row_numbers
from advertmill.operators.responses import is_transient_error
from advertmill.sources.stores import LogTable
from advertmill.sources.workspace import list_paths, new_scratch_path, session_settings

# Request text -> reply.
Model = Callable[[str], str]
# (request key, target URL, body) -> (status code, response body).
Sender = Callable[[str, str, str], tuple[int, str]]
# URL -> (status code after redirects, final URL, response body).
Fetcher = Callable[[str], tuple[int, str, str]]

# `monotonically_increasing_id` stores the row number within a partition in its lower 33 bits.
_IDS_PER_TASK = 2**33
# Stop Spark from splitting or combining files, so each worker's file is read by one task without a shuffle.
_ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}


@dataclass(frozen=True)
class CallLimits:
    """Limits on concurrent calls, total calls started per second, and calls per checkpointed batch."""

    concurrency: int = settings.CONCURRENT_CALLS
    calls_per_second: float = math.inf
    calls_per_wave: int = settings.CALLS_PER_BATCH


@dataclass(frozen=True)
class CallLog:
    """The path where results are stored and the run time recorded with them. `called_at` never precedes `run_time`."""

    path: str
    run_time: datetime = settings.RUN_TIME

    @classmethod
    def of_run(cls, base_path: str, run_time: datetime) -> Self:
        """Create a log scoped to a single run, for calls whose results must not be reused across runs."""
        return cls(f"{base_path}/{run_time:%Y%m%dT%H%M%S%f}", run_time)


def request_key(request: Column) -> Column:
    """Return the key for a request: the SHA-256 hex digest of its text."""
    return sha2(request, 256)


def enrich(
    requests: DataFrame, model: Model, log: CallLog, limits: CallLimits
) -> DataFrame:
    """Call `model` once for each distinct, non-null text in the `request` column.

    Replies are cached to avoid paying twice, and failed requests are retried only by another run. Returns the latest
    result for every request in the log: request_key, called_at, and either a reply or an error.
    """

    def call_model(row: dict) -> dict:
        reply = model(row["request"])
        if reply is None:
            raise ValueError("no reply")
        return {"reply": str(reply)}

    keyed_requests = requests.select(
        request_key(col("request")).alias("request_key"), "request"
    )
    unique_requests = keyed_requests.where(col("request").isNotNull()).dropDuplicates(
        ["request_key"]
    )
    succeeded = col("error").isNull()
    is_current_run = col("run_time") == timestamp_ntz_literal(log.run_time)
    results = call_once(
        unique_requests,
        call_model,
        "reply STRING",
        log,
        limits,
        settled=succeeded | is_current_run,
    )
    flagged_results = results.withColumn("answered", succeeded)
    return get_latest_by_key(
        flagged_results, "request_key", ["answered", "called_at"]
    ).drop("answered", "run_time")


def new_replies(
    requests: DataFrame, entity_col: str, results: DataFrame, replies: DataFrame
) -> DataFrame:
    """Build rows to append to `replies` from the `results` of `enrich`: reply_id, `entity_col`, replied_at, reply.

    `entity_col` is the column of `requests` identifying what each request is about. Failed requests get a null reply.
    """
    request_keys = requests.select(
        entity_col, request_key(col("request")).alias("request_key")
    )
    joined = lookup(
        assign_incremental_ids(request_keys, [entity_col], replies, "reply_id"),
        results,
        "request_key",
    )
    return joined.select(
        "reply_id", entity_col, col("called_at").alias("replied_at"), "reply"
    )


def deliver(
    outbox: DataFrame,
    sender: Sender,
    log: CallLog,
    limits: CallLimits,
    retry: bool = False,
) -> DataFrame:
    """Send each row of an outbox. The sender can forward the request key to the site as an idempotency key.

    With `retry`, requests that have had only transient errors so far are resent. Returns all results in the log,
    one per attempt: request_key, called_at, and either response_code and response_body or an error.
    """

    def send(row: dict) -> dict:
        code, body = sender(row["request_key"], row["target"], row["body"])
        return {
            "response_code": int(code),
            "response_body": body if body is None else str(body),
        }

    requests = outbox.select("request_key", "target", "body")
    is_final = ~is_transient_error(col("response_code")) if retry else None
    return call_once(
        requests, send, "response_code INT, response_body STRING", log, limits, is_final
    ).drop("run_time")


def fetch(
    schedule: DataFrame, fetcher: Fetcher, log: CallLog, limits: CallLimits
) -> DataFrame:
    """Fetch each scheduled `url` once. URLs with the same `host` are fetched sequentially in `slot` order.

    Returns url, fetched_at, response_code, final_url (null unless redirected), html and fetch_error.
    """

    def fetch_url(row: dict) -> dict:
        code, *text_fields = fetcher(row["request_key"])
        final_url, html = (
            value if value is None else str(value) for value in text_fields
        )
        return {"response_code": int(code), "final_url": final_url, "html": html}

    requests = schedule.select(col("url").alias("request_key"), "host", "slot")
    response_ddl = "response_code INT, final_url STRING, html STRING"
    return (
        call_once(
            requests, fetch_url, response_ddl, log, limits, queue=("host", "slot")
        )
        .select(
            col("request_key").alias("url"),
            col("called_at").alias("fetched_at"),
            "response_code",
            nullif("final_url", "request_key").alias("final_url"),
            "html",
            col("error").alias("fetch_error"),
        )
        .join(schedule, "url", "left_semi")
    )


def call_once(
    requests: DataFrame,
    handler: Callable[[dict], dict],
    response_ddl: str,
    log: CallLog,
    limits: CallLimits,
    settled: Column | None = None,
    queue: tuple[str, ...] = ("request_key",),
) -> DataFrame:
    """Call `handler` for each row whose unique `request_key` has no result in the log, and return all logged results.

    `response_ddl` is the schema of the columns that `handler` returns. Exceptions are recorded in the row's `error`
    and do not fail the job. If `settled` is given, only results matching that condition prevent a retry.
    Requests with the same value in the first `queue` column run sequentially, ordered by the remaining columns.
    """
    schema = StructType.fromDDL(
        f"request_key STRING, run_time TIMESTAMP_NTZ, called_at TIMESTAMP_NTZ, {response_ddl}, error STRING"
    )
    spark = requests.sparkSession
    arrow_schema = to_arrow_schema(schema)
    run_time = log.run_time
    # Each worker is a task making one call at a time. One waiting for a core would waste its share of the rate limit.
    n_workers = min(limits.concurrency, _count_task_slots(spark))
    interval = n_workers / limits.calls_per_second

    def execute_request(row: dict) -> dict:
        now = datetime.now(UTC).replace(tzinfo=None)
        next_start = time.monotonic() + interval
        result = {
            "request_key": row["request_key"],
            "run_time": run_time,
            "called_at": max(now, run_time),
        }
        try:
            result |= handler(row)
        except Exception as exc:
            result["error"] = str(exc) or type(exc).__name__
        if (delay := next_start - time.monotonic()) > 0:
            time.sleep(delay)
        return result

    def process_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            yield pa.RecordBatch.from_pylist(
                [execute_request(row) for row in record_batch.to_pylist()], arrow_schema
            )

    results = LogTable(spark, log.path, schema)
    completed = results.read() if settled is None else results.read().where(settled)
    pending = requests.join(completed, "request_key", "left_anti")
    if queue == ("request_key",):
        batches = _stage_batches(
            _assign_unordered_batches(pending, n_workers, limits.calls_per_wave)
        )
    else:
        assigned_requests = _assign_ordered_batches(
            pending, queue, n_workers, limits.calls_per_wave
        )
        batches = (
            batch.sortWithinPartitions("turn")
            for batch in _stage_batches(assigned_requests)
        )
    with session_settings(spark, _ONE_TASK_PER_FILE):
        results.extend(batch.mapInArrow(process_partition, schema) for batch in batches)
    return results.read()


def _count_task_slots(spark: SparkSession) -> int:
    """Return how many tasks can run concurrently. With dynamic allocation, assume at least one per shuffle partition."""
    context = spark.sparkContext
    get_conf = context.getConf().get
    slots = max(context.defaultParallelism // int(get_conf("spark.task.cpus", "1")), 1)
    if get_conf("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return max(slots, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return slots


def _assign_unordered_batches(
    pending: DataFrame, n_workers: int, batch_size: int
) -> DataFrame:
    """Assign a batch (`wave`) and a worker (`lane`) to requests that can run in any order.

    A request can hold a whole page, so it is computed once and never shuffled: each partition is split into batches
    identified by their first row's id. Only a partition's last batch can be partial.
    """
    indexed = pending.coalesce(_count_task_slots(pending.sparkSession)).withColumn(
        "_id", monotonically_increasing_id()
    )
    batch_offset = col("_id") % _IDS_PER_TASK % batch_size
    # A request with a null key cannot be matched to a result. Filtering any earlier would compute every key twice.
    valid_requests = indexed.where(col("request_key").isNotNull())
    return valid_requests.withColumns(
        {"wave": col("_id") - batch_offset, "lane": batch_offset % n_workers}
    ).drop("_id")


def _assign_ordered_batches(
    pending: DataFrame, queue: tuple[str, ...], n_workers: int, batch_size: int
) -> DataFrame:
    """Assign each request a global sequence number (`turn`), a batch (`wave`) and its queue's worker (`lane`)."""
    partition_col, *order_cols = queue
    keys = pending.select(*order_cols, "request_key")
    numbered = pending.join(
        add_row_numbers(keys, keys.columns, "turn").drop(*order_cols), "request_key"
    )
    assignments = {
        "wave": floor(col("turn") / batch_size),
        "lane": pmod(F.hash(partition_col), lit(n_workers)),
    }
    return numbered.withColumns(assignments).repartition(*assignments)


def _stage_batches(requests: DataFrame) -> Iterator[DataFrame]:
    """Eagerly write the requests as one file per `wave` and `lane`, and return an iterator over the batches in order."""
    spark = requests.sparkSession
    staging_dir = new_scratch_path(spark)
    requests.write.option("maxRecordsPerFile", 0).parquet(
        staging_dir, partitionBy=["wave", "lane"], compression="zstd"
    )
    reader = spark.read.schema(requests.drop("wave", "lane").schema).option(
        "recursiveFileLookup", True
    )
    batch_ids = re.findall(
        r"/wave=(\d+)[,}]", list_paths(spark, f"{staging_dir}/wave=*")
    )
    return (
        reader.parquet(f"{staging_dir}/wave={batch_id}")
        for batch_id in sorted(batch_ids, key=int)
    )
