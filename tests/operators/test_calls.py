import time
from collections import Counter
from itertools import pairwise
from pathlib import Path
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from advertmill.operators.calls import CallLog, CallLimits, deliver, enrich, fetch
from advertmill.sources.stores import LogTable
from advertmill.sources.tables import create_literal_table
from advertmill.sources.workspace import session_settings
from tests.helpers import (
    Stopped,
    make_timestamp,
    collect_sorted_rows,
    stopping_at_write,
)


@pytest.fixture
def log(output_dir):
    return CallLog(output_dir)


def make_recording_model(calls_path: Path):
    def model(request):
        with calls_path.open("a") as calls_file:
            calls_file.write(f"{request}\n")
        if request == "bad":
            raise RuntimeError("refused")
        return None if request == "mute" else request.upper()

    return model


def make_requests(spark, *texts):
    return create_literal_table(spark, zip(texts), "request STRING")


def test_enrich_deduplicates_requests_and_returns_errors_as_rows(spark, tmp_path, log):
    calls_path = tmp_path / "calls"
    enrich(
        make_requests(spark, "a", "a", "bad", "mute", None),
        make_recording_model(calls_path),
        log,
        CallLimits(2),
    )
    results = enrich(
        make_requests(spark, "a", "bad", "b"),
        make_recording_model(calls_path),
        log,
        CallLimits(2),
    )
    failures = [(None, "no reply"), (None, "refused")]
    replies = [("A", None), ("B", None)]
    assert collect_sorted_rows(results.select("reply", "error")) == failures + replies
    assert sorted(calls_path.read_text().split()) == ["a", "b", "bad", "mute"]


def test_interrupted_run_resumes_after_last_committed_batch(spark, tmp_path, log):
    calls_path = tmp_path / "calls"
    args = (make_requests(spark, *"abcdef"), make_recording_model(calls_path), log)
    with stopping_at_write(2), pytest.raises(Stopped):
        enrich(*args, CallLimits(concurrency=1, calls_per_wave=2))
    assert len(calls_path.read_text().split()) <= 2
    assert enrich(*args, CallLimits(concurrency=3)).count() == 6
    assert sorted(calls_path.read_text().split()) == list("abcdef")


def test_enrich_respects_concurrency_limit(spark, log):
    def model(request):
        start = time.time()
        time.sleep(0.05)
        return f"{start} {time.time()}"

    replies = enrich(
        make_requests(spark, *map(str, range(24))).repartition(8),
        model,
        log,
        CallLimits(2),
    ).collect()
    intervals = [tuple(map(float, row.reply.split())) for row in replies]
    assert (
        max(sum(start <= ts < end for start, end in intervals) for ts, _ in intervals)
        <= 2
    )


def test_deliver_is_rate_limited_and_logs_every_request(spark, log):
    def sender(request_key, target, body):
        if target == "down":
            raise TimeoutError
        return 200, f"{request_key} {body}"

    rows = [("1", "up", "x"), ("2", "down", "y"), ("3", "up", "z")]
    outbox = create_literal_table(
        spark, rows, "request_key STRING, target STRING, body STRING"
    ).coalesce(1)
    receipts = deliver(
        outbox, sender, log, CallLimits(concurrency=1, calls_per_second=10)
    )
    assert collect_sorted_rows(receipts.drop("called_at")) == [
        ("1", 200, "1 x", None),
        ("2", None, None, "TimeoutError"),
        ("3", 200, "3 z", None),
    ]
    call_times = sorted(row.called_at for row in receipts.collect())
    assert all(
        (later - earlier).total_seconds() >= 0.1
        for earlier, later in pairwise(call_times)
    )


def measure_start_offsets(spark, log, n_requests, sender, limits):
    rows = [(str(i), "site", "") for i in range(n_requests)]
    outbox = create_literal_table(
        spark, rows, "request_key STRING, target STRING, body STRING"
    ).coalesce(1)
    call_times = sorted(
        row.called_at for row in deliver(outbox, sender, log, limits).collect()
    )
    return [(ts - call_times[0]).total_seconds() for ts in call_times]


def test_call_duration_counts_toward_rate_limit_interval(spark, log):
    def sender(request_key, target, body):
        time.sleep(0.2)
        return 200, "ok"

    starts = measure_start_offsets(
        spark, log, 5, sender, CallLimits(concurrency=1, calls_per_second=4)
    )
    assert 0.249 < min(later - earlier for earlier, later in pairwise(starts)) < 0.4


def test_sustains_throughput_within_rate_limit_when_concurrency_exceeds_cores(
    spark, log
):
    cores = spark.sparkContext.defaultParallelism
    starts = measure_start_offsets(
        spark,
        log,
        80,
        lambda *_: (200, "ok"),
        CallLimits(concurrency=8 * cores, calls_per_second=40),
    )
    assert len(starts) == 80 and starts[-1] < 8
    assert (
        max(sum(start <= other < start + 1 for other in starts) for start in starts)
        <= 40 + cores
    )


def test_retry_resends_only_transient_failures(spark, log):
    rows = [(code, "site", "") for code in ("201", "400", "503")]
    outbox = create_literal_table(
        spark, rows, "request_key STRING, target STRING, body STRING"
    )
    deliver(
        outbox, lambda request_key, *_: (int(request_key), "first"), log, CallLimits()
    )
    receipts = deliver(
        outbox, lambda *_: (201, "second"), log, CallLimits(), retry=True
    )
    assert collect_sorted_rows(
        receipts.where("response_body = 'second'").select("request_key")
    ) == [("503",)]


def test_deliver_skips_null_request_keys(spark, log):
    rows = [("1", "site", ""), (None, "site", "")]
    outbox = create_literal_table(
        spark, rows, "request_key STRING, target STRING, body STRING"
    )
    assert collect_sorted_rows(
        deliver(outbox, lambda *_: (200, "ok"), log, CallLimits()).select("request_key")
    ) == [("1",)]


def test_new_run_retries_failures_and_reuses_successful_replies(spark, log):
    enrich(make_requests(spark, "a", "b"), {"a": "first"}.get, log, CallLimits(1))
    results = enrich(
        make_requests(spark, "a", "b"),
        lambda _: "second",
        CallLog(log.path, make_timestamp(days=9999)),
        CallLimits(1),
    )
    assert collect_sorted_rows(results.select("reply")) == [("first",), ("second",)]
    assert max(row.called_at for row in results.collect()) == make_timestamp(days=9999)


def test_log_partitions_are_not_listed_per_batch(spark, log):
    with mock.patch.object(
        LogTable, "_list", autospec=True, side_effect=LogTable._list
    ) as mock_list:
        enrich(
            make_requests(spark, *"abcde"),
            str.upper,
            log,
            CallLimits(1, calls_per_wave=1),
        )
    assert len(list(Path(log.path).iterdir())) == 5
    assert sum("table_part=*" in call.args[1] for call in mock_list.call_args_list) == 2


def test_each_additional_batch_runs_one_spark_job(spark, tmp_path):
    def count_jobs(n_batches):
        log_dir = str(tmp_path / str(n_batches))
        sc = spark.sparkContext
        sc.setLocalProperty("spark.jobGroup.id", log_dir)
        try:
            enrich(
                make_requests(spark, *map(str, range(n_batches))),
                str.upper,
                CallLog(log_dir),
                CallLimits(2, calls_per_wave=1),
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(log_dir))

    assert count_jobs(6) - count_jobs(3) == 3


def test_enrich_evaluates_input_once(spark, log):
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(batch.num_rows)
            yield batch

    requests = make_requests(spark, *"abcde").mapInArrow(count_rows, "request STRING")
    assert enrich(requests, str.upper, log, CallLimits(2)).count() == 5
    assert rows_evaluated.value == 5


@pytest.mark.parametrize("split_size", ["200b", "1g"])
def test_batch_is_balanced_across_tasks_regardless_of_split_size(
    spark, log, split_size
):
    def sender(request_key, target, body):
        return 200, TaskContext.get().taskAttemptId()

    id_str = col("id").cast("string")
    outbox = spark.range(0, 30, numPartitions=1).withColumns(
        dict.fromkeys(["request_key", "target", "body"], id_str)
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": split_size,
        "spark.sql.files.openCostInBytes": "0",
    }
    with session_settings(spark, settings):
        with stopping_at_write(2), pytest.raises(Stopped):
            deliver(outbox, sender, log, CallLimits(3, calls_per_wave=12))
        assert {name: spark.conf.get(name) for name in settings} == settings
    calls_per_task = Counter(
        row.response_body for row in LogTable(spark, log.path).read().collect()
    )
    assert list(calls_per_task.values()) == [4, 4, 4]


def test_fetch_is_sequential_per_host_in_slot_order(spark, log):
    def fetcher(url):
        start = time.time()
        time.sleep(0.02)
        return 200, url, f"{start} {time.time()}"

    rows = [
        (f"{host}/{9 - slot}", host, slot) for host in "abc" for slot in range(1, 7)
    ]
    schedule = create_literal_table(
        spark, rows, "url STRING, host STRING, slot INT"
    ).repartition(4)
    times_by_url = {
        row.url: row.html.split()
        for row in fetch(
            schedule, fetcher, log, CallLimits(4, calls_per_wave=10)
        ).collect()
    }
    for host in "abc":
        timestamps = [
            float(ts)
            for url, url_host, _ in rows
            if url_host == host
            for ts in times_by_url[url]
        ]
        assert timestamps == sorted(timestamps)
