"""Test streaming jobs with late and duplicate rows across micro-batches, restarts and batch replays."""

import inspect
import os
import re
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from advertmill.catalog import STREAMING_SOURCE_TABLES, get_streaming_jobs
from advertmill.sources.schemas import SCHEMAS
from advertmill.sources.stores import KeyedTable
from advertmill.sources.tables import read_table, stream_table
from tests.brute_force import arm
from tests.helpers import (
    make_timestamp,
    land,
    recording_plans,
    collect_sorted_rows,
    stopping_at_write,
)

TREATMENTS = [
    {"treatment_group": group, "message": f"note {group}"} for group in range(5)
]


class StreamingJobHarness:
    """Write input files for a streaming job and run it."""

    def __init__(self, spark, base_dir: Path, job_name: str):
        self.spark = spark
        self.job = get_streaming_jobs()[job_name]
        self.input = base_dir / "input"
        self.output = base_dir / "output"

    def land(self, **tables):
        for table, rows in tables.items():
            land(self.input, table, rows)

    def run(self, **options):
        input_dfs = [
            (
                stream_table(self.spark, str(self.input), table, files_per_batch=1)
                if table in STREAMING_SOURCE_TABLES[self.job]
                else read_table(self.spark, str(self.input), table)
            )
            for table in inspect.signature(self.job).parameters
            if table in SCHEMAS
        ]
        return self.job(*input_dfs, str(self.output), **options)

    def stop_at_write(self, write_number: int):
        with stopping_at_write(write_number), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            self.run()

    def forget_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash between the last write and the batch commit."""
        commits_dir = next(self.output.glob("*/checkpoint/commits"))
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            file.unlink()


def make_visit(visit_id, visitor_id, minutes=0, page_url=None, arrival=0):
    timestamps = {
        "ts": make_timestamp(minutes=minutes),
        "received_at": make_timestamp(days=1, minutes=arrival),
    }
    return {
        "visit_id": visit_id,
        "visitor_id": visitor_id,
        "page_url": page_url,
    } | timestamps


def beacon(beacon_id, minutes, survey_id="1000000000", group="1"):
    payload = {"survey_id": survey_id, "treatment_group": group}
    return {
        "beacon_id": beacon_id,
        "visitor_id": 1,
        "ts": make_timestamp(minutes=minutes),
    } | payload


def make_click(continue_id, minutes):
    return {
        "continue_id": continue_id,
        "ts": make_timestamp(minutes=minutes),
        "survey_id": "1000000000",
    }


def make_fetch(fetch_id, url, hours, response_code, html=None):
    return {
        "fetch_id": fetch_id,
        "url": url,
        "fetched_at": make_timestamp(hours=hours),
        "response_code": response_code,
        "html": html,
    }


def test_per_view_exposures(spark, tmp_path):
    stream = StreamingJobHarness(spark, tmp_path, "log_per_view_exposures")
    stream.land(
        treatments=TREATMENTS,
        visits=[make_visit(1, 1), make_visit(1, 1), make_visit(2, None)],
    )
    stream.run()
    stream.forget_last_commit()
    stream.land(visits=[make_visit(1, 1), make_visit(3, 1, minutes=-(10**6))])
    exposures_df = stream.run().select("visit_id", "treatment_group", "message")
    assert collect_sorted_rows(exposures_df) == [
        (visit_id, arm(visit_id), f"note {arm(visit_id)}") for visit_id in (1, 2, 3)
    ]


def test_processing_time_trigger_ingests_files_of_any_age_until_stopped(
    spark, tmp_path
):
    stream = StreamingJobHarness(spark, tmp_path, "log_per_view_exposures")
    stream.land(treatments=TREATMENTS, visits=[make_visit(1, 1)])
    land(tmp_path, "visits", [make_visit(2, 1)])
    old_file = tmp_path / "visits.parquet" / "0.parquet"
    os.utime(old_file, (0, 0))
    with ThreadPoolExecutor() as pool:
        future = pool.submit(stream.run, interval="100 milliseconds")
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            old_file.rename(stream.input / "visits.parquet" / "old.parquet")
            time.sleep(0.5)
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted_rows(future.result().select("visit_id")) == [(1,), (2,)]


def test_sticky_exposures_never_reassign_arms(spark, tmp_path):
    arm1_visit_id, arm2_visit_id, arm3_visit_id = (
        next(n for n in range(10, 99) if arm(n) == target_arm)
        for target_arm in (1, 2, 3)
    )
    stream = StreamingJobHarness(spark, tmp_path, "log_sticky_exposures")
    stream.land(
        treatments=TREATMENTS,
        assignments=[
            {"visitor_id": 1, "treatment_group": 9, "assigned_at": make_timestamp()}
        ],
        visits=[
            make_visit(1, 1),
            make_visit(arm2_visit_id, 2, minutes=1, arrival=2),
            make_visit(arm1_visit_id, 2, minutes=5, arrival=1),
        ],
    )
    stream.stop_at_write(3)
    stream.run()
    stream.forget_last_commit()
    stream.land(
        visits=[
            make_visit(1, 1),
            make_visit(2, None),
            make_visit(2, None),
            make_visit(arm3_visit_id, 2, minutes=-99, arrival=3),
        ]
    )
    assert collect_sorted_rows(
        stream.run().select("visit_id", "treatment_group", "message")
    ) == sorted(
        [
            (1, 9, None),
            (2, arm(2), f"note {arm(2)}"),
            *(
                (visit_id, 1, "note 1")
                for visit_id in (arm1_visit_id, arm2_visit_id, arm3_visit_id)
            ),
        ]
    )


def test_sticky_exposures_scan_assignments_once_per_batch(spark, tmp_path):
    stream = StreamingJobHarness(spark, tmp_path, "log_sticky_exposures")
    stream.land(
        treatments=TREATMENTS,
        assignments=[
            {"visitor_id": 1, "treatment_group": 9, "assigned_at": make_timestamp()}
        ],
        visits=[make_visit(1, 1), make_visit(2, 2)],
    )
    stream.run()
    stream.land(visits=[make_visit(3, 1), make_visit(4, 3)])
    with recording_plans(spark) as plans:
        stream.run()
    plan_text = "\n".join(plans)
    # The micro-batch is scanned four times: for first views, day partitions, hot visitor keys and the log write.
    assert (
        len(re.findall(r"\) Scan ExistingRDD.*\nOutput.*\[visit_id#", plan_text)) == 4
    )
    assert len(re.findall(r"\) Scan parquet.*\nOutput.*_removed#", plan_text)) == 1


def test_sticky_exposures_handle_null_arms_null_visitors_and_empty_batch(
    spark, tmp_path
):
    arm1_visit_id, arm2_visit_id = (
        next(n for n in range(10, 99) if arm(n) == target_arm) for target_arm in (1, 2)
    )
    stream = StreamingJobHarness(spark, tmp_path, "log_sticky_exposures")
    existing_assignments = [(1, None), (2, 4), (2, 4), (None, 3)]
    stream.land(
        treatments=TREATMENTS,
        assignments=[
            {
                "visitor_id": visitor_id,
                "treatment_group": group,
                "assigned_at": make_timestamp(),
            }
            for visitor_id, group in existing_assignments
        ],
        visits=[make_visit(1, None)],
    )
    stream.land(visits=[])
    stream.land(
        visits=[
            make_visit(arm1_visit_id, 1),
            make_visit(arm2_visit_id, 1, arrival=1),
            make_visit(2, 2),
            make_visit(2, 2),
            make_visit(3, 3),
        ]
    )
    exposures_df = stream.run().select("visit_id", "treatment_group")
    assert collect_sorted_rows(exposures_df) == sorted(
        [(1, arm(1)), (2, 4), (3, arm(3)), (arm1_visit_id, 1), (arm2_visit_id, 2)]
    )
    assignments_df = KeyedTable(
        spark, f"{stream.output}/live_sticky/assignments", ["visitor_id"]
    ).read()
    assert collect_sorted_rows(assignments_df) == [
        (None, 3, make_timestamp()),
        (1, None, make_timestamp()),
        (2, 4, make_timestamp()),
        (3, arm(3), make_timestamp()),
    ]


def test_arm_counts(spark, tmp_path):
    stream = StreamingJobHarness(spark, tmp_path, "count_arms")
    stream.land(
        exposure_beacons=[beacon(1, 0), beacon(2, 6000), beacon(3, 59, group=None)]
    )
    stream.stop_at_write(2)
    stream.run()
    stream.forget_last_commit()
    stream.land(exposure_beacons=[beacon(2, 6000), beacon(4, 59)])
    assert collect_sorted_rows(stream.run()) == [
        (make_timestamp(), "1", 2),
        (make_timestamp(), "invalid", 1),
        (make_timestamp(hours=100), "1", 1),
    ]


def test_clicks_join_to_beacons_regardless_of_arrival_order(spark, tmp_path):
    stream = StreamingJobHarness(spark, tmp_path, "match_presses")
    stream.land(
        exposure_beacons=[
            beacon(1, 0),
            beacon(2, 0, survey_id="2000000000"),
            beacon(3, 0, group="7"),
        ],
        continue_events=[
            make_click(1, 0),
            make_click(2, 560),
            make_click(3, 561),
            make_click(4, 499),
        ],
    )
    stream.stop_at_write(2)
    stream.land(exposure_beacons=[beacon(4, 500), beacon(4, 500)])
    stream.run()
    stream.forget_last_commit()
    stream.land(continue_events=[make_click(5, 60), make_click(5, 60)])
    assert collect_sorted_rows(
        stream.run().select("beacon_id", "n_presses", "first_press_at")
    ) == [
        (1, 2, make_timestamp()),
        (2, 0, None),
        (4, 1, make_timestamp(minutes=560)),
    ]


def test_late_fetch_is_merged_into_link_history_by_event_time(spark, tmp_path):
    stream = StreamingJobHarness(spark, tmp_path, "monitor_links")
    failures = [make_fetch(hour, "a", hour, 404) for hour in (1, 3, 4)]
    stream.land(
        page_snapshots=[
            *failures,
            make_fetch(10, "b", 5, 200),
            make_fetch(11, "c", 0, None),
        ]
    )
    stream.stop_at_write(2)
    assert collect_sorted_rows(stream.run().select("url", "confirmed_dead")) == [
        ("a", True),
        ("b", False),
    ]
    stream.forget_last_commit()
    stream.land(
        page_snapshots=[
            make_fetch(2, "a", 2, 200),
            failures[2],
            make_fetch(9, "b", 5, 500),
            make_fetch(12, "b", 9, None),
        ]
    )
    assert collect_sorted_rows(stream.run()) == [
        ("a", 404, make_timestamp(hours=4), 2, make_timestamp(hours=3), False),
        ("b", 200, make_timestamp(hours=5), 0, None, False),
    ]


def test_link_classification_uses_latest_fetch_per_rule_set(spark, tmp_path):
    def classify_links(**rules):
        return collect_sorted_rows(
            stream.run(**rules).select("url", "fetch_id", "qualifications", "score")
        )

    stream = StreamingJobHarness(spark, tmp_path, "judge_fetches")
    stream.land(
        page_snapshots=[
            make_fetch(1, "a", 5, 200, "Qualifications"),
            make_fetch(2, "b", 5, 200, "Qualifications"),
        ]
    )
    stream.stop_at_write(1)
    assert classify_links() == [("a", 1, 1, 0.0), ("b", 2, 1, 0.0)]
    stream.forget_last_commit()
    stream.land(
        page_snapshots=[
            make_fetch(3, "a", 4, 404),
            make_fetch(4, "b", 5, 200, "Expired"),
            make_fetch(5, "c", 0, None),
        ]
    )
    assert classify_links() == [("a", 1, 1, 0.0), ("b", 4, 0, 0.4), ("c", 5, 0, None)]
    assert classify_links(keywords=["expired"]) == [
        ("a", 1, 0, 0.0),
        ("b", 4, 1, 0.4),
        ("c", 5, 0, None),
    ]


def test_listing_is_queued_when_it_first_qualifies(spark, tmp_path):
    def make_listing(listing_id, day, link):
        return {
            "id": listing_id,
            "site": "indeed",
            "scraped_at": make_timestamp(days=day),
            "job_url_direct": link,
        }

    stream = StreamingJobHarness(spark, tmp_path, "queue_qualified_listings")
    stream.land(
        page_snapshots=[
            make_fetch(1, "good", 0, 200, "Qualifications"),
            make_fetch(2, "plain", 0, 200, "Welcome"),
        ],
        listings=[
            make_listing("a", 1, "good"),
            make_listing("a", 0, "good"),
            make_listing("b", 0, "plain"),
        ],
    )
    stream.run()
    stream.forget_last_commit()
    stream.land(
        listings=[
            make_listing("a", 2, "good"),
            make_listing("a", 3, None),
            make_listing("b", 2, "good"),
        ]
    )
    assert collect_sorted_rows(stream.run().select("id", "scraped_at")) == [
        ("a", make_timestamp()),
        ("b", make_timestamp(days=2)),
    ]


def test_late_views_extend_and_merge_sessions(spark, tmp_path):
    stream = StreamingJobHarness(spark, tmp_path, "track_sessions")
    single_visitor_visits = [
        make_visit(1, 1, 0, "a"),
        make_visit(2, 1, 60, "a?x"),
        make_visit(3, 1, 85),
        make_visit(4, 1, 116, "a"),
    ]
    stream.land(visits=[*single_visitor_visits, make_visit(5, 2, 10)])
    stream.stop_at_write(2)
    assert stream.run().count() == 4
    stream.forget_last_commit()
    stream.land(
        visits=[
            make_visit(6, 1, 30, "b"),
            make_visit(7, 2, 0),
            make_visit(5, 2, 10),
            make_visit(8, None),
        ]
    )
    assert collect_sorted_rows(stream.run()) == [
        (1, make_timestamp(), make_timestamp(minutes=85), 4, 2, 1),
        (1, make_timestamp(minutes=116), make_timestamp(minutes=116), 1, 1, 0),
        (2, make_timestamp(), make_timestamp(minutes=10), 2, 0, 0),
    ]


def test_late_view_merges_into_multi_day_session(spark, tmp_path):
    stream = StreamingJobHarness(spark, tmp_path, "track_sessions")
    stream.land(
        visits=[make_visit(visit_id, 1, 30 * visit_id, "a") for visit_id in range(200)]
    )
    stream.land(visits=[make_visit(900, 1, -30, "b"), make_visit(901, 1, -61, "b")])
    stream.stop_at_write(8)
    assert collect_sorted_rows(stream.run()) == [
        (1, make_timestamp(minutes=-61), make_timestamp(minutes=-61), 1, 1, 0),
        (1, make_timestamp(minutes=-30), make_timestamp(minutes=30 * 199), 201, 2, 199),
    ]
