import random
from operator import itemgetter

import pytest
from pyspark.sql.functions import col, lit

from advertmill.operators.ordered import (
    OrderedGroups,
    as_of_join,
    count_events_in_intervals,
    first_after,
    last_before,
    max_before,
    sum_after,
    sum_before,
)
from advertmill.sources.tables import create_literal_table
from tests.helpers import (
    sort_rows,
    recording_plans,
    collect_sorted_rows,
    get_shuffled_columns,
)

KEYS = ["hot"] * 6 + ["a", "b", "z", None, None]


@pytest.fixture(params=[1, 11], ids=["one slice", "many slices"])
def session(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", request.param)
    return session


def test_scans_match_brute_force(session):
    rng = random.Random(3)
    # Use sparse values so they must propagate across slices that contain only nulls.
    rows = [
        (rng.choice(KEYS), t, t if rng.random() < 0.04 else None)
        for t in rng.sample(range(1000), 300)
    ]
    value = col("v")
    groups = OrderedGroups.of(
        create_literal_table(session, rows, "k STRING, t INT, v INT"), "k", ["t"]
    )
    scanned = groups.scan(
        a=sum_before(lit(1)),
        b=sum_after(value),
        c=last_before(value),
        d=first_after(value),
    )

    def compute_expected(key, t, v):
        group = [row for row in rows if row[0] == key]
        preceding = [r[2] for r in group if r[1] < t]
        following = [r[2] for r in group if r[1] > t and r[2] is not None]
        last_value = max((v for v in preceding if v is not None), default=None)
        return (
            key,
            t,
            v,
            len(preceding),
            sum(following),
            last_value,
            min(following, default=None),
        )

    assert collect_sorted_rows(scanned.rows) == sort_rows(
        compute_expected(*row) for row in rows
    )


def test_hot_key_is_split_across_slices(spark):
    df = spark.range(9000).select(lit("hot").alias("k"), "id")
    slice_sizes = (
        OrderedGroups.of(df, "k", ["id"]).sliced.groupBy("_slice").count().collect()
    )
    assert max(row["count"] for row in slice_sizes) < 4500


def test_small_groups_are_not_split(spark):
    df = spark.range(9000).select((col("id") % 3000).alias("k"), "id")
    groups = OrderedGroups.of(df, "k", ["id"])
    assert groups.cut_groups is None
    assert (
        groups.scan(n=sum_before(lit(1))).rows.where("n = id div 3000").count() == 9000
    )


@pytest.mark.parametrize(
    "order",
    [
        "timestamp_micros(id)",
        "cast(timestamp_micros(id) AS timestamp_ntz)",
        "unhex(lpad(hex(id), 4, '0'))",
        "if(id = 899, double('nan'), (id - 450) / 7d)",
        "struct(int(null) AS nothing, format_string('é %04d', id) AS label)",
    ],
)
def test_hot_null_key_is_split_for_any_sort_column_type(spark, order):
    df = spark.range(900).selectExpr(
        "struct(string(null) AS source) AS k", f"{order} AS t", "id"
    )
    groups = OrderedGroups.of(df, "k", ["t"]).scan(n=sum_before(lit(1)))
    result = groups.sliced.select("id", "n", "_slice").collect()
    assert sorted(row[:2] for row in result) == [(i, i) for i in range(900)]
    assert len({row["_slice"] for row in result}) == 3


def test_payload_is_shuffled_only_for_window(spark):
    session = spark.newSession()
    df = session.range(900).selectExpr(
        "least(id, 300) AS k", "id", "string(id) AS payload"
    )
    with recording_plans(session) as plans:
        OrderedGroups.of(df, "k", ["id"]).scan(n=sum_before(lit(1))).rows.collect()
    assert sum("payload" in get_shuffled_columns([plan]) for plan in plans) == 1


@pytest.mark.parametrize("pick", [last_before, first_after, max_before])
def test_as_of_join_matches_brute_force(session, pick):
    rng = random.Random(5)
    rows = [(rng.choice(KEYS), i, rng.choice([None, *range(30)])) for i in range(200)]
    events = [(rng.choice(KEYS[:-3] + [None]), rng.randrange(30), i) for i in range(40)]
    joined = as_of_join(
        create_literal_table(session, rows, "k STRING, row_id INT, t INT"),
        create_literal_table(
            session, events, "k STRING, time INT, event_id INT"
        ).select("k", "event_id", "time"),
        "k",
        "t",
        ("time", "event_id"),
        "event",
        pick,
    )
    is_forward = pick is first_after

    def compute_expected(key, row_id, t):
        if key is None or t is None:
            return row_id, None
        candidates = [
            event[1:]
            for event in events
            if event[0] == key and (event[1] >= t if is_forward else event[1] <= t)
        ]
        sort_key = itemgetter(1) if pick is max_before else None
        return (
            row_id,
            (min if is_forward else max)(
                candidates, key=sort_key, default=(None, None)
            )[1],
        )

    assert collect_sorted_rows(joined.select("row_id", "event.event_id")) == [
        compute_expected(*row) for row in rows
    ]


def test_counts_events_in_overlapping_intervals_with_inclusive_bounds(session):
    rng = random.Random(8)
    intervals = [
        (rng.choice(KEYS[:-2]), i, *sorted(rng.choices(range(30), k=2)))
        for i in range(100)
    ]
    events = [(rng.choice(KEYS[:-3]), rng.randrange(30), i) for i in range(100)]
    event_counts = count_events_in_intervals(
        create_literal_table(
            session, intervals, "k STRING, span_id INT, start INT, end INT"
        ),
        create_literal_table(session, events, "k STRING, time INT, event_id INT"),
        "k",
        ("time", "event_id"),
    )

    def compute_expected(key, span_id, start, end):
        event_times = [
            time
            for event_key, time, _ in events
            if event_key == key and start <= time <= end
        ]
        return (
            key,
            span_id,
            start,
            end,
            len(event_times),
            min(event_times, default=None),
        )

    assert collect_sorted_rows(event_counts) == sort_rows(
        compute_expected(*interval) for interval in intervals
    )
