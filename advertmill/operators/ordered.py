"""Skew-tolerant ranks, running totals, lag/lead values and as-of joins.

A window partitioned by key sends all rows of a key to one task. Here a hot key is first range-partitioned into
slices of about one partition each. Rows are assigned to slices using a few constant boundaries, so the window needs
no extra shuffle. Windows run within each slice, and one summary row per slice carries totals and last values across
the boundaries. The boundaries are sampled, but the results do not depend on where they fall.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal, NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    create_map,
    desc,
    explode,
    from_json,
    get,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from advertmill.sources.workspace import checkpoint, stage

_SLICE = "_slice"
_GROUP = "_group"
_CARRY_OVER = "_carried"
_SAMPLES_PER_SLICE = 40
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class Scan(NamedTuple):
    """A running aggregate over the rows preceding or following the current row in its group."""

    value: Column
    kind: Literal["sum", "max", "closest"]
    backward: bool


def sum_before(value: Column) -> Scan:
    """Sum `value` over the preceding rows, or 0 if there are none."""
    return Scan(value, "sum", backward=True)


def sum_after(value: Column) -> Scan:
    """Sum `value` over the following rows, or 0 if there are none."""
    return Scan(value, "sum", backward=False)


def max_before(value: Column) -> Scan:
    """Take the maximum `value` of the preceding rows, or null if there is none."""
    return Scan(value, "max", backward=True)


def last_before(value: Column) -> Scan:
    """Take the last non-null `value` of the preceding rows."""
    return Scan(value, "closest", backward=True)


def first_after(value: Column) -> Scan:
    """Take the first non-null `value` of the following rows."""
    return Scan(value, "closest", backward=False)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `key`, in ascending `order` within each group. Build one with `OrderedGroups.of`."""

    sliced: DataFrame
    key: str
    order: tuple[str, ...]
    cut_groups: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        order_by: Sequence[str],
        store: Callable[[DataFrame], DataFrame] = stage,
    ) -> Self:
        """Assign rows to slices. `df` is read several times, so `store` materializes it once, without a shuffle."""
        materialized = store(df)
        sort_key = struct(struct(key).alias(_GROUP), *order_by)
        boundaries, n_boundaries = _sample_hot_key_boundaries(materialized, sort_key)
        if not n_boundaries:
            return cls(
                materialized.withColumn(_SLICE, lit(0)), key, tuple(order_by), None
            )
        hot_keys = df.sparkSession.range(0, 1, numPartitions=1).select(
            explode(boundaries[_GROUP]).alias(_GROUP)
        )
        return cls(
            materialized.withColumn(
                _SLICE, _bisect_boundaries(sort_key, boundaries, n_boundaries)
            ),
            key,
            tuple(order_by),
            hot_keys,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self.sliced.drop(_SLICE)

    def where(self, condition: Column) -> Self:
        """Filter the rows, so that subsequent scans see only those matching `condition`."""
        return replace(self, sliced=self.sliced.where(condition))

    def scan(self, **scans: Scan) -> Self:
        """Add a column for each scan."""
        values = self.sliced.withColumns(
            {name: scan.value for name, scan in scans.items()}
        )
        # Leading with a hash lets the window's sort resolve most comparisons without comparing the keys.
        partition_by = [xxhash64(_SLICE, self.key), _SLICE, self.key]
        scanned = values.withColumns(
            _build_window_columns(scans, partition_by, self.order)
        )
        if self.cut_groups is None:
            return replace(self, sliced=scanned)

        # There are fewer hot keys than slices, and a slice overlaps at most two of them, so both broadcasts are
        # bounded by the number of shuffle partitions. Wrapping the key in a struct makes the joins null-safe.
        group_key = struct(self.key)
        hot_key_rows = values.withColumn(_GROUP, group_key).join(
            broadcast(self.cut_groups), _GROUP, "left_semi"
        )
        summaries = hot_key_rows.groupBy(_SLICE, _GROUP).agg(
            *_build_slice_aggregates(scans, self.order)
        )
        carry_over = summaries.withColumns(
            _build_window_columns(scans, [_GROUP], [_SLICE])
        ).select(_SLICE, _GROUP, struct(*scans).alias(_CARRY_OVER))
        joined = scanned.withColumn(_GROUP, group_key).join(
            broadcast(carry_over), [_SLICE, _GROUP], "left"
        )
        merged_columns = {
            name: _merge_scan_results(scan, col(name), col(_CARRY_OVER)[name])
            for name, scan in scans.items()
        }
        return replace(
            self, sliced=joined.withColumns(merged_columns).drop(_GROUP, _CARRY_OVER)
        )


def _sample_hot_key_boundaries(df: DataFrame, sort_key: Column) -> tuple[Column, int]:
    """Return a sorted constant array of the boundaries at which hot keys are split, and its length.

    There are fewer boundaries than shuffle partitions, evenly spaced in a sample of a few dozen rows per partition.
    A boundary is kept only if its group spans the preceding quarter step, so small groups are not split.
    """
    n_slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(n_slices * _SAMPLES_PER_SLICE / max(df.count(), 1), 1.0)
    sampled_keys = df.select(sort_key.alias("position")).sample(fraction, seed=0)
    sorted_sample = sampled_keys.agg(
        sort_array(collect_list("position")).alias("sample")
    )
    step = ceil(size("sample") / n_slices)

    def is_boundary(candidate: Column, index: Column) -> Column:
        preceding = get("sample", (index - ceil(step / 4)).cast("int"))
        return (index % step == 0) & (candidate[_GROUP] == preceding[_GROUP])

    # Serialize to JSON so that boundaries of any type become a single literal in the query plan.
    boundaries = F.filter("sample", is_boundary)
    boundaries_json, n_boundaries = sorted_sample.select(
        to_json(boundaries, _MICROSECOND_TIMESTAMP_OPTIONS), size(boundaries)
    ).first()
    return (
        sort_array(
            from_json(
                lit(boundaries_json),
                sorted_sample.schema["sample"].dataType,
                _MICROSECOND_TIMESTAMP_OPTIONS,
            )
        ),
        n_boundaries,
    )


def _bisect_boundaries(
    sort_key: Column, boundaries: Column, n_boundaries: int
) -> Column:
    """Count the sorted boundaries at or before `sort_key`, using binary search."""

    def advance(offset: Column, step: Column) -> Column:
        return when(
            get(boundaries, offset + step - 1) <= sort_key, offset + step
        ).otherwise(offset)

    return aggregate(
        lit([1 << power for power in reversed(range(n_boundaries.bit_length()))]),
        lit(0),
        advance,
    )


def _build_window_columns(
    scans: Mapping[str, Scan],
    partition_by: Sequence[Column | str],
    order_by: Sequence[str],
) -> dict[str, Column]:
    columns = {}
    for name, scan in scans.items():
        window = Window.partitionBy(*partition_by).orderBy(
            *map(asc if scan.backward else desc, order_by)
        )
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        if scan.kind == "sum":
            columns[name] = coalesce(F.sum(name).over(frame), lit(0))
        elif scan.kind == "max":
            columns[name] = F.max(name).over(frame)
        else:
            columns[name] = last(name, ignorenulls=True).over(frame)
    return columns


def _build_slice_aggregates(
    scans: Mapping[str, Scan], order_by: Sequence[str]
) -> list[Column]:
    columns = []
    for name, scan in scans.items():
        edge_value_by = max_by if scan.backward else min_by
        sort_key = when(col(name).isNotNull(), struct(*order_by))
        aggregates = {
            "sum": F.sum(name),
            "max": F.max(name),
            "closest": edge_value_by(name, sort_key),
        }
        columns.append(aggregates[scan.kind].alias(name))
    return columns


def _merge_scan_results(
    scan: Scan, within_slice: Column, from_other_slices: Column
) -> Column:
    if scan.kind == "sum":
        return within_slice + zeroifnull(from_other_slices)
    return (greatest if scan.kind == "max" else coalesce)(
        within_slice, from_other_slices
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Prepend a global row number `output_col`, ordered by `order_by`, without moving all rows to one partition."""
    ranked = OrderedGroups.of(df.withColumn("_all", lit(0)), "_all", order_by).scan(
        _place=sum_before(lit(1))
    )
    return ranked.rows.select((col("_place") + start).alias(output_col), *df.columns)


def assign_incremental_ids(
    df: DataFrame, order_by: Sequence[str], existing: DataFrame, id_col: str
) -> DataFrame:
    """Prepend a sequential `id_col`, ordered by `order_by` and continuing from the maximum id in `existing`.

    `order_by` must be a unique key of `df`. Only its columns are sorted, since the others may hold entire pages.
    """
    max_id = existing.agg(F.max(id_col)).first()[0] or 0
    ids = add_row_numbers(df.select(*order_by), order_by, id_col, start=max_id + 1)
    return df.join(ids, list(order_by)).select(id_col, *df.columns)


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    event_order: tuple[str, str],
    output_col: str,
    pick: Callable[[Column], Scan] = last_before,
) -> DataFrame:
    """Join each row to the latest event for its key at or before `time_col`, as the struct column `output_col`.

    `pick=first_after` selects the first event at or after that time instead. `pick=max_before` selects the event up
    to that time whose columns compare highest. `event_order` names the event time column and a numeric tiebreaker id.
    Null keys and times never match. Rows and events are unioned into one sequence instead of joined, so the cost is
    linear even when a key is skewed on both sides.
    """
    event_scan = pick(col("_event"))
    event_time_col, tiebreak_col = event_order
    # On equal timestamps, the event must sort on the side that the scan reads, so the match is inclusive.
    row_side, event_side = (1, 0) if event_scan.backward else (0, 1)
    left = df.select(
        key,
        col(time_col).alias("_time"),
        lit(row_side).alias("_side"),
        xxhash64(*df.columns).alias("_tiebreak"),
        struct(*df.drop(key).columns).alias("_row"),
    )
    right = events.where(col(key).isNotNull() & col(event_time_col).isNotNull()).select(
        key,
        col(event_time_col).alias("_time"),
        lit(event_side).alias("_side"),
        col(tiebreak_col).alias("_tiebreak"),
        struct(*events.drop(key).columns).alias("_event"),
    )
    timeline = left.unionByName(right, allowMissingColumns=True)
    scanned = (
        OrderedGroups.of(timeline, key, ["_time", "_side", "_tiebreak"])
        .scan(_event=event_scan)
        .rows
    )
    matched_event = when(col("_time").isNotNull(), col("_event"))
    return scanned.where(col("_side") == row_side).select(
        key, "_row.*", matched_event.alias(output_col)
    )


def count_events_in_intervals(
    intervals: DataFrame, events: DataFrame, key: str, event_order: tuple[str, str]
) -> DataFrame:
    """For each distinct interval, count the events with its key between `start` and `end`, inclusive.

    Adds the count, `n_events`, and the earliest event time, `first_event_at`. Interval endpoints are sorted together
    with the events, and the count is the number of events after the start marker minus those after the end marker.
    The cost is linear regardless of how much the intervals overlap.
    """
    event_time_col, event_id_col = event_order
    start_kind, event_kind, end_kind = range(3)
    endpoints = create_map(lit(start_kind), "start", lit(end_kind), "end")
    markers = intervals.select(
        key,
        explode(endpoints).alias("_kind", "_time"),
        xxhash64(*intervals.columns).alias("_tiebreak"),
        struct(*intervals.drop(key).columns).alias("_span"),
    )
    event_rows = events.select(
        key,
        lit(event_kind).alias("_kind"),
        col(event_time_col).alias("_time"),
        col(event_id_col).alias("_tiebreak"),
    )
    is_event = col("_kind") == event_kind
    n_events_after = col("_ahead")
    next_event_at = col("_upcoming")
    timeline = markers.unionByName(event_rows, allowMissingColumns=True)
    # Streams run this in every micro-batch. Spark cleans up checkpoints, whereas staged tables would accumulate.
    counted = OrderedGroups.of(
        timeline, key, ["_time", "_kind", "_tiebreak"], store=checkpoint
    ).scan(
        _ahead=sum_after(is_event.cast("long")),
        _upcoming=first_after(when(is_event, col("_time"))),
    )
    return (
        counted.rows.where(~is_event)
        .groupBy(key, "_span")
        .agg(
            F.sum(
                when(col("_kind") == start_kind, n_events_after).otherwise(
                    -n_events_after
                )
            ).alias("n_events"),
            F.min(when(next_event_at <= col("_span.end"), next_event_at)).alias(
                "first_event_at"
            ),
        )
        .select(key, "_span.*", "n_events", "first_event_at")
    )
