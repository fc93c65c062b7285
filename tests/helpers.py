"""Helpers for building test tables and comparing results."""

import inspect
import json
import math
import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import cache
from itertools import count
from pathlib import Path
from unittest import mock
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from advertmill.sources import stores
from advertmill.sources.schemas import SCHEMAS
from advertmill.sources.tables import create_literal_table


def make_timestamp(**offset: float) -> datetime:
    """Return a timestamp offset from a fixed midnight shortly before the default run time."""
    return datetime(2026, 2, 14) + timedelta(**offset)


@cache
def arrow_schema(table: str) -> pa.Schema:
    columns = (
        SCHEMAS[table].replace("_NTZ", "").translate(str.maketrans("<>", "()", ":"))
    )
    return (
        duckdb.connect()
        .execute(f"CREATE TABLE t ({columns})")
        .sql("FROM t")
        .to_arrow_table()
        .schema
    )


def land(input_dir: Path, table: str, rows: Iterable[dict]) -> None:
    """Append a Parquet file to a table, with a later mtime than its existing files. Omitted columns are null."""
    table_dir = input_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    file_path = table_dir / f"{file_index}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema(table)), file_path)
    os.utime(file_path, (make_timestamp().timestamp() + file_index,) * 2)


def write_tables(input_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to `input_dir`. Omitted tables are written empty."""
    for table in SCHEMAS:
        land(input_dir, table, tables.get(table, []))
    return str(input_dir)


def run_sql(input_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in `input_dir`."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(input_dir, f"{table}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first."""

    def sort_key(value: object) -> tuple:
        return value is not None, (
            repr(value) if isinstance(value, dict | list) else value
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def assert_matches_sql(result: DataFrame, input_dir: str | Path, sql: str) -> int:
    """Assert that the schema and rows match the SQL result, within a float tolerance, and return the row count."""
    found = result.toArrow()
    expected = run_sql(input_dir, sql)
    assert found.schema.names == expected.schema.names, (
        found.schema.names,
        expected.schema.names,
    )
    assert found.schema.types == expected.schema.types, (
        found.schema.types,
        expected.schema.types,
    )
    assert found.num_rows == expected.num_rows, (found.num_rows, expected.num_rows)
    for found_row, expected_row in zip(
        collect_sorted_rows(found), collect_sorted_rows(expected), strict=True
    ):
        assert all(map(_is_close, found_row, expected_row)), (found_row, expected_row)
    return found.num_rows


def _is_close(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected


def evaluate_column_function(
    spark: SparkSession, function: Callable[..., Column], inputs: Sequence, *types: str
) -> list:
    """Apply a column function to each input (a value or tuple of values) in one job. Types default to string."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    types = types or ("string",) * len(rows[0])
    schema = ", ".join(
        [
            "place INT",
            *(f"c{index} {data_type}" for index, data_type in enumerate(types)),
        ]
    )
    # Force a shuffle so the expression runs as generated code instead of being constant-folded during planning.
    df = create_literal_table(
        spark, [(index, *row) for index, row in enumerate(rows)], schema
    ).repartition(1)
    results = df.select(
        "place", function(*map(col, df.columns[1:])).alias("result")
    ).collect()
    return [row.result for row in sorted(results, key=lambda row: row.place)]


def assert_column_results(
    spark: SparkSession, function: Callable[..., Column], cases: dict, *types: str
) -> None:
    """Check a column function against a mapping of inputs to expected results."""
    found = dict(
        zip(
            cases,
            evaluate_column_function(spark, function, list(cases), *types),
            strict=True,
        )
    )
    mismatches = {
        case: (found[case], expected)
        for case, expected in cases.items()
        if found[case] != expected
    }
    assert not mismatches, mismatches


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recording_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every query this thread runs in the block, including materialized steps.

    The yielded list is populated on exit.
    """
    sc = spark.sparkContext
    job_tag = uuid4().hex
    plans = []
    [event_log] = Path(sc.getConf().get("spark.eventLog.dir")).glob("local-*")
    start_offset = event_log.stat().st_size
    sc.addJobTag(job_tag)
    try:
        yield plans
    finally:
        sc.removeJobTag(job_tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    with event_log.open("rb") as events:
        events.seek(start_offset)
        tagged_events = (
            line
            for line in events
            if b"SQLExecutionStart" in line[:100] and job_tag.encode() in line
        )
        plans += (json.loads(line)["physicalPlanDescription"] for line in tagged_events)


def get_shuffled_columns(plans: Iterable[str]) -> set[str]:
    """Return the names of the columns shuffled in any of the plans, directly or through a partial aggregate."""
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput.*|partial_\w+\(\w+#", "\n".join(plans)
    )
    return set(re.findall(r"(\w+)#", " ".join(shuffle_inputs)))


def run_cases_concurrently(
    request: pytest.FixtureRequest, test: Callable, check: Callable
) -> dict[tuple, Future]:
    """Run `check` concurrently for each selected case of a parametrized test; return futures keyed by arguments.

    Small jobs are dominated by planning and scheduling overhead, so this is much faster than running them serially.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if getattr(item, "function", None) is test
    ]
    case_args = [
        tuple(case[name] for name in inspect.signature(check).parameters)
        for case in cases
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {args: pool.submit(check, *args) for args in case_args}


class Stopped(Exception):
    """Raised to simulate a failure partway through a job."""


@contextmanager
def stopping_at_write(number: int) -> Iterator[None]:
    """Inject a failure by raising `Stopped` just before the `number`-th table write in the block."""
    original_write = stores._BaseTable._write
    write_counter = count(1)

    def write_or_fail(*args, **kwargs):
        if next(write_counter) == number:
            raise Stopped
        return original_write(*args, **kwargs)

    with mock.patch.object(stores._BaseTable, "_write", write_or_fail):
        yield
