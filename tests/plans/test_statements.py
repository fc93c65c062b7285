"""Verify that each job with an accompanying SQL statement returns the same result as that statement."""

from pathlib import Path

import pytest

from advertmill import plans
from advertmill.catalog import get_batch_jobs
from advertmill.statements import load_statement
from tests.helpers import assert_matches_sql, recording_plans, run_cases_concurrently

JOBS = get_batch_jobs()
JOBS_WITH_SQL = sorted(
    JOBS.keys() & {file.stem for file in Path(plans.__file__).parent.rglob("*.sql")}
)


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    input_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def compare_with_sql(name, tables):
        with recording_plans(spark) as query_plans:
            n_rows = assert_matches_sql(
                JOBS[name](spark, input_dirs[tables]),
                input_dirs[tables],
                load_statement(name),
            )
        return n_rows, "".join(query_plans)

    return run_cases_concurrently(
        request, test_job_matches_its_statement, compare_with_sql
    )


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_its_statement(comparisons, name, tables):
    n_rows, plan = comparisons[name, tables].result()
    assert n_rows > 0 or tables == "empty"
    assert plan and not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )
