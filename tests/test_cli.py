import pytest

from advertmill.catalog import get_batch_jobs, get_streaming_jobs
from advertmill.cli import build_parser, main
from tests.helpers import collect_sorted_rows


@pytest.mark.parametrize(
    "arguments", [[], *zip(get_batch_jobs() | get_streaming_jobs())], ids=" ".join
)
def test_every_job_prints_help(arguments, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([*arguments, "--help"])
    assert "usage: advertmill" in capsys.readouterr().out


def test_batch_job_writes_results(spark, awkward_dir, output_dir):
    main(
        [
            "search_requests",
            "--input-dir",
            awkward_dir,
            "--result-dir",
            output_dir,
            "--run-time",
            "2026-01-05",
        ],
        spark,
    )
    assert collect_sorted_rows(
        spark.read.parquet(output_dir).select("search_id", "hours_old")
    )[:2] == [(0, 24), (1, 0)]


def test_streaming_job_prints_results(spark, sample_dir, output_dir, capsys):
    main(
        [
            "queue_qualified_listings",
            "--input-dir",
            sample_dir,
            "--output-dir",
            output_dir,
        ],
        spark,
    )
    assert "https://" in capsys.readouterr().out
