"""Test file ingestion and exports. All malformed records here are synthetic."""

import csv
import json
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from advertmill.operators.expiry import flatten_post_links
from advertmill.sources.board_exports import BoardExport, combine_board_exports
from advertmill.sources.csv_exports import write_jobs_csv
from advertmill.sources.post_dumps import read_posts, find_malformed_pages
from advertmill.sources.tables import create_literal_table
from tests.helpers import make_timestamp, land, collect_sorted_rows

BASE_SCHEMA = "id STRING, site STRING, scraped_at TIMESTAMP_NTZ"


@given(
    st.lists(
        st.text('a ",\\\r\n\t#\x00\xa0😀\N{ZERO WIDTH NO-BREAK SPACE}', max_size=8),
        min_size=100,
        max_size=100,
    )
)
def test_csv_export_round_trips_text(spark, tmp_path_factory, texts):
    rows = [(row_id, text, text, "jobs.csv") for row_id, text in enumerate(texts)]
    df = create_literal_table(
        spark, rows, "id INT, title STRING, description STRING, export_name STRING"
    )
    exported_df = write_jobs_csv(df, str(tmp_path_factory.mktemp("export")))
    assert collect_sorted_rows(exported_df) == [
        (row_id, text or None, text or None, name) for row_id, text, _, name in rows
    ]


def test_csv_export_is_partitioned_by_export_name(spark, output_dir):
    names = ["a/b.csv", "a%b.csv", "a_b.csv", "café.csv", "x" * 400]
    rows = [(name, 1, ['say "hi"']) for name in names]
    write_jobs_csv(
        create_literal_table(
            spark, rows, "export_name STRING, id INT, tags ARRAY<STRING>"
        ),
        output_dir,
    )
    files = list(Path(output_dir).glob("*/export_file=*/*.csv"))
    records = [
        record
        for file in files
        for record in csv.DictReader(file.read_text(encoding="utf-8").splitlines())
    ]
    assert len({file.parent for file in files}) == len(names)
    assert sorted(record["export_name"] for record in records) == sorted(names)
    assert json.loads(records[0]["tags"]) == ['say "hi"']


def test_combines_board_exports_and_quarantines_malformed_records(
    spark, tmp_path, output_dir
):
    (tmp_path / "one.csv").write_text(
        'id,site,scraped_at,pay\n"a\n1",one,2026-02-14T00:00:00.000001,2.5\n'
        "bad-pay,one,2026-02-14T00:00:00,lots\ncut-off,one\n"
    )
    (tmp_path / "two.json").write_text(
        '{"id": "b", "site": "two", "scraped_at": "2026-02-14T00:00:00", "title": ""}\n'
        '{"id": "cut\n{"title": "no id"}\n'
    )
    land(
        tmp_path,
        "listings",
        [{"id": "c", "site": "three", "scraped_at": make_timestamp()}] * 2,
    )
    (tmp_path / "listings.parquet" / "torn file.parquet").write_text(
        "this is no Parquet file"
    )
    exports = [
        BoardExport(str(tmp_path / "one.csv"), "csv", BASE_SCHEMA + ", pay DOUBLE"),
        BoardExport(str(tmp_path / "two.json"), "json", BASE_SCHEMA + ", title STRING"),
        BoardExport(str(tmp_path / "listings.parquet"), "parquet", BASE_SCHEMA),
    ]
    feed = combine_board_exports(spark, exports, output_dir)
    assert collect_sorted_rows(feed.listings) == [
        ("a\n1", "one", make_timestamp(microseconds=1), 2.5, None),
        ("b", "two", make_timestamp(), None, ""),
        *[("c", "three", make_timestamp(), None, None)] * 2,
    ]
    malformed_rows = feed.unreadable.collect()
    assert sorted(Path(row.source_file).suffix for row in malformed_rows) == [
        ".csv",
        ".csv",
        ".json",
        ".json",
        ".parquet",
    ]
    assert any("lots" in row.raw_record for row in malformed_rows)


def test_reads_posts_from_one_multiline_json_page_per_file(spark, tmp_path):
    posts = [
        {
            "id": 2**63 - 1,
            "status": "publish",
            "meta": {"footnotes": " [] "},
            "unknown": {"a": 1},
        },
        {"id": 2, "meta": [], "date_gmt": "never", "status": "draft"},
        {"id": 3, "status": "draft", "meta": {"footnotes": ""}},
    ]
    (tmp_path / "1.json").write_text(json.dumps(posts, indent=2))
    (tmp_path / "2.json").write_text("[]\n")
    links_df = flatten_post_links(read_posts(spark, str(tmp_path), page_per_file=True))
    assert collect_sorted_rows(links_df) == [
        (2, "draft", None),
        (3, "draft", None),
        (2**63 - 1, "publish", " [] "),
    ]


def test_malformed_post_dump_raises_unless_skipped(spark, tmp_path):
    malformed_pages = [
        '[{"id": 2}, {"id": 3',
        '[{"id": 2}',
        '{"id": 4}',
        '{"code": "forbidden"}',
        '[{"id": "x"}]',
        "<html>",
        "",
    ]
    (tmp_path / "pages.json").write_text("\n".join([*malformed_pages, '[{"id": 1}]']))
    with pytest.raises(Exception, match="unreadable post dump in .*pages.json"):
        read_posts(spark, str(tmp_path)).collect()
    assert collect_sorted_rows(
        find_malformed_pages(spark, str(tmp_path)).select("text")
    ) == sorted(zip(malformed_pages))
    assert collect_sorted_rows(
        read_posts(spark, str(tmp_path), skip_unreadable=True).select("id")
    ) == [(1,)]
