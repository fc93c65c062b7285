import pytest

from advertmill.operators.merges import merge_fetches, merge_listings
from advertmill.sources.stores import KeyedTable
from advertmill.sources.tables import create_literal_table
from tests.helpers import (
    Stopped,
    make_timestamp,
    collect_sorted_rows,
    stopping_at_write,
)

LISTINGS_SCHEMA = "id STRING, scraped_at TIMESTAMP_NTZ, title STRING"
FETCHES_SCHEMA = (
    "url STRING, fetch_id BIGINT, fetched_at TIMESTAMP_NTZ, response_code INT"
)


def test_merge_listings_handles_late_data_replays_and_schema_evolution(
    spark, output_dir
):
    new_batch = create_literal_table(
        spark,
        [
            ("a", make_timestamp(days=2), None),
            ("a", make_timestamp(days=2), None),
            ("b", make_timestamp(), "Cook"),
        ],
        LISTINGS_SCHEMA,
    )
    late_batch = create_literal_table(
        spark,
        [
            ("a", make_timestamp(days=1), "Baker", 5),
            ("c", make_timestamp(), "Clerk", 7),
        ],
        LISTINGS_SCHEMA + ", bonus INT",
    )
    for batch in (new_batch, late_batch, new_batch):
        merged = merge_listings(batch, output_dir)
    assert collect_sorted_rows(
        merged.select("id", "title", "bonus", "first_seen", "last_seen", "n_scrapes")
    ) == [
        ("a", None, None, make_timestamp(days=1), make_timestamp(days=2), 2),
        ("b", "Cook", None, make_timestamp(), make_timestamp(), 1),
        ("c", "Clerk", 7, make_timestamp(), make_timestamp(), 1),
    ]


def test_interrupted_merge_preserves_previous_state_and_completes_on_retry(
    spark, output_dir
):
    first_batch, second_batch = (
        create_literal_table(
            spark, [("a", make_timestamp(days=day), f"v{day}")], LISTINGS_SCHEMA
        )
        for day in (1, 2)
    )
    rows_before = collect_sorted_rows(merge_listings(first_batch, output_dir))
    with stopping_at_write(2), pytest.raises(Stopped):
        merge_listings(second_batch, output_dir)
    assert (
        collect_sorted_rows(KeyedTable(spark, f"{output_dir}/current", ["id"]).read())
        == rows_before
    )
    assert collect_sorted_rows(
        merge_listings(second_batch, output_dir).select("title", "n_scrapes")
    ) == [("v2", 2)]


def test_late_successful_fetch_updates_only_last_success_timestamp(spark, output_dir):
    batches = [
        [("u", 2, make_timestamp(days=3), None)],
        [("u", 9, make_timestamp(days=2), 200), ("u", 1, make_timestamp(days=3), 404)],
        [("u", 3, make_timestamp(), 200)],
    ]
    for batch in batches:
        merged = merge_fetches(
            create_literal_table(spark, batch, FETCHES_SCHEMA), output_dir
        )
    assert collect_sorted_rows(merged) == [
        ("u", 2, make_timestamp(days=3), None, make_timestamp(days=2))
    ]
