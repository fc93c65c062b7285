"""Tests for the daily advert ranking: view and visitor counts, and shuffle behaviour."""

import re

from advertmill.plans.audience.traffic import top_adverts_daily
from tests.helpers import (
    make_timestamp,
    recording_plans,
    collect_sorted_rows,
    write_tables,
)


def view(visit_id, visitor_id, page_url="a", hours=0):
    return {
        "visit_id": visit_id,
        "visitor_id": visitor_id,
        "page_url": page_url,
        "ts": make_timestamp(hours=hours),
    }


def test_visitors_are_shuffled_once_on_composite_key_to_avoid_skew(spark, awkward_dir):
    with recording_plans(spark) as plans:
        top_adverts_daily(spark, awkward_dir).collect()
    shuffles = re.findall(r"\) Exchange\nInput (.*)\nArguments: (.*)", "\n".join(plans))
    [partitioning] = [
        partitioning for columns, partitioning in shuffles if "visitor_id#" in columns
    ]
    assert re.findall(r"(\w+)#", partitioning) == [
        "link",
        "view_date",
        "visitor_id",
        "anonymous_id",
    ]


def test_deduplicates_views_and_handles_nulls_separately(spark, tmp_path):
    visits = [
        *[view(1, 7)] * 3,
        view(2, 7, "a?from=mail"),
        view(2, 7, "a#top"),
        *[view(7, None)] * 2,
        view(8, None),
        *[view(None, None)] * 2,
        view(None, 9),
        view(3, 7, hours=24),
        view(3, 7, hours=25),
        view(4, 7) | {"ts": None},
        view(5, None, "b"),
        view(6, 7, None),
        view(9, 7, "no post"),
    ]
    posts = [
        {"id": 1, "link": "a"},
        {"id": 2, "link": "b"},
        {"id": 3, "link": "b"},
        {"id": 4, "link": None},
    ]
    today = make_timestamp().date()
    tomorrow = make_timestamp(days=1).date()
    assert collect_sorted_rows(
        top_adverts_daily(spark, write_tables(tmp_path, visits=visits, posts=posts))
    ) == [
        (None, 1, 1, 1, 1),
        (today, 1, 1, 2, 6),
        (today, 2, 2, 0, 1),
        (today, 3, 3, 0, 1),
        (tomorrow, 1, 1, 1, 2),
    ]
