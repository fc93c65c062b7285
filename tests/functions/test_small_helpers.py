from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from advertmill import settings
from advertmill.functions.draws import assign_arm, generate_survey_id
from advertmill.functions.text import fill_template, slug
from advertmill.functions.times import hour_start, parse_since, whole_hours
from advertmill.functions.urls import host_of, page_of
from tests import brute_force
from tests.helpers import assert_column_results, evaluate_column_function


def test_parse_since_accepts_only_valid_month_day_year_dates(spark):
    valid = {
        "1/5/2026": date(2026, 1, 5),
        "01/05/2026": date(2026, 1, 5),
        "2/29/2024": date(2024, 2, 29),
    }
    invalid = (
        "2/30/2026",
        "13/1/2026",
        "0/1/2026",
        "1/1/0000",
        "1/5/26",
        "2026-01-05",
        "1/5/2026\n",
        " 1/5/2026",
        "",
    )
    assert_column_results(spark, parse_since, valid | dict.fromkeys(invalid))


def test_hours_truncate_toward_zero_and_ignore_daylight_saving(spark):
    cases = {
        (datetime(2026, 1, 5), settings.RUN_TIME): 1018,
        (datetime(2026, 2, 17), settings.RUN_TIME): -13,
        (datetime(2026, 3, 8, 1), datetime(2026, 3, 8, 2, 30)): 1,
    }
    assert_column_results(spark, whole_hours, cases, "timestamp_ntz", "timestamp_ntz")
    assert_column_results(
        spark,
        hour_start,
        {datetime(2026, 3, 8, 2, 30): datetime(2026, 3, 8, 2)},
        "timestamp_ntz",
    )


def test_extracts_host_and_page_from_url(spark):
    assert_column_results(
        spark,
        host_of,
        {"HTTPS://Elm.example:80/a?b": "elm.example:80", "a://b#c://d": "b", "elm": ""},
    )
    assert_column_results(
        spark, page_of, {"a/?b#c": "a/", "a#b?c": "a", "?a": "", None: None}
    )


def test_slug_only_lowercases_and_replaces_spaces(spark):
    assert_column_results(
        spark, slug, {"Elmby, UT": "elmby,_ut", "CAFÉ  a/b\xa0": "café__a/b\xa0"}
    )


def test_fill_template_treats_values_as_literals(spark):
    cases = {("{c1} %s", "$1"): "{c1} %s {and} $1", (None, "b"): " {and} b"}
    assert_column_results(spark, lambda *_: fill_template("{c0} {{and}} {c1}"), cases)


@pytest.mark.parametrize("seed", [42, 7])
def test_assign_arm_matches_brute_force_and_configured_shares(spark, seed):
    visit_ids = range(-10, 8000)
    arms = evaluate_column_function(
        spark, lambda visit_id: assign_arm(visit_id, seed), visit_ids, "long"
    )
    assert arms == [brute_force.arm(visit_id, seed) for visit_id in visit_ids]
    shares = [count / len(arms) for _, count in sorted(Counter(arms).items())]
    assert shares == pytest.approx(settings.ARM_SHARES, abs=0.02)


def test_survey_ids_have_ten_digits(spark):
    survey_id = generate_survey_id(col("id"))
    min_id, max_id = spark.range(5000).agg(F.min(survey_id), F.max(survey_id)).first()
    assert 10**9 <= min_id < 1.1 * 10**9
    assert 9.9 * 10**9 < max_id < 10**10
