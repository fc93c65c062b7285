"""Tests that crawled HTML is not shuffled unnecessarily, even with broadcast joins disabled."""

import pytest

from advertmill.catalog import get_batch_jobs
from tests.helpers import recording_plans, get_shuffled_columns

VERDICT_ONLY_JOBS = """
    board_yield expiry_sweep_by_rules format_requests ingest_expiry_conflicts keyword_yield publish_all_by_rules
    publish_audited_adverts qualification_predictor qualified_counts qualified_listings ready_drafts screening_misses
    search_funnel shared_error_pages
""".split()


def get_plans_without_broadcasts(spark, data_dir, job_name):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    with recording_plans(session) as plans:
        get_batch_jobs()[job_name](session, data_dir).collect()
    return plans


def test_soft404_requests_drops_stale_fetches_before_shuffle(spark, sample_dir):
    plans = get_plans_without_broadcasts(spark, sample_dir, "soft404_requests")
    assert "html" in get_shuffled_columns(plans)
    assert "html" not in get_shuffled_columns(
        plan.replace("partial_max_by", "") for plan in plans
    )
