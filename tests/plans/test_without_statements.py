"""Test jobs with no SQL equivalent against reference implementations, exact counts and held-out labels."""

import json
import math
import random
import re
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql.functions import col

from advertmill import settings
from advertmill.catalog import get_batch_jobs
from advertmill.operators import learning
from advertmill.operators.features import page_tokens
from advertmill.sources.tables import create_literal_table
from advertmill.statements import load_statement
from tests import brute_force
from tests.helpers import (
    make_timestamp,
    collect_sorted_rows,
    run_cases_concurrently,
    run_sql,
    write_tables,
)

JOBS = get_batch_jobs()


def run_statement(folder, name) -> list[dict]:
    return run_sql(folder, load_statement(name)).to_pylist()


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_anonymized_descriptions(spark, folder):
    listings = run_statement(folder, "current_listings")
    expected = [
        (row["id"], *brute_force.anonymize(row["description"], row["company"]))
        for row in listings
    ]
    assert collect_sorted_rows(
        JOBS["anonymized_descriptions"](spark, folder)
    ) == sorted(expected)


def test_masking_removes_known_company_names_and_preserves_requirements(
    spark, sample_dir
):
    listings = {row["id"]: row for row in run_statement(sample_dir, "current_listings")}
    company_tokens = {
        word.lower()
        for row in listings.values()
        for word in re.findall(r"\w{10,}", row["company"] or "")
    }
    for listing_id, masked, _ in collect_sorted_rows(
        JOBS["mask_any_company_name"](spark, sample_dir)
    ):
        original = listings[listing_id]["description"] or ""
        assert not any(token in (masked or "").lower() for token in company_tokens)
        assert re.findall(r"(?m)^\s*[*•#-].*", masked or "") == re.findall(
            r"(?m)^\s*[*•#-].*", original
        )


def test_copy_editing_changes_only_misspelt_words(spark, sample_dir):
    def fix_spelling(text):
        return text and text.replace("Experiance", "Experience").replace(
            "prefered", "preferred"
        )

    expected = [
        (row["id"], fix_spelling(row["description"]))
        for row in run_statement(sample_dir, "current_listings")
    ]
    assert collect_sorted_rows(
        JOBS["advert_copy_edit"](spark, sample_dir).select("id", "edited")
    ) == sorted(expected)


def test_advert_adjusted_effects(spark, folder):
    units = [
        (
            re.split("[?#]", row["job_ad_url"] or "")[0],
            row["ts"].date(),
            row["treatment_group"],
            row["continued"],
        )
        for row in run_statement(folder, "experiment_units")
    ]
    effects = [
        effect
        for *_, effect in collect_sorted_rows(
            JOBS["advert_adjusted_effects"](spark, folder)
        )
    ]
    assert effects == pytest.approx(
        brute_force.estimate_adjusted_effects(units), abs=1e-9
    )


def test_continue_logit_converges_to_zero_log_likelihood_gradient(spark, folder):
    units = run_statement(folder, "experiment_units")
    arm_indicators = np.array([row["treatment_group"] for row in units])[
        :, None
    ] == np.arange(1, 5)
    covariates = [[bool(row["post_url"]), row["ts"].weekday() > 4] for row in units]
    design_matrix = np.column_stack([np.ones(len(units)), arm_indicators, covariates])
    terms, n_units, coefficients = zip(
        *JOBS["continue_logit"](spark, folder).collect(), strict=True
    )
    residuals = np.array([row["continued"] for row in units]) - 1 / (
        1 + np.exp(-design_matrix @ coefficients)
    )
    assert terms == (
        "intercept",
        "arm_1",
        "arm_2",
        "arm_3",
        "arm_4",
        "referred",
        "weekend",
    )
    assert list(n_units) == design_matrix.sum(axis=0).tolist()
    assert design_matrix.T @ residuals == pytest.approx(0, abs=1e-8)


def test_bootstrap_intervals_contain_point_estimates(spark, folder):
    point_estimates = {
        row["treatment_group"]: row["effect"]
        for row in run_statement(folder, "treatment_effects")
    }
    intervals = collect_sorted_rows(JOBS["effect_bootstrap_intervals"](spark, folder))
    assert [row[:2] for row in intervals] == [
        (arm, pytest.approx(point_estimates[arm])) for arm in (1, 2, 3, 4)
    ]
    assert all(-1 <= low < effect < high <= 1 for _, effect, low, high in intervals)


def test_page_size_quantiles(spark, folder):
    texts = {
        "page": run_sql(folder, "SELECT html FROM page_snapshots")["html"].to_pylist(),
        "description": [
            row["description"] for row in run_statement(folder, "current_listings")
        ],
    }
    actual = collect_sorted_rows(JOBS["page_size_quantiles"](spark, folder))
    assert len(actual) == 6
    for kind, pct, n_values, max_size, n_over_limit, size in actual:
        sizes = sorted(len(text) for text in texts[kind] if text is not None)
        assert (n_values, max_size, n_over_limit) == (
            len(sizes),
            sizes[-1],
            sum(size > 32_000 for size in sizes),
        )
        assert size in sizes
        assert bisect_right(sizes, size) / len(sizes) >= (pct - 0.5) / 100
        assert bisect_left(sizes, size) / len(sizes) <= (pct + 0.5) / 100


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write 200,000 views whose visitor cardinality exceeds sketch capacity, with visitors at, above and below 0.5% of rows."""
    heavy_hitters = [-1] * 60_000 + [-2] * 1000 + [-3] * 790
    visitor_ids = heavy_hitters + list(range(200_000 - len(heavy_hitters)))
    random.Random(6).shuffle(visitor_ids)
    visits = [
        {
            "visit_id": i,
            "visitor_id": visitor_id,
            "ts": make_timestamp(days=3 * (i % 4)),
            "page_url": f"page-{i % 3}?{i}",
        }
        for i, visitor_id in enumerate([*visitor_ids, None])
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), visits=visits)


def test_heavy_visitors_has_no_false_negatives(spark, crowded_dir):
    actual = collect_sorted_rows(JOBS["heavy_visitors"](spark, crowded_dir))
    assert [row[:2] for row in actual] == [
        (-2, pytest.approx(1000, abs=200)),
        (-1, pytest.approx(60_000, abs=200)),
    ]
    assert all(share == n_rows / 200_000 for _, n_rows, share in actual)


@pytest.mark.parametrize(
    ("tables", "tolerance"), [("awkward_dir", 0), ("crowded_dir", 0.03)]
)
def test_reach_is_exact_at_low_cardinality_and_within_tolerance_at_high(
    spark, request, tables, tolerance
):
    folder = request.getfixturevalue(tables)
    page_reach_sql = """
        SELECT regexp_extract(page_url, '^[^?#]*'), min(ts), max(ts), count(DISTINCT visitor_id)
        FROM visits WHERE page_url IS NOT NULL AND visitor_id IS NOT NULL GROUP BY ALL"""
    expected = [
        (*row[:3], pytest.approx(row[3], rel=tolerance))
        for row in collect_sorted_rows(run_sql(folder, page_reach_sql))
    ]
    assert collect_sorted_rows(JOBS["approx_advert_reach"](spark, folder)) == expected

    window_counts_sql = ", ".join(
        f"count(DISTINCT visitor_id) FILTER (day - ts::DATE < {days})"
        for days in (1, 7, 28)
    )
    rolling_reach_sql = f"""
        SELECT day, {window_counts_sql}
        FROM visits JOIN (SELECT DISTINCT ts::DATE AS day FROM visits) ON ts::DATE <= day GROUP BY day"""
    actual = collect_sorted_rows(JOBS["approx_rolling_reach"](spark, folder))
    exact = collect_sorted_rows(run_sql(folder, rolling_reach_sql))
    assert [(row[0], row[1:]) for row in actual] == [
        (row[0], pytest.approx(row[1:], rel=tolerance)) for row in exact
    ]


@pytest.fixture(scope="module")
def held_out_scores(request, spark, large_sample_dir):
    def train_and_score(name):
        return collect_sorted_rows(
            JOBS[name](spark, large_sample_dir).select("label", "score")
        )

    return run_cases_concurrently(
        request, test_models_rank_held_out_examples_well, train_and_score
    )


@pytest.mark.parametrize(
    ("name", "least"),
    [
        ("soft404_classifier", 0.9),
        ("qualification_predictor", 0.8),
        ("link_failure_risk", 0.7),
    ],
)
def test_models_rank_held_out_examples_well(held_out_scores, name, least):
    predictions = held_out_scores[(name,)].result()
    assert all(0 <= score <= 1 for _, score in predictions)
    assert brute_force.area_under_roc(predictions) >= least


def test_saved_classifier_is_trained_only_on_data_before_cutoff(
    spark, tmp_path, output_dir
):
    before_cutoff = make_timestamp(days=-40)
    cutoff = settings.TRAINING_CUTOFF
    # Replies at the cutoff outnumber the training replies and invert their labels, to expose data leakage.
    cases = [(before_cutoff, "gone", "0.9"), (before_cutoff, "apply", "0.1")] * 5 + [
        (cutoff, "gone", "0"),
        (cutoff, "apply", "1"),
    ] * 20
    cases += [(cutoff, "gone", "85"), (cutoff, "", None), (cutoff, None, "1")]
    folder = write_tables(
        tmp_path / "input",
        page_snapshots=[
            {"fetch_id": i, "fetched_at": fetched_at, "html": html}
            for i, (fetched_at, html, _) in enumerate(cases)
        ],
        soft404_replies=[
            {"reply_id": i, "fetch_id": i, "reply": reply}
            for i, (*_, reply) in enumerate(cases)
        ],
    )
    predictions = collect_sorted_rows(
        JOBS["soft404_classifier"](spark, folder, output_dir)
    )
    assert [label for _, label, _ in predictions] == [0, 1] * 20 + [None, None]
    assert predictions[0][2] == predictions[40][2] > 0.8 > 0.2 > predictions[1][2]

    page_df = create_literal_table(spark, [("<b>GONE</b>",)], "html STRING").select(
        page_tokens(col("html")).alias("tokens")
    )
    rescored_df = learning.score(
        learning.load_model(spark, f"{output_dir}/soft404_model"), page_df
    )
    assert math.isclose(rescored_df.first().score, predictions[0][2])


def test_link_failure_and_qualification_labels(spark, awkward_dir):
    next_fetch_failed_sql = """
        SELECT fetch_id, (lead(response_code) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) <> 200)::INT
        FROM page_snapshots WHERE response_code IS NOT NULL QUALIFY response_code = 200"""
    risk_df = JOBS["link_failure_risk"](spark, awkward_dir)
    assert collect_sorted_rows(
        risk_df.select("fetch_id", "label")
    ) == collect_sorted_rows(run_sql(awkward_dir, next_fetch_failed_sql))

    qualified_ids = {
        row["id"] for row in run_statement(awkward_dir, "qualified_listings")
    }
    fetched_urls = {row["url"] for row in run_statement(awkward_dir, "current_pages")}
    # No examples predate the training cutoff, so every score defaults to 0.5.
    assert collect_sorted_rows(
        JOBS["qualification_predictor"](spark, awkward_dir)
    ) == sorted(
        (
            row["id"],
            (
                int(row["id"] in qualified_ids)
                if row["job_url_direct"] in fetched_urls
                else None
            ),
            0.5,
        )
        for row in run_statement(awkward_dir, "current_listings")
        if row["job_url_direct"] is not None
    )


@pytest.fixture(scope="module")
def results_on_empty_tables(request, spark, empty_dir):
    return run_cases_concurrently(
        request, test_empty_tables, lambda name: JOBS[name](spark, empty_dir).collect()
    )


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("advert_adjusted_effects", 4),
        ("advert_copy_edit", 0),
        ("approx_rolling_reach", 0),
        ("continue_logit", 7),
        ("effect_bootstrap_intervals", 0),
        ("heavy_visitors", 0),
        ("mask_any_company_name", 0),
        ("page_size_quantiles", 0),
    ],
)
def test_empty_tables(results_on_empty_tables, name, n_rows):
    assert len(results_on_empty_tables[(name,)].result()) == n_rows
