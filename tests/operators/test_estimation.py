import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from advertmill.operators import fixed_effects
from advertmill.operators.estimation import (
    bootstrap_intervals,
    fit_logistic_regression,
    compute_rate_differences,
)
from advertmill.sources.tables import create_literal_table
from tests import brute_force
from tests.helpers import collect_sorted_rows

UNITS_SCHEMA = "advert STRING, day DATE, treatment_group BIGINT, continued BOOLEAN"


def generate_confounded_units(n_units: int) -> list[tuple]:
    """Generate units whose treatment arm and outcome both depend on the advert. Two groups of adverts have disjoint dates."""
    rng = random.Random(4)
    units = [("lone advert", date(2020, 1, 1), 2, True)]
    for _ in range(n_units):
        advert = rng.choice([0] * 10 + list(range(20)))
        day = date(2026, 1, 1) + timedelta(
            days=advert + rng.randrange(3) + 50 * (advert > 15)
        )
        arm = rng.choice([0, 1, 2, 3, 4, advert % 5])
        units.append(
            (str(advert), day, arm, rng.random() < 0.1 + advert / 40 + arm / 20)
        )
    return units


def test_inconsistent_normal_equations_raise_error():
    with pytest.raises(ArithmeticError):
        fixed_effects.solve_normal_equations(
            np.ones((2, 2)), np.array([1.0, 2.0]), np.ones(2)
        )


def test_two_way_fixed_effects_match_dummy_variable_ols(spark):
    units = generate_confounded_units(700)
    result = fixed_effects.fit_two_way_fixed_effects(
        create_literal_table(spark, units, UNITS_SCHEMA), col("advert"), col("day")
    ).collect()
    assert [row.effect for row in result] == pytest.approx(
        brute_force.estimate_adjusted_effects(units), abs=1e-9
    )
    assert [row.n_units for row in result] == [
        sum(unit[2] == arm for unit in units) for arm in (1, 2, 3, 4)
    ]


def test_single_feature_logistic_regression_returns_log_odds(spark):
    units = [("", None, 0, i < 1) for i in range(500)] + [
        ("", None, 1, i < 9) for i in range(10)
    ]
    result = fit_logistic_regression(
        create_literal_table(spark, units, UNITS_SCHEMA),
        {"treated": col("treatment_group") == 1},
    )
    assert result.collect() == [
        ("intercept", 510, pytest.approx(np.log(1 / 499))),
        ("treated", 10, pytest.approx(np.log(9 * 499))),
    ]


def test_logistic_coefficients_are_finite_under_perfect_separation(spark):
    units = create_literal_table(
        spark, [("", None, 0, False), ("", None, 1, True)], UNITS_SCHEMA
    )
    result = fit_logistic_regression(
        units, {"treated": col("treatment_group") == 1, "never": lit(False)}
    )
    assert all(np.isfinite(row.coefficient) for row in result.collect())


def test_bootstrap_intervals_match_normal_approximation_and_are_deterministic(spark):
    units = create_literal_table(spark, generate_confounded_units(2000), UNITS_SCHEMA)
    intervals = collect_sorted_rows(bootstrap_intervals(units, resamples=20_000))
    normal_estimates = collect_sorted_rows(
        compute_rate_differences(units).select("treatment_group", "effect", "std_error")
    )[1:]
    for (arm, effect, low, high), (expected_arm, expected_effect, std_error) in zip(
        intervals, normal_estimates, strict=True
    ):
        assert (arm, effect) == (expected_arm, expected_effect)
        assert (low, high) == pytest.approx(
            (effect - 1.96 * std_error, effect + 1.96 * std_error), abs=0.2 * std_error
        )
    assert (
        collect_sorted_rows(bootstrap_intervals(units.repartition(5), resamples=20_000))
        == intervals
    )


def test_no_effects_are_estimated_without_control_arm(spark):
    units = create_literal_table(spark, [("", None, 1, True)], UNITS_SCHEMA)
    assert collect_sorted_rows(compute_rate_differences(units)) == [
        (1, 1, 1, 1.0, None, None)
    ]
    assert bootstrap_intervals(units, resamples=1000).isEmpty()
