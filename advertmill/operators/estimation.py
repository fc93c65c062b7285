"""Estimate the treatment effect of each message from the experimental units.

Spark aggregates the units into a few counts, whose number is independent of the number of visitors. NumPy solves
the remaining small problem on the driver.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, sqrt, when

from advertmill import settings
from advertmill.sources.tables import create_literal_table

CONTROL_ARM = 0
TREATED_ARMS = range(1, len(settings.ARM_SHARES))

_NEWTON_STEPS = 50


def compute_arm_rates(units: DataFrame) -> DataFrame:
    """Return n_units, n_continued and the continuation `rate` for each arm."""
    counts = units.groupBy("treatment_group").agg(
        count("*").alias("n_units"), count_if("continued").alias("n_continued")
    )
    return counts.withColumn("rate", col("n_continued") / col("n_units"))


def compute_rate_differences(units: DataFrame) -> DataFrame:
    """Extend `compute_arm_rates` with each treated arm's `effect` (its rate minus the control's) and `std_error`."""
    is_control = col("treatment_group") == CONTROL_ARM
    variance = col("rate") * (1 - col("rate")) / col("n_units")

    def control_value(value: Column) -> Column:
        return when(
            ~is_control, F.max(when(is_control, value)).over(Window.partitionBy())
        )

    return compute_arm_rates(units).withColumns(
        {
            "effect": col("rate") - control_value(col("rate")),
            "std_error": sqrt(variance + control_value(variance)),
        }
    )


def bootstrap_intervals(
    units: DataFrame, resamples: int, seed: int = settings.SEED
) -> DataFrame:
    """Return each treated arm's effect with a 95% percentile bootstrap confidence interval.

    Resampling is stratified by arm, so no arm ends up empty. The outcome is binary, so sampling an arm's
    n units with replacement is equivalent to one binomial draw, and no resampled rows need to be materialized.
    """
    arms = {row.treatment_group: row for row in compute_arm_rates(units).collect()}
    resampled_rates = {
        arm: np.random.default_rng([seed, arm]).binomial(
            row.n_units, row.rate, resamples
        )
        / row.n_units
        for arm, row in arms.items()
    }
    estimable_arms = [
        arm for arm in TREATED_ARMS if arm in arms and CONTROL_ARM in arms
    ]
    rows = []
    for arm in estimable_arms:
        ci_low, ci_high = np.percentile(
            resampled_rates[arm] - resampled_rates[CONTROL_ARM], [2.5, 97.5]
        ).tolist()
        rows.append((arm, arms[arm].rate - arms[CONTROL_ARM].rate, ci_low, ci_high))
    schema = "treatment_group BIGINT, effect DOUBLE, ci_low DOUBLE, ci_high DOUBLE"
    return create_literal_table(units.sparkSession, rows, schema)


def fit_logistic_regression(
    units: DataFrame, indicators: Mapping[str, Column]
) -> DataFrame:
    """Fit a maximum-likelihood logistic regression of `continued` on an intercept and a few binary indicators.

    Returns term, n_units (for which the term is true) and coefficient. Units are aggregated by their
    indicator values, which leaves at most 2^terms cells for Newton's method.
    """
    terms = {"intercept": lit(True), **indicators}
    cells = (
        units.groupBy(
            array(*(term.cast("int") for term in terms.values())).alias("terms")
        )
        .agg(count("*").alias("n"), count_if("continued").alias("n_continued"))
        .collect()
    )
    table = np.array(
        [[*cell.terms, cell.n, cell.n_continued] for cell in sorted(cells)], dtype=float
    )
    table = table.reshape(-1, len(terms) + 2)
    design = table[:, :-2]
    n = table[:, -2]
    n_continued = table[:, -1]

    coefficients = np.zeros(len(terms))
    for _ in range(_NEWTON_STEPS):
        prob = (1 + np.tanh(design @ coefficients / 2)) / 2
        fisher_information = design.T @ (design * (n * prob * (1 - prob))[:, None])
        step = np.linalg.lstsq(
            fisher_information, design.T @ (n_continued - n * prob), rcond=None
        )[0]
        max_abs_step = np.abs(step).max()
        # A full Newton step can overshoot far from the optimum, so scale it to change no coefficient by more than 1.
        coefficients += step / max(1, max_abs_step)
        if max_abs_step < 1e-12:
            break

    rows = zip(
        terms, (design.T @ n).astype(int).tolist(), coefficients.tolist(), strict=True
    )
    return create_literal_table(
        units.sparkSession, rows, "term STRING, n_units BIGINT, coefficient DOUBLE"
    )
