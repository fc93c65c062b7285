"""Estimate treatment effects by least squares with advert and day fixed effects.

There are too many adverts for dummy columns, so their effects are absorbed by demeaning within each advert
(Frisch-Waugh-Lovell). That leaves one column per arm, one per day and finally the outcome. One pass over the adverts
sums the cross-products of those columns. Their number depends on the number of days, not the number of visitors.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    inline,
    struct,
    unix_date,
)

from advertmill import settings
from advertmill.operators.estimation import TREATED_ARMS
from advertmill.sources.tables import create_literal_table
from advertmill.sources.workspace import checkpoint

_N_ARMS = len(settings.ARM_SHARES)
_MATRIX_CELLS_PER_STEP = 4_000_000
_TOLERANCE = 1e-11


def fit_two_way_fixed_effects(
    units: DataFrame, advert: Column, day: Column
) -> DataFrame:
    """Estimate each treated arm's effect on `continued`, returning treatment_group, n_units and effect."""
    cell_keys = (
        advert.alias("advert"),
        unix_date(day).alias("day"),
        col("treatment_group").alias("arm"),
    )
    cells = units.groupBy(*cell_keys).agg(
        count("*").alias("n"), count_if("continued").alias("n_continued")
    )
    # Both the per-advert lists and the collected totals are bounded at one cell per day and arm, regardless of traffic.
    advert_cells = collect_list(struct("day", "arm", "n", "n_continued")).alias("cells")
    adverts = checkpoint(cells.groupBy("advert").agg(advert_cells).select("cells"))
    totals = (
        adverts.select(inline("cells"))
        .groupBy("day", "arm")
        .sum("n", "n_continued")
        .collect()
    )
    epoch_days, arms, n, n_continued = np.array(totals, dtype=np.int64).reshape(-1, 4).T
    days, day_indices = np.unique(epoch_days, return_inverse=True)
    day_columns = _N_ARMS + day_indices
    n_cols = _N_ARMS + len(days) + 1

    products = -_between_advert_products(adverts, days)
    for row_indices in (arms, day_columns):
        for col_indices, values in (
            (arms, n),
            (day_columns, n),
            (n_cols - 1, n_continued),
        ):
            np.add.at(products, (row_indices, col_indices), values)
    counts = np.bincount(arms, n, n_cols) + np.bincount(day_columns, n, n_cols)
    # Drop the control arm (the reference level) and the outcome row, which is not a normal equation.
    effects = solve_normal_equations(
        products[1:-1, 1:-1], products[1:-1, -1], np.maximum(counts[1:-1], 1)
    )
    rows = [
        (arm, int(counts[arm]), float(effects[i])) for i, arm in enumerate(TREATED_ARMS)
    ]
    return create_literal_table(
        units.sparkSession,
        rows,
        "treatment_group BIGINT, n_units BIGINT, effect DOUBLE",
    )


def _between_advert_products(adverts: DataFrame, days: np.ndarray) -> np.ndarray:
    """Sum s s' / n over adverts, where s is an advert's vector of column sums and n is its unit count."""
    n_cols = _N_ARMS + len(days) + 1
    chunk_size = max(1, _MATRIX_CELLS_PER_STEP // n_cols)

    def sum_partition_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_cols, n_cols))
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                cells = batch["cells"].slice(start, chunk_size)
                advert_indices = np.repeat(np.arange(len(cells)), cells.value_lengths())
                day, arm, n, n_continued = (
                    field.to_numpy() for field in cells.flatten().flatten()
                )
                sums = np.zeros((len(cells), n_cols))
                np.add.at(sums, (advert_indices, arm), n)
                np.add.at(
                    sums, (advert_indices, _N_ARMS + np.searchsorted(days, day)), n
                )
                np.add.at(sums, (advert_indices, n_cols - 1), n_continued)
                total += sums.T @ (sums / sums[:, :_N_ARMS].sum(axis=1, keepdims=True))
        yield pa.record_batch({"line": np.arange(n_cols), "products": total.tolist()})

    partial_sums = adverts.mapInArrow(
        sum_partition_products, "line BIGINT, products ARRAY<DOUBLE>"
    )
    total_products = np.zeros((n_cols, n_cols))
    for row_index, products in (
        partial_sums.groupBy("line")
        .agg(Summarizer.sum(array_to_vector("products")))
        .collect()
    ):
        total_products[row_index] = products.toArray()
    return total_products


def solve_normal_equations(
    gram_matrix: np.ndarray, rhs: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the exact solution, with 0 along unidentified directions. Raise ArithmeticError if there is none."""
    scale = np.sqrt(counts)
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix / np.outer(scale, scale))
    is_identified = eigenvalues > _TOLERANCE
    basis = eigenvectors[:, is_identified]
    solution = basis @ (basis.T @ (rhs / scale) / eigenvalues[is_identified]) / scale
    if not np.allclose(
        gram_matrix @ solution / counts, rhs / counts, atol=np.sqrt(_TOLERANCE)
    ):
        raise ArithmeticError(
            "the effects of arms, adverts and days could not be fitted"
        )
    return solution
