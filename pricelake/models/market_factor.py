"""The first principal component of all symbols' standardised returns.

The number of symbols is unbounded but the number of dates is limited, so the eigenproblem is solved over dates.
Each symbol's loading is then computed by projecting its returns onto the top eigenvector.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators.histories import (
    HistoryBatch,
    collect_histories,
    map_histories,
    sum_over_histories,
)
from pricelake.operators.returns import select_returns
from pricelake.workspace import checkpoint_eagerly

_MAX_PASSES = 200


def market_factor_loadings(
    bars: DataFrame, min_returns: int = 60, max_cells: int = 4_000_000
) -> DataFrame:
    """Return each symbol's `loading` on the dominant common factor, and the factor's `variance_share`.

    `max_cells` limits the size of the matrix that is broadcast and collected. With at most `sqrt(max_cells)`
    dates, one pass gives the exact result; longer calendars require a few passes of subspace iteration.
    """
    is_eligible = (F.size("date") >= min_returns) & (
        F.array_min("daily_return") < F.array_max("daily_return")
    )
    histories = checkpoint_eagerly(
        collect_histories(select_returns(bars), "daily_return").filter(is_eligible)
    )
    exploded_dates = histories.select(F.posexplode("date").alias("position", "date"))
    # A symbol's n standardised returns have a sum of squares of n - 1.
    dates, sum_of_squares = exploded_dates.agg(
        F.collect_set("date"), F.count_if(F.col("position") > 0)
    ).first()
    if not dates:
        return histories.select(
            "symbol", F.lit(0.0).alias("loading"), F.lit(0.0).alias("variance_share")
        )

    calendar = np.array(sorted(dates), dtype="datetime64[D]")
    variance, factor = _top_eigenpair(histories, calendar, max_cells)

    def compute_loadings(batch: HistoryBatch) -> pa.RecordBatch:
        loading = _standardise_returns(batch, calendar) @ factor / np.sqrt(variance)
        return pa.record_batch({"symbol": batch.symbols, "loading": loading})

    loadings = map_histories(
        histories, compute_loadings, "symbol string, loading double"
    )
    return loadings.withColumn("variance_share", F.lit(variance / sum_of_squares))


def _standardise_returns(batch: HistoryBatch, calendar: np.ndarray) -> np.ndarray:
    returns = batch.matrix("daily_return", calendar, np.nan)
    centred = returns - np.nanmean(returns, axis=1, keepdims=True)
    return np.nan_to_num(centred / np.nanstd(returns, axis=1, ddof=1, keepdims=True))


def _top_eigenpair(
    histories: DataFrame, calendar: np.ndarray, max_cells: int
) -> tuple[float, np.ndarray]:
    """Return the top eigenvalue and eigenvector over dates, signed so that the loadings have a non-negative sum."""
    subspace_dim = min(len(calendar), max(2, max_cells // len(calendar)))
    product = np.random.default_rng(0).standard_normal((len(calendar), subspace_dim))
    for _ in range(_MAX_PASSES):
        basis = np.linalg.qr(product).Q
        product, daily_sums = _multiply_gram_matrix(histories, calendar, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        variance = float(eigenvalues[-1])
        component = basis @ eigenvectors[:, -1]
        if (
            np.linalg.norm(product @ eigenvectors[:, -1] - variance * component)
            <= 1e-10 * variance
        ):
            return variance, component if daily_sums @ component >= 0 else -component
    raise ArithmeticError("No factor stands out enough to converge; raise max_cells.")


def _multiply_gram_matrix(
    histories: DataFrame, calendar: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the date-by-date Gram matrix multiplied by `basis`, and the sum of standardised returns per date."""
    broadcast_basis = histories.sparkSession.sparkContext.broadcast(basis)

    def compute_partial_product(batch: HistoryBatch) -> np.ndarray:
        returns = _standardise_returns(batch, calendar)
        return np.column_stack(
            [returns.T @ (returns @ broadcast_basis.value), returns.sum(axis=0)]
        )

    totals = sum_over_histories(histories, compute_partial_product)
    broadcast_basis.unpersist()
    return totals[:, :-1], totals[:, -1]
