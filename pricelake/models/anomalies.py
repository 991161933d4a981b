"""Per-symbol anomaly detection based on each bar's return, price range and volume."""

from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators.returns import full_history_window, with_returns

_AXES = "xyz"
_MIN_DETERMINANT = 1e-6

# For standardised features x, y and z with correlations xy, xz and yz: the determinant of the
# correlation matrix, and the quadratic form of its adjugate.
_DETERMINANT = "1 + 2 * xy * xz * yz - xy * xy - xz * xz - yz * yz"
_ADJUGATE_FORM = """
    (1 - yz * yz) * x * x + (1 - xz * xz) * y * y + (1 - xy * xy) * z * z
    + 2 * ((xz * yz - xy) * x * y + (xy * yz - xz) * x * z + (xy * xz - yz) * y * z)
"""


def score_bar_anomalies(
    bars: DataFrame, cutoff: date, threshold: float = 5.0, min_points: int = 60
) -> DataFrame:
    """Score `closed_bars` on or after `cutoff` by Mahalanobis distance, using earlier bars as training data.

    Symbols with too few training bars or a near-singular covariance matrix are skipped.
    """
    is_valid = "daily_return IS NOT NULL AND volume > 0 AND low > 0 AND high >= low"
    features = (
        with_returns(bars)
        .filter(is_valid)
        .selectExpr(
            "symbol",
            "date",
            "daily_return AS x",
            "ln(high / low) AS y",
            "ln(volume) AS z",
        )
    )
    is_train = F.col("date") < cutoff
    window = full_history_window()
    train_cols = {axis: F.when(is_train, F.col(axis)) for axis in _AXES}
    stddev = {
        axis: F.when(
            F.min(value).over(window) < F.max(value).over(window),
            F.stddev_samp(value).over(window),
        )
        for axis, value in train_cols.items()
    }
    standardised = features.select(
        *("symbol", "date"),
        F.count_if(is_train).over(window).alias("points"),
        *(
            F.try_divide(F.col(a) - F.avg(train_cols[a]).over(window), stddev[a]).alias(
                a
            )
            for a in _AXES
        ),
        *(
            F.try_divide(
                F.covar_samp(train_cols[a], train_cols[b]).over(window),
                stddev[a] * stddev[b],
            ).alias(a + b)
            for a, b in combinations(_AXES, 2)
        ),
    )
    determinant = F.expr(_DETERMINANT)
    scorable = standardised.filter(
        ~is_train & (F.col("points") >= min_points) & (determinant >= _MIN_DETERMINANT)
    )
    score = F.sqrt(F.greatest(F.expr(_ADJUGATE_FORM), F.lit(0.0)) / determinant)
    return scorable.select("symbol", "date", score.alias("score")).withColumn(
        "is_anomaly", F.col("score") > threshold
    )
