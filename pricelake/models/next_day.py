"""Linear models of a symbol's next bar, pooled over all symbols and fitted with MLlib.

Every feature of an example comes from earlier bars. A fitted model is just its coefficients, so it
is saved as a small record and scores inside generated code.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.operators.returns import (
    bar_number,
    symbol_date_window,
    preceding_window,
    with_returns,
)
from pricelake.sources.storage import Location
from pricelake.workspace import checkpoint_eagerly

# An unadjusted split looks like a huge return, which must not dominate a fit.
_MAX_ABS_RETURN = 0.1


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight per feature column."""

    intercept: float
    weights: dict[str, float]

    def score(self) -> Column:
        """The weighted sum of an example's features."""
        return sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )

    def save(self, location: Location) -> None:
        """Store the model under a new file name."""
        location.write_record(asdict(self))

    @classmethod
    def load(cls, location: Location) -> LinearModel:
        """Read a saved model."""
        return cls(**location.read_record())


@dataclass(frozen=True)
class PredictionTask:
    """Something to predict: how `closed_bars` become examples, and how those are learned and scored.

    Examples that are `discrete` take few distinct values. They are counted first, so that an iterative
    learner passes over a small weighted table instead of all bars.
    """

    name: str
    examples: Callable[[DataFrame], DataFrame]
    target: str
    prediction: str
    learner: Callable[[], LinearRegression | LogisticRegression]
    link: Callable[[Column], Column]
    untrained: LinearModel
    discrete: bool = False

    def fit(self, examples: DataFrame) -> LinearModel:
        """Learn the weights. Without examples, the untrained model stands."""
        if examples.isEmpty():
            return self.untrained
        features = list(self.untrained.weights)
        labelled = examples.select(
            *features, F.col(self.target).cast("double").alias("label")
        )
        learner = self.learner()
        if self.discrete:
            labelled = checkpoint_eagerly(labelled.groupBy(*labelled.columns).count())
            learner.setWeightCol("count")
        fitted = learner.fit(
            labelled.withColumn("features", array_to_vector(F.array(*features)))
        )
        return LinearModel(
            fitted.intercept,
            dict(zip(features, fitted.coefficients.toArray().tolist())),
        )

    def score(self, examples: DataFrame, model: LinearModel) -> DataFrame:
        """Each example's target beside its prediction."""
        return examples.select(
            "symbol",
            "date",
            self.target,
            self.link(model.score()).alias(self.prediction),
        )

    def mean_squared_error(self) -> Column:
        """An aggregate over scored examples."""
        return F.avg((F.col(self.prediction) - F.col(self.target).cast("double")) ** 2)


def _clipped_previous_return() -> Column:
    return F.greatest(
        F.least(
            F.lag("daily_return").over(symbol_date_window()), F.lit(_MAX_ABS_RETURN)
        ),
        F.lit(-_MAX_ABS_RETURN),
    )


def volume_examples(bars: DataFrame) -> DataFrame:
    """The `log_volume` of every bar that has 20 earlier ones with a volume, and its features."""
    volumes = with_returns(bars.filter(F.col("volume") >= 0)).withColumn(
        "log_volume", F.log1p("volume")
    )
    examples = volumes.select(
        *("symbol", "date", "log_volume"),
        F.lag("log_volume").over(symbol_date_window()).alias("last_day"),
        F.avg("log_volume").over(preceding_window(5)).alias("last_week"),
        F.avg("log_volume").over(preceding_window(20)).alias("last_month"),
        F.avg("log_volume")
        .over(symbol_date_window().rowsBetween(Window.unboundedPreceding, -1))
        .alias("long_run"),
        F.abs(_clipped_previous_return()).alias("last_move_size"),
        bar_number().alias("number"),
    )
    return examples.filter(F.col("number") > 20).drop("number")


def direction_examples(bars: DataFrame) -> DataFrame:
    """Whether each bar with 21 earlier ones `went_up`, and its features."""
    moves = with_returns(bars).withColumn(
        "direction",
        F.signum(F.col("close") - F.lag("close").over(symbol_date_window())),
    )
    direction = F.col("direction")
    previous = F.lag(direction).over(symbol_date_window())
    examples = moves.select(
        *("symbol", "date"),
        (direction > 0).alias("went_up"),
        (previous > 0).cast("double").alias("rose"),
        (previous == 0).cast("double").alias("stayed"),
        F.avg((direction == 0).cast("double"))
        .over(preceding_window(20))
        .alias("flat_share"),
        F.round(_clipped_previous_return(), 3).alias("last_move"),
        bar_number().alias("number"),
    )
    return examples.filter(F.col("number") > 21).drop("number")


VOLUME = PredictionTask(
    name="next_volume",
    examples=volume_examples,
    target="log_volume",
    prediction="forecast",
    learner=lambda: LinearRegression(solver="normal", regParam=1e-6),
    link=lambda score: score,
    untrained=LinearModel(
        0.0,
        {
            "last_day": 0.0,
            "last_week": 0.0,
            "last_month": 1.0,
            "long_run": 0.0,
            "last_move_size": 0.0,
        },
    ),
)

DIRECTION = PredictionTask(
    name="next_direction",
    examples=direction_examples,
    target="went_up",
    prediction="probability",
    learner=lambda: LogisticRegression(regParam=1e-4, tol=1e-5),
    link=lambda score: 1 / (1 + F.exp(-score)),
    untrained=LinearModel(
        0.0, {"rose": 0.0, "stayed": 0.0, "flat_share": 0.0, "last_move": 0.0}
    ),
    discrete=True,
)
