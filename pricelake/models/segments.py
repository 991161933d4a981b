"""Cluster symbols by price level, volume and mean absolute daily return."""

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.numbers import non_negative_or_zero
from pricelake.models import ConvergenceWarning
from pricelake.operators.returns import is_non_constant, with_returns
from pricelake.workspace import checkpoint_eagerly

FEATURES = ("log_price", "log_volume", "movement")


def symbol_features(bars: DataFrame, min_bars: int = 60) -> DataFrame:
    """Compute the mean log price, log volume and absolute return for each symbol in `closed_bars`."""
    features = (
        with_returns(bars)
        .groupBy("symbol")
        .agg(
            F.avg(F.ln("close")).alias("log_price"),
            F.avg(F.log1p(non_negative_or_zero("volume"))).alias("log_volume"),
            F.avg(F.abs("daily_return")).alias("movement"),
            F.count("*").alias("bars"),
        )
    )
    return features.filter(F.col("bars") >= min_bars).drop("bars")


def segment_symbols(
    features: DataFrame, num_segments: int = 4, seed: int = 7, max_passes: int = 100
) -> DataFrame:
    """Add a `segment` column by running k-means on standardised `symbol_features`. Warn if `max_passes` is reached."""
    features = checkpoint_eagerly(features)
    stats = (
        F.struct(F.avg(name), F.when(is_non_constant(name), F.stddev_pop(name)))
        for name in FEATURES
    )
    count, *stats = features.agg(F.count("*"), *stats).first()
    if count < 2:
        return features.withColumn("segment", F.lit(0))

    standardised = (
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, stats)
    )
    assembled = features.withColumn("features", array_to_vector(F.array(*standardised)))
    k_means = KMeans(
        k=num_segments,
        seed=seed,
        initSteps=4,
        maxIter=max_passes,
        tol=1e-3,
        predictionCol="segment",
    )
    model = k_means.fit(assembled)
    if model.summary.numIter >= max_passes:
        warnings.warn(
            f"The segments did not converge in {max_passes} passes",
            ConvergenceWarning,
            stacklevel=2,
        )
    return model.transform(assembled).drop("features")
