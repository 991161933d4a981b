"""Models trained on the vendor's latest daily bars."""

from pyspark.sql import DataFrame, SparkSession

from pricelake.jobs.training import train_and_test
from pricelake.models import (
    anomalies,
    garch,
    market_factor,
    next_day,
    portfolio,
    regimes,
    segments,
)
from pricelake.plans.inputs import (
    TEST_START,
    read_daily_bars,
    create_scratch_lake,
    read_watched_bars,
)


def forecast_next_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a next-day volume model, and return its forecasts for the test period."""
    return train_and_test(
        next_day.VOLUME,
        read_daily_bars(spark, data_dir, "volume"),
        create_scratch_lake(spark),
        TEST_START,
    ).scored


def predict_next_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier for whether the next close is higher, and return its test-period probabilities."""
    return train_and_test(
        next_day.DIRECTION,
        read_daily_bars(spark, data_dir),
        create_scratch_lake(spark),
        TEST_START,
    ).scored


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model to each symbol's returns and forecast next-day volatility."""
    return garch.garch_volatility(read_daily_bars(spark, data_dir))


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's loading on the dominant common factor of all daily returns."""
    return market_factor.market_factor_loadings(read_daily_bars(spark, data_dir))


def segment_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into four segments by price level, volume and daily price movement."""
    return segments.segment_symbols(
        segments.symbol_features(read_daily_bars(spark, data_dir, "volume"))
    )


def anomalous_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test-period bars by their distance from the symbol's baseline return, range and volume."""
    return anomalies.score_bar_anomalies(
        read_daily_bars(spark, data_dir, "high", "low", "volume"), TEST_START
    )


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each symbol's daily volatility regime as calm or turbulent, using a model fitted on all symbols."""
    return_histories = regimes.return_histories(read_daily_bars(spark, data_dir))
    return regimes.label_regimes(
        return_histories, regimes.fit_regimes(return_histories)
    )


def minimum_variance_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fully invested, long-only portfolio of watchlist symbols that minimizes daily variance."""
    return portfolio.minimum_variance_portfolio(read_watched_bars(spark, data_dir))
