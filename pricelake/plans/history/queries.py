"""Analytics on the vendor's latest daily bars. Returns are fractions, not adjusted for splits."""

from pyspark.sql import DataFrame, SparkSession

from pricelake.operators import correlation, indicators, market, mean_reversion, returns
from pricelake.operators.similar_charts import similar_charts
from pricelake.plans.inputs import read_daily_bars, read_watched_bars


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly, monthly and quarterly bars."""
    return returns.period_bars(
        read_daily_bars(spark, data_dir, "open", "high", "low", "volume")
    )


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's overnight gap, return with and without dividends, and cumulative growth."""
    return returns.daily_returns(read_daily_bars(spark, data_dir, "open", "dividends"))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and losers among the watchlist symbols."""
    return market.top_movers(read_watched_bars(spark, data_dir, "open"))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily count and volume of advancing and declining symbols, and the advance-decline line."""
    return market.market_breadth(read_daily_bars(spark, data_dir, "volume"))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which the 20-day and 50-day moving averages of a symbol's close cross."""
    return indicators.moving_average_crossovers(read_daily_bars(spark, data_dir))


def rolling_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-day price bands and rolling volatility per symbol and day."""
    return indicators.rolling_bands(read_daily_bars(spark, data_dir))


def year_highs_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's 52-week closing high and low, and flag the days that set new ones."""
    return indicators.year_highs_lows(read_daily_bars(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a symbol traded at least three times its baseline volume."""
    return indicators.volume_spikes(read_daily_bars(spark, data_dir, "volume"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and recovery date."""
    return returns.max_drawdown(read_daily_bars(spark, data_dir))


def watchlist_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an equal-weighted index of the watchlist symbols, rebalanced daily, with a base value of 100."""
    return market.equal_weight_index(read_watched_bars(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta relative to the overall market."""
    return market.market_beta(read_daily_bars(spark, data_dir))


def symbol_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's annual return, volatility, Sharpe ratio and historical tail loss."""
    return returns.risk_summary(read_daily_bars(spark, data_dir))


def momentum_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next month's return for each three-month momentum quintile."""
    return market.momentum_quintile_returns(read_daily_bars(spark, data_dir))


def macd_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and the MACD and signal lines over each symbol's full history."""
    return indicators.macd_lines(read_daily_bars(spark, data_dir))


def wilder_rsi_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-day relative strength index (RSI) and average true range (ATR) for each bar."""
    return indicators.wilder_rsi_atr(read_daily_bars(spark, data_dir, "high", "low"))


def breakout_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a 20-day breakout strategy with a 10% trailing stop and return its trades."""
    return indicators.breakout_trades(read_daily_bars(spark, data_dir))


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five most correlated peers by daily return."""
    return correlation.correlated_peers(read_daily_bars(spark, data_dir))


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into connected components linked by strongly correlated returns."""
    return correlation.correlation_clusters(read_daily_bars(spark, data_dir))


def mean_reverting_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's best pairing for a mean-reverting price spread."""
    return mean_reversion.mean_reverting_pairs(read_daily_bars(spark, data_dir))


def approx_similar_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find an approximate nearest neighbor of each symbol's latest 20-day price pattern in other symbols' history."""
    return similar_charts(read_daily_bars(spark, data_dir))
