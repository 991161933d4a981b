"""Market-wide metrics, computed from `closed_bars`.

Tables with one row per date or month stay small regardless of the number of symbols.
Only those tables are broadcast or processed with a global window.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricelake.functions.numbers import is_positive, percent_change, integer_divide
from pricelake.operators.returns import (
    symbol_date_window,
    select_returns,
    is_non_constant,
    with_returns,
)
from pricelake.operators.series import Series, total
from pricelake.workspace import checkpoint_eagerly


def _cumulative_date_window() -> WindowSpec:
    return Window.orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def top_movers(bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top gainers and losers by open-to-close change, breaking ties by ascending symbol."""
    change = F.col("daily_change")
    with_change = bars.filter(is_positive("open")).withColumn(
        "daily_change", percent_change("close", "open")
    )
    movers = with_change.filter(change != 0).withColumn(
        "side", F.when(change > 0, "gainer").otherwise("loser")
    )
    # Spark also applies the rank limit before the shuffle, so no single task receives all of a day's symbols.
    position = F.row_number().over(
        Window.partitionBy("date", "side").orderBy(F.abs(change).desc(), "symbol")
    )
    ranked = movers.select(
        "date", "side", position.alias("position"), "symbol", "open", "close", change
    )
    return ranked.filter(F.col("position") <= top_n)


def market_breadth(bars: DataFrame) -> DataFrame:
    """Compute daily counts and volume of advancing and declining symbols, and the advance-decline line."""
    change = F.col("step")
    volume = F.greatest("volume", F.lit(0))
    daily_breadth = (
        bars.withColumn(
            "step", F.col("close") - F.lag("close").over(symbol_date_window())
        )
        .filter(change.isNotNull())
        .groupBy("date")
        .agg(
            F.count_if(change > 0).alias("advancers"),
            F.count_if(change < 0).alias("decliners"),
            F.count_if(change == 0).alias("unchanged"),
            F.sum(F.when(change > 0, volume).otherwise(0)).alias("advancing_volume"),
            F.sum(F.when(change < 0, volume).otherwise(0)).alias("declining_volume"),
        )
    )
    return daily_breadth.withColumn(
        "advance_decline_line",
        F.sum(F.expr("advancers - decliners")).over(_cumulative_date_window()),
    )


def equal_weight_index(bars: DataFrame, base_level: float = 100.0) -> DataFrame:
    """Compute an equal-weighted price index, rebalanced daily across the symbols that have a return."""
    index_returns = (
        with_returns(bars)
        .groupBy("date")
        .agg(
            F.count("daily_return").alias("members"),
            F.coalesce(F.avg("daily_return"), F.lit(0.0)).alias("index_return"),
            F.stddev_samp("daily_return").alias("dispersion"),
        )
    )
    return index_returns.withColumn(
        "index_level",
        base_level
        * F.product(1 + F.col("index_return")).over(_cumulative_date_window()),
    )


def market_beta(bars: DataFrame, min_observations: int = 60) -> DataFrame:
    """Fit a least-squares regression of each symbol's returns on the equal-weighted market return."""
    returns = select_returns(bars)
    market_returns = returns.groupBy("date").agg(
        F.avg("daily_return").alias("market_return")
    )
    symbol_return = F.col("daily_return")
    market_return = F.col("market_return")
    covariance = F.covar_pop(symbol_return, market_return)
    slope = F.try_divide(covariance, F.var_pop(market_return))
    beta = F.when(
        is_non_constant(market_return),
        F.when(is_non_constant(symbol_return), slope).otherwise(0.0),
    )
    return (
        returns.join(F.broadcast(market_returns), "date")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("observations"),
            beta.alias("beta"),
            (F.avg(symbol_return) - beta * F.avg(market_return)).alias("alpha"),
            F.when(
                is_non_constant(symbol_return),
                beta * F.try_divide(covariance, F.var_pop(symbol_return)),
            ).alias("r_squared"),
        )
        .filter(F.col("observations") >= min_observations)
    )


def momentum_quintile_returns(bars: DataFrame, lookback_months: int = 3) -> DataFrame:
    """Rank symbols into monthly quintiles by trailing return and compute each quintile's mean next-month return."""
    close = F.col("close")
    monthly_closes = bars.groupBy(
        "symbol", F.trunc("date", "month").alias("month")
    ).agg(F.max_by(close, "date").alias("close"))
    month_window = Window.partitionBy("symbol").orderBy(
        F.year("month") * 12 + F.month("month")
    )
    with_momentum = monthly_closes.select(
        "month",
        "symbol",
        (
            close
            / F.max(close).over(
                month_window.rangeBetween(-lookback_months, -lookback_months)
            )
            - 1
        ).alias("momentum"),
        (F.max(close).over(month_window.rangeBetween(1, 1)) / close - 1).alias(
            "following"
        ),
    )
    members = checkpoint_eagerly(with_momentum.filter(F.col("momentum").isNotNull()))
    ranked = (
        Series.of(members, ["month"], ["momentum", "symbol"])
        .running(rank=total(F.lit(1)))
        .rows
    )
    quintile = (integer_divide(5 * (F.col("rank") - 1), F.col("count")) + 1).cast("int")
    return (
        ranked.join(F.broadcast(members.groupBy("month").count()), "month")
        .groupBy("month", quintile.alias("quintile"))
        .agg(
            F.count("*").alias("members"),
            F.avg("momentum").alias("mean_momentum"),
            F.count("following").alias("held"),
            F.avg("following").alias("next_return"),
        )
    )
