"""Tests for the models against local reference implementations, holdout baselines, and synthetic ground truth."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricelake.jobs.training import score_with_latest_model, train_and_test
from pricelake.models import ConvergenceWarning, next_day, regimes, segments
from pricelake.models.anomalies import score_bar_anomalies
from pricelake.models.garch import garch_volatility
from pricelake.models.market_factor import market_factor_loadings
from pricelake.models.portfolio import minimum_variance_portfolio
from pricelake.plans.inputs import TEST_START
from pricelake.sources.lake import Lake
from tests.support import (
    assert_rows,
    assert_same_table,
    make_daily_bars,
    day,
    collect_rows,
    collect_symbol_histories,
)


def returns_by_symbol(bars_df):
    return {
        symbol: (history.close / history.close.shift() - 1).dropna()
        for symbol, history in collect_symbol_histories(bars_df).items()
    }


def split(examples):
    examples = pd.concat(examples)
    return examples[examples.index < TEST_START], examples[examples.index >= TEST_START]


def test_volume_model_matches_moving_average_regression_baseline(market, lake):
    def build_examples(bars):
        log_volume = np.log1p(bars.volume[bars.volume >= 0])
        moving_averages = {
            window: log_volume.shift().rolling(window).mean() for window in (1, 5, 20)
        }
        return pd.DataFrame(
            {"actual": log_volume, "constant": 1.0, **moving_averages}
        ).iloc[20:]

    train, test = split(map(build_examples, collect_symbol_histories(market).values()))
    weights = np.linalg.lstsq(train.iloc[:, 1:], train.actual)[0]
    baseline_mse = np.mean((test.iloc[:, 1:] @ weights - test.actual) ** 2)

    result = train_and_test(next_day.VOLUME, market, lake, TEST_START)
    predictions = result.scored.toPandas()
    assert sorted(predictions.log_volume) == pytest.approx(sorted(test.actual))
    assert result.mean_squared_error == pytest.approx(
        np.mean((predictions.forecast - predictions.log_volume) ** 2)
    )
    assert np.sqrt(result.mean_squared_error) <= 1.01 * np.sqrt(baseline_mse)


def test_direction_model_matches_conditional_frequency_baseline(market, lake):
    def build_examples(bars):
        direction = np.sign(bars.close.diff())
        return pd.DataFrame(
            {"went_up": direction > 0, "before": direction.shift()}
        ).iloc[21:]

    train, test = split(map(build_examples, collect_symbol_histories(market).values()))
    baseline_mse = np.mean(
        (test.before.map(train.groupby("before").went_up.mean()) - test.went_up) ** 2
    )

    result = train_and_test(next_day.DIRECTION, market, lake, TEST_START)
    predictions = result.scored.toPandas()
    assert (len(predictions), predictions.went_up.sum()) == (
        len(test),
        test.went_up.sum(),
    )
    assert predictions.probability.between(0, 1).all()
    assert result.mean_squared_error <= baseline_mse + 0.001


@pytest.mark.parametrize(
    "task", [next_day.VOLUME, next_day.DIRECTION], ids=lambda task: task.name
)
def test_saved_model_scores_without_target_leakage(market, lake, task):
    with pytest.raises(FileNotFoundError):
        score_with_latest_model(task, market, lake, TEST_START)
    result = train_and_test(task, market, lake, TEST_START)
    assert_same_table(
        score_with_latest_model(task, market, lake, TEST_START), result.scored
    )

    scale_factor = F.when(F.col("date") >= TEST_START, 3).otherwise(1)
    perturbed_df = market.withColumns(
        {name: F.col(name) * scale_factor for name in ("close", "volume")}
    )
    retrained = train_and_test(
        task, perturbed_df, Lake(lake.spark, f"{lake.root}-altered"), TEST_START
    )
    first_day_scores = (
        run.scored.where(F.col("date") == TEST_START).drop(task.target)
        for run in (retrained, result)
    )
    assert_same_table(*first_day_scores)


@pytest.mark.parametrize("test_start", [day(0), day(30)])
def test_models_handle_empty_or_constant_training_data(spark, lake, test_start):
    bars_df = make_daily_bars(spark, {"flat": [5.0] * 40}).withColumn(
        "volume", F.lit(99)
    )
    volume_result, direction_result = (
        train_and_test(task, bars_df, lake, test_start)
        for task in (next_day.VOLUME, next_day.DIRECTION)
    )
    assert volume_result.mean_squared_error == pytest.approx(0)
    assert 0 <= direction_result.mean_squared_error <= 0.25


def garch_loss(returns, alpha, beta):
    long_run_variance = np.mean(returns**2)
    variance = long_run_variance + 0 * alpha
    loss = 0.0
    for daily_return in returns:
        loss += np.log(variance) + daily_return**2 / variance
        variance = (
            (1 - alpha - beta) * long_run_variance
            + alpha * daily_return**2
            + beta * variance
        )
    return loss / len(returns), np.sqrt(variance)


def test_garch_fit_is_consistent_and_no_worse_than_grid_search(market):
    returns = {
        symbol: r.to_numpy()
        for symbol, r in returns_by_symbol(market).items()
        if len(r) >= 100 and r.any()
    }
    param_grid = (
        np.array([(alpha, beta) for alpha in range(20) for beta in range(20 - alpha)]).T
        / 20
    )
    rows = collect_rows(garch_volatility(market))
    assert sorted(row[0] for row in rows) == sorted(returns)
    for symbol, count, long_run_variance, alpha, beta, loss, volatility in rows:
        symbol_returns = returns[symbol]
        assert min(alpha, beta) >= 0 and alpha + beta <= 0.99
        assert (count, long_run_variance) == pytest.approx(
            (len(symbol_returns), np.mean(symbol_returns**2))
        )
        assert (loss, volatility) == pytest.approx(
            garch_loss(symbol_returns, alpha, beta)
        )
        assert loss <= garch_loss(symbol_returns, *param_grid)[0].min() + 1e-12


@pytest.mark.parametrize("max_cells", [4_000_000, 20_000])
def test_factor_loadings_match_first_singular_vector(market, max_cells):
    eligible_returns = {
        symbol: r
        for symbol, r in returns_by_symbol(market).items()
        if len(r) >= 60 and r.min() < r.max()
    }
    matrix = pd.DataFrame(
        {symbol: (r - r.mean()) / r.std() for symbol, r in eligible_returns.items()}
    ).fillna(0)
    _, singular_values, vt = np.linalg.svd(matrix, full_matrices=False)
    loadings = vt[0] * np.sign(vt[0].sum())
    explained_variance_ratio = float(
        singular_values[0] ** 2 / np.sum(singular_values**2)
    )
    expected = [
        (symbol, float(loading), explained_variance_ratio)
        for symbol, loading in zip(eligible_returns, loadings)
    ]
    assert_rows(market_factor_loadings(market, max_cells=max_cells), expected)


def test_segments_converge_with_inertia_no_worse_than_movement_quartiles(market):
    segments_df = segments.segment_symbols(segments.symbol_features(market))
    expected = (
        (
            symbol,
            np.log(b.close).mean(),
            np.log1p(b.volume.fillna(0).clip(0)).mean(),
            b.close.pct_change().abs().mean(),
        )
        for symbol, b in collect_symbol_histories(market).items()
        if len(b) >= 60
    )
    assert_rows(segments_df.drop("segment"), expected)

    assignments = segments_df.toPandas()
    points = assignments[list(segments.FEATURES)].apply(
        lambda feature: (feature - feature.mean()) / feature.std(ddof=0)
    )

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(assignments.segment).mean()
    nearest_centroid = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.mean(nearest_centroid == assignments.segment) >= 0.98
    assert compute_inertia(assignments.segment) <= compute_inertia(
        pd.qcut(assignments.movement.rank(method="first"), 4, labels=False)
    )


@pytest.mark.parametrize("symbols", [1, 3, 5])
def test_segment_count_matches_distinct_feature_vectors_up_to_limit(spark, symbols):
    closes = {
        f"{level}-{replica}": [2.0**level] * 60
        for level in range(symbols)
        for replica in range(1 + 20 * (level == 0))
    }
    segments_df = segments.segment_symbols(
        segments.symbol_features(make_daily_bars(spark, closes))
    )
    assert segments_df.select("segment").distinct().count() == min(symbols, 4)


def test_anomaly_scores_are_mahalanobis_distances(market):
    def generate_expected_rows():
        for symbol, bars in collect_symbol_histories(market).items():
            bars = bars.assign(gain=bars.close / bars.close.shift() - 1).iloc[1:]
            bars = bars.query("volume > 0 and high >= low > 0")
            features = np.column_stack(
                [bars.gain, np.log(bars.high / bars.low), np.log(bars.volume)]
            )
            is_train = bars.index < TEST_START
            train = features[is_train]
            if (
                len(train) >= 60
                and np.ptp(train, axis=0).all()
                and np.linalg.det(np.corrcoef(train.T)) >= 1e-6
            ):
                for date, deviation in zip(
                    bars.index[~is_train], features[~is_train] - train.mean(axis=0)
                ):
                    score = float(
                        np.sqrt(deviation @ np.linalg.solve(np.cov(train.T), deviation))
                    )
                    yield symbol, date, score, score > 5

    assert_rows(score_bar_anomalies(market, TEST_START), generate_expected_rows())


def test_regime_model_recovers_synthetic_regimes_in_unseen_symbols(spark):
    rng = np.random.default_rng(8)

    def simulate_histories(num_symbols):
        is_turbulent = (
            np.arange(400) + rng.integers(0, 160, (num_symbols, 1))
        ) % 160 < 40
        log_returns = rng.normal(
            0, np.where(is_turbulent, 3, 1) * rng.uniform(0.002, 0.03, (num_symbols, 1))
        )
        closes = {
            f"{i:03d}": 100 * np.exp(row.cumsum()) for i, row in enumerate(log_returns)
        }
        return regimes.return_histories(make_daily_bars(spark, closes)), is_turbulent

    model = regimes.fit_regimes(simulate_histories(40)[0])
    holdout_df, is_turbulent = simulate_histories(20)
    labels = (
        regimes.label_regimes(holdout_df, model).orderBy("symbol", "date").toPandas()
    )
    assert model.variances[1] / model.variances[0] == pytest.approx(9, rel=0.2)
    assert np.mean((labels.regime == "turbulent") == is_turbulent.ravel()) > 0.95


def test_every_bar_is_assigned_a_regime(market):
    histories_df = regimes.return_histories(market)
    labels = regimes.label_regimes(
        histories_df, regimes.fit_regimes(histories_df)
    ).toPandas()
    assert len(labels) == market.count()
    assert labels.turbulent_probability.between(0, 1).all()
    assert set(labels.regime[labels.symbol == "flat"]) == {"calm"}
    median_abs_returns = labels.daily_return.abs().groupby(labels.regime).median()
    assert median_abs_returns["turbulent"] > 1.5 * median_abs_returns["calm"]


def test_portfolio_weights_minimise_variance(market):
    returns = pd.DataFrame(
        {
            symbol: r
            for symbol, r in returns_by_symbol(market).items()
            if (r != 0).sum() >= 60
        }
    )
    scaled_returns = ((returns - returns.mean()) / np.sqrt(returns.count() - 1)).fillna(
        0
    )
    covariance = (scaled_returns.T @ scaled_returns + np.diag(returns.var())) / 2
    result = (
        minimum_variance_portfolio(market)
        .toPandas()
        .set_index("symbol")
        .loc[returns.columns]
    )

    assert len(result) == len(returns.columns) and result.weight.min() >= 0
    assert result.observations.tolist() == returns.count().tolist()
    assert result.volatility.tolist() == pytest.approx(returns.std().tolist())
    variance = result.weight @ covariance @ result.weight
    assert [result.weight.sum(), *result.portfolio_variance.unique()] == pytest.approx(
        [1, variance]
    )
    assert (covariance @ result.weight).min() >= variance * 0.9995


def test_models_emit_convergence_warning_at_iteration_limit(market):
    with pytest.warns(ConvergenceWarning, match="regime model"):
        regimes.fit_regimes(regimes.return_histories(market), max_passes=1)
    with pytest.warns(ConvergenceWarning, match="segments"):
        segments.segment_symbols(segments.symbol_features(market), max_passes=1)
    with pytest.warns(ConvergenceWarning, match="portfolio"):
        minimum_variance_portfolio(market, max_passes=1)
