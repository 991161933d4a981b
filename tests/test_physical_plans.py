"""Verify that physical plans have the properties needed to scale to large inputs."""

from datetime import date

import pytest

from pricelake.operators.daily import daily_metrics
from pricelake.operators.vendor import filter_date_range, normalize_history
from pricelake.plans.catalog import discover_queries
from pricelake.session import scoped_settings
from pricelake.sources.datasets import Dataset
from pricelake.sources.tables import read_table
from pricelake.workspace import new_scratch_path


def get_physical_plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture
def plan(spark, tiny_data):
    with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        yield lambda name: get_physical_plan(discover_queries()[name](spark, tiny_data))


@pytest.mark.parametrize(
    "name",
    [
        "daily_metrics",
        "tick_change",
        "symbol_coverage",
        "quotes_asof_ticks",
        "missing_trading_days",
        "read_raw_day",
    ],
)
def test_core_operators_avoid_python_udfs_and_cross_joins(plan, name):
    plan_text = plan(name)
    assert not [
        node
        for node in ("Python", "InArrow", "InPandas", "Cartesian", "NestedLoop")
        if node in plan_text
    ]


def test_date_range_filter_is_pushed_down(spark, tiny_data, plan):
    bars = normalize_history(
        filter_date_range(
            read_table(spark, tiny_data, "vendor_history"), date(2025, 12, 22)
        )
    )
    assert (
        "GreaterThanOrEqual(date,2025-12-22), LessThan(date,2025-12-23)"
        in get_physical_plan(bars)
    )


def test_daily_analytics_prune_columns_and_deduplicate_before_shuffle(plan):
    plan_text = plan("max_drawdown")
    assert (
        "ReadSchema: struct<row_id:bigint,symbol:string,date:string,close:double,fetched_at:timestamp>"
        in plan_text
    )
    assert "partial_max(struct(fetched_at" in plan_text
    assert plan_text.count("Exchange") == 2


def test_filter_on_parsed_fields_does_not_reparse_json(plan):
    assert not [
        line
        for line in plan("flatten_quotes").splitlines()
        if "from_json" in line and "Generate" not in line
    ]


def test_daily_metrics_join_does_not_broadcast_bars(spark, tiny_data):
    metrics_df = daily_metrics(read_table(spark, tiny_data, "landed_bars"))
    metrics_df.collect()
    assert "BuildLeft" not in get_physical_plan(metrics_df)


def test_top_movers_applies_limit_before_shuffle(plan):
    assert "10, Partial" in plan("top_movers")


@pytest.fixture
def skewed_bars(spark):
    """Yield bars where a third of the rows share one (symbol, date) key, with AQE thresholds scaled down."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with scoped_settings(spark, settings):
        yield spark.range(0, 90_000, numPartitions=8).selectExpr(
            "DATE '2025-01-01' AS date",
            "string(IF(id % 3 = 0, -1, id % 1000)) AS symbol",
            *(
                f"double(xxhash64(id, '{price_col}')) AS {price_col}"
                for price_col in ("open", "high", "low", "close")
            ),
            "id AS volume",
            "timestamp_micros(id) AS ingestion_time2",
        )


def test_skewed_join_partition_is_split_across_tasks(skewed_bars):
    metrics_df = daily_metrics(skewed_bars)
    assert metrics_df.toArrow().num_rows == 90_000
    assert "skew=true" in get_physical_plan(metrics_df)


def test_skewed_output_partition_is_written_by_multiple_tasks(skewed_bars, lake):
    Dataset(lake.curated("bars"), ["date"]).replace(skewed_bars)
    assert len(lake.curated("bars").glob("date=*/*.parquet")) >= 4


def test_scratch_path_uses_checkpoint_dir_and_scoped_settings_are_restored(
    spark, tmp_path
):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    assert new_scratch_path(spark, "test").startswith(
        checkpoint_dir or spark.sparkContext.getCheckpointDir()
    )
    with scoped_settings(
        spark, {"spark.sql.shuffle.partitions": 3, "spark.pricelake.example": 1}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.pricelake.example", None) is None
