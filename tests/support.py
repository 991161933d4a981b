"""Helpers for building small test tables and comparing results."""

import json
import math
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricelake.schemas import BAR, TABLES

FIRST_DAY = date(2025, 1, 1)


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def day(offset: int) -> date:
    """Return the date `offset` days after `FIRST_DAY`."""
    return FIRST_DAY + timedelta(days=int(offset))


def make_quote_payload(
    symbol="AAA", price="98.7500", volume="1200", change="-1.2500", percent="-1.2345%"
) -> str:
    """Build a synthetic vendor quote response as JSON."""
    field_names = (
        "01. symbol",
        "05. price",
        "06. volume",
        "09. change",
        "10. change percent",
    )
    return json.dumps(
        {
            "Global Quote": dict(
                zip(field_names, (symbol, price, volume, change, percent))
            )
        }
    )


def make_arrow_table(schema: StructType, rows: Iterable[dict | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples in schema order or from dictionaries. Missing fields are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | Sequence]
) -> DataFrame:
    """Create a DataFrame with the given schema, or with the schema of the named input table."""
    schema = TABLES[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_daily_bars(
    spark: SparkSession, closes: dict[str, Sequence[float]]
) -> DataFrame:
    """Build daily bars from each symbol's closing prices on consecutive days, skipping days with a NaN close."""
    rows = (
        {"symbol": symbol, "date": day(offset), "close": float(close)}
        for symbol, history in closes.items()
        for offset, close in enumerate(history)
        if not math.isnan(close)
    )
    return frame(spark, BAR, rows)


def collect_symbol_histories(bars: DataFrame) -> dict[str, pd.DataFrame]:
    """Collect each symbol's bars into a date-indexed pandas DataFrame for brute-force reference implementations."""
    bars_pdf = bars.toArrow().to_pandas().sort_values("date").set_index("date")
    return dict(list(bars_pdf.groupby("symbol")))


def write_tables(directory: Path, **tables: Iterable[dict | Sequence]) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def _to_normalised_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = (
        pa.timestamp("us", "UTC") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    )
    return table.cast(pa.schema(zip(table.column_names, types)))


def _sort_key(row: Sequence) -> tuple:
    non_float_keys = [
        (value is None, value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return repr(non_float_keys), [
        f"{value + 0.0:.6e}" if isinstance(value, float) else str(value is None)
        for value in row
    ]


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timestamps converted to UTC."""
    columns = (column.to_pylist() for column in _to_normalised_table(result).columns)
    return [
        tuple(v.astimezone(UTC) if isinstance(v, datetime) else v for v in row)
        for row in zip(*columns)
    ]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected


def assert_rows(
    result: DataFrame | pa.Table, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the result contains exactly the expected rows in any order, comparing floats within `tolerance`."""
    actual = sorted(collect_rows(result), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_table(
    result: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two results have the same schema and rows."""
    result = _to_normalised_table(result)
    expected = _to_normalised_table(expected)
    assert (
        result.schema == expected.schema
    ), f"{result.schema}\nis not\n{expected.schema}"
    assert_rows(result, collect_rows(expected))
