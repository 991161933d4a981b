"""Explicit schemas for records and input tables. The library never uses schema inference."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BYTES = BinaryType()
DATE = DateType()
INTEGER = LongType()
NUMBER = DoubleType()
TEXT = StringType()
TIME = TimestampType()


def record(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by the named `fields`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


PRICES = ("open", "high", "low", "close")
OHLCV = (*PRICES, "volume")

BAR_VALUES = record(open=NUMBER, high=NUMBER, low=NUMBER, close=NUMBER, volume=INTEGER)
BAR = record(record(date=DATE, symbol=TEXT), BAR_VALUES)
STAMPED_BAR = record(BAR, ingestion_time2=TIME, batch_id=TEXT, batch_date=DATE)
DAILY_METRICS = record(
    daily_open=NUMBER,
    daily_high=NUMBER,
    daily_low=NUMBER,
    daily_volume=INTEGER,
    daily_close=NUMBER,
    daily_change=NUMBER,
)
PROCESSED_BAR = record(STAMPED_BAR, DAILY_METRICS)

TICK = record(
    symbol=TEXT,
    price=NUMBER,
    change=NUMBER,
    percent_change=NUMBER,
    volume=INTEGER,
    timestamp=TIME,
)
VENDOR_TICK = record(
    symbol=TEXT,
    price=NUMBER,
    change=NUMBER,
    percent_change=NUMBER,
    volumes=INTEGER,
    timestamp=TIME,
)
ANY_TICK = record(TICK, volumes=INTEGER)

MESSAGE = record(seq=INTEGER, key=BYTES, value=BYTES, arrived_at=TIME)
ARCHIVED_FILE = record(path=TEXT, content=TEXT, written_at=TIME)

TABLES = {
    "watchlist": record(symbol=TEXT, initial_price=NUMBER),
    "vendor_history": record(
        record(row_id=INTEGER, symbol=TEXT, date=TEXT),
        BAR_VALUES,
        dividends=NUMBER,
        stock_splits=NUMBER,
        fetched_at=TIME,
    ),
    "bar_messages": MESSAGE,
    "raw_bar_files": ARCHIVED_FILE,
    "landed_bars": STAMPED_BAR,
    "price_ticks": record(
        seq=INTEGER, symbol=TEXT, price=NUMBER, volume=INTEGER, timestamp=TIME
    ),
    "quote_payloads": record(
        response_id=INTEGER, symbol=TEXT, payload=TEXT, fetched_at=TIME
    ),
    "tick_messages": MESSAGE,
    "raw_tick_files": ARCHIVED_FILE,
}
