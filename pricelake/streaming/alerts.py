"""Alerts on large moves in live prices. Previously raised alerts are the only state."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelake.functions.frames import join_group_values
from pricelake.functions.numbers import is_positive, percent_change
from pricelake.functions.times import utc_date
from pricelake.operators.daily import BAR_KEY
from pricelake.operators.returns import symbol_date_window
from pricelake.schemas import DATE, INTEGER, NUMBER, TEXT, TIME, record
from pricelake.session import limit_task_size
from pricelake.sources.datasets import Dataset, partition_values
from pricelake.streaming.live_view import LiveView
from pricelake.streaming.portions import start_ordered_stream


@dataclass(frozen=True)
class PriceAlerts(LiveView):
    """One alert per symbol, date and direction, raised when a price moves at least `percent` from the previous close."""

    name = "price_alerts"
    percent: float = 3.0

    _KEY = record(symbol=TEXT, date=DATE, direction=TEXT)
    _CAUSE = record(
        seq=INTEGER,
        timestamp=TIME,
        price=NUMBER,
        previous_close=NUMBER,
        move_percent=NUMBER,
    )

    def start(
        self, prices: DataFrame, bars: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Consume a price stream in `seq` order (see `start_ordered_stream`). `bars` is read once, at startup."""
        closes = self._stored_closes(bars)

        def raise_alerts(
            batch: DataFrame, label: str, _max_rows_per_symbol: int
        ) -> dict[str, int]:
            dates = partition_values(batch, "date")
            if not dates:
                return {"alerts": 0}
            existing_alerts = self._alerts.read(
                self._KEY, [f"date={day}" for day in dates]
            )
            moves = self._first_moves(batch, _previous_closes(closes, dates))
            return {
                "alerts": self._alerts.append_once(
                    moves.join(existing_alerts, self._KEY.names, "left_anti"), label
                )
            }

        ticks = (
            prices.filter(is_positive("price"))
            .withColumn("date", utc_date("timestamp"))
            .drop("volume")
        )
        return start_ordered_stream(ticks, raise_alerts, self.progress, interval)

    def read(self) -> DataFrame:
        """Read the alerts raised so far."""
        return self._alerts.read(record(self._KEY, self._CAUSE))

    @property
    def _alerts(self) -> Dataset:
        return Dataset(self.location, ["date"])

    def _stored_closes(self, bars: DataFrame) -> DataFrame:
        """Materialize each close with the last date it applies as the previous close, partitioned by that date's month."""
        last_day = F.lead("date", 1).over(symbol_date_window())
        validity_ranges = bars.select(
            "symbol",
            "date",
            "close",
            F.coalesce(last_day, F.lit(date.max)).alias("last_day"),
        )
        closes_by_month = validity_ranges.withColumn(
            "month", F.trunc("last_day", "month")
        )
        table = Dataset(self.progress / "closes", ["month"])
        with limit_task_size(bars.sparkSession):
            table.replace(closes_by_month)
        return table.read(closes_by_month.schema)

    def _first_moves(self, ticks: DataFrame, closes: DataFrame) -> DataFrame:
        move_percent = percent_change("price", "previous_close")
        direction = F.when(move_percent >= self.percent, "up").when(
            move_percent <= -self.percent, "down"
        )
        moves = join_group_values(ticks, closes, BAR_KEY).withColumns(
            {"move_percent": move_percent, "direction": direction}
        )
        first_move_aggs = (
            F.min_by(name, "seq").alias(name) for name in self._CAUSE.names
        )
        return (
            moves.filter(F.col("direction").isNotNull())
            .groupBy(*self._KEY.names)
            .agg(*first_move_aggs)
        )


def _previous_closes(closes: DataFrame, dates: Collection[str]) -> DataFrame:
    """Return each symbol's previous close for each of `dates`. For live ticks, only the latest partitions are read."""
    date_array = F.lit(sorted(dates)).cast("array<date>")
    recent_closes = closes.filter(
        F.col("month") >= F.trunc(F.array_min(date_array), "month")
    )
    dates_in_range = F.filter(
        date_array, lambda day: (day > F.col("date")) & (day <= F.col("last_day"))
    )
    return recent_closes.select(
        "symbol",
        F.explode(dates_in_range).alias("date"),
        F.col("close").alias("previous_close"),
    )
