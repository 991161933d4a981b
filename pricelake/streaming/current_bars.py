"""Maintains a table with the latest version of each bar by upserting from the bar topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelake.operators.daily import BAR_KEY, VERSION_ORDER, clean_keyed_bars
from pricelake.operators.messages import decode_messages, split_malformed
from pricelake.schemas import BAR, TEXT, TIME, record
from pricelake.sources.merged_table import MergedTable
from pricelake.streaming.batches import start_batches
from pricelake.streaming.landing import set_aside, drop_accepted_payloads
from pricelake.streaming.live_view import LiveView
from pricelake.workspace import cached


class CurrentBars(LiveView):
    """The latest version of each bar. `origin` marks it as kept, inserted or updated relative to the initial snapshot."""

    name = "current_bars"
    _VERSIONED_BAR = record(BAR, ingestion_time2=TIME)

    def start(
        self, messages: DataFrame, initial_bars: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Consume the bar topic. The first run bootstraps the table from `initial_bars`."""
        table = self._table()
        if table.last_label is None:
            table.commit(
                "start", self._newest(initial_bars).withColumn("origin", F.lit("kept"))
            )

        def merge_batch(batch: DataFrame, label: str) -> dict[str, int]:
            with cached(batch):
                bars, malformed_df = split_malformed(batch)
                table.merge(
                    label,
                    bars,
                    lambda target_df, source_df: self._upserted(
                        target_df, self._newest(source_df)
                    ),
                )
                return {
                    "unusable": set_aside(
                        malformed_df, self.lake.rejected(self.name), label
                    )
                }

        missing_key_reason = F.when(F.col("symbol").isNull(), "no_symbol").when(
            F.col("date").isNull(), "bad_date"
        )
        decoded_df = decode_messages(messages, self._VERSIONED_BAR).withColumn(
            "reason", F.coalesce("reason", missing_key_reason)
        )
        return start_batches(
            drop_accepted_payloads(decoded_df), merge_batch, self.progress, interval
        )

    def read(self) -> DataFrame:
        """Read the table as of the last completed merge."""
        return self._table().read()

    def _table(self) -> MergedTable:
        return MergedTable(
            self.location, record(self._VERSIONED_BAR, origin=TEXT), F.col("date")
        )

    @staticmethod
    def _newest(bars: DataFrame) -> DataFrame:
        latest_version = F.max(F.struct(*VERSION_ORDER)).alias("bar")
        return (
            clean_keyed_bars(bars)
            .filter(F.col("symbol") != "")
            .groupBy(*BAR_KEY)
            .agg(latest_version)
            .select(*BAR_KEY, "bar.*")
        )

    @staticmethod
    def _upserted(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        version = F.struct(*VERSION_ORDER)
        old = F.col("old")
        new = F.col("new")
        origin = (
            F.when(old.isNull(), "inserted")
            .when((F.col("origin") == "kept") & (new > old), "updated")
            .otherwise(F.col("origin"))
        )
        joined_df = target_df.select(*BAR_KEY, version.alias("old"), "origin").join(
            source_df.select(*BAR_KEY, version.alias("new")), list(BAR_KEY), "full"
        )
        return joined_df.withColumn("bar", F.greatest(old, new)).select(
            *BAR_KEY, "bar.*", origin.alias("origin")
        )
