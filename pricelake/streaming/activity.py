"""Live views of trading activity per symbol.

Each view aggregates a micro-batch into a small summary and merges it into the affected date partitions. The stored
table is the only state, so late ticks are never dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelake.functions.times import utc_date
from pricelake.operators import sessions, sketches
from pricelake.sources.merged_table import MergedTable
from pricelake.streaming.batches import start_batches
from pricelake.streaming.live_view import LiveView
from pricelake.workspace import cached


class FeedSessions(LiveView):
    """Activity sessions per symbol. Late ticks can extend or merge sessions, with no limit on lateness."""

    name = "feed_sessions"

    def start(self, prices: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Consume a stream of observed prices. Stored sessions are split at midnight to avoid rewriting old partitions."""
        session_date = utc_date("session_start")
        table = MergedTable(self.location, sessions.PARTIAL_SESSION, session_date)

        def merge_batch(ticks: DataFrame, label: str) -> None:
            with cached(sessions.build_partial_sessions(ticks)) as partial_sessions:
                table.merge(
                    label,
                    partial_sessions,
                    lambda stored, new: sessions.merge_partial_sessions(
                        stored.unionByName(new), session_date
                    ),
                )

        return start_batches(
            prices.select("symbol", "timestamp"), merge_batch, self.progress, interval
        )

    def read(self) -> DataFrame:
        """Return the sessions merged across midnight, with the inactivity gap before each."""
        return sessions.finalize_sessions(
            MergedTable(self.location, sessions.PARTIAL_SESSION).read()
        )


class BusiestSymbols(LiveView):
    """The most frequent symbols per day, estimated from a fixed-size daily sketch."""

    name = "busiest_symbols"

    def start(self, prices: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Consume a stream of observed prices."""
        table = MergedTable(self.location, sketches.FREQUENT_SYMBOL, F.col("date"))

        def merge_batch(ticks: DataFrame, label: str) -> None:
            with cached(sketches.symbol_counts(ticks)) as counts:
                table.merge(label, counts, sketches.add_to_frequent_symbols)

        return start_batches(
            prices.select("symbol", "timestamp"), merge_batch, self.progress, interval
        )

    def read(self) -> DataFrame:
        """Return each day's most frequent symbols with their estimated tick counts."""
        return sketches.busiest_symbols(
            MergedTable(self.location, sketches.FREQUENT_SYMBOL).read()
        )
