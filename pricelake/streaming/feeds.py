"""The price and quote publishers for the tick topic, and the streaming pipeline from them to the raw zone."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelake.functions.numbers import finite_or_null
from pricelake.operators.messages import encode_messages, split_malformed
from pricelake.operators.quotes import flatten_quotes, parse_quotes
from pricelake.operators.ticks import LATEST_TICK, live_tick_change, get_latest_ticks
from pricelake.operators.vendor import filter_watchlist
from pricelake.schemas import INTEGER, TABLES, TEXT, TICK, VENDOR_TICK, record
from pricelake.sources.datasets import Dataset
from pricelake.sources.lake import Lake
from pricelake.sources.merged_table import MergedTable
from pricelake.sources.storage import Location
from pricelake.sources.topics import Topic
from pricelake.streaming.batches import (
    await_all,
    repartition_across_cores,
    start_batches,
)
from pricelake.streaming.landing import land_ticks
from pricelake.streaming.portions import start_ordered_stream
from pricelake.workspace import cached

REJECTED_QUOTE_SCHEMA = record(TABLES["quote_payloads"], reason=TEXT)


def publish_prices(
    prices: DataFrame,
    watchlist: DataFrame,
    topic: Topic,
    progress: Location,
    interval: str | None = "2 seconds",
) -> StreamingQuery:
    """Publish a stream of observed prices as ticks, including the change from the previous price.

    Prices are processed in `seq` order (see `start_ordered_stream`). Non-finite prices for watchlist symbols
    count as failed. The last prices are stored in a table under `progress` rather than in keyed state, where a single
    task would have to process all ticks of the most active symbol.
    """
    last_prices = MergedTable(
        progress / "last_prices", record(LATEST_TICK, failed=INTEGER)
    )

    def publish_batch(
        batch: DataFrame, label: str, max_rows_per_symbol: int
    ) -> dict[str, int]:
        watchlist_prices = filter_watchlist(batch, watchlist)
        previous_prices = last_prices.current().drop("failed")
        changes = live_tick_change(
            watchlist_prices.filter(finite_or_null("price").isNotNull()),
            previous_prices,
            watchlist,
            max_rows_per_symbol,
        )
        # Commit the last prices only after publishing. Retries are safe because a topic accepts each label only once.
        published_count = topic.publish(encode_messages(changes, TICK), label)
        failed_count = F.count_if(
            F.col("seq").isNotNull() & finite_or_null("price").isNull()
        ).alias("failed")
        state = get_latest_ticks(
            previous_prices.unionByName(watchlist_prices.select(*LATEST_TICK.names)),
            failed_count,
        )
        totals = last_prices.commit(label, state, failed=F.sum("failed"))
        return {"published": published_count, "failed": totals["failed"] or 0}

    return start_ordered_stream(prices, publish_batch, progress, interval)


def publish_quotes(
    payloads: DataFrame,
    watchlist: DataFrame,
    topic: Topic,
    progress: Location,
    rejected_location: Location,
    interval: str | None = "60 seconds",
) -> StreamingQuery:
    """Publish a stream of vendor responses as ticks, keyed by the requested symbol.

    Invalid responses for watchlist symbols are written to `rejected_location` with a rejection reason.
    """

    def publish_batch(batch: DataFrame, label: str) -> dict[str, int]:
        parsed_df = parse_quotes(
            repartition_across_cores(filter_watchlist(batch, watchlist))
        )
        with cached(
            parsed_df.withColumn(
                "payload", F.when(F.col("reason").isNotNull(), F.col("payload"))
            )
        ) as watchlist_quotes:
            valid_df, malformed_df = split_malformed(watchlist_quotes)
            messages = encode_messages(
                flatten_quotes(valid_df), VENDOR_TICK, key="message_key"
            )
            return {
                "successful": topic.publish(messages, label),
                "failed": Dataset(rejected_location).append_once(
                    malformed_df.select(*REJECTED_QUOTE_SCHEMA.names), label
                ),
            }

    return start_batches(payloads, publish_batch, progress, interval)


def run_tick_feeds(
    prices: DataFrame,
    payloads: DataFrame,
    watchlist: DataFrame,
    topic: Topic,
    lake: Lake,
    follow: bool = False,
) -> None:
    """Run both publishers and the consumer that ingests their topic, partitioned by event hour.

    With `follow`, all three run indefinitely, and a failure in one stops the others. Otherwise they process
    the available data and return. Each has its own checkpoint in the lake and can be restarted independently.
    """
    trigger_kwargs = {} if follow else {"interval": None}
    rejected_location = lake.rejected("quotes")
    with ExitStack() as stack:

        def stop_on_exit(query: StreamingQuery) -> StreamingQuery:
            stack.callback(query.stop)
            return query

        publishers = [
            stop_on_exit(
                publish_prices(
                    prices,
                    watchlist,
                    topic,
                    lake.progress("publish_prices"),
                    **trigger_kwargs
                )
            ),
            stop_on_exit(
                publish_quotes(
                    payloads,
                    watchlist,
                    topic,
                    lake.progress("publish_quotes"),
                    rejected_location,
                    **trigger_kwargs
                )
            ),
        ]
        if not follow:
            await_all(*publishers)
        progress = lake.progress("land_ticks")
        consumer = land_ticks(
            topic.stream(),
            lake,
            progress,
            time_column="timestamp",
            keep_empty=True,
            **trigger_kwargs
        )
        await_all(*publishers, stop_on_exit(consumer))
