"""Load, repair and query a data lake of equity prices."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricelake.jobs import (
    audit,
    consumers,
    daily,
    repair,
    revisions,
    training,
    warehouse,
)
from pricelake.models import next_day
from pricelake.operators.vendor import closed_bars
from pricelake.plans.catalog import discover_queries
from pricelake.session import build_session, object_store_settings
from pricelake.sources.lake import Lake
from pricelake.sources.raw_zone import ROWS_PER_FILE
from pricelake.sources.tables import read_table, replay_table, stream_table
from pricelake.sources.topics import BATCH_MESSAGES, FileTopic, KafkaTopic, Topic
from pricelake.streaming import feeds, landing, replay
from pricelake.streaming.activity import BusiestSymbols, FeedSessions
from pricelake.streaming.aggregates import (
    PollingCycleCounts,
    DailyMetrics,
    DistinctTicks,
    LatestPrices,
    SlidingStats,
)
from pricelake.streaming.alerts import PriceAlerts
from pricelake.streaming.current_bars import CurrentBars
from pricelake.streaming.minute_bars import MinuteBars
from pricelake.streaming.quote_match import QuoteTickMatch


def _parse_date_arg(text: str) -> date:
    """Parse a date with a four-digit or two-digit year."""
    return datetime.strptime(
        text, "%y-%m-%d" if text.find("-") == 2 else "%Y-%m-%d"
    ).date()


def _parse_key_value(text: str) -> tuple[str, str]:
    """Parse a `name=value` pair."""
    name, value = text.split("=", 1)
    return name, value


_MODELS = {task.name: task for task in (next_day.VOLUME, next_day.DIRECTION)}

# Maps each live view name to its class and input tables.
_VIEWS = {
    view.name: (view, tables)
    for view, *tables in [
        (BusiestSymbols, "price_ticks"),
        (CurrentBars, "bar_messages"),
        (PollingCycleCounts, "quote_payloads"),
        (DailyMetrics, "price_ticks"),
        (DistinctTicks, "tick_messages"),
        (FeedSessions, "price_ticks"),
        (MinuteBars, "price_ticks"),
        (PriceAlerts, "price_ticks"),
        (LatestPrices, "tick_messages"),
        (QuoteTickMatch, "quote_payloads", "price_ticks"),
        (SlidingStats, "tick_messages"),
    ]
}

_START_POSITION_OPTION = {
    "choices": ["earliest", "latest"],
    "default": "earliest",
    "help": "where a new consumer begins",
}

_OPTIONS = {
    "view": {"choices": sorted(_VIEWS)},
    "model": {"choices": sorted(_MODELS)},
    "name": {
        "help": "a name from the `queries` command",
        "metavar": "name",
        "choices": sorted(discover_queries()),
    },
    "--data": {"required": True, "help": "folder with the input tables"},
    "--root": {"required": True, "help": "folder or object-store URI of the lake"},
    "--target": {
        "required": True,
        "help": "root of the lake that receives the repaired zone",
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--day": {"required": True, "type": _parse_date_arg, "help": "trading day"},
    "--ingestion-day": {"type": _parse_date_arg, "help": "default: today"},
    "--start": {"required": True, "type": _parse_date_arg, "help": "first trading day"},
    "--end": {
        "type": _parse_date_arg,
        "help": "the day after the last; default: the day after the first",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "UTC; repeat it to retry a run; default: now",
    },
    "--test-start": {
        "required": True,
        "type": _parse_date_arg,
        "help": "first day that is held out",
    },
    "--label": {"required": True, "help": "names the load; repeat it to retry"},
    "--close": {
        "choices": ["first", "last"],
        "default": "first",
        "help": "which row gives a day's close",
    },
    "--topic": {"help": "default: bars or ticks"},
    "--kafka": {
        "metavar": "SERVERS",
        "help": "Kafka brokers; default: a folder under the lake stands in",
    },
    "--interval": {
        "help": "keep running and trigger this often, e.g. '60 seconds'; default: catch up and stop"
    },
    "--follow": {
        "action": "store_true",
        "help": "keep running; default: catch up and stop",
    },
    "--rows-per-file": {"type": int, "default": ROWS_PER_FILE},
    "--start-position": _START_POSITION_OPTION,
    "--bars-start": _START_POSITION_OPTION,
    "--ticks-start": _START_POSITION_OPTION,
    "--batch-limit": {
        "type": int,
        "default": BATCH_MESSAGES,
        "help": "most messages that one batch consumes",
    },
    "--option": {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "help": "name=value for the topic's connector",
    },
}

_TOPIC_OPTIONS = ["--topic", "--kafka", "--option"]
_CONSUMER_OPTIONS = [
    "--interval",
    "--rows-per-file",
    "--start-position",
    "--batch-limit",
]

_COMMAND_OPTIONS = {
    "publish-bars": ["--data", "--root", "--day", "--run-time", *_TOPIC_OPTIONS],
    "land-bars": ["--root", *_TOPIC_OPTIONS, *_CONSUMER_OPTIONS],
    "process-day": ["--root", "--ingestion-day", "--close"],
    "run-daily": ["--data", "--root", "--day", "--run-time", *_TOPIC_OPTIONS],
    "backfill": ["--data", "--root", "--start", "--end", "--run-time"],
    "catch-up": ["--root"],
    "load-warehouse": ["--root"],
    "replay-bars": ["--root", "--interval"],
    "publish-prices": ["--data", "--root", *_TOPIC_OPTIONS, "--interval"],
    "publish-quotes": ["--data", "--root", *_TOPIC_OPTIONS, "--interval"],
    "land-ticks": ["--root", *_TOPIC_OPTIONS, *_CONSUMER_OPTIONS],
    "run-tick-feeds": ["--data", "--root", *_TOPIC_OPTIONS, "--follow"],
    "run-consumers": [
        "--root",
        "--kafka",
        "--option",
        "--bars-start",
        "--ticks-start",
        "--batch-limit",
    ],
    "compact-ticks": ["--root"],
    "refile-bars": ["--root", "--target"],
    "validate-bars": ["--data", "--root"],
    "screen-ticks": ["--data", "--root"],
    "audit": ["--data", "--root"],
    "merge-fetches": ["--data", "--root", "--label"],
    "train": ["model", "--data", "--root", "--test-start"],
    "live": ["view", "--data", "--root", "--interval"],
    "query": ["name", "--data", "--output"],
}


@dataclass(frozen=True)
class Commands:
    """CLI handlers, one method per command. Each method's docstring is used as its help text."""

    spark: SparkSession
    args: argparse.Namespace

    def publish_bars(self) -> None:
        """Publish one trading day's bars for the watchlist symbols."""
        reports = self._lake.report("coverage")
        daily.publish_bars(
            *self._history, self._topic("bars"), reports, self.args.day, self._run_time
        )

    def land_bars(self) -> None:
        """Land the bar topic in the raw zone."""
        self._consume("bars", landing.land_bars)

    def process_day(self) -> None:
        """Add daily metrics to one ingestion day's bars, overwrite that run, and show a preview."""
        result = daily.process_day(self._lake, self.args.ingestion_day, self.args.close)
        if result.records:
            for preview_df in daily.preview_run(self._lake, result.run_date):
                preview_df.show(truncate=False)

    def run_daily(self) -> None:
        """Publish, land and process one trading day."""
        daily.run_daily(
            *self._history,
            self._topic("bars"),
            self._lake,
            self.args.day,
            self._run_time,
        )

    def backfill(self) -> None:
        """Backfill a date range into the raw and processed zones."""
        daily.backfill(
            *self._history, self._lake, self._run_time, self.args.start, self.args.end
        )

    def catch_up(self) -> None:
        """Process every ingestion day that has no completed run."""
        daily.catch_up(self._lake)

    def load_warehouse(self) -> None:
        """Incrementally load completed runs into the daily metrics table."""
        warehouse.load_warehouse(self._lake)

    def replay_bars(self) -> None:
        """Replay the rejected bar messages that can be repaired."""
        replay.replay_rejected_bars(self._lake, self.args.interval).awaitTermination()

    def publish_prices(self) -> None:
        """Publish observed prices as ticks with their price changes."""
        prices_df = self._ordered_prices
        progress = self._lake.progress("publish_prices")
        query = feeds.publish_prices(
            prices_df,
            self._watchlist,
            self._topic("ticks"),
            progress,
            self.args.interval,
        )
        query.awaitTermination()

    def publish_quotes(self) -> None:
        """Publish the vendor's quote responses as ticks."""
        quotes_df = self._stream("quote_payloads")
        topic = self._topic("ticks")
        progress = self._lake.progress("publish_quotes")
        rejects = self._lake.rejected("quotes")
        feeds.publish_quotes(
            quotes_df, self._watchlist, topic, progress, rejects, self.args.interval
        ).awaitTermination()

    def land_ticks(self) -> None:
        """Land the tick topic in the raw zone."""
        self._consume("ticks", landing.land_ticks)

    def run_tick_feeds(self) -> None:
        """Run both tick publishers and the consumer."""
        sources = self._ordered_prices, self._stream("quote_payloads")
        feeds.run_tick_feeds(
            *sources,
            self._watchlist,
            self._topic("ticks"),
            self._lake,
            self.args.follow,
        )

    def run_consumers(self) -> None:
        """Land the backlog of both topics and record the runs in the run log."""
        for name, position in [
            ("bars", self.args.bars_start),
            ("ticks", self.args.ticks_start),
        ]:
            topic = self._topic(
                name, starting_offsets=position, batch_limit=self.args.batch_limit
            )
            consumers.run_consumer(
                name, topic, self._lake, position, self.args.batch_limit
            )

    def compact_ticks(self) -> None:
        """Compact the raw tick zone into one typed table, deduplicating replayed ticks."""
        repair.compact_ticks(self._lake)

    def refile_bars(self) -> None:
        """Rebuild the raw bar zone in another lake, deduplicated and correctly partitioned."""
        repair.refile_bars(self._lake, Lake(self.spark, self.args.target))

    def validate_bars(self) -> None:
        """Split the landed bars into a clean table and a quarantine table."""
        repair.validate_bars(self._table("landed_bars"), self._lake)

    def screen_ticks(self) -> None:
        """Split the ticks into a clean table and rejected price spikes."""
        repair.remove_tick_spikes(self._table("price_ticks"), self._lake)

    def audit(self) -> None:
        """Report the messages to replay and the bars to refetch."""
        audit.collect_dead_letters(
            self._table("bar_messages"), self._table("tick_messages"), self._lake
        )
        audit.reconcile_bars(
            self._table("landed_bars"), self._table("vendor_history"), self._lake
        )

    def merge_fetches(self) -> None:
        """Merge fetched history into the bar versions table."""
        revisions.merge_fetches(
            self._table("vendor_history"), self._lake, self.args.label
        )

    def train(self) -> None:
        """Train, test and save a next-day model."""
        bars_df = closed_bars(self._table("vendor_history"), "volume")
        training.train_and_test(
            _MODELS[self.args.model], bars_df, self._lake, self.args.test_start
        )

    def live(self) -> None:
        """Run the streaming query that maintains a live view."""
        view, tables = _VIEWS[self.args.view]
        inputs = (
            [self._ordered_prices]
            if view in (MinuteBars, PriceAlerts)
            else list(map(self._stream, tables))
        )
        if view is CurrentBars:
            inputs.append(self._table("landed_bars"))
        elif view is PriceAlerts:
            inputs.append(closed_bars(self._table("vendor_history")))
        view(self._lake).start(*inputs, self.args.interval).awaitTermination()

    def query(self) -> None:
        """Run a named query over the input tables."""
        result_df = discover_queries()[self.args.name](self.spark, self.args.data)
        if self.args.output:
            result_df.write.parquet(self.args.output)
        else:
            result_df.show(truncate=False)

    @property
    def _lake(self) -> Lake:
        return Lake(self.spark, self.args.root)

    @property
    def _run_time(self) -> datetime:
        return self.args.run_time or datetime.now(UTC)

    @property
    def _watchlist(self) -> DataFrame:
        return self._table("watchlist")

    @property
    def _history(self) -> tuple[DataFrame, DataFrame]:
        return self._table("vendor_history"), self._watchlist

    @property
    def _ordered_prices(self) -> DataFrame:
        return replay_table(self.spark, self.args.data, "price_ticks")

    def _table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.args.data, name)

    def _stream(self, table: str) -> DataFrame:
        return stream_table(self.spark, self.args.data, table)

    def _topic(self, default_name: str, **kafka_read_options: object) -> Topic:
        name = getattr(self.args, "topic", None) or default_name
        options = dict(self.args.option)
        if self.args.kafka:
            marker_dir = self._lake.progress(f"sent_to_{name}")
            return KafkaTopic(
                self.spark,
                self.args.kafka,
                name,
                marker_dir,
                options=options,
                **kafka_read_options,
            )
        return FileTopic(self._lake.topic(name), options)

    def _consume(self, name: str, land_fn: Callable[..., StreamingQuery]) -> None:
        args = self.args
        progress = self._lake.progress(f"land_{name}")
        df = self._topic(
            name, starting_offsets=args.start_position, batch_limit=args.batch_limit
        ).stream()
        landing.initialize_start_position(df, progress, args.start_position)
        query = land_fn(
            df,
            self._lake,
            progress,
            args.interval,
            args.rows_per_file,
            batch_limit=args.batch_limit,
        )
        query.awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pricelake", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; default: that of spark-submit, or local"
    )
    parser.add_argument(
        "--s3-endpoint", help="endpoint of an S3-compatible store for s3a:// paths"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, options in _COMMAND_OPTIONS.items():
        handler = getattr(Commands, name.replace("-", "_"))
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Job exceptions propagate, so the process exits with a non-zero status on failure."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in sorted(discover_queries().items()):
            print(f"{name:30} {query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pricelake").setLevel(logging.INFO)
    settings = object_store_settings(args.s3_endpoint) if args.s3_endpoint else None
    args.run(Commands(build_session(args.master, settings), args))
