"""Test data lake reads and writes. The malformed files and edge-case symbols are synthetic."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from pricelake.operators.daily import daily_metrics
from pricelake.operators.raw_files import layout_drift, skipped_lines, sound_lines
from pricelake.schemas import ARCHIVED_FILE, INTEGER, STAMPED_BAR, TEXT, TICK, record
from pricelake.session import object_store_settings, scoped_settings
from pricelake.sources import raw_zone
from pricelake.sources.archive import restore_files
from pricelake.sources.datasets import Dataset
from pricelake.sources.merged_table import RETENTION_SETTING, MergedTable
from pricelake.sources.processed_zone import (
    list_finished_runs,
    read_processed,
    write_processed,
)
from pricelake.sources.storage import Location
from pricelake.sources.task_files import TaskFolder
from tests.support import assert_rows, assert_same_table, parse_utc, day, frame

DAY_16_PARTITION = "raw/historical/year=2025/month=12/day=16"
EDGE_CASE_SYMBOLS = [
    "007",
    "a",
    "A",
    " A ",
    "A\u00a0",
    "^X=F",
    "a/b",
    "50%",
    "%41",
    "x+y",
    'q"q,',
    "#",
    "..",
    "[*]",
    "null",
]
COUNTER_SCHEMA = record(key=TEXT, value=INTEGER)


def restore(lake, files):
    restore_files(
        frame(
            lake.spark,
            ARCHIVED_FILE,
            ((path, content, None) for path, content in files.items()),
        ),
        lake,
    )


@pytest.fixture(params=[10_000, 7], ids=["whole files", "many splits"])
def any_split(spark, request):
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield


def test_columns_are_resolved_from_each_file_header(lake, any_split):
    files = {
        f"{DAY_16_PARTITION}/plain.csv": "symbol,open,volume\nA,1.5,1200.0\n\n B ,n/a,12.5\nC,1",
        f"{DAY_16_PARTITION}/turned.csv": 'volume,note,"symbol",open\r\n-7,"x, ""y""","D,""",1e2\r\n,,"",inf\r\n1,2,3,4,5\r\n',
        f"{DAY_16_PARTITION}/shouting.csv": "SYMBOL,open\nE,1d\nSYMBOL,open\n",
        f"{DAY_16_PARTITION}/empty.csv": "",
        f"{DAY_16_PARTITION}/header.csv": "symbol,open\n",
    }
    restore(lake, files)
    lines = raw_zone.read_raw_bars(lake)
    expected = [
        ("A", 1.5, 1200),
        (" B ", None, None),
        ('D,"', 100.0, -7),
        *[(None, None, None)] * 3,
    ]
    assert_rows(sound_lines(lines).select("symbol", "open", "volume"), expected)
    expected_skipped = [
        (f"{DAY_16_PARTITION}/plain.csv", "C,1"),
        (f"{DAY_16_PARTITION}/turned.csv", "1,2,3,4,5"),
    ]
    assert_rows(skipped_lines(lines).drop("reason"), expected_skipped)


def test_only_line_feed_delimits_lines_and_only_first_line_is_header(lake, any_split):
    files = {
        "inner return": 'symbol,open\n"A\rB",1\n',
        "byte-order mark": "\N{BYTE ORDER MARK}symbol,open\nC,2\n",
        "empty header": "\nsymbol,open\nD,3\n",
        "spaces": "symbol,open\n  \nsymbol,open\nE,4\r",
    }
    restore(
        lake, {f"{DAY_16_PARTITION}/{name}": content for name, content in files.items()}
    )
    lines = raw_zone.read_raw_bars(lake)
    assert_rows(
        sound_lines(lines).select("symbol", "open"),
        [("A\rB", 1.0), ("C", 2.0), ("symbol", None), ("E", 4.0)],
    )
    expected_skipped = [
        ("empty header", "symbol,open"),
        ("empty header", "D,3"),
        ("spaces", "  "),
    ]
    assert_rows(
        skipped_lines(lines).drop("reason"),
        [(f"{DAY_16_PARTITION}/{name}", line) for name, line in expected_skipped],
    )


def test_large_file_is_split_across_tasks(spark, lake):
    lines = "".join(f"{volume},A\r\n" for volume in range(5000))
    restore(
        lake,
        {
            f"{DAY_16_PARTITION}/large.csv": f"volume,symbol\r\n{lines}",
            f"{DAY_16_PARTITION}/small.csv": "symbol,volume\nB,1",
        },
    )
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": 4000}):
        bars = raw_zone.read_raw_bars(lake)
        assert_rows(
            bars.select("symbol", "volume"),
            [("B", 1), *(("A", volume) for volume in range(5000))],
        )
        assert bars.select(F.spark_partition_id()).distinct().count() >= 10


def test_edge_case_paths_round_trip_without_escaping_lake_root(lake):
    dates_by_path = {
        f"{DAY_16_PARTITION}/{name}.csv": date(2025, 12, 16)
        for name in [*EDGE_CASE_SYMBOLS, "_1", "", "a:b", "x.gz/../../y"]
    }
    dates_by_path["raw/historical/year=2025/month=2/day=3/short.csv"] = date(2025, 2, 3)
    dates_by_path["raw/historical/year=2025/month=02/day=30/impossible.csv"] = None
    dates_by_path["raw/historical/../../../loose.csv"] = None
    restore(lake, dict.fromkeys(dates_by_path, "symbol\nA\n"))
    assert_rows(
        raw_zone.read_raw_bars(lake).select("path", "folder_date"),
        dates_by_path.items(),
    )
    assert raw_zone.list_raw_bar_days(lake) == [date(2025, 2, 3), date(2025, 12, 16)]
    assert [path.name for path in Path(lake.root).parent.iterdir()] == [
        Path(lake.root).name
    ]


def test_read_raw_day_lists_only_requested_partition(lake):
    restore(
        lake,
        {
            f"{DAY_16_PARTITION}/a.csv": "symbol\nA\n",
            f"{DAY_16_PARTITION[:-1]}7/b.csv": "symbol\nB\n",
        },
    )
    lines = raw_zone.read_raw_day(lake, date(2025, 12, 16))
    assert [Path(file).name for file in lines.inputFiles()] == ["a.csv"]
    assert raw_zone.read_raw_day(lake, date(2025, 12, 18)).isEmpty()


def test_layout_drift_does_not_split_on_quoted_commas(spark):
    now = parse_utc("2025-12-16")
    file_contents = ['a,b\r\n1,"x,y"\r\n\r\n1\r\n \r\n', 'a,b\n1,"cut, off', "a,b", ""]
    files = frame(
        spark,
        ARCHIVED_FILE,
        ((str(i), content, now) for i, content in enumerate(file_contents)),
    )
    drift = layout_drift(files.withColumn("zone", F.lit("z"))).drop(
        "zone", "first_written", "last_written"
    )
    assert_rows(
        drift, [("a,b", 3, 4, 2, 1, sum(map(len, file_contents))), ("", 1, 0, 0, 1, 0)]
    )


def test_landed_bars_are_partitioned_by_ingestion_date_and_preserve_strings(
    spark, lake
):
    ingestion_metadata = (
        parse_utc("2026-01-05 06:30:00.000001"),
        " 1 ",
        date(2026, 1, 5),
    )
    symbols = [*EDGE_CASE_SYMBOLS, "two\r\nlines", "a\rb", "a\\", "", None]
    bars = [
        (day(0), symbol, 1e-9, 1e22, None, 0.1, -1, *ingestion_metadata)
        for symbol in symbols
    ]
    raw_zone.append_bars(frame(spark, STAMPED_BAR, bars), lake, "run")
    assert_rows(
        raw_zone.read_landed_bars(lake),
        [(*bar, "2026", "01", "05") for bar in bars],
        tolerance=0,
    )
    assert_rows(
        sound_lines(raw_zone.read_raw_bars(lake)).select(*STAMPED_BAR.names),
        bars,
        tolerance=0,
    )


def test_last_record_of_truncated_file_is_skipped(spark, lake):
    raw_zone.append_bars(
        frame(spark, STAMPED_BAR, [{"symbol": "A", "batch_date": day(0)}] * 3),
        lake,
        "run",
    )
    file = next(Path(lake.raw_bars.path).glob("year=*/*/*/*.csv"))
    file.write_text(file.read_text()[:-14])
    lines = raw_zone.read_raw_bars(lake)
    assert (sound_lines(lines).count(), skipped_lines(lines).count()) == (2, 1)


def test_landed_ticks_are_partitioned_by_hour_with_bounded_rows_per_file(spark, lake):
    timestamps = [parse_utc("2025-12-30 09:59:59.999999")] * 250 + [
        parse_utc("2025-12-30 10:00")
    ]
    ticks = frame(spark, TICK, ({"timestamp": timestamp} for timestamp in timestamps))
    raw_zone.append_ticks(ticks, lake, "run", "timestamp", rows_per_file=101)
    assert_rows(
        raw_zone.read_landed_ticks(lake).groupBy("hour").count(),
        [("09", 250), ("10", 1)],
    )
    files = Path(lake.raw_ticks.path).glob("year=2025/month=12/day=30/hour=*/*.csv")
    assert max(len(file.read_text().splitlines()) - 1 for file in files) <= 101


def make_daily_metrics(spark, symbols):
    return daily_metrics(
        frame(
            spark,
            STAMPED_BAR,
            ({"symbol": symbol, "date": day(0)} for symbol in symbols),
        )
    )


def test_edge_case_symbols_round_trip_through_partitioned_write(spark, lake):
    symbols = [
        *EDGE_CASE_SYMBOLS,
        None,
        "",
        "x" * 300,
        "=" * 80,
        "A\n",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    assert write_processed(make_daily_metrics(spark, symbols), lake, day(5)) == len(
        symbols
    )
    assert_rows(
        read_processed(lake).select("run_date", "date", "symbol"),
        [(day(5), day(0), s) for s in symbols],
    )


def test_run_is_read_without_listing_symbol_partitions(spark, lake):
    symbols = [*EDGE_CASE_SYMBOLS, None, *map(chr, range(32, 127))]
    write_processed(make_daily_metrics(spark, symbols), lake, day(5))
    processed_df = read_processed(lake)
    assert not [file for file in processed_df.inputFiles() if "/symbol=" in file]
    assert_rows(processed_df.select("symbol"), [(symbol,) for symbol in symbols])
    parquet_df = spark.read.parquet(lake.processed_bars.path)
    expected = [
        (None, symbol) if symbol == "A\u00a0" else (symbol, None) for symbol in symbols
    ]
    assert_rows(parquet_df.select("symbol", "irregular_symbol"), expected)
    assert_same_table(
        parquet_df.withColumn(
            "symbol", F.coalesce("symbol", "irregular_symbol")
        ).select(*processed_df.columns),
        processed_df,
    )


def test_symbol_spanning_multiple_arrow_batches_is_fully_written(spark, lake):
    symbols = ["A", *["B"] * 100, "C", None, None]
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        assert write_processed(make_daily_metrics(spark, symbols), lake, day(5)) == len(
            symbols
        )
        assert_rows(
            read_processed(lake).select("symbol"), [(symbol,) for symbol in symbols]
        )


def test_compression_is_skipped_only_for_small_symbol_partitions(spark, lake):
    write_processed(make_daily_metrics(spark, ["A", *["B"] * 100]), lake, day(5))
    files = sorted(Path(lake.processed_bars.path).glob("*/symbol=*/*.parquet"))
    column_chunks = (pq.read_metadata(file).row_group(0).column(0) for file in files)
    assert [(c.compression, c.has_dictionary_page) for c in column_chunks] == [
        ("UNCOMPRESSED", False),
        ("SNAPPY", True),
    ]


def test_reads_mix_of_indexed_unindexed_and_empty_runs(spark, lake):
    run_dir = lake.processed_bars / f"run_date={day(1)}"
    (run_dir / "_finished.json").write_record(
        Dataset(run_dir, ["symbol"]).replace(make_daily_metrics(spark, "A"))
    )
    write_processed(make_daily_metrics(spark, "B"), lake, day(2))
    assert write_processed(make_daily_metrics(spark, ""), lake, day(3)) == 0
    assert_rows(
        read_processed(lake).select("run_date", "symbol"),
        [(day(1), "A"), (day(2), "B")],
    )


def test_rerun_after_partial_write_leaves_no_stale_partitions(
    spark, lake, break_storage
):
    break_storage("_finished")
    with pytest.raises(OSError, match="storage failed"):
        write_processed(make_daily_metrics(spark, "AB"), lake, day(1))
    write_processed(make_daily_metrics(spark, "A"), lake, day(1))
    assert_rows(spark.read.parquet(lake.processed_bars.path).select("symbol"), [("A",)])


def test_rerun_fully_overwrites_only_its_run_date_partition(spark, lake):
    with scoped_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for run_date, symbols in [(day(1), "AB"), (day(2), "AB"), (day(2), "A")]:
            write_processed(make_daily_metrics(spark, symbols), lake, run_date)
    assert_rows(
        read_processed(lake).select("run_date", "symbol"),
        [(day(1), "A"), (day(1), "B"), (day(2), "A")],
    )


def test_failed_write_raises_and_is_not_marked_finished(spark, lake):
    failing_df = make_daily_metrics(spark, "A").withColumn(
        "volume", F.raise_error("no space left").cast("bigint")
    )
    with pytest.raises(Exception, match="no space left"):
        write_processed(failing_df, lake, day(1))
    assert list_finished_runs(lake) == []


@pytest.mark.parametrize(
    "failing_step", [None, "superseded", "historical/run_date", "_finished"]
)
def test_failed_rerun_leaves_finished_run_readable(
    spark, lake, break_storage, failing_step
):
    write_processed(make_daily_metrics(spark, "A"), lake, day(1))
    rerun_df = make_daily_metrics(spark, "B")
    if failing_step:
        break_storage(failing_step)
    else:
        rerun_df = rerun_df.withColumn(
            "volume", F.raise_error("storage failed").cast("bigint")
        )
    with pytest.raises(Exception, match="storage failed"):
        write_processed(rerun_df, lake, day(1))
    assert_rows(read_processed(lake).select("run_date", "symbol"), [(day(1), "A")])
    write_processed(make_daily_metrics(spark, "C"), lake, day(1))
    assert_rows(read_processed(lake).select("run_date", "symbol"), [(day(1), "C")])


@pytest.mark.parametrize("failing_step", ["_sealed", "key=a", "key=b"])
def test_interrupted_append_recovers_and_is_idempotent(
    spark, lake, break_storage, failing_step
):
    dataset = Dataset(lake.curated("counters"), ["key"])
    rows = [("a", 1), ("b", 2)]
    break_storage(failing_step)
    with pytest.raises((OSError, PythonException), match="storage failed"):
        dataset.append_once(frame(spark, COUNTER_SCHEMA, rows), "first")
    assert [
        dataset.append_once(frame(spark, COUNTER_SCHEMA, rows), "first")
        for _ in range(2)
    ] == [2, 2]
    assert_rows(dataset.read(COUNTER_SCHEMA), rows)


@pytest.mark.parametrize("file_count", [1, 60])
def test_driver_renames_only_commit_marker(spark, lake, monkeypatch, file_count):
    original_rename = Location._rename
    renamed_files = []

    def record_rename(self, source, target):
        renamed_files.append(target.getName())
        original_rename(self, source, target)

    monkeypatch.setattr(Location, "_rename", record_rename)
    restore(
        lake, {f"{DAY_16_PARTITION}/{i}.csv": "symbol\nA" for i in range(file_count)}
    )
    counters_df = frame(
        spark, COUNTER_SCHEMA, ((f"a b%{i}", i) for i in range(file_count))
    )
    Dataset(lake.curated("counters"), ["key"]).append_once(counters_df, "first")
    assert renamed_files == ["first.json"]
    assert (
        len(lake.curated("counters").glob("key=*/*.parquet"))
        == len((lake / DAY_16_PARTITION).glob("*.csv"))
        == file_count
    )
    assert lake.curated("counters").glob("_staging/*") == []


def test_file_move_is_idempotent_on_task_retry(tmp_path):
    folder = TaskFolder(f"file:{tmp_path}")
    with folder.create("a/draft") as file:
        file.write(b"rows")
    for _ in range(2):
        folder.move("a/draft", "b/final")
    assert folder.open("b/final").read() == b"rows"
    with pytest.raises(OSError):
        folder.move("a/draft", "b/elsewhere")


def test_create_stages_hidden_temp_file_in_target_directory(tmp_path):
    with TaskFolder(f"file:{tmp_path}").create("a/final") as file:
        file.write(b"rows")
        assert [path.name for path in tmp_path.iterdir()] == ["a"]
        assert [path.name[0] for path in (tmp_path / "a").iterdir()] == ["."]
    assert [(path.name, path.read_bytes()) for path in (tmp_path / "a").iterdir()] == [
        ("final", b"rows")
    ]


def test_writer_expires_only_its_own_superseded_versions(spark, lake):
    location = lake.curated("counters")
    MergedTable(location, COUNTER_SCHEMA, F.col("key")).upsert(
        "earlier run", frame(spark, COUNTER_SCHEMA, [("b", 0)]), ["key"]
    )
    table = MergedTable(location, COUNTER_SCHEMA, F.col("key"))
    with scoped_settings(spark, {RETENTION_SETTING: 0}):
        for value, key in enumerate("abbbb"):
            table.upsert(
                f"merge {value}", frame(spark, COUNTER_SCHEMA, [(key, value)]), ["key"]
            )
    assert_rows(table.read(), [("a", 0), ("b", 4)])
    assert [int(Path(folder.path).name[1:]) for folder in location.glob("v*")] == [
        1,
        2,
        6,
    ]
    assert [int(Path(commit.path).stem) for commit in location.glob("_commits/*")] == [
        1,
        6,
    ]


def test_merge_is_atomic_and_rewrites_only_affected_partitions(
    spark, lake, break_storage
):
    def open_table():
        return MergedTable(lake.curated("counters"), COUNTER_SCHEMA, F.col("key"))

    def merge_counts(label, *rows):
        open_table().merge(
            label,
            frame(spark, COUNTER_SCHEMA, rows),
            lambda existing_df, updates_df: existing_df.union(updates_df)
            .groupBy("key")
            .agg(F.sum("value").alias("value")),
        )

    merge_counts("first", ("a", 1), ("b", 1))
    break_storage("_commits")
    with pytest.raises(OSError, match="storage failed"):
        merge_counts("second", ("b", 10))
    assert_rows(open_table().read(), [("a", 1), ("b", 1)])

    for label in ("second", "second", "third"):
        merge_counts(label, ("b", 10))
    assert_rows(open_table().read(), [("a", 1), ("b", 21)])
    assert sorted(
        int(Path(file).parts[-3][1:]) for file in open_table().read().inputFiles()
    ) == [1, 3]
    assert [
        int(Path(folder.path).name[1:]) for folder in open_table().superseded_folders()
    ] == [2]


def test_tls_setting_is_derived_from_endpoint_scheme():
    setting = "spark.hadoop.fs.s3a.connection.ssl.enabled"
    assert object_store_settings("http://store.example:9000")[setting] == "false"
    assert object_store_settings("store.example")[setting] == "true"


def test_arrow_uri_targets_same_object_store_as_session():
    assert TaskFolder("s3a://prices/a lake").arrow_uri == "s3://prices/a%20lake"
    folder_with_endpoint = TaskFolder("s3a://prices/lake", "http://store.example:9000")
    assert (
        folder_with_endpoint.arrow_uri
        == "s3://prices/lake?endpoint_override=store.example%3A9000&scheme=http"
    )
