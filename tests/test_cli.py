"""Test that the CLI runs the same jobs as the library API."""

import pytest

from pricelake.cli import main
from pricelake.jobs.consumers import consumer_runs
from pricelake.jobs.warehouse import read_warehouse
from pricelake.plans.catalog import discover_queries
from pricelake.sources.processed_zone import read_processed
from pricelake.sources.raw_zone import read_landed_ticks
from pricelake.sources.topics import FileTopic
from pricelake.streaming.batches import read_batch_reports
from tests.support import assert_same_table, frame


@pytest.mark.parametrize("backlog", [0, 2])
def test_latest_start_position_applies_only_to_first_run(spark, lake, backlog):
    topic = FileTopic(lake.topic("ticks"))
    message = frame(spark, "tick_messages", [{"value": b"{}"}])
    command = [
        "land-ticks",
        "--root",
        lake.root,
        "--start-position",
        "latest",
        "--option",
        "maxFilesPerTrigger=1",
    ]
    for run, message_count in enumerate([backlog, 3]):
        for i in range(message_count):
            topic.publish(message, f"run-{run}-{i}")
        main(command)
    counts = [
        (report.get("skipped"), report.get("consumed"))
        for report in read_batch_reports(lake.progress("land_ticks"))
    ]
    assert counts == [(1, None)] * backlog + [(None, 1)] * 3
    assert read_landed_ticks(lake).count() == 3


@pytest.mark.parametrize(
    ("command", "output"),
    [
        ("validate-bars", "curated/clean_bars"),
        ("screen-ticks", "curated/screened_ticks"),
        ("audit", "reports/mismatched_bars"),
        ("merge-fetches --label first", "curated/bar_versions"),
        ("train next_volume --test-start 2025-10-01", "reports/next_volume_test"),
        ("live current_bars", "curated/current_bars"),
        ("live price_alerts", "curated/price_alerts"),
    ],
)
def test_job_writes_output_table(lake, tiny_data, command, output):
    main([*command.split(), "--data", tiny_data, "--root", lake.root])
    assert (
        lake.spark.read.option("recursiveFileLookup", True)
        .parquet((lake / output).path)
        .count()
        > 0
    )


def test_query_writes_result_without_overwriting_existing_data(
    spark, tiny_data, tmp_path
):
    command = [
        "query",
        "dedupe_bars",
        "--data",
        tiny_data,
        "--output",
        str(tmp_path / "out"),
    ]
    main(command)
    assert_same_table(
        spark.read.parquet(command[-1]),
        discover_queries()["dedupe_bars"](spark, tiny_data),
    )
    with pytest.raises(Exception, match="already exists"):
        main(command)


def test_lists_all_queries_with_descriptions(capsys):
    main(["queries"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(discover_queries())
    assert all(line.endswith(".") for line in lines)
