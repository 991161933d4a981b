"""End-to-end tests for the corpus pipeline, using synthetic text and spam."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pricelake.llm.queries import read_corpus_table
from pricelake.schemas import INTEGER, record
from pricelake.workspace import checkpoint_eagerly
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, token_ids
from tests.support import make_arrow_table, collect_rows

CLEAN_ROWS = [(100 + i, generate_text(i, 60 + i), "abc"[i % 3]) for i in range(300)]
SPAM_ROWS = [(500 + i, "$$$ BUY now!!! " * (5 + i), "a") for i in range(80)]
DUPLICATE_ROWS = [
    (600 + i, text, "b") for i, (_, text, _) in enumerate(CLEAN_ROWS[:30] * 2)
]
NEAR_DUPLICATE_ROWS = [
    (700 + i, f"{text} ba", None) for i, (_, text, _) in enumerate(CLEAN_ROWS[20:50])
]


def write_corpus(spark, directory, rows, positive_rows):
    documents(spark, rows).write.parquet(str(directory / "documents.parquet"))
    label_rows = [(row[0], 1) for row in positive_rows] + [(None, 1), (1, None)]
    labels = make_arrow_table(record(doc_id=INTEGER, quality=INTEGER), label_rows)
    pq.write_table(labels, directory / "labels.parquet")
    return str(directory)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    data_dir = write_corpus(
        spark,
        tmp_path,
        CLEAN_ROWS
        + SPAM_ROWS
        + DUPLICATE_ROWS
        + NEAR_DUPLICATE_ROWS
        + EDGE_CASE_ROWS[:3],
        CLEAN_ROWS[::2],
    )
    docs = read_corpus_table(spark, data_dir)
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == read_corpus_table(spark, data_dir).dtypes
        docs = checkpoint_eagerly(stage(spark, docs, data_dir))
        outputs.append(collect_rows(docs))
    filtered, exact_deduped, near_deduped, mixed = (
        sorted(row[:3] for row in rows) for rows in outputs[:-1]
    )

    assert (filtered, exact_deduped, near_deduped) == (
        CLEAN_ROWS + DUPLICATE_ROWS + NEAR_DUPLICATE_ROWS,
        CLEAN_ROWS + NEAR_DUPLICATE_ROWS,
        CLEAN_ROWS,
    )
    assert set(mixed) < set(CLEAN_ROWS) and set(Counter(mixed).values()) == {1, 2}
    assert sum(row[3] for row in outputs[-1]) == sum(
        len(token_ids(text)) + 1 for _, text, _ in mixed
    )
    assert Counter(collect_rows(corpus_pipeline.run(spark, data_dir))) == Counter(
        outputs[-1]
    )


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, EDGE_CASE_ROWS, [])
    docs = read_corpus_table(spark, data_dir)
    counts = {
        name: stage(spark, docs, data_dir).count()
        for name, stage in corpus_pipeline.STAGES
    }
    assert counts.pop("source_mixing") in (22, 23)
    chunk_count = sum(len(token_ids(text)) // 2048 + 1 for _, text in EDGE_CASE_ROWS)
    assert counts == {
        "quality_filter": 11,
        "exact_dedup": 12,
        "near_dedup": 14,
        "packing": chunk_count,
    }


def test_rerun_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    def run_filters(data_dir, **conditions):
        stages = [
            (name, lambda _, docs, __, condition=condition: docs.filter(condition))
            for name, condition in conditions.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run_into(spark, data_dir, tmp_path / "output")

    data_dir = write_corpus(spark, tmp_path / "tables", CLEAN_ROWS, [])
    failing_condition = "assert_true(doc_id < 0, 'broken') IS NULL"
    with pytest.raises(Exception, match="broken"):
        run_filters(data_dir, first="doc_id < 110", second=failing_condition)
    resumed_df = run_filters(data_dir, first=failing_condition, second="doc_id >= 105")
    assert sorted(row[:3] for row in collect_rows(resumed_df)) == CLEAN_ROWS[5:10]
    assert json.loads((tmp_path / "output/first.json").read_text())["rows"] == 10
    with pytest.raises(ValueError, match="holds a run on"):
        run_filters(
            write_corpus(spark, tmp_path / "others", SPAM_ROWS, []), first="true"
        )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
