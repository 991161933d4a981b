"""Tests per-source targets against an iterative reallocation reference, and systematic sampling guarantees."""

import math
import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from pricelake.llm.mixing import Mixture, mix_sources, sampling_plan
from pricelake.llm.queries import MIXTURE, source_mix
from pricelake.session import scoped_settings
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    documents,
    nulls_last,
    split_lowercase_words,
)
from tests.support import assert_rows, assert_same_table, collect_rows

SOURCES = ["hot"] * 6 + ["B", "a", "", None, "Ａ", "\U0001f4c8"]
RNG = random.Random(8)
ROWS = [
    *((*row, RNG.choice(SOURCES)) for row in EDGE_CASE_ROWS),
    *(
        (100 + n, "word " * RNG.choice([5, 5, RNG.randrange(300)]), RNG.choice(SOURCES))
        for n in range(900)
    ),
    *[(50, "one row again and again", "repeats")] * 200,
    (51, None, "wordless"),
]


def expected_source_allocations(sizes, mixture):
    weights = mixture.weights
    if not isinstance(weights, dict):
        weights = dict(zip(sorted(sizes, key=nulls_last), cycle(weights)))
    capped = {source: 0 for source in sizes if not weights.get(source)}
    while True:
        budget, uncapped = (
            mixture.total_share * sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        allocations = {
            source: budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        over_cap = [
            source
            for source in allocations
            if allocations[source] > mixture.max_copies * sizes[source]
        ]
        if not over_cap:
            return capped | allocations
        capped |= {source: mixture.max_copies * sizes[source] for source in over_cap}


@pytest.mark.parametrize(
    "mixture",
    [
        MIXTURE,
        Mixture([1], 0.05, seed=4),
        Mixture([3, 1], 5, 2),
        Mixture({"hot": 1, None: 2, "a": 0, "gone": 9}, 0.5),
    ],
)
def test_each_source_is_within_one_document_of_target(spark, mixture):
    plan = collect_rows(sampling_plan(documents(spark, ROWS), mixture))
    sizes = Counter()
    by_source = defaultdict(list)
    assert Counter(row[:3] for row in plan) == Counter(
        (row[0], row[2], len(split_lowercase_words(row[1]))) for row in ROWS
    )
    for _, source, size, *rest in plan:
        sizes[source] += size
        by_source[source].append((size, *rest))

    for source, target in expected_source_allocations(sizes, mixture).items():
        doc_sizes, source_sizes, targets, copies = zip(*by_source[source])
        rate = target / max(sizes[source], 1)
        assert set(source_sizes) == {sizes[source]}
        assert list(set(targets)) == [pytest.approx(target)]
        assert set(copies) <= {math.floor(rate), math.ceil(rate)}
        assert abs(sum(copies) - rate * len(copies)) < 1
        assert abs(
            sum(size * count for size, count in zip(doc_sizes, copies)) - target
        ) <= max(doc_sizes)


def test_mix_matches_plan_regardless_of_row_order_and_partitioning(spark):
    plan = sampling_plan(documents(spark, ROWS), MIXTURE).toArrow()
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": 3}):
        docs = documents(spark, ROWS[::-1], partitions=5)
        assert_same_table(sampling_plan(docs, MIXTURE), plan)
        mixed = mix_sources(docs, MIXTURE)
    assert_no_python_udfs(mixed)
    assert mixed.columns == docs.columns
    assert_rows(
        mixed.drop("text"),
        [
            (*row[:2], *CONFLICTING_COLUMN_NAMES)
            for row in collect_rows(plan)
            for _ in range(row[-1])
        ],
    )


def test_heavily_duplicated_row_is_sampled_across_tasks(spark):
    docs = documents(
        spark,
        [(None, "one row again and again", source) for source in ("a", None)] * 2000,
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        plan = sampling_plan(docs, Mixture([3, 2], total_share=1.25))
        assert_rows(
            plan.groupBy("source").agg(F.count("*"), F.sum("copies")),
            [("a", 2000, 3000), (None, 2000, 2000)],
        )
        assert (
            max(
                count
                for *_, count in collect_rows(
                    plan.groupBy("source", F.spark_partition_id()).count()
                )
            )
            < 1000
        )


def test_empty_input_returns_empty_mix(spark):
    assert sampling_plan(documents(spark, []), MIXTURE).isEmpty()
    assert mix_sources(documents(spark, []), MIXTURE).isEmpty()


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        Mixture([1, -1])


def test_source_mix_query_upsamples_by_50_percent(spark, small_data):
    sampling_rates = source_mix(spark, small_data).selectExpr(
        "sum(taken) / sum(size)", "max(try_divide(taken, size))"
    )
    assert_rows(sampling_rates, [(1.5, 2.0)], tolerance=0.02)
