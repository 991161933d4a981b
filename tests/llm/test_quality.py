"""Test the positive-unlabelled classifier's accuracy on held-out rows. All spam is synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricelake.llm.corpus import in_fold
from pricelake.llm.positive_unlabelled import (
    estimate_prior,
    fit_non_negative,
    compute_margins,
)
from pricelake.llm.quality import QualityModel
from pricelake.llm.queries import read_corpus_table, quality_model, quality_scores
from pricelake.llm.text_features import text_features
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    split_lowercase_words,
)
from tests.support import assert_rows, collect_rows


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.85])
def test_learns_prior_and_decision_boundary_without_negative_labels(prior):
    rng = np.random.default_rng(4)

    def sample_features(is_positive):
        return rng.normal(
            np.where(is_positive, 1.0, -1.0)[:, None], 1, (len(is_positive), 6)
        )

    positives = sample_features(np.ones(3000, bool))
    unlabelled = sample_features(rng.random(6000) < prior)
    true_labels = rng.random(4000) < prior
    estimated_prior = estimate_prior(positives, unlabelled)
    assert estimated_prior == pytest.approx(prior, abs=0.03)
    assert (
        np.mean(
            (
                compute_margins(
                    sample_features(true_labels),
                    fit_non_negative(positives, unlabelled, estimated_prior),
                )
                > 0
            )
            == true_labels
        )
        > 0.97
    )


def test_negative_class_risk_stays_non_negative():
    positives, unlabelled = np.random.default_rng(1).normal(size=(2, 40, 200))
    weights = fit_non_negative(positives, unlabelled, 0.5)
    negative_class_losses = [
        np.logaddexp(0, compute_margins(sample, weights)).mean()
        for sample in (positives, unlabelled)
    ]
    assert negative_class_losses[1] - 0.5 * negative_class_losses[0] > -0.05


def test_features_are_independent_of_batching():
    texts = [text or "" for _, text in EDGE_CASE_ROWS] + [
        "a a",
        "a a a a",
        "a b a",
        "b a b a",
    ]
    unbatched_features = np.vstack([text_features(pa.array([text])) for text in texts])
    assert np.array_equal(text_features(pa.array(texts)), unbatched_features)


def test_predicts_held_out_labels(spark, small_data):
    scores = quality_scores(spark, small_data)
    assert (
        scores.filter("score BETWEEN 0 AND 1").count()
        == read_corpus_table(spark, small_data).count()
    )
    held_out_df = scores.filter("held_out").join(
        read_corpus_table(spark, small_data, "labels"), "doc_id"
    )
    acceptance_rates = dict(
        collect_rows(held_out_df.groupBy("quality").avg("predicted"))
    )
    assert acceptance_rates[1] >= 0.98 and acceptance_rates[0] <= 0.1


def test_training_ignores_held_out_and_negative_labels(spark, tiny_data, either_join):
    docs = read_corpus_table(spark, tiny_data)
    labels = read_corpus_table(spark, tiny_data, "labels")
    corrupted_quality = F.when(in_fold(2, 4), 1 - F.col("quality")).otherwise(
        F.nullifzero("quality")
    )
    corrupted_labels = labels.withColumn("quality", corrupted_quality)
    retrained_model = quality_model(
        docs.select("doc_id", "text").repartition(3),
        corrupted_labels.union(corrupted_labels),
    )
    assert np.array_equal(quality_model(docs, labels).weights, retrained_model.weights)


def test_scores_edge_case_rows_and_rejects_spam(spark):
    clean_rows = [(100 + i, generate_text(i, 20 + i)) for i in range(300)]
    spam_rows = [(500 + i, "$$$ BUY now!!! " * (5 + i)) for i in range(100)]
    docs = documents(spark, EDGE_CASE_ROWS + clean_rows + spam_rows)
    model = QualityModel.fit(
        documents(spark, EDGE_CASE_ROWS[:3] + clean_rows[::2]), docs, max_examples=250
    )
    scores = collect_rows(model.score(docs))
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    assert {(1, 0.0), (2, 0.0), (3, 0.0), (None, 0.0)} <= set(scores)
    accepted_df = model.accepted(docs, 0.7).filter("doc_id BETWEEN 100 AND 999")
    assert_rows(
        accepted_df, [(*row, None, *CONFLICTING_COLUMN_NAMES) for row in clean_rows]
    )


def test_accepts_clean_text_with_many_unlabelled_duplicates(spark):
    clean_rows = [(i, generate_text(i, 50 + i % 200)) for i in range(2000)]
    spam_rows = [
        (5000 + i, generate_text(-i, 80).upper().replace(" ", "!! "))
        for i in range(300)
    ]
    duplicate_rows = [
        (9000 + i, f"{generate_text('copied', 150)} {generate_text(i, i % 3)}")
        for i in range(1200)
    ]
    docs = documents(spark, clean_rows + spam_rows + duplicate_rows)
    accepted_df = QualityModel.fit(documents(spark, clean_rows[::2]), docs).accepted(
        docs, 0.7
    )
    assert_rows(accepted_df.select("doc_id", "text"), clean_rows + duplicate_rows)


def test_model_without_training_data_accepts_any_text_with_words(spark):
    empty_df = documents(spark, [])
    model = QualityModel.fit(empty_df, empty_df)
    assert_rows(
        model.score(documents(spark, EDGE_CASE_ROWS)),
        [
            (row[0], float(bool(split_lowercase_words(row[1]))))
            for row in EDGE_CASE_ROWS
        ],
    )
    assert model.score(empty_df).isEmpty()
