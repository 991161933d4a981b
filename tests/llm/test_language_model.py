"""Tests the language model's token counts, gradient, probability normalization and held-out likelihood."""

import math
from collections import Counter

import numpy as np
import pytest

from pricelake.llm.language_model import LanguageModel
from pricelake.llm.log_bilinear import LogBilinear
from pricelake.llm.queries import language_model_scores
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    split_lowercase_words,
)
from tests.support import assert_rows, collect_rows

TRAINING_ROWS = [*EDGE_CASE_ROWS, *((100 + i, generate_text(i, i)) for i in range(60))]
UNSEEN_ROWS = [(500, "Entirely new WORDS, and é"), (501, generate_text("unseen", 300))]


def tokenize_with_eos(text):
    return [*split_lowercase_words(text), b""]


def random_network(vocab_size, embedding_dim):
    rng = np.random.default_rng(2)
    network = LogBilinear(rng.dirichlet(np.ones(vocab_size)), embedding_dim)
    network.parameters = rng.normal(0, 0.5, len(network.parameters))
    return network


def score_next_tokens(network, first, second):
    """Return each symbol's logit for a two-token context, excluding its log unigram probability."""
    inputs, positions, outputs, biases = network._parts(network.parameters)
    first_weights, second_weights = np.split(positions, 2)
    return (
        outputs @ (inputs[first] @ first_weights + inputs[second] @ second_weights)
        + biases
    )


def test_gradient_matches_finite_differences_of_noise_contrastive_loss():
    network = random_network(7, 3)
    rng = np.random.default_rng(3)
    trigrams = rng.integers(0, 7, (8, 3))
    noise = rng.integers(0, 7, (2, 5))

    def compute_loss(delta):
        perturbed, total = random_network(7, 3), 0
        perturbed.parameters += delta
        for i, (first, second, target) in enumerate(trigrams):
            logits = score_next_tokens(perturbed, first, second) - math.log(5)
            total += (
                np.logaddexp(0, -logits[target])
                + np.logaddexp(0, logits[noise[i // 4]]).sum()
            )
        return total

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(network.parameters))
    ]
    assert network.gradient(trigrams, noise) == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_probabilities_sum_to_one_in_every_context():
    all_trigrams = np.indices((20, 20, 20)).reshape(3, -1).T
    probabilities = np.exp(random_network(20, 4).log_probabilities(all_trigrams))
    assert probabilities.reshape(400, 20).sum(axis=1) == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("common_limit", [10**6, 50, 0])
def test_scores_match_per_token_reference(spark, common_limit):
    model = LanguageModel.fit(
        documents(spark, TRAINING_ROWS), words=20, classes=12, common_limit=common_limit
    )
    counts = Counter(
        token for _, text in TRAINING_ROWS for token in tokenize_with_eos(text)
    )
    vocab = model.symbols.words.to_pylist()
    suffixes = model.symbols.endings.to_pylist()

    def get_symbol_id(token):
        return (
            vocab.index(token)
            if token in vocab
            else len(vocab) + [*suffixes, token[-2:]].index(token[-2:])
        )

    smoothed_counts = np.r_[np.zeros(len(vocab)), np.full(len(suffixes) + 1, 0.1)]
    for token, count in counts.items():
        smoothed_counts[get_symbol_id(token)] += count + 0.1

    def compute_expected_row(doc_id, text):
        tokens, score = tokenize_with_eos(text), 0
        symbol_ids = [0, 0, *map(get_symbol_id, tokens)]
        for token, first, second, target in zip(
            tokens, symbol_ids, symbol_ids[1:], symbol_ids[2:]
        ):
            weights = smoothed_counts * np.exp(
                score_next_tokens(model.network, first, second)
            )
            score += math.log10(
                weights[target]
                / weights.sum()
                * (counts[token] + 0.1)
                / smoothed_counts[target]
            )
        unigram_score = sum(math.log10(counts[token] + 0.1) for token in tokens)
        unigram_score -= len(tokens) * math.log10(
            counts.total() + 0.1 * (len(counts) + 1)
        )
        return (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            unigram_score,
            score,
        )

    scored = model.score(documents(spark, TRAINING_ROWS + UNSEEN_ROWS)).toArrow()
    expected = [compute_expected_row(*row) for row in TRAINING_ROWS + UNSEEN_ROWS]
    assert_rows(scored.drop_columns("score"), [row[:-1] for row in expected])
    assert_rows(scored, expected, tolerance=1e-5)


def test_learns_word_order(spark):
    sentence = "the quick brown fox jumps over a lazy dog"
    model = LanguageModel.fit(
        documents(spark, ((doc_id, f"{sentence} " * 20) for doc_id in range(1000)))
    )
    scored = model.score(
        documents(spark, [(1, sentence), (2, " ".join(sorted(sentence.split())))])
    )
    scores = dict(collect_rows(scored.select("doc_id", "score")))
    assert scores[1] > -3 and scores[2] < -15


def test_model_trained_on_empty_corpus_can_score(spark):
    model = LanguageModel.fit(documents(spark, []))
    expected = [
        (1, 1, 0, 0, 0.0, math.log10(0.5)),
        (2, 3, 0, 0, 0.0, 3 * math.log10(0.5)),
    ]
    assert_rows(
        model.score(documents(spark, [(1, None), (2, "two words")])),
        expected,
        tolerance=0.02,
    )
    assert model.score(documents(spark, [])).isEmpty()


def test_held_out_likelihood_exceeds_unigram_baseline(spark, small_data):
    held_out = language_model_scores(spark, small_data).filter("held_out")
    gain_per_token, improved_fraction = held_out.selectExpr(
        "sum(score - base_score) / sum(n_tokens)", "avg(int(score > base_score))"
    ).first()
    assert gain_per_token > 0.25 and improved_fraction > 0.95
