"""Scores documents with a log-bilinear language model that is trained on the whole corpus.

A token's probability is P(symbol | context) from the neural model, times a smoothed P(token | symbol) from exact
corpus counts. The vocabulary is thus unbounded while the network stays small enough to send to every task.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.frames import join_group_values
from pricelake.llm.corpus import (
    Batches,
    broadcast_object,
    document_id,
    document_text,
    map_texts,
    checkpoint_and_free_shuffles,
)
from pricelake.llm.log_bilinear import LogBilinear
from pricelake.llm.vocabulary import (
    SMOOTHING,
    Symbols,
    common_tokens,
    count_tokens,
    split_tokens,
)
from pricelake.llm.words import to_list_array

# Corpus fractions at which the per-task models are averaged. Most are early, when the models could still diverge.
_AVERAGING_POINTS = (0, 1 / 16, 1 / 4, 1)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: distributed token `counts`, in-memory counts of `common` tokens, and the neural `network`."""

    counts: DataFrame
    common: pa.Table
    symbols: Symbols
    network: LogBilinear

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        words: int = 768,
        classes: int = 256,
        dimensions: int = 16,
        common_limit: int = 2**18,
    ) -> "LanguageModel":
        """Count all tokens in `docs` and train for one epoch, in parallel with parameter averaging.

        The network has at most `words + classes` symbols, and a worker needs four bytes per symbol pair. The counts
        of at most `common_limit` tokens are broadcast; the rest are looked up with a join, with the same result.
        """
        counts = count_tokens(docs)
        common = common_tokens(counts, common_limit)
        symbols = Symbols.choose(counts, common, words, classes)
        network = LogBilinear(symbols.masses / symbols.masses.sum(), dimensions)
        grad_sq_sums = np.ones_like(network.parameters)
        draw = F.pmod(F.xxhash64(document_id(), document_text()), F.lit(2**20)) / 2**20
        for low, high in pairwise(_AVERAGING_POINTS):
            subset = docs.filter((draw >= low) & (draw < high)).select(document_text())
            network, grad_sq_sums = _train_and_average(
                subset, symbols, network, grad_sq_sums
            )
        return cls(counts, common, symbols, network)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each document, returning `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score`.

        `score` is the log10 probability of the text's words and end token; null or blank text has only the end token.
        `base_score` is the same under the smoothed unigram model. Out-of-vocabulary words get a smoothed zero count,
        even if the model was fitted on an empty corpus. Rows with null or duplicate ids are scored independently.
        """
        total_tokens, vocab_size = self.counts.agg(
            F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
        ).first()
        partial_scores = checkpoint_and_free_shuffles(
            self._scored_locally(docs).withColumn(
                "serial", F.monotonically_increasing_id()
            )
        )
        rare_tokens = partial_scores.select("serial", F.explode("rare").alias("token"))
        rare_counts = join_group_values(
            rare_tokens, self.counts.hint("merge"), ["token"]
        )
        rare_totals = rare_counts.groupBy("serial").agg(
            F.count("count").alias("rare_known"),
            F.sum(F.log10(F.zeroifnull("count") + SMOOTHING)).alias("rare_log_counts"),
        )
        log_counts = F.col("log_counts") + F.zeroifnull("rare_log_counts")
        return (
            partial_scores.drop("rare")
            .join(rare_totals.hint("merge"), "serial", "left")
            .select(
                "doc_id",
                "n_tokens",
                (F.col("n_common") + F.zeroifnull("rare_known")).alias("n_known"),
                F.lit(total_tokens).cast("long").alias("train_tokens"),
                (
                    log_counts
                    - F.col("n_tokens")
                    * float(np.log10(total_tokens + SMOOTHING * (vocab_size + 1)))
                ).alias("base_score"),
                (log_counts + F.col("log_rates")).alias("score"),
            )
        )

    def _scored_locally(self, docs: DataFrame) -> DataFrame:
        """Compute the score terms that need no join.

        A token's log probability is its log count plus the log rate of its symbol.
        """
        broadcast_model = broadcast_object(
            docs.sparkSession, (self.common, self.symbols, self.network)
        )

        def score_chunks(chunks: Batches) -> Batches:
            return (_score_chunk(chunk, *broadcast_model.value) for chunk in chunks)

        schema = "doc_id long, n_tokens long, n_common long, log_counts double, log_rates double, rare array<binary>"
        return map_texts(
            docs.select(document_id(), document_text()), score_chunks, schema
        )


def _score_chunk(
    chunk: pa.RecordBatch, common: pa.Table, symbols: Symbols, network: LogBilinear
) -> pa.RecordBatch:
    tokens = split_tokens(chunk["text"])
    doc_indices = tokens.text_numbers()
    trigrams = symbols.trigrams(tokens)
    log_rates = (
        network.log_probabilities(trigrams) / np.log(10)
        - np.log10(symbols.masses)[trigrams[:, 2]]
    )
    counts = (
        common["count"]
        .take(pc.index_in(tokens.spellings, common["token"]))
        .fill_null(0)
        .to_numpy()
    )
    is_rare = (counts == 0)[tokens.codes]
    rare_per_text = np.bincount(doc_indices[is_rare], minlength=len(chunk))
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_tokens": tokens.per_text,
            "n_common": tokens.per_text - rare_per_text,
            "log_counts": np.bincount(
                doc_indices, (np.log10(counts + SMOOTHING) * (counts > 0))[tokens.codes]
            ),
            "log_rates": np.bincount(doc_indices, log_rates),
            "rare": to_list_array(
                tokens.spellings.take(tokens.codes[is_rare]), rare_per_text
            ),
        }
    )


def _train_and_average(
    texts: DataFrame, symbols: Symbols, network: LogBilinear, grad_sq_sums: np.ndarray
) -> tuple[LogBilinear, np.ndarray]:
    """Train one model replica per task, then average parameters and Adagrad accumulators, weighted by token count."""

    def train_partition(chunks: Batches) -> Batches:
        replica = LogBilinear(network.unigram, network.dimensions, network.parameters)
        local_grad_sq_sums = grad_sq_sums.copy()
        rng = np.random.default_rng(TaskContext.get().partitionId())
        tokens_seen = 0
        for chunk in chunks:
            trigrams = symbols.trigrams(split_tokens(chunk["text"]))
            replica.train(trigrams, local_grad_sq_sums, rng)
            tokens_seen += len(trigrams)
        if tokens_seen:
            state = {
                "place": np.arange(len(grad_sq_sums)),
                "parameter": replica.parameters,
                "square": local_grad_sq_sums,
            }
            yield pa.record_batch(
                state | {"seen": np.full(len(grad_sq_sums), float(tokens_seen))}
            )

    replica_states = map_texts(
        texts, train_partition, "place long, parameter float, square float, seen double"
    )
    weighted_means = (
        F.expr(f"float(sum({name} * seen) / sum(seen)) AS {name}")
        for name in ("parameter", "square")
    )
    averaged = (
        replica_states.groupBy("place").agg(*weighted_means).toArrow().sort_by("place")
    )
    if not len(averaged):
        return network, grad_sq_sums
    averaged_network = LogBilinear(
        network.unigram, network.dimensions, averaged["parameter"].to_numpy()
    )
    return averaged_network, averaged["square"].to_numpy()
