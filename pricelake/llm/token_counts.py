"""Token counts from an exact histogram of document lengths.

The corpus is encoded once and aggregated to one row per distinct length. A corpus of T tokens has at most
sqrt(2 T) + 1 distinct lengths, so the suffix sums and all downstream queries run on a small table.
"""

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.corpus import Batches, document_text, map_texts
from pricelake.llm.tokenizer import broadcast_encoder


def length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return one row per encoded length `n_tokens`, with its `documents` count and these corpus-wide aggregates:

    - `documents_at_least`, `tokens_at_least`: document and token counts for documents of at least this length;
    - `truncated_tokens`: the tokens remaining if every document is truncated to this length;
    - `quantile`: the fraction of documents of at most this length;
    - `total_documents`, `total_tokens`.

    Special tokens are not counted. Null and empty texts have length 0, and rows are not deduplicated.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def count_lengths(batches: Batches) -> Batches:
        for batch in batches:
            lengths, doc_counts = np.unique_counts(
                encoder.value.encode(batch["text"]).counts
            )
            yield pa.record_batch({"n_tokens": lengths, "documents": doc_counts})

    partial_counts = map_texts(
        docs.select(document_text()), count_lengths, "n_tokens long, documents long"
    )
    return _with_suffix_sums(
        partial_counts.groupBy("n_tokens").agg(F.sum("documents").alias("documents"))
    )


def _with_suffix_sums(counts: DataFrame) -> DataFrame:
    longest_first = Window.orderBy(F.desc("n_tokens"))
    suffix_window = longest_first.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = longest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    doc_sum = F.sum("documents")
    token_sum = F.sum(F.col("documents") * F.col("n_tokens"))
    with_sums = counts.select(
        "*",
        doc_sum.over(suffix_window).alias("documents_at_least"),
        token_sum.over(suffix_window).alias("tokens_at_least"),
        doc_sum.over(full_window).alias("total_documents"),
        token_sum.over(full_window).alias("total_tokens"),
    )
    return with_sums.selectExpr(
        "*",
        "total_tokens - tokens_at_least + n_tokens * documents_at_least AS truncated_tokens",
        "(total_documents - documents_at_least + documents) / total_documents AS quantile",
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return exact quantiles: per `share`, the smallest `n_tokens` covering at least that fraction of documents."""
    exact_probabilities = F.array(
        *(F.lit(Decimal(str(probability))) for probability in probabilities)
    )
    exploded = histogram.withColumn("share", F.explode(exact_probabilities))
    candidates = exploded.filter(
        "total_documents - documents_at_least + documents >= share * total_documents"
    )
    return candidates.groupBy(F.col("share").cast("double").alias("share")).agg(
        F.min("n_tokens").alias("n_tokens")
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `documents_cut`, `tokens_kept` and `tokens_lost` for truncation at each `context_limit`."""
    exploded = histogram.withColumn(
        "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
    )
    exceeds_limit = F.col("n_tokens") > F.col("context_limit")
    over_limit_totals = exploded.groupBy("context_limit", "total_tokens").agg(
        F.max(F.when(exceeds_limit, F.col("documents_at_least")).otherwise(0)).alias(
            "documents_cut"
        ),
        F.max(F.when(exceeds_limit, F.col("tokens_at_least")).otherwise(0)).alias(
            "their_tokens"
        ),
    )
    tokens_lost = F.col("their_tokens") - F.col("context_limit") * F.col(
        "documents_cut"
    )
    tokens_kept = F.col("total_tokens") - tokens_lost
    return over_limit_totals.select(
        "context_limit",
        "documents_cut",
        tokens_kept.alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
    )
