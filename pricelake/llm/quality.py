"""Quality classifier trained on trusted documents and unlabelled web text, using text features only."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.corpus import (
    Batches,
    document_id,
    document_text,
    limit_arrow_batches,
    map_texts,
)
from pricelake.llm.positive_unlabelled import (
    estimate_prior,
    fit_non_negative,
    compute_margins,
    sigmoid,
)
from pricelake.llm.shingles import shingle_sets
from pricelake.llm.text_features import NUM_FEATURES, NUM_STATISTICS, text_features
from pricelake.llm.words import to_binary_array, to_list_array, text_chunks

# Prevents standardisation from amplifying features with near-zero sample variance.
_MIN_FEATURE_SCALE = 0.05
# Near-duplicates in a sample are detected with a bottom-k sketch of five-word shingle hashes.
_SKETCH_SIZE, _SHINGLE_WORDS = 8, 5


@dataclass(frozen=True)
class QualityModel:
    """Linear model over `text_features`. `prior` is the estimated fraction of high-quality documents."""

    prior: float
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, trusted: DataFrame, unlabelled: DataFrame, max_examples: int = 10_000
    ) -> "QualityModel":
        """Train on a hash-based sample of at most `max_examples` documents per table, collecting only their features.

        `unlabelled` should be representative of the corpus to be scored, including its high-quality documents.
        Samples are deduplicated; otherwise a high-quality text that is often duplicated but never trusted would be
        learned as low quality. If either table has no usable text, there is no evidence of low quality and every
        text with words scores 1.
        """
        return cls.from_features(
            _sample_features(trusted, max_examples),
            _sample_features(unlabelled, max_examples),
        )

    @classmethod
    def from_features(
        cls, positives: np.ndarray, unlabelled: np.ndarray
    ) -> "QualityModel":
        """Train on the precomputed `text_features` of both samples."""
        centre = np.zeros(NUM_FEATURES, np.float32)
        scale = np.ones(NUM_FEATURES, np.float32)
        if not len(positives) or not len(unlabelled):
            return cls(1.0, centre, scale, np.append(centre, np.inf))
        centre = unlabelled.mean(axis=0)
        scale[:NUM_STATISTICS] = np.maximum(
            unlabelled[:, :NUM_STATISTICS].std(axis=0), _MIN_FEATURE_SCALE
        )
        positives = (positives - centre) / scale
        unlabelled = (unlabelled - centre) / scale
        prior = estimate_prior(positives, unlabelled)
        return cls(prior, centre, scale, fit_non_negative(positives, unlabelled, prior))

    def score_texts(self, texts: pa.StringArray) -> np.ndarray:
        """Return the estimated probability that each text is high quality. Texts with no words score 0."""
        features = text_features(texts).astype(np.float64)
        return sigmoid(
            compute_margins((features - self.centre) / self.spread, self.weights)
        ) * features.any(axis=1)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `score` for each document. Null, empty and blank texts score 0."""
        return docs.select(document_id(), self._score_column(docs).alias("score"))

    def accepted(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the documents that score at least `threshold`, preserving all columns."""
        return docs.filter(self._score_column(docs) >= threshold)

    def _score_column(self, docs: DataFrame) -> Column:
        limit_arrow_batches(docs.sparkSession)

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            chunks = text_chunks([pa.record_batch({"text": texts})])
            return pa.array(
                np.concatenate(
                    [[], *(self.score_texts(chunk["text"]) for chunk in chunks)]
                )
            )

        return quality_score(document_text())


def _sample_features(docs: DataFrame, limit: int) -> np.ndarray:
    def extract_features(chunks: Batches) -> Batches:
        for chunk in chunks:
            features = to_binary_array(
                text_features(chunk["text"]).ravel(), np.full(len(chunk), NUM_FEATURES)
            )
            sets = shingle_sets(chunk["text"], _SHINGLE_WORDS)
            sketches = pc.list_slice(
                to_list_array(sets.shingles, sets.sizes), 0, _SKETCH_SIZE
            )
            yield pa.record_batch(
                {"draw": chunk["draw"], "features": features, "sketch": sketches}
            )

    draw = (F.xxhash64(document_id(), document_text()) / 2.0**64 + 0.5).alias("draw")
    sampled_docs = docs.select(document_text(), draw).filter(
        F.col("draw") * docs.count() <= limit
    )
    doc_features = map_texts(
        sampled_docs,
        extract_features,
        "draw double, features binary, sketch array<long>",
    )
    sample = doc_features.orderBy("draw").limit(limit).toArrow()
    packed_features = compress(
        sample["features"].to_pylist(),
        _flag_novel_sketches(sample["sketch"].to_pylist()),
    )
    return np.frombuffer(b"".join(packed_features), np.float32).reshape(
        -1, NUM_FEATURES
    )


def _flag_novel_sketches(sketches: Iterable[list[int]]) -> Iterator[bool]:
    """Yield whether most of each sketch's hashes are unseen: False for duplicates of earlier texts and blank texts."""
    seen: set[int] = set()
    for sketch in sketches:
        yield 2 * len(seen.intersection(sketch)) < len(sketch)
        seen.update(sketch)
