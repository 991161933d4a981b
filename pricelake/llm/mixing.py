"""Mixes sources to target weights by systematic sampling, using only DataFrame functions.

Within a source, each document has `target / source_size` expected copies. Documents are sorted by size, expected
copies are accumulated from a single random offset, and a document is emitted once for each integer in its interval
of the cumulative sum. Its copy count is therefore the expected value rounded down or up, and each source deviates
from its target by less than the size of its longest document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.frames import join_group_values
from pricelake.llm.corpus import (
    WORD_PATTERN,
    document_id,
    document_text,
    shuffle_partitions,
    exclusive_running_sum,
    row_struct,
)
from pricelake.llm.draws import rehash_frequent_draws
from pricelake.workspace import checkpoint_eagerly

# The offset is a multiple of 2**-12, so adding it to an integer copy count causes no rounding error.
_OFFSET_STEPS = 2**12
# Rows with more duplicates than this are rehashed across the salted cells for their size.
_MAX_DUPLICATE_DRAWS = 1000


@dataclass(frozen=True)
class Mixture:
    """Target composition of a mixed corpus, measured in words.

    `weights` is either a mapping from source to weight (unlisted sources get 0) or a sequence cycled over the sources
    in code point order, nulls last. The total target is `total_share` times the corpus size. Each source is capped
    at `max_copies` times its own size; the excess is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_copies: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.total_share, self.max_copies) < 0:
            raise ValueError(
                "A mixture needs weights, and none of its numbers may be negative"
            )


def sampling_plan(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return one row per document with `doc_id`, `source`, `size`, `source_size`, `target` and `copies`.

    A document's size is its word count, or 0 for null text. Null is treated as a separate source. A source with no
    words has a target of 0 and no copies. Duplicate rows are sampled individually. The plan depends on the rows and
    the seed, not on row order or partitioning.
    """
    sampled = _with_copy_counts(
        checkpoint_eagerly(_with_size_and_draw(docs).drop("row")), mixture
    )
    return sampled.select("doc_id", "source", "size", "source_size", "target", "copies")


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each row of `docs` unchanged, repeated according to its copy count in `sampling_plan`."""
    sampled = _with_copy_counts(_with_size_and_draw(docs), mixture)
    return sampled.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("row.*")


def source_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Add a `target` column to a table with one row per `source` and its `source_size`.

    Uses water-filling: redistribution converges to a level of words per unit of weight. Sources saturate in order of
    capacity per weight, so that level is the maximum obtained by capping a prefix of the sources and distributing
    the remaining words among the rest.
    """
    weighted = sources.withColumns(
        {
            "weight": _source_weight(mixture),
            "capacity": F.col("source_size") * mixture.max_copies,
        }
    )
    saturation_window = Window.orderBy(
        F.try_divide("capacity", "weight").asc_nulls_last(), "source"
    )
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = F.sum("source_size").over(full_window) * float(
        mixture.total_share
    ) - exclusive_running_sum("capacity", saturation_window)
    remaining_weight = F.sum("weight").over(full_window) - exclusive_running_sum(
        "weight", saturation_window
    )
    levels = weighted.withColumn(
        "level",
        F.when(F.col("weight") > 0, F.try_divide(remaining_words, remaining_weight)),
    )
    target = F.least(
        F.col("capacity"),
        F.col("weight") * F.coalesce(F.max("level").over(full_window), F.lit(0.0)),
    )
    return levels.select(*sources.columns, target.alias("target"))


def _source_weight(mixture: Mixture) -> Column:
    if isinstance(mixture.weights, Mapping):
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in mixture.weights.items()
        )
        return F.coalesce(*weight_cases, F.lit(0.0))
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    return F.lit([float(weight) for weight in mixture.weights])[
        source_index % len(mixture.weights)
    ]


def _with_size_and_draw(docs: DataFrame) -> DataFrame:
    """Return each row with its `size` and `draw`, a pseudorandom sort key for documents of equal size."""
    size = (
        F.regexp_count(document_text(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    source = F.col("source").cast("string")
    draw = F.xxhash64(document_id(), document_text(), F.isnull(source), source).alias(
        "draw"
    )
    return docs.select(row_struct(), document_id(), source.alias("source"), size, draw)


def _with_copy_counts(sized_docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Add `copies` by systematic sampling, partitioned by cell: source, size and a salt from the top bits of `draw`."""
    salt = F.shiftright(
        "draw", 64 - shuffle_partitions(sized_docs.sparkSession).bit_length()
    )
    rehashed = rehash_frequent_draws(sized_docs, _MAX_DUPLICATE_DRAWS)
    salted = rehashed.withColumn("cell", F.struct("source", "size", salt.alias("salt")))
    cell_counts = checkpoint_eagerly(salted.groupBy("cell").count())
    with_offsets = salted.join(
        _cell_offsets(cell_counts, mixture).hint("merge"), "cell", "left"
    )
    rank = F.col("before") + F.row_number().over(
        Window.partitionBy("cell").orderBy("draw", "doc_id")
    )
    offset = (
        F.pmod(F.xxhash64(F.lit(mixture.seed), "source"), F.lit(_OFFSET_STEPS))
        / _OFFSET_STEPS
    )
    uncapped_copies = F.floor(offset + F.col("rate") * F.col("rank")) - F.floor(
        offset + F.col("rate") * (F.col("rank") - 1)
    )
    copies = F.least(uncapped_copies, F.lit(mixture.max_copies)).cast("int")
    return with_offsets.withColumn("rank", rank).withColumn("copies", copies)


def _cell_offsets(cell_counts: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each cell's row offset within its source (`before`), with the source's size, target and sampling `rate`."""
    cells = cell_counts.select("cell", "cell.*", "count")
    size_counts = cells.groupBy("source", "size").agg(F.sum("count").alias("of_size"))
    sources = size_counts.groupBy("source").agg(
        F.sum(F.col("size") * F.col("of_size")).alias("source_size")
    )
    size_counts = size_counts.withColumn(
        "smaller",
        exclusive_running_sum("of_size", Window.partitionBy("source").orderBy("size")),
    )
    size_counts = join_group_values(
        size_counts, source_targets(sources, mixture), ["source"]
    )
    cells = cells.withColumn(
        "earlier",
        exclusive_running_sum(
            "count", Window.partitionBy("source", "size").orderBy("salt")
        ),
    )
    return join_group_values(cells, size_counts, ["source", "size"]).select(
        "cell",
        "source_size",
        "target",
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("rate"),
        (F.col("smaller") + F.col("earlier")).alias("before"),
    )
