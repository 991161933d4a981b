"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the input tables, and processes the
full output of the previous stage. All but the last return rows of `docs` unchanged, whatever their schema, and
empty input produces empty output.
"""

import argparse
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pricelake.llm.exact_dedup import drop_exact_duplicates
from pricelake.llm.jaccard_join import JaccardJoin
from pricelake.llm.mixing import mix_sources
from pricelake.llm.queries import (
    MIXTURE,
    QUALITY_THRESHOLD,
    read_corpus_table,
    packing_layout,
    quality_model,
)
from pricelake.session import build_session
from pricelake.sources.datasets import Dataset
from pricelake.sources.storage import Location
from pricelake.workspace import new_scratch_path

log = logging.getLogger(__name__)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on `docs` and `labels`. Null and blank texts are dropped."""
    return quality_model(docs, read_corpus_table(spark, sf_dir, "labels")).accepted(
        docs, QUALITY_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the smallest id. Null text is treated as empty, and null ids sort last."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words are always kept."""
    return JaccardJoin(docs).survivors()


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share of words. Copies keep their id."""
    return mix_sources(docs, MIXTURE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row, including duplicates, into training sequences. An empty text yields only its end token."""
    return packing_layout(docs)


STAGES = [
    ("quality_filter", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each result as Parquet to the shared scratch directory."""
    return run_into(spark, sf_dir, new_scratch_path(spark, "corpus-pipeline"))


def run_into(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like `run`, but write the results under `output`. A rerun resumes after the last completed stage.

    A stage is complete once its manifest `<stage>.json` records its `folder` and `rows`. Every attempt writes to a
    new directory, so nothing is overwritten. Raises `ValueError` if `output` holds a run on another input directory.
    """
    docs = read_corpus_table(spark, sf_dir)
    root = Location(spark, str(output))
    input_uri = Location(spark, str(sf_dir)).uri
    for name, stage in STAGES:
        manifest_file = root / f"{name}.json"
        if not manifest_file.exists():
            folder = f"{name}-{uuid.uuid4().hex}"
            write_metrics = Dataset(root / folder).replace(stage(spark, docs, sf_dir))
            manifest_file.write_record(
                {"input": input_uri, "folder": folder, **write_metrics}
            )
        manifest = manifest_file.read_record()
        if manifest["input"] != input_uri:
            raise ValueError(
                f"{output} holds a run on {manifest['input']}, not on {input_uri}"
            )
        log.info("%s: %d rows in %s", name, manifest["rows"], manifest["folder"])
        docs = spark.read.parquet((root / manifest["folder"]).literal)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus. Repeat to resume."
    )
    parser.add_argument(
        "--data", required=True, help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the result and the receipt of each stage",
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    run_into(build_session(), args.data, args.output)


if __name__ == "__main__":
    main()
