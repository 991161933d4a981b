"""Queries that run each corpus operator with production parameters on a full table in a data directory."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.corpus import document_id, in_fold, materialize_for_join
from pricelake.llm.exact_dedup import mark_exact_duplicates
from pricelake.llm.jaccard_join import JaccardJoin
from pricelake.llm.language_model import LanguageModel
from pricelake.llm.mixing import Mixture, sampling_plan
from pricelake.llm.packing import document_pieces, pack_pieces
from pricelake.llm.quality import QualityModel
from pricelake.llm.token_counts import length_histogram
from pricelake.llm.token_files import read_token_files, write_token_files
from pricelake.llm.tokenizer import resolve_tokenizer_path
from pricelake.llm.warc_reader import read_archive_index, captured_pages, read_records
from pricelake.llm.warc_writer import write_packages
from pricelake.sources.tables import table_location
from pricelake.workspace import new_scratch_path

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
QUALITY_THRESHOLD = 0.7
MIXTURE = Mixture(weights=(5, 2, 1), total_share=1.5, max_copies=2)


def sql_statement(name: str) -> str:
    """Return the DuckDB SQL equivalent of this module's query `name`. It expects views named after the tables."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels` or `pages` table from `data_dir`."""
    return spark.read.parquet(table_location(spark, data_dir, name).literal)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the latest (largest) id among its exact duplicates and the SHA-256 of its text."""
    marked_docs = mark_exact_duplicates(
        read_corpus_table(spark, data_dir), keep="largest"
    )
    return marked_docs.withColumn("text_sha256", F.sha2("text", 256)).drop("text")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read them back and return each document's location and checksum."""
    output_dir = new_scratch_path(spark, "token-files")
    write_token_files(
        read_corpus_table(spark, data_dir),
        output_dir,
        resolve_tokenizer_path(TOKENIZER),
        end_id=2,
    )
    return _with_checksum(read_token_files(spark, output_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on the corpus; 10% is `held_out` from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(0, folds=10)
    scores = LanguageModel.fit(docs.filter(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier, excluding the 25% holdout. Quality 1 is trusted; no other label is used."""
    training_docs = docs.select(document_id(), "text").filter(~_is_quality_holdout())
    trusted_ids = materialize_for_join(
        labels.filter("quality = 1").select(document_id()).distinct()
    )
    return QualityModel.fit(
        training_docs.join(trusted_ids, "doc_id", "left_semi"), training_docs
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and `predicted` label (1 = high quality); 25% is `held_out` from training."""
    docs = read_corpus_table(spark, data_dir)
    scores = quality_model(docs, read_corpus_table(spark, data_dir, "labels")).score(
        docs
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", _is_quality_holdout().alias("held_out"), "score", predicted
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the minimum id in its connected component of near-duplicates.

    Two documents are linked if their five-word shingle sets have a Jaccard similarity of at least 0.75.
    """
    return JaccardJoin(read_corpus_table(spark, data_dir)).components()


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences, with the checksum of its token ids."""
    pieces = document_pieces(
        docs, resolve_tokenizer_path(TOKENIZER), end_id=0, capacity=SEQUENCE_TOKENS
    )
    return pack_pieces(_with_checksum(pieces), SEQUENCE_TOKENS)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing layout of the full corpus."""
    return packing_layout(read_corpus_table(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its source's target and the number of words it contributes to the mix."""
    plan = sampling_plan(read_corpus_table(spark, data_dir), MIXTURE)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the web pages as packaged WARC files, then read them back and return each page's captured data."""
    output_dir = new_scratch_path(spark, "web-archive")
    write_packages(read_corpus_table(spark, data_dir, "pages"), output_dir)
    return captured_pages(
        read_records(read_archive_index(spark, output_dir), output_dir)
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document counts by token length, with the totals retained under a context limit of that length."""
    return length_histogram(
        read_corpus_table(spark, data_dir), resolve_tokenizer_path(TOKENIZER)
    )


def _is_quality_holdout() -> Column:
    return in_fold(2, folds=4)


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
