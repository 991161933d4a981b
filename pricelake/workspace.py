"""Checkpointing and caching helpers for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pricelake.session import scoped_settings


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="pricelake-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """The path of a new folder under the cluster's `spark.checkpoint.dir`."""
    return f"{_get_checkpoint_root(spark).rstrip('/')}/pricelake/{prefix}-{uuid.uuid4().hex}"


def checkpoint_eagerly(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared checkpoint directory and truncate the lineage."""
    _get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lost partitions are recomputed from their lineage."""
    # Without this setting, a small cached table keeps one partition per shuffle partition.
    with scoped_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": True},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
