"""Intermediate tables in the cluster's shared checkpoint folder."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tillmark.sources import files
from tillmark.sources.catalog import Namespace

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, defaulting to a temporary one in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillmark-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    folder = files.join_path(
        shared_folder(spark), f"tillmark-{label}-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = files.resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def scratch_namespace(spark: SparkSession, label: str) -> Namespace:
    """Create a uniquely named namespace backed by a scratch folder."""
    return Namespace(spark, f"{label}_{uuid.uuid4().hex}").create(
        scratch_folder(spark, label)
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet and read it back.

    The table survives executor loss. Downstream steps benefit from column pruning, and Spark
    has accurate size statistics when it decides whether to broadcast the table.
    """
    spark = rows.sparkSession
    path = files.join_path(scratch_folder(spark, "checkpoint"), "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint_folder(checkpointed_df: DataFrame) -> str:
    """Return the folder backing a ``checkpoint`` result. Even an empty result has a data file."""
    return unquote(checkpointed_df.inputFiles()[0]).rpartition("/")[0]


@contextmanager
def temporary_checkpoint(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a checkpoint and delete it on exit, so a long-running stream can use one per batch."""
    spark = rows.sparkSession
    folder = scratch_folder(spark, "checkpoint")
    path = files.join_path(folder, "rows")
    try:
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        fs, hadoop_path = files.resolve_path(spark, folder)
        if fs.delete(hadoop_path, True):
            fs.cancelDeleteOnExit(hadoop_path)
