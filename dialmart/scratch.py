"""Checkpoints and temporary tables, written to shared storage to survive executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from dialmart.files import Location

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Computes a DataFrame once and returns a DataFrame that reads the stored result.
Materialize = Callable[[DataFrame], DataFrame]


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_checkpoint_dir(spark: SparkSession) -> Location:
    """Return the checkpoint directory from ``spark.checkpoint.dir`` or the SparkContext.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="dialmart-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return Location(spark, checkpoint_dir)


def new_scratch_dir(spark: SparkSession, label: str) -> Location:
    """Return a unique path under the checkpoint directory."""
    return get_checkpoint_dir(spark) / f"dialmart-{label}-{uuid4().hex}"


def checkpoint(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``table`` and truncate its lineage, for results that are reused."""
    get_checkpoint_dir(table.sparkSession)
    return table.checkpoint()


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Location]:
    """Yield a unique scratch directory and delete it on exit."""
    scratch_dir = new_scratch_dir(spark, "scratch")
    try:
        yield scratch_dir
    finally:
        fs, hadoop_path = scratch_dir.hadoop()
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materialize]:
    """Yield a function that materializes DataFrames as Parquet files, which are deleted on exit.

    Unlike a checkpoint, Parquet supports column pruning, which suits wide tables that are
    scanned repeatedly for different statistics.
    """
    with scratch_folder(spark) as scratch_dir:

        def materialize(table: DataFrame) -> DataFrame:
            path = (scratch_dir / uuid4().hex).path
            table.write.parquet(path)
            return spark.read.schema(table.schema).parquet(path)

        yield materialize
