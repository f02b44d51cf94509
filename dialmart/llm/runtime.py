"""Running numpy code on the executors, and what else the corpus operators share."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmart.schema import require_columns
from dialmart.shipping import ship_library

ROW = "row"
SLICE_BYTES, BATCH_BYTES = 2**20, 16 * 2**20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def batch_udf(
    spark: SparkSession,
    function: Callable,
    returns: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """``function`` of Arrow arrays as a column function.

    It is called on slices whose first argument, text or binary, holds about ``slice_bytes``, so
    its memory doesn't depend on the session's batch size. Unless the session has chosen that size,
    it is set to ``BATCH_BYTES``, as the JVM and Python each hold whole batches outside the heap.
    """
    ship_library(spark)
    if not spark.conf.get(_BATCH_BYTES_CONF, None):
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)

    def in_slices(*columns: pa.Array) -> pa.Array:
        cuts = _slice_bounds(columns[0], slice_bytes)
        parts = (
            function(*(column[start:end] for column in columns)) for start, end in cuts
        )
        result = pa.concat_arrays(list(parts))
        release_memory()
        return result

    in_slices.__name__ = function.__name__
    return F.arrow_udf(in_slices, returns)


def apply_text_udf(
    spark: SparkSession,
    function: Callable,
    returns: str,
    column: str = "text",
    **options: int,
) -> Column:
    """A ``batch_udf`` of one text column. Bytes that aren't UTF-8 reach it as U+FFFD."""
    return batch_udf(spark, function, returns, **options)(F.make_valid_utf8(column))


def release_memory() -> None:
    """Hand freed memory back. Workers outlive their tasks, and would each keep their peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def select_columns(table: DataFrame, *names: str) -> DataFrame:
    """Just the named columns, so that no other can clash with an operator's working names."""
    return require_columns(table, names).select(*names)


def with_row_struct(table: DataFrame, *names: str) -> DataFrame:
    """The named columns, and all columns wrapped in ``ROW``, where no working name meets them."""
    return require_columns(table, names).select(*names, F.struct("*").alias(ROW))


def unpack_row_struct(table: DataFrame) -> DataFrame:
    return table.select(f"{ROW}.*")


def uniform_hash(*keys: Column | str) -> Column:
    """A number from 0 up to 1 that looks random, but is the same when a task runs again."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / 2**53


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, most_rows: int
) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``most_rows`` labelled documents.

    They are drawn by a hash of the id. Rows with a null id, text or label are passed over. Of
    rows that repeat an id, the greatest label and the greatest text count.
    """
    known = select_columns(labels, "doc_id", label).toDF("doc_id", "label").dropna()
    share = most_rows / max(known.count(), 1)
    drawn = (
        known.where(uniform_hash("doc_id") < share)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(uniform_hash("doc_id"), "doc_id")
        .limit(most_rows)
    )
    texts = (
        select_columns(docs, "doc_id", "text")
        .dropna()
        .join(F.broadcast(drawn), "doc_id")
    )
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark free each query's shuffle files as it ends, not at some later garbage collection.

    This suits a chain of steps that each store their result: only one step's files are on disk.
    """
    earlier = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, earlier)


def _slice_bounds(values: pa.Array, slice_bytes: int) -> Iterator[tuple[int, int]]:
    lengths = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    slices = (lengths.cumsum() - lengths) // slice_bytes
    return pairwise([0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), len(values)])
