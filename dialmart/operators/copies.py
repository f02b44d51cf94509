"""Count, repeat and salt duplicate rows without skewing a whole group onto one task."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialmart.session import shuffle_partitions

DUPLICATE_COUNT_COLUMN = "copies"
SALT = "_salt"
DUPLICATES_PER_CHUNK = 10_000


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return each distinct row with its count in ``copies``, treating nulls as equal."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(DUPLICATE_COUNT_COLUMN))


def repeat_rows(df: DataFrame, repeat_count: Column) -> DataFrame:
    """Repeat each row ``repeat_count`` times, distributing large counts across tasks in chunks.

    Neither the number of chunks nor their size grows faster than the square root of the count.
    """
    chunk_size = F.greatest(F.ceil(F.sqrt(repeat_count)), F.lit(DUPLICATES_PER_CHUNK))
    remaining_counts = F.sequence(repeat_count, F.lit(1), -chunk_size)
    rows_in_chunk = F.least("_left", chunk_size).cast("int")
    return (
        df.where(repeat_count > 0)
        .withColumn("_left", F.explode(remaining_counts))
        # Chunks are tiny until exploded, so set the partition count to stop AQE coalescing them.
        .repartition(shuffle_partitions(df.sparkSession), "_left", *df.columns)
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), rows_in_chunk)))
        .drop("_left", "_copy")
    )


def with_salt(df: DataFrame) -> DataFrame:
    """Add ``SALT`` if absent: a deterministic shuffle key that differs even between duplicates.

    A retried task may receive its rows in a different order, so a random salt could drop some
    rows and duplicate others. Rows are therefore sorted within partitions before being numbered,
    as Spark itself does before a round-robin shuffle.
    """
    if SALT in df.columns:
        return df
    sorted_df = df.sortWithinPartitions(F.xxhash64(*df.columns), *df.columns)
    return sorted_df.withColumn(SALT, F.xxhash64(F.monotonically_increasing_id()))


def with_file_salt(df: DataFrame) -> DataFrame:
    """Salt by Parquet file path and row index to avoid a sort, falling back to ``with_salt``."""
    try:
        metadata = df.metadataColumn("_metadata")
        return df.withColumn(
            SALT, F.xxhash64(metadata["file_path"], metadata["row_index"])
        )
    except AnalysisException:
        return with_salt(df)
