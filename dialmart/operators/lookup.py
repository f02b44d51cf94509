"""Skew-tolerant left joins to lookup tables of any size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmart.operators.copies import SALT, with_file_salt, with_salt
from dialmart.scratch import checkpoint
from dialmart.session import shuffle_partitions

# Broadcast threshold, as measured by this module. Raise it on a cluster with memory to spare.
BROADCAST_SETTING = "spark.dialmart.broadcastMegabytes"
DEFAULT_BROADCAST_MEGABYTES = 64

# A hot key's rows are split into salt buckets, capped at enough buckets to load all tasks evenly.
ROWS_PER_SALT_BUCKET = 10_000
SALT_BUCKETS_PER_TASK = 16
SAMPLE_FRACTION = 0.01
# Any key beyond this limit accounts for under 0.01% of the rows and is joined unsalted.
MAX_HOT_KEYS = 10_000

_FIELD_OVERHEAD_BYTES = 16
_LANE = "_lane"
_LANES = "_lanes"
_FOUND = "_found"


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    *,
    table_bytes: int | None = None,
    keys_like: DataFrame | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df``, which must have at most one row per ``join_key``.

    The lookup table is measured first, so it should be stored or checkpointed. A small table is
    broadcast, unless the session disables broadcast joins. A large table uses a salted shuffle
    join that spreads rows with hot or null keys across many tasks.

    Args:
        table_bytes: An upper bound on ``estimate_size_bytes(lookup_df)``, if known.
        keys_like: A DataFrame with the same keys as ``df`` that is cheaper to sample.
        key_counts: The row ``count`` for each frequent ``join_key``, if known. Skips sampling.
    """
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(lookup_df) if table_bytes is None else table_bytes
    if _can_broadcast(spark, size_bytes):
        return df.join(F.broadcast(lookup_df), join_key, "left")
    hot_keys = _find_hot_keys(
        key_counts or estimate_key_counts(keys_like or df, join_key), join_key
    )
    # A shuffle hash join avoids a sort, but each lookup table partition must fit in memory.
    fits_in_memory = size_bytes <= _broadcast_threshold_bytes(
        spark
    ) * shuffle_partitions(spark)
    return _salted_join(
        df, lookup_df, join_key, hot_keys, "shuffle_hash" if fits_in_memory else "merge"
    )


def semi_join(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Semi-join with the size and skew handling of ``lookup``. ``lookup_df`` may repeat keys."""
    return (
        _flag_matches(df, lookup_df, join_key).where(F.col(_FOUND)).select(*df.columns)
    )


def anti_join(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Return the rows that ``semi_join`` excludes, including those with a null join key."""
    return (
        _flag_matches(df, lookup_df, join_key)
        .where(F.col(_FOUND).isNull())
        .select(*df.columns)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough. This scans ``df``, so it should be stored."""
    return (
        F.broadcast(df)
        if _can_broadcast(df.sparkSession, estimate_size_bytes(df))
        else df
    )


def estimate_size_bytes(df: DataFrame) -> int:
    return df.agg(size_bytes_agg(df)).first()[0]


def size_bytes_agg(df: DataFrame) -> Column:
    """Return an aggregate expression estimating the uncompressed in-memory size of ``df``."""
    row_text = F.concat_ws("", *(F.col(name).cast("string") for name in df.columns))
    row_bytes = F.octet_length(row_text) + _FIELD_OVERHEAD_BYTES * len(df.columns)
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def estimate_key_counts(df: DataFrame, *keys: str) -> DataFrame:
    """Estimate each key's ``count`` by sampling. For planning only; results must not rely on it."""
    sample = df.select(*keys).sample(SAMPLE_FRACTION, seed=0)
    return sample.groupBy(*keys).agg((F.count("*") / SAMPLE_FRACTION).alias("count"))


def _flag_matches(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    keys = lookup_df.select(join_key, F.lit(True).alias(_FOUND))
    return lookup(
        with_file_salt(df),
        keys.distinct(),
        join_key,
        table_bytes=estimate_size_bytes(keys),
    )


def _broadcast_threshold_bytes(spark: SparkSession) -> float:
    return (
        float(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_MEGABYTES)))
        * 2**20
    )


def _can_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    broadcast_disabled = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return not broadcast_disabled and size_bytes < _broadcast_threshold_bytes(spark)


def _find_hot_keys(key_counts: DataFrame, join_key: str) -> DataFrame:
    """Return the most frequent keys and the number of salt buckets each needs.

    Estimates are sufficient because salting affects only partitioning, not the join result. The
    checkpoint ensures both sides of the join see the same estimates.
    """
    max_buckets = F.lit(
        SALT_BUCKETS_PER_TASK * shuffle_partitions(key_counts.sparkSession)
    )
    num_buckets = F.least(F.ceil(F.col("count") / ROWS_PER_SALT_BUCKET), max_buckets)
    return checkpoint(
        key_counts.select(join_key, num_buckets.alias(_LANES))
        .where(F.col(_LANES) > 1)
        .orderBy(F.desc(_LANES))
        .limit(MAX_HOT_KEYS)
    )


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    hot_keys: DataFrame,
    strategy: str,
) -> DataFrame:
    salt = F.col(SALT)
    num_buckets = F.coalesce(_LANES, F.lit(1))
    salted_df = (
        with_salt(df)
        .join(F.broadcast(hot_keys), join_key, "left")
        .withColumn(
            _LANE,
            F.when(F.col(join_key).isNull(), salt).otherwise(F.pmod(salt, num_buckets)),
        )
        .drop(_LANES)
    )
    replicated_df = (
        lookup_df.join(F.broadcast(hot_keys), join_key, "left")
        .withColumn(
            _LANE, F.explode(F.sequence(F.lit(0).cast("bigint"), num_buckets - 1))
        )
        .drop(_LANES)
    )
    joined_df = salted_df.join(
        replicated_df.hint(strategy), [join_key, _LANE], "left"
    ).drop(_LANE)
    return joined_df if SALT in df.columns else joined_df.drop(SALT)
