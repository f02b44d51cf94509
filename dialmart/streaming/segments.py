"""Customer totals and segments from a feed in which corrections supersede earlier records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmart.functions.clock import epoch_day
from dialmart.functions.money import AMOUNT_TYPE, REVENUE, to_decimal, revenue_segment
from dialmart.operators.merges import DELIVERY_ORDER
from dialmart.schema import FEED_SCHEMA
from dialmart.scratch import Materialize, new_scratch_dir
from dialmart.sources.tables import table_path
from dialmart.streaming.runner import StreamJob, read_file_stream
from dialmart.streaming.table import DELETED_COLUMN, StreamTable, collect_shards

CUSTOMER_SHARDS = 32
CUSTOMERS_SCHEMA = (
    f"customer_id string, total_calls bigint, rated_calls bigint, total_revenue {AMOUNT_TYPE}, "
    "customer_type string"
)

# The customer, revenue and received day from each call's latest delivery.
CALLS_SCHEMA = (
    f"call_id string, customer_id string, {REVENUE} {AMOUNT_TYPE}, received_day int"
)


def customer_segments(feed: DataFrame, path: str) -> StreamJob:
    """Build a job that maintains each customer's totals and segment in the table at ``path``.

    Spark's keyed state holds the latest delivery of each call. A correction must also retract the
    call's previous contribution to a customer, but streaming aggregations don't emit retractions.
    Contributions are therefore stored in ``<path>/calls``, sharded by received day. A batch reads
    only the shards for the days on which its calls were ever received, and the shards of the
    affected customers.
    """
    spark = feed.sparkSession
    shard = F.pmod(F.xxhash64("customer_id"), CUSTOMER_SHARDS)
    customers = StreamTable(spark, path, CUSTOMERS_SCHEMA, ["customer_id"], shard)
    calls = StreamTable(
        spark, f"{path}/calls", CALLS_SCHEMA, ["call_id"], F.col("received_day")
    )

    def compute_changes(
        batch_df: DataFrame, batch_id: int, materialize: Materialize
    ) -> DataFrame:
        new_calls = materialize(batch_df)
        days = collect_shards(new_calls, F.explode("received_days"))
        old_calls = calls.found_by(
            batch_id, days, lambda df: df.join(new_calls, "call_id", "semi")
        )
        # A previous attempt may have stopped between the calls commit and the customers commit.
        if not calls.has_batch(batch_id):
            calls.commit(batch_id, new_calls)
        deltas = materialize(
            _aggregate_customer_totals(
                _customer_deltas(new_calls, 1).unionByName(
                    _customer_deltas(old_calls, -1)
                )
            )
        )
        existing = customers.found_by(
            batch_id,
            collect_shards(deltas, shard),
            lambda df: df.join(deltas, "customer_id", "semi"),
        )
        return _with_segment(
            _aggregate_customer_totals(
                deltas.unionByName(existing.drop("customer_type"))
            )
        )

    return StreamJob(_latest_call_states(feed), customers, compute_changes)


def select_customer_metrics(customers: DataFrame) -> DataFrame:
    """Select the public customer metrics, omitting internal bookkeeping columns."""
    revenue = F.col("total_revenue").cast("double")
    return customers.select("customer_id", "total_calls", revenue, "customer_type")


def _latest_call_states(feed: DataFrame) -> DataFrame:
    """Return each call's latest delivery, with the ``received_days`` of all its deliveries.

    Deliveries are partially aggregated before the shuffle, so heavily resent calls don't cause skew.
    """
    received_day = F.zeroifnull(epoch_day("received_at"))
    return (
        feed.dropna(subset="call_id")
        .groupBy("call_id")
        .agg(
            F.max(F.struct(*DELIVERY_ORDER, "customer_id", REVENUE)).alias("latest"),
            F.collect_set(received_day).alias("received_days"),
        )
        .select("call_id", "latest.*", "received_days")
        .withColumns({REVENUE: to_decimal(), "received_day": received_day})
        .drop(*DELIVERY_ORDER)
    )


def _customer_deltas(calls: DataFrame, sign: int) -> DataFrame:
    """Return each call's contribution to customer totals, or its retraction if ``sign`` is -1."""
    revenue = F.col(REVENUE)
    return calls.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        F.lit(sign).alias("total_calls"),
        F.when(revenue.isNotNull(), sign).otherwise(0).alias("rated_calls"),
        (revenue if sign > 0 else -revenue).alias("total_revenue"),
    )


def _aggregate_customer_totals(contributions: DataFrame) -> DataFrame:
    totals = (
        F.sum(name).alias(name)
        for name in ("total_calls", "rated_calls", "total_revenue")
    )
    return contributions.groupBy("customer_id").agg(*totals)


def _with_segment(totals: DataFrame) -> DataFrame:
    rated_calls = F.col("rated_calls")
    revenue = F.col("total_revenue")
    return totals.withColumns(
        {
            "total_revenue": F.when(rated_calls > 0, revenue),
            "customer_type": revenue_segment(revenue, rated_calls),
            DELETED_COLUMN: F.col("total_calls") == 0,
        }
    )


def stream_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into customer totals and segments, and return the stored metrics."""
    feed = read_file_stream(spark, table_path(data_dir, "call_feed"), FEED_SCHEMA)
    return select_customer_metrics(
        customer_segments(feed, new_scratch_dir(spark, "stream").path).catch_up()
    )
