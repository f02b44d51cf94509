"""Pre-load and post-load data quality checks. They report violations without failing the job."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmart.functions.money import decimal_sum, sum_or_zero
from dialmart.functions.towers import folded_tower, is_invalid_tower, fill_unknown
from dialmart.operators import constraints, dimensions
from dialmart.operators.constraints import KeyConstraint
from dialmart.operators.lookup import lookup
from dialmart.operators.summary import summary_rows
from dialmart.rules import DEFAULT_CALENDAR, FIXED_RUN_TIME, Calendar
from dialmart.scratch import checkpoint
from dialmart.sources import csv_reader
from dialmart.sources.tables import (
    read_feed_deliveries,
    read_table,
    read_staged_records,
)


def audit_files(lines: DataFrame) -> DataFrame:
    """Report header validity and line counts by parse status for each input file."""
    status = F.col("status")
    is_data = F.col("line_no") != 1
    return (
        csv_reader.parse_lines(lines)
        .groupBy("file_name")
        .agg(
            F.bool_or(status == csv_reader.HEADER).alias("header_ok"),
            F.count_if(is_data).alias("data_lines"),
            F.count_if(status == csv_reader.EMPTY).alias("empty_lines"),
            F.count_if(status == csv_reader.ACCEPTED).alias("accepted_lines"),
            F.count_if(is_data & csv_reader.is_rejected()).alias("rejected_lines"),
        )
    )


def find_resent_files(lines: DataFrame) -> DataFrame:
    """Find line-for-line duplicate files; ``original`` is the matching name that sorts first.

    Cleaning deduplicates their records, but only after they have contributed to the signal
    median. A file's fingerprint is a sum of line hashes, so no task has to hold a whole file.
    """
    line_hash = F.xxhash64("line_no", "line_text").cast("decimal(19,0)")
    fingerprints = checkpoint(
        lines.groupBy("file_name").agg(
            F.struct(F.count("*").alias("lines"), F.sum(line_hash).alias("hash")).alias(
                "content"
            )
        )
    )
    originals = fingerprints.groupBy("content").agg(
        F.min("file_name").alias("original")
    )
    return (
        lookup(fingerprints, originals, "content")
        .where(F.col("file_name") != F.col("original"))
        .select("file_name", "original", "content.lines")
    )


def audit_dimension_keys(customers: DataFrame, towers: DataFrame) -> DataFrame:
    """Check the dimension keys that must be unique to prevent join fan-out of fact rows."""
    return constraints.key_report(
        [
            KeyConstraint("tower_sk", towers, ["tower_sk"], primary=True),
            KeyConstraint("tower_id", towers, ["tower_id"]),
            KeyConstraint("customer_sk", customers, ["customer_sk"], primary=True),
            KeyConstraint(
                "current_customer", customers.where("is_current"), ["customer_id"]
            ),
            KeyConstraint(
                "customer_version", customers, ["customer_id", "effective_date"]
            ),
        ]
    )


def audit_incoming(
    incoming: DataFrame, staged: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count incoming records with no matching member in the dimensions built from ``staged``."""
    spark = incoming.sparkSession
    direct_keys = {
        "fk_customer": F.col("customer_id"),
        "fk_phone": F.col("phone_number"),
        "fk_call_type": F.col("call_type"),
        "fk_network_type": F.col("network_type"),
    }
    foreign_keys = direct_keys | {
        # An invalid tower gets a null key in the fact table, so it can't violate the constraint.
        "fk_tower": F.when(is_invalid_tower(), None).otherwise(
            fill_unknown("tower_id")
        ),
        "fk_date": F.to_date("call_timestamp").cast("string"),
        "fk_time": F.hour("call_timestamp").cast("string"),
    }
    members = [
        constraints.unpivot_constraint_values(
            staged, direct_keys | {"fk_tower": folded_tower()}
        ),
        constraints.unpivot_constraint_values(
            dimensions.date_dimension(spark, calendar, FIXED_RUN_TIME),
            {"fk_date": F.col("full_date").cast("string")},
        ),
        constraints.unpivot_constraint_values(
            dimensions.time_dimension(spark),
            {"fk_time": F.col("hour_24").cast("string")},
        ),
    ]
    return constraints.foreign_key_report(incoming, foreign_keys, members)


def reconcile(records: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Break down staged record counts and revenue by their outcome in the warehouse build."""
    conditions = {
        "no_customer": F.col("customer_id").isNull(),
        "no_timestamp": F.col("call_timestamp").isNull(),
        "outside_calendar": ~calendar.covers(),
        "loaded_without_tower": is_invalid_tower(),
        "loaded": F.lit(True),
    }
    first_match = F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    outcome_totals = records.groupBy(first_match.alias("outcome")).agg(
        F.count("*").alias("calls"), decimal_sum().alias("revenue")
    )

    def build_totals(outcome: str) -> dict[str, Column]:
        is_outcome = F.col("outcome") == outcome
        return {
            "outcome": F.lit(outcome),
            "calls": F.coalesce(F.sum(F.when(is_outcome, F.col("calls"))), F.lit(0)),
            "revenue": sum_or_zero(F.when(is_outcome, F.col("revenue"))),
        }

    return summary_rows(
        outcome_totals, [build_totals(outcome) for outcome in conditions]
    )


def input_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each input CSV file before a load."""
    return audit_files(read_table(spark, data_dir, "cdr_lines"))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find input CSV files that were resent under a new name."""
    return find_resent_files(read_table(spark, data_dir, "cdr_lines"))


def check_call_id_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate call ids in the staged records."""
    return constraints.find_key_violations(
        read_staged_records(spark, data_dir), "call_id"
    )


def check_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the keys of the stored customer and tower dimensions."""
    customers = read_table(spark, data_dir, "customer_history")
    return audit_dimension_keys(customers, read_table(spark, data_dir, "known_towers"))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed deliveries that would violate each of the fact table's seven foreign keys."""
    return audit_incoming(
        read_feed_deliveries(spark, data_dir), read_staged_records(spark, data_dir)
    )


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many staged records load into the fact table and why the rest are excluded."""
    return reconcile(read_staged_records(spark, data_dir))
