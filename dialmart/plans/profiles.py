"""Data quality profiling for raw exports and staged records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dialmart.operators import profiling, validation
from dialmart.operators.quantiles import quantiles
from dialmart.operators.summary import create_literal_df
from dialmart.schema import MEASURES, with_double_measures
from dialmart.sources.tables import read_raw_records, read_table, read_staged_records

# The length of a phone number in international format, including the plus sign.
SUSPICIOUS_PHONE_LENGTH = 14


def measure_quantiles(
    records: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute the exact median and 80th percentile of each measure over the whole table."""
    quantiles_by_measure = quantiles(records, measures, (0.5, 0.8))
    rows = [
        (name, count, *values) for name, (count, values) in quantiles_by_measure.items()
    ]
    schema = "measure string, value_count bigint, p50 double, p80 double"
    return create_literal_df(records.sparkSession, rows, schema)


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, missing values, duplicate rows and invalid durations of the raw data."""
    return profiling.quality_report(read_raw_records(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count populated and missing values in each raw column, before and during cleaning."""
    return profiling.column_profile(read_raw_records(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw record that has an exact duplicate."""
    return profiling.find_duplicate_rows(read_raw_records(spark, data_dir))


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each value in the raw flag and category columns."""
    return profiling.value_counts(read_table(spark, data_dir, "cdr_raw"))


def phone_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length distribution of raw phone numbers, before and after standardization."""
    return profiling.phone_length_distribution(read_raw_records(spark, data_dir))


def negative_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records with a negative duration."""
    return profiling.find_negative_durations(read_raw_records(spark, data_dir))


def phones_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw phone numbers that are 14 characters long."""
    return profiling.find_phones_by_length(
        read_raw_records(spark, data_dir), SUSPICIOUS_PHONE_LENGTH
    )


def preview_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest staged records."""
    records = read_staged_records(spark, data_dir)
    return with_double_measures(profiling.preview(records, ["call_timestamp"]))


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, invalid and unknown phone numbers and signal readings in staging."""
    return validation.summarize_flags(
        validation.validate(read_staged_records(spark, data_dir))
    )


def exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and 80th percentile of each staged measure."""
    return measure_quantiles(read_staged_records(spark, data_dir))
