"""Daily refresh job: validate the input, run the ETL load and verify the output."""

import logging
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from dialmart.operators.summary import create_literal_df
from dialmart.plans.etl import (
    STAGING_TABLE,
    EtlRun,
    InputFormat,
    Ledger,
    ReconciliationError,
    UnreadableTimestampError,
    load,
    open_input,
)
from dialmart.schema import MissingColumnsError
from dialmart.session import run_concurrently
from dialmart.sources import csv_reader, csv_writer
from dialmart.sources.store import ConflictError, Store
from dialmart.sources.tables import table_path

log = logging.getLogger(__name__)

LEDGER_SCHEMA = (
    "rows_read bigint, dropped_missing_keys bigint, dropped_duplicates bigint, "
    "dropped_bad_timestamp bigint, rows_written bigint, invalid_phones bigint, "
    "invalid_signals bigint, signal_median double, revenue_threshold double"
)


def run_refresh(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    table: str = STAGING_TABLE,
    input_format: InputFormat = InputFormat.CSV,
    *,
    store: Store | None = None,
    **load_options,
) -> Ledger:
    """Run and verify a full refresh of the processed records. Entry point for the daily scheduler.

    Invalid input fails fast, before anything is written, as does a conflict with another job's
    release. Any other failure is retried once and then raised. Each attempt rebuilds from the
    input, so a retry cannot lose or duplicate rows. ``load_options`` are forwarded to ``load``.
    """
    store = store or Store.default(spark)

    def run_attempt() -> Ledger:
        source_df = read_validated_input(spark, input_path, input_format)
        run = load(source_df, output_path, table, store=store, **load_options)
        verify_output(run, store, table, output_path)
        return run.ledger

    try:
        return run_attempt()
    except (
        FileNotFoundError,
        MissingColumnsError,
        UnreadableTimestampError,
        ConflictError,
    ):
        raise
    except Exception:
        log.exception("the refresh failed; trying once more")
    return run_attempt()


def read_validated_input(
    spark: SparkSession, path: str, input_format: InputFormat
) -> DataFrame:
    """Read the input, raising if it does not exist or lacks any record column."""
    source_df = open_input(spark, path, input_format)
    if (
        csv_reader.has_line_columns(source_df)
        and csv_reader.usable_headers(source_df).isEmpty()
    ):
        raise MissingColumnsError(
            f"no file at {path} has a header with all record columns"
        )
    return source_df


def verify_output(run: EtlRun, store: Store, table: str, output_path: str) -> None:
    """Raise unless the published table and export are from this run and row counts reconcile."""
    version = store.version(table)
    export_run_id = csv_writer.read_export_run_id(store.spark, output_path)
    for output, run_id in ((table, version.run_id), (output_path, export_run_id)):
        if run_id != run.run_id:
            raise ReconciliationError(
                f"{output} is from run {run_id}, not from run {run.run_id}"
            )
    outputs = {
        table: store.read(table, version),
        output_path: csv_writer.read_export(
            store.spark, output_path, run.records.schema
        ),
    }
    for row_count in run_concurrently(
        store.spark, outputs, lambda name: outputs[name].count()
    ).values():
        run.ledger.require_balance(row_count)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from the raw records, and return the run's ledger as one row."""
    store = Store.fresh(spark)
    ledger = run_refresh(
        spark,
        table_path(data_dir, "cdr_raw"),
        (store.root / "processed").path,
        store=store,
        input_format=InputFormat.RECORDS,
    )
    return create_literal_df(spark, [astuple(ledger)], LEDGER_SCHEMA)
