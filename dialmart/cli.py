"""Command-line interface. Failures exit with a non-zero status so schedulers can detect them."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from dialmart.operators import profiling
from dialmart.plans import (
    audits,
    drift,
    etl,
    fact_updates,
    maintenance,
    replay,
    stages,
    star_queries,
    warehouse,
)
from dialmart.plans.etl import InputFormat
from dialmart.plans.publishing import REPORTS, Scope, publish_report
from dialmart.plans.refresh import run_refresh
from dialmart.reports.customers import get_customer_calls
from dialmart.reports.feed import daily_lateness
from dialmart.reports.revenue import APRIL
from dialmart.rules import (
    DEFAULT_RULES,
    DEFAULT_YEAR,
    STRICT_RULES,
    TRAINING_CUTOFF,
    Calendar,
    Rules,
)
from dialmart.schema import FEED_SCHEMA, RAW_SCHEMA, STAGED_SCHEMA
from dialmart.scratch import Materialize, scratch_tables
from dialmart.session import build_session
from dialmart.sources import csv_reader, csv_writer
from dialmart.sources.database import Database
from dialmart.sources.layout import PartitionGranularity
from dialmart.sources.store import Store
from dialmart.sources.tables import select_record_columns
from dialmart.streaming import ingest, segments, sessions, towers
from dialmart.streaming.runner import read_file_stream, run_chain

# Maximum number of rows printed to the console. The full result is always stored.
PREVIEW_ROWS = 50

# Maps each profiling finding to a query for the underlying raw records.
INSPECTIONS: dict[str, Callable[[DataFrame, Namespace], DataFrame]] = {
    "duplicate_rows": lambda df, args: profiling.find_duplicate_rows(df),
    "negative_durations": lambda df, args: profiling.find_negative_durations(df),
    "phones_by_length": lambda df, args: profiling.find_phones_by_length(
        df, args.length
    ),
    "preview_records": lambda df, args: profiling.preview(df, args.order_by, args.rows),
}

# Input schema and job factory for each stream.
STREAMS = {
    "clean-ingest": (RAW_SCHEMA, ingest.clean_ingest),
    "fact-append": (FEED_SCHEMA, ingest.fact_append),
    "tower-hourly": (STAGED_SCHEMA, towers.tower_hourly),
    "customer-segments": (FEED_SCHEMA, segments.customer_segments),
    "phone-sessions": (FEED_SCHEMA, sessions.phone_sessions),
}

_OPTIONS = {
    "--input": {"required": True, "help": "file, folder or pattern to read"},
    "--format": {
        "type": InputFormat,
        "choices": list(InputFormat),
        "default": InputFormat.CSV,
    },
    "--output": {"required": True, "help": "folder to write"},
    "--table": {"default": etl.STAGING_TABLE, "help": "name of the staging table"},
    "--database": {
        "action": "store_true",
        "help": "use the database named by DB_HOST and DB_NAME",
    },
    "--strict": {"action": "store_true", "help": "apply the analyst's stricter rules"},
    "--quarantine-timestamps": {
        "action": "store_true",
        "help": "don't fail on a bad timestamp",
    },
    "--timestamp-format": {
        "action": "append",
        "default": [],
        "help": "also accept this pattern",
    },
    "--fold-invalid-towers": {
        "action": "store_true",
        "help": "book invalid towers to UNKNOWN",
    },
    "--year": {"type": int, "default": DEFAULT_YEAR},
    "--month": {"type": int, "choices": range(1, 13), "default": APRIL},
    "--cutoff": {
        "type": date.fromisoformat,
        "help": "end of training; default: 1 October",
    },
    "--every": {"help": "keep running at an interval such as '5 minutes'"},
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "when new versions start; default: now",
    },
    "--history": {"help": "customer versions in Parquet; default: dim.customer"},
    "--folders": {
        "type": PartitionGranularity,
        "choices": list(PartitionGranularity),
        "default": PartitionGranularity.MONTH,
    },
    "--csv": {"help": "also export the result to this folder"},
    "--length": {
        "type": int,
        "default": 14,
        "help": "length of the phone numbers to list",
    },
    "--order-by": {
        "nargs": "+",
        "default": ["call_timestamp"],
        "help": "order of the preview",
    },
    "--rows": {"type": int, "default": 5, "help": "records to preview"},
    "finding": {"choices": list(INSPECTIONS)},
    "first_day": {"type": date.fromisoformat},
    "last_day": {"type": date.fromisoformat},
    "customer": {},
    "start": {"type": datetime.fromisoformat},
    "end": {"type": datetime.fromisoformat},
    "reports": {
        "nargs": "+",
        "choices": list(REPORTS),
        "metavar": "NAME",
        "help": "%(choices)s",
    },
    "stream": {"choices": list(STREAMS)},
}


def _profile(args: Namespace, store: Store) -> None:
    """Profile a raw export without loading it."""
    with scratch_tables(store.spark) as materialize:
        raw_df = _read_raw_records(args, store.spark, materialize)
        _publish_report(store, "raw_quality_report", profiling.quality_report(raw_df))
        _publish_report(store, "profile_columns", profiling.column_profile(raw_df))
        _publish_report(store, "category_value_counts", profiling.value_counts(raw_df))
        lengths_df = profiling.phone_length_distribution(raw_df)
        _publish_report(
            store, "phone_length_histogram", lengths_df, "stage", "phone_length"
        )


def _inspect(args: Namespace, store: Store) -> None:
    """List the raw records for a profiling finding, or preview the first few records."""
    with scratch_tables(store.spark) as materialize:
        result_df = INSPECTIONS[args.finding](
            _read_raw_records(args, store.spark, materialize), args
        )
        _publish_report(store, args.finding, result_df, csv=args.csv)


def _audit_files(args: Namespace, store: Store) -> None:
    """Validate the header and lines of each input CSV file, and detect duplicate files."""
    lines_df = csv_reader.read_lines(store.spark, args.input)
    _publish_report(store, "input_file_audit", audits.audit_files(lines_df))
    _publish_report(store, "resent_files", audits.find_resent_files(lines_df))


def _etl(args: Namespace, store: Store) -> None:
    """Clean, validate and enrich raw exports into the staging table and a processed CSV."""
    result = etl.run_etl(
        store.spark, args.input, args.output, store=store, **_load_options(args)
    )
    print(result.intake, result.ledger, sep="\n")


def _refresh(args: Namespace, store: Store) -> None:
    """Run the load with input and output checks, retrying once. Schedule this daily."""
    print(
        run_refresh(
            store.spark, args.input, args.output, store=store, **_load_options(args)
        )
    )


def _conform(args: Namespace, store: Store) -> None:
    """Load raw exports into the declared staging schema, enforcing constraints and primary key."""
    with scratch_tables(store.spark) as materialize:
        raw_df = _read_raw_records(args, store.spark, materialize)
        stages.load_declared_staging(
            raw_df, store, args.table, _build_rules(args, STRICT_RULES)
        )


def _trace_drops(args: Namespace, store: Store) -> None:
    """Store the cleaned records and quarantine each dropped record with its reason."""
    with scratch_tables(store.spark) as materialize:
        raw_df = _read_raw_records(args, store.spark, materialize)
        dropped_df = stages.clean_and_quarantine(raw_df, store, _build_rules(args))
    _publish_report(store, "drops_by_reason", dropped_df.groupBy("reason").count())


def _replay_quarantine(args: Namespace, store: Store) -> None:
    """Reprocess records that trace-drops quarantined for bad timestamps, using fallback formats."""
    retried_df = replay.replay_timestamps(
        store, args.timestamp_format or replay.FALLBACK_TIMESTAMP_FORMATS
    )
    _publish_report(
        store, "retries_by_format", retried_df.groupBy("matched_format").count()
    )


def _warehouse(args: Namespace, store: Store) -> None:
    """Rebuild the star schema from the staging table, with new surrogate keys."""
    database = _get_database(args)
    staged_df = (
        database.read_records(store.spark, args.table)
        if database
        else store.load(args.table)
    )
    with scratch_tables(store.spark) as materialize:
        # The build scans its input several times, so materialize it to avoid repeated database reads.
        result = warehouse.run_build(
            materialize(staged_df) if database else staged_df,
            store,
            Calendar.of_year(args.year),
            args.run_time,
            fold_invalid_towers=args.fold_invalid_towers,
            period=args.folders,
        )
    _publish_report(store, "warehouse_sizes", result.sizes)


def _upsert_fact(args: Namespace, store: Store) -> None:
    """Upsert a feed's new and corrected calls into the fact table, preserving existing keys."""
    fact_updates.upsert_fact(store.spark.read.parquet(args.input), store, args.run_time)
    _preview(store, fact_updates.MERGED_FACTS_TABLE)


def _extend_calendar(args: Namespace, store: Store) -> None:
    """Extend the warehouse calendar and backfill staged calls that were out of range."""
    calendar = Calendar(args.first_day, args.last_day)
    added_df = fact_updates.extend_calendar(
        store.load(args.table), store, calendar, args.run_time
    )
    print(f"added {added_df.count()} calls")


def _audit_drift(args: Namespace, store: Store) -> None:
    """List the calls that differ between the fact table and the staging table."""
    _publish_report(
        store, "fact_drift_audit", drift.audit_drift(store, args.table), csv=args.csv
    )


def _top_customers(args: Namespace, store: Store) -> None:
    """Show a month's top ten customers from the stored warehouse."""
    top_df = star_queries.top_customers(warehouse.open_warehouse(store), args.month)
    _publish_report(store, "top_customers", top_df)


def _end_to_end(args: Namespace, store: Store) -> None:
    """Load raw exports, rebuild the warehouse and show a month's top ten customers."""
    calendar = Calendar.of_year(args.year)
    top_df = star_queries.run_end_to_end(
        store,
        args.input,
        args.format,
        calendar,
        args.month,
        args.run_time,
        _build_rules(args),
    )
    _publish_report(store, "top_customers", top_df)


def _customer_calls(args: Namespace, store: Store) -> None:
    """Find a customer's staged records between two timestamps, inclusive."""
    calls_df = get_customer_calls(
        store.load(args.table), args.customer, args.start, args.end
    )
    _publish_report(store, "customer_calls", calls_df, "call_timestamp", csv=args.csv)


def _audit_feed(args: Namespace, store: Store) -> None:
    """Report a feed's lateness and orphaned foreign keys."""
    feed_df = store.spark.read.parquet(args.input)
    staged_df = store.load(args.table)
    orphans_df = audits.audit_incoming(feed_df, staged_df, Calendar.of_year(args.year))
    _publish_report(store, "feed_lateness", daily_lateness(feed_df))
    _publish_report(store, "check_foreign_keys", orphans_df)


def _merge_feed(args: Namespace, store: Store) -> None:
    """Restate the daily totals affected by a feed, and merge it into the staging table."""
    feed_df = store.spark.read.parquet(args.input)
    restated_df = maintenance.restate_daily_totals(
        store.load(args.table), feed_df, store
    )
    _publish_report(store, "late_day_restatement", restated_df, "call_date")
    maintenance.merge_feed(feed_df, store, args.table)


def _update_dimensions(args: Namespace, store: Store) -> None:
    """Add new towers and customer versions from the staging table, preserving existing keys."""
    staged_df = store.load(args.table)
    dim_tower = maintenance.update_towers(store.load("dim.tower"), staged_df, store)
    dim_customer = maintenance.update_customers(
        store.load("dim.customer"), staged_df, store, args.run_time
    )
    _publish_report(
        store,
        "check_dimension_keys",
        audits.audit_dimension_keys(dim_customer, dim_tower),
    )


def _holidays(args: Namespace, store: Store) -> None:
    """Set the calendar's holiday flag from a Parquet table with a holiday_date column."""
    maintenance.update_holidays(store.spark.read.parquet(args.input), store)


def _report(args: Namespace, store: Store) -> None:
    """Publish reports and model scores as reports.NAME."""
    cutoff = args.cutoff or TRAINING_CUTOFF.replace(year=args.year)
    for name in args.reports:
        publish_report(name, Scope(store, args.table, args.year, cutoff, args.history))
        _preview(store, f"reports.{name}")


def _stream(args: Namespace, store: Store) -> None:
    """Stream incoming Parquet files into a table. Stops when caught up unless --every is set."""
    schema, make_job = STREAMS[args.stream]
    dim_tables = ["dim.customer", "dim.tower"] if make_job is ingest.fact_append else []
    options = {"rules": _build_rules(args)} if make_job is ingest.clean_ingest else {}
    stream_df = read_file_stream(store.spark, args.input, schema)
    run_chain(
        [make_job(stream_df, *map(store.load, dim_tables), args.output, **options)],
        args.every,
    )


def _stream_csv(args: Namespace, store: Store) -> None:
    """Clean and validate incoming CSV exports. Stops when caught up unless --every is set."""
    text_df = read_file_stream(store.spark, args.input, ingest.TEXT_SCHEMA, "text")
    run_chain(ingest.csv_ingest(text_df, args.output, _build_rules(args)), args.every)


_RAW_INPUT_OPTIONS = "--input --format --timestamp-format"
_LOAD_OPTIONS = (
    f"{_RAW_INPUT_OPTIONS} --output --table --database --strict --quarantine-timestamps"
)
_BUILD_OPTIONS = "--table --database --year --run-time --folders --fold-invalid-towers"

# Handler and accepted options for each command.
_COMMANDS: dict[str, tuple[Callable[[Namespace, Store], None], str]] = {
    "profile": (_profile, "--input --format"),
    "inspect": (_inspect, "finding --input --format --length --order-by --rows --csv"),
    "audit-files": (_audit_files, "--input"),
    "etl": (_etl, _LOAD_OPTIONS),
    "refresh": (_refresh, _LOAD_OPTIONS),
    "conform": (_conform, f"{_RAW_INPUT_OPTIONS} --table"),
    "trace-drops": (_trace_drops, _RAW_INPUT_OPTIONS),
    "replay-quarantine": (_replay_quarantine, "--timestamp-format"),
    "warehouse": (_warehouse, _BUILD_OPTIONS),
    "upsert-fact": (_upsert_fact, "--input --run-time"),
    "extend-calendar": (_extend_calendar, "first_day last_day --table --run-time"),
    "audit-drift": (_audit_drift, "--table --csv"),
    "top-customers": (_top_customers, "--month"),
    "end-to-end": (_end_to_end, f"{_RAW_INPUT_OPTIONS} --year --month --run-time"),
    "customer-calls": (_customer_calls, "customer start end --table --csv"),
    "audit-feed": (_audit_feed, "--input --table --year"),
    "merge-feed": (_merge_feed, "--input --table"),
    "update-dimensions": (_update_dimensions, "--table --run-time"),
    "holidays": (_holidays, "--input"),
    "report": (_report, "reports --table --year --cutoff --history"),
    "stream": (_stream, "stream --input --output --every --timestamp-format"),
    "stream-csv": (_stream_csv, "--input --output --every --timestamp-format"),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="dialmart", description="Call detail records on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        subparser.add_argument(
            "--store", help="folder of the tables; default: in Spark's warehouse"
        )
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("dialmart").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    args.handler(args, Store(spark, args.store) if args.store else Store.default(spark))


def _build_rules(args: Namespace, rules: Rules = DEFAULT_RULES) -> Rules:
    return replace(rules, extra_timestamp_formats=tuple(args.timestamp_format))


def _load_options(args: Namespace) -> dict:
    return {
        "table": args.table,
        "input_format": args.format,
        "rules": _build_rules(args, STRICT_RULES if args.strict else DEFAULT_RULES),
        "quarantine_timestamps": args.quarantine_timestamps,
        "database": _get_database(args),
    }


def _read_raw_records(
    args: Namespace, spark: SparkSession, materialize: Materialize
) -> DataFrame:
    source_df = etl.open_input(spark, args.input, args.format)
    if args.format == InputFormat.RECORDS:
        return source_df
    return select_record_columns(
        csv_reader.accepted_records(materialize(csv_reader.parse_lines(source_df)))
    )


def _get_database(args: Namespace) -> Database | None:
    if not args.database:
        return None
    if database := Database.from_environment():
        return database
    raise SystemExit("--database needs DB_HOST and DB_NAME in the environment")


def _publish_report(
    store: Store, name: str, df: DataFrame, *sort_cols: str, csv: str | None = None
) -> None:
    """Save the full result as ``reports.<name>``, optionally export it to CSV, and preview it."""
    saved_df = store.save(f"reports.{name}", df)
    if csv:
        csv_writer.write_export(saved_df, csv)
    _preview(store, f"reports.{name}", *sort_cols)


def _preview(store: Store, table: str, *sort_cols: str) -> None:
    version = store.version(table)
    df = store.read(table, version)
    run_dir = store.run_folder(table, version.run_id)
    row_count = df.count()
    print(
        f"{table}: showing {min(row_count, PREVIEW_ROWS)} of {row_count} rows; all are in {run_dir.path}"
    )
    (df.orderBy(*sort_cols) if sort_cols else df).show(PREVIEW_ROWS, truncate=False)
