"""CLI tests that run commands sequentially against a shared store, as an operator would."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dialmart.cli import main
from dialmart.plans.publishing import REPORTS, Scope
from dialmart.schema import FEED_SCHEMA, MEASURES
from dialmart.sources.store import Store
from dialmart.statements import load_statement
from dialmart.streaming.ingest import FACT_SCHEMA
from dialmart.streaming.table import StreamTable
from tests.support import (
    HISTORY_SCHEMA,
    HOLIDAYS_SCHEMA,
    assert_matches_sql,
    collect_column,
    make_delivery,
    collect_rows,
    version,
    write_parquet,
    write_tables,
)
from tests.test_queries_match_sql import QUERIES
from tests.worked_example import LINES, write_export


@pytest.fixture(scope="module")
def home(tmp_path_factory):
    return tmp_path_factory.mktemp("cli")


@pytest.fixture(scope="module")
def run(spark, home):
    """Return a CLI runner for the shared store. ``~`` expands to the module's temp directory."""
    return lambda command: main(
        f"{command} --store ~/store".replace("~", str(home)).split()
    )


@pytest.fixture(scope="module")
def store(spark, home, run):
    """Return a store with the worked example loaded and the warehouse built."""
    write_export(home / "landed")
    run("refresh --input ~/landed --output ~/processed")
    run("warehouse")
    return Store(spark, str(home / "store"))


@pytest.mark.usefixtures("store")
@pytest.mark.parametrize(
    ("command", "shown"),
    [
        ("top-customers --month 2", "|CU000002|February|2|1800.0|"),
        ("customer-calls CU000001 2024-04-01 2024-04-30", "|c04|CU000001|055012|"),
        ("profile --input ~/landed", "|13|13|11|6.51|1|2|1|"),
        ("audit-files --input ~/landed", "b.csv|true|6|0|6|0|"),
        ("trace-drops --input ~/landed", "|duplicate|2|"),
        ("report finance_dashboard", "|ALL|ALL|7|4|4500.0|2600.0|1125.0|"),
        ("end-to-end --input ~/landed", "|CU000544|April|3|2400.0|"),
        (
            "inspect duplicate_rows --input ~/landed",
            "|c01|CU000544|+2345501234567|TW1|voice|",
        ),
        ("inspect negative_durations --input ~/landed", "|INVALID_7|video-call|-30.0|"),
        ("inspect phones_by_length --length 6 --input ~/landed", "|055012|"),
        (
            "inspect preview_records --rows 1 --order-by customer_id --input ~/landed",
            "|c04|",
        ),
    ],
)
def test_command_prints_expected_output(run, capsys, command, shown):
    run(command)
    assert shown in capsys.readouterr().out.replace(" ", "")


def test_load_accepts_custom_rules_and_target_tables(run, store, home):
    write_export(
        home / "other", [LINES[0].replace("2024-04-01 00:00:00", "01.05.2024")]
    )
    rule_options = "--strict --timestamp-format dd.MM.yyyy"
    run(f"etl --input ~/other --output ~/strict --table strict {rule_options}")
    loaded_rows = collect_rows(store.load("strict"), "call_timestamp", "call_month")
    assert loaded_rows == [(datetime(2024, 5, 1), 5)]

    run("conform --input ~/landed --table declared")
    quarantined_df = store.load("quarantine.nonconforming_records")
    assert set(collect_column(quarantined_df, "rule")) == {"call_id_not_uuid"}


def test_results_exceeding_preview_limit_are_saved_in_full(run, store, home, capsys):
    write_export(
        home / "many", [LINES[0].replace("voice", f"kind {n}") for n in range(70)]
    )
    run("profile --input ~/many")
    run("etl --input ~/many --output ~/many_out --table many")
    run("customer-calls CU000544 2024-04-01 2024-04-30 --table many --csv ~/calls")

    assert "reports.customer_calls: showing 50 of 70 rows" in capsys.readouterr().out
    assert store.load("reports.customer_calls").count() == 70
    assert store.spark.read.csv(str(home / "calls"), header=True).count() == 70
    column_names = collect_column(
        store.load("reports.category_value_counts"), "column_name"
    )
    assert column_names == [
        "call_success",
        *["call_type"] * 70,
        "network_type",
        "roaming",
    ]


def test_every_entry_point_accepts_custom_timestamp_formats(spark, tmp_path, capsys):
    line = LINES[0].replace("c01", "aaaaaaaa-0000-4000-8000-000000000000")
    input_dir = write_export(
        tmp_path / "in", [line.replace("2024-04-01 00:00:00", "01.04.2024")]
    )
    options = (
        f"--input {input_dir} --store {tmp_path}/store --timestamp-format dd.MM.yyyy"
    )
    for command in (
        "end-to-end",
        "conform",
        "trace-drops",
        f"stream-csv --output {tmp_path}/out",
    ):
        main(f"{command} {options}".split())

    store = Store(spark, f"{tmp_path}/store")
    assert "|CU000544|April|1|800.0|" in capsys.readouterr().out.replace(" ", "")
    assert collect_column(store.load("call_detail_records"), "call_month") == [4]
    assert store.load("quarantine.dropped_records").isEmpty()
    assert StreamTable(spark, f"{tmp_path}/out", "call_id string").read().count() == 1


def test_revenue_is_attributed_to_segments_from_history_or_backdated_build(
    run, store, home
):
    def get_reported_segments(options: str = "") -> set[str]:
        run(f"report revenue_by_segment_at_call_time {options}")
        report_df = store.load("reports.revenue_by_segment_at_call_time")
        return set(collect_column(report_df, "customer_type"))

    versions = [version(1, customer_id="CU000544", customer_type="Premium")]
    write_parquet(home / "history.parquet", versions, HISTORY_SCHEMA)
    assert get_reported_segments("--history ~/history.parquet") == {
        "Premium",
        "Unknown",
    }
    run("warehouse --run-time 2024-01-01")
    assert get_reported_segments() == {"Basic", "Standard", "Premium"}


@pytest.fixture(scope="module")
def as_tables(store, home):
    """Write the staged records and customer history as input tables for the reports' SQL."""
    data_dir = write_tables(home / "tables")
    scope = Scope(store)
    decimal_columns = {name: F.col(name).cast("decimal(12,2)") for name in MEASURES}
    pq.write_table(
        scope.records.withColumns(decimal_columns).toArrow(),
        f"{data_dir}/call_records.parquet",
    )
    pq.write_table(
        scope.customer_versions.toArrow(), f"{data_dir}/customer_history.parquet"
    )
    return data_dir


@pytest.mark.parametrize("name", REPORTS)
def test_reports_run_on_loaded_table_and_match_reference_sql(store, as_tables, name):
    report_df = REPORTS[name](Scope(store))
    assert len(set(report_df.columns)) == len(report_df.columns)
    if name in (query.__name__ for query in QUERIES):
        assert_matches_sql(report_df, load_statement(name), as_tables)
    else:
        report_df.collect()


def test_feed_updates_staging_dimensions_and_streaming_fact_table(
    spark, run, store, home
):
    new_call = make_delivery(1, call_id="c99", customer_id="CU000999", tower_id="TW9")
    write_parquet(home / "feed" / "1.parquet", [new_call], FEED_SCHEMA)
    write_parquet(
        home / "holidays.parquet", [(date(2024, 4, 1), "Kite Day")], HOLIDAYS_SCHEMA
    )

    run("audit-feed --input ~/feed")
    fk_violations_df = store.load("reports.check_foreign_keys").where("orphan_rows > 0")
    assert collect_column(fk_violations_df, "constraint_name") == [
        "fk_customer",
        "fk_phone",
        "fk_tower",
    ]

    run("merge-feed --input ~/feed")
    run("audit-drift")
    assert collect_rows(store.load("reports.fact_drift_audit")) == [
        ("c99", "missing", 0, 1, None, 100)
    ]
    run("upsert-fact --input ~/feed")
    run("extend-calendar 2024-01-01 2025-01-31")
    inserted_df = spark.table("fact.call_details").where("call_sk > 7")
    assert collect_rows(inserted_df, "call_sk", "call_id", "customer_sk") == [
        (8, "c99", 6),
        (9, "c07", 4),
    ]

    run("update-dimensions")
    run("holidays --input ~/holidays.parquet")
    run("stream fact-append --input ~/feed --output ~/live")
    streamed_fact_df = StreamTable(spark, str(home / "live"), FACT_SCHEMA).read()
    assert collect_rows(streamed_fact_df, "call_id", "customer_sk", "tower_sk") == [
        ("c99", 6, 4)
    ]
    assert collect_column(
        streamed_fact_df.join(spark.table("dim.date"), "date_sk"), "is_holiday"
    ) == [True]


@pytest.mark.usefixtures("store")
def test_stream_csv_ingests_landed_files(spark, run, home):
    run("stream-csv --input ~/landed --output ~/cleaned")
    assert (
        StreamTable(spark, str(home / "cleaned"), "call_id string").read().count() == 8
    )


def test_database_option_requires_connection_settings(run):
    with pytest.raises(SystemExit, match="DB_HOST"):
        run("warehouse --database")
