"""Feed upserts and calendar backfills update the fact table and preserve unaffected data."""

from datetime import date, datetime

import pytest

from dialmart.operators.constraints import KeyViolationError
from dialmart.operators.fact import CALL_INDEX_TABLE, FACT_TABLE
from dialmart.plans import fact_updates, maintenance, star_queries
from dialmart.plans.drift import audit_drift, denormalize_fact
from dialmart.plans.warehouse import open_warehouse, run_build
from dialmart.rules import FIXED_RUN_TIME, Calendar
from dialmart.schema import FEED_SCHEMA
from dialmart.sources.layout import PartitionGranularity
from dialmart.sources.store import Store
from dialmart.streaming.ingest import fact_append
from dialmart.streaming.runner import read_file_stream
from tests.support import (
    HOLIDAYS_SCHEMA,
    make_staged_record,
    collect_column,
    make_delivery,
    create_df,
    collect_rows,
    get_unchanged_periods,
    write_parquet,
)

APRIL_TIMESTAMPS = {day: datetime(2024, 4, day, 9) for day in range(1, 6)}
RECORDS = [
    make_staged_record(call_id="moved", customer_id="CU5"),
    make_staged_record(call_id="moved", customer_id="CU5", revenue_naira=5),
    make_staged_record(
        call_id="stays", customer_id="CU7", call_timestamp=APRIL_TIMESTAMPS[2]
    ),
    make_staged_record(
        call_id="gone", customer_id="CU7", call_timestamp=APRIL_TIMESTAMPS[3]
    ),
    make_staged_record(
        call_id="early", customer_id="CU7", call_timestamp=datetime(2023, 12, 31)
    ),
]


def collect_warehouse_rows(store: Store) -> dict:
    return {name: collect_rows(df) for name, df in open_warehouse(store).items()}


def test_upsert_rewrites_only_affected_days_and_preserves_keys(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, str(tmp_path / "store"))
    staged_df = maintenance.stage_records(create_df(spark, RECORDS), store)
    run_build(
        staged_df, store, run_time=datetime(2024, 1, 1), period=PartitionGranularity.DAY
    )
    high_revenue_df = create_df(
        spark, [make_staged_record(customer_id="CU7", revenue_naira=900)]
    )
    maintenance.update_customers(
        store.load("dim.customer"), high_revenue_df, store, FIXED_RUN_TIME
    )
    maintenance.update_holidays(
        create_df(spark, [(date(2024, 4, 1), "")], HOLIDAYS_SCHEMA), store
    )
    tables_before = open_warehouse(store)
    rows_before = collect_warehouse_rows(store)

    stream_path = write_parquet(
        tmp_path / "live.parquet", [make_delivery(1, customer_id="CU5")], FEED_SCHEMA
    )
    dimensions = tables_before["dim.customer"], tables_before["dim.tower"]
    source_stream = read_file_stream(spark, stream_path, FEED_SCHEMA)
    streamed_df = fact_append(
        source_stream, *dimensions, str(tmp_path / "streamed")
    ).catch_up()

    deliveries = [
        make_delivery(
            1, call_id="moved", customer_id="CU7", call_timestamp=APRIL_TIMESTAMPS[4]
        ),
        make_delivery(
            2, call_id="gone", customer_id=None, call_timestamp=APRIL_TIMESTAMPS[3]
        ),
        make_delivery(
            3,
            call_id="new",
            customer_id="CU0",
            tower_id="TW0",
            call_timestamp=APRIL_TIMESTAMPS[5],
        ),
        make_delivery(4, call_id=None),
    ]
    feed_df = create_df(spark, deliveries, FEED_SCHEMA)
    maintenance.merge_feed(feed_df, store)
    assert collect_rows(audit_drift(store)) == [
        ("gone", "surplus", 1, 0, None, -100),
        ("moved", "changed", 2, 1, "customer_id,call_timestamp,revenue_naira", -5),
        ("new", "missing", 0, 1, None, 100),
    ]

    with monkeypatch.context() as patch, pytest.raises(KeyViolationError):
        patch.setattr(fact_updates.merges, "next_key", lambda table, key: 1)
        fact_updates.upsert_fact(feed_df, store)
    assert collect_warehouse_rows(store) == rows_before

    merged_df = fact_updates.upsert_fact(feed_df, store)
    assert collect_rows(
        merged_df, "call_sk", "call_id", "customer_sk", "tower_sk", "merge_action"
    ) == [
        (1, "moved", 3, 1, "updated"),
        (3, "stays", 2, 1, "kept"),
        (5, "new", 4, 2, "inserted"),
    ]
    tables_after = open_warehouse(store)
    rows_after = collect_warehouse_rows(store)
    for name in tables_before:
        if name in (FACT_TABLE, CALL_INDEX_TABLE):
            assert get_unchanged_periods(tables_before[name], tables_after[name]) == {
                20240402
            }
        else:
            assert set(rows_before[name]) <= set(rows_after[name])
    assert collect_column(
        streamed_df.join(tables_after["dim.customer"], "customer_sk"), "customer_id"
    ) == ["CU5"]
    assert collect_rows(
        star_queries.member_totals(tables_after, {"customer": "CU7"})
    ) == [("customer", 2, 200)]
    assert collect_rows(spark.table(FACT_TABLE)) == rows_after[FACT_TABLE]
    assert audit_drift(store).isEmpty()

    fact_updates.upsert_fact(feed_df, store)
    assert collect_warehouse_rows(store) == rows_after
    assert collect_column(store.load(maintenance.UNMATCHED_TABLE), "delivery_id") == [4]
    active_files = [
        file for df in open_warehouse(store).values() for file in df.inputFiles()
    ]
    stale_dirs = [path.removeprefix("file:") for path in store.superseded()]
    assert stale_dirs and not any(
        path in file for path in stale_dirs for file in active_files
    )


def test_extend_calendar_backfills_out_of_range_calls_idempotently(spark, store):
    records_df = create_df(spark, RECORDS)
    initial_tables = run_build(
        records_df, store, Calendar(date(2024, 1, 1), date(2024, 4, 2))
    ).tables
    maintenance.update_holidays(
        create_df(spark, [(date(2024, 4, 1), "")], HOLIDAYS_SCHEMA), store
    )

    backfilled_df = fact_updates.extend_calendar(
        records_df, store, fact_updates.EXTENDED_CALENDAR
    )
    assert collect_rows(backfilled_df, "call_sk", "call_id") == [
        (4, "early"),
        (5, "gone"),
    ]
    extended_tables = open_warehouse(store)
    assert set(collect_rows(initial_tables[FACT_TABLE])) < set(
        collect_rows(extended_tables[FACT_TABLE])
    )
    assert collect_rows(denormalize_fact(extended_tables)) == collect_rows(records_df)
    assert (
        extended_tables["dim.date"].count() == fact_updates.EXTENDED_CALENDAR.day_count
    )
    assert collect_column(
        extended_tables["dim.date"].where("is_holiday"), "date_sk"
    ) == [20240401]

    assert fact_updates.extend_calendar(
        records_df, store, fact_updates.EXTENDED_CALENDAR
    ).isEmpty()
    assert collect_rows(store.load(FACT_TABLE)) == collect_rows(
        extended_tables[FACT_TABLE]
    )
