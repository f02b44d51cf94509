"""Test merge results and idempotency on handcrafted rows."""

from datetime import date, datetime

import pytest

from dialmart.operators import dimensions
from dialmart.operators.constraints import KeyViolationError
from dialmart.plans import maintenance
from dialmart.rules import DEFAULT_CALENDAR, FIXED_RUN_TIME
from dialmart.schema import FEED_SCHEMA, RECORD_COLUMNS
from dialmart.sources.store import MissingTableError
from tests.support import (
    HISTORY_SCHEMA,
    HOLIDAYS_SCHEMA,
    TOWERS_SCHEMA,
    make_staged_record,
    collect_column,
    make_delivery,
    create_df,
    collect_rows,
    version,
)
from tests.worked_example import write_export

APRIL_1, APRIL_2, APRIL_3 = (datetime(2024, 4, day, 9) for day in (1, 2, 3))


@pytest.fixture
def staged(spark):
    unaffected_rows = [
        make_staged_record(call_id=call_id, call_timestamp=APRIL_3)
        for call_id in ("same", "same", None)
    ]
    return create_df(
        spark,
        [
            make_staged_record(call_id="moved"),
            make_staged_record(call_id="moved", revenue_naira=5),
            *unaffected_rows,
        ],
    )


@pytest.fixture
def feed(spark):
    deliveries = [
        make_delivery(
            9, call_id="moved", revenue_naira=1, received_at=datetime(2024, 12, 31)
        ),
        make_delivery(1, call_id="moved", revenue_naira=2),
        make_delivery(2, call_id="moved", revenue_naira=None, call_timestamp=APRIL_2),
        make_delivery(3, call_id="new", call_timestamp=APRIL_2),
        make_delivery(4, call_id=None),
    ]
    return create_df(spark, deliveries, FEED_SCHEMA)


def test_latest_delivery_replaces_all_rows_with_same_call_id(staged, feed, store):
    maintenance.stage_records(staged, store)
    merged_df = maintenance.merge_feed(feed, store)
    assert collect_rows(merged_df, "call_id", "revenue_naira", "merge_action") == [
        (None, 100, "kept"),
        ("moved", None, "updated"),
        ("new", 100, "inserted"),
        ("same", 100, "kept"),
        ("same", 100, "kept"),
    ]
    assert collect_column(store.load(maintenance.UNMATCHED_TABLE), "delivery_id") == [4]

    rerun_df = maintenance.merge_feed(feed, store)
    assert collect_rows(rerun_df, *RECORD_COLUMNS) == collect_rows(
        merged_df, *RECORD_COLUMNS
    )


def test_only_affected_days_are_restated(spark, staged, feed, store):
    stored = [(APRIL_1.date(), 2, 105), (APRIL_3.date(), 77, 77)]
    schema = "call_date date, calls bigint, revenue decimal(18,2)"
    store.save(maintenance.DAILY_TOTALS_TABLE, create_df(spark, stored, schema))
    expected = [
        (APRIL_1.date(), 0, 0),
        (APRIL_2.date(), 2, 100),
        (APRIL_3.date(), 77, 77),
    ]

    restated_df = maintenance.restate_daily_totals(staged, feed, store)
    assert collect_rows(restated_df) == [
        (APRIL_1.date(), 2, 0, 105, 0),
        (APRIL_2.date(), 0, 2, 0, 100),
    ]
    assert collect_rows(store.load(maintenance.DAILY_TOTALS_TABLE)) == expected

    stored = maintenance.stage_records(staged, store)
    for snapshot_df in (stored, maintenance.merge_feed(feed, store)):
        maintenance.restate_daily_totals(snapshot_df, feed, store)
        assert collect_rows(store.load(maintenance.DAILY_TOTALS_TABLE)) == expected


def test_scd2_merge_versions_changed_customers_idempotently(spark, store):
    versions = [
        version(1, customer_id="steady", total_calls=999),
        version(2, customer_id="grown"),
        version(3, customer_id="silent", effective_date=date(2024, 6, 1)),
        version(4, customer_id="silent"),
        version(9, customer_id="back", is_current=False, expiry_date=date(2024, 2, 1)),
    ]
    calls = [
        make_staged_record(customer_id=customer_id)
        for customer_id in ("steady", "back", "new")
    ]
    records_df = create_df(
        spark, [*calls, make_staged_record(customer_id="grown", revenue_naira=900)]
    )
    history_df = create_df(spark, versions, HISTORY_SCHEMA)

    merged_df = maintenance.update_customers(
        history_df, records_df, store, FIXED_RUN_TIME
    )
    run_date = FIXED_RUN_TIME.date()
    open_end_date = dimensions.OPEN_END_DATE
    columns = (
        "customer_sk",
        "customer_id",
        "customer_type",
        "expiry_date",
        "is_current",
    )
    assert collect_rows(merged_df, *columns) == [
        (1, "steady", "Basic", open_end_date, True),
        (2, "grown", "Basic", run_date, False),
        (3, "silent", "Basic", open_end_date, True),
        (4, "silent", "Basic", run_date, False),
        (9, "back", "Basic", date(2024, 2, 1), False),
        (10, "back", "Basic", open_end_date, True),
        (11, "grown", "Premium", open_end_date, True),
        (12, "new", "Basic", open_end_date, True),
    ]
    new_versions_df = merged_df.where("customer_sk > 9")
    assert set(collect_rows(new_versions_df, "effective_date", "created_date")) == {
        (run_date, FIXED_RUN_TIME)
    }

    rerun_df = maintenance.update_customers(
        store.load("dim.customer"), records_df, store
    )
    assert collect_rows(rerun_df) == collect_rows(merged_df)


def test_new_towers_get_next_surrogate_keys_idempotently(spark, store):
    towers_df = create_df(
        spark, [(7, "TW5", "Active"), (2, "TW9", "Active")], TOWERS_SCHEMA
    )
    records_df = create_df(
        spark,
        [
            make_staged_record(tower_id=tower_id)
            for tower_id in ("TW5", "TW1", "INVALID", None)
        ],
    )
    assert collect_rows(maintenance.update_towers(towers_df, records_df, store)) == [
        (2, "TW9", "Active", False),
        (7, "TW5", "Active", False),
        (8, "TW1", "Active", True),
        (9, "UNKNOWN", "needs_repair", True),
    ]
    rerun_df = maintenance.update_towers(store.load("dim.tower"), records_df, store)
    assert collect_column(rerun_df, "is_new") == [False] * 4


def test_tower_dimension_with_duplicate_id_is_not_published(spark, store):
    towers_df = create_df(
        spark, [(1, "TW1", "Active"), (2, "TW1", "Active")], TOWERS_SCHEMA
    )
    with pytest.raises(KeyViolationError, match="tower_id"):
        maintenance.update_towers(towers_df, create_df(spark, []), store)
    with pytest.raises(MissingTableError):
        store.load("dim.tower")


def test_update_holidays_changes_only_holiday_flag(spark, store):
    original_df = store.save(
        "dim.date", dimensions.date_dimension(spark, DEFAULT_CALENDAR, FIXED_RUN_TIME)
    )
    for holiday in (date(2024, 3, 3), date(2024, 6, 16)):
        holiday_rows = [
            (holiday, "Kite Day"),
            (holiday, None),
            (date(2025, 1, 3), "Later"),
            (None, "Undated"),
        ]
        maintenance.update_holidays(
            create_df(spark, holiday_rows, HOLIDAYS_SCHEMA), store
        )
        updated_df = store.load("dim.date")
        assert collect_column(updated_df.where("is_holiday"), "full_date") == [holiday]
        assert collect_rows(updated_df.drop("is_holiday")) == collect_rows(
            original_df.drop("is_holiday")
        )
