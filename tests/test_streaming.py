"""Test that streaming output is independent of arrival order, batch boundaries and restarts."""

from dataclasses import replace
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from dialmart.schema import FEED_SCHEMA
from dialmart.sources import csv_reader
from dialmart.sources.tables import read_table
from dialmart.statements import load_statement
from dialmart.streaming import ingest, segments, sessions, towers
from dialmart.streaming.runner import read_file_stream, run_chain
from dialmart.streaming.table import DELETED_COLUMN, StreamTable
from tests.awkward import generate_edge_case_tables
from tests.support import (
    CSV_HEADER,
    TABLE_SCHEMAS,
    assert_matches_sql,
    make_timestamp,
    collect_column,
    make_delivery,
    create_df,
    make_raw_record,
    collect_rows,
    write_parquet,
)
from tests.worked_example import LINES, write_export

# Maps each stream to its source table, job factory and static lookup tables.
STREAMS = {
    "stream_clean_ingest": ("cdr_raw", ingest.clean_ingest, []),
    "stream_fact_append": (
        "call_feed",
        ingest.fact_append,
        ["customer_history", "known_towers"],
    ),
    "stream_tower_hourly": ("call_records", towers.tower_hourly, []),
    "stream_customer_segments": ("call_feed", segments.customer_segments, []),
    "stream_phone_sessions": ("call_feed", sessions.phone_sessions, []),
}


@pytest.mark.parametrize("name", STREAMS)
def test_output_matches_sql_after_multiple_batches_and_restarts(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    source, make_job, static_tables = STREAMS[name]
    rows = generate_edge_case_tables()[source]
    schema = TABLE_SCHEMAS[source]
    Random(4).shuffle(rows)
    for part in range(4):
        write_parquet(tmp_path / "in" / f"{part}.parquet", rows[part::4], schema)

    original_commit = StreamTable.commit
    pending_failures = [(1, "before"), (2, "after")]

    def fail_if_scheduled(batch: int, phase: str) -> None:
        if (batch, phase) in pending_failures:
            pending_failures.remove((batch, phase))
            raise OSError(f"stopped {phase} a commit")

    def commit_with_failures(table, batch, changes):
        fail_if_scheduled(batch, "before")
        original_commit(table, batch, changes)
        fail_if_scheduled(batch, "after")

    def run_stream():
        stream_df = read_file_stream(
            spark, str(tmp_path / "in"), schema, bytes_per_batch=1
        )
        static_dfs = [read_table(spark, awkward_dir, table) for table in static_tables]
        return make_job(stream_df, *static_dfs, str(tmp_path / "out")).catch_up()

    monkeypatch.setattr(StreamTable, "commit", commit_with_failures)
    for phase in ("before", "after"):
        with pytest.raises(StreamingQueryException, match=f"stopped {phase} a commit"):
            run_stream()
    result_df = run_stream()
    if make_job is segments.customer_segments:
        result_df = segments.select_customer_metrics(result_df)
    assert_matches_sql(result_df, load_statement(name), awkward_dir)
    assert len(list((tmp_path / "out" / "commits").glob("0*"))) == 4


def test_csv_exports_are_cleaned_incrementally(spark, tmp_path):
    def run_ingest():
        text_df = read_file_stream(
            spark, str(tmp_path / "in"), ingest.TEXT_SCHEMA, "text"
        )
        jobs = ingest.csv_ingest(text_df, str(tmp_path / "out"))
        run_chain(jobs)
        return [job.table.read() for job in jobs]

    (tmp_path / "in").mkdir()
    assert all(df.isEmpty() for df in run_ingest())

    write_export(tmp_path / "in")
    initial_call_ids = ["c01", "c02", "c03", "c04", "c05", "c05", "c06", "c07"]
    assert collect_column(run_ingest()[1], "call_id") == initial_call_ids

    # Add a file with reversed columns containing a duplicate, a new call and a malformed line.
    lines = [CSV_HEADER, LINES[0], LINES[0].replace("c01", "c11"), '"']
    reversed_lines = [",".join(reversed(line.split(","))) for line in lines]
    (tmp_path / "in" / "c.csv").write_text("\n".join(reversed_lines))
    parsed_df, records_df = run_ingest()
    assert collect_column(records_df, "call_id") == [*initial_call_ids, "c11"]
    assert collect_rows(csv_reader.rejected_lines(parsed_df), "line_no", "reason") == [
        (4, "bad_quoting")
    ]


def test_job_failure_stops_all_queries_in_chain(spark, awkward_dir, tmp_path):
    def fail_batch(batch_df, batch, materialize):
        raise OSError("the disk is away")

    feed_df = read_file_stream(spark, f"{awkward_dir}/call_feed.parquet", FEED_SCHEMA)
    healthy_job, failing_job = (
        sessions.phone_sessions(feed_df, str(tmp_path / name)) for name in "ab"
    )
    with pytest.raises(StreamingQueryException, match="disk is away"):
        run_chain(
            [healthy_job, replace(failing_job, to_changes=fail_batch)], every="1 second"
        )
    assert not spark.streams.active


@pytest.fixture
def deliver(spark, tmp_path):
    """Write deliveries to one file, run a job on all available input, and return its output."""

    def run(make_job, *deliveries):
        write_parquet(
            tmp_path / "in" / f"{deliveries[0]['delivery_id']}.parquet",
            deliveries,
            FEED_SCHEMA,
        )
        feed_df = read_file_stream(spark, str(tmp_path / "in"), FEED_SCHEMA)
        return make_job(feed_df, str(tmp_path / "out")).catch_up()

    return run


def test_late_call_merges_two_sessions(deliver):
    columns = ("session_start", "session_end", "deliveries", "failed_deliveries")
    initial_deliveries = [
        make_delivery(n, call_timestamp=make_timestamp(minutes))
        for n, minutes in enumerate((0, 60, 90.01))
    ]
    assert deliver(sessions.phone_sessions, *initial_deliveries).count() == 3

    merged_df = deliver(
        sessions.phone_sessions,
        make_delivery(9, call_timestamp=make_timestamp(30), call_success=False),
    )
    assert collect_rows(merged_df, *columns) == [
        (make_timestamp(0), make_timestamp(60), 3, 1),
        (make_timestamp(90.01), make_timestamp(90.01), 1, 0),
    ]


def test_correction_reassigns_call_and_stale_correction_is_ignored(deliver):
    def deliver_and_collect_metrics(*deliveries):
        result_df = deliver(segments.customer_segments, *deliveries)
        return collect_rows(
            result_df, "customer_id", "total_calls", "total_revenue", "customer_type"
        )

    initial_deliveries = [
        make_delivery(2, revenue_naira=900),
        make_delivery(3, call_id="c2", revenue_naira=None),
    ]
    assert deliver_and_collect_metrics(*initial_deliveries) == [
        ("CU1", 2, 900, "Premium")
    ]
    corrected_metrics = [("CU1", 1, None, "Basic"), ("CU2", 1, 400, "Standard")]
    assert (
        deliver_and_collect_metrics(
            make_delivery(5, customer_id="CU2", revenue_naira=400)
        )
        == corrected_metrics
    )
    assert (
        deliver_and_collect_metrics(
            make_delivery(1, customer_id="CU3"),
            make_delivery(6, call_id="c2", customer_id=None),
        )
        == corrected_metrics[1:]
    )


def test_selects_latest_delivery_without_python_workers(spark, awkward_dir, tmp_path):
    feed_df = read_file_stream(spark, f"{awkward_dir}/call_feed.parquet", FEED_SCHEMA)
    stream_df = segments.customer_segments(feed_df, str(tmp_path)).stream
    plan = stream_df._jdf.queryExecution().analyzed().toString()
    assert [
        keyword for keyword in ("Pandas", "Arrow", "Python") if keyword in plan
    ] == []


@pytest.mark.parametrize("stored", [False, True])
def test_correction_retracts_exactly_once_after_customer_commit_failure(
    deliver, monkeypatch, stored
):
    original_commit = StreamTable.commit

    def fail_on_customer_commit(table, batch, changes):
        if stored or table.schema != segments.CUSTOMERS_SCHEMA:
            original_commit(table, batch, changes)
        if table.schema == segments.CUSTOMERS_SCHEMA:
            raise OSError("stopped at the customers")

    deliver(
        segments.customer_segments,
        make_delivery(1, received_at=None, revenue_naira=900),
        make_delivery(2, call_id="c2", received_at=make_timestamp(0)),
    )
    with monkeypatch.context() as patch:
        patch.setattr(StreamTable, "commit", fail_on_customer_commit)
        with pytest.raises(StreamingQueryException, match="stopped at the customers"):
            deliver(
                segments.customer_segments,
                make_delivery(3, customer_id="CU2", received_at=make_timestamp(0)),
            )
    second_correction = make_delivery(
        4, customer_id="CU3", revenue_naira=400, received_at=make_timestamp(9000)
    )
    metrics_df = segments.select_customer_metrics(
        deliver(segments.customer_segments, second_correction)
    )
    assert collect_rows(metrics_df) == [
        ("CU1", 1, 100, "Basic"),
        ("CU3", 1, 400, "Standard"),
    ]


def test_correction_scans_only_days_when_call_was_received(deliver, monkeypatch):
    original_found_by = StreamTable.found_by
    scanned_call_ids = []

    def spy_found_by(table, batch, shards=None, narrow=None):
        if "call_id" in table.keys:
            scanned_call_ids.extend(
                collect_column(original_found_by(table, batch, shards), "call_id")
            )
        return original_found_by(table, batch, shards, narrow)

    daily_deliveries = [
        make_delivery(day, call_id=f"c{day}", received_at=make_timestamp(1440 * day))
        for day in range(20)
    ]
    deliver(segments.customer_segments, *daily_deliveries)
    monkeypatch.setattr(StreamTable, "found_by", spy_found_by)
    result_df = deliver(
        segments.customer_segments, make_delivery(99, call_id="c7", customer_id="CU2")
    )
    assert collect_rows(result_df, "customer_id", "total_calls") == [
        ("CU1", 19),
        ("CU2", 1),
    ]
    assert scanned_call_ids == ["c7"]


@pytest.mark.parametrize(
    "name", [name for name in STREAMS if name != "stream_tower_hourly"]
)
def test_small_batch_prunes_most_history_files(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    source, make_job, static_tables = STREAMS[name]
    original_found_by = StreamTable.found_by
    scanned_files = []

    def spy_found_by(table, *args):
        scanned_files.extend(original_found_by(table, *args).inputFiles())
        return original_found_by(table, *args)

    def write_input_and_build_job(file_name: str, delivery_ids: range):
        rows = [
            make_delivery(
                n,
                call_id=f"c{n}",
                customer_id=f"CU{n}",
                call_timestamp=make_timestamp(150 * n),
            )
            for n in delivery_ids
        ]
        if source == "cdr_raw":
            rows = [
                make_raw_record(call_timestamp=str(row["call_timestamp"]))
                for row in rows
            ]
        write_parquet(tmp_path / "in" / file_name, rows, TABLE_SCHEMAS[source])
        stream_df = read_file_stream(spark, str(tmp_path / "in"), TABLE_SCHEMAS[source])
        static_dfs = [read_table(spark, awkward_dir, table) for table in static_tables]
        return make_job(stream_df, *static_dfs, str(tmp_path / "out"))

    history_files = set(
        write_input_and_build_job("history.parquet", range(400)).catch_up().inputFiles()
    )
    monkeypatch.setattr(StreamTable, "found_by", spy_found_by)
    run_chain([write_input_and_build_job("latest.parquet", range(399, 401))])
    assert 0 < len(history_files.intersection(scanned_files)) <= len(history_files) / 10


def test_append_table_is_compacted(spark, tmp_path):
    table = StreamTable(
        spark, str(tmp_path), "id bigint", shard=F.col("id") % 2, merge_every=3
    )
    for batch in range(10):
        table.commit(batch, spark.range(4 * batch, 4 * batch + 4))
    assert collect_column(table.read(), "id") == list(range(40))
    assert collect_column(table.found_by(10, shards=[1]), "id") == list(range(1, 40, 2))
    assert len({path.split("/")[-3] for path in table.read().inputFiles()}) == 2


def test_late_call_merges_into_multi_day_session(deliver):
    def make_calls(*minutes: int) -> list[dict]:
        return [
            make_delivery(minute, call_timestamp=make_timestamp(minute))
            for minute in minutes
        ]

    deliver(sessions.phone_sessions, *make_calls(0, 30))
    deliver(sessions.phone_sessions, *make_calls(*range(60, 9000, 30)))
    merged_df = deliver(sessions.phone_sessions, *make_calls(7001))
    assert collect_rows(merged_df, "session_start", "session_end", "deliveries") == [
        (make_timestamp(0), make_timestamp(8970), 301)
    ]


def test_uses_rocksdb_state_store_and_leaves_session_config_unchanged(
    spark, awkward_dir, tmp_path
):
    records_df = read_file_stream(
        spark, f"{awkward_dir}/call_feed.parquet", FEED_SCHEMA
    )
    query = towers.tower_hourly(records_df, str(tmp_path)).start(every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert "rocksdbGetCount" in query.recentProgress[0].stateOperators[0].customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_compaction_bounds_read_amplification_and_preserves_results(spark, tmp_path):
    table = StreamTable(
        spark, str(tmp_path), "key int, value int", ["key"], merge_every=2
    )
    rng, expected = Random(5), {}
    assert table.read().isEmpty()
    for batch in range(6):
        previous_snapshot = sorted(expected.items())
        changes = [(key, batch, rng.random() < 0.3) for key in rng.sample(range(8), 4)]
        table.commit(
            batch,
            create_df(spark, changes, f"key int, value int, {DELETED_COLUMN} boolean"),
        )
        expected |= {key: None if deleted else value for key, value, deleted in changes}
        expected = {key: value for key, value in expected.items() if value is not None}

        assert collect_rows(table.read()) == sorted(expected.items())
        assert collect_rows(table.found_by(batch)) == previous_snapshot
        assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) <= 2
        active_paths = " ".join(
            table.read().inputFiles() + table.found_by(batch).inputFiles()
        )
        assert not any(directory in active_paths for directory in table.superseded())
    assert len(table.superseded()) == 6
    assert (table.has_batch(5), table.has_batch(6)) == (True, False)
    with pytest.raises(RuntimeError, match="its stream at batch 0"):
        table.has_batch(0)
