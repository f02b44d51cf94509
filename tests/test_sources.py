"""Test round trips, overwrites and data loss prevention for files, stores and databases."""

import csv
import gzip
import io
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from dialmart import scratch
from dialmart.schema import RECORD_COLUMNS, with_double_measures
from dialmart.sources import csv_reader, csv_writer
from dialmart.sources.store import ConflictError, MissingTableError, Store
from tests.support import (
    CSV_HEADER,
    LINES_SCHEMA,
    make_staged_record,
    collect_column,
    create_df,
    collect_rows,
    settings,
)

# Synthetic strings that are difficult to round-trip.
EDGE_CASE_STRINGS = [
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "a\nb",
    "a\r\nb",
    "\r",
    "\\",
    '\\"',
    "#1",
    "NULL",
]
EDGE_CASE_STRINGS += ["007", "\ufeffmark", "né 📞", "x" * 40_000]
EDGE_CASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 5, 30, 0, 120000),
    None,
]


@pytest.fixture
def hard_records(spark):
    rows = [
        make_staged_record(call_id=text, tower_id=text) for text in EDGE_CASE_STRINGS
    ]
    rows += [make_staged_record(call_timestamp=ts) for ts in EDGE_CASE_TIMESTAMPS] + [
        dict.fromkeys(RECORD_COLUMNS)
    ] * 2
    return with_double_measures(create_df(spark, rows))


class TestReadingCsv:
    def test_preserves_line_numbers_across_file_splits(self, spark, tmp_path):
        lines = [f"line {n}" * (n % 5) for n in range(1, 2000)]
        (tmp_path / "unix file.csv").write_text("\n".join(lines))
        (tmp_path / "windows.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
        (tmp_path / "packed.csv.gz").write_bytes(
            gzip.compress("\n".join(lines).encode())
        )
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
            rows = collect_rows(csv_reader.read_lines(spark, str(tmp_path)))
        assert [row[1:] for row in rows] == list(enumerate(lines, 1)) * 3

    def test_reads_headers_without_rescan_and_detects_modified_file(
        self, spark, tmp_path
    ):
        (tmp_path / "calls.csv").write_text(f"{CSV_HEADER}\nc1,CU1\n")
        lines_df = csv_reader.read_lines(spark, str(tmp_path))
        (tmp_path / "calls.csv").write_text("a\nb\nc\n")
        assert collect_column(csv_reader.usable_headers(lines_df), "width") == [13]
        with pytest.raises(PySparkException, match="changed while it was being read"):
            lines_df.collect()

    def test_maps_fields_by_name_and_parses_standard_csv_quoting(self, spark):
        texts = [
            text for text in EDGE_CASE_STRINGS if text.isprintable() and text != "NULL"
        ]
        texts.append('"' * 30_000)
        buffer = io.StringIO()
        writer = csv.DictWriter(buffer, ["note", *reversed(RECORD_COLUMNS)])
        writer.writeheader()
        writer.writerows(
            {"note": text, "tower_id": text, "revenue_naira": "+1.5E2"}
            for text in texts
        )
        lines = [("f", *line) for line in enumerate(buffer.getvalue().splitlines(), 1)]

        records_df = csv_reader.accepted_records(
            csv_reader.parse_lines(create_df(spark, lines, LINES_SCHEMA))
        )
        assert collect_rows(
            records_df, "line_no", "tower_id", "revenue_naira", "call_id"
        ) == [(line_no, text, 150, None) for line_no, text in enumerate(texts, 2)]

    def test_assigns_first_matching_status_to_each_line(self, spark):
        expected_statuses = {
            ("good", 1, CSV_HEADER): "header",
            ("good", 2, ""): "empty",
            ("good", 3, "short"): "accepted",
            ("good", 4, ',,,,,"N/A",nan'): "accepted",
            ("good", 5, 'a"b'): "bad_quoting",
            ("good", 6, '"a" ,b'): "bad_quoting",
            ("good", 7, "," * 13): "too_many_fields",
            ("good", 8, ",,,,,.5"): "bad_number",
            ("good", 9, CSV_HEADER): "bad_number",
            ("bad", 1, f"{CSV_HEADER},call_id"): "unusable_header",
            ("bad", 2, "short"): "file_refused",
        }
        parsed_df = csv_reader.parse_lines(
            create_df(spark, expected_statuses, LINES_SCHEMA)
        )
        assert collect_rows(parsed_df, "file_name", "line_no", "status") == sorted(
            (file_name, line_no, status)
            for (file_name, line_no, _), status in expected_statuses.items()
        )


class TestCsvExport:
    def test_round_trips_all_values_and_overwrites_previous_export(
        self, spark, hard_records, tmp_path
    ):
        export_dir = tmp_path / "new" / "export"
        for run_id in ("first", "second"):
            csv_writer.write_export(hard_records, str(export_dir))
            csv_writer.write_run_marker(spark, str(export_dir), run_id)

        assert csv_writer.read_export_run_id(spark, str(export_dir)) == "second"
        reloaded_df = csv_writer.read_export(
            spark, str(export_dir), hard_records.schema
        )
        assert collect_rows(reloaded_df) == collect_rows(hard_records)

        buffers = [
            io.StringIO(part.read_bytes().decode(), newline="")
            for part in export_dir.glob("*.csv")
        ]
        stdlib_rows = [row for buffer in buffers for row in csv.DictReader(buffer)]
        assert {tuple(row) for row in stdlib_rows} == {RECORD_COLUMNS}
        assert {row["tower_id"] for row in stdlib_rows} == {
            *EDGE_CASE_STRINGS,
            "TW1",
            "",
        }
        timestamps = {row["call_timestamp"] for row in stdlib_rows}
        assert timestamps == {
            "",
            "2024-03-10 02:30:00",
            "2024-04-01 09:00:00",
            "2024-11-03 05:30:00.12",
        }

    @pytest.mark.parametrize("target", [".", "precious.csv"])
    def test_does_not_overwrite_non_export_files(self, hard_records, tmp_path, target):
        (tmp_path / "precious.csv").write_text("keep me")
        with pytest.raises(FileExistsError, match="precious"):
            csv_writer.write_export(hard_records, str(tmp_path / target))
        assert (tmp_path / "precious.csv").read_text() == "keep me"


class TestStore:
    def test_release_is_atomic(self, spark, store):
        store.save("a", spark.range(1))
        with pytest.raises(ZeroDivisionError), store.release() as release:
            release.write("a", spark.range(2))
            release.write("b", spark.range(2))
            assert store.load("a").count() == 1
            raise ZeroDivisionError
        assert store.load("a").count() == 1
        with pytest.raises(MissingTableError, match="no table b"):
            store.load("b")

    def test_table_can_be_overwritten_by_query_on_itself(self, spark, store):
        original_df = store.save("a", spark.range(2))
        store.save("b", spark.range(1))
        store.save("a", original_df.selectExpr("id + 10 AS shifted"))

        reopened_store = Store(spark, store.root.path)
        assert collect_rows(reopened_store.load("a")) == [(10,), (11,)]
        assert collect_rows(reopened_store.load("b")) == [(0,)]
        [superseded_dir] = reopened_store.superseded()
        assert collect_column(spark.read.parquet(superseded_dir), "id") == [0, 1]

    def test_conflict_detection_prevents_lost_updates(self, spark, store):
        concurrent_store = Store(spark, store.root.path, in_catalog=False)
        store.save("a", spark.range(1))
        stale_df = store.load("a")
        concurrent_store.save("a", spark.range(2))
        with pytest.raises(ConflictError, match="replaced a"):
            store.save("a", stale_df.union(stale_df))
        with pytest.raises(ConflictError), store.release() as release:
            concurrent_store.save("a", spark.range(3))
            release.write("a", spark.range(9))
        with store.release() as release:
            concurrent_store.save("b", spark.range(1))
            release.write("a", store.load("a").where("id > 0"))
        assert collect_column(concurrent_store.load("a"), "id") == [1, 2]

    def test_save_updates_catalog_and_rejects_managed_tables(self, spark, tmp_path):
        store = Store(spark, str(tmp_path))
        store.create_namespaces(["trial"])
        spark.sql(
            f"CREATE TABLE trial.numbers (id int) USING parquet LOCATION '{tmp_path}/gone'"
        )
        store.save("trial.numbers", spark.range(1))
        store.save("trial.numbers", spark.range(2).toDF("n"))
        assert collect_column(spark.table("trial.numbers"), "n") == [0, 1]

        spark.range(3).write.saveAsTable("trial.managed")
        with pytest.raises(ValueError, match="not an external table"):
            store.save("trial.managed", spark.range(1))
        assert spark.table("trial.managed").count() == 3

    @pytest.mark.parametrize("name", ["../a", "a; DROP TABLE b", "a.b.c", ""])
    def test_rejects_invalid_table_names(self, spark, store, name):
        with pytest.raises(ValueError, match="plain table name"):
            store.save(name, spark.range(1))


class TestScratch:
    def test_scratch_tables_use_checkpoint_dir_and_are_cleaned_up(
        self, spark, tmp_path
    ):
        (tmp_path / "someone else's").touch()
        scratch.get_checkpoint_dir(spark)
        session = spark.newSession()
        session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
        session.conf.set(scratch.CHECKPOINT_DIR_SETTING, str(tmp_path))
        with scratch.scratch_tables(session) as materialize:
            [file_uri] = materialize(session.range(3).coalesce(1)).inputFiles()
            assert Path(file_uri.removeprefix("file://")).is_relative_to(tmp_path)
        assert [path.name for path in tmp_path.iterdir()] == ["someone else's"]
