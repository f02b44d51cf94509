"""Tests for the ETL load and daily refresh using CSV files on disk, including failure paths."""

import csv
import logging
from dataclasses import replace

import pandas as pd
import pytest

from dialmart.operators import cleaning
from dialmart.plans import refresh
from dialmart.rules import DEFAULT_RULES
from dialmart.sources.tables import read_raw_records
from tests.worked_example import write_export


@pytest.fixture
def landed(tmp_path) -> str:
    return write_export(tmp_path / "landed")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "out" / "processed")


def read_exported_ids(tmp_path) -> list[str]:
    part_files = (tmp_path / "out" / "processed").glob("*.csv")
    return sorted(
        row["call_id"]
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    )


def make_flaky(func, num_failures: int):
    """Wrap ``func`` so that its first ``num_failures`` calls raise ``OSError``."""
    remaining_failures = iter(range(num_failures))

    def wrapper(*args, **kwargs):
        if next(remaining_failures, None) is not None:
            raise OSError("the disk is away")
        return func(*args, **kwargs)

    return wrapper


@pytest.mark.parametrize("formats", [(), ("yyyy-MM-dd'T'HH:mm:ss",)])
def test_cleaned_and_dropped_rows_reconcile_with_raw_input(spark, awkward_dir, formats):
    raw_df = read_raw_records(spark, awkward_dir)
    rules = replace(DEFAULT_RULES, extra_timestamp_formats=formats)
    median = cleaning.signal_median(raw_df)
    cleaned_df = cleaning.clean(raw_df, median, rules)
    dropped_df = cleaning.get_dropped_rows(raw_df, median, rules)
    assert cleaned_df.count() + dropped_df.count() == raw_df.count()
    assert dropped_df.drop("reason").exceptAll(cleaning.nan_to_null(raw_df)).isEmpty()
