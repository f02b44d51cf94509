"""Jobs must produce the same results when shuffle output is lost, as on executor failure."""

import pytest

from dialmart.plans import fact_updates, maintenance, refresh, warehouse
from dialmart.reports import phones
from dialmart.statements import load_statement
from tests.support import assert_matches_sql


@pytest.mark.usefixtures("as_if_large", "losing_shuffle_output")
@pytest.mark.parametrize(
    "query",
    [
        refresh.daily_refresh,
        warehouse.fact_call_details,
        maintenance.staging_upsert,
        fact_updates.calendar_backfill,
        phones.overlapping_calls,
    ],
    ids=lambda query: query.__name__,
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, awkward_dir, query):
    assert_matches_sql(
        query(spark, awkward_dir), load_statement(query.__name__), awkward_dir
    )
