"""Publish reports and model scores computed from a store's staging table as ``reports.<name>``."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

from dialmart.models import (
    anomalies,
    churn,
    failures,
    forecast,
    tariffs,
    usage_clusters,
)
from dialmart.operators.constraints import find_key_violations
from dialmart.operators.validation import summarize_flags, validate
from dialmart.plans import audits, profiles
from dialmart.plans.etl import STAGING_TABLE
from dialmart.reports import customers, estimates, network, outages, phones, revenue
from dialmart.rules import DEFAULT_YEAR, TRAINING_CUTOFF, Calendar
from dialmart.sources.store import Store
from dialmart.sources.tables import select_record_columns


@dataclass(frozen=True)
class Scope:
    """Report inputs: the staging table, reporting year and model training cutoff date.

    ``history_path`` points to a Parquet customer history that overrides the stored dimension.
    """

    store: Store
    table: str = STAGING_TABLE
    year: int = DEFAULT_YEAR
    cutoff: date = TRAINING_CUTOFF
    history_path: str | None = None

    @property
    def records(self) -> DataFrame:
        return select_record_columns(self.store.load(self.table))

    @property
    def customer_versions(self) -> DataFrame:
        if self.history_path:
            return self.store.spark.read.parquet(self.history_path)
        return self.store.load("dim.customer")

    @property
    def calendar(self) -> Calendar:
        return Calendar.of_year(self.year)

    @property
    def history(self) -> Calendar:
        return Calendar(self.calendar.first_day, self.cutoff - timedelta(days=1))


REPORTS: dict[str, Callable[[Scope], DataFrame]] = {
    # Data quality
    "validation_summary": lambda scope: summarize_flags(validate(scope.records)),
    "exact_quantiles": lambda scope: profiles.measure_quantiles(scope.records),
    "check_call_id_key": lambda scope: find_key_violations(scope.records, "call_id"),
    "warehouse_reconciliation": lambda scope: audits.reconcile(
        scope.records, scope.calendar
    ),
    # Finance
    "finance_dashboard": lambda scope: revenue.finance_summary(
        scope.records, scope.calendar
    ),
    "top_customers_each_month": lambda scope: revenue.monthly_top_customers(
        scope.records, scope.year
    ),
    "high_value_customers": lambda scope: revenue.top_spenders(scope.records),
    "revenue_concentration": lambda scope: revenue.concentration(
        scope.records, scope.calendar
    ),
    "daily_revenue_trend": lambda scope: revenue.daily_trend(
        scope.records, scope.calendar
    ),
    "repeated_charges": lambda scope: revenue.overstated_revenue(
        scope.records, scope.calendar
    ),
    "revenue_by_segment_at_call_time": lambda scope: revenue.revenue_by_historical_segment(
        scope.records, scope.customer_versions, scope.year
    ),
    # Customers and phones
    "customer_service_dashboard": lambda scope: customers.service_summary(
        scope.records, scope.calendar
    ),
    "segment_migration": lambda scope: customers.monthly_migration(
        scope.records, scope.year
    ),
    "customer_cohort_retention": lambda scope: customers.cohort_retention(
        scope.records, scope.year
    ),
    "failed_call_runs": lambda scope: phones.failure_streaks(scope.records),
    "overlapping_calls": lambda scope: phones.phones_with_cross_tower_overlap(
        scope.records
    ),
    "shared_phones": lambda scope: phones.phones_of_several_customers(scope.records),
    "customer_phone_groups": lambda scope: phones.linked_accounts(scope.records),
    # Network operations
    "traffic_by_period": lambda scope: network.period_traffic(
        scope.records, scope.year
    ),
    "signal_band_comparison": lambda scope: network.band_comparison(scope.records),
    "tower_network_quality": lambda scope: network.tower_quality(scope.records),
    "tower_busy_hour": lambda scope: network.busy_hours(scope.records, scope.year),
    "tower_peak_concurrency": lambda scope: network.peak_concurrency(scope.records),
    "tower_movement_rank": lambda scope: network.tower_page_rank(scope.records),
    "tower_outages": lambda scope: outages.outages(scope.records),
    "outage_customer_impact": lambda scope: outages.affected_customers(scope.records),
    # Estimates
    "approx_quantiles": lambda scope: estimates.monthly_quantiles(
        scope.records, scope.calendar
    ),
    "approx_active_customers": lambda scope: estimates.active_customers(
        scope.records, scope.year
    ),
    "approx_heavy_hitters": lambda scope: estimates.heavy_hitters(scope.records),
    # Models
    "customer_usage_clusters": lambda scope: usage_clusters.usage_clusters(
        scope.records
    ),
    "call_failure_model": lambda scope: failures.failure_risk(
        scope.records, scope.cutoff
    ),
    "missing_revenue_model": lambda scope: tariffs.revenue_estimates(
        scope.records, scope.cutoff
    ),
    "customer_churn_model": lambda scope: churn.churn_risk(scope.records, scope.cutoff),
    "tower_traffic_forecast": lambda scope: forecast.traffic_forecast(
        scope.records, scope.history
    ),
    "unusual_phone_usage": lambda scope: anomalies.usage_anomalies(scope.records),
}


def publish_report(name: str, scope: Scope) -> DataFrame:
    """Compute the named report from ``REPORTS``, overwrite its table and return the result."""
    return scope.store.save(f"reports.{name}", REPORTS[name](scope))
