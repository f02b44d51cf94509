"""Row numbers and running aggregates over groups too large for one task.

A window shuffles a whole group to one task, and an unpartitioned window does so with all rows.
This module instead range-partitions rows into slices of the sort order. Each slice is processed
independently, then combined with carry-over values from a summary with one row per slice.

Range boundaries are resampled each time a plan runs, so the slices are materialized.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dialmart.functions.clock import MINUTES_PER_DAY, epoch_minute
from dialmart.operators.copies import SALT, with_salt
from dialmart.operators.lookup import lookup, estimate_key_counts
from dialmart.scratch import Materialize, checkpoint
from dialmart.session import shuffle_partitions

Order = Sequence[Column | str]

# Minimum target rows per slice, to avoid tiny tasks and small files.
SMALLEST_SLICE = 20_000

_BYTES_PER_MINUTE = 48
_MINUTE, _BEFORE = "_minute", "_before"
_SLICE, _SERIAL = "_slice", "_serial"
_GROUP = "_group"
_EVERYTHING = "_everything"
_CARRIED = "_carried"


def number_rows(
    rows: DataFrame,
    order: Order,
    name: str,
    *,
    start: int = 1,
    materialize: Materialize = checkpoint,
) -> DataFrame:
    """Prepend a column of gapless global row numbers in ``order``, using one shuffle.

    Tied rows are numbered in arbitrary order, so a large set of ties can span many slices.
    """
    partitioned_df = materialize(
        with_salt(rows)
        .repartitionByRange(*order, SALT)
        .sortWithinPartitions(*order)
        .select(
            *rows.columns,
            F.spark_partition_id().alias(_SLICE),
            F.monotonically_increasing_id().alias(_SERIAL),
        )
    )
    slice_stats = (
        partitioned_df.groupBy(_SLICE).agg(F.min(_SERIAL), F.count("*")).collect()
    )
    offsets = [0] * (1 + max((stats[_SLICE] for stats in slice_stats), default=0))
    for slice_id, first_row_id, row_count in sorted(slice_stats):
        offsets[slice_id] = start - first_row_id
        start += row_count
    row_number = F.col(_SERIAL) + _int_array_literal(offsets)[F.col(_SLICE)]
    return partitioned_df.select(row_number.alias(name), *rows.columns)


def number_by_time(
    rows: DataFrame,
    time: str,
    tie_breakers: Order,
    name: str,
    *,
    times_like: DataFrame | None = None,
    materialize: Materialize = checkpoint,
) -> DataFrame:
    """Number rows by a non-null timestamp, like ``number_rows`` but usually without materializing.

    Per-minute row counts (about half a million per year) give each minute's row number offset.
    Minutes are then assigned to tasks in balanced, contiguous ranges. If any minute is too large
    for one task, this falls back to range partitioning, which can split a minute.

    Args:
        times_like: A DataFrame with the same timestamps as ``rows`` that is cheaper to count.
    """
    day, row_count = F.col("_day"), F.col("count")
    minute_keys = (times_like or rows).select(epoch_minute(time).alias(_MINUTE))
    minute_counts = checkpoint(minute_keys.groupBy(_MINUTE).count())
    minute_counts = minute_counts.withColumn(
        "_day", F.floor(F.col(_MINUTE) / MINUTES_PER_DAY)
    )
    daily_stats = sorted(
        minute_counts.groupBy(day).agg(F.sum(row_count), F.max(row_count)).collect()
    )
    total_rows = sum(daily_count for _, daily_count, _ in daily_stats)
    slice_size = max(
        math.ceil(total_rows / shuffle_partitions(rows.sparkSession)), SMALLEST_SLICE
    )
    if not daily_stats or any(
        max_per_minute > slice_size for _, _, max_per_minute in daily_stats
    ):
        return number_rows(rows, [time, *tie_breakers], name, materialize=materialize)

    daily_counts = {epoch_day: daily_count for epoch_day, daily_count, _ in daily_stats}
    day_range = range(min(daily_counts), max(daily_counts))
    day_offsets = _int_array_literal(
        accumulate(
            (daily_counts.get(epoch_day, 0) for epoch_day in day_range), initial=0
        )
    )
    running_count = F.sum(row_count).over(Window.partitionBy(day).orderBy(_MINUTE))
    minute_offset = (
        day_offsets[(day - day_range.start).cast("int")] + running_count - row_count
    )
    rows_with_offsets = lookup(
        rows.withColumn(_MINUTE, epoch_minute(time)),
        minute_counts.select(_MINUTE, minute_offset.alias(_BEFORE)),
        _MINUTE,
        table_bytes=len(daily_stats) * MINUTES_PER_DAY * _BYTES_PER_MINUTE,
        keys_like=minute_keys,
    )
    minute_window = Window.partitionBy(_MINUTE, _SLICE).orderBy(time, *tie_breakers)
    return (
        rows_with_offsets.withColumn(
            _SLICE, F.floor(F.col(_BEFORE) / slice_size).cast("int")
        )
        .transform(_repartition_by_slice, math.ceil(total_rows / slice_size))
        .select(
            (F.col(_BEFORE) + F.row_number().over(minute_window)).alias(name),
            *rows.columns,
        )
    )


def _groups_fit_tasks(rows: DataFrame, keys: Sequence[str]) -> bool:
    largest_group_fits = F.max("count") * shuffle_partitions(rows.sparkSession) < F.sum(
        "count"
    )
    return bool(estimate_key_counts(rows, *keys).agg(largest_group_fits).first()[0])


def _repartition_by_slice(rows: DataFrame, slices: int) -> DataFrame:
    """Repartition by slice ID, since a window's shuffle would hash several slices to one task."""
    return rows.repartitionById(max(slices, 2), _SLICE)


def _int_array_literal(values: Iterable[int]) -> Column:
    """Build an array literal in a single JVM call, whereas ``lit`` makes one per element."""
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")


@dataclass(frozen=True)
class SortedGroups:
    """Window-style operations over sorted groups. Each ``with_`` method adds one column.

    Rows that tie on ``order`` stay in one slice, so pre-aggregate large sets of ties.
    """

    slices: DataFrame | None
    extended: DataFrame
    keys: Sequence[str]
    order: Order

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Order,
        keys_like: DataFrame | None = None,
    ) -> "SortedGroups":
        """Range-partition ``rows`` into slices. If ``keys`` is empty, all rows form one group.

        Args:
            keys_like: A stored table with roughly the same keys as ``rows``. If sampling it finds
                no group larger than an average partition, plain windows are used without slicing.
        """
        if keys_like is not None and _groups_fit_tasks(keys_like, keys):
            return cls(None, rows.withColumn(_SLICE, F.lit(0)), keys, order)
        partitioned_df = rows.repartitionByRange(*keys, *order).withColumn(
            _SLICE, F.spark_partition_id()
        )
        if not keys:
            partitioned_df = partitioned_df.withColumn(_EVERYTHING, F.lit(True))
            keys = [_EVERYTHING]
        slices = checkpoint(partitioned_df)
        return cls(
            slices,
            _repartition_by_slice(slices, slices.rdd.getNumPartitions()),
            keys,
            order,
        )

    @property
    def rows(self) -> DataFrame:
        return self.extended.drop(_SLICE, _EVERYTHING)

    def with_column(self, name: str, value: Column) -> "SortedGroups":
        """Add a row-level column for use in later window operations."""
        return replace(self, extended=self.extended.withColumn(name, value))

    def with_running_sum(self, name: str, column: str) -> "SortedGroups":
        """Add the running sum of ``column``, including the current row and its ties."""
        carry_df = self._carries([column], F.sum(column), F.sum, self._earlier_slices())
        local_sum = F.sum(column).over(self._in_slice())
        return self._with(
            name, local_sum, carry_df, lambda a, b: F.coalesce(a + b, a, b)
        )

    def with_running_max(self, name: str, column: str) -> "SortedGroups":
        """Add the running maximum of ``column``, including the current row and its ties."""
        carry_df = self._carries([column], F.max(column), F.max, self._earlier_slices())
        return self._with(
            name, F.max(column).over(self._in_slice()), carry_df, F.greatest
        )

    def with_max_before(self, name: str, column: str) -> "SortedGroups":
        """Add the maximum of ``column`` over preceding rows. Ties sort by ``column`` ascending."""
        carry_df = self._carries([column], F.max(column), F.max, self._earlier_slices())
        preceding_window = self._in_slice(column).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return self._with(
            name, F.max(column).over(preceding_window), carry_df, F.greatest
        )

    def with_previous(self, name: str, columns: Sequence[str]) -> "SortedGroups":
        """Add a struct of the previous row's ``columns``. Requires ascending order with no ties."""
        value = F.struct(*columns)
        last_in_slice = F.max_by(value, F.struct(*self.order))
        carry_df = self._carries(columns, last_in_slice, F.last, self._earlier_slices())
        return self._with(
            name, F.lag(value).over(self._in_slice()), carry_df, F.coalesce
        )

    def with_group_sum(self, name: str, column: str) -> "SortedGroups":
        """Add the sum of ``column`` over the row's entire group."""
        carry_df = self._carries(
            [column], F.sum(column), F.sum, Window.partitionBy(*self.keys)
        )
        local_sum = F.sum(column).over(Window.partitionBy(*self.keys, _SLICE))
        return self._with(
            name, local_sum, carry_df, lambda local, total: F.coalesce(total, local)
        )

    def _in_slice(self, *tie_breakers: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE).orderBy(
            *self.order, *tie_breakers
        )

    def _earlier_slices(self) -> WindowSpec:
        window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def _carries(
        self,
        columns: Sequence[str],
        partial_agg: Column,
        combine_fn: Callable[[str], Column],
        window: WindowSpec,
    ) -> DataFrame | None:
        """Compute carry-over values by combining each slice's ``partial_agg`` over ``window``.

        A group can only cross a slice boundary if it is the first group in some slice, so the
        result has at most two rows per slice.
        """
        if self.slices is None:
            return None
        group_key = F.struct(*self.keys)
        boundary_groups = (
            self.slices.groupBy(_SLICE)
            .agg(F.min(group_key).alias(_GROUP))
            .select(_GROUP)
        )
        rows = (
            self.slices if set(columns) <= set(self.slices.columns) else self.extended
        )
        return (
            rows.withColumn(_GROUP, group_key)
            .join(F.broadcast(boundary_groups), _GROUP, "left_semi")
            .groupBy(*self.keys, _SLICE)
            .agg(partial_agg.alias(_CARRIED))
            .select(
                group_key.alias(_GROUP),
                _SLICE,
                combine_fn(_CARRIED).over(window).alias(_CARRIED),
            )
        )

    def _with(
        self,
        name: str,
        local_value: Column,
        carry_df: DataFrame | None,
        merge_fn: Callable[[Column, Column], Column],
    ) -> "SortedGroups":
        """Add a column that merges the slice's ``local_value`` with its carry-over value."""
        if carry_df is None:
            return self.with_column(name, local_value)
        extended = (
            self.extended.withColumns({name: local_value, _GROUP: F.struct(*self.keys)})
            .join(F.broadcast(carry_df), [_GROUP, _SLICE], "left")
            .withColumn(name, merge_fn(F.col(name), F.col(_CARRIED)))
            .drop(_GROUP, _CARRIED)
        )
        return replace(self, extended=extended)
