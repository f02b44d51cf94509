"""Exact quantiles computed without collecting a column into a single task.

Spark's ``percentile`` holds every distinct value in one task. Here the first pass builds a
bounded-size histogram to locate the bin containing each target rank. Each subsequent pass
splits only those bins, until the rank is the minimum or maximum of its bin. Signal readings
take one pass and monetary amounts two; any column of doubles takes at most six.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The initial histogram is logarithmic: fine-grained for magnitudes from 2**-32 to 2**32, with one
# bin per power of two beyond. That gives under 140,000 bins for all doubles, and about 10,000 for
# monetary amounts.
BINS_PER_OCTAVE = 1024
FINE_OCTAVES = 32
BINS_PER_SPLIT = 4096

# The exponent assigned to zero and infinity, which have no finite logarithm.
_DOUBLE_EXPONENT_BOUND = 1025


class Quantiles(NamedTuple):
    """A column's value count and requested quantiles (each ``None`` if it has no values)."""

    count: int
    values: tuple[float | None, ...]


@dataclass(frozen=True)
class _Bin:
    """A histogram bin of values from ``low`` to ``high``, whose ranks start at ``first``."""

    column: str
    low: float
    high: float
    first: int
    size: int

    def value_at(self, rank: int) -> float | None:
        """Return the value at ``rank``, or ``None`` if the bin must be split to determine it."""
        if rank == self.first or self.low == self.high:
            return self.low
        return self.high if rank == self.first + self.size - 1 else None


def quantile(df: DataFrame, column: str, probability: float) -> float | None:
    """Compute one exact quantile of a single column; see ``quantiles``."""
    return quantiles(df, [column], [probability])[column].values[0]


def quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, Quantiles]:
    """Compute exact quantiles of several columns, sharing each pass over ``df``.

    Quantile ``q`` is interpolated linearly at the zero-based sorted position ``q * (n - 1)``.
    Null and NaN are ignored. The input is scanned more than once, so it should be materialized.
    """
    if not all(0 <= q <= 1 for q in probabilities):
        raise ValueError(f"quantiles lie between 0 and 1, unlike {list(probabilities)}")
    histograms = _build_initial_histograms(df, columns)
    counts = {name: bins[-1].first + bins[-1].size for name, bins in histograms.items()}
    positions = {
        name: [Fraction(str(q)) * (count - 1) for q in probabilities]
        for name, count in counts.items()
    }
    rank_bins = {
        (name, rank): _find_bin_for_rank(histograms[name], rank)
        for name, column_positions in positions.items()
        for position in column_positions
        for rank in (math.floor(position), math.ceil(position))
    }
    values = _resolve_rank_values(df, rank_bins)

    def interpolate(name: str, position: Fraction) -> float:
        low = values[name, math.floor(position)]
        high = values[name, math.ceil(position)]
        if math.isinf(low) or math.isinf(high):
            return low + high
        return float(Fraction(low) + (Fraction(high) - Fraction(low)) * (position % 1))

    return {
        name: (
            Quantiles(
                counts[name], tuple(interpolate(name, pos) for pos in positions[name])
            )
            if name in counts
            else Quantiles(0, (None,) * len(probabilities))
        )
        for name in columns
    }


def median_from_counts(
    value: Column, count: Column, running_count: Column, total: Column
) -> Column:
    """Build an aggregate for the exact median of a group with one row per distinct value.

    ``count`` is the value's frequency, ``running_count`` is the cumulative count up to and
    including it, and ``total`` is the number of values in the group.
    """

    def value_at(rank: Column) -> Column:
        return F.max(
            F.when((running_count - count <= rank) & (rank < running_count), value)
        )

    return (
        value_at(F.shiftright(total - 1, 1)) + value_at(F.shiftright(total, 1))
    ).cast("double") / 2


def _resolve_rank_values(
    df: DataFrame, rank_bins: dict[tuple[str, int], _Bin]
) -> dict[tuple[str, int], float]:
    """Split the bin containing each (column, rank) until the rank's value is known."""
    while unresolved := {
        bin_ for (_, rank), bin_ in rank_bins.items() if bin_.value_at(rank) is None
    }:
        sub_bins = _split_bins(
            df, sorted(unresolved, key=lambda bin_: (bin_.column, bin_.low))
        )
        rank_bins = {
            (name, rank): (
                _find_bin_for_rank(sub_bins[bin_], rank) if bin_ in sub_bins else bin_
            )
            for (name, rank), bin_ in rank_bins.items()
        }
    return {
        (name, rank): bin_.value_at(rank) for (name, rank), bin_ in rank_bins.items()
    }


def _build_initial_histograms(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, list[_Bin]]:
    bin_exprs = {}
    for name in columns:
        value = F.nanvl(F.col(name).cast("double"), F.lit(None))
        exponent = F.least(F.log2(F.abs(value)), F.lit(_DOUBLE_EXPONENT_BOUND))
        clamped_exponent = F.greatest(
            F.least(exponent, F.lit(FINE_OCTAVES)), F.lit(-FINE_OCTAVES)
        )
        magnitude_bin = F.rint(exponent) + F.rint(clamped_exponent * BINS_PER_OCTAVE)
        # Offset by the sign so that negative, zero and positive values get separate bins.
        bin_exprs[name] = value, magnitude_bin + F.signum(value) / 4
    return {
        name: _build_ranked_bins(name, 0, bins)
        for name, bins in _count_bins(df, bin_exprs).items()
    }


def _split_bins(df: DataFrame, bins: Sequence[_Bin]) -> dict[_Bin, list[_Bin]]:
    bin_exprs = {}
    for bin_ in bins:
        value = F.col(bin_.column).cast("double")
        bin_value = F.when(value.between(bin_.low, bin_.high), value)
        bin_exprs[bin_] = bin_value, F.rint(
            (bin_value - bin_.low) / (bin_.high - bin_.low) * BINS_PER_SPLIT
        )
    bin_stats = _count_bins(df, bin_exprs)
    if any(sum(size for _, _, size in bin_stats[bin_]) != bin_.size for bin_ in bins):
        raise RuntimeError("the table changed between two passes; store it first")
    return {
        bin_: _build_ranked_bins(bin_.column, bin_.first, bin_stats[bin_])
        for bin_ in bins
    }


def _count_bins(
    df: DataFrame, bin_exprs: dict[Hashable, tuple[Column, Column]]
) -> dict[Hashable, list[tuple[float, float, int]]]:
    """Compute (min, max, count) per bin for each (value, bin) expression pair, in one pass."""
    entries = [
        F.struct(
            F.lit(index).alias("histogram"), value.alias("value"), bin_id.alias("bin")
        )
        for index, (value, bin_id) in enumerate(bin_exprs.values())
    ]
    bin_stats = (
        df.select(F.inline(F.array(*entries)))
        .where(F.col("value").isNotNull())
        .groupBy("histogram", "bin")
        .agg(F.min("value"), F.max("value"), F.count("*"))
    )
    labels = list(bin_exprs)
    histograms = defaultdict(list)
    for index, _, low, high, size in bin_stats.collect():
        histograms[labels[index]].append((low, high, size))
    return histograms


def _build_ranked_bins(
    column: str, first_rank: int, bin_stats: list[tuple[float, float, int]]
) -> list[_Bin]:
    bins = []
    for low, high, size in sorted(bin_stats):
        bins.append(_Bin(column, low, high, first_rank, size))
        first_rank += size
    return bins


def _find_bin_for_rank(bins: list[_Bin], rank: int) -> _Bin:
    return bins[bisect_right(bins, rank, key=lambda bin_: bin_.first) - 1]
