"""Exact quantiles for arbitrarily large columns, without a global sort or collecting all values.

Spark's exact ``percentile`` holds every distinct value of a column in one task. Here each pass builds
a bounded-size histogram instead, using map-side aggregation. The counts identify the bin that contains
a target rank. The rank is resolved if the bin has a single distinct value, or if the rank is the bin's
first or last; otherwise the next pass builds a finer histogram of that bin. Amounts and counts resolve
in one pass and continuous values in two or three. Skew is not a problem: a value that makes up a third
of the column still occupies a single bin.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from holdfast.functions.numbers import clip, nan_to_null
from holdfast.functions.sql import array, aliased_columns, quote_identifier
from holdfast.sources.tables import create_small_dataframe

# Approximate upper limit on the number of bins returned per pass, across all columns.
MAX_CELLS = 1 << 20
# The coarse histogram uses log-scale bins between these powers of two, on both sides of zero.
_LOWEST_OCTAVE, _HIGHEST_OCTAVE = -20, 44


def _get_interpolation_ranks(count: int, level: float) -> tuple[int, int, float]:
    """Return the lower rank, upper rank and interpolation fraction for a quantile level."""
    position = (count - 1) * level
    return math.floor(position), math.ceil(position), position % 1


def _interpolate(low: float, high: float, fraction: float) -> float:
    return low if low == high else low + (high - low) * fraction


@dataclass
class Distribution:
    """Column statistics from ``describe``. Null and NaN count as missing; ``std`` is the population standard deviation."""

    known: int = 0
    missing: int = 0
    mean: float | None = None
    std: float | None = None
    by_rank: dict[int, float] = field(default_factory=dict)

    @property
    def rows(self) -> int:
        return self.known + self.missing

    @property
    def missing_rate(self) -> float:
        return self.missing / self.rows if self.rows else 0.0

    @property
    def median(self) -> float | None:
        return self.quantile(0.5)

    def quantile(self, level: float) -> float | None:
        """Return the linearly interpolated quantile of the non-missing values, for a level passed to ``describe``."""
        if not self.known:
            return None
        lower_rank, upper_rank, fraction = _get_interpolation_ranks(self.known, level)
        return _interpolate(
            self.by_rank[lower_rank], self.by_rank[upper_rank], fraction
        )

    def filled_quantile(self, level: float) -> float | None:
        """Return the quantile after median imputation."""
        if not self.known:
            return None
        lower_rank, upper_rank, fraction = _get_interpolation_ranks(self.rows, level)
        return _interpolate(
            self._filled_at(lower_rank), self._filled_at(upper_rank), fraction
        )

    def filled_moments(self) -> tuple[float, float]:
        """Return the mean and standard deviation after median imputation, or zeros if there are no values."""
        if not self.known:
            return 0.0, 0.0
        imputed_rate = self.missing_rate
        offset = self.median - self.mean
        return self.mean + imputed_rate * offset, math.sqrt(
            1 - imputed_rate
        ) * math.hypot(self.std, math.sqrt(imputed_rate) * offset)

    def _filled_at(self, rank: int) -> float:
        # Imputation leaves values below the median in place and shifts those above it up by `missing` ranks.
        unshifted = self.by_rank[rank] if rank < self.known else math.inf
        shifted = (
            self.by_rank[rank - self.missing] if rank >= self.missing else -math.inf
        )
        return max(shifted, min(unshifted, self.median))

    def ranks_needed(
        self, levels: Sequence[float], filled_levels: Sequence[float]
    ) -> set[int]:
        ranks = {
            rank
            for level in levels
            for rank in _get_interpolation_ranks(self.known, level)[:2]
        }
        for level in filled_levels:
            ranks.update(_get_interpolation_ranks(self.known, 0.5)[:2])
            ranks.update(
                rank - shift
                for rank in _get_interpolation_ranks(self.rows, level)[:2]
                for shift in (0, self.missing)
            )
        return {rank for rank in ranks if 0 <= rank < self.known}


@dataclass(frozen=True)
class _ValueRange:
    """An inclusive ``low`` to ``high`` range of one column, containing ``held`` values starting at ``first_rank``."""

    column: str
    low: float
    high: float
    first_rank: int
    held: int


def describe(
    df: DataFrame,
    columns: Sequence[str],
    levels: Sequence[float] = (),
    filled_levels: Sequence[float] = (),
) -> dict[str, Distribution]:
    """Compute counts, moments and exact quantiles for numeric columns.

    ``levels`` and ``filled_levels`` are the levels to precompute for ``quantile`` and ``filled_quantile``.
    ``df`` may be scanned more than once, so it should be cheap to recompute.
    """
    distributions = {column: Distribution() for column in columns}
    unresolved: dict[_ValueRange, list[int]] = {}
    for column_index, bins in _build_coarse_histogram(df, columns).groupby("series"):
        column = columns[column_index]
        distributions[column] = _summarise_histogram(bins)
        ranks = distributions[column].ranks_needed(levels, filled_levels)
        unresolved |= _resolve_ranks(
            distributions[column], column, bins.dropna(subset="low"), 0, ranks
        )
    while unresolved:
        pending, unresolved = list(unresolved.items()), {}
        for index, bins in _build_fine_histogram(
            df, [span for span, _ in pending]
        ).groupby("span"):
            span, ranks = pending[index]
            unresolved |= _resolve_ranks(
                distributions[span.column], span.column, bins, span.first_rank, ranks
            )
    return distributions


def _values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the columns to one row per value, with the column index in ``series``."""
    values_expr = array(
        nan_to_null(f"double({quote_identifier(column)})") for column in columns
    )
    return df.selectExpr(f"posexplode({values_expr}) AS (series, value)")


def _build_histogram(
    values_df: DataFrame, group_column: str, cell: str, aggregations: Mapping[str, str]
) -> pd.DataFrame:
    grouped = values_df.groupBy(group_column, *aliased_columns(cell=cell))
    histogram_df = grouped.agg(
        *aliased_columns(
            held="count(*)", low="min(value)", high="max(value)", **aggregations
        )
    )
    return histogram_df.drop("cell").toArrow().to_pandas().sort_values("low")


def _build_coarse_histogram(df: DataFrame, columns: Sequence[str]) -> pd.DataFrame:
    bins_per_octave = max(
        MAX_CELLS // (2 * (_HIGHEST_OCTAVE - _LOWEST_OCTAVE) * len(columns)), 1
    )
    magnitude = clip("abs(value)", 2.0**_LOWEST_OCTAVE, 2.0**_HIGHEST_OCTAVE)
    magnitude_bin = (
        f"floor((log2({magnitude}) + {1 - _LOWEST_OCTAVE}) * {bins_per_octave})"
    )
    bin_expr = f"if(abs(value) = double('inf'), value, signum(value) * {magnitude_bin})"
    return _build_histogram(
        _values(df, columns),
        "series",
        bin_expr,
        {"centre": "avg(value)", "spread": "var_pop(value)"},
    )


def _build_fine_histogram(df: DataFrame, spans: Sequence[_ValueRange]) -> pd.DataFrame:
    columns = sorted({span.column for span in spans})
    num_bins = max(MAX_CELLS // len(spans), 2)
    bounds_df = create_small_dataframe(
        df.sparkSession,
        [
            (index, columns.index(span.column), span.low, span.high, span.held)
            for index, span in enumerate(spans)
        ],
        "span int, series int, start double, stop double, held bigint",
    )
    # Safe to broadcast: there is at most one span per target rank, regardless of data size.
    in_range_df = (
        _values(df, columns)
        .join(broadcast(bounds_df), "series")
        .where("value >= start AND value <= stop")
    )
    bin_expr = f"if(held <= {num_bins}, value, floor((value - start) / (stop - start) * {num_bins}))"
    return _build_histogram(in_range_df, "span", bin_expr, {})


def _summarise_histogram(bins: pd.DataFrame) -> Distribution:
    non_null_bins = bins.dropna(subset="low")
    non_null_count = int(non_null_bins.held.sum())
    null_count = int(bins.held.sum() - non_null_bins.held.sum())
    if not non_null_count:
        return Distribution(0, null_count)
    # Clipping corrects rounding error in the bin means, so a constant column has exactly zero variance.
    bin_means = np.clip(
        non_null_bins.centre.to_numpy(),
        non_null_bins.low.to_numpy(),
        non_null_bins.high.to_numpy(),
    )
    weights = non_null_bins.held.to_numpy() / non_null_count
    with np.errstate(invalid="ignore", over="ignore"):
        mean = np.sum(weights * bin_means)
        variance = np.sum(
            weights * (non_null_bins.spread.to_numpy() + (bin_means - mean) ** 2)
        )
    return Distribution(
        non_null_count, null_count, float(mean), float(np.sqrt(variance))
    )


def _resolve_ranks(
    found: Distribution,
    column: str,
    bins: pd.DataFrame,
    first_rank: int,
    ranks: Iterable[int],
) -> dict[_ValueRange, list[int]]:
    """Store the ranks resolved by these consecutive bins in ``found``, and return the rest grouped by bin."""
    end_ranks = first_rank + bins.held.to_numpy().cumsum()
    unresolved: dict[_ValueRange, list[int]] = {}
    for rank in ranks:
        index = np.searchsorted(end_ranks, rank, side="right")
        low = float(bins.low.iat[index])
        high = float(bins.high.iat[index])
        start_rank = int(end_ranks[index] - bins.held.iat[index])
        if low == high or rank == start_rank:
            found.by_rank[rank] = low
        elif rank == end_ranks[index] - 1:
            found.by_rank[rank] = high
        else:
            unresolved.setdefault(
                _ValueRange(column, low, high, start_rank, int(bins.held.iat[index])),
                [],
            ).append(rank)
    return unresolved
