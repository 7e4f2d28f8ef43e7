"""Feature profiling: baseline statistics for drift detection and defaults for imputation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdfast.functions.numbers import nan_to_null
from holdfast.functions.sql import array, literal, aliased_columns, quote_identifier
from holdfast.models.inputs import CATEGORICAL, NUMERIC, FeatureSet, ModelInput
from holdfast.operators.quantiles import Distribution, describe
from holdfast.session import run_concurrently
from holdfast.sources.reports import round_floats
from holdfast.sources.tables import create_small_dataframe

PERCENTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
_SKETCH_ACCURACY = 4000


def _unpivot_by_position(
    df: DataFrame, value_exprs: Sequence[str], value_col: str
) -> DataFrame:
    """Unpivot the expressions to (position, value) rows. Grouping by position is cheaper than by column name."""
    return df.selectExpr(f"posexplode({array(value_exprs)}) AS (position, {value_col})")


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each non-null value of each string column, returning (feature, category, count) rows."""
    unpivoted = _unpivot_by_position(
        df, [quote_identifier(column) for column in columns], "category"
    ).filter("category IS NOT NULL")
    counts = unpivoted.groupBy("position", "category").count()
    return counts.selectExpr(
        f"{array(map(literal, columns))}[position] AS feature", "category", "count"
    )


def most_frequent_values(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the mode of each string column, omitting all-null columns. Ties go to the smallest value."""
    modes = (
        category_counts(df, columns)
        .groupBy("feature")
        .agg(*aliased_columns(mode="min(struct(-count, category)).category"))
    )
    return dict(modes.collect())


def compute_moments(
    df: DataFrame, columns: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Compute known, missing_rate, mean, std and any ``extra_aggs`` over ``value`` in a single pass.

    Returns one row per column. NaN and non-numeric values count as missing, and ``std`` is the
    population standard deviation.
    """
    unpivoted = _unpivot_by_position(
        df,
        [
            nan_to_null(f"try_cast({quote_identifier(column)} AS double)")
            for column in columns
        ],
        "value",
    )
    agg_exprs = aliased_columns(
        known="count(value)",
        missing_rate="count_if(value IS NULL) / count(*)",
        mean="avg(value)",
        std="stddev_pop(value)",
        **extra_aggs,
    )
    feature_positions = create_small_dataframe(
        df.sparkSession, enumerate(columns), "position int, feature string"
    )
    stats_df = feature_positions.join(
        unpivoted.groupBy("position").agg(*agg_exprs), "position", "left"
    )
    return stats_df.drop("position").fillna(0, subset=["known", "missing_rate"])


def approximate_baseline(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact ``compute_moments`` statistics plus approximate percentiles from a fixed-size sketch."""
    percentiles_expr = f"percentile_approx(value, {array(map(literal, PERCENTILES.values()))}, {_SKETCH_ACCURACY})"
    return compute_moments(
        df,
        columns,
        **{
            name: f"{percentiles_expr}[{index}]"
            for index, name in enumerate(PERCENTILES)
        },
    )


def exact_baseline(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its mean, population standard deviation, exact percentiles and missing rate."""
    distributions = describe(df, columns, list(PERCENTILES.values()))
    stats_rows = [
        (feature, *_baseline_stats(distribution).values())
        for feature, distribution in distributions.items()
    ]
    stats_schema = ", ".join(
        f"{name} double" for name in _baseline_stats(Distribution())
    )
    return create_small_dataframe(
        df.sparkSession, stats_rows, f"feature string, {stats_schema}"
    )


def _baseline_stats(distribution: Distribution) -> dict[str, float | None]:
    percentiles = {
        name: distribution.quantile(level) for name, level in PERCENTILES.items()
    }
    return {
        "mean": distribution.mean,
        "std": distribution.std,
        **percentiles,
        "missing_rate": distribution.missing_rate,
    }


@dataclass(frozen=True)
class TrainingProfile:
    """The distribution of each numeric feature and the mode of each categorical feature."""

    distributions: Mapping[str, Distribution]
    modes: Mapping[str, str | None]

    @classmethod
    def of(cls, df: DataFrame, features: FeatureSet) -> "TrainingProfile":
        distributions, modes = run_concurrently(
            df.sparkSession,
            lambda: describe(df, features.numeric, list(PERCENTILES.values())),
            lambda: most_frequent_values(df, features.categorical),
        )
        return cls(
            distributions,
            {feature: modes.get(feature) for feature in features.categorical},
        )

    def baseline(self) -> dict[str, dict[str, float | None]]:
        """Return the statistics of each numeric feature, rounded to the precision stored with a model."""
        return round_floats(
            {
                feature: _baseline_stats(distribution)
                for feature, distribution in self.distributions.items()
            }
        )

    def model_inputs(self, importance: Mapping[str, float]) -> tuple[ModelInput, ...]:
        """Build the input metadata to store with a model trained on the profiled data."""
        numeric = [
            ModelInput(
                feature,
                NUMERIC,
                mean=round_floats(distribution.mean) if distribution.known else 0.0,
                std=round_floats(distribution.std) if distribution.known else 1.0,
                missing_rate=round_floats(distribution.missing_rate),
                importance=importance.get(feature, 0.0),
                default_number=distribution.median,
            )
            for feature, distribution in self.distributions.items()
        ]
        categorical = [
            ModelInput(
                feature,
                CATEGORICAL,
                importance=importance.get(feature, 0.0),
                default_text=mode,
            )
            for feature, mode in self.modes.items()
        ]
        return (*numeric, *categorical)
