"""Drift detection for numeric features against a baseline."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from holdfast.functions.sql import literal, aliased_columns, with_columns
from holdfast.models.inputs import NUMERIC, MIN_STD, ModelInput
from holdfast.models.profile import compute_moments
from holdfast.operators.ordering import global_row_number
from holdfast.sources.tables import create_small_dataframe

# A feature has drifted if its mean shift (in standard deviations) or missing rate shift reaches these thresholds.
MEAN_SHIFT_LIMIT = 0.5
MISSING_SHIFT_LIMIT = 0.1

DRIFT_COLUMNS = (
    "feature",
    "baseline_mean",
    "current_mean",
    "standardized_shift",
    "baseline_missing_rate",
    "current_missing_rate",
    "missing_rate_shift",
    "drift_flag",
    "drift_rank",
)


def drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Rank the features common to two ``compute_moments`` results by drift, with flagged features first."""
    baseline_stats = baseline.selectExpr(
        "feature",
        "coalesce(mean, 0) AS baseline_mean",
        "coalesce(std, 1) AS baseline_std",
        "missing_rate AS baseline_missing_rate",
    )
    current_stats = current.select(
        "feature",
        *aliased_columns(
            current_mean="coalesce(mean, 0)", current_missing_rate="missing_rate"
        ),
    )
    shift_exprs = {
        "standardized_shift": f"abs(current_mean - baseline_mean) / greatest(baseline_std, {literal(MIN_STD)})",
        "missing_rate_shift": "abs(current_missing_rate - baseline_missing_rate)",
    }
    has_drifted = f"standardized_shift >= {literal(MEAN_SHIFT_LIMIT)} OR missing_rate_shift >= {literal(MISSING_SHIFT_LIMIT)}"
    flagged_df = with_columns(
        with_columns(baseline_stats.join(current_stats, "feature"), shift_exprs),
        {"drift_flag": has_drifted},
    )
    order = "drift_flag DESC, round(standardized_shift, 4) DESC, round(missing_rate_shift, 4) DESC, feature"
    ranked_df = with_columns(flagged_df, {"drift_rank": global_row_number(order)})
    return ranked_df.select(*DRIFT_COLUMNS, "baseline_std")


def drift_from_training(
    df: DataFrame, columns: Sequence[str], inputs: Iterable[ModelInput]
) -> DataFrame:
    """Compute ``drift`` for the columns that have a numeric training baseline in the model's inputs."""
    baseline_rows = [
        (entry.feature, entry.mean, entry.std, entry.missing_rate)
        for entry in inputs
        if entry.kind == NUMERIC
    ]
    baseline = create_small_dataframe(
        df.sparkSession,
        baseline_rows,
        "feature string, mean double, std double, missing_rate double",
    )
    return drift(baseline, compute_moments(df, columns)).select(*DRIFT_COLUMNS)
