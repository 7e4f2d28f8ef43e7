"""Build subscriber model features from the carrier's raw, string-typed subscriber files.

Population statistics (top categories and quartiles) are fitted on the training split only. They
amount to about fifty values, so preparing a file is a single projection with no join or shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc

from holdfast.functions.numbers import (
    finite_or_null,
    round_to_nine_decimals,
    parse_number,
)
from holdfast.functions.sql import (
    case_when,
    flag,
    is_in,
    literal,
    aliased_columns,
    with_columns,
)
from holdfast.functions.text import strip
from holdfast.models.inputs import FeatureSet
from holdfast.models.profile import category_counts
from holdfast.operators.ordering import top_n_per_group
from holdfast.operators.quantiles import Distribution, describe
from holdfast.session import run_concurrently
from holdfast.sources.schemas import (
    TELECOM_CATEGORICAL_COLUMNS,
    TELECOM_NUMERIC_COLUMNS,
)

TRAIN, HOLDOUT = "train", "holdout"

# Numeric columns that get a missing-value indicator feature.
MISSING_INDICATOR_COLUMNS = (
    "handset_price",
    "age_hh1",
    "age_hh2",
    "perc_change_minutes",
    "perc_change_revenues",
    "monthly_revenue",
    "monthly_minutes",
)
# Number of most frequent categories to keep per column; the rest are grouped into OTHER_CATEGORY.
MAX_CATEGORIES = {
    "service_area": 25,
    "occupation": 12,
    "credit_rating": 6,
    "prizm_code": 6,
}
OTHER_CATEGORY = "Other"
# Band bounds as (exclusive lower, inclusive upper): tenure in months and device age in days.
TENURE_BANDS = {
    "0_6m": (-1, 6),
    "7_12m": (6, 12),
    "13_24m": (12, 24),
    "25_48m": (24, 48),
    "49m_plus": (48, 120),
}
DEVICE_BANDS = {
    "unknown_or_new": (-2, 30),
    "1_3m": (30, 90),
    "3_6m": (90, 180),
    "6_12m": (180, 365),
    "12m_plus": (365, 9999),
}
OUT_OF_RANGE_BAND = "nan"


def _null_safe_sum(*columns: str) -> str:
    """Return a SQL expression that sums the columns, treating nulls as zero."""
    return " + ".join(f"coalesce({column}, 0)" for column in columns)


_CALL_MIX_COLUMNS = ("received_calls", "outbound_calls", "inbound_calls")
TOTALS = {
    "monthly_margin": "monthly_revenue - total_recurring_charge",
    "call_problem_volume": _null_safe_sum(
        "dropped_calls", "blocked_calls", "unanswered_calls", "customer_care_calls"
    ),
    "usage_mix_total": _null_safe_sum(*_CALL_MIX_COLUMNS),
    "total_call_events": _null_safe_sum(
        *_CALL_MIX_COLUMNS, "peak_calls_in_out", "off_peak_calls_in_out"
    ),
    "retention_pressure_score": _null_safe_sum(
        "retention_calls",
        "retention_offers_accepted",
        flag("made_call_to_retention_team = 'Yes'"),
    ),
    "household_age_gap": "abs(coalesce(age_hh1, 0) - coalesce(age_hh2, 0))",
}
# Each ratio is numerator / (denominator + 1), so it is still defined for accounts with no usage.
RATIOS = {
    "overage_ratio": ("overage_minutes", "abs(monthly_minutes)"),
    "call_problem_rate": ("call_problem_volume", "abs(monthly_minutes)"),
    "revenue_per_minute": ("monthly_revenue", "abs(monthly_minutes)"),
    "customer_care_rate": ("customer_care_calls", "total_call_events"),
    "dropped_rate": ("dropped_calls", "total_call_events"),
    "blocked_rate": ("blocked_calls", "total_call_events"),
    "unanswered_rate": ("unanswered_calls", "total_call_events"),
    "equipment_tenure_ratio": ("current_equipment_days", "30.4D * months_in_service"),
    "retention_offer_rate": ("retention_offers_accepted", "retention_calls"),
    "active_sub_ratio": ("active_subs", "unique_subs"),
    "handset_model_density": ("handset_models", "handsets"),
    "minutes_per_month_service": ("monthly_minutes", "months_in_service"),
    "revenue_per_month_service": ("monthly_revenue", "months_in_service"),
}
COMBINED_CATEGORIES = {
    "service_area_prefix": "left(service_area_grouped, 3)",
    "credit_prizm_combo": "credit_rating_grouped || '__' || prizm_code_grouped",
    "marital_home_combo": "marital_status || '__' || homeownership",
}

ID_COLUMNS = ("dataset_split", "row_id", "customer_id")
GROUP_COLUMNS = (
    *(f"{column}_grouped" for column in MAX_CATEGORIES),
    *COMBINED_CATEGORIES,
)
BAND_COLUMNS = ("service_tenure_band", "equipment_age_bucket")
FLAG_COLUMNS = (
    "high_usage_low_revenue_flag",
    "retention_but_no_accept_flag",
    "high_value_customer",
    "high_call_problem_flag",
)
TELECOM_FEATURES = FeatureSet(
    numeric=(
        *TELECOM_NUMERIC_COLUMNS,
        *TOTALS,
        *RATIOS,
        *(f"{column}_missing" for column in MISSING_INDICATOR_COLUMNS),
        *FLAG_COLUMNS,
    ),
    categorical=(
        *(
            column
            for column in TELECOM_CATEGORICAL_COLUMNS
            if column not in MAX_CATEGORIES
        ),
        *GROUP_COLUMNS,
        *BAND_COLUMNS,
    ),
    label="churn",
    key="row_id",
)


def with_dataset_split(raw_df: DataFrame, split: str) -> DataFrame:
    """Prepend a ``dataset_split`` column containing the split name."""
    return raw_df.select(*aliased_columns(dataset_split=literal(split)), "*")


def cast_subscriber_columns(raw_df: DataFrame) -> DataFrame:
    """Encode the label as 0 or 1, parse numeric columns and trim categorical columns.

    Unparseable or non-finite numbers become null, and missing categories become 'Unknown'.
    """
    parse_exprs = {
        "churn": "CASE churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END",
        **{column: parse_number(column) for column in TELECOM_NUMERIC_COLUMNS},
        # Fast path: most values are exactly 'Yes' or 'No', and comparing is cheaper than stripping.
        **{
            column: f"if({column} IN ('No', 'Yes'), {column}, {strip(column)})"
            for column in TELECOM_CATEGORICAL_COLUMNS
        },
    }
    numeric_exprs = {
        column: finite_or_null(column) for column in TELECOM_NUMERIC_COLUMNS
    }
    categorical_exprs = {
        column: f"if({column} NOT IN ('', 'nan', 'NaN'), {column}, 'Unknown')"
        for column in TELECOM_CATEGORICAL_COLUMNS
    }
    return with_columns(
        with_columns(raw_df, parse_exprs), numeric_exprs | categorical_exprs
    )


def with_usage_ratios(typed_df: DataFrame) -> DataFrame:
    """Add row-level totals, ratios and missing-value indicators.

    Totals and ratios that overflow become null.
    """
    missing_indicators = {
        f"{column}_missing": flag(f"{column} IS NULL")
        for column in MISSING_INDICATOR_COLUMNS
    }
    ratios = {
        name: f"try_divide({numerator}, {denominator} + 1)"
        for name, (numerator, denominator) in RATIOS.items()
    }
    derived_df = with_columns(
        with_columns(typed_df, TOTALS), ratios | missing_indicators
    )
    return with_columns(
        derived_df, {name: finite_or_null(name) for name in (*TOTALS, *RATIOS)}
    )


def get_top_categories(train_df: DataFrame) -> dict[str, list[str]]:
    """Return the most frequent categories for each column in ``MAX_CATEGORIES``, breaking ties by ascending value."""
    counts = category_counts(train_df, list(MAX_CATEGORIES))
    ranked_df = top_n_per_group(
        counts,
        ["feature"],
        [desc("count"), asc("category")],
        max(MAX_CATEGORIES.values()),
        "place",
    )
    top_categories = {column: [] for column in MAX_CATEGORIES}
    for row in ranked_df.collect():
        if row.place <= MAX_CATEGORIES[row.feature]:
            top_categories[row.feature].append(row.category)
    return top_categories


def with_category_groups(
    typed_df: DataFrame, top_categories: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add columns that group infrequent categories into 'Other', plus the combined categorical features."""
    grouped_exprs = {
        f"{column}_grouped": f"if({is_in(column, values)}, {column}, {literal(OTHER_CATEGORY)})"
        for column, values in top_categories.items()
    }
    return with_columns(with_columns(typed_df, grouped_exprs), COMBINED_CATEGORIES)


def compute_usage_quartiles(train_df: DataFrame) -> dict[str, Distribution]:
    """Compute the quartiles used as thresholds for the subscriber flags."""
    measures = ("monthly_minutes", "monthly_revenue", "call_problem_volume")
    totals = {
        name: finite_or_null(total)
        for name, total in TOTALS.items()
        if name in measures
    }
    return describe(with_columns(train_df, totals), measures, (0.25, 0.75))


def with_bands_and_flags(
    df: DataFrame, quartiles: Mapping[str, Distribution]
) -> DataFrame:
    """Add the tenure and device bands and the four flags. Requires the columns from ``with_usage_ratios``."""

    def build_band_expr(value: str, bands: Mapping[str, tuple[int, int]]) -> str:
        branches = (
            (f"{value} > {low} AND {value} <= {high}", literal(name))
            for name, (low, high) in bands.items()
        )
        return case_when(branches, literal(OUT_OF_RANGE_BAND))

    def compare_to_quantile(column: str, operator: str, level: float) -> str:
        return f"{round_to_nine_decimals(column)} {operator} {round_to_nine_decimals(literal(quartiles[column].quantile(level)))}"

    high_usage_low_revenue = f"{compare_to_quantile('monthly_minutes', '>', 0.75)} AND {compare_to_quantile('monthly_revenue', '<', 0.25)}"
    feature_exprs = {
        "service_tenure_band": build_band_expr(
            "coalesce(months_in_service, 0)", TENURE_BANDS
        ),
        "equipment_age_bucket": build_band_expr(
            "coalesce(current_equipment_days, -1)", DEVICE_BANDS
        ),
        "high_usage_low_revenue_flag": flag(high_usage_low_revenue),
        "retention_but_no_accept_flag": flag(
            "retention_calls > 0 AND retention_offers_accepted = 0"
        ),
        "high_value_customer": flag(compare_to_quantile("monthly_revenue", ">=", 0.75)),
        "high_call_problem_flag": flag(
            compare_to_quantile("call_problem_volume", ">=", 0.75)
        ),
    }
    return with_columns(df, feature_exprs)


@dataclass(frozen=True)
class Preparation:
    """Top categories (``kept``) and quartiles fitted on the training split, used to transform any subscriber file."""

    kept: Mapping[str, Sequence[str]]
    quartiles: Mapping[str, Distribution]

    @classmethod
    def fit(cls, typed_train_df: DataFrame) -> "Preparation":
        spark = typed_train_df.sparkSession
        return cls(
            *run_concurrently(
                spark,
                lambda: get_top_categories(typed_train_df),
                lambda: compute_usage_quartiles(typed_train_df),
            )
        )

    def apply(self, typed_df: DataFrame) -> DataFrame:
        """Add all subscriber model features to a typed DataFrame."""
        return with_bands_and_flags(
            with_category_groups(with_usage_ratios(typed_df), self.kept), self.quartiles
        )


def deduplicate_subscribers(df: DataFrame) -> DataFrame:
    """Keep each subscriber's first holdout row, falling back to the first training row, and add their row count.

    The aggregation reads only three columns. The wide rows are then joined back on split and row ID,
    a unique join key that cannot be skewed.
    """
    first_holdout_id = f"min(row_id) FILTER (WHERE dataset_split = {literal(HOLDOUT)})"
    aggregations = aliased_columns(
        dataset_split=f"if({first_holdout_id} IS NULL, {literal(TRAIN)}, {literal(HOLDOUT)})",
        row_id=f"coalesce({first_holdout_id}, min(row_id))",
        source_rows="count(*)",
    )
    selected_keys = (
        df.filter("customer_id IS NOT NULL").groupBy("customer_id").agg(*aggregations)
    )
    return selected_keys.join(df.drop("customer_id"), ["dataset_split", "row_id"])
