"""Clean the four raw exports of the subscription product.

Every export goes through the same steps, and their order matters: parse timestamps and nulls, deduplicate
by key (keeping the first row), compute statistics, impute and normalise values, and only then drop rows
missing a required value. As a result, duplicates are matched before text is normalised, and rows that are
about to be dropped still contribute to the median and the outlier fences.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from holdfast.functions.numbers import clip, nan_to_null
from holdfast.functions.sql import literal, aliased_columns, with_columns
from holdfast.functions.text import title_case
from holdfast.functions.times import parse_timestamp
from holdfast.operators.dedupe import drop_sparse_duplicates
from holdfast.operators.quantiles import Distribution, describe
from holdfast.session import map_concurrently
from holdfast.settings import utc_now
from holdfast.sources.scratch import Materializer, materialize

IQR_MULTIPLIER = 1.5


class ProductTables(NamedTuple):
    """The four product tables, raw or cleaned."""

    customers: DataFrame
    activity_events: DataFrame
    transaction_events: DataFrame
    support_tickets: DataFrame


@dataclass(frozen=True)
class ExportSpec:
    """Cleaning rules for one export.

    ``measure`` is the column whose nulls are imputed with the median. It is then clipped to ``scale``,
    or to its outlier fences if it has no fixed range.
    """

    name: str
    columns: tuple[str, ...]
    times: tuple[str, ...]
    key: tuple[str, ...]
    required: tuple[str, ...]
    repairs: Mapping[str, str]
    measure: str
    scale: tuple[float, float] | None = None


CUSTOMERS = ExportSpec(
    name="customers",
    columns=(
        "customer_id",
        "row_id",
        "signup_date",
        "churned_at",
        "plan",
        "country",
        "monthly_revenue",
        "status",
        "acquisition_channel",
    ),
    times=("signup_date", "churned_at"),
    key=("customer_id",),
    required=("customer_id",),
    repairs={
        "plan": title_case("coalesce(plan, 'Basic')"),
        "country": "upper(coalesce(country, 'Unknown'))",
        "status": "lower(coalesce(status, 'active'))",
        "acquisition_channel": "lower(coalesce(acquisition_channel, 'unknown'))",
    },
    measure="monthly_revenue",
)
ACTIVITY = ExportSpec(
    name="activity_events",
    columns=(
        "row_id",
        "customer_id",
        "event_time",
        "session_id",
        "feature_name",
        "duration_minutes",
        "events_in_session",
    ),
    times=("event_time",),
    key=("customer_id", "session_id", "feature_name", "event_time"),
    required=("customer_id", "event_time", "session_id"),
    repairs={
        "feature_name": "lower(coalesce(feature_name, 'core_dashboard'))",
        "events_in_session": clip("coalesce(events_in_session, 1)", 1, 50),
    },
    measure="duration_minutes",
)
TRANSACTIONS = ExportSpec(
    name="transaction_events",
    columns=(
        "row_id",
        "customer_id",
        "transaction_time",
        "amount",
        "status",
        "days_late",
    ),
    times=("transaction_time",),
    key=("customer_id", "transaction_time", "amount", "status"),
    required=("customer_id", "transaction_time"),
    repairs={
        "status": "lower(coalesce(status, 'succeeded'))",
        "days_late": clip("coalesce(days_late, 0)", 0, 90),
    },
    measure="amount",
)
TICKETS = ExportSpec(
    name="support_tickets",
    columns=(
        "ticket_id",
        "row_id",
        "customer_id",
        "opened_at",
        "resolved_at",
        "priority",
        "category",
        "satisfaction_score",
    ),
    times=("opened_at", "resolved_at"),
    key=("ticket_id",),
    required=("ticket_id", "customer_id", "opened_at"),
    repairs={
        "priority": "lower(coalesce(priority, 'medium'))",
        "category": "lower(coalesce(category, 'general'))",
    },
    measure="satisfaction_score",
    scale=(1.0, 5.0),
)
EXPORTS = (CUSTOMERS, ACTIVITY, TRANSACTIONS, TICKETS)


@dataclass(frozen=True)
class Fences:
    """A measure's fill value, quartiles and IQR outlier fences. All None if it has no non-null values."""

    fill_value: float | None = None
    q1: float | None = None
    q3: float | None = None
    lower: float | None = None
    upper: float | None = None

    @classmethod
    def around(cls, fill_value: float, q1: float, q3: float) -> "Fences":
        margin = IQR_MULTIPLIER * (q3 - q1)
        return cls(fill_value, q1, q3, q1 - margin, q3 + margin)


def compute_measure_fences(df: DataFrame, measure: str) -> tuple[Distribution, Fences]:
    """Return a measure's distribution and the exact outlier fences of the median-imputed column."""
    distribution = describe(df, [measure], filled_levels=(0.25, 0.75))[measure]
    if not distribution.known:
        return distribution, Fences()
    return distribution, Fences.around(
        distribution.median,
        distribution.filled_quantile(0.25),
        distribution.filled_quantile(0.75),
    )


def build_parse_expressions(raw_df: DataFrame, export: ExportSpec) -> dict[str, str]:
    """Build per-column SQL expressions that parse timestamps and convert empty strings and NaN to null."""
    parsers = {
        "string": lambda column: f"if({column} = '', NULL, {column})",
        "double": nan_to_null,
    }
    return {
        column: (
            parse_timestamp(column)
            if column in export.times
            else parsers.get(dtype, str)(column)
        )
        for column, dtype in raw_df.dtypes
        if column in export.columns
    }


def parse(raw_df: DataFrame, export: ExportSpec) -> DataFrame:
    return raw_df.select(*aliased_columns(**build_parse_expressions(raw_df, export)))


def parse_and_deduplicate(raw_df: DataFrame, export: ExportSpec) -> DataFrame:
    """Parse the raw rows and deduplicate them by the export's key."""
    return drop_sparse_duplicates(parse(raw_df, export), export.key, "row_id")


def fill_and_normalise(df: DataFrame, export: ExportSpec) -> DataFrame:
    """Fill and normalise parsed rows and drop those missing a required value. The measure is unchanged."""
    repaired_columns = aliased_columns(
        **{column: export.repairs.get(column, column) for column in export.columns}
    )
    return df.dropna(subset=list(export.required)).select(*repaired_columns)


def clean_except_measure(raw_df: DataFrame, export: ExportSpec) -> DataFrame:
    """Clean an export but set its measure to null, saving the statistics pass for callers that do not need it."""
    return with_columns(
        fill_and_normalise(parse_and_deduplicate(raw_df, export), export),
        {export.measure: "double(NULL)"},
    )


def clean(
    raw_df: DataFrame, export: ExportSpec, stage: Materializer = materialize
) -> DataFrame:
    """Clean an export. The deduplicated rows are staged so that the only shuffle runs once."""
    # Sorting by key improves compression, both in the files and in downstream shuffles.
    deduplicated_df = stage(
        parse_and_deduplicate(raw_df, export).sortWithinPartitions(*export.key)
    )
    return with_columns(
        fill_and_normalise(deduplicated_df, export),
        {export.measure: _impute_and_clip_measure(deduplicated_df, export)},
    )


def clean_all(
    raw_tables: ProductTables,
    measured: Collection[ExportSpec] = EXPORTS,
    stage: Materializer = materialize,
) -> ProductTables:
    """Clean all four tables. The measure column is null for exports not in ``measured``."""

    def clean_export(export: ExportSpec) -> DataFrame:
        raw_df = getattr(raw_tables, export.name)
        return (
            clean(raw_df, export, stage)
            if export in measured
            else clean_except_measure(raw_df, export)
        )

    return ProductTables(
        *map_concurrently(raw_tables.customers.sparkSession, clean_export, EXPORTS)
    )


def with_ingestion_time(tables: ProductTables) -> ProductTables:
    """Prepare the cleaned tables for storage by adding a ``created_at`` ingestion timestamp to customers."""
    return tables._replace(
        customers=with_columns(tables.customers, {"created_at": literal(utc_now())})
    )


def _impute_and_clip_measure(deduplicated_df: DataFrame, export: ExportSpec) -> str:
    measure = export.measure
    if export.scale:
        median = describe(deduplicated_df, [measure], levels=(0.5,))[measure].median
        scale_midpoint = sum(export.scale) / 2
        return clip(
            f"coalesce({measure}, {literal(median)}, {literal(scale_midpoint)})",
            *export.scale,
        )
    distribution, fences = compute_measure_fences(deduplicated_df, measure)
    if not distribution.known:
        return measure
    return clip(
        f"coalesce({measure}, {literal(fences.fill_value)})", fences.lower, fences.upper
    )
