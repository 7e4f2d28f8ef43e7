"""Audit what cleaning changed or dropped, and run data quality checks on the cleaned tables."""

from dataclasses import astuple

from pyspark.sql import DataFrame

from holdfast.functions.numbers import clip
from holdfast.functions.sql import (
    all_matches,
    array,
    case_when,
    literal,
    aliased_columns,
    struct,
    with_columns,
)
from holdfast.operators.grouping import aggregate_small_groups
from holdfast.operators.joins import salted_join
from holdfast.product.cleaning import (
    IQR_MULTIPLIER,
    ExportSpec,
    ProductTables,
    parse_and_deduplicate,
    compute_measure_fences,
    build_parse_expressions,
)
from holdfast.session import map_concurrently
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import union

# Constraints of the declared relational schema: non-nullable columns and maximum string lengths.
NOT_NULL = {
    "customers": ("signup_date", "monthly_revenue"),
    "activity_events": ("duration_minutes",),
    "transaction_events": ("amount",),
    "support_tickets": (),
}
MAX_LENGTH = {
    "customers": {
        "customer_id": 64,
        "plan": 32,
        "country": 32,
        "status": 16,
        "acquisition_channel": 32,
    },
    "activity_events": {"customer_id": 64, "session_id": 64, "feature_name": 64},
    "transaction_events": {"customer_id": 64, "status": 32},
    "support_tickets": {
        "ticket_id": 64,
        "customer_id": 64,
        "priority": 16,
        "category": 32,
    },
}

# Maximum number of duplicate hashes that is safe to broadcast. Above this limit, all rows are compared.
MOST_SHARED_HASHES = 2_000_000

_FENCE_COLUMNS = ("fill_value", "q1", "q3", "lower_fence", "upper_fence")
_FENCE_TOLERANCE = 1e-9
_SKETCH_ACCURACY, _GRID_STEPS = 10_000, 1_000


def profile_data_quality(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row with the table's row count, null cell rate and duplicate row rate, ignoring row_id.

    Only a hash of each row is shuffled. The few rows with duplicate hashes are then compared in full.
    """
    columns = [column for column in df.columns if column != "row_id"]
    hashed_df = df.selectExpr(*columns, f"xxhash64({', '.join(columns)}) AS _hash")
    duplicate_hashes_df = aggregate_small_groups(
        hashed_df, ["_hash"], {"copies": "count(*)"}
    ).filter("copies > 1")
    duplicate_hashes_df = materialize(duplicate_hashes_df.select("_hash"))
    candidates_df = hashed_df
    if duplicate_hashes_df.count() <= MOST_SHARED_HASHES:
        candidates_df = hashed_df.join(
            duplicate_hashes_df.hint("broadcast"), "_hash", "semi"
        )
    # Use the hash as the leading key so that partitions stay balanced even if the first column is skewed.
    duplicate_counts_df = aggregate_small_groups(
        candidates_df, ["_hash", *columns], {"repeats": "count(*) - 1"}
    )
    null_count_expr = " + ".join(f"int({column} IS NULL)" for column in columns)
    aggregates = aliased_columns(
        table_name=literal(table_name),
        row_count="count(null_cells)",
        missing_rate=f"coalesce(try_divide(sum(null_cells), count(null_cells) * {len(columns)}), 0)",
        duplicate_rate="coalesce(try_divide(sum(repeats), count(null_cells)), 0)",
    )
    return union(
        [
            df.selectExpr(f"{null_count_expr} AS null_cells"),
            duplicate_counts_df.select("repeats"),
        ]
    ).agg(*aggregates)


def _build_measure_aggregates(export: ExportSpec) -> dict[str, str]:
    return {
        "table_name": literal(export.name),
        "column_name": literal(export.measure),
        "row_count": "count(*)",
        "filled_count": f"count_if({export.measure} IS NULL)",
    }


def compute_exact_fences(raw_df: DataFrame, export: ExportSpec) -> DataFrame:
    """Return one row with the measure's fill value, outlier fences and counts of imputed and clipped values."""
    measure_df = materialize(
        parse_and_deduplicate(raw_df, export).select(export.measure)
    )
    _, fences = compute_measure_fences(measure_df, export.measure)
    aggregates = aliased_columns(
        **_build_measure_aggregates(export),
        **{
            name: f"double({literal(value)})"
            for name, value in zip(_FENCE_COLUMNS, astuple(fences), strict=True)
        },
        below_count=f"count_if({export.measure} < {literal(fences.lower)} - {_FENCE_TOLERANCE})",
        above_count=f"count_if({export.measure} > {literal(fences.upper)} + {_FENCE_TOLERANCE})",
    )
    return measure_df.agg(*aggregates)


def estimate_fences(raw_df: DataFrame, export: ExportSpec) -> DataFrame:
    """Return one row with the fill value and fences, estimated in a single pass with at most 0.07% rank error.

    One sketch gives a fine grid of quantiles of the non-null values. Imputation only inserts copies of the
    median into the sorted values, so the quartiles of the imputed column can be derived from the same grid.
    """

    def non_null_value_at_rank(rank: str) -> str:
        level = clip(f"({rank}) / greatest(row_count - filled_count, 1)", 0, 1)
        return f"grid[int(rint({level} * {_GRID_STEPS}))]"

    def imputed_quantile(level: float) -> str:
        rank = f"{literal(level)} * row_count"
        return f"greatest({non_null_value_at_rank(f'{rank} - filled_count')}, least({non_null_value_at_rank(rank)}, {median}))"

    levels = array(literal(step / _GRID_STEPS) for step in range(_GRID_STEPS + 1))
    grid = f"percentile_approx({export.measure}, {levels}, {_SKETCH_ACCURACY})"
    median = f"grid[{_GRID_STEPS // 2}]"
    sketch_df = parse_and_deduplicate(raw_df, export).agg(
        *aliased_columns(**_build_measure_aggregates(export), grid=grid)
    )
    quartiles_df = with_columns(
        sketch_df,
        {
            "fill_value": median,
            "q1": imputed_quantile(0.25),
            "q3": imputed_quantile(0.75),
        },
    )
    margin = f"{literal(IQR_MULTIPLIER)} * (q3 - q1)"
    return with_columns(
        quartiles_df, {"lower_fence": f"q1 - {margin}", "upper_fence": f"q3 + {margin}"}
    ).drop("grid")


def find_dropped_rows(raw_df: DataFrame, export: ExportSpec) -> DataFrame:
    """Return the raw rows that cleaning drops, with the ``reason`` and, for duplicates, the key's ``first_row_id``."""
    parse_exprs = build_parse_expressions(raw_df, export)
    # Wrapping the key in a struct makes the comparison null-safe, consistent with deduplication.
    keyed_df = raw_df.selectExpr(
        "*",
        f"{struct(**{column: parse_exprs[column] for column in export.key})} AS _key",
    )
    key_counts_df = keyed_df.groupBy("_key").agg(
        *aliased_columns(_first="min(row_id)", _copies="count(*)")
    )
    duplicate_keys_df = materialize(key_counts_df.filter("_copies > 1").drop("_copies"))
    reason_expr = case_when(
        [("row_id > _first", "'repeat'")]
        + [
            (f"{parse_exprs[column]} IS NULL", literal(f"missing_{column}"))
            for column in export.required
        ]
    )
    flagged_df = salted_join(keyed_df, duplicate_keys_df, ["_key"], "row_id").select(
        *raw_df.columns,
        *aliased_columns(
            reason=reason_expr, first_row_id="if(row_id > _first, _first, NULL)"
        ),
    )
    return flagged_df.filter("reason IS NOT NULL")


def find_constraint_violations(cleaned_tables: ProductTables) -> DataFrame:
    """Return one row per not-null, maximum length or foreign key violation in the cleaned tables."""
    customer_ids_df = cleaned_tables.customers.select("customer_id")

    def validate_table(table_name: str) -> DataFrame:
        df = getattr(cleaned_tables, table_name)
        violations_df = _find_value_violations(df, table_name)
        if table_name != "customers":
            orphans_df = salted_join(
                df.select("row_id", "customer_id"),
                customer_ids_df,
                ["customer_id"],
                "row_id",
                "anti",
            )
            violations_df = violations_df.union(
                orphans_df.selectExpr("row_id", "'customer_id'", "'foreign_key'")
            )
        return violations_df.select(
            *aliased_columns(table_name=literal(table_name)), "*"
        )

    return union(
        map_concurrently(
            customer_ids_df.sparkSession, validate_table, ProductTables._fields
        )
    )


def _find_value_violations(df: DataFrame, table_name: str) -> DataFrame:
    rules = [
        (f"{column} IS NULL", column, "not_null") for column in NOT_NULL[table_name]
    ]
    rules += [
        (f"length({column}) > {limit}", column, "max_length")
        for column, limit in MAX_LENGTH[table_name].items()
    ]
    violations_expr = all_matches(
        (condition, struct(column_name=literal(column), violation=literal(violation)))
        for condition, column, violation in rules
    )
    return df.filter(" OR ".join(condition for condition, _, _ in rules)).selectExpr(
        "row_id", f"inline({violations_expr})"
    )
