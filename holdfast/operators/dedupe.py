"""Deduplication by key using aggregation.

Unlike a window, an aggregation drops duplicates on the map side, so a key that is repeated a billion
times shuffles only one row per task. The ordering column must have no ties within a key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.sql import aliased_columns
from holdfast.operators.grouping import aggregate_small_groups


def keep_first_per_key(rows: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Return the row with the lowest ``order`` for each key. Null keys are treated as equal."""
    return _deduplicate_by_key(rows, key, "min", order)


def keep_last_per_key(rows: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Return the row with the highest ``order`` for each key."""
    return _deduplicate_by_key(rows, key, "max", order)


def drop_sparse_duplicates(
    rows: DataFrame, key: Sequence[str], order: str
) -> DataFrame:
    """Like ``keep_first_per_key``, but bounds the rows per task. Intended for large tables with mostly unique keys."""
    return aggregate_small_groups(
        rows, key, _build_dedupe_aggregates(rows, key, "min", order)
    ).selectExpr(*rows.columns)


def _deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], agg_func: str, order: str
) -> DataFrame:
    return (
        rows.groupBy(*key)
        .agg(*aliased_columns(**_build_dedupe_aggregates(rows, key, agg_func, order)))
        .selectExpr(*rows.columns)
    )


def _build_dedupe_aggregates(
    rows: DataFrame, key: Sequence[str], agg_func: str, order: str
) -> dict[str, str]:
    # Aggregate columns individually rather than as a struct so that Spark can prune unused ones.
    agg_exprs = {
        column: f"{agg_func}_by({column}, {order})"
        for column in rows.columns
        if column not in key
    }
    return agg_exprs | {order: f"{agg_func}({order})"}
