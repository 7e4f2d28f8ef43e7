"""Row numbers and running totals over groups that are too large for one task.

A window function sorts an entire group in a single task. These operators split the sort order into slices,
compute results within each slice, and add an offset for the preceding slices from a table with one row per slice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

from holdfast.functions.sql import aliased_columns, with_columns
from holdfast.sources.scratch import materialize


def _over_clause(partition_cols: Sequence[str], order: str | None = None) -> str:
    partition_clause = (
        f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    )
    order_clause = f"ORDER BY {order} ROWS UNBOUNDED PRECEDING" if order else ""
    return f"OVER ({partition_clause} {order_clause})"


def global_row_number(order: str) -> str:
    """Return SQL for a global row number. Sorts in one task, so use it on fixed-size tables (e.g. one row per feature)."""
    return f"row_number() OVER (ORDER BY {order})"


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    slice_col: str,
    order: str,
    value_exprs: Mapping[str, str],
) -> DataFrame:
    """For each expression, add its inclusive running total as ``<name>`` and its group total as ``all_<name>``.

    Each group is ordered by ``slice_col`` and then by ``order``; only one slice has to fit in a task.
    The group and slice columns must not be null. The input is scanned twice.
    """
    slice_keys = [*group_cols, slice_col]
    slice_totals = df.groupBy(*slice_keys).agg(
        *aliased_columns(**{name: f"sum({expr})" for name, expr in value_exprs.items()})
    )
    offsets = slice_totals.selectExpr(
        *slice_keys,
        *(
            f"sum({name}) {_over_clause(group_cols, slice_col)} - {name} AS {name}"
            for name in value_exprs
        ),
        *(
            f"sum({name}) {_over_clause(group_cols)} AS all_{name}"
            for name in value_exprs
        ),
    )
    running_totals = {
        name: f"{name} + sum({expr}) {_over_clause(slice_keys, order)}"
        for name, expr in value_exprs.items()
    }
    return with_columns(df.join(offsets, slice_keys), running_totals).drop(slice_col)


def with_row_number_by_slice(
    df: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by ``_slice`` and then by the existing row order.

    The rows of a group's slice must be contiguous within one partition. Row positions are materialized
    before use, so task retries cannot change the numbering.
    """
    indexed_df = materialize(df.selectExpr("*", "monotonically_increasing_id() AS _at"))
    slice_keys = [*group_cols, "_slice"]
    slice_stats = indexed_df.groupBy(*slice_keys).agg(
        *aliased_columns(_held="count(*)", _first="min(_at)")
    )
    offsets = slice_stats.selectExpr(
        *slice_keys,
        f"sum(_held) {_over_clause(group_cols, '_slice')} - _held - _first + 1 AS _offset",
    )
    # Materializing the offsets gives Spark their size, so it can broadcast them and avoid another shuffle.
    joined_df = indexed_df.join(materialize(offsets), slice_keys)
    return joined_df.select(
        *df.columns, *aliased_columns(**{output_col: "_at + _offset"})
    ).drop("_slice")


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], output_col: str
) -> DataFrame:
    """Compute ``row_number()`` with a distributed sort. The order must have no ties and group keys must not be null."""
    return with_row_number_by_slice(
        df.orderBy(*group_cols, *order).selectExpr(
            "*", "spark_partition_id() AS _slice"
        ),
        group_cols,
        output_col,
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per group with row numbers. Spark limits each partition before the shuffle."""
    return df.withColumn(
        output_col, row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    ).filter(col(output_col) <= n)
