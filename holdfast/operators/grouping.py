"""High-cardinality aggregation with bounded task sizes.

Spark runs a partial aggregation before the shuffle. When few rows share a key this saves nothing, and each task holds
its entire file split, uncompressed, in a hash table. This module shuffles first, deriving the partition count from the
row count. Only very large groups are still aggregated on the map side, so that none of them overloads a single task.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from holdfast.functions.sql import is_in, aliased_columns
from holdfast.settings import SEED

# Target ROWS_PER_TASK rows per task: fewer if cores would be idle, more to stay within _BYPASS_MERGE_THRESHOLD.
FEWEST_ROWS_PER_TASK = 25_000
ROWS_PER_TASK = 500_000
MOST_ROWS_PER_TASK = 2_000_000
# Up to this many partitions, Spark by default writes shuffle output without buffering rows in memory.
_BYPASS_MERGE_THRESHOLD = 200
# Fraction of rows sampled up front. Affects only partitioning, never the result.
_SAMPLE_FRACTION = 0.05
_MAX_FREQUENT_ITEMS = 1024


def aggregate_small_groups(
    df: DataFrame,
    key: Sequence[str],
    agg_exprs: Mapping[str, str],
    hot_key_exprs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Group by ``key`` and compute ``agg_exprs``. Sizing the partitions costs an extra scan of the key columns.

    Groups with the same first key column share a partition, unless that value is very frequent. ``hot_key_exprs``
    overrides aggregates that collect a group's values with equivalents suited to very large groups.
    """
    prefix_hash = f"hash({key[0]})"
    key_hash = f"hash({', '.join(key)})"
    num_partitions, hot_prefixes, hot_keys = _estimate_partitions_and_hot_keys(
        df, prefix_hash, key_hash
    )
    is_hot_key = is_in(key_hash, hot_keys)
    salt = (
        {"_salt": f"if({is_in(prefix_hash, hot_prefixes)}, {key_hash}, 0)"}
        if hot_prefixes
        else {}
    )
    repartitioned_df = (
        df.filter(f"NOT {is_hot_key}")
        .select("*", *aliased_columns(**salt))
        .repartition(num_partitions, key[0], *salt)
    )
    small_groups = (
        repartitioned_df.groupBy(*key, *salt)
        .agg(*aliased_columns(**agg_exprs))
        .drop(*salt)
    )
    if not hot_keys:
        return small_groups
    return small_groups.union(
        df.filter(is_hot_key)
        .groupBy(*key)
        .agg(*aliased_columns(**{**agg_exprs, **(hot_key_exprs or {})}))
    )


def _estimate_partitions_and_hot_keys(df: DataFrame, *hash_exprs: str) -> tuple:
    """Return the partition count and, per hash expression, the values frequent enough to skew a partition."""
    sketches = (
        f"approx_top_k({hash_expr}, {_MAX_FREQUENT_ITEMS})" for hash_expr in hash_exprs
    )
    sample_count, *top_k_lists = (
        df.sample(_SAMPLE_FRACTION, SEED).selectExpr("count(*)", *sketches).first()
    )
    estimated_rows = sample_count / _SAMPLE_FRACTION
    parallelism = min(
        estimated_rows / FEWEST_ROWS_PER_TASK,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    num_partitions = math.ceil(
        max(
            1,
            parallelism,
            min(estimated_rows / ROWS_PER_TASK, _BYPASS_MERGE_THRESHOLD),
            estimated_rows / MOST_ROWS_PER_TASK,
        )
    )
    hot_threshold = _SAMPLE_FRACTION * max(
        estimated_rows / num_partitions / 4, FEWEST_ROWS_PER_TASK
    )
    return num_partitions, *(
        [value for value, count in top_k or () if count > hot_threshold]
        for top_k in top_k_lists
    )
