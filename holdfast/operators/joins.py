"""Joins that use salting to keep tasks balanced when join keys are skewed."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.sql import case_when, with_columns
from holdfast.session import get_shuffle_partitions
from holdfast.settings import SEED

_FEWEST_PROBES, _MOST_PROBES = 32, 4096
# Fraction of rows sampled to detect hot keys. Affects only partitioning, never the result.
_SAMPLE_FRACTION = 0.05


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_expr: str,
    how: str = "left",
) -> DataFrame:
    """Join a large DataFrame to a lookup table, salting hot keys to spread them across tasks.

    ``salt_expr`` is an expression that varies between rows with the same key, such as a row id. Only lookup
    rows for hot keys are replicated, at most a few thousand times in total. ``how`` may be any join type
    that drops unmatched lookup rows. Detecting hot keys costs an extra scan of the join key columns.
    """
    hash_expr = f"hash({', '.join(on)})"
    salt_counts = _estimate_salt_counts(df, hash_expr)
    if not salt_counts:
        return df.join(lookup_df, list(on), how)
    num_salts = case_when(
        (
            (f"{hash_expr} = {key_hash}", str(count))
            for key_hash, count in salt_counts.items()
        ),
        "1",
    )
    salted_df = with_columns(
        df, {"_salt": f"int(pmod(xxhash64({salt_expr}), {num_salts}))"}
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {num_salts} - 1)) AS _salt"
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def _estimate_salt_counts(df: DataFrame, hash_expr: str) -> dict[int, int]:
    """Estimate the number of salt buckets needed for each hot key hash.

    Among evenly spaced quantiles of the key hash, one per task, a key appears once for every task's
    worth of rows that it holds. The quantile sketch has a fixed size and needs no shuffle.
    """
    num_quantiles = min(
        max(get_shuffle_partitions(df.sparkSession), _FEWEST_PROBES), _MOST_PROBES
    )
    levels = [(i + 0.5) / num_quantiles for i in range(num_quantiles)]
    sampled_keys = df.sample(_SAMPLE_FRACTION, SEED).selectExpr(f"{hash_expr} AS key")
    key_counts = Counter(
        sampled_keys.approxQuantile("key", levels, 0.25 / num_quantiles)
    )
    return {int(key_hash): count for key_hash, count in key_counts.items() if count > 1}
