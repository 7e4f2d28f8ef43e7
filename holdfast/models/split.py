"""Deterministic stratified splitting of labelled rows into a test set and cross-validation folds."""

from pyspark.sql import DataFrame

from holdfast.functions.sql import case_when, literal, with_columns
from holdfast.operators.ordering import with_running_totals
from holdfast.settings import SplitSettings

# The leading bits of the hash divide each class into 4,096 equally sized slices.
_SLICE_BITS = 12


def _with_shuffled_rank(
    df: DataFrame, key: str, label_col: str, hash_expr: str
) -> DataFrame:
    """Add ``place``, each row's 1-based rank by hash within its class, and ``all_place``, the class size."""
    sliced_df = with_columns(
        df, {"_slice": f"shiftright({hash_expr}, {64 - _SLICE_BITS})"}
    )
    return with_running_totals(
        sliced_df, [label_col], "_slice", f"{hash_expr}, {key}", {"place": "1"}
    )


def with_split(
    df: DataFrame, key: str, label_col: str, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Add ``split`` ('train' or 'test') and, for training rows, the ``fold``.

    Each class is ordered by a seeded hash of the unique key. The first rows make up its exact test
    fraction, and the rest are assigned to folds round-robin. ``randomSplit`` and ``sampleBy`` only
    match the fractions on average, and their results depend on the file layout.
    """
    ranked_df = _with_shuffled_rank(
        df, key, label_col, f"xxhash64({settings.seed}, {key})"
    )
    train_index = (
        f"(place - 1 - bigint(round({literal(settings.test_share)} * all_place)))"
    )
    split_exprs = {
        "split": f"if({train_index} < 0, 'test', 'train')",
        "fold": f"if({train_index} < 0, NULL, int({train_index} % {settings.folds}))",
    }
    return with_columns(ranked_df, split_exprs).selectExpr(*df.columns, *split_exprs)


def class_sizes(df: DataFrame, label_col: str) -> dict[int, int]:
    """Return the row counts for labels 0 and 1."""
    return dict(
        enumerate(
            df.selectExpr(
                f"count_if({label_col} = 0)", f"count_if({label_col} = 1)"
            ).first()
        )
    )


def sample_sizes(class_counts: dict[int, int], max_rows: int | None) -> dict[int, int]:
    """Scale the class counts down proportionally to fit ``max_rows``, keeping at least one row per class."""
    total = sum(class_counts.values())
    if max_rows is None or total <= max_rows:
        return class_counts
    churned_count = min(max(round(max_rows * class_counts[1] / total), 1), max_rows - 1)
    return {0: max_rows - churned_count, 1: churned_count}


def sample_per_class(
    df: DataFrame, key: str, label_col: str, class_counts: dict[int, int], seed: int
) -> DataFrame:
    """Sample an exact number of rows per class, using a seeded hash of the unique key independent of the split hash."""
    class_limit = case_when(
        (f"{label_col} = {label}", str(count)) for label, count in class_counts.items()
    )
    ranked_df = _with_shuffled_rank(
        df, key, label_col, f"xxhash64({seed}, 'sample', {key})"
    )
    return ranked_df.filter(f"place <= {class_limit}").selectExpr(*df.columns)


def class_weight_expr(class_counts: dict[int, int], label_col: str) -> str:
    """Return SQL for balanced class weights: both classes get equal total weight and the mean row weight is 1."""
    total = sum(class_counts.values())
    return case_when(
        (
            (f"{label_col} = {label}", literal(total / (2 * count)))
            for label, count in class_counts.items()
            if count
        ),
        "double(NULL)",
    )


def require_rows_per_class(class_counts: dict[int, int], min_rows: int) -> None:
    if min(class_counts.values()) < min_rows:
        raise ValueError(
            f"Training needs at least {min_rows} rows of each class, but got {class_counts[1]} churned and {class_counts[0]} retained."
        )
