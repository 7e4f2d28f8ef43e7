"""Rounding for stored reports. Intermediate Spark results are never rounded."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from holdfast.functions.sql import with_columns

REPORT_DECIMALS = 4
# Higher precision for feature importances and for probabilities that are read back.
FINE_DECIMALS = 6


def round_float_columns(df: DataFrame, decimals: int = REPORT_DECIMALS) -> DataFrame:
    """Round every double column to ``decimals`` places."""
    return with_columns(
        df,
        {
            name: f"round({name}, {decimals})"
            for name, dtype in df.dtypes
            if dtype == "double"
        },
    )


def round_floats(content: Any, decimals: int = REPORT_DECIMALS) -> Any:
    """Recursively round every float in a JSON-like structure."""
    if isinstance(content, Mapping):
        return {key: round_floats(value, decimals) for key, value in content.items()}
    if isinstance(content, list):
        return [round_floats(item, decimals) for item in content]
    return round(content, decimals) if isinstance(content, float) else content
