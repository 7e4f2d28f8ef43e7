"""Model input definitions: feature sets and per-feature metadata."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

from holdfast.functions.sql import literal, quote_identifier

NUMERIC = "numeric"
CATEGORICAL = "categorical"
INTERCEPT = "intercept"
# Standard deviation used for a constant feature when measuring distance from its baseline.
MIN_STD = 1e-6


@dataclass(frozen=True)
class FeatureSet:
    """The feature columns, label column and row key of a feature table."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    label: str
    key: str


@dataclass(frozen=True)
class ModelInput:
    """A model feature with its training baseline, imputation default and linear coefficients.

    For a numeric input, ``coefficient`` applies to the standardized value. For a categorical input,
    ``levels`` maps each category to its coefficient.
    """

    feature: str
    kind: str
    mean: float = 0.0
    std: float = 1.0
    missing_rate: float = 0.0
    importance: float = 0.0
    default_number: float | None = None
    default_text: str | None = None
    coefficient: float = 0.0
    levels: Mapping[str, float] = field(default_factory=dict)

    def or_default(self, value_expr: str) -> str:
        """Return SQL that replaces nulls in ``value_expr`` with this input's default."""
        if self.kind == NUMERIC:
            return f"coalesce(double({value_expr}), {literal(float(self.default_number or 0))})"
        return f"coalesce(string({value_expr}), {literal(self.default_text)})"

    @property
    def value(self) -> str:
        """SQL for the feature column with nulls imputed."""
        return self.or_default(quote_identifier(self.feature))

    @property
    def standardized(self) -> str:
        """SQL for the z-score of the imputed value."""
        return f"(({self.value} - {literal(self.mean)}) / {literal(self.std or 1.0)})"


def column_kinds(df: DataFrame) -> dict[str, str]:
    """Map numeric columns to ``NUMERIC`` and string columns to ``CATEGORICAL``, omitting other types."""
    return {
        column.name: (
            NUMERIC if isinstance(column.dataType, NumericType) else CATEGORICAL
        )
        for column in df.schema
        if isinstance(column.dataType, NumericType | StringType)
    }
