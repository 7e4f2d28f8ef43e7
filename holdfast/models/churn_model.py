"""A deployable churn model: its classifiers and the metadata needed for scoring and monitoring."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Row

from holdfast.functions.numbers import nan_to_null
from holdfast.functions.sql import flag, is_in, literal, quote_identifier, with_columns
from holdfast.models.classifiers import Classifier, LinearClassifier, load_classifier
from holdfast.models.inputs import (
    CATEGORICAL,
    INTERCEPT,
    NUMERIC,
    ModelInput,
    column_kinds,
)
from holdfast.settings import DECISION_THRESHOLD, MODEL_SOURCES, PRODUCT, RiskThresholds
from holdfast.sources.tables import collect_at_most
from holdfast.sources.warehouse import Release

MAX_MODEL_FEATURES = 10_000
IMPORTED_NAME = "stored_linear"
IMPORTED_VERSION = "imported"


def blended_importance(
    classifiers: Mapping[str, Classifier], weights: Mapping[str, float]
) -> dict[str, float]:
    """Return the weighted feature importances in descending order, breaking ties by name."""
    totals = Counter()
    for name, weight in weights.items():
        totals.update(
            {
                feature: weight * importance
                for feature, importance in classifiers[name].importance().items()
            }
        )
    return dict(sorted(totals.items(), key=lambda item: (-item[1], item[0])))


@dataclass(frozen=True)
class ChurnModel:
    """A single classifier or a weighted ensemble.

    ``inputs`` holds the default, baseline and importance of each feature. Scores are explained by
    ``explainer`` if it is set, and otherwise by the features' deviation from that baseline.
    """

    source: str
    name: str
    version: str
    inputs: tuple[ModelInput, ...]
    classifiers: Mapping[str, Classifier]
    weights: Mapping[str, float]
    explainer: LinearClassifier | None = None
    decision_threshold: float = DECISION_THRESHOLD
    risk_thresholds: RiskThresholds = RiskThresholds()

    def align(self, df: DataFrame) -> DataFrame:
        """Align ``df`` to the input schema, using defaults for features that are null, NaN, absent or of the wrong kind."""
        kinds = column_kinds(df)

        def input_expr(model_input: ModelInput) -> str:
            if kinds.get(model_input.feature) != model_input.kind:
                return "NULL"
            return (
                nan_to_null(quote_identifier(model_input.feature))
                if model_input.kind == NUMERIC
                else quote_identifier(model_input.feature)
            )

        return with_columns(
            df,
            {
                model_input.feature: model_input.or_default(input_expr(model_input))
                for model_input in self.inputs
            },
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``churn_probability`` and ``predicted_churn``. ``df`` must contain every model input."""
        column_weights = {
            f"_probability_{name}": weight for name, weight in self.weights.items()
        }
        for name, column in zip(self.weights, column_weights, strict=True):
            df = self.classifiers[name].with_probability(df, column)
        weighted_sum = " + ".join(
            f"{literal(weight)} * {column}" for column, weight in column_weights.items()
        )
        scored = with_columns(
            df, {"churn_probability": f"least({weighted_sum}, 1D)"}
        ).drop(*column_weights)
        prediction_expr = flag(
            f"churn_probability >= {literal(self.decision_threshold)}"
        )
        return with_columns(scored, {"predicted_churn": prediction_expr})

    def by_importance(self) -> list[ModelInput]:
        """Return the inputs by descending importance, with ties broken by name and NaN last."""

        def sort_key(model_input: ModelInput) -> tuple:
            return (
                (1, 0, model_input.feature)
                if math.isnan(model_input.importance)
                else (0, -model_input.importance, model_input.feature)
            )

        return sorted(self.inputs, key=sort_key)

    def save(self, release: Release) -> None:
        for name in self.weights:
            self.classifiers[name].save(release, name)
        if self.explainer:
            self.explainer.save(release, "explainer")
        release.write_json(
            "model",
            {
                "source": self.source,
                "name": self.name,
                "version": self.version,
                "inputs": [asdict(model_input) for model_input in self.inputs],
                "weights": self.weights,
                "explainer": self.explainer is not None,
                "decision_threshold": self.decision_threshold,
                "risk_thresholds": asdict(self.risk_thresholds),
            },
        )

    @classmethod
    def load(cls, release: Release) -> "ChurnModel":
        metadata = release.read_json("model")
        deserialized = {
            "inputs": tuple(ModelInput(**entry) for entry in metadata["inputs"]),
            "classifiers": {
                name: load_classifier(release, name) for name in metadata["weights"]
            },
            "explainer": (
                load_classifier(release, "explainer") if metadata["explainer"] else None
            ),
            "risk_thresholds": RiskThresholds(**metadata["risk_thresholds"]),
        }
        return cls(**metadata | deserialized)


def import_linear_models(model_features: DataFrame) -> dict[str, ChurnModel]:
    """Build a linear model per source from a table with one row per source and feature. Unknown sources are skipped."""
    supported_df = model_features.filter(is_in("model_source", MODEL_SOURCES))
    rows_by_key = {
        (row.model_source, row.feature): row
        for row in collect_at_most(supported_df, MAX_MODEL_FEATURES, "features")
    }
    rows_by_source = {
        source: [rows_by_key[key] for key in sorted(rows_by_key) if key[0] == source]
        for source in MODEL_SOURCES
    }
    return {
        source: _build_linear_model(source, features)
        for source, features in rows_by_source.items()
        if features
    }


def _build_linear_model(source: str, rows: Sequence[Row]) -> ChurnModel:
    inputs = tuple(
        _parse_model_input(row) for row in rows if row.kind in (NUMERIC, CATEGORICAL)
    )
    classifier = LinearClassifier(
        sum((row.coefficient for row in rows if row.kind == INTERCEPT), 0.0), inputs
    )
    # Subscriber scores are always explained against the baseline, regardless of model type.
    explainer = classifier if source == PRODUCT else None
    return ChurnModel(
        source,
        IMPORTED_NAME,
        IMPORTED_VERSION,
        inputs,
        {IMPORTED_NAME: classifier},
        {IMPORTED_NAME: 1.0},
        explainer,
    )


def _parse_model_input(row: Row) -> ModelInput:
    levels: dict[str, float] = {}
    for level in row.levels or ():
        if level is not None and level.category is not None:
            levels[level.category] = levels.get(level.category, 0.0) + (
                level.coefficient or 0.0
            )
    fields = {
        name: value for name, value in row.asDict().items() if name != "model_source"
    }
    return ModelInput(**fields | {"levels": levels})
