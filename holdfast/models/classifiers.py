"""Fitted classifiers. Each carries its own preprocessing, so it scores plain feature rows."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame

from holdfast.functions.sql import literal, lookup, with_columns
from holdfast.models.encoding import VECTOR_COLUMN, Encoder
from holdfast.models.inputs import NUMERIC, ModelInput
from holdfast.sources.warehouse import Release

_PROBABILITY_COLUMN = "_class_probabilities"
_TREE_MODELS = {
    "forest": RandomForestClassificationModel,
    "boosted": GBTClassificationModel,
}

TreeEnsembleModel = RandomForestClassificationModel | GBTClassificationModel


@dataclass(frozen=True)
class LinearClassifier:
    """A logistic model. Scoring is a plain SQL expression with the weights as literals."""

    intercept: float
    inputs: tuple[ModelInput, ...]

    @classmethod
    def from_slots(
        cls, encoder: Encoder, coefficients: Sequence[float], intercept: float
    ) -> "LinearClassifier":
        """The model with one coefficient for each element of the encoder's vector."""
        weight = dict(zip(encoder.slots, map(float, coefficients), strict=True))
        inputs = tuple(
            replace(
                entry,
                coefficient=weight.get((entry.feature, None), 0.0),
                levels={level: weight[entry.feature, level] for level in entry.levels},
            )
            for entry in encoder.inputs
        )
        return cls(float(intercept), inputs)

    @staticmethod
    def contribution(entry: ModelInput) -> str:
        """SQL for what one feature adds to the logit. A category without a weight adds nothing."""
        if entry.kind == NUMERIC:
            return f"({literal(entry.coefficient)} * {entry.standardized})"
        return f"coalesce({lookup(entry.value, entry.levels)}, 0D)"

    @property
    def logit(self) -> str:
        return _balanced_sum(
            [literal(self.intercept), *map(self.contribution, self.inputs)]
        )

    def with_probability(self, rows: DataFrame, column: str) -> DataFrame:
        return with_columns(rows, {column: f"1 / (1 + exp(-{self.logit}))"})

    def importance(self) -> dict[str, float]:
        """The absolute weights of each feature, added up over its categories."""
        return {
            entry.feature: abs(entry.coefficient) + sum(map(abs, entry.levels.values()))
            for entry in self.inputs
        }

    def save(self, release: Release, name: str) -> None:
        release.write_json(name, {"type": "linear", **asdict(self)})


@dataclass(frozen=True)
class TreeClassifier:
    """An MLlib forest or boosted ensemble behind its encoder."""

    encoder: Encoder
    trees: TreeEnsembleModel

    @classmethod
    def of(cls, encoder: Encoder, trees: TreeEnsembleModel) -> "TreeClassifier":
        """The trees are set to work out probabilities and nothing else."""
        return cls(
            encoder,
            trees.setProbabilityCol(_PROBABILITY_COLUMN)
            .setPredictionCol("")
            .setRawPredictionCol(""),
        )

    def with_probability(self, rows: DataFrame, column: str) -> DataFrame:
        encoded = self.encoder.with_vector(rows)
        if self.encoder.is_narrow:
            # Each of the thousands of splits on a row's way reads one element, which a sparse vector has to search for.
            encoded = encoded.withColumn(
                VECTOR_COLUMN, array_to_vector(vector_to_array(VECTOR_COLUMN))
            )
        scored = self.trees.transform(encoded).drop(VECTOR_COLUMN)
        return scored.withColumn(column, vector_to_array(_PROBABILITY_COLUMN)[1]).drop(
            _PROBABILITY_COLUMN
        )

    def importance(self) -> dict[str, float]:
        """Each feature's share of the decrease in impurity, added up over its categories."""
        shares = {entry.feature: 0.0 for entry in self.encoder.inputs}
        for (feature, _), share in zip(
            self.encoder.slots, self.trees.featureImportances.toArray(), strict=True
        ):
            shares[feature] += float(share)
        return shares

    def save(self, release: Release, name: str) -> None:
        kind = next(
            kind
            for kind, model in _TREE_MODELS.items()
            if isinstance(self.trees, model)
        )
        self.trees.save(f"{release.path}/{name}")
        release.write_json(name, {"type": kind, **asdict(self.encoder)})


Classifier = LinearClassifier | TreeClassifier


def load_classifier(release: Release, name: str) -> Classifier:
    saved = release.read_json(name)
    inputs = tuple(ModelInput(**entry) for entry in saved["inputs"])
    if saved["type"] == "linear":
        return LinearClassifier(saved["intercept"], inputs)
    return TreeClassifier.of(
        Encoder(inputs), _TREE_MODELS[saved["type"]].load(f"{release.path}/{name}")
    )


def _balanced_sum(terms: Sequence[str]) -> str:
    """A sum nested as a balanced tree. A chain of a hundred additions is deep, and slow to analyse."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({_balanced_sum(terms[:middle])} + {_balanced_sum(terms[middle:])})"
