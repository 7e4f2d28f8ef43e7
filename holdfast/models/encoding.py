"""Encode features as numeric inputs for classifiers."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import DataFrame

from holdfast.functions.sql import array, literal, with_columns
from holdfast.models.inputs import CATEGORICAL, NUMERIC, FeatureSet, ModelInput
from holdfast.models.profile import category_counts, most_frequent_values
from holdfast.operators.joins import salted_join
from holdfast.operators.quantiles import describe
from holdfast.session import run_concurrently
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import collect_at_most, union

# Every category becomes a model parameter. Much higher cardinality means an id or free text was declared categorical.
MAX_CATEGORIES = 100_000
VECTOR_COLUMN = "_encoded"
_MAX_DENSE_SLOTS = 512


@dataclass(frozen=True)
class Encoder:
    """Imputation, scaling and one-hot encoding fitted on training data.

    Numeric features are imputed with the median, then standardized with the mean and population standard
    deviation of the imputed column. Categorical features are imputed with the mode and one-hot encoded;
    unseen categories encode as all zeros. MLlib's imputer and scaler are not used because they compute
    an approximate median and the sample standard deviation.
    """

    inputs: tuple[ModelInput, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: FeatureSet) -> "Encoder":
        inputs, counts = run_concurrently(
            df.sparkSession,
            lambda: _fit_numeric_inputs(df, features),
            lambda: collect_at_most(
                category_counts(df, features.categorical), MAX_CATEGORIES, "categories"
            ),
        )
        for feature in features.categorical:
            value_counts = dict(
                sorted(
                    (category, count)
                    for name, category, count in counts
                    if name == feature
                )
            )
            mode = max(value_counts, key=value_counts.get, default=None)
            inputs.append(
                ModelInput(
                    feature,
                    CATEGORICAL,
                    default_text=mode,
                    levels=dict.fromkeys(value_counts, 0.0),
                )
            )
        return cls(tuple(inputs))

    def of_kind(self, kind: str) -> list[ModelInput]:
        return [model_input for model_input in self.inputs if model_input.kind == kind]

    @property
    def slots(self) -> list[tuple[str, str | None]]:
        """The (feature, category) pair for each element of the feature vector."""
        numeric_slots = [
            (model_input.feature, None) for model_input in self.of_kind(NUMERIC)
        ]
        return numeric_slots + [
            (model_input.feature, level)
            for model_input in self.of_kind(CATEGORICAL)
            for level in model_input.levels
        ]

    @property
    def is_narrow(self) -> bool:
        """Whether the vector is small enough to store densely. False with high-cardinality features."""
        return len(self.slots) <= _MAX_DENSE_SLOTS

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add the encoded features as an MLlib vector in ``VECTOR_COLUMN``."""
        scaled_exprs = {
            f"_scaled_{index}": _scaled_feature_expr(model_input)
            for index, model_input in enumerate(self.of_kind(NUMERIC))
        }
        encoded = with_columns(df, scaled_exprs)
        input_cols = list(scaled_exprs)
        if vocabulary := [
            f"{feature}={category}"
            for feature, category in self.slots
            if category is not None
        ]:
            tokens = array(
                f"{literal(f'{model_input.feature}=')} || {model_input.value}"
                for model_input in self.of_kind(CATEGORICAL)
            )
            vectorizer = CountVectorizerModel.from_vocabulary(
                vocabulary, "_tokens", "_indicators", binary=True
            )
            encoded = vectorizer.transform(
                with_columns(encoded, {"_tokens": tokens})
            ).drop("_tokens")
            input_cols.append("_indicators")
        return (
            VectorAssembler(inputCols=input_cols, outputCol=VECTOR_COLUMN)
            .transform(encoded)
            .drop(*input_cols)
        )


def encode_long_format(
    train_df: DataFrame, df: DataFrame, features: FeatureSet
) -> DataFrame:
    """Fit an encoding on ``train_df`` and apply it to ``df``, returning one row per input row and feature.

    A categorical value is 1 if the category was seen in training and 0 otherwise. Categories are looked
    up with a join, so cardinality is not limited. Both DataFrames are scanned twice.
    """
    numeric_inputs, modes, categories = run_concurrently(
        df.sparkSession,
        lambda: _fit_numeric_inputs(train_df, features),
        lambda: most_frequent_values(train_df, features.categorical),
        lambda: materialize(category_counts(train_df, features.categorical)),
    )

    def unpivot(
        names: Sequence[str], value_exprs: Iterable[str], value_col: str
    ) -> DataFrame:
        packed = df.selectExpr(features.key, f"{array(value_exprs)} AS packed")
        return packed.selectExpr(
            features.key, f"posexplode_outer(packed) AS (position, {value_col})"
        ).selectExpr(
            features.key,
            f"{array(map(literal, names))}[position] AS feature",
            value_col,
        )

    imputed_exprs = (
        ModelInput(name, CATEGORICAL, default_text=modes.get(name)).value
        for name in features.categorical
    )
    categorical_df = unpivot(features.categorical, imputed_exprs, "category")
    indicators = salted_join(
        categorical_df, categories, ["feature", "category"], features.key
    ).selectExpr(
        features.key, "feature", "category", "if(count IS NULL, 0D, 1D) AS value"
    )
    return union(
        [
            indicators,
            unpivot(
                features.numeric, map(_scaled_feature_expr, numeric_inputs), "value"
            ),
        ]
    )


def _fit_numeric_inputs(df: DataFrame, features: FeatureSet) -> list[ModelInput]:
    return [
        ModelInput(
            feature,
            NUMERIC,
            *distribution.filled_moments(),
            default_number=distribution.median,
        )
        for feature, distribution in describe(df, features.numeric, (0.5,)).items()
    ]


def _scaled_feature_expr(model_input: ModelInput) -> str:
    """Return SQL for the standardized feature, or zero if it was always missing in training and so has no signal."""
    return "0D" if model_input.default_number is None else model_input.standardized
