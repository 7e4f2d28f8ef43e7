"""Compute predictions, explanations and actions for feature rows in a single pass without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from holdfast.functions.sql import literal, with_columns
from holdfast.models.churn_model import ChurnModel
from holdfast.product.features import PRODUCT_FEATURES
from holdfast.scoring.actions import with_product_action, with_telecom_action
from holdfast.scoring.explanations import format_risk_factors, with_model_factors
from holdfast.settings import PRODUCT, TELECOM
from holdfast.telecom.preparation import TELECOM_FEATURES

FEATURES_BY_SOURCE = {PRODUCT: PRODUCT_FEATURES, TELECOM: TELECOM_FEATURES}

DECISION_SCHEMA = """
    customer_id string, batch_id string, model_source string, model_name string, model_version string,
    churn_probability double, predicted_churn int, decision_threshold double, actual_churn int, risk_segment string,
    recommended_action string, channel string, payload_key string, payload_value string, payload_json string,
    rationale string, experiment_group string, status string,
    risk_factors array<struct<feature: string, impact: double, message: string>>"""


def score(
    df: DataFrame, model: ChurnModel, batch_id: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one decision per feature row, with the same schema for every source, plus the columns in ``keep``.

    Missing inputs are imputed with the model's defaults first, so explanations and action rules use the same
    values as the model. ``actual_churn`` comes from the label column if present and is null otherwise.
    """
    explained_df = with_model_factors(model.predict(model.align(df)), model)
    explained_df = with_columns(
        explained_df, {"risk_factors": format_risk_factors("risk_factors")}
    )
    if model.source == PRODUCT:
        decisions = with_product_action(explained_df, model.risk_thresholds, batch_id)
    else:
        decisions = with_telecom_action(explained_df, model.risk_thresholds)
    label_column = FEATURES_BY_SOURCE[model.source].label
    metadata_columns = {
        "batch_id": literal(batch_id),
        "model_source": literal(model.source),
        "model_name": literal(model.name),
        "model_version": literal(model.version),
        "decision_threshold": literal(model.decision_threshold),
        "actual_churn": f"try_cast({label_column if label_column in df.columns else 'NULL'} AS int)",
    }
    return with_columns(decisions, metadata_columns).selectExpr(
        *keep, *StructType.fromDDL(DECISION_SCHEMA).names
    )
