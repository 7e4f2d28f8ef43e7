"""Predefined scoring queries over a directory of Parquet tables, using the linear models in its model_features table."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.sql import aliased_columns
from holdfast.models.churn_model import ChurnModel
from holdfast.models.queries import load_stored_model
from holdfast.models.registry import import_models_from_runs, most_recently_trained
from holdfast.product.cleaning import TICKETS
from holdfast.product.queries import (
    load_behaviour_features,
    load_customer_features,
    load_customer_ids,
)
from holdfast.scoring import explanations, requests
from holdfast.scoring.scorer import score
from holdfast.scoring.sentences import PROTECTIVE, RISK, format_factor_messages
from holdfast.session import run_concurrently
from holdfast.settings import DEFAULT_BATCH, PRODUCT, TELECOM
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import read_repartitioned, read_table, union
from holdfast.sources.warehouse import Warehouse
from holdfast.telecom.queries import read_holdout_with_ratios, build_subscriber_lookup

_BASELINE_FACTOR_COLUMNS = ("feature", "impact", "is_fallback", "message")


def _build_rule_report(df: DataFrame, source: str, *key: str) -> DataFrame:
    factor_columns = aliased_columns(
        risk_features="risk_factors.feature",
        protective_features="protective_factors.feature",
        risk_messages=format_factor_messages("risk_factors", RISK),
        protective_messages=format_factor_messages("protective_factors", PROTECTIVE),
    )
    return explanations.with_rule_factors(df, source).select(*key, *factor_columns)


def _load_serving_models(
    spark: SparkSession, data_dir: str
) -> tuple[dict[str, ChurnModel], str | None]:
    """Return the available models keyed by source, and the active source."""
    features_df, runs_df = (
        read_table(spark, data_dir, name) for name in ("model_features", "model_runs")
    )
    models, registry_entries = import_models_from_runs(features_df, runs_df)
    return models, most_recently_trained(registry_entries)


def _load_requests_and_models(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, dict[str, ChurnModel]]:
    models, active_source = _load_serving_models(spark, data_dir)
    return (
        requests.parse_requests(
            read_table(spark, data_dir, "scoring_requests"), active_source, models
        ),
        models,
    )


def load_rule_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the features used by the portfolio rules, materialized for reuse."""
    behaviour_df = load_behaviour_features(spark, data_dir, [TICKETS])
    return materialize(
        behaviour_df.select("customer_id", *explanations.get_rule_features(PRODUCT))
    )


def build_request_scorer(spark: SparkSession, data_dir: str) -> requests.RequestScorer:
    """Build a scorer from the models, customer features and subscriber features in ``data_dir``."""
    (models, active_source), customers_df, subscribers_df = run_concurrently(
        spark,
        lambda: _load_serving_models(spark, data_dir),
        lambda: load_customer_features(spark, data_dir),
        lambda: build_subscriber_lookup(spark, data_dir),
    )
    return requests.RequestScorer(
        models, {PRODUCT: customers_df, TELECOM: subscribers_df}, active_source
    )


def stored_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's logit, churn probability and churn prediction from the stored linear model."""
    model = load_stored_model(spark, data_dir, PRODUCT)
    scored_df = model.predict(model.align(load_customer_features(spark, data_dir)))
    return scored_df.select(
        "customer_id",
        *aliased_columns(logit=model.explainer.logit),
        "churn_probability",
        "predicted_churn",
    )


def retention_action_rules(
    spark: SparkSession, data_dir: str, batch_id: str = DEFAULT_BATCH
) -> DataFrame:
    """Return each customer's risk segment and retention action, holding out a deterministic control group."""
    decisions_df = score(
        load_customer_features(spark, data_dir),
        load_stored_model(spark, data_dir, PRODUCT),
        batch_id,
    )
    return decisions_df.selectExpr(
        "customer_id",
        "risk_segment",
        "recommended_action AS action_type",
        "channel",
        "payload_key",
        "payload_value",
        "experiment_group",
        "status",
    )


def linear_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top three risk factors and top three protective factors from the linear model."""
    model = load_stored_model(spark, data_dir, PRODUCT)
    explained_df = explanations.with_linear_factors(
        model.align(load_customer_features(spark, data_dir)), model.explainer
    )
    return explanations.explode_factors(explained_df, ["customer_id"]).drop(
        "is_fallback"
    )


def zscore_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's key features that deviate strongly from the stored training baseline."""
    model = load_stored_model(spark, data_dir, PRODUCT)
    explained_df = explanations.with_baseline_factors(
        load_behaviour_features(spark, data_dir, measured=()), model
    )
    return explanations.explode_factors(explained_df, ["customer_id"])


def telecom_zscore_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout subscriber's key features that deviate strongly from the stored training baseline."""
    model = load_stored_model(spark, data_dir, TELECOM)
    explained_df = explanations.with_baseline_factors(
        read_holdout_with_ratios(spark, data_dir), model
    )
    factors_df = explanations.explode_factors(explained_df, ["row_id", "customer_id"])
    return factors_df.select(
        "row_id", "kind", "factor_rank", "customer_id", *_BASELINE_FACTOR_COLUMNS
    )


def rule_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rule-based explanations for each customer, using quartiles computed over all customers."""
    return _build_rule_report(
        load_rule_features(spark, data_dir), PRODUCT, "customer_id"
    )


def telecom_rule_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rule-based explanations for each holdout subscriber, using quartiles computed over the holdout set."""
    return _build_rule_report(
        read_holdout_with_ratios(spark, data_dir), TELECOM, "row_id", "customer_id"
    )


def parse_saved_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the explanations in the prediction log into one row per factor. Malformed text produces no rows."""
    log_df = explanations.with_saved_factors(
        read_repartitioned(spark, data_dir, "prediction_logs")
    )
    # A plain posexplode would make Spark filter on the array size first, parsing each explanation twice.
    factors_df = log_df.selectExpr(
        "id",
        "customer_id",
        "batch_id",
        "posexplode_outer(saved_factors) AS (place, factor)",
    )
    non_null_df = factors_df.filter("place IS NOT NULL")
    return non_null_df.selectExpr(
        "id", "place + 1 AS factor_rank", "customer_id", "batch_id", "factor.*"
    )


def validate_scoring_requests(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each request's source, customer and outcome, and persist rejected requests with the rejection reason."""
    telecom_dfs = (
        read_table(spark, data_dir, name).select("customer_id")
        for name in ("telecom_train", "telecom_holdout")
    )
    ids_by_source = {
        PRODUCT: load_customer_ids(spark, data_dir),
        TELECOM: union(telecom_dfs).distinct(),
    }
    validated_df = materialize(
        requests.validate_customer_ids(
            _load_requests_and_models(spark, data_dir)[0], ids_by_source
        )
    )
    with (warehouse or Warehouse.fresh(spark)).publish("refused_requests") as release:
        rejected_df = validated_df.filter(f"NOT ({requests.IS_ACCEPTED})")
        release.write(
            "requests",
            rejected_df.select("*", *aliased_columns(reason=requests.REJECTION_REASON)),
        )
    return validated_df.select(
        "request_id", "model_source", "customer_id", "outcome", "persist"
    )


def align_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align inline request features to their model's input schema, filling missing values with the model's defaults."""
    return requests.align_model_inputs(*_load_requests_and_models(spark, data_dir))
