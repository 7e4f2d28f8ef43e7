"""Nightly and on-demand scoring with the registered models, and backfilling of late-arriving outcomes."""

from pyspark.sql import DataFrame

from holdfast.functions.sql import literal, aliased_columns, with_columns
from holdfast.models.registry import ModelRegistry
from holdfast.reports.logs import fill_missing_labels
from holdfast.scoring.log import ScoringLog
from holdfast.scoring.requests import IS_ACCEPTED, REJECTION_REASON, RequestScorer
from holdfast.scoring.scorer import FEATURES_BY_SOURCE, score
from holdfast.settings import PRODUCT, TELECOM
from holdfast.sources.datasets import (
    CUSTOMER_FEATURES,
    TELECOM_HOLDOUT,
    TELECOM_LOOKUP,
    Dataset,
)
from holdfast.sources.exports import read_requests
from holdfast.sources.reports import round_float_columns
from holdfast.sources.tables import union
from holdfast.sources.warehouse import NotPublishedError, Warehouse
from holdfast.telecom.preparation import deduplicate_subscribers

_LOOKUP_DATASETS = {PRODUCT: CUSTOMER_FEATURES, TELECOM: TELECOM_LOOKUP}
_MAX_RESPONSE_FEATURES = 10


def score_customers(warehouse: Warehouse, batch_id: str) -> DataFrame:
    """Score every customer in the latest feature table and log the predictions, explanations and recommended actions.

    Rerunning a batch overwrites it, so a batch never contains duplicate customers.
    """
    features = Dataset(warehouse, CUSTOMER_FEATURES).read()
    model = ModelRegistry(warehouse).load(PRODUCT)
    decisions = score(features, model, batch_id)
    logged_decisions = (
        ScoringLog(warehouse)
        .write_batch(decisions, PRODUCT, batch_id)
        .select(*decisions.columns)
    )
    with warehouse.publish("reports", "predictions", PRODUCT) as release:
        csv_export = with_columns(
            logged_decisions, {"explanation_json": "to_json(risk_factors)"}
        ).drop("risk_factors")
        # Explanation and action text is highly repetitive across rows, so it compresses well.
        release.write_csv(
            "predictions", round_float_columns(csv_export), compression="gzip"
        )
    return logged_decisions


def score_subscribers(warehouse: Warehouse, batch_id: str) -> DataFrame:
    """Score every subscriber in the latest holdout and log the predictions, explanations and proposed actions.

    Subscribers are deduplicated, keeping the first row. Rerunning a batch overwrites it. Returns the
    decisions as stored in the prediction and action logs.
    """
    holdout = Dataset(warehouse, TELECOM_HOLDOUT).read()
    model = ModelRegistry(warehouse).load(TELECOM)
    scoring_log = ScoringLog(warehouse)
    scoring_log.write_batch(
        score(deduplicate_subscribers(holdout), model, batch_id), TELECOM, batch_id
    )
    return scoring_log.decisions(batch_id).filter(f"model_source = {literal(TELECOM)}")


def load_scorer(warehouse: Warehouse) -> RequestScorer:
    """Build a request scorer from the registered models and the latest features for each source."""
    registry = ModelRegistry(warehouse)
    models = {source: registry.load(source) for source in registry.available()}
    features = {
        source: Dataset(warehouse, _LOOKUP_DATASETS[source]).read() for source in models
    }
    return RequestScorer(models, features, registry.active())


def score_requests(
    warehouse: Warehouse, folder: str, scorer: RequestScorer
) -> DataFrame:
    """Score the JSON Lines requests in a folder, one response each, and log accepted requests that set ``persist``.

    Responses to rejected requests include the reason. Global feature importance is the same for all requests
    to a model, so it is published once alongside the responses.
    """
    scored_requests = scorer.answer(read_requests(warehouse.spark, folder))
    feature_importance = {
        source: {
            entry.feature: entry.importance
            for entry in model.by_importance()[:_MAX_RESPONSE_FEATURES]
        }
        for source, model in scorer.models.items()
    }
    with warehouse.publish("responses") as release:
        responses = release.write(
            "responses",
            scored_requests.select("*", *aliased_columns(reason=REJECTION_REASON)),
        )
        release.write_json("feature_importance", feature_importance)
    ScoringLog(warehouse).add_requests(responses.filter(f"persist AND {IS_ACCEPTED}"))
    return responses


def backfill_outcomes(
    warehouse: Warehouse, predictions: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Publish a copy of an external prediction log with missing labels backfilled from ``outcomes``."""
    with warehouse.publish("labelled_predictions") as release:
        return release.write("predictions", fill_missing_labels(predictions, outcomes))


def backfill_logged_outcomes(warehouse: Warehouse) -> DataFrame:
    """Merge labels from each source's latest features into the warehouse's prediction log and return the log."""
    outcomes = [
        Dataset(warehouse, _LOOKUP_DATASETS[source])
        .read()
        .select(
            "customer_id",
            *aliased_columns(
                model_source=literal(source), outcome=FEATURES_BY_SOURCE[source].label
            ),
        )
        for source in ModelRegistry(warehouse).available()
    ]
    if not outcomes:
        raise NotPublishedError(
            f"No model has scored anything in {warehouse.root} yet."
        )
    scoring_log = ScoringLog(warehouse)
    scoring_log.merge_outcomes(union(outcomes))
    return scoring_log.predictions()
