"""Report queries over a Parquet directory containing the prediction log, action log and raw tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from holdfast.product.cleaning import TICKETS, ExportSpec
from holdfast.product.features import with_segment
from holdfast.product.queries import load_customer_accounts, load_behaviour_features
from holdfast.reports import cards, logs, portfolio
from holdfast.reports.logs import LatestPredictions
from holdfast.scoring.explanations import get_rule_features
from holdfast.scoring.queries import load_rule_features
from holdfast.session import run_concurrently
from holdfast.settings import PRODUCT, TELECOM
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import read_table
from holdfast.telecom.preparation import HOLDOUT, TRAIN
from holdfast.telecom.queries import (
    fit_preparation,
    read_holdout_with_ratios,
    build_subscriber_lookup,
    read_typed_split,
)


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_logs")


def _read_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retention_actions")


def load_latest_predictions(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> LatestPredictions:
    return LatestPredictions.of(_read_predictions(spark, data_dir), source)


def latest_prediction_report(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Return each source's latest predictions with their actions, one row per customer."""
    return load_latest_predictions(spark, data_dir, source).with_actions(
        _read_actions(spark, data_dir)
    )


def high_risk_action_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the retention team's work queue: all currently high-risk customers, ranked by descending risk."""
    return logs.build_action_queue(latest_prediction_report(spark, data_dir))


def prediction_action_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the prediction and action logs per batch, counting matches, unmatched rows and duplicate customers."""
    return logs.reconcile(
        _read_predictions(spark, data_dir), _read_actions(spark, data_dir)
    )


def risk_segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of predictions across risk segments for each batch."""
    return logs.compute_segment_distribution(_read_predictions(spark, data_dir))


def risk_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of churn probabilities per batch, with 30 equal-width bins."""
    return logs.build_probability_histogram(_read_predictions(spark, data_dir))


def action_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently recommended actions per batch."""
    return logs.get_top_actions(_read_predictions(spark, data_dir))


def ab_test_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed churn with predicted risk for the control and treatment groups of each batch."""
    return logs.summarise_experiment_outcomes(
        _read_predictions(spark, data_dir), _read_actions(spark, data_dir)
    )


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, observed churn, high-risk customer count and mean predicted risk of both portfolios."""
    train, holdout = (
        read_typed_split(spark, data_dir, split) for split in (TRAIN, HOLDOUT)
    )
    latest_predictions = load_latest_predictions(spark, data_dir).rows
    return portfolio.compute_portfolio_kpis(
        load_customer_accounts(spark, data_dir), train, holdout, latest_predictions
    )


def _load_segmented_customers(
    spark: SparkSession, data_dir: str, measured: Collection[ExportSpec]
) -> DataFrame:
    """Load the customer explorer's features, materialize them for reuse and add the customer segment."""
    behaviour_features = load_behaviour_features(spark, data_dir, measured)
    explorer_features = behaviour_features.select(
        "customer_id", "plan", "frequency_per_week", *get_rule_features(PRODUCT)
    )
    return with_segment(materialize(explorer_features))


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer's main features and latest prediction, ranked by risk."""
    customers, report = run_concurrently(
        spark,
        lambda: _load_segmented_customers(spark, data_dir, measured=()),
        lambda: materialize(latest_prediction_report(spark, data_dir, PRODUCT)),
    )
    return portfolio.rank_by_risk(customers, report, PRODUCT)


def subscriber_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every subscriber's main features and latest prediction, ranked by risk."""
    subscribers, report = run_concurrently(
        spark,
        lambda: build_subscriber_lookup(spark, data_dir),
        lambda: materialize(latest_prediction_report(spark, data_dir, TELECOM)),
    )
    return portfolio.rank_by_risk(subscribers, report, TELECOM)


def merged_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's saved model explanation, falling back to the portfolio rules if missing or malformed."""
    customers, latest_predictions = run_concurrently(
        spark,
        lambda: load_rule_features(spark, data_dir),
        lambda: load_latest_predictions(spark, data_dir, PRODUCT),
    )
    return portfolio.explain_customers(customers, latest_predictions.rows)


def customer_explorer_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a summary card for every customer and subscriber, with a snapshot, action and risk drivers."""
    customers, subscribers, latest_predictions = run_concurrently(
        spark,
        lambda: _load_segmented_customers(spark, data_dir, [TICKETS]),
        lambda: build_subscriber_lookup(spark, data_dir),
        lambda: load_latest_predictions(spark, data_dir).materialized(),
    )
    report = materialize(
        latest_predictions.with_actions(_read_actions(spark, data_dir))
    )
    return cards.build_customer_cards(customers, latest_predictions.rows, report).union(
        cards.build_subscriber_cards(
            subscribers, read_holdout_with_ratios(spark, data_dir), report
        )
    )


def telecom_risk_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean predicted risk of the holdout subscribers by credit rating and tenure band."""
    preprocessor, latest_predictions = run_concurrently(
        spark,
        lambda: fit_preparation(spark, data_dir),
        lambda: load_latest_predictions(spark, data_dir, TELECOM),
    )
    return portfolio.risk_by_credit_and_tenure(
        preprocessor.apply(read_typed_split(spark, data_dir, HOLDOUT)),
        latest_predictions.rows,
    )


def telecom_friction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 4,000 holdout subscribers for plotting margin against call problem rate."""
    latest_predictions = load_latest_predictions(spark, data_dir, TELECOM).rows
    return portfolio.sample_call_friction(
        read_holdout_with_ratios(spark, data_dir), latest_predictions
    )
