"""Nightly pipeline for a warehouse: score both sources, backfill outcomes, run monitoring and refresh the dashboard."""

from pyspark.sql import DataFrame

from holdfast.functions.sql import literal, aliased_columns
from holdfast.monitoring import performance
from holdfast.monitoring.performance import BATCH_KEY_COLUMNS
from holdfast.plans.dashboard import DashboardInputs, refresh_dashboard
from holdfast.plans.monitoring import monitor_customers, monitor_subscribers
from holdfast.plans.scoring import (
    backfill_logged_outcomes,
    score_customers,
    score_subscribers,
)
from holdfast.plans.stages import run_stages
from holdfast.scoring.log import ScoringLog
from holdfast.session import run_concurrently
from holdfast.settings import REQUEST_BATCH, TELECOM
from holdfast.sources.warehouse import Warehouse


def run_nightly_pipeline(
    warehouse: Warehouse, customer_batch_id: str, subscriber_batch_id: str
) -> DataFrame:
    """Run the nightly stages on the latest datasets and registered models, and return the ``summarise_batches`` result.

    Monitoring and the dashboard read the logs after both new batches and all known outcomes have been written.
    Rerunning with the same batch ids skips completed stages and creates no duplicate records.
    """
    stages = {
        "customer_scoring": lambda: score_customers(warehouse, customer_batch_id),
        "subscriber_scoring": lambda: score_subscribers(warehouse, subscriber_batch_id),
        "outcomes": lambda: backfill_logged_outcomes(warehouse),
        "monitoring": lambda: run_concurrently(
            warehouse.spark,
            lambda: monitor_customers(warehouse, customer_batch_id),
            lambda: monitor_subscribers(warehouse, subscriber_batch_id),
        ),
        "dashboard": lambda: refresh_dashboard(
            warehouse, DashboardInputs.stored_in(warehouse)
        ),
    }
    run_stages(warehouse, f"night-{customer_batch_id}-{subscriber_batch_id}", stages)
    return summarise_batches(warehouse)


def summarise_batches(warehouse: Warehouse) -> DataFrame:
    """Summarise size, performance and A/B test results per logged batch, adding dashboard KPIs for current batches."""
    predictions = ScoringLog(warehouse).predictions()
    dashboard = warehouse.current("dashboard")
    scheduled_batch_expr = f"if(batch_id = {literal(REQUEST_BATCH)}, NULL, batch_id)"
    batches = predictions.groupBy(*BATCH_KEY_COLUMNS).agg(
        *aliased_columns(predictions="count(*)")
    )
    batches = batches.selectExpr(
        "*",
        f"batch_id <=> max({scheduled_batch_expr}) OVER (PARTITION BY model_source) AS is_current",
    )
    churn_by_group = {
        f"{group}_churn": f"max(observed_churn) FILTER (WHERE experiment_group = {literal(group)})"
        for group in ("control", "treatment")
    }
    experiments = (
        dashboard.read("ab_test_monitor")
        .groupBy(*BATCH_KEY_COLUMNS)
        .agg(*aliased_columns(**churn_by_group))
    )
    queue_lengths = (
        dashboard.read("high_risk_action_queue")
        .groupBy("model_source")
        .agg(*aliased_columns(queued="count(*)"))
    )
    band_totals = dashboard.read("telecom_risk_heatmap").filter("is_total")
    heatmap_total = band_totals.agg(
        *aliased_columns(
            model_source=literal(TELECOM), heatmap_scored="coalesce(sum(scored), 0)"
        )
    )

    summary = batches.join(
        performance.quality(predictions, BATCH_KEY_COLUMNS), list(BATCH_KEY_COLUMNS)
    ).join(experiments, list(BATCH_KEY_COLUMNS), "left")
    for source_kpis in (dashboard.read("portfolio_kpis"), queue_lengths, heatmap_total):
        summary = summary.join(source_kpis, "model_source", "left")
    current_batch_kpis = {
        "scored_customers": "scored_customers",
        "avg_predicted_risk": "avg_predicted_risk",
        "queue_length": "coalesce(queued, 0)",
        "heatmap_scored": "heatmap_scored",
    }
    return summary.select(
        *BATCH_KEY_COLUMNS,
        "predictions",
        "samples_with_ground_truth",
        "roc_auc",
        "average_precision",
        "f1",
        "brier_score",
        *churn_by_group,
        "is_current",
        *aliased_columns(
            **{
                name: f"if(is_current, {expr}, NULL)"
                for name, expr in current_batch_kpis.items()
            }
        ),
    )
