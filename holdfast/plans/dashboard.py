"""Tables backing the dashboard: overview, customer explorer, insights and action centre."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdfast.product import exploration
from holdfast.reports import logs, portfolio
from holdfast.reports.logs import LatestPredictions
from holdfast.scoring.log import ScoringLog
from holdfast.session import map_concurrently
from holdfast.settings import PRODUCT, utc_now
from holdfast.sources.datasets import (
    CUSTOMER_FEATURES,
    TELECOM_HOLDOUT,
    TELECOM_TRAIN,
    Dataset,
)
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import create_small_dataframe
from holdfast.sources.warehouse import Warehouse

# The subscriber columns used by the dashboard.
_SUBSCRIBER_SCHEMA = "row_id bigint, customer_id string, churn int, credit_rating_grouped string, service_tenure_band string"


@dataclass(frozen=True)
class DashboardInputs:
    """Snapshot of the dashboard's inputs. Each DataFrame's file listing is fixed when it is created."""

    features: DataFrame
    train: DataFrame
    holdout: DataFrame
    predictions: DataFrame
    actions: DataFrame

    @classmethod
    def stored_in(cls, warehouse: Warehouse) -> "DashboardInputs":
        """Load the latest datasets and logs from a warehouse. Missing subscriber datasets yield empty views."""

        def read_subscribers(name: str) -> DataFrame:
            dataset = Dataset(warehouse, name)
            return (
                dataset.read()
                if dataset.versions()
                else create_small_dataframe(warehouse.spark, [], _SUBSCRIBER_SCHEMA)
            )

        features = Dataset(warehouse, CUSTOMER_FEATURES).read()
        log = ScoringLog(warehouse)
        return cls(
            features,
            read_subscribers(TELECOM_TRAIN),
            read_subscribers(TELECOM_HOLDOUT),
            log.predictions(),
            log.actions(),
        )


def refresh_dashboard(warehouse: Warehouse, inputs: DashboardInputs) -> DataFrame:
    """Atomically replace all views and return the row count of each."""
    builders = _get_view_builders(inputs)
    with warehouse.publish("dashboard") as release:
        counts = map_concurrently(
            warehouse.spark,
            lambda name: release.write(name, builders[name]()).count(),
            builders,
        )
        row_counts = dict(zip(builders, counts, strict=True))
        release.write_json(
            "refresh", {"refreshed_at": utc_now(), "row_counts": row_counts}
        )
    return create_small_dataframe(
        warehouse.spark, row_counts.items(), "view_name string, row_count bigint"
    )


def _get_view_builders(inputs: DashboardInputs) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each view. The latest predictions are shared by several views and materialized once."""
    features = inputs.features
    predictions = inputs.predictions
    latest = LatestPredictions.of(predictions).materialized()
    report = materialize(latest.with_actions(inputs.actions))
    return {
        "customer_360": lambda: portfolio.rank_by_risk(features, report, PRODUCT),
        "merged_explanations": lambda: portfolio.explain_customers(
            features, latest.rows
        ),
        "high_risk_action_queue": lambda: logs.build_action_queue(report),
        "ab_test_monitor": lambda: logs.summarise_experiment_outcomes(
            predictions, inputs.actions
        ),
        "telecom_risk_heatmap": lambda: portfolio.risk_by_credit_and_tenure(
            inputs.holdout, latest.rows
        ),
        "portfolio_kpis": lambda: portfolio.compute_portfolio_kpis(
            features, inputs.train, inputs.holdout, latest.rows
        ),
        "cohort_plan_churn": lambda: exploration.churn_by_cohort_and_plan(features),
        "cohort_trend": lambda: exploration.profile_cohorts(features),
        "segment_profile": lambda: exploration.profile_segments(features),
        "risk_segment_distribution": lambda: logs.compute_segment_distribution(
            predictions
        ),
        "risk_histogram": lambda: logs.build_probability_histogram(predictions),
        "action_mix": lambda: logs.get_top_actions(predictions),
    }
