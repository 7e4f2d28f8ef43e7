"""Daily monitoring of model performance and feature drift against the training baseline."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdfast.functions.sql import literal, with_columns
from holdfast.models.churn_model import ChurnModel
from holdfast.models.registry import ModelRegistry
from holdfast.monitoring import performance
from holdfast.monitoring.drift import drift_from_training
from holdfast.operators.metrics import TOP_DECILE_METRICS, top_decile
from holdfast.plans.subscribers import validation_predictions
from holdfast.reports.logs import LatestPredictions
from holdfast.scoring.log import ScoringLog
from holdfast.scoring.scorer import FEATURES_BY_SOURCE
from holdfast.session import run_concurrently
from holdfast.settings import PRODUCT, TELECOM, utc_now
from holdfast.sources.datasets import CUSTOMER_FEATURES, TELECOM_HOLDOUT, Dataset
from holdfast.sources.reports import round_floats
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import create_small_dataframe
from holdfast.sources.warehouse import Warehouse

TOP_DRIFTED_FEATURES = 10

_METRICS = (*performance.QUALITY_METRICS, *TOP_DECILE_METRICS)
_EMPTY_METRICS = {
    "samples_with_ground_truth": 0,
    "metrics_available": False,
    **dict.fromkeys(_METRICS),
}
_DRIFT_SCHEMA = "drift_flag_count bigint, top_drifted_features array<string>"
_QUALITY_SCHEMA = (
    "samples_with_ground_truth bigint, metrics_available boolean, "
    + ", ".join(f"{metric} double" for metric in _METRICS)
)


def monitor_customers(
    warehouse: Warehouse, batch_id: str, log: DataFrame | None = None
) -> DataFrame:
    """Report drift in the latest customer features and performance on the latest scored batch.

    ``log`` defaults to the warehouse's prediction log.
    """
    model = ModelRegistry(warehouse).load(PRODUCT)
    features = Dataset(warehouse, CUSTOMER_FEATURES).read()
    if log is None:
        scoring_log = ScoringLog(warehouse)
        log = scoring_log.predictions(scoring_log.latest_batch(PRODUCT))
    latest_predictions = LatestPredictions.of(log, PRODUCT).rows
    predictions = materialize(
        latest_predictions.select(
            "model_source", "batch_id", "id", "churn_probability", "actual_churn"
        )
    )
    findings, population_stats, scored_batch = run_concurrently(
        warehouse.spark,
        lambda: _Findings.of(model, features, predictions),
        features.selectExpr(
            "count(*) AS population_size", "avg(target_churn) AS churn_rate"
        ).first,
        predictions.selectExpr("max(batch_id) AS scored_batch_id").first,
    )
    findings.publish(
        warehouse, batch_id, population_stats.asDict() | scored_batch.asDict()
    )
    return create_small_dataframe(
        warehouse.spark,
        [
            (
                PRODUCT,
                *population_stats,
                *findings.drift_summary,
                *scored_batch,
                *findings.quality.values(),
            )
        ],
        f"""model_source string, population_size bigint, churn_rate double, {_DRIFT_SCHEMA},
            scored_batch_id string, {_QUALITY_SCHEMA}""",
    )


def monitor_subscribers(warehouse: Warehouse, batch_id: str) -> DataFrame:
    """Report drift in the subscriber holdout. It is unlabelled, so performance is measured on validation predictions."""
    model = ModelRegistry(warehouse).load(TELECOM)
    holdout = Dataset(warehouse, TELECOM_HOLDOUT).read()
    log_columns = {
        "model_source": literal(TELECOM),
        "id": "row_id",
        "actual_churn": "churn",
    }
    predictions = materialize(
        with_columns(validation_predictions(warehouse, model.version), log_columns)
    )
    findings, population_stats, validation_stats = run_concurrently(
        warehouse.spark,
        lambda: _Findings.of(model, holdout, predictions),
        holdout.selectExpr("count(*) AS population_size").first,
        performance.get_labelled_predictions(predictions)
        .selectExpr("avg(label) AS validation_churn_rate")
        .first,
    )
    findings.publish(
        warehouse, batch_id, population_stats.asDict() | validation_stats.asDict()
    )
    return create_small_dataframe(
        warehouse.spark,
        [
            (
                TELECOM,
                *population_stats,
                *validation_stats,
                *findings.drift_summary,
                *findings.quality.values(),
            )
        ],
        f"""model_source string, population_size bigint, validation_churn_rate double, {_DRIFT_SCHEMA},
            {_QUALITY_SCHEMA}""",
    )


def monitor(
    warehouse: Warehouse, batch_id: str, source: str | None = None
) -> DataFrame:
    """Run the monitoring job for ``source``, which defaults to the active source."""
    jobs = {PRODUCT: monitor_customers, TELECOM: monitor_subscribers}
    return jobs[ModelRegistry(warehouse).resolve(source)](warehouse, batch_id)


def read_monitoring_log(warehouse: Warehouse) -> DataFrame:
    """Read the monitoring log, which has one record per source and monitored batch."""
    return warehouse.read_parts("monitoring_log", table="record")


@dataclass(frozen=True)
class _Findings:
    """Monitoring results for a model: per-feature drift (most drifted first) and performance metrics."""

    model: ChurnModel
    drift: list[dict]
    quality: dict

    @classmethod
    def of(
        cls, model: ChurnModel, population: DataFrame, predictions: DataFrame
    ) -> "_Findings":
        group_keys = ["model_source"]
        drift_rows, overall_metrics, top_decile_metrics = run_concurrently(
            population.sparkSession,
            lambda: drift_from_training(
                population, FEATURES_BY_SOURCE[model.source].numeric, model.inputs
            ).collect(),
            lambda: performance.quality(
                predictions, group_keys, model.decision_threshold
            ).first(),
            lambda: top_decile(
                performance.get_labelled_predictions(predictions),
                group_keys,
                tie_break="id",
            ).first(),
        )
        metrics = {
            name: value
            for row in (overall_metrics, top_decile_metrics)
            if row
            for name, value in row.asDict().items()
        }
        quality = {
            name: metrics.get(name, default) for name, default in _EMPTY_METRICS.items()
        }
        return cls(
            model,
            [
                row.asDict()
                for row in sorted(drift_rows, key=lambda row: row.drift_rank)
            ],
            quality,
        )

    @property
    def drift_summary(self) -> tuple[int, list[str]]:
        """The number of features flagged for drift and the names of the most drifted features."""
        return sum(row["drift_flag"] for row in self.drift), [
            row["feature"] for row in self.drift[:TOP_DRIFTED_FEATURES]
        ]

    def publish(
        self, warehouse: Warehouse, batch_id: str, summary_fields: dict
    ) -> None:
        """Overwrite the source's latest report and this batch's monitoring log record."""
        model = self.model
        report = round_floats(
            {
                "batch_id": batch_id,
                "model": {
                    "source": model.source,
                    "name": model.name,
                    "version": model.version,
                },
                **summary_fields,
                "drift": {
                    "flagged": self.drift_summary[0],
                    "strongest": self.drift[:TOP_DRIFTED_FEATURES],
                },
                "performance": {
                    "decision_threshold": model.decision_threshold,
                    **self.quality,
                },
            }
        )
        record = create_small_dataframe(
            warehouse.spark,
            [
                (
                    utc_now(),
                    "daily_monitoring",
                    model.source,
                    batch_id,
                    json.dumps(report),
                )
            ],
            "created_at timestamp_ntz, report_type string, model_source string, batch_id string, payload_json string",
        )
        with warehouse.publish(
            "monitoring_log", f"{model.source}-{batch_id}"
        ) as release:
            release.write("record", record)
        with warehouse.publish("reports", "monitoring", model.source) as release:
            release.write_json("report", report)
