"""Streaming jobs for request scoring and prediction monitoring."""

from pyspark.sql import DataFrame

from holdfast.monitoring.performance import BATCH_KEY_COLUMNS, aggregate_running_metrics
from holdfast.scoring.log import ScoringLog
from holdfast.scoring.requests import IS_ACCEPTED, RequestScorer
from holdfast.settings import REQUEST_BATCH
from holdfast.sources.upserts import UpsertTable, keep_latest_per_key
from holdfast.sources.warehouse import Warehouse
from holdfast.streaming.runner import run_available_now


def score_request_stream(
    requests: DataFrame, scorer: RequestScorer, warehouse: Warehouse
) -> DataFrame:
    """Score requests with ``persist`` set, log each accepted one exactly once, and return the logged predictions."""
    log = ScoringLog(warehouse)

    def score_batch(batch_df: DataFrame) -> None:
        log.add_requests(scorer.answer(batch_df.filter("persist")).filter(IS_ACCEPTED))

    run_available_now(requests, warehouse, "request_scoring", score_batch)
    return log.decisions(REQUEST_BATCH)


def monitor_predictions(predictions: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Incrementally update and return risk and accuracy metrics per scoring batch.

    Streaming state is just one row of sums per scoring batch, so no watermark is needed and late rows still count.
    """
    metrics_table = UpsertTable(
        warehouse, "batch_figures", keep_latest_per_key(*BATCH_KEY_COLUMNS)
    )
    run_available_now(
        aggregate_running_metrics(predictions),
        warehouse,
        "prediction_monitor",
        metrics_table.upsert,
    )
    return metrics_table.read()
