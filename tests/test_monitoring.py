"""Tests for drift and prediction quality monitoring against hand-computed examples."""

import pytest

from holdfast.models.inputs import NUMERIC, ModelInput
from holdfast.monitoring.drift import drift_from_training
from holdfast.reports import logs
from holdfast.reports.logs import LatestPredictions
from holdfast.sources.tables import read_table, create_small_dataframe
from tests.support import assert_same_rows, table


def test_drift_flags_mean_shift_and_increased_missing_rate(spark):
    rows = [
        (8.0, 1.0, "1", 0.0),
        (9.0, 1.0, "?", 0.0),
        (10.0, 1.0, "1", 0.0),
        (13.0, 1.0, "1", 0.0),
    ]
    current_df = create_small_dataframe(
        spark, rows, "moved double, steady double, gappy string, unknown double"
    )
    baseline = [
        ModelInput("moved", NUMERIC, mean=4.0, std=2.0),
        ModelInput("steady", NUMERIC, mean=1.0, std=0.0),
        ModelInput("gappy", NUMERIC, mean=1.0),
        ModelInput("retired", NUMERIC),
    ]
    drift_df = drift_from_training(current_df, current_df.columns, baseline).orderBy(
        "drift_rank"
    )
    assert drift_df.select(
        "feature", "standardized_shift", "missing_rate_shift", "drift_flag"
    ).collect() == [
        ("moved", 3.0, 0.0, True),
        ("gappy", 0.0, 0.25, True),
        ("steady", 0.0, 0.0, False),
    ]


def test_latest_predictions_are_unchanged_when_batch_count_exceeds_pushdown_limit(
    spark, tables, monkeypatch, capsys
):
    log_df = read_table(spark, tables, "prediction_logs")
    pushdown_df = LatestPredictions.of(log_df).rows
    pushdown_df.explain("formatted")
    assert "EqualTo(batch_id,20260114_020000)" in capsys.readouterr().out
    monkeypatch.setattr(logs, "_MOST_LISTED_BATCHES", 1)
    assert_same_rows(LatestPredictions.of(log_df).rows, pushdown_df)
