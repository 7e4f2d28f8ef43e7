"""Tests for train/test splitting and for fitting, blending and registering models."""

from dataclasses import replace
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from holdfast.models import queries
from holdfast.models.registry import ModelRegistry, RunLedger
from holdfast.models.split import with_split
from holdfast.plain_sql import load_statement
from holdfast.sources.warehouse import NotPublishedError
from tests.support import assert_same_rows, column, table


def test_split_is_exactly_stratified_and_independent_of_partitioning(spark):
    df = spark.range(1003).selectExpr("id", "int(id < 208) AS label")
    split_df = with_split(df, "id", "label")
    split_pdf = split_df.toPandas()
    assert split_pdf[split_pdf.split == "test"].groupby("label").size().to_dict() == {
        0: 159,
        1: 42,
    }
    for _, class_pdf in split_pdf[split_pdf.split == "train"].groupby("label"):
        fold_sizes = class_pdf.groupby("fold").size()
        assert (
            list(fold_sizes.index) == [0, 1, 2, 3, 4]
            and fold_sizes.max() - fold_sizes.min() <= 1
        )
    assert abs(np.corrcoef(split_pdf.id, split_pdf.split == "test")[0, 1]) < 0.1
    assert_same_rows(with_split(df.repartition(3), "id", "label"), split_df)


def test_class_weights_balance_training_set(spark, tables):
    train_pdf = (
        queries.stratified_split_and_folds(spark, tables)
        .where("split = 'train'")
        .toPandas()
    )
    assert list(train_pdf.groupby("target_churn").class_weight.sum()) == pytest.approx(
        [len(train_pdf) / 2] * 2
    )


def test_adding_run_updates_selected_model_and_is_idempotent(spark, warehouse):
    def create_run_df(version, first_id, *precisions):
        rows = [
            {
                "id": first_id + index,
                "metrics_json": f'{{"average_precision": {precision}}}',
            }
            for index, precision in enumerate(precisions)
        ]
        defaults = {
            "model_source": "demo",
            "model_version": version,
            "run_timestamp": datetime(2026, 1, 1),
        }
        return table(spark, "model_runs", rows, **defaults)

    ledger = RunLedger(warehouse)
    assert column(ledger.add(create_run_df("v1", 1, 0.9, 0.8)), "selected", "id") == [
        True,
        False,
    ]
    runs_df = ledger.add(create_run_df("v2", 3, 0.5, 0.6))
    assert column(runs_df, "selected", "id") == [False, False, False, True]
    assert_same_rows(ledger.add(create_run_df("v2", 3, 0.5, 0.6)), runs_df)


def test_registry_serves_only_registered_models(spark, tables, warehouse):
    registry = ModelRegistry(warehouse)
    product_model, telecom_model = (
        queries.load_stored_model(spark, tables, source)
        for source in ("demo", "telecom")
    )
    with pytest.raises(NotPublishedError, match="Train one first"):
        registry.load()
    registry.deploy(product_model)
    with pytest.raises(NotPublishedError, match="cannot be activated"):
        registry.activate("telecom")
    registry.deploy(telecom_model)
    registry.store(replace(product_model, version="stored, but not registered"))
    assert (registry.load("auto"), registry.load("demo")) == (
        telecom_model,
        product_model,
    )
    registry.activate("demo")
    assert registry.resolve() == "demo"
