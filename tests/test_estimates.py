"""Tests that approximate queries and sampling stay within their stated error bounds of the exact results."""

import numpy as np
import pytest

from holdfast.monitoring.queries import approx_ranking_metrics
from holdfast.plain_sql import load_statement
from holdfast.product import activity
from holdfast.product.cleaning import CUSTOMERS
from holdfast.product.quality import estimate_fences
from holdfast.product.queries import approx_outlier_fences, approx_session_counts
from holdfast.reports.portfolio import sample_call_friction
from holdfast.settings import DEFAULT_AS_OF
from holdfast.telecom.queries import approx_telecom_baseline
from tests import brute_force
from tests.support import assert_same_rows, index_by_key, run_sql, table


def assert_near_quantile(estimate, values, quantile):
    rank_error = 0.001 + 2 / len(values)
    low, high = np.quantile(
        values, np.clip([quantile - rank_error, quantile + rank_error], 0, 1)
    )
    assert low - 1e-9 <= estimate <= high + 1e-9


def test_approx_fence_quartiles_are_close_to_exact(spark, tables):
    measures = (
        run_sql(tables, load_statement("filled_measures"))
        .to_pandas()
        .groupby("table_name")
        .value
    )
    estimates = index_by_key(approx_outlier_fences(spark, tables), "table_name")
    for name, values in measures:
        row = estimates[name]
        assert (row.row_count, row.filled_count) == (len(values), values.isna().sum())
        assert_near_quantile(row.fill_value, values.dropna(), 0.5)
        assert_near_quantile(row.q1, values.fillna(row.fill_value), 0.25)
        assert_near_quantile(row.q3, values.fillna(row.fill_value), 0.75)
        assert row.upper_fence == pytest.approx(row.q3 + 1.5 * (row.q3 - row.q1))


@pytest.mark.parametrize(
    ("known", "missing"), [(2, 0), (3, 4), (5, 3), (20_000, 9_000)]
)
def test_approx_quartiles_are_accurate_across_imputation_rates(spark, known, missing):
    values = np.random.default_rng(known).lognormal(size=known)
    rows = [
        {"customer_id": str(i), "monthly_revenue": value}
        for i, value in enumerate([*values, *[None] * missing])
    ]
    row = estimate_fences(table(spark, "customers", rows), CUSTOMERS).first()
    assert_near_quantile(row.fill_value, values, 0.5)
    assert_near_quantile(row.q1, [*values, *[row.fill_value] * missing], 0.25)
    assert_near_quantile(row.q3, [*values, *[row.fill_value] * missing], 0.75)


def test_approx_baseline_has_exact_moments_and_close_percentiles(spark, tables):
    values = run_sql(tables, load_statement("subscriber_values")).to_pandas()
    numeric_features = (
        values[(values.dataset_split == "train") & values.category.isna()]
        .groupby("feature")
        .number
    )
    estimates = index_by_key(approx_telecom_baseline(spark, tables), "feature")
    assert len(estimates) == len(numeric_features) == 65
    for feature, column in numeric_features:
        row = estimates[feature]
        non_null_values = column.dropna()
        expected = (
            len(non_null_values),
            column.isna().mean(),
            non_null_values.mean(),
            non_null_values.std(ddof=0),
        )
        assert (row.known, row.missing_rate, row.mean, row.std) == pytest.approx(
            expected
        )
        for percentile in (10, 25, 50, 75, 90):
            assert_near_quantile(
                row[f"p{percentile}"], non_null_values, percentile / 100
            )


@pytest.mark.parametrize("sessions", [3_000, 50_000, 400_000])
def test_approx_session_counts_are_accurate_at_low_and_high_cardinality(
    spark, sessions
):
    events_df = spark.range(2 * sessions).selectExpr(
        "if(id < 6, 'light', 'heavy') AS customer_id",
        f"string(if(id < 6, id % 3, id % {sessions})) AS session_id",
        "if(id < 6, TIMESTAMP_NTZ '2025-11-01', TIMESTAMP_NTZ '2026-01-10') AS event_time",
    )
    estimates = index_by_key(
        activity.estimate_session_counts(events_df, DEFAULT_AS_OF), "customer_id"
    )
    assert estimates["light"][2:] == (0, 3, 3)
    assert estimates["heavy"][2:] == pytest.approx((sessions,) * 3, rel=0.03)


def test_duplicate_events_do_not_change_approx_session_counts(spark, tmp_path):
    events_df = spark.range(40_000).selectExpr(
        "id AS row_id",
        "'heavy' AS customer_id",
        "string(id) AS session_id",
        "'2026-01-10' AS event_time",
    )
    events_df.coalesce(1).write.parquet(f"{tmp_path}/activity_events.parquet")
    expected = approx_session_counts(spark, str(tmp_path)).collect()
    duplicates_df = events_df.where("row_id % 10 = 0").withColumn(
        "row_id", events_df.row_id + 40_000
    )
    duplicates_df.write.mode("append").parquet(f"{tmp_path}/activity_events.parquet")
    assert approx_session_counts(spark, str(tmp_path)).collect() == expected


def test_approx_ranking_metrics_are_accurate_for_tightly_clustered_scores(
    spark, tmp_path
):
    rng = np.random.default_rng(3)
    steps = np.arange(1000)
    near_zero_scores = np.append(rng.random(3000) ** 8 / 1000, [0.0, 1.0])
    uniform_scores = rng.random(24_000)
    models = {
        "near zero": (
            near_zero_scores,
            rng.random(len(near_zero_scores)) < 0.1 + 600 * near_zero_scores,
        ),
        "near a half": (0.5 + steps * 1e-8, steps >= 500),
        "tiny": (steps * 1e-13, steps >= 500),
        "near one": (1 - steps * 1e-15, steps % 3 * steps < 300),
        "spread": (uniform_scores, rng.random(len(uniform_scores)) < uniform_scores),
    }
    rows = [
        {"model_name": name, "churn_probability": score, "actual_churn": int(label)}
        for name, scores_and_labels in models.items()
        for score, label in [*zip(*scores_and_labels, strict=True), (2.0, 1)]
    ]
    predictions_df = table(
        spark, "prediction_logs", rows, model_source="demo", model_version="1"
    )
    predictions_df.write.parquet(f"{tmp_path}/prediction_logs.parquet")
    estimates = index_by_key(approx_ranking_metrics(spark, str(tmp_path)), "model_name")
    for name, (scores, labels) in models.items():
        assert (estimates[name].samples, estimates[name].churners) == (
            len(labels),
            labels.sum(),
        )
        assert estimates[name].roc_auc == pytest.approx(
            brute_force.roc_auc(labels, scores), abs=0.005
        )
        assert estimates[name].average_precision == pytest.approx(
            brute_force.average_precision(labels, scores), abs=0.005
        )


def test_sample_is_uniform_and_independent_of_partitioning(spark):
    holdout_df = spark.range(20_000).selectExpr(
        "id AS row_id",
        "string(id % 2) AS customer_id",
        "1D AS monthly_margin",
        "double(NULL) AS call_problem_rate",
    )
    latest_predictions_df = table(
        spark,
        "prediction_logs",
        [{"customer_id": "1", "model_source": "telecom", "risk_segment": "low"}],
    )
    sample_df = sample_call_friction(holdout_df, latest_predictions_df)
    sample_pdf = sample_df.toPandas()
    assert sample_pdf.row_id.nunique() == len(sample_pdf) == 4000
    assert np.bincount(sample_pdf.row_id // 2000) / 4000 == pytest.approx(
        [0.1] * 10, abs=0.02
    )
    assert (sample_pdf.risk_segment.notna() == (sample_pdf.customer_id == "1")).all()
    assert_same_rows(
        sample_call_friction(holdout_df.repartition(3), latest_predictions_df),
        sample_df,
    )
