"""Performance metrics for logged predictions, evaluated against observed churn."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.numbers import is_probability
from holdfast.functions.sql import literal, aliased_columns, with_columns
from holdfast.operators import metrics
from holdfast.operators.joins import salted_join
from holdfast.operators.metrics import CLASSIFIER_METRICS, RANKING_METRICS
from holdfast.scoring.actions import HIGH_RISK
from holdfast.settings import DECISION_THRESHOLD
from holdfast.sources.scratch import materialize

BATCH_KEY_COLUMNS = ("model_source", "batch_id")
QUALITY_METRICS = (*CLASSIFIER_METRICS, "brier_score")

_IS_LABELLED = f"actual_churn IN (0, 1) AND {is_probability('churn_probability')}"
# Binning keeps this many significant bits of a score's distance from 0 or 1, so bins are narrower near both ends.
_BITS_PER_BIN = 13
_MAX_TIED_FRACTION = 2e-4


def get_labelled_predictions(predictions: DataFrame) -> DataFrame:
    """Return predictions with a valid probability and ground truth, adding ``score`` and ``label`` columns."""
    return with_columns(
        predictions.filter(_IS_LABELLED),
        {"score": "churn_probability", "label": "actual_churn"},
    )


def quality(
    predictions: DataFrame,
    group_cols: Sequence[str],
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute exact metrics per group. Groups missing either class are returned with null metrics."""
    score_cols = aliased_columns(
        score=f"if({_IS_LABELLED}, churn_probability, 0D)",
        label=f"if({_IS_LABELLED}, actual_churn, NULL)",
    )
    metrics_df = metrics.classifier_metrics(
        predictions.select(*group_cols, *score_cols), group_cols, threshold
    )
    return metrics_df.selectExpr(
        *group_cols,
        "samples AS samples_with_ground_truth",
        "metrics_available",
        *QUALITY_METRICS,
    )


def estimate_ranking_metrics(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Estimate ROC AUC and average precision to within 0.005 from a score histogram, for groups with both classes.

    Scores in the same bin are treated as ties. If no such bin holds more than a fraction d of the churners, the error
    is below d for ROC AUC and below d * (3 - 2 ln d) for average precision. The few bins above that limit are
    therefore expanded into their exact scores. Distinct scores logged to four decimal places never share a bin.
    """
    bin_exprs = (
        _round_to_leading_bits("score"),
        f"1 - {_round_to_leading_bits('(1 - score)')}",
    )
    binned_df = get_labelled_predictions(predictions).select(
        *group_cols,
        "label",
        "score",
        *aliased_columns(bin=f"if(score <= 0.5, {', '.join(bin_exprs)})"),
    )
    count_exprs = aliased_columns(
        positives="count_if(label = 1)", negatives="count_if(label = 0)"
    )
    bin_stats = binned_df.groupBy(*group_cols, "bin").agg(
        *count_exprs, *aliased_columns(mixed="min(score) < max(score)")
    )
    max_positives = f"{literal(_MAX_TIED_FRACTION)} * sum(positives) OVER (PARTITION BY {', '.join(group_cols)})"
    bin_stats = materialize(
        with_columns(bin_stats, {"crowded": f"mixed AND positives > {max_positives}"})
    )
    histogram = bin_stats.filter("NOT crowded").selectExpr(
        *group_cols, "bin AS score", "positives", "negatives"
    )
    if not (
        oversized_bins := bin_stats.filter("crowded").select(*group_cols, "bin")
    ).isEmpty():
        exact_counts = salted_join(
            binned_df.groupBy(*group_cols, "bin", "score").agg(*count_exprs),
            oversized_bins,
            [*group_cols, "bin"],
            "score",
            "semi",
        )
        histogram = materialize(histogram.unionByName(exact_counts.drop("bin")))
    estimates = metrics.curve_metrics(
        metrics.curve_of_counts(histogram, group_cols, metrics.score_cuts(histogram)),
        group_cols,
    )
    return estimates.filter("metrics_available").select(
        *group_cols, "samples", "churners", *RANKING_METRICS
    )


def _round_to_leading_bits(expr: str) -> str:
    """Return SQL that rounds ``expr`` to ``_BITS_PER_BIN`` significant bits using Veltkamp splitting."""
    scaled = f"({expr} * {literal(2.0 ** (53 - _BITS_PER_BIN) + 1)})"
    return f"({scaled} - ({scaled} - {expr}))"


def aggregate_running_metrics(predictions: DataFrame) -> DataFrame:
    """Aggregate risk and accuracy metrics per batch. All are based on sums, so they can be kept as streaming state."""
    predicts_churn = f"churn_probability >= {literal(DECISION_THRESHOLD)}"
    agg_exprs = aliased_columns(
        predictions="count(*)",
        high_risk=f"count_if(risk_segment = {literal(HIGH_RISK)})",
        avg_predicted_risk="avg(churn_probability)",
        true_positives=f"count_if(actual_churn = 1 AND {predicts_churn})",
        false_positives=f"count_if(actual_churn = 0 AND {predicts_churn})",
        true_negatives=f"count_if(actual_churn = 0 AND NOT {predicts_churn})",
        false_negatives=f"count_if(actual_churn = 1 AND NOT {predicts_churn})",
        brier_score="avg(if(actual_churn IN (0, 1), pow(churn_probability - actual_churn, 2), NULL))",
    )
    return (
        predictions.filter(is_probability("churn_probability"))
        .groupBy(*BATCH_KEY_COLUMNS)
        .agg(*agg_exprs)
    )
