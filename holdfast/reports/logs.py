"""Reports over the prediction log and the action log.

The logs can be heavily skewed: one batch can hold a third of the log, and a customer can be logged any
number of times. Rows are therefore always aggregated before window functions, and joins are salted or one-to-one.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc, expr

from holdfast.functions.numbers import is_probability, nan_to_null
from holdfast.functions.sql import is_in, literal, aliased_columns, with_columns
from holdfast.monitoring.performance import BATCH_KEY_COLUMNS
from holdfast.operators.dedupe import keep_last_per_key
from holdfast.operators.joins import salted_join
from holdfast.operators.ordering import with_row_number, top_n_per_group
from holdfast.scoring.actions import HIGH_RISK, REVIEW_QUEUE
from holdfast.settings import REQUEST_BATCH, TELECOM
from holdfast.sources.scratch import materialize

# Composite key that matches a prediction to its action.
PREDICTION_ACTION_JOIN_KEY = (
    "customer_id",
    "batch_id",
    "churn_probability",
    "risk_segment",
)
PROBABILITY_OR_NULL = nan_to_null("churn_probability")
HISTOGRAM_BINS = 30
TOP_ACTIONS = 10

# Default values for a prediction with no matching action record.
_ACTION_DEFAULTS = {
    "rationale": "",
    "channel": "",
    "experiment_group": "treatment",
    "status": "queued",
}
_MOST_LISTED_BATCHES = 100
_BATCH_WINDOW = f"OVER (PARTITION BY {', '.join(BATCH_KEY_COLUMNS)})"


@dataclass(frozen=True)
class LatestPredictions:
    """Each customer's last record in the latest scheduled batch of each source.

    ``batch_filter`` is a SQL predicate for those batches, so scans of either log can skip the others.
    """

    rows: DataFrame
    batch_filter: str

    @classmethod
    def of(
        cls, predictions: DataFrame, source: str | None = None
    ) -> "LatestPredictions":
        """Select the latest predictions for ``source``, or for all sources if it is omitted."""
        if source:
            predictions = predictions.filter(f"model_source = {literal(source)}")
        scheduled_batches = (
            predictions.filter(f"batch_id <> {literal(REQUEST_BATCH)}")
            .select(*BATCH_KEY_COLUMNS)
            .distinct()
        )
        latest_batches = scheduled_batches.groupBy("model_source").agg(
            *aliased_columns(batch_id="max(batch_id)")
        )
        batch_by_source = dict(latest_batches.limit(_MOST_LISTED_BATCHES + 1).collect())
        if len(batch_by_source) > _MOST_LISTED_BATCHES:
            batch_filter = "true"
            latest_df = salted_join(
                predictions, latest_batches, BATCH_KEY_COLUMNS, "id", "semi"
            ).select(*predictions.columns)
        else:
            batch_filter = is_in("batch_id", batch_by_source.values())
            predicates = (
                f"(model_source = {literal(model_source)} AND batch_id = {literal(batch_id)})"
                for model_source, batch_id in batch_by_source.items()
            )
            latest_df = predictions.filter(" OR ".join(predicates) or "false")
        return cls(
            keep_last_per_key(latest_df, ["model_source", "customer_id"], "id"),
            batch_filter,
        )

    def materialized(self) -> "LatestPredictions":
        """Return a materialized copy that can be reused without recomputation."""
        return LatestPredictions(materialize(self.rows), self.batch_filter)

    def with_actions(self, actions: DataFrame) -> DataFrame:
        """Left join the predictions to their actions, using the same output schema for all sources."""
        latest_actions = last_action_per_prediction(
            actions.filter(self.batch_filter), "action_type", *_ACTION_DEFAULTS
        )
        action_exprs = {
            column: f"coalesce({column}, {literal(default)})"
            for column, default in _ACTION_DEFAULTS.items()
        }
        for column, value in REVIEW_QUEUE.items():
            action_exprs[column] = (
                f"if(model_source = {literal(TELECOM)}, {literal(value)}, {action_exprs[column]})"
            )
        return self.rows.join(
            latest_actions, list(PREDICTION_ACTION_JOIN_KEY), "left"
        ).select(
            "model_source",
            "customer_id",
            "batch_id",
            *aliased_columns(prediction_id="id"),
            "churn_probability",
            "risk_segment",
            "actual_churn",
            *aliased_columns(
                recommended_action="coalesce(recommended_action, action_type, '')",
                **action_exprs,
            ),
        )


def last_action_per_prediction(actions: DataFrame, *columns: str) -> DataFrame:
    """Return the join key and ``columns`` of the latest action per ``PREDICTION_ACTION_JOIN_KEY``."""
    return keep_last_per_key(
        actions.select("id", *PREDICTION_ACTION_JOIN_KEY, *columns),
        PREDICTION_ACTION_JOIN_KEY,
        "id",
    ).drop("id")


def with_risk_rank(df: DataFrame, partition_by: list[str], name: str) -> DataFrame:
    """Rank customers by descending churn probability, with nulls and NaNs last and ties broken by customer id."""
    return with_row_number(
        df,
        partition_by,
        [expr(PROBABILITY_OR_NULL).desc_nulls_last(), asc("customer_id")],
        name,
    )


def build_action_queue(report: DataFrame) -> DataFrame:
    """Return the high-risk rows of the latest prediction report, ranked by risk within each source."""
    queue = with_risk_rank(
        report.filter(f"risk_segment = {literal(HIGH_RISK)}"),
        ["model_source"],
        "queue_position",
    )
    return queue.select(
        "model_source",
        "customer_id",
        "queue_position",
        "churn_probability",
        "recommended_action",
        "rationale",
        "channel",
        "experiment_group",
        "status",
        "actual_churn",
    )


def reconcile(predictions: DataFrame, actions: DataFrame) -> DataFrame:
    """Reconcile the two logs per batch id. Matching pairs are counted from per-key row counts to avoid a join."""
    records = predictions.selectExpr(
        *PREDICTION_ACTION_JOIN_KEY, "true AS predicts"
    ).union(actions.selectExpr(*PREDICTION_ACTION_JOIN_KEY, "false"))
    key_counts = records.groupBy(*PREDICTION_ACTION_JOIN_KEY).agg(
        *aliased_columns(predicted="count_if(predicts)", acted="count_if(NOT predicts)")
    )
    count_exprs = {
        "predictions": "sum(predicted)",
        "actions": "sum(acted)",
        "pairs": "sum(predicted * acted)",
        "predictions_without_action": "sum(if(acted = 0, predicted, 0))",
        "actions_without_prediction": "sum(if(predicted = 0, acted, 0))",
    }
    customer_counts = key_counts.groupBy("batch_id", "customer_id").agg(
        *aliased_columns(**count_exprs)
    )
    total_exprs = aliased_columns(
        **{name: f"sum({name})" for name in count_exprs},
        repeated_customers="count_if(predictions > 1)",
    )
    return customer_counts.groupBy("batch_id").agg(*total_exprs)


def compute_segment_distribution(predictions: DataFrame) -> DataFrame:
    """Compute the distribution of predictions across risk segments for each batch."""
    count_exprs = aliased_columns(
        predictions="count(*)", customers="count(DISTINCT customer_id)"
    )
    segment_counts = predictions.groupBy(*BATCH_KEY_COLUMNS, "risk_segment").agg(
        *count_exprs
    )
    return with_columns(
        segment_counts, {"share": f"predictions / sum(predictions) {_BATCH_WINDOW}"}
    )


def build_probability_histogram(
    predictions: DataFrame, num_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Build an equal-width histogram of churn probabilities per batch, including empty bins."""
    bin_columns = aliased_columns(
        bin=f"int(least(floor({num_bins} * churn_probability) + 1, {num_bins}))"
    )
    bin_counts = (
        predictions.filter(is_probability("churn_probability"))
        .groupBy(*BATCH_KEY_COLUMNS, *bin_columns)
        .count()
    )
    counts_by_batch = bin_counts.groupBy(*BATCH_KEY_COLUMNS).agg(
        *aliased_columns(counts="map_from_entries(collect_list(struct(bin, count)))")
    )
    return counts_by_batch.selectExpr(
        "*", f"explode(sequence(1, {num_bins})) AS bin"
    ).select(
        *BATCH_KEY_COLUMNS,
        "bin",
        *aliased_columns(
            bin_start=f"(bin - 1) / {num_bins}",
            bin_end=f"bin / {num_bins}",
            predictions="coalesce(counts[bin], 0)",
        ),
    )


def get_top_actions(predictions: DataFrame, count: int = TOP_ACTIONS) -> DataFrame:
    """Return the most frequently recommended actions per batch. Null actions are treated as empty strings."""
    action_columns = aliased_columns(
        recommended_action="coalesce(recommended_action, '')"
    )
    action_counts = predictions.groupBy(*BATCH_KEY_COLUMNS, *action_columns).agg(
        *aliased_columns(predictions="count(*)")
    )
    top_actions = top_n_per_group(
        action_counts,
        BATCH_KEY_COLUMNS,
        [desc("predictions"), asc("recommended_action")],
        count,
        "action_rank",
    )
    return top_actions.select(
        *BATCH_KEY_COLUMNS, "action_rank", "recommended_action", "predictions"
    )


def summarise_experiment_outcomes(
    predictions: DataFrame, actions: DataFrame
) -> DataFrame:
    """Aggregate observed churn and predicted risk per experiment group, for batches with more than one group."""
    assignments = last_action_per_prediction(actions, "experiment_group")
    label = "if(actual_churn IN (0, 1), actual_churn, NULL)"
    agg_exprs = aliased_columns(
        predictions="count(*)",
        labelled=f"count({label})",
        observed_churn=f"avg({label})",
        avg_predicted_risk=f"avg({PROBABILITY_OR_NULL})",
    )
    joined_df = salted_join(
        predictions, assignments, PREDICTION_ACTION_JOIN_KEY, "id", "inner"
    )
    outcomes = joined_df.groupBy(*BATCH_KEY_COLUMNS, "experiment_group").agg(*agg_exprs)
    return (
        with_columns(outcomes, {"_groups": f"count(*) {_BATCH_WINDOW}"})
        .filter("_groups > 1")
        .drop("_groups")
    )


def fill_missing_labels(predictions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Backfill null labels from ``outcomes`` (model_source, customer_id, outcome) and record each label's origin.

    Labelled rows bypass the join and keep any existing ``label_origin``, so the backfill is
    idempotent.
    """
    if "label_origin" not in predictions.columns:
        predictions = with_columns(predictions, {"label_origin": "string(NULL)"})
    labelled_df = with_columns(
        predictions.filter("actual_churn IS NOT NULL"),
        {"label_origin": "coalesce(label_origin, 'logged')"},
    )
    joined_df = salted_join(
        predictions.filter("actual_churn IS NULL"),
        outcomes,
        ["model_source", "customer_id"],
        "id",
    )
    backfill_exprs = {
        "actual_churn": "outcome",
        "label_origin": "if(outcome IS NULL, 'unknown', 'backfilled')",
    }
    return labelled_df.unionByName(
        with_columns(joined_df, backfill_exprs).drop("outcome")
    )
