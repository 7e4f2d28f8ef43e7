"""Tables for the insights page: each source's serving model, its metrics and its feature importances."""

from pyspark.sql import DataFrame

from holdfast.functions.sql import aliased_columns
from holdfast.models.comparison import CROSS_VALIDATED_METRICS
from holdfast.models.registry import ModelRegistry, RunLedger, with_metrics
from holdfast.operators.metrics import CLASSIFIER_METRICS
from holdfast.plans.training import training_report
from holdfast.sources.tables import create_small_dataframe
from holdfast.sources.warehouse import Warehouse

TOP_FEATURES = 12

_RUN_KEY = ["model_source", "model_version"]
_LEADERBOARD_METRICS = (
    *CLASSIFIER_METRICS,
    *(f"cv_{metric}" for metric in CROSS_VALIDATED_METRICS),
)
_SERVING_SCHEMA = """
    model_source string, model_name string, model_version string, is_active boolean, decision_threshold double,
    top_features array<string>, top_importances array<double>, own_metrics array<double>"""


def publish_insights(warehouse: Warehouse) -> DataFrame:
    """Overwrite the insights table (one row per available source) and the run leaderboards, and return the insights.

    Metrics come from the run's top-ranked candidate, unless training evaluated the champion separately, as it
    does for a blended model or a tuned threshold.
    """
    registry = ModelRegistry(warehouse)
    model_rows = [
        _build_serving_model_row(registry, source) for source in registry.available()
    ]
    serving_models = create_small_dataframe(
        warehouse.spark, model_rows, _SERVING_SCHEMA
    )
    runs = with_metrics(
        RunLedger(warehouse).read().join(serving_models, _RUN_KEY, "semi"),
        _LEADERBOARD_METRICS,
    )
    with warehouse.publish("insights") as release:
        leaderboards = release.write(
            "leaderboards",
            runs.select(*_RUN_KEY, "rank_in_run", "model_name", *_LEADERBOARD_METRICS),
        )
        run_aggs = aliased_columns(
            leaderboard="sort_array(collect_list(struct(rank_in_run, model_name))).model_name",
            best_metrics=f"min_by(array({', '.join(CLASSIFIER_METRICS)}), rank_in_run)",
        )
        metric_exprs = (
            f"coalesce(own_metrics, best_metrics)[{index}] AS {name}"
            for index, name in enumerate(CLASSIFIER_METRICS)
        )
        insights = serving_models.join(
            leaderboards.groupBy(*_RUN_KEY).agg(*run_aggs), _RUN_KEY, "left"
        ).selectExpr(
            "model_source",
            "model_name",
            "model_version",
            "is_active",
            *metric_exprs,
            "decision_threshold",
            "coalesce(leaderboard, array()) AS leaderboard",
            "top_features",
            "top_importances",
        )
        return release.write("model_insights", insights)


def _build_serving_model_row(registry: ModelRegistry, source: str) -> tuple:
    model = registry.load(source)
    top_features = model.by_importance()[:TOP_FEATURES]
    release = training_report(registry.warehouse, source, model.version)
    validation_metrics = (
        release.read_json("report").get("validation_metrics") if release else None
    )
    return (
        source,
        model.name,
        model.version,
        source == registry.active(),
        model.decision_threshold,
        [entry.feature for entry in top_features],
        [entry.importance for entry in top_features],
        validation_metrics
        and [validation_metrics[metric] for metric in CLASSIFIER_METRICS],
    )
