"""The prediction log and the action log, which are always written together."""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdfast.functions.sql import is_in, literal, with_columns
from holdfast.operators.joins import salted_join
from holdfast.reports.logs import fill_missing_labels
from holdfast.session import map_concurrently
from holdfast.settings import MODEL_SOURCES, REQUEST_BATCH, utc_now
from holdfast.sources.reports import REPORT_DECIMALS
from holdfast.sources.schemas import SCHEMAS
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import union
from holdfast.sources.warehouse import Release, Warehouse

_PREDICTION_SCHEMA = f"""{SCHEMAS["prediction_logs"]},
    predicted_churn int, exact_probability double, request_id bigint, received_at timestamp_ntz, label_origin string"""
_SCHEMAS = {"predictions": _PREDICTION_SCHEMA, "actions": SCHEMAS["retention_actions"]}
# Warehouse locations of the imported history and of each release's predictions with backfilled labels.
_HISTORY = "scoring_log_history"
_LABELLED = "scoring_log_labelled"
_PREDICTION_COLUMNS = (
    "id",
    "logged_at AS prediction_time",
    "customer_id",
    "model_source",
    "model_name",
    "model_version",
    "churn_probability",
    "risk_segment",
    "recommended_action",
    "to_json(risk_factors) AS explanation_json",
    "actual_churn",
    "batch_id",
    "predicted_churn",
    "exact_probability",
    "request_id",
    "received_at",
)
_ACTION_COLUMNS = (
    "id",
    "logged_at AS created_at",
    "customer_id",
    "churn_probability",
    "risk_segment",
    "recommended_action AS action_type",
    "channel",
    "rationale",
    "payload_json",
    "experiment_group",
    "status",
    "batch_id",
)
_NULL_REQUEST_COLUMNS = {
    "request_id": "bigint(NULL)",
    "received_at": "cast(NULL AS timestamp_ntz)",
}


@dataclass(frozen=True)
class ScoringLog:
    """A warehouse's prediction and action logs. Each decision has one record per log, with the same ID.

    IDs are increasing but not consecutive. Each write publishes both tables in one release, so a batch
    is logged atomically. The logs may also include *history* imported from another system.
    """

    warehouse: Warehouse

    def predictions(self, batch_id: str | None = None) -> DataFrame:
        """Return the prediction log, including backfilled labels, optionally filtered to one batch."""
        return self._read("predictions", batch_id)

    def actions(self, batch_id: str | None = None) -> DataFrame:
        """Return the action log, optionally filtered to one batch."""
        return self._read("actions", batch_id)

    def decisions(self, batch_id: str) -> DataFrame:
        """Return a batch's predictions joined to their action details, excluding imported history."""
        releases = self._own(batch_id)
        actions = self._scan("actions", releases).select(
            "id", "rationale", "channel", "experiment_group", "status"
        )
        return self._scan("predictions", releases).join(actions, "id")

    def latest_batch(self, source: str) -> str | None:
        """Return the highest scheduled batch ID for a source, or None if it has no batches."""
        history = self.warehouse.find(_HISTORY)
        imported = (
            [
                batch_id
                for name, batch_id in history.read_json("latest")
                if name == source
            ]
            if history
            else []
        )
        return max(
            [
                *imported,
                *(batch_id for batch_id, part in self._releases() if part == source),
            ],
            default=None,
        )

    def adopt(self, predictions: DataFrame, actions: DataFrame) -> None:
        """Import both logs as history, replacing any previous import. Batches written here take precedence."""
        with self.warehouse.publish(_HISTORY) as release:
            tables = release.write_all(predictions=predictions, actions=actions)
            is_scheduled = f"batch_id <> {literal(REQUEST_BATCH)} AND {is_in('model_source', MODEL_SOURCES)}"
            latest_df = (
                tables["predictions"]
                .filter(is_scheduled)
                .groupBy("model_source")
                .agg({"batch_id": "max"})
            )
            release.write_json("latest", latest_df.collect())
            ids_df = union(df.select("id") for df in tables.values())
            self._reserve_ids(ids_df.selectExpr("greatest(max(id), 0)").first()[0])

    def write_batch(
        self, decisions: DataFrame, source: str, batch_id: str
    ) -> DataFrame:
        """Log a scheduled batch, overwriting any previous attempt, and return the materialized decisions."""
        return self._write(decisions, batch_id, source)

    def merge_outcomes(self, outcomes: DataFrame) -> None:
        """Backfill labels using ``fill_missing_labels``. Batches with no new labels are not rewritten."""
        labels_df = materialize(outcomes.filter("outcome IS NOT NULL"))
        unlabelled_df = self.predictions().filter("actual_churn IS NULL")
        matched_df = salted_join(
            unlabelled_df, labels_df, ["model_source", "customer_id"], "id", "semi"
        )
        batch_ids = {
            batch_id
            for (batch_id,) in matched_df.select("batch_id").distinct().collect()
        }
        releases = [
            release
            for (batch_id, _), release in self._releases().items()
            if batch_id in batch_ids
        ]
        if batch_ids - self._scheduled() and (history := self.warehouse.find(_HISTORY)):
            releases.append(history)

        def backfill_labels(release: Release) -> None:
            with self.warehouse.publish(_LABELLED, release.name) as labelled:
                labelled.write(
                    "predictions",
                    fill_missing_labels(
                        self._scan("predictions", [release]), labels_df
                    ),
                )

        map_concurrently(self.warehouse.spark, backfill_labels, releases)

    def add_requests(self, decisions: DataFrame) -> None:
        """Append scored requests to the logs, skipping request IDs that are already logged."""
        if request_releases := self._own(REQUEST_BATCH):
            decisions = materialize(decisions)
            min_id, max_id = decisions.selectExpr(
                "min(request_id)", "max(request_id)"
            ).first()
            # The range filter lets the scan skip most earlier requests using Parquet min/max statistics.
            in_range = f"request_id BETWEEN {literal(min_id)} AND {literal(max_id)}"
            logged_df = self._scan("predictions", request_releases).filter(in_range)
            decisions = decisions.join(
                logged_df.select("request_id"), "request_id", "anti"
            )
        self._write(decisions, REQUEST_BATCH, part=uuid.uuid4().hex)

    def _releases(self) -> dict[tuple[str, ...], Release]:
        """Map (batch ID, part) to its release. Scheduled batches have one part per source, requests one per write."""
        return {
            tuple(name.rsplit("-", 1)): release
            for name, release in self.warehouse.parts("scoring_log").items()
        }

    def _own(self, target_batch_id: str | None) -> list[Release]:
        return [
            release
            for (batch_id, _), release in self._releases().items()
            if target_batch_id in (None, batch_id)
        ]

    def _scheduled(self) -> set[str]:
        return {batch_id for batch_id, _ in self._releases()} - {REQUEST_BATCH}

    def _scan(self, table: str, releases: Iterable[Release]) -> DataFrame:
        labelled_releases = (
            self.warehouse.parts(_LABELLED) if table == "predictions" else {}
        )
        paths = (
            f"{labelled_releases.get(release.name, release).path}/{table}"
            for release in releases
        )
        return self.warehouse.spark.read.schema(_SCHEMAS[table]).parquet(*paths)

    def _read(self, table: str, batch_id: str | None) -> DataFrame:
        log_df = self._scan(table, self._own(batch_id))
        history = self.warehouse.find(_HISTORY)
        if history is None:
            return log_df
        history_df = self._scan(table, [history]).filter(
            f"NOT {is_in('batch_id', sorted(self._scheduled()))}"
        )
        return log_df.union(
            history_df.filter(f"batch_id = {literal(batch_id)}")
            if batch_id
            else history_df
        )

    def _write(self, decisions: DataFrame, batch_id: str, part: str) -> DataFrame:
        missing = {
            column: expr
            for column, expr in _NULL_REQUEST_COLUMNS.items()
            if column not in decisions.columns
        }
        # Materialize the ID offsets before writing either log, so that task retries cannot change an ID.
        indexed_df = materialize(
            with_columns(
                decisions, missing | {"_place": "monotonically_increasing_id() + 1"}
            )
        )
        last_id = self._reserve_ids(
            indexed_df.selectExpr("coalesce(max(_place), 1)").first()[0]
        )
        numbered_df = with_columns(indexed_df, {"id": f"_place + {last_id}"}).drop(
            "_place"
        )
        log_columns = {
            "logged_at": literal(utc_now()),
            "churn_probability": f"round(churn_probability, {REPORT_DECIMALS})",
            "exact_probability": "churn_probability",
        }
        log_df = with_columns(numbered_df, log_columns)
        with self.warehouse.publish("scoring_log", f"{batch_id}-{part}") as release:
            release.write_all(
                predictions=log_df.selectExpr(*_PREDICTION_COLUMNS),
                actions=log_df.selectExpr(*_ACTION_COLUMNS),
            )
        return numbered_df

    def _reserve_ids(self, count: int) -> int:
        """Reserve ``count`` IDs and return the previous high-water mark. Failed writes leave gaps, never duplicates."""
        with self.warehouse.publish("scoring_log_ids") as release:
            previous_release = self.warehouse.find("scoring_log_ids")
            last_id = previous_release.read_json("last_id") if previous_release else 0
            release.write_json("last_id", last_id + count)
        return last_id
