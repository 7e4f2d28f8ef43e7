"""Training run history and the registry of the model currently serving each source.

Both grow with the number of training runs, not with the size of the data.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, astuple, dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame

from holdfast.functions.numbers import finite_or_null
from holdfast.functions.sql import is_in, aliased_columns, with_columns
from holdfast.functions.text import parse_json
from holdfast.models.churn_model import ChurnModel, import_linear_models
from holdfast.settings import MODEL_SOURCES, utc_now
from holdfast.sources.datasets import next_version
from holdfast.sources.schemas import SCHEMAS
from holdfast.sources.tables import collect_at_most, create_small_dataframe
from holdfast.sources.warehouse import NotPublishedError, Warehouse

# Source values that resolve to the active source.
ANY_SOURCE = (None, "", "auto")
MAX_SOURCES = 10_000

_RUN = ("model_source", "model_version")
_RUN_COLUMNS = ("id", "run_timestamp", *_RUN, "model_name", "metrics_json")


def with_metrics(runs: DataFrame, metric_names: Sequence[str]) -> DataFrame:
    """Extract the given metrics from ``metrics_json`` into columns. Missing or non-finite values become null."""
    fields = ", ".join(f"{name}: double" for name in metric_names)
    parsed_df = with_columns(
        runs, {"_metrics": parse_json("metrics_json", f"struct<{fields}>")}
    )
    return with_columns(
        parsed_df, {name: finite_or_null(f"_metrics.{name}") for name in metric_names}
    ).drop("_metrics")


def rank_runs(runs: DataFrame) -> DataFrame:
    """Rank each run's candidates and flag the champion. The champion of a source's latest run is ``selected``."""
    metrics_df = with_metrics(runs, ("average_precision", "roc_auc"))
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(_RUN)} ORDER BY average_precision DESC, roc_auc DESC, id)"
    is_latest = "model_version = max(model_version) OVER (PARTITION BY model_source)"
    ranked_df = with_columns(metrics_df, {"rank_in_run": rank_expr})
    return with_columns(
        ranked_df,
        {
            "is_champion": "rank_in_run = 1",
            "selected": f"rank_in_run = 1 AND {is_latest}",
        },
    )


@dataclass(frozen=True)
class RunLedger:
    """Training run history, with one row per candidate model per run."""

    warehouse: Warehouse

    def read(self) -> DataFrame:
        release = self.warehouse.find("model_runs")
        empty_df = create_small_dataframe(
            self.warehouse.spark, [], SCHEMAS["model_runs"]
        )
        return release.read("runs") if release else rank_runs(empty_df)

    def record(self, source: str, version: str, leaderboard: Sequence[Mapping]) -> None:
        """Record a run that has just finished. ``leaderboard`` holds each candidate's metrics, best first."""
        last_id = self.read().selectExpr("max(id)").first()[0]
        ended_at = utc_now()
        rows = [
            (
                run_id,
                ended_at,
                source,
                metrics["model_name"],
                version,
                json.dumps(metrics),
            )
            for run_id, metrics in enumerate(leaderboard, start=(last_id or 0) + 1)
        ]
        self.add(
            create_small_dataframe(self.warehouse.spark, rows, SCHEMAS["model_runs"])
        )

    def add(self, runs: DataFrame) -> DataFrame:
        """Atomically append any unrecorded runs and update the selected models, then return the ledger."""
        runs = runs.select(*_RUN_COLUMNS)
        with self.warehouse.publish("model_runs") as release:
            if self.warehouse.find("model_runs"):
                existing_runs = self.read().select(*_RUN_COLUMNS)
                runs = existing_runs.unionByName(
                    runs.join(existing_runs, list(_RUN), "anti")
                )
            return release.write("runs", rank_runs(runs))


@dataclass(frozen=True)
class SourceEntry:
    """Registry entry for the model serving one source. ``available`` is true if the model can be loaded."""

    model_source: str
    model_name: str
    model_version: str
    runs: int
    last_trained_at: datetime
    available: bool


def entries_from_runs(runs: DataFrame, available: Iterable[str]) -> list[SourceEntry]:
    """Build one registry entry per source from the training run history."""
    agg_exprs = aliased_columns(
        model_name="max(model_name) FILTER (WHERE selected)",
        model_version="max(model_version)",
        runs="count_if(is_champion)",
        last_trained_at="max(run_timestamp)",
        available=is_in("model_source", available),
    )
    sources_df = rank_runs(runs).groupBy("model_source").agg(*agg_exprs)
    return [
        SourceEntry(*row)
        for row in collect_at_most(sources_df, MAX_SOURCES, "model sources")
    ]


def import_models_from_runs(
    model_features: DataFrame, runs: DataFrame
) -> tuple[dict[str, ChurnModel], list[SourceEntry]]:
    """Return externally trained linear models, named after each source's selected run, and all registry entries."""
    models = import_linear_models(model_features)
    entries = entries_from_runs(runs, available=models)
    serving_models = {
        entry.model_source: replace(
            models[entry.model_source],
            name=entry.model_name,
            version=entry.model_version,
        )
        for entry in entries
        if entry.available
    }
    return serving_models, entries


def most_recently_trained(entries: Iterable[SourceEntry]) -> str | None:
    """Return the most recently trained source that has an available model."""
    trained_at = {
        entry.model_source: entry.last_trained_at
        for entry in entries
        if entry.available
    }
    return max(
        (source for source in MODEL_SOURCES if source in trained_at),
        key=trained_at.get,
        default=None,
    )


@dataclass(frozen=True)
class ModelRegistry:
    """Registry of the models stored in a warehouse. A model is only served once it is registered."""

    warehouse: Warehouse

    def entries(self) -> dict[str, SourceEntry]:
        return self._state()[0]

    def available(self) -> list[str]:
        return [source for source, entry in self.entries().items() if entry.available]

    def active(self) -> str | None:
        """Return the activated source if it is available, otherwise the most recently trained one."""
        entries, active_source = self._state()
        if active_source in entries and entries[active_source].available:
            return active_source
        return most_recently_trained(entries.values())

    def resolve(self, requested: str | None = None) -> str:
        source = self.active() if requested in ANY_SOURCE else requested
        if source not in self.available():
            raise NotPublishedError(
                f"No model is available for the source {requested or 'auto'!r}. Train one first."
            )
        return source

    def upsert(self, *updates: SourceEntry, activate: str | None = None) -> None:
        """Atomically insert or replace the given entries and optionally activate a source."""
        with self.warehouse.publish("model_registry") as release:
            entries, active_source = self._state()
            entries |= {entry.model_source: entry for entry in updates}
            if activate is not None and not (
                activate in entries and entries[activate].available
            ):
                raise NotPublishedError(
                    f"The source {activate!r} cannot be activated: it has no available model."
                )
            sources = [asdict(entry) for entry in entries.values()]
            release.write_json(
                "registry",
                {"active_source": activate or active_source, "sources": sources},
            )

    def activate(self, source: str) -> None:
        self.upsert(activate=source)

    def new_version(self, source: str) -> str:
        return next_version(self.warehouse.parts("models", source))

    def store(self, model: ChurnModel, **documents: Mapping) -> None:
        """Save a model and its JSON metadata documents without registering it for serving."""
        with self.warehouse.publish("models", model.source, model.version) as release:
            model.save(release)
            for name, content in documents.items():
                release.write_json(name, content)

    def register(self, model: ChurnModel) -> None:
        """Register a stored model for serving and activate its source."""
        self.warehouse.current("models", model.source, model.version)
        existing = self.entries().get(model.source)
        run_count = (
            existing.runs + (existing.model_version != model.version) if existing else 1
        )
        entry = SourceEntry(
            model.source,
            model.name,
            model.version,
            run_count,
            utc_now(),
            available=True,
        )
        self.upsert(entry, activate=model.source)

    def deploy(self, model: ChurnModel) -> None:
        """Store an externally trained model and register it for serving."""
        self.store(model)
        self.register(model)

    def adopt(self, model_features: DataFrame, runs: DataFrame) -> None:
        """Import externally trained linear models and the run history that supplies their names and versions."""
        models, entries = import_models_from_runs(model_features, runs)
        for model in models.values():
            self.store(model)
        RunLedger(self.warehouse).add(runs)
        self.upsert(*entries, activate=most_recently_trained(entries))

    def load(self, requested: str | None = None) -> ChurnModel:
        """Load the model serving the requested source, which defaults to the active source."""
        source = self.resolve(requested)
        return ChurnModel.load(
            self.warehouse.current(
                "models", source, self.entries()[source].model_version
            )
        )

    def table(self) -> DataFrame:
        active_source = self.active()
        return create_small_dataframe(
            self.warehouse.spark,
            [
                (*astuple(entry), source == active_source)
                for source, entry in self.entries().items()
            ],
            """model_source string, model_name string, model_version string, runs bigint,
               last_trained_at timestamp_ntz, available boolean, is_active boolean""",
        )

    def _state(self) -> tuple[dict[str, SourceEntry], str | None]:
        release = self.warehouse.find("model_registry")
        state = (
            release.read_json("registry")
            if release
            else {"active_source": None, "sources": []}
        )
        entries = (
            SourceEntry(
                **entry
                | {"last_trained_at": datetime.fromisoformat(entry["last_trained_at"])}
            )
            for entry in state["sources"]
        )
        return {entry.model_source: entry for entry in entries}, state["active_source"]
