"""Streaming jobs for raw product activity. Results are independent of micro-batch boundaries."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from holdfast.functions.sql import literal, aliased_columns
from holdfast.operators.joins import salted_join
from holdfast.product import activity, cleaning
from holdfast.product.cleaning import ACTIVITY
from holdfast.product.features import refresh_usage_features
from holdfast.sources.datasets import CUSTOMER_FEATURES, Dataset
from holdfast.sources.upserts import (
    DataFrameTransform,
    UpsertTable,
    keep_latest_per_key,
)
from holdfast.sources.warehouse import NotPublishedError, Warehouse
from holdfast.streaming.events import (
    MONTH_PARTITION_EXPR,
    get_activity_table,
    deduplicate_events,
)
from holdfast.streaming.runner import run_available_now

STREAMED_FEATURES = (
    "recency_days",
    "sessions_last_30d",
    "active_days_last_30d",
    "frequency_per_week",
    "feature_usage_count_90d",
    "feature_adoption_ratio",
    "activity_trend_slope",
)
CUSTOMER_BUCKETS = 4
_CUSTOMER_DAY_KEY = ("customer_id", "event_date")
_VISIT_KEY = (*_CUSTOMER_DAY_KEY, "session_id", "feature_name")
_LONGEST_WINDOW = timedelta(days=90)


def ingest_activity(raw_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert incoming events into the activity table and return its contents."""
    table = get_activity_table(warehouse)
    run_available_now(
        raw_df,
        warehouse,
        "activity_ingest",
        lambda batch_df: table.upsert(deduplicate_events(batch_df)),
    )
    return table.read().select(*ACTIVITY.columns)


def count_daily_engagement(raw_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Incrementally update and return engagement counts per customer and day.

    Detecting duplicates requires the activity table, so this stream also populates it. Run it instead of
    ``ingest_activity``, not alongside it. Each micro-batch recomputes only the affected customer-days.
    """
    activity_table = get_activity_table(warehouse)
    engagement_table = UpsertTable(
        warehouse, "daily_engagement", keep_latest_per_key(*_CUSTOMER_DAY_KEY)
    )

    def process_batch(batch_df: DataFrame) -> None:
        is_first_batch = activity_table.notes() is None
        events, months = activity_table.upsert(deduplicate_events(batch_df))
        if not is_first_batch:
            events = activity_table.read(
                months.__contains__, _make_customer_day_filter(events)
            )
        engagement_table.upsert(activity.aggregate_daily_engagement(events))

    run_available_now(raw_df, warehouse, "daily_engagement", process_batch)
    return engagement_table.read()


def _make_customer_day_filter(events: DataFrame) -> DataFrameTransform:
    # The date range predicate lets the scan use file statistics to skip the other days in a month partition.
    date_range = events.selectExpr("min(event_date)", "max(event_date)").first()
    affected_keys = events.select(*_CUSTOMER_DAY_KEY)
    return lambda df: salted_join(
        df.filter(df.event_date.between(*date_range)),
        affected_keys.distinct(),
        _CUSTOMER_DAY_KEY,
        "row_id",
        "semi",
    )


def _merge_visits(visits: DataFrame) -> DataFrame:
    return visits.groupBy(*_VISIT_KEY).agg(
        *aliased_columns(first_at="min(first_at)", last_at="max(last_at)")
    )


def _get_usage_table(
    warehouse: Warehouse, buckets: int = CUSTOMER_BUCKETS
) -> UpsertTable:
    """Return the table of streamed usage features. The bucket count only affects writes."""
    bucket_expr = f"pmod(xxhash64(customer_id), {buckets})"
    return UpsertTable(
        warehouse,
        "usage_features",
        keep_latest_per_key("customer_id"),
        bucket_expr,
        ["customer_id"],
    )


@dataclass(frozen=True)
class UsageTables:
    """Usage features at an as-of time, and the *visits* needed to recompute them for any other as-of time.

    A visit holds the first and last event time per customer, day, session and product feature, so duplicate
    events do not affect it. Visits are partitioned by month and customer bucket. The number of ``buckets`` is
    fixed when the first micro-batch is written; more buckets reduce the data scanned for a small batch.
    """

    warehouse: Warehouse
    as_of: datetime
    buckets: int

    @property
    def features(self) -> UpsertTable:
        return _get_usage_table(self.warehouse, self.buckets)

    @property
    def visits(self) -> UpsertTable:
        partition_expr = (
            f"concat({MONTH_PARTITION_EXPR}, '_', {self.features.partition})"
        )
        return UpsertTable(
            self.warehouse, "visits", _merge_visits, partition_expr, ["customer_id"]
        )

    def move_to_as_of(self) -> None:
        """Recompute the features from stored visits if they were computed for a different as-of time."""
        metadata = self.features.notes()
        if metadata and metadata["as_of"] != self.as_of.isoformat():
            features = self._features(
                self.visits.read(self._in_windows), self.features.read()
            )
            self.features.replace(features, as_of=self.as_of.isoformat())

    def add(self, raw_df: DataFrame) -> None:
        """Upsert visits from a batch of raw events and recompute features for the affected customers only."""
        is_first_batch = self.features.notes() is None
        events = cleaning.fill_and_normalise(cleaning.parse(raw_df, ACTIVITY), ACTIVITY)
        visit_events = events.select(
            "*",
            *aliased_columns(
                event_date="date(event_time)",
                first_at="event_time",
                last_at="event_time",
            ),
        )
        new_visits, partitions = self.visits.upsert(
            _merge_visits(visit_events), buckets=self.buckets
        )
        visits = new_visits
        existing_features = new_visits.limit(0)
        if not is_first_batch:
            buckets = {name.partition("_")[2] for name in partitions}
            customer_ids = new_visits.select("customer_id").distinct()
            stored_visits = self.visits.read(
                lambda name: self._in_windows(name)
                and name.partition("_")[2] in buckets,
                lambda df: salted_join(
                    df, customer_ids, ["customer_id"], "session_id", "semi"
                ),
            )
            visits = new_visits.unionByName(stored_visits)
            existing_features = self.features.read(
                buckets.__contains__,
                lambda df: df.join(customer_ids, "customer_id", "semi"),
            )
        self.features.upsert(
            self._features(visits, existing_features), as_of=self.as_of.isoformat()
        )

    def _in_windows(self, partition: str) -> bool:
        window_start = self.as_of - _LONGEST_WINDOW
        return (
            int(partition.partition("_")[0])
            >= 100 * window_start.year + window_start.month
        )

    def _features(self, visits: DataFrame, existing_features: DataFrame) -> DataFrame:
        """Compute usage features from visits.

        A ``last_at`` in ``existing_features`` that predates all lookback windows is carried forward for recency.
        """
        events = visits.selectExpr(
            *_VISIT_KEY,
            "explode(array_distinct(array(first_at, last_at))) AS event_time",
        )
        inactive_df = existing_features.filter(
            f"NOT {activity.in_lookback_window('last_at', self.as_of, _LONGEST_WINDOW.days)}"
        )
        events = events.unionByName(
            inactive_df.selectExpr("customer_id", "last_at AS event_time"),
            allowMissingColumns=True,
        )
        counts = activity.compute_usage_counts(events, self.as_of).selectExpr(
            "*", "last_activity_at AS last_at"
        )
        return activity.with_usage_features(counts, self.as_of).select(
            "customer_id", *STREAMED_FEATURES, "last_at"
        )


def upsert_usage_features(
    raw_df: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    buckets: int = CUSTOMER_BUCKETS,
) -> DataFrame:
    """Incrementally update and return the recency, frequency, adoption and trend features at ``as_of``.

    Each source event is read only once, even if a later run uses a different as-of time.
    """
    metadata = UsageTables(warehouse, as_of, buckets).visits.notes()
    tables = UsageTables(warehouse, as_of, metadata["buckets"] if metadata else buckets)
    tables.move_to_as_of()
    run_available_now(raw_df, warehouse, "usage_features", tables.add)
    return tables.features.read().drop("last_at")


def publish_streamed_features(warehouse: Warehouse) -> DataFrame:
    """Merge streamed usage into the latest features and publish a new version for scoring and monitoring.

    No events are read. The stream should have processed all activity, and its as-of time must not
    precede the latest feature snapshot.
    """
    usage_table = _get_usage_table(warehouse)
    feature_store = Dataset(warehouse, CUSTOMER_FEATURES)
    if (metadata := usage_table.notes()) is None:
        raise NotPublishedError(
            f"No usage has been streamed into {warehouse.root} yet."
        )
    latest_df = feature_store.read()
    as_of = datetime.fromisoformat(metadata["as_of"])
    if not latest_df.filter(f"snapshot_date > {literal(as_of)}").isEmpty():
        raise ValueError(
            f"The streamed usage describes {as_of}, which is earlier than the latest features."
        )
    features = refresh_usage_features(
        latest_df, usage_table.read().select("customer_id", *STREAMED_FEATURES), as_of
    )
    return feature_store.save(
        features, metadata={"as_of": as_of.isoformat(), "streamed": STREAMED_FEATURES}
    )
