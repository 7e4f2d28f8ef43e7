"""The deduplicated activity table that incoming events are upserted into.

A duplicate can arrive months after the original, so no watermark can bound the deduplication state,
and a state store would grow as large as the table. Events are deduplicated against the table itself
instead. Event time is part of the key, so a micro-batch only affects the month partitions it contains.
"""

from functools import partial

from pyspark.sql import DataFrame

from holdfast.functions.sql import with_columns
from holdfast.operators.dedupe import keep_first_per_key
from holdfast.product.cleaning import ACTIVITY, parse_and_deduplicate
from holdfast.sources.upserts import UpsertTable
from holdfast.sources.warehouse import Warehouse

# Event month as a yyyyMM integer, e.g. 202601.
MONTH_PARTITION_EXPR = "100 * year(event_date) + month(event_date)"
# Deduplication uses the raw feature name, so it is stored alongside the cleaned one.
_DEDUP_KEY = ("customer_id", "session_id", "delivered_feature", "event_time")


def deduplicate_events(raw_df: DataFrame) -> DataFrame:
    """Return a batch's valid, deduplicated events in the activity table's schema. Durations are left unchanged."""
    valid_df = parse_and_deduplicate(raw_df, ACTIVITY).dropna(
        subset=list(ACTIVITY.required)
    )
    extra_columns = {
        "delivered_feature": "coalesce(feature_name, '')",
        "event_date": "date(event_time)",
    }
    return with_columns(valid_df, {**ACTIVITY.repairs, **extra_columns})


def get_activity_table(warehouse: Warehouse) -> UpsertTable:
    """Return the activity table, partitioned by month and sorted by date and customer.

    Merging keeps the earliest delivery of each event.
    """
    keep_earliest = partial(keep_first_per_key, key=_DEDUP_KEY, order="row_id")
    return UpsertTable(
        warehouse,
        "activity_events",
        keep_earliest,
        MONTH_PARTITION_EXPR,
        sort_by=["event_date", "customer_id"],
        dealt=True,
    )
