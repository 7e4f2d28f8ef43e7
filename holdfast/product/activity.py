"""Per-customer product activity metrics.

Events can be heavily skewed towards a single service account, so distinct counts are never computed directly
by customer. Events are first pre-aggregated into *bitmask rows*, one per customer and session, which distribute
evenly across partitions. Session rows are numerous, so they store only their active periods; one extra row per
customer holds the latest event time, active days, features used and summed measures. Weeks, days and features are
encoded as bits, so the final aggregation needs only sums and bitwise ORs. The rare day or feature with no assigned
bit gets its own overflow row.

Duplicate events do not affect the bitmasks, so the same code handles raw, cleaned and streaming events.

An N-day lookback window starts N days before the as-of time (inclusive) and has no upper bound.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from holdfast.functions.sql import (
    array,
    case_when,
    literal,
    aliased_columns,
    with_columns,
)
from holdfast.functions.times import full_days_between
from holdfast.operators.grouping import aggregate_small_groups

# Known product features. Events may reference other features, which are still counted.
FEATURE_CATALOGUE = (
    "core_dashboard",
    "automation",
    "collaboration",
    "reporting",
    "billing",
    "analytics",
)
NEVER_ACTIVE_DAYS = 999
TREND_WEEKS = 8
FREQUENCY_WEEKS = 12

# Layout of a session's `periods` bitmask: bit w for trend week w, followed by one bit for the last 30 days.
_MONTH_BIT = TREND_WEEKS
_DAY_BITS = 63
_CUSTOMER_AGGREGATES = {
    "event_time": "max(event_time)",
    "days": "bit_or(days)",
    "features": "bit_or(features)",
}
# Weeks are equally spaced, so the least-squares slope weights each session by its week's offset from the midpoint.
_WEEK_OFFSETS = [(TREND_WEEKS - 1) / 2 - week for week in range(TREND_WEEKS)]
_REGISTER_BITS, _HIGHEST_RANK = 14, 48


def in_lookback_window(time_column: str, as_of: datetime, days: int) -> str:
    """Return a SQL predicate testing whether ``time_column`` falls in the ``days``-day lookback window."""
    return f"{time_column} >= {literal(as_of - timedelta(days=days))}"


def build_activity_bitmasks(
    events: DataFrame, as_of: datetime, **measures: str
) -> DataFrame:
    """Pre-aggregate events into bitmask rows, summing each expression in ``measures`` per customer.

    Events older than every lookback window set no bits but still count towards the latest event time.
    """
    window_end = literal(as_of)
    in_month = in_lookback_window("event_time", as_of, 30)
    in_quarter = in_lookback_window("event_time", as_of, 90)
    in_trend_window = f"event_time <= {window_end} AND event_time > {literal(as_of - timedelta(weeks=TREND_WEEKS))}"
    week_index = f"int(({window_end} - event_time) DIV INTERVAL 7 DAY)"
    day_index = (
        f"datediff(date(event_time), date({literal(as_of - timedelta(days=30))}))"
    )
    feature_bit_cases = (
        (f"feature_name = {literal(name)}", str(1 << bit))
        for bit, name in enumerate(FEATURE_CATALOGUE)
    )
    # Null indicates a day or feature that must be counted but has no assigned bit.
    bitmask_columns = aliased_columns(
        periods=f"if({in_trend_window}, shiftleft(1, {week_index}), 0) | if({in_month}, {1 << _MONTH_BIT}, 0)",
        days=f"CASE WHEN NOT {in_month} THEN 0L WHEN {day_index} < {_DAY_BITS} THEN shiftleft(1L, {day_index}) END",
        features=f"if({in_quarter}, {case_when(feature_bit_cases)}, 0)",
    )
    in_frequency_window = in_lookback_window("event_time", as_of, 7 * FREQUENCY_WEEKS)
    row_kinds = case_when(
        [
            (
                "days IS NULL OR features IS NULL",
                "array('customer', 'session', 'day', 'feature')",
            ),
            (in_frequency_window, "array('customer', 'session')"),
        ],
        "array('customer')",
    )
    group_keys = aliased_columns(
        session=f"if(kind = 'session' AND {in_frequency_window}, session_id, NULL)",
        other_day="if(kind = 'day' AND days IS NULL, date(event_time), NULL)",
        other_feature="if(kind = 'feature' AND features IS NULL, feature_name, NULL)",
    )
    customer_aggs = _CUSTOMER_AGGREGATES | {
        name: f"sum({expr})" for name, expr in measures.items()
    }
    filtered_aggs = {
        name: f"{expr} FILTER (WHERE kind = 'customer')"
        for name, expr in customer_aggs.items()
    }
    exploded_events = events.select("*", *bitmask_columns).select(
        "*", *aliased_columns(kind=f"explode({row_kinds})")
    )
    return exploded_events.groupBy("customer_id", *group_keys).agg(
        *aliased_columns(periods="bit_or(periods)", **filtered_aggs)
    )


def aggregate_activity_bitmasks(bitmasks: DataFrame, **extra_aggs: str) -> DataFrame:
    """Aggregate to one row per customer with the counts required by ``with_usage_features``, plus ``extra_aggs``."""

    def sum_over_sessions(expr: str) -> str:
        return f"sum(if(session IS NULL, 0, {expr}))"

    offset_terms = (
        f"{literal(offset)} * getbit(periods, {week})"
        for week, offset in enumerate(_WEEK_OFFSETS)
    )
    customer_aggs = aliased_columns(
        last_activity_at="max(event_time)",
        sessions_last_30d=sum_over_sessions(f"getbit(periods, {_MONTH_BIT})"),
        sessions_last_84d="count(session)",
        active_days_last_30d="bit_count(bit_or(coalesce(days, 0))) + count(other_day)",
        feature_usage_count_90d="bit_count(bit_or(coalesce(features, 0))) + count(other_feature)",
        weekly_sessions=array(
            sum_over_sessions(f"getbit(periods, {week})")
            for week in reversed(range(TREND_WEEKS))
        ),
        week_offsets=sum_over_sessions(" + ".join(offset_terms)),
        **extra_aggs,
    )
    return bitmasks.groupBy("customer_id").agg(*customer_aggs)


def compute_usage_counts(events: DataFrame, as_of: datetime) -> DataFrame:
    """Compute per-customer usage counts directly from events, which may contain duplicates."""
    return aggregate_activity_bitmasks(build_activity_bitmasks(events, as_of))


def compute_usage_and_volume(events: DataFrame, as_of: datetime) -> DataFrame:
    """Compute per-customer usage counts and activity volume in a single pass. Events must be deduplicated."""
    in_quarter = in_lookback_window("event_time", as_of, 90)
    bitmasks = build_activity_bitmasks(
        events,
        as_of,
        uses=f"int({in_quarter})",
        clicks=f"if({in_quarter}, events_in_session, 0)",
        minutes=f"if({in_lookback_window('event_time', as_of, 30)}, duration_minutes, NULL)",
    )
    return aggregate_activity_bitmasks(
        bitmasks,
        avg_events_per_session="try_divide(sum(clicks), sum(uses))",
        duration_minutes_last_30d="sum(minutes)",
    )


def unused_feature_count(used_count: str) -> str:
    return f"greatest({len(FEATURE_CATALOGUE)} - {used_count}, 0)"


def with_usage_features(usage_counts: DataFrame, as_of: datetime) -> DataFrame:
    """Derive recency, frequency, adoption and trend features from usage counts (null for customers with no events)."""
    used_count = "coalesce(feature_usage_count_90d, 0)"
    feature_exprs = {
        "recency_days": f"coalesce({full_days_between('last_activity_at', literal(as_of), 0)}, {NEVER_ACTIVE_DAYS})",
        "sessions_last_30d": "coalesce(sessions_last_30d, 0)",
        "active_days_last_30d": "coalesce(active_days_last_30d, 0)",
        "frequency_per_week": f"coalesce(sessions_last_84d, 0) / {FREQUENCY_WEEKS}",
        "feature_usage_count_90d": used_count,
        "feature_adoption_ratio": f"{used_count} / {len(FEATURE_CATALOGUE)}",
        "drop_off_points": unused_feature_count(used_count),
        "weekly_sessions": f"coalesce(weekly_sessions, array_repeat(0L, {TREND_WEEKS}))",
        "activity_trend_slope": f"coalesce(week_offsets, 0) / {literal(sum(offset**2 for offset in _WEEK_OFFSETS))}",
    }
    return with_columns(usage_counts, feature_exprs).drop(
        "last_activity_at", "sessions_last_84d", "week_offsets"
    )


def compute_lifetime_totals(events: DataFrame, as_of: datetime) -> DataFrame:
    """Compute lifetime activity totals for every customer id in the cleaned events."""
    session_aggs = {"event_time": "max(event_time)", "minutes": "sum(duration_minutes)"}
    sessions = aggregate_small_groups(
        events, ["customer_id", "session_id"], session_aggs
    )
    customer_aggs = aliased_columns(
        last_activity_at="max(event_time)",
        total_sessions="count(*)",
        total_minutes="coalesce(sum(minutes), 0)",
        recency_days=full_days_between("max(event_time)", literal(as_of), 0),
    )
    return sessions.groupBy("customer_id").agg(*customer_aggs)


def aggregate_daily_engagement(events: DataFrame) -> DataFrame:
    """Aggregate engagement per customer and ``event_date``. Skewed groups are pre-aggregated by session and by feature."""
    daily_aggs = {
        "activity_rows": "count(*)",
        "sessions": "bigint(size(collect_set(session_id)))",
        "features_used": "bigint(size(collect_set(feature_name)))",
        "total_events": "sum(events_in_session)",
        "last_event_time": "max(event_time)",
    }
    large_group_aggs = {
        "sessions": "count(DISTINCT session_id)",
        "features_used": "count(DISTINCT feature_name)",
    }
    return aggregate_small_groups(
        events, ["customer_id", "event_date"], daily_aggs, large_group_aggs
    )


def estimate_session_counts(events: DataFrame, as_of: datetime) -> DataFrame:
    """Estimate distinct sessions per customer using HyperLogLog, with about 1% error for very active customers.

    Each customer's sketch has one row per non-empty register: usually a few, and at most 16,384. The
    estimate depends only on the registers, so it is unaffected by duplicates or event order.
    """
    window_predicates = {
        "sessions_last_30d": in_lookback_window("event_time", as_of, 30),
        "sessions_last_84d": in_lookback_window(
            "event_time", as_of, 7 * FREQUENCY_WEEKS
        ),
        "total_sessions": "true",
    }
    hashed_events = events.selectExpr(
        "customer_id",
        "event_time",
        f"xxhash64(session_id) | {1 << _HIGHEST_RANK - 1} AS draw",
    )
    register_expr = f"shiftrightunsigned(draw, {64 - _REGISTER_BITS})"
    rank_expr = "bit_count(draw ^ (draw - 1))"
    rank_aggs = {
        name: f"max({rank_expr}) FILTER (WHERE {predicate})"
        for name, predicate in window_predicates.items()
    }
    registers = hashed_events.groupBy(
        "customer_id", *aliased_columns(register=register_expr)
    ).agg(*aliased_columns(latest="max(event_time)", **rank_aggs))
    estimates = aliased_columns(
        last_activity_at="max(latest)",
        **{name: _hll_estimate(name) for name in window_predicates},
    )
    return registers.groupBy("customer_id").agg(*estimates)


def _hll_estimate(rank_column: str) -> str:
    """Return SQL for the HyperLogLog estimate (Flajolet et al., 2007) from the ranks of the non-empty registers."""
    num_registers = 1 << _REGISTER_BITS
    empty_registers = f"({num_registers} - count({rank_column}))"
    # Sum integers rather than floats so the result does not depend on aggregation order.
    harmonic_sum = f"coalesce(sum(shiftleft(1L, {_HIGHEST_RANK} - {rank_column})), 0) / {1 << _HIGHEST_RANK} + {empty_registers}"
    raw_estimate = f"{literal(0.7213 / (1 + 1.079 / num_registers) * num_registers**2)} / ({harmonic_sum})"
    return f"bigint(round(if({raw_estimate} <= 2.5 * {num_registers} AND {empty_registers} > 0, {num_registers} * ln({num_registers} / {empty_registers}), {raw_estimate})))"
