"""SQL expressions for timestamps. Values are timezone-naive UTC, so results do not depend on the session time zone."""

from holdfast.functions.sql import literal

_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d(?:\.\d{1,6})?)?\z"
UNKNOWN_MONTH = "NaT"


def parse_timestamp(text: str) -> str:
    """Parse 'yyyy-MM-dd[ HH:mm:ss[.ffffff]]' as a timestamp, returning null for other formats and invalid values."""
    return f"try_cast(if({text} RLIKE {literal(_TIMESTAMP_PATTERN)}, {text}, NULL) AS timestamp_ntz)"


def full_days_between(start: str, end: str, at_least: int) -> str:
    """Count full 24-hour periods (not calendar days) from start to end. Returns null if start is null."""
    return f"if({start} IS NULL, NULL, greatest(({end} - {start}) DIV INTERVAL 1 DAY, {at_least}))"


def microseconds_between(start: str, end: str) -> str:
    return f"(({end} - {start}) DIV INTERVAL '0.000001' SECOND)"


def month_label(timestamp: str) -> str:
    """Format a timestamp as 'yyyy-MM', using ``UNKNOWN_MONTH`` for nulls."""
    return f"coalesce(left(string(date({timestamp})), 7), {literal(UNKNOWN_MONTH)})"
