"""Constants and settings shared across jobs."""

from dataclasses import dataclass
from datetime import UTC, datetime

PRODUCT = "demo"
TELECOM = "telecom"
# Model sources, in tie-breaking order.
MODEL_SOURCES = (PRODUCT, TELECOM)

# On-demand scores are logged under one batch ID; scheduled runs use their start time.
REQUEST_BATCH = "api_request"
VERSION_FORMAT = "%Y%m%d_%H%M%S"

# Defaults for the predefined queries. Jobs take the as-of date and batch ID as arguments.
DEFAULT_AS_OF = datetime(2026, 1, 15)
DEFAULT_BATCH = "20260115_020000"
DEFAULT_SUBSCRIBER_BATCH = "20260115_040000"

DECISION_THRESHOLD = 0.5
SEED = 42


@dataclass(frozen=True)
class RiskThresholds:
    """Minimum churn probabilities for the medium and high risk segments."""

    medium: float = 0.4
    high: float = 0.7


@dataclass(frozen=True)
class SplitSettings:
    """Settings for splitting labelled rows into a test set and cross-validation folds."""

    test_share: float = 0.2
    folds: int = 5
    seed: int = SEED


@dataclass(frozen=True)
class FitSettings:
    """The random seed for all estimators and the maximum number of training rows (None for no limit).

    A random forest grows with its training set and is held on the Spark driver, so larger tables are downsampled
    to ``max_rows``, stratified by class using a seeded hash. Scores and metrics still cover every row.
    """

    seed: int = SEED
    max_rows: int | None = 250_000


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all timestamps in the tables."""
    return datetime.now(UTC).replace(tzinfo=None)
