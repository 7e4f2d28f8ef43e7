"""Versioned datasets, such as the feature store, with a ledger of version metadata."""

import json
import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from holdfast.functions.sql import literal, aliased_columns
from holdfast.settings import VERSION_FORMAT, utc_now
from holdfast.sources.warehouse import NotPublishedError, Warehouse

CUSTOMER_FEATURES = "customer_features"
TELECOM_TRAIN = "telecom_train"
TELECOM_HOLDOUT = "telecom_holdout"
TELECOM_LOOKUP = "telecom_lookup"


def next_version(existing: Iterable[str]) -> str:
    """Return the current time as a version string, advanced if needed to follow all existing timestamp versions."""
    times = (
        datetime.strptime(version, VERSION_FORMAT)
        for version in existing
        if re.fullmatch(r"\d{8}_\d{6}", version)
    )
    return max([utc_now(), *(time + timedelta(seconds=1) for time in times)]).strftime(
        VERSION_FORMAT
    )


@dataclass(frozen=True)
class Dataset:
    """A versioned dataset. The latest version is the one that sorts highest, regardless of write order."""

    warehouse: Warehouse
    name: str

    def versions(self) -> list[str]:
        return list(self.warehouse.parts("datasets", self.name))

    def save(
        self, df: DataFrame, version: str | None = None, metadata: dict | None = None
    ) -> DataFrame:
        """Publish a DataFrame together with its ledger entry and return the stored data.

        If ``version`` is omitted, a new latest version is created. An existing version is overwritten.
        """
        version = version or next_version(self.versions())
        with self.warehouse.publish("datasets", self.name, version) as release:
            stored_df = release.write("rows", df)
            ledger_columns = aliased_columns(
                dataset_name=literal(self.name),
                version=literal(version),
                created_at=literal(utc_now()),
                file_path=literal(f"{release.path}/rows"),
                row_count="count(*)",
                metadata_json=literal(json.dumps(metadata or {})),
            )
            release.write("ledger", stored_df.agg(*ledger_columns))
        return stored_df

    def read(self, version: str | None = None) -> DataFrame:
        """Read the given version, defaulting to the latest."""
        version = version or max(self.versions(), default=None)
        if version is None:
            raise NotPublishedError(
                f"The dataset {self.name} has no version in {self.warehouse.root}."
            )
        return self.warehouse.current("datasets", self.name, version).read("rows")

    def ledger(self) -> DataFrame:
        """Return one row per version with its creation time, path and row count."""
        return self.warehouse.read_parts("datasets", self.name, table="ledger")
