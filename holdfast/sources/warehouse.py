"""Versioned storage for job outputs.

Data is never overwritten. A job writes a *release* to a new folder and adds a commit marker once all
files are written; readers use the latest release with a marker. An interrupted job therefore leaves
the previous release in use, and the tables of a release become visible atomically.

    <root>/<name>/<sequence>-<id>/...          replaced in full, e.g. a report
    <root>/<name>/<part>/<sequence>-<id>/...   one part per version or batch, e.g. a log
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from holdfast.session import map_concurrently
from holdfast.sources import files, scratch
from holdfast.sources.exports import write_csv

# Published tables are long-lived, which justifies stronger compression than Spark's default.
TABLE_WRITE_OPTIONS = {"compression": "zstd"}
_PUBLISHED_MARKER = "_PUBLISHED"


def _escape_folder_name(name: str) -> str:
    """Percent-encode a name, such as a batch ID, so Spark cannot treat it as a nested path, glob or hidden folder."""
    if not name:
        raise ValueError("A name in the warehouse must not be empty.")
    escaped = quote(name, safe="")
    return f"%{ord(escaped[0]):X}{escaped[1:]}" if escaped[0] in "._" else escaped


class NotPublishedError(FileNotFoundError):
    """Raised when a required upstream output has not been published."""


@dataclass(frozen=True)
class Release:
    """A folder of tables and documents that are published together."""

    spark: SparkSession
    path: str

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[1]

    @property
    def sequence(self) -> int:
        return int(self.name.split("-")[0])

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write a table and return a DataFrame backed by the written files."""
        df.write.options(**TABLE_WRITE_OPTIONS).parquet(f"{self.path}/{table}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{table}")

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write multiple tables concurrently and return the reloaded DataFrames by name."""
        written_dfs = map_concurrently(
            self.spark, lambda table: self.write(table, tables[table]), tables
        )
        return dict(zip(tables, written_dfs, strict=True))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{table}")

    def write_csv(self, report: str, df: DataFrame, compression: str = "none") -> None:
        write_csv(df, self.csv_path(report), compression)

    def csv_path(self, report: str) -> str:
        return f"{self.path}/{report}.csv"

    def write_json(self, document: str, content: Any) -> None:
        files.write_text(
            self.spark,
            f"{self.path}/{document}.json",
            json.dumps(content, indent=2, default=str),
        )

    def read_json(self, document: str) -> Any:
        return json.loads(files.read_text(self.spark, f"{self.path}/{document}.json"))


@dataclass(frozen=True)
class Warehouse:
    """Published releases under one root folder. Assumes a single writer per name at a time."""

    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Warehouse":
        """Return an empty warehouse in the cluster's shared folder, for a one-off run."""
        return cls(spark, scratch.new_scratch_path(spark, "warehouse"))

    def folder(self, *name: str) -> str:
        return "/".join((self.root.rstrip("/"), *map(_escape_folder_name, name)))

    @contextmanager
    def publish(self, *name: str) -> Iterator[Release]:
        """Yield an empty release that becomes current if the context exits without an error.

        To prevent lost updates, the commit fails if another job published the same name in the meantime.
        """
        previous_release = self.find(*name)
        sequence = previous_release.sequence + 1 if previous_release else 1
        release = Release(
            self.spark, f"{self.folder(*name)}/{sequence:08d}-{uuid.uuid4().hex[:12]}"
        )
        yield release
        if self.find(*name) != previous_release:
            raise RuntimeError(
                f"Another job has published {self.folder(*name)} meanwhile. Run this one again."
            )
        files.write_text(self.spark, f"{release.path}/{_PUBLISHED_MARKER}", "")

    def find(self, *name: str) -> Release | None:
        """Return the latest published release for ``name``, or None if there is none."""
        paths = (
            f"{self.folder(*name)}/{release}"
            for release in reversed(files.names(self.spark, self.folder(*name)))
        )
        published = (
            Release(self.spark, path)
            for path in paths
            if files.exists(self.spark, f"{path}/{_PUBLISHED_MARKER}")
        )
        return next(published, None)

    def current(self, *name: str) -> Release:
        release = self.find(*name)
        if release is None:
            raise NotPublishedError(f"Nothing is published at {self.folder(*name)}.")
        return release

    def parts(self, *name: str) -> dict[str, Release]:
        """Return the current release of each part under ``name``, sorted by part name."""
        markers = files.glob_paths(
            self.spark, f"{self.folder(*name)}/*/*/{_PUBLISHED_MARKER}"
        )
        published = (
            Release(self.spark, marker.removesuffix(f"/{_PUBLISHED_MARKER}"))
            for marker in markers
        )
        latest_by_part = {
            unquote(release.path.split("/")[-2]): release for release in published
        }
        return dict(sorted(latest_by_part.items()))

    def read_parts(self, *name: str, table: str) -> DataFrame:
        """Read ``table`` from all parts into a single DataFrame."""
        paths = [f"{release.path}/{table}" for release in self.parts(*name).values()]
        if not paths:
            raise NotPublishedError(f"Nothing is published at {self.folder(*name)}.")
        return self.spark.read.parquet(*paths)
