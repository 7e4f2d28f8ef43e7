"""Intermediate results, stored in the cluster's shared checkpoint folder so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources import files

Materializer = Callable[[DataFrame], DataFrame]

_FOLDER_LOCK = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder set in ``spark.checkpoint.dir``. The setting is optional only in local mode."""
    context = spark.sparkContext
    configured_folder = spark.conf.get("spark.checkpoint.dir", None)
    with _FOLDER_LOCK:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(configured_folder or _create_local_folder(spark))
    return configured_folder or context.getCheckpointDir()


def _create_local_folder(spark: SparkSession) -> str:
    """Create a temporary folder for a local-mode session. It is deleted when the application exits."""
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    folder = Path(tempfile.gettempdir(), f"holdfast-{uuid.uuid4().hex}").as_uri()
    files.create_temporary_folder(spark, folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder under the shared folder. It is deleted when the application exits."""
    folder = new_scratch_path(spark, prefix)
    files.create_temporary_folder(spark, folder)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage, preserving partitioning and row order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse across multiple actions.

    Uses Parquet rather than a checkpoint, so downstream reads benefit from column pruning and the
    planner has accurate size statistics when choosing a join strategy.
    """
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession, "stage"))


@contextmanager
def staging(spark: SparkSession, **options: str) -> Iterator[Materializer]:
    """Yield a ``materialize`` variant for large intermediate results. Its files are deleted when the context exits.

    ``options`` are passed to Spark's Parquet writer.
    """
    folder = new_scratch_path(spark, "staging")
    cleanup = files.create_temporary_folder(spark, folder)
    try:
        yield lambda rows: _write_and_reload(
            rows, f"{folder}/{uuid.uuid4().hex}", **options
        )
    finally:
        cleanup()


def _write_and_reload(rows: DataFrame, empty_folder: str, **options: str) -> DataFrame:
    rows.write.mode("append").options(**options).parquet(empty_folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(empty_folder)
