"""Distribute this package to the Python workers of a cluster that does not have it installed."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from holdfast.sources import files, scratch

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-tasks.zip"
_SHIPPING_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and ship it to the executors, once per application.

    Skipped when running from an archive, since the executors already have it.
    """
    context = spark.sparkContext
    with _SHIPPING_LOCK:
        if not _PACKAGE_DIR.is_dir() or any(
            path.endswith(_ARCHIVE_NAME) for path in context.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{scratch.create_scratch_folder(spark, 'code')}/{_ARCHIVE_NAME}"
        files.write_bytes(spark, path, buffer.getvalue())
        context.addPyFile(files.qualify_path(spark, path))
