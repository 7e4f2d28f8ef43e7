"""Read file streams and run streaming queries with the available-now trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.exports import CSV_DIALECT
from holdfast.sources.schemas import SCHEMAS
from holdfast.sources.warehouse import Warehouse

FILE_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {},
    "csv": {**CSV_DIALECT, "multiLine": True, "enforceSchema": False},
}
# Cap the input per micro-batch so that little work is lost if a query is interrupted during a backlog.
BATCH_BYTES = 64 << 30


def read_file_stream(
    spark: SparkSession,
    path: str,
    table: str,
    file_format: str = "parquet",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the files arriving in a folder, using the declared schema of ``table``."""
    # Override maxFileAge: by default, Spark ignores new files whose modification time is more than a week old.
    options = {
        **FILE_FORMAT_OPTIONS[file_format],
        "maxBytesPerTrigger": batch_bytes,
        "maxFileAge": "36500d",
    }
    return (
        spark.readStream.schema(SCHEMAS[table])
        .format(file_format)
        .options(**options)
        .load(path)
    )


def read_table_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` as a stream. Uses a glob so that the path can be a file or a folder."""
    return read_file_stream(spark, f"{folder}/{{{table}.parquet}}", table)


def run_available_now(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame], object],
) -> None:
    """Pass all input added since the last run to ``process_batch`` in micro-batches, then stop.

    The checkpoint is stored in the warehouse alongside the tables. Spark replays an unfinished
    micro-batch on restart, so ``process_batch`` must be idempotent.
    """
    writer = stream.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )
    query = (
        writer.option("checkpointLocation", warehouse.folder("streams", name))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
