"""Read Parquet tables and move small data, such as statistics and model parameters, to and from the driver."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.sources import files
from holdfast.sources.schemas import SCHEMAS

# In compressed bytes: the minimum input that justifies a task for expensive rows, and the scan's own split size.
_FEWEST_BYTES_PER_TASK = 256 << 10
_BYTES_PER_SPLIT = 16 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_repartitioned(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with enough parallelism for expensive per-row processing.

    A table with too few splits to use all cores is repartitioned by its ID column. Large tables are not shuffled.
    """
    df = read_table(spark, folder, name)
    parallelism = spark.sparkContext.defaultParallelism
    size_bytes = files.size(spark, f"{folder}/{name}.parquet")
    num_tasks = min(size_bytes // _FEWEST_BYTES_PER_TASK, parallelism)
    return (
        df.repartition(num_tasks, df.columns[0])
        if num_tasks > 1 and size_bytes < parallelism * _BYTES_PER_SPLIT
        else df
    )


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as one per feature. Uses Arrow so reading needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as model parameters. Raise ``ValueError`` if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit:,} {description}.")
    return rows
