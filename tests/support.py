"""Test helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.sources.schemas import SCHEMAS
from holdfast.sources.tables import create_small_dataframe


def get_data_folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@contextmanager
def override_spark_conf(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            spark.conf.unset(key)


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Call ``action`` and return the number of shuffle bytes written by its jobs."""

    def get_total_shuffle_bytes() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def table(
    spark: SparkSession, name: str, rows: Iterable[Mapping], **defaults
) -> DataFrame:
    """Build an input table from partial rows. By default, the first column counts from 1 and the rest are null."""
    columns = StructType.fromDDL(SCHEMAS[name]).names
    full_rows = [
        {**dict.fromkeys(columns), columns[0]: i, **defaults, **row}
        for i, row in enumerate(rows, start=1)
    ]
    return create_small_dataframe(
        spark, [row.values() for row in full_rows], SCHEMAS[name]
    )


def index_by_key(df: DataFrame, *key: str) -> dict:
    """Collect the rows into a dict indexed by the key columns, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {
        row[key[0]] if len(key) == 1 else tuple(row[column] for column in key): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def column(df: DataFrame, expression: str, order: str = "row_id") -> list:
    return [value for (value,) in df.orderBy(order).selectExpr(expression).collect()]


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``folder`` and return the result."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = f"{folder}/{name}.parquet"
            connection.read_parquet(
                f"{path}/*.parquet" if os.path.isdir(path) else path
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sort_rows(arrow_table: pa.Table) -> list[dict]:
    float_columns = [
        field.name for field in arrow_table.schema if pa.types.is_floating(field.type)
    ]
    non_float_columns = [
        name for name in arrow_table.column_names if name not in float_columns
    ]

    def sort_key(row: dict) -> list[str]:
        return [repr(row[name]) for name in non_float_columns] + [
            f"{row[name] or 0:.7f}" for name in float_columns
        ]

    return sorted(arrow_table.to_pylist(), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and within floating-point tolerance."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    schemas = [
        [(field.name, _type_name(field.type)) for field in data.schema]
        for data in (actual, expected)
    ]
    assert schemas[0] == schemas[1], [
        pair for pair in zip(*schemas, strict=False) if pair[0] != pair[1]
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sort_rows(actual), _sort_rows(expected), strict=True
    ):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {expected_row}"
