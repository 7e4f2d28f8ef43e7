"""Read CSV exports and JSON Lines files with explicit schemas, and write CSV."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from holdfast.functions.sql import quote_identifier
from holdfast.operators.ordering import with_row_number_by_slice
from holdfast.session import map_concurrently
from holdfast.sources import files
from holdfast.sources.schemas import SCHEMAS

# RFC 4180: quotes are escaped by doubling, and whitespace is part of the value.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write a folder of CSV files, each with a header and small enough for one task to read."""
    df.write.options(
        **CSV_DIALECT, maxRecordsPerFile=_ROWS_PER_FILE, compression=compression
    ).csv(path)


def _normalise_header(name: str) -> str:
    """Normalise a header name to ignore case and underscores, so that 'AgeHH1' matches the column age_hh1."""
    return name.replace("_", "").strip().lower()


def _cast_column(header_name: str, field: StructField) -> str:
    expr = quote_identifier(header_name)
    if isinstance(field.dataType, IntegerType):
        # Exporters often write integers as '3.0' when the column contains nulls.
        expr = f"try_cast({expr} AS double)"
    return f"try_cast({expr} AS {field.dataType.simpleString()}) AS {field.name}"


def _read_and_validate_header(spark: SparkSession, path: str, schema: str) -> list[str]:
    if not files.exists(spark, path):
        raise FileNotFoundError(f"The export {path} is missing.")
    header = spark.read.options(**CSV_DIALECT, multiLine=True).csv(path).columns
    available = set(map(_normalise_header, [*header, "row_id"]))
    if missing := [
        name
        for name in StructType.fromDDL(schema).names
        if _normalise_header(name) not in available
    ]:
        raise ValueError(f"The export {path} lacks the columns {', '.join(missing)}.")
    return header


def _read_validated_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    header: Sequence[str],
    single_line: bool,
    spread: bool = True,
) -> DataFrame:
    reader = spark.read.options(
        **CSV_DIALECT, multiLine=not single_line, enforceSchema=False
    )
    raw_df = reader.schema(
        StructType([StructField(name, StringType()) for name in header])
    ).csv(path)
    target_schema = StructType.fromDDL(schema)
    header_map = {_normalise_header(name): name for name in header}
    columns = [
        _cast_column(name, field)
        for field in target_schema
        if (name := header_map.get(_normalise_header(field.name)))
    ]
    if len(columns) == len(target_schema):
        # Multiline CSV files are not splittable, so rebalance to parallelise downstream work.
        return (
            raw_df.hint("rebalance") if spread and not single_line else raw_df
        ).selectExpr(*columns)
    sliced_df = raw_df.selectExpr(
        *columns, "struct(_metadata.file_path, _metadata.file_block_start) AS _slice"
    )
    return with_row_number_by_slice(sliced_df, [], "row_id").select(
        *target_schema.names
    )


def read_csv(
    spark: SparkSession, path: str, schema: str, single_line: bool = False
) -> DataFrame:
    """Read the columns in ``schema`` from a CSV file or a folder of files with the same header.

    A missing file or column raises immediately; values that cannot be cast become null. If the
    schema declares a ``row_id`` that the export lacks, rows are numbered in file order.

    Quoted values may span lines, so each file is read by a single task. Split large exports into multiple files,
    or set ``single_line`` if no value contains a line break, which makes the files splittable. In files with
    CRLF line endings, Spark also converts CRLF to LF inside values.
    """
    return _read_validated_csv(
        spark, path, schema, _read_and_validate_header(spark, path, schema), single_line
    )


def _resolve_export_path(spark: SparkSession, folder: str, name: str) -> str:
    latest_path = f"{folder}/{name}_latest.csv"
    return latest_path if files.exists(spark, latest_path) else f"{folder}/{name}.csv"


def read_exports(
    spark: SparkSession,
    folder: str,
    names: Sequence[str],
    single_line: Collection[str] = (),
    spread: bool = True,
) -> list[DataFrame]:
    """Read each ``<name>_latest.csv`` (fallback: ``<name>.csv``) like ``read_csv``, validating all headers first.

    ``single_line`` lists the exports with no line breaks inside values. ``spread`` rebalances the other exports
    across the cluster; callers that shuffle the data anyway can disable it.
    """
    exports = {
        name: (spark, _resolve_export_path(spark, folder, name), SCHEMAS[name])
        for name in names
    }
    headers = dict(
        map_concurrently(
            spark, lambda name: (name, _read_and_validate_header(*exports[name])), names
        )
    )
    read_args = [(*exports[name], headers[name], name in single_line) for name in names]
    return map_concurrently(
        spark, lambda args: _read_validated_csv(*args, spread), read_args
    )


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Read scoring requests from JSON Lines files. ``features`` may be a nested object or a JSON-encoded string."""
    return spark.read.schema(SCHEMAS["scoring_requests"]).json(folder)
