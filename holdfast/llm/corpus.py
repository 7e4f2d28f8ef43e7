"""Shared helpers for corpus operators: deduplication by id, Arrow tasks, and joins that avoid shuffling text."""

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, expr, max_by, struct

from holdfast.functions.sql import quote_identifier
from holdfast.llm.arrays import CHUNK_BYTES, chunk_texts, release_memory
from holdfast.sources.scratch import materialize
from holdfast.sources.shipping import ship_package

# Document text as passed to Python tasks: never null, and with invalid UTF-8 replaced.
TEXT_EXPR = "make_valid_utf8(coalesce(string(text), ''))"
MOST_BROADCAST_NUMBERS = 2_000_000
# Estimated overhead per side table row, excluding its text.
_ROW_BYTES = 100


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that use it as a unique key.

    Rows with a null id are dropped. Among rows that share an id, the one whose text sorts last is
    kept. The initial check for duplicates reads only the id column.
    """
    valid_docs = documents.filter("doc_id IS NOT NULL")
    duplicate_ids = (
        valid_docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if not duplicate_ids.count():
        return valid_docs
    duplicate_ids = prepare_for_join(duplicate_ids)
    row_struct = struct(*map(quote_identifier, valid_docs.columns))
    deduplicated = (
        valid_docs.join(duplicate_ids, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(max_by(row_struct, expr(TEXT_EXPR)).alias("row"))
    )
    return deduplicated.select("row.*").unionByName(
        valid_docs.join(duplicate_ids, "doc_id", "anti")
    )


def broadcast_if_small(
    df: DataFrame, values_per_row: str = "1", otherwise: str | None = None
) -> DataFrame:
    """Mark a materialized numeric table for a broadcast join if its total value count is small enough.

    Larger tables are left to a shuffle join, with ``otherwise`` as an optional join strategy hint.
    """
    total_values = df.selectExpr(f"coalesce(sum({values_per_row}), 0)").first()[0]
    if total_values <= MOST_BROADCAST_NUMBERS:
        return broadcast(df)
    return df.hint(otherwise) if otherwise else df


def prepare_for_join(ids: DataFrame, values_per_row: str = "1") -> DataFrame:
    """Materialize a narrow table of document metadata for a join with the texts, broadcasting it if small."""
    return broadcast_if_small(materialize(ids), values_per_row)


def exclude_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``ids``, preserving the input schema."""
    return documents.join(
        prepare_for_join(ids.select("doc_id")), "doc_id", "anti"
    ).select(*map(quote_identifier, documents.columns))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Ship this package and run ``mapInArrow``. Workers are reused, so unused memory is released before and after."""

    def run_with_cleanup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from func(batches)
        release_memory()

    ship_package(df.sparkSession)
    return df.mapInArrow(run_with_cleanup, schema)


def map_text_column(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF, in chunks of whole texts. No other column is sent to Python."""

    @arrow_udf(result_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in chunk_texts(texts, chunk_bytes)]
        )

    ship_package(spark)
    return text_udf(expr(TEXT_EXPR))


def _iter_shards(side: DataFrame, shard_bytes: int) -> Iterator[list[Row]]:
    shard, size = [], 0
    for row in side.toLocalIterator():
        if size >= shard_bytes:
            yield shard
            shard, size = [], 0
        shard.append(row)
        size += _ROW_BYTES + sum(len(value) for value in row if isinstance(value, str))
    yield shard


def apply_sharded_index(
    df: DataFrame,
    side: DataFrame,
    shard_bytes: int,
    index: Callable[[Sequence[Row]], Any],
    apply_index: Callable[[DataFrame, Broadcast], DataFrame],
) -> DataFrame:
    """Apply a broadcast ``index`` of a side table to all rows of ``df``, without shuffling them.

    Each index covers up to roughly ``shard_bytes`` of the side table. A larger table takes one pass over
    ``df`` per shard, with results materialized between passes so that executors hold one index at a time.
    """
    sc = df.sparkSession.sparkContext
    ship_package(df.sparkSession)
    for shard_id, shard in enumerate(_iter_shards(side, shard_bytes)):
        df = apply_index(
            materialize(df) if shard_id else df, sc.broadcast(index(shard))
        )
    return df


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
