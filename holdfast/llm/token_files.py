"""Read and write a corpus as binary token files for a training data loader.

    <folder>/shard-<number>-<attempt>.tokens   consecutive doc_id ranges, in the ``token_shards`` format
    <folder>/manifest/                         Parquet: shard, file, n_documents, n_tokens and start per shard

Each task attempt writes its own file, and the manifest lists only the files from attempts that Spark
accepted. A lost executor can therefore leave an orphaned file, but cannot corrupt the corpus.
"""

import math
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from holdfast.llm.arrays import to_binary_array, chunk_texts, chunk_runs
from holdfast.llm.corpus import TEXT_EXPR, map_batches
from holdfast.llm.token_shards import CHUNK_IDS, DocumentBatch, ShardReader, write_shard
from holdfast.llm.tokenizer import ENCODING_BYTES, encoder
from holdfast.operators.ordering import with_running_totals
from holdfast.session import get_shuffle_partitions
from holdfast.sources import files
from holdfast.sources.scratch import staging

SHARD_BYTES = 512 << 20

_SHARDS_SCHEMA = "shard long, file string, n_documents long, n_tokens long"
_SHARDS_PER_SLICE = 1024
_IDS_PER_BATCH = 1 << 21


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    chunk_ids: int = CHUNK_IDS,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    The folder can be on any file system accessible to both Spark and Arrow, and must not already contain a corpus.
    Shards average ``shard_bytes`` of text, which bounds the data each task sorts and the work redone on a retry.
    Smaller shards are used if shuffle partitions would otherwise be idle.

    A null or empty text produces only ``end_id``. Rows with a null ``doc_id`` are dropped, and rows with duplicate
    ids are all written, ordered by text. Other columns are ignored. An empty DataFrame produces an empty
    manifest.
    """
    spark = documents.sparkSession
    uri = files.qualify_path(documents.sparkSession, folder)
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} holds a corpus already.")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[DocumentBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"], ENCODING_BYTES):
                yield batch["doc_id"][chunk].to_numpy(), *encoder(
                    tokenizer_file
                ).encode(batch["text"][chunk], end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        shard_id, (file_system, path) = (
            TaskContext.get().partitionId(),
            FileSystem.from_uri(uri),
        )
        name = f"shard-{shard_id:06d}-{uuid.uuid4().hex[:12]}.tokens"
        file_system.create_dir(path)
        with file_system.open_output_stream(f"{path}/{name}") as stream:
            n_documents, n_tokens = write_shard(
                stream, encode_batches(chain([first_batch], batches)), chunk_ids
            )
        yield pa.record_batch(
            {
                "shard": [shard_id],
                "file": [name],
                "n_documents": [n_documents],
                "n_tokens": [n_tokens],
            }
        )

    texts_df = documents.selectExpr(
        "bigint(doc_id) AS doc_id", f"{TEXT_EXPR} AS text"
    ).filter("doc_id IS NOT NULL")
    total_bytes = texts_df.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    num_partitions = max(
        math.ceil(total_bytes / shard_bytes), get_shuffle_partitions(spark)
    )
    sorted_df = texts_df.repartitionByRange(
        num_partitions, "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    with staging(spark) as stage:
        shards_df = stage(
            map_batches(sorted_df, write_partition, _SHARDS_SCHEMA)
        ).selectExpr("*", f"shard DIV {_SHARDS_PER_SLICE} AS slice")
        totals_df = with_running_totals(
            shards_df, [], "slice", "shard", {"through": "n_tokens"}
        )
        manifest_df = totals_df.selectExpr(
            "shard", "file", "n_documents", "n_tokens", "through - n_tokens AS start"
        )
        manifest_df.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (corpus token offset), ``n_tokens`` and binary ``ids``."""
    uri = files.qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(uri)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            with file_system.open_input_file(f"{path}/{shard['file']}") as stream:
                yield from _read_document_batches(ShardReader(stream), shard["start"])

    manifest_df = spark.read.schema(f"{_SHARDS_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )
    partitioned_df = manifest_df.repartitionById(
        max(manifest_df.count(), 1), manifest_df.shard.cast("int")
    )
    return map_batches(
        partitioned_df,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _read_document_batches(reader: ShardReader, start: int) -> Iterator[pa.RecordBatch]:
    for batch in chunk_runs(reader.offsets, _IDS_PER_BATCH):
        offsets = reader.offsets[batch.start : batch.stop + 1]
        ids = to_binary_array(reader.ids(offsets[0], offsets[-1]), offsets - offsets[0])
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids[batch],
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": ids,
            }
        )
