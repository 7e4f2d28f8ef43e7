"""Predefined queries that apply each corpus operator to a whole table.

They take a session and a folder with ``documents``, ``labels``, ``benchmark`` and ``pages`` as Parquet.
"""

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm.corpus import prepare_for_join
from holdfast.llm.decontamination import with_benchmark_matches
from holdfast.llm.exact_duplicates import exact_duplicate_groups
from holdfast.llm.importance import resample
from holdfast.llm.line_duplicates import drop_duplicate_lines
from holdfast.llm.near_duplicates import near_duplicate_classes
from holdfast.llm.packing import PackingSettings, pack_sequences
from holdfast.llm.repeated_spans import remove_repeated_spans
from holdfast.llm.token_files import read_token_files, write_token_files
from holdfast.llm.tokenizer import ID_TYPE, tokenizer_path
from holdfast.llm.toxicity import THRESHOLD, ToxicityModel, with_toxicity
from holdfast.llm.toxicity_training import fit_toxicity
from holdfast.llm.url_filter import ALLOW, BLOCK, RULES_SCHEMA, apply_url_rules
from holdfast.sources.scratch import create_scratch_folder
from holdfast.sources.tables import create_small_dataframe

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
# Selects the third of the documents that is held out from toxicity model training.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 3 = 1"
SELECTION_FRACTION = 0.8


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the folder's labelled documents, excluding the holdout set."""
    labels = read_corpus_table(spark, folder, "labels").filter(
        f"NOT {HOLDOUT_CONDITION}"
    )
    return fit_toxicity(read_corpus_table(spark, folder, "documents"), labels)


def training_sequences(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 2,048 word-level tokens, using id 1 as the end-of-document token."""
    return pack_sequences(
        documents,
        tokenizer_path("word_bpe_49k.json", tokenizer_folder),
        PackingSettings(end_id=1),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and highest similarity."""
    documents, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return with_benchmark_matches(documents, benchmark).selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "coalesce(array_max(matches.similarity), 0) AS similarity",
        "matches",
    )


def token_file_digests(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Write all documents as byte-level token files, and read back the position and checksum of their token ids."""
    output_folder = create_scratch_folder(spark, "tokens")
    tokenizer = tokenizer_path("byte_bpe_50k.json", tokenizer_folder)
    write_token_files(
        read_corpus_table(spark, folder, "documents"),
        output_folder,
        tokenizer,
        end_id=0,
    )
    return read_token_files(spark, output_folder).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep."""
    return near_duplicate_classes(read_corpus_table(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    return drop_duplicate_lines(read_corpus_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    scored = with_toxicity(
        read_corpus_table(spark, folder, "documents"), toxicity_model(spark, folder)
    )
    return scored.selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {THRESHOLD}D) AS predicted",
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with identical text and flag the one with the largest id as kept."""
    groups = exact_duplicate_groups(read_corpus_table(spark, folder, "documents"))
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def quality_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's importance against those labelled high quality, and flag whether resampling selects it."""
    documents = read_corpus_table(spark, folder, "documents")
    high_quality_ids = prepare_for_join(
        read_corpus_table(spark, folder, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )
    return resample(
        documents,
        documents.join(high_quality_ids, "doc_id", "semi"),
        SELECTION_FRACTION,
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences, and list every piece with the checksum of its packed token ids."""
    sequences = training_sequences(
        read_corpus_table(spark, folder, "documents"), tokenizer_folder
    )
    checksum_expr = f"crc32(substr(ids, `offset` * {ID_TYPE.itemsize} + 1, length * {ID_TYPE.itemsize})) AS ids_crc32"
    pieces = sequences.selectExpr("sequence_id", "ids", "inline(pieces)")
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        checksum_expr,
        "doc_tokens",
        "sequence_id",
        "`offset`",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the allow or block verdict and matching rule for each page's URL. Unmatched URLs are allowed."""
    verdicts = apply_url_rules(
        read_corpus_table(spark, folder, "pages"),
        create_small_dataframe(spark, URL_RULES, RULES_SCHEMA).coalesce(1),
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def repeated_span_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated spans of 100 or more bytes, and return each document's removal counts and output digest."""
    return remove_repeated_spans(
        read_corpus_table(spark, folder, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
