"""Turn raw documents into packed training sequences in five stages, each run on the previous stage's full output.

spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <folder of tables> <output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm.decontamination import drop_contaminated
from holdfast.llm.exact_duplicates import drop_exact_duplicates
from holdfast.llm.near_duplicates import drop_near_duplicates
from holdfast.llm.queries import read_corpus_table, toxicity_model, training_sequences
from holdfast.llm.toxicity import drop_toxic
from holdfast.session import build_session
from holdfast.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in ``sf_dir``. Texts without words are kept."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, keeping the largest id. Null text counts as empty, and null ids are dropped."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group. Texts without words match only themselves."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Texts without words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its token ids and pieces. Null or empty text yields only the end token."""
    return training_sequences(docs)


# Filter stages pass all columns through unchanged, regardless of name. Every stage accepts an empty table.
PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build training sequences from the documents in ``sf_dir``, materializing each filter stage in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = PIPELINE_STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    given = parser.parse_args()
    run_pipeline(build_session(), given.tables).write.parquet(given.output)
