"""Exact document deduplication, using a three-stage aggregation to avoid skew from large duplicate groups.

Each task first combines its own duplicates map-side. The results are aggregated by digest and salt, and then
across the salts of each digest. A rare digest has only one salt and skips the last stage, so most text is
shuffled only once.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    sha2,
    spark_partition_id,
    unhex,
    when,
)

from holdfast.functions.sql import aliased_columns
from holdfast.llm.corpus import deduplicate_by_id, exclude_ids
from holdfast.operators.joins import salted_join
from holdfast.sources.scratch import materialize

NUM_SALTS = 64
# A digest is salted if it covers more than 1 / _MAX_SALTED_KEYS of all rows, which caps the number of salted keys.
_MAX_SALTED_KEYS = 100_000


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


def identity_normaliser(text: Column) -> Column:
    return text


def exact_duplicate_groups(
    documents: DataFrame,
    normalise: Callable[[Column], Column] = identity_normaliser,
    digest: Callable[[Column], Column] = sha256,
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Return each ``doc_id`` with its group's ``keep_id`` and ``group_size``, a ``kept`` flag and its ``digest``.

    Among texts that are equal after ``normalise``, the one with the largest id is kept. Every stage compares the
    full text, so the groups are correct even if digests collide. No Python runs on the executors.

    Null text is treated as empty, and empty texts form a regular group. Ids are handled as in
    ``deduplicate_by_id``. Other columns are ignored, and empty input returns no rows.
    """
    return _build_duplicate_groups(
        deduplicate_by_id(documents), normalise, digest, salts
    )


def drop_exact_duplicates(
    documents: DataFrame, normalise: Callable[[Column], Column] = identity_normaliser
) -> DataFrame:
    """Return the documents kept by ``exact_duplicate_groups``, with all their columns."""
    documents = deduplicate_by_id(documents)
    return exclude_ids(
        documents,
        _build_duplicate_groups(documents, normalise, sha256, NUM_SALTS).filter(
            "NOT kept"
        ),
    )


def _build_duplicate_groups(
    documents: DataFrame,
    normalise: Callable[[Column], Column],
    digest: Callable[[Column], Column],
    salts: int,
) -> DataFrame:
    content = normalise(expr("coalesce(string(text), '')")).alias("content")
    contents = documents.select(col("doc_id").cast("long"), content).withColumn(
        "digest", digest(col("content"))
    )
    digests = materialize(contents.drop("content"))
    hot_keys = (
        digests.groupBy("digest")
        .count()
        .filter(f"count > {max(digests.count() // _MAX_SALTED_KEYS, 1)}")
    )
    salt = when(col("count").isNotNull(), spark_partition_id() % salts)
    salted = contents.join(broadcast(hot_keys), "digest", "left").withColumn(
        "salt", salt
    )
    # The map side of this aggregation emits one row per text and task; the reduce side merges them per salt.
    partial_groups = salted.groupBy("digest", "salt", "content").agg(
        *aliased_columns(
            keep_id="max(doc_id)", group_size="count(*)", has_rivals="count(salt) > 0"
        )
    )
    salted_groups = partial_groups.filter("has_rivals").groupBy("digest", "content")
    merged = salted_groups.agg(
        *aliased_columns(keep_id="max(keep_id)", group_size="sum(group_size)")
    ).drop("content")
    groups = materialize(
        merged.union(partial_groups.filter("NOT has_rivals").select(merged.columns))
    )
    members = _assign_groups(contents, digests, groups)
    return members.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "digest"
    )


def _assign_groups(
    contents: DataFrame, digests: DataFrame, groups: DataFrame
) -> DataFrame:
    """Join each document to its group by digest, comparing the full text only where digests collide."""
    candidates = salted_join(digests, groups, ["digest"], "doc_id", "inner")
    collisions = groups.groupBy("digest").count().filter("count > 1").select("digest")
    if not collisions.count():
        return candidates
    ambiguous, unambiguous = (
        salted_join(candidates, collisions, ["digest"], "doc_id", how)
        for how in ("semi", "anti")
    )
    kept_contents = contents.selectExpr("doc_id AS keep_id", "content")
    with_content = ambiguous.join(contents.drop("digest"), "doc_id")
    verified = salted_join(
        with_content, kept_contents, ["keep_id", "content"], "doc_id", "semi"
    )
    return unambiguous.unionByName(verified.drop("content"))
