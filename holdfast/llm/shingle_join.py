"""Find candidate text-item pairs by joining on shingles, for item sets too large to broadcast.

A window that meets a similarity threshold contains at least that fraction of the item's weight. It must therefore
contain a shingle from any subset that weighs more than the remaining fraction. The item's rarest shingles form
this subset and are called *anchors* (prefix filtering, Chaudhuri et al., 2006). There are no false negatives.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from holdfast.functions.sql import aliased_columns
from holdfast.llm.arrays import chunk_texts, offsets_to_run_ids
from holdfast.llm.corpus import map_batches
from holdfast.llm.terms import words
from holdfast.operators.joins import salted_join
from holdfast.sources.scratch import Materializer

# A bitmap filter of the anchors drops most text shingles before the shuffle. Saturation only adds false positives.
_FILTER_BITS = 1 << 26


def find_candidate_pairs(
    texts: DataFrame,
    items: DataFrame,
    shingle_words: int,
    threshold: float,
    materialize: Materializer,
) -> DataFrame:
    """Return distinct pairs of text ``digest`` and stored ``item`` number where the text has an anchor of the item."""
    schema = "item long, shingle long, weight long, width long"
    shingles = materialize(
        map_batches(items, partial(_item_shingles, shingle_words), schema)
    )
    shingles_with_counts = salted_join(
        shingles,
        shingles.groupBy("shingle").agg(*aliased_columns(held="count(*)")),
        ["shingle"],
        "item",
    )
    ranked = shingles_with_counts.selectExpr(
        "item",
        "shingle",
        "sum(weight) OVER (PARTITION BY item ORDER BY held, shingle ROWS UNBOUNDED PRECEDING) - weight AS rarer",
        "sum(weight) OVER (PARTITION BY item) AS total",
    )
    anchors = materialize(
        ranked.filter(f"rarer <= total * {1 - threshold + 1e-6}D")
        .select("item", "shingle")
        .distinct()
    )
    widths = [row.width for row in shingles.select("width").distinct().collect()]
    anchor_filter = texts.sparkSession.sparkContext.broadcast(
        _build_anchor_filter(anchors)
    )
    text_shingles = materialize(
        map_batches(
            texts,
            partial(_text_shingles, widths, anchor_filter),
            "digest binary, shingle long",
        )
    )
    return (
        salted_join(text_shingles, anchors, ["shingle"], "digest", "inner")
        .select("digest", "item")
        .distinct()
    )


def _build_anchor_filter(anchors: DataFrame) -> np.ndarray:
    bit_positions = anchors.selectExpr(
        f"pmod(shingle, {_FILTER_BITS}) DIV 64 AS word", "int(pmod(shingle, 64)) AS bit"
    )
    word_masks = (
        bit_positions.groupBy("word")
        .agg(*aliased_columns(bits="bit_or(shiftleft(1L, bit))"))
        .toArrow()
    )
    bitmap = np.zeros(_FILTER_BITS // 64, np.int64)
    bitmap[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return bitmap


def _item_shingles(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[chunk] for batch in batches for chunk in chunk_texts(batch["text"])
    ):
        terms = words(rows["text"]).hashed()
        shingles = terms.shingles(shingle_words)
        item_indices = offsets_to_run_ids(shingles.offsets)
        yield pa.record_batch(
            {
                "item": rows["item"].take(item_indices),
                "shingle": shingles.hashes.view(np.int64),
                "weight": shingles.weights,
                "width": np.minimum(np.diff(terms.offsets), shingle_words)[
                    item_indices
                ],
            }
        )


def _text_shingles(
    widths: Sequence[int], anchor_filter: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[chunk] for batch in batches for chunk in chunk_texts(batch["text"])
    ):
        terms = words(rows["text"]).hashed()
        for shingles in (terms.shingles(width).counted() for width in widths):
            hashes = shingles.hashes.view(np.int64)
            in_filter = (
                anchor_filter.value[hashes % _FILTER_BITS // 64] >> hashes % 64 & 1 == 1
            )
            digests = rows["digest"].take(
                offsets_to_run_ids(shingles.offsets)[in_filter]
            )
            yield pa.record_batch({"digest": digests, "shingle": hashes[in_filter]})
