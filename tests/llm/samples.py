"""Helpers for building small synthetic test corpora."""

import os
import random
from collections.abc import Iterable, Mapping

import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from holdfast.sources.tables import create_small_dataframe

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé ßa".split()
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "node root key score matches match digest content salt size rank signature count line first kept row note "
    "spans log_weight leftover tile bucket removed lines toxic words a.b"
).split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with generated ones."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = generate_text(rng.randrange(1 << 30), 1)
    return " ".join(words)


def tokenize_words(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower())


def create_documents_df(
    spark: SparkSession, rows: Mapping | Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from IDs and texts, with extra columns that collide with the operators' column names."""
    df = create_small_dataframe(
        spark,
        rows.items() if isinstance(rows, Mapping) else rows,
        "doc_id long, text string",
    )
    return df.repartition(partitions).selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def with_edge_case_rows(texts: Mapping[int, str | None]) -> list[tuple]:
    """Append three rows that must not affect results: an exact duplicate, a duplicate ID with empty text and a null ID."""
    doc_id, text = next((doc_id, text) for doc_id, text in texts.items() if text)
    return [*texts.items(), (doc_id, text), (doc_id, ""), (None, text)]


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for node in nodes}
    for left, right in edges:
        min_root, max_root = sorted((roots[left], roots[right]))
        if min_root != max_root:
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    return roots


def encode_with_reference_tokenizer(
    filename: str, texts: Iterable[str | None], eos_token_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_token_id]
        for text in texts
    ]
