"""Tests for the built-in corpus queries and the pipeline, on sample and empty tables."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from holdfast.llm import plain_sql, queries
from holdfast.session import map_concurrently
from holdfast.sources.scratch import materialize
from tests.llm.samples import (
    create_documents_df,
    encode_with_reference_tokenizer,
    tokenize_words,
)
from tests.llm.test_near_duplicates import expected_clusters
from tests.llm.test_repeated_spans import expected_spans
from tests.support import assert_same_rows, index_by_key, get_data_folder


def sample(table_name: str, key: str, column: str, scale: str = "sf0.001") -> dict:
    return {
        row[key]: row[column]
        for row in pq.read_table(
            f"{get_data_folder(scale)}/{table_name}.parquet"
        ).to_pylist()
    }


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def find_contaminated_doc_ids(texts: dict) -> set[int]:
    items = [
        " ".join(tokenize_words(item))
        for item in sample("benchmark", "item_id", "text").values()
    ]
    return {
        doc_id
        for doc_id, text in texts.items()
        if any(map(" ".join(tokenize_words(text)).__contains__, items))
    }


@pytest.fixture(scope="module")
def texts():
    return dict(sorted(sample("documents", "doc_id", "text").items()))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicates, plain_sql.EXACT_DUPLICATES_SQL),
        (queries.url_verdicts, plain_sql.URL_VERDICTS_SQL),
    ],
    ids=["exact_duplicates", "url_verdicts"],
)
def test_query_matches_reference_sql(spark, query, statement):
    with duckdb.connect() as connection:
        for name in queries.SCHEMAS:
            connection.read_parquet(
                f"{get_data_folder('sf0.001')}/{name}.parquet"
            ).create_view(name)
        assert_same_rows(
            query(spark, get_data_folder("sf0.001")),
            connection.sql(statement).to_arrow_table(),
        )


def test_token_file_digests(spark, texts):
    expected, start = [], 0
    for doc_id, ids in zip(
        texts,
        encode_with_reference_tokenizer("byte_bpe_50k.json", texts.values(), 0),
        strict=True,
    ):
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert (
        sorted(queries.token_file_digests(spark, get_data_folder("sf0.001")).collect())
        == expected
    )


def test_packed_pieces(spark, texts):
    token_ids = dict(
        zip(
            texts,
            encode_with_reference_tokenizer("word_bpe_49k.json", texts.values(), 1),
            strict=True,
        )
    )
    pieces = queries.packed_pieces(spark, get_data_folder("sf0.001")).collect()
    assert all(
        piece.ids_crc32
        == checksum(token_ids[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len({piece.sequence_id for piece in pieces}) == -(-total_tokens // 2048)


def test_repeated_span_digests(spark, texts):
    assert sorted(
        queries.repeated_span_digests(spark, get_data_folder("sf0.001")).collect()
    ) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (size, spans, retained_bytes) in expected_spans(texts, 100).items()
    ]


def test_benchmark_contamination(spark, texts):
    actual = index_by_key(
        queries.benchmark_contamination(spark, get_data_folder("sf0.001")), "doc_id"
    )
    assert actual.keys() == texts.keys()
    assert (
        {doc_id for doc_id, row in actual.items() if row.contaminated}
        == find_contaminated_doc_ids(texts)
        != set()
    )


def test_toxicity_is_accurate_on_held_out_documents(spark):
    labels = sample("labels", "doc_id", "toxic", "sf0.01")
    scores = queries.toxicity_scores(spark, get_data_folder("sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scores
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scores
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in scores
        if row.held_out and row.doc_id in labels
    ]
    assert outcomes.count((0, 1)) + outcomes.count((1, 0)) <= 0.15 * outcomes.count(
        (1, 1)
    )


def test_selection_prefers_high_quality_held_out_documents(spark):
    folder = get_data_folder("sf0.01")
    quality = sample("labels", "doc_id", "quality", "sf0.01")
    corpus_df = queries.read_corpus_table(spark, folder, "documents")
    target_df = corpus_df.filter(
        corpus_df.doc_id.isin(
            [doc_id for doc_id, label in quality.items() if label and doc_id % 3]
        )
    )
    ranks = {
        row.doc_id: row.rank
        for row in queries.resample(corpus_df, target_df, 0.5).collect()
    }
    positive_ranks, negative_ranks = (
        [ranks[i] for i, label in quality.items() if label == class_label and not i % 3]
        for class_label in (1, 0)
    )
    assert np.less.outer(positive_ranks, negative_ranks).mean() > 0.8


def test_quality_selection_selects_configured_fraction(spark, texts):
    selected = [
        row.selected
        for row in queries.quality_selection(
            spark, get_data_folder("sf0.001")
        ).collect()
    ]
    assert (len(selected), sum(selected)) == (
        len(texts),
        queries.SELECTION_FRACTION * len(texts),
    )


def test_each_stage_processes_previous_stage_output(spark, texts):
    folder = get_data_folder("sf0.001")
    toxic_labels = sample("labels", "doc_id", "toxic")
    longest_text = max(
        (text for doc_id, text in texts.items() if toxic_labels.get(doc_id) == 0),
        key=len,
    )
    texts = texts | {1000: None, 1001: "", 1002: f"{longest_text} the end"}
    df, stage_outputs = (
        create_documents_df(spark, [*texts.items(), (1001, ""), (None, "no id")]),
        [],
    )
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        input_columns, df = df.columns, materialize(stage(spark, df, folder))
        assert df.columns == input_columns
        stage_outputs.append(
            {
                row.doc_id: row.text or ""
                for row in df.collect()
                if row.doc_id is not None
            }
        )
    non_toxic, exact_deduped, near_deduped, decontaminated = stage_outputs
    assert (
        sum((doc_id in non_toxic) == label for doc_id, label in toxic_labels.items())
        <= 3
    )
    assert exact_deduped.keys() == set(
        {text: doc_id for doc_id, text in sorted(non_toxic.items())}.values()
    )
    assert near_deduped.keys() == set(expected_clusters(exact_deduped).values())
    assert decontaminated.keys() == near_deduped.keys() - find_contaminated_doc_ids(
        near_deduped
    )
    assert (
        len(texts)
        > len(non_toxic)
        > len(exact_deduped)
        > len(near_deduped)
        > len(decontaminated)
    )
    sequences = corpus_pipeline.PIPELINE_STAGES[-1][1](spark, df, folder).collect()
    assert {
        piece.doc_id for sequence in sequences for piece in sequence.pieces
    } == decontaminated.keys()


def test_queries_return_no_rows_for_empty_tables(spark, tmp_path):
    for name in queries.SCHEMAS:
        schema = pq.read_schema(f"{get_data_folder('sf0.001')}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    all_queries = [
        corpus_pipeline.run_pipeline,
        queries.benchmark_contamination,
        queries.token_file_digests,
        queries.near_duplicates,
        queries.deduplicated_lines,
        queries.toxicity_scores,
        queries.exact_duplicates,
        queries.quality_selection,
        queries.packed_pieces,
        queries.url_verdicts,
        queries.repeated_span_digests,
    ]
    assert not any(
        map_concurrently(
            spark, lambda query: query(spark, str(tmp_path)).collect(), all_queries
        )
    )
