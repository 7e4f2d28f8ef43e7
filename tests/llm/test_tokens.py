"""Tests for tokenization, token files and sequence packing, using the reference tokenizer and round trips."""

import io
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from holdfast.llm.arrays import lengths_to_offsets
from holdfast.llm.packing import (
    PackingSettings,
    Piece,
    pack_best_fit,
    merge_leftovers,
    pack_sequences,
)
from holdfast.llm.token_files import read_token_files, write_token_files
from holdfast.llm.token_shards import ShardReader, write_shard
from holdfast.llm.tokenizer import ID_TYPE, Encoder, tokenizer_path
from tests.llm.samples import (
    create_documents_df,
    encode_with_reference_tokenizer,
    generate_text,
)

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
FRAGMENTS = [*"  \n\n\t\r..,'<aZ7éΣ中😀\0\x1c\x85\u00a0\u2003\u3000\u0301"]
FRAGMENTS += ["'s", "'ll", " the", "<|endoftext|>", "x" * 70]
ROWS = [
    (9, generate_text(1, 30_000)),
    (-2, "First."),
    (3, None),
    (4, ""),
    (5, "twice"),
    (5, "twice"),
    (5, "again"),
]
ROWS += [
    (None, "no id"),
    *((doc_id, generate_text(doc_id, doc_id % 23)) for doc_id in range(100, 400)),
]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, ID_TYPE).tolist()


def encode_to_id_lists(path: str, texts: list) -> list[list[int]]:
    ids, offsets = Encoder(path).encode(pa.array(texts, pa.string()), 7)
    return [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_piecewise_encoding_matches_full_text_encoding(name):
    rng = random.Random(1)
    texts = [
        None,
        *("".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(5000)),
    ]
    texts += [
        "".join(chr(rng.choice([32, *rng.sample(range(0x250), 4)])) for _ in range(9))
        for _ in range(5000)
    ]
    assert encode_to_id_lists(
        tokenizer_path(name), texts
    ) == encode_with_reference_tokenizer(name, texts, 7)


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTES))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    assert encode_to_id_lists(str(tmp_path / "prefixed.json"), ["One, two."]) == [
        [*tokenizer.encode("One, two.").ids, 7]
    ]


@given(
    st.lists(st.lists(st.integers(0, 2**32 - 1), max_size=12), max_size=8),
    st.integers(1, 9),
    st.data(),
)
@settings(deadline=None)
def test_shard_round_trips_any_token_range(documents, chunk_size, data):
    stream, ids = io.BytesIO(), sum(documents, [])
    batches = (
        (np.array([-n]), np.array(doc_tokens, ID_TYPE), np.array([0, len(doc_tokens)]))
        for n, doc_tokens in enumerate(documents)
    )
    assert write_shard(stream, batches, chunk_size) == (len(documents), len(ids))
    reader = ShardReader(stream)
    assert reader.doc_ids.tolist() == [-n for n in range(len(documents))]
    assert np.diff(reader.offsets).tolist() == list(map(len, documents))
    start, end = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert reader.ids(start, end).tolist() == ids[start:end]


def test_byte_planes_improve_compression_and_corruption_is_detected():
    ids = np.random.default_rng(1).zipf(1.2, 200_000).astype(ID_TYPE) % 50_000
    stream = io.BytesIO()
    write_shard(stream, [(np.array([1]), ids, np.array([0, len(ids)]))])
    content = bytearray(stream.getvalue())
    assert len(content) < 0.9 * len(zstandard.compress(ids.tobytes(), 1))
    # Simulate two kinds of corruption: truncation and a bit flip.
    with pytest.raises(ValueError, match="complete"):
        ShardReader(io.BytesIO(content[:-1]))
    content[1000] ^= 1
    with pytest.raises(zstandard.ZstdError):
        ShardReader(io.BytesIO(content)).ids(0, 1)


def test_token_files_contain_all_documents_in_order(spark, tmp_path):
    folder = str(tmp_path / "token files")
    write_token_files(
        create_documents_df(spark, ROWS),
        folder,
        tokenizer_path(BYTES),
        end_id=0,
        chunk_ids=1000,
    )
    # Simulate a partial shard left behind by a lost executor.
    (tmp_path / "token files" / "shard-000000-lost.tokens").write_bytes(b"cut off")
    doc_ids, texts = zip(
        *sorted((doc_id, text or "") for doc_id, text in ROWS if doc_id is not None),
        strict=True,
    )
    ids = encode_with_reference_tokenizer(BYTES, texts, 0)
    lengths = list(map(len, ids))
    actual = [
        (*row[:3], unpack_token_ids(row.ids))
        for row in read_token_files(spark, folder).orderBy("start").collect()
    ]
    assert actual == list(
        zip(
            doc_ids,
            lengths_to_offsets(np.array(lengths))[:-1],
            lengths,
            ids,
            strict=True,
        )
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            create_documents_df(spark, ROWS), folder, tokenizer_path(BYTES), end_id=0
        )


def test_shard_count_scales_with_corpus_size(spark, tmp_path):
    texts = {
        doc_id: generate_text(doc_id, 100)[:400].encode("ascii", "replace").decode()
        for doc_id in range(120)
    }
    write_token_files(
        create_documents_df(spark, texts),
        str(tmp_path),
        tokenizer_path(BYTES),
        end_id=0,
        shard_bytes=4000,
    )
    assert len(list(tmp_path.glob("*.tokens"))) == 12
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [
        unpack_token_ids(row.ids) for row in rows
    ] == encode_with_reference_tokenizer(BYTES, texts.values(), 0)


def make_pieces(*lengths):
    return [
        Piece(doc_id, length, 0, bytes(length * ID_TYPE.itemsize))
        for doc_id, length in enumerate(lengths)
    ]


def test_best_fit_picks_tightest_fit_and_emits_fullest_window():
    windows = list(
        pack_best_fit(
            make_pieces(5, 7, 2, 6, 4, 23, 7),
            PackingSettings(1, length=10, open_windows=2),
        )
    )
    layout = [
        ([piece.length for piece in window.pieces], window.leftover)
        for window in windows
    ]
    assert layout == [
        ([7, 2], False),
        ([6, 4], False),
        ([10], False),
        ([10], False),
        ([5, 3], True),
        ([7], True),
    ]
    merged = [
        [(piece.start, piece.length) for piece in window.pieces]
        for window in merge_leftovers(windows[-2:])
    ]
    assert merged == [[(0, 5), (20, 3), (0, 2)], [(2, 5)]]


def test_packs_each_token_exactly_once_with_low_padding(spark):
    packing_settings = PackingSettings(
        end_id=1, pad_id=49_407, length=256, open_windows=8
    )
    sequences = pack_sequences(
        create_documents_df(spark, ROWS), tokenizer_path(WORDS), packing_settings
    ).collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    actual = defaultdict(list)
    expected = defaultdict(list)
    for sequence in sequences:
        ids, offset = unpack_token_ids(sequence.ids), 0
        for piece in sequence.pieces:
            assert piece.offset == offset and piece.length > 0
            actual[piece.doc_id, piece.doc_tokens] += enumerate(
                ids[offset : offset + piece.length], piece.start
            )
            offset += piece.length
        assert offset == sequence.n_tokens <= 256
        assert ids[offset:] == (
            [] if offset.bit_count() == 1 else [49_407] * (256 - offset)
        )
    for (doc_id, _), ids in zip(
        ROWS,
        encode_with_reference_tokenizer(WORDS, (text for _, text in ROWS), 1),
        strict=True,
    ):
        expected[doc_id, len(ids)] += enumerate(ids)
    assert {key: sorted(ids) for key, ids in actual.items()} == {
        key: sorted(ids) for key, ids in expected.items()
    }
    short_doc_sequence_lengths = [
        sequence.n_tokens for sequence in sequences if sequence.pieces[0].doc_id != 9
    ]
    assert sum(short_doc_sequence_lengths) > 0.95 * 256 * len(
        short_doc_sequence_lengths
    )


@pytest.mark.parametrize(("text", "stored"), [("a b c", 4), ("a b c d", 16)])
def test_sequence_is_padded_unless_length_is_power_of_two(spark, text, stored):
    packed_df = pack_sequences(
        create_documents_df(spark, {1: text}),
        tokenizer_path(WORDS),
        PackingSettings(end_id=1, length=16),
    )
    assert [
        len(unpack_token_ids(sequence.ids)) for sequence in packed_df.collect()
    ] == [stored]
