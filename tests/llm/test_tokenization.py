"""Test encoding, decoding and token counting against the SentencePiece library."""

import math
import random
import struct
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from oddsmill.llm import queries
from oddsmill.llm.piece_coding import decode, encode
from oddsmill.llm.token_counts import count_tokens
from oddsmill.llm.transfer import max_plus_scan
from oddsmill.llm.vocabulary import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_rows_equal,
    make_documents_df,
    make_df,
    generate_text,
    read_stored_rows,
)

# Piece type and model type enum values from the SentencePiece model protobuf.
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
BYTE = 6
UNIGRAM, BPE = 1, 2


def build_tiny_model(model_type: int, byte_fallback: bool) -> bytes:
    """Build a serialized model whose small integer scores produce many tied segmentations."""
    rng = random.Random(0)
    piece_texts = {
        "".join(rng.choices("ab▁", [4, 4, 1], k=rng.randint(2, 6))) for _ in range(90)
    }
    piece_texts = [
        *"ab▁é",
        "aç" if model_type == UNIGRAM else "aé",
        *sorted(piece_texts),
    ]
    pieces = [
        (text, rng.choice([0, 0, 0, 1]) - 2 * len(text), NORMAL) for text in piece_texts
    ]
    return build_model_file(pieces, model_type, byte_fallback)


def build_model_file(
    pieces: list[tuple], model_type: int, byte_fallback: bool
) -> bytes:
    """Serialize a SentencePiece model from (text, score, piece type) tuples."""
    pieces = [("<unk>", 0, UNKNOWN), ("<s>", 0, CONTROL), *pieces]
    pieces += [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * byte_fallback)]

    def encode_field(tag: int, payload: bytes) -> bytes:
        return bytes([tag, len(payload)]) + payload

    serialized_pieces = [
        encode_field(
            0x0A,
            encode_field(0x0A, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for text, score, piece_type in pieces
    ]
    return b"".join(serialized_pieces) + encode_field(
        0x12, bytes([0x18, model_type, 0x98, 0x02, byte_fallback])
    )


@pytest.fixture(
    scope="module",
    params=[(UNIGRAM, True), (UNIGRAM, False), (BPE, True)],
    ids=["unigram", "unigram_without_bytes", "merges"],
)
def tiny(request):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "<s>",
        " " * 99,
        "a" * 700,
        "ab" * 400,
        "漢" * 90,
        "ç漢aç漢",
    ]
    texts += [
        "".join(rng.choices("ab éç漢", [20, 20, 4, 1, 1, 1], k=n))
        for n in range(0, 400, 5)
    ]
    texts += ["".join(rng.choices("ab", k=3000))]
    rows = [*enumerate(texts), (None, texts[-2]), (None, texts[-3]), (20, texts[20])]
    model = build_tiny_model(*request.param)
    processor = SentencePieceProcessor(model_proto=model)
    return (
        Vocabulary(model),
        rows,
        [(i, processor.encode(text or "")) for i, text in rows],
    )


@pytest.mark.parametrize("chunk_bytes", [6, 37, 10_000])
def test_encode_matches_sentencepiece_for_any_chunk_size(spark, tiny, chunk_bytes):
    vocabulary, rows, expected = tiny
    assert_rows_equal(
        encode(make_documents_df(spark, rows), vocabulary, chunk_bytes=chunk_bytes),
        expected,
    )


def test_token_counts_match_sentencepiece(spark, tiny):
    vocabulary, rows, expected = tiny
    expected_counts = [(doc_id, len(ids)) for doc_id, ids in expected]
    assert_rows_equal(
        count_tokens(make_documents_df(spark, rows), vocabulary), expected_counts
    )


def test_decode_matches_sentencepiece(spark, tiny):
    vocabulary, _, encoded_rows = tiny
    expected = [
        (doc_id, vocabulary.processor.decode(ids) or "") for doc_id, ids in encoded_rows
    ]
    edge_case_rows = [(-1, None), (-2, [1, None, 4, 2])]
    encoded_df = make_df(
        spark,
        encoded_rows + edge_case_rows,
        doc_id=pa.int64(),
        ids=pa.list_(pa.int32()),
    )
    assert_rows_equal(decode(encoded_df, vocabulary), [*expected, (-1, ""), (-2, "a")])


def assert_matches_sentencepiece(
    spark, model: bytes, texts: list, **encode_kwargs
) -> None:
    processor = SentencePieceProcessor(model_proto=model)
    vocabulary = Vocabulary(model)
    docs_df = make_documents_df(spark, enumerate(texts))
    expected = [processor.encode(t or "") for t in texts]
    assert_rows_equal(encode(docs_df, vocabulary, **encode_kwargs), enumerate(expected))
    assert_rows_equal(count_tokens(docs_df, vocabulary), enumerate(map(len, expected)))


def make_near_tie_pieces(scale: float) -> list[tuple]:
    """Build pieces with scores nearly proportional to length, so rounding decides the segmentation."""
    rng = random.Random(2)
    piece_texts = [
        *"ab▁é<>",
        "aa",
        "aaa",
        "ab",
        "ba",
        "bb",
        "abb",
        "▁a",
        "▁ab",
        "éé",
        "a<",
        ">b",
    ]
    return [
        (text, -scale * (len(text) + rng.random() * 1e-5), NORMAL)
        for text in piece_texts
    ]


@pytest.mark.parametrize(
    ("scale", "byte_fallback"), [(2.7, True), (310.3, False), (4e4, True)]
)
def test_score_rounding_matches_sentencepiece(spark, scale, byte_fallback):
    rng = random.Random(3)
    sizes = [*range(0, 600, 7), 60_000]
    texts = ["".join(rng.choices("ab é漢", [9, 6, 6, 2, 1], k=size)) for size in sizes]
    model = build_model_file(make_near_tie_pieces(scale), UNIGRAM, byte_fallback)
    assert_matches_sentencepiece(
        spark, model, [*EDGE_CASE_TEXTS, *texts, "a" * 5000, texts[9]]
    )


def test_exact_sums_make_unigram_encoding_independent_of_chunking(spark):
    vocabulary = Vocabulary(
        build_model_file(make_near_tie_pieces(2.7), UNIGRAM, True), exact_sums=True
    )
    docs_df = make_documents_df(
        spark,
        [(seed, generate_text(seed, 9 * seed, tuple("aabé"))) for seed in range(20)],
    )
    unchunked_rows = [tuple(row) for row in encode(docs_df, vocabulary).collect()]
    assert_rows_equal(encode(docs_df, vocabulary, chunk_bytes=16), unchunked_rows)
    assert_rows_equal(
        count_tokens(docs_df, vocabulary),
        [(doc_id, len(ids)) for doc_id, ids in unchunked_rows],
    )


@pytest.mark.parametrize("model_type", [UNIGRAM, BPE])
def test_user_defined_symbols(spark, model_type):
    symbols = ["<sep>", "<sep>>", "p>a", "bab", "▁é", "\n", "b b"]
    pieces = make_near_tie_pieces(2.7) + [
        (symbol, 0, USER_DEFINED) for symbol in symbols
    ]
    rng = random.Random(4)
    texts = [
        "".join(rng.choices([*symbols, *"aabb <>é漢", "<se"], k=n)) for n in range(80)
    ]
    model = build_model_file(pieces, model_type, True)
    assert_matches_sentencepiece(
        spark, model, ["a<sep>b", *EDGE_CASE_TEXTS, *texts], chunk_bytes=40
    )

    docs_df = make_documents_df(spark, [(0, "a<sep>b\nbab")])
    vocabulary = Vocabulary(model)
    assert_rows_equal(
        decode(encode(docs_df, vocabulary), vocabulary), [(0, "a<sep>b\nbab")]
    )


def test_sample_documents_with_unigram_models(spark, sample_dir, vocabulary):
    texts = [text for (text,) in read_stored_rows(sample_dir, "documents", "text")]
    processor = vocabulary.processor
    unigram_model = processor.serialized_model_proto() + bytes(
        [0x12, 0x02, 0x18, UNIGRAM]
    )
    assert_matches_sentencepiece(spark, unigram_model, texts)

    # Assign log probabilities following Zipf's law, using each piece's ID as its rank.
    piece_ids = [i for i in vocabulary.ids.tolist() if not processor.is_byte(i)]
    pieces = [(processor.id_to_piece(i), -math.log(5 * i), NORMAL) for i in piece_ids]
    assert_matches_sentencepiece(spark, build_model_file(pieces, UNIGRAM, True), texts)


def test_pretrained_vocabulary_as_unigram_model(spark, vocabulary):
    # Runs of spaces score -1e9 in the model file. Replacing that score keeps all sums exact,
    # so encoding uses the chunked scan.
    model = vocabulary.processor.serialized_model_proto() + bytes(
        [0x12, 0x02, 0x18, UNIGRAM]
    )
    model = model.replace(struct.pack("<f", -1e9), struct.pack("<f", -40_000))
    processor = SentencePieceProcessor(model_proto=model)
    syllables = ("the", "in", "tion", "er", "sch", "über", "que", "при", "1", "ꙮ")
    rows = [(seed, generate_text(seed, seed, syllables)) for seed in range(100)]
    expected = [(doc_id, processor.encode(text)) for doc_id, text in rows]
    assert_rows_equal(
        encode(make_documents_df(spark, rows), Vocabulary(model), chunk_bytes=64),
        expected,
    )


@pytest.mark.parametrize(
    ("chunk_bytes", "words"), [(25, 300), (301, 300), (1 << 15, 500_000)]
)
def test_long_texts_and_long_runs(spark, vocabulary, chunk_bytes, words):
    unspaced_text = generate_text(
        1, 500, ("in", "ter", "na", "tion", "al", "при")
    ).replace(" ", "")
    texts = [
        generate_text(0, words),
        " " * 3000 + "1 ꙮ",
        "=" * 3001,
        "ab" * 2000,
        unspaced_text,
        *EDGE_CASE_TEXTS[1:],
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    expected = vocabulary.processor.encode(texts)
    encoded_df = encode(docs_df, vocabulary, chunk_bytes=chunk_bytes)
    decoded_df = decode(encoded_df, vocabulary, keep=encoded_df.columns)
    assert_rows_equal(decoded_df, zip(range(len(texts)), expected, texts))
    assert_rows_equal(count_tokens(docs_df, vocabulary), enumerate(map(len, expected)))


def test_sample_documents_match_sentencepiece(spark, sample_dir, vocabulary):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    encoded_rows = [
        (doc_id, vocabulary.processor.encode(text)) for doc_id, text in rows
    ]
    result_df = queries.sentencepiece_round_trip(spark, sample_dir)
    assert_rows_equal(
        result_df, [(doc_id, ids, len(ids), True) for doc_id, ids in encoded_rows]
    )
    assert_rows_equal(
        queries.token_counts(spark, sample_dir),
        [(i, len(ids)) for i, ids in encoded_rows],
    )


def test_only_null_and_empty_texts(spark, vocabulary):
    docs_df = make_documents_df(spark, enumerate([None, ""] * 20))
    assert_rows_equal(
        decode(encode(docs_df, vocabulary), vocabulary), [(i, "") for i in range(40)]
    )
    assert_rows_equal(count_tokens(docs_df, vocabulary), [(i, 0) for i in range(40)])


def test_empty_input_returns_no_rows(spark, vocabulary):
    docs_df = make_documents_df(spark, [])
    assert decode(encode(docs_df, vocabulary), vocabulary).collect() == []
    assert count_tokens(docs_df, vocabulary).collect() == []


@pytest.mark.parametrize("count", [1, 2, 7, 16])
def test_max_plus_scan_matches_sequential_products(count):
    matrices = np.random.default_rng(count).choice(
        [-np.inf, -3, -2, -1, 0], (count, 4, 4)
    )
    initial_vector = np.array([0, -np.inf, -1, -np.inf])
    expected = [
        reduce(
            lambda vector, matrix: (vector[:, None] + matrix).max(axis=0),
            matrices[:n],
            initial_vector,
        )
        for n in range(count)
    ]
    assert np.array_equal(max_plus_scan(matrices, initial_vector), expected)
