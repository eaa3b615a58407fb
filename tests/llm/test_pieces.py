"""Tests for subword tokenization, checked against the sentencepiece library. All texts are synthetic."""

import random
from dataclasses import replace
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor

from geopadron.llm.piece_model import PieceModel
from geopadron.llm.pieces import (
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
)
from geopadron.llm.queries import piece_digests, load_default_piece_model
from tests.llm.texts import make_documents_df, get_executed_plan
from tests.support import frame, collect_sorted_rows

MODEL = load_default_piece_model()
REFERENCE_TOKENIZER = SentencePieceProcessor(model_proto=MODEL.content)
FRAGMENTS = [
    " ",
    "  ",
    "▁",
    "\n",
    "\r",
    ";",
    "\0",
    "the",
    "ing",
    "a",
    "=",
    "é",
    "梦",
    "🏠",
    "�",
    "<s>",
    "<0x41>",
]


@pytest.fixture(scope="module", params=[(1, 0), (1, 1), (0, 0), (0, 1)], ids=str)
def coders(request):
    """Return (encoder, decoder, reference) for each ``add_dummy_prefix`` and ``remove_extra_whitespaces`` setting."""
    add_dummy_prefix, remove_extra_whitespaces = request.param
    model = PieceModel.parse(
        MODEL.content
        + bytes([0x1A, 4, 0x18, add_dummy_prefix, 0x20, remove_extra_whitespaces])
    )
    return (
        PieceEncoder(model),
        PieceDecoder(model),
        SentencePieceProcessor(model_proto=model.content),
    )


@settings(deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=30).map(
            "".join
        ),
        max_size=6,
    )
)
def test_encoding_matches_sentencepiece(coders, texts):
    encoder, _, reference = coders
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        reference.encode(text) for text in texts
    ]


@settings(deadline=None)
@given(
    ids=st.lists(
        st.integers(0, 300) | st.sampled_from([1, 28705, 264]) | st.integers(0, 31_999),
        max_size=8,
    )
)
def test_decoding_matches_sentencepiece(coders, ids):
    _, decoder, reference = coders
    assert decoder.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        reference.decode(ids)
    ]


def test_control_token_separates_adjacent_byte_tokens(coders):
    _, decoder, reference = coders
    id_lists = [[197, 1, 131], [197, 131], [1, 197, 131, 2], [1, 264, 197, 2, 131]]
    assert decoder.decode(
        pa.array(id_lists, pa.list_(pa.int32()))
    ).to_pylist() == reference.decode(id_lists)


def test_encoding_handles_ties_long_chunks_full_vocabulary_and_cache_overflow(
    monkeypatch,
):
    monkeypatch.setattr("geopadron.llm.pieces.CACHED_CHUNKS", 50)
    encoder = PieceEncoder(MODEL)
    rng = random.Random(1)
    char_runs = [
        char * length + suffix
        for char in " a=-"
        for length in range(70)
        for suffix in ("", "b")
    ]
    pieces = [REFERENCE_TOKENIZER.id_to_piece(piece_id) for piece_id in range(32_000)]
    long_chunks = [
        "".join(rng.choices(pieces[300:3_000], k=30)).replace("▁", "")
        for _ in range(100)
    ]
    for texts in (
        char_runs,
        pieces,
        long_chunks,
        char_runs,
        ["".join(map(chr, range(0xD800)))],
    ):
        assert encoder.encode(
            pa.array(texts)
        ).to_pylist() == REFERENCE_TOKENIZER.encode(texts)


def test_edge_case_rows_round_trip_without_shuffle(spark):
    texts = [None, "", " ", "twice", "twice", "word " * 400_000, "x" * 100_000]
    docs = frame(
        spark,
        [(text, 1, 2) for text in texts],
        "text string, piece_ids int, decoded int",
    )
    decoded = decode_pieces(encode_pieces(docs, MODEL, verify=True), MODEL)
    assert decoded.columns == docs.columns and "Exchange" not in get_executed_plan(
        decoded
    )
    assert collect_sorted_rows(decoded.selectExpr("coalesce(text, '') = decoded")) == [
        (True,)
    ] * len(texts)
    assert (
        decode_pieces(
            encode_pieces(make_documents_df(spark, []), MODEL), MODEL
        ).collect()
        == []
    )


def test_invalid_id_lists_decode_to_null(spark):
    ids_df = frame(
        spark,
        [(None,), ([None],), ([264, 32_000],), ([-1],), ([],)],
        "piece_ids array<int>",
    )
    assert collect_sorted_rows(decode_pieces(ids_df, MODEL).select("decoded")) == [
        ("",),
        *[(None,)] * 4,
    ]


def test_verification_mismatch_fails_job(spark, small_dir):
    corrupted_model = replace(MODEL, scores=MODEL.scores[::-1])
    with pytest.raises(PythonException, match="differently"):
        encode_pieces(
            spark.read.parquet(f"{small_dir}/documents.parquet"),
            corrupted_model,
            verify=True,
        ).collect()


def test_rejects_non_bpe_models():
    with pytest.raises(ValueError, match="type BPE"):
        PieceModel.parse(MODEL.content + bytes([0x12, 2, 0x18, 1]))


def test_stored_document_digests_match_sentencepiece(spark, small_dir):
    def compute_digests(doc):
        ids = REFERENCE_TOKENIZER.encode(doc["text"] or "")
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), REFERENCE_TOKENIZER.decode(ids))
        )
        return doc["doc_id"], len(ids), *digests

    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    assert collect_sorted_rows(piece_digests(spark, small_dir)) == sorted(
        map(compute_digests, docs)
    )
