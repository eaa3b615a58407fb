"""Test pre-tokenisation and BPE encoding against the reference regex and tiktoken."""

import hashlib
import random
import sys

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from geopadron.llm.bpe import Encoder, decode_tokens, encode_texts
from geopadron.llm.pretokenize import Pretokenizer
from geopadron.llm.queries import load_default_ranks, token_digests
from geopadron.llm.words import to_bytes_and_offsets
from tests.llm.texts import make_documents_df, get_executed_plan
from tests.support import run_duckdb, frame, collect_sorted_rows

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXTS = st.lists(
    st.text("'''srelvtmdS   \n\t\u00a0\x1c1²!é🏠", max_size=14), max_size=8
)


@pytest.fixture(scope="module")
def ranks():
    return load_default_ranks()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def pretokenizer():
    return Pretokenizer()


@settings(max_examples=600, deadline=None)
@given(EDGE_CASE_TEXTS)
def test_pretokenizer_matches_reference_regex(pretokenizer, texts):
    data, offsets = to_bytes_and_offsets(pa.array(texts, pa.string()))
    boundaries = pretokenizer.piece_offsets(data, offsets)
    pieces = [
        data[start:end].tobytes().decode()
        for start, end in zip(boundaries, boundaries[1:])
    ]
    assert pieces == [piece for text in texts for piece in regex.findall(PATTERN, text)]


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(pretokenizer, kind):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "class", pat_str=kind, mergeable_ranks=byte_ranks, special_tokens={}
    )
    members = [ord(char) for char in bytes(matcher.encode_ordinary(all_chars)).decode()]
    assert (pretokenizer._classes == pretokenizer._classes[members[0]]).nonzero()[
        0
    ].tolist() == members


def test_encoding_matches_tiktoken_when_cache_overflows(ranks, library, monkeypatch):
    monkeypatch.setattr("geopadron.llm.bpe.CACHED_PIECES", 30)
    texts = ["a" * 5_001, "ab" * 3_000 + " " * 777 + "x", "=" * 999, "'s" * 99]
    texts.append("They'll've <|endoftext|> 12345678 日本語 🏠🏠")
    rng, encoder = random.Random(1), Encoder(ranks)
    random_batches = [
        ["".join(rng.choices("aaabeehnst=0é ", k=200)) for _ in range(i % 4)]
        for i in range(100)
    ]
    for batch in (texts, [""], texts[::-1], *random_batches):
        encoded = (
            encoder.encode(pa.array(batch, pa.string())).field("token_ids").to_pylist()
        )
        assert encoded == [library.encode_ordinary(text) for text in batch]


def test_piece_in_vocabulary_is_one_token_without_intermediate_merges():
    custom_ranks = {**{bytes([byte]): byte for byte in range(256)}, b"abc": 256}
    assert Encoder(custom_ranks).encode(pa.array(["abc", "abcd"])).field(
        "token_ids"
    ).to_pylist() == [[256], [*b"abcd"]]


def test_round_trip_and_offsets(spark, ranks, library):
    texts = [None, "", " ", "naïve café\r\n", "same", "same", "word and " * 200_000]
    docs = make_documents_df(spark, texts).selectExpr(
        "*", "1 AS token_ids", "2 AS _fields", "3 AS decoded"
    )
    result = decode_tokens(encode_texts(docs, ranks), ranks)
    assert result.columns == [*docs.columns, "token_offsets"]
    for row in result.toArrow().to_pylist():
        assert row["token_ids"] == library.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()
        bounds = zip(row["token_offsets"], [*row["token_offsets"][1:], None])
        assert [
            row["decoded"][start:end] for start, end in bounds
        ] == library.decode_tokens_bytes(row["token_ids"])


def test_handles_invalid_and_empty_input(spark, ranks):
    token_ids_df = frame(
        spark,
        [([64],), (None,), ([64, None],), ([-1],), ([50_256],)],
        "token_ids array<int>",
    )
    assert [row.decoded for row in decode_tokens(token_ids_df, ranks).collect()] == [
        b"a",
        None,
        None,
        None,
        None,
    ]
    # Deliberately invalid UTF-8.
    corrupt_df = encode_texts(spark.sql("SELECT string(X'61FF') AS text"), ranks)
    assert (
        decode_tokens(corrupt_df, ranks).select("decoded").first()[0]
        == "a\ufffd".encode()
    )
    assert encode_texts(make_documents_df(spark, []), ranks).collect() == []
    with pytest.raises(ValueError, match="every single byte"):
        encode_texts(token_ids_df, {b"a": 0})


def test_token_digests_match_tiktoken_without_shuffle(spark, small_dir, library):
    def compute_digests(doc_id, text):
        token_ids = library.encode_ordinary(text or "")
        parts = " ".join(map(str, token_ids)), text or ""
        return (
            doc_id,
            len(token_ids),
            *(hashlib.sha256(part.encode()).hexdigest() for part in parts),
        )

    result = token_digests(spark, small_dir)
    assert collect_sorted_rows(result) == [
        compute_digests(*row)
        for row in collect_sorted_rows(
            run_duckdb(small_dir, "SELECT doc_id, text FROM documents")
        )
    ]
    assert "Exchange" not in get_executed_plan(result)
