"""Tests for the array helpers, checked against pure-Python equivalents."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from geopadron.llm.blocks import BlockSchema, look_up, is_duplicated
from geopadron.llm.words import distinct_per_group, tokenize, hash_shingles, iter_chunks
from tests.llm.texts import lowercase_words, split_words

TEXTS = st.lists(
    st.none() | st.text("aAbÉé\0 \t\n\r\x1c\u00a0", max_size=40), max_size=6
)


@given(TEXTS)
def test_tokenizes_sliced_array(texts):
    tokens = tokenize(pa.array(["cut off", *texts, "too"], pa.string())[1:-1])
    assert tokens.counts.tolist() == [len(split_words(text)) for text in texts]
    decoded_words = [
        tokens.data[start:end].tobytes().decode()
        for start, end in zip(tokens.starts, tokens.ends)
    ]
    assert decoded_words == [word for text in texts for word in split_words(text)]


@given(TEXTS, st.integers(1, 5))
def test_hashes_are_equal_iff_shingles_are_equal(texts, width):
    word_lists = [lowercase_words(text) for text in texts]
    shingles = [
        tuple(words[pos : pos + width])
        for words in word_lists
        if words
        for pos in range(max(len(words) - width + 1, 1))
    ]
    hashes, counts = hash_shingles(pa.array(texts, pa.string()), width)
    assert counts.sum() == len(shingles)
    assert len(set(zip(shingles, hashes))) == len(set(shingles)) == len(set(hashes))


def test_hash_depends_on_every_byte_of_long_word():
    variants = ["a" * pos + "b" + "a" * (99 - pos) for pos in range(100)]
    assert len(set(hash_shingles(pa.array(variants), 5)[0])) == 100


@given(st.lists(st.lists(st.integers(0, 3))))
def test_distinct_values_per_group(groups):
    values = np.array(sum(groups, []), np.uint64)
    counts = np.array([len(group) for group in groups], np.int64)
    distinct, occurrences, sizes = distinct_per_group(values, counts)
    assert list(zip(distinct, occurrences)) == [
        item for group in groups for item in sorted(Counter(group).items())
    ]
    assert sizes.tolist() == [len(set(group)) for group in groups]


def test_chunking_does_not_split_values():
    texts = ["a" * 30, None, "", "b" * 4, "c" * 4, "d" * 4]
    chunks = [
        chunk.to_pylist()
        for chunk in iter_chunks([pa.array(texts), pa.array([], pa.string())], limit=10)
    ]
    assert sum(chunks, []) == texts and len(chunks) > 1


def test_packs_records_into_blocks_by_bucket():
    schema = BlockSchema(key=np.uint64, small=np.uint16)
    keys = np.array([7, 3, 4, 7, 2**63 + 1], np.uint64)
    blocks = pa.table(schema.pack(keys, 3, keys, np.arange(5)))
    assert [
        schema.unpack(blocks[n : n + 1])[1].tolist() for n in range(len(blocks))
    ] == [[1, 4], [0, 2, 3]]
    assert is_duplicated(keys).tolist() == [True, False, False, True, False]
    assert [
        indices.tolist() for indices in look_up(keys, np.array([1 - 2**63, 4, 5]))
    ] == [[2, 4], [1, 0]]
