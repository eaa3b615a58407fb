"""Tests for passage deduplication, checked against a brute-force search of all 50-word spans."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from geopadron.llm.blocks import sample_rows
from geopadron.llm.compact_windows import find_wide_nodes
from geopadron.llm.passages import (
    PassageRule,
    find_repeats,
    remove_repeats,
    search_repeats,
    find_similar_spans,
)
from tests.llm.texts import make_documents_df, replace_random_words, random_words
from tests.support import frame, collect_sorted_rows


def exact_duplicate_positions(texts, length=50):
    """Return (doc_id, word position) pairs covered by a ``length``-word span that occurs in an earlier document."""
    first_seen, duplicates = {}, set()
    for doc_id, text in enumerate(texts):
        for start in range(len(text) - length + 1):
            if (
                first_seen.setdefault(tuple(text[start : start + length]), doc_id)
                < doc_id
            ):
                duplicates.update((doc_id, pos) for pos in range(start, start + length))
    return duplicates


def near_duplicate_positions(texts, longest=10**9):
    """Return (doc_id, word position) pairs covered by a near-duplicate of a passage in an earlier document.

    Passages are 50 to ``longest`` words long, and every pair of shared shingles is tried as endpoints.
    Assumes that no text repeats or reorders its shingles.
    """
    shingle_positions = [
        {tuple(text[pos : pos + 5]): pos for pos in range(len(text) - 4)}
        for text in texts
    ]
    duplicates = set()
    for doc_id, copy in enumerate(shingle_positions):
        for source in shingle_positions[:doc_id]:
            copy_pos, source_pos = np.array(
                [(pos, source[key]) for key, pos in copy.items() if key in source]
                or [(0, 0)]
            ).T
            n_copy, n_source, n_shared = (
                ends - ends[:, None] + 1
                for ends in (copy_pos, source_pos, np.arange(len(copy_pos)))
            )
            is_similar = (
                (n_copy >= 46)
                & (n_copy + 4 <= longest)
                & (4 * n_shared >= 3 * (n_copy + np.maximum(n_source, 46) - n_shared))
            )
            for start in np.flatnonzero(is_similar.any(axis=1)):
                duplicates.update(
                    (doc_id, pos)
                    for pos in range(
                        copy_pos[start], copy_pos[is_similar[start]].max() + 5
                    )
                )
    return duplicates


def mutate_passage(rng, passage, rate):
    """Return a synthetic copy with a substitution, deletion or insertion at each word with probability ``rate``."""
    mutated = []
    for word in passage:
        new_word = f"x{rng.getrandbits(40)}"
        mutated += (
            rng.choice([[new_word], [], [word, new_word]])
            if rng.random() < rate
            else [word]
        )
    return mutated


def covered_positions(passages):
    return {
        (row.doc_id, pos)
        for row in passages
        for pos in range(row.first_word, row.end_word)
    }


@given(
    st.lists(st.lists(st.integers(0, 5), max_size=30), max_size=4), st.integers(1, 8)
)
def test_every_subsequence_is_in_one_window_whose_pivot_is_its_minimum(texts, span):
    hashes = np.array(sum(texts, []), np.uint64) << np.uint64(32)
    counts = np.array([len(text) for text in texts], np.int64)
    nodes = find_wide_nodes(hashes, counts, span).T.tolist()
    for doc_id, text in enumerate(texts):
        for start in range(len(text)):
            for stop in range(start + span, len(text) + 1):
                pivots = [
                    pos
                    for node_doc, left, pos, right in nodes
                    if node_doc == doc_id and left <= start <= pos < stop <= right
                ]
                assert [text[pivot] for pivot in pivots] == [min(text[start:stop])]


def test_single_repeated_word_produces_few_windows():
    assert (
        find_wide_nodes(np.zeros(100_000, np.uint64), np.array([100_000]), 46).shape[1]
        < 5_000
    )


def test_finds_exact_duplicates_without_false_positives(spark, any_size, monkeypatch):
    monkeypatch.setattr("geopadron.llm.blocks.RECORDS_PER_BUCKET", 5_000)
    monkeypatch.setattr("geopadron.llm.blocks.SAMPLED_ROWS", 100)
    rng = random.Random(1)

    def add_filler(*passages):
        return [
            word
            for passage in (*passages, [])
            for word in (*random_words(rng, rng.randint(30, 60)), *passage)
        ]

    frequent = random_words(rng, 70)
    too_short = random_words(rng, 49)
    duplicated = [random_words(rng, rng.randint(50, 53)) for _ in range(20)]
    fragmented = [random_words(rng, 50) for _ in range(10)]
    # The first documents contain every shingle of a passage, but never 50 consecutive words of it.
    texts = [add_filler(passage[:48], passage[2:]) for passage in fragmented]
    texts += [
        add_filler(passage) for passage in (*duplicated, *fragmented, too_short) * 2
    ]
    texts += [add_filler(frequent) for _ in range(150)]
    texts += [
        add_filler(duplicated[0], frequent, duplicated[1]),
        frequent,
        ["la"] * 300,
        add_filler(["la"] * 60),
    ]
    passages = find_repeats(make_documents_df(spark, texts)).collect()
    assert covered_positions(passages) == exact_duplicate_positions(texts)
    assert all(
        row.source_id < row.doc_id and row.similarity >= 0.75 for row in passages
    )


def test_finds_full_span_of_edited_passages(spark):
    rng, texts, injected = random.Random(2), [], set()
    for i in range(60):
        passage = random_words(rng, 160)
        copy = [
            *passage[:40],
            "changed",
            *passage[41:80],
            "added",
            *passage[80:120],
            *passage[121:],
        ]
        texts.append(random_words(rng, 3 * i) + passage + random_words(rng, 50))
        texts.append(random_words(rng, 100) + copy + random_words(rng, 70))
        injected |= {(2 * i + 1, pos) for pos in range(100, 260)}
    control_passage = random_words(rng, 200)
    texts += [
        control_passage,
        [
            f"other{pos}" if pos % 12 == 0 else word
            for pos, word in enumerate(control_passage)
        ],
    ]
    assert exact_duplicate_positions(texts) == set()
    detected = covered_positions(
        find_repeats(make_documents_df(spark, texts)).collect()
    )
    assert detected <= injected and len(detected) >= 0.98 * len(injected)


@pytest.mark.parametrize("sampled_rows", [50, 2_000])
def test_edited_copies_of_frequent_passage_are_attributed_to_original(
    spark, monkeypatch, sampled_rows
):
    monkeypatch.setattr("geopadron.llm.blocks.SAMPLED_ROWS", sampled_rows)
    # A synthetic passage, plus copies that each have one word deliberately replaced.
    passage = random_words(random.Random(4), 60)
    copies = [
        [*passage[: 10 + i % 40], f"x{i}", *passage[11 + i % 40 :]] for i in range(200)
    ]
    docs = make_documents_df(spark, [passage, *copies])
    assert sample_rows(docs, 201, "doc_id")[0].filter("doc_id = 0").isEmpty() == (
        sampled_rows < 201
    )
    detected = set(collect_sorted_rows(find_repeats(docs).drop("similarity")))
    assert len(detected) == len(copies)
    assert detected == {(doc_id, 0, 60, 0) for doc_id in range(1, 201)}


def test_finds_source_despite_earlier_fragments_and_low_similarity_variants(
    spark, any_size, monkeypatch
):
    monkeypatch.setattr("geopadron.llm.other_sources.EARLY_TILES", 2)
    # Synthetic passages, deliberately truncated or edited.
    rng, texts, injected = random.Random(5), [], set()
    for i in range(24):
        passage = random_words(rng, 60)
        distractors = [
            [passage[:49]],
            [passage[:49], passage[11:]] * 12,
            [
                [
                    f"other{pos}" if pos % 12 == 6 else word
                    for pos, word in enumerate(passage)
                ]
            ],
        ][i % 3]
        for variant in (
            *distractors,
            passage,
            [*passage[:29], "changed", *passage[30:]],
        ):
            texts.append(random_words(rng, 20) + variant + random_words(rng, 30))
        injected |= {(len(texts) - 1, pos) for pos in range(20, 80)}
        texts.append(texts[-1])
    detected = covered_positions(
        find_repeats(make_documents_df(spark, texts)).collect()
    )
    expected = near_duplicate_positions(texts)
    assert (len(detected & injected), len(detected & expected)) == (
        len(injected),
        len(expected),
    )
    assert detected == expected


@pytest.mark.parametrize("rate", [0.01, 0.03, 0.06])
def test_near_duplicate_recall_against_brute_force(spark, rate):
    rng = random.Random(6)
    passages = [random_words(rng, 120) for _ in range(12)]
    copies = [
        mutate_passage(rng, passage, rate)
        for size, passage in enumerate(passages, 1)
        for _ in range(2 * size)
    ]
    texts = [
        random_words(rng, 20) + copy + random_words(rng, 10)
        for copy in rng.sample(copies, len(copies))
    ]
    detected = covered_positions(
        find_repeats(make_documents_df(spark, texts)).collect()
    )
    expected = near_duplicate_positions(texts)
    min_length_matches = near_duplicate_positions(texts, longest=50)
    assert detected <= expected and len(detected) >= 0.9 * len(expected)
    assert len(detected & min_length_matches) >= 0.98 * len(min_length_matches)


def test_candidate_pairs_scale_linearly_with_low_similarity_variants(
    spark, monkeypatch
):
    monkeypatch.setattr("geopadron.llm.other_sources.HOLDERS_PER_CELL", 16)
    rng = random.Random(7)
    passage = random_words(rng, 120)
    texts = [mutate_passage(rng, passage, 0.05) for _ in range(1_200)]
    small_search, large_search = (
        search_repeats(make_documents_df(spark, texts[:size])) for size in (300, 1_200)
    )
    assert 0 < large_search.pairs < 6 * small_search.pairs
    assert near_duplicate_positions(texts[:100], longest=50) <= covered_positions(
        small_search.passages.collect()
    )


def test_repeated_word_runs_and_frequent_prefixes_need_few_comparisons(spark):
    rng = random.Random(8)
    prefixes, passages = (
        [random_words(rng, length) for _ in range(12)] for length in (9, 60)
    )
    texts = [
        random_words(rng, 9) + ["la"] * length + random_words(rng, 9)
        for length in range(10, 130, 2)
    ]
    texts += [
        random_words(rng, 9) + prefix + passage + random_words(rng, 9)
        for prefix in prefixes
        for passage in passages
    ]
    search = search_repeats(make_documents_df(spark, texts))
    assert covered_positions(search.passages.collect()) == exact_duplicate_positions(
        texts
    )
    assert search.pairs < len(texts)


def test_preserves_unique_text_between_two_long_duplicates():
    source = np.arange(1_000, dtype=np.uint32)
    copy = np.concatenate([source[:500], source[:40] + 5_000, source[500:]])
    assert sorted(find_similar_spans(copy, source, 0, PassageRule())) == [
        (0, 500, 1.0),
        (540, 1_040, 1.0),
    ]


def test_removes_duplicate_passages_from_edge_case_rows(spark):
    rng = random.Random(3)
    passage = " ".join(random_words(rng, 60))
    long_doc = random_words(rng, 150_000)
    reformatted = passage.replace("w", "W").replace(" ", "\n\t")
    edited = replace_random_words(rng, long_doc[100:-100], 30)
    cases = [
        (-5, f"{passage} stays", f"{passage} stays", 0),
        (2, f" Before.\n{reformatted}  after ", " Before.\nafter ", 60),
        *[(3, f"Twice: {passage}\n", "Twice:", 60)] * 2,
        (4, passage, "", 60),
        (None, passage, passage, 0),
        *(
            (6, f"{prefix} {passage}", f"{prefix} {passage}", 0)
            for prefix in ("one id,", "two different texts")
        ),
        (7, None, None, 0),
        (8, "", "", 0),
        (9, " ".join(long_doc), " ".join(long_doc), 0),
        (
            10,
            " ".join(["head", *long_doc[:100], *edited, *long_doc[-100:], "tail"]),
            "head tail",
            150_000,
        ),
    ]
    docs = frame(
        spark, cases, "doc_id long, text string, _cut string, _doc_id long"
    ).selectExpr("*", "'x' AS passages")
    result = remove_repeats(docs)
    assert result.columns == [*docs.columns, "removed_words"]
    checks_df = result.selectExpr(
        "text <=> _cut",
        "removed_words = _doc_id",
        "(size(passages) > 0) = (_doc_id > 0)",
    )
    assert collect_sorted_rows(checks_df) == [(True, True, True)] * len(cases)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []


def test_rejects_more_votes_than_hashes():
    with pytest.raises(ValueError, match="inconsistent"):
        PassageRule(hashes=2, votes=3)
