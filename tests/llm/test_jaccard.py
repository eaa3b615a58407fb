"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from geopadron.llm import jaccard
from geopadron.llm.jaccard import JaccardJoin
from geopadron.llm.shingle_index import choose_prefix
from tests.llm.texts import (
    make_documents_df,
    replace_random_words,
    lowercase_words,
    random_words,
)
from tests.support import assert_same_rows, frame, collect_sorted_rows


def brute_force_clusters(texts, threshold, width):
    """Return each text's shingle set, the similarity of each linked pair, and each text's connected component."""
    tokenized = [
        lowercase_words(" ".join(text) if isinstance(text, list) else text)
        for text in texts
    ]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in tokenized
    ]
    pairs = (
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a] and shingle_sets[b]
    )
    scores = {
        (a, b): Fraction(
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in pairs
    }
    links = {
        pair: float(score)
        for pair, score in scores.items()
        if score >= Fraction(str(threshold))
    }
    component_ids = list(range(len(shingle_sets)))
    for a, b in links:
        min_id, max_id = sorted((component_ids[a], component_ids[b]))
        component_ids = [
            min_id if component_id == max_id else component_id
            for component_id in component_ids
        ]
    return shingle_sets, links, component_ids


def make_near_duplicate_corpus(rng):
    """Generate exact duplicates, near-duplicates around the threshold, a chain, templated pages and edge cases."""
    original, omitted_original, chain_words, template = (
        random_words(rng, count) for count in (120, 100, 400, 80)
    )
    texts = [
        *[original] * 40,
        *(replace_random_words(rng, original, rng.randint(1, 6)) for _ in range(70)),
        *(
            replace_random_words(rng, omitted_original, rng.randint(1, 3))
            for _ in range(40)
        ),
        *(chain_words[start : start + 100] for start in range(0, 300, 12)),
        *(template + random_words(rng, rng.randint(5, 30)) for _ in range(40)),
        *(random_words(rng, rng.randint(1, 12), vocabulary=2) for _ in range(60)),
        *(
            None,
            None,
            "",
            " \n",
            "One two",
            "one\tTWO ",
            "É",
            "é",
            "a b c d e f g",
            "a b c d e f g h",
        ),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("threshold", "width", "size"), [(0.75, 5, "large"), (0.5, 2, "small")]
)
def test_links_and_components_match_brute_force(
    spark, request, monkeypatch, threshold, width, size
):
    if size == "large":
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(jaccard, "TILE_TOKENS", 4_000)
        monkeypatch.setattr("geopadron.llm.blocks.RECORDS_PER_BUCKET", 2_000)
    texts = make_near_duplicate_corpus(random.Random(1))
    shingle_sets, links, component_ids = brute_force_clusters(texts, threshold, width)
    join = JaccardJoin(make_documents_df(spark, texts), threshold, width)

    expected = [
        (n, len(shingles), component_ids[n], component_ids.count(component_ids[n]))
        for n, shingles in enumerate(shingle_sets)
    ]
    assert collect_sorted_rows(join.components()) == expected
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else n
        for n, shingles in enumerate(shingle_sets)
    ]
    assert collect_sorted_rows(join.membership()) == list(enumerate(canonical_ids))
    canonical_links = [
        (a, b, score)
        for (a, b), score in links.items()
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]
    assert_same_rows(join.links(), canonical_links)
    degrees = Counter(doc_id for pair in links for doc_id in pair)
    assert collect_sorted_rows(join.link_counts()) == [
        (n, degrees[n]) for n in range(len(texts))
    ]


def test_skips_pairwise_comparison_for_near_duplicates_and_templated_pages(spark):
    rng = random.Random(2)
    original = random_words(rng, 150)
    template = random_words(rng, 100)
    texts = [original, *(replace_random_words(rng, original, 2) for _ in range(1_500))]
    texts += [template + random_words(rng, 25) for _ in range(1_500)]
    join = JaccardJoin(make_documents_df(spark, texts))
    assert (
        jaccard._find_candidate_cluster_pairs(
            jaccard._cells(join._sets), Fraction(3, 4), skip_settled=True
        ).count()
        == 0
    )
    assert collect_sorted_rows(join.components().groupBy("component_size").count()) == [
        (1, 1_500),
        (1_501, 1_501),
    ]


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    rng = random.Random(3)
    long_doc = random_words(rng, 200_000)
    rows = [
        (5, " ".join(long_doc), "first"),
        (9, " ".join(replace_random_words(rng, long_doc, 50)), "near copy"),
        (None, "same words here", "no id"),
        *[(7, "Same words here", "repeated")] * 3,
        (7, "other words under one id", "kept too"),
        (1, None, "null"),
        (2, None, "null again"),
    ]
    docs = frame(spark, rows, "doc_id long, text string, _row string")
    docs = docs.selectExpr("*", "1 AS stays", "2 AS id", "map(1, 2) AS count")
    deduplicated_df = JaccardJoin(docs).deduplicated()
    assert deduplicated_df.columns == docs.columns
    expected = [
        (1, "null"),
        (2, "null again"),
        (5, "first"),
        (7, "kept too"),
        (7, "repeated"),
    ]
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "_row")) == expected


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin(make_documents_df(spark, [])).components().collect() == []


def test_extends_prefix_only_while_cost_is_low():
    weights = np.ones(40, np.int32)
    uniform_frequencies = np.full(40, 50)
    skewed_frequencies = np.array([2] * 11 + [10**6] * 29)
    assert choose_prefix(weights, skewed_frequencies, overlap=30) == (11, 1)
    assert choose_prefix(weights, uniform_frequencies, overlap=30) == (19, 9)
