"""Tests for source mixing with weighted fair queueing, checked against a pure-Python reference."""

import random
from collections import Counter, deque

import pytest
from pyspark.sql import functions as F

from geopadron.llm.mixing import Mixture, fixed_weights
from geopadron.llm.queries import build_default_mixture
from tests.llm.texts import DOCUMENTS, assert_runs_in_jvm, split_words
from tests.support import frame, collect_sorted_rows


def reference_allocation(sizes, weights, budget, max_epochs):
    capped = {}
    while True:
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        remaining_budget = budget - sum(capped.values())
        shares = {
            name: remaining_budget * weights[name] / uncapped_weight
            for name in sizes
            if name not in capped
        }
        newly_capped = {
            name: max_epochs * sizes[name]
            for name, share in shares.items()
            if share > max_epochs * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_allocation_approximates_targets_regardless_of_partitioning(spark, as_if_large):
    rng = random.Random(1)
    sources = ["Z", "hot", "hot", "hot", "hot", "hot", "é", "a", None]
    rows = [
        (n, "w " * rng.randint(0, 20) or None, rng.choice(sources)) for n in range(900)
    ]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = reference_allocation(
        sizes, {"Z": 3, "a": 1, "hot": 2, "é": 3, None: 1}, 1.5 * sizes.total(), 2
    )

    allocation = build_default_mixture(frame(spark, rows, DOCUMENTS)).allocation()
    assert_runs_in_jvm(allocation)
    result = collect_sorted_rows(allocation)
    allocated = Counter()
    assert [row[:3] for row in result] == [
        (n, len(split_words(text)), sizes[source]) for n, text, source in rows
    ]
    for _, size, _, target, words_taken, _, source in result:
        assert target == pytest.approx(targets[source]) and words_taken in (
            0,
            size,
            2 * size,
        )
        allocated[source] += words_taken
    assert all(
        abs(allocated[source] - target) <= 40 for source, target in targets.items()
    )
    assert 0 <= 1.5 * sizes.total() - allocated.total() < 20
    assert (
        collect_sorted_rows(
            build_default_mixture(
                frame(spark, rows[::-1], DOCUMENTS).repartition(5)
            ).allocation()
        )
        == result
    )


def test_every_mixture_prefix_matches_source_weights(spark):
    rows = [(n, "one two", "abc"[n % 3]) for n in range(900)]
    docs = frame(spark, rows, DOCUMENTS).selectExpr(
        "*", "0 AS position", "1 AS _entry", "2 AS size"
    )
    mixed_df = Mixture(docs, fixed_weights({"a": 3, "b": 1}), budget=600).documents()
    assert mixed_df.columns == docs.columns
    mixed_rows = mixed_df.collect()
    assert [row.position for row in mixed_rows] == list(range(1, 301))
    assert [row.doc_id for row in mixed_rows] != sorted(
        row.doc_id for row in mixed_rows
    )
    for length in range(4, 301, 4):
        assert Counter(row.source for row in mixed_rows[:length]) == {
            "a": 3 * length // 4,
            "b": length // 4,
        }


def test_handles_edge_case_rows_and_budget_exceeding_corpus(spark):
    rows = [
        *[(1, "a b", "s")] * 2,
        (None, "c", None),
        (2, None, "s"),
        (3, "", "empty"),
        (4, "w " * 100_000, "s"),
    ]
    mixture = Mixture(
        frame(spark, rows, DOCUMENTS),
        fixed_weights({None: 2}, default=1),
        share=5,
        max_epochs=2,
    )
    assert collect_sorted_rows(mixture.documents().groupBy("doc_id").count()) == [
        (1, 4),
        (4, 2),
        (None, 2),
    ]
    assert collect_sorted_rows(mixture.targets()) == [
        ("empty", 0, 1.0, 0.0),
        ("s", 100_004, 1.0, 200_008.0),
        (None, 1, 2.0, 2.0),
    ]


def test_empty_input_returns_no_rows(spark):
    mixture = build_default_mixture(frame(spark, [], DOCUMENTS))
    assert mixture.allocation().collect() == mixture.documents().collect() == []


def test_distinct_texts_with_null_or_duplicate_ids_are_sampled_individually(spark):
    rows = [
        (doc_id, f"text {n}", source)
        for doc_id, source in ((None, "a"), (7, "b"))
        for n in range(100)
    ]
    mixture = Mixture(
        frame(spark, rows, DOCUMENTS), fixed_weights({"a": 3, "b": 1}), budget=160
    )
    assert collect_sorted_rows(mixture.allocation().groupBy("source").sum("taken")) == [
        ("a", 120),
        ("b", 40),
    ]
    assert collect_sorted_rows(
        mixture.documents().drop("position").distinct().groupBy("source").count()
    ) == [("a", 60), ("b", 20)]


def test_order_matches_reference_fair_queue(spark):
    rng = random.Random(3)
    weights = {"a": 3, "b": 1, "rare": 5, None: 2}
    sources = rng.choices(list(weights), [5, 9, 1, 3], k=200)
    docs = frame(
        spark,
        [(n, "w " * rng.randint(1, 9), source) for n, source in enumerate(sources)],
        DOCUMENTS,
    )
    epoch_docs = docs.withColumn("epoch", F.expr("explode(sequence(1, 2))"))
    queues = {source: deque() for source in weights}
    for row in epoch_docs.selectExpr(
        "*", "xxhash64(7, epoch, source, doc_id, xxhash64(text)) AS draw"
    ).collect():
        queues[row.source].append(
            (row.epoch, row.draw, row.doc_id, len(split_words(row.text)))
        )
    queues = {source: deque(sorted(queue)) for source, queue in queues.items()}

    words_served, expected = Counter(), []
    while words_served.total() <= 1_200:
        heads = {source: queue[0] for source, queue in queues.items() if queue}
        source = min(
            heads,
            key=lambda name: (
                (words_served[name] + heads[name][-1]) / weights[name],
                heads[name],
            ),
        )
        *_, doc_id, size = queues[source].popleft()
        words_served[source] += size
        expected.append(doc_id)
    assert not queues["rare"]

    mixed_df = Mixture(
        docs, fixed_weights(weights), budget=1_200, max_epochs=2, seed=7
    ).documents()
    assert collect_sorted_rows(mixed_df.select("position", "doc_id")) == list(
        enumerate(expected[:-1], start=1)
    )
