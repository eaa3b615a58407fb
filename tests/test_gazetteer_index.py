"""Tests comparing the persisted gazetteer index with unindexed matching. All addresses are synthetic."""

import random

import pytest

from geopadron.operators.gazetteer import match_gazetteer
from geopadron.operators.gazetteer_index import BUCKET_KEYS, GazetteerIndex
from geopadron.operators.resolvers import Provider
from geopadron.sources.commits import OutputFolder
from tests.support import GAZETTEER, frame, collect_sorted_rows


def random_addresses(seed, count):
    """Yield random addresses of 2 to 31 words, including many near-duplicates."""
    rng = random.Random(seed)
    for _ in range(count):
        vocab_size = rng.choice([4, 9, 14, 18, 30])
        words = rng.sample(
            [f"W{n}" for n in range(vocab_size)],
            vocab_size - rng.randint(0, vocab_size // 3 + 1),
        )
        yield " ".join(
            [
                *words,
                *[f"OWN{seed}"] * rng.randint(0, 1),
                rng.choice(["76900", "76901", ""]),
            ]
        )


@pytest.fixture(scope="module")
def gazetteer(spark):
    entries = [
        (entry_id, address, 1.0 * (entry_id % 91), 0.0)
        for entry_id, address in enumerate([*random_addresses(1, 120), None])
    ]
    return frame(spark, [*entries, (-1, entries[0][1], 99.0, 0.0)], GAZETTEER)


@pytest.fixture(scope="module")
def index(spark, gazetteer, tmp_path_factory):
    """Return an index that exists on disk but not in the catalog, simulating a new Spark session."""
    index_dir = str(tmp_path_factory.mktemp("index") / "it's here")
    GazetteerIndex.build(gazetteer, index_dir, buckets=3)
    for table in spark.catalog.listTables(pattern="gazetteer_*"):
        spark.sql(f"DROP TABLE {table.name}")
    return GazetteerIndex(OutputFolder(spark, index_dir))


def test_indexed_and_unindexed_matches_agree_for_short_and_long_addresses(
    spark, any_size, gazetteer, index
):
    addresses_df = frame(
        spark,
        list(zip({*random_addresses(2, 200), *random_addresses(1, 10)})),
        "address string",
    )
    matches = collect_sorted_rows(index.match(addresses_df))
    assert matches == collect_sorted_rows(match_gazetteer(addresses_df, gazetteer))
    assert {status for _, status, *_ in matches} == {"exact", "approximate", "miss"}


@pytest.mark.parametrize("table", BUCKET_KEYS)
def test_batch_lookup_does_not_shuffle_or_broadcast_index(
    spark, any_size, index, table
):
    batch_df = spark.range(50).selectExpr(
        "id h1", "id h2", "string(id) match_key", "'76900' block", "'W' || id word"
    )
    plan = (
        index.look_up(table, batch_df)._jdf.queryExecution().executedPlan().toString()
    )
    above_scan, scan, _ = plan.partition("FileScan")
    assert scan and "Exchange" in plan and "Exchange" not in above_scan


def test_empty_gazetteer_returns_miss(spark):
    index = GazetteerIndex.build(frame(spark, [], GAZETTEER))
    resolved_df = index(frame(spark, [("A 76900",)], "address string"), Provider())
    assert collect_sorted_rows(resolved_df) == [("A 76900", "miss", 0, None, None)]
