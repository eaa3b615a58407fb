"""Tests that the shard lookup table is balanced and stable, and that writing shards preserves every row."""

from collections import Counter
from hashlib import sha256
from itertools import cycle, islice

import pytest

from geopadron.llm.queries import sharded_documents
from geopadron.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.llm.texts import DOCUMENTS, make_documents_df, get_executed_plan
from tests.support import run_duckdb, frame, sort_rows, collect_sorted_rows


def test_slots_are_balanced_across_shards():
    assert set(Counter(build_lookup_table(64)).values()) == {1_024, 1_025}
    assert build_lookup_table([2, 0, 1], 7) == build_lookup_table(3, 7)


def test_slots_are_assigned_round_robin_by_shard_preference():
    def get_preferred_slots(shard):
        quotient, offset = divmod(int(sha256(b"%d" % shard).hexdigest(), 16), 101)
        return [(offset + step * (quotient % 100 + 1)) % 101 for step in range(101)]

    shard_by_slot = {}
    for shard in islice(cycle([2, 3, 11]), 101):
        shard_by_slot[
            next(
                slot for slot in get_preferred_slots(shard) if slot not in shard_by_slot
            )
        ] = shard
    assert build_lookup_table([11, 2, 3], 101) == [
        shard_by_slot[slot] for slot in range(101)
    ]


def test_removing_shard_reassigns_few_other_slots():
    before = build_lookup_table(50)
    after = build_lookup_table(set(range(50)) - {17})
    assert 17 not in after
    assert sum(old not in (new, 17) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    ("shards", "size"), [(0, 7), (8, 7), (2, 9), (2, 1), (2, 2**31 - 1)]
)
def test_rejects_invalid_shard_count_or_table_size(shards, size):
    with pytest.raises(ValueError, match="must be"):
        build_lookup_table(shards, size)


def test_rows_are_distributed_evenly_without_shuffle(spark):
    sharded_df = assign_shards(spark.range(40_000), 8, "id")
    assert "hashpartitioning" not in get_executed_plan(sharded_df)
    assert all(
        4_700 < count < 5_300
        for _, count in sharded_df.groupBy("shard").count().collect()
    )


def test_edge_case_rows_are_written_to_assigned_shards(spark, tmp_path):
    rows = [
        (1, "a", "s"),
        (1, "a", "s"),
        (None, None, None),
        (None, "", "s"),
        (2, "long " * 500_000, "s"),
    ]
    docs = frame(spark, rows, DOCUMENTS).selectExpr(
        "*", "'stale' AS shard", "'own' AS _slot"
    )
    stored_df = write_shards(docs, f"{tmp_path}/shards", 3, size=101)
    assert collect_sorted_rows(
        stored_df.select("doc_id", "text", "source", "_slot")
    ) == sort_rows((*row, "own") for row in rows)
    assignments = collect_sorted_rows(
        stored_df.select("doc_id", "slot", "shard").distinct()
    )
    assert [shard for *_, shard in assignments] == [
        build_lookup_table(3, 101)[slot] for _, slot, _ in assignments
    ] and len(assignments) == 3
    assert (
        write_shards(make_documents_df(spark, []), f"{tmp_path}/none", 3).collect()
        == []
    )


def test_sharded_documents_match_input(spark, small_dir):
    stored_df = sharded_documents(spark, small_dir).drop("slot", "shard")
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        run_duckdb(small_dir, "FROM documents")
    )
