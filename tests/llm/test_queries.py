"""Tests for the predefined queries, checked against their reference SQL."""

import random

import pyarrow.parquet as pq
import pytest
from geopadron.llm import queries
from tests.support import assert_same_rows, run_duckdb, frame, collect_sorted_rows

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score string, passages int"


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.quality_verdicts, "quality_verdicts"),
        (queries.near_duplicate_groups, "near_duplicate_groups"),
        (queries.url_verdicts, "url_rules"),
    ],
)
def test_query_matches_reference_sql(spark, small_dir, query, statement):
    expected = run_duckdb(small_dir, queries.get_reference_sql(statement))
    assert_same_rows(
        query(spark, small_dir).select(expected.column_names),
        collect_sorted_rows(expected),
    )
