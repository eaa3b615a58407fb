"""Test that every query with a reference DuckDB statement matches its output on tables with added edge-case rows."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from geopadron.plans.catalog import QUERIES
from geopadron.plans.statements import load_all_statements, load_statement
from tests import support
from tests.support import (
    arrow_table,
    assert_same_rows,
    run_duckdb,
    rectangle,
    make_registry_rows,
    collect_sorted_rows,
)

LATER = datetime(2025, 1, 1)
NAN = float("nan")


def edge_case_records(base_record):
    """Build null and blank records, plus enough re-uploads of one source row to make up a third of the registry."""
    blank_record = dict.fromkeys(support.RAW_COLUMNS, " ")
    reuploads = [
        {
            **base_record,
            "uploaded_at": LATER + timedelta(hours=n % 5),
            "numext": str(n % 3 + 1),
            "campo3": str(n % 2),
        }
        for n in range(450)
    ]
    rows = make_registry_rows(
        [{}, {}, blank_record, dict.fromkeys(blank_record, ""), *reuploads]
    )
    return [{**row, "record_id": -row_number} for row_number, row in enumerate(rows, 1)]


@pytest.fixture(scope="module")
def odd_dir(small_dir, tmp_path_factory):
    def read_base_table(name):
        return pq.read_table(f"{small_dir}/{name}.parquet")

    base_record = next(
        row
        for row in read_base_table("registry").to_pylist()
        if all(row[column] for column in support.RAW_COLUMNS[:9])
    )
    entry = read_base_table("gazetteer").to_pylist()[0]
    zone = read_base_table("zones").to_pylist()[0]
    outcomes = ["timeout", "timeout", "found", "not_found", "found"]
    edge_cases = {
        "registry": arrow_table(edge_case_records(base_record), support.REGISTRY),
        "gazetteer": arrow_table(
            [
                (-1,),
                (-2, " ", 20.5, -100.5),
                {**entry, "gaz_id": -3, "lat": NAN},
                {**entry, "gaz_id": -4, "lat": -20.0, "lon": 80.0},
                {**entry, "gaz_id": -5},
            ],
            support.GAZETTEER,
        ),
        "geocoder_replies": arrow_table(
            [
                *read_base_table("geocoder_replies").to_pylist()[:50],
                *(
                    (-n, "alfa", "nowhere", LATER, outcome, 91.0, 0.0)
                    for n, outcome in enumerate(outcomes, 1)
                ),
                (-10, "unlisted", None, LATER, "found", 20.5, -100.5, 5),
                (-11, "bravo", " ", LATER + timedelta(seconds=300), "found", NAN, NAN),
            ],
            support.REPLIES,
        ),
        "zones": arrow_table(
            [
                (1001, None, None),
                (1002, "", []),
                (1003, "x", [[[]]]),
                (1004, "x", [[[[-100.499, 20.501]]]]),
                {**zone, "zone_pos": 1005},
                (1006, "world", [[rectangle(-100.493, -89, 179, 89)]]),
            ],
            support.ZONES,
        ),
    }
    output_dir = tmp_path_factory.mktemp("odd")
    for name in ("providers", "former_zones", "address_reviews", *edge_cases):
        tables = [
            read_base_table(name),
            *(
                [edge_cases[name].cast(read_base_table(name).schema)]
                if name in edge_cases
                else []
            ),
        ]
        pq.write_table(pa.concat_tables(tables), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def results(spark, odd_dir, request):
    """Yield futures for the selected queries by name, running them concurrently since each uses only one or two cores."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda query: query(spark, odd_dir).toArrow(), QUERIES[name])
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", load_all_statements())
def test_query_matches_duckdb_reference(results, odd_dir, name):
    expected = run_duckdb(odd_dir, load_statement(name))
    actual = results[name].result()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, collect_sorted_rows(expected))
