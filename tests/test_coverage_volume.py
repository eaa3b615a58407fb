"""Data volume tests for the coverage backfill. All rows are synthetic."""

from datetime import date, datetime

import pyarrow.parquet as pq

from geopadron.plans.streams import stream_daily_coverage
from tests.support import (
    REGISTRY,
    REPLIES,
    ZONES,
    arrow_table,
    rectangle,
    make_registry_rows,
    collect_sorted_rows,
)


def test_coverage_backfill_copies_all_rows_but_only_required_columns(spark, tmp_path):
    address_fields = {
        "calle": "Pino",
        "numext": "4",
        "numint": "2",
        "colonia": "Centro",
        "codigopostal": "76900",
    }
    geocoder_query = "pino, 4, int.2, centro, 76900, corregidora, queretaro"
    tables = {
        "registry": (
            make_registry_rows([address_fields, {"calle": "Olmo"}, address_fields] * 3),
            REGISTRY,
        ),
        "geocoder_replies": (
            [(1, "alfa", geocoder_query, datetime(2024, 1, 1), "found", 1.0, 1.0, 5)],
            REPLIES,
        ),
        "zones": ([(1, "7", [[rectangle(0.0, 0.0, 2.0, 2.0)]])], ZONES),
    }
    for name, table in tables.items():
        pq.write_table(arrow_table(*table), tmp_path / f"{name}.parquet")

    assert collect_sorted_rows(
        stream_daily_coverage(spark, str(tmp_path), f"{tmp_path}/out")
    ) == [(date(2024, 6, 1), 9, 6, 6)]
    replayed_df = spark.read.parquet(f"{tmp_path}/out/replayed/rows")
    assert replayed_df.count() == 9
    assert set(replayed_df.columns) == {"uploaded_at", *address_fields}
