"""Test that repeated runs do not recompute results that depend only on static tables. All test data is synthetic."""

from datetime import datetime
from unittest.mock import patch

import pyarrow.parquet as pq

from geopadron.operators.answers import AnswerStore
from geopadron.operators.geocoding import attach_coordinates
from geopadron.operators.resolvers import LogResolver
from geopadron.plans.sections import refresh_georeference_job
from geopadron.spatial.zones import ZoneIndex
from tests.support import (
    PROVIDERS,
    REGISTRY,
    REPLIES,
    ZONES,
    arrow_table,
    rectangle,
    make_registry_rows,
    collect_sorted_rows,
    settings,
)


def test_runs_reuse_zone_index_and_reply_log_and_read_store_once_each(spark, tmp_path):
    uploads = (("PINO", 2022), ("OLMO", 2022), ("ROBLE", 2023))
    records = make_registry_rows(
        {"calle": street, "uploaded_at": datetime(year, 1, 1)}
        for street, year in uploads
    )
    calls = [("pino", "found"), *[("olmo", "error")] * 4, ("olmo", "found")]
    replies = [
        (
            number,
            "alfa",
            f"{street}, corregidora, queretaro",
            datetime(2022, 1, number),
            outcome,
            1.0,
            1.0,
            5,
        )
        for number, (street, outcome) in enumerate(calls, 1)
    ]
    tables = {
        "registry": (records, REGISTRY),
        "geocoder_replies": (replies, REPLIES),
        "providers": ([("alfa", 1, 1, 0.0)], PROVIDERS),
        "zones": ([(1, "7", [[rectangle(0.0, 0.0, 2.0, 2.0)]])], ZONES),
    }
    for name, table in tables.items():
        pq.write_table(arrow_table(*table), tmp_path / f"{name}.parquet")

    def spy(target, method_name):
        return patch.object(
            target, method_name, autospec=True, side_effect=getattr(target, method_name)
        )

    with spy(ZoneIndex, "__init__") as index_init_spy, spy(
        LogResolver, "_answers"
    ) as log_spy, spy(AnswerStore, "look_up") as lookup_spy:
        result_df = refresh_georeference_job(spark, str(tmp_path))
    assert collect_sorted_rows(
        result_df.select(
            "record_id", "status", "calls", "asked_year", "seccion_electoral"
        )
    ) == [
        (1, "found", 1, 2022, "7"),
        (2, "found", 5, 2023, "7"),
        (3, "miss", 1, 2023, None),
    ]
    assert (index_init_spy.call_count, log_spy.call_count, lookup_spy.call_count) == (
        1,
        1,
        2,
    )


def test_sort_merge_join_is_used_only_when_answers_exceed_hash_join_limit(
    spark, monkeypatch, capsys
):
    records_df = spark.range(40).selectExpr("id", "string(id % 20) AS place")
    answers_df = spark.range(10).selectExpr(
        "string(id) AS address", "double(id) AS lat", "0D AS lon"
    )
    expected = [(n, float(n % 20) if n % 20 < 10 else None) for n in range(40)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for join_strategy in ("ShuffledHashJoin", "SortMergeJoin"):
            geocoded_df = attach_coordinates(records_df, answers_df, "place").select(
                "id", "latitud"
            )
            geocoded_df.explain()
            assert join_strategy in capsys.readouterr().out
            assert collect_sorted_rows(geocoded_df) == expected
            monkeypatch.setattr("geopadron.scaling.joins.MAX_HASHED_BYTES", 1)
