"""Tests for job output: atomic commits, reruns, merges and the CLI."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from geopadron import cli
from geopadron.functions.projections import TransverseMercator
from geopadron.jobs import merging
from geopadron.jobs.registry import Coverage, offline_job, registry_job
from geopadron.jobs.reviews import review_job
from geopadron.operators.resolvers import Provider
from geopadron.plans import sections
from geopadron.plans.catalog import QUERIES
from geopadron.plans.statements import load_statement
from geopadron.schema import LINEAGE_COLUMNS, PUBLISHED_COLUMNS, SchemaError
from geopadron.sources.buckets import BucketedTable
from geopadron.sources.commits import OutputFolder
from geopadron.spatial.zones import ZoneIndex
from tests.sheets import fill_folder, read_exported_workbook, make_workbook
from tests.support import (
    GAZETTEER,
    PROVIDERS,
    REGISTRY,
    REPLIES,
    arrow_table,
    run_duckdb,
    frame,
    make_zones_df,
    rectangle,
    make_registry_df,
    make_registry_rows,
    collect_sorted_rows,
)


@pytest.fixture
def store(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path))


def test_failed_write_preserves_previous_version(spark, store):
    store.publish("numbers", spark.range(1))
    with pytest.raises(ZeroDivisionError), store.commit() as commit:
        commit.write("numbers", spark.range(2))
        raise ZeroDivisionError
    assert store.read("numbers").count() == 1
    store.publish("numbers", spark.range(3))
    assert (store.read("numbers").count(), store.read_all("numbers").count()) == (3, 4)


def test_registry_job_uses_published_columns_and_overwrites_on_rerun(spark, store):
    registry_job(make_registry_df(spark, [{}, {}]), store.path)
    registry_job(
        make_registry_df(spark, [{}]).selectExpr("*", "'x' AS note"), store.path
    )
    stored_df = store.read("registry")
    assert stored_df.columns == [
        *LINEAGE_COLUMNS,
        *PUBLISHED_COLUMNS[:18],
        "NOTE",
        *PUBLISHED_COLUMNS[18:],
    ]
    assert stored_df.count() == 1


def test_invalid_input_is_rejected_before_geocoding(spark, store):
    options = {
        "georeference": True,
        "resolver": lambda addresses_df, provider: pytest.fail(
            "the resolver was called"
        ),
        "providers": frame(spark, [("alfa", 1, 1, 0.0)], PROVIDERS),
        "zones": make_zones_df(spark, []),
    }
    registry_df = make_registry_df(spark, [{}])
    with pytest.raises(ValueError, match="unknown provider"):
        registry_job(registry_df, store.path, provider="omega", **options)
    with pytest.raises(SchemaError, match="correo"):
        registry_job(registry_df.drop("correo"), store.path, **options)
    with pytest.raises(SchemaError, match="zone_id"):
        registry_job(
            registry_df,
            store.path,
            **{**options, "zones": options["zones"].drop("zone_id")},
        )
    with pytest.raises(ValueError, match="needs: zones"):
        registry_job(registry_df, store.path, **{**options, "zones": None})
    assert store.commits() == []


def test_output_files_are_sorted_by_line_number(spark, any_size, small_dir, store):
    sections.restore_source_order(spark, small_dir, store.path)
    scan_sql = f"read_parquet('{store.latest().path}/registry/**/*.parquet', filename = true, file_row_number = true)"
    line_numbers = run_duckdb(
        small_dir, f"SELECT line_no FROM {scan_sql} ORDER BY filename, file_row_number"
    )["line_no"].to_pylist()
    assert line_numbers == list(
        range(1, len(run_duckdb(small_dir, "FROM registry")) + 1)
    )


def test_merge_enrolments_is_order_independent_and_idempotent(spark, store):
    enrolment = {"idpersona": "7", "nombre_1": "BECAS 2024"}
    registry_df = make_registry_df(
        spark,
        [
            {**enrolment, "uploaded_at": datetime(2024, 1, 1)},
            {
                **enrolment,
                "uploaded_at": datetime(2023, 12, 31, 23, 59),
                "calle": "Pino",
            },
            {**enrolment, "uploaded_at": datetime(2023, 5, 1), "nombre_1": "BECAS"},
        ],
    )
    (old_label, old_df), (new_label, new_df) = merging.iter_pending_year_batches(
        store, registry_df, "uploaded_at", "record_id"
    )
    merging.merge_enrolments(store, new_df, new_label)
    assert [
        label
        for label, _ in merging.iter_pending_year_batches(
            store, registry_df, "uploaded_at", "record_id"
        )
    ] == [old_label]
    merging.merge_enrolments(store, old_df, old_label)
    merging.merge_enrolments(store, registry_df)
    assert collect_sorted_rows(
        merging.get_enrolments_table(store).read().select("record_id", "CALLE")
    ) == [(1, "")]
    quarantined_df = merging.get_quarantine_table(store, "record_id").read()
    assert collect_sorted_rows(quarantined_df.select("record_id", "reason")) == [
        (3, "no ANO_PROGRAMA")
    ]


def test_single_row_batch_writes_one_bucket(spark, store):
    replies = [
        (n, "alfa", f"text {n}", datetime(2024, 1, 1), "not_found") for n in range(200)
    ]
    for batch in (
        replies,
        [(200, "alfa", "text 7", datetime(2024, 1, 2), "found", 1.0, 2.0)],
    ):
        merging.merge_replies(store, frame(spark, batch, REPLIES), [Provider("alfa")])
    assert len(list(Path(store.latest().path, "geocode_cache").glob("bucket=*"))) == 1
    assert collect_sorted_rows(
        merging.geocode_cache(store).read().groupBy("status").count()
    ) == [("found", 1), ("miss", 199)]


def test_merge_writes_only_batch_rows_without_listing_commits_or_shuffling_history(
    spark, store, monkeypatch
):
    def make_replies_df(ids_df, outcome):
        constants = (
            "'alfa' AS provider",
            "TIMESTAMP_NTZ'2024-01-01' AS requested_at",
            "1D AS lat",
            "2D AS lon",
        )
        return ids_df.selectExpr(
            "id AS reply_id",
            "string(id % 100000) AS query_text",
            f"'{outcome}' outcome",
            *constants,
        )

    merging.merge_replies(
        store, make_replies_df(spark.range(100_000), "not_found"), [Provider("alfa")]
    )
    monkeypatch.setattr(
        OutputFolder, "commits", lambda _: pytest.fail("all commits were listed")
    )
    merging.merge_replies(
        store,
        batch_df := make_replies_df(spark.range(100_000, 101_000), "found"),
        [Provider("alfa")],
    )
    cache = merging.geocode_cache(store)
    assert store.read("geocode_cache").count() == 1_000
    assert collect_sorted_rows(cache.read().groupBy("status").count()) == [
        ("found", 1_000),
        ("miss", 99_000),
    ]
    plan = cache.matching(batch_df)._jdf.queryExecution().executedPlan().toString()
    assert (
        "Exchange" not in plan[plan.index("BroadcastHashJoin") : plan.index("FileScan")]
    )


def test_interrupted_commit_falls_back_to_previous_commit(spark, store):
    store.publish("numbers", spark.range(1))
    for hint in ("00000002-stopped0-run", "0000", ""):
        Path(store.path, "_newest").write_text(hint)
        assert (store.latest(), store.next_number()) == (store.commits()[0], 2)


def test_compaction_keeps_top_row_per_key_and_limits_write_amplification(
    spark, store, monkeypatch
):
    monkeypatch.setattr("geopadron.sources.buckets.MAX_PARTS", 2)
    written_batch_ids = []
    for batch_id, rank in enumerate([3, 9, 1, 2, 5, 4]):
        with store.commit() as commit:
            batch_df = frame(
                spark, [(0, rank, batch_id)], "key int, rank int, batch int"
            )
            BucketedTable(store, "best", ["key"], ["rank"]).add(commit, batch_df)
        written_batch_ids += [row.batch for row in store.read("best").collect()]
    assert written_batch_ids == [0, 1, 2, 1, 4, 4]
    assert collect_sorted_rows(
        BucketedTable(store, "best", ["key"], ["rank"]).read()
    ) == [(0, 9, 1)]


def test_compaction_bounds_file_count_as_table_grows(spark, store, monkeypatch):
    monkeypatch.setattr("geopadron.sources.buckets.MAX_PARTS", 2)
    for batch_id in range(5):
        with store.commit() as commit:
            BucketedTable(store, "log", ["key"]).add(
                commit, frame(spark, [(0, batch_id)], "key int, batch int")
            )
    stored_df = BucketedTable(store, "log", ["key"]).read()
    assert (
        collect_sorted_rows(stored_df) == [(0, batch_id) for batch_id in range(5)]
        and len(stored_df.inputFiles()) <= 2
    )


def test_later_miss_or_failure_does_not_overwrite_cached_hit(spark, store):
    early = datetime(2023, 1, 1)
    late = datetime(2024, 1, 1)
    batches = [
        [
            (1, "alfa", "a", early, "found", 1.0, 2.0),
            (2, "alfa", "b", early, "found", 99.0, 0.0),
        ],
        [
            (3, "alfa", "a", late, "not_found"),
            (4, "alfa", "b", late, "timeout"),
            (5, "omega", "a", late, "timeout"),
        ],
    ]
    for batch in batches:
        merging.merge_replies(store, frame(spark, batch, REPLIES), [Provider("alfa")])
    cache_df = (
        merging.geocode_cache(store)
        .read()
        .select("query_text", "status", "lat", "reply_id")
    )
    assert collect_sorted_rows(cache_df) == [
        ("a", "found", 1.0, 1),
        ("b", "miss", None, 2),
    ]
    quarantined_df = merging.get_quarantine_table(store, "reply_id").read()
    assert collect_sorted_rows(
        quarantined_df.select("reply_id", "outcome", "reason")
    ) == [(5, "timeout", "unknown provider")]


@pytest.fixture
def offline_input(tmp_path):
    """Write a registry, a gazetteer with its first address, and a UTM zone 13 section containing that address."""
    geometry = {
        "type": "Polygon",
        "coordinates": [rectangle(490_000, 2_200_000, 510_000, 2_300_000)],
    }
    features = [{"properties": {"SECCION": 12}, "geometry": geometry}]
    layer = {
        "type": "FeatureCollection",
        "crs": {"properties": {"name": "EPSG:32613"}},
        "features": features,
    }
    input_dir = fill_folder(
        tmp_path / "in",
        {"zones/a.geojson": json.dumps(layer).encode(), "zones/b.geojson": b"{"},
    )
    entry = (1, "Pino, Corregidora, Queretaro", 20.5, -105.0)
    pq.write_table(
        arrow_table(make_registry_rows([{"calle": "Pino"}, {}]), REGISTRY),
        f"{input_dir}/registry.parquet",
    )
    pq.write_table(arrow_table([entry], GAZETTEER), f"{input_dir}/gazetteer.parquet")
    return input_dir


def test_offline_job_runs_without_providers_and_supports_custom_crs(
    spark, offline_input, store
):
    registry_df, gazetteer_df = (
        spark.read.parquet(f"{offline_input}/{name}.parquet")
        for name in ("registry", "gazetteer")
    )
    with pytest.raises(SchemaError, match="lat"):
        offline_job(registry_df, gazetteer_df.drop("lat"), "nowhere", store.path)
    systems = {"EPSG:32613": TransverseMercator(-105)}
    result = offline_job(
        registry_df, gazetteer_df, f"{offline_input}/zones", store.path, systems=systems
    )
    assert collect_sorted_rows(
        result.records.select("latitud", "seccion_electoral")
    ) == [(20.5, "12"), (None, None)]
    assert (result.coverage, store.read("rejected_zones").first().file_path) == (
        Coverage(2, 1, 1),
        "b.geojson",
    )


def test_cli_accepts_geojson_sections(offline_input, store):
    options = (
        f"--gazetteer={offline_input}/gazetteer.parquet",
        f"--zones={offline_input}/zones",
        "--utm-zone=13",
    )
    cli.main(
        [
            "registry",
            f"{offline_input}/registry.parquet",
            store.path,
            "--georeference",
            *options,
        ]
    )
    assert collect_sorted_rows(store.read("coverage")) == [(2, 1, 1)]


def test_resumed_job_does_not_repeat_completed_requests(spark, store, monkeypatch):
    monkeypatch.setattr("geopadron.operators.geocoding.ADDRESSES_PER_COMMIT", 4)
    requested_addresses, remaining_batches = [], [1]

    def resolve_or_fail(addresses_df, provider):
        remaining_batches.pop()
        requested_addresses.extend(row.address for row in addresses_df.collect())
        return addresses_df.selectExpr(
            "*", "'found' AS status", "1 AS calls", "1D AS lat", "1D AS lon"
        )

    registry_df = make_registry_df(
        spark, [{"calle": "Pino", "numext": str(n)} for n in range(1, 9)]
    )
    options = {
        "georeference": True,
        "resolver": resolve_or_fail,
        "zones": make_zones_df(spark, [[[rectangle(0, 0, 2, 2)]]]),
    }
    with pytest.raises(IndexError):
        registry_job(registry_df, store.path, **options)
    remaining_batches.extend([1, 1])
    assert registry_job(registry_df, store.path, **options).coverage == Coverage(
        8, 8, 8
    )
    assert len(requested_addresses) == len(set(requested_addresses)) == 8


def test_review_majority_vote_updates_only_reviewed_record(spark, store):
    geocoded = [(1, 1.0, 1.0, "1"), (2, 1.0, 1.0, "1"), (3,), (4,)]
    geocoded = frame(
        spark,
        geocoded,
        "record_id long, latitud double, longitud double, seccion_electoral string",
    )
    gazetteer_df = frame(
        spark, [(10, "", 95.0, 1.0), (11, "", 9.0, 9.0), (12, "", 1.5, 1.5)], GAZETTEER
    )
    review_rows = [(1, gaz_id, True) for gaz_id in (10, 10, 12, 11)]
    review_rows += [(2, 12, True), (2, 12, False), (3, 12, True), (4, 12, None)]
    reviews_df = frame(
        spark, review_rows, "record_id long, gaz_id long, same_place boolean"
    )
    result = review_job(
        geocoded,
        reviews_df,
        gazetteer_df,
        ZoneIndex.of(make_zones_df(spark, [[[rectangle(0, 0, 2, 2)]]])),
        store.path,
    )
    assert collect_sorted_rows(result.records.drop("longitud")) == [
        (1, 9.0, None, "review", 11, "1"),
        (2, 1.0, "1", "provider", None, "1"),
        (3, 1.5, "1", "review", 12, None),
        (4, None, None, "none", None, None),
    ]
    assert (result.before, result.after) == (Coverage(4, 2, 2), Coverage(4, 3, 2))


def test_cli_georeferences_table(small_dir, store):
    tables = {
        "--zones": "zones",
        "--providers": "providers",
        "--replies": "geocoder_replies",
    }
    options = [
        f"{option}={small_dir}/{table}.parquet" for option, table in tables.items()
    ]
    cli.main(
        [
            "registry",
            f"{small_dir}/registry.parquet",
            store.path,
            "--georeference",
            *options,
        ]
    )
    assert collect_sorted_rows(store.read("coverage")) == collect_sorted_rows(
        run_duckdb(small_dir, load_statement("coverage_report"))
    )


def test_cli_cleans_workbooks_with_custom_rules(spark, tmp_path, capsys):
    fill_folder(
        tmp_path,
        {
            "in/a.xlsx": make_workbook({"Calle": "Pino"}),
            "rules.json": b'{"municipality": "TOLIMAN"}',
        },
    )
    command = ["workbooks", f"{tmp_path}/in", f"{tmp_path}/out"]
    cli.main([*command, "--rules", f"{tmp_path}/rules.json"])
    assert (
        read_exported_workbook(*tmp_path.glob("out/*/workbooks/a.xlsx"))[1][1][-1]
        == "PINO, TOLIMAN, QUERETARO"
    )
    cli.main(["preview", f"{tmp_path}/in"])
    assert "Calle: Pino" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main([*command, "--georeference"])
    assert "georeferencing needs: resolver, zone_folder" in capsys.readouterr().err


def test_cli_lists_and_runs_queries(small_dir, store, capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    cli.main(["query", "provider_scorecard", small_dir, "--output", store.path])
    assert store.read("provider_scorecard").count() > 0
