"""Tests that approximate aggregations and samples stay within their documented error bounds."""

from collections import Counter

from geopadron.plans import people, quality, sections
from geopadron.plans.statements import expand_sql
from geopadron.reports.coverage import stratified_sample
from geopadron.reports.programs import estimate_reach, build_reach_sketches
from geopadron.reports.quality import find_frequent_values
from geopadron.sources.tables import read_table
from tests.support import run_duckdb, collect_sorted_rows


def exact_results(data_dir, sql):
    return collect_sorted_rows(run_duckdb(data_dir, expand_sql(sql)))


def test_approx_reach_is_within_tolerance(spark, data_dir):
    exact_rows = exact_results(
        data_dir,
        """SELECT nombre_programa, ano_programa, count(*),
               count(DISTINCT id_persona), count(DISTINCT direccion_homologada)
           FROM cleaned_rows WHERE nombre_programa != '' AND ano_programa != '' GROUP BY CUBE (1, 2)""",
    )
    registry_df = read_table(spark, data_dir, "registry")
    older_sketches, newer_sketches = (
        build_reach_sketches(registry_df.filter(f"year(uploaded_at) {op} 2023"))
        for op in ("<", ">=")
    )
    for estimates_df in (
        people.approx_reach(spark, data_dir),
        estimate_reach(older_sketches.union(newer_sketches)),
    ):
        for actual, expected in zip(
            collect_sorted_rows(estimates_df), exact_rows, strict=True
        ):
            assert actual[:3] == expected[:3]
            assert all(
                abs(approx - exact) <= max(0.05 * exact, 2)
                for approx, exact in zip(actual[3:], expected[3:])
            )


def test_duplicate_rows_do_not_change_distinct_count_estimates(spark):
    address_exprs = (
        f"'Pino' AS {name}"
        for name in ("calle", "numext", "numint", "colonia", "codigopostal")
    )
    registry_df = spark.range(30_000).selectExpr(
        "string(id) AS idpersona", "'BECAS 2024' AS nombre_1", *address_exprs
    )
    baseline, with_duplicates = (
        set(
            collect_sorted_rows(
                estimate_reach(build_reach_sketches(df)).select("persons", "addresses")
            )
        )
        for df in (registry_df, registry_df.union(registry_df).repartition(5))
    )
    ((person_count, address_count),) = baseline
    assert (
        baseline == with_duplicates
        and abs(person_count - 30_000) < 1_500
        and address_count == 1
    )


def test_approx_frequent_values_are_within_tolerance(spark, data_dir):
    fields = (
        "curp, fecha_nacimiento, calle, telefono, celular, correo, direccion_homologada"
    )
    count_sql = f"SELECT field, value, count(*) FROM cleaned_rows UNPIVOT (value FOR field IN ({fields})) GROUP BY ALL"
    exact_counts = {
        (field, value): count
        for field, value, count in exact_results(data_dir, count_sql)
        if value
    }
    tolerance = len(exact_results(data_dir, "SELECT record_id FROM registry")) / 1000
    approx_counts = {
        (field, value): count
        for field, value, count in collect_sorted_rows(
            quality.approx_frequent_values(spark, data_dir)
        )
    }
    assert {
        key for key, count in exact_counts.items() if count >= 2 * tolerance
    } <= approx_counts.keys()
    assert all(
        exact_counts[key] >= tolerance and abs(count - exact_counts[key]) <= tolerance
        for key, count in approx_counts.items()
    )


def test_finds_value_at_frequency_threshold_in_high_cardinality_column(spark):
    registry_df = spark.range(0, 400_000, numPartitions=4).selectExpr(
        "string(if(id % 500 = 0, -1, id)) AS identificador"
    )
    ((_, value, record_count),) = collect_sorted_rows(
        find_frequent_values(registry_df, ["curp"])
    )
    assert value == "-1" and abs(record_count - 800) <= 400


def test_approx_age_quantiles_are_within_tolerance(spark, data_dir):
    exact_rows = exact_results(
        data_dir,
        """SELECT nombre_programa, id_parentesco, count(*), list_sort(list(enrolled - born))
           FROM cleaned_rows WHERE enrolled - born BETWEEN 0 AND 40000 GROUP BY ALL""",
    )
    for actual, (*group, ages) in zip(
        collect_sorted_rows(people.approx_age_quantiles(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert list(actual[:3]) == group
        for quantile, approx_age in zip((0.1, 0.5, 0.9), actual[3:]):
            ranks = (rank for rank, age in enumerate(ages, 1) if age == approx_age)
            assert (
                min(abs(rank - quantile * len(ages)) for rank in ranks)
                <= 0.01 * len(ages) + 1
            )


def test_review_sample_has_up_to_twenty_rows_per_stratum(spark, small_dir):
    location_status_sql = "if(seccion_electoral IS NULL, if(latitud IS NULL, 'unlocated', 'geocoded'), 'with_zone')"
    records = exact_results(
        small_dir,
        f"SELECT record_id, nombre_programa, {location_status_sql} FROM located_rows",
    )
    strata = {record_id: tuple(stratum) for record_id, *stratum in records}
    stratum_sizes = Counter(strata.values())
    sample = collect_sorted_rows(sections.review_sample(spark, small_dir))
    assert all(
        strata[row[3]] == row[:2] and stratum_sizes[row[:2]] == row[4] for row in sample
    )
    assert {row[:3] for row in sample} == {
        (*key, n + 1)
        for key, size in stratum_sizes.items()
        for n in range(min(size, 20))
    }
    assert len({row[3] for row in sample}) == len(sample)


def test_stratified_sample_is_uniform_and_deterministic_per_seed(spark):
    null_exprs = ("string(NULL) AS seccion_electoral", "double(NULL) AS latitud")
    records_df = spark.range(20_000).selectExpr(
        "id AS record_id", "string(id % 100) AS nombre_programa", *null_exprs
    )
    sample = collect_sorted_rows(stratified_sample(records_df))
    assert (
        sample
        == collect_sorted_rows(stratified_sample(records_df.repartition(3)))
        != collect_sorted_rows(stratified_sample(records_df, seed=1))
    )
    assert all(
        430 < count < 570
        for count in Counter(row[3] // 5_000 for row in sample).values()
    )
