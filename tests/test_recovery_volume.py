"""Test that recovering a few records does not shuffle the full registry or every word subset of an address."""

from geopadron.jobs.recovery import recover_unplaced
from geopadron.operators.word_overlap import best_overlap
from geopadron.scaling.lineage import materialize
from geopadron.spatial.zones import ZoneIndex
from tests.support import (
    GAZETTEER,
    frame,
    make_zones_df,
    incompressible_text_sql,
    rectangle,
    collect_sorted_rows,
    settings,
    shuffle_meter,
)


def test_records_with_a_section_are_not_shuffled(spark):
    georeferenced_df = materialize(
        spark.range(2_000).selectExpr(
            "id AS record_id",
            "'PINO, ' || id AS direccion_homologada",
            "'76900' AS codigo_postal",
            "'PINO' AS calle",
            "string(id) AS num_ext",
            "'' AS colonia",
            "0D AS latitud",
            "0D AS longitud",
            "if(id < 100, NULL, '9') AS seccion_electoral",
            f"{incompressible_text_sql(2_000)} AS notes",
        )
    )
    gazetteer_df = frame(
        spark, [(1, "Pino", 0.5, 0.5, "Pino", None, None, "76900")], GAZETTEER
    )
    zone_index = ZoneIndex.of(make_zones_df(spark, [[[rectangle(0.0, 0.0, 1.0, 1.0)]]]))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}), shuffle_meter(
        spark
    ) as shuffle_metrics:
        recovered_rows = collect_sorted_rows(
            recover_unplaced(georeferenced_df, None, [], gazetteer_df, zone_index)
        )
    assert [(row[-3], row[-1]) for row in recovered_rows] == [("1", "street")] * 100 + [
        ("9", "main_job")
    ] * 1_900
    assert shuffle_metrics.bytes < 2_000 * 1_000


def test_word_subsets_of_small_blocks_are_not_shuffled(spark):
    words_expr = "transform(sequence(1, 12), n -> concat(id, '-', n)) AS words"
    texts_df = spark.range(2_000).selectExpr("id", "id % 50 AS block", words_expr)
    with shuffle_meter(spark) as shuffle_metrics:
        best_matches = collect_sorted_rows(
            best_overlap(
                *(
                    texts_df.withColumnRenamed("id", side)
                    for side in ("query", "entry")
                ),
                0.8,
            )
        )
    assert best_matches == [(n, n, 1.0) for n in range(2_000)]
    assert shuffle_metrics.bytes < 2_000 * 1_000
