"""Test that applying reviews to a few records does not shuffle the full registry."""

from geopadron.jobs.reviews import relocate_confirmed_records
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


def test_unreviewed_records_are_not_shuffled(spark):
    location_exprs = "2D AS latitud", "2D AS longitud", "'9' AS seccion_electoral"
    georeferenced_df = spark.range(2_000).selectExpr(
        "nullif(id, 1999) AS record_id",
        f"{incompressible_text_sql(2_000)} AS notes",
        *location_exprs,
    )
    reviews_df = spark.range(100).selectExpr(
        "int(id) AS record_id", "1L AS gaz_id", "true AS same_place"
    )
    gazetteer_df = frame(spark, [(1, "Pino", 0.5, 0.5)], GAZETTEER)
    zone_index = ZoneIndex.of(make_zones_df(spark, [[[rectangle(0.0, 0.0, 1.0, 1.0)]]]))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}), shuffle_meter(
        spark
    ) as shuffle_metrics:
        corrected_rows = collect_sorted_rows(
            relocate_confirmed_records(
                georeferenced_df, reviews_df, gazetteer_df, zone_index
            )
        )
    relocated = (0.5, 0.5, "1", "review", 1, "9")
    unchanged = (2.0, 2.0, "9", "provider", None, "9")
    assert [row[2:] for row in corrected_rows] == [relocated] * 100 + [
        unchanged
    ] * 1_900
    assert shuffle_metrics.bytes < 2_000 * 1_000
