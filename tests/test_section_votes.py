"""Test that features shared by many sections contribute all their votes without being joined to every section."""

import random

from geopadron.learning.sections import guess_sections, train_section_model
from geopadron.scaling.lineage import materialize
from tests.support import frame, collect_sorted_rows, shuffle_meter

ADDRESSES = "address string, known_section string"


def test_feature_shared_by_all_sections_does_not_cause_join_explosion(spark):
    rows = [
        (f"OLMO{n}, CENTRO, CORREGIDORA, QUERETARO", f"{n:04d}") for n in range(1_500)
    ]
    addresses_df = frame(spark, rows, ADDRESSES)
    with shuffle_meter(spark) as shuffle_metrics:
        predictions = collect_sorted_rows(
            guess_sections(addresses_df, materialize(train_section_model(addresses_df)))
        )
    assert [row[:3] for row in predictions] == sorted(
        (*row, "0001" if row[1] == "0000" else "0000") for row in rows
    )
    assert shuffle_metrics.bytes < 2_000 * len(rows)


def test_predictions_are_unchanged_when_features_exceed_max_listed_sections(
    spark, monkeypatch
):
    rng = random.Random(5)
    part_choices = (
        ["PINO", "OLMO", "BOJ", *(f"ALBA{n}" for n in range(20))],
        range(1, 99),
        ["CENTRO", "SUR"],
        [76900, 76901],
    )
    addresses = {
        ", ".join(
            [
                *(str(rng.choice(choices)) for choices in part_choices),
                "CORREGIDORA",
                "QUERETARO",
            ]
        )
        for _ in range(300)
    }
    addresses_df = frame(
        spark,
        [
            (address, rng.choice([None, *"AAABBCDEFGHIJK"]))
            for address in sorted(addresses)
        ],
        ADDRESSES,
    )
    model_df = materialize(train_section_model(addresses_df))
    expected = collect_sorted_rows(guess_sections(addresses_df, model_df))
    monkeypatch.setattr("geopadron.learning.sections.MAX_LISTED_SECTIONS", 2)
    assert collect_sorted_rows(guess_sections(addresses_df, model_df)) == expected
