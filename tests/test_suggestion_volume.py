"""Test that high-frequency address tokens do not turn candidate matching into a cross join."""

import random

from geopadron.operators.suggestions import suggest_entries
from tests.support import GAZETTEER, frame, collect_sorted_rows, shuffle_meter


def test_common_tokens_do_not_cause_join_explosion(spark):
    rng = random.Random(4)

    def random_word():
        return "".join(rng.choice("BCDLMNPRST") + rng.choice("AEIOU") for _ in range(4))

    # Generate synthetic streets and query each with one extra letter as a typo.
    names = [(random_word(), random_word()) for _ in range(1_000)]
    entries = [
        f"AVENIDA {street} 7 FRACCIONAMIENTO LOMAS {area}" for street, area in names
    ]
    expected_id_by_query = {
        f"AVENIDA {street}X 7 FRACCIONAMIENTO LOMAS {area}": n
        for n, (street, area) in enumerate(names)
    }
    gazetteer_df = frame(
        spark,
        [(gaz_id, text, 0.0, 0.0) for gaz_id, text in enumerate(entries)],
        GAZETTEER,
    )
    with shuffle_meter(spark) as shuffle_metrics:
        suggestions = collect_sorted_rows(
            suggest_entries(
                frame(spark, zip(expected_id_by_query), "address string"), gazetteer_df
            )
        )
    assert {
        address: gaz_id for address, gaz_id, _ in suggestions
    } == expected_id_by_query
    assert shuffle_metrics.bytes < 15_000 * len(expected_id_by_query)
