"""Test word overlap, trigram and edit distance matching against brute force."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from geopadron.operators.edit_distance import find_similar_pairs
from geopadron.operators.gazetteer import match_gazetteer
from geopadron.operators.linkage import cluster_persons
from geopadron.operators.suggestions import suggest_entries
from geopadron.plans.geocoding import approx_gazetteer_match
from geopadron.plans.statements import expand_sql
from tests.support import (
    GAZETTEER,
    assert_same_rows,
    run_duckdb,
    frame,
    make_registry_df,
    collect_sorted_rows,
)


def test_gazetteer_match_statuses(spark):
    gazetteer = [
        (1, "Pino 12, Centro, 76900", float("nan"), 0.0),
        (3, "PINO, 12, CENTRO, 76900", 3.0, 0.0),
        (2, "Píno 12 Centro 76900.", 2.0, 0.0),
        (4, "Olmo 7 Centro Sur Norte", 4.0, 0.0),
        (5, None, 5.0, 0.0),
    ]
    expected = [
        ("pino 12 centro 76900", "exact", 2, 1.0),
        ("CENTRO 76900 PINO 12", "approximate", 2, 1.0),
        ("PINO, 12, INT.3, CENTRO, 76900", "approximate", 2, 0.8),
        ("PINO 13 CENTRO 76900", "miss", None, None),
        ("OLMO 7 CENTRO SUR", "miss", None, None),
    ]
    addresses_df = frame(spark, expected, "address string")
    assert_same_rows(
        match_gazetteer(addresses_df, frame(spark, gazetteer, GAZETTEER)).drop(
            "lat", "lon"
        ),
        expected,
    )
    exact_only_df = match_gazetteer(
        addresses_df, frame(spark, gazetteer, GAZETTEER), min_score=None
    )
    assert collect_sorted_rows(
        exact_only_df.filter("status != 'miss'").select("gaz_id", "lat")
    ) == [(2, 2.0)]


@pytest.mark.parametrize(("min_score", "size"), [("0.8", "large"), ("0.5", "small")])
def test_best_word_overlap_for_short_and_long_texts(spark, request, min_score, size):
    if size == "large":
        request.getfixturevalue("as_if_large")
    rng = random.Random(1)

    def generate_address():
        vocab_size = rng.choice([4, 9, 14, 18, 30])
        words = rng.sample(
            [f"W{n}" for n in range(vocab_size)],
            vocab_size - rng.randint(0, vocab_size // 3 + 1),
        )
        return " ".join([*words, rng.choice(["76900", "76901"])])

    entries = [generate_address() for _ in range(120)]
    queries = {generate_address() for _ in range(200)}
    expected = []
    for address in queries - set(entries):
        words = set(address.split())
        score, negated_gaz_id = max(
            (
                Fraction(
                    len(words & set(entry.split())), len(words | set(entry.split()))
                ),
                -gaz_id,
            )
            for gaz_id, entry in enumerate(entries)
            if entry[-5:] == address[-5:]
        )
        expected.append(
            (address, -negated_gaz_id, float(score))
            if score >= Fraction(min_score)
            else (address, None, None)
        )
    gazetteer_df = frame(
        spark,
        [(gaz_id, entry, 0.0, 0.0) for gaz_id, entry in enumerate(entries)],
        GAZETTEER,
    )
    matched_df = match_gazetteer(
        frame(spark, expected, "address string"), gazetteer_df, float(min_score)
    )
    assert_same_rows(matched_df.select("address", "gaz_id", "score"), expected)


def test_suggestion_scores_are_close_to_brute_force_best(spark, data_dir):
    def extract_trigrams(key):
        text = " ".join(
            word for word in key.split() if word not in ("CORREGIDORA", "QUERETARO")
        )
        return {text[start : start + 3] for start in range(len(text) - 2)}

    def load_trigrams(sql):
        return {
            row_id: extract_trigrams(key)
            for row_id, key in collect_sorted_rows(
                run_duckdb(data_dir, expand_sql(sql))
            )
        }

    unmatched_trigrams = load_trigrams(
        "SELECT address, upper(normalized(address)) FROM matched_addresses WHERE status = 'miss'"
    )
    entry_trigrams = load_trigrams("SELECT gaz_id, match_key FROM keyed_entries")
    suggestions = collect_sorted_rows(approx_gazetteer_match(spark, data_dir))
    within_tolerance = []
    assert [address for address, _, _ in suggestions] == list(unmatched_trigrams)
    for address, gaz_id, score in suggestions:
        query_trigrams = unmatched_trigrams[address]
        overlap_counts = {
            entry_id: len(query_trigrams & trigrams)
            for entry_id, trigrams in entry_trigrams.items()
        }
        scores = {
            entry_id: count
            and count / (len(query_trigrams) + len(entry_trigrams[entry_id]) - count)
            for entry_id, count in overlap_counts.items()
        }
        assert score is None if gaz_id is None else score == scores[gaz_id] >= 0.6
        if (best_score := max(scores.values())) >= 0.7:
            within_tolerance.append((score or 0) >= best_score - 0.05)
    assert sum(within_tolerance) >= 0.95 * len(within_tolerance) > 0


@pytest.mark.parametrize(("streets", "codes"), [(60, 200), (6, 2_000)])
def test_suggestions_when_streets_repeat_across_many_postal_codes(
    spark, streets, codes
):
    rng = random.Random(3)

    def extract_trigrams(text):
        return {text[start : start + 3] for start in range(len(text) - 2)}

    def generate_word():
        return "".join(rng.choice("BCDLMNPRST") + rng.choice("AEIOU") for _ in range(4))

    street_areas = [
        (f"AVENIDA {generate_word()}", generate_word()) for _ in range(streets)
    ]
    locations = [
        (street_area, code)
        for street_area in street_areas
        for code in rng.sample(range(70_000, 80_000), codes)
    ]
    entries = [
        f"{street} {rng.randint(1, 300)} {area} {code}"
        for (street, area), code in locations
    ]
    suffixes = [
        "",
        *(f" {rng.randint(70_000, 89_999)}" for _ in range(120 // streets - 1)),
    ]
    queries = [
        f"{street} {rng.randint(1, 300)} {area}S{suffix}"
        for street, area in street_areas
        for suffix in suffixes
    ]
    gazetteer_df = frame(
        spark,
        [(gaz_id, text, 0.0, 0.0) for gaz_id, text in enumerate(entries)],
        GAZETTEER,
    )
    entry_trigrams = [extract_trigrams(text) for text in entries]
    within_tolerance = []
    for address, _, score in suggest_entries(
        frame(spark, zip(queries), "address string"), gazetteer_df
    ).collect():
        query_trigrams = extract_trigrams(address)
        if (
            best_score := max(
                len(query_trigrams & trigrams) / len(query_trigrams | trigrams)
                for trigrams in entry_trigrams
            )
        ) >= 0.7:
            within_tolerance.append((score or 0) >= best_score - 0.05)
    assert sum(within_tolerance) >= 0.95 * len(within_tolerance) > 20


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [row]
        for column, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[column] + (source_char != target_char),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def test_similar_pairs_with_common_prefixes(spark, any_size):
    rng = random.Random(2)
    suffixes = ("".join(rng.choices("ABÑ", k=rng.randint(0, 7))) for _ in range(160))
    rows = sorted(
        {
            (rng.randint(0, 1), rng.choice(["", "HERNANDEZ "]) + suffix)
            for suffix in suffixes
        }
    )
    pairs = (
        (block_a, a, b, edit_distance(a, b))
        for (block_a, a), (block_b, b) in combinations(rows, 2)
        if block_a == block_b
    )
    result_df = find_similar_pairs(
        frame(spark, rows, "day int, name string"), "day", "name"
    )
    assert_same_rows(result_df, [pair for pair in pairs if pair[3] <= 2])


def test_cluster_persons_links_transitively_and_ignores_missing_values(spark, any_size):
    # Synthetic records in which each consecutive pair shares either a person ID or a CURP.
    chained_records = [
        {"idpersona": str(n // 2), "identificador": f"paxa{(n + 1) // 2:06d}mqtzxn09 "}
        for n in range(60)
    ]
    person_fields = {
        "nombre": "Ana",
        "apellidopaterno": "Paz",
        "apellidomaterno": "Ríos",
        "fechanacimiento": "30000",
    }
    name_matches = [
        {**person_fields, "idpersona": "0"},
        {**person_fields, "nombre": "ÁNA"},
    ]
    unlinked_records = [
        {
            **person_fields,
            "apellidomaterno": "-",
            "idpersona": "",
            "identificador": "SIN CURP",
        }
    ] * 2
    clusters_df = cluster_persons(
        make_registry_df(spark, [*chained_records, *name_matches, *unlinked_records])
    )
    assert collect_sorted_rows(clusters_df) == [
        *((n, 1, 62) for n in range(1, 63)),
        (63, 63, 1),
        (64, 64, 1),
    ]
