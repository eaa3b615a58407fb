"""Tests for evaluating models on held-out data and loading saved models to score new rows."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from geopadron.learning import matching
from geopadron.learning.address_parser import ADDRESS_COMPONENTS, parse_addresses
from geopadron.learning.cross_fitting import cross_fit
from geopadron.learning.rule_mining import extend_rules, propose_rules
from geopadron.learning.sections import guess_sections, train_section_model
from geopadron.operators.cleaning import select_cleaned_columns
from geopadron.plans import models
from geopadron.plans.statements import expand_sql
from geopadron.rules import DEFAULT_RULES
from geopadron.sources.commits import OutputFolder
from tests.support import (
    GAZETTEER,
    run_duckdb,
    frame,
    make_registry_df,
    collect_sorted_rows,
)


@pytest.fixture
def store(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path))


def load_saved_model(store):
    return LogisticRegressionModel.load(f"{store.latest().path}/model")


def fraction_true(flags):
    flags = list(flags)
    return sum(flags) / len(flags)


def assert_evaluation(predictions, expected, store, min_accuracy):
    assert [row[:2] for row in predictions] == collect_sorted_rows(expected)
    assert all(
        0 <= probability <= 1 and predicted == (probability >= 0.5)
        for *_, probability, predicted in predictions
    )
    accuracy = fraction_true(
        label == predicted
        for _, label, _, predicted in predictions
        if label is not None
    )
    assert accuracy >= min_accuracy
    assert store.read("quality").first().accuracy == pytest.approx(accuracy)


def test_cross_fit_prevents_group_leakage(spark):
    # Labels are random per group, so a model can only predict them by memorizing the group.
    groups_df = spark.range(1_200).selectExpr(
        "id % 300 AS team", "array(string(id % 300)) AS terms"
    )
    examples_df = HashingTF(
        numFeatures=4_096, inputCol="terms", outputCol="features"
    ).transform(groups_df)
    examples_df = examples_df.withColumn("label", F.expr("double(pmod(hash(team), 2))"))
    result = cross_fit(
        examples_df, ["team"], LogisticRegression(maxIter=5), classes=2, width=4_096
    )
    assert (
        result.scored.filter("double(chances[1] > 0.5) = label").count() < 0.65 * 1_200
    )
    assert (
        result.model.transform(examples_df).filter("prediction = label").count()
        > 0.9 * 1_200
    )


def test_address_matcher(spark, data_dir, store):
    predictions = collect_sorted_rows(
        models.learn_address_matcher(spark, data_dir, store.path)
    )
    join_sql = (
        "address_reviews JOIN registry USING (record_id) JOIN gazetteer USING (gaz_id)"
    )
    assert_evaluation(
        predictions,
        run_duckdb(data_dir, f"SELECT review_id, same_place FROM {join_sql}"),
        store,
        0.9,
    )

    registry_df = make_registry_df(
        spark,
        [
            {
                "calle": "Av. Pino",
                "numext": "12",
                "colonia": "Centro",
                "codigopostal": "76900",
            }
        ],
    )
    gazetteer_df = frame(
        spark,
        [
            (house_no, f"Avenida Pino {house_no}, Centro, 76900")
            for house_no in (12, 14)
        ],
        GAZETTEER,
    )
    pairs_df = frame(spark, [(1, 12), (1, 14)], "record_id long, gaz_id long")
    scored_df = matching.score_pairs(
        load_saved_model(store),
        matching.address_features(pairs_df, registry_df, gazetteer_df),
    )
    assert collect_sorted_rows(scored_df.select("gaz_id", "predicted")) == [
        (12, True),
        (14, False),
    ]


def test_person_matcher(spark, data_dir, store):
    predictions = collect_sorted_rows(
        models.learn_person_linkage(spark, data_dir, store.path)
    )
    join_sql = "person_reviews JOIN registry a ON a.record_id = record_a JOIN registry b ON b.record_id = record_b"
    assert_evaluation(
        predictions,
        run_duckdb(data_dir, f"SELECT review_id, same_person FROM {join_sql}"),
        store,
        0.93,
    )

    # Synthetic records: a person, a duplicate with a typo, a twin sibling with the same IDs, and an empty record.
    shared_fields = {
        "apellidopaterno": "Paz",
        "apellidomaterno": "Ríos",
        "fechanacimiento": "30000",
        "idpersona": "1",
    }
    registry_df = make_registry_df(
        spark,
        [
            *(
                {**shared_fields, "nombre": name}
                for name in ("Mariana", "MARINA", "Beto")
            ),
            {},
        ],
    )
    symmetric_pairs_df = frame(
        spark,
        [(1, 2), (2, 1), (1, 3), (3, 1), (1, 4), (4, 1)],
        "record_a long, record_b long",
    )
    scored_df = matching.score_pairs(
        load_saved_model(store),
        matching.person_features(symmetric_pairs_df, registry_df),
    )
    probabilities = {
        (row.record_a, row.record_b): row.probability for row in scored_df.collect()
    }
    assert all(probabilities[a, b] == probabilities[b, a] for a, b in probabilities)
    assert probabilities[1, 2] > 0.5 > probabilities[1, 3]


def test_matcher_returns_neutral_probability_without_labels(spark):
    reviews_df = frame(
        spark,
        [(1, 1, 2, None)],
        "review_id long, record_a long, record_b long, same_person boolean",
    )
    predictions_df = matching.train_person_matcher(
        reviews_df, make_registry_df(spark, [{}, {}])
    ).judged
    assert predictions_df.first().probability == pytest.approx(0.5)


def test_address_parser(spark, data_dir, store):
    labels_sql = ", ".join(
        f"nullif(upper(normalized({component})), '')"
        for component in ADDRESS_COMPONENTS
    )
    expected_sql = f"""SELECT gaz_id, upper(normalized(address)) AS key, coalesce({", ".join(ADDRESS_COMPONENTS)}) IS NOT NULL, {labels_sql}
                 FROM gazetteer WHERE key != ''"""
    expected = collect_sorted_rows(run_duckdb(data_dir, expand_sql(expected_sql)))
    parsed = collect_sorted_rows(
        models.learn_address_parser(spark, data_dir, store.path)
    )
    assert [row[:3] for row in parsed] == [row[:3] for row in expected]
    assert all(
        f" {component} " in f" {row[1]} "
        for row in parsed
        for component in row[3:]
        if component is not None
    )
    assert (
        fraction_true(
            parsed_row == expected_row
            for parsed_row, expected_row in zip(parsed, expected)
            if expected_row[2]
        )
        >= 0.93
    )

    unseen_df = frame(
        spark,
        [(1, "Privada Olmo #7, Col. Los Sauces, 76901, Corregidora")],
        "gaz_id long, address string",
    )
    assert parse_addresses(load_saved_model(store), unseen_df).first()[-4:] == (
        "PRIVADA OLMO",
        "7",
        "LOS SAUCES",
        "76901",
    )


def test_section_predictions_outperform_postal_code_baseline(spark, data_dir, store):
    predictions = collect_sorted_rows(
        models.predict_sections(spark, data_dir, store.path)
    )
    expected_sql = "SELECT address, zone_id FROM located_addresses WHERE address != 'CORREGIDORA, QUERETARO'"
    assert [row[:2] for row in predictions] == collect_sorted_rows(
        run_duckdb(data_dir, expand_sql(expected_sql))
    )
    assert all(
        0 < confidence <= 1 if predicted else confidence == 0
        for *_, predicted, confidence in predictions
    )

    labeled_rows = [row for row in predictions if row[1] is not None]
    counts_by_postal_code = defaultdict(Counter)
    for address, section, *_ in labeled_rows:
        counts_by_postal_code[tuple(re.findall(r"\b\d{5}\b", address)[-1:])][
            section
        ] += 1
    baseline_accuracy = sum(
        max(section_counts.values())
        for section_counts in counts_by_postal_code.values()
    ) / len(labeled_rows)
    assert (
        fraction_true(section == predicted for _, section, predicted, _ in labeled_rows)
        >= baseline_accuracy + 0.1
    )
    assert (
        fraction_true(
            predicted is not None
            for _, section, predicted, _ in predictions
            if section is None
        )
        >= 0.8
    )
    assert store.read("guesses").count() == len(predictions) - len(labeled_rows)


def test_labeled_address_gets_leave_one_out_prediction(spark):
    rows = [
        (f"PINO, {n}, CENTRO, 76900, CORREGIDORA, QUERETARO", section)
        for n, section in enumerate("AAABBBCCCD")
    ]
    addresses_df = frame(spark, rows, "address string, known_section string")
    full_model_predictions = collect_sorted_rows(
        guess_sections(addresses_df, train_section_model(addresses_df)).drop(
            "known_section"
        )
    )
    for index in (8, 9):
        is_held_out = F.col("address") == rows[index][0]
        held_out_df = addresses_df.filter(is_held_out).withColumn(
            "known_section", F.lit(None).cast("string")
        )
        prediction_df = guess_sections(
            held_out_df, train_section_model(addresses_df.filter(~is_held_out))
        ).drop("known_section")
        assert collect_sorted_rows(prediction_df) == [full_model_predictions[index]]


def test_confidence_includes_votes_for_all_sections_sharing_a_feature(spark):
    rows = [
        (f"{street}, 76900, CORREGIDORA, QUERETARO", street[0])
        for street in ("ALBA", "BOJ", "CEDRO", "DALIA")
    ]
    model = train_section_model(
        frame(spark, rows, "address string, known_section string")
    )
    unlabeled_df = frame(
        spark,
        [("OLMO, 76900, CORREGIDORA, QUERETARO",)],
        "address string, known_section string",
    )
    vote_weight = 0.05 / 4.5
    assert guess_sections(unlabeled_df, model).first()[2:] == (
        "A",
        pytest.approx(vote_weight / (4 * vote_weight + 0.5), rel=1e-3),
    )


def test_rule_mining_uses_full_names_and_all_tokens(spark):
    neighbourhoods = [
        "El Mirador",
        "Lomas del Mirador",
        "Real Mirador",
        "Alto Mirador",
    ] * 2
    raw_records = [
        {"calle": "Ignorada", "colonia": name, "codigopostal": "76901"}
        for name in neighbourhoods
    ]
    raw_records += [
        {"calle": "Paseo Gral Paz", "colonia": "Centro", "codigopostal": "76900"}
    ] * 3
    gazetteer_df = frame(
        spark,
        [(1, "", 0.0, 0.0, "Paseo General Paz", "1", "Centro", "76900")],
        GAZETTEER,
    )
    reviews_df = frame(spark, [], "record_id long, gaz_id long, same_place boolean")
    proposals_df = propose_rules(
        make_registry_df(spark, raw_records), gazetteer_df, reviews_df
    ).select("rule", "value", "replacement")
    assert collect_sorted_rows(proposals_df) == [
        ("abbreviation", "GRAL", "GENERAL"),
        ("placeholder", "IGNORADA", ""),
    ]


def test_mined_rules_improve_cleaning_and_preserve_valid_names(spark, data_dir):
    proposals_df = models.learn_cleaning_rules(spark, data_dir)
    valid_names_sql = "SELECT upper(unnest([normalized(street), normalized(neighbourhood)])) FROM gazetteer"
    placeholders = collect_sorted_rows(
        proposals_df.filter("rule = 'placeholder'").select("value")
    )
    assert not set(placeholders) & set(
        collect_sorted_rows(run_duckdb(data_dir, expand_sql(valid_names_sql)))
    )

    rules = extend_rules(DEFAULT_RULES, proposals_df)
    raw_records = [
        {"calle": "Priv. Olmo", "telefono": "0000000000"},
        {"calle": "No sabe", "telefono": "4420000001"},
    ]
    cleaned_df = select_cleaned_columns(
        make_registry_df(spark, raw_records), "calle", "telefono", rules=rules
    )
    assert collect_sorted_rows(cleaned_df) == [("", "4420000001"), ("PRIVADA OLMO", "")]
    assert (
        dict(rules.program_aliases)["Calentador Solar Corregidora"]
        == "CALENTADOR SOLAR CORREGIDORA"
    )
