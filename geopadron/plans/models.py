"""Model training runs. Each commits its model together with its metrics on held-out rows."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from geopadron.jobs.recleaning import recleaning_job
from geopadron.learning import address_parser, matching, sections
from geopadron.learning.rule_mining import propose_rules
from geopadron.operators.cleaning import clean_registry
from geopadron.plans.inputs import (
    build_address_queue,
    build_log_locator,
    exclude_bare_address,
)
from geopadron.plans.quality import street_variant_clusters
from geopadron.scaling.lineage import materialize, ensure_parallelism
from geopadron.schema import ADDRESS
from geopadron.session import run_concurrently
from geopadron.sources.commits import Commit, OutputFolder, publish
from geopadron.sources.tables import read_gazetteer, read_registry, read_table

log = logging.getLogger(__name__)


def learn_address_matcher(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a model on clerical reviews to predict whether a record and a gazetteer entry are the same building."""
    reviews = ensure_parallelism(
        read_table(spark, data_dir, "address_reviews"), "review_id"
    )
    matcher = matching.train_address_matcher(
        reviews, read_registry(spark, data_dir), read_gazetteer(spark, data_dir)
    )
    _save_model_and_metrics(matcher, OutputFolder.at(spark, output, "address_matcher"))
    return matcher.judged


def learn_person_linkage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a model on clerical reviews to link records of the same person without relying on their IDs."""
    reviews = ensure_parallelism(
        read_table(spark, data_dir, "person_reviews"), "review_id"
    )
    matcher = matching.train_person_matcher(reviews, read_registry(spark, data_dir))
    _save_model_and_metrics(matcher, OutputFolder.at(spark, output, "person_matcher"))
    return matcher.judged


def learn_address_parser(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a free-text address parser to fill in missing address components in the gazetteer."""
    parser = address_parser.train_parser(read_gazetteer(spark, data_dir))
    _save_model_and_metrics(parser, OutputFolder.at(spark, output, "address_parser"))
    return parser.parsed.drop(*address_parser.ADDRESS_COMPONENTS)


def predict_sections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict sections from address text alone, for addresses that geocoding left unassigned."""
    located = build_log_locator(spark, data_dir).locate(
        exclude_bare_address(build_address_queue(spark, data_dir))
    )
    addresses = ensure_parallelism(
        materialize(
            located.selectExpr("address", "seccion_electoral AS known_section")
        ),
        "address",
    )
    with OutputFolder.at(spark, output, "section_model").commit() as commit:
        model = commit.write("model", sections.train_section_model(addresses))
        predictions = materialize(sections.guess_sections(addresses, model))
        commit.write(
            "guesses", predictions.filter("known_section IS NULL").drop("known_section")
        )
        _report_quality(sections.evaluate_predictions(predictions), commit)
    return predictions


def learn_cleaning_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mine and write proposed rules for new placeholders, abbreviations and programme aliases."""
    reviews = read_table(spark, data_dir, "address_reviews")
    proposals = propose_rules(
        read_registry(spark, data_dir), read_gazetteer(spark, data_dir), reviews
    )
    return publish(proposals, output, "proposals")


def apply_cleaning_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply all mined rules and street aliases to the cleaned registry, rebuild its addresses and write the result."""
    mining_tasks = (
        partial(miner, spark, data_dir)
        for miner in (learn_cleaning_rules, street_variant_clusters)
    )
    cleaning_task = partial(
        publish, clean_registry(read_registry(spark, data_dir)), None, "cleaned"
    )
    records, *rule_tables = run_concurrently(spark, cleaning_task, *mining_tasks)
    recleaned = recleaning_job(records, rule_tables, output)
    return recleaned.select(
        "record_id", "calle", "colonia", "nombre_programa", ADDRESS, "changed"
    )


def _save_model_and_metrics(
    trained: matching.Matcher | address_parser.Parser, store: OutputFolder
) -> None:
    with store.commit() as commit:
        save_model = partial(trained.model.save, f"{commit.path}/model")
        run_concurrently(
            store.spark, save_model, partial(_report_quality, trained.quality(), commit)
        )


def _report_quality(quality: DataFrame, commit: Commit) -> None:
    log.info(
        "quality on rows not learned from: %s",
        commit.write("quality", quality).first().asDict(),
    )
