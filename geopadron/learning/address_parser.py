"""Parse free-text addresses into components with a model trained on labelled gazetteer entries.

Each word is classified by its text, its neighbouring words and its position relative to commas and
numbers. A component is then the first contiguous span of words with its class.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopadron.functions.text import match_key, null_if_empty
from geopadron.learning.cross_fitting import cross_fit, with_probabilities
from geopadron.scaling.lineage import evaluated_once, materialize

# A word's class is the 1-based index of its component in this tuple; class 0 covers all other words.
ADDRESS_COMPONENTS = ("street", "house_number", "neighbourhood", "postal_code")
NUM_HASHED_FEATURES = 1 << 14

_WORD_FEATURES = (
    "word",
    "before",
    "after",
    "word, before",
    "word, after",
    "word, least(place, 1), numbers_before",
    "nvl(get(words, place - 2), ''), substr(shapes, place + 2, 2)",
    "substr(shapes, place + 3, 1), numbers_before, codes_before",
    "substr(shapes, place + 2, 3), numbers_before, numbers_after",
    "substr(shapes, place + 1, 5)",
    "substr(shapes, place + 3, 1), least(place, 4), numbers_before, numbers_after",
    "substr(shapes, place + 3, 1), least(clauses[place], 4), numbers_before, numbers_after, codes_before",
    "substr(shapes, place + 3, 1), least(clauses[place], 4), least(array_max(clauses) - clauses[place], 5)",
    "word, clauses[place] <=> get(clauses, place - 1)",
)


@dataclass(frozen=True)
class Parser:
    """A model trained on all labelled entries, and each entry's out-of-fold parse, with folds grouped by text."""

    model: LogisticRegressionModel
    parsed: DataFrame

    def quality(self) -> DataFrame:
        """Return the per-component and exact-match accuracy on labelled entries."""
        match_conditions = {
            component: f"parsed_{component} <=> {component}"
            for component in ADDRESS_COMPONENTS
        }
        match_conditions["all_pieces"] = " AND ".join(match_conditions.values())
        accuracy_exprs = (
            f"avg(int({condition})) AS {name}"
            for name, condition in match_conditions.items()
        )
        return self.parsed.filter("labelled").selectExpr(
            "count(*) AS labelled", *accuracy_exprs
        )


def train_parser(gazetteer: DataFrame) -> Parser:
    """Train on a gazetteer. ``parsed`` has gaz_id, match_key, labelled, the components and their parsed_ columns."""
    labels = {
        component: null_if_empty(match_key(component))
        for component in ADDRESS_COMPONENTS
    }
    entries = materialize(
        _tokenise(
            gazetteer.withColumns(
                {"labelled": F.coalesce(*ADDRESS_COMPONENTS).isNotNull(), **labels}
            )
        )
    )
    estimator = LogisticRegression(
        regParam=1e-4, standardization=False, maxIter=25, family="multinomial"
    )
    fitted = cross_fit(
        _extract_word_features(_with_word_labels(entries)),
        ["text_hash"],
        estimator,
        len(ADDRESS_COMPONENTS) + 1,
        NUM_HASHED_FEATURES,
    )
    parsed = _with_parsed_components(entries, fitted.scored)
    parsed_columns = (f"parsed_{component}" for component in ADDRESS_COMPONENTS)
    return Parser(
        fitted.model,
        materialize(
            parsed.select(
                "gaz_id", "match_key", "labelled", *ADDRESS_COMPONENTS, *parsed_columns
            )
        ),
    )


def parse_addresses(model: LogisticRegressionModel, entries: DataFrame) -> DataFrame:
    """Add match_key and the parsed_ columns to (gaz_id, address) rows, dropping those with no words."""
    tokenised = materialize(_tokenise(entries))
    word_features = _extract_word_features(
        tokenised.withColumn("classes", F.lit(None).cast("array<double>"))
    )
    return _with_parsed_components(
        tokenised, with_probabilities(model, word_features)
    ).drop("words", "clauses")


def _tokenise(entries: DataFrame) -> DataFrame:
    """Add match_key, its ``words``, and ``clauses``, the index of each word's comma-separated clause."""
    clauses = F.split("address", r",(?=\s)")
    words_by_clause = F.transform(
        clauses, lambda clause: F.array_remove(F.split(match_key(clause), " "), "")
    )
    tokenised = evaluated_once(
        entries.withColumn("by_clause", words_by_clause)
    ).withColumns(
        {
            "words": F.flatten("by_clause"),
            "clauses": F.expr(
                "flatten(transform(by_clause, (clause, i) -> array_repeat(i, size(clause))))"
            ),
        }
    )
    return (
        tokenised.filter("size(words) > 0")
        .withColumn("match_key", F.array_join("words", " "))
        .drop("by_clause")
    )


def _with_word_labels(entries: DataFrame) -> DataFrame:
    """Add each word's class by locating the labelled components in the text; null unless all of them are found."""
    annotated = entries.withColumn(
        "marked", F.expr("if(labelled, concat(' ', match_key, ' '), NULL)")
    )
    for class_id, component in enumerate(ADDRESS_COMPONENTS, start=1):
        position_sql = f"nullif(instr(marked, concat(' ', {component}, ' ')), 0)"
        tags_sql = f"regexp_replace({component}, '[^ ]+', '#{class_id}')"
        overlay_sql = f"overlay(marked PLACING {tags_sql} FROM {position_sql} + 1 FOR length({component}))"
        annotated = annotated.withColumn(
            "marked", F.expr(f"if({component} IS NULL, marked, {overlay_sql})")
        )
    classes_sql = "transform(split(trim(marked), ' '), word -> if(word LIKE '#%', double(substr(word, 2)), 0))"
    return annotated.withColumn("classes", F.expr(classes_sql))


def _extract_word_features(entries: DataFrame) -> DataFrame:
    """Return one (gaz_id, text_hash, place, label, features) row per word."""
    # One shape letter per word: P for a postal code, D for any other number, w otherwise; padded at both ends.
    shape_sql = "CASE WHEN word RLIKE '^[0-9]{5}$' THEN 'P' WHEN word RLIKE '^[0-9]' THEN 'D' ELSE 'w' END"
    terms_sql = ", ".join(
        f"concat_ws('|', {feature_id}, {feature_sql})"
        for feature_id, feature_sql in enumerate(_WORD_FEATURES)
    )
    words = (
        entries.selectExpr(
            "*",
            f"concat('^^', array_join(transform(words, word -> {shape_sql}), ''), '$$') AS shapes",
        )
        # Normalise numbers to 0: their values do not predict the class, and most examples then become duplicates.
        .withColumn(
            "words", F.expr("split(regexp_replace(match_key, '[0-9][^ ]*', '0'), ' ')")
        )
        .selectExpr(
            "*",
            "xxhash64(match_key) AS text_hash",
            "posexplode(words) AS (place, word)",
        )
        .selectExpr(
            "*",
            "nvl(get(words, place - 1), '') AS before",
            "nvl(get(words, place + 1), '') AS after",
            "contains(substr(shapes, 4, place - 1), 'D') AS numbers_before",
            "contains(substr(shapes, place + 4), 'D') AS numbers_after",
            "contains(left(shapes, place + 2), 'P') AS codes_before",
        )
        .selectExpr(
            "gaz_id",
            "text_hash",
            "place",
            "classes[place] AS label",
            f"array({terms_sql}) AS terms",
        )
    )
    return (
        HashingTF(
            numFeatures=NUM_HASHED_FEATURES, inputCol="terms", outputCol="features"
        )
        .transform(words)
        .drop("terms")
    )


def _with_parsed_components(entries: DataFrame, scored_words: DataFrame) -> DataFrame:
    tagged_words = scored_words.selectExpr(
        "gaz_id", "place", "string(array_position(chances, array_max(chances)) - 1) tag"
    )
    tag_sequences = tagged_words.groupBy("gaz_id").agg(
        F.expr("array_join(sort_array(collect_list(struct(place, tag))).tag, '') tags")
    )
    component_exprs = []
    for class_id, component in enumerate(ADDRESS_COMPONENTS, start=1):
        start_sql = f"nullif(instr(tags, '{class_id}'), 0)"
        length_sql = f"length(regexp_extract(tags, '{class_id}+', 0))"
        component_exprs.append(
            f"array_join(slice(words, {start_sql}, {length_sql}), ' ') AS parsed_{component}"
        )
    return (
        entries.join(tag_sequences, "gaz_id")
        .selectExpr("*", *component_exprs)
        .drop("tags")
    )
