"""Record linkage classifiers, trained on manual reviews, that match rows for the same building or person."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopadron.functions.addresses import postal_code_word
from geopadron.functions.text import match_key, trigrams
from geopadron.learning.cross_fitting import cross_fit, with_probabilities
from geopadron.operators.cleaning import select_cleaned_columns
from geopadron.scaling.joins import skew_join
from geopadron.scaling.lineage import evaluated_once, materialize


@dataclass(frozen=True)
class Matcher:
    """A model trained on all labelled reviews, and the out-of-fold prediction for each review."""

    model: LogisticRegressionModel
    judged: DataFrame
    verdict: str

    def quality(self) -> DataFrame:
        """Return precision, recall and accuracy on the labelled reviews."""
        true_positives_sql = f"count_if(predicted AND {self.verdict})"
        return self.judged.filter(f"{self.verdict} IS NOT NULL").selectExpr(
            "count(*) AS decided",
            f"try_divide({true_positives_sql}, count_if(predicted)) AS precision",
            f"try_divide({true_positives_sql}, count_if({self.verdict})) AS recall",
            f"avg(int(predicted = {self.verdict})) AS accuracy",
        )


def train_address_matcher(
    reviews: DataFrame, registry: DataFrame, gazetteer: DataFrame
) -> Matcher:
    """Train on reviews (review_id, record_id, gaz_id, same_place), with folds grouped by record."""
    examples = address_features(reviews, registry, gazetteer)
    return _train_matcher(
        examples, "same_place", ["record_id"], len(_address_comparisons())
    )


def train_person_matcher(reviews: DataFrame, registry: DataFrame) -> Matcher:
    """Train on reviews (review_id, record_a, record_b, same_person), with folds grouped by record pair."""
    keyed_reviews = reviews.withColumn(
        "pair", F.sort_array(F.array("record_a", "record_b"))
    )
    return _train_matcher(
        person_features(keyed_reviews, registry),
        "same_person",
        ["pair"],
        len(_person_comparisons()),
    )


def score_pairs(model: LogisticRegressionModel, features: DataFrame) -> DataFrame:
    """Add ``probability`` and ``predicted`` to the result of ``address_features`` or ``person_features``."""
    return _with_predictions(with_probabilities(model, features))


def address_features(
    pairs: DataFrame, registry: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Add ``features`` to the (record_id, gaz_id) pairs where both rows exist. Features use address text only."""
    records = select_cleaned_columns(
        _filter_referenced_rows(registry, pairs, "record_id"),
        "record_id",
        "calle",
        "colonia",
        **_parse_address_numbers(),
    )
    fallback_address = F.concat_ws(
        " ", "street", "house_number", "neighbourhood", "postal_code"
    )
    entries = _filter_referenced_rows(gazetteer, pairs, "gaz_id").select(
        "gaz_id",
        match_key(
            F.when(F.col("address").rlike(r"\w"), F.col("address")).otherwise(
                fallback_address
            )
        ).alias("text"),
        match_key("street").alias("listed_street"),
        match_key("house_number").alias("listed_house"),
    )
    entries = evaluated_once(entries).withColumns(
        {
            "listed_code": postal_code_word("text"),
            "listed_house": F.coalesce(
                "listed_house",
                F.regexp_extract("text", r" (?![0-9]{5}\b)([0-9]\w*)", 1),
            ),
            "listed_street": F.coalesce(
                "listed_street", F.regexp_extract("text", "^(.*?) [0-9]", 1)
            ),
        }
    )
    joined = skew_join(skew_join(pairs, records, "record_id"), entries, "gaz_id")
    trigram_columns = {
        f"{name}_grams": trigrams(name)
        for name in ("calle", "colonia", "text", "listed_street")
    }
    return _with_features(
        joined.withColumns(trigram_columns), pairs, _address_comparisons()
    )


def person_features(pairs: DataFrame, registry: DataFrame) -> DataFrame:
    """Add symmetric ``features`` to the (record_a, record_b) pairs where both rows exist.

    Person numbers and CURPs are excluded because the model targets records with unreliable IDs.
    """
    referenced = _filter_referenced_rows(
        registry,
        pairs.selectExpr("explode(array(record_a, record_b)) AS record_id"),
        "record_id",
    )
    columns = (
        "nombres_de_pila",
        "ap_paterno",
        "ap_materno",
        "fecha_nacimiento",
        "calle",
        "colonia",
        "correo",
    )
    # Use the last seven digits to ignore country codes. Phone numbers made of one repeated digit
    # are placeholders, as is a birth date of 1 January 1900.
    phones = F.expr(r"""filter(
        transform(array(telefono, celular), phone -> right(regexp_replace(phone, r'\.0$|\D', ''), 7)),
        phone -> length(phone) = 7 AND NOT phone RLIKE r'^(.)\1*$')""")
    people = materialize(
        select_cleaned_columns(
            referenced, "record_id", *columns, phones=phones, **_parse_address_numbers()
        ).selectExpr(
            "record_id",
            """struct(upper(nombres_de_pila) AS given, upper(ap_paterno) AS first, upper(ap_materno) AS second,
                      nullif(fecha_nacimiento, '01/01/1900') AS born, calle, house, colonia, phones, correo) person""",
        )
    )
    joined = pairs
    for side in "ab":
        joined = skew_join(
            joined, people.toDF(f"record_{side}", side), f"record_{side}"
        )
    return _with_features(joined, pairs, _person_comparisons())


def _address_comparisons() -> tuple[str, ...]:
    return (
        *_equality_features("house", "listed_house"),
        *_equality_features(
            "regexp_extract(house, '^[0-9]*', 0)",
            "regexp_extract(listed_house, '^[0-9]*', 0)",
        ),
        "startswith(house, nullif(listed_house, '')) AND length(house) >= 2 * length(listed_house)",
        "listed_house = ''",
        "text = ''",
        *_similarity_threshold_features(_containment_sql("calle_grams", "text_grams")),
        *_similarity_threshold_features(
            _containment_sql("listed_street_grams", "calle_grams")
        ),
        *_similarity_threshold_features(
            _containment_sql("colonia_grams", "text_grams")
        ),
        *_equality_features("code", "listed_code"),
    )


def _person_comparisons() -> tuple[str, ...]:
    given_names_overlap = "arrays_overlap(split(nullif(a.given, ''), ' '), split(nullif(b.given, ''), ' '))"
    given_names_similar = (
        f"({given_names_overlap} OR {_similarity_sql('a.given', 'b.given')} >= 0.75)"
    )
    return (
        *(
            feature
            for field in ("given", "first", "second")
            for feature in _similarity_threshold_features(
                _similarity_sql(f"a.{field}", f"b.{field}")
            )
        ),
        given_names_overlap,
        "startswith(a.given, nullif(b.given, '')) OR startswith(b.given, nullif(a.given, ''))",
        "a.first != b.first AND a.first = b.second AND a.second = b.first",
        *_equality_features("a.born", "b.born"),
        "levenshtein(a.born, b.born) <= 2",
        f"{given_names_similar} AND a.born = b.born",
        f"NOT {given_names_similar}",
        *_similarity_threshold_features(_similarity_sql("a.calle", "b.calle"))[1:3],
        *_equality_features("a.house", "b.house"),
        *_equality_features("a.colonia", "b.colonia"),
        *_equality_features("a.correo", "b.correo"),
        "arrays_overlap(a.phones, b.phones)",
        "size(a.phones) > 0 AND size(b.phones) > 0 AND NOT arrays_overlap(a.phones, b.phones)",
    )


def _train_matcher(
    examples: DataFrame, label_column: str, group_columns: Sequence[str], width: int
) -> Matcher:
    estimator = LogisticRegression(regParam=0.003, maxIter=30, tol=1e-4)
    fitted = cross_fit(
        examples.withColumn("label", F.col(label_column).cast("double")),
        group_columns,
        estimator,
        2,
        width,
    )
    predictions = _with_predictions(fitted.scored).select(
        "review_id", label_column, "probability", "predicted"
    )
    return Matcher(fitted.model, materialize(predictions), label_column)


def _with_predictions(scored: DataFrame) -> DataFrame:
    return scored.selectExpr(
        "*", "chances[1] AS probability", "chances[1] >= 0.5 AS predicted"
    ).drop("chances")


def _filter_referenced_rows(
    df: DataFrame, pairs: DataFrame, join_key: str
) -> DataFrame:
    """Filter to the rows referenced by a pair, so that only those are cleaned."""
    return df.join(pairs.select(join_key).distinct(), join_key, "left_semi")


def _parse_address_numbers() -> dict[str, Column]:
    """Parse the house number and postal code more leniently than cleaning does, accepting ``12.0`` and ``5579``."""
    return {
        "house": F.regexp_extract(
            match_key(F.regexp_replace("numext", r"\.0$", "")), r"[1-9]\w*", 0
        ),
        "code": F.expr(
            r"lpad(regexp_substr(regexp_replace(codigopostal, r'\.0$|\D', ''), '^.{4,5}$'), 5, '0')"
        ),
    }


def _with_features(
    joined: DataFrame, pairs: DataFrame, comparisons: Sequence[str]
) -> DataFrame:
    """Build a binary feature vector; a comparison that is null because of a missing value counts as false."""
    features_sql = ", ".join(f"if({comparison}, 1D, 0D)" for comparison in comparisons)
    return joined.select(
        *pairs.columns,
        array_to_vector(F.expr(f"array({features_sql})")).alias("features"),
    )


def _similarity_sql(left: str, right: str) -> str:
    """Return SQL for normalised Levenshtein similarity, from 0 to 1 (equal); null if either string is null or empty."""
    return f"(1 - levenshtein(nullif({left}, ''), nullif({right}, '')) / greatest(length({left}), length({right}), 1))"


def _containment_sql(left: str, right: str) -> str:
    """Return SQL for the fraction of ``left`` array elements found in ``right``; null if either array is empty."""
    return f"try_divide(size(array_intersect({left}, {right})), size({left}) * sign(size({right})))"


def _equality_features(left: str, right: str) -> tuple[str, str]:
    return (
        f"{left} != '' AND {left} = {right}",
        f"{left} != '' AND {right} != '' AND {left} != {right}",
    )


def _similarity_threshold_features(similarity: str) -> tuple[str, ...]:
    return (
        f"{similarity} = 1",
        f"{similarity} >= 0.75",
        f"{similarity} < 0.75",
        f"{similarity} < 0.5",
    )
