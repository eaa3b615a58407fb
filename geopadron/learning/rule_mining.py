"""Mine candidate cleaning rules from the data for manual review.

A proposal is (rule, field, value, replacement, support, confidence). ``rule`` is placeholder,
abbreviation or program_alias; ``support`` counts the records or confirmed matches behind it.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopadron.functions.text import build_alternation_regex
from geopadron.operators.cleaning import (
    clean_neighbourhood,
    clean_street,
    select_cleaned_columns,
)
from geopadron.operators.edit_distance import find_similar_pairs
from geopadron.rules import DEFAULT_RULES, Rules
from geopadron.scaling.joins import skew_join
from geopadron.scaling.lineage import (
    MeasuredDataFrame,
    materialize,
    materialize_with_metrics,
)

MIN_SUPPORT = 3
MIN_CONFIDENCE = 0.7
# Families and intermediaries also share contact details, but only placeholders reach this fraction of all records.
MIN_CONTACT_SHARE = 0.001
# A programme label is treated as a typo of a similar label that is at least this many times as frequent.
TYPO_RATIO = 20
MAX_APPROVED = 10_000

# Maps each (rule, field) to the ``Rules`` list that its proposals extend.
RULE_LISTS = {
    ("placeholder", "calle"): "street_placeholders",
    ("placeholder", "colonia"): "neighbourhood_placeholders",
    ("placeholder", "telefono"): "contact_placeholders",
    ("placeholder", "celular"): "contact_placeholders",
    ("placeholder", "correo"): "contact_placeholders",
    ("abbreviation", "calle"): "street_words",
    ("abbreviation", "colonia"): "neighbourhood_words",
    ("program_alias", "nombre_programa"): "program_aliases",
}


def propose_rules(
    registry: DataFrame,
    gazetteer: DataFrame,
    reviews: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Propose additions to ``rules``. Mining runs on cleaned values, so existing rules are not proposed again."""
    fields = sorted({field for _, field in RULE_LISTS})
    records = materialize_with_metrics(
        select_cleaned_columns(
            registry, "record_id", "codigo_postal", *fields, rules=rules
        )
    )
    name_cols = {
        "calle": clean_street("street", rules),
        "colonia": clean_neighbourhood("neighbourhood", rules),
    }
    gazetteer_names = materialize(
        gazetteer.withColumns(name_cols).unpivot(
            ["gaz_id", "postal_code"], list(name_cols), "field", "name"
        )
    )
    proposals = (
        _mine_placeholders(records, gazetteer_names)
        .unionByName(_mine_abbreviations(records.frame, gazetteer_names, reviews))
        .unionByName(_mine_program_aliases(records.frame, rules))
    )
    return proposals.filter(F.col("confidence") >= MIN_CONFIDENCE)


def extend_rules(rules: Rules, approved: DataFrame) -> Rules:
    """Return a copy of ``rules`` with the approved proposals added to its lists."""
    proposals = (
        approved.select("rule", "field", "value", "replacement")
        .limit(MAX_APPROVED + 1)
        .collect()
    )
    if len(proposals) > MAX_APPROVED:
        raise ValueError(
            f"rule lists become part of the query plan; approve at most {MAX_APPROVED} proposals"
        )
    rule_lists = {name: list(getattr(rules, name)) for name in RULE_LISTS.values()}
    for rule, field, value, replacement in sorted(proposals):
        rule_lists[RULE_LISTS[rule, field]].append(
            value if rule == "placeholder" else (value, replacement)
        )
    # Placeholders are matched after word replacement, so add their post-replacement forms too.
    for field in ("calle", "colonia"):
        replacements, placeholders = (
            dict(rule_lists[RULE_LISTS["abbreviation", field]]),
            rule_lists[RULE_LISTS["placeholder", field]],
        )
        placeholders += [
            " ".join(replacements.get(word, word) for word in text.split()).strip()
            for text in placeholders
        ]
    return replace(
        rules,
        **{name: tuple(dict.fromkeys(items)) for name, items in rule_lists.items()},
    )


def _mine_placeholders(
    records: MeasuredDataFrame, gazetteer_names: DataFrame
) -> DataFrame:
    """Find values spread across unrelated locations, excluding typos of gazetteer names and values with their last word.

    Confidence is the probability that two records with the value have different locations, discounted for low support.
    """
    fields = [field for rule, field in RULE_LISTS if rule == "placeholder"]
    location_cols = {
        field: "codigo_postal" if field == "colonia" else "colonia" for field in fields
    }
    structs_sql = ", ".join(
        f"struct('{field}' field, {field} value, {location_col} place)"
        for field, location_col in location_cols.items()
    )
    min_support_sql = (
        f"if(field IN ('calle', 'colonia'), 0, {MIN_CONTACT_SHARE * records.rows})"
    )
    candidates = (
        records.frame.selectExpr(f"inline(array({structs_sql}))")
        .filter("value != '' AND place != ''")
        .groupBy("field", "value", "place")
        .count()
        .groupBy("field", "value")
        .agg(
            F.expr("sum(count) AS support"),
            F.expr("sum(count * (count - 1D)) AS together"),
        )
        .filter(f"support >= greatest({MIN_SUPPORT}, {min_support_sql})")
        .withColumn(
            "confidence",
            F.expr("(support - try_divide(together, support - 1)) / (support + 1)"),
        )
        .filter(F.col("confidence") >= MIN_CONFIDENCE)
    )
    known_names = materialize(
        gazetteer_names.filter("name != ''")
        .selectExpr("field", "name AS value")
        .distinct()
    )
    last_word = F.substring_index("value", " ", -1).alias("word")
    known_last_words = known_names.select("field", last_word).distinct()
    unmatched = materialize(
        skew_join(
            candidates.select("*", last_word),
            known_last_words,
            ["field", "word"],
            "left_anti",
        )
    )
    similar_pairs = find_similar_pairs(
        known_names.union(unmatched.select("field", "value")), "field", "value"
    )
    typos = similar_pairs.filter("distance = 1").selectExpr(
        "field", "explode(array(a, b)) AS value"
    )
    return unmatched.join(typos, ["field", "value"], "left_anti").selectExpr(
        "'placeholder' AS rule",
        "field",
        "value",
        "'' AS replacement",
        "support",
        "confidence",
    )


def _mine_abbreviations(
    records: DataFrame, gazetteer_names: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Find words that the gazetteer expands, or omits (replacement ''), in an otherwise identical name.

    Each record is compared with the gazetteer entries in its postal code and with its manually confirmed matches.
    """

    def build_ngrams_sql(length: int) -> str:
        """Build SQL pairing each n-gram of ``length`` words with a hash of its position and surrounding words."""
        context_sql = f"xxhash64(at, slice(words, 1, at), slice(words, at + {length + 1}, size(words))) AS rest"
        word_sql = f"array_join(slice(words, at + 1, {length}), '') AS word"
        return f"transform(sequence(0, size(words) - {length}), at -> struct({word_sql}, {context_sql}))"

    sources_sql = "explode(array('code ' || postal_code, 'entry ' || gaz_id)) AS source"
    tokenized_names = (
        gazetteer_names.filter("name != ''")
        .selectExpr("field", "split(name, ' ') AS words", sources_sql)
        .distinct()
    )
    gazetteer_words = tokenized_names.selectExpr(
        "field",
        "source",
        f"inline(concat({build_ngrams_sql(0)}, {build_ngrams_sql(1)}))",
    ).distinct()

    confirmed = (
        reviews.groupBy("record_id", "gaz_id")
        .agg(F.bool_and("same_place").alias("agreed"))
        .filter("agreed")
    )
    matched = skew_join(
        materialize(confirmed),
        records.select("record_id", "calle", "colonia"),
        "record_id",
    )
    record_words = materialize(
        records.selectExpr("'code ' || codigo_postal AS source", "calle", "colonia")
        .union(matched.selectExpr("'entry ' || gaz_id", "calle", "colonia"))
        .unpivot("source", ["calle", "colonia"], "field", "name")
        .filter("contains(name, ' ')")
        .groupBy("field", "source", "name")
        .count()
        .withColumn("words", F.split("name", " "))
        .selectExpr(
            "field",
            "source",
            "count",
            f"inline({build_ngrams_sql(1)}) AS (value, rest)",
        )
        .filter("value RLIKE '^[A-Z]+$'")
    )
    # An abbreviation is a subsequence of the full word that keeps its first letter and drops at least two letters.
    is_expansion_sql = "word LIKE array_join(split(value, ''), '%') || '%' AND length(word) > length(value) + 1"
    replacement_sql = f"coalesce(max(if(word = value, word, NULL)), max(if(word = '' OR {is_expansion_sql}, word, NULL)))"
    return (
        skew_join(record_words, gazetteer_words, ["field", "source", "rest"])
        .groupBy(*record_words.columns)
        .agg(F.expr(f"{replacement_sql} AS replacement"))
        .groupBy("field", "value", "replacement")
        .agg(F.sum("count").alias("support"))
        .groupBy("field", "value")
        .agg(
            F.expr("max(struct(support, replacement)) AS best"),
            F.sum("support").alias("uses"),
        )
        .filter(f"best.replacement != value AND best.support >= {MIN_SUPPORT}")
        .selectExpr(
            "'abbreviation' AS rule",
            "field",
            "value",
            "best.*",
            "best.support / uses AS confidence",
        )
    )


def _mine_program_aliases(records: DataFrame, rules: Rules) -> DataFrame:
    """Find labels that differ from a more frequent one only by case, a sort prefix, a trailing number or a typo."""
    labels = (
        records.filter("nombre_programa != ''")
        .groupBy(F.col("nombre_programa").alias("value"))
        .count()
    )
    affix_pattern = (
        rf"^{build_alternation_regex(rules.program_prefixes)}+|( [0-9]{{1,3}})+$"
    )
    labels = materialize(
        labels.withColumn("stem", F.regexp_replace(F.upper("value"), affix_pattern, ""))
    )
    stems = materialize(
        labels.groupBy("stem").agg(
            F.expr("sum(count) uses"), F.expr("max(struct(count, value)) own")
        )
    )

    similar_pairs = find_similar_pairs(
        stems.withColumn("everywhere", F.lit(0)), "everywhere", "stem"
    )
    symmetric_pairs = similar_pairs.selectExpr(
        "inline(array(struct(a AS stem, b AS other), struct(b AS stem, a AS other)))"
    )
    similar_stems = skew_join(
        symmetric_pairs, stems.withColumnRenamed("stem", "other"), "other"
    ).groupBy("stem")
    similar_stems = similar_stems.agg(F.expr("max(struct(uses, own)) AS commonest"))
    canonical_labels = stems.join(similar_stems, "stem", "left").selectExpr(
        "stem",
        f"if(commonest.uses >= {TYPO_RATIO} * uses, commonest.own, own) AS usual",
    )
    aliases = skew_join(labels, canonical_labels, "stem").filter(
        f"value != usual.value AND usual.count >= {MIN_SUPPORT}"
    )
    return aliases.selectExpr(
        "'program_alias' AS rule",
        "'nombre_programa' AS field",
        "value",
        "usual.value AS replacement",
        "count AS support",
        "usual.count / (usual.count + count) AS confidence",
    )
