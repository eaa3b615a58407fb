"""Predict the electoral section from the text of a canonical address.

Each address (``voter``) yields features (``clue``) ranging from street segment to postal code. The model
is a table of feature-section co-occurrence counts, and prediction is a weighted vote of the features.
Training is one aggregation and inference uses joins, so the model scales to any number of sections.

For a *broad* feature like CENTRO, both addresses and sections grow with the data. To avoid their cross
product, its votes are looked up only for the few sections that can win, which gives the same prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopadron.functions.text import composite_key_sql
from geopadron.scaling.joins import SAMPLE_FRACTION, skew_join, size_aware_join
from geopadron.scaling.lineage import (
    MeasuredDataFrame,
    evaluated_once,
    materialize,
    materialize_with_metrics,
)
from geopadron.scaling.windows import top_rows

# A feature is ignored if the address has a known feature with more than this many times its weight.
BACK_OFF = 32
# Features that occur in more than this many sections are broad; the rest are narrow.
MAX_LISTED_SECTIONS = 32

# (components, vote weight) for each feature type. More specific locations get higher weights.
WEIGHTED_FEATURES = (
    (("street", "number", "area"), 64),
    (("street", "number", "code"), 64),
    (("street", "number div 4", "area"), 32),
    (("street", "(number + 2) div 4", "code"), 32),
    (("street", "number div 16", "number % 2", "code"), 16),
    (("street", "(number + 8) div 16", "area"), 16),
    (("last_word", "number div 8", "code"), 12),
    (("last_word", "(number + 4) div 8", "area"), 12),
    (("street", "number div 8"), 4),
    (("last_word", "number div 64", "code"), 4),
    (("last_word", "(number + 32) div 64", "area"), 4),
    (("number", "area", "code"), 4),
    (("last_word", "code"), 2),
    (("last_word", "area"), 2),
    (("number", "code"), 1),
    (("number div 32", "area"), 0.5),
    (("street",), 0.5),
    (("area", "code"), 0.2),
    (("area",), 0.1),
    (("code",), 0.05),
)


def train_section_model(addresses: DataFrame) -> DataFrame:
    """Aggregate (address, known_section) rows into feature-section co-occurrence counts (clue, section, count)."""
    labelled_features = _extract_features(addresses.filter("known_section IS NOT NULL"))
    return labelled_features.groupBy(
        "clue", F.col("known_section").alias("section")
    ).count()


def guess_sections(addresses: DataFrame, model: DataFrame) -> DataFrame:
    """Add predicted_section and confidence to (address, known_section) rows; null and 0 if no feature is known.

    Addresses with a known section are assumed to be in the training data. Their own counts are subtracted
    first, which is equivalent to predicting with a model trained on all other rows (leave-one-out).
    """
    indexed_addresses = materialize(
        addresses.withColumn("voter", F.monotonically_increasing_id())
    )
    feature_aggs = map(
        F.expr, ("count(*) AS sections", "sum(count) AS seen", "max(count) AS most")
    )
    broad_features = materialize_with_metrics(
        model.groupBy("clue")
        .agg(*feature_aggs)
        .filter(F.col("sections") > MAX_LISTED_SECTIONS)
    )
    narrow_votes = materialize(
        _aggregate_narrow_votes(
            indexed_addresses,
            skew_join(model, broad_features, "clue", "left_anti"),
            broad_features.frame,
        )
    )
    votes = narrow_votes.selectExpr("voter", "inline(tally)").selectExpr(
        "*", "votes AS turnout"
    )
    if broad_features.rows:
        broad_model = skew_join(model, broad_features, "clue", "left_semi")
        votes = votes.union(
            _aggregate_broad_votes(narrow_votes.filter("size(broad) > 0"), broad_model)
        )
    predictions = (
        votes.repartition("voter")
        .groupBy("voter", "section")
        .agg(F.expr("sum(votes) AS votes"), F.expr("sum(turnout) AS turnout"))
        .groupBy("voter")
        .agg(
            F.expr(
                "min(nvl2(votes, struct(-votes, section), NULL)).section AS predicted_section"
            ),
            # The smoothing constant acts as a vote for an unseen section, so weak features give low confidence.
            F.expr("max(votes) / (sum(turnout) + 5e5) AS confidence"),
        )
    )
    return (
        indexed_addresses.join(predictions, "voter", "left")
        .drop("voter")
        .fillna(0.0, "confidence")
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute accuracy on labelled rows and prediction coverage on unlabelled rows."""
    return predictions.selectExpr(
        "count(known_section) AS known",
        "avg(int(predicted_section <=> known_section)) FILTER (WHERE known_section IS NOT NULL) AS accuracy",
        "avg(int(predicted_section IS NOT NULL)) FILTER (WHERE known_section IS NULL) AS share_guessed",
    )


def _weighted_votes_sql(count_sql: str) -> str:
    return f"bigint(1e6 * weight * ({count_sql}) / (seen + 0.5D))"


def _aggregate_narrow_votes(
    addresses: DataFrame, narrow_model: DataFrame, broad_features: DataFrame
) -> DataFrame:
    """Return each address's narrow vote ``tally``, ``broad`` features (broadest first) and a bound on their votes."""
    feature_aggs = F.expr("sum(count) AS seen"), F.expr(
        "collect_list(struct(section, count)) AS listed"
    )
    feature_stats = (
        narrow_model.groupBy("clue")
        .agg(*feature_aggs)
        .unionByName(broad_features, allowMissingColumns=True)
    )
    size_estimates = _extract_features(
        addresses.sample(SAMPLE_FRACTION, seed=0)
    ).withColumn("records", F.lit(1 / SAMPLE_FRACTION))
    leave_one_out_count = F.expr("seen - int(known_section IS NOT NULL)")
    matched_features = skew_join(
        _extract_features(addresses, "voter"),
        feature_stats,
        "clue",
        sizes=size_estimates,
    ).withColumn("seen", leave_one_out_count)
    broad_struct_sql = (
        "nvl2(sections, struct(sections, clue, seen, weight), NULL) AS broad"
    )
    return (
        matched_features.filter("seen > 0")
        .selectExpr(
            "voter",
            "known_section",
            "weight",
            "seen",
            "most",
            "listed",
            broad_struct_sql,
        )
        .withColumn("narrowest", F.max("weight").over(Window.partitionBy("voter")))
        .filter(f"weight * {BACK_OFF} >= narrowest")
        .selectExpr("*", "inline_outer(listed)")
        .withColumn("count", F.expr("count - int(section <=> known_section)"))
        .filter("count > 0 OR broad IS NOT NULL")
        .groupBy("voter", "known_section", "section", "broad")
        .agg(
            F.expr(f"sum({_weighted_votes_sql('count')}) AS votes"),
            F.expr(f"sum({_weighted_votes_sql('most')}) AS can_add"),
        )
        .groupBy("voter", "known_section")
        .agg(
            F.expr("collect_list(nvl2(votes, struct(section, votes), NULL)) AS tally"),
            F.expr("coalesce(max(votes), 0) AS lead"),
            F.expr("sort_array(collect_list(broad), false) AS broad"),
            F.expr("sum(can_add) AS can_add"),
        )
    )


def _aggregate_broad_votes(
    narrow_votes: DataFrame, broad_model: DataFrame
) -> DataFrame:
    """Return (voter, section, votes, turnout): broad-feature votes per candidate section and summed over all sections.

    Each feature has at most two variants, distinguished by ``seen``: with and without the address's own count.
    """
    address_features = narrow_votes.selectExpr("voter", "inline(broad)")
    variants = skew_join(
        broad_model,
        address_features.select("clue", "seen", "weight").distinct(),
        "clue",
    )
    leave_one_out_sql = (
        f"if(count > 1, {_weighted_votes_sql('count - 1')}, NULL) AS if_own"
    )
    feature_votes = materialize_with_metrics(
        variants.selectExpr(
            "clue",
            "seen",
            "section",
            f"{_weighted_votes_sql('count')} AS votes",
            leave_one_out_sql,
        )
    )
    feature_totals = feature_votes.frame.groupBy("clue", "seen").agg(
        F.sum("votes").alias("turnout")
    )
    address_totals = skew_join(
        address_features.select("voter", "clue", "seen"),
        feature_totals,
        ["clue", "seen"],
    )

    broad_candidates = _find_candidate_sections(
        narrow_votes.filter("can_add >= lead"), feature_votes
    )
    narrow_candidates_sql = "filter(tally, one -> one.votes + can_add >= lead).section"
    # Always look up the known section, since the address's own count must be subtracted from the vote total.
    candidates_sql = f"array_distinct(concat({narrow_candidates_sql}, coalesce(favourites, array()), array(known_section)))"
    lookup_keys = (
        narrow_votes.join(broad_candidates, "voter", "left")
        .selectExpr(
            "voter", "known_section", "broad", f"explode({candidates_sql}) AS section"
        )
        .filter("section IS NOT NULL")
        .selectExpr(
            "voter", "section", "section <=> known_section AS is_own", "inline(broad)"
        )
    )
    matched = skew_join(
        materialize(lookup_keys.drop("sections", "weight")),
        feature_votes,
        ["clue", "seen", "section"],
    )
    votes_sql = "if(is_own, if_own, votes)"
    candidate_votes = matched.selectExpr(
        "voter",
        "section",
        f"{votes_sql} AS votes",
        f"coalesce({votes_sql}, 0) - votes AS turnout",
    )
    return candidate_votes.union(
        address_totals.selectExpr("voter", "NULL", "NULL", "turnout")
    )


def _find_candidate_sections(
    narrow_votes: DataFrame, feature_votes: MeasuredDataFrame
) -> DataFrame:
    """Return (voter, favourites): the sections that could win on broad features alone.

    Consider the prefix (``panel``) of broad features ending at the last one that votes for such a winner. Among that
    feature's sections, the winner ranks first by the prefix's votes, or second to the address's known section. Each
    prefix therefore scores only the sections of its least broad feature, once for all addresses that share it.
    """
    prefixes = narrow_votes.selectExpr(
        "voter",
        "explode(transform(broad, (last, i) -> slice(broad, 1, i + 1))) AS members",
    )
    prefixes = prefixes.withColumn("panel", F.xxhash64("members"))
    last_feature_exprs = (
        f"element_at(members, -1).{name} AS {name}" for name in ("clue", "seen")
    )
    distinct_prefixes = (
        prefixes.select("panel", "members")
        .distinct()
        .selectExpr("*", *last_feature_exprs)
    )
    prefix_sections = skew_join(
        feature_votes.frame.select("clue", "seen", "section"),
        distinct_prefixes,
        ["clue", "seen"],
        many_to_many=True,
    )
    lookup_keys = prefix_sections.selectExpr("panel", "section", "inline(members)")
    grouped_votes = size_aware_join(
        lookup_keys, feature_votes, ["clue", "seen", "section"]
    ).groupBy("panel", "section")
    top_sections = top_rows(
        grouped_votes.agg(F.sum("votes").alias("votes")),
        ["panel"],
        [F.desc("votes"), "section"],
        2,
        "place",
    )
    candidates = skew_join(
        prefixes.select("voter", "panel"),
        top_sections.select("panel", "section"),
        "panel",
    )
    return candidates.groupBy("voter").agg(F.collect_set("section").alias("favourites"))


def _extract_features(addresses: DataFrame, *keep_cols: str) -> DataFrame:
    """Return (``keep_cols``, known_section, clue, weight) for each feature whose components are all in the address."""
    parsed = (
        addresses.selectExpr(
            *keep_cols, "known_section", "split(address, ', ') AS with_town"
        )
        .selectExpr(
            *keep_cols,
            "known_section",
            "slice(with_town, 1, greatest(size(with_town) - 2, 0)) AS pieces",
        )
        .selectExpr(
            "*",
            r"filter(pieces, (piece, i) -> piece RLIKE r'^[A-Z]{3}(?!\.)' OR i = 0) AS names",
        )
        .selectExpr(
            *keep_cols,
            "known_section",
            "get(names, 0) AS street",
            "substring_index(get(names, 0), ' ', -1) AS last_word",
            "try_element_at(names, -1) AS area",
            r"int(nullif(regexp_extract(get(pieces, 1), r'^[^.\d]*(\d{1,4})(?!\d)', 1), '')) AS number",
            r"regexp_substr(try_element_at(pieces, -1), r'^\d{5}$') AS code",
        )
    )
    structs_sql = ", ".join(
        f"struct({composite_key_sql(feature_type, components)} AS clue, {weight}D AS weight)"
        for feature_type, (components, weight) in enumerate(WEIGHTED_FEATURES)
    )
    features = evaluated_once(parsed).selectExpr(
        *keep_cols, "known_section", f"inline(array({structs_sql}))"
    )
    return features.filter("clue IS NOT NULL").withColumn("clue", F.xxhash64("clue"))
