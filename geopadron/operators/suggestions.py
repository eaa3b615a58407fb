"""Suggest similar gazetteer entries for addresses with no strict match.

Similarity is the Jaccard index of character trigrams. Addresses on the same street are all similar,
regardless of postal code, so the search has two steps: first find similar *stems* (texts without
house number and postal code) by locality-sensitive hashing (LSH); then find the closest number and
code within those stems. Oversized buckets, mostly caused by common words like AVENIDA, are split by
additional hashes, so the number of candidates per stem does not grow with the gazetteer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopadron.functions.text import build_alternation_regex, squish, trigrams
from geopadron.operators.gazetteer import deduplicate_entries, match_entries
from geopadron.rules import DEFAULT_RULES, Rules
from geopadron.scaling.joins import skew_join, size_aware_join
from geopadron.scaling.lineage import (
    MeasuredDataFrame,
    evaluated_once,
    materialize,
    materialize_with_metrics,
)
from geopadron.scaling.windows import first_rows
from geopadron.session import run_concurrently, task_count

MIN_SIMILARITY = 0.6

# Stems are candidates if all min-hashes of any band match: 96% probability at similarity 0.6, 99.9% at 0.7.
BANDS = 40
HASHES_PER_BAND = 5
# Buckets with more gazetteer stems than this are split by each min-hash count in turn, and finally by all hashes.
MAX_STEMS_PER_BUCKET = 32
BUCKET_SPLIT_HASH_COUNTS = (7, 9, 12, 16, 22)
# The houses of a stem are joined to a query as a single block, unless there are more than this.
MAX_HOUSES_PER_BLOCK = 256
# The number of trigrams that a matching house number and postal code add to the overlap of two stems.
DIGIT_TRIGRAMS = 12

# The first non-leading word that starts with a digit and is not a postal code, plus an optional unit number.
_HOUSE_NUMBER_PATTERN = r" (?![0-9]{5}\b)([0-9]\w*)(?: INT\w*[0-9]\w*)?(.*)"
_POSTAL_CODE_PATTERN = r"^(.+) ([0-9]{5})\b"
# (prefix length, suffix length) pairs on which two house numbers, or two postal codes, can partially match.
_HOUSE_NUMBER_AFFIXES = ((0, 0), (1, 0), (2, 0), (3, 0), (0, 1), (0, 2), (1, 1))
_POSTAL_CODE_AFFIXES = ((0, 0), (2, 0), (3, 0), (4, 0), (0, 3), (0, 4))
# Sized so that the hashes of all split steps pack into one 64-bit long.
_BITS_PER_STEP = 10


def suggest_entries(
    addresses: DataFrame,
    gazetteer: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return (address, gaz_id, score) for each distinct address without a strict match; nulls if nothing is similar.

    The score is exact. The entry is the most similar one with high probability, regardless of its postal code.
    """
    entries = deduplicate_entries(gazetteer)
    unmatched = (
        match_entries(addresses, entries)
        .filter("status = 'miss'")
        .select("address", "match_key")
    )
    queries, houses = run_concurrently(
        addresses.sparkSession,
        lambda: materialize(_parse_match_key(unmatched, rules)),
        lambda: materialize(
            _parse_match_key(entries.select("gaz_id", "match_key"), rules)
        ),
    )

    code_varies = F.expr("min(code) != max(code) AS code_varies")
    stem_columns = {
        "listed": F.monotonically_increasing_id(),
        "is_long": F.col("records") > MAX_HOUSES_PER_BLOCK,
    }
    entry_stems = materialize_with_metrics(
        houses.groupBy("stem")
        .agg(code_varies, F.count("*").alias("records"))
        .withColumns(stem_columns)
    )
    stem_pairs, blocks = run_concurrently(
        addresses.sparkSession,
        lambda: materialize(
            _find_similar_stems(
                queries.select("stem").distinct(), entry_stems.frame, min_similarity
            )
        ),
        lambda: materialize_with_metrics(
            _group_houses_by_block(
                skew_join(houses, entry_stems, "stem", sizes=entry_stems.frame)
            )
        ),
    )

    def select_best(scored: DataFrame) -> DataFrame:
        return first_rows(
            scored.filter(F.col("score") >= min_similarity),
            ["address"],
            [F.desc("score"), "gaz_id"],
        )

    # Score the closest stem first: its best house prunes most other stems, even assuming all their digits match.
    closest_pairs = skew_join(
        queries, stem_pairs.filter("is_closest"), "stem", many_to_many=True
    )
    initial_matches = materialize(
        queries.join(
            select_best(_score_houses(closest_pairs, blocks)), "address", "left"
        )
    )
    other_pairs = skew_join(
        initial_matches, stem_pairs.filter("NOT is_closest"), "stem", many_to_many=True
    )
    digit_length_sql = "length(text) - length(stem)"
    upper_bound = F.expr(
        f"(common + {digit_length_sql} + 1) / greatest(in_either + {digit_length_sql}, 1)"
    )
    other_matches = _score_houses(
        other_pairs.filter(upper_bound >= F.coalesce("score", F.lit(min_similarity))),
        blocks,
    )
    return queries.select("address").join(
        select_best(other_matches.union(initial_matches.select(other_matches.columns))),
        "address",
        "left",
    )


def _parse_match_key(df: DataFrame, rules: Rules) -> DataFrame:
    """Replace match_key with text (the key without the municipality and state words), number, code and stem."""
    locality_pattern = build_alternation_regex(
        f"{rules.municipality} {rules.state}".split()
    )
    texts = df.withColumn(
        "text", squish(F.regexp_replace("match_key", rf"\b{locality_pattern}\b", ""))
    ).drop("match_key")
    return texts.withColumns(
        {
            "number": F.regexp_extract("text", _HOUSE_NUMBER_PATTERN, 1),
            "stem": F.regexp_replace("text", _HOUSE_NUMBER_PATTERN, "$2"),
        }
    ).withColumns(
        {
            "code": F.regexp_extract("stem", _POSTAL_CODE_PATTERN, 2),
            "stem": F.regexp_replace("stem", _POSTAL_CODE_PATTERN, "$1"),
        }
    )


def _find_similar_stems(
    query_stems: DataFrame, entry_stems: DataFrame, min_similarity: float
) -> DataFrame:
    """Pair each query ``stem`` with the gazetteer stems (``listed``) whose houses could reach ``min_similarity``.

    ``common`` and ``in_either`` are the trigram intersection and union sizes; ``is_closest`` flags a stem's best pairs.
    """
    spark = query_stems.sparkSession
    query_stems = materialize(
        query_stems.withColumns(
            {"asked": F.monotonically_increasing_id(), "size": F.size(trigrams("stem"))}
        )
    )
    all_stems = query_stems.select("stem", "asked").unionByName(
        entry_stems.select("stem", "listed"), allowMissingColumns=True
    )
    candidates = _find_bucket_candidates(_in_buckets(all_stems)).repartition(
        task_count(spark), "asked"
    )
    pairs = (
        candidates.selectExpr("asked", "explode(mates) AS listed")
        .distinct()
        .join(query_stems.hint("merge"), "asked")
    )
    entry_trigrams = entry_stems.select(
        "listed", "code_varies", "is_long", trigrams("stem").alias("grams")
    )
    overlaps = (
        size_aware_join(pairs.drop("asked"), entry_trigrams, "listed")
        .selectExpr("*", "size(filter(grams, gram -> contains(stem, gram))) AS common")
        .selectExpr(
            "* EXCEPT (grams, size)", "size(grams) + size - common AS in_either"
        )
    )
    upper_bound = F.expr(
        f"(common + {DIGIT_TRIGRAMS}) / (in_either + {DIGIT_TRIGRAMS})"
    )
    score = F.expr("common / greatest(in_either, 1)")
    viable_pairs = evaluated_once(overlaps).filter(upper_bound >= min_similarity)
    return viable_pairs.withColumn(
        "is_closest", score == F.max(score).over(Window.partitionBy("stem"))
    )


def _in_buckets(stems: DataFrame) -> DataFrame:
    """Explode each stem into one LSH ``bucket`` per band, with the ``finer`` hashes used to split that bucket.

    Each band sorts a stem's trigrams by its own hash function and takes the lowest few.
    """
    steps = enumerate(
        [
            *(f"slice(hashes, 1, {count})" for count in BUCKET_SPLIT_HASH_COUNTS),
            "hashes",
        ]
    )
    split_hashes = (
        f"shiftleft(xxhash64({min_hashes}) >>> {64 - _BITS_PER_STEP}, {n * _BITS_PER_STEP})"
        for n, min_hashes in steps
    )
    bucket_sql = f"xxhash64(band, slice(hashes, 1, {HASHES_PER_BAND})) AS bucket"
    return (
        stems.repartition(task_count(stems.sparkSession), F.xxhash64("stem"))
        .withColumn("grams", trigrams("stem"))
        .selectExpr("*", f"explode(sequence(1, {BANDS})) AS band")
        .selectExpr(
            "*", "sort_array(transform(grams, gram -> xxhash64(band, gram))) AS hashes"
        )
        .selectExpr(
            "asked", "listed", bucket_sql, f"{' | '.join(split_hashes)} AS finer"
        )
    )


def _find_bucket_candidates(bucketed: DataFrame) -> DataFrame:
    """Return (asked, mates): the gazetteer stems in each bucket of a query stem, after splitting oversized buckets."""
    steps = {
        f"step{n}": F.expr(f"(finer >> {n * _BITS_PER_STEP}) % {1 << _BITS_PER_STEP}")
        for n in range(len(BUCKET_SPLIT_HASH_COUNTS) + 1)
    }
    sub_buckets = bucketed.repartition(
        task_count(bucketed.sparkSession), "bucket"
    ).withColumns(steps)
    # Iterate from the finest buckets to the coarsest, so that all window counts reuse one sort.
    for depth, step in reversed(list(enumerate(steps))):
        bucket_size = F.count("listed").over(
            Window.partitionBy("bucket", *list(steps)[:depth])
        )
        sub_buckets = sub_buckets.withColumn(
            f"taken_{step}", F.when(bucket_size > MAX_STEMS_PER_BUCKET, F.col(step))
        )
    candidates = F.collect_list("listed").over(
        Window.partitionBy("bucket", *(f"taken_{step}" for step in steps))
    )
    return sub_buckets.select("asked", candidates.alias("mates")).filter(
        "asked IS NOT NULL AND size(mates) > 0"
    )


def _affix_hashes_sql() -> str:
    """Build SQL that hashes the full house number, its prefixes, its suffixes and a match-all wildcard.

    If the gazetteer stem has several postal codes, each of these is combined with each affix of the postal code.
    """

    def build_affixes_sql(column: str, lengths: tuple[tuple[int, int], ...]) -> str:
        affixes = (
            f"concat(left({column}, {prefix_len}), '*', right({column}, {suffix_len}))"
            for prefix_len, suffix_len in lengths
        )
        return f"array({column}, {', '.join(affixes)})"

    code_affixes_sql = f"if(code_varies, {build_affixes_sql('code', _POSTAL_CODE_AFFIXES)}, array('*'))"
    hashes_sql = f"transform({build_affixes_sql('number', _HOUSE_NUMBER_AFFIXES)}, of_number -> xxhash64(of_number, of_code))"
    return f"array_distinct(flatten(transform({code_affixes_sql}, of_code -> {hashes_sql})))"


def _assign_blocks(texts: DataFrame, id_column: str) -> DataFrame:
    """Add the blocking key ``shelf``: a single block per gazetteer stem, or one per affix hash if ``is_long``."""
    block_sql = f"explode(if(is_long, {_affix_hashes_sql()}, array(0L))) AS shelf"
    return texts.selectExpr(
        id_column,
        "text",
        "number",
        "code",
        "code_varies",
        "is_long",
        "listed",
        block_sql,
    )


def _block_affix_hashes() -> Column:
    return F.expr(f"if(is_long, array(shelf), {_affix_hashes_sql()})")


def _group_houses_by_block(houses: DataFrame) -> DataFrame:
    """Return (listed, shelf, houses), each house with its trigram count and the affix hashes it is ``best_for``."""
    # Houses with the same stem and affix overlap a query equally, so the shortest scores highest.
    order = [F.length("text"), "gaz_id"]
    multi_block, single_block = (
        _assign_blocks(houses.filter(condition), "gaz_id")
        for condition in ("is_long", "NOT is_long")
    )
    blocked = first_rows(multi_block, ["listed", "shelf"], order).union(single_block)
    blocked = blocked.repartition(task_count(houses.sparkSession), "listed", "shelf")
    by_affix = blocked.select(
        "listed",
        "shelf",
        "text",
        "gaz_id",
        F.explode(_block_affix_hashes()).alias("part"),
    )
    shortest = first_rows(by_affix, ["listed", "shelf", "part"], order)
    best_houses = shortest.groupBy("listed", "shelf", "text", "gaz_id").agg(
        F.collect_list("part").alias("best_for")
    )
    house = F.struct(
        "text", F.size(trigrams("text")).alias("size"), "gaz_id", "best_for"
    )
    return best_houses.groupBy("listed", "shelf").agg(
        F.collect_list(house).alias("houses")
    )


def _score_houses(pairs: DataFrame, blocks: MeasuredDataFrame) -> DataFrame:
    """Return (address, gaz_id, score) for the best house per affix of each (query, gazetteer stem) pair."""
    joined = skew_join(
        materialize(_assign_blocks(pairs, "address")), blocks, ["listed", "shelf"]
    )
    return (
        joined.select(
            "address",
            trigrams("text").alias("grams"),
            _block_affix_hashes().alias("parts"),
            "houses",
        )
        .selectExpr("address", "grams", "parts", "explode(houses) AS house")
        .filter("arrays_overlap(house.best_for, parts)")
        .selectExpr(
            "*", "size(filter(grams, gram -> contains(house.text, gram))) AS common"
        )
        .selectExpr(
            "address",
            "house.gaz_id",
            "common / greatest(size(grams) + house.size - common, 1) AS score",
        )
        .transform(evaluated_once)
    )
