"""Reports on programme enrolment and reach. All take the raw registry as input unless stated otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopadron.functions.fields import serial_to_date
from geopadron.operators.cleaning import select_cleaned_columns
from geopadron.reports.quality import MAX_AGE_DAYS
from geopadron.rules import DEFAULT_RULES, Rules
from geopadron.scaling.joins import skew_join
from geopadron.scaling.lineage import materialize
from geopadron.schema import ADDRESS
from geopadron.session import task_count

# A theta sketch retains the 2 ** 13 smallest hashes: exact below that cardinality, about 1% error above it.
SKETCH_PRECISION = 13

_PROGRAM_YEAR = ("nombre_programa", "ano_programa")
_HAS_PROGRAM_YEAR = "nombre_programa != '' AND ano_programa != ''"


def rollup(registry: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count records, people and contactable records by programme, year and role, with subtotals (``depth`` 0 to 3)."""
    levels = (*_PROGRAM_YEAR, "id_parentesco")
    records = select_cleaned_columns(
        registry, *levels, "id_persona", "telefono", "celular", "correo", rules=rules
    )
    flagged = records.selectExpr(
        *levels, "id_persona", "concat(telefono, celular, correo) != '' AS has_contact"
    )
    # An all-null row affects no counts but preserves the grand total row when the registry is empty.
    dummy_row = registry.sparkSession.range(1, numPartitions=1).select()
    grouped = flagged.unionByName(dummy_row, allowMissingColumns=True).rollup(*levels)
    totals = grouped.agg(
        F.expr(f"int({len(levels)} - bit_count(grouping_id())) AS depth"),
        F.count("has_contact").alias("records"),
        F.count_distinct("id_persona").alias("persons"),
        F.count_if("has_contact").alias("reachable"),
    )
    return totals.filter("records > 0 OR depth = 0").select(
        "depth", *levels, "records", "persons", "reachable"
    )


def program_overlaps(registry: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the people shared by each pair of programmes, per year.

    People with the same set of programmes are pre-aggregated, so pairs are generated once per set.
    Repartitioning spreads a large set's pairs across tasks. Every generated pair appears in the output.
    """
    program_sets = _memberships(registry, rules).groupBy("id_persona", "ano_programa")
    program_sets = program_sets.agg(
        F.sort_array(F.collect_set("nombre_programa")).alias("programs")
    )
    program_sets = materialize(program_sets.groupBy("ano_programa", "programs").count())
    exploded = program_sets.selectExpr(
        "*", "posexplode(programs) AS (place, program_a)"
    )
    program_sizes = materialize(
        exploded.groupBy("ano_programa", "program_a").sum("count")
    )
    pairs = (
        exploded.selectExpr(
            "ano_programa",
            "program_a",
            "count",
            "slice(programs, place + 2, size(programs)) AS later",
        )
        .repartition(
            task_count(registry.sparkSession),
            "ano_programa",
            "program_a",
            F.hash("later"),
        )
        .selectExpr("*", "explode(later) AS program_b")
        .groupBy("ano_programa", "program_a", "program_b")
        .agg(F.sum("count").alias("shared_persons"))
    )
    for side in "ab":
        join_keys = ["ano_programa", f"program_{side}"]
        pairs = skew_join(
            pairs, program_sizes.toDF(*join_keys, f"persons_{side}"), join_keys
        )
    return pairs.selectExpr(
        "ano_programa",
        "program_a",
        "program_b",
        "shared_persons",
        "persons_a",
        "persons_b",
        "shared_persons / (persons_a + persons_b - shared_persons) AS overlap",
    )


def retention(registry: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count new, continuing, rejoining and leaving participants per programme and year."""
    memberships = _memberships(registry, rules).withColumn(
        "program_year", F.col("ano_programa").cast("int")
    )
    # After deduplication each window has at most one row per four-digit year, however often a person enrolled.
    window = Window.partitionBy("id_persona", "nombre_programa").orderBy("program_year")
    adjacent_years = {
        "before": F.lag("program_year").over(window),
        "after": F.lead("program_year").over(window),
    }
    return (
        memberships.distinct()
        .withColumns(adjacent_years)
        .groupBy("nombre_programa", "program_year")
        .agg(
            F.expr("count(*) AS persons"),
            F.expr("count_if(before IS NULL) AS newcomers"),
            F.expr("count_if(before = program_year - 1) AS continuing"),
            F.expr("count_if(before < program_year - 1) AS rejoined"),
            F.expr("count_if(NOT after <=> program_year + 1) AS leavers"),
        )
    )


def build_reach_sketches(
    registry: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the record count and theta sketches of people and addresses per programme and year.

    Unlike Spark's HyperLogLog sketches, theta sketches give estimates that do not depend on row order.
    """
    records = select_cleaned_columns(
        registry, *_PROGRAM_YEAR, "id_persona", ADDRESS, rules=rules
    ).filter(_HAS_PROGRAM_YEAR)
    # Sketches ignore empty strings, so add a prefix to make sure an empty person ID is counted.
    return records.groupBy(*_PROGRAM_YEAR).agg(
        F.count("*").alias("records"),
        F.theta_sketch_agg(F.concat(F.lit("#"), "id_persona"), SKETCH_PRECISION).alias(
            "persons"
        ),
        F.theta_sketch_agg(ADDRESS, SKETCH_PRECISION).alias("addresses"),
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Merge ``build_reach_sketches`` output across uploads to estimate reach by programme, year, both and overall."""
    estimates = (
        F.theta_sketch_estimate(F.theta_union_agg(name)).alias(name)
        for name in ("persons", "addresses")
    )
    return sketches.cube(*_PROGRAM_YEAR).agg(
        F.sum("records").alias("records"), *estimates
    )


def age_quantiles(registry: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Estimate the p10, p50 and p90 age at enrolment per programme and role, with at most 0.1% rank error."""
    age_days = F.datediff(
        serial_to_date("fecharegistro"), serial_to_date("fechanacimiento")
    )
    records = select_cleaned_columns(
        registry, "nombre_programa", "id_parentesco", age=age_days, rules=rules
    )
    quantiles = F.percentile_approx("age", [0.1, 0.5, 0.9], 1_000)
    return (
        records.filter(F.col("age").between(0, MAX_AGE_DAYS))
        .groupBy("nombre_programa", "id_parentesco")
        .agg(
            F.count("*").alias("records"),
            *(quantiles[i].alias(f"p{p}_days") for i, p in enumerate((10, 50, 90))),
        )
    )


def _memberships(registry: DataFrame, rules: Rules) -> DataFrame:
    records = select_cleaned_columns(
        registry, "id_persona", *_PROGRAM_YEAR, rules=rules
    )
    return records.filter(f"id_persona != '' AND {_HAS_PROGRAM_YEAR}")
