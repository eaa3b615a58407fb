"""Record linkage: cluster records of the same person and spelling variants of the same street."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopadron.functions.fields import well_formed_curp
from geopadron.operators.cleaning import select_cleaned_columns
from geopadron.operators.edit_distance import find_similar_pairs
from geopadron.rules import DEFAULT_RULES, Rules
from geopadron.scaling.components import connected_components
from geopadron.scaling.joins import skew_join
from geopadron.scaling.lineage import materialize

MIN_VARIANT_LENGTH = 8

_IDENTITY_COLUMNS = (
    "fecha_nacimiento",
    "nombre_completo",
    "nombres_de_pila",
    "ap_paterno",
    "ap_materno",
)
_HAS_FULL_IDENTITY = "fecha_nacimiento IS NOT NULL AND nombres_de_pila != '' AND ap_paterno != '' AND ap_materno != ''"


def find_similar_names(registry: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return pairs of full names with the same birth date and an edit distance of 1 or 2, with their record counts."""
    identities = select_cleaned_columns(
        registry, *_IDENTITY_COLUMNS, rules=rules
    ).filter(_HAS_FULL_IDENTITY)
    name_counts = materialize(
        identities.groupBy(
            "fecha_nacimiento", F.upper("nombre_completo").alias("name")
        ).count()
    )
    pairs = find_similar_pairs(name_counts, "fecha_nacimiento", "name")
    for side in "ab":
        pairs = pairs.join(
            name_counts.toDF("fecha_nacimiento", side, f"records_{side}"),
            ["fecha_nacimiento", side],
        )
    return pairs.selectExpr(
        "fecha_nacimiento",
        "a AS name_a",
        "b AS name_b",
        "distance",
        "records_a",
        "records_b",
    )


def cluster_persons(registry: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return (record_id, cluster_id, cluster_size), linking records by person number, CURP, or name and birth date.

    The graph has a node per identifier rather than per record, so repeated enrolments of a person do not
    increase its size. A cluster's id is its lowest record_id.
    """
    valid_curp = well_formed_curp("identificador")
    records = select_cleaned_columns(
        registry,
        "record_id",
        "id_persona",
        *_IDENTITY_COLUMNS,
        valid_curp=valid_curp,
        rules=rules,
    )
    identifiers_sql = f"""array_compact(array(
        'number:' || nullif(id_persona, ''),
        'curp:' || valid_curp,
        if({_HAS_FULL_IDENTITY}, 'name:' || fecha_nacimiento || upper(nombre_completo), NULL)))"""
    keyed = materialize(
        records.selectExpr("record_id", f"{identifiers_sql} AS ids").selectExpr(
            "*", "get(ids, 0) AS node"
        )
    )

    # A record's node is its first identifier; two nodes are linked if their records share any identifier.
    node_ids = materialize(keyed.selectExpr("node", "explode(ids) AS id").distinct())
    shared_ids = (
        node_ids.groupBy("id")
        .agg(F.min("node").alias("hub"), F.count("*").alias("nodes"))
        .filter("nodes > 1")
    )
    components = connected_components(
        skew_join(node_ids, shared_ids, "id").select("node", "hub")
    )

    linked = skew_join(
        keyed.filter("node IS NOT NULL").drop("ids"), components, "node", "left"
    )
    members = materialize(
        linked.selectExpr("record_id", "coalesce(component, node) AS component")
    )
    clusters = members.groupBy("component").agg(
        F.expr("min(record_id) AS cluster_id"), F.expr("count(*) cluster_size")
    )
    singletons = keyed.filter("node IS NULL").selectExpr(
        "record_id", "record_id AS cluster_id", "1L AS cluster_size"
    )
    return (
        skew_join(members, clusters, "component")
        .drop("component")
        .unionByName(singletons)
    )


def cluster_streets(registry: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Map each street to its most frequent variant in the postal code, linked transitively by edit distance <= 2."""
    records = select_cleaned_columns(
        registry, "codigo_postal", "calle", rules=rules
    ).filter("codigo_postal != '' AND calle != ''")
    streets = materialize(
        records.groupBy("codigo_postal", "calle").agg(F.count("*").alias("records"))
    )
    pairs = find_similar_pairs(
        streets.filter(F.length("calle") >= MIN_VARIANT_LENGTH),
        "codigo_postal",
        "calle",
    )
    components = connected_components(
        pairs.selectExpr("codigo_postal || ' ' || a", "codigo_postal || ' ' || b")
    )

    nodes = streets.selectExpr("*", "codigo_postal || ' ' || calle AS node")
    members = skew_join(nodes, components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    clusters = members.groupBy("component").agg(
        F.expr("min(struct(-records, calle)).calle AS preferred_calle"),
        F.count("*").alias("variants"),
    )
    return skew_join(members, clusters, "component").select(
        "codigo_postal", "calle", "preferred_calle", "records", "variants"
    )
