"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopadron.scaling.joins import skew_join
from geopadron.scaling.lineage import materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (a, b), return (node, component) for every node connected to another node.

    ``component`` is an arbitrary label that uniquely identifies each connected component.

    Each iteration contracts every node into the lowest-hash node within two hops (Łącki, Mirrokni and
    Włodarczyk, 2018). One iteration collapses a star or clique of any size and shrinks a path to a third of its
    length. Only partial aggregates and skew-safe joins are used, so no component is ever collected in one task.
    """
    graph = materialize_with_metrics(_normalize_edges(edges))
    contractions = []
    while graph.rows:
        adjacency = graph.frame.selectExpr(
            "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
        )
        node_priority, neighbour_priority = (
            f"struct(xxhash64({endpoint}, {len(contractions)}) AS turn, {endpoint} AS id)"
            for endpoint in ("node", "other")
        )
        one_hop_min = adjacency.groupBy("node").agg(
            F.expr(f"min(least({node_priority}, {neighbour_priority})) AS lowest")
        )
        candidates = skew_join(adjacency, one_hop_min, "node").groupBy(
            F.col("other").alias("node")
        )
        contraction = materialize_with_metrics(
            candidates.agg(F.expr("min(lowest).id AS merged"))
        )
        contractions.append(contraction.frame)
        src_relabelled = skew_join(
            graph.frame.toDF("node", "b"), contraction, "node"
        ).selectExpr("merged AS a", "b AS node")
        dst_weights = graph.frame.selectExpr("b AS node", "1 AS records")
        graph = materialize_with_metrics(
            _normalize_edges(
                skew_join(
                    src_relabelled, contraction, "node", sizes=dst_weights
                ).select("a", "merged")
            )
        )

    labels = (contractions.pop() if contractions else graph.frame).toDF(
        "node", "component"
    )
    for contraction in reversed(contractions):
        labelled = skew_join(
            contraction, labels.toDF("merged", "component"), "merged", "left"
        )
        labels = labelled.selectExpr("node", "coalesce(component, merged) AS component")
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
