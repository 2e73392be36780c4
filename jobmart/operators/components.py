"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from jobmart.operators.joins import join_lookup, join_lookups
from jobmart.sources.scratch import discard, materialize, materialize_and_count


def connected_components(memberships: DataFrame, node: str, group: str) -> DataFrame:
    """Assign the same ``component`` label to nodes that are transitively connected through shared groups.

    Isolated nodes are omitted. Each group is expanded to a star graph rather than a clique. Each iteration relabels
    every node with the lowest-hash node in its neighbourhood, which removes a constant fraction of the nodes, so the
    number of iterations is logarithmic in the length of the longest path.
    """
    members = memberships.select(col(node).alias("node"), group)
    centres = members.groupBy(group).agg(
        _min_by_hash("node", 0).alias("neighbour"), count("*").alias("members")
    )
    star_edges = join_lookup(
        members, centres.filter(col("members") > 1), [group], spread_by="node"
    )
    edges, num_edges = materialize_and_count(_deduplicate_edges(star_edges))

    mappings = []
    while num_edges:
        endpoints = explode(array("node", "neighbour"))
        candidates = edges.withColumn("end", endpoints).select(
            col("end").alias("node"), endpoints.alias("candidate")
        )
        mapping = materialize(
            candidates.groupBy("node").agg(
                _min_by_hash("candidate", len(mappings)).alias("component")
            )
        )
        mappings.append(mapping)
        previous_edges, (edges, num_edges) = edges, materialize_and_count(
            _contract_edges(edges, mapping)
        )
        discard(previous_edges)

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = _compose_mappings(mapping, labels)
    return labels.select(col("node").alias(node), "component")


def _min_by_hash(column: str, seed: int) -> Column:
    return min_by(column, xxhash64(lit(seed), column))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = [
        least("node", "neighbour").alias("node"),
        greatest("node", "neighbour").alias("neighbour"),
    ]
    return edges.filter(col("node") != col("neighbour")).select(*endpoints).distinct()


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    lookups = [
        (mapping.toDF(endpoint, f"new_{endpoint}"), [endpoint])
        for endpoint in ("node", "neighbour")
    ]
    relabelled = join_lookups(
        edges.withColumn("edge", xxhash64("node", "neighbour")),
        lookups,
        spread_by="edge",
    )
    return _deduplicate_edges(
        relabelled.select("new_node", "new_neighbour").toDF("node", "neighbour")
    )


def _compose_mappings(mapping: DataFrame, next_mapping: DataFrame) -> DataFrame:
    joined = join_lookup(
        mapping,
        next_mapping.toDF("component", "final"),
        ["component"],
        spread_by="node",
        how="left",
    )
    return materialize(
        joined.select("node", coalesce("final", "component").alias("component"))
    )
