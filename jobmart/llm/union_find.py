"""Connected components using union-find."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from jobmart.llm.tasks import map_groups
from jobmart.operators.components import connected_components
from jobmart.operators.joins import join_lookup
from jobmart.sources.scratch import materialize, materialize_and_count

EDGES_PER_FOREST = 1_000_000


def find_component_roots(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each id to the minimum id in its component. ``left`` and ``right`` are edge endpoints indexing ``ids``.

    Uses vectorised union-find: each round attaches roots to smaller roots in bulk, then compresses all paths.
    """
    unique_ids, node_indices = np.unique(ids, return_inverse=True)
    parent = np.arange(len(unique_ids))
    left = node_indices[left]
    right = node_indices[right]
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    return unique_ids[parent[node_indices]]


def find_connected_components(
    links: DataFrame, links_per_forest: int = EDGES_PER_FOREST
) -> DataFrame:
    """Label each node in the edge list (``id``, ``other``) with its minimum reachable id, as ``component``.

    Edges are hashed evenly into buckets of bounded size, regardless of node degree, and union-find reduces each bucket
    to a forest. Trees that share an id across forests are then merged by graph contraction in Spark.
    """
    edges, num_edges = materialize_and_count(
        links.select("id", "other").filter(col("id") != col("other"))
    )
    num_forests = max(math.ceil(num_edges / links_per_forest), 1)
    bucketed_edges = edges.withColumn(
        "forest", pmod(xxhash64("id", "other"), lit(num_forests))
    )
    trees = materialize(
        map_groups(
            bucketed_edges, ["forest"], _build_forest, "id bigint, component bigint"
        )
    )
    return (
        trees
        if num_forests == 1
        else materialize(_merge_forests(trees.toDF("id", "root")))
    )


def _build_forest(links: pa.Table) -> pa.Table:
    ids, endpoints = np.unique(
        np.concatenate([links["id"].to_numpy(), links["other"].to_numpy()]),
        return_inverse=True,
    )
    return pa.table(
        {"id": ids, "component": find_component_roots(ids, *np.split(endpoints, 2))}
    )


def _merge_forests(trees: DataFrame) -> DataFrame:
    roots = materialize(connected_components(trees, node="root", group="id"))
    min_roots = roots.groupBy("component").agg(F.min("root").alias("smallest"))
    root_mapping = materialize(
        join_lookup(roots, min_roots, ["component"], spread_by="root").select(
            "root", "smallest"
        )
    )
    joined = join_lookup(trees, root_mapping, ["root"], spread_by="id", how="left")
    return joined.select(
        "id", coalesce("smallest", "root").alias("component")
    ).distinct()
