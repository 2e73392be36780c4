"""Find near-duplicate embeddings with multiprobe cross-polytope LSH, verified by exact cosine similarity.

Identical vectors are deduplicated before the search. In an oversized neighbourhood, vectors within half the threshold
angle of the centroid form a clique, so their links are counted without pairwise comparison. All other candidates are
verified tile by tile, and each tile returns link counts and a spanning forest rather than every matching pair.
"""

import math
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from jobmart.llm.cross_polytope import CrossPolytopeHasher
from jobmart.llm.neighbourhoods import (
    TILE_KEY_COLUMNS,
    assign_neighbourhoods,
    build_cross_group_tiles,
)
from jobmart.llm.row_keys import build_duplicate_key_filter
from jobmart.llm.tasks import Worker, to_list_array, map_column, map_groups
from jobmart.llm.union_find import find_connected_components, find_component_roots
from jobmart.operators.joins import join_lookup
from jobmart.operators.key_filter import KeyBloomFilter
from jobmart.schemas import to_ddl
from jobmart.sources.scratch import materialize, materialize_and_count
from jobmart.sources.tables import empty_table

_ROUNDING_TOLERANCE = 1e-9
_EDGE_SCHEMA = dict.fromkeys(("id", "other", "links"), "bigint")
_EMPTY_EDGES = pa.table(dict.fromkeys(_EDGE_SCHEMA, pa.array([], pa.int64())))


@dataclass(frozen=True)
class EmbeddingDedupConfig:
    """Similarity threshold and search parameters for near-duplicate detection."""

    cosine: float = 0.93  # Minimum cosine similarity, computed in double precision
    miss_rate: float = (
        1e-3  # LSH false negative rate at the threshold; much lower for more similar pairs
    )
    probes: int = 4  # Buckets probed per table and vector, including the home bucket
    block_rows: int = 512  # Approximate number of vectors per block


def find_embedding_duplicates(
    vectors_df: DataFrame,
    config: EmbeddingDedupConfig = EmbeddingDedupConfig(),
    key_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str | None = "label",
) -> DataFrame:
    """Return each row's integer key, ``n_links``, ``component_id`` (the smallest key in its component) and ``kept``.

    ``n_links`` counts the other vectors that are directly linked. Vectors are compared only if they have the same
    dimension and, if ``group_col`` is set, the same non-null value in that column. Null, empty and zero vectors, and
    those with a null or non-finite element, have no links. Rows with a null key are dropped. Rows with a duplicate key
    are all returned but count as one vector: the maximum by ``group_col``, then elements. Other columns are ignored.
    """
    label = col(group_col) if group_col else lit(0)
    keyed_df = vectors_df.select(
        col(key_col).cast("bigint").alias("id"),
        label.alias("label"),
        col(vector_col).alias("vector"),
    )
    keyed_df = keyed_df.dropna(subset="id")
    distinct_df, canonical_ids_df = _deduplicate_vectors(keyed_df)

    edges_df = _find_similarity_edges(distinct_df, config)
    totals_df = (
        edges_df.groupBy("id")
        .agg(F.sum("links").alias("links"))
        .join(find_connected_components(edges_df), "id", "left")
    )
    canonical_id = coalesce("original", "id").alias("original")
    mapped_df = (
        keyed_df.select("id")
        .join(canonical_ids_df, "id", "left")
        .select("id", canonical_id, "copies")
    )
    canonical_totals_df = materialize(totals_df.withColumnRenamed("id", "original"))
    joined_df = join_lookup(
        materialize(mapped_df),
        canonical_totals_df,
        ["original"],
        spread_by="id",
        how="left",
    )
    component = coalesce("component", "original")
    return joined_df.select(
        col("id").alias(key_col),
        (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        component.alias("component_id"),
        (component == col("id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    return forall(vector, lambda value: F.abs(value) < math.inf) & exists(
        vector, lambda value: value != 0
    )


def _deduplicate_vectors(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct valid vectors with their ``copies``, and an ``id`` to ``original`` mapping for duplicates.

    Only rows with a duplicate id or content hash are shuffled for comparison.
    """
    hashed_df = df.withColumn("content", xxhash64("label", "vector"))
    flagged_df = hashed_df.filter(
        col("label").isNotNull() & _is_finite_nonzero(col("vector"))
    )
    for key_col in ("id", "content"):
        flagged_df = build_duplicate_key_filter(hashed_df, key_col).mark(
            flagged_df, f"same_{key_col}", key_col
        )
    valid_df = materialize(
        flagged_df.select(
            *df.columns, (col("same_id") | col("same_content")).alias("suspect")
        )
    )

    candidates_df = materialize(
        valid_df.filter("suspect")
        .groupBy("id")
        .agg(F.max(struct("label", "vector")).alias("item"))
    )
    counts_df = materialize(
        candidates_df.groupBy("item").agg(
            F.min("id").alias("original"), count("*").alias("copies")
        )
    )
    unique_df = valid_df.filter(~col("suspect")).select(
        "id", lit(1).alias("copies"), "label", "vector"
    )
    canonical_ids_df = join_lookup(
        candidates_df, counts_df.filter(col("copies") > 1), ["item"], spread_by="id"
    ).drop("item")
    return (
        unique_df.union(counts_df.select("original", "copies", "item.*")),
        canonical_ids_df,
    )


def _prefilter_vectors(members_df: DataFrame, distinct_df: DataFrame) -> DataFrame:
    return KeyBloomFilter(members_df.select("id")).hits(distinct_df.drop("label"), "id")


def _find_similarity_edges(
    distinct_df: DataFrame, config: EmbeddingDedupConfig
) -> DataFrame:
    """Return edges from ``id`` to an ``other`` id in the same connected component.

    Summing ``links`` per ``id`` gives its number of links to non-identical vectors.
    """
    members_df = assign_neighbourhoods(_assign_lsh_buckets(distinct_df, config))
    pivots_df = members_df.groupBy("id").agg(collect_list("pivot").alias("pivots"))

    cliques_df = _find_cliques(members_df, distinct_df, config)
    group = coalesce("other", "id").alias("group")
    grouped_df = members_df.join(cliques_df, "id", "left").select(
        "pivot", "id", group, lit(1).alias("load")
    )
    tiles_df = build_cross_group_tiles(materialize(grouped_df), config.block_rows)
    tile_vectors_df = tiles_df.join(pivots_df, "id").join(
        _prefilter_vectors(members_df, distinct_df), "id"
    )
    verified_df = map_groups(
        tile_vectors_df,
        TILE_KEY_COLUMNS,
        partial(_verify_candidate_pairs, config.cosine),
        to_ddl(_EDGE_SCHEMA),
    )
    return materialize(verified_df.union(cliques_df))


def _assign_lsh_buckets(
    distinct_df: DataFrame, config: EmbeddingDedupConfig
) -> DataFrame:
    max_rows_per_label = (
        distinct_df.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    )

    def create_worker() -> Worker:
        hasher_args = (
            max_rows_per_label,
            config.cosine,
            config.miss_rate,
            config.probes,
        )
        get_hasher = cache(
            lambda dimensions: CrossPolytopeHasher(dimensions, *hasher_args)
        )

        def compute_bucket_keys(vectors: pa.ListArray) -> list[pa.Array]:
            lengths = vectors.value_lengths().to_numpy()
            keys = {}
            for length in np.unique(lengths).tolist():
                indices = np.flatnonzero(lengths == length)
                keys.update(
                    zip(
                        indices.tolist(),
                        get_hasher(length).keys(
                            _to_normalized_matrix(vectors.take(indices))
                        ),
                    )
                )
            return [to_list_array([keys[idx] for idx in range(len(vectors))])]

        return compute_bucket_keys

    scoped_df = distinct_df.select(
        "id", xxhash64("label", size("vector")).alias("scope"), "vector"
    )
    hashed_df = map_column(
        scoped_df, "vector", {"keys": pa.list_(pa.int64())}, create_worker
    )
    return hashed_df.select(
        "id", "scope", posexplode("keys").alias("place", "key")
    ).select(
        "id",
        xxhash64("scope", "key").alias("bucket"),
        (col("place") % config.probes == 0).alias("home"),
    )


def _find_cliques(
    members_df: DataFrame, distinct_df: DataFrame, config: EmbeddingDedupConfig
) -> DataFrame:
    """Find cliques of vectors near the centroid of each oversized neighbourhood.

    Each member gets the clique's smallest id as ``other`` and its number of ``links`` within the clique.
    """
    sizes_df = members_df.groupBy("pivot").count()
    oversized_df, n_oversized = materialize_and_count(
        sizes_df.filter(col("count") > config.block_rows)
    )
    if not n_oversized:
        return empty_table(members_df.sparkSession, _EDGE_SCHEMA)

    candidates_df = join_lookup(members_df, oversized_df, ["pivot"], spread_by="id")
    candidates_df = materialize(
        _normalize_vectors(
            candidates_df.join(_prefilter_vectors(candidates_df, distinct_df), "id"),
            "vector",
        )
    )
    elements_df = candidates_df.select(
        "pivot", posexplode("vector").alias("axis", "value")
    )
    sums_df = elements_df.groupBy("pivot", "axis").agg(F.sum("value").alias("value"))
    centroid = sort_array(collect_list(struct("axis", "value")))["value"]
    centroids_df = sums_df.groupBy("pivot").agg(centroid.alias("centre"))

    with_centroid_df = join_lookup(
        candidates_df,
        materialize(_normalize_vectors(centroids_df, "centre")),
        ["pivot"],
        spread_by="id",
    )
    near_centroid_df = with_centroid_df.filter(
        _dot_product("vector", "centre")
        >= math.cos(math.acos(config.cosine) / 2) + _ROUNDING_TOLERANCE
    )
    largest_neighbourhood = F.max(struct("count", "pivot"))["pivot"].alias("pivot")
    assigned_df = materialize(
        near_centroid_df.groupBy("id", "copies").agg(largest_neighbourhood)
    )
    cliques_df = assigned_df.groupBy("pivot").agg(
        F.min("id").alias("other"), F.sum("copies").alias("total")
    )
    links = (col("total") - col("copies")).alias("links")
    return materialize(
        join_lookup(assigned_df, cliques_df, ["pivot"], spread_by="id").select(
            "id", "other", links
        )
    )


def _dot_product(left_col: str, right_col: str) -> Column:
    return aggregate(
        zip_with(left_col, right_col, lambda a, b: a.cast("double") * b),
        lit(0.0),
        lambda acc, x: acc + x,
    )


def _normalize_vectors(df: DataFrame, vector_col: str) -> DataFrame:
    with_norm_df = df.withColumn(
        "norm", explode(array(sqrt(_dot_product(vector_col, vector_col))))
    )
    return with_norm_df.withColumn(
        vector_col, transform(vector_col, lambda value: try_divide(value, "norm"))
    ).drop("norm")


def _to_normalized_matrix(vectors: pa.ListArray) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _verify_candidate_pairs(cosine: float, tile: pa.Table) -> pa.Table:
    unit_vectors = _to_normalized_matrix(tile["vector"].combine_chunks())
    is_link = np.triu(unit_vectors @ unit_vectors.T >= cosine, 1)
    if not is_link.any():
        return _EMPTY_EDGES
    ids, groups, blocks, copies = (
        tile[name].to_numpy() for name in ("id", "group", "block", "copies")
    )
    is_link &= (groups[:, None] != groups) & ~_already_compared_mask(tile)
    if tile["low_block"][0] != tile["high_block"][0]:
        is_link &= blocks[:, None] != blocks
    link_counts = (is_link | is_link.T) @ copies
    roots = find_component_roots(ids, *np.nonzero(is_link))
    return pa.table(
        {
            "id": ids[link_counts > 0],
            "other": roots[link_counts > 0],
            "links": link_counts[link_counts > 0],
        }
    )


def _already_compared_mask(tile: pa.Table) -> np.ndarray:
    """Flag pairs that also share a neighbourhood with a smaller pivot, to avoid counting them twice."""
    pivots = tile["pivots"].combine_chunks()
    flat_pivots = pivots.flatten().to_numpy()
    row_indices = np.repeat(np.arange(len(tile)), pivots.value_lengths().to_numpy())
    is_earlier = flat_pivots < tile["pivot"][0].as_py()
    earlier_pivots, col_indices = np.unique(
        flat_pivots[is_earlier], return_inverse=True
    )
    incidence = np.zeros((len(tile), len(earlier_pivots)), np.float32)
    incidence[row_indices[is_earlier], col_indices] = 1
    return incidence @ incidence.T > 0
