"""Near-duplicate detection using SuperMinHash, LSH banding, verification on full shingle sets and union-find.

1. Compute band keys in one pass over the texts. Link documents with identical shingle sets and keep one representative.
2. Merge band buckets into neighbourhoods and verify each block. Most neighbourhoods need no further work.
3. In multi-block neighbourhoods, compare only documents that are not yet connected. Prune those with too many unique
   shingles to reach the threshold, which handles shared boilerplate, and compare the rest tile by tile.

Bucket sizes are not capped, and each tile returns a spanning forest instead of all matching pairs.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    sequence,
    when,
)

from jobmart.llm.neighbourhoods import (
    TILE_KEY_COLUMNS,
    assign_block,
    assign_neighbourhoods,
    build_cross_group_tiles,
)
from jobmart.llm.superminhash import (
    compute_band_keys,
    choose_band_width,
    compute_signatures,
)
from jobmart.llm.tasks import to_list_array, map_groups, map_texts
from jobmart.llm.union_find import find_connected_components, find_component_roots
from jobmart.llm.words import null_to_empty, shingle_set
from jobmart.operators.joins import join_lookup
from jobmart.operators.key_filter import KeyBloomFilter, bloom_anti_join
from jobmart.sources.scratch import materialize, materialize_and_count

_SKETCH_SCHEMA = {
    "n_shingles": pa.int64(),
    "digest": pa.binary(),
    "buckets": pa.list_(pa.int64()),
}
# Fixed overhead added to each document's shingle count, so blocks are bounded in document count as well as text size.
_LOAD_PER_DOCUMENT = 2048
_CELLS_AT_ONCE = 1 << 22


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity and sizing settings for near-duplicate detection."""

    words: int = 5  # words per shingle
    percent: int = 80  # minimum Jaccard similarity of the shingle sets
    miss_rate: float = (
        1e-5  # false negative rate of banding for a pair at the threshold; much lower above it
    )
    block_load: int = 1 << 20  # approximate shingles per block; does not affect results


def find_near_duplicates(
    docs: DataFrame,
    likeness: NearDedupConfig = NearDedupConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's integer key, ``n_shingles``, ``component_id`` (smallest key in its component) and ``kept``.

    A text shorter than one shingle counts as a single shingle. Null, empty and blank texts have no shingles and never
    match. Texts are not truncated, and shingles are compared by 64-bit hash. Rows with a null key are dropped. Rows
    with a duplicate key are all returned and share one component. Other columns are ignored, and empty input produces
    empty output.
    """
    texts = docs.select(
        col(key_col).cast("bigint").alias("id"), null_to_empty(text_col).alias("text")
    ).dropna(subset="id")
    sketches = materialize(
        map_texts(
            texts,
            "text",
            ["id"],
            _SKETCH_SCHEMA,
            lambda: partial(_compute_sketches, likeness),
        )
    )
    non_empty_sketches = sketches.filter(col("n_shingles") > 0)
    distinct_sketches = materialize(
        non_empty_sketches.groupBy("digest", "n_shingles").agg(
            F.min("id").alias("id"),
            count("*").alias("copies"),
            first("buckets").alias("buckets"),
        )
    )
    representatives = distinct_sketches.filter(col("copies") > 1).select(
        "digest", col("id").alias("other")
    )
    exact_edges = join_lookup(
        non_empty_sketches.select("id", "digest"),
        representatives,
        ["digest"],
        spread_by="id",
    ).select("id", "other")

    with_component = sketches.join(
        find_connected_components(
            exact_edges.union(
                _find_similarity_edges(distinct_sketches, texts, likeness)
            )
        ),
        "id",
        "left",
    )
    component = coalesce("component", "id")
    is_representative = (component == col("id")).alias("kept")
    return with_component.select(
        col("id").alias(key_col),
        "n_shingles",
        component.alias("component_id"),
        is_representative,
    )


def drop_near_duplicates(
    docs: DataFrame,
    likeness: NearDedupConfig = NearDedupConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows with the smallest key in each component, and rows with a null key. All columns are preserved."""
    duplicates = find_near_duplicates(docs, likeness, key_col, text_col).filter(
        ~col("kept")
    )
    return bloom_anti_join(
        docs,
        materialize(
            duplicates.select(col(key_col).cast(docs.schema[key_col].dataType))
        ),
    )


def _find_similarity_edges(
    sketches: DataFrame, texts: DataFrame, likeness: NearDedupConfig
) -> DataFrame:
    """Return edges that form the same connected components as the full set of similar candidate pairs."""
    bucket_entries = sketches.select(
        "id", "n_shingles", explode("buckets").alias("bucket"), lit(True).alias("home")
    )
    members = assign_neighbourhoods(bucket_entries).withColumn(
        "load", col("n_shingles") + _LOAD_PER_DOCUMENT
    )
    block_counts = members.groupBy("pivot").agg(
        ceil(F.sum("load") / likeness.block_load).alias("blocks")
    )
    multi_block_pivots, num_multi_block = materialize_and_count(
        block_counts.filter(col("blocks") > 1)
    )

    # Replicate the pivot to every block so that a large group of duplicates is connected across blocks.
    num_blocks = coalesce("blocks", lit(1))
    block_ids = when(
        col("id") == col("pivot"), sequence(lit(0), num_blocks - 1)
    ).otherwise(array(assign_block(num_blocks)))
    block_members = join_lookup(
        members, multi_block_pivots, ["pivot"], spread_by="id", how="left"
    ).withColumn("low_block", explode(block_ids))
    intra_block_edges = _verify_candidate_pairs(
        block_members.withColumn("high_block", col("low_block")),
        _prefilter_texts(members, texts),
        likeness,
    )
    if not num_multi_block:
        return intra_block_edges

    multi_block_members = join_lookup(
        members, multi_block_pivots, ["pivot"], spread_by="id"
    ).join(find_connected_components(intra_block_edges), "id", "left")
    grouped_members = materialize(
        multi_block_members.select(
            *members.columns, coalesce("component", "id").alias("group")
        )
    )
    return intra_block_edges.union(
        _find_cross_group_edges(grouped_members, texts, likeness)
    )


def _find_cross_group_edges(
    members: DataFrame, texts: DataFrame, likeness: NearDedupConfig
) -> DataFrame:
    multi_group_pivots = (
        members.groupBy("pivot")
        .agg((F.min("group") < F.max("group")).alias("mixed"))
        .filter("mixed")
    )
    unresolved_members = materialize(
        join_lookup(
            members, multi_group_pivots.select("pivot"), ["pivot"], spread_by="id"
        )
    )
    unresolved_texts = materialize(
        unresolved_members.select("id", "group")
        .distinct()
        .join(_prefilter_texts(unresolved_members, texts), "id")
    )
    with_shared_count = join_lookup(
        unresolved_members,
        _count_shared_shingles(unresolved_texts, likeness),
        ["group"],
        spread_by="id",
    )
    candidates = with_shared_count.filter(
        100 * col("shared") >= likeness.percent * col("n_shingles")
    )
    tiles = build_cross_group_tiles(
        materialize(candidates.select("pivot", "id", "group", "load")),
        likeness.block_load,
    )
    return _verify_candidate_pairs(
        tiles, unresolved_texts.select("id", "text"), likeness
    )


def _count_shared_shingles(texts: DataFrame, likeness: NearDedupConfig) -> DataFrame:
    """Count the shingles of each ``group`` that occur in another group, an upper bound on any cross-group overlap."""

    def compute_shingles(batch: list[bytes]) -> list[pa.Array]:
        return [
            to_list_array(
                [shingle_set(text, likeness.words).view(np.int64) for text in batch]
            )
        ]

    doc_shingles = map_texts(
        texts,
        "text",
        ["group"],
        {"shingles": pa.list_(pa.int64())},
        lambda: compute_shingles,
    )
    group_shingles = doc_shingles.select(
        "group", explode("shingles").alias("shingle")
    ).distinct()
    groups_per_shingle = group_shingles.groupBy("shingle").agg(
        F.min("group").alias("group"), count("*").alias("groups")
    )
    unshared_deltas = groups_per_shingle.filter(col("groups") == 1).select(
        "group", lit(-1)
    )
    deltas = group_shingles.select("group", lit(1).alias("change")).union(
        unshared_deltas
    )
    return materialize(deltas.groupBy("group").agg(F.sum("change").alias("shared")))


def _prefilter_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    return KeyBloomFilter(members.select("id")).hits(texts, "id")


def _verify_candidate_pairs(
    tiles: DataFrame, texts: DataFrame, likeness: NearDedupConfig
) -> DataFrame:
    tile_texts = (
        tiles.select(*TILE_KEY_COLUMNS, "id")
        .join(texts, "id")
        .withColumn("text", col("text").cast("binary"))
    )
    return materialize(
        map_groups(
            tile_texts,
            TILE_KEY_COLUMNS,
            partial(_find_spanning_edges, likeness),
            "id bigint, other bigint",
        )
    )


def _compute_sketches(likeness: NearDedupConfig, texts: list[bytes]) -> list:
    shingle_sets = [shingle_set(text, likeness.words) for text in texts]
    band_width = choose_band_width(likeness.percent / 100, likeness.miss_rate)
    band_keys = compute_band_keys(compute_signatures(shingle_sets), band_width)
    return [
        list(map(len, shingle_sets)),
        [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
        to_list_array(band_keys),
    ]


def _find_spanning_edges(likeness: NearDedupConfig, tile: pa.Table) -> pa.Table:
    shingle_sets = [
        shingle_set(text, likeness.words) for text in tile["text"].to_pylist()
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    intersections = _compute_intersection_sizes(shingle_sets)
    is_similar = (intersections > 0) & (
        100 * intersections
        >= likeness.percent * (sizes[:, None] + sizes - intersections)
    )
    ids = tile["id"].to_numpy()
    roots = find_component_roots(ids, *np.nonzero(np.triu(is_similar, 1)))
    return pa.table({"id": ids[ids != roots], "other": roots[ids != roots]})


def _compute_intersection_sizes(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes from incidence matrix products. Only off-diagonal entries are valid."""
    set_indices = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    elements = np.concatenate(shingle_sets)
    order = np.argsort(elements, kind="stable")
    counts = np.unique(elements[order], return_counts=True)[1]
    rows = set_indices[order][np.repeat(counts > 1, counts)]
    shared_counts = counts[counts > 1]
    columns = np.repeat(np.arange(len(shared_counts)), shared_counts)

    intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    chunk_size = max(_CELLS_AT_ONCE // len(shingle_sets), 1)
    for start in range(0, len(shared_counts), chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(shingle_sets), min(chunk_size, len(shared_counts) - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
