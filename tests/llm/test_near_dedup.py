import random
import re
from itertools import combinations

import numpy as np
import pytest

from jobmart.llm import queries
from jobmart.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from jobmart.llm.neighbourhoods import build_cross_group_tiles
from jobmart.llm.superminhash import draw_shuffle_step, compute_signatures
from jobmart.llm.union_find import find_connected_components
from tests.llm.corpus import (
    make_documents_df,
    reference_connected_components,
    read_table_rows,
    words,
)
from tests.support import collect_dicts, make_df, settings, collect_tuples


def brute_force_dedup(rows, shingle_size, threshold_percent):
    def extract_shingles(text):
        tokens = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        return {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, 1))
        } - {()}

    def meets_jaccard_threshold(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        )

    shingle_sets = {doc_id: extract_shingles(text) for doc_id, text in rows}
    sizes = {doc_id: len(shingles) for doc_id, shingles in shingle_sets.items()}
    candidate_pairs = (
        (a, b)
        for a, b in combinations(sorted(shingle_sets, key=sizes.get), 2)
        if 100 * sizes[a] >= threshold_percent * sizes[b]
    )
    components = reference_connected_components(
        shingle_sets,
        [
            (a, b)
            for a, b in candidate_pairs
            if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b])
        ],
    )
    return [
        (doc_id, sizes[doc_id], components[doc_id], components[doc_id] == doc_id)
        for doc_id in sorted(shingle_sets)
    ]


def apply_random_edits(tokens, n_edits, seed):
    edited = list(tokens)
    for index, word in zip(
        random.Random(seed).sample(range(len(edited)), n_edits), words(n_edits, seed)
    ):
        edited[index] = word
    return edited


def test_query_matches_brute_force(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    assert collect_tuples(
        queries.near_duplicates(spark, data_dir)
    ) == brute_force_dedup(rows, 3, 85)


def test_skewed_buckets_miss_no_duplicates(spark):
    base = words(120, "base")
    passage = words(100, "passage")
    chain = words(400, "chain")
    cluster = [apply_random_edits(base, 1 + i % 4, i) for i in range(150)]
    near_duplicates = [
        apply_random_edits(tokens, 1, f"twin {i}")
        for i, tokens in enumerate(cluster[::5])
    ]
    boilerplate = [passage + words(25, f"own {i // 2}") + [str(i)] for i in range(120)]
    sliding_windows = [chain[start : start + 100] for start in range(0, 300, 6)]
    rows = list(
        enumerate(
            map(" ".join, cluster + near_duplicates + boilerplate + sliding_windows)
        )
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_tuples(
            find_near_duplicates(
                make_documents_df(spark, rows),
                NearDedupConfig(words=3, percent=85, block_load=20_000),
            )
        )
    assert actual == brute_force_dedup(rows, 3, 85)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    short_doc = words(24, "line")
    long_doc = words(200_000, "long")
    rows = [
        *enumerate([None, "", " \n", "", "Two Words", "two\twords", "É", "é"], 1),
        *enumerate(
            map(
                " ".join,
                [
                    short_doc,
                    short_doc[:20],
                    short_doc[5:],
                    long_doc,
                    apply_random_edits(long_doc, 50, 1),
                ],
            ),
            10,
        ),
        (20, "twice"),
        (20, "twice"),
        (None, "two words"),
    ]
    docs = make_documents_df(spark, rows)
    assert collect_tuples(
        find_near_duplicates(docs), "doc_id", "n_shingles", "component_id"
    ) == [
        *[(doc_id, 0, doc_id) for doc_id in (1, 2, 3, 4)],
        *[(5, 1, 5), (6, 1, 5), (7, 1, 7), (8, 1, 8)],
        *[
            (10, 20, 10),
            (11, 16, 10),
            (12, 15, 12),
            (13, 199_996, 13),
            (14, 199_996, 13),
        ],
        *[(20, 1, 20)] * 2,
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert [doc_id for (doc_id,) in collect_tuples(deduplicated, "doc_id")] == [
        1,
        2,
        3,
        4,
        5,
        7,
        8,
        10,
        12,
        13,
        20,
        20,
        None,
    ]


def test_empty_input(spark):
    assert collect_tuples(find_near_duplicates(make_documents_df(spark, []))) == []


def test_early_stopping_matches_full_permutation_signature():
    def compute_reference_signature(elements, n_slots):
        minima = [2**64 - 1] * n_slots
        for element in elements:
            permutation = list(range(n_slots))
            for rank in range(n_slots):
                swap_index, fraction = (
                    int(values[0])
                    for values in draw_shuffle_step(np.array([element]), rank, n_slots)
                )
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                minima[permutation[rank]] = min(
                    minima[permutation[rank]], (rank << 40) + fraction
                )
        return minima

    hash_sets = [
        np.random.default_rng(size).integers(0, 2**64, size, np.uint64)
        for size in (1, 0, 3, 20, 200)
    ]
    assert compute_signatures(hash_sets, 16).tolist() == [
        compute_reference_signature(hashes, 16) for hashes in hash_sets
    ]


def test_signatures_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(1).integers(0, 2**64, (400, 100), np.uint64)
    jaccard_estimates = (
        compute_signatures(list(unions[:, :90]))
        == compute_signatures(list(unions[:, 10:]))
    ).mean(axis=1)
    assert (
        jaccard_estimates.mean() == pytest.approx(0.8, abs=0.005)
        and jaccard_estimates.var() < 0.7 * 0.8 * 0.2 / 256
    )


def test_merges_components_across_union_find_forests(spark):
    path_nodes = random.Random(1).sample(range(100, 160), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *[(7, leaf) for leaf in range(200, 300)],
        (-1, 500),
        (500, -1),
    ]
    edges_df = make_df(
        spark,
        {"id": "bigint", "other": "bigint"},
        [{"id": a, "other": b} for a, b in edges],
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_tuples(
        find_connected_components(edges_df, links_per_forest=50)
    ) == sorted(expected.items())


def test_tiles_cover_cross_group_pairs_once_and_skip_pairs_within_largest_group(spark):
    members = spark.range(120).selectExpr(
        "0L AS pivot", "id", "IF(id < 100, 0, id DIV 2) AS `group`", "1 AS load"
    )
    assignments = collect_dicts(build_cross_group_tiles(members, block_load=10))
    block_by_id = {row["id"]: row["block"] for row in assignments}
    tiles = [(row["id"], row["low_block"], row["high_block"]) for row in assignments]
    assert len(tiles) == len(set(tiles)) == 100 * 2 + 20 * 12
    for pair in combinations(range(120), 2):
        assert pair[1] < 100 or all(
            (member_id, *sorted(map(block_by_id.get, pair))) in tiles
            for member_id in pair
        )
