import math

import numpy as np

from jobmart.llm import queries
from jobmart.llm.cross_polytope import CrossPolytopeHasher, hadamard_transform
from jobmart.llm.embedding_dedup import EmbeddingDedupConfig, find_embedding_duplicates
from tests.llm.corpus import reference_connected_components, read_table_rows
from tests.support import make_df, settings, collect_tuples

COLUMNS = {
    "vec_id": "bigint",
    "embedding": "array<float>",
    "label": "int",
    "id": "string",
    "n_links": "string",
}


def table(spark, rows):
    return make_df(spark, COLUMNS, [dict(zip(COLUMNS, row)) for row in rows])


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def brute_force_dedup(rows):
    valid_rows = [row for row in rows if row[1] is not None and row[2] is not None]
    ids, vectors, labels = map(np.array, zip(*valid_rows))
    unit_vectors = l2_normalize(vectors.astype(np.float32).astype(np.float64))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    degrees = dict(zip(ids.tolist(), adjacency.sum(axis=1).tolist()))
    components = reference_connected_components(
        [row[0] for row in rows], ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (
            vec_id,
            degrees.get(vec_id, 0),
            components[vec_id],
            components[vec_id] == vec_id,
        )
        for vec_id in sorted(components)
    ]


def test_query_matches_brute_force(spark, data_dir):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_table_rows(data_dir, "embeddings")
    ]
    assert collect_tuples(
        queries.embedding_duplicates(spark, data_dir)
    ) == brute_force_dedup(rows)


def test_clusters_duplicates_and_chains_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centroid, chain_start, *isolated = l2_normalize(rng.standard_normal((200, 64)))
    cluster = [
        centroid + noise * l2_normalize(rng.standard_normal(64))
        for noise in [0.1] * 150 + [0.22] * 25 + [0.5] * 15
    ]
    chain = [
        math.cos(step / 4) * chain_start + math.sin(step / 4) * isolated[0]
        for step in range(12)
    ]
    vectors = [
        *cluster,
        *cluster[:5] * 3,
        *cluster[160:163],
        *chain,
        *isolated,
        *[3 * vector for vector in isolated[:20]],
    ]
    permutation = rng.permutation(len(vectors))
    rows = [
        (vec_id, vectors[index].tolist(), int(index % 7 == 0))
        for vec_id, index in enumerate(permutation)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_tuples(
            find_embedding_duplicates(
                table(spark, rows), EmbeddingDedupConfig(miss_rate=1e-7, block_rows=20)
            )
        )
    assert actual == brute_force_dedup(rows)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        *[(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)],
        *[
            (20, [1.0, 0.0], None),
            (21, [1.0, 0.0], None),
            (22, [1.0, 0.0], 2),
            (23, [1.0, 0.0, 0.0], 1),
        ],
        *[
            (30, [1.0, 0.0], 1),
            (31, [2.0, 0.1], 1),
            (31, [2.0, 0.1], 1),
            (None, [1.0, 0.0], 1),
            (32, [-1.0, 0.0], 1),
        ],
    ]
    expected_isolated = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(12), 20, 21, 22, 23)
    ]
    expected_comparable = [
        (30, 1, 30, True),
        (31, 1, 30, False),
        (31, 1, 30, False),
        (32, 0, 32, True),
    ]
    assert (
        collect_tuples(find_embedding_duplicates(table(spark, rows)))
        == expected_isolated + expected_comparable
    )


def test_duplicate_id_uses_max_valid_vector(spark):
    unit_y, unit_x = [0.0, 1.0], [1.0, 0.0]
    rows = [
        (1, unit_y, 1),
        (1, unit_x, 1),
        (1, None, 1),
        (2, unit_y, 1),
        (3, unit_x, 1),
        (4, [1.0, -0.0], 1),
    ]
    expected = [
        *[(1, 2, 1, True)] * 3,
        (2, 0, 2, True),
        (3, 2, 1, False),
        (4, 2, 1, False),
    ]
    assert collect_tuples(find_embedding_duplicates(table(spark, rows))) == expected


def test_empty_input(spark):
    assert collect_tuples(find_embedding_duplicates(table(spark, []))) == []


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert np.allclose(hadamard_transform(np.eye(16)), np.array(signs) / 4)


def test_pairs_at_threshold_collide_and_unrelated_pairs_do_not():
    base, unrelated = l2_normalize(
        np.random.default_rng(2).standard_normal((2, 3000, 100))
    )
    similar = 0.93 * base + math.sqrt(1 - 0.93**2) * l2_normalize(
        unrelated - base * (base * unrelated).sum(axis=1, keepdims=True)
    )
    hasher = CrossPolytopeHasher(
        100, rows=10_000, cosine=0.93, miss_rate=1e-3, probes=4
    )

    def compute_collision_rate(left, right):
        left_keys, right_keys = (
            hasher.keys(vectors).reshape(len(vectors), -1, 4)
            for vectors in (left, right)
        )
        return (
            ((left_keys == right_keys[:, :, :1]) | (right_keys == left_keys[:, :, :1]))
            .any(axis=(1, 2))
            .mean()
        )

    assert (
        compute_collision_rate(base, similar) > 0.995
        and compute_collision_rate(base, unrelated) < 0.002
    )
