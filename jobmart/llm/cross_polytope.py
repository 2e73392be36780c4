"""Cross-polytope LSH with fast Hadamard rotations and multiprobe (Andoni et al., NeurIPS 2015)."""

import math

import numpy as np

from jobmart.llm.words import mix64

_MIN_DIMENSIONS = 64
_ROUNDS_PER_ROTATION = 3
_BUCKETS_PER_ROW = 100
_TRIAL_PAIRS = 2000


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in O(d log d).

    The number of rows, d, must be a power of two.
    """
    dim = len(matrix)
    source = matrix / math.sqrt(dim)
    target = np.empty_like(matrix)
    stride = 1
    while stride < dim:
        source_pairs = source.reshape(dim // stride // 2, 2, -1)
        target_pairs = target.reshape(dim // stride // 2, 2, -1)
        np.add(source_pairs[:, 0], source_pairs[:, 1], out=target_pairs[:, 0])
        np.subtract(source_pairs[:, 0], source_pairs[:, 1], out=target_pairs[:, 1])
        source, target, stride = target, source, stride * 2
    return source


class CrossPolytopeHasher:
    """Compute LSH bucket keys for unit vectors of a fixed dimension. Keys are deterministic across tasks.

    Each hash is the signed axis nearest to the vector after a pseudo-random rotation. Each table combines enough hashes
    to make collisions rare among ``rows`` unrelated vectors. A vector probes its home bucket and the next closest ones.
    The number of tables keeps the false negative rate for pairs with similarity ``cosine`` at or below ``miss_rate``,
    as estimated from random pairs.
    """

    def __init__(
        self, dimensions: int, rows: int, cosine: float, miss_rate: float, probes: int
    ) -> None:
        self.height = max(1 << (dimensions - 1).bit_length(), _MIN_DIMENSIONS)
        self.hashes = math.ceil(
            math.log(_BUCKETS_PER_ROW * max(rows, 1), 2 * self.height)
        )
        self.probes = probes
        self.tables = math.ceil(math.log(miss_rate, self._miss_rate_of_a_table(cosine)))

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return one row of bucket keys per vector, ordered by table, with each home bucket before its probes."""
        padded = np.zeros((self.height, len(unit_vectors)), np.float32)
        padded[: unit_vectors.shape[1]] = unit_vectors.T
        return np.hstack(
            [self._table_keys(padded, table_idx) for table_idx in range(self.tables)]
        ).view(np.int64)

    def _table_keys(self, column_vectors: np.ndarray, table_idx: int) -> np.ndarray:
        rng = np.random.default_rng(table_idx)
        n_vectors = column_vectors.shape[1]
        keys = mix64(np.full((n_vectors, 1), table_idx + 1, np.uint64))
        costs = np.zeros((n_vectors, 1))
        for _ in range(self.hashes):
            rotated = column_vectors
            for signs in rng.choice(
                np.float32([-1, 1]), (_ROUNDS_PER_ROTATION, self.height, 1)
            ):
                rotated = hadamard_transform(rotated * signs)
            vertices, gaps = _find_nearest_vertices(
                np.ascontiguousarray(rotated.T), self.probes
            )
            keys = mix64(keys[:, :, None] + vertices[:, None, :]).reshape(n_vectors, -1)
            costs = (costs[:, :, None] + gaps[:, None, :] ** 2).reshape(n_vectors, -1)
            best_probes = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            keys = np.take_along_axis(keys, best_probes, 1)
            costs = np.take_along_axis(costs, best_probes, 1)
        return keys

    def _miss_rate_of_a_table(self, cosine: float) -> float:
        left, orthogonal = np.random.default_rng(self.height).standard_normal(
            (2, self.height, _TRIAL_PAIRS), np.float32
        )
        left /= np.linalg.norm(left, axis=0)
        orthogonal -= left * (left * orthogonal).sum(axis=0)
        right = cosine * left + math.sqrt(
            1 - cosine**2
        ) * orthogonal / np.linalg.norm(orthogonal, axis=0)
        left_keys = self._table_keys(left, 0)
        right_keys = self._table_keys(right, 0)
        n_collisions = (
            ((left_keys == right_keys[:, :1]) | (right_keys == left_keys[:, :1]))
            .any(axis=1)
            .sum()
        )
        return 1 - (n_collisions + 1) / (_TRIAL_PAIRS + 2)


def _find_nearest_vertices(
    rotated: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's ``k`` nearest signed axes, nearest first, and each one's gap in magnitude to the nearest."""
    row_indices = np.arange(len(rotated))
    magnitudes = np.abs(rotated)
    vertices = np.empty((len(rotated), k), np.uint64)
    top_magnitudes = np.empty((len(rotated), k))
    for rank in range(k):
        axis = magnitudes.argmax(axis=1)
        vertices[:, rank], top_magnitudes[:, rank] = (
            2 * axis + (rotated[row_indices, axis] < 0),
            magnitudes[row_indices, axis],
        )
        magnitudes[row_indices, axis] = -1
    return vertices, top_magnitudes[:, :1] - top_magnitudes
