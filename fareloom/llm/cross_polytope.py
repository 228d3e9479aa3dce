"""Multiprobe cross-polytope locality-sensitive hashing (Andoni et al., 2015).

Each vector is pseudo-randomly rotated, using three rounds of sign flips and fast Hadamard
transforms, then hashed to the nearest signed axis. A bucket id concatenates several such hashes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Low dimensions allow few distinct rotations, so short vectors are padded to this width.
_MIN_WIDTH = 16
# Approximate number of array elements held in memory while ranking probes.
_MAX_BUFFER_ELEMENTS = 500_000


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Hash functions for a set of cross-polytope LSH tables.

    `signs` holds the sign flips per table, hash and round; `axes` is the number of axes per hash.
    """

    signs: np.ndarray
    axes: tuple[int, ...]

    @classmethod
    def draw(
        cls, dimensions: int, tables: int, buckets: float, seed: int
    ) -> CrossPolytopeHash:
        """Sample hash functions with at least `buckets` buckets and one full polytope per table."""
        width = 1 << (max(dimensions, _MIN_WIDTH) - 1).bit_length()
        axes = [width]
        while (
            remaining_factor := buckets / math.prod(2 * num_axes for num_axes in axes)
        ) > 1:
            axes.append(min(width, 2 ** math.ceil(math.log2(remaining_factor) - 1)))
        signs = np.random.default_rng(seed).choice(
            [-1, 1], (tables, len(axes), 3, width, 1)
        )
        return cls(signs.astype(np.float32), tuple(axes))

    @property
    def table_buckets(self) -> int:
        return math.prod(2 * num_axes for num_axes in self.axes)

    def probes(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the `num_probes` buckets per table most likely to hold each vector's neighbours.

        Vectors must be non-zero. A vector's own bucket comes first. Bucket ids are unique across
        all tables.
        """
        unit_vectors = np.zeros((self.axes[0], len(vectors)), np.float32)
        unit_vectors[: vectors.shape[1]] = vectors.T / np.linalg.norm(vectors, axis=1)
        num_vertices = 2 * self.axes[0]
        step = max(
            1,
            _MAX_BUFFER_ELEMENTS
            // max(num_vertices, num_probes * min(num_probes, num_vertices)),
        )
        buckets = np.empty((len(vectors), len(self.signs), num_probes), np.int64)
        for start in range(0, len(vectors), step):
            for table_idx, signs in enumerate(self.signs):
                ranked = self._rank_buckets(
                    unit_vectors[:, start : start + step], signs, num_probes
                )
                buckets[start : start + step, table_idx] = (
                    ranked + table_idx * self.table_buckets
                )
        return buckets

    def _rank_buckets(
        self, unit_vectors: np.ndarray, signs: np.ndarray, k: int
    ) -> np.ndarray:
        """Return each vector's k highest-scoring buckets in one table.

        A bucket's score is a sum over its hashes, so only the top k prefixes need to be extended.
        """
        num_rows = unit_vectors.shape[1]
        scores = np.zeros((num_rows, 1), np.float32)
        buckets = np.zeros((num_rows, 1), np.int64)
        for sign_flips, num_axes in zip(signs, self.axes, strict=True):
            # Weight by axis count: with more axes, the nearest one lies closer to a neighbour.
            rotated = rotate(unit_vectors, sign_flips)[:num_axes].T * math.sqrt(
                math.log(2 * num_axes)
            )
            vertex_scores, vertices = _top_k_per_row(np.hstack([rotated, -rotated]), k)
            scores = (scores[:, :, None] + vertex_scores[:, None, :]).reshape(
                num_rows, -1
            )
            buckets = (
                buckets[:, :, None] * 2 * num_axes + vertices[:, None, :]
            ).reshape(num_rows, -1)
            scores, top_idx = _top_k_per_row(scores, k)
            buckets = np.take_along_axis(buckets, top_idx, axis=1)
        return buckets


def rotate(vectors: np.ndarray, sign_flips: np.ndarray) -> np.ndarray:
    """Rotate column vectors by applying a sign flip and a Hadamard transform in each round.

    The vector dimension must be a power of two.
    """
    width = len(vectors)
    for signs in sign_flips:
        vectors = np.ascontiguousarray(vectors * (signs / math.sqrt(width)))
        for level in range(width.bit_length() - 1):
            halves = vectors.reshape(1 << level, 2, -1)
            halves[:, 0], halves[:, 1] = (
                halves[:, 0] + halves[:, 1],
                halves[:, 0] - halves[:, 1],
            )
    return vectors


def _top_k_per_row(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's k largest values in descending order, and their column indices."""
    if k == 1:
        indices = values.argmax(axis=1, keepdims=True)
    else:
        indices = np.argsort(-values, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(values, indices, axis=1), indices
