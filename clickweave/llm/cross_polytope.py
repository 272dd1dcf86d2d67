"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

A vector is randomly rotated and hashed to the nearest signed axis. Each table's bucket key combines several such
hashes. Besides its primary bucket, a vector probes the buckets obtained by replacing one hash with a runner-up axis,
smallest margin first.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from clickweave.llm.arrays import mix64

# Three rounds of random sign flips and Hadamard transforms approximate a random rotation.
_TRANSFORMS_PER_ROTATION = 3
_RUNNERS_UP = 3
_TRIAL_PAIRS = 4000


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    result = columns / math.sqrt(len(columns))
    stride = 1
    result = np.ascontiguousarray(result)
    while stride < len(result):
        pairs = result.reshape(len(result) // (2 * stride), 2, -1)
        difference = pairs[:, 0] - pairs[:, 1]
        pairs[:, 0] += pairs[:, 1]
        pairs[:, 1] = difference
        stride *= 2
    return result


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, avoiding overflow and underflow. Rows must be nonzero."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH for ``width``-dimensional vectors, using ``rotations`` hashes and ``probes`` probes in each of ``tables``."""

    width: int
    rotations: int
    tables: int
    probes: int
    seed: int = 0

    @classmethod
    def tuned(
        cls,
        dimensions: int,
        num_vectors: int,
        cosine: float,
        recall: float,
        probes: int,
    ) -> "CrossPolytopeHash":
        """Build a hash where unrelated vectors rarely collide and pairs at ``cosine`` do with probability ``recall``.

        Each table gets enough rotations to have many more buckets than probes. The per-table collision probability is
        then estimated from random pairs at exactly that cosine similarity, which determines the number of tables.
        """
        width = max(16, 1 << (dimensions - 1).bit_length())
        rotations = max(
            2, math.ceil(math.log(8 * probes * max(num_vectors, 1), 2 * width))
        )
        lsh = cls(width, rotations, 1, min(probes, 1 + rotations * _RUNNERS_UP))
        first, orthogonal = np.random.default_rng(0).normal(
            size=(2, _TRIAL_PAIRS, width)
        )
        first = normalize_rows(first)
        orthogonal = normalize_rows(
            orthogonal - first * (orthogonal * first).sum(axis=1, keepdims=True)
        )
        second = cosine * first + math.sqrt(1 - cosine**2) * orthogonal
        hit_rate = probes_collide(
            lsh.buckets(first)[:, 0], lsh.buckets(second)[:, 0]
        ).sum() / (_TRIAL_PAIRS + 1)
        return replace(
            lsh,
            tables=math.ceil(
                math.log1p(-recall) / math.log1p(-max(hit_rate, 1 / _TRIAL_PAIRS))
            ),
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return 64-bit bucket keys with shape (rows, tables, probes). Probe 0 is the primary bucket."""
        num_hashes = self.tables * self.rotations
        signs = np.random.default_rng(self.seed).choice(
            [-1, 1], (_TRANSFORMS_PER_ROTATION, self.width, num_hashes, 1)
        )
        rotated = vectors.T[:, None, :].astype(np.float32)
        for flips in signs.astype(np.float32):
            rotated = hadamard_transform(rotated * flips)
        rotated = np.ascontiguousarray(rotated.T)

        magnitudes = np.abs(rotated)
        top_magnitudes = []
        vertices = []
        for _ in range(1 + _RUNNERS_UP):
            axis = magnitudes.argmax(axis=2)[..., None]
            component = np.take_along_axis(rotated, axis, 2)
            top_magnitudes.append(np.abs(component))
            vertices.append(
                mix64(
                    (2 * axis + (component < 0) + 1) * num_hashes
                    + np.arange(num_hashes)[:, None]
                )
            )
            np.put_along_axis(magnitudes, axis, -1, 2)

        table_shape = (len(vectors), self.tables, -1)
        primary = vertices[0].reshape(table_shape).sum(axis=2, keepdims=True)
        key_deltas = (np.concatenate(vertices[1:], 2) - vertices[0]).reshape(
            table_shape
        )
        margins = (top_magnitudes[0] - np.concatenate(top_magnitudes[1:], 2)).reshape(
            table_shape
        )
        probe_order = np.argsort(margins, axis=2, kind="stable")[..., : self.probes - 1]
        return np.concatenate(
            [primary, primary + np.take_along_axis(key_deltas, probe_order, 2)], 2
        ).view(np.int64)


def probes_collide(probes: np.ndarray, other_probes: np.ndarray) -> np.ndarray:
    """Check, row by row within one table, whether either vector probes the other's primary bucket."""
    return ((probes == other_probes[:, :1]) | (other_probes == probes[:, :1])).any(
        axis=1
    )
