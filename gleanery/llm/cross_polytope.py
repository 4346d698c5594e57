"""Cross-polytope hashing (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015).

Three rounds of random sign flips and a fast Hadamard transform approximate a random rotation. A rotated vector hashes
to its nearest signed axis. A table's key concatenates several such hashes; the last may use only a subset of the axes.
"""

from dataclasses import dataclass

import numpy as np


def hadamard(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The row count must be a power of two."""
    num_rows, num_cols = matrix.shape
    for level in range(num_rows.bit_length() - 1):
        halves = matrix.reshape(2**level, 2, num_rows * num_cols >> (level + 1))
        matrix = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return matrix.reshape(num_rows, num_cols) * num_rows**-0.5


@dataclass(frozen=True)
class CrossPolytopes:
    """LSH with ``tables`` tables of ``2 ** bits`` buckets, for unit vectors whose ``dimension`` is a power of two."""

    dimension: int
    bits: int
    tables: int

    def buckets(self, unit_vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return the ``probes`` buckets most likely to hold a neighbour, per vector and table, own bucket first.

        Bucket IDs encode the table index. A bucket's cost is the sum of squared gaps between the vector's
        projections onto the best axes and onto that bucket's axes.
        """
        return np.stack(
            [
                self._cheapest(unit_vectors, table_idx, probes)
                for table_idx in range(self.tables)
            ],
            axis=1,
        )

    def _cheapest(
        self, unit_vectors: np.ndarray, table_idx: int, probes: int
    ) -> np.ndarray:
        keys = np.full((len(unit_vectors), 1), table_idx)
        costs = np.zeros((len(unit_vectors), 1), np.float32)
        rng = np.random.default_rng(table_idx)
        bits_per_hash = self.dimension.bit_length()
        for bit_offset in range(0, self.bits, bits_per_hash):
            bits = min(bits_per_hash, self.bits - bit_offset)
            rotated = unit_vectors.T.astype(np.float32, order="C")
            for signs in rng.choice(np.float32([-1, 1]), (3, self.dimension, 1)):
                rotated = hadamard(rotated * signs)
            projections = rotated[: 2 ** (bits - 1)].T
            projections = np.hstack([projections, -projections])
            axes, gaps = _smallest_k(
                projections.max(axis=1, keepdims=True) - projections, probes
            )
            best_idx, costs = _smallest_k(
                (costs[:, :, None] + gaps[:, None] ** 2).reshape(len(unit_vectors), -1),
                probes,
            )
            prefix_idx, axis_idx = np.divmod(best_idx, axes.shape[1])
            keys = np.take_along_axis(
                keys, prefix_idx, axis=1
            ) << bits | np.take_along_axis(axes, axis_idx, axis=1)
        return keys


def _smallest_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the ``k`` smallest entries in each row, in ascending order of value."""
    indices = (
        values.argmin(axis=1)[:, None]
        if k == 1
        else np.argsort(values, axis=1, kind="stable")[:, :k]
    )
    return indices, np.take_along_axis(values, indices, axis=1)
