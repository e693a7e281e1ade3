"""Product quantization (Jégou, Douze and Schmid, 2011) on top of a two-level residual quantizer.

A code has one byte for the coarse centroid, one for the fine centroid of the coarse residual, and one
for each subvector of the remaining residual. Two tables of 256 centroids give 65,536 cells, and
assigning a vector to its cell takes 512 dot products regardless of the number of vectors.
"""

from typing import NamedTuple

import numpy as np

from econlake.functions.clustering import fit_kmeans, nearest_centre

PQ_CODE_BYTES = 96
NUM_LEVELS = 2
CODEBOOK_SIZE = 256
SAMPLES_PER_CENTROID = 32

# Products and sums are exact on this fixed-point grid, so a vector's code does not depend on its batch.
_GRID_SCALE = 2.0**20


class Codebook(NamedTuple):
    """Up to 256 `coarse` and `fine` centroids each, plus 256 rows of `words` holding one codeword per subvector."""

    coarse: np.ndarray
    fine: np.ndarray
    words: np.ndarray

    @classmethod
    def fit(cls, unit_vectors: np.ndarray) -> "Codebook":
        """Train each level on a sample, then each subvector's codewords, using the residuals of the earlier levels."""
        residuals, levels = unit_vectors.astype(np.float32), []
        for _ in range(NUM_LEVELS):
            levels.append(
                _round_to_grid(
                    fit_kmeans(
                        residuals,
                        np.clip(
                            len(residuals) // SAMPLES_PER_CENTROID, 1, CODEBOOK_SIZE
                        ),
                    )
                )
            )
            residuals = residuals - levels[-1][nearest_centre(residuals, levels[-1])]
        words = [
            np.resize(
                fit_kmeans(block.copy(), CODEBOOK_SIZE), (CODEBOOK_SIZE, block.shape[1])
            )
            for block in _split_subvectors(residuals)
        ]
        return cls(*levels, _round_to_grid(np.hstack(words)))

    @classmethod
    def from_bytes(cls, coarse: bytes, fine: bytes, words: bytes) -> "Codebook":
        """Deserialize a codebook from its three float32 matrices."""
        matrices = [
            np.frombuffer(matrix, np.float32) for matrix in (coarse, fine, words)
        ]
        return cls(
            *(
                matrix.reshape(-1, len(matrices[-1]) // CODEBOOK_SIZE)
                for matrix in matrices
            )
        )

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as a row of uint8 codes."""
        residuals = _round_to_grid(unit_vectors)
        codes = []
        for centres in (self.coarse, self.fine):
            codes.append(nearest_centre(residuals, centres.astype(np.float64)))
            residuals = residuals - centres[codes[-1]]
        codes += map(
            nearest_centre,
            _split_subvectors(residuals),
            _split_subvectors(self.words.astype(np.float64)),
        )
        return np.stack(codes, axis=1).astype(np.uint8)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Reconstruct an approximate vector from each code. Never returns a zero vector."""
        words = [
            block[indices]
            for block, indices in zip(
                _split_subvectors(self.words), codes.T[NUM_LEVELS:]
            )
        ]
        reconstructed = (
            self.coarse[codes[:, 0]] + self.fine[codes[:, 1]] + np.hstack(words)
        )
        reconstructed[~reconstructed.any(axis=1), 0] = 1
        return reconstructed

    def cell_order(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the coarse centroid indices for each vector, sorted by ascending distance."""
        distances = (
            np.square(self.coarse).sum(axis=1, dtype=np.float64)
            - 2 * _round_to_grid(unit_vectors) @ self.coarse.T
        )
        return np.argsort(distances, axis=1, kind="stable")

    def probes_for_recall(
        self, unit_vectors: np.ndarray, k: int, target_recall: float, num_queries: int
    ) -> int:
        """Estimate how many coarse cells must be probed to reach `target_recall` on the `k` nearest neighbours.

        The first `num_queries` rows of the sample are used as queries. Neighbours are closer in the
        full table than in a sample, so the estimate is conservative.
        """
        queries = unit_vectors[:num_queries]
        neighbours = np.argsort(-queries @ unit_vectors.T, axis=1)[:, : k + 1]
        cells = nearest_centre(unit_vectors, self.coarse)[neighbours]
        cell_ranks = np.take_along_axis(
            self.cell_order(queries).argsort(axis=1), cells, axis=1
        )
        return int(np.quantile(cell_ranks, target_recall, method="higher")) + 1


def _split_subvectors(matrix: np.ndarray) -> list[np.ndarray]:
    return np.array_split(
        matrix, min(PQ_CODE_BYTES - NUM_LEVELS, matrix.shape[1]), axis=1
    )


def _round_to_grid(matrix: np.ndarray) -> np.ndarray:
    return np.rint(matrix * _GRID_SCALE) / _GRID_SCALE
