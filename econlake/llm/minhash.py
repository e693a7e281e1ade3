"""b-bit MinHash (Li and König, "b-Bit Minwise Hashing", 2010): sketches, band keys and similarity estimates."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from econlake.llm.ngrams import hash_ngrams, hash_words

# Shingles are permuted this many at a time, so that the products stay in the processor's cache.
SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class MinHash:
    """What makes two texts near copies, and the sketch that finds them.

    A text's set is its distinct runs of `shingle_words` words, with A to Z in lower case, as 64-bit
    hashes. Fewer words make one shingle, and no words an empty set. Two sets are linked if their
    intersection is at least `min_percent` of their union.

    The signature keeps the low `bits` of each of `permutations` minima. The bands and the cut-off
    for estimates follow from `miss_rate`: each loses a pair right at the threshold with at most
    that chance, and more similar pairs far less often.
    """

    shingle_words: int = 5
    min_percent: int = 80
    permutations: int = 256
    bits: int = 2
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be at least 1, and min_percent from 1 to 100"
            )
        if self.bits not in (1, 2, 4, 8) or self.permutations * self.bits % 64:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and the signature must fill whole 64-bit words"
            )
        self.banding()

    def banding(self) -> tuple[int, int]:
        """The number of bands and of minima in each: the longest bands, and the fewest, that meet the miss rate."""
        for rows in range(self.permutations, 0, -1):
            for bands in range(1, self.permutations // rows + 1):
                if (1 - (self.min_percent / 100) ** rows) ** bands <= self.miss_rate:
                    return bands, rows
        raise ValueError(
            "there are too few permutations for this threshold and miss rate"
        )

    def least_estimate(self) -> float:
        """The estimate under which a pair at the threshold falls at most at the miss rate, by the binomial tail."""
        differs = (1 - self.min_percent / 100) * (1 - 2.0**-self.bits)
        chances = reduce(np.convolve, [[1 - differs, differs]] * self.permutations)
        is_likely_enough = np.cumsum(chances[::-1])[::-1] > self.miss_rate
        return self._corrected(int(np.flatnonzero(is_likely_enough)[-1]))

    def estimates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Jaccard similarities of packed signatures, from the bit count of their differences."""
        differences = (left ^ right).view(np.uint64)
        for step in range(self.bits.bit_length() - 1):
            differences |= differences >> np.uint64(1 << step)
        lowest_bits = np.uint64((2**64 - 1) // (2**self.bits - 1))
        return self._corrected(np.bitwise_count(differences & lowest_bits).sum(axis=-1))

    def is_linked(self, shared, left_size, right_size):
        """The exact test on set sizes, for columns and arrays alike."""
        return 100 * shared >= self.min_percent * (left_size + right_size - shared)

    def sketch(self, text: Column | str) -> Column:
        """A struct of the text's `n_shingles`, the keys of its `buckets`, one per band, and its packed `signature`."""
        bands, rows = self.banding()

        def sketch_batch(texts: pa.Array) -> pa.Array:
            odd_numbers = np.random.PCG64(self.seed).random_raw(
                (2, self.permutations)
            ) | np.uint64(1)
            permuting, mixing = odd_numbers
            sizes = np.zeros(len(texts), np.int64)
            minima = np.full((len(texts), self.permutations), 2**64 - 1, np.uint64)
            for place, shingles in enumerate(self._sets(texts)):
                sizes[place] = len(shingles)
                for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
                    permuted = (
                        shingles[start : start + SHINGLE_BATCH_SIZE, None] * permuting
                    )
                    np.minimum(minima[place], permuted.min(axis=0), out=minima[place])
            # Multiply-shift hashing: only the upper half of a product is well mixed.
            minima >>= np.uint64(32)
            buckets = (
                (minima * mixing)[:, : bands * rows]
                .reshape(-1, bands, rows)
                .sum(axis=2)
            )
            fields = [
                pa.array(sizes),
                _to_list_array(buckets),
                _to_list_array(self._packed(minima)),
            ]
            return pa.StructArray.from_arrays(
                fields, ["n_shingles", "buckets", "signature"]
            )

        return arrow_udf(
            sketch_batch, "n_shingles long, buckets array<long>, signature array<long>"
        )(text)

    def shingles(self, text: Column | str) -> Column:
        """The text's full set."""

        def shingle_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [shingles.view(np.int64) for shingles in self._sets(texts)],
                pa.list_(pa.int64()),
            )

        return arrow_udf(shingle_batch, "array<long>")(text)

    def is_plausible(self, left: Column | str, right: Column | str) -> Column:
        """Whether two signatures are close enough for their sets to be worth comparing."""
        least = self.least_estimate()

        def screen_batch(lefts: pa.Array, rights: pa.Array) -> pa.Array:
            return pa.array(
                self.estimates(self.as_matrix(lefts), self.as_matrix(rights)) >= least
            )

        return arrow_udf(screen_batch, "boolean")(left, right)

    def as_matrix(self, signatures: pa.Array) -> np.ndarray:
        """Signatures as the rows of a matrix."""
        return (
            signatures.flatten()
            .to_numpy()
            .reshape(-1, self.permutations * self.bits // 64)
        )

    def _sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for words in hash_words(pc.ascii_lower(texts)):
            hashes = np.sort(
                hash_ngrams(words, min(self.shingle_words, len(words)) or 1)
            )
            yield np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))

    def _packed(self, minima: np.ndarray) -> np.ndarray:
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        fields = (minima & np.uint64(2**self.bits - 1)).reshape(
            -1, self.permutations // len(shifts), len(shifts)
        )
        return np.bitwise_or.reduce(fields << shifts, axis=2)

    def _corrected(self, differing):
        """Unequal minima agree in their low bits once in 2^bits times, which hides that share of the differences."""
        return 1 - differing / self.permutations / (1 - 2.0**-self.bits)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(
        matrix.view(np.int64).ravel(), matrix.shape[1]
    ).cast(pa.list_(pa.int64()))
