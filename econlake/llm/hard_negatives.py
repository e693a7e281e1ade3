"""Mine hard negatives for contrastive training using exact integer inner products.

Scores are computed with Kronecker substitution. The j-th components of several candidates are biased and
packed into separate bit fields of one 64-bit integer, so a single multiplication by an anchor's j-th
component covers all of them. Summing over j leaves each candidate's exact score in its own field.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    isnotnull,
    size,
    struct,
)
from pyspark.sql.types import StructType

from econlake.llm.vectors import (
    compute_block_limits,
    top_k_distinct,
    is_finite,
    to_padded_matrix,
)
from econlake.operators.ranking import first_per_group
from econlake.operators.tiles import compare_by_cell, assign_single_cell
from econlake.session import materialize

WORD_BITS = 64
# Number of scores unpacked and ranked per batch, sized to fit in the CPU cache.
MAX_SCORES_PER_BATCH = 2**17

_PAIR_SCHEMA = "anchor_id long, positive_id long, positive_score long"
_TRIPLET_SCHEMA = f"{_PAIR_SCHEMA}, negative_id long, negative_score long"
_EXCLUDED_SCORE = np.iinfo(np.int64).min


@dataclass(frozen=True)
class Miner:
    """Finds the top `positives` for each anchor, then the top in-range `negatives` for each anchor-positive pair.

    Each component x is quantized to floor(`scale` * x). A negative must score between `min_percent` and
    `max_percent` of the positive's score: lower ones give no training signal, and higher ones are likely mislabelled.
    """

    positives: int = 5
    negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    scale: int = 256

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives, self.scale) < 1
            or not 0 <= self.min_percent <= self.max_percent <= 100
        ):
            raise ValueError(
                "counts and scale must be at least 1, and the percentages in order from 0 to 100"
            )

    def mine(self, anchors: DataFrame, rows: DataFrame) -> DataFrame:
        """Mine triplets for `anchors` from `rows`. Both need an integer `vec_id`, a `label` and an `embedding`.

        Returns only `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score` and
        `negative_score`. Positives are other rows with the anchor's label; negatives are rows with a
        different label. Candidates are ranked by descending score, with ties broken by the smaller id.

        Rows with a null id, label or embedding, or a null or non-finite component, are dropped. An id
        identifies one row, and duplicates count once. Short and empty vectors are zero-padded. Anchors
        without positives, positives without negatives and empty inputs produce no rows. Raises an error
        if vector norms are large enough that a score could overflow 64 bits.
        """
        anchors = first_per_group(
            _filter_valid_vectors(anchors), ["vec_id"], ["label", "embedding"]
        )
        rows = _filter_valid_vectors(rows)
        anchors = materialize(anchors, "anchors")
        dimensions = anchors.union(rows).agg(F.max(size("embedding"))).first()[0] or 1
        row_bytes = 8 * dimensions + 64
        block_limits = compute_block_limits(row_bytes + 16 * self.positives, row_bytes)

        inputs_by_label = anchors.withColumn("cells", array("label")), rows.withColumn(
            "cell", col("label")
        )
        pairs = compare_by_cell(
            *inputs_by_label,
            partial(self._pairs, dimensions),
            StructType.fromDDL(_PAIR_SCHEMA),
            *block_limits,
        )
        top_positives = (
            top_k_distinct(
                pairs,
                ["anchor_id"],
                [desc("positive_score"), "positive_id"],
                self.positives,
            )
            .groupBy(col("anchor_id").alias("vec_id"))
            .agg(
                collect_list(struct("positive_id", "positive_score")).alias("positives")
            )
        )
        all_pairs_inputs = assign_single_cell(
            materialize(anchors.join(top_positives, "vec_id"), "anchor-positives"), rows
        )
        find_triplets = partial(self._triplets, dimensions)
        triplets = compare_by_cell(
            *all_pairs_inputs,
            find_triplets,
            StructType.fromDDL(_TRIPLET_SCHEMA),
            *block_limits,
        )
        order_by = [desc("negative_score"), "negative_id"]
        top_triplets = top_k_distinct(
            triplets, ["anchor_id", "positive_id"], order_by, self.negatives
        )
        return top_triplets.select(
            "anchor_id",
            "positive_id",
            "rank",
            "negative_id",
            "positive_score",
            "negative_score",
        )

    def _pairs(
        self, dimensions: int, anchors: pa.Table, rows: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        """Yield each anchor's top positives from a block of same-label rows, excluding the anchor itself."""
        rows, ids = _sort_by_id(rows)
        for batch, scores in self._scored(anchors, rows, dimensions):
            anchor_ids = batch["vec_id"].to_numpy()
            anchor_idx, row_idx, top_scores = _top_k_per_row(
                np.where(anchor_ids[:, None] == ids, _EXCLUDED_SCORE, scores),
                self.positives,
            )
            yield pa.record_batch(
                {
                    "anchor_id": anchor_ids[anchor_idx],
                    "positive_id": ids[row_idx],
                    "positive_score": top_scores,
                }
            )

    def _triplets(
        self, dimensions: int, anchors: pa.Table, rows: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        """Yield the block's top negatives within the allowed score range for each anchor-positive pair."""
        rows, ids = _sort_by_id(rows)
        labels = rows["label"].combine_chunks().dictionary_encode()
        for batch, scores in self._scored(anchors, rows, dimensions):
            anchor_label_codes = (
                pc.index_in(batch["label"], labels.dictionary).fill_null(-1).to_numpy()
            )
            scores[anchor_label_codes[:, None] == labels.indices.to_numpy()] = (
                _EXCLUDED_SCORE
            )
            anchor_idx = pc.list_parent_indices(batch["positives"]).to_numpy()
            positive_ids, positive_scores = (
                field.to_numpy() for field in batch["positives"].flatten().flatten()
            )
            min_scores = -_floor_percent(-positive_scores, self.min_percent)
            max_scores = _floor_percent(positive_scores, self.max_percent)
            scores_by_pair = scores[anchor_idx]
            scores_by_pair[scores_by_pair > max_scores[:, None]] = _EXCLUDED_SCORE
            pair_idx, row_idx, negative_scores = _top_k_per_row(
                scores_by_pair, self.negatives
            )
            columns = {
                "anchor_id": batch["vec_id"].take(anchor_idx[pair_idx]),
                "positive_id": positive_ids[pair_idx],
                "positive_score": positive_scores[pair_idx],
                "negative_id": ids[row_idx],
                "negative_score": negative_scores,
            }
            yield pa.record_batch(columns).filter(
                negative_scores >= min_scores[pair_idx]
            )

    def _scored(
        self, anchors: pa.Table, rows: pa.Table, dimensions: int
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Yield batches of anchors with their scores against all rows. The rows are packed only once."""

        def quantize(table: pa.Table | pa.RecordBatch) -> np.ndarray:
            return np.floor(
                to_padded_matrix(table["embedding"], dimensions) * self.scale
            )

        packed = PackedVectors(quantize(rows), _max_norm(quantize(anchors)))
        for batch in anchors.combine_chunks().to_batches(
            -(-MAX_SCORES_PER_BATCH // rows.num_rows)
        ):
            yield batch, packed.scores(quantize(batch))


class PackedVectors:
    """Integer vectors bit-packed several per word, for inner products with vectors of norm up to `max_anchor_norm`.

    By the Cauchy-Schwarz inequality, no score exceeds the product of the two maximum norms, which
    determines the field width. Unit vectors at a scale of 256 need 18 bits, so three fit in a word.
    """

    def __init__(self, rows: np.ndarray, max_anchor_norm: float):
        score_bound = max(_max_norm(rows), 1) * max(max_anchor_norm, 1) * (1 + 1e-9)
        if score_bound >= 2 ** (WORD_BITS - 1):
            raise OverflowError("scores might not fit 64 bits; choose a smaller scale")
        self._rows = len(rows)
        self._bound = math.ceil(score_bound)
        field_bits = (2 * self._bound).bit_length()
        self.fields = WORD_BITS // field_bits
        self._mask, self._shifts = (
            np.uint64(2**field_bits - 1),
            np.arange(self.fields, dtype=np.uint64) * field_bits,
        )

        components = np.pad(
            rows.astype(np.int64), ((0, -len(rows) % self.fields), (0, 0))
        )
        self._bias = -min(components.min(), 0)
        biased = (
            (components + self._bias)
            .view(np.uint64)
            .reshape(self.fields, -1, rows.shape[1])
        )
        self._words = np.bitwise_or.reduce(biased << self._shifts[:, None, None])

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Return the exact inner product of every anchor with every row.

        Intermediate sums may wrap around and borrow across fields. This cancels out once the bias is
        subtracted and the bound added: each field then holds its score plus the bound, which always fits.
        """
        int_anchors = anchors.astype(np.int64)
        sums = np.einsum("aj,wj->aw", int_anchors.view(np.uint64), self._words)
        bias_correction = (
            self._bound - self._bias * int_anchors.sum(axis=1, keepdims=True)
        ).view(np.uint64)
        sums += bias_correction * np.bitwise_or.reduce(np.uint64(1) << self._shifts)
        unpacked = np.concatenate(
            [(sums >> shift) & self._mask for shift in self._shifts], axis=1
        )
        return unpacked[:, : self._rows].view(np.int64) - self._bound


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    valid_rows = rows.filter(
        isnotnull("vec_id") & isnotnull("label") & is_finite("embedding")
    )
    return valid_rows.select(col("vec_id").cast("long"), "label", "embedding")


def _sort_by_id(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
    ids, first_indices = np.unique(rows["vec_id"].to_numpy(), return_index=True)
    return rows.take(first_indices), ids


def _max_norm(vectors: np.ndarray) -> float:
    return float(np.linalg.norm(vectors, axis=1).max())


def _floor_percent(scores: np.ndarray, percent: int) -> np.ndarray:
    """Return floor(score * percent / 100) for each score without overflowing 64 bits."""
    quotient, remainder = np.divmod(scores, 100)
    return quotient * percent + remainder * percent // 100


def _top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Return the row, column and value of each row's top `k` scores, leftmost first on ties. Mutates `scores`."""
    row_idx, maxima = np.arange(len(scores)), []
    for _ in range(min(k, scores.shape[1])):
        col_idx = scores.argmax(axis=1)
        maxima.append(np.stack([row_idx, col_idx, scores[row_idx, col_idx]]))
        scores[row_idx, col_idx] = _EXCLUDED_SCORE
    top_k = np.hstack(maxima)
    return tuple(top_k[:, top_k[2] != _EXCLUDED_SCORE].copy())
