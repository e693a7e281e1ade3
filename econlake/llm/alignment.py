"""Align the output of two tokenizers on the same texts, for cross-vocabulary distillation.

Each tokenizer produces a sorted list of token end offsets in bytes. A galloping intersection finds
the common offsets, which split a text into groups of tokens covering the same bytes. It also finds
the rank of every other offset, which identifies overlapping tokens. A link is the pair of tokens,
one from each tokenizer, that ends a group.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    posexplode,
    shiftleft,
    shiftright,
    size,
    xxhash64,
)
from pyspark.sql.types import StructType

from econlake.functions.text import null_to_empty
from econlake.llm.frames import pack_rows, unpack_rows
from econlake.llm.galloping import intersect_sorted
from econlake.llm.vocabularies import VocabularyFile, encode_with_vocabularies
from econlake.operators.joins import skew_join

# Approximate batch sizes: bytes per encoding batch, and tokens per batch of concatenated texts to align.
# A text that exceeds the batch size is never split.
BYTES_AT_ONCE = 2**22
TOKENS_AT_ONCE = 2**18

_LIST_COLUMNS = [
    f"{side}_{name}"
    for side in "ab"
    for name in ("ids", "cuts", "overlap_starts", "overlap_ends")
]
_ALIGNMENT_SCHEMA = (
    ", ".join(f"{name} array<int>" for name in _LIST_COLUMNS) + ", links array<long>"
)
_ID_BITS = 32


class AlignmentSide(NamedTuple):
    """One tokenizer's concatenated token `ids` for a batch of texts, with each text's offset in `starts`.

    `cuts` holds the cumulative token count at the end of each group. Each token overlaps the other
    side's tokens in the half-open range [`overlap_starts`, `overlap_ends`).
    """

    ids: np.ndarray
    starts: np.ndarray
    cuts: np.ndarray
    overlap_starts: np.ndarray
    overlap_ends: np.ndarray


class Alignment(NamedTuple):
    """Both sides of the alignment for a batch of texts. Per-text offset arrays include a final end offset."""

    a: AlignmentSide
    b: AlignmentSide

    def group_starts(self) -> np.ndarray:
        """Return the index of each text's first group."""
        return np.searchsorted(self.a.cuts, self.a.starts, side="right")

    def links(self) -> pa.Array:
        """Return each text's links in order, as longs with the A id in the high 32 bits and the B id in the low."""
        a_ids, b_ids = (side.ids[side.cuts - 1].astype(np.int64) for side in self)
        return _to_list_array(self.group_starts(), a_ids << _ID_BITS | b_ids)

    def columns(self) -> dict[str, pa.Array]:
        """Return the links and both sides' list columns, one row per text, with indices relative to that text."""
        list_arrays = []
        for side, other_side in (self, self[::-1]):
            cuts = side.cuts - np.repeat(side.starts[:-1], np.diff(self.group_starts()))
            other_offsets = np.repeat(other_side.starts[:-1], np.diff(side.starts))
            overlaps = (
                side.overlap_starts - other_offsets,
                side.overlap_ends - other_offsets,
            )
            list_arrays += [
                _to_list_array(side.starts, side.ids),
                _to_list_array(self.group_starts(), cuts.astype(np.int32)),
            ]
            list_arrays += [
                _to_list_array(side.starts, indices.astype(np.int32))
                for indices in overlaps
            ]
        return dict(zip(_LIST_COLUMNS, list_arrays), links=self.links())


@dataclass(frozen=True)
class TokenizerAligner:
    """Aligns two tokenizers, each loaded from a byte-level BPE (`.json`) or SentencePiece model file.

    Both encode the full `text` with a leading space and no truncation, treating special tokens as
    plain text. A text has no tokens if it is null or empty, or if either tokenizer cannot encode it
    losslessly. Rows are processed without a shuffle, so duplicate rows get identical results and empty
    input gives empty output. An output column replaces an input column of the same name.
    """

    a_file: str
    b_file: str

    def align(self, docs: DataFrame) -> DataFrame:
        """Add `links` and the `ids`, `cuts`, `overlap_starts` and `overlap_ends` arrays for sides `a` and `b`.

        Group g pairs a_ids[a_cuts[g - 1]:a_cuts[g]] with b_ids[b_cuts[g - 1]:b_cuts[g]], and token i of
        A overlaps b_ids[a_overlap_starts[i]:a_overlap_ends[i]].
        """
        return self.derive(docs, Alignment.columns, _ALIGNMENT_SCHEMA)

    def derive(
        self,
        docs: DataFrame,
        columns: Callable[[Alignment], dict[str, pa.Array]],
        schema: str,
    ) -> DataFrame:
        """Add only the columns computed by the `columns` callback, as full alignments are far larger than the texts."""
        broadcast_files = docs.sparkSession.sparkContext.broadcast(
            [*map(VocabularyFile.read, (self.a_file, self.b_file))]
        )
        column_names = StructType.fromDDL(schema).names

        def align_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabularies = [file.load() for file in broadcast_files.value]
            token_lengths = [
                pc.binary_length(vocabulary.spellings).to_numpy()
                for vocabulary in vocabularies
            ]
            for texts in (
                batch[chunk]
                for batch in batches
                for chunk in _slice_by_size(pc.binary_length(batch), BYTES_AT_ONCE)
            ):
                a, b = encode_with_vocabularies(texts, vocabularies)
                pa.default_memory_pool().release_unused()
                for chunk in _slice_by_size(pc.list_value_length(a), TOKENS_AT_ONCE):
                    derived = columns(
                        _align_encodings([a[chunk], b[chunk]], token_lengths)
                    )
                    yield pa.StructArray.from_arrays(
                        [derived[name] for name in column_names], column_names
                    )

        aligned = arrow_udf(align_texts, schema)(null_to_empty("text").cast("binary"))
        return unpack_rows(
            pack_rows(docs, aligned=aligned).select("row", "aligned.*"), *column_names
        )


def count_links(aligned: DataFrame) -> DataFrame:
    """Count the occurrences of each (`a_id`, `b_id`) pair in `links`, giving a mapping between the vocabularies.

    Linked tokens end at the same offset, so one's bytes are a suffix of the other's. The number of
    pairs is therefore bounded by the suffixes in the vocabularies, regardless of corpus size.
    """
    link_counts = aligned.select(explode("links").alias("link")).groupBy("link").count()
    id_cols = shiftright("link", _ID_BITS), col("link").bitwiseAND(2**_ID_BITS - 1)
    return link_counts.select(
        *(id_col.cast("int") for id_col in id_cols), "count"
    ).toDF("a_id", "b_id", "count")


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace each row's `links` with `n_links`, `n_best` and `count_sum` (the sum of their `counts`).

    `n_best` is the number of links with the highest count for their B id, including ties. Links missing
    from `counts` count as 0, and rows without links get zeros. `counts` is broadcast, as `count_links`
    bounds its size. The input is read twice, so materialize it first. Links are never shuffled.
    """
    link = shiftleft(col("a_id").cast("long"), _ID_BITS) + col("b_id")
    is_best = col("count") == F.max("count").over(Window.partitionBy("b_id"))
    weights = counts.select(
        link.alias("link"),
        is_best.cast("long").alias("n_best"),
        col("count").alias("count_sum"),
    )

    # Aggregate rows with identical links under one key (96 hash bits plus length), then divide by the row count.
    links = coalesce("links", array())
    join_keys = {
        "long_hash": xxhash64(links),
        "short_hash": F.hash(links),
        "n_links": size(links).cast("long"),
    }
    row_count = count_if(col("place") == 0)
    metric_names = ("n_best", "count_sum")
    sums = (
        aligned.select("links")
        .withColumns(join_keys)
        .select(*join_keys, posexplode("links").alias("place", "link"))
        .join(broadcast(weights), "link", "left")
        .groupBy(*join_keys)
        .agg(
            *(
                call_function("div", F.sum(name), row_count).alias(name)
                for name in metric_names
            )
        )
    )
    packed_rows = pack_rows(aligned, **join_keys).withColumn(
        "row", col("row").withField("links", lit(0))
    )
    scored = skew_join(packed_rows, sums, list(join_keys), "left").fillna(
        0, metric_names
    )
    return unpack_rows(scored, "n_links", *metric_names).drop("links")


def _align_encodings(
    encodings: list[pa.Array], token_lengths: list[np.ndarray]
) -> Alignment:
    a_ids, b_ids = (encoding.flatten().to_numpy() for encoding in encodings)
    a_sizes, b_sizes = (
        pc.list_value_length(encoding).to_numpy() for encoding in encodings
    )
    intersection = intersect_sorted(
        token_lengths[0][a_ids].cumsum(), token_lengths[1][b_ids].cumsum()
    )
    return Alignment(
        _build_side(a_ids, a_sizes, intersection.left_ranks, intersection.left_common),
        _build_side(
            b_ids, b_sizes, intersection.right_ranks, intersection.right_common
        ),
    )


def _build_side(
    ids: np.ndarray, sizes: np.ndarray, ranks: np.ndarray, common_indices: np.ndarray
) -> AlignmentSide:
    """Build one side of an alignment from the ranks of its token end offsets.

    Token i ends inside the other side's token `ranks[i]`. Token i + 1 starts inside that same token,
    unless both tokens end at the same offset.
    """
    next_overlap_starts = ranks.copy()
    next_overlap_starts[common_indices] += 1
    return AlignmentSide(
        ids,
        _sizes_to_offsets(sizes),
        common_indices + 1,
        np.insert(next_overlap_starts, 0, 0)[:-1],
        ranks + 1,
    )


def _slice_by_size(sizes: pa.Array, total: int) -> Iterator[slice]:
    """Split rows into non-empty contiguous slices whose sizes each sum to approximately `total`."""
    start_indices = np.unique(
        _sizes_to_offsets(sizes.to_numpy())[:-1] // total, return_index=True
    )[1].tolist()
    return map(slice, start_indices, [*start_indices[1:], len(sizes)])


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], sizes.cumsum(dtype=np.int64)])


def _to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
