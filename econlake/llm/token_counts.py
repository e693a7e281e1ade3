"""Incrementally update token counts after edits, without re-encoding whole texts.

Byte-level BPE first splits a text into pre-tokens and never merges across them, so a text can be
split at pre-token boundaries into *segments* whose token counts sum to the total. Each document stores
a segment tree: leaves hold per-segment character and token counts, and internal nodes hold their sums.
"""

import base64
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import cycle, pairwise
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from econlake.functions.text import null_to_empty
from econlake.llm.frames import pack_rows, unpack_rows

# The pre-tokenization pattern used by GPT-2-style byte-level BPE vocabularies.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Positions that are always pre-token boundaries, regardless of context beyond the two adjacent characters.
SAFE_BOUNDARY_PATTERN = re.compile(
    r"(?<=\S)(?=[ \t\r\n])|(?<=[^\W_])(?=[,./:;!?、。，])"
)
# Matches very long whitespace pre-tokens, which can overflow the stack of the tokenizer's regex engine.
LONG_WHITESPACE_PATTERN = re.compile(
    r"(?<![^\S\x1c-\x1f])([^\S\x1c-\x1f]{1000,})(?![\S\x1c-\x1f])"
)

TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"
# Texts and trees use far more memory as Python objects than in Arrow, so convert only this many rows at a time.
ROW_BATCH_SIZE = 256
# Fraction of leaves that must stay empty after rebalancing the whole tree; smaller subtrees require less.
SPARE_CAPACITY_FRACTION = 0.25

TokenCounter = Callable[[str], int]


@dataclass(frozen=True)
class TokenIndex:
    """Count tokens using the vocabulary in `rank_file`, in segments of about `segment_chars` characters.

    The file is in tiktoken format and is read on the driver. Special tokens are treated as plain
    text. Rows are processed independently, without a shuffle, so duplicate rows get identical
    results. Null text is treated as empty and has no tokens. Empty input produces empty output,
    and output columns overwrite input columns of the same name.
    """

    rank_file: str
    segment_chars: int = 256

    def __post_init__(self) -> None:
        if self.segment_chars < 1:
            raise ValueError("segment_chars must be at least 1")

    def build(self, docs: DataFrame) -> DataFrame:
        """Encode each `text` in full and add `tree` and `n_tokens` columns. Persist both alongside the text."""
        create_counter = self._counter_factory(docs.sparkSession)

        def build_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            count_tokens = create_counter()
            for (texts,) in _slice_batches(zip(batches)):
                trees = [
                    _Tree.over(
                        _build_leaves(text.as_py(), self.segment_chars, count_tokens)
                    )
                    for text in texts
                ]
                yield _to_struct_array(trees)

        indexed_df = pack_rows(
            docs, tree=arrow_udf(build_trees, TREE_SCHEMA)(null_to_empty("text"))
        )
        return unpack_rows(indexed_df, "tree", n_tokens=_root_token_count())

    def apply_edits(self, indexed_df: DataFrame) -> DataFrame:
        """Apply each row's `edits`, update `text`, `tree` and `n_tokens`, and add `encoded_chars` (characters re-encoded).

        `edits` is an array of structs with an `offset` in code points, the number of characters
        `removed` there, and the text `inserted` in their place. Edits are applied sequentially.
        Spans are clamped to the text bounds, and nulls at any level are treated as zero or empty.
        """
        create_counter = self._counter_factory(indexed_df.sparkSession)

        def edit_texts(
            batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            count_tokens = create_counter()
            for batch in _slice_batches(batches):
                texts, trees, costs = [], [], []
                for row in zip(*batch):
                    text, tree_fields, edits = (value.as_py() for value in row)
                    tree, cost = _Tree(**tree_fields), 0
                    if tree.chars[1] != len(text):
                        raise ValueError("a tree was built for another text")
                    for edit in filter(None, edits or ()):
                        text, encoded_chars = _apply_edit(
                            text, tree, edit, self.segment_chars, count_tokens
                        )
                        cost += encoded_chars
                    texts.append(text.encode())
                    trees.append(tree)
                    costs.append(cost)
                fields = [
                    pa.array(texts, pa.string()),
                    _to_struct_array(trees),
                    pa.array(costs, pa.int64()),
                ]
                yield pa.StructArray.from_arrays(
                    fields, ["text", "tree", "encoded_chars"]
                )

        edit_udf = arrow_udf(
            edit_texts, f"text string, tree {TREE_SCHEMA}, encoded_chars long"
        )
        edited_df = pack_rows(
            indexed_df, edited=edit_udf(null_to_empty("text"), "tree", "edits")
        ).select("row", "edited.*")
        return unpack_rows(
            edited_df, "text", "tree", "encoded_chars", n_tokens=_root_token_count()
        ).drop("edits")

    def _counter_factory(self, spark: SparkSession) -> Callable[[], TokenCounter]:
        entries = map(bytes.split, Path(self.rank_file).read_bytes().splitlines())
        ranks = spark.sparkContext.broadcast(
            {base64.b64decode(token): int(rank) for token, rank in entries}
        )

        def create_counter() -> TokenCounter:
            @cache
            def get_encoder(pattern: str) -> Callable[[str], list[int]]:
                encoding = tiktoken.Encoding(
                    "corpus",
                    pat_str=pattern,
                    mergeable_ranks=ranks.value,
                    special_tokens={},
                )
                return encoding.encode_ordinary

            def count_tokens(text: str) -> int:
                chunks = (
                    LONG_WHITESPACE_PATTERN.split(text) if len(text) > 1_000 else [text]
                )
                return sum(
                    len(get_encoder(pattern)(chunk))
                    for pattern, chunk in zip(
                        cycle([PRETOKENIZER_PATTERN, r"\s+"]), chunks
                    )
                )

            return count_tokens

        return create_counter


@dataclass
class _Tree:
    """Array-backed segment tree: node 1 is the root, node i sums nodes 2i and 2i + 1, and leaves fill the second half.

    Empty leaves are interleaved as spare capacity, as in a packed-memory array (Itai, Konheim and
    Rodeh, 1981), so inserting a leaf moves only a few neighbours on average.
    """

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: list[tuple[int, int]], spares: int = 0) -> "_Tree":
        width = 1 << (len(leaves) + spares - 1).bit_length()
        tree = cls([0] * 2 * width, [0] * 2 * width)
        tree.replace(width, 2 * width - 1, leaves)
        return tree

    def leaf_at(self, offset: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing `offset`, clamped to the text bounds."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if self.chars[node + 1] and max(offset, 0) >= start + self.chars[node]:
                start, node = start + self.chars[node], node + 1
        return node, start

    def replace(self, first: int, last: int, leaves: list[tuple[int, int]]) -> None:
        """Replace leaves `first` to `last` (inclusive) and recompute their ancestors' sums.

        If the new leaves do not fit, rebalance the smallest subtree with enough capacity, or else grow the tree.
        """
        if len(leaves) <= last - first + 1:
            return self._spread(first, last, leaves)
        height = len(self.chars).bit_length() - 2
        for level in range((first ^ last).bit_length(), height + 1):
            low, width = first >> level << level, 1 << level
            spliced = (
                self._filled(low, first) + leaves + self._filled(last + 1, low + width)
            )
            if len(spliced) <= width * (
                1 - SPARE_CAPACITY_FRACTION * level / max(height, 1)
            ):
                return self._spread(low, low + width - 1, spliced)
        resized = _Tree.over(spliced, spares=len(spliced) // 2)
        self.chars, self.tokens = resized.chars, resized.tokens

    def _filled(self, start: int, end: int) -> list[tuple[int, int]]:
        return [
            leaf
            for leaf in zip(self.chars[start:end], self.tokens[start:end])
            if leaf[0]
        ]

    def _spread(self, first: int, last: int, leaves: list[tuple[int, int]]) -> None:
        padded = [(0, 0)] * (last - first + 1)
        for index, leaf in enumerate(leaves):
            padded[index * len(padded) // len(leaves)] = leaf
        self.chars[first : last + 1], self.tokens[first : last + 1] = zip(*padded)
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]


def _build_leaves(
    text: str, segment_chars: int, count_tokens: TokenCounter
) -> list[tuple[int, int]]:
    """Return each segment's character and token counts. A short remainder is merged into the previous segment."""
    split_offsets = [0]
    while boundary := SAFE_BOUNDARY_PATTERN.search(
        text, split_offsets[-1] + segment_chars, len(text) - segment_chars // 2
    ):
        split_offsets.append(boundary.start())
    return [
        (end - start, count_tokens(text[start:end]))
        for start, end in pairwise([*split_offsets, len(text)])
    ]


def _apply_edit(
    text: str, tree: _Tree, edit: dict, segment_chars: int, count_tokens: TokenCounter
) -> tuple[str, int]:
    """Update the tree for one edit and return the new text and the number of characters re-encoded.

    The re-encoded region spans the segments containing the characters just before and after the
    edit. The characters adjacent to each end are unchanged, so both ends remain safe boundaries.
    """
    start = min(max(edit["offset"] or 0, 0), len(text))
    end = min(start + max(edit["removed"] or 0, 0), len(text))
    (first, region_start), (last, last_start) = tree.leaf_at(start - 1), tree.leaf_at(
        end
    )
    region_end = last_start + tree.chars[last]
    region = text[region_start:start] + (edit["inserted"] or "") + text[end:region_end]
    tree.replace(first, last, _build_leaves(region, segment_chars, count_tokens))
    return text[:region_start] + region + text[region_end:], len(region)


def _slice_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[list[pa.Array]]:
    for columns in batches:
        for start in range(0, len(columns[0]), ROW_BATCH_SIZE):
            yield [column.slice(start, ROW_BATCH_SIZE) for column in columns]


def _root_token_count() -> Column:
    return col("tree.tokens")[1].cast("long")


def _to_struct_array(trees: list[_Tree]) -> pa.Array:
    list_type = pa.list_(pa.int32())
    return pa.array(
        [(tree.chars, tree.tokens) for tree in trees],
        pa.struct({"chars": list_type, "tokens": list_type}),
    )
