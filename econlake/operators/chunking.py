"""Split documents into overlapping text chunks."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, length, posexplode_outer

from econlake import schemas
from econlake.functions.batches import (
    batch_udf,
    limit_batch_size,
    build_string_list_array,
)
from econlake.functions.keys import chunk_id

# Chunk boundaries in priority order: paragraph break, line break, sentence end with a space, then without one.
SEPARATORS = ("\n\n", "\n", ". ", "! ", "? ", ".", "!", "?")


@dataclass(frozen=True)
class ChunkingConfig:
    """Maximum chunk size and overlap between adjacent chunks, in code points."""

    size: int = 1500
    overlap: int = 150

    def __post_init__(self) -> None:
        # A chunk can end just past size // 2, so a larger overlap could stop the next chunk from advancing.
        if self.size < 1 or not 0 <= self.overlap <= self.size // 2:
            raise ValueError(
                f"need a size of at least 1 and an overlap from 0 to half of it, not {self}"
            )

    def split(self, text: str | None) -> list[str]:
        """Split a text into non-empty, whitespace-stripped chunks."""
        text = (text or "").strip()
        starts = [0]
        while len(text) - starts[-1] > self.size:
            starts.append(self._cut(text, starts[-1]) - self.overlap)
        ends = [start + self.overlap for start in starts[1:]] + [len(text)]
        return [
            chunk
            for start, end in zip(starts, ends)
            if (chunk := text[start:end].strip())
        ]

    def _cut(self, text: str, start: int) -> int:
        """Return the chunk's end offset: after the highest-priority separator in its second half, else at full size."""
        midpoint = start + self.size // 2
        max_end = start + self.size
        split_points = (
            pos + len(sep)
            for sep in SEPARATORS
            if (pos := text.rfind(sep, midpoint, max_end)) >= 0
        )
        return next(split_points, max_end)


def chunk_texts(
    documents: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Split the `text` of each `doc_id` into numbered chunks, without a shuffle.

    Each boundary depends on the previous one, which built-in functions cannot express, so splitting
    runs in a Python UDF over Arrow batches. The session may be configured with large batches, so
    texts are decoded and split one at a time.
    """

    @batch_udf(schemas.STRINGS)
    def split_texts(texts: pa.Array) -> pa.Array:
        return build_string_list_array(config.split(text.as_py()) for text in texts)

    chunked_df = limit_batch_size(documents).select(
        col("doc_id").cast("string"), split_texts("text").alias("pieces")
    )
    # posexplode_outer stops Spark from evaluating the UDF a second time just to filter out blank texts.
    exploded_df = chunked_df.withColumn("total_chunks", F.size("pieces")).select(
        "doc_id",
        "total_chunks",
        posexplode_outer("pieces").alias("chunk_index", "text"),
    )
    return exploded_df.filter(isnotnull("chunk_index")).select(
        chunk_id("doc_id", "chunk_index").alias("chunk_id"),
        "doc_id",
        "chunk_index",
        "total_chunks",
        "text",
        length("text").alias("char_count"),
    )
