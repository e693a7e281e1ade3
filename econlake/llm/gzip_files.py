"""Stream multi-member gzip files through Spark's built-in readers and writers.

Works on any Hadoop file system. Task retries leave no partial output, and no task loads a whole file into memory.
"""

import gzip
import re
import zlib
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_replace,
    replace,
    url_decode,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from econlake.sources import files

# Magic bytes at the start of a gzip member (RFC 1952).
GZIP_MAGIC = b"\x1f\x8b\x08"
FILE_CHUNK_SCHEMA = pa.schema(
    {"file": pa.string(), "offset": pa.int64(), "content": pa.binary()}
)

# Line separator for the text reader. In compressed data these bytes occur about every 64 KiB.
# They are a prefix of the UTF-8 BOM, so the reader never sees a complete BOM, which it would strip.
CUT = b"\xef\xbb"
# Reader options that return the raw bytes between separators as lines, without decompressing or decoding them.
RAW_READ_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "encoding": "ISO-8859-1",
    "lineSep": CUT.decode("ISO-8859-1"),
}
# Config key for the passthrough codec's file extension, plus the variant used by Spark's shaded Hadoop client.
PASSTHROUGH_EXTENSION_KEYS = [
    f"{prefix}io.compress.passthrough.extension"
    for prefix in ("", "org.apache.hadoop.shaded.")
]

BATCH_ROWS, BATCH_BYTES = 512, 4 * 2**20
INFLATE_BYTES = 8192
MAX_CONCURRENT_RENAMES = 16

FileReader = Callable[[str, int, Iterator[bytes]], Iterator[dict]]


def map_files(
    spark: SparkSession,
    directory: str,
    pattern: str,
    reader: FileReader,
    schema: pa.Schema,
) -> DataFrame:
    """Return the rows yielded by `reader(path, size, chunks)` for each file whose name matches the glob `pattern`.

    The pattern must end in a file extension. `directory` is searched recursively, and paths are relative
    to it. The chunks are the file's raw bytes, read lazily and in order. Empty files are skipped.
    """

    def read_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        lines = (line for batch in batches for line in zip(*batch.columns))
        for (path, size), file_lines in groupby(
            lines, key=lambda line: (line[0].as_py(), line[1].as_py())
        ):
            yield from reader(
                path,
                size,
                _restore_line_separators(
                    (line[2].as_py() for line in file_lines), path, size
                ),
            )

    options = RAW_READ_OPTIONS | dict.fromkeys(
        PASSTHROUGH_EXTENSION_KEYS, "." + pattern.rpartition(".")[2]
    )
    raw_df = (
        spark.read.format("text")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True, **options)
        .load(directory)
    )
    lines_df = raw_df.select(
        relative_path(spark, directory),
        "_metadata.file_size",
        col("value").cast("binary"),
    )
    return map_rows_in_arrow(lines_df, read_rows, schema)


def relative_path(spark: SparkSession, directory: str) -> Column:
    """Return a `file` column with each row's source file path, relative to the scanned directory."""
    depth = len(re.findall("[^/]+", files.qualify_path(spark, directory)))
    encoded_path = regexp_replace("_metadata.file_path", f"^([^/]+/+){{{depth}}}", "")
    return url_decode(replace(encoded_path, lit("+"), lit("%2B"))).alias("file")


def map_rows_in_arrow(
    df: DataFrame,
    generate_rows: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields individual rows, buffering them into size-limited batches."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in generate_rows(batches):
            buffer.append(row)
            buffered_bytes += sum(
                len(value) for value in row.values() if isinstance(value, bytes)
            )
            if len(buffer) >= BATCH_ROWS or buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, schema)

    return df.mapInArrow(generate_batches, from_arrow_schema(schema))


def members(chunks: Iterator[bytes]) -> Iterator[tuple[bytes, bytes | None]]:
    """Yield the raw and decompressed bytes of each gzip member. The raw bytes concatenate to the original file.

    A corrupt range extends to the next member header and has None as its decompressed content.
    Empty members are merged into the preceding one.
    """
    stream = PeekableStream(chunks)
    raw_parts = []
    content = None
    while stream.has(1):
        length, next_content = stream.member() or (stream.before_next(GZIP_MAGIC), None)
        if raw_parts and next_content != b"":
            yield b"".join(raw_parts), content
            raw_parts = []
        content = content if raw_parts else next_content
        raw_parts.append(stream.take(length))
    if raw_parts:
        yield b"".join(raw_parts), content


def write_files(chunks_df: DataFrame, directory: str) -> None:
    """Write each `file` to a new directory by concatenating its gzip members (`content`) in `offset` order.

    Spark's text writer appends a separator to every row, so we use the null byte that already ends
    every member under 16 MiB as the separator. Larger members are padded with an empty member.
    """
    spark = chunks_df.sparkSession
    content = col("content")
    null_byte = b"\0"
    if files.exists(spark, directory):
        raise FileExistsError(directory)
    padded = when(content.substr(-1, 1) == lit(null_byte), content)
    padded = padded.otherwise(concat(content, lit(gzip.compress(b"", mtime=0))))
    sorted_df = chunks_df.withColumn("content", padded).sortWithinPartitions(
        "file", "offset"
    )
    output_df = sorted_df.select(
        "file", content.substr(lit(1), F.length(content) - 1).cast("string")
    )
    output_df.write.partitionBy("file").text(
        f"{directory}/_staging", compression="none", lineSep=null_byte.decode()
    )

    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    file_system = hadoop_path(directory).getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )

    def commit_file(partition_dir) -> None:
        target = hadoop_path(directory, partition_dir.getName().removeprefix("file="))
        part_files = file_system.globStatus(hadoop_path(partition_dir, "part-*"))
        if len(part_files) != 1 or not file_system.rename(
            part_files[0].getPath(), target
        ):
            raise OSError(
                f"cannot create {target.toString()}; the pieces of a file must lie in one partition"
            )

    staged_partitions = file_system.globStatus(
        hadoop_path(f"{directory}/_staging/file=*")
    )
    with ThreadPoolExecutor(MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(commit_file, (status.getPath() for status in staged_partitions)))


class PeekableStream:
    """A byte stream with lookahead that buffers chunks only as they are needed."""

    def __init__(self, chunks: Iterator[bytes]) -> None:
        self._pieces, self._held = chunks, bytearray()

    def has(self, size: int) -> bool:
        """Return whether at least `size` bytes remain, filling the buffer as needed."""
        while (
            len(self._held) < size and (chunk := next(self._pieces, None)) is not None
        ):
            self._held += chunk
        return len(self._held) >= size

    def peek(self, start: int, end: int) -> bytes:
        """Return the unread bytes between offsets `start` and `end` without consuming them."""
        self.has(end)
        return bytes(self._held[start:end])

    def take(self, size: int) -> bytes:
        """Consume and return the first `size` buffered bytes."""
        data = bytes(self._held[:size])
        del self._held[:size]
        return data

    def member(self) -> tuple[int, bytes] | None:
        """Peek at the next gzip member and return its compressed length and content, or None if it is invalid."""
        decompressor = zlib.decompressobj(wbits=31)
        parts = []
        length = 0
        while not decompressor.eof and self.has(length + 1):
            chunk = self._held[length : length + INFLATE_BYTES]
            length += len(chunk)
            try:
                parts.append(decompressor.decompress(chunk))
            except zlib.error:
                return None
        return (
            (length - len(decompressor.unused_data), b"".join(parts))
            if decompressor.eof
            else None
        )

    def inflating(self) -> Iterator[tuple[bytes, bytes | None]]:
        """Consume the next gzip member incrementally, yielding (raw, decompressed) chunks.

        If the member is corrupt or truncated, the last decompressed chunk is None.
        """
        decompressor = zlib.decompressobj(wbits=31)
        while not decompressor.eof:
            chunk = self.peek(0, INFLATE_BYTES)
            try:
                content = decompressor.decompress(chunk) if chunk else None
            except zlib.error:
                content = None
            yield self.take(len(chunk) - len(decompressor.unused_data)), content
            if content is None:
                return

    def rest(self) -> Iterator[bytes]:
        """Consume and yield all remaining bytes in chunks."""
        yield self.take(len(self._held))
        yield from self._pieces

    def put_back(self, data: bytes) -> None:
        """Push just-consumed bytes back onto the front of the stream."""
        self._held[:0] = data

    def before_next(self, marker: bytes) -> int:
        """Return the offset of the next `marker` after the first byte, or the remaining length if there is none."""
        start = 1
        while (index := self._held.find(marker, start)) < 0:
            start = max(len(self._held) - len(marker) + 1, 1)
            if not self.has(len(self._held) + 1):
                return len(self._held)
        return index


def _restore_line_separators(
    lines: Iterator[bytes], path: str, size: int
) -> Iterator[bytes]:
    """Re-append the separator to each line. Only the file size reveals whether the last line had one."""
    remaining = size
    for line in lines:
        yield (line + CUT)[: max(remaining, 0)]
        remaining -= len(line) + len(CUT)
    if remaining not in (0, -len(CUT)):
        raise OSError(f"{path} was listed with {size} bytes, but has changed since")
