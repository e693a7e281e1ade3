"""Write web archives (WARC, ISO 28500) with one gzip member per record, and read gzipped or uncompressed ones."""

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Generator, Iterator
from datetime import datetime, timezone
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, unhex

from econlake.llm import gzip_files

SUFFIX, PLAIN_SUFFIX = ".warc.gz", ".warc"
RECORD_START = b"WARC/1."
# The blank line that terminates both a record's header and its block.
RECORD_END = b"\r\n\r\n"

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "sha256": pa.binary(),
        "is_intact": pa.bool_(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "block": pa.binary(),
    }
)


def write_archive(
    pages: DataFrame, folder: str, captured_at: datetime, file_bytes: int = 10**9
) -> None:
    """Write each (`url`, `html`) row as a resource record to a new folder, rolling files at about `file_bytes`.

    Each task writes its own files, so there is no shuffle. Null HTML produces an empty record and a
    null URL is omitted. Whitespace and control characters in URLs are percent-encoded. Duplicate
    rows become separate records with distinct IDs, and empty input produces an empty folder.
    """
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def build_file_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        partition_id = TaskContext.get().partitionId()
        file_index = 0
        offset = 0
        for batch in batches:
            for url, html in zip(batch["url"], batch["html"]):
                if offset >= file_bytes:
                    file_index, offset = file_index + 1, 0
                name = f"pages-{partition_id:06d}-{file_index:05d}{SUFFIX}"
                record = _serialize_record(
                    f"{name}/{offset}", date, url.as_py(), html.as_py() or b""
                )
                member = gzip.compress(record, compresslevel=3, mtime=0)
                yield {"file": name, "offset": offset, "content": member}
                offset += len(member)

    source_df = pages.select("url", col("html").cast("binary"))
    gzip_files.write_files(
        gzip_files.map_rows_in_arrow(
            source_df, build_file_chunks, gzip_files.FILE_CHUNK_SCHEMA
        ),
        folder,
    )


def read_archive(
    spark: SparkSession, folder: str, with_blocks: bool = True
) -> DataFrame:
    """Recursively read the WARC files in `folder` into one row per record, covering every byte of each file.

    Returns the record's `file` (a relative path), `offset`, stored `length`, the `sha256` of the stored bytes,
    `is_intact`, `record_id`, `record_type`, `url` and `block`. A record is intact if its gzip checksum,
    declared length and SHA-1 block digest (if any) are valid. Bytes that cannot be decompressed
    are returned as a non-intact record, and reading resumes at the next gzip member.
    Tasks stream their files and hold one record in memory at a time, so files may be of any size.

    In a file gzipped as a whole, records do not align with stored bytes. Each is assigned the compressed bytes
    consumed since the previous record (possibly none), and a gzip checksum failure is reported on the last record.
    """

    def read_records(name: str, _: int, chunks: Iterator[bytes]) -> Iterator[dict]:
        offset = 0
        for raw, decompressed in (
            _iter_gzip_records(chunks)
            if name.endswith(SUFFIX)
            else _iter_uncompressed_records(chunks)
        ):
            record = {
                "file": name,
                "offset": offset,
                "length": len(raw),
                "sha256": hashlib.sha256(raw).digest(),
            }
            yield record | _parse_record(decompressed) | (
                {} if with_blocks else {"block": None}
            )
            offset += len(raw)

    gzip_df, plain_df = (
        gzip_files.map_files(spark, folder, f"*{suffix}", read_records, _RECORD_SCHEMA)
        for suffix in (SUFFIX, PLAIN_SUFFIX)
    )
    return gzip_df.union(plain_df)


def read_non_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `file`, `length` and `sha256` of non-WARC files, such as indexes. Each must be under 2 GB."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    name = col("_metadata.file_name")
    sha256 = unhex(sha2("content", 256)).alias("sha256")
    non_archive_df = files_df.filter(
        ~name.endswith(SUFFIX) & ~name.endswith(PLAIN_SUFFIX)
    )
    return non_archive_df.select(
        gzip_files.relative_path(spark, folder), "length", sha256
    )


def _iter_gzip_records(chunks: Iterator[bytes]) -> Iterator[tuple[bytes, bytes | None]]:
    """Like `gzip_files.members`, but split any leading multi-record members into individual records."""
    stream = gzip_files.PeekableStream(chunks)
    while stream.has(1):
        if not (yield from _iter_multi_record_member(stream)):
            break
    yield from gzip_files.members(stream.rest())


def _iter_multi_record_member(
    stream: gzip_files.PeekableStream,
) -> Generator[tuple[bytes, bytes | None], None, bool]:
    """Yield the next member's records and return True if it has several; otherwise push it back and return False."""
    raw_chunks, is_valid = [], True

    def decompress_chunks() -> Iterator[bytes]:
        nonlocal is_valid
        for raw_chunk, content in stream.inflating():
            if raw_chunk:
                raw_chunks.append(raw_chunk)
            is_valid = content is not None
            yield content or b""

    records = _iter_uncompressed_records(decompress_chunks())
    first_records = [record for record, _ in islice(records, 2)]
    if (
        len(first_records) < 2
        or not _parse_record(first_records[0])["is_intact"]
        or not first_records[1].startswith(RECORD_START)
    ):
        stream.put_back(b"".join(raw_chunks))
        return False

    pending_record = first_records[0]
    for next_record in chain(first_records[1:], (record for record, _ in records)):
        # The final chunk contains the gzip checksum, so reserve it for the last record.
        yield b"".join(raw_chunks[:-1]), pending_record
        del raw_chunks[:-1]
        pending_record = next_record
    yield b"".join(raw_chunks), pending_record if is_valid else None
    return True


def _iter_uncompressed_records(
    chunks: Iterator[bytes],
) -> Iterator[tuple[bytes, bytes]]:
    """Like `gzip_files.members` for an uncompressed file. A record with a bad length extends to the next RECORD_START."""
    stream = gzip_files.PeekableStream(chunks)
    while stream.has(1):
        length = stream.before_next(RECORD_START)
        header = stream.peek(0, length).partition(RECORD_END)[0]
        if length_match := re.search(rb"(?im)^content-length:[ \t]*(\d{1,18})", header):
            end = len(header) + int(length_match[1]) + 2 * len(RECORD_END)
            length = (
                end if stream.peek(end - len(RECORD_END), end) == RECORD_END else length
            )
        record = stream.take(length)
        yield record, record


def _serialize_record(location: str, date: str, url: str | None, block: bytes) -> bytes:
    block_digest = _block_digest(block)
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{location}/{block_digest}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url),
        "WARC-Block-Digest": block_digest,
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": str(len(block)),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return header.encode() + RECORD_END + block + RECORD_END


def _parse_record(record: bytes | None) -> dict:
    header, _, body = (record or b"").partition(RECORD_END)
    if not header.startswith(RECORD_START):
        return {"is_intact": False}
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    fields = {name.lower(): value.strip(" \t") for name, _, value in lines}
    block = body.removesuffix(RECORD_END)
    declared_digest = fields.get("warc-block-digest", "")
    is_digest_valid = not re.fullmatch(
        "sha1:[A-Z2-7]{32}", declared_digest
    ) or declared_digest == _block_digest(block)
    return {
        "is_intact": body.endswith(RECORD_END)
        and fields.get("content-length") == str(len(block))
        and is_digest_valid,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "block": block,
    }


def _block_digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()
