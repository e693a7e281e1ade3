"""Tests for WARC archives and fixity audits. All URLs and data corruption are synthetic."""

import gzip
import hashlib
import random
import shutil
from datetime import datetime, timezone
from itertools import accumulate, islice, repeat
from pathlib import Path

import pytest

from econlake.llm import fixity, gzip_files, warc
from econlake.llm.fixity import MerkleTree
from tests.llm.corpora import generate_words, with_conflicting_columns
from tests.support import frame, rows

PAGE_SCHEMA = "url string, html string"
NOON = datetime(2025, 3, 1, 12, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def primary(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("archives") / "primary copy"
    pages = [
        (f"https://site.example/{n}", " ".join(generate_words(300, n)))
        for n in range(700)
    ]
    warc.write_archive(
        frame(spark, PAGE_SCHEMA, pages).coalesce(1),
        str(archive_dir),
        NOON,
        file_bytes=200_000,
    )
    return archive_dir


@pytest.fixture(scope="module")
def primary_tree(spark, primary) -> MerkleTree:
    return MerkleTree.build(spark, str(primary), str(primary.parent / "tree"))


def test_edge_case_pages_round_trip(spark, tmp_path):
    edge_case_html = "é𝛽\r\n\r\nWARC/1.1\r\n\r\n\0"
    pages = [
        (None, None),
        ("", ""),
        *[("http://a.example/é", edge_case_html)] * 2,
        ("http://a.example/big", "x" * 17_000_000),
    ]
    pages_df = frame(
        spark,
        PAGE_SCHEMA,
        [*pages, ("http://a.example/a b\r\nContent-Length: 0", "last")],
    )
    warc.write_archive(
        with_conflicting_columns(pages_df, "file", "content").coalesce(1),
        str(tmp_path / "archive"),
        NOON,
    )
    records = (
        warc.read_archive(spark, str(tmp_path / "archive")).toArrow().sort_by("offset")
    )
    expected = [*pages, ("http://a.example/a%20b%0D%0AContent-Length:%200", "last")]
    assert records["url"].to_pylist() == [url for url, _ in expected]
    assert records["block"].to_pylist() == [
        (html or "").encode() for _, html in expected
    ]
    assert set(rows(records, "is_intact", "record_type")) == {(True, "resource")}
    assert len(records["record_id"].unique()) == len(expected)

    (file,) = (tmp_path / "archive").glob("*.warc.gz")
    assert sum(records["length"].to_pylist()) == file.stat().st_size
    assert gzip.decompress(file.read_bytes()).count(
        b"WARC-Date: 2025-03-01T12:00:00Z\r\n"
    ) == len(expected)


def test_read_archive_covers_every_byte_of_arbitrary_files(spark, tmp_path):
    delimiter, rng = gzip_files.CUT, random.Random(0)
    contents = {
        "marked": "\N{BOM}".encode() + gzip.compress(b"text"),
        "only a cut, 100%": delimiter,
        "cuts": delimiter * 3 + b"\r\n" + delimiter,
        "half-cuts": delimiter[:1] + delimiter + delimiter[1:] + delimiter[:1],
        "dense-cuts": bytes(rng.choices(delimiter + b"\xbf", k=300_000)),
        "noise": rng.randbytes(1_000_000),
        "zeros": bytes(500_000),
    }
    for name, content in (contents | {"empty": b""}).items():
        (tmp_path / f"{name}.warc.gz").write_bytes(content)
    records_df = warc.read_archive(spark, str(tmp_path))
    end_offsets = {}
    for file, offset, length, sha256 in rows(
        records_df, "file", "offset", "length", "sha256"
    ):
        name = file.removesuffix(".warc.gz")
        assert (offset, sha256) == (
            end_offsets.get(name, 0),
            hashlib.sha256(contents[name][offset:][:length]).digest(),
        )
        end_offsets[name] = offset + length
    assert end_offsets == {name: len(content) for name, content in contents.items()}


@pytest.mark.parametrize("step", [1, 2, 7, 1_000])
def test_gzip_members_are_independent_of_chunk_boundaries(step):
    first, second, empty = (
        gzip.compress(text, mtime=0) for text in (b"one", b"two", b"")
    )
    expected = [
        (b"junk", None),
        (first + empty + empty, b"one"),
        (second[:-9], None),
        (second, b"two"),
        (first[:2], None),
    ]
    raw_bytes = b"".join(content for content, _ in expected)
    assert (
        list(
            gzip_files.members(
                raw_bytes[start : start + step]
                for start in range(0, len(raw_bytes), step)
            )
        )
        == expected
    )


def test_gzip_members_are_yielded_lazily():
    member = gzip.compress(b"again")
    assert (
        list(islice(gzip_files.members(repeat(member)), 3)) == [(member, b"again")] * 3
    )


def test_write_archive_raises_if_archive_exists(spark, primary):
    with pytest.raises(FileExistsError):
        warc.write_archive(frame(spark, PAGE_SCHEMA, []), str(primary), NOON)


def test_differences_locates_corrupt_missing_and_extra_records(
    spark, primary, primary_tree, tmp_path
):
    records = rows(warc.read_archive(spark, str(primary)), "file", "offset", "length")
    names = sorted({name for name, _, _ in records})
    bit_flipped, truncated, deleted, tampered = (
        [record for record in records if record[0] == name] for name in names[:4]
    )
    contents = {name: bytearray((primary / name).read_bytes()) for name in names}
    for _, offset, length in bit_flipped[70:72]:
        contents[names[0]][offset + length // 2] ^= 4
    del contents[names[1]][truncated[-2][1] + 30 :]
    del contents[names[2]]
    original = gzip.decompress(contents[names[3]][tampered[-1][1] :])
    contents[names[3]][tampered[-1][1] :] = gzip.compress(
        original.replace(b" the ", b" thy ")
    )
    contents["stray.warc.gz"] = gzip.compress(original)
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)

    diff_df = fixity.differences(
        primary_tree, MerkleTree.build(spark, str(tmp_path), str(tmp_path / "_tree"))
    )
    assert rows(diff_df, "file", "offset", "left_state", "right_state") == [
        *(
            (*record[:2], "intact", "corrupt")
            for record in (*bit_flipped[70:72], truncated[-2])
        ),
        *((*record[:2], "intact", "missing") for record in (truncated[-1], *deleted)),
        (*tampered[-1][:2], "intact", "corrupt"),
        ("stray.warc.gz", 0, "missing", "intact"),
    ]


def test_audit_covers_nested_uncompressed_and_non_warc_files_and_marks_shifted_records_as_moved(
    spark, tmp_path
):
    uncompressed = [
        warc._serialize_record(
            str(n), "2025", None, b"%d\r\n\r\nWARC/1.1 %s" % (n, gzip_files.CUT)
        )
        for n in range(250)
    ]
    compressed = [gzip.compress(record, mtime=0) for record in uncompressed]
    intact = {
        "seg/1/a.warc.gz": compressed,
        "seg/2 +é/a.warc.gz": compressed,
        "plain.warc": uncompressed,
        "seg/index": [b"listing"],
    }
    corrupted = intact | {
        "seg/2 +é/a.warc.gz": [
            compressed[0],
            compressed[1][:40] + compressed[1][41:],
            *compressed[2:],
        ],
        "plain.warc": [
            uncompressed[0],
            uncompressed[1].replace(b"\n1\r", b"\n7\r"),
            *uncompressed[2:],
        ],
        "seg/index": [b"lasting"],
    }
    for replica, contents in (("left", intact), ("right", corrupted)):
        for name, records in contents.items():
            (tmp_path / replica / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / replica / name).write_bytes(b"".join(records))

    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    diff_df = fixity.audit(spark, str(tmp_path / "left"), f"{tmp_path}/right/")
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    offsets = list(accumulate(map(len, compressed[:-1])))
    assert rows(diff_df, "file", "offset", "left_state", "right_state", "moved_to") == [
        ("plain.warc", len(uncompressed[0]), "intact", "corrupt", None),
        ("seg/2 +é/a.warc.gz", offsets[0], "intact", "corrupt", None),
        *(
            ("seg/2 +é/a.warc.gz", offset, "intact", "moved", offset - 1)
            for offset in offsets[1:]
        ),
        ("seg/index", 0, "intact", "intact", None),
    ]


def test_whole_file_gzip_is_streamed_record_by_record(spark, primary, tmp_path):
    first, second, third = (
        file.read_bytes() for file in sorted(primary.glob("*.warc.gz"))[:3]
    )
    file_bytes = (
        gzip.compress(gzip.decompress(first))
        + gzip.compress(gzip.decompress(second))
        + third
    )
    (tmp_path / "whole.warc.gz").write_bytes(file_bytes)
    records = warc.read_archive(spark, str(tmp_path)).toArrow()
    record_count = gzip.decompress(file_bytes).count(b"WARC/1.1")
    pages = [
        (f"https://site.example/{n}", " ".join(generate_words(300, n)).encode(), True)
        for n in range(record_count)
    ]
    assert rows(records, "url", "block", "is_intact") == sorted(pages)
    assert sum(records["length"].to_pylist()) == len(file_bytes)
    for offset, length, sha256 in rows(records, "offset", "length", "sha256"):
        assert sha256 == hashlib.sha256(file_bytes[offset : offset + length]).digest()

    chunks = iter(
        [
            file_bytes[start : start + 1_000]
            for start in range(0, len(file_bytes), 1_000)
        ]
    )
    next(warc._iter_gzip_records(chunks))
    assert len(file_bytes) - sum(map(len, chunks)) < 20_000


@pytest.mark.parametrize(
    "place", [10, 30_000, -6, None], ids=["start", "middle", "checksum", "cut"]
)
def test_whole_file_gzip_corruption_is_detected_without_dropping_bytes(primary, place):
    corrupted = bytearray(
        gzip.compress(gzip.decompress(min(primary.glob("*.warc.gz")).read_bytes()))
    )
    if place is None:
        del corrupted[-3:]
    else:
        corrupted[place] ^= 4
    records = list(warc._iter_gzip_records(iter([bytes(corrupted)])))
    assert b"".join(raw_bytes for raw_bytes, _ in records) == corrupted
    assert any(
        raw_bytes and not warc._parse_record(record)["is_intact"]
        for raw_bytes, record in records
    )


def test_audit_locates_corruption_in_whole_file_gzip(spark, primary, tmp_path):
    intact = gzip.compress(gzip.decompress(min(primary.glob("*.warc.gz")).read_bytes()))
    for replica, content in (("left", intact), ("right", intact[:-3])):
        (tmp_path / replica).mkdir()
        (tmp_path / replica / "whole.warc.gz").write_bytes(content)
    diff_df = fixity.audit(spark, str(tmp_path / "left"), str(tmp_path / "right"))
    ((offset, *states),) = rows(diff_df, "offset", "left_state", "right_state")
    assert states == ["intact", "corrupt"] and offset > len(intact) - 20_000


def test_differences_skips_subtrees_with_equal_hashes(spark, primary_tree, tmp_path):
    shutil.copytree(Path(primary_tree.folder) / "depth-0", tmp_path / "depth-0")
    root_only_tree = MerkleTree(spark, str(tmp_path))
    assert rows(fixity.differences(primary_tree, root_only_tree)) == []


def test_empty_archives_are_equal(spark, tmp_path):
    warc.write_archive(frame(spark, PAGE_SCHEMA, []), str(tmp_path / "empty"), NOON)
    assert (
        rows(fixity.audit(spark, str(tmp_path / "empty"), str(tmp_path / "empty")))
        == []
    )
