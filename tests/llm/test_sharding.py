import random
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array_repeat, col, desc, explode, lit

from econlake.llm import sharding
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    assert_conflicting_columns_preserved,
    make_documents,
    with_conflicting_columns,
)
from tests.support import frame, physical_plan, rows


def brute_force_shards(texts: list, num_shards: int) -> list[tuple]:
    sizes = [len((text or "").encode()) + 1 for text in texts]
    assignments, row_counts, offset = [], Counter(), 0
    for doc_id, size in enumerate(sizes):
        shard = (2 * offset + size) * num_shards // (2 * sum(sizes))
        assignments.append((doc_id, size, shard, row_counts[shard]))
        row_counts[shard] += 1
        offset += size
    return assignments


@pytest.mark.parametrize(
    "longest", [0, 2_000_000], ids=["even", "one text fills several shards"]
)
def test_shard_assignments_match_brute_force(spark, many_slices, longest):
    rng = random.Random(0)
    texts = [
        rng.choice([None, "", "é" * rng.randrange(900), "𝛽" * rng.randrange(9)])
        for _ in range(2_000)
    ]
    texts[700] = "a" * longest
    sharded = sharding.assign_shards(make_documents(spark, texts).repartition(7), 13)
    assert rows(sharded, "doc_id", "size", "shard", "slot") == brute_force_shards(
        texts, 13
    )


def test_colocates_small_groups_and_splits_hot_key(spark, many_slices):
    texts = (
        ["hot text"] * 500 + [f"text {n % 200:03}" for n in range(1_000)] + ["l" * 49]
    )
    sharded = rows(
        sharding.assign_shards(make_documents(spark, texts), 8, group=col("text")),
        "shard",
        "slot",
        "text",
    )
    shards_by_text = defaultdict(set)
    sizes_by_shard = defaultdict(list)
    for shard, slot, text in sharded:
        assert slot == len(sizes_by_shard[shard])
        shards_by_text[text].add(shard)
        sizes_by_shard[shard].append(len(text) + 1)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "hot text"
    ]
    mean_shard_size = sum(map(sum, sizes_by_shard.values())) / 8
    assert [
        abs(sum(sizes) - mean_shard_size) <= 50 for sizes in sizes_by_shard.values()
    ] == [True] * 8


def test_groups_larger_than_any_row_are_not_split(spark):
    docs = make_documents(spark, [f"text {n % 100:03}" for n in range(300)])
    row_counts = Counter(
        rows(sharding.assign_shards(docs, 16, group=col("text")), "shard", "text")
    )
    assert list(row_counts.values()) == [3] * 100
    assert (
        sorted(Counter(shard for shard, _ in row_counts).values()) == [6] * 12 + [7] * 4
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        frame(spark, DOCUMENT_SCHEMA, [(1, "a"), (1, "a"), (None, "b"), (1, "c")]),
        "size",
        "shard",
        "first",
    )
    sharded = sharding.assign_shards(docs, 2).toArrow()
    assert rows(sharded, "shard", "slot", "doc_id") == [
        (0, 0, None),
        (0, 1, 1),
        (1, 0, 1),
        (1, 1, 1),
    ]
    assert rows(sharded, "size") == [(2,)] * 4
    assert_conflicting_columns_preserved(sharded)
    assert rows(sharding.assign_shards(docs.limit(0), 2, group=col("text"))) == []
    with pytest.raises(ValueError):
        sharding.assign_shards(docs, 0)


def test_written_shards_preserve_input_file_order(spark, many_slices, tmp_path):
    docs = make_documents(spark, ["text"] * 300)
    assert sharding.get_file_order(docs) is None
    docs.orderBy(desc("doc_id")).write.parquet(str(tmp_path / "ordered"))
    stored_df = spark.read.parquet(str(tmp_path / "ordered"))
    sharding.write_shards(
        sharding.assign_shards(stored_df, 3, sharding.get_file_order(stored_df)),
        str(tmp_path / "shards"),
    )
    part_files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    written_ids = [
        doc_id
        for path in part_files
        for doc_id in pq.read_table(path)["doc_id"].to_pylist()
    ]
    assert written_ids == list(range(299, -1, -1))


def test_file_order_handles_part_numbers_over_five_digits(spark, tmp_path):
    part_numbers = [9, 10_001, 99_999, 100_000, 1_000_000]
    for number in part_numbers:
        pq.write_table(
            pa.table({"doc_id": [number], "text": ["a"]}),
            tmp_path / f"part-{number:05d}-job-c000.parquet",
        )
    stored_df = spark.read.parquet(str(tmp_path))
    sharded = sharding.assign_shards(stored_df, 1, sharding.get_file_order(stored_df))
    assert rows(sharded, "slot", "doc_id") == list(enumerate(part_numbers))
    assert rows(sharding.assign_shards_in_file_order(stored_df, 1)) == rows(sharded)


def test_file_order_sharding_avoids_shuffle(spark, many_slices, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "SLICE_BITS", 5)
    rng = random.Random(1)
    texts = [
        rng.choice([None, "", "copy", "é" * rng.randrange(900)]) for _ in range(1_500)
    ] + ["a" * 200_000]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "size", "shard", "first"
    )
    docs.repartitionByRange(3, "doc_id").sortWithinPartitions("doc_id").write.parquet(
        str(tmp_path / "stored")
    )
    sharded = sharding.assign_shards_in_file_order(
        spark.read.parquet(str(tmp_path / "stored")), 13
    )
    assert "Exchange hashpartitioning" not in physical_plan(sharded)
    assert sum(str(tmp_path / "stored") in file for file in sharded.inputFiles()) == 3
    assert rows(sharded, "doc_id", "size", "shard", "slot") == brute_force_shards(
        texts, 13
    )
    assert_conflicting_columns_preserved(sharded.toArrow())


def test_file_order_slots_are_contiguous_after_filter_or_explode(spark, tmp_path):
    docs = make_documents(spark, ["text"] * 4)
    docs.coalesce(1).write.parquet(str(tmp_path / "stored"))
    stored_df = spark.read.parquet(str(tmp_path / "stored"))
    repeat_col = explode(array_repeat(lit(0), lit([1, 0, 2, 1])[col("doc_id")]))
    for input_df, expected_ids in [
        (docs, [0, 1, 2, 3]),
        (stored_df.select("*", repeat_col), [0, 2, 2, 3]),
        (stored_df.filter("false"), []),
    ]:
        assert rows(
            sharding.assign_shards_in_file_order(input_df, 1), "slot", "doc_id"
        ) == list(enumerate(expected_ids))
