"""Tests for hash-partitioned tables and for deleting withdrawn reports from them."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col, input_file_name
from pyspark.sql.types import StructType

from econlake import schemas
from econlake.operators import reports
from econlake.operators.vector_table import CHUNK_REF_TYPE, INDICATOR_REF_TYPE
from econlake.plans import withdrawals
from econlake.plans.codes import QuantizedVectorStore
from econlake.plans.indexes import SEARCH_INDEX, StoredVectorIndex
from econlake.sources.hashed_tables import HashPartitionedTable
from econlake.sources.tables import last_written
from tests.support import at, frame, rows, vector

TABLE_SCHEMA = "id string, amount int"


def hashed(
    spark, table_dir: Path, num_partitions: int, **kwargs
) -> HashPartitionedTable:
    options = {
        "key": ("id",),
        "merge": partial(last_written, key=["id"]),
        "owner": partial(col, "id"),
    }
    return HashPartitionedTable(
        spark,
        str(table_dir),
        StructType.fromDDL(TABLE_SCHEMA),
        parts=num_partitions,
        **options,
        **kwargs,
    )


def get_active_files(table: HashPartitionedTable) -> set[str]:
    return {path for (path,) in rows(table.read().select(input_file_name()))}


def store_reports(
    spark, lake, doc_ids: list[str], extra_vector_keys: list[tuple] = ()
) -> None:
    metadata = [
        {"doc_id": doc_id, "txt_url": doc_id, "ingested_at": at(1)}
        for doc_id in doc_ids
    ]
    lake.reports.replace(frame(spark, schemas.REPORTS, metadata * 2))
    lake.chunks.replace(
        frame(
            spark,
            schemas.CHUNKS,
            [{"doc_id": doc_id} for doc_id in [*doc_ids, None]] * 3,
        )
    )
    vector_keys = [
        *((CHUNK_REF_TYPE, f"{doc_id}_0000") for doc_id in doc_ids),
        *extra_vector_keys,
    ]
    lake.import_vectors(
        frame(
            spark,
            schemas.VECTOR_STORE,
            [(*key, vector(1), None, None) for key in vector_keys],
        )
    )


def test_interleaved_deletes_and_upserts_apply_on_top_of_base_data(spark, tmp_path):
    expected = {str(n): 0 for n in range(12)}
    base_df = frame(spark, TABLE_SCHEMA, list(expected.items()))
    for step, (deleted_ids, upserted_ids) in enumerate(
        [("", "12"), ("13x", "34"), ("24", "")], 1
    ):
        # The first write fixes the partition count, even if later callers request a different one.
        table = hashed(spark, tmp_path, 3 + step, origin=base_df)
        table.remove(frame(spark, "id string", list(zip(deleted_ids))))
        table.append(frame(spark, TABLE_SCHEMA, [(key, step) for key in upserted_ids]))
        expected = {
            key: expected[key] for key in expected.keys() - set(deleted_ids)
        } | dict.fromkeys(upserted_ids, step)
    assert rows(table.read()) == sorted(expected.items())
    table.compact()
    assert rows(table.read()) == sorted(expected.items())
    assert len(table.folders()) == 1 and table.superseded() == []


def test_remove_can_empty_a_partition(spark, tmp_path):
    table = hashed(spark, tmp_path, 4)
    keys_df = frame(spark, "id string", [("a",)])
    table.replace(frame(spark, TABLE_SCHEMA, [("a", 1), ("a", 2)]))
    assert len(table.remove(keys_df)) == 1
    assert rows(table.read()) == rows(table.lookup(keys_df)) == []
    assert table.remove(keys_df) == ()


def test_withdrawal_reads_and_rewrites_only_one_partition_per_table(spark, lake):
    near_miss_keys = [
        (CHUNK_REF_TYPE, "7_001"),
        (CHUNK_REF_TYPE, "7_0000\n"),
        (CHUNK_REF_TYPE, "7_٠٠٠٠"),
        (CHUNK_REF_TYPE, "7_1_0000"),
        (INDICATOR_REF_TYPE, "7_0000"),
    ]
    store_reports(
        spark,
        lake,
        [str(n) for n in range(40)],
        [(CHUNK_REF_TYPE, "7_12345"), *near_miss_keys],
    )
    tables = (lake.reports, lake.chunks, lake.vectors)
    files_before_by_table = [get_active_files(table) for table in tables]
    ((target_partition,),) = rows(spark.sql("SELECT pmod(xxhash64('7'), 16)"))
    parquet_files = Path(lake.root).rglob("*.parquet")
    other_partition_files = {
        path: path.read_bytes()
        for path in parquet_files
        if path.parent.name != f"part={target_partition}"
    }
    # Temporarily corrupt the other partitions so the withdrawal fails if it reads them.
    for path, content in other_partition_files.items():
        path.write_bytes(b"?" * len(content))
    deleted_counts_df = withdrawals.withdraw(
        lake, frame(spark, "doc_id string", [("7",), ("7",), (None,)])
    )
    for path, content in other_partition_files.items():
        path.write_bytes(content)

    assert rows(deleted_counts_df) == [("7", 2, 3, 2)]
    assert [table.read().count() for table in tables] == [
        78,
        120,
        39 + len(near_miss_keys),
    ]
    for table, files_before in zip(tables, files_before_by_table):
        assert {
            Path(path).parent.name for path in files_before ^ get_active_files(table)
        } == {f"part={target_partition}"}
        assert table.superseded() == [f"{table.folders()[0]}/part={target_partition}"]


def test_interrupted_withdrawal_completes_on_retry_and_updates_vector_indexes(
    spark, lake, monkeypatch
):
    store_reports(spark, lake, ["1", "2"])
    index = StoredVectorIndex(lake, SEARCH_INDEX)
    quantized_store = QuantizedVectorStore(lake, SEARCH_INDEX)
    original_remove = HashPartitionedTable.remove
    index.build(lake.vectors.read())
    quantized_store.build(lake.vectors.read())
    downloads_df = frame(spark, schemas.DOWNLOADS, [("1", at(2), 410, None)])
    monkeypatch.setattr(
        HashPartitionedTable,
        "remove",
        lambda self, keys: (
            1 / 0 if self is lake.chunks else original_remove(self, keys)
        ),
    )
    with pytest.raises(ZeroDivisionError):
        withdrawals.withdraw_gone_reports(lake, downloads_df)
    monkeypatch.undo()
    assert rows(withdrawals.withdraw_gone_reports(lake, downloads_df)) == [
        ("1", 2, 3, 0)
    ]
    remaining_counts_df = withdrawals.count_rows_per_report(
        lake.reports.read(), lake.chunks.read(), lake.vectors.read()
    )
    assert rows(remaining_counts_df) == [(None, 0, 3, 0), ("2", 2, 3, 1)]
    assert (
        rows(index.read().members, "ref_id")
        == rows(quantized_store.restored(), "ref_id")
        == [("2_0000",)]
    )


def test_report_is_gone_only_if_all_latest_downloads_return_404_or_410(spark):
    status_history_by_url = {
        "gone": [(1, 200), (2, 404), (2, 410)],
        "back": [(1, 404), (2, 200)],
        "unsure": [(2, 404), (2, None)],
        "failing": [(2, 500)],
        "unfetched": [],
        "": [(2, 404)],
    }
    downloads = [
        (url, at(day), status, None)
        for url, history in status_history_by_url.items()
        for day, status in history
    ]
    reports_df = frame(
        spark,
        "doc_id string, txt_url string",
        [(f"of {url}", url) for url in [*status_history_by_url, None]],
    )
    assert rows(
        reports.find_gone_reports(
            reports_df, frame(spark, schemas.DOWNLOADS, downloads)
        )
    ) == [("of gone",)]
