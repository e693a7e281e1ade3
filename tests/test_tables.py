from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import StructType

from econlake import session
from econlake.sources import tables
from econlake.sources.tables import Table, last_written
from tests.support import frame, rows

TABLE_SCHEMA = "id string, amount int"


@pytest.fixture
def table(spark, tmp_path):
    merge_fn = partial(last_written, key=["id"])
    return Table(
        spark,
        str(tmp_path / "a table"),
        StructType.fromDDL(TABLE_SCHEMA),
        key=("id",),
        merge=merge_fn,
    )


def test_missing_table_reads_as_empty(spark, table):
    assert not table.exists()
    assert table.read().columns == ["id", "amount"]
    assert (
        rows(table.read())
        == rows(table.lookup(frame(spark, "id string", [("a",)])))
        == []
    )


def test_upsert_replaces_all_rows_for_matching_keys_only(spark, table):
    table.replace(
        frame(spark, TABLE_SCHEMA, [("a", 1), ("a", 2), ("b", 3), ("b", 3), (None, 4)])
    )
    table.append(frame(spark, TABLE_SCHEMA, [("a", 5), ("c", 6), ("c", 7)]))
    table.append(frame(spark, TABLE_SCHEMA, [("c", 8), (None, 9)]))
    expected = [(None, 9), ("a", 5), ("b", 3), ("b", 3), ("c", 8)]
    assert rows(table.read()) == expected
    keys_df = frame(spark, "id string", [("b",), (None,), ("z",)])
    assert rows(table.lookup(keys_df)) == [(None, 9), ("b", 3), ("b", 3)]

    table.compact()
    assert len(table.folders()) == 1
    assert rows(table.read()) == expected


def test_incremental_compaction_bounds_append_count_and_preserves_rows(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_APPENDS", 3)
    expected = {"base": 0, "0": 0}
    table.replace(frame(spark, TABLE_SCHEMA, list(expected.items())))
    for batch_id, batch_size in enumerate((3_000, 1, 2, 1, 9_000, 1), 1):
        batch = {str(n): batch_id for n in range(batch_size)}
        table.append(
            frame(spark, TABLE_SCHEMA, list(batch.items())).coalesce(1),
            f"batch-{batch_id}",
        )
        table.fold()
        expected |= batch
        assert len(table.folders()) <= 3
    assert dict(rows(table.read())) == expected
    assert table.read().count() == len(expected)
    assert table.has("batch-2")


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(frame(spark, TABLE_SCHEMA, [("a", 1)]))
    failing_col = when(col("id") == 99, raise_error("stopped")).otherwise(0)
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(
            spark.range(100, numPartitions=4).select(
                col("id").cast("string"), failing_col.alias("amount")
            )
        )
    assert rows(table.read()) == [("a", 1)]
    table.append(frame(spark, TABLE_SCHEMA, [("b", 2)]))
    assert rows(table.read()) == [("a", 1), ("b", 2)]


def test_files_without_commit_marker_are_ignored(spark, table):
    table.replace(frame(spark, TABLE_SCHEMA, [("a", 1)]))
    frame(spark, TABLE_SCHEMA, [("unfinished", 0)]).write.parquet(
        f"{table.path}/commit=000000002"
    )
    table.append(frame(spark, TABLE_SCHEMA, [("b", 2)]))
    assert rows(table.read()) == [("a", 1), ("b", 2)]


def test_append_is_idempotent_per_label(spark, table):
    assert table.append(frame(spark, TABLE_SCHEMA, [("a", 1)]), "batch-11")
    assert not table.append(frame(spark, TABLE_SCHEMA, [("a", 2)]), "batch-11")
    assert not table.has("batch-1")
    assert rows(table.read()) == [("a", 1)]
    with pytest.raises(ValueError):
        table.append(table.read(), "../elsewhere")


def test_replace_retains_old_files_and_preserves_reader_snapshots(spark, table):
    table.replace(frame(spark, TABLE_SCHEMA, [("a", 1)]))
    snapshot_df = table.read()
    original_files = set(Path(table.path).rglob("*"))
    table.replace(snapshot_df.withColumn("amount", col("amount") + 1))
    assert (rows(snapshot_df), rows(table.read())) == ([("a", 1)], [("a", 2)])
    assert original_files <= set(Path(table.path).rglob("*"))


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = session.new_scratch_path(spark, "x")
    second = session.new_scratch_path(spark, "x")
    assert first != second
    assert first.startswith(
        spark.conf.get(session.CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://cluster.example:7077", "local-cluster[3,2,1024]"]
)
def test_scratch_path_requires_shared_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, applicationId="app"
    )
    with pytest.raises(ValueError, match=session.CHECKPOINT_DIR_KEY):
        session.new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "x")
    configured_spark = SimpleNamespace(
        conf={session.CHECKPOINT_DIR_KEY: "hdfs:///shared/"}, sparkContext=context
    )
    assert session.new_scratch_path(configured_spark, "x").startswith(
        "hdfs:///shared/econlake-app/x-"
    )


def test_explicit_settings_override_session_defaults(spark):
    assert (
        spark.conf.get("spark.sql.session.timeZone")
        != session.DEFAULT_SETTINGS["spark.sql.session.timeZone"]
    )
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_collect_if_small_respects_row_limit(spark):
    assert session.collect_if_small(spark.range(5), 5).num_rows == 5
    assert session.collect_if_small(spark.range(6), 5) is None
