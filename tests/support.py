"""Helpers for building small test tables and comparing results."""

import json
import math
import os
from collections import defaultdict
from datetime import datetime, timezone
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from econlake import schemas
from econlake.operators.star import Catalogs
from econlake.sources.serving_stores import JdbcStore

JSON_COLUMNS = ("record", "entry")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def at(
    day: int, hour: int = 0, minute: int = 0, month: int = 1, year: int = 2025
) -> datetime:
    return datetime(year, month, day, hour, minute, tzinfo=timezone.utc)


def vector(*components: float) -> list[float]:
    """Return the given components zero-padded to a 768-dimensional vector."""
    return [*components] + [0.0] * (768 - len(components))


def frame(spark, schema: StructType | str, data: list[dict | tuple]) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in data
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_catalogs(spark, countries: list[str], indicators: list[str]) -> Catalogs:
    return Catalogs(
        frame(
            spark,
            schemas.COUNTRY_CATALOG,
            [{"country_code": code} for code in countries],
        ),
        frame(
            spark,
            schemas.INDICATOR_CATALOG,
            [{"indicator_code": code} for code in indicators],
        ),
    )


def make_jdbc_store(spark, schema: str) -> JdbcStore:
    """Create a store backed by in-memory Derby, which ships with Spark and runs embedded, so it needs no server or port."""
    spark.conf.set(
        "spark.sql.catalog.served",
        "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog",
    )
    spark.conf.set(
        "spark.sql.catalog.served.url", "jdbc:derby:memory:served;create=true"
    )
    return JdbcStore(spark, "served", schema)


def write_inputs(folder: Path, **tables: list[dict]) -> str:
    """Write the input tables as Parquet and return the directory path. Unspecified tables are written empty."""
    for name, schema in schemas.INPUTS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values), key=_sort_key)


def run_sql(folder: str, sql: str) -> pa.Table:
    return pa.table(_get_connection(folder).sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables match on the expected columns, ignoring row order. Floats use a 1e-9 relative tolerance; JSON is compared by value."""
    columns = expected.column_names
    assert [name for name in actual.column_names if name in columns] == columns
    assert actual.num_rows == expected.num_rows
    sort_columns = sorted(
        columns, key=lambda name: pa.types.is_floating(expected[name].type)
    )
    for actual_row, expected_row in zip(
        rows(_canonicalize(actual), *sort_columns),
        rows(_canonicalize(expected), *sort_columns),
    ):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), dict(zip(sort_columns, zip(actual_row, expected_row)))


def unit_vectors(table: pa.Table, id_column: str, vector_column: str) -> dict:
    matrix = np.array(table[vector_column].to_pylist(), np.float64)
    return dict(
        zip(
            table[id_column].to_pylist(),
            matrix / np.linalg.norm(matrix, axis=1, keepdims=True),
        )
    )


def check_hits_and_get_recall(
    result, queries: dict, wanted: dict, corpus: dict, exclude_self: bool = False
) -> float:
    """Validate ranks and similarities by brute force. Return recall@k, counting ties with the exact k-th neighbor as correct."""
    hits_by_query = defaultdict(list)
    for query, rank, item, similarity in rows(result):
        hits_by_query[query].append((rank, item, similarity))
    assert set(hits_by_query) == set(queries)
    ids = list(corpus)
    matrix = np.array(list(corpus.values()))
    in_top_k = []
    for query, hits in hits_by_query.items():
        exact_similarities = dict(zip(ids, (matrix @ queries[query]).round(6)))
        if exclude_self:
            del exact_similarities[query]
        exact_top_k = sorted(exact_similarities.values(), reverse=True)[: wanted[query]]
        assert [rank for rank, _, _ in hits] == list(range(1, len(exact_top_k) + 1))
        assert len({item for _, item, _ in hits}) == len(hits)
        assert hits == sorted(hits, key=lambda hit: (-hit[2], hit[1]))
        assert all(
            similarity == pytest.approx(exact_similarities[item], abs=1e-9)
            for _, item, similarity in hits
        )
        in_top_k += [similarity >= exact_top_k[-1] - 1e-9 for _, _, similarity in hits]
    return sum(in_top_k) / len(in_top_k)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@cache
def _get_connection(folder: str):
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in schemas.INPUTS:
        path = os.path.join(folder, f"{name}.parquet")
        pattern = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
        connection.execute(f"CREATE VIEW {name} AS FROM '{pattern}'")
    return connection


def _canonicalize(table: pa.Table) -> pa.Table:
    for name in set(JSON_COLUMNS) & set(table.column_names):
        canonical_json = [
            json.dumps(json.loads(text, parse_int=float), sort_keys=True)
            for text in table[name].to_pylist()
        ]
        table = table.set_column(
            table.column_names.index(name), name, pa.array(canonical_json, pa.string())
        )
    return table


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    return (0,) if value is None else (1, value)


def _close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
