"""Tables that collect row and null counts at write time."""

import json
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from econlake.sources import files
from econlake.sources.tables import Table

_COUNTS_FILE = "_counts.json"


class TableCounts(NamedTuple):
    """A table's row count and per-column null counts."""

    rows: int
    nulls: dict[str, int]


@dataclass(frozen=True)
class CountedTable(Table):
    """A table that stores the counts observed during each write alongside its data files.

    The metrics are collected in the write's final stage, where Spark counts each partition once
    even if its task is retried. They are saved before the commit, so they are never stale.
    """

    def counts(self) -> TableCounts:
        """Return the current counts. Scans only if the table has appends since its last full write or no saved counts."""
        snapshot = self._live()
        if snapshot.base and not snapshot.appends:
            counts_path = f"{self._folder(snapshot.base[0])}/{_COUNTS_FILE}"
            if files.exists(self.spark, counts_path):
                return _to_table_counts(
                    json.loads(files.read_text(self.spark, counts_path))
                )
        return _to_table_counts(self.read().agg(*self._counters()).first().asDict())

    def _write_folder(self, df: DataFrame) -> str:
        observation = Observation()
        commit_id = super()._write_folder(
            self._declared(df).observe(observation, *self._counters())
        )
        files.create_marker(
            self.spark,
            f"{self._folder(commit_id)}/{_COUNTS_FILE}",
            json.dumps(observation.get),
        )
        return commit_id

    def _counters(self) -> list[Column]:
        return [F.count(name).alias(name) for name in ("*", *self.schema.names)]


def _to_table_counts(non_null_counts: dict[str, int]) -> TableCounts:
    row_count = non_null_counts.pop("*")
    return TableCounts(
        row_count, {name: row_count - count for name, count in non_null_counts.items()}
    )
