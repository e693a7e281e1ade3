"""Versioned directories for Parquet datasets that must be replaced together atomically."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

from econlake.sources import files


@dataclass(frozen=True)
class VersionedDirectory:
    """Write-once versions under `path`. Readers use the latest published one, so interrupted writes are harmless."""

    spark: SparkSession
    path: str

    def start(self) -> str:
        """Return a unique directory path for a new version."""
        return f"{self.path}/{uuid4().hex}"

    def publish(self, version_dir: str) -> None:
        """Publish a fully written directory as the current version."""
        version = int(self._latest().partition(".")[0] or 0) + 1
        files.create_marker(
            self.spark,
            f"{self.path}/_published/{version:09d}.{version_dir.rpartition('/')[2]}",
        )

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return bool(self._latest())

    def current(self) -> str:
        """Return the directory of the latest published version."""
        if not (latest_marker := self._latest()):
            raise FileNotFoundError(f"nothing has been built in {self.path}")
        return f"{self.path}/{latest_marker.partition('.')[2]}"

    def _latest(self) -> str:
        return next(
            files.list_names_descending(self.spark, f"{self.path}/_published/*"), ""
        )
