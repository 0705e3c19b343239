"""A versioned Parquet table that can be replaced while it is being read."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tracksieve.sources.files import (
    VERSION_DIRS,
    read_json_document,
    overwrite_output,
    write_json_document,
)

_VERSION_FILE = "_edition.json"


@dataclass(frozen=True)
class TableVersion:
    """A committed version of a published table."""

    number: int
    path: str
    schema: StructType
    note: Any


@dataclass(frozen=True)
class PublishedTable:
    """A table whose versions alternate between two directories (blue/green).

    Each version is written to the inactive directory and then committed with a metadata file, so
    an interrupted write leaves the previous version readable. Nothing is renamed, which suits
    object stores, and at most two versions are retained. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str

    def current(self) -> TableVersion | None:
        """Return the latest committed version, or None if there is none."""
        versions = [
            TableVersion(
                metadata["number"],
                version_dir,
                StructType.fromJson(metadata["schema"]),
                metadata["note"],
            )
            for version_dir in self._folders()
            if (
                metadata := read_json_document(
                    self.spark, f"{version_dir}/{_VERSION_FILE}"
                )
            )
        ]
        return max(versions, key=lambda version: version.number, default=None)

    def read(self) -> DataFrame:
        """Read the current version."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return self.spark.read.schema(version.schema).parquet(version.path)

    def replace(self, df: DataFrame, note: Any = None) -> None:
        """Publish a new version with a JSON note. ``df`` may derive from the current version."""
        current_version = self.current()
        target_dir = next(
            path
            for path in self._folders()
            if current_version is None or path != current_version.path
        )
        overwrite_output(df, target_dir, "parquet")
        version_number = current_version.number + 1 if current_version else 1
        metadata = {
            "number": version_number,
            "schema": df.schema.jsonValue(),
            "note": note,
        }
        write_json_document(self.spark, f"{target_dir}/{_VERSION_FILE}", metadata)

    def _folders(self) -> list[str]:
        return [f"{self.path}/{name}" for name in VERSION_DIRS]
