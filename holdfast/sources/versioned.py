"""Versioned outputs with atomic commits.

Each write goes to a new directory and becomes visible only once a numbered manifest references it, so
an interrupted job leaves the previous version intact and readers never see a partial write. Nothing is
deleted: old manifests and directories not referenced by the latest manifest can be expired later.
"""

import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit, max_by, struct
from pyspark.sql.types import StructType

from holdfast.sources import files

_MANIFESTS_DIR = "_manifests"
_WRITE_ID_COLUMN = "write_id"
_WITHDRAWN = "_withdrawn"

# Each upsert adds a directory. Once there are this many, the newer ones are compacted.
MAX_LIVE_FOLDERS = 16
# Manifests are sharded into directories of this size so that opening a table never lists its full history.
MANIFESTS_PER_FOLDER = 256


def is_versioned(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has a manifest log."""
    return files.exists(spark, f"{path}/{_MANIFESTS_DIR}")


class ManifestLog:
    """Manifest log for a path, as of when it was opened. A commit fails if another writer has committed since."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._number = self._newest_number()
        self.manifest = (
            files.read_json(spark, self._manifest_path(self._number))
            if self._number
            else {"folders": []}
        )

    @property
    def folders(self) -> list[str]:
        """The data directories of the current version, oldest first."""
        return [f"{self.path}/{name}" for name in self.manifest["folders"]]

    def new_folder(self) -> str:
        """Return a unique directory path that sorts after all committed directories."""
        return (
            f"{self.path}/{_WRITE_ID_COLUMN}={self._number + 1:010d}-{uuid.uuid4().hex}"
        )

    def commit(self, folders: Sequence[str], **metadata: Any) -> None:
        """Commit ``folders`` as the current version."""
        manifest = {
            "folders": [folder.rpartition("/")[2] for folder in folders],
            **metadata,
        }
        files.write_json(
            self.spark, self._manifest_path(self._number + 1), manifest, replace=False
        )
        self._number += 1
        self.manifest = manifest

    def _manifest_path(self, number: int) -> str:
        return f"{self.path}/{_MANIFESTS_DIR}/{number // MANIFESTS_PER_FOLDER:07d}/{number:010d}.json"

    def _newest_number(self) -> int:
        for shard in reversed(
            files.children(self.spark, f"{self.path}/{_MANIFESTS_DIR}")
        ):
            if file_names := files.children(
                self.spark, f"{self.path}/{_MANIFESTS_DIR}/{shard}"
            ):
                return int(file_names[-1].removesuffix(".json"))
        return 0


class VersionedTable:
    """A Parquet table with atomic replace and, given a ``key``, atomic upsert."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()):
        self._versions = ManifestLog(spark, path)
        self.key = list(key) or self._versions.manifest.get("key", [])

    @property
    def exists(self) -> bool:
        """Whether the table has a committed version."""
        return bool(self._versions.folders)

    @property
    def notes(self) -> dict[str, Any]:
        """Custom metadata that writers committed with their data."""
        return self._versions.manifest.get("notes", {})

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the stream writing to this table has committed ``batch_id`` or a later batch."""
        return "batch_id" in self.notes and batch_id <= self.notes["batch_id"]

    def read(self) -> DataFrame:
        """Read the current version. Filters on key columns are pushed down to the Parquet scan."""
        if not self.exists:
            raise FileNotFoundError(
                f"no table has been written to {self._versions.path}"
            )
        folders = self._versions.folders
        if len(folders) == 1:
            return self._versions.spark.read.schema(self._schema).parquet(*folders)
        return (
            self._newest_per_key(folders)
            .filter(isnull(_WITHDRAWN))
            .select(*self._schema.names)
        )

    def replace(self, rows: DataFrame) -> "VersionedTable":
        """Overwrite the table with ``rows``."""
        return self._commit(rows, rows.schema, keep=[], notes={})

    def upsert(
        self, rows: DataFrame, *, replacing: Column | None = None, **notes: Any
    ) -> "VersionedTable":
        """Upsert ``rows``, which must be unique by key.

        Existing rows that match ``replacing`` and whose keys are not in ``rows`` are deleted with tombstones.
        The ``notes`` metadata is committed atomically with the data.
        """
        if not self.key:
            raise ValueError(
                f"the table at {self._versions.path} has no key to upsert by"
            )
        if len(self._versions.folders) >= MAX_LIVE_FOLDERS:
            self._merge_newer_folders()
        changes_df = rows
        if replacing is not None and self.exists:
            stale_keys_df = (
                self.read()
                .filter(replacing)
                .select(*self.key)
                .join(rows, self.key, "left_anti")
            )
            changes_df = rows.unionByName(
                stale_keys_df.withColumn(_WITHDRAWN, lit(True)),
                allowMissingColumns=True,
            )
        return self._commit(
            changes_df, rows.schema, keep=self._versions.folders, notes=notes
        )

    def insert_new(self, rows: DataFrame) -> "VersionedTable":
        """Insert rows whose keys are not in the table yet, leaving existing rows unchanged."""
        if self.exists:
            rows = rows.join(self.read(), self.key, "left_anti").select(*rows.columns)
        return self.upsert(rows)

    @property
    def _schema(self) -> StructType:
        return StructType.fromJson(self._versions.manifest["schema"])

    def _newest_per_key(self, folders: Sequence[str]) -> DataFrame:
        read_schema = self._schema.add(_WITHDRAWN, "boolean").add(
            _WRITE_ID_COLUMN, "string"
        )
        df = (
            self._versions.spark.read.schema(read_schema)
            .option("basePath", self._versions.path)
            .parquet(*folders)
        )
        values = struct(
            *[name for name in self._schema.names if name not in self.key], _WITHDRAWN
        )
        return (
            df.groupBy(*self.key)
            .agg(max_by(values, _WRITE_ID_COLUMN).alias("newest"))
            .select(*self.key, "newest.*")
        )

    def _merge_newer_folders(self) -> None:
        """Compact newer directories, including an older one only once they reach its size, to limit write amplification."""
        folders = self._versions.folders
        sizes = [files.size(self._versions.spark, folder) for folder in folders]
        num_retained = len(folders) // 2
        while num_retained and sizes[num_retained - 1] <= sum(sizes[num_retained:]):
            num_retained -= 1
        compacted_df = (
            self._newest_per_key(folders[num_retained:])
            if num_retained
            else self.read()
        )
        self._commit(
            compacted_df.sortWithinPartitions(*self.key),
            self._schema,
            keep=folders[:num_retained],
            notes={},
        )

    def _commit(
        self,
        changes_df: DataFrame,
        schema: StructType,
        keep: Sequence[str],
        notes: dict,
    ) -> "VersionedTable":
        folder = self._versions.new_folder()
        changes_df.write.parquet(folder)
        self._versions.commit(
            [*keep, folder],
            key=self.key,
            schema=schema.jsonValue(),
            notes=self.notes | notes,
        )
        return self
