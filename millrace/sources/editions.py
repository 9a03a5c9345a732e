"""Versioned tables, published as a sequence of complete snapshots in plain Parquet.

Each snapshot folder is written under a hidden name and then renamed, so an interrupted write leaves
the latest snapshot intact. The folder name records which input batch it added. Older snapshots are
retained for active readers. Concurrent writers are not supported.
"""

import hashlib
import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.sources.files import SharedPath
from millrace.sources.workspace import read_parquet_with_schema, write_table

_FOLDER_NAME = re.compile(r"\d{8}-.*")


class Snapshot(NamedTuple):
    """A folder of tables, each with a schema file, as an empty table may have no data files."""

    spark: SparkSession
    folder: SharedPath

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and its schema, and return a DataFrame that reads it back."""
        write_table(df, str(self.folder / table), partition_by)
        (self.folder / f"{table}/_schema.json").publish(df.schema.json().encode())
        return self.read(table)

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(
            json.loads((self.folder / f"{table}/_schema.json").read_bytes())
        )

    def read(self, table: str) -> DataFrame:
        return read_parquet_with_schema(
            self.spark, self.schema(table), str(self.folder / table)
        )


def _unique_suffix(name: str) -> str:
    """Return a folder suffix made of a readable slug of `name` and a hash for uniqueness."""
    slug = re.sub("[^A-Za-z0-9]+", "_", name)[:40]
    return f"-{slug}-{hashlib.sha256(name.encode()).hexdigest()[:16]}"


class SnapshotStore:
    """The snapshots under a folder, in publication order."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = SharedPath(spark, folder)

    def _names(self) -> list[str]:
        return [name for name in self._folder.names() if _FOLDER_NAME.fullmatch(name)]

    def has(self, name: str) -> bool:
        """Return whether a snapshot with this name has been published."""
        return any(
            folder_name.endswith(_unique_suffix(name)) for folder_name in self._names()
        )

    def latest(self) -> Snapshot | None:
        names = self._names()
        return Snapshot(self._spark, self._folder / names[-1]) if names else None

    def read_all(self, table: str) -> DataFrame:
        """Read a table's rows across all snapshots. At least one snapshot must exist."""
        paths = [f"{self._folder}/{name}/{table}" for name in self._names()]
        return read_parquet_with_schema(
            self._spark, self.latest().schema(table), *paths
        )

    @contextmanager
    def publishing(self, name: str) -> Iterator[Snapshot]:
        """Yield a hidden staging snapshot to write to, and publish it as the latest on success."""
        names = self._names()
        version = int(names[-1].partition("-")[0]) + 1 if names else 0
        with (
            self._folder / f"{version:08d}{_unique_suffix(name)}"
        ).drafted() as staging_path:
            yield Snapshot(self._spark, staging_path)
