"""A versioned table store with atomic multi-table commits.

Every table write goes to a new subfolder. A numbered JSON manifest, written last, lists the
subfolders that make up a version, and readers use the highest-numbered manifest. A job that fails
before publishing therefore has no effect on readers. Nothing is ever overwritten, and a process
deletes only superseded subfolders that it wrote itself.
"""

from __future__ import annotations

import copy
import json
import re
from collections import Counter
from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfscout.sources.files import Location, ManagedFolder

_PART_PATTERN = re.compile(r"part=v\d+-[0-9a-f]+")
# Subfolders written by this process, keyed by URI.
_WRITTEN_FOLDERS: dict[str, ManagedFolder] = {}
# Maps each compressed output format to its Spark format name and codec.
_FORMAT_CODECS = {"parquet": ("parquet", "zstd"), "json.gz": ("json", "gzip")}


class Store:
    """Versioned tables under one root folder. Supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def latest_version(self) -> int:
        """Return the latest version number, or 0 if there is none. Versions are consecutive."""
        latest, step = 0, 1
        while step:
            if self.manifest(latest + step).exists():
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load the snapshot for the given version, defaulting to the latest."""
        version = version or max(self.latest_version(), 1)
        manifest = json.loads(
            self.manifest(version).require("a published version").read_text()
        )
        return Snapshot(self, version, manifest["tables"], manifest["properties"])

    def draft(self) -> Draft:
        """Start a draft of the next version, based on the latest snapshot."""
        version = self.latest_version()
        return Draft(self.snapshot(version) if version else Snapshot(self, 0, {}, {}))

    def annotate(self, **properties: Any) -> None:
        """Publish a metadata-only version that updates the given properties."""
        draft = self.draft()
        draft.properties.update(properties)
        draft.publish()

    def reclaim(
        self, tables: Collection[str] | None = None, keep_versions: int = 1
    ) -> Counter[str]:
        """Delete the :meth:`superseded_folders` this process wrote; return bytes freed per table.

        Readers of older versions must have finished. An interrupted call is safe to retry. Folders
        written by other processes must be cleaned up externally.
        """
        freed_bytes = Counter()
        for path in self.superseded_folders(tables, keep_versions):
            if managed_folder := _WRITTEN_FOLDERS.get(Location(self.spark, path).uri):
                freed_bytes[path.split("/")[-2]] += managed_folder.size()
                managed_folder.remove()
                del _WRITTEN_FOLDERS[managed_folder.uri]
        return freed_bytes

    def superseded_folders(
        self, tables: Collection[str] | None = None, keep_versions: int = 1
    ) -> list[str]:
        """List the subfolders of ``tables`` (default: all) that no retained version references."""
        if keep_versions < 1:
            raise ValueError("The newest version must be kept")
        latest = self.latest_version()
        retained = map(
            self.snapshot, range(max(latest - keep_versions, 0) + 1, latest + 1)
        )
        live_paths = {
            path
            for snapshot in retained
            for name in snapshot.tables
            for path in snapshot.folders(name)
        }
        table_names = (
            Location(self.spark, self.root).children() if tables is None else tables
        )
        return [
            path
            for name in table_names
            for path in self.held_folders(name)
            if path not in live_paths
        ]

    def held_folders(self, table: str) -> list[str]:
        """List all of a table's subfolders in storage, including superseded ones."""
        parent = Location(self.spark, f"{self.root}/{table}")
        return [
            f"{parent.path}/{name}"
            for name in parent.children()
            if _PART_PATTERN.fullmatch(name)
        ]

    def manifest(self, version: int) -> Location:
        """Return the location of a version's manifest file."""
        return Location(self.spark, f"{self.root}/_versions/{version:010d}.json")


class Snapshot:
    """One version of a store, which remains readable while later versions are published."""

    def __init__(
        self,
        store: Store,
        version: int,
        tables: dict[str, Any],
        properties: dict[str, Any],
    ):
        self.store = store
        self.version = version
        self.tables = tables
        self.properties = properties

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def folders(self, table: str) -> list[str]:
        """List the folders that contain the table's data files."""
        if table not in self:
            raise FileNotFoundError(f"{self.store.root} holds no table '{table}'")
        return [self._folder(table, part) for part in self.tables[table]["parts"]]

    def size(self, table: str) -> int:
        """Return the total size of the table's files in bytes."""
        return sum(self.tables[table]["parts"].values())

    def read(self, table: str) -> DataFrame:
        """Read the table with the schema it was written with."""
        return self._scan(table, self.folders(table))

    def _folder(self, table: str, part: str) -> str:
        return f"{self.store.root}/{table}/part={part}"

    def _scan(self, table: str, folders: list[str]) -> DataFrame:
        metadata = self.tables[table]
        schema = StructType.fromJson(metadata["schema"])
        base = f"{self.store.root}/{table}"
        df = self.store.spark.read.load(
            folders, metadata["format"], schema, basePath=base
        )
        return df.select(*schema.names)


class Draft(Snapshot):
    """An uncommitted version, invisible to readers until :meth:`publish` is called."""

    def __init__(self, base: Snapshot):
        tables, properties = copy.deepcopy((base.tables, base.properties))
        super().__init__(base.store, base.version + 1, tables, properties)
        self.base = base

    def write(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        fmt: str = "parquet",
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the rows read back from storage."""
        self.forget(table)
        return self.append(table, df, partition_by, fmt)

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        fmt: str = "parquet",
    ) -> DataFrame:
        """Append ``df`` to the table and return the new rows read back from storage."""
        root = Location(self.store.spark, self.store.root)
        folder = root.new_child(f"{table}/part=v{self.version}-")
        part = folder.path.rsplit("=", 1)[1]
        _WRITTEN_FOLDERS[folder.uri] = folder
        fmt, codec = _FORMAT_CODECS.get(fmt, (fmt, "none"))
        writer = df.write.format(fmt).options(ignoreNullFields=False, compression=codec)
        writer.save(folder.path, partitionBy=list(partition_by) or None)
        metadata = {
            "format": fmt,
            "schema": df.schema.jsonValue(),
            "folders": list(partition_by),
        }
        self.tables.setdefault(table, metadata | {"parts": {}})["parts"][
            part
        ] = folder.size()
        return self._scan(table, [folder.path])

    def merge_parts(self, table: str, max_parts: int) -> None:
        """Compact a table's smallest subfolders into one, leaving at most ``max_parts``."""
        metadata = self.tables[table]
        smallest_parts = sorted(
            metadata["parts"], key=metadata["parts"].get, reverse=True
        )[max_parts - 1 :]
        if len(smallest_parts) > 1:
            df = self._scan(
                table, [self._folder(table, part) for part in smallest_parts]
            )
            self.append(table, df, metadata["folders"], metadata["format"])
            for part in smallest_parts:
                del metadata["parts"][part]

    def forget(self, *tables: str) -> None:
        """Drop tables from this version. Their files remain for readers of earlier versions."""
        for table in tables:
            self.tables.pop(table, None)

    def publish(self) -> Snapshot:
        """Atomically commit this version, making it visible to readers."""
        manifest = json.dumps({"tables": self.tables, "properties": self.properties})
        self.store.manifest(self.version).create_text(manifest)
        return Snapshot(self.store, self.version, **json.loads(manifest))


def publish_table(
    df: DataFrame, root: str, table: str, fmt: str = "parquet"
) -> DataFrame:
    """Replace one table in the store at ``root`` and return it read back from storage."""
    draft = Store(df.sparkSession, root).draft()
    stored_df = draft.write(table, df, fmt=fmt)
    draft.publish()
    return stored_df
