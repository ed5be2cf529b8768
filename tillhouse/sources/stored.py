"""Versioned Parquet tables with atomic commits.

Plain Parquet cannot be overwritten by a query that reads it, and a failed overwrite leaves a partial table. Every
write therefore goes to a new folder, and a small manifest, committed last, lists the folders in the new table
version. Readers see either the old snapshot or the new one, never a mix. Nothing is ever deleted::

    PATH/data/write=000002-5f0c1a9e/fiscalyearmonthkey=20262709/*.parquet
    PATH/manifests/000002.json
"""

import json
import math
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Mapping
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Compact once a partition has this many folders in one size tier. Folders below the minimum size share a tier.
FOLD_AT = 8
_MIN_FOLDER_BYTES = 32 * 1024


def gathered(rows: DataFrame, partition_by: str | None) -> DataFrame:
    """Rebalance rows before a write, by the partition column if given, to avoid producing many small files.

    Spark splits a large partition across several tasks.
    """
    return (
        rows.hint("rebalance", partition_by) if partition_by else rows.hint("rebalance")
    )


class StoredTable:
    """A table at ``path``, optionally partitioned by a non-null integer column.

    An instance sees the snapshot from when it was opened, plus its own writes. A table has one writer at a time:
    a write fails if another writer has committed in the meantime. Writes may add or omit columns; rows that were
    written without a column return null for it.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._files = _TextFileStore(spark, self.path)
        manifests = [
            name for name in self._files.names("manifests") if name.endswith(".json")
        ]
        self.version = max(
            (int(name.removesuffix(".json")) for name in manifests), default=0
        )
        self._manifest = {
            "partition_by": partition_by,
            "columns": {},
            "folders": [],
            "progress": {},
        }
        if self.exists:
            self._manifest = json.loads(
                self._files.read(f"manifests/{self.version:06d}.json")
            )
        if partition_by not in (None, self.partition_by):
            raise ValueError(
                f"{self.path} is partitioned by {self.partition_by}, not by {partition_by}"
            )

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def partition_by(self) -> str | None:
        return self._manifest["partition_by"]

    @property
    def progress(self) -> Mapping[str, Any]:
        """Load progress metadata recorded by jobs, committed atomically with the data."""
        return self._manifest["progress"]

    def partitions(self, min_writes: int = 1) -> set[int]:
        """Return the partition values that contain rows from at least ``min_writes`` writes."""
        write_counts = Counter(
            folder["partition"] for folder in self._manifest["folders"]
        )
        return {value for value, count in write_counts.items() if count >= min_writes}

    def read(
        self, partitions: Collection[int] | None = None, *, after_version: int = 0
    ) -> DataFrame:
        """Read the table, optionally limited to the given partitions or to data written after ``after_version``."""
        if not self.exists:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        folders = [
            folder
            for folder in self._manifest["folders"]
            if folder["version"] > after_version
        ]
        return self._read(
            [
                folder
                for folder in folders
                if partitions is None or folder["partition"] in partitions
            ]
        )

    def _read(self, folders: list[dict]) -> DataFrame:
        columns = self._manifest["columns"]
        paths = [f"{self.path}/{folder['path']}" for folder in folders]
        if not paths:
            return self.spark.range(0).select(
                *(lit(None).cast(dtype).alias(name) for name, dtype in columns.items())
            )
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
        return (
            self.spark.read.schema(schema)
            .option("basePath", f"{self.path}/data")
            .parquet(*paths)
            .select(*columns)
        )

    def append(self, rows: DataFrame, **progress: Any) -> None:
        """Append the rows to the table."""
        self._commit(rows, self._manifest["folders"], progress)

    def replace(self, rows: DataFrame, **progress: Any) -> Self:
        """Overwrite the table's data and schema. The new rows may be derived from the table itself."""
        self._commit(rows, [], progress)
        return self

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[int], **progress: Any
    ) -> None:
        """Overwrite the given partitions with the rows. The files of other partitions are not touched."""
        retained = [
            folder
            for folder in self._manifest["folders"]
            if folder["partition"] not in partitions
        ]
        self._commit(rows, retained, progress)

    def fold(
        self, combine: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """Compact appended folders. ``combine`` may aggregate their rows, and must be associative and commutative.

        Compaction is size-tiered, so a row is rewritten once each time its folder grows by a factor of ``FOLD_AT``,
        small appends never cause a large folder to be rewritten, and the number of active folders stays low.
        """
        eligible_partitions = self.partitions(FOLD_AT)
        tiers = defaultdict(list)
        for folder in self._manifest["folders"]:
            if folder["partition"] in eligible_partitions:
                size_ratio = max(
                    self._files.size(folder["path"]) / _MIN_FOLDER_BYTES, 1
                )
                tiers[
                    folder["partition"], math.ceil(math.log(size_ratio, FOLD_AT))
                ].append(folder)
        to_compact = [
            folder for tier in tiers.values() if len(tier) >= FOLD_AT for folder in tier
        ]
        if to_compact:
            retained = [
                folder
                for folder in self._manifest["folders"]
                if folder not in to_compact
            ]
            rows = gathered(combine(self._read(to_compact)), self.partition_by)
            self._commit(
                rows,
                retained,
                {},
                written_in=max(folder["version"] for folder in to_compact),
            )

    def unused_folders(self) -> list[str]:
        """List folders of replaced or uncommitted writes, which a retention job may delete while no job is running."""
        active_paths = {folder["path"] for folder in self._manifest["folders"]}
        active_writes = {path.split("/")[1] for path in active_paths}
        unused_paths = []
        for name in self._files.names("data"):
            folders = (
                self._folders(f"data/{name}").values()
                if name in active_writes
                else [f"data/{name}"]
            )
            unused_paths += [
                f"{self.path}/{folder}"
                for folder in folders
                if folder not in active_paths
            ]
        return sorted(unused_paths)

    def _folders(self, write_path: str) -> dict[int | None, str]:
        """Return the folders created by one write, keyed by partition value."""
        if self.partition_by is None:
            return {None: write_path}
        prefix = f"{self.partition_by}="
        names = [
            name for name in self._files.names(write_path) if name.startswith(prefix)
        ]
        return {
            int(name.removeprefix(prefix)): f"{write_path}/{name}" for name in names
        }

    def _commit(
        self,
        rows: DataFrame,
        retained: list[dict],
        progress: Mapping[str, Any],
        written_in: int = 0,
    ) -> None:
        """Commit a new version. Compacted rows keep their ``written_in`` version so they are not treated as new."""
        columns = dict(self._manifest["columns"]) if retained else {}
        for name, dtype in rows.dtypes:
            if columns.setdefault(name, dtype) != dtype:
                raise ValueError(
                    f"{name} is {dtype}, but {columns[name]} in the rows that stay in {self.path}"
                )
        version = self.version + 1
        write_path = f"data/write={version:06d}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(f"{self.path}/{write_path}", partitionBy=self.partition_by)
        folders = self._folders(write_path).items()
        added = [
            {"path": path, "partition": value, "version": written_in or version}
            for value, path in folders
        ]
        manifest = {
            "partition_by": self.partition_by,
            "columns": columns,
            "folders": retained + added,
            "progress": {**self.progress, **progress},
        }
        self._files.create(f"manifests/{version:06d}.json", json.dumps(manifest))
        self.version, self._manifest = version, manifest


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path, using the Hadoop file system that Spark resolves for it."""
    return _TextFileStore(spark, path).exists("")


class _TextFileStore:
    """Reads and writes small text files under a root folder through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _path(self, name: str):
        return self._hadoop_path(f"{self._root}/{name}")

    def exists(self, name: str) -> bool:
        return self._system.exists(self._path(name))

    def names(self, folder: str) -> list[str]:
        if not self.exists(folder):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        ]

    def size(self, folder: str) -> int:
        return self._system.getContentSummary(self._path(folder)).getLength()

    def read(self, name: str) -> str:
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._path(name)):
            raise FileExistsError(
                f"Another job has written {self._root}/{name} in the meantime"
            )
