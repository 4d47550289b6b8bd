"""A versioned store of result tables with atomic multi-table commits.

Spark writes each new table, or addition to a table, to a separate directory. A small versioned index file lists the
directories that make up each table, and readers use the latest index. A job that fails before committing therefore
has no visible effect, and no job has to delete or overwrite files that concurrent readers may be using.
"""

import json
from bisect import bisect_left
from collections.abc import Collection
from copy import deepcopy
from functools import reduce
from typing import Any, Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillwise.sources.filesystem import SharedPath
from tillwise.sources.scratch import get_shared_dir

# A keyed table is fully compacted after this many upserts to keep reads cheap.
MAX_PENDING_UPSERTS = 16

# When appends leave a table with more directories than this, the smaller half of them is compacted into one.
MAX_APPENDED_FOLDERS = 64

_SPARE = "_spare"


class MissingTableError(FileNotFoundError):
    """Raised when a required table has not been delivered or built yet."""


class Store:
    """The tables under ``root`` as of the last commit seen. ``root`` defaults to a new directory in shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{get_shared_dir(spark)}/results-{uuid4().hex}").rstrip(
            "/"
        )
        self.version = self._newest_version()
        self._index = {"tables": {}, "marks": {}}
        self._last_used: dict[str, int] = {}
        if self.version:
            self._index = json.loads(self._index_file(self.version).read_text())

    def __contains__(self, name: str) -> bool:
        return name in self._index["tables"]

    def names(self) -> list[str]:
        return sorted(self._index["tables"])

    def mark(self, label: str, default: Any = None) -> Any:
        """Return the committed marker value for ``label``. Jobs use markers to detect work that is already done."""
        return self._index["marks"].get(label, default)

    def folders(self, name: str) -> list[str]:
        """Return a table's current data directories."""
        return self._folders(self._entry(name))

    def unused_folders(self) -> list[str]:
        """List directories orphaned by replaced tables and aborted transactions.

        They are safe to delete once no job is reading from or writing to the store.
        """
        parents = [
            SharedPath(self.spark, f"{self.root}/{name}")
            for name in [*self.names(), _SPARE]
        ]
        return sorted(
            {child for parent in parents for child in parent.children()}
            - self._folders_in_use()
        )

    def spare_folder(self, label: str) -> str:
        """Return a unique path for files that belong to no table, such as a staged or superseded export."""
        return f"{self.root}/{_SPARE}/{label}-{uuid4().hex[:12]}"

    def free_replaced(self, grace_commits: int) -> None:
        """Delete directories written by this instance and unreferenced for more than ``grace_commits`` commits."""
        referenced_folders = self._folders_in_use()
        for folder, last_used_version in list(self._last_used.items()):
            if folder in referenced_folders:
                self._last_used[folder] = self.version
            elif self.version - last_used_version > grace_commits:
                SharedPath(self.spark, folder).remove()
                del self._last_used[folder]

    def read(self, name: str) -> DataFrame:
        return self._scan(self._entry(name))

    def read_optional(self, name: str) -> DataFrame | None:
        return self.read(name) if name in self else None

    def read_additions(self, name: str) -> DataFrame:
        """Read the table rows written to this store, excluding external files registered with ``Change.adopt``."""
        return self._scan(self._entry(name) | {"adopted": []})

    def read_folders(self, name: str, folders: Collection[str]) -> DataFrame:
        """Read only the given ``folders`` of an append-only table."""
        if not folders:
            return self.read(name).limit(0)
        return self._scan(self._entry(name) | {"adopted": sorted(folders), "parts": []})

    def change(self) -> "Change":
        return Change(self)

    def _folders_in_use(self) -> set[str]:
        entries = [
            *self._index["tables"].values(),
            {"parts": self._index.get("pinned", [])},
        ]
        return {folder for entry in entries for folder in self._folders(entry)}

    def _entry(self, name: str) -> dict:
        if name not in self:
            raise MissingTableError(
                f"{name} was not found in {self.root}; run the job that writes it first."
            )
        return self._index["tables"][name]

    def _folders(self, entry: dict) -> list[str]:
        return entry.get("adopted", []) + [
            f"{self.root}/{part}" for part in entry["parts"]
        ]

    def _scan(self, entry: dict) -> DataFrame:
        reader = self.spark.read.schema(entry["schema"])
        base_path, *delta_paths = self._folders(entry)
        if entry.get("partition_by"):
            return reduce(
                DataFrame.unionByName, map(reader.parquet, [base_path, *delta_paths])
            )
        if "key" not in entry or not delta_paths:
            return reader.parquet(base_path, *delta_paths)
        return _apply_upserts(
            reader.parquet(base_path),
            [reader.parquet(path) for path in delta_paths],
            entry["key"],
        )

    def _index_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/_index/{version:010d}.json")

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous from 1, so no listing is needed."""
        upper_bound = 1
        while self._index_file(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self._index_file(version).exists(),
        )


class Change:
    """A transaction whose writes are not visible until ``commit``.

    As a context manager, it commits on exit unless the block raises.
    """

    def __init__(self, store: Store):
        self.store = store
        self._version = store.version + 1
        self._index = deepcopy(store._index)
        self._tables = self._index["tables"]

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            self.commit()

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table with ``df``. Like the other writes, this returns the rows read back from storage."""
        return self._write(name, df, {"parts": [], "partition_by": partition_by})

    def append(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append ``df`` to a table, creating the table if it does not exist."""
        written_df = self._write(
            name,
            df,
            self._tables.get(name, {"parts": []}) | {"partition_by": partition_by},
        )
        if len(self._tables[name]["parts"]) > MAX_APPENDED_FOLDERS:
            self._merge_small_parts(name)
        return written_df

    def upsert(self, name: str, df: DataFrame, key: str) -> DataFrame:
        """Upsert ``df``, which must be unique on ``key``, replacing any stored rows with the same key."""
        written_df = self._write(
            name, df, self._tables.get(name, {"parts": []}) | {"key": key}
        )
        if len(self._tables[name]["parts"]) > MAX_PENDING_UPSERTS:
            self.replace(name, self.store._scan(self._tables[name]))
        return written_df

    def adopt(self, name: str, folders: list[str], schema: str) -> None:
        """Register external Parquet files as a table. The files are read in place and never modified."""
        self._tables[name] = {"adopted": folders, "parts": [], "schema": schema}

    def withdraw(self, name: str) -> None:
        """Drop a table if it exists, without deleting its files."""
        self._tables.pop(name, None)

    def replace_files(self, name: str) -> str:
        """Return a new path for caller-written files, such as a model, that replace ``name`` on commit."""
        part = self._new_part(name)
        self._tables[name] = {"parts": [part]}
        return f"{self.store.root}/{part}"

    def pin(self, name: str) -> str:
        """Protect a table's only directory from cleanup, even after the table is replaced, and return its path."""
        (part,) = self._tables[name]["parts"]
        self._index.setdefault("pinned", []).append(part)
        return f"{self.store.root}/{part}"

    def mark(self, label: str, value: Any = True) -> None:
        self._index["marks"][label] = value

    def commit(self) -> None:
        """Publish all writes atomically. Raises ``FileExistsError`` if a concurrent commit is detected.

        Conflict detection is best-effort, not a lock: outside HDFS, two simultaneous commits can both succeed.
        """
        self.store._index_file(self._version).create_text(
            json.dumps(self._index, indent=1)
        )
        self.store.version, self.store._index = self._version, self._index

    def _merge_small_parts(self, name: str) -> None:
        store, entry = self.store, self._tables[name]
        parts = sorted(
            entry["parts"],
            key=lambda part: SharedPath(store.spark, f"{store.root}/{part}").size(),
        )
        midpoint = len(parts) // 2
        small_parts_df = store._scan(entry | {"parts": parts[:midpoint], "adopted": []})
        self._write(name, small_parts_df, entry | {"parts": parts[midpoint:]})

    def _new_part(self, name: str) -> str:
        return f"{name}/{self._version:06d}-{uuid4().hex[:12]}"

    def _write(self, name: str, df: DataFrame, entry: dict) -> DataFrame:
        part = self._new_part(name)
        path = f"{self.store.root}/{part}"
        df.write.parquet(path, partitionBy=entry.get("partition_by"))
        self.store._last_used[path] = self._version
        self._tables[name] = entry | {
            "parts": [*entry["parts"], part],
            "schema": df.schema.toDDL(),
        }
        return self.store.spark.read.schema(df.schema).parquet(path)


def _apply_upserts(
    base_df: DataFrame, upsert_dfs: list[DataFrame], key: str
) -> DataFrame:
    """Merge ``upsert_dfs`` into ``base_df``, keeping the latest row for each upserted key."""
    sequenced_dfs = (
        df.withColumn("_upsert_no", lit(upsert_no))
        for upsert_no, df in enumerate(upsert_dfs)
    )
    updates_df = reduce(DataFrame.unionByName, sequenced_dfs)
    is_latest = col("_upsert_no") == F.max("_upsert_no").over(Window.partitionBy(key))
    latest_df = (
        updates_df.withColumn("_is_latest", is_latest)
        .where("_is_latest")
        .select(base_df.columns)
    )
    return latest_df.unionByName(base_df.join(updates_df.select(key), key, "left_anti"))
