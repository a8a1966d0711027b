"""Parquet tables with atomic multi-table commits, for jobs that must resume without double counting.

A transaction writes to new ``<table>/version=<n>`` directories, then commits by publishing a small JSON manifest of
the active directories. Uncommitted writes are invisible to readers, and a retry reuses the same directories.
A store supports only one writer at a time.

Small changes to a large table are appended and merged on read. The table is compacted after ``MAX_CHANGE_SETS``
change sets, so the amortized cost of a change is its own size plus a small fraction of the table size.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from trackterm import filesystem
from trackterm.sources.sinks import write_table

# Spark's placeholder for a null value in partition directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
MAX_CHANGE_SETS = 32


def _get_day_partition(folder: str) -> str:
    """Return the ``day=`` segment of ``folder``, or an empty string if the table is not partitioned by day."""
    return folder.partition("/")[2]


def _get_latest_records(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in (*keys, "version")]
    return rows.groupBy(*keys).agg(
        *(F.max_by(name, "version").alias(name) for name in value_columns)
    )


class TableStore:
    """Versioned tables under ``path``. Tables in ``by_day`` are partitioned by ``day`` and rewritten per partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schemas: Mapping[str, str],
        by_day: Collection[str] = (),
    ):
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")
        self._schemas = {
            name: StructType.fromDDL(schema) for name, schema in schemas.items()
        }
        self._by_day = frozenset(by_day)
        self._writing = False
        self._own: dict[str, int] = {}
        self._load()

    def _load(self) -> None:
        file_names = filesystem.list_names(self.spark, f"{self.path}/_commits")
        self.version = max(
            (
                int(name.removesuffix(".json"))
                for name in file_names
                if name.endswith(".json")
            ),
            default=-1,
        )
        self._folders: dict[str, list[str]] = {name: [] for name in self._schemas}
        if self.version >= 0:
            self._folders |= json.loads(
                filesystem.read_text(self.spark, self._commit_file(self.version))
            )

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/_commits/{version}.json"

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all writes in the block atomically as the next version. Each table may be written at most once."""
        if filesystem.exists(self.spark, self._commit_file(self.version + 1)):
            raise RuntimeError(
                f"{self.path} has changed since it was opened; open it again"
            )
        self.version += 1
        self._writing = True
        try:
            yield
            filesystem.publish_text(
                self.spark,
                self._commit_file(self.version),
                json.dumps(self._folders, indent=1),
            )
        except BaseException:
            self._load()
            raise
        finally:
            self._writing = False
        self._own |= dict.fromkeys(self._own.keys() & self._in_use(), self.version)

    def _in_use(self) -> set[str]:
        return {
            f"{name}/{folder}"
            for name, folders in self._folders.items()
            for folder in folders
        }

    def expire(self, kept_versions: int) -> None:
        """Delete directories written by this instance that none of the last ``kept_versions`` versions references."""
        for folder, last_used_version in list(self._own.items()):
            if last_used_version <= self.version - max(kept_versions, 1):
                filesystem.remove(self.spark, f"{self.path}/{folder}")
                del self._own[folder]

    def superseded(self) -> list[str]:
        """List the ``version=`` directories the current version does not reference, including those from earlier runs."""
        active_folders = {"/".join(folder.split("/")[:2]) for folder in self._in_use()}
        versions_by_table = {
            name: filesystem.list_names(self.spark, f"{self.path}/{name}")
            for name in self._schemas
        }
        all_folders = (
            f"{name}/{version}"
            for name, versions in versions_by_table.items()
            for version in versions
        )
        return [
            f"{self.path}/{folder}"
            for folder in all_folders
            if folder not in active_folders
        ]

    def read(self, name: str, with_version: bool = False) -> DataFrame:
        """Read a table, including the open transaction's writes. ``with_version`` adds the version that wrote each row."""
        return self._scan(name, self._folders[name], with_version)

    def read_latest(self, name: str) -> DataFrame:
        """Read only the rows written by the latest version."""
        return self._scan(name, self._latest_folders(name))

    def read_days_of(self, name: str, changes: DataFrame) -> DataFrame:
        """Read the day partitions present in ``changes``. Other partitions are pruned before file listing."""
        if self.is_empty(name):
            return self.read(name)
        partition_value = F.coalesce(
            F.col("day").cast("string"), F.lit(_NULL_PARTITION)
        )
        partitions = {
            f"day={day}"
            for (day,) in changes.select(partition_value).distinct().collect()
        }
        return self._scan(
            name,
            [
                folder
                for folder in self._folders[name]
                if _get_day_partition(folder) in partitions
            ],
        )

    def append(self, name: str, rows: DataFrame, order_by: Sequence[str] = ()) -> None:
        """Append rows. Sorting each file by ``order_by`` enables data skipping on those columns' statistics."""
        self._folders[name] += self._write(name, rows, order_by)

    def is_empty(self, name: str) -> bool:
        return not self._folders[name]

    def is_due_for_rewrite(self, name: str) -> bool:
        return len(self._folders[name]) >= MAX_CHANGE_SETS

    def accumulate(
        self, name: str, changes: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Append ``changes``, periodically compacting the table with ``combine``. Readers must also apply ``combine``."""
        if self.is_due_for_rewrite(name):
            self.merge(name, changes, combine)
        else:
            self.append(name, changes)

    def replace(self, name: str, rows: DataFrame) -> None:
        """Overwrite the table or, if it is partitioned by day, only the partitions present in ``rows``."""
        new_folders = self._write(name, rows)
        replaced_partitions = set(map(_get_day_partition, new_folders))
        self._folders[name] = [
            folder
            for folder in self._folders[name]
            if _get_day_partition(folder) not in replaced_partitions
        ] + new_folders

    def merge(
        self, name: str, changes: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Union the affected rows with ``changes``, apply ``combine``, and overwrite them with the result."""
        existing_df = (
            self.read_days_of(name, changes)
            if name in self._by_day
            else self.read(name)
        )
        self.replace(
            name, combine(existing_df.unionByName(changes, allowMissingColumns=True))
        )

    def upsert(self, name: str, changes: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``changes``, which must have one row per key. Key matching is null-safe.

        Day-partitioned tables rewrite the affected partitions. Others append the changes; read them with :meth:`read_newest`.
        """
        if name in self._by_day or self.is_due_for_rewrite(name):
            existing_df = (
                self.read_days_of(name, changes)
                if name in self._by_day
                else self.read_newest(name, keys)
            )
            combined_df = existing_df.withColumn("version", F.lit(0)).unionByName(
                changes.withColumn("version", F.lit(1))
            )
            self.replace(name, _get_latest_records(combined_df, keys))
        else:
            self.append(name, changes)

    def read_newest(self, name: str, keys: Sequence[str]) -> DataFrame:
        """Return the latest record for each key of a table maintained by :meth:`upsert`."""
        return _get_latest_records(self.read(name, with_version=True), keys).select(
            *self._schemas[name].names
        )

    def _latest_folders(self, name: str) -> list[str]:
        return [
            folder
            for folder in self._folders[name]
            if folder.partition("/")[0] == f"version={self.version}"
        ]

    def _scan(
        self, name: str, folders: Sequence[str], with_version: bool = False
    ) -> DataFrame:
        schema = self._schemas[name]
        table_path = f"{self.path}/{name}"
        versioned_schema = StructType(schema.fields.copy()).add("version", LongType())
        if folders:
            reader = self.spark.read.schema(versioned_schema).option(
                "basePath", table_path
            )
            rows = reader.parquet(*(f"{table_path}/{folder}" for folder in folders))
        else:
            rows = self.spark.range(0).select(
                *(F.lit(None).cast(f.dataType).alias(f.name) for f in versioned_schema)
            )
        return rows.select(*(versioned_schema if with_version else schema).names)

    def _write(
        self, name: str, rows: DataFrame, order_by: Sequence[str] = ()
    ) -> list[str]:
        if not self._writing:
            raise RuntimeError("tables can only be changed inside a transaction")
        if self._latest_folders(name):
            raise RuntimeError(f"table {name} was already written in this transaction")
        folders = [f"version={self.version}"]
        path = f"{self.path}/{name}/{folders[0]}"
        write_table(
            rows.select(*self._schemas[name].names),
            path,
            name in self._by_day,
            order_by,
        )
        if name in self._by_day:
            entries = filesystem.list_names(self.spark, path)
            folders = [
                f"{folders[0]}/{entry}" for entry in entries if entry.startswith("day=")
            ]
        self._own |= {f"{name}/{folder}": self.version for folder in folders}
        return folders
