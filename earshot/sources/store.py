"""A directory of Parquet tables with atomic multi-table commits.

Spark's overwrite mode deletes a table before writing the new one, so a job that fails midway loses
both. Here new data is always written to a new folder under ``data/``, and a small versioned
manifest in ``commits/`` then lists each table's folders (parts). Readers use the latest manifest.
A store supports one writer at a time and never deletes data itself; see `Store.unused_folders`.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earshot.concurrency import map_concurrently
from earshot.operators.sizing import parallelism
from earshot.sources import buckets, files, zones

logger = logging.getLogger(__name__)

# Tiered compaction fan-in: this many appends are compacted into one part, this many of those parts
# into one, and so on. This keeps both the part count and write amplification low.
FOLD_WIDTH = 16
# The value Spark uses for null in partition folder names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """A table definition: its name, layout and, if keyed, the function that merges rows by key.

    A keyed table is upserted by appending one row per key, which `merge` combines with earlier rows.

    A table has at most one layout. Filters on the `partition_by` column benefit from partition
    pruning. `bucket_by` and `sort_by` support `earshot.sources.lookups`.
    """

    name: str
    merge: Callable[[DataFrame], DataFrame] = lambda df: df
    partition_by: str | None = None
    bucket_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()


class Store:
    """A snapshot of the tables at `path`, taken when opened and advanced by its own commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self.written_folders: list[str] = []
        self._manifest: dict[str, Any] = {"version": 0, "tables": {}, "properties": {}}
        if version := self._newest_version():
            self._manifest = json.loads(
                files.read_text(spark, self._commit_file(version))
            )

    def __contains__(self, table: Table) -> bool:
        return table.name in self._manifest["tables"]

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifest["version"]

    @property
    def properties(self) -> Mapping[str, Any]:
        """Metadata committed with the tables, such as settings or the last batch ID."""
        return self._manifest["properties"]

    def read(self, table: Table) -> DataFrame:
        """Read `table`, merging its parts. Later commits do not affect the returned DataFrame."""
        df = self.read_unmerged(table)
        return table.merge(df) if len(self._entry(table)["parts"]) > 1 else df

    def read_unmerged(self, table: Table, near: DataFrame | None = None) -> DataFrame:
        """Read `table` without merging. For a sorted table, the keys in `near` prune the files."""
        entry = self._entry(table)
        if near is None or not table.sort_by:
            return self._read_parts(table, entry["parts"])
        paths = zones.find_files_for_keys(near, self._data(), entry["parts"])
        return self.spark.read.schema(StructType.fromJson(entry["schema"])).parquet(
            *paths
        )

    def bucket_count(self, table: Table) -> int:
        """Return the bucket count: the session's parallelism at table creation or last replace."""
        return self._entry(table).get("buckets") or parallelism(self.spark)

    def commit(
        self,
        replace: Mapping[Table, DataFrame] | None = None,
        add: Mapping[Table, DataFrame] | None = None,
        properties: Mapping[str, Any] | None = None,
        keep_from: Mapping[Table, str] | None = None,
    ) -> None:
        """Atomically replace some tables, append to others and set properties.

        `keep_from` maps tables partitioned by a string column to a retention cutoff. Existing
        partitions below it are dropped. This is metadata-only and does not affect later appends.
        """
        writes = [(table, df, False) for table, df in (replace or {}).items()]
        writes += [(table, df, table in self) for table, df in (add or {}).items()]
        entries = map_concurrently(self.spark, lambda args: self._write(*args), writes)
        entries = {**self._manifest["tables"], **dict(entries)}
        for table, cutoff in (keep_from or {}).items():
            entry = entries[table.name]
            cutoffs = {
                p: max(entry.get("floors", {}).get(p, ""), cutoff)
                for p in entry["parts"]
            }
            entries[table.name] = {**entry, "floors": cutoffs}
        manifest = {
            "version": self.version + 1,
            "tables": entries,
            "properties": {**self.properties, **(properties or {})},
        }
        manifest_json = json.dumps(manifest, indent=1)
        files.create_text(
            self.spark, self._commit_file(manifest["version"]), manifest_json
        )
        self._manifest = manifest
        logger.info("committed version %d of %s", self.version, self.path)

    def used_folders(self) -> set[str]:
        """Return the folders referenced by the current manifest."""
        entries = self._manifest["tables"].values()
        return {self._data(part) for entry in entries for part in entry["parts"]}

    def unused_folders(self) -> list[str]:
        """Return the folders that are safe to delete: replaced, compacted, expired or uncommitted."""
        unused = set(map(self._data, files.list_names(self.spark, self._data())))
        unused -= self.used_folders()
        for entry in self._manifest["tables"].values():
            for part, cutoff in entry.get("floors", {}).items():
                for name in files.list_names(self.spark, self._data(part)):
                    value = name.partition("=")[2]
                    if value not in ("", _NULL_PARTITION) and unquote(value) < cutoff:
                        unused.add(self._data(part, name))
        return sorted(unused)

    def _entry(self, table: Table) -> dict[str, Any]:
        if table not in self:
            raise FileNotFoundError(
                f"{self.path} holds no committed table {table.name!r}"
            )
        return self._manifest["tables"][table.name]

    def _write(self, table: Table, df: DataFrame, append: bool) -> tuple[str, dict]:
        """Write one new part and return the table name and its updated manifest entry."""
        retained_parts, entry = [], {"additions": 0}
        if append:
            entry = dict(self._entry(table))
            retained_parts, entry["additions"] = entry["parts"], entry["additions"] + 1
            if num_to_compact := _count_parts_to_compact(entry["additions"]):
                df = table.merge(
                    self._read_parts(
                        table, retained_parts[-num_to_compact:]
                    ).unionByName(df)
                )
                retained_parts = retained_parts[:-num_to_compact]
                entry["floors"] = {
                    p: c
                    for p, c in entry.get("floors", {}).items()
                    if p in retained_parts
                }
        elif table.bucket_by:
            entry["buckets"] = parallelism(self.spark)
        part = f"{table.name}-{self.version + 1}-{uuid.uuid4().hex[:12]}"
        if "buckets" in entry:
            buckets.write_bucketed(
                df, self._data(part), table.bucket_by, entry["buckets"]
            )
        elif table.sort_by:
            zones.write_sorted(df, self._data(), part, table.sort_by)
        else:
            df.write.parquet(self._data(part), partitionBy=table.partition_by)
        self.written_folders.append(self._data(part))
        return table.name, {
            **entry,
            "schema": df.schema.jsonValue(),
            "parts": [*retained_parts, part],
        }

    def _read_parts(self, table: Table, parts: list[str]) -> DataFrame:
        entry = self._entry(table)
        schema = StructType.fromJson(entry["schema"])
        if table.bucket_by and "buckets" in entry:
            path_glob = self._data(f"{{{','.join(parts)}}}")
            num_buckets = entry["buckets"]
            return buckets.read_bucketed(
                self.spark, path_glob, schema, table.bucket_by, num_buckets
            )
        if table.partition_by is None:
            subdirs = [zones.ROWS] if table.sort_by else []
            return self.spark.read.schema(schema).parquet(
                *(self._data(p, *subdirs) for p in parts)
            )

        def read_part(part: str) -> DataFrame:
            df = self.spark.read.schema(schema).parquet(self._data(part))
            partition_col = F.col(table.partition_by)
            cutoff = entry.get("floors", {}).get(part)
            return (
                df
                if cutoff is None
                else df.filter(partition_col.isNull() | (partition_col >= cutoff))
            )

        # Spark's partition discovery only works under a single root, so read each part separately.
        return reduce(DataFrame.union, map(read_part, parts)).select(*schema.names)

    def _newest_version(self) -> int:
        """Binary search for the latest version; streams create too many commits to list per batch."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _commit_file(self, version: int) -> str:
        return files.join_path(self.path, "commits", f"{version:010d}.json")

    def _data(self, *names: str) -> str:
        return files.join_path(self.path, "data", *names)


def _count_parts_to_compact(num_appends: int) -> int:
    """Return how many recent parts this append compacts: one tier per base-`FOLD_WIDTH` carry."""
    if num_appends % FOLD_WIDTH:
        return 0
    return FOLD_WIDTH - 1 + _count_parts_to_compact(num_appends // FOLD_WIDTH)
