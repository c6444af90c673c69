"""A directory of versioned Parquet tables with atomic multi-table commits.

A writer adds Parquet files under ``data/`` and then commits a small manifest under ``versions/``
that lists the files of every table. Readers use the latest manifest, so they never see the
partial output of an interrupted run. Files are never overwritten or deleted.

Keyed tables are written in key order to size-limited files with min/max key statistics. New keys
are appended, and a file is rewritten only if it contains a replaced key (copy-on-write). Small
files left by repeated loads are compacted on demand.
"""

from __future__ import annotations

import math
import posixpath
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    inline,
    lit,
    struct,
    xxhash64,
)

from tenderscreen.operators.common.sieve import having_keys, lacking_keys
from tenderscreen.operators.common.skew import union_all
from tenderscreen.schemas import SCHEMAS
from tenderscreen.session import NO_SUCCESS_MARKER_OPTIONS, map_concurrently
from tenderscreen.sources import storage

FILE_ROWS_SETTING = "spark.tenderscreen.fileRows"
# Maximum number of distinct keys collected for file pruning. Above this, range pruning is skipped.
MAX_LISTED_KEYS = 1_000_000
# Leave headroom in compacted files, since range partitions are only roughly equal in size.
COMPACTION_FILL_RATIO = 0.8

_FILE_NAME_COLUMN = "_metadata.file_name"
_BATCH_ID_COLUMNS = {"batch_id", "source_batch_id"}


@dataclass(frozen=True)
class Replace:
    """Replace the entire table with ``rows``."""

    rows: DataFrame


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to a log table, optionally sorted by ``key`` to support lookups."""

    rows: DataFrame
    key: str | None = None


@dataclass(frozen=True)
class Upsert:
    """Update or insert ``rows``, which must be unique per key.

    Existing rows whose keys are in ``removed`` are deleted. Files are pruned by the first key
    column. ``rows`` is evaluated several times, so materialize it if it is expensive to compute.
    """

    rows: DataFrame
    keys: Sequence[str]
    removed: DataFrame | None = None


@dataclass(frozen=True)
class _Compact:
    """Rewrite the rows of ``files`` into ``parts`` partitions."""

    files: Collection[str]
    parts: int


Change = Replace | Append | Upsert | _Compact


@dataclass(frozen=True)
class _TableMetadata:
    """Table metadata. ``files`` maps each non-empty file to its min/max ``key`` and row count."""

    schema: str
    key: str | None
    files: Mapping[str, Sequence] = field(default_factory=dict)
    newest_batch: int = 0

    @classmethod
    def like(cls, rows: DataFrame, key: str | None) -> _TableMetadata:
        return cls(", ".join(f"{column} {dtype}" for column, dtype in rows.dtypes), key)

    def without(self, files: Collection[str]) -> _TableMetadata:
        return replace(
            self, files={p: stats for p, stats in self.files.items() if p not in files}
        )

    def files_near(self, rows: DataFrame) -> list[str]:
        """Return the files whose min/max range may contain a key from ``rows``."""
        file_stats = {
            path: stats for path, stats in self.files.items() if None not in stats
        }
        keys_df = rows.select(self.key).dropna().distinct().limit(MAX_LISTED_KEYS + 1)
        lookup_keys = (
            sorted(keys_df.toArrow()[self.key].to_pylist()) if file_stats else []
        )
        if len(lookup_keys) > MAX_LISTED_KEYS:
            return list(file_stats)
        return [
            path
            for path, (min_key, max_key, _) in file_stats.items()
            if bisect_left(lookup_keys, min_key) < bisect_right(lookup_keys, max_key)
        ]


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so joins with it are optimized away."""
    return (
        spark.range(1).select(inline(array().cast(f"array<struct<{schema}>>"))).limit(0)
    )


@dataclass(frozen=True)
class Warehouse:
    """A snapshot of the tables under ``root``. Only one writer may publish at a time.

    A table that has never been published is read from ``seed``, another warehouse. Without a seed
    it is read from ``<root>/<name>.parquet``, so a plain directory of tables is also a warehouse.
    """

    spark: SparkSession
    root: str
    seed: str | None = None
    version: int = 0
    tables: Mapping[str, _TableMetadata] = field(default_factory=dict)
    progress: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, root: str, seed: str | None = None) -> Warehouse:
        """Open the latest version. The ``seed`` argument is ignored once a version exists."""
        manifest_path = storage.find_last_glob_match(spark, f"{root}/versions/*.json")
        if manifest_path is None:
            seed = seed and storage.to_qualified_path(spark, seed)
            seed_is_root = seed and seed == storage.to_qualified_path(spark, root)
            return cls(spark, root, None if seed_is_root else seed)
        manifest = storage.read_json(spark, manifest_path)
        tables = {
            name: _TableMetadata(**table)
            for name, table in manifest.pop("tables").items()
        }
        return cls(spark, root, tables=tables, **manifest)

    def __contains__(self, name: str) -> bool:
        if name in self.tables:
            return True
        if self.seed:
            return name in Warehouse.open(self.spark, self.seed)
        return storage.exists(self.spark, f"{self.root}/{name}.parquet")

    def __getitem__(self, name: str) -> DataFrame:
        if table := self.tables.get(name):
            return self._read(table, table.files)
        if self.seed:
            return read_table(self.spark, self.seed, name)
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.root}/{name}.parquet"
        )

    def get(self, name: str) -> DataFrame:
        """Return the table, or an empty one with its declared schema if it does not exist yet."""
        return self[name] if name in self else empty_table(self.spark, SCHEMAS[name])

    def near(self, name: str, keys: DataFrame) -> DataFrame:
        """Like :meth:`get`, but read only the files that may contain the given non-null keys."""
        table = self.tables.get(name)
        return (
            self._read(table, table.files_near(keys))
            if table and table.key
            else self.get(name)
        )

    def newest_batch(self, names: Sequence[str]) -> int:
        """Return the maximum batch ID in these tables, or 0. Only seed tables are scanned."""
        recorded_batch_ids = [
            self.tables[name].newest_batch for name in names if name in self.tables
        ]
        seed_dfs = [
            self[name] for name in names if name not in self.tables and name in self
        ]
        return max([*recorded_batch_ids, _get_max_batch_id(seed_dfs)])

    def with_progress(self, query_id: str, batch_id: int) -> Warehouse:
        """Record a stream's latest micro-batch ID. It is persisted only by the next publish."""
        return replace(self, progress={**self.progress, query_id: batch_id})

    def publish(self, changes: Mapping[str, Change]) -> Warehouse:
        """Write the changes and commit them atomically as a new version."""
        version = self.version + 1
        data_dir = f"data/{version:09d}-{uuid.uuid4().hex}"
        updated_tables = map_concurrently(
            self.spark,
            lambda name: self._write(
                *self._resolve(name, changes[name]), f"{data_dir}/{name}"
            ),
            changes,
        )
        tables = {**self.tables, **dict(zip(changes, updated_tables))}
        manifest = {
            "version": version,
            "seed": self.seed,
            "progress": self.progress,
            "tables": {name: asdict(table) for name, table in tables.items()},
        }
        storage.create_json(
            self.spark, f"{self.root}/versions/{version:09d}.json", manifest
        )
        return replace(self, version=version, tables=tables)

    def compact(self) -> Warehouse:
        """Compact each table's files that are under half full, if that reduces the file count.

        The data is unchanged, larger files are not read, and earlier versions stay readable. If
        there is nothing to compact, no version is published.
        """
        compactions = {}
        for name, table in self.tables.items():
            small_files = {
                p: row_count
                for p, (*_, row_count) in table.files.items()
                if 2 * row_count < self._file_rows
            }
            num_partitions = math.ceil(
                sum(small_files.values()) / (COMPACTION_FILL_RATIO * self._file_rows)
            )
            if num_partitions < len(small_files):
                compactions[name] = _Compact(small_files, num_partitions)
        return self.publish(compactions) if compactions else self

    @cached_property
    def _file_rows(self) -> int:
        return int(self.spark.conf.get(FILE_ROWS_SETTING, "1000000"))

    def _merged(
        self, table: _TableMetadata, compaction: _Compact
    ) -> tuple[_TableMetadata, DataFrame]:
        rows = self._read(table, compaction.files)
        sort_columns = [
            *([table.key] if table.key else []),
            _FILE_NAME_COLUMN,
            "_metadata.row_index",
        ]
        with_sort_key_df = rows.withColumn("_place", struct(*sort_columns))
        compacted_df = with_sort_key_df.repartitionByRange(
            compaction.parts, "_place"
        ).sortWithinPartitions("_place")
        return table.without(compaction.files), compacted_df.drop("_place")

    def _resolve(self, name: str, change: Change) -> tuple[_TableMetadata, DataFrame]:
        """Return the table metadata for the unchanged files and the rows to write to new files."""
        if isinstance(change, _Compact):
            return self._merged(self.tables[name], change)
        rows, table = change.rows, self.tables.get(name)
        if isinstance(change, Replace):
            return _TableMetadata.like(rows, None), rows
        if isinstance(change, Append):
            if not table and name in self:
                rows = self[name].unionByName(rows)
            table = table or _TableMetadata.like(rows, change.key)
            # The row hash lets the sort split a skewed key across partitions.
            return table, (
                rows.orderBy(table.key, xxhash64(*rows.columns)) if table.key else rows
            )

        keys = list(change.keys)
        changed_keys_df = union_all(
            df.select(*keys) for df in (rows, change.removed) if df is not None
        )
        if table and table.key:
            affected_files = self._files_holding(table, changed_keys_df)
            existing_df = self._read(table, affected_files)
            table = table.without(affected_files)
        else:
            existing_df = self[name] if name in self else rows.limit(0)
            table = _TableMetadata.like(existing_df, keys[0])
        unchanged_df = lacking_keys(existing_df, changed_keys_df)
        return table, unchanged_df.unionByName(
            rows.repartitionByRange(*keys)
        ).sortWithinPartitions(*keys)

    def _files_holding(self, table: _TableMetadata, keys: DataFrame) -> set[str]:
        """Return the files that contain any of the given keys, scanning only the key columns."""
        paths_by_name = {
            posixpath.basename(path): path for path in table.files_near(keys)
        }
        if not paths_by_name:
            return set()
        existing_keys_df = self._read(table, paths_by_name.values()).select(
            *keys.columns, _FILE_NAME_COLUMN
        )
        matched_files_df = (
            having_keys(existing_keys_df, keys).select("file_name").distinct()
        )
        return {paths_by_name[name] for (name,) in matched_files_df.collect()}

    def _write(
        self, table: _TableMetadata, rows: DataFrame, folder: str
    ) -> _TableMetadata:
        path = f"{self.root}/{folder}"
        rows.write.options(
            maxRecordsPerFile=self._file_rows, **NO_SUCCESS_MARKER_OPTIONS
        ).parquet(path)
        key = col(table.key) if table.key else lit(None)
        batch_id = array_max(
            array(lit(table.newest_batch), *_BATCH_ID_COLUMNS & {*rows.columns})
        )
        written_df = self.spark.read.schema(rows.schema).parquet(path)
        aggregations = F.min(key), F.max(key), count("*"), F.max(batch_id)
        file_stats = written_df.groupBy(_FILE_NAME_COLUMN).agg(*aggregations).collect()
        new_files = {f"{folder}/{name}": stats for name, *stats, _ in file_stats}
        max_batch_id = max(
            [table.newest_batch, *(file_batch_id for *_, file_batch_id in file_stats)]
        )
        return replace(
            table, files={**table.files, **new_files}, newest_batch=max_batch_id
        )

    def _read(self, table: _TableMetadata, files: Iterable[str]) -> DataFrame:
        paths = [f"{self.root}/{file}" for file in files]
        if not paths:
            return empty_table(self.spark, table.schema)
        return self.spark.read.schema(table.schema).parquet(*paths)


def _get_max_batch_id(tables: Iterable[DataFrame]) -> int:
    id_dfs = [
        df.select(df[name].alias("id"))
        for df in tables
        for name in _BATCH_ID_COLUMNS & {*df.columns}
    ]
    return (union_all(id_dfs).agg(F.max("id")).first()[0] or 0) if id_dfs else 0


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table from a warehouse or a plain directory of Parquet tables."""
    return Warehouse.open(spark, folder)[name]


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables from the same warehouse snapshot."""
    warehouse = Warehouse.open(spark, folder)
    return [warehouse[name] for name in names]
