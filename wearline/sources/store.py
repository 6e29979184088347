"""Versioned table store with atomic multi-table commits.

Every write goes to a new directory, ``<store>/<table>/version=<commit>-<token>``, and a small manifest written last
lists the directories that make up each table. Partial writes from a failed job are therefore invisible to readers,
and no files are ever overwritten or deleted. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, rank
from pyspark.sql.types import StructType

from wearline.functions.numeric import quote_identifier
from wearline.sources.filesystem import SharedPath

# Soft limit on the versions a manifest lists per table. Older versions are resolved through an earlier manifest.
MAX_LISTED_VERSIONS = 32

_VERSION_DIR_PATTERN = r"version=\d{9}-[0-9a-f]{8}"
# Partition values are URL-encoded so they are valid on any file system. This sentinel encodes the empty string.
_EMPTY_STRING_SENTINEL = "~"
# Set on write only, to preserve microseconds. Readers parse timestamps faster without an explicit format.
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
FORMAT_OPTIONS = {
    # Parquet v2 delta-encodes IDs and timestamps, which have small deltas in log data.
    # Row groups are small because a task may buffer one for each of several output partitions.
    "parquet": {
        "compression": "zstd",
        "parquet.writer.version": "v2",
        "parquet.block.size": str(16 << 20),
    },
    "json": {"ignoreNullFields": "false"},
    "csv": {
        "sep": ";",
        "header": "true",
        "lineSep": "\n",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


@dataclass(frozen=True)
class _ManifestEntry:
    """Manifest metadata for one table. ``earlier`` is the commit that lists the versions preceding ``versions``.

    A table with ``keys`` is merge-on-read: each key's rows come from the latest version containing that key.
    """

    schema: dict
    file_format: str
    partition_by: Sequence[str]
    versions: Sequence[str]
    keys: Sequence[str] = ()
    earlier: int = 0


class Store:
    """A snapshot of a directory of tables as of its latest completed commit."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.commits = self._count_commits()
        manifest = (
            json.loads(self._manifest(self.commits).read_text()) if self.commits else {}
        )
        self.note: dict = manifest.get("note", {})
        self._tables = {
            name: _ManifestEntry(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }

    def _manifest(self, commit_number: int) -> SharedPath:
        return SharedPath(
            self.spark, f"{self.folder}/_commits/{commit_number:09d}.json"
        )

    def _count_commits(self) -> int:
        """Count commits by exponential search to avoid a directory listing. Numbers are contiguous from 1."""
        latest_commit, step = 0, 1
        while step:
            if self._manifest(latest_commit + step).exists():
                latest_commit = latest_commit + step
                step = step * 2
            else:
                step //= 2
        return latest_commit

    def _versions(self, name: str, table: _ManifestEntry) -> list[str]:
        versions = list(table.versions)
        while table.earlier:
            table = _ManifestEntry(
                **json.loads(self._manifest(table.earlier).read_text())["tables"][name]
            )
            versions[:0] = table.versions
        return versions

    def _scan(self, name: str, table: _ManifestEntry) -> DataFrame:
        """Read all versions referenced by a manifest entry, including the ``version`` partition column."""
        schema = StructType.fromJson(table.schema).add("version", "string")
        df = (
            self.spark.read.format(table.file_format)
            .schema(schema)
            .options(
                basePath=f"{self.folder}/{name}", **FORMAT_OPTIONS[table.file_format]
            )
            .load(
                [
                    f"{self.folder}/{name}/version={version}"
                    for version in self._versions(name, table)
                ]
            )
        )
        decoded_cols = {
            col: expr(f"url_decode(replace({col}, '{_EMPTY_STRING_SENTINEL}'))")
            for col in table.partition_by
        }
        return df.withColumns(decoded_cols).to(schema.toNullable())

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        """Return the current rows of a table."""
        if name not in self:
            raise FileNotFoundError(
                f"No table {name!r} has been published in {self.folder}."
            )
        df = self._scan(name, self._tables[name])
        keys = self._tables[name].keys
        if keys:
            version_rank = rank().over(
                Window.partitionBy(*keys).orderBy(desc("version"))
            )
            df = df.withColumn("version", version_rank).filter("version = 1")
        return df.drop("version")

    def locations(self, name: str) -> list[str]:
        """Return a table's active version directories, oldest first, for tools that read the files directly."""
        return [
            f"{self.folder}/{name}/version={version}"
            for version in self._versions(name, self._tables[name])
        ]

    def superseded(self) -> list[str]:
        """List replaced or uncommitted directories, which a retention policy may delete while no job is writing."""
        active_paths = {path for name in self._tables for path in self.locations(name)}
        all_paths = (
            f"{self.folder}/{name}/{child}"
            for name in SharedPath(self.spark, self.folder).children()
            for child in SharedPath(self.spark, f"{self.folder}/{name}").children()
            if re.fullmatch(_VERSION_DIR_PATTERN, child)
        )
        return [path for path in all_paths if path not in active_paths]

    @contextmanager
    def commit(self, **note: object) -> Iterator[Commit]:
        """Atomically commit the block's writes if it succeeds, recording ``note`` as commit metadata."""
        pending = Commit(self, self.commits + 1, dict(self._tables), note)
        yield pending
        tables = {name: asdict(table) for name, table in pending.tables.items()}
        self._manifest(pending.number).create_text(
            json.dumps({"note": note, "tables": tables})
        )
        self.commits, self.note, self._tables = pending.number, note, pending.tables


@dataclass(frozen=True)
class Commit:
    """A set of writes committed atomically. Each write returns the written rows, read back from storage."""

    store: Store
    number: int
    tables: dict[str, _ManifestEntry]
    note: dict

    def replace(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> DataFrame:
        """Replace the table's contents with ``df``, partitioned by the ``partition_by`` string columns.

        ``options`` are passed only to the writer, so they must be transparent to readers (e.g. compression).
        """
        version = self._new_version()
        (
            df.withColumns(
                {
                    col: expr(
                        f"if({col} = '', '{_EMPTY_STRING_SENTINEL}', url_encode({col}))"
                    )
                    for col in partition_by
                }
            )
            .write.format(file_format)
            .options(
                timestampNTZFormat=_TIMESTAMP_FORMAT,
                **FORMAT_OPTIONS[file_format] | options,
            )
            .partitionBy(*partition_by)
            .save(f"{self.store.folder}/{name}/version={version}")
        )
        self.tables[name] = _ManifestEntry(
            df.schema.jsonValue(), file_format, partition_by, [version]
        )
        return self.store._scan(name, self.tables[name]).drop("version")

    def append(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Append ``df`` to the table."""
        prev_entry = self.tables.get(name)
        written_df = self.replace(name, df, file_format, partition_by)
        if prev_entry:
            is_full = len(
                prev_entry.versions
            ) >= MAX_LISTED_VERSIONS and prev_entry is self.store._tables.get(name)
            prev_versions, earlier = (
                ([], self.number - 1)
                if is_full
                else (prev_entry.versions, prev_entry.earlier)
            )
            new_entry = self.tables[name]
            self.tables[name] = replace(
                new_entry,
                versions=[*prev_versions, *new_entry.versions],
                earlier=earlier,
            )
        return written_df

    def revise(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        *,
        keys: Sequence[str],
    ) -> DataFrame:
        """Append rows that supersede earlier rows with the same ``keys`` on read, e.g. update-mode stream output."""
        written_df = self.append(name, df, file_format)
        self.tables[name] = replace(self.tables[name], keys=keys)
        return written_df

    def discard(self, name: str, keys_df: DataFrame) -> None:
        """Delete rows that match ``keys_df`` on all of its columns. Only the affected versions are rewritten."""
        if not (table := self.tables.pop(name, None)):
            return
        matched_df = self.store._scan(name, table).join(
            keys_df, keys_df.columns, "left_semi"
        )
        affected = [
            row.version for row in matched_df.select("version").distinct().collect()
        ]
        if unaffected := [
            version
            for version in self.store._versions(name, table)
            if version not in affected
        ]:
            self.tables[name] = replace(table, versions=unaffected, earlier=0)
        if affected:
            remaining_df = self._others(
                name, replace(table, versions=affected, earlier=0), keys_df
            )
            if not remaining_df.isEmpty():
                self.append(name, remaining_df, table.file_format, table.partition_by)

    def upsert(self, name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Insert or replace all rows for each key in ``df``, leaving other keys unchanged.

        This rewrites the whole table, so it is intended for tables with a few rows per machine.
        """
        prev_entry = self.tables.get(name)
        written_df = self.replace(name, df)
        if prev_entry:
            self.append(
                name,
                self._others(name, prev_entry, written_df.select(*keys)).to(
                    written_df.schema
                ),
            )
        return written_df

    def _others(
        self, name: str, table: _ManifestEntry, keys_df: DataFrame
    ) -> DataFrame:
        df = self.store._scan(name, table).drop("version")
        return df.join(keys_df, keys_df.columns, "left_anti").select(
            *map(quote_identifier, df.columns)
        )

    def keep_only(self, names: Collection[str]) -> None:
        """Remove all tables not in ``names`` from the manifest."""
        for name in self.tables.keys() - set(names):
            del self.tables[name]

    def new_folder(self, name: str) -> str:
        """Return a unique path for non-table artifacts, such as a saved MLlib model."""
        return f"{self.store.folder}/{name}/version={self._new_version()}"

    def _new_version(self) -> str:
        return f"{self.number:09d}-{uuid.uuid4().hex[:8]}"
