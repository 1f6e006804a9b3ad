"""Bronze, silver and gold Parquet tables with atomic commits.

Overwriting a Parquet table in place loses data if the write fails. Each write therefore goes to a
new folder and is then committed by a numbered JSON manifest listing the table's data paths:

    <root>/<layer>/<table>/data-<id>/part-*.parquet
    <root>/<layer>/<table>/versions/0000000007.json

Readers use the highest version number. Nothing is deleted by default, so queries still reading an
older version are unaffected. Each table supports one writer at a time.
"""

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, split_part
from pyspark.sql.types import StructType

from tillhouse.errors import InvalidInputError, MissingTableError
from tillhouse.operators.columns import column
from tillhouse.operators.joins import in_range_of, null_safe_join
from tillhouse.session import run_concurrently
from tillhouse.storage.files import Location, FolderManager
from tillhouse.storage.scratch import materialize, scratch_folder, write_with_metrics
from tillhouse.storage.versions import Version, VersionLog, add_batch_to_ranges

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")

_TABLE_NAME = re.compile(r"[a-z][a-z0-9_]*")

_written_by_this_process = FolderManager()


@dataclass(frozen=True)
class Table:
    """A table identifier, exposed in SQL as both `layer.name` and `layer_name`."""

    layer: str
    name: str

    def __post_init__(self):
        if self.layer not in LAYERS:
            raise InvalidInputError(
                f"Unknown layer {self.layer!r}; expected one of {LAYERS}"
            )
        if not _TABLE_NAME.fullmatch(self.name):
            raise InvalidInputError(
                f"Table name {self.name!r} is not in lower snake case"
            )

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def flat_name(self) -> str:
        return f"{self.layer}_{self.name}"


class Warehouse:
    """A collection of versioned tables under one root folder.

    Every write points the session's temporary view `layer_name` at the new version. With
    `in_catalog`, it also updates the catalog view `layer.name`, which is visible to other sessions
    sharing the catalog.

    With `keep_versions`, each commit deletes data left only by expired versions or failed writes;
    see `free_unused`. Retain 2 versions so that readers of the previous one can finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        in_catalog: bool = True,
        keep_versions: int | None = None,
    ):
        self.spark = spark
        self.root = str(Location(spark, root))
        self._in_catalog = in_catalog
        self._keep_versions = keep_versions
        self._has_schemas = False
        self._version_files: dict[Table, VersionLog] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse that is deleted on exit and does not modify the catalog."""
        return cls(spark, scratch_folder(spark, "warehouse"), in_catalog=False)

    def folder(self, table: Table) -> str:
        return f"{self.root}/{table.layer}/{table.name}"

    def version(self, table: Table) -> Version | None:
        """Return the table's latest committed version, or None if there is none."""
        version_log = self._versions(table)
        return (
            version_log.load(number)
            if (number := version_log.latest_number())
            else None
        )

    def require_version(self, table: Table, number: int | None = None) -> Version:
        """Return version `number` (the latest by default), raising if it does not exist."""
        version = self._versions(table).load(number) if number else self.version(table)
        if version is None:
            raise MissingTableError(f"Table {table} has not been built in {self.root}")
        return version

    def read(self, table: Table, number: int | None = None) -> DataFrame:
        """Read a snapshot of the latest or given version. Later writes do not affect it."""
        version = self.require_version(table, number)
        return self._scan(table, version, version.paths)

    def appended_between(self, table: Table, start: int, end: int) -> DataFrame | None:
        """Return the rows appended between two versions, or None if any rows were rewritten."""
        old, new = (self.require_version(table, number) for number in (start, end))
        if not set(old.paths) <= set(new.paths):
            return None
        return self._scan(table, new, sorted(set(new.paths) - set(old.paths)))

    def tables(self) -> list[Table]:
        """List all tables that have a committed version."""
        candidates = (
            Table(layer, name)
            for layer in LAYERS
            for name in Location(self.spark, f"{self.root}/{layer}").child_names()
            if _TABLE_NAME.fullmatch(name)
        )
        return [table for table in candidates if self._versions(table).latest_number()]

    def inventory(self) -> DataFrame:
        """Return one row per table with its names, version, columns and last write's row count."""
        manifests = [
            str(v.file(v.latest_number())) for v in map(self._versions, self.tables())
        ]
        manifest_schema = (
            "number int, figures struct<row_count: bigint>,"
            " schema struct<fields: array<struct<name: string>>>"
        )
        layer, name = (
            split_part("_metadata.file_path", lit("/"), lit(i)) for i in (-4, -3)
        )
        return self.spark.read.json(manifests, schema=manifest_schema).select(
            layer.alias("layer"),
            name.alias("table_name"),
            concat_ws("_", layer, name).alias("flat_name"),
            col("number").alias("version"),
            col("figures.row_count").alias("rows_written"),
            col("schema.fields.name").alias("column_names"),
        )

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        *,
        measures: Mapping[str, Column] | None = None,
        built_from: dict | None = None,
    ) -> DataFrame:
        """Replace the table's rows and schema, and return the stored table.

        The row count and any `measures` are observed during the write, logged, and stored with the
        version. The batch history is reset, so batch IDs can be reused.
        """
        _require_dataframe(table, rows)
        current = self.version(table)
        return self._commit(
            table, current, rows, measures=measures, built_from=built_from
        )

    def append(self, table: Table, rows: DataFrame, *, batch: int) -> DataFrame:
        """Append rows and return the stored table. Each batch is applied once, in any order."""
        _require_dataframe(table, rows)
        current = self.version(table)
        if current is None:
            return self._commit(
                table, None, rows, batches=add_batch_to_ranges(None, batch)
            )
        if current.includes(batch):
            return self._skip(table, batch)
        rows = _align_to_table_schema(table, current, rows)
        batches = add_batch_to_ranges(current, batch)
        return self._commit(table, current, rows, kept=current.paths, batches=batches)

    def merge(
        self,
        table: Table,
        rows: DataFrame,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        *,
        batch: int | None = None,
    ) -> DataFrame:
        """Upsert `rows` into a table that has one row per key, and return the stored table.

        `combine` reduces rows with the table's schema to one per key. Only files containing an
        incoming key are rewritten. Files are range-partitioned on the leading key, so a batch of
        recent keys does not rewrite historical data. Pass a `batch` ID unless `combine` already
        makes replays idempotent.
        """
        _require_dataframe(table, rows)
        current = self.version(table)
        if current is None:
            initial_rows = combine(rows).repartitionByRange(*keys)
            return self._commit(
                table, None, initial_rows, batches=add_batch_to_ranges(None, batch)
            )
        if current.includes(batch):
            return self._skip(table, batch)

        changes = materialize(_align_to_table_schema(table, current, combine(rows)))

        def apply_changes(existing: DataFrame) -> DataFrame:
            return combine(existing.unionByName(changes).repartitionByRange(*keys))

        return self.revise(
            table, current, changes.select(*keys), apply_changes, batch=batch
        )

    def revise(
        self,
        table: Table,
        current: Version,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        *,
        batch: int | None = None,
        built_from: dict | None = None,
    ) -> DataFrame:
        """Rewrite the files containing any of `keys`, applying `transform` to all their rows."""
        stored = self._scan(table, current, current.paths)
        affected = _find_affected_files(stored, keys, keys.columns)
        return self._commit(
            table,
            current,
            _align_to_table_schema(
                table, current, transform(self._scan(table, current, sorted(affected)))
            ),
            kept=sorted(
                {_relative_path(file) for file in stored.inputFiles()} - affected
            ),
            batches=add_batch_to_ranges(current, batch),
            built_from=built_from,
        )

    def rewrite(
        self, table: Table, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Rewrite the whole table with `transform`, preserving batch history and input lineage."""
        current = self.require_version(table)
        rows = transform(self._scan(table, current, current.paths))
        return self._commit(
            table, current, rows, batches=current.batches, built_from=current.built_from
        )

    def compact(self, table: Table) -> DataFrame:
        """Compact the small files left by many batches, without changing the table's rows."""
        return self.rewrite(table, lambda rows: rows)

    def readable_versions(self, table: Table) -> list[int]:
        """List version numbers, newest first, stopping before the first with missing data."""
        existing = set(Location(self.spark, self.folder(table)).child_names())
        numbers = []
        for number in range(self.require_version(table).number, 0, -1):
            if not self._folders_of(table, number) <= existing:
                break
            numbers.append(number)
        return numbers

    def unused_folders(self, table: Table, keep: int = 2) -> list[str]:
        """List the data folders not referenced by the last `keep` versions, for manual cleanup.

        They come from older versions, failed writes, or a write that is still in progress.
        """
        folder = self.folder(table)
        referenced = self._needed_folders(table, keep)
        names = Location(self.spark, folder).child_names()
        return [
            f"{folder}/{n}"
            for n in names
            if n.startswith("data-") and n not in referenced
        ]

    def free_unused(self, table: Table, keep: int = 2) -> None:
        """Delete the `unused_folders` that were written by this process.

        Nothing else is deleted, so folders left by earlier runs still need manual cleanup.
        """
        folder = Location(self.spark, self.folder(table))
        _written_by_this_process.remove_except(
            folder, self._needed_folders(table, keep)
        )

    def create_schemas(self) -> None:
        """Create a catalog schema for each layer if it is missing. Views are not modified."""
        if not self._has_schemas:
            for layer in LAYERS:
                self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer}")
            self._has_schemas = True

    def publish_all(self) -> None:
        """Register SQL views for all stored tables in this session. Writes do so automatically."""
        run_concurrently(self.spark, self.publish, self.tables())

    def publish(self, table: Table) -> DataFrame:
        """Point the table's SQL views at its latest version, and return the stored table."""
        version = self.require_version(table)
        if self._in_catalog:
            self._publish_in_catalog(table, version.paths)
        stored = self._scan(table, version, version.paths)
        stored.createOrReplaceTempView(table.flat_name)
        return stored

    def _skip(self, table: Table, batch: int | None) -> DataFrame:
        log.warning("Skipping batch %d, which %s has already taken in", batch, table)
        return self.publish(table)

    def _folders_of(self, table: Table, number: int) -> set[str]:
        return {
            path.split("/")[0] for path in self.require_version(table, number).paths
        }

    def _needed_folders(self, table: Table, keep: int) -> set[str]:
        numbers = range(self.require_version(table).number, 0, -1)[: max(keep, 1)]
        return set().union(*(self._folders_of(table, number) for number in numbers))

    def _publish_in_catalog(self, table: Table, paths: Sequence[str]) -> None:
        self.create_schemas()
        pattern = paths[0] if len(paths) == 1 else "{" + ",".join(paths) + "}"
        path_glob = f"{self.folder(table)}/{pattern}".replace("`", "``")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM parquet.`{path_glob}`"
        )

    def _commit(
        self,
        table: Table,
        previous: Version | None,
        rows: DataFrame,
        *,
        kept: Sequence[str] = (),
        measures: Mapping[str, Column] | None = None,
        batches: Sequence[list[int]] = (),
        built_from: dict | None = None,
    ) -> DataFrame:
        """Write `rows` and commit them with the `kept` paths as the version after `previous`."""
        folder = self.folder(table)
        path = _written_by_this_process.make(Location(self.spark, folder), "data")
        metrics = write_with_metrics(rows, f"{folder}/{path}", **(measures or {}))
        number = previous.number + 1 if previous else 1
        paths = [*kept, path] if metrics["row_count"] or not kept else [*kept]
        version = Version(
            number, rows.schema.jsonValue(), paths, metrics, [*batches], built_from
        )
        self._versions(table).add(version)
        log.info(
            "Stored version %d of %s: %s, columns %s",
            number,
            table,
            metrics,
            rows.columns,
        )
        stored = self.publish(table)
        if self._keep_versions:
            self.free_unused(table, self._keep_versions)
        return stored

    def _scan(self, table: Table, version: Version, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(version.schema))
        return reader.parquet(*(f"{self.folder(table)}/{path}" for path in paths))

    def _versions(self, table: Table) -> VersionLog:
        if table not in self._version_files:
            folder = Location(self.spark, f"{self.folder(table)}/versions")
            self._version_files[table] = VersionLog(folder)
        return self._version_files[table]


def _require_dataframe(table: Table, rows: object) -> None:
    if not isinstance(rows, DataFrame):
        raise TypeError(
            f"Table {table} takes a Spark DataFrame, not {type(rows).__name__}"
        )


def _align_to_table_schema(
    table: Table, version: Version, rows: DataFrame
) -> DataFrame:
    """Validate `rows` against the table schema and reorder the columns to match.

    Files with a different schema would make the table unreadable.
    """
    expected = {
        f.name: f.dataType.simpleString() for f in StructType.fromJson(version.schema)
    }
    if dict(rows.dtypes) != expected:
        raise InvalidInputError(
            f"Table {table} holds {expected}, not {dict(rows.dtypes)}"
        )
    return rows.select(*map(column, expected))


def _relative_path(file: str) -> str:
    return "/".join(file.split("/")[-2:])


def _find_affected_files(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> set[str]:
    """Return the files containing a changed key. Only file paths are collected to the driver."""
    candidates = stored.filter(in_range_of(changes, keys[0])).select(
        *keys, "_metadata.file_path"
    )
    matched = null_safe_join(candidates, changes.select(*keys), keys, "left_semi")
    return {
        _relative_path(r.file_path)
        for r in matched.select("file_path").distinct().collect()
    }
