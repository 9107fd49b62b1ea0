"""A table store with atomic multi-table commits.

Each write goes to a new subdirectory (a part) of the table's directory. A small versioned manifest, written
last, lists the parts that make up every table. An interrupted run writes no manifest, so readers still see
the previous snapshot. Nothing is overwritten or deleted; `superseded` lists the paths that a retention
policy may remove. Only one job may write to a store at a time.

Appends leave existing files untouched, and upserts are copy-on-write, retiring only the files that contain
an affected key, so reading a table is always a single scan.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from amberline.folder import Folder
from amberline.functions.dates import truncate_to_month
from amberline.functions.sql import literal, alias_exprs
from amberline.schemas import TableSpec
from amberline.session import materialize, scratch_path, settings, run_concurrently
from amberline.skew.joins import KeySet

# Limits how much data an upsert has to rewrite for one changed row.
ROWS_PER_FILE = 1_000_000

# A task keeps one writer open per month partition, and falls back to sorting by month only above this limit.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "128"}

_RELATIVE_PATH_EXPR = (
    "concat('_part=', substring_index(_metadata.file_path, '/_part=', -1))"
)


class Layout(NamedTuple):
    """Monthly partitioning on a date column and a sort order within files, for partition pruning and data skipping.

    In a partitioned table, only incrementally written rows are sorted. A full replace writes rows to their
    partitions in input order, since sorting the whole table would move several times its stored size.
    """

    by_month: str | None = None
    order: Sequence[str] = ()

    @classmethod
    def of(cls, spec: TableSpec) -> "Layout":
        """Partition fact tables by month and sort them by key, or by date if they have no key."""
        return (
            cls(spec.date_column, [spec.key or spec.date_column])
            if spec.date_column
            else cls()
        )


class Store:
    """The tables published in `path`, or in new scratch space if no path is given."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, path or scratch_path(spark))
        self._manifests = self.folder / "_manifests"
        manifest = {"number": 0, "tables": {}, "notes": {}}
        if manifest_names := [
            name for name in self._manifests.names() if name.endswith(".json")
        ]:
            manifest = json.loads(self._manifests.read_text(manifest_names[-1]))
        self._manifest = manifest
        self._writing = False

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def names(self) -> list[str]:
        return sorted(self._tables)

    @property
    def notes(self) -> dict[str, str]:
        """Metadata committed with the tables, such as the last batch applied."""
        return self._manifest["notes"]

    def paths(self, name: str) -> list[str]:
        """Return a table's data directories. A table that is only ever replaced has exactly one."""
        return [(self.folder / name / part).path for part in self._table(name)["parts"]]

    def version(self, name: str) -> str:
        """Return a version token that changes whenever the table does."""
        return self._table(name)["parts"][-1]

    def read(self, name: str, months: tuple[date, date] | None = None) -> DataFrame:
        """Read a table's current rows, including uncommitted changes when called within `publishing`.

        If `months` gives a start and end date, a table partitioned by month is pruned to those months.
        """
        df = self._scan(name)
        if months and "_month" in df.columns:
            df = df.where(
                f"_month BETWEEN {truncate_to_month(literal(months[0]))} AND {literal(months[1])}"
            )
        return df.select(*self._schema(name).names)

    def superseded(self) -> list[str]:
        """List the subdirectories and files of published tables that no longer hold current rows."""
        return [
            (self.folder / name / path).path
            for name, table in self._tables.items()
            for path in [*(self.folder / name).names(), *table["retired"]]
            if path not in table["parts"]
        ]

    @contextmanager
    def publishing(self) -> Iterator["Store"]:
        """Commit all changes atomically when the block exits, or roll them back if it fails."""
        if self._writing:
            raise RuntimeError("a publication is already under way")
        snapshot = json.dumps(self._manifest)
        self._writing = True
        try:
            yield self
            if json.dumps(self._manifest) != snapshot:
                self._manifest["number"] += 1
                manifest_name = f"{self._manifest['number']:08}.json"
                self._manifests.create_text(manifest_name, json.dumps(self._manifest))
        except BaseException:
            self._manifest = json.loads(snapshot)
            raise
        finally:
            self._writing = False

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a single table, commit, and return the published rows."""
        with self.publishing():
            return self.replace(name, df)

    def replace(self, name: str, df: DataFrame, layout: Layout = Layout()) -> DataFrame:
        """Replace the table's contents with `df` and return the written rows. Appends and upserts keep the layout."""
        schema = df.schema.toNullable().jsonValue()
        part = self._write(
            name,
            (
                _with_month(df, layout)
                if layout.by_month
                else _repartition_and_sort(df, layout)
            ),
        )
        self._tables[name] = {
            "schema": schema,
            "layout": layout,
            "parts": [part],
            "retired": [],
        }
        return self.read(name)

    def replace_all(self, tables: dict[str, DataFrame]) -> list[DataFrame]:
        """Replace several tables concurrently and return the written rows of each."""
        return run_concurrently(
            self.spark,
            *(partial(self.replace, name, df) for name, df in tables.items()),
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df` to a table, creating it if needed, and return the written rows."""
        if name not in self:
            return self.replace(name, df)
        table = self._tables[name]
        part = self._write(
            name,
            _repartition_and_sort(self._conformed(name, df), Layout(*table["layout"])),
        )
        written_df = self._scan(name, [part]).select(*self._schema(name).names)
        if not written_df.isEmpty():
            table["parts"].append(part)
        return written_df

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key_columns: Sequence[str],
        touched: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert `df` into a table on `key_columns` and return the upserted rows.

        Key matching is null-safe. If `touched` is given, rows with its keys are deleted instead, whether or not
        `df` reinserts them. Files with no matching key are left untouched, and the remaining rows of the
        affected files are rewritten by the tasks that read them.
        """
        if name not in self:
            return self.replace(
                name,
                df,
                Layout(
                    "year_month" if "year_month" in key_columns else None, key_columns
                ),
            )
        table = self._tables[name]
        df = materialize(self._conformed(name, df))
        changed_keys = KeySet.of(
            (df if touched is None else touched).select(*key_columns)
        )
        if changed_keys:
            matched_df = changed_keys.among(
                self._scan(name).select(
                    *key_columns, *alias_exprs(_file=_RELATIVE_PATH_EXPR)
                )
            )
            affected_files = sorted(
                file for (file,) in matched_df.select("_file").distinct().collect()
            )
            existing_df = (
                self._scan(name, affected_files).select(*df.columns)
                if affected_files
                else df.limit(0)
            )
            layout, (unshuffled_df, shuffled_df) = Layout(
                *table["layout"]
            ), changed_keys.absent_in_two(existing_df)
            new_part = self._write(
                name,
                _with_month(unshuffled_df, layout).union(
                    _repartition_and_sort(df.union(shuffled_df), layout)
                ),
            )
            self._retire(name, affected_files)
            table["parts"].append(new_part)
        return df

    @property
    def _tables(self) -> dict[str, dict]:
        return self._manifest["tables"]

    def _table(self, name: str) -> dict:
        if name not in self:
            raise FileNotFoundError(f"no table {name} in {self.folder.path}")
        return self._tables[name]

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._table(name)["schema"])

    def _conformed(self, name: str, df: DataFrame) -> DataFrame:
        return df.select(*self._schema(name).names).to(self._schema(name))

    def _scan(self, name: str, paths: Sequence[str] | None = None) -> DataFrame:
        """Read the given parts or files of a table (all by default) in a single scan, excluding retired files."""
        table = self._table(name)
        folder = self.folder / name
        schema = self._schema(name)
        if Layout(*table["layout"]).by_month:
            schema.add("_month", "date")
        paths = ((folder / path).path for path in paths or table["parts"])
        df = (
            self.spark.read.schema(schema)
            .option("basePath", folder.path)
            .parquet(*paths)
        )
        retired_sql = ", ".join(map(literal, table["retired"]))
        return (
            df.where(f"{_RELATIVE_PATH_EXPR} NOT IN ({retired_sql})")
            if retired_sql
            else df
        )

    def _write(self, name: str, df: DataFrame) -> str:
        if not self._writing:
            raise RuntimeError("tables can only be changed within publishing()")
        part = f"_part={self._manifest['number'] + 1:08}-{uuid.uuid4().hex[:12]}"
        partition_columns = ["_month"] if "_month" in df.columns else []
        with settings(self.spark, _CONCURRENT_WRITER_SETTINGS):
            writer = df.write.options(
                maxRecordsPerFile=ROWS_PER_FILE, compression="zstd"
            )
            writer.parquet(
                (self.folder / name / part).path, partitionBy=partition_columns
            )
        return part

    def _retire(self, name: str, files: list[str]) -> None:
        """Mark files as retired in the manifest, and drop any part that has no live files left."""
        table = self._tables[name]
        retired_files = {*table["retired"], *files}
        for part in {file.partition("/")[0] for file in files}:
            part_files = {
                part + path.rpartition(part)[2]
                for path in self._scan(name, [part]).inputFiles()
            }
            if part_files <= retired_files:
                table["parts"].remove(part)
                retired_files = {
                    file for file in retired_files if not file.startswith(part)
                }
        table["retired"] = sorted(retired_files)


def _with_month(df: DataFrame, layout: Layout) -> DataFrame:
    return (
        df.select("*", *alias_exprs(_month=truncate_to_month(layout.by_month)))
        if layout.by_month
        else df
    )


def _repartition_and_sort(df: DataFrame, layout: Layout) -> DataFrame:
    """Repartition `df` to avoid small files, and sort each partition in the layout's order."""
    if layout.by_month:
        # Rebalancing writes a small month to one file and splits a large one across many tasks.
        return (
            _with_month(df, layout)
            .hint("rebalance", "_month")
            .sortWithinPartitions("_month", *layout.order)
        )
    if layout.order:
        return df.repartitionByRange(*layout.order).sortWithinPartitions(*layout.order)
    return df
