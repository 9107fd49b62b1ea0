"""Read input tables with their declared schemas."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from amberline.folder import Folder
from amberline.functions.sql import literal
from amberline.schemas import TableSpec
from amberline.sources.store import Store


class InvalidInput(ValueError):
    """Raised when a job rejects its input. Previously published output is left unchanged."""


@dataclass(frozen=True)
class TableReader:
    """Reads tables from a directory, either stored as <name>.parquet or published there by an ingestion job."""

    spark: SparkSession
    path: str

    def read(self, spec: TableSpec) -> DataFrame:
        parquet_source = self._plain(spec)
        if parquet_source.exists():
            return self.spark.read.schema(spec.ddl).parquet(parquet_source.path)
        return self._published.read(spec.name).select(*spec.columns)

    def read_between(
        self, spec: TableSpec, start_date: date, end_date: date
    ) -> DataFrame:
        """Read a fact table from `start_date` to `end_date` inclusive, pruning month partitions if it has any."""
        is_plain_parquet = self._plain(spec).exists()
        df = (
            self.read(spec)
            if is_plain_parquet
            else self._published.read(spec.name, months=(start_date, end_date))
        )
        return df.where(
            f"{spec.date_column} BETWEEN {literal(start_date)} AND {literal(end_date)}"
        ).select(*spec.columns)

    def check(self, *specs: TableSpec) -> None:
        """Validate table schemas, raising `InvalidInput` if a declared column is missing or has the wrong type.

        Without this check a missing column would silently be read as nulls.
        """
        errors = []
        for spec in specs:
            parquet_source = self._plain(spec)
            if parquet_source.exists():
                actual_types = dict(self.spark.read.parquet(parquet_source.path).dtypes)
            else:
                actual_types = dict(self._published.read(spec.name).dtypes)
            errors += [
                f"{spec.name}.{column} is {actual_types.get(column, 'missing')}, expected {sql_type}"
                for column, sql_type in spec.columns.items()
                if actual_types.get(column) != sql_type
            ]
        if errors:
            raise InvalidInput("; ".join(errors))

    def _plain(self, spec: TableSpec) -> Folder:
        return Folder(self.spark, self.path) / f"{spec.name}.parquet"

    @cached_property
    def _published(self) -> Store:
        return Store(self.spark, self.path)
