"""Access the tables and files that jobs store under an output location."""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession

from sharetrack.session import new_scratch_path
from sharetrack.sources.delimited import read_delimited, write_delimited
from sharetrack.sources.filesystem import Location
from sharetrack.sources.registry import SchemaRegistry, default_registry
from sharetrack.sources.tables import NAMING_LOCK, MonthlyTable, Rows, Table
from sharetrack.sources.versions import VersionedFolder


class Warehouse:
    """An output location. The path defaults to a new folder in the shared scratch space."""

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        registry: SchemaRegistry | None = None,
    ):
        self.spark = spark
        self.path = str(path) if path else new_scratch_path(spark, "output")
        self._registry = registry or default_registry()

    def table(self, name: str) -> Table | MonthlyTable:
        """Return the named table with its registered schema. Raise KeyError if it is unknown."""
        path = f"{self.path}/{name}"
        schema = self._registry.schema(name)
        if month_column := self._registry.month_column(name):
            return MonthlyTable(
                self.spark, path, schema, month_column, self._registry.keys(name)
            )
        return Table(self.spark, path, schema, self._registry.keys(name))

    def sql(self, query: str, table_names: Iterable[str]) -> DataFrame:
        """Register the tables as temp views and run a query against their current snapshots."""
        with NAMING_LOCK:
            for name in table_names:
                self.table(name).declare()
            return self.spark.sql(query)

    def folder(self, name: str) -> VersionedFolder:
        """Return the versioned folder of a named output."""
        return VersionedFolder(self.spark, f"{self.path}/{name}")

    def replace(self, name: str, data: Rows, in_place: bool = False) -> DataFrame:
        """Overwrite a registered table and read it back."""
        table = self.table(name)
        table.replace(data, in_place=in_place)
        return table.read()

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a report, model or quarantine output using `df`'s schema, and read it back."""
        with self.folder(name).new_version() as version:
            df.write.parquet(version.path)
        return self.spark.read.schema(df.schema).parquet(version.path)

    def load(self, name: str) -> DataFrame:
        """Read the latest version of an output written by `save`."""
        path = self.folder(name).current()
        if path is None:
            raise FileNotFoundError(
                f"Nothing has been saved as {name!r} in {self.path}."
            )
        return self.spark.read.parquet(path)

    def save_delimited(
        self, name: str, df: DataFrame, folder_per: str | None = None
    ) -> DataFrame:
        """Overwrite an output with ';'-delimited files and read it back."""
        with self.folder(name).new_version() as version:
            write_delimited(df, version.path, folder_per)
        return read_delimited(self.spark, version.path, df.schema).select(df.columns)

    def unused_paths(self) -> Iterator[str]:
        """Yield the paths of superseded or uncommitted versions and month partitions.

        They are safe to delete once no job is writing here or reading an older version.
        """
        root = Location(self.spark, self.path)
        versions = root.find("*/version=*") + root.find("*/*/version=*")
        for name in sorted({version.rpartition("/")[0] for version in versions}):
            folder = self.folder(name)
            live_paths = set(
                self.table(name).live_paths() if name in self._registry else ()
            )
            # The latest version is needed for its manifest, even if it contains no rows.
            live_paths.add(folder.current())
            for path in sorted(set(folder.all_paths()) - live_paths):
                months = {
                    f"{path}/{month}"
                    for month in Location(self.spark, path).find("*=*")
                }
                yield from (
                    sorted(months - live_paths) if months & live_paths else [path]
                )
