"""Parquet tables with a fixed schema and atomic commits.

Each write adds a version folder and leaves existing ones untouched, so its cost depends only on the
rows written, and its input may be derived from the same table. The version's manifest lists the
folders that make up the table as of that commit.
"""

import threading
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import date
from itertools import batched
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sharetrack.operators.joins import fits_broadcast, lookup_join
from sharetrack.session import MAX_UNSORTED_FOLDERS, unsorted_writes
from sharetrack.sources.filesystem import Location
from sharetrack.sources.registry import require_columns
from sharetrack.sources.versions import VersionedFolder

# Appends are compacted once a table, or one month partition, spans more versions than this.
MAX_LIVE_VERSIONS = 16

# Temp views are session-scoped, so jobs sharing a session hold this lock to register and use them.
NAMING_LOCK = threading.RLock()

# Session config key that maps a temp view name to its table path.
_VIEW_SETTING = "spark.sharetrack.view.{}"

# Maps each partition subfolder to the versions that contain its rows, oldest first.
Parts = Mapping[str, Sequence[int]]

# The input to a write: a single DataFrame, or one or more batches. Each batch is computed and
# written before the next is requested, and none is visible to readers until the last completes.
Rows = DataFrame | Iterable[DataFrame]


class Table:
    """An unpartitioned table. With `keys`, appends replace all earlier rows with the same key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.keys = list(keys)
        self._folder = VersionedFolder(spark, path)
        self._name = path.rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._folder.newest() is not None

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            with self._folder.new_version() as version:
                version.manifest["parts"] = {}

    def declare(self) -> None:
        """Register the table as a temp view that is refreshed after each write in this session."""
        self.spark.conf.set(_VIEW_SETTING.format(self._name), self._folder.path)
        self.read().createOrReplaceTempView(self._name)

    def read(self, wanted: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, isolated from later writes. A missing table reads as empty.

        If `wanted` is given, return only rows matching its keys. It should be cheap to evaluate.
        """
        return self._read(self._parts(), wanted)

    def replace(self, data: Rows, *, in_place: bool = False, **notes: Any) -> None:
        """Overwrite the table. `notes` are small JSON values stored as commit metadata.

        With `in_place`, here and in the other write methods, the input is not repartitioned. This
        avoids a shuffle and suits data that still has the partitioning of its scan.
        """
        self._commit(self._passes(data, in_place), {}, notes=notes)

    def append(self, data: Rows, *, in_place: bool = False, **notes: Any) -> None:
        """Append rows. Existing data is only read or rewritten during occasional compaction."""
        # Appends to unkeyed tables are bulk loads straight from a scan, so skip the shuffle.
        batches = self._passes(data, in_place or not self.keys)
        self._commit(batches, self._parts(), adds=True, notes=notes)
        self._merge_appends()

    def notes(self, latest_only: bool = False) -> dict[str, Any]:
        """Return the latest value of each commit metadata key.

        With `latest_only`, return only the metadata recorded by the last commit.
        """
        return self._manifest().get("own_notes" if latest_only else "notes", {})

    def live_paths(self) -> list[str]:
        """Return the folders that make up the current snapshot."""
        return self._paths(self._parts())

    def _manifest(self) -> dict[str, Any]:
        latest = self._folder.newest()
        return latest.manifest if latest else {}

    def _parts(self) -> Parts:
        return self._manifest().get("parts", {})

    def _paths(self, parts: Parts) -> list[str]:
        return [
            self._folder.path_of(v) + part
            for part, versions in parts.items()
            for v in versions
        ]

    def _read(self, parts: Parts, wanted: DataFrame | None = None) -> DataFrame:
        # The requested keys bound the size of every lookup below, so check broadcast size once.
        can_broadcast = (
            bool(parts)
            and wanted is not None
            and fits_broadcast(wanted.select(self.keys))
        )

        def join_on_keys(df: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
            return lookup_join(
                df, lookup, self.keys, how, nulls_match=True, fits=can_broadcast
            )

        def scan(paths: list[str]) -> DataFrame:
            reader = self.spark.read.schema(self.schema).option(
                "basePath", self._folder.path
            )
            df = reader.parquet(*paths)
            return (
                df
                if wanted is None
                else join_on_keys(df, wanted.select(self.keys), "left_semi")
            )

        if not parts:
            nulls = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(0, numPartitions=1).select(nulls).limit(0)
        df = scan(self._paths(parts))
        append_paths = self._paths(
            {part: versions[1:] for part, versions in parts.items()}
        )
        if self.keys and append_paths:
            latest = (
                scan(append_paths)
                .groupBy(self.keys)
                .agg(F.max("version").alias("_newest"))
            )
            df = join_on_keys(df, latest, "left").where(
                "version >= coalesce(_newest, 0)"
            )
        return df.select(self.schema.names)

    def _passes(self, data: Rows, in_place: bool = False) -> Iterator[DataFrame]:
        for batch in [data] if isinstance(data, DataFrame) else data:
            df = batch if in_place else self._clustered(batch)
            require_columns(df, self.schema)
            yield df

    def _commit(
        self,
        batches: Iterator[DataFrame],
        kept: Parts,
        adds: bool = False,
        emptied: Iterable[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Commit `batches` on top of `kept`: append to partitions if `adds`, else overwrite."""
        first_batch = next(batches)
        parts = dict(kept)
        notes = dict(notes or {})
        previous_notes = self.notes()
        with self._folder.new_version() as version:
            self._write(first_batch, version.path, "errorifexists")
            for batch in batches:
                self._write(batch, version.path, "append")
            for part in self._written_parts(version.path, emptied):
                parts[part] = [*(parts.get(part, ()) if adds else ()), version.number]
            version.manifest.update(
                parts=parts, notes=previous_notes | notes, own_notes=notes
            )
        with NAMING_LOCK:
            if (
                self.spark.conf.get(_VIEW_SETTING.format(self._name), None)
                == self._folder.path
            ):
                self.declare()

    def _merge_appends(self) -> None:
        """Compact partitions that span more than `MAX_LIVE_VERSIONS` versions.

        The base version is only rewritten once the later versions together are at least as large.
        """
        parts, to_compact = dict(self._parts()), {}
        for part, versions in parts.items():
            if len(versions) > MAX_LIVE_VERSIONS:
                paths = self._paths({part: versions})
                base_size, *append_sizes = (
                    Location(self.spark, path).n_bytes() for path in paths
                )
                n_retained = int(base_size > sum(append_sizes))
                parts[part], to_compact[part] = (
                    versions[:n_retained],
                    versions[n_retained:],
                )
        if to_compact:
            self._commit(
                self._passes(self._read(to_compact)),
                parts,
                adds=True,
                emptied=to_compact,
            )

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Repartition before a write to reduce the file count. No-op for unpartitioned tables."""
        return df

    def _write(self, df: DataFrame, path: str, mode: str) -> None:
        df.to(self.schema).write.parquet(path, mode)

    def _written_parts(self, path: str, emptied: Iterable[str]) -> list[str]:
        """List a version's partitions, after creating folders for any that it truncates."""
        return [""]


class MonthlyTable(Table):
    """A table partitioned by month, so months can be read and overwritten independently."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        month_column: str,
        keys: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, keys)
        self.month_column = month_column

    def months(self) -> list[date]:
        """Return all months that have been written, including those since truncated."""
        return sorted(self.month_versions())

    def month_versions(self) -> dict[date, int]:
        """Return the latest version number of each month. Versions increase monotonically."""
        return {
            date.fromisoformat(part.partition("=")[2]): versions[-1]
            for part, versions in self._parts().items()
        }

    def read_months(
        self, months: Iterable[date], wanted: DataFrame | None = None
    ) -> DataFrame:
        """Like `read`, but pruned to the given months; no other partition is listed or scanned."""
        names = set(map(self._part, months))
        return self._read(
            {part: v for part, v in self._parts().items() if part in names}, wanted
        )

    def replace_months(
        self,
        data: Rows,
        months: Iterable[date] = (),
        *,
        in_place: bool = False,
        **notes: Any,
    ) -> None:
        """Overwrite the partitions present in `data`, and truncate any others in `months`."""
        emptied = list(map(self._part, months))
        self._commit(
            self._passes(data, in_place), self._parts(), emptied=emptied, notes=notes
        )

    def append_missing_months(self, df: DataFrame) -> None:
        """Append rows for months that are not yet in the table.

        The missing months are collected first, so a rerun scans only the month column. Each batch
        has no more months than a task can keep writers open for, which avoids a sort on write.
        """
        month = F.col(self.month_column)
        month_rows = (
            df.where(~month.isin(self.months())).select(month).distinct().collect()
        )
        missing_months = sorted(row[0] for row in month_rows if row[0])
        if len(missing_months) < len(month_rows):
            raise ValueError(f"A row has no {self.month_column}.")
        batches = list(batched(missing_months, MAX_UNSORTED_FOLDERS)) or [()]
        self.append(df.where(month.isin(list(batch))) for batch in batches)

    def _part(self, month: date) -> str:
        return f"/{self.month_column}={month}"

    def _clustered(self, df: DataFrame) -> DataFrame:
        # Rebalance to avoid writing one file per task per month. Large months are still split.
        return df.hint("rebalance", self.month_column)

    def _write(self, df: DataFrame, path: str, mode: str) -> None:
        null_month_error = F.raise_error(F.lit(f"A row has no {self.month_column}."))
        checked = df.withColumn(
            self.month_column, F.coalesce(self.month_column, null_month_error)
        )
        writer = checked.to(self.schema).write.partitionBy(self.month_column)
        with unsorted_writes(df.sparkSession):
            writer.parquet(path, mode, compression="zstd")

    def _written_parts(self, path: str, emptied: Iterable[str]) -> list[str]:
        for part in emptied:
            Location(self.spark, path + part).make_folder()
        return [
            f"/{name}"
            for name in Location(self.spark, path).find(f"{self.month_column}=*")
        ]
