"""Versioned output folders with atomic commits.

Spark's overwrite mode deletes the old files before writing new ones, so an interrupted job leaves
nothing to read. Here each write goes to a new `version=N` folder and is committed by writing a
manifest to it. Nothing is ever deleted. Each output supports only one writer at a time.

Read cost is independent of the number of versions: a small pointer file records the last version
started, and the latest manifest holds everything a reader needs to know about earlier ones.
"""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from sharetrack.sources.filesystem import Location

_log = logging.getLogger(__name__)

_MANIFEST = "_manifest.json"
_LAST_STARTED = "_last_started.json"
_PREFIX = "version="


class Version(NamedTuple):
    """The version number, path and manifest of a single write."""

    number: int
    path: str
    manifest: dict[str, Any]


class VersionedFolder:
    """A folder that holds the versions of one output."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def path_of(self, version_no: int) -> str:
        """Return the path of a version's folder."""
        return f"{self.path}/{_PREFIX}{version_no}"

    def all_paths(self) -> list[str]:
        """Return the paths of all versions, committed or not, newest first."""
        return [self.path_of(version_no) for version_no in self._listed_numbers()]

    def newest(self) -> Version | None:
        """Return the latest committed version, skipping folders left by interrupted writes."""
        for version_no in range(self._last_started(), 0, -1):
            manifest = self._read_json(f"{self.path_of(version_no)}/{_MANIFEST}")
            if manifest is not None:
                return Version(version_no, self.path_of(version_no), manifest)
        return None

    def current(self) -> str | None:
        """Return the path of the latest committed version, if any."""
        latest = self.newest()
        return latest.path if latest else None

    @contextmanager
    def new_version(self) -> Iterator[Version]:
        """Yield a new version to write to, and commit its manifest if the block succeeds."""
        version_no = self._last_started() + 1
        if version_no > 1:
            pointer = json.dumps({"number": version_no}).encode()
            Location(self.spark, f"{self.path}/{_LAST_STARTED}").make_file(
                pointer, overwrite=True
            )
        version = Version(version_no, self.path_of(version_no), {})
        yield version
        manifest = json.dumps(version.manifest).encode()
        Location(self.spark, f"{version.path}/{_MANIFEST}").make_file(manifest)
        _log.info("Wrote %s", version.path)

    def _last_started(self) -> int:
        # The pointer file is overwritten in place. Fall back to listing if it is partially written.
        with suppress(Py4JJavaError):
            if pointer := self._read_json(f"{self.path}/{_LAST_STARTED}"):
                return pointer["number"]
        return max(self._listed_numbers(), default=0)

    def _listed_numbers(self) -> list[int]:
        names = Location(self.spark, self.path).find(f"{_PREFIX}*")
        return sorted((int(name.removeprefix(_PREFIX)) for name in names), reverse=True)

    def _read_json(self, path: str) -> dict[str, Any] | None:
        """Read a JSON file, returning None if it is missing or only partially written."""
        file = Location(self.spark, path)
        try:
            return json.loads(file.read_file()) if file.exists() else None
        except json.JSONDecodeError:
            return None
