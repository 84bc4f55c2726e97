"""Inject a job failure after a table's files are written but before they are committed."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from sharetrack.sources.versions import VersionedFolder


class Stopped(Exception):
    """Simulates an application crash."""


def fail_before_commit(table: str, successful_writes: int = 0):
    """Return a patch that makes a write to `table` raise `Stopped` after `successful_writes` writes."""
    new_version = VersionedFolder.new_version
    write_counter = count()

    @contextmanager
    def failing_new_version(folder, *args, **kwargs):
        with new_version(folder, *args, **kwargs) as path:
            yield path
            if (
                folder.path.endswith(f"/{table}")
                and next(write_counter) == successful_writes
            ):
                raise Stopped(table)

    return patch.object(VersionedFolder, "new_version", failing_new_version)
