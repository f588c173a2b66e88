"""Fault injection that fails a job after its rows are written but before they are committed."""

from contextlib import contextmanager
from unittest import mock

from wardtally.sources import storage

INJECTED_FAILURE_MESSAGE = "failure made up for the test"


@contextmanager
def failing_commits():
    """Yield a mutable set of table paths. Adding a path makes the next write to it fail."""
    paths_to_fail = set()
    original_create_file = storage.create_file

    def create_or_fail(spark, path, text=""):
        table_path = path.partition("/_commits/")[0]
        if table_path in paths_to_fail:
            paths_to_fail.remove(table_path)
            raise OSError(INJECTED_FAILURE_MESSAGE)
        original_create_file(spark, path, text)

    with mock.patch.object(storage, "create_file", create_or_fail):
        yield paths_to_fail
