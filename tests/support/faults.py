"""Fault injection helpers that simulate an application crash at a given commit."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from martlet.sources import files

INJECTED_FAILURE_MESSAGE = "stopped for the test"


def stopped_before_commit_of(table):
    """Inject and expect a failure after the files of `table` are written, but before the commit."""
    return _inject_commit_failure(table, commits=False)


def stopped_after_commit_of(table):
    """Inject and expect a failure immediately after the write to `table` is committed."""
    return _inject_commit_failure(table, commits=True)


@contextmanager
def _inject_commit_failure(table, commits):
    original_write = files.write_new_text

    def write_or_fail(spark, path, text):
        is_target_commit = f"/{table}/_commits/" in path
        if commits or not is_target_commit:
            original_write(spark, path, text)
        if is_target_commit:
            raise OSError(INJECTED_FAILURE_MESSAGE)

    with patch.object(files, "write_new_text", write_or_fail):
        with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
            yield


def get_table_versions(warehouse):
    """Return the latest commit number of each warehouse table, keyed by table name."""
    tables = warehouse.tables()
    return {
        table.path.rpartition("/")[2]: table.latest_commit().number for table in tables
    }
