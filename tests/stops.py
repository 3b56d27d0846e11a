"""Fault injection helpers that fail a job just before or after it publishes a table version."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from staylake.sources.table import Table


@contextmanager
def _expect_publish_failure(table_name: str, version: int, published: bool):
    original_publish = Table.publish

    def failing_publish(table, files, base, **metadata):
        if not table.location.endswith(f"/{table_name}") or base.number + 1 != version:
            return original_publish(table, files, base, **metadata)
        if published:
            original_publish(table, files, base, **metadata)
        raise InterruptedError("stopped by the test")

    with patch.object(Table, "publish", failing_publish):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def fail_before_publishing(table_name: str, version: int = 1):
    """Inject and expect a failure after the job writes a table version but before it publishes it."""
    return _expect_publish_failure(table_name, version, published=False)


def fail_after_publishing(table_name: str, version: int):
    """Inject and expect a failure right after publishing, before the job can record its progress."""
    return _expect_publish_failure(table_name, version, published=True)
