"""Fault injection helpers that fail a job just before a commit or on an unexpected partition scan."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest

from panelhouse.sources.files import StorageDirectory
from panelhouse.sources.tables import Table


@contextmanager
def stop_at(table: str, change: int = 1) -> Iterator[None]:
    """Inject a commit failure and assert that the enclosed block raises it.

    Fails commit number ``change`` (1-based) to the table whose path ends in ``table``.
    """
    original_create_text = StorageDirectory.create_text
    commit_counter = itertools.count(1)

    def create_text_or_fail(directory: StorageDirectory, path: str, text: str) -> None:
        if directory.location.endswith(f"/{table}") and next(commit_counter) == change:
            raise OSError("stopped by the test")
        original_create_text(directory, path, text)

    with mock.patch.object(StorageDirectory, "create_text", create_text_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def corrupt_partitions(table: Table, before: str, since: str = "") -> int:
    """Corrupt the monthly partitions in ``[since, before)`` so that any scan of them fails.

    Returns the number of Parquet files corrupted.
    """
    partition_dirs = [
        Path(path) for path in table.live_paths() if since <= path[-10:] < before
    ]
    files = [
        file
        for partition_dir in partition_dirs
        for file in partition_dir.glob("*.parquet")
    ]
    for file in files:
        file.write_bytes(b"made unreadable by the test")
    return len(files)
