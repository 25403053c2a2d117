"""Versioned table manifests. Writing a new manifest file commits a change to the table."""

from __future__ import annotations

import hashlib
import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql.types import StructType

from panelhouse.periods import DateSpan
from panelhouse.sources.files import NULL_PARTITION, StorageDirectory

Watermarks = Mapping[str, str | int | None]
TimeValue = date | str | int | None


class Partition(NamedTuple):
    """The directories of one month or period, and the min and max dates observed on write."""

    folders: Sequence[str] = ()
    bounds: Sequence[str] = ()


@dataclass(frozen=True)
class TableManifest:
    """A table's schema, partitions, watermarks and bucket count at version ``number``."""

    schema: StructType
    partitions: Mapping[str, Partition] = field(default_factory=dict)
    marks: Watermarks = field(default_factory=dict)
    n_buckets: int = 0
    number: int = 0

    @classmethod
    def latest(cls, table_dir: StorageDirectory) -> TableManifest | None:
        """Load the latest manifest, if any. Versions are contiguous, so no listing is needed."""
        upper_bound = 1
        while table_dir.is_file(_manifest_path(upper_bound)):
            upper_bound *= 2
        first_missing = bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda n: not table_dir.is_file(_manifest_path(n)),
        )
        version = first_missing - 1
        if not version:
            return None
        payload = json.loads(table_dir.read_text(_manifest_path(version)))
        payload["schema"] = StructType.fromJson(payload["schema"])
        payload["partitions"] = {
            key: Partition(*p) for key, p in payload["partitions"].items()
        }
        return cls(**payload)

    def publish(self, table_dir: StorageDirectory, marks: Watermarks | None) -> None:
        """Commit this manifest as the next version. Fails if another writer committed first."""
        payload = vars(
            replace(self, number=self.number + 1, marks={**self.marks, **(marks or {})})
        )
        text = json.dumps({**payload, "schema": self.schema.jsonValue()})
        table_dir.create_text(_manifest_path(self.number + 1), text)

    @property
    def folders(self) -> list[str]:
        """The data directories of all partitions."""
        return [
            path for partition in self.partitions.values() for path in partition.folders
        ]

    @property
    def identity(self) -> str:
        """A fingerprint of the data directory paths, which changes whenever the stored rows do."""
        return hashlib.sha256(" ".join(self.folders).encode()).hexdigest()

    def only(self, predicate: Callable[[str], bool]) -> TableManifest:
        """Return a copy with only the partitions whose key satisfies ``predicate``."""
        return replace(
            self, partitions={k: p for k, p in self.partitions.items() if predicate(k)}
        )

    def holding(self, times: Iterable[TimeValue]) -> TableManifest:
        """Return a copy with only the partitions for the given dates or periods."""
        return self.only(set(map(_partition_key, times)).__contains__)

    def within(self, span: DateSpan | None) -> TableManifest:
        """Return a copy with only the monthly partitions that overlap ``span``, if given."""
        return self.only(
            lambda key: not span
            or _partition_key(span.first) <= key <= _partition_key(span.last)
        )

    def layered(self, min_folders: int = 2) -> TableManifest:
        """Return a copy with only the partitions that have at least ``min_folders`` directories."""
        return self.only(lambda key: len(self.partitions[key].folders) >= min_folders)

    def __sub__(self, other: TableManifest) -> TableManifest:
        return self.only(lambda key: key not in other.partitions)

    def __add__(self, other: TableManifest) -> TableManifest:
        partitions = dict(self.partitions)
        for key, added in other.partitions.items():
            existing = partitions.get(key, Partition())
            bounds = ends(*existing.bounds, *added.bounds)
            partitions[key] = Partition([*existing.folders, *added.folders], bounds)
        return replace(self, partitions=partitions)


def ends(*dates: str) -> list[str]:
    """Return the min and max of ``dates``, or an empty list if there are none."""
    return [min(dates), max(dates)] if dates else []


def _manifest_path(version: int) -> str:
    return f"versions/{version:010d}.json"


def _partition_key(time: TimeValue) -> str:
    if time is None:
        return NULL_PARTITION
    return str(time.replace(day=1) if isinstance(time, date) else time)
