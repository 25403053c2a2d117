"""Partition pruning for landing zone sources.

Spark prunes partitions too, but only after listing every file in the source. This module lists
only directory names, one level at a time, so that Spark receives just the matching partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from panelhouse.periods import UNBOUNDED_SPAN, DateSpan, parse_period
from panelhouse.sources.files import NULL_PARTITION, StorageDirectory

# Partition columns for event date and arrival date.
# A partition value is a year, a month or a day.
EVENT_DATE_PARTITION_COLUMNS = ("base_period", "base_dt", "trade_dt")
ARRIVAL_PARTITION_COLUMNS = ("recv_period", "recv_dt")


@dataclass(frozen=True)
class PartitionFilter:
    """The event and arrival date ranges to read, and whether to include null event dates."""

    dates: DateSpan = UNBOUNDED_SPAN
    arrivals: DateSpan = UNBOUNDED_SPAN
    undated: bool = True

    def admits(self, dir_name: str) -> bool:
        """Return whether a ``column=value`` partition may match. Unparseable values are kept."""
        column, _, value = dir_name.partition("=")
        if value == NULL_PARTITION:
            return self.undated or column in ARRIVAL_PARTITION_COLUMNS
        try:
            period = parse_period(value)
        except ValueError:
            return True
        return period.overlaps(
            self.dates if column in EVENT_DATE_PARTITION_COLUMNS else self.arrivals
        )


def get_date_partition_columns(source: StorageDirectory) -> list[str]:
    """Return the source's leading date partition columns, outermost first."""
    partition_columns, path = [], ""
    while names := source.names(f"{path}*=*"):
        columns = {name.partition("=")[0] for name in names}
        if len(columns) > 1 or columns.isdisjoint(
            EVENT_DATE_PARTITION_COLUMNS + ARRIVAL_PARTITION_COLUMNS
        ):
            break
        partition_columns = [*partition_columns, *columns]
        path = f"{path}{names[0]}/"
    return partition_columns


def list_matching_partitions(
    source: StorageDirectory, columns: Sequence[str], partition_filter: PartitionFilter
) -> list[str]:
    """Return the full paths of the matching partitions, at the innermost of ``columns``."""
    paths = [""]
    for column in columns:
        candidates = (
            (path, name) for path in paths for name in source.names(f"{path}{column}=*")
        )
        paths = [
            f"{path}{name}/"
            for path, name in candidates
            if partition_filter.admits(name)
        ]
    return list(map(source.resolve, paths))
