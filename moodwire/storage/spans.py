"""Ranges that track which input has been loaded into a table."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple


class LoadRange(NamedTuple):
    """The half-open range ``[start, end)`` of batch ids or arrival times covered by a load."""

    start: int
    end: int

    @classmethod
    def of_batch(cls, batch_id: int) -> LoadRange:
        """Return the range covering a single micro-batch."""
        return cls(batch_id, batch_id + 1)

    def without(self, others: Iterable[LoadRange]) -> list[LoadRange]:
        """Return the subranges of this range that are not covered by ``others``."""
        gaps, start = [], self.start
        for other in merge_ranges(others):
            gaps.append(LoadRange(start, min(other.start, self.end)))
            start = max(start, other.end)
        return [
            gap for gap in [*gaps, LoadRange(start, self.end)] if gap.start < gap.end
        ]


def merge_ranges(ranges: Iterable[LoadRange]) -> list[LoadRange]:
    """Merge overlapping and adjacent ranges and return them in sorted order."""
    merged: list[LoadRange] = []
    for current in sorted(ranges):
        if merged and current.start <= merged[-1].end:
            merged[-1] = LoadRange(merged[-1].start, max(merged[-1].end, current.end))
        else:
            merged.append(current)
    return merged
