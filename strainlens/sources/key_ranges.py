"""Parallel listing of an object store directory by key range.

Object stores return keys in sorted pages, starting from any key. Each task lists a few pages of its range and then
splits the remainder into subranges for other tasks. The key distribution does not need to be known in advance.
"""

import os
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import pairwise
from typing import NamedTuple


class Entry(NamedTuple):
    """A directory entry: a file, or a subdirectory if ``name`` ends with a slash."""

    name: str
    size_bytes: int | None = None
    modified_at: datetime | None = None

    @property
    def is_folder(self) -> bool:
        """Whether this entry is a subdirectory."""
        return self.name.endswith("/")


class NameRange(NamedTuple):
    """A key range from ``after`` (exclusive) to ``until`` (inclusive, or unbounded if None)."""

    after: str = ""
    until: str | None = None

    def holds(self, name: str) -> bool:
        """Return whether the range contains ``name``."""
        return self.after < name and (self.until is None or name <= self.until)


def list_key_range(
    pages: Iterable[list[Entry]], key_range: NameRange, target_count: int
) -> tuple[list[Entry], list[NameRange]]:
    """Return roughly ``target_count`` entries from ``key_range``, plus subranges covering the remainder.

    ``pages`` must start at the beginning of the range.
    """
    entries: list[Entry] = []
    for page in pages:
        in_range = [entry for entry in page if key_range.holds(entry.name)]
        if in_range and len(entries) >= target_count:
            remaining = key_range._replace(after=entries[-1].name)
            split_points = sorted(
                {
                    point
                    for point in _estimate_split_points(
                        [entry.name for entry in entries]
                    )
                    if remaining.holds(point)
                }
                - {remaining.until}
            )
            return entries, [
                NameRange(*bounds)
                for bounds in pairwise(
                    [remaining.after, *split_points, remaining.until]
                )
            ]
        entries += in_range
        if page and key_range.until is not None and page[-1].name >= key_range.until:
            break
    return entries, []


def _estimate_split_points(keys: list[str]) -> Iterator[str]:
    """Estimate split points for the remaining range from the keys listed so far.

    The first character after the common prefix is likely to change at least once in each subsequent batch of keys.
    Also splitting after each shorter prefix produces ranges that are then split recursively.
    """
    prefix_len = len(os.path.commonprefix([keys[0], keys[-1]]))
    last_key = keys[-1]
    alphabet = sorted({char for key in keys for char in key[prefix_len:]})
    step = len({key[prefix_len : prefix_len + 1] for key in keys})
    yield from (
        last_key[:prefix_len] + char
        for char in alphabet[::step]
        if "/" not in last_key[:prefix_len]
    )
    yield from (
        last_key[:i] + chr(ord(last_key[i]) + 1)
        for i in range(prefix_len)
        if last_key[i].isascii()
    )
