"""A priority queue for a task whose entries may not fit in memory."""

from __future__ import annotations

import heapq
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from struct import Struct

from clausemill.sources.file_tasks import open_folder

Entry = tuple[int, ...]

_BUFFER_ENTRIES = 2048
_MAX_RUNS = 64


class SpillingQueue:
    """A min-priority queue of tuples of `width` 64-bit integers that spills to storage.

    When `capacity` entries are in memory, they are spilled to the folder as a sorted run, which is read back one
    buffer at a time and deleted once exhausted. Spill files have unique names, so task attempts never collide.
    """

    def __init__(self, folder_uri: str, width: int, capacity: int):
        self._folder_uri = folder_uri
        self._format = Struct(f"<{width}q")
        self._capacity = capacity
        self._fresh: list[Entry] = []
        self._runs: list[tuple[Entry, int, Iterator[Entry]]] = []

    def push(self, entry: Entry) -> None:
        """Add an entry, spilling if the in-memory heap reaches capacity."""
        heapq.heappush(self._fresh, entry)
        if len(self._fresh) < self._capacity:
            return
        entries, self._fresh = sorted(self._fresh), []
        if len(self._runs) >= _MAX_RUNS:
            entries, self._runs = (
                heapq.merge(
                    entries, *(chain([head], rest) for head, _, rest in self._runs)
                ),
                [],
            )
        self._advance(self._stored(entries))

    def pop_below(self, limit: Entry) -> Iterator[Entry]:
        """Remove and yield the entries less than `limit`, in ascending order."""
        while True:
            if self._runs and self._runs[0][0] < min([limit, *self._fresh[:1]]):
                entry, _, run = heapq.heappop(self._runs)
                self._advance(run)
                yield entry
            elif self._fresh and self._fresh[0] < limit:
                yield heapq.heappop(self._fresh)
            else:
                return

    def _advance(self, run: Iterator[Entry]) -> None:
        if head := next(run, None):
            heapq.heappush(self._runs, (head, id(run), run))

    def _stored(self, entries: Iterable[Entry]) -> Iterator[Entry]:
        filesystem, folder = open_folder(self._folder_uri)
        path, entries = folder + uuid.uuid4().hex, iter(entries)
        with filesystem.open_output_stream(path) as file:
            while buffer := b"".join(
                self._format.pack(*entry) for entry in islice(entries, _BUFFER_ENTRIES)
            ):
                file.write(buffer)
        with filesystem.open_input_stream(path) as file:
            while buffer := file.read(_BUFFER_ENTRIES * self._format.size):
                yield from self._format.iter_unpack(buffer)
        filesystem.delete_file(path)
