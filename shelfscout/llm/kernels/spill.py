"""Spill-to-disk storage for tasks whose data does not fit in memory."""

from __future__ import annotations

import tempfile
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
from pyarrow import fs


class SpillStore:
    """Spill files for one task attempt under ``uri``, a directory the caller creates and removes.

    ``capacity`` is the number of tuples that a queue holds in memory. Plain arrays with more than
    ``8 * capacity`` entries are memory-mapped if the directory is mounted; on a remote store they
    stay in memory. No other task reads these files, so losing an executor only requires a retry.
    """

    def __init__(self, uri: str, capacity: int):
        self.uri = uri.replace("s3a://", "s3://")
        self.capacity = capacity
        self._opened: tuple[fs.FileSystem, str] | None = None

    def blocks(self, size: int) -> list[tuple[int, int]]:
        """Return the (start, stop) bounds for scanning an array of this size in chunks."""
        chunk_size = max(self.capacity // 8, 1)
        return [
            (start, min(start + chunk_size, size))
            for start in range(0, size, chunk_size)
        ]

    def concatenate(self, chunks: Iterable[np.ndarray], dtype: type) -> np.ndarray:
        """Concatenate the chunks into one writable array."""
        buffered, size, chunks = [np.empty(0, dtype)], 0, iter(chunks)
        for chunk in chunks:
            buffered.append(chunk.astype(dtype, copy=False))
            size += len(chunk)
            if size > 8 * self.capacity and self.uri.startswith("file:"):
                with tempfile.TemporaryFile(dir=self._open()[1]) as file:
                    file.writelines(
                        part.astype(dtype).tobytes() for part in chain(buffered, chunks)
                    )
                    file.flush()
                    return np.asarray(np.memmap(file, dtype, "r+"))
        return np.concatenate(buffered)

    def full(self, size: int, value: int, dtype: type) -> np.ndarray:
        """Return a writable array filled with ``value``."""
        chunks = (
            np.full(stop - start, value, dtype) for start, stop in self.blocks(size)
        )
        return self.concatenate(chunks, dtype)

    def put(self, values: np.ndarray) -> str:
        """Write the values to a new file and return its path."""
        filesystem, directory = self._open()
        path = f"{directory}/{uuid.uuid4().hex}"
        with filesystem.open_output_stream(path) as stream:
            stream.write(values.tobytes())
        return path

    def take(self, path: str, dtype: type) -> np.ndarray:
        """Read and delete a file written by :meth:`put`."""
        filesystem, _ = self._open()
        with filesystem.open_input_file(path) as stream:
            values = np.frombuffer(stream.read(), dtype)
        filesystem.delete_file(path)
        return values

    def _open(self) -> tuple[fs.FileSystem, str]:
        if self._opened is None:
            self._opened = fs.FileSystem.from_uri(self.uri)
            self._opened[0].create_dir(self._opened[1])
        return self._opened


class RankQueue:
    """A disk-backed priority queue of (position, longest common prefix length) tuples.

    The priorities are the ranks 0 to ``size`` - 1. Each must be pushed exactly once, before it is
    due to be popped. Only the current page of ranks is in memory; tuples for later pages spill to
    files, which are written and read once, sequentially.
    """

    _LARGEST_POP = 1 << 14

    def __init__(self, size: int, spill: SpillStore, dtype: type):
        self._size = size
        self._spill = spill
        self._dtype = dtype
        self._waiting: list[np.ndarray] = []
        self._n_waiting = 0
        self._files: dict[int, list[str]] = defaultdict(list)
        self._turn_to(0)

    def push(self, ranks: np.ndarray, positions: np.ndarray, lcps: np.ndarray) -> None:
        """Add a batch of tuples."""
        tuples = np.array((ranks, positions, lcps), self._dtype)
        in_later_page = ranks >= self._start + self._spill.capacity
        if in_later_page.any():
            self._waiting.append(tuples.compress(in_later_page, axis=1))
            self._n_waiting += self._waiting[-1].shape[1]
            tuples = tuples.compress(~in_later_page, axis=1)
            if self._n_waiting >= self._spill.capacity // 2:
                self._flush()
        self._place(tuples)

    def pop_all(self) -> Iterator[np.ndarray]:
        """Yield all tuples in rank order, in batches that stop at the first rank not yet pushed."""
        for start in range(0, self._size, self._spill.capacity):
            if start:
                self._turn_to(start)
            offset = 0
            while offset < self._page.shape[1]:
                missing = self._page[0, offset : offset + self._LARGEST_POP] < 0
                if missing[0]:
                    raise RuntimeError(
                        f"Rank {start + offset} is due but was never pushed"
                    )
                count = missing.argmax() or len(missing)
                yield self._page[:, offset : offset + count]
                offset += count

    def _place(self, tuples: np.ndarray) -> None:
        slots = tuples[0].astype(np.intp) - self._start
        self._page[0][slots], self._page[1][slots] = tuples[1], tuples[2]

    def _turn_to(self, start: int) -> None:
        self._flush()
        self._start = start
        self._page = np.full(
            (2, min(self._spill.capacity, self._size - start)), -1, self._dtype
        )
        for path in self._files.pop(start // self._spill.capacity, []):
            self._place(self._spill.take(path, self._dtype).reshape(3, -1))

    def _flush(self) -> None:
        if self._waiting:
            tuples = np.hstack(self._waiting)
            pages = tuples[0] // self._spill.capacity
            for page in np.flatnonzero(np.bincount(pages)).tolist():
                self._files[page].append(
                    self._spill.put(tuples.compress(pages == page, axis=1))
                )
            self._waiting, self._n_waiting = [], 0
