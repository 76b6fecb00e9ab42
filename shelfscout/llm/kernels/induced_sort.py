"""Build a shard's suffix array and longest common prefix (LCP) values by external induced sorting.

A suffix is S-type (``RISING``) if it is smaller than the next one in the text, otherwise L-type
(``FALLING``). An LMS suffix (see ``valleys``) is an S-type suffix that follows an L-type one. The
LMS suffixes are sorted by recursing on a text at most half as long. Their order induces that of the
L-type suffixes, which in turn induces that of the S-type suffixes (SA-IS; Nong, Zhang and Chan,
2009). Suffixes and their LCP values pass through disk-backed priority queues (Bingmann, Fischer and
Osipov, 2013) in batches vectorized with NumPy. The suffix array is streamed, never materialized.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np

from shelfscout.llm.kernels.spill import RankQueue, SpillStore

FALLING, RISING = 0, 1
_TRACED_STEPS = 128

# Ordered suffix positions, the successor of each (itself for the last), and the LCP of each pair.
Neighbours = tuple[np.ndarray, np.ndarray, np.ndarray]


def iter_sorted_suffixes(
    text: np.ndarray, alphabet_size: int, spill: SpillStore
) -> Iterator[Neighbours]:
    """Yield suffixes in descending order. The text must have 2+ symbols and end in its only 0."""
    level = _RecursionLevel(text, alphabet_size, spill)
    return level.induce(level.sorted_valleys(), with_prefixes=True)


class _RecursionLevel:
    """One level of the recursion. A suffix's bucket is twice its first symbol plus its type."""

    def __init__(self, text: np.ndarray, alphabet_size: int, spill: SpillStore):
        self.text = text
        self.alphabet = alphabet_size
        self.spill = spill
        self.dtype = np.int32 if max(len(text), alphabet_size) < 1 << 29 else np.int64
        self.buckets = spill.full(len(text), RISING, self.dtype)
        for start, stop in reversed(spill.blocks(len(text) - 1)):
            diffs = np.append(
                np.diff(text[start : stop + 1]), self.buckets[stop] % 2 * 2 - 1
            )
            changes = np.flatnonzero(diffs)
            is_s_type = np.repeat(diffs[changes] > 0, np.diff(changes, prepend=-1))
            self.buckets[start:stop] = 2 * text[start:stop] + is_s_type[:-1]
        lms_chunks = (
            start + 1 + np.flatnonzero(np.diff(self.buckets[start : stop + 1] & 1) == 1)
            for start, stop in spill.blocks(len(text) - 1)
        )
        self.valleys = spill.concatenate(lms_chunks, self.dtype)

    def sorted_valleys(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the LMS suffixes in descending order, with the LCP of each and its successor."""
        fits_in_memory = len(self.valleys) <= 2 * self.spill.capacity
        names, n_distinct = (
            self._sorted_names() if fits_in_memory else self._induced_names()
        )
        if n_distinct < len(names):
            reduced = iter_sorted_suffixes(names, n_distinct, self.spill)
        else:
            order = self.spill.full(n_distinct, 0, self.dtype)
            for start, stop in self.spill.blocks(n_distinct):
                order[n_distinct - 1 - names[start:stop]] = np.arange(start, stop)
            chunks = (
                order[start:stop] for start, stop in self.spill.blocks(n_distinct)
            )
            reduced = self._paired(
                np.array((chunk, np.zeros_like(chunk))) for chunk in chunks
            )
        for indices, successors, reduced_lcps in reduced:
            positions = self.valleys[indices]
            mismatch_starts = self.valleys[indices + reduced_lcps]
            tail_lcps = self._common_prefix(
                mismatch_starts, self.valleys[successors + reduced_lcps]
            )
            yield positions, mismatch_starts - positions + tail_lcps

    def induce(
        self, lms_batches: Iterable[tuple[np.ndarray, np.ndarray]], with_prefixes: bool
    ) -> Iterator[Neighbours]:
        """Yield all suffixes in descending order, induced from the LMS suffixes in that order."""
        lms_batches = iter(lms_batches)
        first_batch = next(lms_batches)
        ascending_queue = _BucketQueue(self, FALLING)
        for positions, lcps in chain([first_batch], lms_batches):
            ascending_queue.push(self.buckets[positions], positions, lcps)
        descending_queue = _BucketQueue(self, RISING)
        for positions, _, lcps in self._paired(
            self._scan(ascending_queue, with_prefixes)
        ):
            buckets = self.buckets[positions]
            l_type = np.flatnonzero(buckets & 1 == FALLING)
            descending_queue.push(buckets[l_type], positions[l_type], lcps[l_type])
        del ascending_queue
        yield from self._paired(self._scan(descending_queue, with_prefixes))

    def _scan(self, queue: _BucketQueue, with_prefixes: bool) -> Iterator[np.ndarray]:
        """Pop every suffix and push its predecessor in the text if the queue induces that type.

        The LCP of two consecutive suffixes in a bucket is one more than that of their inducers,
        which is the minimum LCP popped between the two. ``min_lcps`` tracks it across batches.
        """
        min_lcps = self.spill.full(self.alphabet, -1, self.dtype)
        last_position = np.zeros(1, np.intp)
        n_popped = 0
        traced_until = 0
        for batch in queue.tuples.pop_all():
            positions = batch[0].astype(np.intp)
            lcps = batch[1]
            # The text is treated as circular, so its first suffix induces the 0 sentinel.
            targets = self.buckets[positions - 1].astype(np.int64)
            inducers = np.flatnonzero(targets & 1 == queue.direction)
            packed_keys = np.sort(targets[inducers] << 16 | inducers)
            targets = packed_keys >> 16
            inducers = packed_keys & 0xFFFF
            induced_lcps = np.zeros_like(inducers)
            if with_prefixes:
                self._mend_bucket_borders(
                    np.concatenate((last_position, positions)), lcps
                )
                induced_lcps = 1 + _range_minima(lcps, inducers, targets >> 1, min_lcps)
                last_position = positions[-1:]
            induced = positions[inducers] - 1
            induced[induced < 0] = len(self.text) - 1
            bucket = self.buckets[positions[-1]]
            if traced_until > n_popped:
                is_new = (targets != self.buckets[positions[0]]) | (
                    inducers >= traced_until - n_popped
                )
                targets = targets[is_new]
                induced = induced[is_new]
                induced_lcps = induced_lcps[is_new]
            n_popped += len(positions)
            run_ends = (
                induced[targets == bucket] if queue.next_of(bucket) == n_popped else []
            )
            queue.push(targets, induced, induced_lcps)
            if len(run_ends):
                traced_until = n_popped + self._trace_runs(
                    queue, run_ends, with_prefixes
                )
            yield batch

    def _trace_runs(
        self, queue: _BucketQueue, ends: np.ndarray, with_prefixes: bool
    ) -> int:
        """Induce multiple steps of single-symbol runs at once when only their ``ends`` are pending.

        The runs would otherwise advance round-robin, one suffix at a time. Returns the number of
        pending suffixes whose induction step is now complete.
        """
        bucket = self.buckets[ends[0]]
        max_steps = self.spill.capacity // 8 // len(ends)
        candidates = ends - np.arange(min(max(max_steps, 1), _TRACED_STEPS))[:, None]
        in_run = np.logical_and.accumulate(
            self.buckets.take(candidates, mode="wrap") == bucket
        )
        steps = in_run.nonzero()[0]
        positions = candidates[in_run]
        induced = positions[len(ends) :]
        previous = positions[len(ends) - 1 : -1]
        lcps = steps[len(ends) :]
        if with_prefixes:
            lcps = lcps + self._common_prefix(previous + lcps, induced + lcps)
        queue.push(np.full(len(induced), bucket), induced, lcps)
        return int(np.searchsorted(steps, steps[-1]))

    def _mend_bucket_borders(self, positions: np.ndarray, lcps: np.ndarray) -> None:
        """Fix each bucket's first LCP, which was pushed before the preceding suffix was known."""
        buckets = self.buckets[positions]
        bucket_xor = buckets[1:] ^ buckets[:-1]
        lcps[bucket_xor > 1] = 0
        if len(same_symbol := np.flatnonzero(bucket_xor == 1)):
            previous = positions[same_symbol]
            current = positions[same_symbol + 1]
            lcps[same_symbol] = self._common_prefix(previous, current)

    def _sorted_names(self) -> tuple[np.ndarray, int]:
        """Return the name (dense rank) of each LMS substring and the number of distinct names.

        LMS substrings are short, so a few symbols at a time are packed into a sort key until all
        ties are resolved.
        """
        starts = self.valleys.astype(np.int64)
        ends = np.append(starts[1:], starts[-1])
        bits = (2 * self.alphabet).bit_length()
        width = (63 - len(starts).bit_length()) // bits
        ranks = np.zeros_like(starts)
        tied = np.arange(len(starts))
        while len(tied):
            keys = ranks[tied]
            for step in range(width):
                keys = keys << bits | self.buckets[np.minimum(starts + step, ends)]
            order = np.argsort(keys)
            tied, keys = tied[order], keys[order]
            (new_starts, new_stops), (old_starts, old_stops) = _run_bounds(
                keys
            ), _run_bounds(keys >> width * bits)
            ranks[tied] += np.repeat(new_starts, new_stops - new_starts) - np.repeat(
                old_starts, old_stops - old_starts
            )
            still_tied = (
                np.repeat(new_stops - new_starts > 1, new_stops - new_starts)
                & (starts + width <= ends)[order]
            )
            tied = tied[still_tied]
            starts = starts[order[still_tied]] + width
            ends = ends[order[still_tied]]
        names = np.cumsum(np.bincount(ranks) > 0) - 1
        return names[ranks].astype(self.dtype), int(names[-1]) + 1

    def _induced_names(self) -> tuple[np.ndarray, int]:
        """Compute :meth:`_sorted_names` out of core by inducing from unsorted LMS suffixes."""
        n_lms = len(self.valleys)
        position_to_index = self.spill.full(len(self.text), -1, self.dtype)

        def iter_bucketed_lms() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for start, stop in self.spill.blocks(n_lms):
                chunk = self.valleys[start:stop]
                position_to_index[chunk] = np.arange(start, stop)
                yield chunk[np.argsort(self.buckets[chunk])], np.zeros_like(chunk)

        names = self.spill.full(n_lms, 0, self.dtype)
        n_distinct = 0
        last_index = np.array([n_lms - 1])
        for positions, _, _ in self.induce(iter_bucketed_lms(), with_prefixes=False):
            lms_indices = position_to_index[positions]
            lms_indices = np.concatenate((last_index, lms_indices[lms_indices >= 0]))
            starts = self.valleys[lms_indices]
            lengths = self.valleys[np.minimum(lms_indices + 1, n_lms - 1)] - starts + 1
            lcps = self._common_prefix(starts[:-1], starts[1:], lengths[1:])
            is_new = (lengths[1:] != lengths[:-1]) | (lcps < lengths[1:])
            names[lms_indices[1:]] = n_distinct + np.cumsum(is_new)
            n_distinct = n_distinct + int(is_new.sum())
            last_index = lms_indices[-1:]
        return np.subtract(n_distinct, names, out=names), n_distinct

    def _common_prefix(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute pairwise LCPs by direct comparison in growing strides, excluding the sentinel."""
        max_lengths = len(self.text) - 1 - np.maximum(left, right)
        limit = max_lengths if limit is None else np.minimum(limit, max_lengths)
        lcps = np.zeros(len(left), np.int64)
        active, n_compared = np.flatnonzero(limit), 0
        while len(active):
            stride = max(min(n_compared + 4, self.spill.capacity // len(active)), 1)
            offsets = np.arange(n_compared, n_compared + stride)[:, None]
            left_symbols = self.text.take(left[active] + offsets, mode="clip")
            equal = left_symbols == self.text.take(right[active] + offsets, mode="clip")
            n_compared += stride
            lcps[active] = n_matched = np.where(equal, n_compared, offsets).min(axis=0)
            active = active[(n_matched == n_compared) & (n_compared < limit[active])]
        return np.minimum(lcps, limit)

    def _paired(self, batches: Iterable[np.ndarray]) -> Iterator[Neighbours]:
        """Coalesce small batches and pair each suffix with its successor and their LCP."""
        buffered, size = [], 0
        for batch in batches:
            buffered.append(batch)
            size += batch.shape[1]
            if size > self.spill.capacity // 16 + 1:
                positions, lcps = merged = np.concatenate(
                    buffered, axis=1, dtype=np.int64
                )
                buffered, size = [merged[:, -1:]], 1
                yield positions[:-1], positions[1:], lcps[1:]
        padding = [buffered[-1][0, -1:], [0]]
        positions, lcps = np.concatenate([*buffered, padding], axis=1, dtype=np.int64)
        yield positions[:-1], positions[1:], lcps[1:]


class _BucketQueue:
    """Priority queue for one scan. Bucket sizes are known, so ranks are assigned on push.

    The ascending scan induces L-type suffixes and visits only those and the LMS suffixes. The
    descending scan induces S-type suffixes and visits all suffixes. In both, L-type buckets fill
    from the head and S-type buckets from the tail.
    """

    def __init__(self, level: _RecursionLevel, direction: int):
        self.direction = direction
        offsets = level.spill.full(2 * level.alphabet, 0, np.int64)
        for start, stop in level.spill.blocks(len(level.text)):
            np.add.at(offsets, level.buckets[start:stop], 1)
        if direction == FALLING:
            offsets[RISING::2] = 0
            for start, stop in level.spill.blocks(len(level.valleys)):
                np.add.at(offsets, level.buckets[level.valleys[start:stop]], 1)
        self._size = int(np.cumsum(offsets, out=offsets)[-1])
        offsets[2::2], offsets[0] = offsets[1:-1:2], 0
        offsets[RISING::2] -= 1
        self._next_rank = offsets
        self.tuples = RankQueue(self._size, level.spill, level.dtype)

    def next_of(self, bucket: int) -> int:
        """Return the priority of the next suffix pushed to the bucket."""
        rank = self._next_rank[bucket]
        return rank if self.direction == FALLING else self._size - 1 - rank

    def push(
        self, buckets: np.ndarray, positions: np.ndarray, lcps: np.ndarray
    ) -> None:
        """Append suffixes of one type to their buckets. The input must be grouped by bucket."""
        if not len(buckets):
            return
        starts, ends = _run_bounds(buckets)
        step = -1 if buckets[0] & 1 == RISING else 1
        ranks = np.repeat(
            self._next_rank[buckets[starts]] - step * starts, ends - starts
        )
        ranks += np.arange(0, step * len(buckets), step)
        self._next_rank[buckets[starts]] = ranks[ends - 1] + step
        priorities = ranks if self.direction == FALLING else self._size - 1 - ranks
        self.tuples.push(priorities, positions, lcps)


def _run_bounds(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:]


def _range_minima(
    values: np.ndarray,
    indices: np.ndarray,
    symbols: np.ndarray,
    running_minima: np.ndarray,
) -> np.ndarray:
    """For each index, return the minimum since its symbol last occurred, using a sparse table."""
    table = np.empty(((len(values) + 1).bit_length(), len(values) + 1), values.dtype)
    table[0, :-1], table[0, -1] = values, np.iinfo(values.dtype).max
    for row in range(1, len(table)):
        half = 1 << row - 1
        np.minimum(
            table[row - 1, :-half], table[row - 1, half:], out=table[row, :-half]
        )

    def query_range_min(starts: np.ndarray, stops: np.ndarray | int) -> np.ndarray:
        rows = np.frexp((stops - starts).astype(np.float32))[1] - 1
        base = rows * table.shape[1]
        return np.minimum(
            table.take(base + starts), table.take(base + stops - (1 << rows))
        )

    run_starts, run_ends = _run_bounds(symbols)
    stops = indices + 1
    run_symbols = symbols[run_starts]
    starts = np.concatenate((stops[:1], stops[:-1]))
    starts[run_starts] = 0
    minima = query_range_min(starts, stops)
    minima[run_starts] = np.minimum(minima[run_starts], running_minima[run_symbols])
    np.minimum(running_minima, values.min(), out=running_minima)
    running_minima[run_symbols] = query_range_min(stops[run_ends - 1], table.shape[1])
    return minima
