"""Exact substring deduplication: remove all long repeated byte strings using suffix arrays.

The corpus is sharded so that all occurrences of a string are co-located. Each shard's suffixes are
sorted by external induced sorting. When two adjacent suffixes have a long common prefix, both mark
the start of a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscout.functions.kernels.ragged import lengths_to_offsets
from shelfscout.llm.kernels.hashing import split_batches
from shelfscout.llm.kernels.induced_sort import iter_sorted_suffixes
from shelfscout.llm.kernels.spill import SpillStore
from shelfscout.llm.prefix_groups import (
    BYTES,
    Partitioning,
    find_repeated_spans,
    without_spans,
)
from shelfscout.llm.staging import stage, workspace

REPEATS_OF_200_BYTES = Partitioning(BYTES, window=200, prefix_shares=(0.45, 0.9))
QUEUE_CAPACITY = 1 << 20
# Symbol 0 terminates a shard and 1 to 256 encode bytes. Unique per-passage separators start here.
_FIRST_SEPARATOR = 257


def remove_repeated_bytes(
    documents: DataFrame,
    plan: Partitioning = REPEATS_OF_200_BYTES,
    queue_capacity: int = QUEUE_CAPACITY,
) -> DataFrame:
    """Return every row with ``n_bytes``, ``n_removed``, ``removed`` and ``kept_text`` added.

    A byte of the UTF-8 text is removed if it is in a window that also occurs elsewhere in the
    input, including in the same row. All occurrences are removed, and windows never span rows.
    ``removed`` lists the maximal (start, end) spans. ``kept_text`` is binary, since a removal may
    split a multi-byte character. Null and empty texts have zero bytes. IDs are ignored and may be
    null, and duplicate rows count as repeats of each other. Existing columns with the output names
    are replaced. Empty input returns no rows.
    """
    with workspace(documents.sparkSession) as ws:
        find_repeats = partial(
            _find_repeats_in_shard,
            SpillStore(f"{ws.folder.uri}/queues", queue_capacity),
            plan,
        )
        grouped_spans = find_repeated_spans(documents, plan, find_repeats, ws).groupBy(
            "digest"
        )
        spans_by_digest = stage(
            grouped_spans.agg(F.collect_set(F.struct("start", "end")).alias("spans"))
        )
    return without_spans(
        documents, spans_by_digest, BYTES, "n_bytes", only_earlier=False
    )


def _find_repeats_in_shard(
    spill: SpillStore,
    plan: Partitioning,
    _prefix: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    digests, lengths = [], []

    def encode_batches() -> Iterator[np.ndarray]:
        for batch, texts in split_batches(batches):
            batch_lengths = [len(text) + 1 for text in texts]
            symbols = (
                np.frombuffer(b" ".join([*texts, b""]), np.uint8).astype(np.int32) + 1
            )
            symbols[np.cumsum(batch_lengths) - 1] = (
                _FIRST_SEPARATOR + len(lengths) + np.arange(len(batch_lengths))
            )
            digests.extend(batch["digest"].to_pylist())
            lengths.extend(batch_lengths)
            yield symbols
        yield np.zeros(1, np.int32)

    text = spill.concatenate(encode_batches(), np.int32)
    if not lengths:
        return
    repeat_mask = spill.full(len(text), 0, np.int8)
    for suffixes, next_suffixes, lcp in iter_sorted_suffixes(
        text, _FIRST_SEPARATOR + len(lengths), spill
    ):
        is_repeat = lcp >= plan.window
        repeat_mask[suffixes[is_repeat]] = repeat_mask[next_suffixes[is_repeat]] = 1
    digest_array = pa.array(digests, pa.binary())
    offsets = lengths_to_offsets(np.array(lengths))
    for start, stop in spill.blocks(len(text)):
        boundaries = start + np.flatnonzero(
            np.diff(repeat_mask[start:stop], prepend=0, append=0)
        )
        passage_indices = np.searchsorted(offsets, boundaries[::2], "right") - 1
        yield pa.record_batch(
            {
                "digest": digest_array.take(passage_indices),
                "start": boundaries[::2] - offsets[passage_indices],
                "end": boundaries[1::2] - offsets[passage_indices] + plan.window - 1,
                "source": pa.nulls(len(passage_indices), pa.int64()),
            }
        )
