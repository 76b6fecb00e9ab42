"""Partition a corpus into shards that fit in memory, co-locating identical text windows.

One suffix is sampled from each window based only on its content, and suffixes are grouped by
prefix. Windows in a singleton group must be unique, so most of the corpus is pruned before
sharding. Small groups are packed with their neighbors in the text, so a long repeat is shuffled as
one passage instead of once per suffix. A skewed group gets its own partition key and is
deduplicated. If it still exceeds the shard size, it is split using a longer prefix, up to the full
window, at which point all its members are duplicates.

Prefix hashes are used only for partitioning. Repeats are confirmed on the text within each shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscout.functions.kernels.ragged import (
    list_lengths,
    lengths_to_offsets,
    parent_indices,
)
from shelfscout.llm.columns import utf8_bytes
from shelfscout.llm.kernels.hashing import PRESERVE_CASE, split_batches, word_hashes
from shelfscout.llm.kernels.sampling import sample_suffixes
from shelfscout.llm.staging import Workspace
from shelfscout.sources.scratch import MeasuredFrame

# A passage covers the windows of about one block of 2 ** 12 units, bounding a group's text size.
_BLOCK_BITS = 12
# Split periodic text every 2 ** 6 windows so the chunks can be deduplicated and are fast to sort.
_PERIODIC_BITS = 6
# Texts longer than this are sampled in chunks.
_CHUNK_UNITS = 1 << 17
SPANS_SCHEMA = "digest binary, start bigint, end bigint, source bigint"


@dataclass(frozen=True)
class TextUnit:
    """A tokenization unit, such as bytes or words, with functions to encode, split and join it."""

    codes: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]
    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    separator: bytes


def _byte_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64)
    return codes, np.array([len(text) for text in texts], np.int64)


BYTES = TextUnit(_byte_codes, bytes, bytes, b"")
WORDS = TextUnit(
    partial(word_hashes, spelling=PRESERVE_CASE), bytes.split, b" ".join, b" "
)


@dataclass(frozen=True)
class Partitioning:
    """Settings for sharding text windows. Only ``unit`` and ``window`` affect the result.

    ``prefix_shares`` lists the prefix lengths to try before the full window, as fractions of its
    size. A prefix with more than ``group_capacity`` suffixes is flagged as skewed (``crowded``).
    """

    unit: TextUnit
    window: int
    prefix_shares: Sequence[float]
    group_capacity: int = 256
    shard_bytes: int = 3 << 20

    def __post_init__(self) -> None:
        if self.window < 1 or not all(0 < share <= 1 for share in self.prefix_shares):
            raise ValueError(
                "A window has at least one unit, and a prefix is a part of a window"
            )

    @property
    def prefixes(self) -> list[int]:
        """The prefix lengths in ascending order."""
        return sorted(
            {math.ceil(share * self.window) for share in (*self.prefix_shares, 1)}
        )


# Takes the prefix length and a shard's passages (digest, text, first), and yields batches matching
# ``SPANS_SCHEMA``.
Solver = Callable[[int, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def text_digest(text: Column | str) -> Column:
    """Return the SHA-256 hash of the text's bytes, truncated to 128 bits."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def find_repeated_spans(
    documents: DataFrame, plan: Partitioning, solver: Solver, work: Workspace
) -> DataFrame:
    """Return solver matches and duplicate passages for each distinct text, as ``SPANS_SCHEMA``.

    ``source`` is the ID of a document that also contains the span. For duplicate passages, it is
    the smallest such ID.
    """
    text = utf8_bytes("text")
    texts = documents.filter(F.length(text) >= plan.window).select(
        text_digest(text).alias("digest"),
        text.alias("text"),
        F.col("doc_id").cast("long").alias("first"),
        F.lit(1).cast("long").alias("copies"),
    )
    return _find_spans(texts, plan.prefixes, plan, solver, work)


def _find_spans(
    texts: DataFrame,
    prefixes: list[int],
    plan: Partitioning,
    solver: Solver,
    work: Workspace,
) -> DataFrame:
    prefix, *longer_prefixes = prefixes
    occurrences = work.stage(
        _extract_passages(texts, _group_runs_by_prefix(texts, prefix, plan, work), plan)
    )
    passages = work.stage(
        _deduplicate_texts(occurrences.frame, "length", "group", "crowded"),
        bytes=F.expr("nvl(sum(length(text)), 0)"),
        crowded_bytes=F.expr("nvl(sum(if(crowded, length(text), 0)), 0)"),
    )
    shard_input = passages.frame
    input_bytes = passages.totals["bytes"]
    spans = shard_input.filter("copies > 1").selectExpr(
        "digest", "0L AS start", "length AS end", "first AS source"
    )
    if longer_prefixes and passages.totals["crowded_bytes"] > plan.shard_bytes:
        group_keys = ["group", "crowded"]
        group_sizes = (
            shard_input.filter("crowded")
            .groupBy(group_keys)
            .agg(F.sum(F.length("text")).alias("bytes"))
        )
        oversized = work.stage(
            group_sizes.filter(F.col("bytes") > plan.shard_bytes), bytes=F.sum("bytes")
        )
        if oversized.rows:
            deferred = shard_input.join(oversized.join_side, group_keys, "left_semi")
            deferred = deferred.selectExpr("digest", "text", "first", "1L AS copies")
            spans = spans.union(
                _merge_spans_by_source(
                    _find_spans(deferred, longer_prefixes, plan, solver, work)
                )
            )
            shard_input = shard_input.join(oversized.join_side, group_keys, "left_anti")
            input_bytes -= oversized.totals["bytes"]
    if input_bytes:
        # Skip duplicate passages that are alone in their group, as they are already fully reported.
        shards = (
            shard_input.repartition(math.ceil(input_bytes / plan.shard_bytes), "group")
            .withColumn("in_group", F.count("*").over(Window.partitionBy("group")))
            .filter("in_group > 1 OR copies = 1")
            .select("digest", "text", "first")
        )
        spans = spans.union(
            work.stage(shards.mapInArrow(partial(solver, prefix), SPANS_SCHEMA)).frame
        )
    return (
        occurrences.frame.select("digest", "parent", "offset")
        .join(spans.hint("merge"), "digest")
        .selectExpr(
            "parent AS digest",
            "offset + start AS start",
            "offset + end AS end",
            "source",
        )
    )


def _merge_spans_by_source(spans: DataFrame) -> DataFrame:
    """Merge overlapping spans per text and source before they fan out to every copy of the text."""
    window_spec = Window.partitionBy("digest", "source").orderBy("start")
    previous_max_end = F.max("end").over(
        window_spec.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", F.col("start") > previous_max_end)
        .withColumn("run", F.count_if("after_gap").over(window_spec))
        .groupBy("digest", "source", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .select("digest", "start", "end", "source")
    )


def _deduplicate_texts(texts: DataFrame, *passthrough_columns: str) -> DataFrame:
    return texts.groupBy("digest").agg(
        *(F.first(name).alias(name) for name in ("text", *passthrough_columns)),
        F.min("first").alias("first"),
        F.sum("copies").alias("copies"),
    )


def _group_runs_by_prefix(
    texts: DataFrame, prefix: int, plan: Partitioning, work: Workspace
) -> DataFrame:
    """Return (digest, runs) for runs of windows with a repeated prefix, each tagged with its group.

    A prefix that is not skewed is keyed by the first text block containing it, so it is grouped
    with neighboring prefixes.
    """
    runs = work.stage(_sampled_runs(texts, prefix, plan)).frame
    is_skewed = F.col("n_runs") > plan.group_capacity
    groups = work.stage(
        runs.groupBy("prefix")
        .agg(
            F.count("*").alias("n_runs"),
            F.bool_or("periodic").alias("periodic"),
            F.min(F.hash("digest", F.shiftright("start", _BLOCK_BITS))).alias("block"),
        )
        .filter("n_runs > 1 OR periodic")
        .select(
            "prefix",
            F.when(is_skewed, F.hash("prefix"))
            .otherwise(F.col("block"))
            .alias("group"),
            is_skewed.alias("crowded"),
        )
    )
    run = F.struct("start", "stop", "periodic", "group", "crowded")
    grouped_runs = runs.join(groups.frame.hint("merge"), "prefix")
    return grouped_runs.groupBy("digest").agg(F.collect_set(run).alias("runs"))


def _sampled_runs(texts: DataFrame, prefix: int, plan: Partitioning) -> DataFrame:
    """Return (digest, prefix, start, stop, periodic) per run of windows sampling the same prefix."""
    unit, window = plan.unit, plan.window

    def iter_chunks(
        batch_texts: list[bytes],
    ) -> Iterator[tuple[list[int], int, list[bytes]]]:
        short_rows = [
            row for row, text in enumerate(batch_texts) if len(text) <= _CHUNK_UNITS
        ]
        yield short_rows, 0, [batch_texts[row] for row in short_rows]
        for row in sorted(set(range(len(batch_texts))) - set(short_rows)):
            units = unit.split(batch_texts[row])
            for offset in range(0, len(units) - window + 1, _CHUNK_UNITS):
                yield [row], offset, [
                    unit.join(units[offset : offset + _CHUNK_UNITS + window - 1])
                ]

    def sample_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, batch_texts in split_batches(batches, _CHUNK_UNITS):
            for rows, offset, chunk in iter_chunks(batch_texts):
                samples = sample_suffixes(*unit.codes(chunk), prefix, window)
                segment_ids = samples.start >> _PERIODIC_BITS
                first_idx, last_idx = _run_bounds(
                    samples.text, samples.prefix_hash, segment_ids
                )
                yield pa.record_batch(
                    {
                        "digest": batch["digest"].take(
                            np.array(rows, int)[samples.text[first_idx]]
                        ),
                        "prefix": samples.prefix_hash[first_idx],
                        "start": (offset + samples.start[first_idx]).astype(np.int32),
                        "stop": (offset + samples.stop[last_idx]).astype(np.int32),
                        "periodic": first_idx < last_idx,
                    }
                )

    schema = "digest binary, prefix bigint, start int, stop int, periodic boolean"
    return texts.select("digest", "text").mapInArrow(sample_runs, schema)


def _extract_passages(
    texts: DataFrame, runs: DataFrame, plan: Partitioning
) -> DataFrame:
    """Extract the text covered by adjacent runs in one group, with its offset in the parent text."""
    unit, window = plan.unit, plan.window

    def slice_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, batch_texts in split_batches(batches, 1 << 20):
            rows = parent_indices(list_lengths(batch["runs"]))
            fields = [np.asarray(field) for field in batch["runs"].flatten().flatten()]
            order = np.lexsort((fields[0], rows))
            start, stop, is_periodic, group, is_skewed = (
                field[order] for field in fields
            )
            segment_ids = np.cumsum((start != np.roll(stop, 1)) | is_periodic)
            first_idx, last_idx = _run_bounds(
                rows, segment_ids, group, is_skewed, start >> _BLOCK_BITS
            )
            rows = rows[first_idx]
            start = start[first_idx]
            end = stop[last_idx] + window - 1
            units = [unit.split(text) for text in batch_texts]
            bounds = zip(rows.tolist(), start.tolist(), end.tolist(), strict=True)
            passages = [unit.join(units[row][a:b]) for row, a, b in bounds]
            yield pa.record_batch(
                {
                    "parent": batch["digest"].take(rows),
                    "first": batch["first"].take(rows),
                    "copies": batch["copies"].take(rows),
                    "offset": start,
                    "length": end - start,
                    "group": group[first_idx],
                    "crowded": is_skewed[first_idx],
                    "text": pa.array(passages, pa.binary()),
                }
            )

    schema = (
        "parent binary, first bigint, copies bigint, offset int, length int,"
        " group int, crowded boolean, text binary"
    )
    texts_with_runs = _deduplicate_texts(texts).join(runs.hint("merge"), "digest")
    return texts_with_runs.mapInArrow(slice_passages, schema).withColumn(
        "digest", text_digest("text")
    )


def _run_bounds(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run in which all columns are constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:] - 1


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each row.

    Return (index of a representative input span, start, end) arrays, sorted by row and start.
    """
    order = np.lexsort((starts, rows))
    row_offsets = rows[order] << 32
    running_max_end = np.maximum.accumulate(row_offsets + ends[order])
    first_idx, last_idx = _run_bounds(
        np.cumsum(row_offsets + starts[order] > np.roll(running_max_end, 1))
    )
    return (
        order[first_idx],
        starts[order[first_idx]],
        (running_max_end - row_offsets)[last_idx],
    )


def without_spans(
    documents: DataFrame,
    spans: MeasuredFrame,
    unit: TextUnit,
    size_column: str,
    only_earlier: bool,
) -> DataFrame:
    """Remove spans, adding ``size_column``, ``n_removed``, ``removed`` and binary ``kept_text``.

    All input rows are returned. ``spans`` holds one array per digest. If ``only_earlier`` is set, a
    span is removed only from documents whose ID is greater than the span's ``source``.
    """

    @F.arrow_udf(
        "size bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>,"
        " kept_text binary"
    )
    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        batches = split_batches(
            [pa.record_batch({"text": texts, "spans": span_lists})], 1 << 20
        )
        return pa.concat_arrays(
            [
                _remove_spans_batch(batch_texts, batch["spans"], unit)
                for batch, batch_texts in batches
            ]
        )

    rows = documents.select(
        text_digest(utf8_bytes("text")).alias("digest"), F.struct("*").alias("row")
    )
    spans_to_remove = F.col("spans")
    if only_earlier:
        spans_to_remove = F.filter(
            spans_to_remove, lambda span: span["source"] < F.col("row.doc_id")
        )
    added_columns = {size_column: "size"} | {
        name: name for name in ("n_removed", "removed", "kept_text")
    }
    passthrough_columns = [
        name for name in documents.columns if name.lower() not in added_columns
    ]
    return (
        rows.join(spans.join_side, "digest", "left")
        .select(
            "row", remove_spans(utf8_bytes("row.text"), spans_to_remove).alias("result")
        )
        .select(
            *(F.col("row")[name].alias(name) for name in passthrough_columns),
            *(
                F.col("result")[field].alias(name)
                for name, field in added_columns.items()
            ),
        )
    )


def _remove_spans_batch(
    texts: list[bytes], span_lists: pa.ListArray, unit: TextUnit
) -> pa.StructArray:
    row_idx = parent_indices(list_lengths(span_lists))
    flat_spans = span_lists.flatten()
    bounds = (flat_spans.field(name).to_numpy() for name in ("start", "end"))
    span_idx, starts, ends = merge_spans(row_idx, *bounds)
    offsets = lengths_to_offsets(np.bincount(row_idx[span_idx], minlength=len(texts)))
    sizes, kept_texts = [], []
    for text, lo, hi in zip(texts, offsets[:-1], offsets[1:], strict=True):
        units = unit.split(text)
        gaps = zip([0, *ends[lo:hi]], [*starts[lo:hi], len(units)], strict=True)
        sizes.append(len(units))
        kept_texts.append(
            unit.separator.join(unit.join(units[a:b]) for a, b in gaps if a < b)
        )
    removed_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.record_batch(
        {
            "size": sizes,
            "n_removed": np.bincount(
                row_idx[span_idx], ends - starts, len(texts)
            ).astype(np.int64),
            "removed": pa.ListArray.from_arrays(offsets, removed_spans),
            "kept_text": pa.array(kept_texts, pa.binary()),
        }
    ).to_struct_array()
