"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

A short item and a long document have a Jaccard similarity near 0 even if one contains the other, so
their MinHash signatures do not match. Items are therefore partitioned by size, and for each
partition a document is MinHashed in blocks of as many shingles as the partition's smallest item.
If the document contains a fraction c of an item, then for each hash function the item's MinHash is
in the document with probability c, and is also the MinHash of its block with probability at least
1/2. This holds regardless of document length and shingle positions. Candidate pairs with enough
MinHash matches are verified by computing their exact containment.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscout.functions.kernels.ragged import (
    list_lengths,
    lengths_to_offsets,
    parent_indices,
    ranges,
)
from shelfscout.llm.columns import utf8_bytes
from shelfscout.llm.kernels.hashing import (
    LOWER_CASE_UNPUNCTUATED,
    mix_hash,
    shingle_hashes,
    split_batches,
)
from shelfscout.llm.shingles import as_fraction, with_shingles
from shelfscout.llm.staging import stage, workspace
from shelfscout.operators.joins import fan_out_join
from shelfscout.sources.scratch import MeasuredFrame

# A partition's largest item is less than this many times the size of its smallest.
PARTITION_GROWTH = 4
# Maximum size, in 64-bit words, of the Bloom filter that prunes block MinHashes before the join.
MAX_FILTER_WORDS = 1 << 22
_BLOOM_FILTER_SHIFTS = (0, 6, 12, 18, 24)


@dataclass(frozen=True)
class ContaminationConfig:
    """Contamination criteria and the allowed false-negative rate for pairs at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    hashes: int = 64
    miss_probability: float = 1e-9

    def __post_init__(self) -> None:
        as_fraction(self.threshold)
        if not self.min_agreements:
            raise ValueError(
                f"{self.hashes} hashes miss too many pairs at {self.threshold}"
            )

    @property
    def min_agreements(self) -> int:
        """The highest MinHash match cutoff that satisfies ``miss_probability`` (binomial CDF)."""
        n, p = self.hashes, self.threshold / 2
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= self.miss_probability for probability in cdf)

    @property
    def multipliers(self) -> np.ndarray:
        """One odd multiplier per hash function, used to permute the 64-bit shingle hashes."""
        return mix_hash(
            mix_hash(np.arange(self.hashes, dtype=np.uint64), 1), 2
        ) | np.uint64(1)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    search: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return (doc_id, item_id, n_shared, n_item_shingles, containment) per document-item match.

    Containment is the fraction of the item's distinct shingles that occur anywhere in the document.
    Word comparison ignores ASCII case and punctuation. A text shorter than one shingle is treated
    as a single shingle, so such an item only matches a document with no other words. Rows with a
    null id or no words never match. Duplicate ids produce one result, the best match. Other columns
    are ignored, and the result is empty if either input is empty.
    """
    texts = documents.filter("doc_id IS NOT NULL").select(
        "doc_id", utf8_bytes("text").alias("text")
    )
    with workspace(documents.sparkSession) as scratch:
        items = scratch.stage(_items(benchmark, search))
        index = scratch.stage(_minhash_signatures(items.frame, search))
        block_sizes = dict(
            items.frame.groupBy("partition").agg(F.min(F.size("wanted"))).collect()
        )
        minhashes = _block_minhashes(
            texts, block_sizes, _build_bloom_filter(index), search
        )
        candidates = scratch.stage(
            fan_out_join(minhashes, index, ["key"])
            .groupBy("doc_id", "item")
            .count()
            .filter(F.col("count") >= search.min_agreements)
            .groupBy("doc_id")
            .agg(F.collect_list("item").alias("items"))
        )
        return stage(_verify_candidates(texts, candidates, items, search)).frame


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    search: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop rows whose id is flagged by :func:`find_contamination`, leaving the rest unchanged."""
    flagged = stage(
        find_contamination(documents, benchmark, search).select("doc_id").distinct()
    )
    flagged_ids = flagged.join_side
    return documents.join(
        flagged_ids, documents["doc_id"] == flagged_ids["doc_id"], "left_anti"
    )


def _items(benchmark: DataFrame, search: ContaminationConfig) -> DataFrame:
    """Deduplicate and shingle the items, assigning each a surrogate key and a size partition."""
    texts = benchmark.filter("item_id IS NOT NULL").select(
        "item_id", utf8_bytes("text").alias("text")
    )
    shingled = with_shingles(
        texts.distinct(), LOWER_CASE_UNPUNCTUATED, search.shingle_words
    )
    return shingled.filter(F.size("shingles") > 0).select(
        F.monotonically_increasing_id().alias("item"),
        "item_id",
        F.floor(F.log(float(PARTITION_GROWTH), F.size("shingles"))).alias("partition"),
        F.col("shingles").alias("wanted"),
    )


def _keys(minhashes: np.ndarray, partition: np.ndarray | int) -> np.ndarray:
    """Build join keys. MinHashes already differ across hash functions, so no index is mixed in."""
    mixed = mix_hash(minhashes, partition)
    mixed ^= mixed >> np.uint64(32)
    return mixed.view(np.int64)


def _minhash_signatures(items: DataFrame, search: ContaminationConfig) -> DataFrame:
    """Return an (item, key) row for each item's MinHash under each hash function."""
    multipliers = search.multipliers

    def minhash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = batch["wanted"].flatten().to_numpy().view(np.uint64)
            starts = lengths_to_offsets(list_lengths(batch["wanted"]))[:-1]
            for multiplier in multipliers:
                minhashes = np.minimum.reduceat(shingles * multiplier, starts)
                keys = _keys(minhashes, batch["partition"].to_numpy())
                yield pa.record_batch({"item": batch["item"], "key": keys})

    return items.mapInArrow(minhash_items, "item bigint, key bigint")


def _build_bloom_filter(index: MeasuredFrame) -> np.ndarray:
    """Build a Bloom filter over the index keys. Each key sets a few bits of one 64-bit word."""
    words = np.zeros(
        min(1 << (8 * index.rows).bit_length(), MAX_FILTER_WORDS), np.int64
    )
    bits = " | ".join(
        f"shiftleft(1L, int(key >> {shift} & 63))" for shift in _BLOOM_FILTER_SHIFTS
    )
    nonzero_words = (
        index.frame.groupBy(F.expr(f"key >> 32 & {len(words) - 1} AS word"))
        .agg(F.expr(f"bit_or({bits}) AS bits"))
        .toArrow()
    )
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words


def _probe_bloom_filter(keys: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the keys that may be in the Bloom filter."""
    words = bloom_filter[keys >> 32 & len(bloom_filter) - 1]
    indices = np.flatnonzero(words != 0)
    for shift in _BLOOM_FILTER_SHIFTS:
        indices = indices[words[indices] >> (keys[indices] >> shift & 63) & 1 == 1]
    return indices


def _block_minhashes(
    texts: DataFrame,
    block_sizes: dict[int, int],
    bloom_filter: np.ndarray,
    search: ContaminationConfig,
) -> DataFrame:
    """Return (doc_id, key) for each document's distinct block MinHashes that pass the filter."""
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(bloom_filter)
    multipliers = search.multipliers
    shingle_words = search.shingle_words

    def minhash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, batch_texts in split_batches(batches):
            shingles, counts = shingle_hashes(
                batch_texts, LOWER_CASE_UNPUNCTUATED, shingle_words
            )
            matches = [np.empty((2, 0), np.int64)]
            for partition, block_size in block_sizes.items():
                blocks, text_indices = _split_into_blocks(shingles, counts, block_size)
                for chunk in np.array_split(
                    multipliers, math.ceil(len(multipliers) / block_size)
                ):
                    minhashes = [
                        (blocks * multiplier).min(axis=0) for multiplier in chunk
                    ]
                    keys = _keys(np.concatenate(minhashes), partition)
                    hits = _probe_bloom_filter(keys, broadcast_filter.value)
                    matches.append(
                        np.stack((text_indices[hits % len(text_indices)], keys[hits]))
                    )
            rows, keys = np.unique(np.hstack(matches), axis=1)
            yield pa.record_batch({"doc_id": batch["doc_id"].take(rows), "key": keys})

    schema = texts.select("doc_id", F.lit(0).cast("long").alias("key")).schema
    return texts.mapInArrow(minhash_blocks, schema)


def _split_into_blocks(
    shingles: np.ndarray, counts: np.ndarray, block_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return blocks (as columns) and their text indices, padding with each text's last shingle."""
    block_size = min(block_size, max(counts.max(), 1))
    block_counts = -(-counts // block_size)
    offsets = lengths_to_offsets(counts)
    text_indices = parent_indices(block_counts)
    starts = offsets[text_indices] + block_size * ranges(
        np.zeros_like(block_counts), block_counts
    )
    indices = np.minimum(
        starts + np.arange(block_size)[:, None], offsets[text_indices + 1] - 1
    )
    return shingles[indices], text_indices


def _verify_candidates(
    texts: DataFrame,
    candidates: MeasuredFrame,
    items: MeasuredFrame,
    search: ContaminationConfig,
) -> DataFrame:
    candidate_docs = with_shingles(
        texts.join(candidates.join_side, "doc_id"),
        LOWER_CASE_UNPUNCTUATED,
        search.shingle_words,
    )
    pairs = candidate_docs.select(
        "doc_id", "shingles", F.explode("items").alias("item")
    )
    overlaps = pairs.join(items.join_side, "item").select(
        "doc_id",
        "item_id",
        F.size(F.array_intersect("shingles", "wanted")).cast("long").alias("n_shared"),
        F.size("wanted").cast("long").alias("n_item_shingles"),
    )
    best = F.expr(
        "max((n_shared / n_item_shingles AS containment, n_shared, n_item_shingles))"
    )
    threshold = as_fraction(search.threshold)
    return (
        overlaps.groupBy("doc_id", "item_id")
        .agg(best.alias("best"))
        .select(
            "doc_id",
            "item_id",
            "best.n_shared",
            "best.n_item_shingles",
            "best.containment",
        )
        .filter(
            f"{threshold.denominator} * n_shared >= {threshold.numerator} * n_item_shingles"
        )
    )
