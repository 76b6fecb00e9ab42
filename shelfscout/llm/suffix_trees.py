"""Remove long passages duplicated from earlier documents, using prefix-partitioned suffix trees.

The corpus's word-level suffix tree is never fully materialized. Prefixes of increasing length
partition the suffixes into groups that fit in a task's memory, and each task builds the subtrees
for its prefixes. Deep internal nodes identify the maximal repeats. The tree is sparse: one suffix
represents all the windows that sample it, so no repeat of at least window length is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscout.llm.kernels.sampling import sample_suffixes
from shelfscout.llm.kernels.subtrees import find_repeats_of_earlier_texts
from shelfscout.llm.prefix_groups import (
    WORDS,
    Partitioning,
    merge_spans,
    find_repeated_spans,
    without_spans,
)
from shelfscout.llm.staging import stage, workspace

PASSAGES_OF_50_WORDS = Partitioning(WORDS, window=50, prefix_shares=(0.32, 0.8))


def remove_repeated_passages(
    documents: DataFrame, plan: Partitioning = PASSAGES_OF_50_WORDS
) -> DataFrame:
    """Return every row with ``n_words``, ``n_removed``, ``removed`` and ``kept_text`` added.

    A word is removed if it is in a window whose exact word sequence also occurs in a document with
    a smaller ID, so the first document keeps all of its own occurrences of a passage. ``removed``
    lists the maximal (start, end) word spans, and ``kept_text`` joins the remaining words with
    single spaces. Null and empty texts have zero words. Rows with the same ID, including duplicate
    rows, are not deduplicated against each other, and rows with a null ID are never matched.
    Existing columns with the output names are replaced. Empty input returns no rows.
    """
    with workspace(documents.sparkSession) as ws:
        find_repeats = partial(_find_repeats_in_subtrees, plan.window)
        spans_df = find_repeated_spans(
            documents.filter("doc_id IS NOT NULL"), plan, find_repeats, ws
        )
        spans_agg = F.collect_set(F.struct("start", "end", "source")).alias("spans")
        spans_by_digest = stage(spans_df.groupBy("digest").agg(spans_agg))
    deduped_df = without_spans(
        documents, spans_by_digest, WORDS, "n_words", only_earlier=True
    )
    return deduped_df.withColumn("kept_text", F.col("kept_text").cast("string"))


def _find_repeats_in_subtrees(
    window: int, prefix: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (buffered_batches := list(batches)):
        return
    shard = pa.concat_batches(buffered_batches)
    hashes, word_counts = WORDS.codes(shard["text"].to_pylist())
    suffixes = sample_suffixes(hashes, word_counts, prefix, window)
    symbols = (
        pc.split_pattern(shard["text"], " ")
        .flatten()
        .dictionary_encode()
        .indices.to_numpy()
    )
    first_doc_ids = shard["first"].to_numpy()
    passage_indices, starts, ends, source_indices = find_repeats_of_earlier_texts(
        symbols, word_counts, first_doc_ids, suffixes, prefix, window
    )
    span_indices, starts, ends = merge_spans(passage_indices, starts, ends)
    yield pa.record_batch(
        {
            "digest": shard["digest"].take(passage_indices[span_indices]),
            "start": starts,
            "end": ends,
            "source": np.asarray(first_doc_ids[source_indices[span_indices]], np.int64),
        }
    )
