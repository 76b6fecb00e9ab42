from dataclasses import replace
from hashlib import sha256

import pytest

from shelfscout.llm import prefix_groups, queries
from shelfscout.llm.suffix_arrays import REPEATS_OF_200_BYTES, remove_repeated_bytes
from shelfscout.llm.suffix_trees import PASSAGES_OF_50_WORDS, remove_repeated_passages
from tests.llm import brute_force
from tests.llm.conftest import assert_same_rows

# Small enough to force full-length prefixes and multiple shards.
SMALL_LIMITS = {"group_capacity": 3, "shard_bytes": 1500}


@pytest.fixture
def prefixes_tried(monkeypatch):
    prefix_lengths = []
    original_sampled_runs = prefix_groups._sampled_runs

    def spy_sampled_runs(texts, prefix, plan):
        prefix_lengths.append(prefix)
        return original_sampled_runs(texts, prefix, plan)

    monkeypatch.setattr(prefix_groups, "_sampled_runs", spy_sampled_runs)
    return prefix_lengths


def test_removes_repeated_bytes_from_edge_case_rows_with_spilled_queues(
    documents, rows, prefixes_tried
):
    plan = replace(REPEATS_OF_200_BYTES, **SMALL_LIMITS)
    deduplicated_df = remove_repeated_bytes(documents, plan, queue_capacity=512)
    assert_same_rows(
        deduplicated_df.select(
            "doc_id", "n_bytes", "n_removed", "removed", "kept_text", "digest"
        ),
        [(*row, "clash") for row in brute_force.without_repeated_bytes(rows, 200)],
    )
    assert prefixes_tried == [90, 180, 200]


def test_removes_repeated_passages_from_edge_case_rows_with_oversized_groups(
    documents, rows, prefixes_tried
):
    deduplicated_df = remove_repeated_passages(
        documents, replace(PASSAGES_OF_50_WORDS, **SMALL_LIMITS)
    )
    assert_same_rows(
        deduplicated_df.select(
            "doc_id", "n_words", "n_removed", "removed", "kept_text", "spans"
        ),
        [(*row, "clash") for row in brute_force.without_repeated_passages(rows, 50)],
    )
    assert prefixes_tried == [16, 40, 50]


def test_suffix_array_dedup_matches_brute_force_on_sample_data(
    spark, sample_dir, sample
):
    expected = list(brute_force.without_repeated_bytes(sample("documents"), 200))
    assert any(n_removed for _, _, n_removed, _, _ in expected)
    assert_same_rows(
        queries.suffix_array_dedup(spark, sample_dir),
        [
            (*counts, len(spans), sha256(kept_bytes).hexdigest())
            for *counts, spans, kept_bytes in expected
        ],
    )


def test_suffix_tree_dedup_matches_brute_force_on_sample_data(
    spark, sample_dir, sample
):
    expected = list(brute_force.without_repeated_passages(sample("documents"), 50))
    assert any(n_removed for _, _, n_removed, _, _ in expected)
    assert_same_rows(
        queries.suffix_tree_dedup(spark, sample_dir),
        [
            (*counts, sha256(kept_text.encode()).hexdigest())
            for *counts, _, kept_text in expected
        ],
    )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_empty_input_returns_no_rows(remove, no_documents):
    assert remove(no_documents).collect() == []


def test_rejects_zero_length_window():
    with pytest.raises(ValueError, match="window"):
        replace(REPEATS_OF_200_BYTES, window=0)
