"""Tests for batches that exceed the broadcast threshold, using small data and a low threshold."""

import pytest

from shelfscout import tuning
from shelfscout.operators import containment, joins, overlap
from shelfscout.sources.scratch import MeasuredFrame, measure
from tests import test_search_queries as search_checks
from tests.comparing import assert_rows, settings


@pytest.fixture
def small_broadcasts(spark, monkeypatch):
    """Lower the broadcast threshold so that at least one batch is split into chunks.

    The test fails if a probe join covering multiple searches falls back to a shuffle.
    """
    chunk_counts = []
    original_shares = MeasuredFrame.shares

    def shares_spy(probes, *args):
        chunk_counts.append(len(chunks := original_shares(probes, *args)))
        return chunks

    def checked_probe_join(df, keys, probes, *args):
        assert (
            probes.fits_broadcast
            or probes.frame.select("search_key").distinct().count() == 1
        )
        return joins.probe_join(df, keys, probes, *args)

    monkeypatch.setattr(MeasuredFrame, "shares", shares_spy)
    for module in (containment, overlap):
        monkeypatch.setattr(module, "probe_join", checked_probe_join)
    with settings(spark, {tuning.BROADCAST_BYTES.key: 80_000}):
        yield
    assert max(chunk_counts) > 1


def test_chunks_fit_broadcast_threshold_and_colocate_equal_keys(spark):
    df = spark.range(3000).selectExpr("id", "nullif(id % 500, 7) AS key")
    with settings(spark, {tuning.BROADCAST_BYTES.key: 60_000}):
        chunks = measure(df).shares("key")
        assert len(chunks) > 1 and all(chunk.fits_broadcast for chunk in chunks)
        result_df = joins.run_in_passes(
            df,
            measure(df),
            lambda _, chunk: chunk.frame.groupBy("key").count(),
            by="key",
        )
    assert_rows(result_df, [(None if key == 7 else key, 6) for key in range(500)])


@pytest.mark.parametrize(
    "check",
    [
        search_checks.test_highlight_snippets,
        search_checks.test_replay_search_history,
    ],
)
def test_large_batches_do_not_shuffle_pairs(run, shop, small_broadcasts, check):
    check(run, shop)


def test_chunked_broadcast_with_slicing_preserves_results(
    spark, run, shop, small_broadcasts
):
    with settings(spark, {tuning.MAX_UNSLICED_PAIRS.key: 2000}):
        search_checks.test_search_ranked(run, shop)
