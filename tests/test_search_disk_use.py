"""Test shuffle and disk usage of the large-batch search paths by forcing them on small inputs."""

import gzip
import json
from urllib.parse import unquote, urlparse

import pytest

from shelfscout import tuning
from shelfscout.queries import models, search
from tests import test_search_queries as search_checks
from tests.comparing import get_physical_plan, settings
from tests.test_scale_paths import NO_BROADCAST_CONF


@pytest.fixture
def sliced(spark):
    with settings(spark, {tuning.MAX_UNSLICED_PAIRS.key: 2000}):
        yield


def frames_with_column(dfs, column):
    return [df for df in dfs if column in df.columns]


def count_full_copies(dfs):
    row_counts = [df.count() for df in dfs]
    return row_counts.count(max(row_counts))


def test_sliced_ranking_materializes_documents_once(run, shop, sliced, scratch):
    search_checks.test_search_ranked(run, shop)
    assert count_full_copies(frames_with_column(scratch.tables, "lexemes")) == 1


def test_descriptions_are_tokenized_after_shuffle(spark, run, scratch):
    expected = sorted(run(search.highlight_with_synonyms).collect())
    with settings(spark, NO_BROADCAST_CONF):
        assert sorted(run(search.highlight_with_synonyms).collect()) == expected
        (snippets_df,) = frames_with_column(
            scratch.tables + scratch.checkpoints, "snippet"
        )
        plan = get_physical_plan(snippets_df)
    assert plan.index("to_carried") < plan.index("Exchange")


def test_responses_are_stored_as_gzipped_json_lines(run, scratch):
    responses_df, records = run(search.search_responses), []
    for file_uri in responses_df.inputFiles():
        with gzip.open(unquote(urlparse(file_uri).path)) as file:
            records += map(json.loads, file)
    assert sorted(tuple(record.values()) for record in records) == sorted(
        responses_df.collect()
    )
    assert not frames_with_column(scratch.checkpoints, "hits")


def assert_probes_omit_plain_queries(scratch):
    probe_dfs = frames_with_column(scratch.checkpoints, "_plain")
    assert probe_dfs and not frames_with_column(probe_dfs, "_terms")
    assert all(df.filter("_plain AND query IS NOT NULL").isEmpty() for df in probe_dfs)


def test_unranked_probes_contain_only_data_needed_for_matching(
    run, shop, sliced, scratch
):
    search_checks.test_search_unranked(run, shop)
    assert_probes_omit_plain_queries(scratch)


def test_synonym_learning_materializes_documents_once(run, sliced, scratch):
    run(models.learn_synonym_rules)
    assert count_full_copies(frames_with_column(scratch.tables, "lexemes")) == 1


def test_hits_are_staged_in_compressed_table_before_shuffle_join(
    spark, run, shop, scratch
):
    with settings(spark, NO_BROADCAST_CONF):
        search_checks.test_fuzzy_fallback(run, shop)
    assert frames_with_column(frames_with_column(scratch.tables, "source"), "name")
    assert not frames_with_column(
        frames_with_column(scratch.checkpoints, "source"), "name"
    )


def test_approx_fuzzy_fallback_materializes_names_once(spark, run, scratch):
    expected = sorted(run(search.approx_fuzzy_fallback).collect())
    scratch.tables.clear()
    with settings(spark, {tuning.MAX_UNSLICED_PAIRS.key: 200}):
        assert sorted(run(search.approx_fuzzy_fallback).collect()) == expected
    assert count_full_copies(frames_with_column(scratch.tables, "padded")) == 1
