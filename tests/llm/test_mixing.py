from collections import Counter

import numpy as np
import pytest

from shelfscout import tuning
from shelfscout.llm import queries
from shelfscout.llm.mixing import (
    Marginal,
    MixConfig,
    calibrated_sample,
    sample_mix,
    mix_decisions,
    with_tokens_and_topic,
)
from tests.comparing import get_physical_plan, settings
from tests.llm import brute_force
from tests.llm.conftest import assert_same_rows, with_conflicting_columns

TARGETS = {
    "source": {"0": 0.4, "1": 0.3, "2": 0.3},
    "lang": {"0": 0.5, "1": 0.5},
    "topic": {"0": 0.2, "1": 0.5, "2": 0.3},
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return documents skewed toward one source, with language correlated with source."""
    return spark.range(30_000).selectExpr(
        "id AS doc_id",
        "string(greatest(id % 5 - 2, 0)) AS source",
        "string(int(id % 7 < 1 + id % 5)) AS lang",
        "string(id % 3) AS topic",
        "10 + id % 11 AS n_tokens",
    )


def token_shares(rows, column, weight_column):
    tokens = Counter()
    for row in rows:
        tokens[row[column]] += row.n_tokens * row[weight_column]
    return {value: count / tokens.total() for value, count in tokens.items()}


def test_raking_meets_all_marginals_and_matches_iterative_proportional_fitting(skewed):
    config = MixConfig(
        [Marginal(*target) for target in TARGETS.items()], 0.25, tolerance=1e-4
    )
    rows = calibrated_sample(skewed, config).collect()
    for column, shares in TARGETS.items():
        assert token_shares(rows, column, "probability") == pytest.approx(
            shares, abs=1e-4
        )
        assert token_shares(rows, column, "sampled") == pytest.approx(shares, abs=0.02)

    tokens = np.zeros((3, 2, 3))
    probabilities = np.zeros((3, 2, 3))
    for row in rows:
        cell = tuple(int(row[column]) for column in TARGETS)
        tokens[cell] += row.n_tokens
        probabilities[cell] = row.probability
    fitted = tokens.copy()
    for _ in range(100):
        for axis, shares in enumerate(TARGETS.values()):
            for axis_slice, share in zip(
                np.moveaxis(fitted, axis, 0), shares.values(), strict=True
            ):
                axis_slice *= 0.25 * tokens.sum() * share / axis_slice.sum()
    assert probabilities == pytest.approx(fitted / tokens, abs=1e-3)


def test_rare_values_are_fully_sampled_and_unlisted_values_keep_their_share(skewed):
    nullable_source_df = skewed.selectExpr(
        "doc_id", "nullif(source, '2') AS source", "n_tokens"
    )
    config = MixConfig([Marginal("source", {"0": 0, "1": 1, "absent": 5})], 0.5)
    mixed_df = calibrated_sample(
        with_conflicting_columns(nullable_source_df, ["cell", "row", "probability"]),
        config,
    )
    probabilities = dict(mixed_df.select("source", "probability").distinct().collect())
    assert probabilities == pytest.approx({"0": 0.0, "1": 1.0, None: 0.5}, abs=1e-9)


def test_adds_token_count_and_topic(spark):
    expected = [
        (None, 0, "general"),
        ("unlicensed\tétoken\n", 2, "general"),
        ("Copyright (court) price", 3, "legal"),
        ("server, price", 2, "commerce"),
    ]
    texts_df = spark.createDataFrame([row[:1] for row in expected], "text string")
    assert_same_rows(with_tokens_and_topic(texts_df), expected)


def test_sample_mix_returns_unmodified_subset_of_edge_case_rows(documents, rows):
    sampled_df = sample_mix(
        documents, MixConfig([Marginal("source", exponent=0.0)], 0.5)
    )
    assert sampled_df.columns == documents.columns
    ids = {row.doc_id for row in sampled_df.collect()}
    assert None not in ids and 0 < len(ids) < len(rows) - 5
    assert_same_rows(
        sampled_df.select(sampled_df.columns[:5]),
        [row for row in rows if row[0] in ids],
    )


def test_sample_mix_matches_decisions_without_shuffle_when_ids_exceed_broadcast_limit(
    spark,
):
    documents = spark.range(5000).selectExpr(
        "id AS doc_id", "repeat(if(id % 4 = 0, 'court ', 'word '), int(id % 9)) AS text"
    )
    config = MixConfig([Marginal("topic", exponent=0.0)], 0.3)
    with settings(spark, {tuning.BROADCAST_BYTES.key: 2000}):
        sampled_df = sample_mix(documents, config)
        assert "Exchange" not in get_physical_plan(sampled_df).replace(
            "BroadcastExchange", ""
        )
    expected_df = mix_decisions(documents, config).filter("sampled").select("doc_id")
    assert_same_rows(sampled_df.select("doc_id"), expected_df.collect())


def test_raked_mix_meets_token_targets_on_sample_data(spark, sample_dir, sample):
    rows = queries.raked_mix(spark, sample_dir).collect()
    word_counts = {
        row[0]: len(brute_force.split_words(row[1])) for row in sample("documents")
    }
    assert {row.doc_id: row.n_tokens for row in rows} == word_counts
    expected_tokens = sum(row.n_tokens * row.probability for row in rows)
    assert expected_tokens == pytest.approx(0.6 * sum(word_counts.values()), rel=0.02)
    assert token_shares(rows, "lang", "probability")["en"] == pytest.approx(
        0.52, abs=0.03
    )


def test_mix_config_rejects_token_fraction_above_one():
    with pytest.raises(ValueError, match="token fraction"):
        MixConfig([Marginal("source")], 1.5)
