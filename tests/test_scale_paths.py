"""Test the execution plans used for large or skewed data by forcing them on small inputs."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfscout import tuning
from shelfscout.operators.components import find_component_roots
from shelfscout.operators.joins import fan_out_join
from shelfscout.operators.ordering import top_k, with_row_number
from shelfscout.operators.recall import with_match_estimate
from shelfscout.queries import search
from shelfscout.queries.inputs import ShopDataset
from shelfscout.sources.scratch import measure
from tests.comparing import assert_rows, get_physical_plan, settings

NO_BROADCAST_CONF = {
    tuning.BROADCAST_BYTES.key: -1,
    tuning.PAIRS_PER_TASK.key: 200,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}
SMALL_TOP_K_CONF = {"spark.sql.optimizer.windowGroupLimitThreshold": 5}


@pytest.mark.parametrize("query", [search.search_ranked, search.fuzzy_fallback])
def test_slicing_preserves_results_with_many_ties(spark, sample_shop, query):
    expected = query(spark, sample_shop.folder).collect()
    with settings(spark, {tuning.MAX_UNSLICED_PAIRS.key: 20_000}):
        assert_rows(query(spark, sample_shop.folder), expected)


def test_sampled_match_estimates_are_within_tolerance(spark, sample_shop):
    shop = ShopDataset(spark, sample_shop.folder)
    replicated_df = shop.products.withColumn(
        "id", F.expr("explode(sequence(id * 8, id * 8 + 7))")
    )
    shop.products = replicated_df
    queries = [
        "quillowby",
        "-cheese",
        "may contain",
        "cheese or milk or organic",
        "tofu",
        "zzz",
        "the",
    ]
    requests_df = spark.createDataFrame([(q,) for q in queries], "q string")
    estimates = with_match_estimate(shop.index, requests_df).collect()
    exact_counts = {q: 8 * len(sample_shop.catalog.matching(q)) for q in queries}
    assert {row.q: row.estimate for row in estimates} == pytest.approx(
        exact_counts, rel=0.2
    )
    assert any(row.estimate != exact_counts[row.q] for row in estimates)


@pytest.mark.parametrize("hot_side", ["rows", "other"])
def test_skewed_join_key_is_spread_across_partitions(spark, hot_side):
    large_df = spark.range(3000).selectExpr("if(id < 2900, 0, id) AS key", "id AS a")
    small_df = spark.range(12).selectExpr("if(id < 10, 0, 2980 + id) AS key", "id AS b")
    left_df, right_df = (
        (large_df, small_df) if hot_side == "rows" else (small_df, large_df)
    )
    with settings(spark, NO_BROADCAST_CONF | NO_COALESCE_CONF):
        joined_df = fan_out_join(left_df, measure(right_df), ["key"])
        rows = joined_df.select("a", "b", F.spark_partition_id()).collect()
    assert len(rows) == len({(a, b) for a, b, _ in rows}) == 29_002
    assert max(
        Counter(partition_id for _, _, partition_id in rows).values()
    ) < 0.4 * len(rows)


def test_broadcasts_only_when_measured_size_fits_threshold(spark):
    df = spark.range(10)
    with settings(spark, {tuning.BROADCAST_BYTES.key: 10_000}):
        narrow, wide = (
            measure(df.withColumn("t", F.repeat(F.lit("x"), n))) for n in (9, 9000)
        )
        assert "BroadcastHashJoin" in get_physical_plan(df.join(narrow.join_side, "id"))
        assert "BroadcastHashJoin" not in get_physical_plan(
            df.join(wide.join_side, "id")
        )


def test_row_numbers_are_consecutive_across_partitions(spark):
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = with_row_number(
            spark.range(0, 3000, 3).repartition(5), [F.desc("id")], "n"
        )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert_rows(numbered_df, [(3000 - 3 * n, n) for n in range(1, 1001)])


def test_top_k_with_small_and_huge_limits(spark):
    limits = [0, 3, 40, 2**31 - 1]
    df = spark.range(400).withColumn("g", F.expr("int(id % 4)"))
    with settings(spark, SMALL_TOP_K_CONF | NO_COALESCE_CONF):
        result_df = top_k(df, ["g"], ["id"], max(limits), F.lit(limits)[F.col("g")])
        assert_rows(
            result_df,
            [(n, n % 4, n // 4 + 1) for n in range(400) if n // 4 < limits[n % 4]],
        )


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(3).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((150, n) for n in range(100, 200)), (300, 300)]
    expected = [(n, 0) for n in range(1, 60)] + [(n, 100) for n in range(101, 200)]
    assert_rows(
        find_component_roots(spark.createDataFrame(edges, "a int, b int")), expected
    )


@pytest.mark.parametrize(
    ("query", "python_steps"),
    [
        (search.match_products, 0),
        (search.match_phrases, 0),
        (search.substring_search, 1),
        (search.rank_matches, 1),
        (search.fuzzy_name_matches, 1),
    ],
)
def test_matching_uses_equi_joins_and_runs_each_udf_once(run, query, python_steps):
    plan = get_physical_plan(run(query))
    assert plan.count("EvalPython") == plan.count("ArrowEvalPython") == python_steps
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "SinglePartition")
    )
