import random
import zlib
from collections import Counter
from itertools import permutations, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfscout.llm import queries, sharding
from shelfscout.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.comparing import get_physical_plan
from tests.llm.conftest import assert_same_rows


def permutation_from_swaps(draws):
    items = list(range(len(draws)))
    for index, draw in enumerate(draws):
        items[index], items[draw] = items[draw], items[index]
    return np.argsort(items).tolist()


def assert_balanced_and_contiguous(sharded_rows, num_shards):
    sizes = Counter(row.shard for row in sharded_rows)
    assert set(sizes) == set(range(min(num_shards, len(sharded_rows))))
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1
    expected_slots = {
        (shard, slot) for shard, size in sizes.items() for slot in range(size)
    }
    assert {(row.shard, row.slot) for row in sharded_rows} == expected_slots


def test_fisher_yates_matches_in_place_swaps_and_yields_each_permutation_once(spark):
    rng = random.Random(1)
    exhaustive_draws = [list(draws) for draws in product(*map(range, range(1, 6)))]
    edge_case_draws = [
        [0],
        [0] * 300,
        [0, *range(299)],
        [rng.randint(0, step) for step in range(3000)],
    ]
    draws_df = spark.createDataFrame(
        [(draws,) for draws in exhaustive_draws + edge_case_draws], "draws array<int>"
    )
    actual = [row[0] for row in draws_df.select(fisher_yates(F.col("draws"))).collect()]
    assert actual == [
        permutation_from_swaps(draws) for draws in exhaustive_draws + edge_case_draws
    ]
    assert sorted(map(tuple, actual[:120])) == list(permutations(range(5)))


@pytest.mark.parametrize("shards", [1, 90])
def test_assigns_slot_to_every_edge_case_row(documents, rows, shards):
    sharded_rows = shuffle_into_shards(documents, shards).collect()
    assert Counter(row[:5] for row in sharded_rows) == Counter(rows)
    assert {(row["bucket"], row["a.b"]) for row in sharded_rows} == {("clash", "clash")}
    assert_balanced_and_contiguous(sharded_rows, shards)


def test_order_is_random_and_depends_only_on_seed(spark):
    documents = spark.range(3000).selectExpr("id AS doc_id", "'same' AS text")

    def get_shuffled_ids(df, seed):
        sharded_rows = shuffle_into_shards(df, 3, seed, bucket_bytes=100_000).collect()
        return [
            row.doc_id
            for row in sorted(sharded_rows, key=lambda row: (row.shard, row.slot))
        ]

    shuffled_ids = get_shuffled_ids(documents, 1)
    assert (
        shuffled_ids
        == get_shuffled_ids(documents.repartition(7), 1)
        != get_shuffled_ids(documents, 2)
    )
    assert abs(np.corrcoef(shuffled_ids, range(3000))[0, 1]) < 0.07
    assert 0.46 < np.mean(np.diff(shuffled_ids) > 0) < 0.54


def test_buckets_sharing_a_task_keep_their_slots_without_extra_shuffle(
    spark, monkeypatch
):
    documents = spark.range(2000).selectExpr("id AS doc_id", "string(id) AS text")
    expected = shuffle_into_shards(documents, 3, bucket_bytes=50_000).collect()
    monkeypatch.setattr(sharding, "MAX_TASKS", 4)
    sharded_df = shuffle_into_shards(documents, 3, bucket_bytes=50_000)
    assert "hashpartitioning(task" not in get_physical_plan(sharded_df)
    actual = sharded_df.select("*", F.spark_partition_id()).collect()
    assert Counter(row[:-1] for row in actual) == Counter(map(tuple, expected))
    assert {row[-1] for row in actual} == set(range(4))


@pytest.mark.parametrize("tasks", [5, sharding.MAX_TASKS])
def test_shard_files_are_sorted_by_slot(spark, tmp_path, monkeypatch, tasks):
    monkeypatch.setattr(sharding, "MAX_TASKS", tasks)
    documents = spark.range(500).selectExpr("id AS doc_id", "string(id) AS text")
    assert (
        write_shards(documents, str(tmp_path / "out"), 3, bucket_bytes=20_000).count()
        == 500
    )
    for shard_dir in (tmp_path / "out").glob("shard=*"):
        parts = [
            pq.read_table(path)["slot"] for path in sorted(shard_dir.glob("part-*"))
        ]
        assert len(parts) > 1
        assert np.concatenate(parts).tolist() in (list(range(166)), list(range(167)))


def test_shuffled_shards_are_complete_and_balanced_on_sample_data(
    spark, sample_dir, sample
):
    sharded_df = queries.shuffled_shards(spark, sample_dir)
    texts = {doc_id: text.encode() for doc_id, text, *_ in sample("documents")}
    assert_same_rows(
        sharded_df.drop("shard", "slot"),
        [
            (id_, len(text) + 1, zlib.crc32(text), "rows", None)
            for id_, text in texts.items()
        ],
    )
    assert_balanced_and_contiguous(sharded_df.collect(), 16)


def test_handles_empty_input_and_uses_no_python_udfs(no_documents, tmp_path):
    assert write_shards(no_documents, str(tmp_path / "out"), 4).collect() == []
    assert "Python" not in get_physical_plan(shuffle_into_shards(no_documents, 4))
