from collections import Counter
from pathlib import Path

import corpus_pipeline
from shelfscout.llm.staging import stage
from shelfscout.sources.scratch import scratch_root
from tests.llm import brute_force
from tests.llm.conftest import with_conflicting_columns
from tests.llm.corpus import SCHEMA, generate_text


def test_each_stage_processes_previous_stage_output(
    spark, documents, sample_dir, sample
):
    benchmark_rows = sample("benchmark")
    contaminated_row = (
        11,
        f"{generate_text(200, 500)} {benchmark_rows[3][1]}",
        "en",
        "web",
        1,
    )
    docs = documents.union(
        with_conflicting_columns(spark.createDataFrame([contaminated_row], SCHEMA))
    )
    rows_by_stage = [Counter(row[:5] for row in docs.collect())]
    for name, transform in corpus_pipeline.STAGES:
        docs = stage(transform(spark, docs, sample_dir)).frame
        rows_by_stage.append(Counter(row[:5] for row in docs.collect()))
        assert name == "sharding" or docs.columns == documents.columns
    raw, filtered, deduplicated, decontaminated, mixed, sharded = rows_by_stage

    assert (
        raw > filtered > deduplicated > decontaminated > mixed == sharded != Counter()
    )
    assert not any(brute_force.quality_counts(row[1])[-1] for row in filtered)
    cluster_ids = {
        row[2] for row in brute_force.cluster_near_duplicates(list(filtered.elements()))
    }
    assert sorted(row[0] for row in deduplicated.elements()) == sorted(cluster_ids)
    assert deduplicated - decontaminated == Counter([contaminated_row])


def test_empty_corpus_produces_empty_shards_and_cleans_up_workspace(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, generate_text(20, 1))], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    sharded_df = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard",
        "slot",
    ]
    assert sharded_df.collect() == []
    assert not list(Path(scratch_root(spark)).glob("temporary-*"))
