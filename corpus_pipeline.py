"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Its
result is written as Parquet to the shared directory and read back, so losing an executor recomputes
at most one stage. Every stage except the last returns input rows unmodified. Null and duplicate
handling is documented by the operator that each stage calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscout.llm.decontamination import drop_contaminated
from shelfscout.llm.mixing import sample_mix
from shelfscout.llm.near_duplicates import drop_near_duplicates
from shelfscout.llm.quality import filter_by_quality
from shelfscout.llm.queries import NUM_SHARDS, fitted_quality_rules
from shelfscout.llm.sharding import shuffle_into_shards
from shelfscout.llm.staging import stage, workspace
from shelfscout.llm.tables import read_corpus_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible."""
    return filter_by_quality(docs, fitted_quality_rules(docs, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the first document of each group."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target source, language and topic proportions."""
    return sample_mix(docs)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot in seeded random order, and sort within partitions."""
    return shuffle_into_shards(docs, NUM_SHARDS).sortWithinPartitions("shard", "slot")


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Only the final stage's table is retained."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage_fn) = STAGES
    with workspace(spark) as staging_area:
        for _, stage_fn in filter_stages:
            docs = staging_area.stage(stage_fn(spark, docs, sf_dir)).frame
        return stage(final_stage_fn(spark, docs, sf_dir)).frame
