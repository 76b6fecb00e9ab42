"""Queries that run each operator with production parameters on a data directory's full tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscout.llm import decontamination, mixing, personal_data, quality, sharding
from shelfscout.llm.columns import utf8_bytes
from shelfscout.llm.near_duplicates import near_duplicate_classes
from shelfscout.llm.suffix_arrays import remove_repeated_bytes
from shelfscout.llm.suffix_trees import remove_repeated_passages
from shelfscout.llm.tables import has_corpus_table, read_corpus_table
from shelfscout.sources.scratch import output_folder

NUM_SHARDS = 16


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every (document, benchmark item) pair where the document contains the item."""
    return decontamination.find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def fitted_quality_rules(documents: DataFrame, data_dir: str) -> quality.QualityRules:
    """Fit quality rules to documents labeled clean, or use the defaults if there are no labels."""
    spark = documents.sparkSession
    if not has_corpus_table(spark, data_dir, "labels"):
        quality.LOG.warning("%s holds no labels to fit the quality floors to", data_dir)
        return quality.QualityRules()
    return quality.fit_rules(documents, read_corpus_table(spark, data_dir, "labels"))


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and quality verdict for each document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    verdicts_df = quality.judge_quality(
        documents, fitted_quality_rules(documents, data_dir)
    )
    return verdicts_df.select(
        "doc_id", *quality.COUNT_COLUMNS, *quality.VERDICT_COLUMNS
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 200-byte substrings and summarize the result for each document."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def suffix_tree_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and summarize the result per document."""
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shuffled shards of equal row counts and return a per-row manifest."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return sharding.write_shards(
        documents, output_folder(spark, "shards"), NUM_SHARDS
    ).select(
        "doc_id",
        (F.length(utf8_bytes("text")).cast("long") + 1).alias("size"),
        F.crc32(utf8_bytes("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def raked_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated probability and whether the balanced mix samples it."""
    return mixing.mix_decisions(read_corpus_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(labels, ",")

    base_kinds = [
        recognizer.kind for recognizer in personal_data.RECOGNIZERS if recognizer.base
    ]
    return personal_data.find_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )
