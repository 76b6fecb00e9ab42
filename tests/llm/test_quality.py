import base64
import random
from importlib.resources import files

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfscout import tuning
from shelfscout.llm import quality, queries
from shelfscout.llm.quality import (
    COUNT_COLUMNS,
    CompressionBand,
    QualityRules,
    judge_quality,
    filter_by_quality,
)
from shelfscout.llm.tables import read_corpus_table
from tests.comparing import get_physical_plan, settings
from tests.llm import brute_force
from tests.llm.conftest import assert_same_rows
from tests.llm.corpus import generate_text


def test_quality_counts_match_brute_force_on_edge_case_rows(documents, rows):
    actual_df = judge_quality(documents).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "row"
    )
    assert_same_rows(
        actual_df, [(r[0], *brute_force.quality_counts(r[1]), "clash") for r in rows]
    )


def test_quality_counts_match_reference_sql_on_sample_data(spark, sample_dir):
    statement = files("shelfscout.llm").joinpath("sql/quality_counts.sql").read_text()
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(statement).fetchall()
    quality_df = queries.compression_quality(spark, sample_dir)
    assert_same_rows(
        quality_df.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected
    )


def test_compression_bands_accept_documents_labelled_good(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    good_labels_df = spark.read.parquet(f"{data_dir}/labels.parquet").filter(
        "quality = 1"
    )
    quality_df = queries.compression_quality(spark, data_dir).join(
        good_labels_df, "doc_id"
    )
    assert {row.kept for row in quality_df.filter("NOT base_failed").collect()} == {
        True
    }


@pytest.fixture(scope="module")
def labelled(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    return read_corpus_table(spark, data_dir, "documents").join(labels_df, "doc_id")


def rejection_rates(quality_df):
    """Return the compression-band rejection rate per label, among documents passing the base rule."""
    by_label = quality_df.filter("NOT base_failed").groupBy("quality")
    return dict(by_label.agg(F.avg((~F.col("kept")).cast("int"))).collect())


def test_query_and_pipeline_stage_reject_symbol_spam_and_lists(
    spark, data_root, labelled
):
    data_dir = str(data_root / "sf0.1")
    quality_df = queries.compression_quality(spark, data_dir)
    rates = rejection_rates(quality_df.join(labelled, "doc_id"))
    assert rates[0] > 0.6 and rates[1] < 0.002
    accepted_ids = {row.doc_id for row in quality_df.filter("kept").collect()}
    assert not accepted_ids & {1805, 2021, 4314, 8260}
    documents = read_corpus_table(spark, data_dir, "documents")
    filtered_df = corpus_pipeline.quality_rules(spark, documents, data_dir)
    assert {
        row.doc_id for row in filtered_df.select("doc_id").collect()
    } == accepted_ids


def test_fitted_lower_bounds_generalize_to_held_out_documents(labelled):
    rules = quality.fit_rules(labelled, labelled.filter("doc_id % 2 = 0"))
    rates = rejection_rates(judge_quality(labelled.filter("doc_id % 2 = 1"), rules))
    assert rates[0] > 0.6 and rates[1] < 0.002
    assert (
        quality.fit_rules(labelled.repartition(3), labelled.filter("doc_id % 2 = 0"))
        == rules
    )


def test_fit_rules_uses_every_clean_document(spark):
    # Synthetic data: 21,000 lists of numbers, one of which is much shorter than the rest.
    ids_df = spark.range(21_000).selectExpr("id AS doc_id", "1 AS quality")
    short_doc_id = ids_df.orderBy(F.xxhash64("doc_id").desc()).first().doc_id
    positions_expr = (
        f"sequence(1, if(doc_id = {short_doc_id}, 25, 50 + int(doc_id % 40)))"
    )
    text_expr = f"array_join(transform({positions_expr}, n -> left(md5(doc_id || '-' || n), 8)), ' ')"
    documents = ids_df.withColumn("text", F.expr(text_expr))
    permissive_rules = QualityRules(bands=(CompressionBand(0, 0.0, 1.0),))
    rules = quality.fit_rules(documents, documents, permissive_rules)
    assert 200 < min(band.from_bytes for band in rules.bands if band.lowest > 0) < 230
    with settings(spark, {tuning.BROADCAST_BYTES.key: -1}):
        assert quality.fit_rules(documents, documents, permissive_rules) == rules


def test_accepts_clean_documents_much_longer_than_training_data(spark, labelled):
    # Build long synthetic documents by concatenating all clean texts in each language.
    lines_by_language = {}
    for row in labelled.filter("quality = 1").orderBy("doc_id").collect():
        lines_by_language.setdefault(row.lang, {}).update(
            dict.fromkeys(row.text.splitlines())
        )
    sizes = (30_000, 100_000, 500_000, 4_000_000)
    texts = [
        ("\n".join(lines)[:size],)
        for lines in lines_by_language.values()
        for size in sizes
    ]
    rules = quality.fit_rules(labelled, labelled)
    quality_df = judge_quality(spark.createDataFrame(texts, "text string"), rules)
    assert [row.reason for row in quality_df.select("reason").collect()] == [
        None
    ] * len(texts)


def test_fit_rules_keeps_defaults_with_too_few_clean_documents(labelled, caplog):
    assert quality.fit_rules(labelled, labelled.filter("doc_id < 40")) == QualityRules()
    assert "too few" in caplog.text


def test_each_rule_reports_its_rejection_reason(spark):
    # These helpers generate synthetic low-quality text.
    def make_random_base64(num_lines):
        return base64.encodebytes(random.Random(1).randbytes(57 * num_lines)).decode()

    def make_repetitive_text(num_items):
        return " ".join(
            f"loading-item-number {number} of-the-list" for number in range(num_items)
        )

    expected = {
        generate_text(40, 1): None,
        generate_text(9000, 2): None,
        None: "too_short",
        generate_text(19, 3): "too_short",
        " ".join([generate_text(30, 4)] * 2): "repeated_words",
        make_repetitive_text(300): "repetitive",
        make_random_base64(200): "incompressible",
        f"{generate_text(2000, 5)} {make_repetitive_text(250)}": "repetitive_chunks",
        f"{generate_text(2000, 5)} {make_random_base64(120)}": "incompressible_chunks",
    }
    quality_df = judge_quality(
        spark.createDataFrame([(text,) for text in expected], "text string")
    )
    assert_same_rows(
        quality_df.select("text", "reason", "kept"),
        [(text, reason, reason is None) for text, reason in expected.items()],
    )


def test_compression_thresholds_depend_on_document_length(spark):
    rules = QualityRules(
        bands=(CompressionBand(0, 0.0, 1.0), CompressionBand(600, 0.0, 0.1))
    )
    texts = [
        (generate_text(200, 1).encode("ascii", "replace")[:size].decode(),)
        for size in (599, 600)
    ]
    quality_df = judge_quality(spark.createDataFrame(texts, "text string"), rules)
    assert [row.reason for row in quality_df.collect()] == [None, "incompressible"]


def test_filter_by_quality_evaluates_udf_once_without_shuffle(documents, no_documents):
    filtered_df = filter_by_quality(documents)
    assert filtered_df.columns == documents.columns
    assert filtered_df.count() == judge_quality(documents).filter("kept").count() > 0
    assert get_physical_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)
    assert filter_by_quality(no_documents).collect() == []
