import pytest

from shelfscout import tuning
from shelfscout.llm import decontamination, queries
from shelfscout.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
)
from tests.comparing import settings
from tests.llm import brute_force
from tests.llm.conftest import assert_same_rows, with_conflicting_columns
from tests.llm.corpus import (
    SCHEMA,
    as_documents,
    edge_case_documents,
    apply_random_edits,
    generate_text,
    words,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def make_contaminated_corpus():
    """Build synthetic benchmark items of varied sizes and documents contaminated with them.

    The documents contain full, partial or fragmented copies of the items.
    """
    items = [
        (size, generate_text(size, 900 + size)) for size in (3, 5, 8, 14, 30, 59, 400)
    ]
    texts = [items[0][1].upper().replace("É", "é").replace("Ü", "ü")]
    for size, item in items:
        item_words = item.split()
        prefix = " ".join(item_words[: size // 2 + 2])
        suffix = " ".join(item_words[size // 2 - 2 :])
        texts += [
            f'{generate_text(8000, size)} "{item}", {generate_text(3000, size + 1)}',
            f"{prefix} {generate_text(900, size)} {suffix}",
            f"{generate_text(50, size)} {apply_random_edits(item, 1, size)}",
        ]
    # Threshold boundary cases: these contain eight and seven of the 14-word item's ten shingles.
    texts += [" ".join(words(14, 914)[:count]) for count in (12, 11)]
    rows = [(1000 + i, *row[1:]) for i, row in enumerate(as_documents(texts))]
    edge_case_items = [
        (1, None),
        (2, ""),
        (None, generate_text(70, 2)),
        (4, generate_text(70, 2)),
        (4, generate_text(70, 2)),
    ]
    return rows + rows[5:8] + edge_case_documents(), items + edge_case_items + [
        (6, generate_text(80, 300))
    ]


@pytest.mark.parametrize("large_benchmark", [False, True])
def test_matches_reference_on_injected_items_and_edge_cases(
    spark, monkeypatch, large_benchmark
):
    rows, items = make_contaminated_corpus()
    documents_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    benchmark_df = with_conflicting_columns(
        spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    expected = brute_force.contamination(rows, items)
    assert (8, 10) in {row[2:4] for row in expected}
    if large_benchmark:
        monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", 32)
    with settings(spark, {tuning.BROADCAST_BYTES.key: -1} if large_benchmark else {}):
        assert_same_rows(find_contamination(documents_df, benchmark_df), expected)


def test_matches_reference_on_sample_data(spark, sample_dir, sample):
    expected = brute_force.contamination(sample("documents"), sample("benchmark"))
    assert expected
    assert_same_rows(queries.benchmark_contamination(spark, sample_dir), expected)


def test_empty_benchmark_drops_no_documents(spark, documents, rows):
    clean_df = drop_contaminated(documents, spark.createDataFrame([], BENCHMARK_SCHEMA))
    assert clean_df.columns == documents.columns
    assert clean_df.count() == len(rows)


def test_config_rejects_too_few_hashes_for_threshold():
    assert ContaminationConfig().min_agreements >= 2
    with pytest.raises(ValueError, match="miss too many"):
        ContaminationConfig(threshold=0.3)
