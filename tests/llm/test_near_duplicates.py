import random
from collections import Counter
from fractions import Fraction

import pytest

from shelfscout.llm import queries, voronoi
from shelfscout.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from shelfscout.llm.staging import workspace
from shelfscout.llm.voronoi import RegionLimits
from tests.llm import brute_force
from tests.llm.conftest import assert_same_rows
from tests.llm.corpus import SCHEMA, as_documents, apply_random_edits, generate_text

SMALL_REGION_LIMITS = RegionLimits(leaf_members=6, pivots=4, strip_members=4)


def test_edge_case_rows_match_brute_force_with_small_regions(documents, rows):
    clusters_df = near_duplicate_classes(documents, limits=SMALL_REGION_LIMITS)
    assert_same_rows(clusters_df, brute_force.cluster_near_duplicates(rows))


def test_jaccard_join_matches_brute_force_on_sample_data(spark, sample_dir, sample):
    expected = list(brute_force.cluster_near_duplicates(sample("documents")))
    assert any(links for *_, links in expected)
    assert_same_rows(queries.jaccard_join(spark, sample_dir), expected)


def test_clusters_ties_chains_and_sets_differing_only_in_unique_words(spark):
    def make_text(*parts):
        return " ".join(f"w{word_id}" for part in parts for word_id in part)

    rng = random.Random(3)
    rows = as_documents(
        [make_text(range(start, start + 9)) for start in range(12)]
        + [
            make_text(range(100, 108)),
            make_text(range(100, 110)),
            make_text(range(100, 113)),
        ]
        + [make_text(range(200, 208), range(n, n + 2)) for n in (300, 310, 320)]
        + [make_text(range(400, 408), range(n, n + 2)) for n in (500, 510)]
        + [make_text(range(400, 408))]
        + [
            make_text(rng.sample(range(600, 612), rng.randint(1, 12)))
            for _ in range(60)
        ]
    )
    clusters_df = near_duplicate_classes(
        spark.createDataFrame(rows, SCHEMA), SimilarityConfig(0.8, 1)
    )
    assert_same_rows(clusters_df, brute_force.cluster_near_duplicates(rows, 80, 1))


def test_recursive_voronoi_partitioning_preserves_all_links(spark, monkeypatch):
    sets = [set(range(start, start + 40)) for start in range(160)]
    members_df = spark.createDataFrame(
        [
            (0, [], point, 40, 1, sorted(shingles))
            for point, shingles in enumerate(sets)
        ],
        "region long, marks array<long>, point long, size long, weight long, core array<long>",
    )
    replica_counts = []
    original_cells = voronoi._cells

    def spy_cells(assigned_df):
        replica_counts.append(
            original_cells(assigned_df).filter("size(marks) > 0").count()
        )
        return original_cells(assigned_df)

    monkeypatch.setattr(voronoi, "_cells", spy_cells)
    link_counts = Counter()
    limits = RegionLimits(leaf_members=45, pivots=4)
    with workspace(spark) as staging:
        for row in voronoi.find_linked_points(
            members_df, Fraction(9, 10), limits, staging
        ).collect():
            link_counts[row.point] += row.links
    assert len([count for count in replica_counts if count]) >= 2
    for point, shingles in enumerate(sets):
        assert (
            link_counts[point]
            == sum(10 * len(shingles & s) >= 9 * len(shingles | s) for s in sets) - 1
        )


@pytest.mark.parametrize(("most_edits", "compares"), [(3, False), (7, True)])
def test_large_cluster_is_compared_pairwise_only_when_members_diverge(
    spark, monkeypatch, most_edits, compares
):
    template = generate_text(400, 1)
    rows = as_documents(
        [
            apply_random_edits(template, seed % most_edits + 1, seed)
            for seed in range(300)
        ]
    )
    pair_counts = []
    original_strip_pairs = voronoi._strip_pairs

    def spy_strip_pairs(members_df):
        pair_counts.append(original_strip_pairs(members_df).count())
        return original_strip_pairs(members_df)

    monkeypatch.setattr(voronoi, "_strip_pairs", spy_strip_pairs)
    documents = spark.createDataFrame(rows, SCHEMA)
    limits = RegionLimits(strip_members=20)
    clusters_df = near_duplicate_classes(documents, limits=limits)
    assert_same_rows(clusters_df, brute_force.cluster_near_duplicates(rows))
    assert [count > 0 for count in pair_counts] == [compares]


def test_drop_near_duplicates_keeps_one_row_per_cluster(documents, rows):
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    cluster_ids = {
        component for _, _, component, _ in brute_force.cluster_near_duplicates(rows)
    }
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in cluster_ids]
    )
