import math
from collections import Counter

import pytest

from shelfscout.operators.generator import generate_products
from tests.comparing import assert_rows, records, settings

ARCHETYPE = {
    "units": ["1 l", "2 l"],
    "price_min": 0.29,
    "price_max": 0.32,
    "claims": ["a", "b", "c", "a"],
}
SHELF = {
    "category": "Dairy",
    "brands": ["Plain"],
    "organic_brands": ["Green"],
    "name_prefixes": ["", "", "Organic", "Big"],
    "archetypes": [
        {**ARCHETYPE, "base": "Milk", "tags": ["cold", "cold"]},
        {**ARCHETYPE, "base": "Kefir", "tags": ["organic"]},
    ],
}
COUNT = 20_000


@pytest.fixture
def vocabulary(frame):
    shelves = [
        {**SHELF, "shelf_id": 7 * n, "subcategory": f"Shelf {n}"} for n in range(3)
    ]
    return frame("catalog_vocabulary", shelves)


def extract_claims(product):
    return product["description"].split(". ")[1].split(", ")


def assert_matches_distribution(values, probabilities):
    counts = Counter(values)
    assert counts.keys() == probabilities.keys()
    for value, probability in probabilities.items():
        expected = counts.total() * probability
        assert abs(counts[value] - expected) <= 4 * math.sqrt(
            expected * (1 - probability)
        ), value


def test_generated_products_match_archetypes(vocabulary):
    products = records(generate_products(vocabulary))
    assert sorted(p["sku"] for p in products) == [
        f"KN-{n:07d}" for n in range(1, COUNT + 1)
    ]
    for p in products:
        is_organic = p["name"].startswith("Organic") or p["name"].endswith("Kefir")
        assert p["description"].startswith(
            f"{p['name']} by {p['brand']}, {p['unit']}. "
        )
        assert (
            ("Certified organic. " in p["description"])
            == ("organic" in p["tags"])
            == is_organic
        )
        assert is_organic or p["brand"] == "Plain"
        assert all(
            len(set(values)) == len(values) for values in (p["tags"], extract_claims(p))
        )


def test_generated_values_match_expected_distributions(vocabulary):
    products = records(generate_products(vocabulary))
    name_weights = {
        "Milk": 2,
        "Kefir": 2,
        "Big Milk": 1,
        "Big Kefir": 1,
        "Organic Milk": 1,
        "Organic Kefir": 1,
    }
    shelf_name_probs = {
        (f"Shelf {n}", name): weight / 24
        for n in range(3)
        for name, weight in name_weights.items()
    }
    assert_matches_distribution(
        ((p["subcategory"], p["name"]) for p in products), shelf_name_probs
    )
    assert_matches_distribution(
        (p["price_cents"] for p in products), dict.fromkeys(range(29, 33), 1 / 4)
    )
    assert_matches_distribution(
        (p["in_stock"] for p in products), {True: 0.92, False: 0.08}
    )
    assert_matches_distribution(
        (p["brand"] for p in products if "organic" in p["tags"]),
        {"Green": 0.4, "Plain": 0.6},
    )
    claim_probs = {
        (count, first_claim): 1 / 9 for count in (1, 2, 3) for first_claim in "abc"
    }
    assert_matches_distribution(
        ((len(extract_claims(p)), extract_claims(p)[0]) for p in products), claim_probs
    )


def test_output_depends_on_seed_but_not_partitioning(spark, vocabulary):
    expected = records(generate_products(vocabulary, 500))
    with settings(spark, {"spark.sql.leafNodeDefaultParallelism": 13}):
        assert_rows(generate_products(vocabulary.repartition(2), 500), expected)
    assert records(generate_products(vocabulary, 500, seed=1)) != expected
