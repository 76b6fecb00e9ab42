import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfscout.learning import categories, relevance
from shelfscout.queries import models
from shelfscout.queries.inputs import ShopDataset
from tests.comparing import assert_rows, records
from tests.odd_shop import START, make_product, write_tables


@pytest.fixture
def sample(spark, sample_shop):
    return ShopDataset(spark, sample_shop.folder)


def accuracy(rows):
    return np.mean(
        [row["actual"] == row["predicted"] for row in rows if row["actual"] is not None]
    )


def test_field_weights_match_ridge_regression_solution(run, shop):
    features, gains = [], []
    for (q, id_), gain in shop.gains.items():
        lexeme_weights = [
            shop.catalog.documents[id_].weights(lexeme)
            for lexeme in shop.plain.lexemes(q)
        ]
        if lexeme_weights:
            features.append(
                [
                    1,
                    *(
                        np.mean([label in weights for weights in lexeme_weights])
                        for label in "ABCD"
                    ),
                ]
            )
            gains.append(gain)
    coefficients, *_ = np.linalg.lstsq(
        np.vstack([features, np.eye(5)]), [*gains, 0, 0, 0, 0, 0]
    )
    actual = run(models.learn_field_weights).collect()
    expected = dict(zip(["intercept", *"ABCD"], coefficients))
    assert {row.feature: row.coefficient for row in actual} == pytest.approx(expected)
    assert {row.pairs for row in actual} == {len(features)}


def test_relevance_model_ranks_held_out_pairs_without_label_leakage(
    sample, sample_shop
):
    predictions = records(
        relevance.score_held_out_pairs(sample.graded_pairs, sample.config, sample.store)
    )
    expected = {
        pair: gain >= 2 for pair, gain in sample_shop.gains.items() if pair[1] % 5 == 0
    }
    assert {
        (row["q"], row["product_id"]): row["relevant"] for row in predictions
    } == expected
    pos_scores, neg_scores = (
        [r["score"] for r in predictions if r["relevant"] is label]
        for label in (True, False)
    )
    auc = np.mean(np.sign(np.subtract.outer(pos_scores, neg_scores)) + 1) / 2
    assert auc >= 0.85
    assert sample.store.snapshot().properties["held_out_auc"] == pytest.approx(
        auc, abs=0.005
    )

    flipped_labels_df = sample.graded_pairs.withColumn(
        "relevant", F.expr("relevant != (id % 5 = 0)")
    )
    rerun_df = relevance.score_held_out_pairs(
        flipped_labels_df, sample.config, sample.store
    )
    assert_rows(rerun_df.drop("relevant"), predictions)


def test_subcategories_are_predicted_without_label_leakage(sample, sample_shop):
    predictions = records(
        categories.predict_subcategories(sample.products, sample.store)
    )
    expected_ids = [
        p["id"]
        for p in sample_shop.products
        if p["subcategory"] is None or p["id"] % 5 == 0
    ]
    assert sorted(row["id"] for row in predictions) == sorted(expected_ids)
    assert accuracy(predictions) >= 0.9
    assert sample.store.snapshot().properties["held_out_accuracy"] == pytest.approx(
        accuracy(predictions)
    )

    masked_labels_df = sample.products.withColumn(
        "subcategory", F.expr("if(id % 5 = 0, '?', subcategory)")
    )
    rerun_df = categories.predict_subcategories(
        masked_labels_df.repartition(3), sample.store
    )
    assert_rows(rerun_df.drop("actual"), predictions)


def test_request_categories_are_predicted_from_query_text_only(spark, data_root):
    shop = ShopDataset(spark, data_root / "sf0.1")
    predictions_df = categories.predict_request_categories(
        shop.requests, shop.products, shop.store
    )
    assert accuracy(records(predictions_df)) >= 0.7
    grouped_by_query = predictions_df.join(shop.requests, "request_id").groupBy(
        F.lower("q")
    )
    assert (
        grouped_by_query.agg(F.count_distinct("predicted").alias("n"))
        .filter("n != 1")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "query", [models.predict_subcategory, models.predict_request_category]
)
def test_edge_case_rows_get_non_null_predictions(run, query):
    predictions = records(run(query))
    assert predictions
    assert all(row["predicted"] is not None for row in predictions)


def test_edge_case_pairs_get_valid_scores(run):
    assert all(
        0 <= row["score"] <= 1 for row in records(run(models.learn_relevance_model))
    )


@pytest.fixture
def shop_with_planted_synonyms(tmp_path):
    """Write a synthetic dataset in which each failed query is reformulated in three sessions."""
    reformulations = {
        "pickles": "gherkins",
        "fresh zucchini": "fresh courgettes",
        "bub": "bubble bath",
        "butt": "butter",
        "buttre": "butter",
    }
    sessions = enumerate([*reformulations.items()] * 3)
    requests = [
        (2 * n + i, n, START, q, None, None)
        for n, pair in sessions
        for i, q in enumerate(pair)
    ]
    requests += [
        (100 + n, None, START, q, None, None)
        for n, q in enumerate(["cuppa", "detergent"] * 2)
    ]
    tags = {"Green Tea": "cuppa", "Tea Bags": "cuppa", "Washing-Up Liquid": "detergent"}
    tags |= {"Laundry Liquid": "detergent", "Wool Liquid": "detergent"}
    names = [
        *tags,
        "Gherkins",
        "Fresh Courgettes",
        "Bubble Bath",
        "Butter",
        *["Liquid Honey"] * 5,
    ]
    products = [
        make_product(n, name, tags=[tags.get(name)]) for n, name in enumerate(names)
    ]
    tables = {
        "products": products,
        "search_requests": requests,
        "synonym_lines": [],
        "stop_words": [],
    }
    write_tables(tmp_path, tables)
    return str(tmp_path)
