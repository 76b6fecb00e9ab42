"""Predict subcategories for products and categories for search requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.functions.text import (
    WORD,
    find_all,
    fold_case_and_accents,
    null_to_empty,
    normalize_text,
)
from shelfscout.learning import naive_bayes
from shelfscout.operators.indexing import name_counts
from shelfscout.operators.joins import look_up
from shelfscout.sources.scratch import materialize
from shelfscout.sources.store import Store, publish_table

MODEL = "model"
# Rows whose id is a multiple of this value are held out from training for evaluation.
HOLDOUT_MODULUS = 5
# A shopper-selected filter is a stronger category signal than a matching product name.
CHOSEN_FILTER_WEIGHT = 5
WORD_PREFIX_LENGTH = 4


def predict_subcategories(products: DataFrame, store: Store) -> DataFrame:
    """Return (id, actual, predicted) for held-out products and those without a subcategory.

    The model and its held-out accuracy are published to the store.
    """
    is_train = F.col("subcategory").isNotNull() & (F.col("id") % HOLDOUT_MODULUS != 0)
    featurized = products.withColumn("features", _product_features())
    examples = featurized.filter(is_train).selectExpr(
        "features", "subcategory AS label", "1 AS weight"
    )
    model = publish_table(naive_bayes.train(examples), store.root, MODEL)
    predictions = naive_bayes.predict(featurized.filter(~is_train), "id", model)
    actuals = products.filter(~is_train).selectExpr("id", "subcategory AS actual")
    return naive_bayes.report_accuracy(actuals.join(predictions, "id", "left"), store)


def predict_request_categories(
    requests: DataFrame, products: DataFrame, store: Store
) -> DataFrame:
    """Return (request_id, actual, predicted) for requests that are held out or lack a valid filter.

    The model is trained on shopper-selected filters and the product names in each category. It is
    published to the store with its held-out accuracy.
    """
    names = materialize(name_counts(products))
    valid_categories = names.selectExpr("category", "category AS actual").distinct()
    labelled = materialize(
        look_up(requests, valid_categories, ["category"]).withColumn("q", F.lower("q"))
    )
    is_train = F.col("actual").isNotNull() & (
        F.col("request_id") % HOLDOUT_MODULUS != 0
    )
    examples = (
        labelled.filter(is_train)
        .selectExpr("q", "actual AS label", f"{CHOSEN_FILTER_WEIGHT} AS weight")
        .union(names.select("name", "category", "products"))
        .withColumn("features", _text_features(F.col("q")))
    )
    model = publish_table(naive_bayes.train(examples), store.root, MODEL)
    to_predict = labelled.filter(~is_train)
    queries = (
        to_predict.select("q")
        .distinct()
        .withColumn("features", _text_features(F.col("q")))
    )
    predictions = look_up(to_predict, naive_bayes.predict(queries, "q", model), ["q"])
    return naive_bayes.report_accuracy(
        predictions.select("request_id", "actual", "predicted"), store
    )


def _tokenize(text: Column) -> Column:
    return find_all(fold_case_and_accents(null_to_empty(text)), WORD)


def _text_features(text: Column) -> Column:
    """Extract words, prefixes and suffixes, so misspelled or partial words still match an affix."""

    def word_features(word: Column) -> Column:
        prefix = F.left(word, F.lit(WORD_PREFIX_LENGTH))
        suffix = F.right(word, F.lit(WORD_PREFIX_LENGTH))
        return F.array(word, F.concat(prefix, F.lit("*")), F.concat(F.lit("*"), suffix))

    return F.array_distinct(F.flatten(F.transform(_tokenize(text), word_features)))


def _product_features() -> Column:
    """Build features from the category, alone and crossed with each word of the product name.

    The same word often implies different subcategories in different categories. The feature cross
    disambiguates it and limits join fan-out to a few labels per feature.
    """
    category = F.concat(normalize_text(null_to_empty("category")), F.lit("/"))
    words = F.array_union(_tokenize(F.col("name")), F.array(F.lit("")))
    return F.transform(words, lambda word: F.concat(category, word))
