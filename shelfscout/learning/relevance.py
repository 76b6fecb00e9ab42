"""Train query-product relevance models on human relevance grades."""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.config import TextConfig
from shelfscout.functions.analysis import analyze, product_fields
from shelfscout.functions.query import count_matching_lexemes
from shelfscout.functions.trigrams import padded_words, word_similarity
from shelfscout.learning.categories import HOLDOUT_MODULUS, MODEL
from shelfscout.operators.evaluation import with_document, with_match_and_rank
from shelfscout.sources.scratch import measure
from shelfscout.sources.store import Store, publish_table

LOG = logging.getLogger(__name__)

INTERCEPT = "intercept"
FIELD_WEIGHTS = "field_weights"
RIDGE_PENALTY = 1.0
LOGISTIC_PENALTY = 0.001
# Floating-point sums vary slightly between runs. Stored coefficients are rounded to this many
# decimal places so that scores are reproducible.
COEFFICIENT_DECIMALS = 6
AUC_BINS = 10_000


def learn_field_weights(
    pairs: DataFrame, config: TextConfig, store: Store
) -> DataFrame:
    """Fit a ridge regression of gain on field match ratios; publish (feature, coefficient, pairs).

    A single aggregation builds the normal equations, which have five unknowns regardless of the
    number of pairs.
    """
    features = [INTERCEPT, *product_fields()]
    ratios = _with_field_match_ratios(with_document(pairs, config), config)
    ratios = ratios.withColumn(INTERCEPT, F.when(F.size("asked") > 0, 1.0))
    sum_exprs = [
        f"nvl(sum({a} * {b}), 0)" for a in features for b in (*features, "gain")
    ]
    count, *moments = ratios.selectExpr(f"count({INTERCEPT})", *sum_exprs).first()
    moments = np.array(moments, float).reshape(len(features), -1)
    weights = np.linalg.solve(
        moments[:, :-1] + RIDGE_PENALTY * np.eye(len(features)), moments[:, -1]
    )
    table = _coefficient_table(store, dict(zip(features, weights.tolist())))
    return publish_table(
        table.selectExpr("*", f"{count}L AS pairs"), store.root, FIELD_WEIGHTS
    )


def score_held_out_pairs(
    pairs: DataFrame, config: TextConfig, store: Store
) -> DataFrame:
    """Fit a logistic regression and return (q, product_id, relevant, score) for held-out pairs.

    The model is published to the store with its held-out ROC AUC.
    """
    features = _relevance_features()
    featurized = measure(
        _with_field_match_ratios(with_match_and_rank(pairs, config), config).select(
            "q",
            F.col("id").alias("product_id"),
            "relevant",
            (F.col("id") % HOLDOUT_MODULUS != 0).alias("trains"),
            *(value.cast("double").alias(name) for name, value in features.items()),
        ),
        positives=F.expr("count_if(trains AND relevant)"),
        negatives=F.expr("count_if(trains AND NOT relevant)"),
    )
    positives = featurized.totals["positives"]
    negatives = featurized.totals["negatives"]
    if positives and negatives:
        coefficients = _fit_logistic(featurized.frame.filter("trains"), list(features))
    else:
        coefficients = {INTERCEPT: float(np.log((positives + 1) / (negatives + 1)))}
    model = publish_table(_coefficient_table(store, coefficients), store.root, MODEL)
    scored = featurized.frame.filter("NOT trains").select(
        "q", "product_id", "relevant", relevance_score(model).alias("score")
    )
    auc = area_under_curve(scored)
    LOG.info("Held-out area under the ROC curve: %s", auc)
    store.annotate(held_out_auc=auc)
    return scored


def relevance_score(model: DataFrame) -> Column:
    """Compute the probability of relevance from a stored model with one row per feature."""
    logit = sum(
        coefficient * (F.lit(1.0) if feature == INTERCEPT else F.col(feature))
        for feature, coefficient in sorted(model.collect())
    )
    return 1 / (1 + F.exp(-logit))


def area_under_curve(scored: DataFrame) -> float | None:
    """Estimate ROC AUC from a histogram of the scores, or return None if either class is empty."""
    bins = scored.groupBy(F.floor(F.col("score") * AUC_BINS)).agg(
        F.count_if("relevant"), F.count_if(~F.col("relevant"))
    )
    _, positives, negatives = np.array(sorted(bins.collect()), float).reshape(-1, 3).T
    num_pairs = positives.sum() * negatives.sum()
    return (
        float(positives @ (np.cumsum(negatives) - negatives / 2) / num_pairs)
        if num_pairs
        else None
    )


def _with_field_match_ratios(pairs: DataFrame, config: TextConfig) -> DataFrame:
    """Add a column per weight label with the fraction of query lexemes found in that field.

    The ratios are null for a query without lexemes.
    """
    ratios = {
        w: F.try_divide(count_matching_lexemes("asked", w), F.size("asked"))
        for w in product_fields()
    }
    query_lexemes = F.array_distinct(analyze(F.col("q"), config)["lexeme"])
    return pairs.withColumn("asked", query_lexemes).withColumns(ratios)


def _relevance_features() -> dict[str, Column]:
    """Build exact lexeme match features and typo-tolerant trigram similarity features."""
    padded_query = padded_words(F.col("q"))
    fields = product_fields()
    return {
        "matched": F.col("matched"),
        "log_rank": F.log1p("rank"),
        **{f"share_{weight}": F.coalesce(weight, F.lit(0)) for weight in fields},
        **{
            f"likeness_{w}": word_similarity(padded_query, padded_words(fields[w]))
            for w in "ABC"
        },
        "name_covered": word_similarity(padded_words(fields["A"]), padded_query),
    }


def _fit_logistic(examples: DataFrame, features: list[str]) -> dict[str, float]:
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(
        examples
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=LOGISTIC_PENALTY
    )
    model = estimator.fit(vectors.selectExpr("features", "double(relevant) AS label"))
    values = [model.intercept, *model.coefficients]
    return {
        n: round(float(v), COEFFICIENT_DECIMALS)
        for n, v in zip([INTERCEPT, *features], values)
    }


def _coefficient_table(store: Store, coefficients: dict[str, float]) -> DataFrame:
    table = pa.table(
        {"feature": list(coefficients), "coefficient": list(coefficients.values())}
    )
    return store.spark.createDataFrame(table).coalesce(1)
