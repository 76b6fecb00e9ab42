"""A naive Bayes text classifier that stores its model as a table.

The vocabulary grows with the catalogue, so the model is never collected to the driver: training is
an aggregation and prediction is a join. Log scores are stored as fixed-point integers (millionths),
so their sums, and therefore the predictions, are independent of row order.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscout.operators.joins import fan_out_join, look_up
from shelfscout.operators.ordering import first_per_group
from shelfscout.sources.scratch import materialize, measure
from shelfscout.sources.store import Store

LOG = logging.getLogger(__name__)

_FIXED_POINT_SCALE = 1_000_000
# Added to every row, so rows with no known features fall back to the most frequent label.
_BIAS_FEATURE = ""


def train(examples: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Train on (features, label, weight) rows and return the model (key, label, prior, evidence).

    Each feature's label distribution is smoothed towards the prior with a pseudocount of
    ``smoothing``. Unseen (feature, label) pairs then contribute no evidence and need no row.
    """
    counts = materialize(
        examples.select(
            F.explode(F.array_append("features", _BIAS_FEATURE)).alias("key"), "*"
        )
        .groupBy("key", "label")
        .agg(F.sum("weight").alias("seen"))
    )
    is_bias = F.col("key") == _BIAS_FEATURE
    label_counts = measure(
        counts.filter(is_bias),
        total=F.sum("seen"),
        commonest=F.expr("min((-seen, label)).label"),
    )
    priors = label_counts.frame.select(
        "label", (F.col("seen") / label_counts.totals["total"]).alias("share")
    )
    evidence = F.when(is_bias, 0).otherwise(
        F.expr(f"log1p(seen / ({smoothing} * share))")
    )
    return (
        look_up(counts, priors, ["label"])
        .filter(~is_bias | (F.col("label") == label_counts.totals["commonest"]))
        .select(
            "key",
            "label",
            (F.log("share") * _FIXED_POINT_SCALE).cast("bigint").alias("prior"),
            (evidence * _FIXED_POINT_SCALE).cast("bigint").alias("evidence"),
        )
    )


def predict(df: DataFrame, id_col: str, model: DataFrame) -> DataFrame:
    """Predict a label from each row's distinct ``features``, breaking ties by smallest label."""
    keys = F.array_append("features", _BIAS_FEATURE)
    measured_model = measure(model)
    scores = (
        fan_out_join(
            df.select(id_col, F.explode_outer(keys).alias("key")),
            measured_model,
            ["key"],
        )
        .groupBy(id_col, "label")
        .agg(F.expr("max(prior) + sum(evidence) AS score"))
    )
    top_labels = first_per_group(scores, [id_col], [F.desc("score"), "label"])
    return top_labels.select(id_col, F.col("label").alias("predicted"))


def report_accuracy(predictions: DataFrame, store: Store) -> DataFrame:
    """Log and store the accuracy on rows with a known ``actual``, and return the predictions."""
    measured = measure(predictions, accuracy=F.expr("avg(int(actual = predicted))"))
    LOG.info("Held-out accuracy: %s", measured.totals["accuracy"])
    store.annotate(held_out_accuracy=measured.totals["accuracy"])
    return measured.frame
