"""Apply inserts, updates and deletes to the product table, and compute the resulting index delta."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.operators.ordering import first_per_group
from shelfscout.operators.records import constraint_violation, with_product_defaults
from shelfscout.sources.schemas import PRODUCT_VALUE_COLUMNS
from shelfscout.sources.scratch import materialize


def invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct changes that fail validation, with their ``reason``."""
    return (
        changes.withColumn("reason", _validation_error())
        .filter("reason IS NOT NULL")
        .distinct()
    )


def valid_edits(changes: DataFrame) -> DataFrame:
    """Convert valid changes to edits: ``id``, the new values, ``deleted`` and the change version."""
    return with_product_defaults(
        changes.filter(_validation_error().isNull())
    ).selectExpr(
        "product_id AS id",
        *PRODUCT_VALUE_COLUMNS,
        "op = 'delete' AS deleted",
        "changed_at",
        "change_id",
    )


def get_latest_edits(edits: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest edit per product and ``extra_keys``, breaking ties by highest ``change_id``."""
    return first_per_group(
        edits, ["id", *extra_keys], [F.desc("changed_at"), F.desc("change_id")]
    )


def apply_edits(products: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply upserts and deletes to the product table. Edits may be unordered or duplicated."""
    edits = materialize(get_latest_edits(edits))
    upserts = edits.filter("NOT deleted").select(*products.columns)
    return products.join(edits, "id", "left_anti").unionByName(upserts)


def postings_delta(old_postings: DataFrame, new_postings: DataFrame) -> DataFrame:
    """Return the diff of two inverted indexes as (lexeme, id, action, positions, weights).

    The action is 'added', 'removed' or 'altered'. Positions and weights come from the new index.
    """
    before = old_postings.selectExpr(
        "lexeme", "id", "struct(positions, weights) AS old"
    )
    after = new_postings.selectExpr("lexeme", "id", "struct(positions, weights) AS new")
    action = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'altered' END"
    return (
        before.join(after, ["lexeme", "id"], "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            "lexeme", "id", f"{action} AS action", "new.positions", "new.weights"
        )
    )


def apply_delta(postings: DataFrame, delta: DataFrame) -> DataFrame:
    """Apply a :func:`postings_delta` to a copy of the old index."""
    upserts = delta.filter("action != 'removed'").drop("action")
    return postings.join(delta, ["lexeme", "id"], "left_anti").unionByName(upserts)


def _validation_error() -> Column:
    op = F.col("op")
    is_upsert = op.isin("insert", "update")
    return F.when(is_upsert, constraint_violation()).when(
        ~op.eqNullSafe("delete"), "unknown_op"
    )
