"""Parse raw catalogue records, validate product constraints and convert the records to products."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.operators.ordering import with_row_number
from shelfscout.sources.schemas import PRODUCT_RECORD_SCHEMA, PRODUCT_VALUE_COLUMNS
from shelfscout.sources.scratch import materialize, write_scratch

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each row's JSON ``body`` into product value columns and add a ``malformed`` flag.

    A body is malformed unless it is exactly one object whose fields match the schema types.
    Malformed records have null in every value column.
    """
    # Spark ignores trailing content after a JSON value. To detect it, wrap the body in an array
    # whose second and last element must be a sentinel the body cannot contain: its own hash.
    sentinel = F.md5("body")
    wrapped_json = F.concat(
        F.lit('{"pair":['), "body", F.lit(',{"sku":"'), sentinel, F.lit('"}]}')
    )
    schema = f"pair array<struct<{PRODUCT_RECORD_SCHEMA}>>, unreadable string"
    is_well_formed = """
        _read.unreadable IS NULL AND size(_read.pair) = 2
        AND get(_read.pair, 0) IS NOT NULL AND get(_read.pair, 1).sku = md5(body)
    """
    return (
        records.withColumn("_read", F.from_json(wrapped_json, schema, _STRICT_JSON))
        .selectExpr("*", f"({is_well_formed}) IS NOT TRUE AS malformed")
        .selectExpr("*", "if(malformed, NULL, _read.pair[0]) AS _values")
        .select(*records.columns, "malformed", "_values.*")
    )


def constraint_violation() -> Column:
    """Return the first product constraint the row violates, or null if there is none."""
    return F.expr("""
        CASE WHEN sku IS NULL THEN 'missing_sku'
             WHEN name IS NULL THEN 'missing_name'
             WHEN category IS NULL THEN 'missing_category'
             WHEN price_cents IS NULL THEN 'missing_price'
             WHEN price_cents < 0 THEN 'negative_price' END
    """)


def with_product_defaults(rows: DataFrame) -> DataFrame:
    """Default null ``in_stock`` to true and null ``tags`` to an empty array."""
    return rows.withColumns(
        {
            "in_stock": F.expr("nvl(in_stock, true)"),
            "tags": F.expr("nvl(tags, array())"),
        }
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Parse records, apply defaults and report any row-level validation error in ``reason``."""
    reason = F.when(F.col("malformed"), "malformed").otherwise(constraint_violation())
    return with_product_defaults(parse_records(records).withColumn("reason", reason))


@dataclass(frozen=True)
class ValidatedBatch:
    """An input batch split into accepted and rejected records."""

    accepted: DataFrame
    """Accepted records: ``record_no`` and the product value columns, with defaults applied."""
    rejected: DataFrame
    """Rejected records: (record_no, sku, reason, body)."""


def validate_batch(records: DataFrame) -> ValidatedBatch:
    """Accept the first valid record per SKU and reject all others, each with a reason."""
    validated = write_scratch(validate_records(records))
    # Join back on record number rather than SKU so heavily duplicated SKUs don't skew the join.
    keys = (
        validated.filter("reason IS NULL")
        .groupBy("sku")
        .agg(F.min("record_no").alias("first"))
    )
    keys = materialize(keys.selectExpr("first AS record_no"))
    return ValidatedBatch(
        validated.join(keys, "record_no", "left_semi").select(
            "record_no", *PRODUCT_VALUE_COLUMNS
        ),
        validated.join(keys, "record_no", "left_anti").selectExpr(
            "record_no", "sku", "nvl(reason, 'duplicate_sku') AS reason", "body"
        ),
    )


def assign_product_ids(accepted: DataFrame, id_offset: int = 0) -> DataFrame:
    """Assign sequential product IDs to accepted records in input order, from ``id_offset + 1``."""
    numbered = with_row_number(accepted, ["record_no"], "id", write_scratch)
    return numbered.select(
        (F.col("id") + id_offset).alias("id"), *PRODUCT_VALUE_COLUMNS
    )


def upsert_by_sku(products: DataFrame, accepted: DataFrame) -> DataFrame:
    """Upsert accepted records into products, preserving the IDs of existing SKUs.

    The added ``action`` column is 'inserted', 'updated', 'unchanged' or 'kept' (no source record).
    """
    values = F.struct(*PRODUCT_VALUE_COLUMNS)
    incoming = accepted.select("sku", values.alias("new"))
    action = "CASE WHEN new IS NULL THEN 'kept' WHEN new = old THEN 'unchanged' ELSE 'updated' END"
    existing = (
        products.select("id", "sku", values.alias("old"))
        .join(incoming, "sku", "left")
        .selectExpr("id", "nvl(new, old) AS current", f"{action} AS action")
        .select("id", "current.*", "action")
    )
    max_id = products.agg(F.max("id")).first()[0]
    inserted = assign_product_ids(
        accepted.join(products, "sku", "left_anti"), max_id or 0
    )
    return existing.unionByName(inserted.withColumn("action", F.lit("inserted")))


def get_latest_by_sku(records: DataFrame) -> DataFrame:
    """Return the latest record per SKU by ``record_no``, with ``versions`` summed per SKU."""
    latest = F.max_by(F.struct(*PRODUCT_VALUE_COLUMNS, "record_no"), "record_no").alias(
        "latest"
    )
    merged = records.groupBy("sku").agg(latest, F.sum("versions").alias("versions"))
    return merged.select("latest.*", "versions")
