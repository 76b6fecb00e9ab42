"""Display data for the shop's search pages: result cards and the category filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscout.functions.text import null_to_empty
from shelfscout.operators.ordering import with_row_number

# Display strings for result cards.
CURRENCY_SIGN = "€"
OUT_OF_STOCK_NOTE = " · out of stock"
BREADCRUMB_FORMAT = "%s · %s › %s · %s"


def product_cards(products: DataFrame) -> DataFrame:
    """Return (id, price_label, title, breadcrumb) for each product or hit."""
    euros = F.expr("string(CAST(price_cents AS decimal(10, 0)) * 0.01BD)")
    stock_note = F.when(F.col("in_stock"), "").otherwise(OUT_OF_STOCK_NOTE)
    breadcrumb_parts = [
        null_to_empty(name) for name in ("brand", "category", "subcategory", "unit")
    ]
    return products.select(
        "id",
        F.concat(F.lit(CURRENCY_SIGN), euros).alias("price_label"),
        F.concat("name", stock_note).alias("title"),
        F.format_string(BREADCRUMB_FORMAT, *breadcrumb_parts).alias("breadcrumb"),
    )


def categories(products: DataFrame) -> DataFrame:
    """Return the distinct categories, numbered by ``pos`` in code point order."""
    numbered = with_row_number(
        products.select("category").distinct(), ["category"], "pos"
    )
    return numbered.selectExpr("category", "int(pos) AS pos")
