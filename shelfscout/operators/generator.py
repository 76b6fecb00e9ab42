"""Generate a synthetic catalogue of any size from a vocabulary of shelves.

Each random value is a hash of the seed, the product number and a label for the sampled attribute.
The output is therefore deterministic regardless of partitioning or task retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.operators.joins import fan_out_join
from shelfscout.operators.ordering import with_row_number
from shelfscout.sources.schemas import PRODUCT_VALUE_COLUMNS
from shelfscout.sources.scratch import measure

DEFAULT_COUNT = 20_000
DEFAULT_SEED = 42

# Format strings and probabilities for generated products.
SKU_FORMAT = "KN-%07d"
DESCRIPTION_FORMAT = "%s by %s, %s. %s. %sBrought to your door the same day."
ORGANIC_NOTE = "Certified organic. "
ORGANIC_BRAND_PROBABILITY = 0.4
IN_STOCK_PROBABILITY = 0.92


def generate_products(
    vocabulary: DataFrame, count: int = DEFAULT_COUNT, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``count`` products without ids by sampling the vocabulary's shelves and archetypes."""
    shelves = measure(with_row_number(vocabulary, ["shelf_id"], "shelf"))
    if count and not shelves.rows:
        raise ValueError("Cannot generate products from an empty vocabulary")
    sampler = _UniformSampler(seed)
    is_organic = F.col("organic")
    use_organic_brand = is_organic & sampler.chance(
        "organic brand", ORGANIC_BRAND_PROBABILITY
    )
    brands = F.when(use_organic_brand, F.col("organic_brands")).otherwise(
        F.col("brands")
    )
    min_cents, max_cents = (
        F.expr(f"bigint(round(kind.price_{bound} * 100))") for bound in ("min", "max")
    )
    claims = F.array_join(
        sampler.some_of("claims", F.array_distinct("kind.claims")), ", "
    )
    organic_note = F.when(is_organic, ORGANIC_NOTE).otherwise("")
    row_ids = vocabulary.sparkSession.range(1, count + 1)
    shelf_assignments = row_ids.withColumn(
        "shelf", sampler.below("shelf", F.lit(shelves.rows)) + 1
    )
    return (
        fan_out_join(shelf_assignments, shelves, ["shelf"])
        .withColumn("kind", sampler.one_of("archetype", F.col("archetypes")))
        .withColumn("prefix", sampler.one_of("prefix", F.col("name_prefixes")))
        .withColumn(
            "organic",
            F.expr("prefix = 'Organic' OR array_contains(kind.tags, 'organic')"),
        )
        .withColumns(
            {
                "sku": F.format_string(SKU_FORMAT, "id"),
                "name": F.expr("trim(prefix || ' ' || kind.base)"),
                "brand": sampler.one_of("brand", brands),
                "unit": sampler.one_of("unit", F.col("kind.units")),
                "price_cents": (
                    min_cents + sampler.below("price", max_cents - min_cents + 1)
                ).cast("int"),
                "in_stock": sampler.chance("in stock", IN_STOCK_PROBABILITY),
                "tags": F.expr(
                    "array_union(kind.tags, if(organic, array('organic'), array()))"
                ),
            }
        )
        .withColumn(
            "description",
            F.format_string(
                DESCRIPTION_FORMAT, "name", "brand", "unit", claims, organic_note
            ),
        )
        .select(*PRODUCT_VALUE_COLUMNS)
    )


class _UniformSampler:
    """Hash-based uniform sampler keyed on ``id``. Different labels give independent samples."""

    def __init__(self, seed: int):
        self._seed = F.lit(seed).cast("bigint")

    def below(self, label: str, upper_bound: Column) -> Column:
        return F.pmod(self._hash(label), upper_bound)

    def chance(self, label: str, probability: float) -> Column:
        return self.below(label, F.lit(1 << 32)) < probability * (1 << 32)

    def one_of(self, label: str, choices: Column) -> Column:
        return F.get(choices, self.below(label, F.size(choices)).cast("int"))

    def some_of(self, label: str, choices: Column) -> Column:
        keyed_choices = F.transform(
            choices, lambda c: F.struct(self._hash(label, c), c.alias("choice"))
        )
        sample_size = self.below(label, F.size(choices)).cast("int") + 1
        return F.slice(F.sort_array(keyed_choices)["choice"], 1, sample_size)

    def _hash(self, label: str, *extra_columns: Column) -> Column:
        return F.xxhash64(self._seed, F.lit(label), "id", *extra_columns)
