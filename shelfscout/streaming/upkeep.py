"""Incrementally update stored tables from streams of product changes and raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfscout.operators.records import validate_records, get_latest_by_sku
from shelfscout.parallel import run_in_parallel
from shelfscout.plans.loading import REJECTED_RECORDS
from shelfscout.plans.maintenance import add_increment, compact_if_needed
from shelfscout.sources.scratch import materialize
from shelfscout.sources.store import Draft, Snapshot, Store
from shelfscout.streaming.runner import publish_batches

# Increments are merged on read, so compact them after this many micro-batches.
COMPACT_EVERY = 24
# Also compact increments into the base tables once they reach this fraction of the base size.
COMPACTION_RATIO = 0.2
PRODUCTS_BY_SKU = "products_by_sku"


def maintain_catalog(
    changes: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
    compact_every: int = COMPACT_EVERY,
    keep_versions: int | None = None,
) -> StreamingQuery:
    """Apply a change stream to the products table and any indexes in the store.

    Set ``keep_versions`` to delete superseded files. This is safe only if no reader lags by that
    many versions.
    """

    def maybe_compact() -> None:
        compact_if_needed(store, compact_every, COMPACTION_RATIO, keep_versions)

    return publish_batches(
        changes, store, "changes", add_increment, trigger_interval, maybe_compact
    )


def ingest_records(
    records: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Upsert a stream of raw records into a table keyed by SKU; see :func:`read_products_by_sku`.

    The highest-numbered record for each SKU is kept, regardless of arrival order. Invalid records
    are quarantined.
    """

    def upsert(draft: Draft, valid_df: DataFrame) -> None:
        latest_df = get_latest_by_sku(valid_df.withColumn("versions", F.lit(1)))
        if (
            PRODUCTS_BY_SKU in draft
            and len(draft.folders(PRODUCTS_BY_SKU)) >= compact_every
        ):
            draft.write(
                PRODUCTS_BY_SKU,
                get_latest_by_sku(draft.read(PRODUCTS_BY_SKU).union(latest_df)),
            )
        else:
            draft.append(PRODUCTS_BY_SKU, latest_df)

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        validated_df = materialize(validate_records(batch_df))
        rejected_df = validated_df.filter("reason IS NOT NULL").select(
            "record_no", "sku", "reason", "body"
        )
        run_in_parallel(
            store.spark,
            lambda: upsert(draft, validated_df.filter("reason IS NULL")),
            lambda: draft.append(REJECTED_RECORDS, rejected_df),
        )

    return publish_batches(records, store, "records", process_batch, trigger_interval)


def read_products_by_sku(snapshot: Snapshot) -> DataFrame:
    """Read the latest product per SKU, with its ``record_no`` and count of valid ``versions``."""
    return get_latest_by_sku(snapshot.read(PRODUCTS_BY_SKU))
