"""Debounce a keystroke stream, generating suggestions only when the shopper pauses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfscout.operators.index import CatalogTables
from shelfscout.operators.search_page import paused_requests, timed
from shelfscout.operators.suggest import with_suggestions
from shelfscout.parallel import run_in_parallel
from shelfscout.sources.scratch import materialize, measure
from shelfscout.sources.store import Draft, Snapshot, Store
from shelfscout.streaming.runner import first_deliveries, publish_batches

KEYSTROKES = "keystrokes"
ANSWERS = "answers"
WITHDRAWN_ANSWERS = "withdrawn_answers"


def suggest_on_pauses(
    keystrokes: DataFrame,
    index: CatalogTables,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Update the answers read by :func:`read_current_answers` from a keystroke stream.

    Each micro-batch is unioned with the stored keystrokes in the same or adjacent time slots.
    A late-arriving keystroke is therefore ordered by event time, and retracts an earlier answer
    if it shows that there was no pause.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        incoming_df = timed(batch_df)
        adjacent_df = _read_adjacent_keystrokes(draft.base, incoming_df)
        paused_df = materialize(paused_requests(incoming_df.unionByName(adjacent_df)))
        withdrawn_df = adjacent_df.select("request_id").join(
            paused_df, "request_id", "left_anti"
        )

        def write_answers() -> None:
            answers_df = with_suggestions(
                index, batch_df.join(paused_df, "request_id", "left_semi")
            )
            draft.append(ANSWERS, answers_df.select("request_id", "prefix", "names"))

        run_in_parallel(
            store.spark,
            write_answers,
            lambda: draft.append(WITHDRAWN_ANSWERS, withdrawn_df),
            lambda: draft.append(KEYSTROKES, incoming_df.sortWithinPartitions("slot")),
        )

    deduplicated_df = first_deliveries(keystrokes, "request_id")
    return publish_batches(
        deduplicated_df, store, KEYSTROKES, process_batch, trigger_interval
    )


def read_current_answers(snapshot: Snapshot) -> DataFrame:
    """Return (request_id, prefix, names) for each processed keystroke followed by a pause."""
    return snapshot.read(ANSWERS).join(
        snapshot.read(WITHDRAWN_ANSWERS), "request_id", "left_anti"
    )


def _read_adjacent_keystrokes(snapshot: Snapshot, incoming_df: DataFrame) -> DataFrame:
    """Read stored keystrokes within one time slot of an incoming one in the same session.

    Files outside the time range are skipped.
    """
    if KEYSTROKES not in snapshot:
        return incoming_df.limit(0)
    adjacent_slots = measure(
        incoming_df.selectExpr(
            "session_id", "explode(sequence(slot - 1, slot + 1)) slot"
        ).distinct(),
        low=F.min("slot"),
        high=F.max("slot"),
    )
    in_slot_range = F.col("slot").between(
        adjacent_slots.totals["low"], adjacent_slots.totals["high"]
    )
    stored_df = snapshot.read(KEYSTROKES).filter(in_slot_range)
    return materialize(
        stored_df.join(adjacent_slots.join_side, ["session_id", "slot"], "left_semi")
    )
