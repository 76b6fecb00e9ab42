"""Session settings that control execution plan selection. None of them affects exact results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Setting:
    """An integer setting read from the Spark configuration."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the DataFrame's session, or the default."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# Broadcast threshold, compared with a table's measured, uncompressed size. Larger tables are
# shuffled, except that a larger batch of searches is processed in chunks of this size.
BROADCAST_BYTES = Setting("spark.shelfscout.broadcastBytes", 64 << 20)
# A many-to-many shuffle join salts any key that would produce more pairs than this in one task.
PAIRS_PER_TASK = Setting("spark.shelfscout.pairsPerTask", 2_000_000)
# A top-k search with more candidate pairs than this processes the catalogue in slices.
MAX_UNSLICED_PAIRS = Setting("spark.shelfscout.unslicedPairs", 5_000_000)
