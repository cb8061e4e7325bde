"""Join helpers that keep broadcast sides within a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables (aliases, registries, dictionaries) at or below this many rows
# are broadcast; larger ones are joined by a shuffle.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows, else ``df`` unchanged.

    The size is measured with a bounded count (``limit(max_rows + 1)``), so a
    large table stops the count early and is left to a shuffle join instead of
    being copied to every executor.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
