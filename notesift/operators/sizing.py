"""Broadcast only what is proven small.

A lookup side is broadcast when a row count shows it is under a limit;
otherwise the join stays a shuffle join and adaptive execution (with skew-join
splitting) handles it.  Counting a small side is cheap: a dictionary or a
model table is read from its Parquet footer, and derived sides are persisted
before they are counted so the count is not recomputed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 2 million short rows stay well under the default 8 GB broadcast limit
# and the driver memory of a typical cluster.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       persist: bool = False) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    The rows are counted each time, since a table may have grown under the
    same path."""
    if persist:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
    return F.broadcast(df) if df.count() <= max_rows else df
