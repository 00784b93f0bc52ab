"""Lookup joins against fitted or catalog tables.

A lookup side is broadcast only after its row count has been checked against
a bound; above the bound the join stays a shuffle join, where adaptive query
execution splits skewed partitions (a hot category, a busy account).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup table (in rows) that is shipped to every executor.
MAX_BROADCAST_ROWS = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows."""
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def spread_padding(ids: str, row_key: str) -> Column:
    """Join key of a padded id column: padding (0) and NULL take a hash of the row key.

    Without it a shuffle join sends all padding to one task.  The join condition
    must exclude padding, as a hash can equal an id.
    """
    return F.when(F.col(ids) != 0, F.col(ids)).otherwise(F.xxhash64(row_key))
