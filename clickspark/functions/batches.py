"""Reproducible shuffling of training rows into batches.

A row's batch in an epoch is a hash of (seed, epoch, row id) modulo the number
of batches, so it depends on nothing but those three values: not on row order,
partitioning or which executor computes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickspark.spec import BATCH_SIZE


def batch_id(row_id: Column | str, epoch: Column | int, seed: int, n_batches: int) -> Column:
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    ep = F.lit(epoch) if isinstance(epoch, int) else epoch
    return F.pmod(F.xxhash64(F.lit(seed), ep, rid), F.lit(n_batches)).cast("bigint")


def batch_count(rows: int, batch_size: int = BATCH_SIZE) -> int:
    return max(1, -(-rows // batch_size))


def batch_assignment(df: DataFrame, row_id: str, epochs: int, seed: int,
                     batch_size: int = BATCH_SIZE) -> DataFrame:
    """``row_id, epoch, batch_id`` for epochs 1..``epochs``, batches of about ``batch_size``."""
    n_batches = batch_count(df.count(), batch_size)
    per_epoch = df.select(row_id, F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"))
    return per_epoch.select(row_id, F.col("epoch").cast("int"),
                            batch_id(row_id, F.col("epoch"), seed, n_batches).alias("batch_id"))
