"""Distributed running totals and dense positions.

A window ``partitionBy(group).orderBy(key)`` sends a whole group to one task,
which fails when a group holds millions of rows (a large vocabulary, all scores
of one model).  Instead we range-partition on ``(group, key)``, compute running
totals inside each partition in Arrow batches, and add per-partition offsets
that come from a small table of partition totals (at most partitions + groups
rows).  The locally numbered rows are checkpointed so that a recomputed
partition can never disagree with the offsets computed from it.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickspark.operators.joins import broadcast_if_small
from clickspark.session import work_dir

_PART = "_part"


def _local_running(keys: list[str], values: list[str]):
    """Per-partition exclusive running sums, carried across Arrow batches."""

    def run(batches):
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        carry_key = None
        carry = None
        for pdf in batches:
            if pdf.empty:
                continue
            vals = pdf[values]
            if keys:
                grouped = vals.groupby([pdf[k] for k in keys], sort=False, dropna=False)
                before = grouped.cumsum() - vals
                key_frame = pdf[keys]
                first_key = tuple(key_frame.iloc[0])
                if carry_key is not None and first_key == carry_key:
                    same = (key_frame == pd.Series(first_key, index=keys)).all(axis=1)
                    before.loc[same] = before.loc[same] + carry
                last_key = tuple(key_frame.iloc[-1])
                last_total = before.iloc[-1] + vals.iloc[-1]
            else:
                before = vals.cumsum() - vals
                if carry is not None:
                    before = before + carry
                last_key = ()
                last_total = before.iloc[-1] + vals.iloc[-1]
            carry_key, carry = last_key, last_total.values
            out = pdf.copy()
            for v in values:
                out[f"{v}__local"] = before[v].values
            out[_PART] = part
            yield out

    return run


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   values: Sequence[str], suffix: str = "_before",
                   num_partitions: int | None = None) -> DataFrame:
    """Add ``<v><suffix>``: the sum of ``v`` over earlier rows of the same group.

    Rows are ordered by ``order`` ascending (NULLs first) within each ``keys``
    group; ``(keys, order)`` must be unique, so aggregate ties first.  Key
    columns must not be NULL.
    """
    keys, order, values = list(keys), list(order), list(values)
    spark = df.sparkSession
    work_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in keys + order])
                .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in keys + order]))
    fields = list(df.schema.fields)
    fields += [T.StructField(f"{v}__local", df.schema[v].dataType, True) for v in values]
    fields.append(T.StructField(_PART, T.IntegerType(), False))
    local = ranged.mapInPandas(_local_running(keys, values), T.StructType(fields)).checkpoint(eager=True)

    totals = local.groupBy(_PART, *keys).agg(*[F.sum(v).alias(v) for v in values])
    earlier = Window.partitionBy(*keys).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PART, *keys, *[
        F.coalesce(F.sum(v).over(earlier), F.lit(0)).cast(df.schema[v].dataType).alias(f"{v}__offset")
        for v in values])
    # A few rows per task; shipping them leaves the numbered rows where they are.
    joined = local.join(broadcast_if_small(offsets), [_PART, *keys])
    return joined.select(*df.columns, *[
        (F.col(f"{v}__local") + F.col(f"{v}__offset")).cast(df.schema[v].dataType).alias(f"{v}{suffix}")
        for v in values])


def dense_positions(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    name: str = "pos", num_partitions: int | None = None) -> DataFrame:
    """0-based position of each row within its ``keys`` group, by ``order``.

    ``(keys, order)`` must be unique.  Works for groups of any size.
    """
    counted = df.withColumn("_one", F.lit(1).cast("bigint"))
    ranked = running_totals(counted, keys, order, ["_one"], num_partitions=num_partitions)
    return ranked.drop("_one").withColumnRenamed("_one_before", name)
