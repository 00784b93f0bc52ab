"""Embedding pools over padded id sequences, and id re-encoding of sequences.

A sequence is exploded to one row per position, joined to the lookup table and
folded back per row key.  With the lookup table broadcast, explode and join are
narrow, so the fold reuses the input's partitioning on the key and the map-side
partial aggregate combines a row's positions before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickspark.operators.joins import broadcast_if_small, spread_padding


def masked_sum_pool(df: DataFrame, key: str, ids: str, table: DataFrame, table_key: str,
                    vec: str, dim: int, out: str = "pooled", count: str = "n_used") -> DataFrame:
    """Element-wise sum of the vectors of non-padding ids (0 is padding).

    Ids without a table row add zeros; a sequence of padding only gives zeros.
    ``count`` is the number of non-padding positions.
    """
    right = broadcast_if_small(table.select(F.col(table_key).alias("_pk"), F.col(vec).alias("_pv")))
    used = F.filter(F.coalesce(F.col(ids), F.array().cast("array<bigint>")), lambda x: x != 0)
    steps = (df.select(key, F.size(used).cast("int").alias(count), F.explode_outer(used).alias("_id"))
             .withColumn("_jk", spread_padding("_id", key)))
    joined = steps.join(right, (F.col("_jk") == F.col("_pk")) & F.col("_id").isNotNull(), "left")
    sums = [F.sum(F.coalesce(F.get(F.col("_pv"), k), F.lit(0.0))).alias(f"_s{k}") for k in range(dim)]
    folded = joined.groupBy(key, count).agg(*sums)
    return folded.select(key, F.array(*[F.col(f"_s{k}") for k in range(dim)]).alias(out), count)


def remap_sequence(df: DataFrame, key: str | list[str], ids: str, mapping: DataFrame, unknown: int,
                   out: str, raw: str = "raw_id", dense: str = "dense_id") -> DataFrame:
    """Replace each non-zero id of a sequence by its dense id, order kept; 0 stays 0.

    ``key`` (one column or several, the first unique per row) is kept.
    """
    keys = [key] if isinstance(key, str) else list(key)
    right = broadcast_if_small(mapping.select(F.col(raw).alias("_rk"), F.col(dense).alias("_rv")))
    steps = (df.select(*keys, F.posexplode(ids).alias("_pos", "_id"))
             .withColumn("_jk", spread_padding("_id", keys[0])))
    joined = steps.join(right, (F.col("_jk") == F.col("_rk")) & (F.col("_id") != 0), "left").select(
        *keys, "_pos",
        F.when(F.col("_id") == 0, F.lit(0).cast("bigint"))
         .otherwise(F.coalesce(F.col("_rv"), F.lit(unknown).cast("bigint"))).alias("_new"))
    folded = joined.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("_pos", "_new"))).alias("_s"))
    return folded.select(*keys, F.transform("_s", lambda s: s["_new"]).alias(out))
