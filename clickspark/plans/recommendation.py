"""Candidate items for every passenger, from the vectors of what they clicked last.

The search is exact, but does not compare every passenger with every candidate: an inner
product is at most the product of both lengths.  Candidates are cut into blocks by falling
length.  Every passenger meets the block of the longest ones, and after that only blocks
whose longest vector could still reach the scores found there.  Passengers are cut into
blocks, too, so neither side has to fit anywhere as a whole.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickspark.operators.joins import broadcast_if_small
from clickspark.operators.ranking import dense_positions
from clickspark.plans.common import DISTINCT_SQL, all_rows, table

DIMENSIONS = 8
LATEST_CLICKS = 20
#: Rows of each side that meet in one task.
PASSENGERS_PER_BLOCK = 10_000
ITEMS_PER_BLOCK = 20_000
#: Scores that a task holds at once.
SCORES_AT_ONCE = 1 << 22


def usable_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Rows whose ``vec`` has exactly ``dimensions`` finite elements."""
    finite = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where((F.size("vec") == dimensions) & finite).select("item_id", "vec")


def interests(clicks: DataFrame, vectors: DataFrame, latest: int = LATEST_CLICKS,
              dimensions: int = DIMENSIONS) -> DataFrame:
    """``passenger_id, interest``: the sum of the vectors of each passenger's ``latest`` clicks.

    Clicks on items without a vector count among the latest but add nothing.  Passengers
    none of whose latest clicks has a vector are left out.
    """
    newest = Window.partitionBy("passenger_id").orderBy(F.desc("ts"), F.desc("trace_id"))
    last = clicks.withColumn("_place", F.row_number().over(newest)).where(F.col("_place") <= latest)
    seen = last.select("passenger_id", "item_id").join(broadcast_if_small(vectors), "item_id")
    sums = F.array(*[F.sum(F.get("vec", k)) for k in range(dimensions)])
    return seen.groupBy("passenger_id").agg(sums.alias("interest"))


def _best_of_block(k: int):
    """The ``k`` best items of one block for each passenger of another, ties to the smaller id.

    Items below the passenger's ``least`` score are left out.
    """

    def search(passengers: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(passengers) and len(items):
            items = items.sort_values("item_id")
            ids, vectors = items["item_id"].to_numpy(), np.stack(items["vec"].to_numpy())
            people, wanted = passengers["passenger_id"].to_numpy(), np.stack(passengers["interest"].to_numpy())
            known = passengers["least"].to_numpy()
            step = max(1, SCORES_AT_ONCE // len(ids))
            for start in range(0, len(people), step):
                part = wanted[start:start + step]
                # Summed one dimension after the other, so that equal vectors get equal scores.
                scores = np.zeros((len(part), len(ids)))
                for d in range(vectors.shape[1]):
                    scores += part[:, d:d + 1] * vectors[:, d]
                least = known[start:start + step]
                if len(ids) > k and np.isneginf(least).any():
                    least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
                row, col = np.nonzero(scores >= least[:, None])
                order = np.lexsort((col, -scores[row, col], row))
                row, col = row[order], col[order]
                best = np.arange(len(row)) - np.searchsorted(row, row) < k
                row, col = row[best], col[best]
                found.append(pd.DataFrame({"passenger_id": people[start + row], "item_id": ids[col],
                                           "score": scores[row, col]}))
        return pd.concat(found) if found else pd.DataFrame({"passenger_id": [], "item_id": [], "score": []})

    return search


def _length(vector: str) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))


def by_length(items: DataFrame) -> DataFrame:
    """``item_id, vec, length, item_block``: blocks of ``ITEMS_PER_BLOCK`` items, the longest vectors in block 0."""
    ranked = dense_positions(items.select("item_id", "vec", (-_length("vec")).alias("_short")), [], ["_short", "item_id"])
    return ranked.select("item_id", "vec", (-F.col("_short")).alias("length"),
                         F.floor(F.col("pos") / ITEMS_PER_BLOCK).cast("int").alias("item_block"))


def blocks_in_reach(passengers: DataFrame, blocks: DataFrame) -> DataFrame:
    """Each passenger with every later block (``item_block, longest``) that may hold a score of ``least`` or more."""
    # A little more than the bound, as both lengths and scores are rounded.
    highest = _length("interest") * F.col("longest") * (1 + 1e-9)
    return passengers.crossJoin(F.broadcast(blocks.where("item_block > 0"))).where(highest >= F.col("least")).drop("longest")


def _search(passengers: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The ``k`` best items of each block that a passenger is paired with."""
    keys = ["user_block", "item_block"]
    meeting = broadcast_if_small(passengers.select(*keys).distinct())
    # New column identities: both sides of the cogroup come from the same tables.
    right = items.join(meeting, "item_block").select(*[F.col(c).alias(c) for c in keys], "item_id", "vec")
    return passengers.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        _best_of_block(k), "passenger_id bigint, item_id bigint, score double")


def best_items(passengers: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """``passenger_id, rank, item_id, score``: the ``k`` items with the highest inner product.

    ``passengers`` (``passenger_id, interest``) and ``items`` (``item_id, vec``) have unique ids
    and are read several times.  Equal scores rank by ascending ``item_id``.
    """
    user_blocks = max(1, math.ceil(passengers.count() / PASSENGERS_PER_BLOCK))
    people = passengers.select("passenger_id", "interest",
                               F.pmod(F.xxhash64("passenger_id"), F.lit(user_blocks)).cast("int").alias("user_block"))
    items = by_length(items)
    nothing = F.lit(float("-inf"))
    first = _search(people.select("*", F.lit(0).alias("item_block"), nothing.alias("least")), items, k).checkpoint()
    least = first.groupBy("passenger_id").agg(
        F.when(F.count("score") >= k, F.min("score")).otherwise(nothing).alias("least"))
    blocks = items.groupBy("item_block").agg(F.max("length").alias("longest"))
    later = _search(blocks_in_reach(people.join(least, "passenger_id"), blocks).checkpoint(), items, k)
    rank = F.row_number().over(Window.partitionBy("passenger_id").orderBy(F.desc("score"), "item_id"))
    return (first.unionByName(later).select("passenger_id", rank.alias("rank"), "item_id", "score")
            .where(F.col("rank") <= k))


def recommend_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 active items that best match each passenger's latest clicks."""
    rows = all_rows(spark, data_dir, ["trace_id", "ts", "label", "passenger_id", "item_id"])
    clicks = rows.where("label = 1 AND item_id IS NOT NULL AND passenger_id IS NOT NULL")
    vectors = usable_vectors(table(spark, data_dir, "item_vectors"))
    active = table(spark, data_dir, "item_catalog").where("is_active").select("item_id")
    return best_items(interests(clicks, vectors).checkpoint(), vectors.join(active, "item_id").checkpoint())


_SUMS_SQL = ", ".join(f"sum(vec[{k}])" for k in range(1, DIMENSIONS + 1))

RECOMMEND_ITEMS_SQL = f"""
WITH v AS (SELECT item_id, vec FROM item_vectors
           WHERE len(vec) = {DIMENSIONS} AND len(list_filter(vec, lambda x: isfinite(x))) = {DIMENSIONS}),
c AS (SELECT passenger_id, item_id FROM ({DISTINCT_SQL})
      WHERE label = 1 AND item_id IS NOT NULL AND passenger_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY ts DESC, trace_id DESC) <= {LATEST_CLICKS}),
i AS (SELECT passenger_id, [{_SUMS_SQL}] AS interest FROM c JOIN v USING (item_id) GROUP BY passenger_id),
s AS (SELECT passenger_id, item_id, list_inner_product(interest, vec) AS score
      FROM i, v WHERE item_id IN (SELECT item_id FROM item_catalog WHERE is_active))
SELECT passenger_id, CAST(row_number() OVER (PARTITION BY passenger_id ORDER BY score DESC, item_id) AS INTEGER) AS rank,
  item_id, score
FROM s QUALIFY rank <= 20
"""
