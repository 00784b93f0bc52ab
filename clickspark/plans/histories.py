"""Click histories built from a plain impression log.

For logs that do not carry the passenger's earlier clicks: every impression gets
the last items that its passenger clicked, and those shown without a click.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickspark.operators.ranking import running_totals
from clickspark.plans.common import DISTINCT_SQL, all_rows

HISTORY_LENGTH = 20
#: Prefix of the output columns, by label.
KINDS = {1: "clicked", 0: "skipped"}


def _padded(values: Column, length: int) -> Column:
    return F.concat(F.array_repeat(F.lit(0).cast("bigint"), F.lit(length) - F.size(values)), values)


def earlier_items(rows: DataFrame, length: int = HISTORY_LENGTH) -> DataFrame:
    """``trace_id`` with the last ``length`` clicked and skipped items before each impression.

    ``rows`` has one row per ``trace_id`` with ``ts, passenger_id, item_id, cate_id,
    label`` and is read several times.  Only impressions with a strictly smaller ``ts``
    count; equal ones are ordered by ``trace_id``.  Lists are padded with 0 on the left.

    A passenger's items are numbered with distributed running totals and stored in
    blocks of ``length``.  An impression meets the one block that its number of earlier
    items points to, so a passenger of any size is spread over many tasks.
    """
    item = F.col("item_id").isNotNull()
    known = rows.where(F.col("passenger_id").isNotNull())
    moments = known.groupBy("passenger_id", "ts").agg(*[
        F.count_if(item & (F.col("label") == label)).alias(kind) for label, kind in KINDS.items()])
    before = running_totals(moments, ["passenger_id"], ["ts"], list(KINDS.values())).drop(*KINDS.values())
    known = known.join(before, ["passenger_id", "ts"])

    same_moment = Window.partitionBy("passenger_id", "ts", "label").orderBy("trace_id")
    found = known
    for label, kind in KINDS.items():
        number = F.col(f"{kind}_before") + F.row_number().over(same_moment) - 1
        own = (known.where(item & (F.col("label") == label))
               .select("passenger_id", number.alias("number"), "item_id", F.coalesce("cate_id", F.lit(0)).alias("cate_id")))
        # A block also holds the items of the block before it, so one lookup is enough.
        first = F.floor(F.col("number") / length)
        blocks = (own.withColumn("block", F.explode(F.array(first, first + 1)))
                  .groupBy("passenger_id", "block")
                  .agg(F.sort_array(F.collect_list(F.struct("number", "item_id", "cate_id"))).alias(f"{kind}_block")))
        # Impressions without a history get a block of their own that does not exist.
        count = F.col(f"{kind}_before")
        wanted = F.when(count > 0, F.floor((count - 1) / length)).otherwise(-1 - F.pmod(F.xxhash64("trace_id"), F.lit(1 << 20)))
        found = found.withColumn("block", wanted).join(blocks, ["passenger_id", "block"], "left").drop("block")

    columns = []
    for kind in KINDS.values():
        count, block = F.col(f"{kind}_before"), F.col(f"{kind}_block")
        shown = F.filter(block, lambda e: (e["number"] < count) & (e["number"] >= count - length))
        shown = F.coalesce(shown, F.filter(F.array(F.struct(F.lit(0).cast("bigint").alias("number"),
                                                            F.lit(0).cast("bigint").alias("item_id"),
                                                            F.lit(0).cast("bigint").alias("cate_id"))), lambda e: F.lit(False)))
        columns += [_padded(F.transform(shown, lambda e: e["item_id"]), length).alias(f"{kind}_items"),
                    _padded(F.transform(shown, lambda e: e["cate_id"]), length).alias(f"{kind}_cates"),
                    F.size(shown).alias(f"{kind}_len")]
    nothing = F.array_repeat(F.lit(0).cast("bigint"), length)
    unknown = rows.where(F.col("passenger_id").isNull()).select("trace_id", *[
        c for kind in KINDS.values() for c in (nothing.alias(f"{kind}_items"), nothing.alias(f"{kind}_cates"),
                                               F.lit(0).alias(f"{kind}_len"))])
    return found.select("trace_id", *columns).unionByName(unknown)


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicked and skipped items before every impression, from the log's own labels."""
    rows = all_rows(spark, data_dir, ["trace_id", "ts", "passenger_id", "item_id", "cate_id", "label"])
    return earlier_items(rows.checkpoint())


def _list_sql(kind: str, column: str) -> str:
    found = f"coalesce(list({column} ORDER BY rn DESC) FILTER (label = {kind}), [])"
    return f"list_concat(list_transform(range({HISTORY_LENGTH} - len({found})), lambda x: 0::BIGINT), {found})"


USER_HISTORIES_SQL = f"""
WITH r AS ({DISTINCT_SQL}),
h AS (
  SELECT a.trace_id, b.label, b.item_id, coalesce(b.cate_id, 0) AS cate_id,
    row_number() OVER (PARTITION BY a.trace_id, b.label ORDER BY b.ts DESC, b.trace_id DESC) AS rn
  FROM r a JOIN r b ON a.passenger_id = b.passenger_id AND b.ts < a.ts AND b.item_id IS NOT NULL),
k AS (SELECT r.trace_id, h.* EXCLUDE (trace_id) FROM r LEFT JOIN h ON r.trace_id = h.trace_id AND h.rn <= {HISTORY_LENGTH})
SELECT trace_id, {", ".join(
    f"{_list_sql(label, 'item_id')} AS {kind}_items, {_list_sql(label, 'cate_id')} AS {kind}_cates, "
    f"CAST(count(*) FILTER (label = {label}) AS INTEGER) AS {kind}_len" for label, kind in KINDS.items())}
FROM k GROUP BY trace_id
"""
