"""How often the ids of an impression were clicked on earlier days, as sample features.

Labels of an impression's own day are not known when it is served, so only days
before its arrival date count and no later label leaks into a sample.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickspark.operators.joins import broadcast_if_small
from clickspark.plans.common import DISTINCT_SQL, all_rows

#: Prefix of the output columns, and the ids that an earlier impression must share.
SHARED_IDS = {
    "item": ["item_id"],
    "cate": ["cate_id"],
    "user": ["passenger_id"],
    "user_cate": ["passenger_id", "cate_id"],
}


def _earlier_days(rows: DataFrame, ids: Sequence[str], name: str) -> DataFrame:
    """Views and click rate before each day on which the ids occur; days without earlier views are left out."""
    daily = rows.dropna(subset=list(ids)).groupBy(*ids, "dt").agg(
        F.count(F.lit(1)).alias("views"), F.sum("label").alias("clicks"))
    before = Window.partitionBy(*ids).orderBy("dt").rowsBetween(Window.unboundedPreceding, -1)
    views, clicks = F.sum("views").over(before), F.sum("clicks").over(before)
    return daily.select(*ids, "dt", views.alias(f"{name}_views"), (clicks / views).alias(f"{name}_rate")).where(
        F.col(f"{name}_views").isNotNull())


def add_past_rates(rows: DataFrame, shared_ids: Mapping[str, Sequence[str]] = SHARED_IDS) -> DataFrame:
    """Add ``<name>_views`` and ``<name>_rate`` for each entry of ``shared_ids``.

    ``rows`` has one row per ``trace_id`` with ``dt`` and ``label`` and is read several times.
    A NULL id matches nothing: its views are 0 and its rate is NULL, as for ids without
    earlier impressions.  Impressions are counted per day before any window sees them,
    so a window holds one row per day however busy an id is.
    """
    out = rows
    for name, ids in shared_ids.items():
        past = broadcast_if_small(_earlier_days(rows, ids, name).checkpoint())
        # Rows with a NULL id match nothing; a number of their own keeps them from meeting in one task.
        unknown = F.greatest(*[F.col(i).isNull() for i in ids], F.lit(False))
        alone = F.when(unknown, 1 + F.pmod(F.xxhash64("trace_id"), F.lit(1 << 20))).otherwise(0)
        out = (out.withColumn("_alone", alone)
               .join(past.withColumn("_alone", F.lit(0).cast("bigint")), [*ids, "dt", "_alone"], "left")
               .drop("_alone").withColumn(f"{name}_views", F.coalesce(f"{name}_views", F.lit(0))))
    return out


def past_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier views and click rates of every impression's item, category and passenger."""
    rows = all_rows(spark, data_dir, ["trace_id", "dt", "label", "item_id", "cate_id", "passenger_id"]).checkpoint()
    return add_past_rates(rows).select("trace_id", *[f"{n}_{c}" for n in SHARED_IDS for c in ("views", "rate")])


def _past_sql(name: str, ids: Sequence[str]) -> str:
    known = " AND ".join(f"{i} IS NOT NULL" for i in ids)
    return (f"CASE WHEN {known} THEN count(*) OVER {name} ELSE 0 END AS {name}_views, "
            f"CASE WHEN {known} THEN avg(label) OVER {name} END AS {name}_rate")


PAST_CLICK_RATES_SQL = f"""
SELECT trace_id, {", ".join(_past_sql(name, ids) for name, ids in SHARED_IDS.items())}
FROM ({DISTINCT_SQL})
WINDOW {", ".join(
    f"{name} AS (PARTITION BY {', '.join(ids)} ORDER BY CAST(dt AS BIGINT) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    for name, ids in SHARED_IDS.items())}
"""
