"""Reports on the impression log that explain what the models can learn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickspark.functions.history import history_pad
from clickspark.functions.missing import sentinel_to_zero
from clickspark.operators import stats
from clickspark.plans.columns import history_pad_sql
from clickspark.plans.common import DISTINCT_SQL, FILLED_SQL, TRAIN_SQL, all_rows, train_rows
from clickspark.spec import CONTINUOUS, SENTINEL


def history_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: impressions, how many have their candidate item among the last 20
    clicked items (a hit), and the click rate with and without a hit."""
    rows = all_rows(spark, data_dir, ["trace_id", "ts", "label", "item_id", "hist_items"])
    hit = F.coalesce(F.array_contains(history_pad("hist_items"), F.col("item_id")), F.lit(False))
    marked = rows.select(F.to_date("ts").alias("day"), "label", (hit & F.col("item_id").isNotNull()
                                                                 & (F.col("item_id") != 0)).alias("hit"))
    return marked.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("hit").alias("hits"),
        F.avg(F.when(F.col("hit"), F.col("label").cast("double"))).alias("ctr_hit"),
        F.avg(F.when(~F.col("hit"), F.col("label").cast("double"))).alias("ctr_no_hit"))


HISTORY_HIT_RATE_SQL = f"""
WITH d AS (SELECT CAST(ts AS DATE) AS day, label, item_id,
             coalesce(list_contains({history_pad_sql('hist_items')}, item_id), false)
               AND item_id IS NOT NULL AND item_id <> 0 AS hit
           FROM ({DISTINCT_SQL}))
SELECT day, count(*) AS n, count(*) FILTER (WHERE hit) AS hits,
  avg(CASE WHEN hit THEN CAST(label AS DOUBLE) END) AS ctr_hit,
  avg(CASE WHEN NOT hit THEN CAST(label AS DOUBLE) END) AS ctr_no_hit
FROM d GROUP BY day
"""


def feature_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day and continuous feature: rows, share of missing values, mean (missing
    counted as zero, as the scaler does) and its shift from the training mean in units of
    the training deviation, to catch inputs that drift away from the fitted scaler.

    One aggregate per day over all features (partial aggregation before the shuffle),
    then a join with the training statistics, one row per feature.
    """
    rows = all_rows(spark, data_dir, ["trace_id", "ts", *CONTINUOUS], fill=True)
    per_day = rows.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg((F.col(f) == F.lit(float(SENTINEL))).cast("double")).alias(f"missing__{f}") for f in CONTINUOUS],
        *[F.avg(sentinel_to_zero(f, SENTINEL)).alias(f"mean__{f}") for f in CONTINUOUS])
    long = per_day.select("day", "n", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"missing__{f}").alias("missing_share"),
                 F.col(f"mean__{f}").alias("mean")) for f in CONTINUOUS])))
    train = stats.continuous_stats(train_rows(spark, data_dir, ["trace_id", "dt", *CONTINUOUS]), CONTINUOUS)
    fitted = train.select("feature", F.col("mean").alias("train_mean"), F.col("stddev").alias("train_stddev"))
    shift = F.try_divide(F.col("mean") - F.col("train_mean"), F.col("train_stddev"))
    return long.join(F.broadcast(fitted), "feature").select(
        "day", "feature", "n", "missing_share", "mean", "train_mean", "train_stddev", shift.alias("shift"))


def _drift_sql() -> str:
    days = " UNION ALL ".join(
        f"SELECT CAST(ts AS DATE) AS day, '{f}' AS feature, CASE WHEN {f} = -999 THEN 1.0 ELSE 0.0 END AS miss, "
        f"CASE WHEN {f} = -999 THEN 0 ELSE {f} END AS v FROM f" for f in CONTINUOUS)
    train = " UNION ALL ".join(
        f"SELECT '{f}' AS feature, avg(CASE WHEN {f} = -999 THEN 0 ELSE {f} END) AS train_mean, "
        f"stddev_samp(CASE WHEN {f} = -999 THEN 0 ELSE {f} END) AS train_stddev FROM t" for f in CONTINUOUS)
    return f"""
WITH f AS ({FILLED_SQL}), t AS ({TRAIN_SQL}),
d AS ({days}),
g AS (SELECT day, feature, count(*) AS n, avg(miss) AS missing_share, avg(v) AS mean FROM d GROUP BY day, feature),
s AS ({train})
SELECT g.day, g.feature, g.n, g.missing_share, g.mean, s.train_mean, s.train_stddev,
  CASE WHEN s.train_stddev IS NULL OR s.train_stddev = 0 THEN NULL ELSE (g.mean - s.train_mean) / s.train_stddev END AS shift
FROM g JOIN s USING (feature)
"""


FEATURE_DRIFT_BY_DAY_SQL = _drift_sql()
