"""Click scores corrected to match observed click rates, without changing their order."""

from __future__ import annotations

from functools import reduce
from urllib.parse import quote

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickspark.plans.common import fresh_dir
from clickspark.plans.evaluation import GROUP, eval_rows

FIT_DATES = ("20191015", "20191016")
APPLY_DATES = ("20191017", "20191017")


def fit(rows: DataFrame) -> IsotonicRegressionModel | None:
    """The non-decreasing function of ``p`` closest to the labels ``y``; None without rows.

    Rows of equal score are combined first, so the fit works on distinct scores.
    """
    points = rows.groupBy("p").agg(F.avg("y").alias("rate"), F.count(F.lit(1)).cast("double").alias("n"))
    if points.isEmpty():
        return None
    return IsotonicRegression(featuresCol="p", labelCol="rate", weightCol="n", predictionCol="calibrated").fit(points)


def effect(scored: DataFrame) -> DataFrame:
    """Per model and epoch: click rate, and mean score before and after calibration."""
    return scored.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("click_rate"),
                                      F.avg("p").alias("mean_score"), F.avg("calibrated").alias("mean_calibrated"))


def calibrate(rows: DataFrame, folder: str, fit_dates: tuple[str, str] = FIT_DATES,
              apply_dates: tuple[str, str] = APPLY_DATES) -> DataFrame:
    """The rows of ``apply_dates`` with ``calibrated``, from functions fitted on ``fit_dates``.

    ``rows`` has ``model_version, epoch, dt, y, p`` and is read once per model and epoch.
    Each function is saved as ``<folder>/model_version=<m>/epoch=<e>`` for later scores, and
    the effect on the mean score as ``<folder>/effect``.  Without rows to fit, ``calibrated``
    is NULL.
    """
    applied = rows.where(F.col("dt").between(*apply_dates))
    parts = [applied.where(F.lit(False)).withColumn("calibrated", F.lit(None).cast("double"))]
    for version, epoch in applied.select(*GROUP).distinct().collect():
        own = (F.col("model_version") == version) & (F.col("epoch") == epoch)
        model = fit(rows.where(own & F.col("dt").between(*fit_dates)))
        if model is None:
            parts.append(applied.where(own).withColumn("calibrated", F.lit(None).cast("double")))
        else:
            model.write().save(f"{folder}/model_version={quote(version, safe='')}/epoch={epoch}")
            parts.append(model.transform(applied.where(own)))
    scored = reduce(DataFrame.unionByName, parts)
    effect(scored).write.parquet(f"{folder}/effect")
    return scored


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served scores of the last scored day, calibrated on the two days before."""
    rows = eval_rows(spark, data_dir, extra=("trace_id", "dt"), reused=True)
    scored = calibrate(rows, f"{fresh_dir(spark, 'calibration')}/functions")
    return scored.select(*GROUP, "trace_id", F.col("p").alias("score"), "calibrated")


# The fitted value of a score is the largest, over all starts up to it, of the smallest mean
# label of the stretches from that start to the score or beyond.
CALIBRATE_SCORES_SQL = """
WITH e AS (
  SELECT model_version, epoch, trace_id, dt, i.label AS y, score AS p
  FROM (SELECT DISTINCT ON (trace_id, model_version, epoch) * FROM served_scores) s
  JOIN (SELECT DISTINCT ON (trace_id) * FROM impression_log) i USING (trace_id)
  WHERE NOT isnan(score)),
d AS (SELECT model_version, epoch, p, sum(y) AS y, count(*) AS n FROM e
      WHERE dt BETWEEN '20191015' AND '20191016' GROUP BY ALL),
m AS (SELECT a.model_version, a.epoch, a.p AS start, b.p,
        sum(b.y) OVER w / sum(b.n) OVER w AS mean
      FROM d a JOIN d b ON a.model_version = b.model_version AND a.epoch = b.epoch AND b.p >= a.p
      WINDOW w AS (PARTITION BY a.model_version, a.epoch, a.p ORDER BY b.p)),
l AS (SELECT *, min(mean) OVER (PARTITION BY model_version, epoch, start ORDER BY p DESC) AS least FROM m),
f AS (SELECT model_version, epoch, p, max(least) AS f FROM l GROUP BY ALL),
k AS (SELECT e.model_version, e.epoch, e.trace_id, e.p, max(f.p) FILTER (WHERE f.p <= e.p) AS p0,
        min(f.p) FILTER (WHERE f.p >= e.p) AS p1, max(f.f) FILTER (WHERE f.p <= e.p) AS f0,
        min(f.f) FILTER (WHERE f.p >= e.p) AS f1
      FROM e LEFT JOIN f ON e.model_version = f.model_version AND e.epoch = f.epoch
      WHERE e.dt = '20191017' GROUP BY ALL)
SELECT model_version, epoch, trace_id, p AS score,
  CASE WHEN p0 IS NULL THEN f1 WHEN p1 IS NULL OR p1 = p0 THEN f0
       ELSE f0 + (f1 - f0) * (p - p0) / (p1 - p0) END AS calibrated
FROM k
"""
