"""Evaluation of served click scores against observed labels, per model and epoch.

Eval rows are the distinct ``(trace_id, model_version, epoch)`` scores whose
impression has a label, NULL and NaN scores left out.  The scores are
hash-partitioned on ``trace_id`` before de-duplication, so the de-duplication
and the label join share one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickspark.operators import metrics
from clickspark.operators.joins import broadcast_if_small
from clickspark.plans.common import all_rows, table
from clickspark.session import work_dir

GROUP = ["model_version", "epoch"]


def eval_rows(spark: SparkSession, data_dir: str, with_day: bool = False,
              extra: tuple[str, ...] = (), reused: bool = False) -> DataFrame:
    """``model_version, epoch, y, p`` (then ``day`` and ``extra`` impression columns)
    for every evaluable served score.

    With ``reused`` the rows are checkpointed to the shared folder, so reports that
    read them more than once scan, de-duplicate and join the tables only once.
    """
    scores = (table(spark, data_dir, "served_scores")
              .select("trace_id", "model_version", "epoch", "score")
              .repartition("trace_id")
              .dropDuplicates(["trace_id", "model_version", "epoch"])
              .where(F.col("score").isNotNull() & ~F.isnan("score")))
    label_cols = ["trace_id", "label", "ts"] if with_day else ["trace_id", "label"]
    labels = all_rows(spark, data_dir, list(dict.fromkeys([*label_cols, *extra])), fill=False)
    joined = scores.join(labels, "trace_id")
    cols = [*GROUP, F.col("label").alias("y"), F.col("score").alias("p")]
    if with_day:
        cols.append(F.to_date("ts").alias("day"))
    rows = joined.select(*cols, *extra)
    if not reused:
        return rows
    work_dir(spark)
    return rows.checkpoint()


def logloss(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.basic_metrics(eval_rows(spark, data_dir), GROUP).select(*GROUP, "n", "logloss")


def mse(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.basic_metrics(eval_rows(spark, data_dir), GROUP).select(*GROUP, "n", "mse")


def ranking_logloss(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.ranking_logloss(eval_rows(spark, data_dir, reused=True), GROUP)


def false_positive_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.basic_metrics(eval_rows(spark, data_dir), GROUP).select(*GROUP, "n", "false_positive_rate")


def true_positive_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.basic_metrics(eval_rows(spark, data_dir), GROUP).select(*GROUP, "n", "true_positive_rate")


def auc_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.grid_auc(eval_rows(spark, data_dir), GROUP)


def auc_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = eval_rows(spark, data_dir, reused=True)
    counts = metrics.basic_metrics(rows, GROUP).select(*GROUP, "n")
    return counts.join(metrics.exact_auc(rows, GROUP), GROUP).select(*GROUP, "n", "auc")


def auc_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC in which every passenger has the same total weight.

    Rows without a passenger weigh 1.
    """
    rows = eval_rows(spark, data_dir, extra=("passenger_id",), reused=True)
    counts = rows.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"))
    known = rows.where(F.col("passenger_id").isNotNull())
    passengers = [*GROUP, "passenger_id"]
    weights = known.groupBy(*passengers).agg((1 / F.count(F.lit(1))).alias("w"))
    weighted = (known.join(broadcast_if_small(weights), passengers).select(*rows.columns, "w")
                .union(rows.where(F.col("passenger_id").isNull()).withColumn("w", F.lit(1.0))))
    return counts.join(metrics.exact_auc(weighted, GROUP, weight="w"), GROUP).select(*GROUP, "n", "auc")


def eval_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.eval_report(eval_rows(spark, data_dir, reused=True), GROUP)


def auc_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = eval_rows(spark, data_dir, with_day=True, reused=True)
    groups = [*GROUP, "day"]
    counts = rows.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"),
                                       F.sum(F.col("y").cast("bigint")).alias("positives"))
    return counts.join(metrics.exact_auc(rows, groups), groups).select(*groups, "n", "positives", "auc")


SEGMENTS = ("age_level", "gender")


def auc_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC per model, epoch and user segment (age level, gender), to find
    the groups a model ranks badly.  A missing segment value is a segment of its own."""
    rows = eval_rows(spark, data_dir, extra=SEGMENTS, reused=True)
    # the distributed running totals behind the exact AUC need non-NULL keys, so each
    # segment column becomes a (missing, value) pair with the value filled in
    types = dict(rows.dtypes)
    fill = {s: (F.lit("") if types[s] == "string" else F.lit(0).cast(types[s])) for s in SEGMENTS}
    keys = [k for s in SEGMENTS for k in (f"{s}_missing", f"{s}_key")]
    keyed = rows.select(*GROUP, "y", "p", *[c for s in SEGMENTS for c in (
        F.col(s).isNull().alias(f"{s}_missing"), F.coalesce(F.col(s), fill[s]).alias(f"{s}_key"))])
    groups = [*GROUP, *keys]
    counts = keyed.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"),
                                        F.sum(F.col("y").cast("bigint")).alias("positives"))
    joined = counts.join(metrics.exact_auc(keyed, groups), groups)
    return joined.select(*GROUP, *[F.when(~F.col(f"{s}_missing"), F.col(f"{s}_key")).alias(s) for s in SEGMENTS],
                         "n", "positives", "auc")


def calibration_by_bucket(spark: SparkSession, data_dir: str, buckets: int = 10) -> DataFrame:
    """Mean score against observed click rate in score deciles, per model and epoch.

    A score's bucket is ``floor(buckets * below / n) + 1`` with ``below`` the rows of
    its group scored strictly lower, so tied scores share a bucket and buckets follow
    score order.  Rows are first combined per distinct score and the counts below come
    from distributed running totals; no task holds a whole group.
    """
    counts = metrics.score_counts(eval_rows(spark, data_dir), GROUP)
    totals = counts.groupBy(*GROUP).agg(F.sum(F.col("pos") + F.col("neg")).alias("_total"))
    below = F.col("pos_before") + F.col("neg_before")
    bucket = (F.floor(F.lit(buckets) * below / F.col("_total")) + 1).cast("int")
    rows = F.col("pos") + F.col("neg")
    agg = counts.join(totals, GROUP).groupBy(*GROUP, bucket.alias("bucket")).agg(
        F.sum(rows).alias("n"), F.sum("pos").alias("positives"),
        F.min("score").alias("score_min"), F.max("score").alias("score_max"),
        F.sum(F.col("score") * rows).alias("_score_sum"))
    mean = F.col("_score_sum") / F.col("n")
    rate = F.col("positives") / F.col("n")
    return agg.select(*GROUP, "bucket", "n", "positives", "score_min", "score_max",
                      mean.alias("mean_score"), rate.alias("click_rate"), (mean - rate).alias("gap"))


def best_epochs(rows: DataFrame) -> DataFrame:
    """Per model, the epoch whose scores in ``rows`` rank clicks best."""
    best = metrics.best_by(metrics.exact_auc(rows, GROUP), ["model_version"], "epoch", "auc")
    return best.select("model_version", F.col("best_epoch").cast("int"), "best_auc",
                       F.col("count").alias("n_epochs"))


def select_best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_epochs(eval_rows(spark, data_dir))


# ------------------------------------------------------------------ reference SQL

EVAL_ROWS_SQL = """
SELECT sc.model_version, sc.epoch, lab.label AS y, sc.score AS p, CAST(lab.ts AS DATE) AS day
FROM (SELECT DISTINCT ON (trace_id, model_version, epoch) trace_id, model_version, epoch, score FROM served_scores) sc
JOIN (SELECT DISTINCT ON (trace_id) trace_id, label, ts FROM impression_log) lab USING (trace_id)
WHERE sc.score IS NOT NULL AND NOT isnan(sc.score)
"""

_Q = "least(greatest(p, 1e-7), 1 - 1e-7)"
_LL = f"-(y * ln({_Q}) + (1 - y) * ln(1 - {_Q}))"

LOGLOSS_SQL = f"""
SELECT model_version, epoch, count(*) AS n, avg({_LL}) AS logloss
FROM ({EVAL_ROWS_SQL}) GROUP BY model_version, epoch
"""

MSE_SQL = f"""
SELECT model_version, epoch, count(*) AS n, avg((y - p) * (y - p)) AS mse
FROM ({EVAL_ROWS_SQL}) GROUP BY model_version, epoch
"""

FALSE_POSITIVE_RATE_SQL = f"""
SELECT model_version, epoch, count(*) AS n,
  CASE WHEN count(*) FILTER (WHERE y = 0) = 0 THEN NULL
       ELSE (count(*) FILTER (WHERE y = 0 AND p >= 0.5))::DOUBLE / count(*) FILTER (WHERE y = 0) END AS false_positive_rate
FROM ({EVAL_ROWS_SQL}) GROUP BY model_version, epoch
"""

TRUE_POSITIVE_RATE_SQL = f"""
SELECT model_version, epoch, count(*) AS n,
  CASE WHEN count(*) FILTER (WHERE y = 1) = 0 THEN NULL
       ELSE (count(*) FILTER (WHERE y = 1 AND p >= 0.5))::DOUBLE / count(*) FILTER (WHERE y = 1) END AS true_positive_rate
FROM ({EVAL_ROWS_SQL}) GROUP BY model_version, epoch
"""

RANKING_LOGLOSS_SQL = f"""
WITH e AS (SELECT *, ln({_Q} / (1 - {_Q})) AS z, {_LL} AS ll FROM ({EVAL_ROWS_SQL})),
g AS (SELECT model_version, epoch, count(*) AS n, sum(y) AS pos, avg(ll) AS logloss,
             max(z) FILTER (WHERE y = 0) AS m FROM e GROUP BY model_version, epoch),
r AS (SELECT e.model_version, e.epoch,
             sum(CASE WHEN e.y = 1 THEN power(least(0, greatest(-100, e.z - g.m)), 2) ELSE 0 END) AS pen
      FROM e JOIN g USING (model_version, epoch) GROUP BY e.model_version, e.epoch)
SELECT model_version, epoch, n,
  (1 + CASE WHEN m IS NULL THEN 0 ELSE pen / (n + pos) END) * logloss AS ranking_logloss
FROM g JOIN r USING (model_version, epoch)
"""

_BIN = ("greatest(-1, least(999, CASE WHEN (floor(p * 999) + 1) / 999 <= p THEN floor(p * 999) + 1 "
        "WHEN floor(p * 999) / 999 > p THEN floor(p * 999) - 1 ELSE floor(p * 999) END))")

AUC_GRID_SQL = f"""
WITH b AS (SELECT model_version, epoch, {_BIN} AS bin, sum(y) AS pos, sum(1 - y) AS neg
           FROM ({EVAL_ROWS_SQL}) GROUP BY ALL),
c AS (SELECT *, coalesce(sum(pos) OVER (PARTITION BY model_version, epoch ORDER BY bin DESC
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above FROM b)
SELECT model_version, epoch, CAST(sum(pos + neg) AS BIGINT) AS n,
  CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL ELSE sum(neg * above) / (sum(pos) * sum(neg)) END AS auc_grid
FROM c GROUP BY model_version, epoch
"""


def _areas_sql(groups: str) -> str:
    return f"""
c AS (SELECT {groups}, p, sum(y) AS pos, sum(1 - y) AS neg FROM e GROUP BY ALL),
r AS (SELECT *,
        coalesce(sum(neg) OVER w, 0) AS neg_before, coalesce(sum(pos) OVER w, 0) AS pos_before,
        sum(pos) OVER (PARTITION BY {groups}) AS tp, sum(neg) OVER (PARTITION BY {groups}) AS tn
      FROM c WINDOW w AS (PARTITION BY {groups} ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
a AS (SELECT {groups},
        CASE WHEN max(tp) = 0 OR max(tn) = 0 THEN NULL
             ELSE sum(pos * (neg_before + 0.5 * neg)) / (max(tp) * max(tn)) END AS auc,
        CASE WHEN max(tp) = 0 THEN NULL
             ELSE sum(pos * (tp - pos_before) / ((tp - pos_before) + (tn - neg_before))) / max(tp) END AS pr_auc
      FROM r GROUP BY {groups})"""


AUC_ROC_SQL = f"""
WITH e AS ({EVAL_ROWS_SQL}), {_areas_sql("model_version, epoch")}
SELECT model_version, epoch, CAST((SELECT count(*) FROM e WHERE e.model_version = a.model_version
                                   AND e.epoch = a.epoch) AS BIGINT) AS n, auc
FROM a
"""

EVAL_REPORT_SQL = f"""
WITH e AS ({EVAL_ROWS_SQL}), {_areas_sql("model_version, epoch")},
b AS (SELECT model_version, epoch, count(*) AS n, avg({_LL}) AS loss,
        avg(CASE WHEN (y = 1) = (p > 0.5) THEN 1.0 ELSE 0.0 END) AS accuracy,
        CASE WHEN count(*) FILTER (WHERE p > 0.5) = 0 THEN NULL
             ELSE (count(*) FILTER (WHERE y = 1 AND p > 0.5))::DOUBLE / count(*) FILTER (WHERE p > 0.5) END AS precision,
        CASE WHEN sum(y) = 0 THEN NULL
             ELSE (count(*) FILTER (WHERE y = 1 AND p > 0.5))::DOUBLE / sum(y) END AS recall,
        avg(y) AS label_mean, avg(p) AS prediction_mean
      FROM e GROUP BY model_version, epoch)
SELECT b.model_version, b.epoch, b.n, b.loss, b.accuracy, b.precision, b.recall, a.auc, a.pr_auc,
       b.label_mean, b.prediction_mean
FROM b JOIN a USING (model_version, epoch)
"""

AUC_BY_DAY_SQL = f"""
WITH e AS ({EVAL_ROWS_SQL}), {_areas_sql("model_version, epoch, day")},
n AS (SELECT model_version, epoch, day, count(*) AS n, sum(y) AS positives FROM e GROUP BY ALL)
SELECT model_version, epoch, day, n.n, CAST(n.positives AS BIGINT) AS positives, a.auc
FROM n JOIN a USING (model_version, epoch, day)
"""

SELECT_BEST_EPOCH_SQL = f"""
WITH e AS ({EVAL_ROWS_SQL}), {_areas_sql("model_version, epoch")},
ranked AS (SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY auc DESC NULLS LAST, epoch) AS rn,
                  count(*) OVER (PARTITION BY model_version) AS n_epochs FROM a)
SELECT model_version, CASE WHEN auc IS NULL THEN NULL ELSE epoch END AS best_epoch, auc AS best_auc,
       CAST(n_epochs AS BIGINT) AS n_epochs
FROM ranked WHERE rn = 1
"""

SEGMENT_ROWS_SQL = """
SELECT sc.model_version, sc.epoch, lab.label AS y, sc.score AS p, lab.age_level, lab.gender
FROM (SELECT DISTINCT ON (trace_id, model_version, epoch) trace_id, model_version, epoch, score FROM served_scores) sc
JOIN (SELECT DISTINCT ON (trace_id) trace_id, label, age_level, gender FROM impression_log) lab USING (trace_id)
WHERE sc.score IS NOT NULL AND NOT isnan(sc.score)
"""

AUC_BY_SEGMENT_SQL = f"""
WITH e AS ({SEGMENT_ROWS_SQL}), {_areas_sql("model_version, epoch, age_level, gender")},
n AS (SELECT model_version, epoch, age_level, gender, count(*) AS n, sum(y) AS positives FROM e GROUP BY ALL)
SELECT n.model_version, n.epoch, n.age_level, n.gender, n.n, CAST(n.positives AS BIGINT) AS positives, a.auc
FROM n JOIN a ON n.model_version = a.model_version AND n.epoch = a.epoch
  AND n.age_level IS NOT DISTINCT FROM a.age_level AND n.gender IS NOT DISTINCT FROM a.gender
"""

CALIBRATION_BY_BUCKET_SQL = f"""
WITH e AS ({EVAL_ROWS_SQL}),
r AS (SELECT *, rank() OVER (PARTITION BY model_version, epoch ORDER BY p) - 1 AS below,
             count(*) OVER (PARTITION BY model_version, epoch) AS total FROM e),
b AS (SELECT model_version, epoch, CAST(floor(10 * below / total) + 1 AS INTEGER) AS bucket, y, p FROM r)
SELECT model_version, epoch, bucket, count(*) AS n, CAST(sum(y) AS BIGINT) AS positives,
  min(p) AS score_min, max(p) AS score_max, avg(p) AS mean_score, avg(y) AS click_rate, avg(p) - avg(y) AS gap
FROM b GROUP BY model_version, epoch, bucket
"""

AUC_WEIGHTED_SQL = f"""
WITH e AS (
  SELECT model_version, epoch, i.label AS y, s.score AS p, i.passenger_id
  FROM (SELECT DISTINCT trace_id, model_version, epoch, score FROM served_scores) s
  JOIN (SELECT DISTINCT trace_id, label, passenger_id FROM impression_log) i USING (trace_id)
  WHERE s.score IS NOT NULL AND NOT isnan(s.score)),
w AS (SELECT *, CASE WHEN passenger_id IS NULL THEN 1.0::DOUBLE ELSE 1.0::DOUBLE
        / count(*) OVER (PARTITION BY model_version, epoch, passenger_id) END AS w FROM e),
c AS (SELECT model_version, epoch, p, count(*) AS n, sum(w * y) AS pos, sum(w * (1 - y)) AS neg FROM w GROUP BY ALL),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_version, epoch ORDER BY p
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c)
SELECT model_version, epoch, CAST(sum(n) AS BIGINT) AS n,
  CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL ELSE sum(pos * (below + neg / 2)) / (sum(pos) * sum(neg)) END AS auc
FROM r GROUP BY model_version, epoch
"""
