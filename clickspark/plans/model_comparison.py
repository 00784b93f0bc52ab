"""Whether one served model ranks clicks better than another, or the difference may be chance.

The difference of two ROC areas on the same impressions is a mean over clicks and over
non-clicks of how much better each one is placed.  Its standard error follows from the
spread of these placements.  One passenger's impressions are not independent, so their
parts are added up before they are squared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickspark.operators import metrics
from clickspark.operators.joins import broadcast_if_small
from clickspark.plans.evaluation import SELECT_BEST_EPOCH_SQL, best_epochs, eval_rows

PAIR = ["model_a", "model_b"]


def _placed(rows: DataFrame, side: str) -> DataFrame:
    """Add ``place_<side>``: the share of the other class that the model ranks on the right side of the row."""
    score = f"score_{side}"
    counts = metrics.score_counts(rows, PAIR, "y", score)
    clicks, others = F.col("clicks").cast("double"), F.col("others").cast("double")
    place = (F.when(F.col("y") == 1, F.try_divide(F.col("neg_before") + F.col("neg") / 2, others))
             .otherwise(F.try_divide(clicks - F.col("pos_before") - F.col("pos") / 2, clicks)))
    below = counts.withColumnRenamed("score", score)
    return (rows.join(broadcast_if_small(below), [*PAIR, score])
            .select(*rows.columns, place.alias(f"place_{side}")))


def _pairs(models: DataFrame) -> DataFrame:
    """Every pair of the few model names, the smaller one first."""
    names = models.agg(F.sort_array(F.collect_set("model_version")).alias("names"))
    return (names.select("names", F.explode("names").alias("model_a"))
            .select("model_a", F.explode(F.filter("names", lambda n: n > F.col("model_a"))).alias("model_b")))


def compare(rows: DataFrame) -> DataFrame:
    """``model_a, model_b, n, auc_a, auc_b, diff, se`` for every pair of models.

    ``rows`` has one row per ``model_version`` and ``trace_id`` with ``y``, ``p`` and
    ``passenger_id``, and is read several times.  Only impressions that both models scored
    count.  Without clicks or without non-clicks among them, all but ``n`` is NULL.  A row
    without a passenger stands alone.
    """
    first = rows.select("trace_id", "passenger_id", "y", F.col("model_version").alias("model_a"), F.col("p").alias("score_a"))
    second = rows.select("trace_id", F.col("model_version").alias("model_b"), F.col("p").alias("score_b"))
    both = first.join(second, "trace_id").where("model_a < model_b").checkpoint()
    totals = both.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("y") == 1).alias("clicks"),
                                     F.count_if(F.col("y") == 0).alias("others")).checkpoint()
    placed = _placed(_placed(both.join(broadcast_if_small(totals), PAIR), "a"), "b").checkpoint()

    def area(side: str) -> Column:
        return F.avg(F.when(F.col("y") == 1, F.col(f"place_{side}"))).alias(f"auc_{side}")

    areas = placed.groupBy(*PAIR).agg(area("a"), area("b")).withColumn("diff", F.col("auc_b") - F.col("auc_a")).checkpoint()
    own_class = F.when(F.col("y") == 1, F.col("clicks")).otherwise(F.col("others"))
    part = (F.col("place_b") - F.col("place_a") - F.col("diff")) / own_class
    alone = F.when(F.col("passenger_id").isNull(), F.col("trace_id"))
    by_passenger = (placed.join(broadcast_if_small(areas), PAIR)
                    .groupBy(*PAIR, "passenger_id", alone.alias("alone")).agg(F.sum(part).alias("part")))
    errors = by_passenger.groupBy(*PAIR).agg(F.sqrt(F.sum(F.col("part") * F.col("part"))).alias("se"))

    complete = (F.col("clicks") > 0) & (F.col("others") > 0)
    return (_pairs(rows).join(totals, PAIR, "left").join(areas, PAIR, "left").join(errors, PAIR, "left")
            .select(*PAIR, F.coalesce("n", F.lit(0)).alias("n"),
                    *[F.when(complete, F.col(c)).alias(c) for c in ("auc_a", "auc_b", "diff", "se")]))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs of served models, each with the epoch that ranks clicks best."""
    rows = eval_rows(spark, data_dir, extra=("trace_id", "passenger_id"), reused=True)
    best = best_epochs(rows).select("model_version", F.col("best_epoch").alias("epoch")).where("epoch IS NOT NULL")
    return compare(rows.join(broadcast_if_small(best.checkpoint()), ["model_version", "epoch"]).checkpoint())


def _place_sql(side: str) -> str:
    """Average over the rows ``o`` of the other class: 1 if ranked on the right side, one half for ties."""
    return (f"avg(CASE WHEN x.{side} = o.{side} THEN 0.5 "
            f"WHEN (x.{side} > o.{side}) = (x.y = 1) THEN 1.0 ELSE 0.0 END) AS place_{side}")


COMPARE_MODELS_SQL = f"""
WITH s AS (
  SELECT model_version, trace_id, i.label AS y, score, passenger_id
  FROM (SELECT DISTINCT ON (trace_id, model_version, epoch) * FROM served_scores) s
  JOIN (SELECT DISTINCT ON (trace_id) * FROM impression_log) i USING (trace_id)
  JOIN ({SELECT_BEST_EPOCH_SQL}) b USING (model_version)
  WHERE s.epoch = b.best_epoch AND NOT isnan(score)),
r AS (SELECT a.model_version AS model_a, b.model_version AS model_b, trace_id, a.y, a.passenger_id, a.score AS a, b.score AS b
      FROM s a JOIN s b USING (trace_id) WHERE a.model_version < b.model_version),
p AS (SELECT x.model_a, x.model_b, x.trace_id, x.passenger_id, x.y, {_place_sql("a")}, {_place_sql("b")}
      FROM r x JOIN r o ON x.model_a = o.model_a AND x.model_b = o.model_b AND x.y <> o.y GROUP BY ALL),
g AS (SELECT model_a, model_b, count(*) AS n, avg(place_a) FILTER (WHERE y = 1) AS auc_a,
        avg(place_b) FILTER (WHERE y = 1) AS auc_b, sum(y) AS clicks FROM p GROUP BY ALL),
u AS (SELECT model_a, model_b, sum((place_b - place_a - (auc_b - auc_a)) / CASE WHEN y = 1 THEN clicks ELSE n - clicks END) AS u
      FROM p JOIN g USING (model_a, model_b)
      GROUP BY model_a, model_b, passenger_id, CASE WHEN passenger_id IS NULL THEN trace_id END)
SELECT model_a, model_b, n, auc_a, auc_b, auc_b - auc_a AS diff, sqrt(sum(u * u)) AS se
FROM g JOIN u USING (model_a, model_b) GROUP BY ALL
"""
