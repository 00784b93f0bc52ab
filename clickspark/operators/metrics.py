"""Evaluation metrics over ``(group..., label, score)`` rows, per group.

Every metric is a grouped aggregate.  The exact ROC and PR areas need, for
each distinct score, the number of negatives (positives) scored below it:
scores are first combined per ``(group, score)`` and the counts below come
from distributed running totals, so a group of any size is never held by one
task.  The 1,000-threshold grid AUC needs at most 1,001 bins per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickspark.operators.joins import broadcast_if_small
from clickspark.operators.ranking import running_totals
from clickspark.session import work_dir

EPS = 1e-7


def _clipped(p: Column) -> Column:
    return F.least(F.greatest(p, F.lit(EPS)), F.lit(1 - EPS))


def logloss_term(y: Column, p: Column) -> Column:
    q = _clipped(p)
    return -(y * F.ln(q) + (F.lit(1) - y) * F.ln(F.lit(1.0) - q))


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def _per_group(df: DataFrame) -> DataFrame:
    """Totals per group, computed once and shipped to the rows they belong to.

    The rows stay where they are: shuffled by group, a model's scores would meet in one task.
    """
    work_dir(df.sparkSession)
    return broadcast_if_small(df.checkpoint())


def basic_metrics(df: DataFrame, groups: Sequence[str], y: str = "y", p: str = "p",
                  threshold: float = 0.5) -> DataFrame:
    """Counts, log loss, MSE, alert rates and confusion counts in one aggregate."""
    yc, pc = F.col(y).cast("double"), F.col(p)
    return df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(yc).alias("positives"),
        F.avg(logloss_term(yc, pc)).alias("logloss"),
        F.avg(F.pow(yc - pc, 2)).alias("mse"),
        _ratio(F.count_if((yc == 0) & (pc >= threshold)), F.count_if(yc == 0)).alias("false_positive_rate"),
        _ratio(F.count_if((yc == 1) & (pc >= threshold)), F.count_if(yc == 1)).alias("true_positive_rate"),
        F.count_if((yc == 1) & (pc > threshold)).alias("tp"),
        F.count_if((yc == 0) & (pc > threshold)).alias("fp"),
        F.count_if((yc == 1) == (pc > threshold)).alias("correct"),
        F.avg(yc).alias("label_mean"),
        F.avg(pc).alias("prediction_mean"))


def ranking_logloss(df: DataFrame, groups: Sequence[str], y: str = "y", p: str = "p") -> DataFrame:
    """Log loss times (1 + r), r penalising positives scored below the top negative."""
    yc = F.col(y).cast("double")
    q = _clipped(F.col(p))
    z = F.ln(q / (F.lit(1.0) - q))
    scored = df.select(*groups, yc.alias("_y"), z.alias("_z"), logloss_term(yc, F.col(p)).alias("_ll"))
    first = _per_group(scored.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.sum("_y").alias("_pos"), F.avg("_ll").alias("logloss"),
        F.max(F.when(F.col("_y") == 0, F.col("_z"))).alias("_m")))
    penal = F.pow(F.least(F.lit(0.0), F.greatest(F.lit(-100.0), F.col("_z") - F.col("_m"))), 2)
    second = scored.join(first.select(*groups, "_m"), list(groups)).groupBy(*groups).agg(
        F.sum(F.when((F.col("_y") == 1) & F.col("_m").isNotNull(), penal).otherwise(F.lit(0.0))).alias("_pen"))
    both = first.join(second, list(groups))
    r = F.when(F.col("_m").isNull(), F.lit(0.0)).otherwise(F.col("_pen") / (F.col("n") + F.col("_pos")))
    return both.select(*groups, "n", ((F.lit(1.0) + r) * F.col("logloss")).alias("ranking_logloss"))


def score_counts(df: DataFrame, groups: Sequence[str], y: str = "y", p: str = "p",
                 weight: str | None = None) -> DataFrame:
    """Positives and negatives per group and distinct score, with those below each score.

    With ``weight``, rows count by that column.
    """
    yc = F.col(y).cast("bigint")
    each = F.lit(1) if weight is None else F.col(weight).cast("double")
    per = df.groupBy(*groups, F.col(p).alias("score")).agg(
        F.sum(yc * each).alias("pos"), F.sum((F.lit(1) - yc) * each).alias("neg"))
    return running_totals(per, groups, ["score"], ["pos", "neg"])


def exact_areas(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Exact ROC AUC (ties count one half) and average precision per group."""
    totals = _per_group(counts.groupBy(*groups).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N")))
    j = counts.join(totals, list(groups))
    tp_ge = F.col("_P") - F.col("pos_before")
    fp_ge = F.col("_N") - F.col("neg_before")
    agg = j.groupBy(*groups).agg(
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") * 0.5)).alias("_num"),
        F.sum(F.col("pos") * _ratio(tp_ge, tp_ge + fp_ge)).alias("_ap"),
        F.first("_P").alias("_P"), F.first("_N").alias("_N"))
    auc = F.when((F.col("_P") > 0) & (F.col("_N") > 0),
                 F.col("_num") / (F.col("_P").cast("double") * F.col("_N").cast("double")))
    ap = F.when(F.col("_P") > 0, F.col("_ap") / F.col("_P").cast("double"))
    return agg.select(*groups, auc.alias("auc"), ap.alias("pr_auc"))


def exact_auc(df: DataFrame, groups: Sequence[str], y: str = "y", p: str = "p",
              weight: str | None = None) -> DataFrame:
    return exact_areas(score_counts(df, groups, y, p, weight), groups).select(*groups, "auc")


def grid_bin(p: Column, steps: int = 999) -> Column:
    """Index of the largest threshold i/steps (i = 0..steps) not above p; -1 below all."""
    k0 = F.floor(p * steps)
    k = (F.when((k0 + 1) / F.lit(float(steps)) <= p, k0 + 1)
         .when(k0 / F.lit(float(steps)) > p, k0 - 1).otherwise(k0))
    return F.greatest(F.lit(-1), F.least(F.lit(steps), k)).cast("int")


def grid_auc(df: DataFrame, groups: Sequence[str], y: str = "y", p: str = "p", steps: int = 999) -> DataFrame:
    """Rectangle-rule AUC over thresholds i/steps; pairs within one bin earn nothing."""
    yc = F.col(y).cast("bigint")
    bins = df.groupBy(*groups, grid_bin(F.col(p), steps).alias("bin")).agg(
        F.sum(yc).alias("pos"), F.sum(F.lit(1) - yc).alias("neg"))
    above = Window.partitionBy(*groups).orderBy(F.col("bin").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = bins.withColumn("_pos_above", F.coalesce(F.sum("pos").over(above), F.lit(0)))
    agg = ranked.groupBy(*groups).agg(
        F.sum(F.col("neg") * F.col("_pos_above")).alias("_num"),
        F.sum("pos").alias("_P"), F.sum("neg").alias("_N"), F.sum(F.col("pos") + F.col("neg")).alias("n"))
    auc = F.when((F.col("_P") > 0) & (F.col("_N") > 0),
                 F.col("_num") / (F.col("_P").cast("double") * F.col("_N").cast("double")))
    return agg.select(*groups, "n", auc.alias("auc_grid"))


def eval_report(df: DataFrame, groups: Sequence[str], y: str = "y", p: str = "p",
                threshold: float = 0.5) -> DataFrame:
    """Loss, accuracy, precision, recall, ROC and PR areas, label and score means."""
    basic = basic_metrics(df, groups, y, p, threshold)
    areas = exact_areas(score_counts(df, groups, y, p), groups)
    j = basic.join(areas, list(groups))
    return j.select(
        *groups, "n", F.col("logloss").alias("loss"),
        _ratio(F.col("correct"), F.col("n")).alias("accuracy"),
        _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _ratio(F.col("tp"), F.col("positives")).alias("recall"),
        "auc", "pr_auc", "label_mean", "prediction_mean")


def best_by(df: DataFrame, group: Sequence[str], order_key: str, metric: str) -> DataFrame:
    """Per group, the row with the highest non-NULL metric (earliest key on ties)."""
    w = Window.partitionBy(*group).orderBy(F.col(metric).desc_nulls_last(), F.col(order_key).asc())
    counts = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_count"))
    best = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return best.join(counts, list(group)).select(
        *group, F.when(F.col(metric).isNotNull(), F.col(order_key)).alias(f"best_{order_key}"),
        F.col(metric).alias(f"best_{metric}"), F.col("_count").alias("count"))
