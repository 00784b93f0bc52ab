"""Fitted statistics of the sample jobs: one pass over the training rows each.

Every statistic here is an aggregate with a map-side partial stage, so a hot
value or key (one busy account, one popular category) is combined before the
shuffle.  Results are small tables with one row per feature (or per feature
value for vocabularies), which later steps read back as fitted state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickspark.functions.missing import sentinel_to_zero
from clickspark.functions.text import value_text
from clickspark.operators.ranking import dense_positions, running_totals
from clickspark.spec import QUANTILE_BUCKETS, QUANTILE_RELATIVE_ERROR, SENTINEL

_AGGREGATES = {
    "min": F.min,
    "max": F.max,
    "avg": F.avg,
    "sum": F.sum,
    "count": F.count,
    "stddev": F.stddev_samp,
}


def _long(agg_row: DataFrame, rows: list[Column]) -> DataFrame:
    """Turn one wide aggregate row into one row per struct in ``rows``."""
    return agg_row.select(F.inline(F.array(*rows)))


def multi_column_agg(df: DataFrame, columns: Sequence[str],
                     aggregates: Sequence[str] = ("min", "max", "avg", "sum", "count")) -> DataFrame:
    """The same aggregates over many columns in one pass: ``feature, agg, value``."""
    exprs = [_AGGREGATES[a](F.col(c)).cast("double").alias(f"{a}__{c}")
             for c in columns for a in aggregates]
    rows = [F.struct(F.lit(c).alias("feature"), F.lit(a).alias("agg"),
                     F.col(f"{a}__{c}").alias("value"))
            for c in columns for a in aggregates]
    return _long(df.agg(*exprs), rows)


def continuous_stats(df: DataFrame, features: Sequence[str], sentinel: float = SENTINEL) -> DataFrame:
    """Per-feature training statistics in a single pass.

    ``mean`` counts the sentinel as 0; ``mean_excluding_missing`` skips it;
    ``min_value`` is the smallest value other than the sentinel, ``max_value``
    the largest value; ``stddev`` is the sample deviation with the sentinel
    counted as 0 (the scaler's divisor); ``n`` the row count.
    """
    exprs = []
    for f in features:
        x = F.col(f).cast("double")
        present = F.when(x != F.lit(float(sentinel)), x)
        exprs += [
            F.avg(sentinel_to_zero(f, sentinel)).alias(f"mean__{f}"),
            F.avg(present).alias(f"meanx__{f}"),
            F.min(present).alias(f"min__{f}"),
            F.max(x).alias(f"max__{f}"),
            F.stddev_samp(sentinel_to_zero(f, sentinel)).alias(f"std__{f}"),
            F.count(F.lit(1)).alias(f"n__{f}"),
        ]
    rows = [F.struct(F.lit(f).alias("feature"),
                     F.col(f"mean__{f}").alias("mean"),
                     F.col(f"meanx__{f}").alias("mean_excluding_missing"),
                     F.col(f"min__{f}").alias("min_value"),
                     F.col(f"max__{f}").alias("max_value"),
                     F.col(f"std__{f}").alias("stddev"),
                     F.col(f"n__{f}").alias("n"))
            for f in features]
    return _long(df.agg(*exprs), rows)


def constant_feature_report(stats: DataFrame) -> DataFrame:
    """Which features take part in equal-width bucketing, and why not."""
    lo, hi = F.col("min_value"), F.col("max_value")
    kept = lo.isNotNull() & (lo < hi)
    reason = (F.when(kept, F.lit(None).cast("string"))
              .when(lo.isNull(), F.lit("all_missing"))
              .otherwise(F.lit("constant")))
    return stats.select("feature", kept.alias("kept"), reason.alias("reason"))


def equal_width_splits(stats: DataFrame) -> DataFrame:
    """Equal-width edges from training ranges: ``feature, n_steps, splits``.

    ``n`` is 10 when the range lies within [0, 1], else 50.  Edges are
    -inf, ``min + i * ((max - min) / n)`` for i = 0..n-1, exactly ``max``, +inf.
    Features without a range (all missing, or constant) give no row.
    """
    lo, hi = F.col("min_value"), F.col("max_value")
    n = F.when((lo >= 0) & (hi <= 1), F.lit(10)).otherwise(F.lit(50))
    steps = F.transform(F.sequence(F.lit(0), n - 1),
                        lambda i: lo + i.cast("double") * ((hi - lo) / n.cast("double")))
    splits = F.concat(F.array(F.lit(float("-inf"))), steps, F.array(hi, F.lit(float("inf"))))
    return (stats.where(lo.isNotNull() & (lo < hi))
                 .select("feature", n.cast("int").alias("n_steps"), splits.alias("splits")))


def _unpivot(df: DataFrame, features: Sequence[str], value: callable) -> DataFrame:
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), value(f).alias("value")) for f in features])))


def approx_quantile_splits(df: DataFrame, features: Sequence[str],
                           buckets: int = QUANTILE_BUCKETS,
                           relative_error: float = QUANTILE_RELATIVE_ERROR) -> DataFrame:
    """Approximate quantile edges ``feature, splits`` in one sketch pass.

    The sketch's rank error is ten times tighter than ``relative_error``;
    returned edges are values present in the column.  Repeated edges merge and
    the ends are infinite.
    """
    probs = [i / buckets for i in range(1, buckets)]
    accuracy = int(round(10 / relative_error))
    exprs = [F.percentile_approx(F.col(f).cast("double"), probs, accuracy).alias(f) for f in features]
    wide = df.agg(*exprs)
    rows = [F.struct(F.lit(f).alias("feature"), F.col(f).alias("edges")) for f in features]
    return _long(wide, rows).select(
        "feature",
        F.concat(F.array(F.lit(float("-inf"))), F.array_sort(F.array_distinct("edges")),
                 F.array(F.lit(float("inf")))).alias("splits"))


def exact_quantile_splits(df: DataFrame, features: Sequence[str],
                          buckets: int = QUANTILE_BUCKETS) -> DataFrame:
    """Exact quantile edges: q_i is the smallest v with at least i*n/buckets values <= v.

    Counts per distinct value, running totals over the sorted values (see
    :mod:`clickspark.operators.ranking`) and integer arithmetic select the
    edge values; no group is ever held in one task.
    """
    values = _unpivot(df, features, lambda f: F.col(f).cast("double")).where(F.col("value").isNotNull())
    counts = values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("cnt"))
    ranked = running_totals(counts, ["feature"], ["value"], ["cnt"])
    totals = ranked.groupBy("feature").agg(F.max(F.col("cnt_before") + F.col("cnt")).alias("n"))
    before, cnt, n = F.col("cnt_before"), F.col("cnt"), F.col("n")
    first_i = F.floor(before * buckets / n) + 1
    last_i = F.least(F.floor((before + cnt) * buckets / n), F.lit(buckets - 1))
    # One row per feature, so every task can hold the totals.
    edges = (ranked.join(F.broadcast(totals), "feature")
                   .where(first_i <= last_i)
                   .groupBy("feature")
                   .agg(F.array_sort(F.collect_set("value")).alias("edges")))
    listed = F.coalesce(F.col("edges"), F.array().cast("array<double>"))
    return (totals.select("feature").join(edges, "feature", "left")
                  .select("feature", F.concat(F.array(F.lit(float("-inf"))), listed,
                                              F.array(F.lit(float("inf")))).alias("splits")))


def vocabulary(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Distinct values of each field by string form: ``field, value, pos``.

    ``pos`` is the 0-based rank with NULL first, then code-point order (Spark
    compares strings by UTF-8 bytes, which is code-point order).
    """
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), value_text(f).alias("value")) for f in fields])))
    distinct = long.distinct()
    ranked = dense_positions(distinct, ["field"], ["value"])
    return ranked.select("field", "value", F.col("pos").cast("int").alias("pos"))


def label_counts(df: DataFrame, by: Sequence[str] = ("split",)) -> DataFrame:
    return df.groupBy(*by, "label").agg(F.count(F.lit(1)).alias("n"))
