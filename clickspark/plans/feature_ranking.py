"""How well columns, and crosses of two, predict clicks on later days.

Helps to choose the feature and cross lists of the sample jobs before any model
is trained: each value is scored with its click rate on the training days.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickspark.operators import encoders, metrics, stats
from clickspark.operators.ranking import running_totals
from clickspark.plans.common import SPLIT_SQL, samples
from clickspark.plans.features import BUCKETIZE_QUANTILE_SQL
from clickspark.spec import QUANTILE_FEATURES

RANKED_COLUMNS = ["passenger_id", "item_id", "cate_id", "poi", "day_of_week", "age_level", "gender", "order_cnt",
                  "amount", "coupon_rate", "city_tier"]


def rank_crosses(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``feature_a, feature_b, n_values, test_auc`` for every unordered pair of ``columns``.

    ``rows`` has ``split`` ('train' or 'test'), ``label`` and the columns, and is read twice.
    A column with itself stands for the column alone.  Values are compared as text; NULL is
    a value of its own.  A test row gets the click rate of the training rows with its value,
    or that of all training rows.  ``test_auc`` is NULL without training rows or when the
    test rows lack clicks or non-clicks.

    Training and test rows are counted by value in one aggregate, so no test row has to look
    up its rate, and the counts of frequent values are combined before the shuffle.
    """
    pairs = list(combinations_with_replacement(sorted(columns), 2))
    train, click = F.col("split") == "train", F.col("label") == 1
    overall = rows.where(train).agg(F.avg("label")).first()[0]

    crosses = F.explode(F.array(*[
        F.struct(F.lit(k).alias("pair"), F.col(a).cast("string").alias("a"),
                 (F.col(b) if a != b else F.lit(None)).cast("string").alias("b")) for k, (a, b) in enumerate(pairs)]))
    by_value = rows.select("split", "label", crosses.alias("cross")).groupBy("cross.pair", "cross.a", "cross.b").agg(
        F.count_if(train).alias("seen"), F.count_if(train & click).alias("clicks"),
        F.count_if(~train & click).alias("pos"), F.count_if(~train & ~click).alias("neg"))
    rate = F.when(F.col("seen") > 0, F.col("clicks") / F.col("seen")).otherwise(F.lit(overall).cast("double"))
    by_rate = by_value.groupBy("pair", rate.alias("score")).agg(
        F.count_if(F.col("seen") > 0).alias("n_values"), F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    ranked = running_totals(by_rate, ["pair"], ["score"], ["pos", "neg"])

    values = ranked.groupBy("pair").agg(F.sum("n_values").alias("n_values"))
    found = values.join(metrics.exact_areas(ranked, ["pair"]), "pair")
    names = rows.sparkSession.createDataFrame([(k, a, b) for k, (a, b) in enumerate(pairs)],
                                              "pair int, feature_a string, feature_b string")
    n_values = F.coalesce("n_values", F.lit(0))
    return names.join(found, "pair", "left").select("feature_a", "feature_b", n_values.alias("n_values"),
                                                    F.when(n_values > 0, F.col("auc")).alias("test_auc"))


def rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test AUC of every sample column and every cross of two; amounts and rates by training quantile."""
    rows = samples(spark, data_dir, ["trace_id", "dt", "label", *RANKED_COLUMNS]).checkpoint()
    edges = encoders.splits_map(stats.exact_quantile_splits(rows.where("split = 'train'"), QUANTILE_FEATURES))
    bucketed = rows.withColumns({c: encoders.bucket_of(c, edges.get(c, [])) for c in QUANTILE_FEATURES})
    return rank_crosses(bucketed, RANKED_COLUMNS)


def _pair_sql(a: str, b: str) -> str:
    return f"""
SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) FILTER (WHERE split = 'train') OVER v AS seen,
  avg(label) FILTER (WHERE split = 'train') OVER v AS rate, row_number() OVER v AS place, split, label
FROM r WINDOW v AS (PARTITION BY {a}, {b})"""


RANK_FEATURES_SQL = f"""
WITH r AS (SELECT s.* EXCLUDE (amount, coupon_rate), b.amount, b.coupon_rate
           FROM ({SPLIT_SQL}) s JOIN ({BUCKETIZE_QUANTILE_SQL}) b USING (trace_id)),
v AS ({" UNION ALL ".join(_pair_sql(a, b) for a, b in combinations_with_replacement(sorted(RANKED_COLUMNS), 2))}),
s AS (SELECT feature_a, feature_b, label, coalesce(rate, (SELECT avg(label) FROM r WHERE split = 'train')) AS score
      FROM v WHERE split = 'test'),
k AS (SELECT *, rank() OVER w + (count(*) OVER (PARTITION BY feature_a, feature_b, score) - 1) / 2.0 AS place
      FROM s WINDOW w AS (PARTITION BY feature_a, feature_b ORDER BY score)),
t AS (SELECT feature_a, feature_b, sum(label) AS p, sum(1 - label) AS n, sum(place * label) AS places FROM k GROUP BY ALL),
c AS (SELECT feature_a, feature_b, count(*) FILTER (WHERE seen > 0 AND place = 1) AS n_values FROM v GROUP BY ALL)
SELECT feature_a, feature_b, n_values,
  CASE WHEN n_values > 0 AND p > 0 AND n > 0 THEN (places - p * (p + 1) / 2) / (p * n) END AS test_auc
FROM c LEFT JOIN t USING (feature_a, feature_b)
"""
