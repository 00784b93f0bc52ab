"""Feature statistics and fitted state of the sample jobs, as runnable plans.

Each plan takes ``(spark, data_dir)``, where ``data_dir`` holds the Parquet
tables, and returns a DataFrame.  Train rows are the distinct, filled
impressions of the training date range; test rows those of the test range.
The ``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickspark.functions.missing import fill_missing, impute, is_valid_number, sentinel_to_zero
from clickspark.operators import encoders, stats
from clickspark.plans.common import (DISTINCT_SQL, FILLED_SQL, SPLIT_SQL, TRAIN_SQL, all_rows,
                                     fresh_dir, impressions, samples, train_rows)
from clickspark.sources.impressions import impression_scan as scan_impressions
from clickspark.sources.state import StateStore, save_json_lists, save_json_vocabulary
from clickspark.plans.common import table_path
from clickspark.spec import (CATEGORICAL, CONTINUOUS, NUMERIC_COLUMNS, QUANTILE_FEATURES,
                             SAMPLE_COLUMNS, SENTINEL, TEST_DATES, TRAIN_DATES)


# ------------------------------------------------------------------ scan and split

def impression_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct, filled impressions of the whole sample range (train and test)."""
    impressions(spark, data_dir)
    return scan_impressions(spark, table_path(data_dir, "impression_log"),
                            TRAIN_DATES[0], TEST_DATES[1], SAMPLE_COLUMNS)


IMPRESSION_SCAN_SQL = f"""
SELECT trace_id, dt, label, passenger_id, item_id, cate_id, poi, day_of_week, age_level,
       gender, order_cnt, amount, coupon_rate, city_tier, hist_items, hist_cates, neg_items, neg_cates
FROM ({FILLED_SQL}) WHERE dt BETWEEN '20191004' AND '20191017'
"""


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sample's split by arrival date, written partitioned by split and read back."""
    rows = samples(spark, data_dir, ["trace_id", "dt"], fill=False).select("trace_id", "dt", "split")
    out = fresh_dir(spark, "time_split")
    rows.write.mode("overwrite").partitionBy("split").parquet(out)
    return spark.read.parquet(out).select("trace_id", "dt", "split")


TIME_SPLIT_SQL = f"SELECT trace_id, dt, split FROM ({SPLIT_SQL})"


def fill_missing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct impression with numeric NULL and NaN replaced by the sentinel."""
    rows = all_rows(spark, data_dir, ["trace_id", *NUMERIC_COLUMNS])
    return fill_missing(rows)


FILL_MISSING_SQL = f"""
SELECT trace_id, passenger_id, item_id, cate_id, gender, order_cnt, amount, coupon_rate, city_tier
FROM ({FILLED_SQL})
"""


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance per split."""
    return stats.label_counts(samples(spark, data_dir, ["trace_id", "dt", "label"]))


LABEL_COUNTS_SQL = f"SELECT split, label, count(*) AS n FROM ({SPLIT_SQL}) GROUP BY split, label"


# ------------------------------------------------------------------ missing values

def sentinel_to_zero_query(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = all_rows(spark, data_dir, ["trace_id", *CONTINUOUS], fill=True)
    return rows.select("trace_id", *[sentinel_to_zero(c).alias(c) for c in CONTINUOUS])


SENTINEL_TO_ZERO_SQL = f"""
SELECT trace_id,
  CASE WHEN amount = -999 THEN 0.0 ELSE amount END AS amount,
  CASE WHEN coupon_rate = -999 THEN 0.0 ELSE coupon_rate END AS coupon_rate,
  CASE WHEN city_tier = -999 THEN 0.0 ELSE city_tier END AS city_tier
FROM ({FILLED_SQL})
"""


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training means (missing counted as 0), saved, then imputed in both splits."""
    fitted = stats.continuous_stats(train_rows(spark, data_dir, ["trace_id", "dt", *CONTINUOUS]), CONTINUOUS)
    store = StateStore(spark, fresh_dir(spark, "impute_mean"))
    means = store.put("means", fitted.select("feature", "mean"))
    mean_of = {r["feature"]: r["mean"] for r in means.collect()}
    rows = samples(spark, data_dir, ["trace_id", "dt", *CONTINUOUS])
    return rows.select("trace_id", "split", *[impute(c, mean_of[c]).alias(c) for c in CONTINUOUS])


IMPUTE_MEAN_SQL = f"""
WITH m AS (
  SELECT avg(CASE WHEN amount = -999 THEN 0 ELSE amount END) AS amount,
         avg(CASE WHEN coupon_rate = -999 THEN 0 ELSE coupon_rate END) AS coupon_rate,
         avg(CASE WHEN city_tier = -999 THEN 0 ELSE city_tier END) AS city_tier
  FROM ({TRAIN_SQL}))
SELECT s.trace_id, s.split,
  CASE WHEN s.amount = -999 THEN m.amount ELSE s.amount END AS amount,
  CASE WHEN s.coupon_rate = -999 THEN m.coupon_rate ELSE s.coupon_rate END AS coupon_rate,
  CASE WHEN s.city_tier = -999 THEN m.city_tier ELSE s.city_tier END AS city_tier
FROM ({SPLIT_SQL}) s, m
"""


def drop_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions whose bucketing inputs are all numbers (not NULL, not NaN)."""
    rows = all_rows(spark, data_dir, ["trace_id", *CONTINUOUS])
    valid = is_valid_number("amount") & is_valid_number("coupon_rate") & is_valid_number("city_tier")
    return rows.where(valid).select("trace_id")


DROP_INVALID_ROWS_SQL = f"""
SELECT trace_id FROM ({DISTINCT_SQL})
WHERE amount IS NOT NULL AND NOT isnan(amount)
  AND coupon_rate IS NOT NULL AND NOT isnan(coupon_rate)
  AND city_tier IS NOT NULL AND NOT isnan(city_tier)
"""


# ------------------------------------------------------------------ statistics

def _train_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.continuous_stats(train_rows(spark, data_dir, ["trace_id", "dt", *CONTINUOUS]), CONTINUOUS)


def drop_constant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.constant_feature_report(_train_stats(spark, data_dir))


def _per_feature_sql(select_one: str, features=CONTINUOUS) -> str:
    parts = [select_one.format(f=f) for f in features]
    return "\nUNION ALL\n".join(parts)


DROP_CONSTANT_FEATURES_SQL = f"""
WITH t AS ({TRAIN_SQL}),
r AS ({_per_feature_sql("SELECT '{f}' AS feature, min(CASE WHEN {f} <> -999 THEN {f} END) AS lo, max({f}) AS hi FROM t")})
SELECT feature, coalesce(lo < hi, false) AS kept,
  CASE WHEN lo < hi THEN NULL WHEN lo IS NULL THEN 'all_missing' ELSE 'constant' END AS reason
FROM r
"""


MULTI_AGG_COLUMNS = ["amount", "coupon_rate", "city_tier", "gender", "order_cnt"]


def multi_column_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = train_rows(spark, data_dir, ["trace_id", "dt", *MULTI_AGG_COLUMNS])
    return stats.multi_column_agg(rows, MULTI_AGG_COLUMNS)


MULTI_COLUMN_AGG_SQL = "WITH t AS (" + TRAIN_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, '{a}' AS agg, CAST({a}({c}) AS DOUBLE) AS value FROM t"
    for c in MULTI_AGG_COLUMNS for a in ["min", "max", "avg", "sum", "count"])


def feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train_stats(spark, data_dir).select("feature", "mean", "mean_excluding_missing")


FEATURE_MEANS_SQL = f"""
WITH t AS ({TRAIN_SQL})
{_per_feature_sql("SELECT '{f}' AS feature, avg(CASE WHEN {f} = -999 THEN 0 ELSE {f} END) AS mean, avg(CASE WHEN {f} <> -999 THEN {f} END) AS mean_excluding_missing FROM t")}
"""


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train_stats(spark, data_dir).select("feature", "min_value", "max_value")


FEATURE_RANGES_SQL = f"""
WITH t AS ({TRAIN_SQL})
{_per_feature_sql("SELECT '{f}' AS feature, min(CASE WHEN {f} <> -999 THEN {f} END) AS min_value, max({f}) AS max_value FROM t")}
"""


def feature_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaler divisors, saved as scaler state and returned from the saved table."""
    store = StateStore(spark, fresh_dir(spark, "scaler"))
    return store.put("stddev", _train_stats(spark, data_dir).select("feature", "stddev"))


FEATURE_STDDEV_SQL = f"""
WITH t AS ({TRAIN_SQL})
{_per_feature_sql("SELECT '{f}' AS feature, stddev_samp(CASE WHEN {f} = -999 THEN 0 ELSE {f} END) AS stddev FROM t")}
"""


def equal_width_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width edges from training ranges; saved as a table and as JSON."""
    splits = stats.equal_width_splits(_train_stats(spark, data_dir))
    store = StateStore(spark, fresh_dir(spark, "equal_width"))
    saved = store.put("splits", splits)
    save_json_lists(saved, "feature", "splits", store.path("splits_json"))
    return saved


EQUAL_WIDTH_SPLITS_SQL = f"""
WITH t AS ({TRAIN_SQL}),
r AS ({_per_feature_sql("SELECT '{f}' AS feature, min(CASE WHEN {f} <> -999 THEN {f} END) AS lo, max({f}) AS hi FROM t")}),
k AS (SELECT feature, lo, hi, CASE WHEN lo >= 0 AND hi <= 1 THEN 10 ELSE 50 END AS n FROM r WHERE lo < hi)
SELECT feature, CAST(n AS INTEGER) AS n_steps,
  list_concat(['-infinity'::DOUBLE],
              list_transform(range(0, n), lambda i: lo + i * ((hi - lo) / n)),
              [hi, 'infinity'::DOUBLE]) AS splits
FROM k
"""


def quantile_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 20-quantile edges of the training rows, saved as JSON."""
    rows = train_rows(spark, data_dir, ["trace_id", "dt", *QUANTILE_FEATURES])
    splits = stats.approx_quantile_splits(rows, QUANTILE_FEATURES)
    store = StateStore(spark, fresh_dir(spark, "quantile"))
    saved = store.put("splits", splits)
    save_json_lists(saved, "feature", "splits", store.path("splits_json"))
    return saved


def quantile_splits_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = train_rows(spark, data_dir, ["trace_id", "dt", *QUANTILE_FEATURES])
    return stats.exact_quantile_splits(rows, QUANTILE_FEATURES)


QUANTILE_SPLITS_EXACT_SQL = f"""
WITH t AS ({TRAIN_SQL}),
v AS ({_per_feature_sql("SELECT '{f}' AS feature, {f} AS value FROM t", QUANTILE_FEATURES)}),
c AS (SELECT feature, value, count(*) AS cnt FROM v GROUP BY feature, value),
r AS (SELECT feature, value, cnt,
        sum(cnt) OVER (PARTITION BY feature ORDER BY value) - cnt AS before,
        sum(cnt) OVER (PARTITION BY feature) AS n FROM c),
e AS (SELECT feature, value FROM r
      WHERE floor(before * 20 / n) + 1 <= least(floor((before + cnt) * 20 / n), 19))
SELECT feature, list_concat(['-infinity'::DOUBLE], list_sort(list(value)), ['infinity'::DOUBLE]) AS splits
FROM e GROUP BY feature
"""


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training vocabulary of each categorical field, saved as JSON as well."""
    vocab = stats.vocabulary(train_rows(spark, data_dir, ["trace_id", "dt", *CATEGORICAL]), CATEGORICAL)
    store = StateStore(spark, fresh_dir(spark, "vocabulary"))
    saved = store.put("vocabulary", vocab)
    save_json_vocabulary(saved, store.path("vocabulary_json"))
    return saved


def _vocab_sql(source: str) -> str:
    unions = "\nUNION\n".join(
        f"SELECT '{f}' AS field, CAST({f} AS VARCHAR) AS value FROM t" for f in CATEGORICAL)
    return f"""
WITH t AS ({source}),
v AS ({unions})
SELECT field, value,
  CAST(row_number() OVER (PARTITION BY field ORDER BY value ASC NULLS FIRST) - 1 AS INTEGER) AS pos
FROM v
"""


VOCABULARY_SQL = _vocab_sql(TRAIN_SQL)


BUCKET_FIELDS = [f"bucket_{c}" for c in CONTINUOUS]


def fit_bucketed_dictionary(spark: SparkSession, train: DataFrame):
    """Edges, vocabulary and feature dictionary of the bucketed index/value samples."""
    splits = stats.equal_width_splits(stats.continuous_stats(train, CONTINUOUS))
    edges = encoders.splits_map(splits)
    vocab = stats.vocabulary(train, CATEGORICAL)
    bucket_fields = [f"bucket_{c}" for c in CONTINUOUS if c in edges]
    sizes = {f"bucket_{c}": len(edges[c]) - 1 for c in CONTINUOUS if c in edges}
    order = bucket_fields + CATEGORICAL
    dictionary = encoders.feature_dictionary(spark, vocab, order, sizes)
    return splits, edges, vocab, order, dictionary


def feature_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dictionary of the bucketed index/value samples, saved with its field order."""
    train = train_rows(spark, data_dir, ["trace_id", "dt", *CONTINUOUS, *CATEGORICAL])
    _, _, _, order, dictionary = fit_bucketed_dictionary(spark, train)
    store = StateStore(spark, fresh_dir(spark, "feature_index"))
    saved = store.put("dictionary", dictionary)
    store.put_text("field_order", ", ".join(order))
    return saved


FEATURE_INDEX_SQL = f"""
WITH t AS ({TRAIN_SQL}),
r AS ({_per_feature_sql("SELECT 'bucket_{f}' AS field, min(CASE WHEN {f} <> -999 THEN {f} END) AS lo, max({f}) AS hi FROM t")}),
b AS (SELECT field, CASE WHEN lo >= 0 AND hi <= 1 THEN 10 ELSE 50 END + 2 AS n FROM r WHERE lo < hi),
voc AS ({_vocab_sql(TRAIN_SQL)}),
slots AS (
  SELECT field, CAST(v AS VARCHAR) AS value, v AS pos FROM b, range(0, n) t(v)
  UNION ALL SELECT field, value, pos FROM voc),
fields AS (
  SELECT field, count(*) AS n,
    CASE field WHEN 'bucket_amount' THEN 0 WHEN 'bucket_coupon_rate' THEN 1 WHEN 'bucket_city_tier' THEN 2
      WHEN 'age_level' THEN 3 WHEN 'day_of_week' THEN 4 WHEN 'poi' THEN 5 WHEN 'gender' THEN 6
      WHEN 'order_cnt' THEN 7 WHEN 'cate_id' THEN 8 END AS ord
  FROM slots GROUP BY field),
placed AS (
  SELECT field, n, CAST(row_number() OVER (ORDER BY ord) - 1 AS INTEGER) AS field_pos,
         coalesce(sum(n + 1) OVER (ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM fields)
SELECT s.field, p.field_pos, s.value, false AS is_unknown, CAST(p.off + s.pos AS BIGINT) AS index
FROM slots s JOIN placed p USING (field)
UNION ALL
SELECT field, field_pos, NULL, true, CAST(off + n AS BIGINT) FROM placed
"""


# ------------------------------------------------------------------ bucketing

def _bucketed(spark: SparkSession, data_dir: str, extra=()) -> tuple[DataFrame, dict]:
    rows = samples(spark, data_dir, ["trace_id", "dt", *CONTINUOUS, *extra])
    train = rows.where(F.col("split") == "train")
    edges = encoders.splits_map(stats.equal_width_splits(stats.continuous_stats(train, CONTINUOUS)))
    cols = [encoders.bucket_of(c, edges[c], SENTINEL).alias(f"bucket_{c}") if c in edges
            else F.lit(None).cast("bigint").alias(f"bucket_{c}") for c in CONTINUOUS]
    return rows.select("trace_id", "split", *cols, *extra), edges


def bucketize_equal_width(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bucketed(spark, data_dir)[0]


def _bucket_sql(f: str) -> str:
    return (f"CASE WHEN e_{f}.splits IS NULL THEN NULL WHEN s.{f} = -999 THEN 0 ELSE "
            f"CAST(len(list_filter(e_{f}.splits, lambda x: x <= s.{f})) - 1 AS BIGINT) END AS bucket_{f}")


BUCKETIZE_EQUAL_WIDTH_SQL = f"""
WITH s AS ({SPLIT_SQL}),
e AS ({EQUAL_WIDTH_SPLITS_SQL})
SELECT s.trace_id, s.split,
  {", ".join(_bucket_sql(f) for f in CONTINUOUS)}
FROM s
{" ".join(f"LEFT JOIN e e_{f} ON e_{f}.feature = '{f}'" for f in CONTINUOUS)}
"""


def bucketize_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact training-quantile buckets of amount and coupon_rate in both splits."""
    rows = samples(spark, data_dir, ["trace_id", "dt", *QUANTILE_FEATURES])
    edges = encoders.splits_map(stats.exact_quantile_splits(rows.where(F.col("split") == "train"),
                                                            QUANTILE_FEATURES))
    return rows.select("trace_id", "split",
                       *[encoders.bucket_of(c, edges[c]).alias(c) for c in QUANTILE_FEATURES])


BUCKETIZE_QUANTILE_SQL = f"""
WITH s AS ({SPLIT_SQL}),
e AS ({QUANTILE_SPLITS_EXACT_SQL})
SELECT s.trace_id, s.split,
  {", ".join(f"CAST(len(list_filter(e_{f}.splits, lambda x: x <= s.{f})) - 1 AS BIGINT) AS {f}" for f in QUANTILE_FEATURES)}
FROM s
{" ".join(f"JOIN e e_{f} ON e_{f}.feature = '{f}'" for f in QUANTILE_FEATURES)}
"""
