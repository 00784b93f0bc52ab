"""Shared inputs of the query plans: table paths, sample rows and SQL fragments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickspark.session import prepare_session, run_dir
from clickspark.sources.impressions import distinct_impressions, read_impressions, split_samples
from clickspark.spec import SAMPLE_COLUMNS, TEST_DATES, TRAIN_DATES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_impressions(spark, table_path(data_dir, "impression_log"))


def all_rows(spark: SparkSession, data_dir: str, columns=SAMPLE_COLUMNS, fill: bool = False) -> DataFrame:
    """Every distinct impression, any date."""
    return distinct_impressions(impressions(spark, data_dir), columns, None, fill=fill)


def samples(spark: SparkSession, data_dir: str, columns=SAMPLE_COLUMNS, fill: bool = True) -> DataFrame:
    """Distinct impressions of the default train and test ranges, with ``split``."""
    prepare_session(spark)
    return split_samples(spark, table_path(data_dir, "impression_log"), TRAIN_DATES, TEST_DATES,
                         columns, fill=fill)


def train_rows(spark: SparkSession, data_dir: str, columns=SAMPLE_COLUMNS, fill: bool = True) -> DataFrame:
    return distinct_impressions(impressions(spark, data_dir), columns, TRAIN_DATES, fill=fill)


def fresh_dir(spark: SparkSession, name: str) -> str:
    return run_dir(spark, name)


# ------------------------------------------------------------------ SQL fragments
# DuckDB text used by the reference SQL of the queries; the views carry the
# table names.

def _fill(col: str, kind: str) -> str:
    if kind == "double":
        return f"CASE WHEN {col} IS NULL OR isnan({col}) THEN -999.0 ELSE {col} END AS {col}"
    return f"coalesce({col}, -999) AS {col}"


FILLED_COLUMNS_SQL = ",\n  ".join([
    "trace_id", "dt", "ts", "label",
    _fill("passenger_id", "bigint"), _fill("item_id", "bigint"), _fill("cate_id", "bigint"),
    "poi", "day_of_week", "age_level",
    _fill("gender", "bigint"), _fill("order_cnt", "bigint"),
    _fill("amount", "double"), _fill("coupon_rate", "double"), _fill("city_tier", "double"),
    "hist_items", "hist_cates", "neg_items", "neg_cates",
])

# Distinct impressions, filled.
FILLED_SQL = f"""
SELECT {FILLED_COLUMNS_SQL}
FROM (SELECT DISTINCT ON (trace_id) * FROM impression_log)
"""

# Distinct impressions, not filled.
DISTINCT_SQL = "SELECT DISTINCT ON (trace_id) * FROM impression_log"

# Filled samples of both ranges with their split.
SPLIT_SQL = f"""
SELECT *, CASE WHEN dt <= '20191014' THEN 'train' ELSE 'test' END AS split
FROM ({FILLED_SQL})
WHERE dt BETWEEN '20191004' AND '20191017'
"""

TRAIN_SQL = f"SELECT * FROM ({SPLIT_SQL}) WHERE split = 'train'"


def hash_sql(text: str) -> str:
    """DuckDB form of the stable hash of a text expression."""
    return f"('0x' || substr(md5({text}), 1, 15))::BIGINT"


def text_sql(col: str) -> str:
    return f"coalesce(CAST({col} AS VARCHAR), 'None')"
