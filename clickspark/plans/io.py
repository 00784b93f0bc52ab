"""Sample files: TSV, TFRecord and LIBSVM reading and writing, file selection
and resharding.

Each plan takes ``(spark, data_dir)``.  Sinks write into a fresh folder below
the shared work folder and return what reading the files back gives, so the
round trip itself is what the plan checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickspark.operators.ranking import dense_positions
from clickspark.plans.common import fresh_dir, table
from clickspark.plans.samples import (DIN_COLUMNS, SCALED_FIELDS, TEST_DATES, TRAIN_DATES,
                                      WIDE_DEEP_COLUMNS, _rows, run_deepfm_scaled, run_din_samples,
                                      run_wide_deep)
from clickspark.sources.files import select_files
from clickspark.sources.libsvm import count_records, parse_libsvm_lines
from clickspark.sources.tfrecord import count_tfrecords, read_tfrecords, write_tfrecords
from clickspark.sources.tsv import parse_tsv_lines, read_tsv

SPLITS = ("train", "test")


def _read_splits(root: str, read) -> DataFrame:
    parts = [read(f"{root}/{s}").withColumn("split", F.lit(s)) for s in SPLITS]
    return parts[0].unionByName(parts[1])


# ------------------------------------------------------------------ TSV

WIDE_DEEP_FILE_SCHEMA = T.StructType([
    T.StructField("trace_id", T.StringType()), T.StructField("label", T.DoubleType()),
    T.StructField("age_level", T.StringType()), T.StructField("day_of_week", T.StringType()),
    T.StructField("poi", T.StringType()), T.StructField("gender", T.LongType()),
    T.StructField("order_cnt", T.LongType()), T.StructField("cate_id", T.LongType()),
    T.StructField("amount_original", T.DoubleType()),
    T.StructField("coupon_rate_original", T.DoubleType()),
    T.StructField("city_tier_original", T.DoubleType()),
    T.StructField("amount", T.FloatType()), T.StructField("coupon_rate", T.FloatType()),
    T.StructField("city_tier", T.FloatType()),
])


def tsv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide & deep samples written as headed TSV per split, then read back."""
    out = fresh_dir(spark, "tsv_sink")
    run_wide_deep(spark, _rows(spark, data_dir, TRAIN_DATES), out, True, table(spark, data_dir, "poi_catalog"))
    run_wide_deep(spark, _rows(spark, data_dir, TEST_DATES), out, False)
    back = _read_splits(out, lambda p: read_tsv(spark, p, WIDE_DEEP_FILE_SCHEMA))
    return back.select(*WIDE_DEEP_COLUMNS)


TSV_COLUMNS = ["label", "age_level", "day_of_week", "poi", "amount_original", "coupon_rate_original",
               "amount", "coupon_rate"]
TSV_NUMERIC = ["label", "amount_original", "coupon_rate_original", "amount", "coupon_rate"]


def tsv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported TSV lines parsed into typed rows; malformed lines are quarantined."""
    good, quarantine = parse_tsv_lines(table(spark, data_dir, "tsv_export_lines"), TSV_COLUMNS, TSV_NUMERIC)
    quarantine.write.mode("overwrite").parquet(f"{fresh_dir(spark, 'tsv_quarantine')}/quarantine")
    return good


def _num_sql(i: int) -> str:
    return f"CASE WHEN f[{i}] = '' THEN 0.0 ELSE TRY_CAST(f[{i}] AS DOUBLE) END"


def _ok_sql(i: int) -> str:
    return f"(f[{i}] = '' OR TRY_CAST(f[{i}] AS DOUBLE) IS NOT NULL)"


TSV_SCAN_SQL = f"""
WITH l AS (SELECT path, line_no, regexp_replace(line, '\\r$', '') AS text FROM tsv_export_lines WHERE line_no <> 1),
f AS (SELECT path, line_no, string_split(text, chr(9)) AS f FROM l WHERE text <> '')
SELECT path, line_no, {_num_sql(1)} AS label,
  CASE WHEN f[2] = '' THEN '0' ELSE f[2] END AS age_level,
  CASE WHEN f[3] = '' THEN '0' ELSE f[3] END AS day_of_week,
  CASE WHEN f[4] = '' THEN '0' ELSE f[4] END AS poi,
  {_num_sql(5)} AS amount_original, {_num_sql(6)} AS coupon_rate_original,
  {_num_sql(7)} AS amount, {_num_sql(8)} AS coupon_rate
FROM f
WHERE len(f) = 8 AND {" AND ".join(_ok_sql(i) for i in (1, 5, 6, 7, 8))}
"""


# ------------------------------------------------------------------ TFRecord

DIN_FILE_SCHEMA = T.StructType([
    T.StructField(c, T.StringType() if c in ("trace_id", "age_level") else
                  T.IntegerType() if c.endswith("_len") else
                  T.ArrayType(T.LongType()) if c in ("hist_items", "hist_cates", "neg_items", "neg_cates")
                  else T.LongType())
    for c in DIN_COLUMNS if c != "split"])


def write_sequence_records(spark: SparkSession, data_dir: str) -> str:
    """Write the sequence samples of both splits as TFRecord files; returns their folder."""
    out = fresh_dir(spark, "sequence_records")
    run_din_samples(spark, _rows(spark, data_dir, TRAIN_DATES), out, True)
    run_din_samples(spark, _rows(spark, data_dir, TEST_DATES), out, False)
    return out


def read_sequence_records(spark: SparkSession, folder: str) -> DataFrame:
    return _read_splits(folder, lambda p: read_tfrecords(spark, p, DIN_FILE_SCHEMA)).select(*DIN_COLUMNS)


def tfrecord_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence samples written as TFRecord files per split, read back with checksums verified."""
    return read_sequence_records(spark, write_sequence_records(spark, data_dir))


INDEX_FILE_SCHEMA = "trace_id string, feature_index array<bigint>, feature_value array<double>, label bigint"


def _index_record_dirs(spark: SparkSession, data_dir: str) -> str:
    out = fresh_dir(spark, "index_records")
    run_deepfm_scaled(spark, _rows(spark, data_dir, TRAIN_DATES), out, True)
    run_deepfm_scaled(spark, _rows(spark, data_dir, TEST_DATES), out, False)
    return out


def tfrecord_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled index/value records read back with an explicit, fixed-length schema."""
    out = _index_record_dirs(spark, data_dir)
    n = len(SCALED_FIELDS)
    lengths = {"trace_id": 1, "label": 1, "feature_index": n, "feature_value": n}
    parts = [read_tfrecords(spark, f"{out}/{s}", INDEX_FILE_SCHEMA, lengths) for s in SPLITS]
    return parts[0].unionByName(parts[1])


def tfrecord_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of framed records in each written split folder."""
    out = _index_record_dirs(spark, data_dir)
    counts = [count_tfrecords(spark, f"{out}/{s}").agg(
        F.lit(s).alias("split"), F.coalesce(F.sum("n_records"), F.lit(0)).alias("n_records")) for s in SPLITS]
    return counts[0].unionByName(counts[1])


TFRECORD_COUNT_SQL = """
SELECT CASE WHEN dt <= '20191014' THEN 'train' ELSE 'test' END AS split, count(DISTINCT trace_id) AS n_records
FROM impression_log WHERE dt BETWEEN '20191004' AND '20191017' GROUP BY 1
"""


def reshard(spark: SparkSession, data_dir: str, shards: int = 100) -> DataFrame:
    """Training sequence samples rewritten as exactly ``shards`` files (or one per row)."""
    out = fresh_dir(spark, "reshard")
    samples = run_din_samples(spark, _rows(spark, data_dir, TRAIN_DATES), out, True, write=False)
    rewritten = reshard_rows(samples, f"{out}/resharded", shards)
    return rewritten.select("trace_id", F.col("_metadata.file_path").alias("file_name"))


def reshard_rows(df: DataFrame, path: str, shards: int, key: str = "trace_id") -> DataFrame:
    """Write ``df`` as exactly ``min(shards, rows)`` Parquet files and read it back.

    Each row gets a dense position by ``key``; position modulo ``shards`` names
    its shard folder, and each shard is written by one task as one file.
    """
    numbered = dense_positions(df, [], [key], name="_pos")
    sharded = numbered.withColumn("shard", (F.col("_pos") % shards).cast("int")).drop("_pos")
    sharded.repartition(shards, "shard").write.mode("overwrite").partitionBy("shard").parquet(path)
    return df.sparkSession.read.parquet(path)


# ------------------------------------------------------------------ LIBSVM and listings

def libsvm_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_records(table(spark, data_dir, "libsvm_export_lines"))


LIBSVM_COUNT_SQL = """
SELECT path, count(*) FILTER (WHERE regexp_replace(line, '^\\s+|\\s+$', '', 'g') <> ''
                              AND NOT starts_with(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), '#')) AS n_records
FROM libsvm_export_lines GROUP BY path
"""


def libsvm_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_libsvm_lines(table(spark, data_dir, "libsvm_export_lines"))


SAMPLE_ROOT = "exports/wide_deep/"
SAMPLE_PATTERN = ".*/train/part-[0-9]+-[0-9]+[.]csv$"


def sample_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training part files under the export root, with their line counts."""
    lines = table(spark, data_dir, "tsv_export_lines")
    listing = lines.groupBy("path").agg(F.count(F.lit(1)).alias("n_lines"))
    return select_files(listing, SAMPLE_ROOT, SAMPLE_PATTERN).select("path", "n_lines")


SAMPLE_FILE_SCAN_SQL = f"""
SELECT path, count(*) AS n_lines FROM tsv_export_lines
WHERE starts_with(path, '{SAMPLE_ROOT}') AND regexp_full_match(path, '{SAMPLE_PATTERN}')
  AND regexp_extract(path, '([^/]*)$', 1) <> '_SUCCESS'
  AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '_')
  AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '.')
GROUP BY path
"""


def _tfrecord_scan_sql() -> str:
    from clickspark.plans.samples import DEEPFM_SAMPLES_SCALED_SQL
    return f"""
SELECT trace_id, feature_index,
  list_transform(feature_value, lambda v: CAST(CAST(v AS FLOAT) AS DOUBLE)) AS feature_value, label
FROM ({DEEPFM_SAMPLES_SCALED_SQL})
"""


TFRECORD_SCAN_SQL = _tfrecord_scan_sql()

_TRIMMED_SQL = "regexp_replace(line, '^\\s+|\\s+$', '', 'g')"

LIBSVM_SCAN_SQL = f"""
WITH r AS (SELECT path, line_no, string_split_regex({_TRIMMED_SQL}, '\\s+') AS tok
           FROM libsvm_export_lines WHERE {_TRIMMED_SQL} <> '' AND NOT starts_with({_TRIMMED_SQL}, '#'))
SELECT path, line_no, CAST(tok[1] AS DOUBLE) AS label,
  list_transform(tok[2:], lambda t: CAST(split_part(t, ':', 1) AS BIGINT) - 1) AS indices,
  list_transform(tok[2:], lambda t: CAST(split_part(t, ':', 2) AS DOUBLE)) AS values
FROM r
"""
