"""Per-row feature columns: hashing, crosses, list lookups, one-hot vectors,
packed arrays, padded histories, embedding lookups and dense id re-encoding.

Each plan takes ``(spark, data_dir)`` and returns a DataFrame; ``*_SQL``
constants state the same result in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickspark.functions.arrays import (concat_arrays as concat_cols, list_position,
                                         onehot_by_index as onehot_index, onehot_by_value as onehot_value,
                                         pack_columns as pack_cols)
from clickspark.functions.hashing import hash_cross as cross_hash, hash_into
from clickspark.functions.history import history_pad
from clickspark.operators import encoders
from clickspark.operators.pooling import masked_sum_pool as pool_sum, remap_sequence
from clickspark.plans.common import (DISTINCT_SQL, FILLED_SQL, all_rows, fresh_dir, hash_sql,
                                     table, text_sql)
from clickspark.plans.features import BUCKETIZE_EQUAL_WIDTH_SQL, EQUAL_WIDTH_SPLITS_SQL, _bucketed
from clickspark.functions.batches import batch_assignment
from clickspark.plans.common import train_rows
from clickspark.sources.text_lines import read_text_lines, write_lines
from clickspark.spec import (AGE_LEVELS, CROSS_HASH_BUCKETS, DAY_OF_WEEK_BUCKETS, GENDERS,
                             HISTORY_LENGTH, ID_HASH_BUCKETS, ORDER_COUNTS, POI_HASH_BUCKETS,
                             WIDE_CROSS_BUCKETS)

EMBEDDING_DIM = 8


def _sql_list(values) -> str:
    return "[" + ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in values) + "]"


def history_pad_sql(col: str, length: int = HISTORY_LENGTH) -> str:
    """DuckDB form of the padded history of a column."""
    zeros = "[" + ", ".join(["0"] * length) + "]::BIGINT[]"
    ids = (f"CASE WHEN {col} IS NULL OR trim({col}) IN ('', '0') THEN []::BIGINT[] ELSE "
           f"list_transform(string_split_regex(trim({col}), '\\s*,\\s*'), lambda t: CAST(trim(t) AS BIGINT)) END")
    return f"list_concat({zeros}, {ids})[-{length}:]"


# ------------------------------------------------------------------ hashing

def hash_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-cardinality ids hashed into 1..1,000,000 (NULL hashed as 'None')."""
    cols = ["passenger_id", "item_id", "cate_id"]
    rows = all_rows(spark, data_dir, ["trace_id", *cols])
    return rows.select("trace_id", *[hash_into(c, ID_HASH_BUCKETS, base=1).alias(f"hash_{c}") for c in cols])


HASH_FEATURE_SQL = f"""
SELECT trace_id,
  {", ".join(f"{hash_sql(text_sql(c))} % {ID_HASH_BUCKETS} + 1 AS hash_{c}" for c in ["passenger_id", "item_id", "cate_id"])}
FROM ({DISTINCT_SQL})
"""


def hash_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """age_level x gender crossed by text and hashed into 1..100."""
    rows = all_rows(spark, data_dir, ["trace_id", "age_level", "gender"], fill=True)
    return rows.select("trace_id", cross_hash(["age_level", "gender"], CROSS_HASH_BUCKETS, base=1)
                       .alias("hash_age_level_gender"))


HASH_CROSS_SQL = f"""
SELECT trace_id,
  {hash_sql(f"{text_sql('age_level')} || '_' || {text_sql('gender')}")} % {CROSS_HASH_BUCKETS} + 1 AS hash_age_level_gender
FROM ({FILLED_SQL})
"""


def hash_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide model's hashed columns: buckets from 0, NULL gives -1."""
    rows = all_rows(spark, data_dir, ["trace_id", "day_of_week", "poi"])
    return rows.select("trace_id",
                       hash_into("day_of_week", DAY_OF_WEEK_BUCKETS, null_text=None).alias("day_of_week_bucket"),
                       hash_into("poi", POI_HASH_BUCKETS, null_text=None).alias("poi_bucket"))


HASH_BUCKET_SQL = f"""
SELECT trace_id,
  coalesce({hash_sql('day_of_week')} % {DAY_OF_WEEK_BUCKETS}, -1) AS day_of_week_bucket,
  coalesce({hash_sql('poi')} % {POI_HASH_BUCKETS}, -1) AS poi_bucket
FROM ({DISTINCT_SQL})
"""


def crossed_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide model's feature crosses, hashed into 0..4,999."""
    rows = all_rows(spark, data_dir, ["trace_id", "day_of_week", "poi", "age_level", "cate_id"], fill=True)
    return rows.select(
        "trace_id",
        cross_hash(["day_of_week", "poi"], WIDE_CROSS_BUCKETS).alias("cross_day_of_week_poi"),
        cross_hash(["age_level", "cate_id"], WIDE_CROSS_BUCKETS).alias("cross_age_level_cate_id"))


def cross_sql(a: str, b: str, buckets: int, base: int = 0) -> str:
    return f"{hash_sql(f'{text_sql(a)} || ' + repr('_') + f' || {text_sql(b)}')} % {buckets} + {base}"


CROSSED_COLUMN_SQL = f"""
SELECT trace_id,
  {cross_sql('day_of_week', 'poi', WIDE_CROSS_BUCKETS)} AS cross_day_of_week_poi,
  {cross_sql('age_level', 'cate_id', WIDE_CROSS_BUCKETS)} AS cross_age_level_cate_id
FROM ({FILLED_SQL})
"""


# ------------------------------------------------------------------ vocabulary file and lookups

def export_poi_vocabulary(spark: SparkSession, catalog: DataFrame, path: str) -> DataFrame:
    """Write the distinct catalog poi codes as one sorted text file (no header)."""
    values = (catalog.select("poi").where(F.col("poi").isNotNull() & (F.col("poi") != ""))
              .distinct().orderBy("poi"))
    write_lines(values, "poi", path)
    return spark.read.text(path).select(F.col("value").alias("poi"))


def vocabulary_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The point-of-interest vocabulary file of a training run, read back."""
    return export_poi_vocabulary(spark, table(spark, data_dir, "poi_catalog"),
                                 f"{fresh_dir(spark, 'poi_vocabulary')}/poi_vocabulary")


VOCABULARY_EXPORT_SQL = "SELECT DISTINCT poi FROM poi_catalog WHERE poi IS NOT NULL AND poi <> ''"


def vocabulary_file_positions(spark: SparkSession, path: str) -> DataFrame:
    """``value, pos``: each line of a vocabulary file and its 0-based line position."""
    lines = read_text_lines(spark, path)
    return lines.select(F.col("line").alias("value"), (F.col("line_no") - 1).cast("int").alias("pos"))


def poi_vocabulary_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{fresh_dir(spark, 'poi_vocabulary')}/poi_vocabulary"
    export_poi_vocabulary(spark, table(spark, data_dir, "poi_catalog"), path)
    return vocabulary_file_positions(spark, path)


def vocab_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions in fixed lists and in the exported poi vocabulary file; -1 when absent."""
    rows = all_rows(spark, data_dir, ["trace_id", "age_level", "gender", "order_cnt", "poi"], fill=True)
    listed = rows.select("trace_id", "poi",
                         list_position("age_level", AGE_LEVELS).alias("age_level_id"),
                         list_position("gender", GENDERS).alias("gender_id"),
                         list_position("order_cnt", ORDER_COUNTS).alias("order_cnt_id"))
    looked = encoders.position_lookup(listed, "poi", poi_vocabulary_positions(spark, data_dir), "poi_id")
    return looked.select("trace_id", "age_level_id", "gender_id", "order_cnt_id", "poi_id")


POI_POSITIONS_SQL = f"""
SELECT poi AS value, CAST(row_number() OVER (ORDER BY poi) - 1 AS INTEGER) AS pos
FROM ({VOCABULARY_EXPORT_SQL})
"""


def list_position_sql(col: str, values) -> str:
    return f"CAST(coalesce(list_position({_sql_list(values)}, {col}) - 1, -1) AS INTEGER)"


VOCAB_LOOKUP_SQL = f"""
WITH d AS ({FILLED_SQL}), v AS ({POI_POSITIONS_SQL})
SELECT d.trace_id,
  {list_position_sql('d.age_level', AGE_LEVELS)} AS age_level_id,
  {list_position_sql('d.gender', GENDERS)} AS gender_id,
  {list_position_sql('d.order_cnt', ORDER_COUNTS)} AS order_cnt_id,
  CAST(coalesce(v.pos, -1) AS INTEGER) AS poi_id
FROM d LEFT JOIN v ON d.poi = v.value
"""


# ------------------------------------------------------------------ one-hot and packing

def onehot_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = all_rows(spark, data_dir, ["trace_id", "age_level", "gender"], fill=True)
    return rows.select("trace_id", onehot_value("age_level", AGE_LEVELS).alias("age_onehot"),
                       onehot_value("gender", GENDERS).alias("gender_onehot"))


def onehot_sql(col: str, values) -> str:
    return f"CAST(list_transform({_sql_list(values)}, lambda v: CASE WHEN v = {col} THEN 1.0 ELSE 0.0 END) AS FLOAT[])"


ONEHOT_BY_VALUE_SQL = f"""
SELECT trace_id, {onehot_sql('age_level', AGE_LEVELS)} AS age_onehot,
  {onehot_sql('gender', GENDERS)} AS gender_onehot
FROM ({FILLED_SQL})
"""


def onehot_by_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot of the equal-width amount bucket, dim = buckets of its edges."""
    rows, edges = _bucketed(spark, data_dir)
    if "amount" not in edges:
        raise ValueError("amount has no equal-width edges, so its bucket cannot be one-hot encoded")
    dim = len(edges["amount"]) - 1
    return rows.select("trace_id", "split", onehot_index("bucket_amount", dim, 0).alias("amount_onehot"))


ONEHOT_BY_INDEX_SQL = f"""
WITH b AS ({BUCKETIZE_EQUAL_WIDTH_SQL}), e AS ({EQUAL_WIDTH_SPLITS_SQL})
SELECT b.trace_id, b.split,
  CAST(list_transform(range(0, e.n_steps + 2), lambda k: CASE WHEN k = b.bucket_amount THEN 1.0 ELSE 0.0 END) AS FLOAT[]) AS amount_onehot
FROM b JOIN e ON e.feature = 'amount'
"""


def pack_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = all_rows(spark, data_dir, ["trace_id", "amount", "coupon_rate", "city_tier"], fill=True)
    return rows.select("trace_id", pack_cols(["amount", "coupon_rate", "city_tier"]).alias("dense"))


PACK_COLUMNS_SQL = f"SELECT trace_id, [amount, coupon_rate, city_tier] AS dense FROM ({FILLED_SQL})"


def concat_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padded positive and negative item histories, concatenated in order."""
    rows = all_rows(spark, data_dir, ["trace_id", "hist_items", "neg_items"])
    return rows.select("trace_id", concat_cols([history_pad("hist_items"), history_pad("neg_items")])
                       .alias("items_all"))


CONCAT_ARRAYS_SQL = f"""
SELECT trace_id, list_concat({history_pad_sql('hist_items')}, {history_pad_sql('neg_items')}) AS items_all
FROM ({DISTINCT_SQL})
"""


# ------------------------------------------------------------------ batches and crosses

def shuffle_batches(spark: SparkSession, data_dir: str, epochs: int = 3, seed: int = 42) -> DataFrame:
    """Reproducible per-epoch batch ids of about 1,024 training rows each."""
    rows = train_rows(spark, data_dir, ["trace_id", "dt"], fill=False)
    return batch_assignment(rows, "trace_id", epochs=epochs, seed=seed)


def bucket_cross_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width amount bucket crossed with age_level, hashed into 1..100."""
    rows, _ = _bucketed(spark, data_dir, extra=("age_level",))
    return rows.select("trace_id", "split",
                       cross_hash(["bucket_amount", "age_level"], CROSS_HASH_BUCKETS, base=1)
                       .alias("hash_bucket_amount_age_level"))


BUCKET_CROSS_FEATURES_SQL = f"""
WITH b AS ({BUCKETIZE_EQUAL_WIDTH_SQL}), s AS ({FILLED_SQL})
SELECT b.trace_id, b.split,
  {cross_sql('b.bucket_amount', 's.age_level', CROSS_HASH_BUCKETS, 1)} AS hash_bucket_amount_age_level
FROM b JOIN s USING (trace_id)
"""


# ------------------------------------------------------------------ embeddings

def embedding_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate item and category vectors; zeros for NULL or unknown ids."""
    rows = all_rows(spark, data_dir, ["trace_id", "item_id", "cate_id"])
    with_item = encoders.vector_lookup(rows, "item_id", table(spark, data_dir, "item_vectors"),
                                       "item_id", "vec", "item_vec", EMBEDDING_DIM)
    both = encoders.vector_lookup(with_item, "cate_id", table(spark, data_dir, "cate_vectors"),
                                  "cate_id", "vec", "cate_vec", EMBEDDING_DIM)
    return both.select("trace_id", "item_vec", "cate_vec")


_ZERO_VEC_SQL = "[" + ", ".join(["0.0"] * EMBEDDING_DIM) + "]::DOUBLE[]"

EMBEDDING_LOOKUP_SQL = f"""
SELECT d.trace_id, coalesce(i.vec, {_ZERO_VEC_SQL}) AS item_vec, coalesce(c.vec, {_ZERO_VEC_SQL}) AS cate_vec
FROM ({DISTINCT_SQL}) d
LEFT JOIN item_vectors i ON d.item_id = i.item_id
LEFT JOIN cate_vectors c ON d.cate_id = c.cate_id
"""


def masked_sum_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the item vectors of each impression's last 20 positive history ids."""
    rows = all_rows(spark, data_dir, ["trace_id", "hist_items"])
    padded = rows.select("trace_id", history_pad("hist_items").alias("hist"))
    return pool_sum(padded, "trace_id", "hist", table(spark, data_dir, "item_vectors"),
                    "item_id", "vec", EMBEDDING_DIM)


MASKED_SUM_POOL_SQL = f"""
WITH h AS (SELECT trace_id, {history_pad_sql('hist_items')} AS ids FROM ({DISTINCT_SQL})),
e AS (SELECT trace_id, unnest(ids) AS id FROM h),
j AS (SELECT e.trace_id, v.vec FROM e LEFT JOIN item_vectors v ON e.id = v.item_id AND e.id <> 0),
s AS (SELECT trace_id, [{", ".join(f"sum(coalesce(vec[{k + 1}], 0.0))" for k in range(EMBEDDING_DIM))}] AS pooled
      FROM j GROUP BY trace_id)
SELECT h.trace_id, s.pooled, CAST(len(list_filter(h.ids, lambda x: x <> 0)) AS INTEGER) AS n_used
FROM h JOIN s USING (trace_id)
"""


def item_id_remap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate and history item ids as dense catalog ranks from 1; unknown is n + 1."""
    rows = all_rows(spark, data_dir, ["trace_id", "item_id", "hist_items"])
    ids, count = encoders.dense_id_table(table(spark, data_dir, "item_catalog"), "item_id")
    ids = ids.checkpoint()
    n = count.first()["n"]
    unknown = n + 1
    candidate = rows.join(encoders.broadcast_if_small(ids), F.col("item_id") == F.col("raw_id"), "left").select(
        "trace_id", F.coalesce("dense_id", F.lit(unknown).cast("bigint")).alias("item_idx"), "hist_items")
    padded = candidate.select("trace_id", "item_idx", history_pad("hist_items").alias("hist"))
    return remap_sequence(padded, ["trace_id", "item_idx"], "hist", ids, unknown, "hist_item_idx")


ITEM_ID_REMAP_SQL = f"""
WITH c AS (SELECT item_id, row_number() OVER (ORDER BY item_id) AS dense FROM item_catalog),
n AS (SELECT count(*) + 1 AS unk FROM item_catalog),
d AS (SELECT trace_id, item_id, {history_pad_sql('hist_items')} AS ids FROM ({DISTINCT_SQL})),
e AS (SELECT trace_id, unnest(ids) AS id, unnest(range(0, {HISTORY_LENGTH})) AS pos FROM d),
m AS (SELECT e.trace_id, e.pos, CASE WHEN e.id = 0 THEN 0 ELSE coalesce(c.dense, n.unk) END AS idx
      FROM e CROSS JOIN n LEFT JOIN c ON e.id = c.item_id),
h AS (SELECT trace_id, list(CAST(idx AS BIGINT) ORDER BY pos) AS hist_item_idx FROM m GROUP BY trace_id)
SELECT d.trace_id, CAST(coalesce(c.dense, n.unk) AS BIGINT) AS item_idx, h.hist_item_idx
FROM d CROSS JOIN n LEFT JOIN c ON d.item_id = c.item_id JOIN h USING (trace_id)
"""
