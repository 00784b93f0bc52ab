"""Scoring samples with given model parameters.

* FM terms from a factorization-machine parameter table.
* Attention pools of behaviour histories over item and category vectors.  How
  relevant a clicked item is to the candidate follows from their trained vectors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickspark.functions.history import history_pad
from clickspark.operators.scoring import fm_terms, history_steps, pool_steps
from clickspark.plans.columns import history_pad_sql
from clickspark.plans.common import DISTINCT_SQL, all_rows, table
from clickspark.plans.samples import DEEPFM_SAMPLES_SCALED_SQL, deepfm_samples_scaled

FM_DIM = 8
VECTOR_DIM = 8


# ------------------------------------------------------------------ FM terms

def fm_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    terms = fm_terms(deepfm_samples_scaled(spark, data_dir, write=False), table(spark, data_dir, "fm_weights"), FM_DIM)
    return terms.select("trace_id", "first")


def fm_second_order(spark: SparkSession, data_dir: str) -> DataFrame:
    terms = fm_terms(deepfm_samples_scaled(spark, data_dir, write=False), table(spark, data_dir, "fm_weights"), FM_DIM)
    return terms.select("trace_id", "second")


_FM_FIELDS_SQL = f"""
WITH s AS ({DEEPFM_SAMPLES_SCALED_SQL}),
e AS (SELECT trace_id, unnest(feature_index) AS i, unnest(feature_value) AS x FROM s),
j AS (SELECT e.trace_id, e.x, w.w, w.v FROM e LEFT JOIN fm_weights w ON w.feature_index = e.i)
"""

FM_FIRST_ORDER_SQL = _FM_FIELDS_SQL + "SELECT trace_id, sum(coalesce(w, 0.0) * x) AS first FROM j GROUP BY trace_id"

FM_SECOND_ORDER_SQL = _FM_FIELDS_SQL + "SELECT trace_id, 0.5 * (" + " + ".join(
    f"power(sum(coalesce(v[{k + 1}], 0.0) * x), 2) - sum(power(coalesce(v[{k + 1}], 0.0) * x, 2))"
    for k in range(FM_DIM)) + ") AS second FROM j GROUP BY trace_id"


# ------------------------------------------------------------------ attention pools

def candidate_and_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """``trace_id, q, step`` per history entry, from the given item and category vectors."""
    rows = all_rows(spark, data_dir, ["trace_id", "item_id", "cate_id", "hist_items", "hist_cates"])
    items, cates = table(spark, data_dir, "item_vectors"), table(spark, data_dir, "cate_vectors")
    padded = rows.select("trace_id", "item_id", "cate_id", history_pad("hist_items").alias("hi"),
                         history_pad("hist_cates").alias("hc"))
    return history_steps(padded, "trace_id", [("item_id", "hi", items, "item_id", "vec"),
                                              ("cate_id", "hc", cates, "cate_id", "vec")], VECTOR_DIM)


def attention_pool_softmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each impression's last 20 clicked items as one vector, weighted by how near they are to the candidate."""
    return pool_steps(candidate_and_history(spark, data_dir), "trace_id", 2 * VECTOR_DIM)


def attention_pool_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the last 20 clicked items, each let through as far as it fits the candidate, then the candidate."""
    return pool_steps(candidate_and_history(spark, data_dir), "trace_id", 2 * VECTOR_DIM, gated=True)


_ZERO_SQL = f"list_resize([]::DOUBLE[], {VECTOR_DIM}, 0.0)"


def _attention_sql(weight: str, whole: str, pooled: str) -> str:
    sums = [f"coalesce(sum(w * v[{k + 1}]) / {whole}, 0)" for k in range(2 * VECTOR_DIM)]
    return f"""
WITH d AS (SELECT trace_id, item_id, cate_id, {history_pad_sql('hist_items')} AS items, {history_pad_sql('hist_cates')} AS cates
           FROM ({DISTINCT_SQL})),
q AS (SELECT trace_id, list_concat(coalesce(i.vec, {_ZERO_SQL}), coalesce(c.vec, {_ZERO_SQL})) AS q
      FROM d LEFT JOIN item_vectors i USING (item_id) LEFT JOIN cate_vectors c ON d.cate_id = c.cate_id),
e AS (SELECT trace_id, unnest(items) AS item_id, unnest(cates) AS cate_id FROM d),
h AS (SELECT e.trace_id, list_concat(coalesce(i.vec, {_ZERO_SQL}), coalesce(c.vec, {_ZERO_SQL})) AS v
      FROM e LEFT JOIN item_vectors i USING (item_id) LEFT JOIN cate_vectors c ON e.cate_id = c.cate_id WHERE e.item_id <> 0),
r AS (SELECT trace_id, v, list_dot_product(q, v) / sqrt({2 * VECTOR_DIM}) AS s FROM h JOIN q USING (trace_id)),
p AS (SELECT q.trace_id, q.q, v, {weight} AS w FROM q LEFT JOIN r USING (trace_id))
SELECT trace_id, {pooled.format(sums=", ".join(sums))} AS pooled, CAST(count(v) AS INTEGER) AS n_used FROM p GROUP BY trace_id, q
"""


ATTENTION_POOL_SOFTMAX_SQL = _attention_sql("exp(s)", "sum(w)", "[{sums}]")
ATTENTION_POOL_GATED_SQL = _attention_sql("1 / (1 + exp(-s))", "1", "list_concat([{sums}], q)")
