"""Feature encoders: scaling, bucketing, dictionaries, index/value records, lookups.

Per-feature state with a fixed, small size (deviations, bucket edges) is read
to the driver and inlined as literals, as MLlib's scaler and bucketizer do.
State that grows with the data (vocabularies, the feature dictionary, item
catalogs, embedding tables) stays a table and is joined.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickspark.functions.missing import sentinel_to_zero
from clickspark.functions.text import as_column, value_text
from clickspark.operators.joins import broadcast_if_small
from clickspark.operators.ranking import dense_positions
from clickspark.spec import SENTINEL


# ---------------------------------------------------------------- scaling

def scaled(col: Column | str, std: float | None, sentinel: float = SENTINEL) -> Column:
    """Sentinel to 0, then divide by the training deviation (no centring).

    A zero or undefined deviation gives 0.
    """
    v = sentinel_to_zero(col, sentinel)
    if std is None or std == 0 or std != std:
        return F.lit(0.0)
    return v / F.lit(float(std))


def deviations(stats: DataFrame) -> dict[str, float | None]:
    """Feature to sample deviation, from a ``continuous_stats`` table."""
    return {r["feature"]: r["stddev"] for r in stats.select("feature", "stddev").collect()}


# ---------------------------------------------------------------- bucketing

def splits_map(splits: DataFrame) -> dict[str, list[float]]:
    """Feature to bucket edges, from a ``feature, splits`` table (a few edges each)."""
    return {r["feature"]: list(r["splits"]) for r in splits.select("feature", "splits").collect()}


def bucket_of(col: Column | str, edges: Sequence[float], sentinel_bucket: float | None = None) -> Column:
    """Left-closed bucket id: the number of finite edges <= x.

    With edges ``[-inf, e1, ..., ek, +inf]`` this is b with
    ``edge_b <= x < edge_(b+1)``.  ``sentinel_bucket`` (the missing-value
    sentinel) always maps to bucket 0.
    """
    x = as_column(col).cast("double")
    finite = [e for e in edges if e not in (float("inf"), float("-inf"))]
    bucket = F.lit(0)
    for e in finite:
        bucket = bucket + F.when(x >= F.lit(float(e)), F.lit(1)).otherwise(F.lit(0))
    bucket = bucket.cast("bigint")
    if sentinel_bucket is not None:
        bucket = F.when(x == F.lit(float(sentinel_bucket)), F.lit(0).cast("bigint")).otherwise(bucket)
    return F.when(x.isNull(), F.lit(None).cast("bigint")).otherwise(bucket)


# ---------------------------------------------------------------- dictionary

def feature_dictionary(spark, categorical: DataFrame | None, field_order: Sequence[str],
                       bucket_sizes: Mapping[str, int] | None = None,
                       continuous: Sequence[str] = ()) -> DataFrame:
    """One dense 0-based index space: ``field, field_pos, value, is_unknown, index``.

    ``categorical`` holds ``field, value, pos`` rows (a vocabulary);
    ``bucket_sizes`` maps a bucket field to its number of buckets, whose values
    are the bucket numbers.  Every categorical or bucket field ends in an
    unknown slot; each continuous field takes one index after all of them.
    Fields are laid out in ``field_order``.
    """
    order = list(field_order)
    bucket_sizes = dict(bucket_sizes or {})
    parts = []
    if bucket_sizes:
        rows = [(f, int(k)) for f, k in bucket_sizes.items()]
        buckets = (spark.createDataFrame(rows, "field string, n int")
                   .select("field", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("pos"))
                   .select("field", F.col("pos").cast("string").alias("value"), F.col("pos").cast("bigint")))
        parts.append(buckets)
    if categorical is not None:
        parts.append(categorical.select("field", "value", F.col("pos").cast("bigint")))
    slots = parts[0]
    for p in parts[1:]:
        slots = slots.unionByName(p)
    slots = slots.where(F.col("field").isin(order))

    # Field sizes: one small row per field.
    sizes = {r["field"]: r["n"] for r in slots.groupBy("field").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, start = {}, 0
    for f in order:
        if f in continuous:
            offsets[f] = start
            start += 1
        else:
            offsets[f] = start
            start += sizes.get(f, 0) + 1
    pos_of = {f: i for i, f in enumerate(order)}
    offset_col = F.create_map(*[x for f in order for x in (F.lit(f), F.lit(offsets[f]))])
    field_pos_col = F.create_map(*[x for f in order for x in (F.lit(f), F.lit(pos_of[f]))])
    known = slots.select(
        "field", field_pos_col[F.col("field")].cast("int").alias("field_pos"), "value",
        F.lit(False).alias("is_unknown"),
        (offset_col[F.col("field")] + F.col("pos")).cast("bigint").alias("index"))
    extra = [(f, pos_of[f], None, f not in continuous,
              offsets[f] + (0 if f in continuous else sizes.get(f, 0)))
             for f in order]
    tail = spark.createDataFrame(extra, "field string, field_pos int, value string, is_unknown boolean, index bigint")
    return known.unionByName(tail)


# ---------------------------------------------------------------- index/value records

def index_value_encode(df: DataFrame, dictionary: DataFrame, fields: Sequence[str],
                       values: Mapping[str, Column] | None = None,
                       keep: Sequence[str] = ("split", "label"), key: str = "trace_id") -> DataFrame:
    """Encode each row as field-ordered ``feature_index`` and ``feature_value`` arrays.

    Categorical fields look up their value's text form in the dictionary (NULL
    matches the NULL slot) and fall back to the field's unknown index with
    value 1.0.  Fields listed in ``values`` are continuous: they take the
    field's single index and the given value.  The rows are unpivoted, joined
    to the dictionary once, and regrouped by ``key``; with the dictionary
    broadcast the regrouping reuses the input's partitioning on ``key``.
    """
    values = dict(values or {})
    fields = list(fields)
    slots = []
    for i, f in enumerate(fields):
        if f in values:
            slots.append(F.struct(F.lit(i).alias("field_pos"), F.lit(f).alias("field"),
                                  F.lit(None).cast("string").alias("value"),
                                  values[f].cast("double").alias("feature_value")))
        else:
            slots.append(F.struct(F.lit(i).alias("field_pos"), F.lit(f).alias("field"),
                                  value_text(f).alias("value"), F.lit(1.0).alias("feature_value")))
    keep = [c for c in keep if c in df.columns]
    long = df.select(key, *keep, F.inline(F.array(*slots)))

    known = dictionary.where(~F.col("is_unknown")).select(
        F.col("field").alias("d_field"), F.col("value").alias("d_value"), F.col("index").alias("d_index"))
    unknown = {r["field"]: r["index"] for r in
               dictionary.where(F.col("is_unknown")).select("field", "index").collect()}
    missing = [f for f in fields if f not in values and f not in unknown]
    if missing:
        raise ValueError(f"fields without dictionary entries: {missing}")
    unknown_col = F.create_map(*[x for f, i in unknown.items() for x in (F.lit(f), F.lit(i))])

    known = broadcast_if_small(known)
    cond = (F.col("field") == F.col("d_field")) & F.col("value").eqNullSafe(F.col("d_value"))
    joined = long.join(known, cond, "left").select(
        key, *keep, "field_pos",
        F.coalesce(F.col("d_index"), unknown_col[F.col("field")]).cast("bigint").alias("index"),
        "feature_value")
    grouped = joined.groupBy(key, *keep).agg(
        F.sort_array(F.collect_list(F.struct("field_pos", "index", "feature_value"))).alias("slots"))
    return grouped.select(
        key, *keep,
        F.transform("slots", lambda s: s["index"]).alias("feature_index"),
        F.transform("slots", lambda s: s["feature_value"]).alias("feature_value"))


# ---------------------------------------------------------------- lookups

def position_lookup(df: DataFrame, col: str, table: DataFrame, out: str,
                    value: str = "value", pos: str = "pos") -> DataFrame:
    """Add ``out``: the position of ``col`` in a ``value, pos`` table; -1 when absent."""
    right = broadcast_if_small(table.select(F.col(value).alias("_lk_value"), F.col(pos).alias("_lk_pos")))
    joined = df.join(right, F.col(col) == F.col("_lk_value"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_lk_pos"), F.lit(-1)).cast("int")).drop("_lk_value", "_lk_pos")


def vector_lookup(df: DataFrame, col: str, table: DataFrame, table_key: str, vec: str,
                  out: str, dim: int) -> DataFrame:
    """Attach ``out``: the table's vector for ``col``; zeros for NULL or unmatched ids."""
    right = broadcast_if_small(table.select(F.col(table_key).alias("_vk"), F.col(vec).alias("_vv")))
    joined = df.join(right, F.col(col) == F.col("_vk"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_vv"), F.array_repeat(F.lit(0.0), dim))).drop("_vk", "_vv")


def dense_id_table(catalog: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame]:
    """Dense ids 1..n by ascending catalog id, and the one-row count table.

    Returns ``(ids, n)`` where ``ids`` has ``raw_id, dense_id``.
    """
    ids = catalog.select(F.col(id_col).alias("raw_id")).where(F.col("raw_id").isNotNull()).distinct()
    ranked = dense_positions(ids, [], ["raw_id"])
    table = ranked.select("raw_id", (F.col("pos") + 1).cast("bigint").alias("dense_id"))
    return table, ids.agg(F.count(F.lit(1)).alias("n"))
