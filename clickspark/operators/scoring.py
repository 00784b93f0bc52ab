"""Scoring building blocks: factorization-machine terms and history pooling.

FM terms are pure Spark: records are unpivoted to one row per field, joined
to the parameter table and folded back per row with map-side partial sums.
Attention pools get their vectors by joins and add them up entry by entry.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickspark.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small, fits_broadcast

#: Softmax scores this near to each other share a sum; the exponential of half of it is far from overflow.
BAND = 256.0


def fm_terms(samples: DataFrame, weights: DataFrame, dim: int, key: str = "trace_id",
             keep: tuple[str, ...] = ()) -> DataFrame:
    """``first`` = sum w[i] x and ``second`` = pairwise factor interactions, per row.

    ``second`` uses 1/2 * sum_k ((sum_f e_fk)^2 - sum_f e_fk^2) with
    e_f = v[i_f] * x_f; indices without parameters weigh 0.
    """
    keep = [c for c in keep if c in samples.columns]
    fields = samples.select(key, *keep, F.inline(F.arrays_zip(
        F.col("feature_index").alias("i"), F.col("feature_value").alias("x"))))
    params = broadcast_if_small(weights.select(F.col("feature_index").alias("_i"), "w", "v"))
    joined = fields.join(params, F.col("i") == F.col("_i"), "left")
    x = F.col("x")
    e = [F.coalesce(F.get(F.col("v"), k), F.lit(0.0)) * x for k in range(dim)]
    aggs = [F.sum(F.coalesce(F.col("w"), F.lit(0.0)) * x).alias("first")]
    aggs += [F.sum(e[k]).alias(f"_s{k}") for k in range(dim)]
    aggs += [F.sum(e[k] * e[k]).alias(f"_q{k}") for k in range(dim)]
    folded = joined.groupBy(key, *keep).agg(*aggs)
    second = sum((F.col(f"_s{k}") * F.col(f"_s{k}") - F.col(f"_q{k}") for k in range(dim)), F.lit(0.0))
    return folded.select(key, *keep, "first", (F.lit(0.5) * second).alias("second"))


def history_steps(rows: DataFrame, key: str, parts: list[tuple[str, str, DataFrame, str, str]], dim: int,
                  max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``key, q, step``: the concatenated vectors of each history entry and of its row's candidate.

    ``parts`` lists ``(candidate id column, padded id column, vector table, table key,
    vector column)`` per part (for example items and their categories); all padded
    columns have the same length and ``key`` is unique.  Entries whose first id is 0 are
    padding and left out; ids without a row give zero vectors.  A row without entries
    keeps one row, its ``step`` NULL.

    Tables of up to ``max_rows`` rows are broadcast.  If one is larger, the candidate is
    looked up as one more entry: only ids travel to that table, and each vector comes back once.
    """
    ids = [f"_id{j}" for j in range(len(parts))]
    small = [fits_broadcast(table, max_rows) for _, _, table, _, _ in parts]
    clicked = F.filter(F.arrays_zip(*[F.col(p[1]).alias(i) for i, p in zip(ids, parts)]), lambda z: z["_id0"] != 0)
    candidate = F.struct(*[F.col(p[0]).alias(i) for i, p in zip(ids, parts)])
    if all(small):
        own = rows.select(key, F.lit(0).alias("_pos"), candidate.alias("_z"), clicked.alias("_clicked"))
        own = _entry_vectors(own, key, parts, small, dim).select(key, F.col("step").alias("q"), "_clicked")
        entries = own.select(key, "q", F.posexplode_outer("_clicked").alias("_pos", "_z")).withColumn("_pos", F.col("_pos") + 1)
        return _entry_vectors(entries, key, parts, small, dim).select(
            key, "q", F.when(F.col("_pos").isNotNull(), F.col("step")).alias("step"))
    entries = rows.select(key, F.posexplode(F.concat(F.array(candidate), clicked)).alias("_pos", "_z"))
    whole_row = Window.partitionBy(key)
    entries = _entry_vectors(entries, key, parts, small, dim).select(
        key, "_pos", F.when(F.col("_pos") > 0, F.col("step")).alias("step"), F.max("_pos").over(whole_row).alias("_last"),
        F.collect_list(F.when(F.col("_pos") == 0, F.col("step"))).over(whole_row).alias("_candidate"))
    return entries.where((F.col("_pos") > 0) | (F.col("_last") == 0)).select(key, F.explode("_candidate").alias("q"), "step")


def _entry_vectors(entries: DataFrame, key: str, parts: list[tuple[str, str, DataFrame, str, str]],
                   small: list[bool], dim: int) -> DataFrame:
    """Add ``step``, the concatenated vectors of the ids in ``_z``; 0 is an id only at ``_pos`` 0, the candidate.

    Large tables come first; the entries of a row then meet again before small ones widen them.
    """
    for j in range(len(parts)):
        i = F.col(f"_z._id{j}")
        entries = entries.withColumn(f"_id{j}", F.when((F.col("_pos") == 0) | (i != 0), i))
    entries = entries.drop("_z")
    for j in sorted(range(len(parts)), key=lambda j: small[j]):
        _, _, table, tkey, vec = parts[j]
        right = table.select(F.col(tkey).alias(f"_k{j}"), F.col(vec).alias(f"_v{j}"))
        if small[j]:
            right = F.broadcast(right)
            if not all(small) and j == small.index(True):
                entries = entries.repartition(key)
        # Entries without an id are spread by their row, or a shuffle join would send them all to one task.
        entries = (entries.withColumn("_jk", F.coalesce(f"_id{j}", F.xxhash64(key)))
                   .join(right, (F.col("_jk") == F.col(f"_k{j}")) & F.col(f"_id{j}").isNotNull(), "left")
                   .drop("_jk", f"_k{j}", f"_id{j}"))
    zero = F.array_repeat(F.lit(0.0), dim)
    step = F.concat(*[F.coalesce(F.col(f"_v{j}"), zero) for j in range(len(parts))])
    return entries.withColumn("step", step).drop(*[f"_v{j}" for j in range(len(parts))])


def relevance(candidate: Column, step: Column, dim: int) -> Column:
    """Inner product of two vectors over the square root of their length."""
    return sum((F.get(candidate, k) * F.get(step, k) for k in range(dim)), F.lit(0.0)) / math.sqrt(dim)


def pool_steps(steps: DataFrame, key: str, dim: int, gated: bool = False) -> DataFrame:
    """The pools of :func:`attention_pool` from one row per history entry (``key, q, step``).

    Entries are added up as they come and never gathered in one place.  For the softmax,
    scores within ``BAND`` of each other share a sum, so that no exponential overflows;
    a row's few bands are then put on the scale of its highest one.
    """
    scored = steps.withColumn("_score", relevance(F.col("q"), F.col("step"), dim))
    sums = [F.coalesce(F.sum(F.get("step", k) * F.col("_weight")), F.lit(0.0)).alias(f"_s{k}") for k in range(dim)]
    used = F.count("step").cast("int").alias("n_used")
    if gated:
        candidate = [F.first(F.get("q", k)).alias(f"_q{k}") for k in range(dim)]
        totals = scored.withColumn("_weight", 1 / (1 + F.exp(-F.col("_score")))).groupBy(key).agg(used, *sums, *candidate)
        return totals.select(key, F.array(*[f"_s{k}" for k in range(dim)], *[f"_q{k}" for k in range(dim)]).alias("pooled"), "n_used")
    banded = scored.withColumn("_band", F.floor(F.col("_score") / BAND + 0.5).cast("double"))
    weighed = banded.withColumn("_weight", F.exp(F.col("_score") - F.col("_band") * BAND))
    sums.append(F.coalesce(F.sum("_weight"), F.lit(0.0)).alias(f"_s{dim}"))
    bands = weighed.groupBy(key, "_band").agg(used, *sums).groupBy(key).agg(
        F.sum("n_used").cast("int").alias("n_used"), F.max("_band").alias("_top"),
        F.collect_list(F.struct("_band", F.array(*[f"_s{k}" for k in range(dim + 1)]).alias("_sums"))).alias("_bands"))
    totals = bands.select(key, "n_used", F.aggregate(
        F.transform("_bands", lambda b: F.transform(b["_sums"], lambda x: x * F.exp((b["_band"] - F.col("_top")) * BAND))),
        F.array_repeat(F.lit(0.0), dim + 1), lambda total, b: F.zip_with(total, b, lambda x, y: x + y)).alias("_t"))
    whole = F.get("_t", dim)
    return totals.select(key, F.array(*[F.when(whole > 0, F.get("_t", k) / whole).otherwise(0.0) for k in range(dim)])
                         .alias("pooled"), "n_used")


def attention_pool(rows: DataFrame, key: str, dim: int, gated: bool = False) -> DataFrame:
    """Weighted sum of each row's history vectors, by relevance to its candidate.

    ``rows`` has the candidate's vector ``q``, the history ``hist`` and ``hist_mask``,
    which is false on padding.  Weights are a softmax over the history, or with
    ``gated`` each step's own sigmoid; the candidate's vector then follows the sum.
    An empty history gives zeros.  ``n_used`` counts the steps that took part.
    """
    used = F.filter(F.arrays_zip("hist", "hist_mask"), lambda s: s["hist_mask"])
    return pool_steps(rows.select(key, "q", F.explode_outer(used).alias("_s")).select(key, "q", F.col("_s.hist").alias("step")),
                      key, dim, gated)
