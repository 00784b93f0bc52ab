"""Packing documents into batches of similar length.

Documents of one batch are padded to a common length.  The bucket lengths that
waste the fewest padding tokens follow from the histogram of all lengths by
dynamic programming; batches of a fixed token budget are then formed inside each
bucket.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickspark.llm.mixing import word_count

#: Documents of one bucket are numbered in shards of about this many.
SHARD_ROWS = 100_000


def _bin(length: Column) -> Column:
    """Histogram bin: exact up to 256 tokens, then 128 bins for each doubling."""
    octave = F.floor(F.log2(F.greatest(length, F.lit(1)).cast("double")))
    step = F.greatest(F.lit(1), F.pow(F.lit(2.0), octave - 7)).cast("long")
    return F.floor(length / step) * step


def optimal_lengths(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Bucket lengths (ascending) with the least padding for documents of the given lengths."""
    lengths, counts = np.asarray(lengths, float), np.asarray(counts, float)
    rows = np.concatenate([[0.0], np.cumsum(counts)])
    tokens = np.concatenate([[0.0], np.cumsum(counts * lengths)])
    best = np.full(len(lengths) + 1, np.inf)
    best[0], cuts = 0.0, []
    for _ in range(min(buckets, len(lengths))):
        following, cut = np.full_like(best, np.inf), np.zeros(len(best), int)
        for j in range(1, len(best)):
            padding = best[:j] + lengths[j - 1] * (rows[j] - rows[:j]) - (tokens[j] - tokens[:j])
            cut[j] = int(padding.argmin())
            following[j] = padding[cut[j]]
        best = following
        cuts.append(cut)
    ends, j = [], len(lengths)
    for cut in reversed(cuts):
        ends.append(int(lengths[j - 1]))
        j = cut[j]
    return ends[::-1]


def pack(docs: DataFrame, buckets: int = 16, batch_tokens: int = 65_536, seed: int = 0, id_col: str = "doc_id",
         text_col: str = "text", tokens: Column | None = None) -> DataFrame:
    """Assign every row to a batch; all columns stay.

    Adds ``n_tokens`` (words, or ``tokens``), ``padded_length`` (of its bucket),
    ``batch_id`` and ``batch_slot`` (from 0).  Columns of these names are
    replaced.  A batch holds as many rows as fit ``batch_tokens`` at the padded
    length, and a longer document is a batch of its own.  Rows without tokens are
    packed as well.  Each shard of a bucket ends with one batch that may not be
    full.  The histogram, a few thousand rows at most, comes to the driver.
    """
    added = ("n_tokens", "padded_length", "batch_id", "batch_slot")
    # Numbered names cannot clash with working columns, and Spark still drops what the caller does not use.
    kept = {f"column_{k}": c for k, c in enumerate(c for c in docs.columns if c.lower() not in added)}
    rows = docs.select(*[F.col(f"`{c}`").alias(k) for k, c in kept.items()],
                       (word_count(F.col(text_col)) if tokens is None else tokens).alias("n_tokens"),
                       F.xxhash64(F.lit(seed), id_col, text_col).alias("order"), F.col(id_col).alias("id"))
    histogram = sorted(tuple(r) for r in rows.groupBy(_bin(F.col("n_tokens")).alias("bin"))
                       .agg(F.max("n_tokens"), F.count("*")).select("max(n_tokens)", "count(1)").collect())
    lengths, counts = np.array(histogram, int).reshape(-1, 2).T
    ends = optimal_lengths(lengths, counts, buckets)
    totals = np.diff(np.concatenate([[0], np.cumsum(counts)[np.searchsorted(lengths, ends)]])) if ends else []
    padded, shards, per_batch = F.lit(0), F.lit(1), F.lit(1)
    for end, total in reversed(list(zip(ends, totals))):
        inside = F.col("n_tokens") <= end
        padded = F.when(inside, F.lit(end)).otherwise(padded)
        shards = F.when(inside, F.lit(int(-(-total // SHARD_ROWS)))).otherwise(shards)
        per_batch = F.when(inside, F.lit(max(1, batch_tokens // max(1, end)))).otherwise(per_batch)
    rows = (rows.withColumn("padded_length", padded).withColumn("per_batch", per_batch)
            .withColumn("shard", F.pmod(F.col("order"), shards)))
    place = F.row_number().over(Window.partitionBy("padded_length", "shard").orderBy("order", "id")) - 1
    return (rows.withColumn("place", place)
            .select(*[F.col(k).alias(c) for k, c in kept.items()], "n_tokens", "padded_length",
                    F.concat_ws("-", "padded_length", "shard", F.floor(F.col("place") / F.col("per_batch"))).alias("batch_id"),
                    (F.col("place") % F.col("per_batch")).alias("batch_slot")))
