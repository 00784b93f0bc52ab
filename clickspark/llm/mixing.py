"""Mixing corpus sources to target weights by temperature.

Every source gets the weight (its token share) ** exponent, normalised.  An
exponent of 1 keeps the natural shares, 0 makes all sources equal.  The exponent
is found by bisection, and the weights are then realised exactly to the
document: each source is dealt into blocks in a random order, whole passes over a
source repeat it, and the last pass stops at the source's token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickspark.llm.tables import as_row

BLOCK_TOKENS = 2_000_000


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _bisect(holds, low: float = 0.0, high: float = 1.0) -> float:
    """Smallest exponent for which ``holds``; true from some exponent on, or ``high``."""
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high


def full_budget(tokens: np.ndarray, weights: np.ndarray) -> float:
    """The least number of tokens that holds every source in full at these weights."""
    return float((tokens / weights).max())


def temperature_exponent(tokens: np.ndarray, budget: float | None, target_entropy: float | None = None,
                         max_repetition: float | None = None) -> float:
    """Exponent for the given source sizes.

    ``target_entropy`` is the wished entropy of the weights, relative to equal
    weights (0 to 1); natural shares that are flatter already stay.
    ``max_repetition`` limits how often any source is repeated to fill ``budget``
    tokens.  With both, the repetition limit wins; with the limit alone, weights
    get as equal as it allows.  A budget that exceeds the limit even with natural
    shares gives those.  Without a budget, it is the least one that uses every source in full.
    """
    shares = tokens / tokens.sum()

    def weights(exponent: float) -> np.ndarray:
        w = shares ** exponent
        return w / w.sum()

    def entropy(exponent: float) -> float:
        w = weights(exponent)
        return float(-(w * np.log(w)).sum() / np.log(len(w))) if len(w) > 1 else 1.0

    def repetition(exponent: float) -> float:
        w = weights(exponent)
        return float((w / tokens).max() * (full_budget(tokens, w) if budget is None else budget))

    exponent = 0.0
    if target_entropy is not None:
        exponent = _bisect(lambda e: entropy(e) <= target_entropy)
    if max_repetition is not None:
        exponent = max(exponent, _bisect(lambda e: repetition(e) <= max_repetition))
    return exponent


def mix_sources(docs: DataFrame, budget_share: float | None = 1.0, target_entropy: float | None = None,
                max_repetition: float | None = None, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", tokens: Column | None = None) -> DataFrame:
    """Documents of the mixture, in all their columns, with where each one stands in it.

    The budget is ``budget_share`` of all tokens (words, or ``tokens``), or with None as
    much as it takes to use every document with a token at least once.  Adds
    ``mix_source``, ``mix_tokens``, ``mix_weight`` (the source's share of the
    budget), ``mix_repetition`` (0 for the first use of a document) and
    ``mix_position`` (0 to 1; sorting by it interleaves the sources evenly).
    Columns of these names are replaced.  A null source is a source of its own.
    Each source ends with the document that reaches its budget.  Sources without a token take
    no part, nor do texts without a token.  One row per source comes to the driver.
    """
    added = ("mix_source", "mix_tokens", "mix_weight", "mix_repetition", "mix_position")
    rows = docs.select(as_row(docs, added), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("mix_source"),
                       (word_count(F.col(text_col)) if tokens is None else tokens).alias("mix_tokens"),
                       F.xxhash64(F.lit(seed), id_col, text_col).alias("key"), F.col(id_col).alias("id")).where("mix_tokens > 0")
    sizes = rows.groupBy("mix_source").agg(F.sum("mix_tokens").alias("n")).collect()
    if not sizes:
        return rows.select("row.*", "mix_source", "mix_tokens", F.lit(0.0).alias("mix_weight"),
                           F.lit(0).alias("mix_repetition"), F.lit(0.0).alias("mix_position"))
    n = np.array([r["n"] for r in sizes], float)
    budget = None if budget_share is None else budget_share * n.sum()
    exponent = temperature_exponent(n, budget, target_entropy, max_repetition)
    weights = (n / n.sum()) ** exponent
    weights /= weights.sum()
    budget = full_budget(n, weights) if budget is None else budget
    plan = docs.sparkSession.createDataFrame(
        [(r["mix_source"], float(w), float(w * budget), max(1, int(np.ceil(w * budget / r["n"] - 1e-9))),
          max(1, int(r["n"] // BLOCK_TOKENS))) for r, w in zip(sizes, weights)],
        "mix_source string, mix_weight double, budget double, passes int, blocks int")
    # The plan came from the driver, so it is small enough for every task.
    dealt = (rows.join(F.broadcast(plan), "mix_source")
             .withColumn("mix_repetition", F.explode(F.sequence(F.lit(0), F.col("passes") - 1)))
             .withColumn("order", F.xxhash64("key", "mix_repetition"))
             .withColumn("block", F.pmod(F.col("order"), F.col("blocks"))))
    block = ["mix_source", "mix_repetition", "block"]
    in_source = (Window.partitionBy("mix_source").orderBy("mix_repetition", "block")
                 .rowsBetween(Window.unboundedPreceding, -1))
    starts = (dealt.groupBy(*block).agg(F.sum("mix_tokens").alias("size"))
              .withColumn("start", F.coalesce(F.sum("size").over(in_source), F.lit(0))).drop("size"))
    in_block = Window.partitionBy(*block).orderBy("order", "id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("start") + F.coalesce(F.sum("mix_tokens").over(in_block), F.lit(0))
    return (dealt.join(starts, block).withColumn("before", before).where("before < budget")
            .select("row.*", "mix_source", "mix_tokens", "mix_weight", "mix_repetition",
                    (F.col("before") / F.col("budget")).alias("mix_position")))
