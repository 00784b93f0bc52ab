"""Connected components of a graph that may be larger than any one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickspark.llm.tables import materialize


def join_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots of all rows of a block once each ``a[k]`` is linked with ``b[k]``; the smaller root stays."""
    while True:
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        if (low == high).all():
            return roots
        target = np.arange(len(roots))
        np.minimum.at(target, high, low)
        while (target[target] != target).any():
            target = target[target]
        roots = target[roots]


def _toward_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node ``a`` to the smallest node among them and ``a``.

    With ``both_ways`` only larger neighbours move, otherwise the smaller ones
    and the node itself.
    """
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    linked = edges.join(smallest, "a")
    if both_ways:
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
    else:
        moved = (linked.select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(smallest.select("a", F.col("m").alias("b"))))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node in ``edges`` (``a``, ``b``: long): its smallest node.

    Returns ``node`` and ``component``.  Alternates two steps that replace edges
    by edges to smaller nodes until every component is a star around its
    smallest node.  A node with very many neighbours is only ever met by a join,
    which adaptive execution can split, and by a minimum that is combined before
    the shuffle.  Each pass is written to the shared folder.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct(), "components")
    state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = edges.agg(state).first()[0]
    while before[0]:
        swapped = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
        large = _toward_smallest(edges.union(swapped), both_ways=True)
        edges = materialize(_toward_smallest(large, both_ways=False), "components")
        after = edges.agg(state).first()[0]
        if after == before:
            break
        before = after
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
