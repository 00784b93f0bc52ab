"""Near-duplicate vectors by cosine, found with a product-quantised inverted index.

Vectors are scaled to length one, so a cosine threshold is a largest distance.
The index has coarse lists, one per centroid, and stores each vector of a list as a
short code: the nearest codeword of its residual in every subspace, and how far the
code is from the vector.

A vector is looked up in its own list and in every other list that can hold a
neighbour: if ``x`` lies in the list of ``c`` and ``y`` in that of ``d``, then ``y``
is at most as far beyond the border between ``c`` and ``d`` as ``x`` is from ``y``.
In a list, distances to the codes come from tables that are computed once per
looked-up vector.  A code that is farther away than the threshold and its own error
allow cannot belong to a neighbour; the others are compared exactly.  Both bounds are
strict, so no pair is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickspark.llm.components import connected_components, join_roots
from clickspark.llm.tables import materialize

#: Vectors that the index is fitted on (those with the smallest hashes); every vector is indexed.
SAMPLE = 20_000
#: Vectors of one list that a task compares with as many others, and vectors of a list aimed at.
TILE = 2048
LIST_SIZE = 1024
MOST_LISTS = 256
SUBSPACES = 8
CODEWORDS = 256
ROUNDING = 1e-5


def _squares(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distances between all points and centers."""
    gaps = (points ** 2).sum(axis=1)[:, None] + (centers ** 2).sum(axis=1) - 2 * points @ centers.T
    return np.maximum(gaps, 0)


def _k_means(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """At most ``k`` centers; the start is spread evenly over the points."""
    centers = np.unique(points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)], axis=0)
    for _ in range(rounds):
        nearest = _squares(points, centers).argmin(axis=1)
        order = np.argsort(nearest, kind="stable")
        used, starts, sizes = np.unique(nearest[order], return_index=True, return_counts=True)
        centers[used] = np.add.reduceat(points[order], starts) / sizes[:, None]
    return centers


@dataclass
class VectorIndex:
    """Centroids of the lists, and the codewords of each subspace of the residuals."""

    centers: np.ndarray
    codewords: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> VectorIndex:
        centers = _k_means(sample, lists)
        residuals = sample - centers[_squares(sample, centers).argmin(axis=1)]
        return cls(centers, [_k_means(part, CODEWORDS) for part in cls.parts(residuals)])

    @staticmethod
    def parts(rows: np.ndarray) -> list[np.ndarray]:
        return np.array_split(rows, min(SUBSPACES, rows.shape[1]), axis=1)

    def encode(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Code of each residual and the distance between the two."""
        codes = np.stack([_squares(part, words).argmin(axis=1)
                          for part, words in zip(self.parts(residuals), self.codewords)], axis=1)
        decoded = np.concatenate([words[codes[:, m]] for m, words in enumerate(self.codewords)], axis=1)
        return codes.astype(np.uint8), np.linalg.norm(residuals - decoded, axis=1)

    def distances(self, residuals: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distance from each looked-up residual to each code, summed from one table per subspace."""
        total = np.zeros((len(residuals), len(codes)))
        for m, (part, words) in enumerate(zip(self.parts(residuals), self.codewords)):
            total += _squares(part, words)[:, codes[:, m]]
        return np.sqrt(total)

    def lists_to_search(self, vectors: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """Own list of each vector, and which lists can hold a vector within ``radius`` of it."""
        squares = _squares(vectors, self.centers)
        own = squares.argmin(axis=1)
        beyond = squares - squares[np.arange(len(own)), own][:, None]
        apart = np.sqrt(_squares(self.centers, self.centers))[own]
        return own, beyond <= 2 * radius * apart + ROUNDING


def _unit_vectors(lists: pa.ListArray, width: int) -> np.ndarray:
    """Vectors scaled to length one, shorter ones filled up with zeros."""
    sizes = lists.value_lengths().to_numpy()
    rows = np.zeros((len(sizes), width))
    rows[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    rows /= np.abs(rows).max(axis=1, initial=0)[:, None]
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def _place(index: VectorIndex, radius: float, width: int):
    """Send every vector to its own list, and to look up, to all lists before it that it must search."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _unit_vectors(batch.column("vector"), width)
            own, search = index.lists_to_search(vectors, radius)
            codes, errors = index.encode(vectors - index.centers[own])
            search &= np.arange(search.shape[1]) <= own[:, None]
            search[np.arange(len(own)), own] = True
            row, to = np.nonzero(search)
            for start in range(0, len(row), TILE):
                r, c = row[start:start + TILE], to[start:start + TILE]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("space").take(pa.array(r)), pa.array(c, pa.int32()), pa.array(c == own[r]),
                     batch.column("twin").take(pa.array(r)), batch.column("copies").take(pa.array(r)),
                     pa.array([v.tobytes() for v in vectors[r]], pa.binary()),
                     pa.array([v.tobytes() for v in codes[r]], pa.binary()), pa.array(errors[r])],
                    ["space", "list", "stored", "twin", "copies", "vector", "code", "error"])

    return place


def _compare(index: VectorIndex, radius: float, threshold: float):
    """Links between the vectors of one tile, or of two tiles of the same list."""
    def matrix(column: pa.ChunkedArray, dtype) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        vectors, codes = matrix(table.column("vector"), np.float64), matrix(table.column("code"), np.uint8)
        stored, tile = table.column("stored").to_numpy(), table.column("tile").to_numpy()
        errors, copies = table.column("error").to_numpy(), table.column("copies").to_numpy()
        residuals = vectors - index.centers[key[1].as_py()]
        roots, links = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)

        def look_up(rows: np.ndarray, among: np.ndarray) -> None:
            nonlocal roots
            for start in range(0, len(rows), 512):
                a = rows[start:start + 512]
                near = index.distances(residuals[a], codes[among]) <= radius + errors[among] + ROUNDING
                near &= ~(stored[a][:, None] & (tile[a][:, None] == tile[among]) & (a[:, None] >= among))
                a, b = a[near.any(axis=1)], among[near.any(axis=0)]
                linked = near[near.any(axis=1)][:, near.any(axis=0)] & (vectors[a] @ vectors[b].T >= threshold)
                links[a] += linked @ copies[b]
                links[b] += copies[a] @ linked
                i, j = np.nonzero(linked & (roots[a][:, None] != roots[b]))
                roots = join_roots(roots, a[i], b[j])

        first = tile == tile.min()
        if key[2].as_py() == key[3].as_py():
            look_up(np.arange(len(tile)), np.flatnonzero(stored))
        else:
            look_up(np.flatnonzero(first), np.flatnonzero(~first & stored))
            look_up(np.flatnonzero(~first & ~stored), np.flatnonzero(first & stored))
        twins = table.column("twin").to_numpy()
        return pa.table({"twin": twins, "root": twins[roots], "links": links}).filter(pa.array(links > 0))

    return compare


def _links(twins: DataFrame, threshold: float) -> DataFrame:
    """Linked vectors: ``twin``, a vector it is connected with, and the number of vectors it links with."""
    radius = math.sqrt(2 - 2 * threshold)
    width, = twins.agg(F.max(F.size("vector"))).first()
    schema = "twin long, root long, links long"
    if width is None:
        return twins.sparkSession.createDataFrame([], schema)
    largest, = twins.groupBy("space").count().agg(F.max("count")).first()
    sample = twins.select("vector", "twin").orderBy("twin").limit(SAMPLE).select("vector").toArrow()
    sample = _unit_vectors(sample.column("vector").combine_chunks(), width)
    index = VectorIndex.fit(sample, min(MOST_LISTS, -(-largest // LIST_SIZE)))
    placed = materialize(twins.mapInArrow(
        _place(index, radius, width), "space long, list int, stored boolean, twin long, copies long, vector binary, "
        "code binary, error double"), "placed-vectors")
    tiles = placed.groupBy("space", "list").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("twin"), F.col("tiles")).cast("int")
    return (placed.join(tiles, ["space", "list"]).withColumn("tile", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other"))
            .drop("tiles", "other").groupBy("space", "list", "low", "high")
            .applyInArrow(_compare(index, radius, threshold), schema))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Groups of vectors with the same label that are linked by a cosine of ``threshold`` or more.

    Returns one row per row of ``vectors``: the id, ``n_links`` (other rows it links
    with), ``component_id`` (smallest id reachable by links, its own included) and
    ``kept`` (whether that is its own id).  A vector links with nothing if it is
    null, empty, zero, or has a null or non-finite element, or if its label is null;
    vectors of different lengths do not link.  Rows that repeat an id count as other
    rows.  Rows without an id take part; they are kept only where no row of their
    group has an id.  Equal vectors are compared once, however many there are.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    vector = F.col("vector")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False)) & ~F.isnan(x))
    usable = F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False)) & F.col("label").isNotNull()
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                           F.col(label_col).alias("label"))
            .withColumn("space", F.xxhash64("label", F.size("vector")))
            .withColumn("twin", F.when(usable, F.xxhash64("space", "vector"))))
    twins = materialize(rows.where("twin is not null").groupBy("twin").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("space").alias("space"),
        F.first("vector").alias("vector")), "distinct-vectors")
    found = materialize(_links(twins, threshold), "vector-links")
    groups = connected_components(found.select(F.col("twin").alias("a"), F.col("root").alias("b")))
    linked = (twins.select("twin", "id", "copies")
              .join(found.groupBy("twin").agg(F.sum("links").alias("links")), "twin", "left")
              .join(groups.withColumnRenamed("node", "twin"), "twin", "left")
              .withColumn("component", F.coalesce("component", "twin")))
    smallest = linked.groupBy("component").agg(F.min("id").alias("smallest"))
    linked = linked.join(smallest, "component").select(
        "twin", "smallest", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    component = F.when(F.col("twin").isNull(), F.col("id")).otherwise(F.col("smallest"))
    return (rows.select("id", "twin").join(linked, "twin", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")))
