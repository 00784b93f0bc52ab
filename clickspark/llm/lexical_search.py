"""Exact ranked search for a set of queries over all documents.

A document's score for a query is the sum over the query's terms of a term weight
(rare terms weigh more) times the term's impact on the document (more occurrences
in a shorter document count more), all in whole numbers.

Documents are read in chunks.  Each chunk becomes an inverted index whose posting
lists are cut into blocks of similar documents.  A block stores the largest impact
that any of its documents has on each term, so the summary times the query bounds
the score of every document in it.  A block whose bound is below the score of the
query's present k-th result is skipped; all others are scored in full, so the
result is that of scoring everything.

Lists are visited from the rarest term on, and a document is judged in the list of
the rarest term that it shares with the query.  Rarer terms then add nothing, so
summaries leave them out: long lists have short summaries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickspark.llm.tables import materialize
from clickspark.llm.words import NOT_ALPHANUMERIC, TextBlock, text_blocks

#: Distinct terms of the queries that are searched in one pass over the documents.
TERMS_PER_PASS = 8192
#: Cells of the impact matrix of one chunk of documents, and documents of a posting block.
CHUNK_CELLS = 1 << 23
BLOCK = 32

NO_ID = np.iinfo(np.int64).max


@dataclass
class QueryBlock:
    """Queries of one pass: their ids, the hashes of their terms, and how often query ``i`` has term ``t``."""

    ids: list
    terms: np.ndarray
    counts: np.ndarray


def _query_blocks(queries: DataFrame, id_col: str, text_col: str, terms_per_pass: int) -> Iterator[QueryBlock]:
    """Cut the queries into blocks of a bounded number of distinct terms, one query at least."""
    def block(ids: list, texts: list[np.ndarray]) -> QueryBlock:
        terms = np.unique(np.concatenate(texts))
        counts = np.zeros((len(terms), len(ids)))
        for i, hashes in enumerate(texts):
            np.add.at(counts[:, i], np.searchsorted(terms, hashes), 1)
        return QueryBlock(ids, terms, counts)

    ids, texts, seen = [], [], set()
    for row in queries.select(id_col, text_col).distinct().sort(id_col, text_col).toLocalIterator():
        hashes = TextBlock(pa.array([row[1]], pa.string()), lower=True, separators=NOT_ALPHANUMERIC).word_hashes()
        if len(seen | set(hashes.tolist())) > terms_per_pass and ids:
            yield block(ids, texts)
            ids, texts, seen = [], [], set()
        ids.append(row[0])
        texts.append(hashes)
        seen.update(hashes.tolist())
    if ids:
        yield block(ids, texts)


def term_vectors(docs: DataFrame, terms: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """Per document: ``n`` terms in all, and how often it has each of ``terms`` (positions and counts)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text"):
            block = TextBlock(batch.column("text"), lower=True, separators=NOT_ALPHANUMERIC)
            hashes = block.word_hashes()
            at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
            known = terms[at] == hashes
            cells, counts = np.unique(block.text_of_word()[known] * len(terms) + at[known], return_counts=True)
            offsets = pa.array(np.searchsorted(cells, np.arange(block.n_texts + 1) * len(terms)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(block.n_words, pa.int64()),
                 pa.ListArray.from_arrays(offsets, pa.array(cells % len(terms), pa.int32())),
                 pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64()))], ["id", "n", "terms", "counts"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(count, "id long, n long, terms array<int>, counts array<long>"))


def _by_similarity(impacts: np.ndarray) -> np.ndarray:
    """Order that puts documents next to those that are nearest to the same sample document."""
    samples = impacts[::max(1, math.isqrt(len(impacts)))]
    lengths = np.maximum(np.linalg.norm(samples, axis=1), 1)
    return np.argsort((impacts @ samples.T / lengths).argmax(axis=1), kind="stable")


class _Best:
    """The ``k`` best documents of each query so far."""

    def __init__(self, n_queries: int, k: int):
        self.k = k
        self.query, self.doc, self.score = (np.empty(0, np.int64) for _ in range(3))
        self.least = np.ones(n_queries)

    def add(self, found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        query, doc, score = (np.concatenate([old, *new]).astype(np.int64)
                             for old, new in zip((self.query, self.doc, self.score), zip(*found)))
        order = np.lexsort([doc, -score, query])
        query, doc, score = query[order], doc[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.query, self.doc, self.score = (x[rank < self.k] for x in (query, doc, score))
        last = rank == self.k - 1
        self.least[query[last]] = score[last]


def _search_chunk(ids: np.ndarray, impacts: np.ndarray, weights: np.ndarray, best: _Best) -> None:
    """Add the results of one chunk; columns of ``impacts`` and rows of ``weights`` go from the rarest term on."""
    order = _by_similarity(impacts)
    ids, impacts = ids[order], impacts[order]
    term, doc = np.nonzero(impacts.T)
    lists = np.searchsorted(term, np.arange(len(weights) + 1))
    judged = np.zeros((len(ids), weights.shape[1]), dtype=bool)
    found = []
    for t in np.flatnonzero(np.diff(lists)):
        queries = np.flatnonzero(weights[t])
        if not len(queries):
            continue
        postings = doc[lists[t]:lists[t + 1]]
        vectors, wanted = impacts[postings, t:], weights[t:, queries]
        summaries = np.maximum.reduceat(vectors, np.arange(0, len(postings), BLOCK))
        open_blocks = summaries.astype(np.float64) @ wanted >= best.least[queries]
        cells = np.ix_(postings, queries)
        open_cells = np.repeat(open_blocks, BLOCK, axis=0)[:len(postings)] & ~judged[cells]
        judged[cells] = True
        rows, columns = np.flatnonzero(open_cells.any(axis=1)), np.flatnonzero(open_cells.any(axis=0))
        if len(rows):
            scores = vectors[rows].astype(np.float64) @ wanted[:, columns]
            i, j = np.nonzero(open_cells[np.ix_(rows, columns)] & (scores >= best.least[queries[columns]]))
            found.append((queries[columns[j]], ids[postings[rows[i]]], scores[i, j]))
    if found:
        best.add(found)


def _search(docs: DataFrame, block: QueryBlock, id_col: str, text_col: str, k: int) -> DataFrame:
    """The ``k`` best documents of each query of one block, best first within every task."""
    vectors = materialize(term_vectors(docs, block.terms, id_col, text_col), "term-vectors")
    n_docs, n_terms = vectors.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    having = np.zeros(len(block.terms), np.int64)
    # One row per query term.
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        having[row["term"]] = row["count"]
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in having], np.float64)
    rarest_first = np.argsort(having, kind="stable")
    column = np.argsort(rarest_first)
    weights = (block.counts * weight[:, None])[rarest_first]
    chunk = max(BLOCK, CHUNK_CELLS // max(1, len(weights)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(block.ids), k)
        for batch in batches:
            for start in range(0, batch.num_rows, chunk):
                part = batch.slice(start, chunk)
                counts = part.column("counts").flatten().to_numpy()
                terms = column[part.column("terms").flatten().to_numpy()]
                doc = np.repeat(np.arange(part.num_rows), part.column("terms").value_lengths().to_numpy())
                # Python's integers: the product can exceed 64 bits on a large corpus.
                length = np.array([75 + 25 * n * n_docs // n_terms for n in part.column("n").to_pylist()], np.int64)
                impacts = np.zeros((part.num_rows, len(weights)), np.float32)
                impacts[doc, terms] = 1_000_000_000 * counts // (1000 * counts + 12 * length[doc])
                ids = part.column("id").fill_null(NO_ID).to_numpy()
                _search_chunk(ids, impacts, weights, best)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (best.query, best.doc, best.score)],
                                         ["query", "doc", "score"])

    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    names = docs.sparkSession.createDataFrame(list(enumerate(block.ids)), "query long, item long")
    return (vectors.where(F.size("terms") > 0).mapInArrow(search, "query long, doc long, score long")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .join(F.broadcast(names), "query")
            .select("item", "rank", F.when(F.col("doc") != NO_ID, F.col("doc")).alias("doc"), "score"))


def search(docs: DataFrame, queries: DataFrame, k: int = 20, doc_id: str = "doc_id", doc_text: str = "text",
           query_id: str = "item_id", query_text: str = "text", terms_per_pass: int = TERMS_PER_PASS) -> DataFrame:
    """The ``k`` documents that match each query best.

    Terms are runs of letters and digits, where every character outside ASCII
    counts as a letter; only A-Z are lower-cased.  Returns the query's id,
    ``rank`` from 1, the document's id and ``score``; equal scores rank by
    ascending document id.  Documents that share no term of weight with the query
    are no results, so a query can have fewer than ``k``, and one without terms
    has none.  Null texts have no terms.  Rows that repeat a document are ranked
    one by one, those without an id last among equals; a query that is repeated
    with its text counts once.  Ids are whole numbers.  Queries pass through the
    driver in blocks of ``terms_per_pass`` terms, each a pass over the documents.
    """
    blocks = _query_blocks(queries.select(F.col(query_id).cast("long").alias("id"), F.col(query_text).alias("text")),
                           "id", "text", terms_per_pass)
    found = [_search(docs, block, doc_id, doc_text, k) for block in blocks if len(block.terms)]
    none = docs.sparkSession.createDataFrame([], "item long, rank int, doc long, score long")
    return reduce(DataFrame.unionAll, found, none).toDF(query_id, "rank", doc_id, "score")
