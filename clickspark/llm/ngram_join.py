"""Near-duplicate documents by an exact Jaccard join on word n-grams.

The documents and their n-grams form a sparse 0/1 matrix; its product with its
own transpose holds the number of n-grams that two documents share.  The product
is computed in blocks, and only where a pair can still reach the threshold:

1. A document needs ``threshold`` of its own n-grams in common with a partner,
   so documents with too few n-grams that occur elsewhere are settled at once.
2. Documents with equal n-gram sets become one row of the matrix, and step 1 is
   repeated for the rows.
3. Two similar sets must share an n-gram among the rarest of each, as many as
   the size bound leaves.  Rows connected by such n-grams form a group; rows of
   different groups cannot be similar.
4. Inside a group the overlap counts are accumulated block by block, at a cost
   that follows the n-grams that rows really share.  Large groups are cut into
   tiles by set size, and tiles whose sizes are too far apart are not multiplied.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickspark.llm.components import connected_components, join_roots
from clickspark.llm.repeated_hashes import repeated_hashes, text_hashes
from clickspark.llm.tables import materialize
from clickspark.llm.words import TextBlock, mix, text_blocks, window_hashes

#: N-grams of one tile of the product, and rows and columns that are multiplied at a time.
TILE_NGRAMS = 1_000_000
ROWS = 2048
COLUMNS = 4096
#: An n-gram is multiplied with the dense ones if this many times its pairs exceed those of the block.
DENSE_COST = 200
#: Pairs that are counted at a time.
PAIRS = 1 << 20


def _ngrams(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct n-gram hashes of one text; a shorter text is one n-gram."""
    if len(words) < size:
        return window_hashes(words, len(words))[:1] ^ np.uint64(len(words))
    hashes = np.sort(window_hashes(words, size)[:len(words) - size + 1])
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]


def ngram_sets(docs: DataFrame, id_col: str, text_col: str, size: int, percent: int) -> DataFrame:
    """Per document: n-gram count, a hash of the set, and the set's repeated n-grams.

    ``ngrams`` is null where too few of them repeat for any partner.
    """
    def hashes_of(texts: pa.Array) -> np.ndarray:
        block = TextBlock(texts, lower=True)
        hashes = window_hashes(block.word_hashes(), size)[block.window_starts(size)]
        return hashes

    def short_or_long(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, text_col):
            block = TextBlock(batch.column(text_col), lower=True)
            words = block.word_hashes()
            counts, keys, sets = [], [], []
            for start, stop in zip(block.first_word[:-1], block.first_word[1:]):
                if start == stop:
                    counts.append(0), keys.append(None), sets.append(None)
                    continue
                ngrams = _ngrams(words[start:stop], size)
                counts.append(len(ngrams))
                keys.append(int(mix(mix(ngrams + np.uint64(1)).sum(keepdims=True)).view(np.int64)[0]))
                seen = repeated.contains(ngrams)
                enough = 100 * int(seen.sum()) >= percent * len(ngrams) or stop - start < size
                sets.append((ngrams if stop - start < size else ngrams[seen]).view(np.int64) if enough else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), pa.array(counts, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(sets, pa.list_(pa.int64()))], ["id", "n", "set_id", "ngrams"])

    repeated = repeated_hashes(docs, text_col, hashes_of, text_hashes(docs, text_col))
    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        short_or_long, "id long, n long, set_id long, ngrams array<long>")


def _shared_with_other_sets(sets: DataFrame, percent: int) -> DataFrame:
    """The sets that can still have a partner once equal sets count as one."""
    def hashes_of(ngrams: pa.Array) -> np.ndarray:
        return ngrams.flatten().to_numpy().view(np.uint64)

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ngrams")
            seen = repeated.contains(hashes_of(lists))
            bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])
            left = np.diff(np.concatenate([[0], np.cumsum(seen)])[bounds])
            enough = 100 * left >= percent * batch.column("n").to_numpy()
            values = lists.flatten().filter(pa.array(seen))
            offsets = pa.array(np.concatenate([[0], np.cumsum(left)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("set_id"), batch.column("n"), pa.ListArray.from_arrays(offsets, values)],
                ["set_id", "n", "ngrams"]).filter(pa.array(enough))

    total = sets.agg(F.sum(F.size("ngrams"))).first()[0] or 0
    repeated = repeated_hashes(sets, "ngrams", hashes_of, total, blocks=lambda batches, _: batches)
    return sets.mapInArrow(narrow, "set_id long, n long, ngrams array<long>")


def _candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Group of every set that shares one of its rarest n-grams with another set."""
    postings = sets.select("set_id", "n", F.explode("ngrams").alias("ngram"))
    shared = postings.groupBy("ngram").agg(F.count("*").alias("sets")).where("sets > 1")
    needed = F.ceil(F.col("n") * F.lit(percent) / 100)
    rarest = (postings.join(shared, "ngram").groupBy("set_id", "n")
              .agg(F.sort_array(F.collect_list(F.struct("sets", "ngram"))).alias("ranked"))
              .withColumn("prefix", F.size("ranked") - needed + 1).where("prefix > 0")
              .select("set_id", F.explode(F.slice("ranked", F.lit(1), F.col("prefix").cast("int"))).alias("r"))
              .select("set_id", F.col("r.ngram").alias("ngram")))
    rarest = materialize(rarest, "rare-ngrams")
    hubs = rarest.groupBy("ngram").agg(F.min("set_id").alias("hub"), F.count("*").alias("k")).where("k > 1")
    edges = rarest.join(hubs, "ngram").select(F.col("set_id").alias("a"), F.col("hub").alias("b"))
    return connected_components(edges).select(F.col("node").alias("set_id"), F.col("component").alias("group"))


def _tiles(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows for the blocked product: each set once for every tile pair it takes part in.

    Small groups share a tile and are told apart inside it.  A large group is
    cut into bands of set sizes, each band 1.4 times as wide as the one below;
    sets two bands apart differ too much in size to reach the threshold.
    """
    rows = groups.join(sets, "set_id").withColumn("band", F.floor(F.log("n") / F.log(F.lit(1.4))).cast("int"))
    bands = rows.groupBy("group", "band").agg(F.sum(F.size("ngrams")).alias("w"))
    tiles = F.ceil(F.col("w") / TILE_NGRAMS).cast("int")
    plan = (bands.groupBy("group")
            .agg(F.sum("w").alias("total"), F.map_from_entries(F.collect_list(F.struct("band", tiles))).alias("tiles")))
    rows = rows.join(plan, "group")
    small = F.col("total") <= TILE_NGRAMS
    own = F.pmod(F.xxhash64("set_id"), F.col("tiles")[F.col("band")]).cast("int")

    def others(step: int):
        """Tiles of a band at distance ``step``, as (lower tile, upper tile) pairs."""
        count = F.coalesce(F.col("tiles")[F.col("band") + step], F.lit(0))
        mine = F.struct(F.col("band").alias("band"), F.col("own").alias("tile"))
        theirs = F.transform(F.sequence(F.lit(1), count), lambda i: F.struct(
            (F.col("band") + step).alias("band"), (i - 1).cast("int").alias("tile")))
        return F.when(count > 0, F.transform(theirs, lambda t: F.struct(
            F.least(mine, t).alias("low"), F.greatest(mine, t).alias("high"), (mine <= t).alias("is_low"))))

    nowhere = F.array().cast("array<struct<low:struct<band:int,tile:int>,high:struct<band:int,tile:int>,is_low:boolean>>")
    pairs = F.concat(*[F.coalesce(others(step), nowhere) for step in (-1, 0, 1)])
    large_rows = (rows.where(~small).withColumn("own", own).withColumn("p", F.explode(pairs))
                  .select(F.xxhash64("group", "p.low", "p.high").alias("tile"), "group", "set_id", "n", "ngrams",
                          F.col("p.is_low").alias("is_low"), (F.col("p.low") == F.col("p.high")).alias("square")))
    weight = rows.where(small).agg(F.sum(F.size("ngrams"))).first()[0] or 0
    shared_tiles = max(32, -(-weight // TILE_NGRAMS))
    small_rows = rows.where(small).select(
        F.pmod(F.xxhash64("group"), F.lit(shared_tiles)).alias("tile"), "group", "set_id", "n", "ngrams",
        F.lit(True).alias("is_low"), F.lit(True).alias("square"))
    return small_rows.union(large_rows)


def _pairs(column: np.ndarray, owner: np.ndarray, in_left: np.ndarray, n_left: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Left and right row of every pair that shares a column, in pieces; entries are sorted by column and owner."""
    is_left = owner < n_left
    left, right = owner[is_left], owner[~is_left] - n_left
    first_right = np.searchsorted(column[~is_left], np.arange(len(in_left) + 1))
    partners = np.diff(first_right)[column[is_left]]
    ends = np.cumsum(partners)
    start = 0
    while start < len(left):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + PAIRS, "right")))
        n = partners[start:stop]
        begin = first_right[column[is_left][start:stop]] - (ends[start:stop] - n - done)
        yield np.repeat(left[start:stop], n), right[np.repeat(begin, n) + np.arange(n.sum())]
        start = stop


def _overlaps(left: list[np.ndarray], right: list[np.ndarray], least: int = 1) -> np.ndarray:
    """Shared n-grams of every pair of a left and a right row.

    N-grams of few rows are counted pair by pair, so rows that share little cost
    little; those of many rows are multiplied as dense blocks of columns.  N-grams
    that fewer than ``least`` rows of either side have are left out.
    """
    columns = np.unique(np.concatenate(left + right), return_inverse=True)[1]
    owner = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in left + right])
    in_left = np.bincount(columns[owner < len(left)], minlength=columns.max(initial=-1) + 1)
    in_right = np.bincount(columns) - in_left
    shared = np.minimum(in_left, in_right) >= least
    dense = shared & (in_left * in_right * DENSE_COST > len(left) * len(right))
    counts = np.zeros(len(left) * len(right), np.float32)

    def entries(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keep = chosen[columns]
        column, row = (np.cumsum(chosen) - 1)[columns[keep]], owner[keep]
        order = np.argsort(column, kind="stable")
        return column[order], row[order]

    few = shared & ~dense
    for a, b in _pairs(*entries(few), in_left[few], len(left)):
        np.add.at(counts, a * len(right) + b, 1)
    counts = counts.reshape(len(left), len(right))
    column, row = entries(dense)
    n_columns = int(dense.sum())
    for first in range(0, n_columns, COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        block = np.zeros((len(left) + len(right), min(COLUMNS, n_columns - first)), np.float32)
        block[row[a:b], column[a:b] - first] = 1
        counts += block[:len(left)] @ block[len(left):].T
    return counts.astype(np.int64)


def _multiply(percent: int):
    def one(sizes, ngrams, is_low, square):
        """Smallest row reachable from each row of a group, and how many rows each links with."""
        left = np.flatnonzero(is_low)
        right = left if square else np.flatnonzero(~is_low)
        roots, links = np.arange(len(sizes)), np.zeros(len(sizes), np.int64)
        for i in range(0, len(left), ROWS):
            for j in range(i if square else 0, len(right), ROWS):
                a, b, same = left[i:i + ROWS], right[j:j + ROWS], square and i == j
                shared = _overlaps([ngrams[k] for k in a], [ngrams[k] for k in b], 2 if same else 1)
                linked = 100 * shared >= percent * (sizes[a][:, None] + sizes[b][None, :] - shared)
                if same:
                    np.fill_diagonal(linked, False)
                else:
                    links[b] += linked.sum(axis=0)
                links[a] += linked.sum(axis=1)
                x, y = np.nonzero(linked & (roots[a][:, None] != roots[b][None, :]))
                roots = join_roots(roots, a[x], b[y])
        return roots, links

    def tile(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("group", "ascending"), ("set_id", "ascending")]).combine_chunks()
        groups = table.column("group").to_numpy()
        ids, sizes = table.column("set_id").to_numpy(), table.column("n").to_numpy()
        lists = table.column("ngrams").combine_chunks()
        values, at = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        is_low = table.column("is_low").to_numpy()
        square = table.column("square").to_numpy()
        roots, links = ids.copy(), np.zeros(len(ids), np.int64)
        cuts = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1], [True]]))
        for a, b in zip(cuts[:-1], cuts[1:]):
            ngrams = [values[at[i]:at[i + 1]] for i in range(a, b)]
            nearest, links[a:b] = one(sizes[a:b], ngrams, is_low[a:b], bool(square[a]))
            roots[a:b] = ids[a:b][nearest]
        return pa.table({"set_id": ids, "root": roots, "links": links}).filter(pa.array(links > 0))

    return tile


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                          percent: int = 75) -> DataFrame:
    """Components of the documents linked by n-gram Jaccard similarity.

    Two documents link when ``100 * |shared n-grams| >= percent * |all their
    n-grams|``, over distinct ``size``-word sequences after lower-casing A-Z.
    Text with fewer words is one n-gram; text without words (or null) links with
    nothing.  Returns one row per row of ``docs``: the id, ``n_shingles``,
    ``component_id`` (smallest id reachable by links, its own if there is none)
    and ``n_links`` (other texts it links with; equal n-gram sets count once).
    Repeated rows stay repeated; rows without an id group like all others and get
    a null component when no member has an id.  ``percent`` must be at least 72,
    which the bands of set sizes rely on.
    """
    if not 72 <= percent <= 100:
        raise ValueError("percent must be between 72 and 100")
    documents = materialize(ngram_sets(docs, id_col, text_col, size, percent), "ngram-sets")
    sets = (documents.where("ngrams is not null").groupBy("set_id")
            .agg(F.first("n").alias("n"), F.first("ngrams").alias("ngrams")))
    sets = materialize(_shared_with_other_sets(materialize(sets, "distinct-sets"), percent), "shared-sets")
    found = materialize(_tiles(sets, _candidate_groups(sets, percent)).groupBy("tile")
                        .applyInArrow(_multiply(percent), "set_id long, root long, links long"), "links")
    components = connected_components(found.select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("set_id").agg(F.sum("links").alias("n_links"))
    members = (components.withColumnRenamed("node", "set_id").join(links, "set_id", "left"))
    rows = (documents.select("id", "n", "set_id").join(members, "set_id", "left")
            .withColumn("component", F.coalesce("component", "set_id")))
    smallest = rows.where("n > 0").groupBy("component").agg(F.min("id").alias("smallest"))
    return rows.join(smallest, "component", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    Rows that repeat an id are kept or dropped together.  Rows without an id stay.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, **settings)
    dropped = groups.where(F.col("component_id") != F.col(id_col)).select(id_col).distinct()
    return docs.join(dropped, id_col, "left_anti")
