"""Removal of long passages that an earlier document already has.

Hashing every word window of a corpus is too much to shuffle.  A difference
cover needs fewer: with positions taken at the residues of ``COVER`` modulo
``PERIOD``, any two occurrences of a passage have a sampled position at the same
distance from their starts, because every residue is a difference of two members
of the cover.  So windows of ``length - PERIOD + 1`` words, hashed at sampled
positions only, are anchors: a passage of ``length`` words that occurs twice has
an anchor that occurs twice.  Around repeated anchors the search is extended to
all full windows, which are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickspark.llm.repeated_hashes import repeated_hashes, text_hashes
from clickspark.llm.words import TextBlock, mix, text_blocks, window_hashes

#: A perfect difference set: each residue modulo 31 but zero is one difference of its members.
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)

NO_ID = np.iinfo(np.int64).max


def _anchor_positions(block: TextBlock, length: int) -> np.ndarray:
    """Sampled word positions at which an anchor of ``length`` words fits into its text."""
    starts = block.window_starts(length)
    within = starts - block.first_word[:-1][block.text_of_word()[starts]]
    return starts[np.isin(within % PERIOD, COVER)]


def _candidates(block: TextBlock, words: np.ndarray, length: int, repeated) -> np.ndarray:
    """Starts of all full windows that contain a repeated anchor."""
    anchor = length - PERIOD + 1
    at = _anchor_positions(block, anchor)
    at = at[repeated.contains(window_hashes(words, anchor)[at])]
    marks = np.zeros(len(words) + 1, np.int64)
    marks[at] = 1
    before = np.concatenate([[0], np.cumsum(marks)])
    starts = block.window_starts(length)
    return starts[before[starts + PERIOD] > before[starts]]


def _covered(n: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of ``n`` words lie in a window at ``starts``."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + length, -1)
    return np.cumsum(steps)[:n] > 0


def _pieces(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.array([v.tobytes() for v in np.split(values, starts[1:])], pa.binary())


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Drop every word that lies in a ``length``-word window of a document with a smaller id.

    Windows are judged on the input texts, so a passage stays whole in the
    document with the smallest id and goes everywhere else.  Repeats inside one
    document stay.  Words are compared as they are, case included.

    Returns one row per row of ``docs``: the id, ``text`` (kept words joined by
    one space), ``n_words`` and ``n_removed``.  Null, empty and blank texts give
    an empty text.  Rows that share an id do not remove text from each other;
    rows without an id come after all others.
    """
    if length <= PERIOD:
        raise ValueError(f"length must exceed {PERIOD}")
    anchor = length - PERIOD + 1

    def anchors(texts: pa.Array) -> np.ndarray:
        block = TextBlock(texts)
        return window_hashes(block.word_hashes(), anchor)[_anchor_positions(block, anchor)]

    def id_values(batch: pa.RecordBatch) -> np.ndarray:
        return batch.column("id").fill_null(NO_ID).to_numpy(zero_copy_only=False)

    repeated = repeated_hashes(docs, text_col, anchors, text_hashes(docs, text_col) * len(COVER) // PERIOD, cells_per_hash=8)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # There can be five times as many windows as anchors, so they get more slices.
    slice_bits = repeated.slice_bits + 2
    edges = np.arange(1, 2 ** slice_bits, dtype=np.uint64) << np.uint64(64 - slice_bits)

    def send_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            block = TextBlock(batch.column("text"))
            words = block.word_hashes()
            starts = _candidates(block, words, length, repeated)
            hashes = window_hashes(words, length)[starts]
            owners = id_values(batch)[block.text_of_word()[starts]]
            order = np.lexsort([owners, hashes])
            hashes, owners = hashes[order], owners[order]
            first = np.ones(len(hashes), dtype=bool)
            first[1:] = hashes[1:] != hashes[:-1]
            hashes, owners = hashes[first], owners[first]
            cuts = np.searchsorted(hashes, edges)
            parts = [(k, h.tobytes(), o.tobytes())
                     for k, (h, o) in enumerate(zip(np.split(hashes, cuts), np.split(owners, cuts))) if len(h)]
            columns = list(zip(*parts)) if parts else [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.binary()), pa.array(columns[2], pa.binary())],
                ["slice", "hashes", "owners"])

    def first_owners(table: pa.Table) -> pa.Table:
        hashes = np.frombuffer(b"".join(table.column("hashes").to_pylist()), np.uint64)
        owners = np.frombuffer(b"".join(table.column("owners").to_pylist()), np.int64)
        order = np.lexsort([owners, hashes])
        hashes, owners = hashes[order], owners[order]
        first = np.concatenate([[True], hashes[1:] != hashes[:-1]])
        hashes, owners = hashes[first], owners[first]
        # Sent on in one piece for each group of owners.
        group = (mix(owners) >> np.uint64(64 - slice_bits)).astype(np.int32)
        order = np.argsort(group, kind="stable")
        groups, starts = np.unique(group[order], return_index=True)
        return pa.table({"owners_group": groups, "owners": _pieces(owners[order], starts),
                         "hashes": _pieces(hashes[order], starts)})

    def by_owner(table: pa.Table) -> pa.Table:
        hashes = np.frombuffer(b"".join(table.column("hashes").to_pylist()), np.uint64)
        owners = np.frombuffer(b"".join(table.column("owners").to_pylist()), np.int64)
        order = np.argsort(owners, kind="stable")
        ids, starts = np.unique(owners[order], return_index=True)
        return pa.table({"id": ids, "own": _pieces(hashes[order], starts)})

    def texts_to_edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            block = TextBlock(batch.column("text"))
            starts = _candidates(block, block.word_hashes(), length, repeated)
            edit = np.zeros(block.n_texts, dtype=bool)
            edit[block.text_of_word()[starts]] = True
            yield pa.RecordBatch.from_arrays([pa.array(id_values(batch)), batch.column("id"), batch.column("text"),
                                              pa.array(edit)], ["id", "doc", "text", "edit"])

    def drop_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            block = TextBlock(batch.column("text"))
            words = block.word_hashes()
            windows = window_hashes(words, length)
            keep = np.ones(len(words), dtype=bool)
            edit, owned = batch.column("edit").to_pylist(), batch.column("own")
            starts = _candidates(block, words, length, repeated)
            bounds = np.searchsorted(starts, block.first_word)
            for d in np.flatnonzero(edit):
                at = starts[bounds[d]:bounds[d + 1]]
                own = np.frombuffer(owned[int(d)].as_py() or b"", np.uint64)
                at = at[~np.isin(windows[at], own)]
                first, last = block.first_word[d], block.first_word[d + 1]
                keep[first:last] = ~_covered(last - first, at - first, length)
            texts, data = [], block.data.tobytes()
            for first, last in zip(block.first_word[:-1], block.first_word[1:]):
                kept = np.flatnonzero(keep[first:last]) + first
                texts.append(b" ".join([data[a:b] for a, b in zip(block.starts[kept].tolist(), block.ends[kept].tolist())]))
            removed = np.bincount(block.text_of_word()[~keep], minlength=block.n_texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(block.n_words, pa.int64()),
                 pa.array(removed, pa.int64())], [id_col, "text", "n_words", "n_removed"])

    own = (docs.mapInArrow(send_windows, "slice int, hashes binary, owners binary")
           .groupBy("slice").applyInArrow(first_owners, "owners_group int, owners binary, hashes binary")
           .groupBy("owners_group").applyInArrow(by_owner, "id long, own binary"))
    rows = docs.mapInArrow(texts_to_edit, "id long, doc long, text string, edit boolean")
    result = f"`{id_col}` long, text string, n_words long, n_removed long"
    untouched = rows.where("not edit").withColumn("own", F.lit(None).cast("binary"))
    edited = rows.where("edit").join(own, "id", "left")
    return untouched.unionByName(edited).mapInArrow(drop_windows, result)
