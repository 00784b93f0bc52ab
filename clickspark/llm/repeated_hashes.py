"""A filter of the hashes that occur at least twice in a corpus.

Most word windows of a corpus occur once.  Operators that look for shared text
first learn which hashes repeat, and then work on those only.  The filter is a
bit map of fixed size: it never misses a repeated hash, and takes a unique one
for repeated with a probability of (repeated hashes) / (cells).  The cells follow
the size of the corpus up to ``MOST_BITS``.  Callers stay exact, so a filter that
is crowded beyond that costs time and changes no result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickspark.llm.words import text_blocks

MOST_BITS = 28
HASHES_PER_SLICE = 2_000_000
#: Leading bits by which one shuffle cuts the hashes, and hashes that a task gathers before it sends them on.
BITS_PER_SHUFFLE = 10
HASHES_HELD = 1_000_000


class RepeatedHashes:
    """Broadcast bit map; ``contains`` is for use inside tasks.

    ``slice_bits`` is the number of leading bits that cut the hash range into
    parts of a bounded size for the corpus.
    """

    def __init__(self, spark, bit_map: np.ndarray, bits: int, slice_bits: int):
        self.slice_bits = slice_bits
        self._map = spark.sparkContext.broadcast(bit_map)
        self._shift = np.uint64(64 - bits)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        cells = hashes >> self._shift
        return (self._map.value[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 > 0


def text_hashes(docs: DataFrame, text_col: str) -> int:
    """About how many words, and so word windows, the texts have."""
    return (docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0) // 6


def _cut(pieces: Iterator[np.ndarray], bits: int, short: bool) -> Iterator[pa.RecordBatch]:
    """Send hashes on by their leading ``bits``; as 32 bits behind those if ``short``.

    A hash goes out at most twice from as many as are held, so one that every
    document has adds little to its slice.
    """
    def send(held: list[np.ndarray]) -> pa.RecordBatch:
        hashes = np.sort(np.concatenate(held))
        if len(hashes) > 2:
            hashes = hashes[np.concatenate([[True, True], hashes[2:] != hashes[:-2]])]
        slices, starts = np.unique(hashes >> np.uint64(64 - bits), return_index=True)
        values = (hashes >> np.uint64(32 - bits)).astype(np.uint32) if short else hashes
        parts = [p.tobytes() for p in np.split(values, starts[1:])] if len(slices) else []
        return pa.RecordBatch.from_arrays([pa.array(slices.astype(np.int32)), pa.array(parts, pa.binary())],
                                          ["slice", "hashes"])

    held, count = [], 0
    for piece in pieces:
        held.append(piece)
        count += len(piece)
        if count >= HASHES_HELD:
            yield send(held)
            held, count = [], 0
    if held:
        yield send(held)


def sliced_hashes(rows: DataFrame, column: str, hashes_of: Callable[[pa.Array], np.ndarray], slice_bits: int,
                  blocks: Callable[[Iterator[pa.RecordBatch], str], Iterator[pa.RecordBatch]] = text_blocks) -> DataFrame:
    """All hashes as rows of ``slice`` (their leading bits) and ``hashes``.

    Many slices are reached in several shuffles, each of which cuts the parts of the
    one before.  So a row holds many hashes however many slices there are, and the
    number of rows follows that of the hashes.
    """
    schema = "slice int, hashes binary"
    bits = min(slice_bits, BITS_PER_SHUFFLE)

    def first(batches: Iterator[pa.RecordBatch], bits: int = bits) -> Iterator[pa.RecordBatch]:
        return _cut((hashes_of(block.column(column)) for block in blocks(batches, column)), bits, bits == slice_bits)

    sliced = rows.select(column).mapInArrow(first, schema)
    while bits < slice_bits:
        bits = min(slice_bits, bits + BITS_PER_SHUFFLE)

        def again(batches: Iterator[pa.RecordBatch], bits: int = bits) -> Iterator[pa.RecordBatch]:
            pieces = (np.frombuffer(h.as_buffer(), np.uint64) for batch in batches for h in batch.column("hashes"))
            return _cut(pieces, bits, bits == slice_bits)

        sliced = sliced.repartition("slice").sortWithinPartitions("slice").mapInArrow(again, schema)
    return sliced


def repeated_hashes(rows: DataFrame, column: str, hashes_of: Callable[[pa.Array], np.ndarray], total: int,
                    cells_per_hash: int = 2,
                    blocks: Callable[[Iterator[pa.RecordBatch], str], Iterator[pa.RecordBatch]] = text_blocks,
                    ) -> RepeatedHashes:
    """Find the hashes that ``hashes_of`` returns at least twice over all values of ``column``.

    The hash range is cut into slices whose number follows the ``total`` of
    hashes, so a task holds a bounded part.  Inside a slice 32 bits tell two hashes
    apart; at its size one in 2,000 unique hashes passes for repeated.
    """
    filter_bits = min(MOST_BITS, max(16, math.ceil(math.log2(1 + cells_per_hash * total))))
    slice_bits = min(filter_bits - 3, max(4, math.ceil(math.log2(1 + total / HASHES_PER_SLICE))))
    cells = 2 ** (filter_bits - slice_bits)

    def mark(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        hashes = np.sort(np.frombuffer(b"".join(table.column("hashes").to_pylist()), np.uint32))
        again = hashes[1:][hashes[1:] == hashes[:-1]]
        marks = np.zeros(cells, dtype=bool)
        marks[again >> np.uint32(32 + slice_bits - filter_bits)] = True
        return pa.table({"slice": pa.array([key[0].as_py()], pa.int32()),
                         "marks": pa.array([np.packbits(marks, bitorder="little").tobytes()], pa.binary())})

    slices = (sliced_hashes(rows, column, hashes_of, slice_bits, blocks)
              .groupBy("slice").applyInArrow(mark, "slice int, marks binary"))
    bit_map = np.zeros(2 ** (filter_bits - 3), np.uint8)
    # One row per slice; together they are exactly as large as the bit map.
    for row in slices.collect():
        bit_map[row["slice"] * cells // 8:(row["slice"] + 1) * cells // 8] = np.frombuffer(row["marks"], np.uint8)
    return RepeatedHashes(rows.sparkSession, bit_map, filter_bits, slice_bits)
