"""TFRecord files of ``tf.train.Example`` records as a Spark data source.

Spark has no built-in TFRecord format, so this is a Python data source;
writing makes one file per task.  Each record is framed as an 8-byte
little-endian length, the masked CRC-32C of the length, the serialized
Example, and the masked CRC-32C of the data.  Checksums are computed with
NumPy over a whole batch of records at a time.

Large files are read in byte ranges, one task each.  A range holds the records
that begin in it; its task finds the first one by the checksum of its length.

Column mapping: bigint/int to an int64 list, float/double to a float list,
string to a bytes list; arrays keep their order and scalars are lists of one.
A NULL scalar is written as an empty list and read back as NULL.
"""

from __future__ import annotations

import json
import struct
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader,
                                    InputPartition, WriterCommitMessage)
from pyspark.sql.types import (ArrayType, DoubleType, FloatType, IntegerType, LongType,
                               StringType, StructType)

from clickspark.sources.fs import filesystem_and_path

# ------------------------------------------------------------------ CRC-32C

_POLY = 0x82F63B78  # reflected Castagnoli polynomial


def _crc_table() -> np.ndarray:
    table = np.zeros(256, dtype=np.uint32)
    for i in range(256):
        c = i
        for _ in range(8):
            c = (c >> 1) ^ _POLY if c & 1 else c >> 1
        table[i] = c
    return table


_TABLE = _crc_table()
_MASK_DELTA = 0xA282EAD8


def crc32c_many(chunks: list[bytes]) -> np.ndarray:
    """CRC-32C of each byte string, vectorised across the strings."""
    n = len(chunks)
    if n == 0:
        return np.zeros(0, dtype=np.uint32)
    lengths = np.fromiter((len(c) for c in chunks), dtype=np.int64, count=n)
    width = int(lengths.max()) if n else 0
    order = np.argsort(-lengths, kind="stable")
    padded = np.zeros((n, max(width, 1)), dtype=np.uint8)
    for row, idx in enumerate(order):
        c = chunks[idx]
        if c:
            padded[row, :len(c)] = np.frombuffer(c, dtype=np.uint8)
    sorted_len = lengths[order]
    crc = np.full(n, 0xFFFFFFFF, dtype=np.uint32)
    active = n
    for j in range(width):
        while active > 0 and sorted_len[active - 1] <= j:
            active -= 1
        if active == 0:
            break
        c = crc[:active]
        crc[:active] = _TABLE[(c ^ padded[:active, j]) & 0xFF] ^ (c >> 8)
    crc ^= np.uint32(0xFFFFFFFF)
    out = np.empty(n, dtype=np.uint32)
    out[order] = crc
    return out


def mask_crc(crc: np.ndarray) -> np.ndarray:
    crc = crc.astype(np.uint64)
    return ((((crc >> 15) | (crc << 17)) + _MASK_DELTA) & 0xFFFFFFFF).astype(np.uint32)


def frame_records(payloads: list[bytes]) -> bytes:
    """Frame serialized records with lengths and masked checksums."""
    headers = [struct.pack("<Q", len(p)) for p in payloads]
    head_crc = mask_crc(crc32c_many(headers))
    data_crc = mask_crc(crc32c_many(payloads))
    parts = []
    for h, hc, p, dc in zip(headers, head_crc, payloads, data_crc):
        parts += [h, struct.pack("<I", int(hc)), p, struct.pack("<I", int(dc))]
    return b"".join(parts)


class CorruptRecord(ValueError):
    """A frame or record that does not fit the file format or the schema."""


def whole_frames(stream, source: str, start: int = 0, stop: int | None = None,
                 piece: int = 8 << 20) -> Iterator[tuple[bytes, int]]:
    """Frames of an open file in pieces of about ``piece`` bytes, and how many frames each piece has.

    ``start`` is the stream's position, where a frame begins; frames that begin at ``stop`` or later are left out.
    """
    data, missing = b"", piece
    while more := stream.read(max(piece, missing)):
        data, end, count = data + more, 0, 0
        while end + 12 <= len(data) and (stop is None or start + end < stop):
            after = end + 16 + struct.unpack_from("<Q", data, end)[0]
            if after > len(data):
                break
            end, count = after, count + 1
        if count:
            yield data[:end], count
        start, data = start + end, data[end:]
        if stop is not None and start >= stop:
            return
        missing = 16 + struct.unpack_from("<Q", data)[0] - len(data) if len(data) >= 12 else piece
        if missing > 1 << 40:
            break
    if data:
        raise CorruptRecord(f"{source}: truncated record or broken length at byte {start}")


def read_records(stream, source: str, piece: int = 8 << 20) -> Iterator[bytes]:
    """Records of an open file, read and checked in pieces of about ``piece`` bytes."""
    for data, _ in whole_frames(stream, source, piece=piece):
        yield from unframe_records(data, source)


def count_frames(stream, source: str) -> int:
    """Number of records, from their length headers alone."""
    return sum(count for _, count in whole_frames(stream, source))


def _is_header(data: bytes) -> np.ndarray:
    """Whether a length and its checksum stand at each byte that 12 bytes follow."""
    n = max(0, len(data) - 11)
    codes = np.frombuffer(data, np.uint8)
    crc = np.full(n, 0xFFFFFFFF, np.uint32)
    for j in range(8):
        crc = _TABLE[(crc ^ codes[j:j + n]) & 0xFF] ^ (crc >> 8)
    stored = sum(codes[8 + j:8 + j + n].astype(np.uint32) << np.uint32(8 * j) for j in range(4))
    return mask_crc(crc ^ np.uint32(0xFFFFFFFF)) == stored


def next_frame(file, start: int, size: int, piece: int = 1 << 20) -> int:
    """First byte from ``start`` on at which a frame begins, or ``size``.

    A frame has a valid header and is followed by another one or by the end of the file.
    """
    while start + 12 <= size:
        file.seek(start)
        data = file.read(piece + 11)
        for at in np.flatnonzero(_is_header(data)).tolist():
            end = start + at + 16 + struct.unpack_from("<Q", data, at)[0]
            if end < size:
                file.seek(end)
                if _is_header(file.read(12)).any():
                    return start + at
            elif end == size:
                return start + at
        start += piece
    return size


def frames_in_range(file, source: str, start: int, stop: int, size: int) -> Iterator[tuple[bytes, int]]:
    """Frames that begin in a byte range of a file of ``size`` bytes.

    Where the range ends inside a record, the task of the next range looks for the first frame
    behind it.  That must be the frame that follows here, or records would be lost or read twice;
    it is not if a length is damaged or a record itself holds framed records.
    """
    begin = next_frame(file, start, size) if start else 0
    if begin < stop:
        file.seek(begin)
        for data, count in whole_frames(file, source, begin, stop):
            begin += len(data)
            yield data, count
    if begin != next_frame(file, stop, size):
        raise CorruptRecord(f"{source}: no clear start of a record behind byte {stop}; a length checksum is wrong, or "
                            "records hold framed records and the file must be read whole (splitBytes 0)")


def unframe_records(data: bytes, source: str) -> list[bytes]:
    """Split a file into records, verifying both checksums of every frame."""
    headers, payloads, head_crc, data_crc = [], [], [], []
    pos, n = 0, len(data)
    while pos < n:
        if pos + 12 > n:
            raise CorruptRecord(f"{source}: truncated frame header at byte {pos}")
        header = data[pos:pos + 8]
        (length,) = struct.unpack("<Q", header)
        (hc,) = struct.unpack("<I", data[pos + 8:pos + 12])
        start, end = pos + 12, pos + 12 + length
        if end + 4 > n:
            raise CorruptRecord(f"{source}: truncated record at byte {pos}")
        payloads.append(data[start:end])
        (dc,) = struct.unpack("<I", data[end:end + 4])
        headers.append(header)
        head_crc.append(hc)
        data_crc.append(dc)
        pos = end + 4
    if payloads:
        if not np.array_equal(mask_crc(crc32c_many(headers)), np.array(head_crc, dtype=np.uint32)):
            raise CorruptRecord(f"{source}: length checksum mismatch")
        if not np.array_equal(mask_crc(crc32c_many(payloads)), np.array(data_crc, dtype=np.uint32)):
            raise CorruptRecord(f"{source}: data checksum mismatch")
    return payloads


# ------------------------------------------------------------------ Example codec

def _varint(value: int) -> bytes:
    value &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = value & 0x7F
        value >>= 7
        if value:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _len_field(field: int, payload: bytes) -> bytes:
    return _varint((field << 3) | 2) + _varint(len(payload)) + payload


def _feature(kind: str, values) -> bytes:
    if kind == "bytes":
        inner = b"".join(_len_field(1, v) for v in values)
        return _len_field(1, inner)
    if kind == "float":
        packed = np.asarray(values, dtype="<f4").tobytes()
        inner = _len_field(1, packed) if len(values) else b""
        return _len_field(2, inner)
    packed = b"".join(_varint(int(v)) for v in values)
    inner = _len_field(1, packed) if len(values) else b""
    return _len_field(3, inner)


def encode_example(features: dict[str, tuple[str, list]]) -> bytes:
    entries = b"".join(
        _len_field(1, _len_field(1, name.encode("utf-8")) + _len_field(2, _feature(kind, values)))
        for name, (kind, values) in features.items())
    return _len_field(1, entries)


def _read_varint(buf: bytes, pos: int) -> tuple[int, int]:
    shift = result = 0
    while True:
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return result, pos
        shift += 7


def _fields(buf: bytes):
    pos, n = 0, len(buf)
    while pos < n:
        key, pos = _read_varint(buf, pos)
        field, wire = key >> 3, key & 7
        if wire == 2:
            length, pos = _read_varint(buf, pos)
            yield field, wire, buf[pos:pos + length]
            pos += length
        elif wire == 0:
            value, pos = _read_varint(buf, pos)
            yield field, wire, value
        elif wire == 5:
            yield field, wire, buf[pos:pos + 4]
            pos += 4
        elif wire == 1:
            yield field, wire, buf[pos:pos + 8]
            pos += 8
        else:
            raise CorruptRecord(f"unsupported wire type {wire}")


def _signed(v: int) -> int:
    return v - (1 << 64) if v >= 1 << 63 else v


def _decode_feature(buf: bytes) -> tuple[str, list]:
    for field, _, payload in _fields(buf):
        if field == 1:
            return "bytes", [bytes(v) for f, _, v in _fields(payload) if f == 1]
        if field == 2:
            vals: list[float] = []
            for f, wire, v in _fields(payload):
                if f != 1:
                    continue
                if wire == 2:
                    vals.extend(np.frombuffer(v, dtype="<f4").astype(float).tolist())
                else:
                    vals.append(float(np.frombuffer(v, dtype="<f4")[0]))
            return "float", vals
        if field == 3:
            vals_i: list[int] = []
            for f, wire, v in _fields(payload):
                if f != 1:
                    continue
                if wire == 2:
                    p = 0
                    while p < len(v):
                        x, p = _read_varint(v, p)
                        vals_i.append(_signed(x))
                else:
                    vals_i.append(_signed(v))
            return "int64", vals_i
    return "empty", []


def decode_example(buf: bytes) -> dict[str, tuple[str, list]]:
    out = {}
    for field, _, features in _fields(buf):
        if field != 1:
            continue
        for f, _, entry in _fields(features):
            if f != 1:
                continue
            name, value = None, ("empty", [])
            for ef, _, ev in _fields(entry):
                if ef == 1:
                    name = bytes(ev).decode("utf-8")
                elif ef == 2:
                    value = _decode_feature(ev)
            if name is not None:
                out[name] = value
    return out


# ------------------------------------------------------------------ schema mapping

def _kind(dtype) -> str:
    base = dtype.elementType if isinstance(dtype, ArrayType) else dtype
    if isinstance(base, (LongType, IntegerType)):
        return "int64"
    if isinstance(base, (FloatType, DoubleType)):
        return "float"
    if isinstance(base, StringType):
        return "bytes"
    raise TypeError(f"unsupported column type for TFRecord: {dtype.simpleString()}")


def _row_features(schema: StructType, row: dict) -> dict[str, tuple[str, list]]:
    feats = {}
    for field in schema.fields:
        kind = _kind(field.dataType)
        value = row[field.name]
        if isinstance(field.dataType, ArrayType):
            values = [] if value is None else list(value)
        else:
            values = [] if value is None else [value]
        if kind == "bytes":
            values = [v.encode("utf-8") for v in values]
        feats[field.name] = (kind, values)
    return feats


def _row_values(schema: StructType, feats: dict, lengths: dict[str, int], source: str, index: int) -> tuple:
    out = []
    for field in schema.fields:
        kind = _kind(field.dataType)
        got_kind, values = feats.get(field.name, ("empty", []))
        if got_kind not in (kind, "empty"):
            raise CorruptRecord(f"{source}: record {index}: {field.name} is a {got_kind} list, "
                                f"expected {kind}")
        if kind == "bytes":
            values = [v.decode("utf-8") for v in values]
        if isinstance(field.dataType, ArrayType):
            want = lengths.get(field.name)
            if want is not None and len(values) != want:
                raise CorruptRecord(f"{source}: record {index}: {field.name} has {len(values)} "
                                    f"values, expected {want}")
            out.append(values)
        else:
            if len(values) > 1:
                raise CorruptRecord(f"{source}: record {index}: {field.name} has {len(values)} values")
            if not values and field.name in lengths:
                raise CorruptRecord(f"{source}: record {index}: {field.name} is missing")
            out.append(values[0] if values else None)
    return tuple(out)


# ------------------------------------------------------------------ data source

#: Bytes of a record file that one task reads.
SPLIT_BYTES = 128 << 20


def _data_files(path: str) -> list[tuple[str, int]]:
    """Record files at ``path`` with their sizes."""
    import pyarrow.fs as pafs

    fs, root = filesystem_and_path(path)
    info = fs.get_file_info(root)
    if info.type == pafs.FileType.File:
        return [(root, info.size)]
    if info.type == pafs.FileType.NotFound:
        raise FileNotFoundError(f"no TFRecord files at {path}")
    files = fs.get_file_info(pafs.FileSelector(root, recursive=True))
    return sorted((f.path, f.size) for f in files if f.type == pafs.FileType.File
                  and not f.base_name.startswith(("_", ".")))


#: Suffixes of files that are decompressed while they are read.
COMPRESSED = (".bz2", ".gz", ".lz4", ".zst")


class _FileRange(InputPartition):
    """Records of a file that begin in a byte range; ``stop`` is None for a whole file."""

    def __init__(self, path: str, size: int, start: int = 0, stop: int | None = None):
        super().__init__(path)
        self.path, self.size, self.start, self.stop = path, size, start, stop


class TFRecordReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType, lengths: dict[str, int], count_only: bool, split_bytes: int):
        self.count_only = count_only
        self.path = path
        self.schema = schema
        self.lengths = lengths
        self.split_bytes = split_bytes

    def partitions(self):
        ranges = []
        for path, size in _data_files(self.path):
            if not 0 < self.split_bytes < size or path.endswith(COMPRESSED):
                ranges.append(_FileRange(path, size))
                continue
            ranges += [_FileRange(path, size, start, min(start + self.split_bytes, size))
                       for start in range(0, size, self.split_bytes)]
        return ranges

    def _frames(self, part: _FileRange) -> Iterator[tuple[bytes, int]]:
        fs, _ = filesystem_and_path(self.path)
        if part.stop is None:
            with fs.open_input_stream(part.path, buffer_size=1 << 20) as f:
                yield from whole_frames(f, part.path)
        else:
            with fs.open_input_file(part.path) as f:
                yield from frames_in_range(f, part.path, part.start, part.stop, part.size)

    def read(self, partition):
        if partition is None:  # a folder without record files
            return
        if self.count_only:
            yield (sum(count for _, count in self._frames(partition)),)
            return
        source = f"{partition.path} from byte {partition.start}" if partition.start else partition.path
        i = 0
        for data, count in self._frames(partition):
            for i, payload in enumerate(unframe_records(data, source), i):
                try:
                    feats = decode_example(payload)
                except (IndexError, CorruptRecord, UnicodeDecodeError) as exc:
                    raise CorruptRecord(f"{source}: record {i} is not an Example: {exc}") from exc
                yield _row_values(self.schema, feats, self.lengths, source, i)
            i += 1


class _Written(WriterCommitMessage):
    def __init__(self, temp: str | None, final: str | None, rows: int):
        self.temp = temp
        self.final = final
        self.rows = rows


class TFRecordWriter(DataSourceArrowWriter):
    def __init__(self, path: str, schema: StructType, overwrite: bool):
        self.path = path.rstrip("/")
        self.schema = schema
        self.job = uuid.uuid4().hex[:12]
        fs, root = filesystem_and_path(self.path)
        import pyarrow.fs as pafs

        existing = [f for f in fs.get_file_info(pafs.FileSelector(root, allow_not_found=True))
                    if not f.base_name.startswith(("_", "."))]
        if existing:
            raise FileExistsError(f"{path} already holds files; write each run to a new folder")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        attempt = ctx.attemptNumber() if ctx else 0
        names = self.schema.fieldNames()
        batches = (b for b in iterator if b.num_rows)
        first = next(batches, None)
        if first is None:
            return _Written(None, None, 0)
        fs, root = filesystem_and_path(self.path)
        final = f"{root}/part-{part:05d}-{self.job}.tfrecord"
        temp = f"{root}/_temporary/{self.job}/{part:05d}-{attempt}"
        fs.create_dir(f"{root}/_temporary/{self.job}", recursive=True)
        rows = 0
        with fs.open_output_stream(temp) as out:
            for batch in chain([first], batches):
                for start in range(0, batch.num_rows, 1000):
                    payloads = [encode_example(_row_features(self.schema, {n: row.get(n) for n in names}))
                                for row in batch.slice(start, 1000).to_pylist()]
                    out.write(frame_records(payloads))
                    rows += len(payloads)
        return _Written(temp, final, rows)

    def commit(self, messages) -> None:
        fs, root = filesystem_and_path(self.path)
        fs.create_dir(f"{root}/_temporary/{self.job}", recursive=True)  # a split without rows made none
        for m in messages:
            if m is not None and m.temp:
                fs.move(m.temp, m.final)
        fs.delete_dir(f"{root}/_temporary/{self.job}")
        with fs.open_output_stream(f"{root}/_SUCCESS") as out:
            out.write(b"")

    def abort(self, messages) -> None:
        fs, root = filesystem_and_path(self.path)
        try:
            fs.delete_dir(f"{root}/_temporary/{self.job}")
        except FileNotFoundError:
            pass


class TFRecordDataSource(DataSource):
    """``format("tfrecord")``: read with an explicit schema, write any flat schema.

    Option ``lengths``: a JSON object of column name to the exact number of
    values a record must hold (arrays) or that the column must be present
    (scalars); records that differ fail the job, naming the file.

    Option ``splitBytes``: larger files are read by several tasks, each about this
    many bytes; 0 reads every file in one task.  Compressed files are never split.
    """

    @classmethod
    def name(cls) -> str:
        return "tfrecord"

    def schema(self):
        raise ValueError("tfrecord needs an explicit schema: spark.read.schema(...).format('tfrecord')")

    def reader(self, schema: StructType) -> DataSourceReader:
        lengths = json.loads(self.options.get("lengths", "{}"))
        return TFRecordReader(self.options["path"], schema, lengths, self.options.get("countOnly") == "true",
                              int(self.options.get("splitBytes", SPLIT_BYTES)))

    def writer(self, schema: StructType, overwrite: bool) -> TFRecordWriter:
        return TFRecordWriter(self.options["path"], schema, overwrite)


def register(spark) -> None:
    """Make ``format("tfrecord")`` available (registration is shared by sessions)."""
    from pyspark.errors import AnalysisException

    try:
        spark.dataSource.register(TFRecordDataSource)
    except AnalysisException as exc:
        if "DATA_SOURCE_ALREADY_EXISTS" not in str(exc):
            raise


def write_tfrecords(df, path: str, max_files: int | None = None, files: int | None = None) -> None:
    """Write ``df`` as TFRecord files: exactly ``files`` shards, or at most ``max_files``."""
    register(df.sparkSession)
    if files is not None:
        df = df.repartition(files)
    elif max_files is not None and df.rdd.getNumPartitions() > max_files:
        df = df.coalesce(max_files)
    df.write.format("tfrecord").mode("append").save(path)


def count_tfrecords(spark, path: str, split_bytes: int = SPLIT_BYTES):
    """``n_records`` for every file or part of one, counted without decoding the records."""
    register(spark)
    return (spark.read.schema("n_records bigint").format("tfrecord").option("countOnly", "true")
            .option("splitBytes", split_bytes).load(path))


def read_tfrecords(spark, path: str, schema: StructType | str, lengths: dict[str, int] | None = None,
                   split_bytes: int = SPLIT_BYTES):
    register(spark)
    reader = spark.read.schema(schema).format("tfrecord").option("splitBytes", split_bytes)
    if lengths:
        reader = reader.option("lengths", json.dumps(lengths))
    return reader.load(path)
