"""Record and text formats: round trips, checksums and malformed input."""

import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clickspark.sources import tfrecord
from clickspark.sources.libsvm import count_records, parse_libsvm_lines
from clickspark.sources.state import MissingState, StateStore
from clickspark.sources.text_lines import read_text_lines
from clickspark.sources.tsv import parse_tsv_lines, read_tsv, write_tsv


def _fresh():
    return tempfile.mkdtemp(prefix="clickspark-test-")


def test_crc32c_known_value():
    assert int(tfrecord.crc32c_many([b"123456789"])[0]) == 0xE3069283
    assert int(tfrecord.crc32c_many([b""])[0]) == 0


def test_tfrecord_round_trip_and_failures(spark):
    schema = "id string, n bigint, xs array<bigint>, f array<double>, s string"
    rows = [("a", 1, [1, -2, 3], [0.5, 1.25], "é"), ("b", None, [0, 0, 0], [-1.0, 2.0], None),
            ("c", -(2 ** 40), [7, 8, 9], [3.0, 4.0], "")]
    df = spark.createDataFrame(rows, schema).repartition(2)
    out = os.path.join(_fresh(), "records")
    tfrecord.write_tfrecords(df, out)
    back = tfrecord.read_tfrecords(spark, out, schema, {"xs": 3, "f": 2}).orderBy("id").collect()
    assert [tuple(r) for r in back] == sorted(rows)

    with pytest.raises(Exception, match="values, expected 4"):
        tfrecord.read_tfrecords(spark, out, schema, {"xs": 4}).collect()

    files = [f for f in os.listdir(out) if f.endswith(".tfrecord")]
    path = os.path.join(out, files[0])
    data = bytearray(open(path, "rb").read())
    data[20] ^= 0xFF  # flip one payload byte: a deliberately corrupted file for the test
    open(path, "wb").write(bytes(data))
    with pytest.raises(Exception, match="checksum"):
        tfrecord.read_tfrecords(spark, out, schema).collect()


def _records():
    """Payloads made up for the test, of no bytes up to more than a read-ahead."""
    return [b"", b"a", b"\x00" * 40, bytes(range(256)), b"", b"end" * 9]


@pytest.mark.parametrize("piece", [8 << 20, 7])
def test_records_of_a_file_cut_anywhere(piece, monkeypatch):
    payloads = _records()
    data = tfrecord.frame_records(payloads)
    monkeypatch.setattr(tfrecord.next_frame, "__defaults__", (piece,))
    for cut in range(1, len(data)):
        found = []
        for start, stop in ((0, cut), (cut, len(data))):
            for frames, count in tfrecord.frames_in_range(io.BytesIO(data), "f", start, stop, len(data)):
                own = tfrecord.unframe_records(frames, "f")
                assert len(own) == count
                found += own
        assert found == payloads, cut


def test_a_cut_that_could_lose_records_fails():
    """A record that holds framed records, and a damaged length behind the cut."""
    inner = tfrecord.frame_records([b"x" * 30] * 3)
    nested = tfrecord.frame_records([b"first", inner, b"last"])
    with pytest.raises(tfrecord.CorruptRecord, match="behind byte 40"):
        list(tfrecord.frames_in_range(io.BytesIO(nested), "f", 0, 40, len(nested)))
    damaged = bytearray(tfrecord.frame_records([b"x" * 30] * 3))
    damaged[46] ^= 1  # a deliberately corrupted length
    with pytest.raises(tfrecord.CorruptRecord, match="behind byte 40"):
        list(tfrecord.frames_in_range(io.BytesIO(bytes(damaged)), "f", 0, 40, len(damaged)))


def test_several_tasks_read_one_record_file(spark):
    rows = [(k, "v" * (k % 50)) for k in range(500)]
    out = os.path.join(_fresh(), "records")
    tfrecord.write_tfrecords(spark.createDataFrame(rows, "k bigint, v string"), out, files=1)
    parts = tfrecord.read_tfrecords(spark, out, "k bigint, v string", split_bytes=2000)
    by_task = parts.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert len(by_task) > 5 and max(r["count"] for r in by_task) < 100
    assert sorted(map(tuple, parts.collect())) == rows
    counted = tfrecord.count_tfrecords(spark, out, split_bytes=2000)
    assert counted.count() > 5 and counted.agg(F.sum("n_records")).first()[0] == 500
    assert tfrecord.count_tfrecords(spark, out).collect() == [(500,)]


def test_tsv_round_trip_odd_text(spark):
    # made-up field values for the round trip: tabs, quotes, line breaks, spaces, NULL and ''
    rows = [("1", "x\ty", 1.5), ("2", 'q"q', None), ("3", "r\rs\nt", 2.0), ("4", "  sp ", 0.0),
            ("5", None, 1.0), ("6", "", 3.0)]
    schema = "k string, v string, d double"
    out = os.path.join(_fresh(), "tsv")
    write_tsv(spark.createDataFrame(rows, schema).repartition(3), out)
    back = read_tsv(spark, out, schema).orderBy("k").collect()
    assert [tuple(r) for r in back] == rows
    for name in os.listdir(out):
        if name.endswith(".csv"):
            assert open(os.path.join(out, name), newline="").readline() == "k\tv\td\n"


def test_tsv_line_parsing_and_quarantine(spark):
    header = "label\tage\tpoi\tamount"
    lines = [("f", 1, header), ("f", 2, "1\t3.0\t\"a\tb\"\t2.5"), ("f", 3, "\t\t\t"), ("f", 4, "0\tx\ty\tbad"),
             ("f", 5, "1\t2\r"), ("f", 6, ""), ("f", 7, "1\t2.0\tp\t4\r")]
    df = spark.createDataFrame(lines, "path string, line_no bigint, line string")
    good, bad = parse_tsv_lines(df, ["label", "age", "poi", "amount"], ["label", "amount"])
    got = {r["line_no"]: tuple(r)[2:] for r in good.collect()}
    assert got == {3: (0.0, "0", "0", 0.0), 7: (1.0, "2.0", "p", 4.0)}
    assert sorted(r["line_no"] for r in bad.collect()) == [2, 4, 5]


def test_libsvm_parse_and_count(spark):
    lines = [("a", 1, "# comment"), ("a", 2, "1 1:0.5 3:2"), ("a", 3, "   "), ("a", 4, " 0 2:1.0000  "),
             ("b", 1, "")]
    df = spark.createDataFrame(lines, "path string, line_no bigint, line string")
    counts = {r["path"]: r["n_records"] for r in count_records(df).collect()}
    assert counts == {"a": 2, "b": 0}
    rows = {r["line_no"]: (r["label"], r["indices"], r["values"]) for r in parse_libsvm_lines(df).collect()}
    assert rows == {2: (1.0, [0, 2], [0.5, 2.0]), 4: (0.0, [1], [1.0])}
    for bad in ("1 3:1 2:1", "1 0:1", "1 2", "1 2:x"):
        broken = spark.createDataFrame([("c", 9, bad)], "path string, line_no bigint, line string")
        with pytest.raises(Exception, match="c:9"):
            parse_libsvm_lines(broken).collect()


def test_text_lines_are_numbered_in_file_order(spark):
    folder = _fresh()
    with open(os.path.join(folder, "v.txt"), "w") as f:
        f.write("\n".join(f"w{i:04d}" for i in range(3000)[::-1]) + "\n")
    got = read_text_lines(spark, folder).orderBy("line_no").select("line").collect()
    assert [r["line"] for r in got] == [f"w{i:04d}" for i in range(3000)[::-1]]


def test_state_store_round_trip_and_missing(spark):
    store = StateStore(spark, os.path.join(_fresh(), "state"))
    df = spark.createDataFrame([("a", [float("-inf"), 0.1 + 0.2, float("inf")])], "feature string, splits array<double>")
    store.put("splits", df)
    store.put_text("order", "a, b")
    assert store.get("splits").collect() == df.collect()
    assert store.get_text("order") == "a, b"
    with pytest.raises(MissingState):
        store.get("nothing")
