"""Odd input of the sources and jobs: forms of numbers, empty files, missing state, other columns."""

import io

import pytest
from pyspark.sql import functions as F

from clickspark.operators.metrics import exact_auc
from clickspark.plans import samples
from clickspark.session import run_dir
from clickspark.sources.libsvm import parse_libsvm_lines
from clickspark.sources.state import MissingState, StateStore
from clickspark.sources.tfrecord import (CorruptRecord, count_frames, count_tfrecords, frame_records, read_records,
                                         read_tfrecords, write_tfrecords)
from clickspark.sources.tsv import parse_tsv_lines


def test_only_decimal_numbers_parse(spark):
    texts = ["1.5", "-2e3", ".5", "7.", "1d", "2.5f", "0x1p3", "NaN", " 1"]
    lines = spark.createDataFrame([("f", k + 2, f"{t}\tx") for k, t in enumerate(texts)], "path string, line_no long, line string")
    good, bad = parse_tsv_lines(lines, ["amount", "poi"], ["amount"])
    assert sorted(r["amount"] for r in good.collect()) == [-2000.0, 0.5, 1.5, 7.0]
    assert bad.count() == 5
    for value in ("1d", "0x1p3"):
        with pytest.raises(Exception, match="does not parse"):
            parse_libsvm_lines(spark.createDataFrame([("f", 1, f"1 2:{value}")], lines.schema)).collect()


def test_records_are_read_in_pieces():
    payloads = [bytes([k % 256]) * (k * 7 % 90) for k in range(400)]
    data = frame_records(payloads)
    for piece in (1, 13, 1000, len(data)):
        assert list(read_records(io.BytesIO(data), "f", piece)) == payloads
    assert count_frames(io.BytesIO(data), "f") == 400
    for broken in (data[:-1], data[:5], data[:-20]):
        with pytest.raises(CorruptRecord):
            list(read_records(io.BytesIO(broken), "f", 64))


def test_split_without_rows_writes_no_records(spark):
    rows = spark.createDataFrame([("a", 1)], "trace_id string, label long")
    for name, df, count in (("empty", rows.limit(0), 0), ("one", rows, 1)):
        path = f"{run_dir(spark, 'records')}/{name}"
        write_tfrecords(df, path)
        assert (count_tfrecords(spark, path).agg(F.sum("n_records")).first()[0] or 0) == count
        assert read_tfrecords(spark, path, "trace_id string, label bigint").count() == count


def test_weighted_auc_with_ties(spark):
    rows = [(1, 0.9, 2.0), (0, 0.9, 1.5), (1, 0.2, 0.5), (0, 0.1, 3.0), (0, 0.5, 1.0), (1, 0.5, 4.0)]
    pairs = [(a[2] * b[2], (a[1] > b[1]) + 0.5 * (a[1] == b[1])) for a in rows if a[0] for b in rows if not b[0]]
    want = sum(w * s for w, s in pairs) / sum(w for w, _ in pairs)
    df = spark.createDataFrame([("m", *r) for r in rows], "g string, y long, p double, w double")
    assert exact_auc(df, ["g"], weight="w").first()["auc"] == pytest.approx(want)


def _rows(spark):
    """Impressions made up for the test."""
    return spark.createDataFrame([(f"t{k}", "train", k % 2, f"c{k % 3}", float(k)) for k in range(12)],
                                 "trace_id string, split string, label long, city string, speed double")


def test_index_value_job_takes_other_columns_and_needs_its_state(spark):
    out = run_dir(spark, "other-columns")
    columns = {"categorical": ["city"], "continuous": ["speed"], "write": False}
    found = samples.run_deepfm_scaled(spark, _rows(spark), out, True, **columns)
    assert found.count() == 12 and {len(r["feature_index"]) for r in found.collect()} == {2}
    with pytest.raises(ValueError, match="field order"):
        samples.run_deepfm_scaled(spark, _rows(spark), out, False, write=False)
    partial = StateStore(spark, f"{run_dir(spark, 'partial-state')}/state")
    partial.put("dictionary", StateStore(spark, f"{out}/state").get("dictionary"))
    partial.put_text("field_order", "city, speed")
    with pytest.raises(MissingState):
        samples.load_index_state(partial, ["city", "speed"])


def test_wide_deep_job_takes_other_columns(spark):
    found = samples.run_wide_deep(spark, _rows(spark), run_dir(spark, "other-columns"), True,
                                  categorical=["city"], continuous=["speed"])
    assert found.columns == ["trace_id", "split", "label", "city", "speed_original", "speed"]
