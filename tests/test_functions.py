"""Column functions and fitted encoders on small rows built here, odd rows included."""

import math

import pytest
from pyspark.sql import functions as F

from clickspark.functions.arrays import list_position, onehot_by_index, onehot_by_value, pack_columns
from clickspark.functions.history import history_length, history_pad
from clickspark.functions.missing import fill_missing, impute, sentinel_to_zero
from clickspark.operators import encoders, stats


@pytest.mark.parametrize("text, ids, length", [
    (None, [0, 0, 0, 0, 0], 0),
    ("", [0, 0, 0, 0, 0], 0),
    ("0", [0, 0, 0, 0, 0], 0),
    ("1,2,3", [0, 0, 1, 2, 3], 3),
    ("1,2,3,4,5,6,7", [3, 4, 5, 6, 7], 5),
    ("1, 2 ,3", [0, 0, 1, 2, 3], 3),
    ("0,0", [0, 0, 0, 0, 0], 2),
])
def test_history_pad_and_length(spark, text, ids, length):
    df = spark.createDataFrame([(text,)], "h string")
    r = df.select(history_pad("h", 5).alias("p"), history_length("h", 5).alias("n")).first()
    assert r["p"] == ids and r["n"] == length


def test_history_rejects_non_integer_tokens(spark):
    df = spark.createDataFrame([("1,x,3",)], "h string")
    with pytest.raises(Exception):
        df.select(history_pad("h", 5)).collect()


def test_fill_missing_types(spark):
    df = spark.createDataFrame([(None, float("nan"), None, "t"), (3, -1500.0, 2.5, None)],
                               "a tinyint, b double, c double, s string")
    out = fill_missing(df).collect()
    assert out[0]["a"] == -999 and out[0]["b"] == -999.0 and out[0]["c"] == -999.0 and out[0]["s"] == "t"
    assert out[1]["b"] == -1500.0 and out[1]["s"] is None
    assert dict(fill_missing(df).dtypes)["a"] == "bigint"


def test_sentinel_to_zero_and_impute(spark):
    df = spark.createDataFrame([(-999.0,), (2.0,), (4.0,), (-1500.0,)], "x double")
    mean = stats.continuous_stats(df.where(F.col("x") != -1500), ["x"]).first()
    assert mean["mean"] == pytest.approx(2.0) and mean["mean_excluding_missing"] == pytest.approx(3.0)
    got = df.select(sentinel_to_zero("x").alias("z"), impute("x", 2.0).alias("m")).collect()
    assert [r["z"] for r in got] == [0.0, 2.0, 4.0, -1500.0]
    assert [r["m"] for r in got] == [2.0, 2.0, 4.0, -1500.0]


def test_scaler_examples(spark):
    df = spark.createDataFrame([(-999.0, 7.0), (2.0, 7.0), (4.0, 7.0)], "a double, c double")
    st = encoders.deviations(stats.continuous_stats(df, ["a", "c"]))
    got = df.select(encoders.scaled("a", st["a"]).alias("a"), encoders.scaled("c", st["c"]).alias("c")).collect()
    assert [r["a"] for r in got] == pytest.approx([0.0, 1.0, 2.0])
    assert [r["c"] for r in got] == [0.0, 0.0, 0.0]


def test_equal_width_buckets_example(spark):
    train = spark.createDataFrame([(0.0,), (100.0,), (-999.0,)], "x double")
    splits = encoders.splits_map(stats.equal_width_splits(stats.continuous_stats(train, ["x"])))
    edges = splits["x"]
    assert len(edges) == 53 and edges[0] == -math.inf and edges[-1] == math.inf and edges[-2] == 100.0
    values = [-1000.0, -999.0, -3.0, 0.0, 2.0, 99.0, 100.0, 500.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r["b"] for r in df.select(encoders.bucket_of("x", edges, -999).alias("b")).collect()]
    assert got == [0, 0, 0, 1, 2, 50, 51, 51]


def test_constant_and_missing_features_have_no_edges(spark):
    df = spark.createDataFrame([(1.0, -999.0), (1.0, -999.0)], "c double, m double")
    report = {r["feature"]: r["reason"] for r in
              stats.constant_feature_report(stats.continuous_stats(df, ["c", "m"])).collect()}
    assert report == {"c": "constant", "m": "all_missing"}
    assert stats.equal_width_splits(stats.continuous_stats(df, ["c", "m"])).count() == 0


def test_exact_quantile_examples(spark):
    a = spark.createDataFrame([(float(v),) for v in range(1, 9)], "x double")
    assert stats.exact_quantile_splits(a, ["x"], 4).first()["splits"] == [-math.inf, 2.0, 4.0, 6.0, math.inf]
    b = spark.createDataFrame([(v,) for v in [-999.0] * 4 + [1.0, 2.0, 3.0, 4.0]], "x double")
    assert stats.exact_quantile_splits(b, ["x"], 4).first()["splits"] == [-math.inf, -999.0, 2.0, math.inf]


def test_approx_quantiles_within_rank_bound(spark):
    values = [float(i % 997) for i in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(7)
    edges = stats.approx_quantile_splits(df, ["x"]).first()["splits"][1:-1]
    ordered = sorted(values)
    n = len(values)
    ranks = {e: (ordered.index(e) + 1, n - ordered[::-1].index(e)) for e in edges}
    assert all(e in values for e in edges)
    for i in range(1, 20):
        target = math.ceil(i * n / 20)
        gap = min(max(lo - target, target - hi, 0) for lo, hi in ranks.values())
        assert gap <= 0.01 * n


def test_dictionary_and_index_value_example(spark):
    train = spark.createDataFrame([("a", "x"), ("b", "x")], "c1 string, c2 string")
    vocab = stats.vocabulary(train, ["c1", "c2"])
    d = encoders.feature_dictionary(spark, vocab, ["c1", "c2", "n"], continuous=["n"])
    slots = {(r["field"], r["value"], r["is_unknown"]): r["index"] for r in d.collect()}
    assert slots == {("c1", "a", False): 0, ("c1", "b", False): 1, ("c1", None, True): 2,
                     ("c2", "x", False): 3, ("c2", None, True): 4, ("n", None, False): 5}
    rows = spark.createDataFrame([("t1", "b", "z", 0.5)], "trace_id string, c1 string, c2 string, n double")
    enc = encoders.index_value_encode(rows, d, ["c1", "c2", "n"], {"n": F.col("n")}).first()
    assert enc["feature_index"] == [1, 4, 5] and enc["feature_value"] == [1.0, 1.0, 0.5]


def test_vocabulary_order_null_first_and_exact_text(spark):
    df = spark.createDataFrame([("b",), (None,), ("B",), ("b ",), ("é",), ("a",)], "f string")
    got = [(r["value"], r["pos"]) for r in stats.vocabulary(df, ["f"]).orderBy("pos").collect()]
    assert got == [(None, 0), ("B", 1), ("a", 2), ("b", 3), ("b ", 4), ("é", 5)]


def test_onehot_and_positions(spark):
    df = spark.createDataFrame([("b", 3), ("z", None)], "v string, i bigint")
    got = df.select(onehot_by_value("v", ["a", "b", "c"]).alias("o"),
                    list_position("v", ["a", "b", "c"]).alias("p"),
                    pack_columns(["i", "i"]).alias("k")).collect()
    assert got[0]["o"] == [0.0, 1.0, 0.0] and got[1]["o"] == [0.0, 0.0, 0.0]
    assert got[0]["p"] == 1 and got[1]["p"] == -1
    idx = spark.createDataFrame([(2,)], "i bigint").select(onehot_by_index("i", 4).alias("o")).first()
    assert idx["o"] == [0.0, 0.0, 1.0, 0.0]
    for bad in (4, -1):
        with pytest.raises(Exception):
            spark.createDataFrame([(bad,)], "i bigint").select(onehot_by_index("i", 4)).collect()


def test_vector_round_trip(spark):
    from clickspark.functions.arrays import array_to_vector, assemble_vector, vector_to_columns

    df = spark.createDataFrame([(1, 0.0, 2.5, 0.0), (2, -999.0, 0.0, 1.0)], "k int, a double, b double, c double")
    assembled = assemble_vector(df, ["a", "b", "c"], "v").select("k", "v")
    back = vector_to_columns(assembled, "v", ["a", "b", "c"]).orderBy("k").collect()
    assert [tuple(r) for r in back] == [(1, 0.0, 2.5, 0.0), (2, -999.0, 0.0, 1.0)]
    packed = df.select("k", array_to_vector(pack_columns(["a", "b", "c"])).alias("v"))
    again = vector_to_columns(packed, "v", ["a", "b", "c"]).orderBy("k").collect()
    assert [tuple(r) for r in again] == [(1, 0.0, 2.5, 0.0), (2, -999.0, 0.0, 1.0)]
