"""Click rates, recommendations, comparison and calibration on small built rows."""

import math
import random

import pytest
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import functions as F

from clickspark.plans import calibration, click_rates, feature_ranking, model_comparison, recommendation
from clickspark.session import run_dir

IMPRESSIONS = "trace_id string, dt string, label bigint, item_id bigint, cate_id bigint, passenger_id bigint"


def _past(spark, rows):
    found = click_rates.add_past_rates(spark.createDataFrame(rows, IMPRESSIONS))
    return {r["trace_id"]: r.asDict() for r in found.collect()}


def test_past_rates_know_earlier_days_only(spark):
    rows = [("a", "20191001", 1, 7, 1, 5), ("b", "20191001", 0, 7, 1, 5), ("c", "20191002", 0, 7, 1, None),
            ("d", "20191004", 1, 7, 2, 5), ("e", "20191004", 1, None, 1, None)]
    found = _past(spark, rows)
    assert (found["a"]["item_views"], found["a"]["item_rate"]) == (0, None)
    assert (found["c"]["item_views"], found["c"]["item_rate"], found["c"]["user_views"]) == (2, 0.5, 0)
    assert (found["d"]["item_views"], found["d"]["item_rate"]) == (3, pytest.approx(1 / 3))
    assert (found["d"]["user_views"], found["d"]["user_cate_views"], found["d"]["user_cate_rate"]) == (2, 0, None)
    # a NULL id does not match the NULL of an earlier day
    assert (found["e"]["item_views"], found["e"]["user_views"], found["e"]["cate_views"]) == (0, 0, 3)

    flipped = _past(spark, [(*r[:2], 1 - r[2], *r[3:]) if r[1] == "20191004" else r for r in rows])
    assert {k: {**v, "label": 0} for k, v in flipped.items()} == {k: {**v, "label": 0} for k, v in found.items()}


def test_blocks_of_short_vectors_are_not_searched(spark, monkeypatch):
    """Made-up catalog: ten long vectors, then short ones that only an easily pleased passenger can still want."""
    monkeypatch.setattr(recommendation, "ITEMS_PER_BLOCK", 10)
    catalog = spark.createDataFrame([(i, [9.0 if i < 10 else 1.0, 0.0]) for i in range(40)], "item_id bigint, vec array<double>")
    items = recommendation.by_length(catalog)
    assert {r["item_id"] for r in items.where("item_block = 0").collect()} == set(range(10))
    blocks = items.groupBy("item_block").agg(F.max("length").alias("longest"))
    people = spark.createDataFrame([(1, [2.0, 0.0], 18.0), (2, [2.0, 0.0], 2.0)],
                                   "passenger_id bigint, interest array<double>, least double")
    found = recommendation.blocks_in_reach(people, blocks).collect()
    assert sorted((r["passenger_id"], r["item_block"]) for r in found) == [(2, 1), (2, 2), (2, 3)]


def test_best_items_across_blocks_equal_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(recommendation, "ITEMS_PER_BLOCK", 30)
    monkeypatch.setattr(recommendation, "PASSENGERS_PER_BLOCK", 9)
    rnd = random.Random(4)
    # halves make exact sums, and few values make many equal scores
    items = [(k, [rnd.randint(-2, 2) / 2 for _ in range(8)]) for k in range(100)]
    people = [(k, [rnd.randint(-2, 2) / 2 for _ in range(8)]) for k in range(24)] + [(99, [0.0] * 8)]
    found = recommendation.best_items(spark.createDataFrame(people, "passenger_id bigint, interest array<double>"),
                                      spark.createDataFrame(items, "item_id bigint, vec array<double>"), k=5)
    expected = []
    for person, interest in people:
        scored = sorted((-sum(a * b for a, b in zip(interest, vec)), item) for item, vec in items)[:5]
        expected += [(person, rank, item, -score) for rank, (score, item) in enumerate(scored, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_few_or_no_items(spark):
    people = spark.createDataFrame([(1, [1.0] * 8)], "passenger_id bigint, interest array<double>")
    items = spark.createDataFrame([(4, [1.0] * 8), (3, [1.0] * 8)], "item_id bigint, vec array<double>")
    assert [tuple(r) for r in recommendation.best_items(people, items).orderBy("rank").collect()] == [
        (1, 1, 3, 8.0), (1, 2, 4, 8.0)]
    assert recommendation.best_items(people, items.where("false")).count() == 0
    assert recommendation.best_items(people.where("false"), items).count() == 0


def test_vectors_with_missing_or_infinite_elements_are_not_usable(spark):
    vectors = [(1, [0.5] * 8), (2, [0.5] * 7), (3, [None] + [0.5] * 7), (4, [math.nan] + [0.5] * 7),
               (5, [-math.inf] + [0.5] * 7), (6, None)]
    usable = recommendation.usable_vectors(spark.createDataFrame(vectors, "item_id bigint, vec array<double>"))
    assert [r["item_id"] for r in usable.collect()] == [1]


SERVED = "model_version string, trace_id string, passenger_id bigint, y bigint, p double"


def _compared(spark, rows):
    return [r.asDict() for r in model_comparison.compare(spark.createDataFrame(rows, SERVED)).collect()]


def test_comparison_ignores_the_scale_of_scores(spark):
    rnd = random.Random(1)
    rows = [(m, f"t{k}", k % 7 or None, k % 3 // 2, round(rnd.random(), 1)) for k in range(60) for m in ("a", "b")]
    plain = _compared(spark, rows)
    scaled = _compared(spark, [(m, t, u, y, p ** 3 + 5 if m == "a" else p) for m, t, u, y, p in rows])
    assert len(plain) == 1 and plain[0]["n"] == 60 and plain[0]["se"] > 0
    assert {k: pytest.approx(v) for k, v in plain[0].items() if k[:5] != "model"} == {
        k: v for k, v in scaled[0].items() if k[:5] != "model"}


def test_comparison_without_clicks_or_common_rows(spark):
    rows = [("a", "t1", 1, 0, 0.5), ("b", "t1", 1, 0, 0.7), ("c", "t2", 1, 1, 0.7)]
    found = {(r["model_a"], r["model_b"]): r for r in _compared(spark, rows)}
    assert {pair: r["n"] for pair, r in found.items()} == {("a", "b"): 1, ("a", "c"): 0, ("b", "c"): 0}
    assert all(r[c] is None for r in found.values() for c in ("auc_a", "auc_b", "diff", "se"))


def test_calibration_fits_pools_and_interpolates(spark):
    fitted = [("m/1", 1, "20191015", y, p) for p, y in ((0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1))]
    served = [("m/1", 1, "20191017", 0, p) for p in (0.0, 0.15, 0.25, 0.9)] + [("new", 1, "20191017", 1, 0.5)]
    rows = spark.createDataFrame(fitted + served, "model_version string, epoch int, dt string, y bigint, p double")
    folder = f"{run_dir(spark, 'calibration-test')}/functions"
    found = {(r["model_version"], r["p"]): r["calibrated"] for r in calibration.calibrate(rows, folder).collect()}
    assert found == {("m/1", 0.0): 0.0, ("m/1", 0.15): pytest.approx(0.25), ("m/1", 0.25): 0.5, ("m/1", 0.9): 1.0,
                     ("new", 0.5): None}
    saved = IsotonicRegressionModel.load(f"{folder}/model_version=m%2F1/epoch=1")
    assert saved.predict(0.15) == pytest.approx(0.25)
    effect = {r["model_version"]: r for r in spark.read.parquet(f"{folder}/effect").collect()}
    assert effect["m/1"]["n"] == 4 and effect["m/1"]["mean_calibrated"] == pytest.approx(1.75 / 4)


def test_ranked_crosses_find_an_interaction(spark):
    # the label is 1 when both columns differ, so neither column helps alone
    rows = [(split, int(a != b), a, b) for split in ("train", "test") for a in (None, "x") for b in (None, "x")] * 3
    df = spark.createDataFrame(rows, "split string, label bigint, a string, b string")
    found = {(r["feature_a"], r["feature_b"]): (r["n_values"], r["test_auc"])
             for r in feature_ranking.rank_crosses(df, ["b", "a"]).collect()}
    assert found == {("a", "a"): (2, 0.5), ("b", "b"): (2, 0.5), ("a", "b"): (4, 1.0)}
    untrained = feature_ranking.rank_crosses(df.where("split = 'test'"), ["a"]).collect()
    assert [tuple(r) for r in untrained] == [("a", "a", 0, None)]
