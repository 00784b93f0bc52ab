"""Distributed running totals, metrics and scoring terms against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickspark.operators import metrics
from clickspark.operators.ranking import dense_positions, running_totals
from clickspark.operators.scoring import attention_pool, fm_terms, history_steps, pool_steps

LABELS = [0, 0, 1, 1, 0, 1]
SCORES = [0.1, 0.4, 0.35, 0.8, 0.8, 0.9]


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_running_totals_match_brute_force_with_a_hot_group(spark, parts):
    rnd = random.Random(5)
    # One hot group holds most rows, as one busy key would.
    rows = [("hot" if rnd.random() < 0.6 else f"g{rnd.randint(0, 9)}", i, rnd.randint(0, 5)) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, k bigint, v bigint")
    got = {(r["g"], r["k"]): r["v_before"] for r in
           running_totals(df, ["g"], ["k"], ["v"], num_partitions=parts).collect()}
    expect = {}
    for g in {r[0] for r in rows}:
        acc = 0
        for _, k, v in sorted(r for r in rows if r[0] == g):
            expect[(g, k)] = acc
            acc += v
    assert got == expect


def test_dense_positions_without_groups(spark):
    df = spark.createDataFrame([(x,) for x in [5, 3, 9, 1, 7]], "x bigint")
    got = {r["x"]: r["pos"] for r in dense_positions(df, [], ["x"], num_partitions=3).collect()}
    assert got == {1: 0, 3: 1, 5: 2, 7: 3, 9: 4}


@pytest.fixture
def scored(spark):
    return spark.createDataFrame([("m", 1, y, p) for y, p in zip(LABELS, SCORES)],
                                 "model_version string, epoch int, y bigint, p double")


def test_metric_examples(scored):
    g = ["model_version", "epoch"]
    basic = metrics.basic_metrics(scored, g).first()
    assert basic["logloss"] == pytest.approx(0.600658, abs=1e-6)
    assert basic["mse"] == pytest.approx(0.213750, abs=1e-6)
    assert basic["false_positive_rate"] == pytest.approx(1 / 3)
    assert basic["true_positive_rate"] == pytest.approx(2 / 3)
    assert metrics.ranking_logloss(scored, g).first()["ranking_logloss"] == pytest.approx(0.869043, abs=1e-6)
    assert metrics.grid_auc(scored, g).first()["auc_grid"] == pytest.approx(0.666667, abs=1e-6)
    assert metrics.exact_auc(scored, g).first()["auc"] == pytest.approx(0.722222, abs=1e-6)


def test_exact_auc_brute_force_and_monotone_invariance(spark):
    rnd = random.Random(1)
    rows = [("m", 1, rnd.randint(0, 1), round(rnd.random(), 2)) for _ in range(400)]
    df = spark.createDataFrame(rows, "model_version string, epoch int, y bigint, p double")
    pos = [p for _, _, y, p in rows if y == 1]
    neg = [p for _, _, y, p in rows if y == 0]
    brute = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    auc = metrics.exact_auc(df, ["model_version", "epoch"]).first()["auc"]
    assert auc == pytest.approx(brute, abs=1e-12)
    squashed = df.withColumn("p", F.pow(F.col("p"), 3))
    assert metrics.exact_auc(squashed, ["model_version", "epoch"]).first()["auc"] == pytest.approx(brute)


def test_auc_is_null_without_both_classes(spark):
    df = spark.createDataFrame([("m", 1, 1, 0.3), ("m", 1, 1, 0.6)], "model_version string, epoch int, y bigint, p double")
    assert metrics.exact_auc(df, ["model_version", "epoch"]).first()["auc"] is None
    assert metrics.grid_auc(df, ["model_version", "epoch"]).first()["auc_grid"] is None


def test_fm_second_order_equals_pair_sum(spark):
    samples = spark.createDataFrame([("t", [0, 1, 2], [1.0, 1.0, 1.0])],
                                    "trace_id string, feature_index array<bigint>, feature_value array<double>")
    weights = spark.createDataFrame([(0, 0.1, [1.0, 2.0]), (1, 0.2, [3.0, 4.0]), (2, 0.3, [0.5, -1.0])],
                                    "feature_index bigint, w double, v array<double>")
    r = fm_terms(samples, weights, 2).first()
    assert r["second"] == pytest.approx(7.0)
    assert r["first"] == pytest.approx(0.6)


def test_pools_ignore_padding_and_empty_history(spark):
    q, h, pad = [1.0, 0.0], [[9.0, 9.0], [2.0, 4.0], [0.0, 1.0]], [[0.0, 0.0]] * 3
    rows = [("a", q, h, [False, True, True]), ("b", q, pad + h, [False] * 4 + [True] * 2), ("c", q, pad, [False] * 3)]
    df = spark.createDataFrame(rows, "k string, q array<double>, hist array<array<double>>, hist_mask array<boolean>")
    scores = np.array([2.0, 0.0]) / np.sqrt(2)
    for gated in (False, True):
        weights = 1 / (1 + np.exp(-scores)) if gated else np.exp(scores) / np.exp(scores).sum()
        pooled = weights @ np.array(h[1:])
        found = {r["k"]: (r["pooled"], r["n_used"]) for r in attention_pool(df, "k", 2, gated).collect()}
        after = q if gated else []
        assert found["a"] == (pytest.approx([*pooled, *after]), 2) and found["b"] == found["a"]
        assert found["c"] == ([0.0, 0.0, *after], 0)


def test_softmax_pool_of_far_apart_and_huge_scores(spark):
    """Made-up vectors whose scores overflow an exponential or lie on both sides of a band's edge."""
    rows = [("huge", [[2000.0], [1999.0], [-3000.0]]), ("edge", [[128.1], [127.9], [-500.0]])]
    df = spark.createDataFrame([(k, [1.0], v) for k, h in rows for v in h], "k string, q array<double>, step array<double>")
    found = {r["k"]: r for r in pool_steps(df, "k", 1).collect()}
    for k, h in rows:
        x = np.array(h)[:, 0]
        w = np.exp(x - x.max())
        assert found[k]["pooled"] == pytest.approx([(w @ x) / w.sum()]) and found[k]["n_used"] == 3


@pytest.mark.parametrize("gated", [False, True])
def test_pools_never_gather_the_vectors_of_a_history(spark, gated):
    df = spark.createDataFrame([("a", [1.0], [1.0])], "k string, q array<double>, step array<double>")
    plan = pool_steps(df, "k", 1, gated)._jdf.queryExecution().optimizedPlan().toString()
    assert "sum((step" in plan and "collect_list(step" not in plan


@pytest.mark.parametrize("max_rows", [100, 3, 0])
def test_history_vectors_from_small_and_large_tables(spark, max_rows):
    """Two vectors of item 7, an unknown item, a category 0 in a history, an empty history and a candidate without ids."""
    rows = spark.createDataFrame(
        [("a", 1, 1, [0, 2, 9], [0, 1, 0]), ("b", 7, 0, [1, 1, 2], [1, 1, 2]), ("c", 2, 2, [0, 0, 0], [0, 0, 0]),
         ("d", None, None, [0, 0, 7], [0, 0, 1])], "k string, i bigint, c bigint, hi array<bigint>, hc array<bigint>")
    items = spark.createDataFrame([(1, [1.0]), (2, [2.0]), (7, [7.0]), (7, [7.5])], "i bigint, v array<double>")
    cates = spark.createDataFrame([(0, [-5.0]), (1, [-1.0]), (2, [-2.0])], "c bigint, v array<double>")
    steps = history_steps(rows, "k", [("i", "hi", items, "i", "v"), ("c", "hc", cates, "c", "v")], 1, max_rows)
    found = sorted((r["k"], r["q"], r["step"] or []) for r in steps.collect())
    assert found == sorted(
        [("a", [1.0, -1.0], [2.0, -1.0]), ("a", [1.0, -1.0], [0.0, 0.0]), ("c", [2.0, -2.0], []),
         ("d", [0.0, 0.0], [7.0, -1.0]), ("d", [0.0, 0.0], [7.5, -1.0])]
        + [("b", [q, -5.0], s) for q in (7.0, 7.5) for s in ([1.0, -1.0], [1.0, -1.0], [2.0, -2.0])])
    if max_rows < 4:
        # No join carries the candidate's vector with each entry.
        plan = steps._jdf.queryExecution().optimizedPlan().toString()
        assert " q#" not in plan[plan.index("Join LeftOuter"):] and "[q#" not in plan[plan.index("Join LeftOuter"):]
