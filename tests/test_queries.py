"""Every plan with reference SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

from clickspark.plans import (analysis, calibration, click_rates, columns, custom_samples, evaluation, feature_ranking,
                              features, histories, io, model_comparison, recommendation, samples, scoring)
from clickspark.streaming import encode

from .conftest import duck_rows, rows_of

CASES = [
    (features.impression_scan, features.IMPRESSION_SCAN_SQL),
    (features.time_split, features.TIME_SPLIT_SQL),
    (features.fill_missing_query, features.FILL_MISSING_SQL),
    (features.label_counts, features.LABEL_COUNTS_SQL),
    (features.sentinel_to_zero_query, features.SENTINEL_TO_ZERO_SQL),
    (features.impute_mean, features.IMPUTE_MEAN_SQL),
    (features.drop_invalid_rows, features.DROP_INVALID_ROWS_SQL),
    (features.drop_constant_features, features.DROP_CONSTANT_FEATURES_SQL),
    (features.multi_column_agg, features.MULTI_COLUMN_AGG_SQL),
    (features.feature_means, features.FEATURE_MEANS_SQL),
    (features.feature_ranges, features.FEATURE_RANGES_SQL),
    (features.feature_stddev, features.FEATURE_STDDEV_SQL),
    (features.equal_width_splits, features.EQUAL_WIDTH_SPLITS_SQL),
    (features.quantile_splits_exact, features.QUANTILE_SPLITS_EXACT_SQL),
    (features.vocabulary, features.VOCABULARY_SQL),
    (features.feature_index, features.FEATURE_INDEX_SQL),
    (features.bucketize_equal_width, features.BUCKETIZE_EQUAL_WIDTH_SQL),
    (features.bucketize_quantile, features.BUCKETIZE_QUANTILE_SQL),
    (columns.hash_feature, columns.HASH_FEATURE_SQL),
    (columns.hash_cross, columns.HASH_CROSS_SQL),
    (columns.hash_bucket, columns.HASH_BUCKET_SQL),
    (columns.crossed_column, columns.CROSSED_COLUMN_SQL),
    (columns.vocabulary_export, columns.VOCABULARY_EXPORT_SQL),
    (columns.vocab_lookup, columns.VOCAB_LOOKUP_SQL),
    (columns.onehot_by_value, columns.ONEHOT_BY_VALUE_SQL),
    (columns.onehot_by_index, columns.ONEHOT_BY_INDEX_SQL),
    (columns.pack_columns, columns.PACK_COLUMNS_SQL),
    (columns.concat_arrays, columns.CONCAT_ARRAYS_SQL),
    (columns.bucket_cross_features, columns.BUCKET_CROSS_FEATURES_SQL),
    (columns.embedding_lookup, columns.EMBEDDING_LOOKUP_SQL),
    (columns.masked_sum_pool, columns.MASKED_SUM_POOL_SQL),
    (columns.item_id_remap, columns.ITEM_ID_REMAP_SQL),
    (samples.wide_deep_samples, samples.WIDE_DEEP_SAMPLES_SQL),
    (samples.wide_deep_inputs, samples.WIDE_DEEP_INPUTS_SQL),
    (samples.deepfm_samples_scaled, samples.DEEPFM_SAMPLES_SCALED_SQL),
    (samples.deepfm_samples_bucketed, samples.DEEPFM_SAMPLES_BUCKETED_SQL),
    (samples.samples_from_saved_state, samples.SAMPLES_FROM_SAVED_STATE_SQL),
    (samples.fitted_state_roundtrip, samples.FITTED_STATE_ROUNDTRIP_SQL),
    (encode.streaming_index_value_encode, samples.SAMPLES_FROM_SAVED_STATE_SQL),
    (io.tsv_sink, samples.WIDE_DEEP_SAMPLES_SQL),
    (io.tsv_scan, io.TSV_SCAN_SQL),
    (io.tfrecord_scan, io.TFRECORD_SCAN_SQL),
    (io.tfrecord_count, io.TFRECORD_COUNT_SQL),
    (io.libsvm_count, io.LIBSVM_COUNT_SQL),
    (io.libsvm_scan, io.LIBSVM_SCAN_SQL),
    (io.sample_file_scan, io.SAMPLE_FILE_SCAN_SQL),
    (evaluation.logloss, evaluation.LOGLOSS_SQL),
    (evaluation.mse, evaluation.MSE_SQL),
    (evaluation.ranking_logloss, evaluation.RANKING_LOGLOSS_SQL),
    (evaluation.false_positive_rate, evaluation.FALSE_POSITIVE_RATE_SQL),
    (evaluation.true_positive_rate, evaluation.TRUE_POSITIVE_RATE_SQL),
    (evaluation.auc_grid, evaluation.AUC_GRID_SQL),
    (evaluation.auc_roc, evaluation.AUC_ROC_SQL),
    (evaluation.eval_report, evaluation.EVAL_REPORT_SQL),
    (evaluation.auc_by_day, evaluation.AUC_BY_DAY_SQL),
    (evaluation.select_best_epoch, evaluation.SELECT_BEST_EPOCH_SQL),
    (evaluation.auc_by_segment, evaluation.AUC_BY_SEGMENT_SQL),
    (evaluation.calibration_by_bucket, evaluation.CALIBRATION_BY_BUCKET_SQL),
    (scoring.fm_first_order, scoring.FM_FIRST_ORDER_SQL),
    (scoring.fm_second_order, scoring.FM_SECOND_ORDER_SQL),
    (analysis.history_hit_rate, analysis.HISTORY_HIT_RATE_SQL),
    (analysis.feature_drift_by_day, analysis.FEATURE_DRIFT_BY_DAY_SQL),
    (evaluation.auc_weighted, evaluation.AUC_WEIGHTED_SQL),
    (histories.user_histories, histories.USER_HISTORIES_SQL),
    (custom_samples.configured_samples, custom_samples.CONFIGURED_SAMPLES_SQL),
    (custom_samples.extend_feature_index, custom_samples.EXTEND_FEATURE_INDEX_SQL),
    (click_rates.past_click_rates, click_rates.PAST_CLICK_RATES_SQL),
    (feature_ranking.rank_features, feature_ranking.RANK_FEATURES_SQL),
    (recommendation.recommend_items, recommendation.RECOMMEND_ITEMS_SQL),
    (model_comparison.compare_models, model_comparison.COMPARE_MODELS_SQL),
    (calibration.calibrate_scores, calibration.CALIBRATE_SCORES_SQL),
]


@pytest.mark.parametrize("plan, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_plan_matches_sql(spark, sf_dir, duck, plan, sql):
    df = plan(spark, sf_dir)
    res = duck.sql(sql)
    assert df.columns == res.columns
    assert rows_of(df) == duck_rows(duck, sql)


@pytest.mark.parametrize("plan, sql", [(scoring.attention_pool_softmax, scoring.ATTENTION_POOL_SOFTMAX_SQL),
                                       (scoring.attention_pool_gated, scoring.ATTENTION_POOL_GATED_SQL)])
def test_attention_pools_match_sql(spark, sf_dir, duck, plan, sql):
    found = {r["trace_id"]: (r["pooled"], r["n_used"]) for r in plan(spark, sf_dir).collect()}
    expected = duck.sql(sql).fetchall()
    assert len(found) == len(expected)
    for trace_id, pooled, n_used in expected:
        assert found[trace_id] == (pytest.approx(pooled, abs=1e-9), n_used)


def test_tsv_sink_reads_back_unchanged(spark, sf_dir):
    written = samples.wide_deep_samples(spark, sf_dir)
    back = io.tsv_sink(spark, sf_dir)
    assert rows_of(back) == rows_of(written)


def test_tfrecord_sink_reads_back_per_split(spark, sf_dir):
    back = io.tfrecord_sink(spark, sf_dir)
    counts = {r["split"]: r["count"] for r in back.groupBy("split").count().collect()}
    direct = {r["split"]: r["count"] for r in samples.din_samples(spark, sf_dir).groupBy("split").count().collect()}
    assert counts == direct
    assert back.select("trace_id").distinct().count() == back.count()


def test_reshard_writes_exactly_n_files(spark, sf_dir):
    out = io.reshard(spark, sf_dir, shards=100)
    n = out.count()
    assert out.select("trace_id").distinct().count() == n
    assert out.select("file_name").distinct().count() == min(100, n)


def test_shuffle_batches_reproducible_and_balanced(spark, sf_dir):
    a = columns.shuffle_batches(spark, sf_dir, seed=9)
    b = columns.shuffle_batches(spark, sf_dir, seed=9)
    assert rows_of(a) == rows_of(b)
    per_epoch = a.groupBy("epoch").count().collect()
    assert len({r["count"] for r in per_epoch}) == 1
    assert a.select("trace_id", "epoch").distinct().count() == a.count()


def test_odd_tables_run(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    for plan in (features.impression_scan, features.vocabulary, samples.deepfm_samples_scaled,
                 samples.din_samples, columns.masked_sum_pool, columns.item_id_remap,
                 evaluation.eval_report, io.tsv_scan, evaluation.auc_weighted, histories.user_histories,
                 custom_samples.configured_samples, custom_samples.extend_feature_index):
        df = plan(spark, odd)
        keys = [c for c in ("trace_id",) if c in df.columns]
        if keys and plan is not evaluation.eval_report:
            assert df.select(*keys).distinct().count() == df.count()


def test_segment_report_keeps_missing_segments(spark):
    import duckdb

    from .conftest import PROJECT_TABLES

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        path = os.path.join(odd, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    got = rows_of(evaluation.auc_by_segment(spark, odd))
    assert got == duck_rows(con, evaluation.AUC_BY_SEGMENT_SQL)
    assert any(r[2] is None or r[3] is None for r in got)
