"""Physical plans: filters and columns reach the scan; no row-at-a-time Python."""

from clickspark.plans import columns, features, samples


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_impression_scan_pushes_dates_and_prunes_columns(spark, sf_dir):
    plan = _plan(features.impression_scan(spark, sf_dir))
    assert "PushedFilters" in plan and "dt" in plan.split("PushedFilters")[1][:200]
    scan = _plan(features.label_counts(spark, sf_dir))
    read_schema = scan.split("ReadSchema: ")[1].split("\n")[0]
    assert "hist_items" not in read_schema and "amount" not in read_schema


def test_feature_plans_have_no_python_udfs(spark, sf_dir):
    for plan in (samples.wide_deep_samples(spark, sf_dir), columns.hash_feature(spark, sf_dir),
                 columns.concat_arrays(spark, sf_dir), features.bucketize_equal_width(spark, sf_dir)):
        text = _plan(plan)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
