"""The input check on small samples built here, and on stored ones."""

from clickspark.plans.sample_check import INPUT_SCHEMA, check_samples, check_samples_for_model

SCHEMA = [("item_id", "int64", 1), ("age_level", "string", 1), ("hist_items", "int64", 3), ("label", "int64", 1),
          ("gender", "int64", 1), ("amount", "int64", 1)]
COLUMNS = "trace_id string, item_id long, age_level string, hist_items array<long>, label long, amount double"


def test_bad_and_unseen_rows_are_counted_per_input(spark):
    train = spark.createDataFrame([("a", 1, "x", [0, 1, 2], 1, 1.0)], COLUMNS)
    test = spark.createDataFrame([("b", 1, "X", [0, 0, 2], 0, 1.0), ("c", 2, None, [7, 7, 9], 1, 1.0),
                                  ("d", None, "x", [1, 2], 1, 1.0), ("e", 3, "x", None, None, 1.0)], COLUMNS)
    found = {r["feature"]: (r["n"], r["bad_rows"], r["unseen_rows"]) for r in check_samples(train, test, SCHEMA).collect()}
    # No sample has a gender, and amounts have another type.
    assert found == {"item_id": (4, 1, 2), "age_level": (4, 1, 1), "hist_items": (4, 2, 1), "label": (4, 1, None),
                     "gender": (4, 4, None), "amount": (4, 4, None)}


def test_stored_samples_fit_the_model(spark, sf_dir):
    rows = {r["feature"]: r for r in check_samples_for_model(spark, sf_dir).collect()}
    assert set(rows) == {name for name, _, _ in INPUT_SCHEMA}
    assert all(r["bad_rows"] == 0 for name, r in rows.items() if name in ("item_id", "label", "hist_items"))
    assert rows["label"]["unseen_rows"] is None and rows["item_id"]["unseen_rows"] > 0
