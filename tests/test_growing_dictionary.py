"""A saved feature dictionary that new days extend, on rows built here."""

import pytest
from pyspark.sql import functions as F

from clickspark.functions.missing import fill_missing
from clickspark.plans.custom_samples import extend_dictionary
from clickspark.plans.samples import encode_scaled, fit_scaled_state, load_index_state
from clickspark.session import run_dir
from clickspark.sources.state import StateStore

FIELDS, NUMBERS = ["city", "plan"], ["amount"]


def rows(spark, dt, values):
    schema = "trace_id string, dt string, label long, city string, plan long, amount double"
    df = spark.createDataFrame([(f"{dt}-{k}", dt, 1, c, p, 2.0) for k, (c, p) in enumerate(values)], schema)
    return fill_missing(df, ["plan", "amount"])


@pytest.fixture
def store(spark):
    store = StateStore(spark, f"{run_dir(spark, 'growing')}/state")
    fit_scaled_state(spark, rows(spark, "d1", [("b", 1), ("a", 2), ("a", 1)]), store, FIELDS, NUMBERS)
    return store


def slots(dictionary):
    return {r["index"]: (r["field"], r["value"], r["is_unknown"], r["added_dt"]) for r in dictionary.collect()}


FIRST = {0: ("city", "a", False, None), 1: ("city", "b", False, None), 2: ("city", None, True, None),
         3: ("plan", "1", False, None), 4: ("plan", "2", False, None), 5: ("plan", None, True, None),
         6: ("amount", None, False, None)}


def test_days_are_appended_and_keep_their_date(spark, store):
    second = rows(spark, "d2", [("c", 1), ("A", None), (None, 2), ("c", 1)])
    added = FIRST | {7: ("city", None, False, "d2"), 8: ("city", "A", False, "d2"), 9: ("city", "c", False, "d2"),
                     10: ("plan", "-999", False, "d2")}
    assert slots(extend_dictionary(store, second, FIELDS)) == added
    third = rows(spark, "d3", [("c", 7), ("aa", 1)])
    added |= {11: ("city", "aa", False, "d3"), 12: ("plan", "7", False, "d3")}
    assert slots(extend_dictionary(store, third, FIELDS)) == added
    assert store.version("dictionary") == 2
    # Days that are known already change nothing, copies included.
    assert slots(extend_dictionary(store, second.union(second).union(third), FIELDS)) == added
    assert store.version("dictionary") == 2


def test_encoding_uses_the_extended_dictionary(spark, store):
    new = rows(spark, "d2", [("c", 1), (None, 2)])

    def encoded(version=None):
        dictionary, std = load_index_state(store, [*FIELDS, *NUMBERS], version)
        out = encode_scaled(new, dictionary, std, FIELDS, NUMBERS).orderBy("trace_id")
        return [r["feature_index"] for r in out.collect()]

    assert encoded() == [[2, 3, 6], [2, 4, 6]]
    extend_dictionary(store, new, FIELDS)
    assert encoded() == [[8, 3, 6], [7, 4, 6]]
    assert encoded(version=0) == [[2, 3, 6], [2, 4, 6]]


def test_an_extended_table_is_not_replaced(spark, store):
    extend_dictionary(store, rows(spark, "d2", [("c", 1)]), FIELDS)
    with pytest.raises(FileExistsError):
        store.put("dictionary", store.get("dictionary"))
    assert store.get("dictionary", 0).count() == store.get("dictionary").count() - 1
    assert store.get("scaler").select(F.max("feature")).first()[0] == "amount"
