"""Index/value samples from the user's own query, and dictionaries that grow with new days."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickspark.functions.missing import fill_missing
from clickspark.functions.text import value_text
from clickspark.operators.joins import broadcast_if_small
from clickspark.operators.ranking import dense_positions
from clickspark.plans.common import SPLIT_SQL, fresh_dir, table
from clickspark.plans.samples import SCALED_DICTIONARY_SQL, _rows, fit_scaled_state, run_deepfm_scaled
from clickspark.session import prepare_session
from clickspark.sources.impressions import SchemaMismatch, with_split
from clickspark.sources.state import StateStore
from clickspark.spec import CATEGORICAL, TEST_DATES, TRAIN_DATES


# ------------------------------------------------------------------ own query and columns

def samples_of_query(spark: SparkSession, query: str, tables: Mapping[str, DataFrame], out_dir: str,
                     categorical: Sequence[str], continuous: Sequence[str], train_dates: tuple[str, str],
                     test_dates: tuple[str, str]) -> DataFrame:
    """Fit on the train dates and encode both ranges of a query's rows.

    ``query`` names its tables in braces (``{impression_log}``) and returns ``trace_id,
    dt, label`` and all listed features; rows that share a ``trace_id`` count once.
    State and records are written below ``out_dir``.  A feature that is missing or
    listed twice fails before anything is written.
    """
    features = [*categorical, *continuous]
    rows = spark.sql(query, **tables)
    needed = ["trace_id", "dt", "label", *features]
    wrong = sorted({c for c in needed if c not in rows.columns or needed.count(c) > 1 or rows.columns.count(c) > 1})
    if wrong:
        raise SchemaMismatch(f"columns missing or listed twice: {', '.join(wrong)}")
    rows = with_split(rows.select(*needed), train_dates, test_dates).dropDuplicates(["trace_id"])
    rows = fill_missing(rows, features).checkpoint()
    train, test = (run_deepfm_scaled(spark, rows.where(F.col("split") == split), out_dir, split == "train",
                                     categorical=categorical, continuous=continuous) for split in ("train", "test"))
    return train.unionByName(test).select("trace_id", "split", "feature_index", "feature_value", "label")


CATALOG_QUERY = """
SELECT l.trace_id, l.dt, l.label, l.day_of_week, l.cate_id, l.amount, i.brand, i.price, p.city
FROM {impression_log} l LEFT JOIN {item_catalog} i ON l.item_id = i.item_id LEFT JOIN {poi_catalog} p ON l.poi = p.poi
"""
CATALOG_CATEGORICAL = ["brand", "city", "cate_id", "day_of_week"]
CATALOG_CONTINUOUS = ["price", "amount"]


def configured_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples with brand, price and city from the catalogs next to the impression's own columns."""
    prepare_session(spark)
    tables = {name: table(spark, data_dir, name) for name in ("impression_log", "item_catalog", "poi_catalog")}
    return samples_of_query(spark, CATALOG_QUERY, tables, fresh_dir(spark, "configured_samples"), CATALOG_CATEGORICAL,
                            CATALOG_CONTINUOUS, ("20191001", "20191014"), ("20191015", "20191021"))


def _configured_sql() -> str:
    cats, nums = CATALOG_CATEGORICAL, CATALOG_CONTINUOUS
    query = CATALOG_QUERY.replace("{", "").replace("}", "")
    filled = ", ".join(f"CASE WHEN {c} IS NULL OR isnan({c}) THEN -999 ELSE {c} END AS {c}" for c in nums)
    texts = [(k, f"CAST({f} AS VARCHAR)") for k, f in enumerate(cats)]
    return f"""
WITH s AS (
  SELECT DISTINCT ON (trace_id) trace_id, label, day_of_week, brand, city, coalesce(cate_id, -999) AS cate_id, {filled},
    CASE WHEN dt <= '20191014' THEN 'train' ELSE 'test' END AS split
  FROM ({query}) WHERE dt BETWEEN '20191001' AND '20191021'),
t AS (SELECT * FROM s WHERE split = 'train'),
v AS ({" UNION ".join(f"SELECT {k} AS f, {text} AS value FROM t" for k, text in texts)}),
r AS (SELECT f, value, row_number() OVER (PARTITION BY f ORDER BY value NULLS FIRST) - 1 AS pos FROM v),
o AS (SELECT f, count(*) AS n, sum(count(*) + 1) OVER (ORDER BY f) - count(*) - 1 AS start FROM r GROUP BY f),
sd AS (SELECT {", ".join(f"stddev_samp(CASE WHEN {c} = -999 THEN 0 ELSE {c} END) AS {c}" for c in nums)} FROM t),
c AS ({" UNION ALL ".join(f"SELECT trace_id, {k} AS f, {text} AS value FROM s" for k, text in texts)}),
x AS (
  SELECT c.trace_id, c.f, o.start + coalesce(r.pos, o.n) AS idx, 1.0::DOUBLE AS val
  FROM c JOIN o ON c.f = o.f LEFT JOIN r ON c.f = r.f AND c.value IS NOT DISTINCT FROM r.value
  UNION ALL {" UNION ALL ".join(
      f"SELECT trace_id, {len(cats) + k}, (SELECT sum(n + 1) FROM o) + {k}, CASE WHEN sd.{c} IS NULL OR sd.{c} = 0 THEN 0 "
      f"ELSE (CASE WHEN s.{c} = -999 THEN 0 ELSE s.{c} END) / sd.{c} END FROM s, sd" for k, c in enumerate(nums))})
SELECT s.trace_id, s.split, list(CAST(idx AS BIGINT) ORDER BY f) AS feature_index, list(val ORDER BY f) AS feature_value, s.label
FROM s JOIN x USING (trace_id) GROUP BY s.trace_id, s.split, s.label
"""


CONFIGURED_SAMPLES_SQL = _configured_sql()


# ------------------------------------------------------------------ growing dictionary

def new_slots(dictionary: DataFrame, rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Slots for the values of ``rows`` that a feature dictionary lacks.

    They follow its last index by the day (``dt``) that brought them, then field, NULL
    first, then code-point order.  ``added_dt`` holds that day.
    """
    values = rows.select("dt", F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), value_text(f).alias("value")) for f in fields])))
    seen = values.groupBy("field", "value").agg(F.min("dt").alias("added_dt"))
    known = dictionary.where(~F.col("is_unknown")).select(F.col("field").alias("d_field"), F.col("value").alias("d_value"))
    new = seen.join(broadcast_if_small(known), (F.col("field") == F.col("d_field"))
                    & F.col("value").eqNullSafe(F.col("d_value")), "left_anti")
    positions = {r["field"]: r["field_pos"] for r in
                 dictionary.where(F.col("field").isin(list(fields))).select("field", "field_pos").distinct().collect()}
    place = F.create_map(*[F.lit(x) for pair in positions.items() for x in pair])[F.col("field")]
    following = dictionary.agg(F.max("index")).first()[0] + 1
    return dense_positions(new.withColumn("field_pos", place), [], ["added_dt", "field_pos", "value"]).select(
        "field", "field_pos", "value", F.lit(False).alias("is_unknown"), (F.col("pos") + following).alias("index"), "added_dt")


def extend_dictionary(store: StateStore, rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add the new values of ``rows`` to a saved feature dictionary and return all of it.

    Existing slots keep their index and the day that added them (NULL for those of the
    first fit), and days that were added before change nothing.  Later encoding runs
    load the extended dictionary.
    """
    store.extend("dictionary", new_slots(store.get("dictionary"), rows, fields))
    dictionary = store.get("dictionary")
    if "added_dt" not in dictionary.columns:
        dictionary = dictionary.withColumn("added_dt", F.lit(None).cast("string"))
    return dictionary


def extend_feature_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dictionary of the scaled samples, extended by the values of the test days and saved again."""
    store = StateStore(spark, f"{fresh_dir(spark, 'extended_index')}/state")
    fit_scaled_state(spark, _rows(spark, data_dir, TRAIN_DATES).checkpoint(), store)
    extended = extend_dictionary(store, _rows(spark, data_dir, TEST_DATES), CATEGORICAL)
    return extended.select("field", "value", "is_unknown", "index", "added_dt")


EXTEND_FEATURE_INDEX_SQL = f"""
WITH d AS ({SCALED_DICTIONARY_SQL}),
t AS (SELECT * FROM ({SPLIT_SQL}) WHERE split = 'test'),
v AS ({" UNION ALL ".join(f"SELECT '{f}' AS field, {k} AS field_pos, CAST({f} AS VARCHAR) AS value, dt FROM t"
                          for k, f in enumerate(CATEGORICAL))}),
n AS (SELECT field, field_pos, value, min(dt) AS dt FROM v GROUP BY field, field_pos, value),
a AS (SELECT n.* FROM n LEFT JOIN d ON d.field = n.field AND NOT d.is_unknown AND d.value IS NOT DISTINCT FROM n.value
      WHERE d.field IS NULL)
SELECT field, value, is_unknown, index, NULL::VARCHAR AS added_dt FROM d
UNION ALL
SELECT field, value, false, (SELECT max(index) FROM d) + row_number() OVER (ORDER BY dt, field_pos, value NULLS FIRST), dt FROM a
"""
