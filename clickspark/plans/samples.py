"""End-to-end sample jobs: impressions in, model-ready samples out.

* Wide & deep: scaled continuous features next to the raw categorical ones,
  written as headed TSV per split, with the poi vocabulary file.
* Index/value records for the factorization-machine model, in two modes:
  scaled continuous fields (the default) or equal-width bucketed ones.
* Sequence samples for the attention model: quantile buckets, a hashed
  passenger id and padded behaviour histories, written as TFRecord files.

Every job has a training run, which fits state on the training rows and saves
it, and a test run, which reloads that state and never refits.  The
``(spark, data_dir)`` functions run both and return the samples of both
splits; the library functions below them take explicit paths and ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickspark.functions.arrays import list_position
from clickspark.functions.hashing import hash_cross, hash_into
from clickspark.functions.history import history_length, history_pad
from clickspark.operators import encoders, stats
from clickspark.plans.columns import export_poi_vocabulary, vocabulary_file_positions
from clickspark.plans.common import (SPLIT_SQL, TRAIN_SQL, fresh_dir, table, table_path)
from clickspark.plans.features import FEATURE_INDEX_SQL, _vocab_sql
from clickspark.session import prepare_session
from clickspark.sources.impressions import distinct_impressions, read_impressions, split_samples
from clickspark.sources.state import StateStore, save_json_lists, save_json_vocabulary
from clickspark.sources.tfrecord import write_tfrecords
from clickspark.sources.tsv import write_tsv
from clickspark.spec import (AGE_LEVELS, CATEGORICAL, CONTINUOUS, DAY_OF_WEEK_BUCKETS, HISTORIES,
                             ID_HASH_BUCKETS, QUANTILE_FEATURES, SAMPLE_COLUMNS, SENTINEL,
                             TEST_DATES, TRAIN_DATES, WIDE_CROSS_BUCKETS)

DEEPFM_SHARDS = 100
DIN_MAX_SHARDS = 500


def _rows(spark: SparkSession, data_dir: str, dates: tuple[str, str] | None = None) -> DataFrame:
    """Distinct filled samples with ``split``; one range when ``dates`` is given."""
    prepare_session(spark)
    path = table_path(data_dir, "impression_log")
    if dates is None:
        return split_samples(spark, path, TRAIN_DATES, TEST_DATES, SAMPLE_COLUMNS)
    name = "train" if dates == TRAIN_DATES else "test"
    rows = distinct_impressions(read_impressions(spark, path), SAMPLE_COLUMNS, dates, fill=True)
    return rows.withColumn("split", F.lit(name))


# ================================================================== wide & deep

WIDE_DEEP_COLUMNS = ["trace_id", "split", "label", "age_level", "day_of_week", "poi", "gender",
                     "order_cnt", "cate_id", "amount_original", "coupon_rate_original",
                     "city_tier_original", "amount", "coupon_rate", "city_tier"]


WIDE_DEEP_TEXT = ["age_level", "day_of_week", "poi", "gender", "order_cnt", "cate_id"]


def fit_scaler(train: DataFrame, features: Sequence[str] = CONTINUOUS) -> DataFrame:
    """``feature, stddev``: the scaler's divisors from training rows."""
    return stats.continuous_stats(train, features).select("feature", "stddev")


def wide_deep_transform(rows: DataFrame, std: dict[str, float | None], categorical: Sequence[str] = WIDE_DEEP_TEXT,
                        continuous: Sequence[str] = CONTINUOUS) -> DataFrame:
    scaled = [encoders.scaled(c, std.get(c)).cast("float").alias(c) for c in continuous]
    return rows.select("trace_id", "split", F.col("label").cast("double").alias("label"),
                       *categorical, *[F.col(c).alias(f"{c}_original") for c in continuous], *scaled)


def run_wide_deep(spark: SparkSession, rows: DataFrame, out_dir: str, train_run: bool,
                  poi_catalog: DataFrame | None = None, categorical: Sequence[str] = WIDE_DEEP_TEXT,
                  continuous: Sequence[str] = CONTINUOUS) -> DataFrame:
    """One run of the wide & deep sample job over ``rows`` of a single split.

    The training run fits and saves the scaler and exports the poi vocabulary;
    the test run reloads the scaler.  Samples go to ``out_dir/<split>/``.
    """
    store = StateStore(spark, f"{out_dir}/state")
    rows = rows.checkpoint()
    if train_run:
        scaler = store.put("scaler", fit_scaler(rows, continuous))
        if poi_catalog is not None:
            export_poi_vocabulary(spark, poi_catalog, f"{out_dir}/poi_vocabulary")
    else:
        scaler = store.get("scaler")
    std = {r["feature"]: r["stddev"] for r in scaler.collect()}
    samples = wide_deep_transform(rows, std, categorical, continuous)
    split = "train" if train_run else "test"
    write_tsv(samples.drop("split"), f"{out_dir}/{split}")
    return samples


def wide_deep_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled TSV samples of both splits (training run, then test run)."""
    out = fresh_dir(spark, "wide_deep")
    train = run_wide_deep(spark, _rows(spark, data_dir, TRAIN_DATES), out, True,
                          table(spark, data_dir, "poi_catalog"))
    test = run_wide_deep(spark, _rows(spark, data_dir, TEST_DATES), out, False)
    return train.unionByName(test)


def _scaled_sql(f: str) -> str:
    return (f"CAST(CASE WHEN sd.{f} IS NULL OR sd.{f} = 0 THEN 0.0 ELSE "
            f"(CASE WHEN s.{f} = -999 THEN 0.0 ELSE s.{f} END) / sd.{f} END AS FLOAT)")


_STD_SQL = f"""SELECT {", ".join(f"stddev_samp(CASE WHEN {f} = -999 THEN 0 ELSE {f} END) AS {f}" for f in CONTINUOUS)}
  FROM ({TRAIN_SQL})"""

WIDE_DEEP_SAMPLES_SQL = f"""
WITH sd AS ({_STD_SQL})
SELECT s.trace_id, s.split, CAST(s.label AS DOUBLE) AS label, s.age_level, s.day_of_week, s.poi,
  s.gender, s.order_cnt, s.cate_id,
  s.amount AS amount_original, s.coupon_rate AS coupon_rate_original, s.city_tier AS city_tier_original,
  {", ".join(_scaled_sql(f) + f" AS {f}" for f in CONTINUOUS)}
FROM ({SPLIT_SQL}) s, sd
"""


def wide_deep_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide model's sparse ids and the deep model's inputs of every sample."""
    out = fresh_dir(spark, "wide_deep_inputs")
    rows = _rows(spark, data_dir)
    scaler = StateStore(spark, f"{out}/state").put(
        "scaler", fit_scaler(rows.where(F.col("split") == "train")))
    std = {r["feature"]: r["stddev"] for r in scaler.collect()}
    export_poi_vocabulary(spark, table(spark, data_dir, "poi_catalog"), f"{out}/poi_vocabulary")
    positions = vocabulary_file_positions(spark, f"{out}/poi_vocabulary")
    with_poi = encoders.position_lookup(rows, "poi", positions, "poi_id")
    return with_poi.select(
        "trace_id", "split",
        F.array(list_position("age_level", AGE_LEVELS).cast("bigint"),
                hash_into("day_of_week", DAY_OF_WEEK_BUCKETS, null_text=None),
                hash_cross(["day_of_week", "poi"], WIDE_CROSS_BUCKETS),
                hash_cross(["age_level", "cate_id"], WIDE_CROSS_BUCKETS)).alias("wide_ids"),
        F.array(*[encoders.scaled(c, std.get(c)) for c in ["amount", "coupon_rate"]]).alias("deep"),
        F.array(F.col("poi_id").cast("bigint"), F.col("cate_id").cast("bigint")).alias("emb_ids"))


def _wide_inputs_sql() -> str:
    from clickspark.plans.columns import POI_POSITIONS_SQL, cross_sql, list_position_sql
    from clickspark.plans.common import hash_sql
    scaled = ", ".join(
        f"CASE WHEN sd.{f} IS NULL OR sd.{f} = 0 THEN 0.0 ELSE "
        f"(CASE WHEN s.{f} = -999 THEN 0.0 ELSE s.{f} END) / sd.{f} END" for f in ["amount", "coupon_rate"])
    return f"""
WITH sd AS ({_STD_SQL}), v AS ({POI_POSITIONS_SQL})
SELECT s.trace_id, s.split,
  [CAST({list_position_sql('s.age_level', AGE_LEVELS)} AS BIGINT),
   coalesce({hash_sql('s.day_of_week')} % {DAY_OF_WEEK_BUCKETS}, -1),
   {cross_sql('s.day_of_week', 's.poi', WIDE_CROSS_BUCKETS)},
   {cross_sql('s.age_level', 's.cate_id', WIDE_CROSS_BUCKETS)}] AS wide_ids,
  [{scaled}] AS deep,
  [CAST(coalesce(v.pos, -1) AS BIGINT), s.cate_id] AS emb_ids
FROM ({SPLIT_SQL}) s CROSS JOIN sd LEFT JOIN v ON s.poi = v.value
"""


WIDE_DEEP_INPUTS_SQL = _wide_inputs_sql()


# ================================================================== index/value records

SCALED_FIELDS = CATEGORICAL + CONTINUOUS


def fit_scaled_state(spark: SparkSession, train: DataFrame, store: StateStore,
                     categorical: Sequence[str] = CATEGORICAL, continuous: Sequence[str] = CONTINUOUS) -> None:
    """Fit and save deviations, vocabularies, the dictionary and the field order."""
    fields = [*categorical, *continuous]
    store.put("scaler", fit_scaler(train, continuous))
    vocab = store.put("vocabulary", stats.vocabulary(train, categorical))
    save_json_vocabulary(vocab, store.path("vocabulary_json"))
    store.put("dictionary", encoders.feature_dictionary(spark, vocab, fields, continuous=continuous))
    store.put_text("field_order", ", ".join(fields))


def load_index_state(store: StateStore, fields: Sequence[str], version: int | None = None) -> tuple[DataFrame, dict]:
    """Reload a saved dictionary and scaler; the saved field order must match ``fields``.

    A dictionary that has been extended since comes with all new slots, or as it was at ``version``.
    """
    order = store.get_text("field_order")
    if order != ", ".join(fields):
        raise ValueError(f"saved field order '{order}' differs from the requested fields "
                         f"'{', '.join(fields)}'")
    return store.get("dictionary", version), {r["feature"]: r["stddev"] for r in store.get("scaler").collect()}


def encode_scaled(rows: DataFrame, dictionary: DataFrame, std: dict, categorical: Sequence[str] = CATEGORICAL,
                  continuous: Sequence[str] = CONTINUOUS, keep: Sequence[str] = ("split", "label")) -> DataFrame:
    values = {c: encoders.scaled(c, std.get(c)) for c in continuous}
    return encoders.index_value_encode(rows, dictionary, [*categorical, *continuous], values, keep)


def write_index_records(df: DataFrame, path: str, shards: int = DEEPFM_SHARDS) -> None:
    write_tfrecords(df.select("trace_id", "feature_index", "feature_value", "label"), path, files=shards)


def run_deepfm_scaled(spark: SparkSession, rows: DataFrame, out_dir: str, train_run: bool, write: bool = True,
                      categorical: Sequence[str] = CATEGORICAL,
                      continuous: Sequence[str] = CONTINUOUS) -> DataFrame:
    """One run of the scaled index/value job over the rows of one split.

    The training run reads its rows three times, so they are de-duplicated once
    and written to the shared folder first.
    """
    store = StateStore(spark, f"{out_dir}/state")
    if train_run:
        rows = rows.checkpoint()
        fit_scaled_state(spark, rows, store, categorical, continuous)
    dictionary, std = load_index_state(store, [*categorical, *continuous])
    encoded = encode_scaled(rows, dictionary, std, categorical, continuous).checkpoint()
    if write:
        write_index_records(encoded, f"{out_dir}/{'train' if train_run else 'test'}")
    return encoded


def deepfm_samples_scaled(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Field-wise index/value samples with scaled continuous fields, both splits."""
    out = fresh_dir(spark, "deepfm_scaled")
    train = run_deepfm_scaled(spark, _rows(spark, data_dir, TRAIN_DATES), out, True, write)
    test = run_deepfm_scaled(spark, _rows(spark, data_dir, TEST_DATES), out, False, write)
    return train.unionByName(test).select("trace_id", "split", "feature_index", "feature_value", "label")


def _index_value_sql(dictionary_sql: str, slots_sql: str) -> str:
    return f"""
WITH d AS ({dictionary_sql}),
s AS ({SPLIT_SQL}),
slots AS ({slots_sql}),
j AS (
  SELECT slots.trace_id, slots.split, slots.label, slots.field_pos, slots.fv,
         coalesce(k.index, u.index) AS idx
  FROM slots
  LEFT JOIN d k ON k.field = slots.field AND k.value IS NOT DISTINCT FROM slots.value AND NOT k.is_unknown
  LEFT JOIN d u ON u.field = slots.field AND u.is_unknown)
SELECT trace_id, split, list(CAST(idx AS BIGINT) ORDER BY field_pos) AS feature_index,
       list(CAST(fv AS DOUBLE) ORDER BY field_pos) AS feature_value, label
FROM j GROUP BY trace_id, split, label
"""


def _scaled_dictionary_sql() -> str:
    voc = _vocab_sql(TRAIN_SQL)
    cat_rank = " ".join(f"WHEN '{f}' THEN {i}" for i, f in enumerate(CATEGORICAL))
    cont_rows = " UNION ALL ".join(
        f"SELECT '{f}' AS field, {len(CATEGORICAL) + i} AS field_pos" for i, f in enumerate(CONTINUOUS))
    return f"""
WITH voc AS ({voc}),
fields AS (SELECT field, count(*) AS n, CASE field {cat_rank} END AS field_pos FROM voc GROUP BY field),
placed AS (SELECT field, n, field_pos,
  coalesce(sum(n + 1) OVER (ORDER BY field_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM fields),
total AS (SELECT sum(n + 1) AS t FROM fields),
cont AS ({cont_rows})
SELECT v.field, CAST(p.field_pos AS INTEGER) AS field_pos, v.value, false AS is_unknown, CAST(p.off + v.pos AS BIGINT) AS index
FROM voc v JOIN placed p USING (field)
UNION ALL SELECT field, CAST(field_pos AS INTEGER), NULL, true, CAST(off + n AS BIGINT) FROM placed
UNION ALL SELECT c.field, CAST(c.field_pos AS INTEGER), NULL, false, CAST(t.t + c.field_pos - {len(CATEGORICAL)} AS BIGINT) FROM cont c, total t
"""


def _scaled_slots_sql() -> str:
    cat = " UNION ALL ".join(
        f"SELECT trace_id, split, label, {i} AS field_pos, '{f}' AS field, CAST({f} AS VARCHAR) AS value, 1.0 AS fv FROM s"
        for i, f in enumerate(CATEGORICAL))
    cont = " UNION ALL ".join(
        f"SELECT s.trace_id, s.split, s.label, {len(CATEGORICAL) + i} AS field_pos, '{f}' AS field, NULL AS value, "
        f"CASE WHEN sd.{f} IS NULL OR sd.{f} = 0 THEN 0.0 ELSE (CASE WHEN s.{f} = -999 THEN 0.0 ELSE s.{f} END) / sd.{f} END AS fv "
        f"FROM s, ({_STD_SQL}) sd"
        for i, f in enumerate(CONTINUOUS))
    return f"{cat} UNION ALL {cont}"


SCALED_DICTIONARY_SQL = _scaled_dictionary_sql()
DEEPFM_SAMPLES_SCALED_SQL = _index_value_sql(SCALED_DICTIONARY_SQL, _scaled_slots_sql())

SAMPLES_FROM_SAVED_STATE_SQL = (
    f"SELECT trace_id, feature_index, feature_value, label FROM ({DEEPFM_SAMPLES_SCALED_SQL}) "
    "WHERE split = 'test'")


# ------------------------------------------------------------------ bucketed mode

def fit_bucketed_state(spark: SparkSession, train: DataFrame, store: StateStore) -> list[str]:
    """Fit and save edges (table and JSON), vocabularies, dictionary and field order."""
    splits = store.put("splits", stats.equal_width_splits(stats.continuous_stats(train, CONTINUOUS)))
    save_json_lists(splits, "feature", "splits", store.path("splits_json"))
    edges = encoders.splits_map(splits)
    vocab = store.put("vocabulary", stats.vocabulary(train, CATEGORICAL))
    save_json_vocabulary(vocab, store.path("vocabulary_json"))
    bucket_fields = [f"bucket_{c}" for c in CONTINUOUS if c in edges]
    sizes = {f"bucket_{c}": len(edges[c]) - 1 for c in CONTINUOUS if c in edges}
    order = bucket_fields + CATEGORICAL
    store.put("dictionary", encoders.feature_dictionary(spark, vocab, order, sizes))
    store.put_text("field_order", ", ".join(order))
    return order


def load_bucketed_state(store: StateStore) -> tuple[list[str], dict, DataFrame]:
    order = store.get_text("field_order").split(", ")
    edges = encoders.splits_map(store.get("splits"))
    return order, edges, store.get("dictionary")


def encode_bucketed(rows: DataFrame, order: list[str], edges: dict, dictionary: DataFrame) -> DataFrame:
    bucketed = rows.select("trace_id", "split", "label", *CATEGORICAL, *[
        encoders.bucket_of(c, edges[c], SENTINEL).alias(f"bucket_{c}") for c in CONTINUOUS if c in edges])
    return encoders.index_value_encode(bucketed, dictionary, order)


def run_deepfm_bucketed(spark: SparkSession, rows: DataFrame, out_dir: str, train_run: bool,
                        write: bool = True) -> DataFrame:
    store = StateStore(spark, f"{out_dir}/state")
    if train_run:
        rows = rows.checkpoint()
        fit_bucketed_state(spark, rows, store)
    order, edges, dictionary = load_bucketed_state(store)
    encoded = encode_bucketed(rows, order, edges, dictionary).checkpoint()
    if write:
        write_index_records(encoded, f"{out_dir}/{'train' if train_run else 'test'}")
    return encoded


def deepfm_samples_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index/value samples with equal-width bucketed continuous fields, both splits."""
    out = fresh_dir(spark, "deepfm_bucketed")
    train = run_deepfm_bucketed(spark, _rows(spark, data_dir, TRAIN_DATES), out, True)
    test = run_deepfm_bucketed(spark, _rows(spark, data_dir, TEST_DATES), out, False)
    return train.unionByName(test).select("trace_id", "split", "feature_index", "feature_value", "label")


def _bucketed_slots_sql() -> str:
    from clickspark.plans.features import BUCKETIZE_EQUAL_WIDTH_SQL
    order = [f"bucket_{c}" for c in CONTINUOUS] + CATEGORICAL
    parts = []
    for i, f in enumerate(order):
        src = f"b.{f}" if f.startswith("bucket_") else f"s.{f}"
        parts.append(f"SELECT s.trace_id, s.split, s.label, {i} AS field_pos, '{f}' AS field, "
                     f"CAST({src} AS VARCHAR) AS value, 1.0 AS fv FROM s JOIN b USING (trace_id)"
                     + (f" WHERE b.{f} IS NOT NULL" if f.startswith("bucket_") else ""))
    return (f"WITH b AS ({BUCKETIZE_EQUAL_WIDTH_SQL}) " + " UNION ALL ".join(parts))


DEEPFM_SAMPLES_BUCKETED_SQL = _index_value_sql(FEATURE_INDEX_SQL, f"SELECT * FROM ({_bucketed_slots_sql()})")


# ------------------------------------------------------------------ saved state

def samples_from_saved_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows encoded in a fresh session from the state a training run saved."""
    out = fresh_dir(spark, "deepfm_saved_state")
    store = StateStore(spark, f"{out}/state")
    fit_scaled_state(spark, _rows(spark, data_dir, TRAIN_DATES), store)
    spark.catalog.clearCache()
    # The test job shares nothing with the training job but the saved folder.
    encoded = run_deepfm_scaled(spark, _rows(spark, data_dir, TEST_DATES), out, train_run=False)
    return encoded.select("trace_id", "feature_index", "feature_value", "label")


def fitted_state_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bucketed job's dictionary after saving and reloading in a new session."""
    out = fresh_dir(spark, "bucketed_state")
    store = StateStore(spark, f"{out}/state")
    fit_bucketed_state(spark, _rows(spark, data_dir, TRAIN_DATES), store)
    fresh = spark.newSession()
    prepare_session(fresh)
    _, _, dictionary = load_bucketed_state(StateStore(fresh, f"{out}/state"))
    return dictionary


FITTED_STATE_ROUNDTRIP_SQL = FEATURE_INDEX_SQL


# ================================================================== sequence samples

DIN_COLUMNS = ["trace_id", "split", "label", "amount", "coupon_rate", "hash_passenger_id", "age_level",
               "gender", "order_cnt", "item_id", "cate_id", *HISTORIES,
               *[f"{h}_len" for h in HISTORIES]]


def din_transform(rows: DataFrame, edges: dict) -> DataFrame:
    return rows.select(
        "trace_id", "split", "label",
        *[encoders.bucket_of(c, edges[c]).alias(c) for c in QUANTILE_FEATURES],
        hash_into("passenger_id", ID_HASH_BUCKETS, base=1).alias("hash_passenger_id"),
        "age_level", "gender", "order_cnt", "item_id", "cate_id",
        *[history_pad(h).alias(h) for h in HISTORIES],
        *[history_length(h).alias(f"{h}_len") for h in HISTORIES])


def run_din_samples(spark: SparkSession, rows: DataFrame, out_dir: str, train_run: bool,
                    write: bool = True) -> DataFrame:
    """One run of the sequence sample job over the rows of one split."""
    store = StateStore(spark, f"{out_dir}/state")
    if train_run:
        rows = rows.checkpoint()
        splits = store.put("quantile_splits", stats.approx_quantile_splits(rows, QUANTILE_FEATURES))
        save_json_lists(splits, "feature", "splits", store.path("quantile_splits_json"))
    edges = encoders.splits_map(store.get("quantile_splits"))
    samples = din_transform(rows, edges).checkpoint()
    split = "train" if train_run else "test"
    stats.label_counts(samples).write.mode("overwrite").parquet(f"{out_dir}/label_counts/{split}")
    if write:
        write_tfrecords(samples, f"{out_dir}/{split}", max_files=DIN_MAX_SHARDS)
    return samples


def din_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence samples of both splits."""
    out = fresh_dir(spark, "din")
    train = run_din_samples(spark, _rows(spark, data_dir, TRAIN_DATES), out, True)
    test = run_din_samples(spark, _rows(spark, data_dir, TEST_DATES), out, False)
    return train.unionByName(test).select(*DIN_COLUMNS)
