"""Check stored sequence samples against the input schema of the attention model before scoring."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickspark.operators.joins import broadcast_if_small
from clickspark.plans.io import read_sequence_records, write_sequence_records
from clickspark.plans.samples import DIN_COLUMNS
from clickspark.sources.state import load_text, save_text
from clickspark.spec import HISTORIES

HISTORY_LENGTH = 20
SCHEMA_FILE = "input_schema"
#: Name, type and number of values of each model input.
INPUT_SCHEMA = [(c, "string" if c == "age_level" else "int64", HISTORY_LENGTH if c in HISTORIES else 1)
                for c in DIN_COLUMNS if c not in ("trace_id", "split")]
#: Inputs whose values are ids with trained parameters.
ID_INPUTS = ["hash_passenger_id", "age_level", "gender", "order_cnt", "item_id", "cate_id", *HISTORIES]
_TYPES = {"string": {"string"}, "int64": {"bigint", "int"}}


def _values(df: DataFrame, ids: Sequence[tuple[str, int]]) -> DataFrame:
    """``trace_id, feature, value`` for every value that is neither NULL nor history padding."""
    def texts(name: str, length: int) -> Column:
        if length == 1:
            return F.array(F.col(name).cast("string"))
        return F.transform(F.filter(name, lambda x: x != 0), lambda x: x.cast("string"))

    fields = F.array(*[F.struct(F.lit(f).alias("feature"), texts(f, n).alias("texts")) for f, n in ids])
    return (df.select("trace_id", F.inline(fields)).select("trace_id", "feature", F.explode("texts").alias("value"))
            .where(F.col("value").isNotNull()))


def check_samples(train: DataFrame, test: DataFrame, schema: Sequence[tuple[str, str, int]] = INPUT_SCHEMA,
                  ids: Sequence[str] = ID_INPUTS) -> DataFrame:
    """Per model input: test samples, those that break the schema, and those with an id training never saw.

    A sample breaks the schema where the input is NULL or absent or has another type or
    length.  ``unseen_rows`` is NULL for inputs that are not ids, and counts only inputs
    of the right type.  ``test`` is read several times.
    """
    types = dict(test.dtypes)

    def right_type(name: str, kind: str, length: int) -> bool:
        wanted = _TYPES[kind] if length == 1 else {f"array<{t}>" for t in _TYPES[kind]}
        return types.get(name) in wanted

    def bad(name: str, kind: str, length: int) -> Column:
        if not right_type(name, kind, length):
            return F.lit(True)
        broken = F.col(name).isNull()
        return broken if length == 1 else broken | (F.size(name) != length) | F.exists(name, lambda x: x.isNull())

    counts = test.agg(F.count(F.lit(1)).alias("n"), *[F.count_if(bad(*entry)).alias(f"bad_{entry[0]}") for entry in schema])
    report = counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("feature"), F.lit(kind).alias("type"), F.lit(length).alias("length"), F.col("n"),
                 F.col(f"bad_{name}").alias("bad_rows")) for name, kind, length in schema])))

    known = [(name, length) for name, kind, length in schema if name in ids and right_type(name, kind, length)]
    values = _values(test, known)
    key = ["feature", "value"]
    unseen = values.select(*key).distinct().join(_values(train, known).select(*key).distinct(), key, "left_anti").checkpoint()
    found = (values.join(broadcast_if_small(unseen), key).select("feature", "trace_id").distinct()
             .groupBy("feature").agg(F.count(F.lit(1)).alias("found")))
    return report.join(found, "feature", "left").select(
        "feature", "type", "length", "n", "bad_rows",
        F.when(F.col("feature").isin([name for name, _ in known]), F.coalesce("found", F.lit(0))).alias("unseen_rows"))


def save_input_schema(spark: SparkSession, folder: str, schema: Sequence[tuple[str, str, int]] = INPUT_SCHEMA) -> None:
    """Save the model's input schema as JSON beside what is stored in ``folder``."""
    save_text(spark, json.dumps([{"feature": f, "type": t, "length": n} for f, t, n in schema]), f"{folder}/{SCHEMA_FILE}")


def load_input_schema(spark: SparkSession, folder: str) -> list[tuple[str, str, int]]:
    return [(e["feature"], e["type"], e["length"]) for e in json.loads(load_text(spark, f"{folder}/{SCHEMA_FILE}"))]


def check_samples_for_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the attention model's input schema beside its stored samples and check the test samples against it."""
    folder = write_sequence_records(spark, data_dir)
    save_input_schema(spark, folder)
    stored = read_sequence_records(spark, folder).checkpoint()
    return check_samples(stored.where(F.col("split") == "train"), stored.where(F.col("split") == "test"),
                         load_input_schema(spark, folder))
