"""Fitted state on shared storage: Parquet tables plus JSON and text interchange.

Test runs reuse what the training run fitted (deviations, bucket edges,
vocabularies, the feature dictionary and the field order).  Tables are the
source of truth and reload bit for bit; the JSON copies are for other tools.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class MissingState(FileNotFoundError):
    """The requested fitted state has not been saved."""


def save_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def load_table(spark: SparkSession, path: str) -> DataFrame:
    try:
        df = spark.read.parquet(path)
        df.schema  # resolve now, so a missing folder fails here
        return df
    except AnalysisException as exc:
        raise MissingState(f"no fitted state at {path}") from exc


def save_text(spark: SparkSession, text: str, path: str) -> None:
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def load_text(spark: SparkSession, path: str) -> str:
    try:
        rows = spark.read.text(path).collect()
    except AnalysisException as exc:
        raise MissingState(f"no fitted state at {path}") from exc
    if len(rows) != 1:
        raise MissingState(f"expected one line at {path}, found {len(rows)}")
    return rows[0]["value"]


def save_json_lists(df: DataFrame, key: str, values: str, path: str) -> None:
    """One JSON object per line, ``{key: [values...]}``, for short lists (edges)."""
    df.select(F.to_json(F.create_map(F.col(key), F.col(values))).alias("value")) \
      .coalesce(1).write.mode("overwrite").text(path)


def save_json_vocabulary(vocabulary: DataFrame, path: str, chunk: int = 10_000) -> None:
    """``field, value, pos`` as JSON lines ``{field: [values...]}``, values in order.

    A field with more than ``chunk`` values takes several lines, one after the
    other, so no task holds a whole vocabulary.
    """
    lines = (vocabulary.groupBy("field", F.floor(F.col("pos") / chunk).alias("part"))
             .agg(F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("entries"))
             .orderBy("field", "part")
             .select(F.to_json(F.create_map("field", F.transform("entries", lambda e: e["value"]))).alias("value")))
    lines.write.mode("overwrite").text(path)


class StateStore:
    """A folder of named state tables and texts.

    A table can grow: :meth:`extend` appends rows as its next version and leaves
    older rows as they are, so whoever still reads an older version is not disturbed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def put(self, name: str, df: DataFrame) -> DataFrame:
        if self.version(name):
            raise FileExistsError(f"{self.path(name)} has been extended; save a new table in another folder")
        save_table(df, self.path(name))
        return self.get(name)

    def _added(self, name: str) -> DataFrame | None:
        try:
            return load_table(self.spark, f"{self.path(name)}_added")
        except MissingState:
            return None

    def version(self, name: str) -> int:
        """How often the table has been extended."""
        added = self._added(name)
        return 0 if added is None else added.agg(F.max("version")).first()[0]

    def extend(self, name: str, rows: DataFrame) -> int:
        """Append ``rows`` as the next version and return its number.

        Without rows the version stays.  Of two writers at the same time one fails.
        """
        version, rows = self.version(name), rows.checkpoint()
        if rows.isEmpty():
            return version
        rows.write.mode("error").parquet(f"{self.path(name)}_added/version={version + 1}")
        return version + 1

    def get(self, name: str, version: int | None = None) -> DataFrame:
        """The table with all extensions, or those up to ``version`` (0: none)."""
        table, added = load_table(self.spark, self.path(name)), self._added(name)
        if added is None:
            return table
        if version is not None:
            added = added.where(F.col("version") <= version)
        return table.unionByName(added.drop("version"), allowMissingColumns=True)

    def put_text(self, name: str, text: str) -> None:
        save_text(self.spark, text, self.path(name))

    def get_text(self, name: str) -> str:
        return load_text(self.spark, self.path(name))

    def put_all(self, tables: Mapping[str, DataFrame]) -> None:
        for name, df in tables.items():
            self.put(name, df)
