"""The impression scan: the first step of every sample job.

Reads the impression table for a date range and a column list, checks the
requested columns' types, collapses re-sent copies and fills missing numbers.
The date filter and the column list reach the Parquet scan (pushed filter and
pruned read schema); the one shuffle is the de-duplication on ``trace_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickspark.functions.missing import fill_missing
from clickspark.spec import IMPRESSION_TYPES, NUMERIC_COLUMNS, SAMPLE_COLUMNS


class SchemaMismatch(ValueError):
    """A requested column is missing or has another type."""


def check_columns(df: DataFrame, columns: Sequence[str],
                  types: dict[str, str] = IMPRESSION_TYPES) -> None:
    """Fail before any output when a requested column is missing or mistyped."""
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    problems = []
    for name in columns:
        if name not in actual:
            problems.append(f"{name}: missing")
            continue
        want = types.get(name)
        have = actual[name]
        if want is not None and have != want and not (want == "timestamp" and have == "timestamp_ntz"):
            problems.append(f"{name}: expected {want}, found {have}")
    if problems:
        raise SchemaMismatch("impression table does not match the requested columns: "
                             + "; ".join(problems))


def read_impressions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def distinct_impressions(df: DataFrame, columns: Sequence[str] | None = None,
                         dates: tuple[str, str] | None = None, fill: bool = False,
                         check: bool = True) -> DataFrame:
    """One row per ``trace_id``, optionally restricted to a ``dt`` range and filled.

    ``dates`` is an inclusive ``(first, last)`` pair of ``yyyyMMdd`` strings,
    compared with the arrival partition ``dt`` (late rows count where they
    arrived).  Re-sent copies are equal in every column, so any one is kept.
    """
    cols = list(columns) if columns is not None else list(df.columns)
    if "trace_id" not in cols:
        cols = ["trace_id", *cols]
    if check:
        check_columns(df, cols)
    scan = df
    if dates is not None:
        scan = scan.where(F.col("dt").between(F.lit(dates[0]), F.lit(dates[1])))
    out = scan.select(*cols).dropDuplicates(["trace_id"])
    if fill:
        out = fill_missing(out, [c for c in cols if c in NUMERIC_COLUMNS])
    return out


def impression_scan(spark: SparkSession, path: str, first: str, last: str,
                    columns: Sequence[str] = SAMPLE_COLUMNS) -> DataFrame:
    """Distinct, filled impressions with ``dt`` in ``[first, last]``."""
    return distinct_impressions(read_impressions(spark, path), columns, (first, last), fill=True)


def with_split(df: DataFrame, train_dates: tuple[str, str], test_dates: tuple[str, str]) -> DataFrame:
    """Add ``split``: 'train' or 'test' by ``dt``; rows in neither range are dropped."""
    dt = F.col("dt")
    split = (F.when(dt.between(F.lit(train_dates[0]), F.lit(train_dates[1])), F.lit("train"))
             .when(dt.between(F.lit(test_dates[0]), F.lit(test_dates[1])), F.lit("test")))
    return df.withColumn("split", split).where(F.col("split").isNotNull())


def split_samples(spark: SparkSession, path: str, train_dates: tuple[str, str],
                  test_dates: tuple[str, str], columns: Sequence[str] = SAMPLE_COLUMNS,
                  fill: bool = True) -> DataFrame:
    """Distinct (filled) impressions of both ranges with a ``split`` column.

    Both ranges are read in one scan; the filter on ``dt`` is pushed to Parquet.
    """
    first = min(train_dates[0], test_dates[0])
    last = max(train_dates[1], test_dates[1])
    cols = list(columns)
    if "dt" not in cols:
        cols.append("dt")
    rows = distinct_impressions(read_impressions(spark, path), cols, (first, last), fill=fill)
    return with_split(rows, train_dates, test_dates)
