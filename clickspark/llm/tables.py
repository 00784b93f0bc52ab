"""Intermediate tables in the shared job folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickspark.session import run_dir


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage: a later stage that loses an executor rereads the files
    and does not repeat the work behind them.
    """
    path = f"{run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def other_columns(df: DataFrame, replaced: Sequence[str]) -> list[Column]:
    """The columns of ``df`` but those named like one of ``replaced``, in any case."""
    names = {c.lower() for c in replaced}
    return [F.col(f"`{c}`") for c in df.columns if c.lower() not in names]


def as_row(df: DataFrame, replaced: Sequence[str]) -> Column:
    """Those columns as one struct, so that they cannot clash with working columns."""
    return F.struct(*other_columns(df, replaced)).alias("row")
