"""Selecting sample data files under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class NoFiles(FileNotFoundError):
    """The root folder holds no files."""


def select_files(listing: DataFrame, root: str, pattern: str, path: str = "path") -> DataFrame:
    """Files under ``root`` whose whole path matches ``pattern``.

    Marker and hidden files (``_SUCCESS``, names starting with '_' or '.') are
    left out.  A root without any file is an error rather than an empty result.
    """
    under = listing.where(F.col(path).startswith(root))
    if under.limit(1).count() == 0:
        raise NoFiles(f"no files under {root}")
    name = F.regexp_extract(F.col(path), r"([^/]*)$", 1)
    keep = (F.col(path).rlike(f"^(?:{pattern})$") & (name != "_SUCCESS")
            & ~name.startswith("_") & ~name.startswith("."))
    return under.where(keep)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """``path, length`` of every file under ``root``, recursively, without reading contents."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
            .select("path", "length"))
