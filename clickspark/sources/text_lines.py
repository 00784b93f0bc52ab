"""Text files as ``path, line_no, line`` rows, numbered in file order.

Spark's text reader has no line numbers.  Lines are ordered by the byte offset
of the split they were read from and by their read order inside it, then
numbered per file with distributed running totals, so files of any size work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickspark.operators.ranking import dense_positions


def read_text_lines(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    raw = (spark.read.option("recursiveFileLookup", str(recursive).lower()).text(path)
           .select(F.col("_metadata.file_path").alias("path"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_seq"),
                   F.col("value").alias("line")))
    numbered = dense_positions(raw, ["path"], ["_block", "_seq"], name="_pos")
    return numbered.select("path", (F.col("_pos") + 1).alias("line_no"), "line")


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one column as a single text file, one value per line, in row order."""
    df.select(F.col(column).cast("string").alias("value")).coalesce(1).write.mode("overwrite").text(path)
