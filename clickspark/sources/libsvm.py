"""LIBSVM text: ``label index:value ...`` with 1-based ascending indices.

``parse_libsvm_lines`` works on ``path, line_no, line`` rows and reports the
exact line of any malformed record; ``read_libsvm`` is Spark's own reader for
whole files, which yields 0-based sparse vectors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickspark.functions.text import decimal_number

_WS_TRIM = r"^\s+|\s+$"


def is_record_line(line: Column) -> Column:
    """Not empty or white space only, and not a '#' comment."""
    text = F.regexp_replace(line, _WS_TRIM, "")
    return (text != "") & ~text.startswith("#")


def count_records(lines: DataFrame) -> DataFrame:
    """``path, n_records`` for every path, 0 for files without records."""
    return lines.groupBy("path").agg(F.count_if(is_record_line(F.col("line"))).alias("n_records"))


def parse_libsvm_lines(lines: DataFrame) -> DataFrame:
    """``path, line_no, label, indices, values``; indices are 0-based.

    A token without ':', an index below 1 or not strictly ascending, or an
    unparsable number fails the job with the path and line number.
    """
    records = lines.where(is_record_line(F.col("line")))
    tokens = F.split(F.regexp_replace(F.col("line"), _WS_TRIM, ""), r"\s+")
    t = records.select("path", "line_no", tokens.alias("tok"))
    pairs = F.transform(F.slice("tok", 2, 1 << 30), lambda x: F.split(x, ":", 2))
    t = t.select("path", "line_no", F.col("tok")[0].alias("label_text"), pairs.alias("pairs"))
    idx = F.transform("pairs", lambda p: F.get(p, 0).try_cast("bigint"))
    val = F.transform("pairs", lambda p: decimal_number(F.get(p, 1)))
    parsed = t.select("path", "line_no", decimal_number(F.col("label_text")).alias("label"),
                      "pairs", idx.alias("idx"), val.alias("val"))
    where = F.concat(F.col("path"), F.lit(":"), F.col("line_no").cast("string"), F.lit(": "))
    no_colon = F.exists("pairs", lambda p: F.size(p) < 2)
    bad_number = (F.col("label").isNull() | F.exists("idx", lambda x: x.isNull())
                  | F.exists("val", lambda x: x.isNull()))
    n = F.size("idx")
    not_ascending = F.exists(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
                             lambda i: (i < n) & (F.get(F.col("idx"), i) <= F.get(F.col("idx"), i - 1)))
    below_one = F.exists("idx", lambda x: x < 1)
    check = (F.when(no_colon, F.raise_error(F.concat(where, F.lit("token without ':'"))))
             .when(bad_number, F.raise_error(F.concat(where, F.lit("number does not parse"))))
             .when(below_one, F.raise_error(F.concat(where, F.lit("index below 1"))))
             .when(not_ascending, F.raise_error(F.concat(where, F.lit("indices not ascending"))))
             .otherwise(F.lit(True)))
    checked = parsed.where(check)
    return checked.select("path", "line_no", "label",
                          F.transform("idx", lambda x: x - 1).alias("indices"),
                          F.col("val").alias("values"))


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    return spark.read.format("libsvm").option("numFeatures", num_features).load(path)
