"""Tab-separated sample files, and parsing of exported TSV lines.

Writing: one header line per file; a field with a tab, quote, carriage return
or newline is quoted with '"' and inner quotes doubled; spaces are kept; NULL
is an empty field and the empty string is written as ``""``.  Reading with
:func:`read_tsv` applies the same options, so written rows read back equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickspark.functions.text import decimal_number

_COMMON = dict(sep="\t", header=True, quote='"', escape='"',
               ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, nullValue="")
_WRITE = dict(_COMMON, emptyValue='""', lineSep="\n")
# A quoted empty field reads as this marker, then becomes ''; unquoted empty is NULL.
_EMPTY_MARK = "\u0000"
_READ = dict(_COMMON, emptyValue=_EMPTY_MARK, multiLine=True)


def write_tsv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write headed TSV files; ``mode`` is Spark's save mode (the jobs replace a split folder)."""
    df.write.mode(mode).options(**_WRITE).csv(path)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    df = spark.read.schema(schema).options(**_READ).csv(path)
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == F.lit(_EMPTY_MARK), F.lit("")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def parse_tsv_lines(lines: DataFrame, columns: Sequence[str], numeric: Sequence[str],
                    header_line: int = 1) -> tuple[DataFrame, DataFrame]:
    """Parse ``path, line_no, line`` rows of exported TSV files.

    Lines split on every tab (quotes have no meaning); one trailing carriage
    return is dropped; empty lines and the header line are skipped.  An empty
    numeric field becomes 0.0 and an empty text field '0'.  Returns
    ``(rows, quarantine)``: lines with the wrong field count or an unparsable
    number go to the quarantine with their path, line number and text.
    """
    text = F.regexp_replace(F.col("line"), "\r$", "")
    body = lines.where(F.col("line_no") != header_line).select("path", "line_no", text.alias("text"))
    body = body.where(F.col("text") != "")
    fields = F.split(F.col("text"), "\t", -1)
    parsed = body.select("path", "line_no", "text", fields.alias("f"))
    n = len(columns)
    exprs, bad_number = [], F.lit(False)
    for i, name in enumerate(columns):
        raw = F.get(F.col("f"), i)
        if name in numeric:
            value = F.when(raw == "", F.lit(0.0)).otherwise(decimal_number(raw))
            bad_number = bad_number | ((raw != "") & decimal_number(raw).isNull())
            exprs.append(value.alias(name))
        else:
            exprs.append(F.when(raw == "", F.lit("0")).otherwise(raw).alias(name))
    bad = (F.size("f") != n) | bad_number
    checked = parsed.select("path", "line_no", "text", bad.alias("_bad"), *exprs)
    good = checked.where(~F.col("_bad")).select("path", "line_no", *columns)
    quarantine = checked.where(F.col("_bad")).select("path", "line_no", F.col("text").alias("line"))
    return good, quarantine
