"""Exact de-duplication against a persistent index of text digests.

The index is a Parquet table with one row per text ever kept, bucketed and
sorted by the digest.  A new batch is grouped by digest, compared with the index
by a sort-merge anti-join that reads the index in place, and what is new is
appended.  The table can be opened again in a later session from its folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickspark.llm.tables import materialize

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text after lower-casing A-Z; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), 256)


def open_index(spark: SparkSession, name: str, folder: str, buckets: int = 64) -> str:
    """Register the index in ``folder`` as table ``name``, new or from an earlier session.

    ``buckets`` is fixed for the life of an index.
    """
    spark.sql(f"""CREATE TABLE IF NOT EXISTS `{name}` (digest STRING, keep_id BIGINT) USING parquet
                  CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{folder}'""")
    return name


def _append(index: str, new: DataFrame) -> None:
    buckets = new.sparkSession.sql(f"DESCRIBE EXTENDED `{index}`").where("col_name = 'Num Buckets'").first()[1]
    # One file per bucket: the rows are dealt out as the table is bucketed.
    new.select("digest", "keep_id").repartition(int(buckets), "digest").write.insertInto(index)


def keep_new(docs: DataFrame, index: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows whose text is neither in the index nor repeated in ``docs``; they join the index.

    Of equal texts the row with the largest id stays, one row even where the id
    repeats; rows without an id rank last.  All columns are returned unchanged.
    """
    ranked = docs.select(text_digest(F.col(text_col)).alias("digest"), F.col(id_col).alias("keep_id"),
                         F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    best = ranked.groupBy("digest").agg(F.max("keep_id").alias("keep_id"),
                                        F.max_by("row", F.struct("keep_id")).alias("row"))
    known = docs.sparkSession.table(index).select("digest")
    kept = materialize(best.join(known.hint("merge"), "digest", "left_anti"), "new-documents")
    _append(index, kept)
    return kept.select("row.*")


def copy_report(docs: DataFrame, index: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``docs`` to the index and say for every row whether it stays.

    Returns one row per row of ``docs``: the id, ``keep_id`` (id of the row that
    holds this text, from the index if it was there before), ``group_size`` (rows
    of this batch with the text), ``kept`` and ``text_sha256``.  Among equal texts
    of a batch the largest id stays; if that id repeats, one of its rows.
    """
    rows = materialize(docs.select(F.col(id_col).cast("long").alias("id"), text_digest(F.col(text_col)).alias("digest"))
                       .groupBy("digest", "id").agg(F.count("*").alias("rows")), "digests")
    groups = rows.groupBy("digest").agg(F.max("id").alias("keep_id"), F.sum("rows").alias("group_size"))
    known = docs.sparkSession.table(index).withColumnRenamed("keep_id", "known_id").withColumn("known", F.lit(True))
    new = materialize(groups.join(known.select("digest").hint("merge"), "digest", "left_anti"), "new-digests")
    old = groups.drop("keep_id").join(known.hint("merge"), "digest").select(
        "digest", F.col("known_id").alias("keep_id"), "group_size", F.lit(False).alias("is_new"))
    old = materialize(old, "known-digests")
    _append(index, new)
    decided = new.select("digest", "keep_id", "group_size", F.lit(True).alias("is_new")).union(old)
    return (rows.join(decided, "digest")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    (F.col("is_new") & F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
                    F.col("digest").alias("text_sha256")))
