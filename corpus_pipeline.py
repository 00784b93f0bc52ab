"""Training corpus from raw documents: filter, de-duplicate, mix and pack.

Each stage gets the documents that the one before it kept and returns a
DataFrame; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from clickspark.llm import digest_index, length_buckets, mixing, ngram_join, quality_cascade
from clickspark.llm.tables import materialize
from clickspark.session import prepare_session, run_dir


def _numbered(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` under names that no operator adds, and the new name of each column."""
    names = {c: f"column_{k}" for k, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    prepare_session(spark)
    rows, names = _numbered(docs)
    kept = quality_cascade.apply_rules(rows, text_col=names["text"]).where("kept")
    return kept.select(*names.values()).toDF(*docs.columns)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    prepare_session(spark)
    index = digest_index.open_index(spark, f"digests_{uuid.uuid4().hex}", run_dir(spark, "digest-index"))
    return digest_index.keep_new(docs, index)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    prepare_session(spark)
    return ngram_join.keep_one_of_each(docs).select(*docs.columns)


#: How often a document of a small source is used at most, for one use of the largest source.
MOST_USES = 1.5


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A flatter mixture: every document at least once, those of small sources up to ``MOST_USES`` times on average."""
    prepare_session(spark)
    rows, names = _numbered(docs)
    mixed = mixing.mix_sources(rows, budget_share=None, max_repetition=MOST_USES, id_col=names["doc_id"],
                               text_col=names["text"], source_col=names["source"])
    return mixed.select(*names.values()).toDF(*docs.columns)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their batch and place in it."""
    prepare_session(spark)
    return length_buckets.pack(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near duplicates", near_dedup),
    ("source mixture", mix_sources),
    ("length batches", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared folder and read again."""
    prepare_session(spark)
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
