"""Corpus jobs over a folder of tables, each a thin use of one operator."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickspark.llm import (digest_index, language_id, length_buckets, lexical_search, mixing, ngram_join,
                            quality_cascade, site_style_tree, substring_dedup, toxicity, vector_groups, warc)
from clickspark.session import prepare_session, run_dir

#: Categories of the labelled documents, in the order in which the chain predicts them.
TOXICITY_CATEGORIES = {"low_quality": "quality = 0", "toxic": "toxic = 1"}
CAPTURE_DATE = "2024-01-01T00:00:00Z"


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    prepare_session(spark)
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity probabilities of every document, and whether it counts as toxic."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    chain = toxicity.fit_chain(docs, labels, TOXICITY_CATEGORIES)
    return (toxicity.score_toxicity(docs.select("doc_id", "text"), chain)
            .select("doc_id", "p_low_quality", "p_toxic", (F.col("p_toxic") >= 0.5).alias("toxic")))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; a third of the documents takes no part in training."""
    docs = _table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language_id.fit(docs.where(~held_out))
    return (language_id.identify(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents of a mixture as large as the corpus in which no source gets more than 1.25 times its tokens."""
    docs = _table(spark, sf_dir, "documents")
    return (mixing.mix_sources(docs.select("doc_id", "text", "source"), max_repetition=1.25)
            .select("doc_id", F.col("mix_source").alias("source"), F.col("mix_tokens").alias("n_tokens"), "mix_weight",
                    "mix_repetition", "mix_position"))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which row of every group of equal texts stays, decided against a fresh digest index."""
    docs = _table(spark, sf_dir, "documents")
    index = digest_index.open_index(spark, f"digests_{uuid.uuid4().hex}", run_dir(spark, "digest-index"))
    return digest_index.copy_report(docs, index)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    return site_style_tree.extract_text(_table(spark, sf_dir, "pages"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text measures of every document and the verdict of the quality rules."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    judged = quality_cascade.apply_rules(docs, metrics=quality_cascade.METRICS)
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", *quality_cascade.METRICS, base_failed.alias("base_failed"), "kept")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word sequences."""
    return ngram_join.near_duplicate_groups(_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document earlier documents already have, and a digest of the rest."""
    return (substring_dedup.remove_repeated_passages(_table(spark, sf_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))


def length_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training batches of documents of similar length."""
    docs = _table(spark, sf_dir, "documents")
    return (length_buckets.pack(docs.select("doc_id", "text"))
            .select("doc_id", "n_tokens", "padded_length", "batch_id", "batch_slot"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to web archives without repeated payloads and read them back."""
    folder = f"{run_dir(spark, 'archives')}/warc"
    warc.write_archives(warc.resolve_revisits(_table(spark, sf_dir, "pages")), folder, CAPTURE_DATE)
    return (warc.resolve_reading(warc.read_archives(spark, folder))
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best: where its text may have leaked into the corpus."""
    return lexical_search.search(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"), k=20)


def vector_groups_by_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings of one label that are nearly the same."""
    return vector_groups.near_duplicate_vectors(_table(spark, sf_dir, "embeddings"), threshold=0.98)
