"""Encode impressions as they arrive, with frozen fitted state.

The impression table is read as a file stream.  Each micro-batch keeps the
rows of the configured date range, collapses copies inside the batch, drops
trace ids the sink already holds, encodes with the saved dictionary and scaler,
and appends to the sample folder.  Progress is checkpointed; because the append
is idempotent per trace id, a batch replayed after a failure adds nothing twice.

The sample folder is its own index of the ids seen so far: it is partitioned by
``dt`` and by a hash bucket of the trace id, and a batch reads the ids of only
those buckets that its rows fall into.  So a few late rows cost little however
many impressions their day has, and rows and ids are always written together.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickspark.functions.missing import fill_missing
from clickspark.plans.common import fresh_dir, table_path
from clickspark.plans.samples import (SCALED_FIELDS, _rows, encode_scaled, fit_scaled_state,
                                      load_index_state)
from clickspark.session import prepare_session
from clickspark.sources.impressions import check_columns
from clickspark.sources.state import StateStore
from clickspark.spec import NUMERIC_COLUMNS, SAMPLE_COLUMNS, TEST_DATES, TRAIN_DATES


#: Buckets of trace ids a day.  A sample folder must be continued with the number it was started with.
ID_BUCKETS = 256


def id_bucket(trace_id: str = "trace_id") -> Column:
    return F.pmod(F.xxhash64(trace_id), F.lit(ID_BUCKETS)).cast("int")


def existing_ids(rows: DataFrame, sink: str) -> DataFrame | None:
    """Ids that the sink holds in the buckets of ``rows`` (``dt`` and ``bucket``), or None before the first write."""
    try:
        done = rows.sparkSession.read.parquet(sink)
    except AnalysisException:
        return None
    # At most one row per day and bucket.
    touched = rows.groupBy("dt").agg(F.collect_set("bucket").alias("buckets")).collect()
    wanted = reduce(or_, [(F.col("dt") == r["dt"]) & F.col("bucket").isin(r["buckets"]) for r in touched], F.lit(False))
    return done.where(wanted).select("trace_id")


def _stream_location(source: str) -> tuple[str, str | None]:
    """A file stream reads folders: a single table file streams its folder, filtered by name."""
    import pyarrow.fs as pafs

    from clickspark.sources.fs import filesystem_and_path

    fs, inner = filesystem_and_path(source)
    if fs.get_file_info(inner).type == pafs.FileType.File:
        folder, _, name = source.rstrip("/").rpartition("/")
        return folder, name
    return source, None


def encode_stream(spark: SparkSession, source: str, state_dir: str, sink: str, checkpoint: str,
                  dates: tuple[str, str], max_files_per_trigger: int = 1000):
    """Start the streaming encoder; returns the running query (``availableNow`` trigger).

    The sink gets the columns ``trace_id, feature_index, feature_value, label, dt, bucket``.
    """
    store = StateStore(spark, state_dir)
    dictionary, std = load_index_state(store, SCALED_FIELDS)
    dictionary = dictionary.cache()
    schema = spark.read.parquet(source).schema
    check_columns(spark.read.parquet(source), SAMPLE_COLUMNS)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    folder, name = _stream_location(source)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    stream = (reader.parquet(folder)
              .where(F.col("dt").between(F.lit(dates[0]), F.lit(dates[1])))
              .select(*SAMPLE_COLUMNS))

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["trace_id"]).withColumn("bucket", id_bucket())
        existing = existing_ids(rows, sink)
        if existing is not None:
            rows = rows.join(existing, "trace_id", "left_anti")
        rows = fill_missing(rows, [c for c in SAMPLE_COLUMNS if c in NUMERIC_COLUMNS])
        encoded = encode_scaled(rows, dictionary, std, keep=("label", "dt", "bucket"))
        (encoded.select("trace_id", "feature_index", "feature_value", "label", "dt", "bucket")
         .repartition("dt", "bucket").write.mode("append").partitionBy("dt", "bucket").parquet(sink))

    return (stream.writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def streaming_index_value_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-range impressions encoded by the streaming job with the training run's state."""
    prepare_session(spark)
    out = fresh_dir(spark, "stream_encode")
    state = f"{out}/state"
    fit_scaled_state(spark, _rows(spark, data_dir, TRAIN_DATES), StateStore(spark, state))
    query = encode_stream(spark, table_path(data_dir, "impression_log"), state, f"{out}/samples",
                          f"{out}/_progress", TEST_DATES)
    query.awaitTermination()
    return spark.read.parquet(f"{out}/samples").select("trace_id", "feature_index", "feature_value", "label")
