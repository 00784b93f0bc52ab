"""The streaming encoder over several input files: restart, replay and copies that arrive later."""

import re

import pytest
from pyspark.sql import functions as F

from clickspark.plans import samples
from clickspark.plans.common import all_rows, table
from clickspark.session import run_dir
from clickspark.sources.state import StateStore
from clickspark.spec import TEST_DATES
from clickspark.streaming.encode import encode_stream, existing_ids, id_bucket

from .conftest import rows_of


@pytest.fixture(scope="module")
def arrived(spark, sf_dir):
    """Impressions of the test dates in three deliveries; the last one repeats rows of the first."""
    log = table(spark, sf_dir, "impression_log").where(F.col("dt").between(*TEST_DATES)).where("trace_id < '4'")
    part = F.pmod(F.xxhash64("trace_id"), F.lit(3))
    return [log.where(part == 0), log.where(part == 1), log.where((part == 2) | (part == 0) & (F.col("trace_id") < "2"))]


def test_restart_replay_and_late_copies(spark, sf_dir, arrived):
    out = run_dir(spark, "stream-test")
    store = StateStore(spark, f"{out}/state")
    rows = all_rows(spark, sf_dir, fill=True)
    samples.fit_scaled_state(spark, rows, store)
    dictionary, std = samples.load_index_state(store, samples.SCALED_FIELDS)
    wanted = samples.encode_scaled(rows.where(F.col("dt").between(*TEST_DATES)).where("trace_id < '4'"), dictionary, std)
    names = ["trace_id", "feature_index", "feature_value", "label"]

    def run(progress: str) -> list:
        encode_stream(spark, f"{out}/arrived", f"{out}/state", f"{out}/samples", f"{out}/{progress}", TEST_DATES,
                      max_files_per_trigger=1).awaitTermination()
        return rows_of(spark.read.parquet(f"{out}/samples").select(*names))

    for delivery in arrived[:2]:
        delivery.coalesce(2).write.mode("append").parquet(f"{out}/arrived")
    first = run("progress")
    arrived[2].coalesce(2).write.mode("append").parquet(f"{out}/arrived")
    everything = run("progress")
    assert 0 < len(first) < len(everything)
    assert everything == rows_of(wanted.select(*names))
    # Progress that was lost makes the stream read all files again.
    assert run("lost-progress") == everything


def test_a_small_delivery_reads_few_ids(spark):
    """Two late rows of a day with 5,000 impressions."""
    sink = f"{run_dir(spark, 'stream-ids')}/samples"
    rows = spark.range(5000).select(F.concat(F.lit("t"), "id").alias("trace_id"), F.lit("20191015").alias("dt"))
    late = rows.where("trace_id in ('t7', 't4000')").withColumn("bucket", id_bucket())
    assert existing_ids(late, sink) is None
    rows.withColumn("bucket", id_bucket()).repartition("dt", "bucket").write.partitionBy("dt", "bucket").parquet(sink)
    read = existing_ids(late, sink)
    found = {r["trace_id"] for r in read.collect()}
    assert {"t7", "t4000"} <= found and len(found) < 100
    assert re.search(r"PartitionFilters: \[[^\]]*bucket", read._jdf.queryExecution().executedPlan().toString())
