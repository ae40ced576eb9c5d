"""Streams in several micro-batches, with a restart, equal one batch run."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from geoledger.operators.access import access_state
from geoledger.plans.sync import sync_points_job, sync_records_job
from geoledger.sources.tables import read_table
from geoledger.streaming.access_stream import streaming_access_state
from geoledger.streaming.sync_stream import streaming_sync


def rows(df, cols):
    return sorted(tuple("" if v is None else v for v in r) for r in df.select(*cols).collect())


def test_streaming_sync_equals_batch_across_late_batches_and_restart(spark, sf0001, scratch):
    bodies = read_table(spark, sf0001, "sync_bodies")
    src = f"{scratch}/bodies"
    # Points first; then record bodies in three files, the newest ids arriving first.
    bodies.where(F.col("endpoint") != "records").write.parquet(f"{src}/part=0")
    recs = bodies.where(F.col("endpoint") == "records")
    cuts = recs.approxQuantile("body_id", [0.33, 0.66], 0.0)
    recs.where(F.col("body_id") > cuts[1]).write.parquet(f"{src}/part=1")
    recs.where((F.col("body_id") > cuts[0]) & (F.col("body_id") <= cuts[1])).write.parquet(f"{src}/part=2")
    work = f"{scratch}/stream"
    streaming_sync(spark, sf0001, work, source=f"{src}/part=*", max_files_per_trigger=1)
    recs.where(F.col("body_id") <= cuts[0]).write.parquet(f"{src}/part=3")
    got = streaming_sync(spark, sf0001, work, source=f"{src}/part=*", max_files_per_trigger=1)
    points = sync_points_job(spark, sf0001, out_dir=f"{scratch}/batch_points").select(
        F.lit("point").alias("kind"), F.col("proj_id").alias("key_a"), F.col("point_id").alias("key_b"), "outcome")
    records = sync_records_job(spark, sf0001, out_dir=f"{scratch}/batch_records").select(
        F.lit("record").alias("kind"), F.col("record_type").alias("key_a"), F.col("record_id").alias("key_b"), "outcome")
    cols = ["kind", "key_a", "key_b", "outcome"]
    assert rows(got, cols) == rows(points.unionByName(records), cols)


def test_a_single_batch_writes_each_table_once(spark, sf0001, scratch):
    streaming_sync(spark, sf0001, scratch)
    written = [path.name.rsplit("-", 1)[0] for path in Path(f"{scratch}/state/changes").glob("*/job_records-*")]
    assert written == ["job_records"]


def test_streaming_access_state_equals_batch(spark, sf001, scratch):
    events = read_table(spark, sf001, "auth_events")
    src = f"{scratch}/events"
    bucket = F.pmod(F.xxhash64("id"), F.lit(3))
    for b in range(3):
        events.where(bucket == b).write.parquet(f"{src}/part={b}")
    got = streaming_access_state(spark, sf001, f"{scratch}/work", source=f"{src}/part=*", max_files_per_trigger=1)
    want = access_state(events)
    assert rows(got, want.columns) == rows(want, want.columns)
