"""Apply record and point bodies continuously as they arrive.

The body log is read as a file stream. Each micro-batch applies the bodies not seen
before, points first, and publishes the changed buckets of all tables under its batch
id, so a replayed batch changes nothing. Conflicts between items are settled by body id
and array position (kept on every written row), never by arrival, so a late body
cannot overwrite a newer item.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from geoledger.operators.readback import DEFAULT_TENANT
from geoledger.plans.sync import OUTCOME_KEY, apply_bodies, synced_tables
from geoledger.session import new_run_dir
from geoledger.sources.tables import Tables, table_path


def stream_source(data_dir: str, name: str) -> str:
    """A file-stream path that picks up the table's Parquet file or folder."""
    return table_path(data_dir, name).replace(".parquet", "*.parquet")


def streaming_sync(spark: SparkSession, data_dir: str, work_dir: str, tenant: str = DEFAULT_TENANT,
                   source: str | None = None, max_files_per_trigger: int | None = None,
                   now: dt.datetime | None = None) -> DataFrame:
    """Run the body stream to the end of its current input and return the outcomes.

    ``work_dir`` holds the stream checkpoint and the synced tables; running
    again with the same folder resumes where the last run stopped.
    """
    t = Tables(spark, data_dir)
    tables = synced_tables(spark, data_dir, f"{work_dir}/state")
    reader = spark.readStream.schema(t.sync_bodies.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source or stream_source(data_dir, "sync_bodies"))

    def each(batch: DataFrame, batch_id: int) -> None:
        if batch_id not in tables.versions:
            if tables.versions:
                # The first batch writes what it touches to buckets by itself; later ones need the rest there too.
                tables.settle()
            apply_bodies(tables, batch_id, batch, t.lookup_entries, tenant, now)

    query = (stream.writeStream.foreachBatch(each)
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return tables.read("outcomes").select(*OUTCOME_KEY, "outcome")


def streaming_sync_job(spark: SparkSession, data_dir: str, tenant: str = DEFAULT_TENANT) -> DataFrame:
    """Apply the body log as a stream; one outcome row per saved point or record key."""
    return streaming_sync(spark, data_dir, new_run_dir(spark, "streaming_sync"), tenant)
