"""Windowed stream metrics: failed-login bursts and hourly body arrivals.

Both are event-time tumbling windows with a watermark that bounds the state
kept for late events. Each micro-batch appends the windows that it changed, with its
batch id, to a table; of a window that was appended more than once, the last row
counts. Finished windows are thus never written again, and windows still open
when the input ends are there as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger.functions.text import is_blank, loose_json, utc_instant, utc_wall_clock
from geoledger.session import new_run_dir
from geoledger.sources.bodies import is_object
from geoledger.sources.tables import Tables
from geoledger.states import Change, TableStates
from geoledger.streaming.sync_stream import stream_source

BURST_THRESHOLD = 5
BURST_WINDOW = "15 minutes"
BURST_LATENESS = "1 hour"
ARRIVAL_WINDOW = "1 hour"
ARRIVAL_LATENESS = "31 days"


def _run_windowed(spark: SparkSession, stream: DataFrame, work_dir: str, key: list[str],
                  empty_schema: str, keep=None) -> DataFrame:
    """Drive an update-mode aggregation, append each batch's windows and return the latest of each."""
    tables = TableStates(spark, f"{work_dir}/state",
                         {"windows": spark.createDataFrame([], f"{empty_schema}, batch bigint")}, {})

    def each(batch: DataFrame, batch_id: int) -> None:
        if batch_id not in tables.versions:
            change = Change(tables, batch_id)
            change.add("windows", batch.withColumn("batch", F.lit(batch_id)))
            change.publish()

    query = (stream.writeStream.outputMode("update").foreachBatch(each)
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    rows = tables.read("windows")
    values = [c for c in rows.columns if c not in key + ["batch"]]
    last = rows.groupBy(*key).agg(F.max_by(F.struct(*values), "batch").alias("last"))
    out = last.select(*[F.col(c) if c in key else F.col(f"last.{c}").alias(c) for c in rows.columns if c != "batch"])
    return out.where(keep) if keep is not None else out


def failed_login_windows(events: DataFrame) -> DataFrame:
    """Streaming count of failed logins per identifier and 15-minute window."""
    failed = events.where(F.col("event_type") == "login_failed").select(
        F.coalesce(F.lower(F.trim("login_identifier")), F.lit("")).alias("identifier"),
        "account_id", utc_instant("created_at").alias("t"))
    agg = failed.withWatermark("t", BURST_LATENESS).groupBy(
        "identifier", F.window("t", BURST_WINDOW)).agg(
        F.count(F.lit(1)).alias("failures"), F.collect_set("account_id").alias("_accounts"))
    return agg.select(
        "identifier", utc_wall_clock(F.col("window.start")).alias("window_start"),
        utc_wall_clock(F.col("window.end")).alias("window_end"), "failures",
        F.size("_accounts").cast("bigint").alias("accounts"))


BURST_SCHEMA = ("identifier string, window_start timestamp_ntz, window_end timestamp_ntz, "
                "failures bigint, accounts bigint")


def failed_login_bursts(spark: SparkSession, data_dir: str, work_dir: str, source: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Identifiers with five or more failed logins in a 15-minute window."""
    events = Tables(spark, data_dir).auth_events
    reader = spark.readStream.schema(events.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = failed_login_windows(reader.parquet(source or stream_source(data_dir, "auth_events")))
    return _run_windowed(spark, stream, work_dir, ["identifier", "window_start"], BURST_SCHEMA,
                         F.col("failures") >= BURST_THRESHOLD)


def body_shape(bodies: DataFrame) -> DataFrame:
    """Per body: how many array items it holds and whether it is malformed (blank is not).

    A seed document's items are its projects and the points of all its projects.
    """
    v = loose_json("body")
    ep = F.col("endpoint")
    points = F.try_variant_get(v, "$.points", "map<string,variant>")
    per_project = F.transform(F.map_values(points), lambda p: F.array_size(F.try_variant_get(p, "$", "array<variant>")))
    seeded = F.aggregate(per_project, F.lit(0), lambda total, n: total + F.coalesce(n, F.lit(0)))
    items = (F.when(ep == "records", F.array_size(F.try_variant_get(v, "$.records", "array<variant>")))
             .when(ep == "points", F.array_size(F.try_variant_get(v, "$.points", "array<variant>")))
             .when(ep == "seed", F.array_size(F.try_variant_get(v, "$.projects", "array<variant>")) + seeded))
    blank = is_blank("body")
    bad = ~blank & (v.isNull() | ~is_object(v) | items.isNull())
    return bodies.withColumn("items", F.when(bad | blank, F.lit(0)).otherwise(items).cast("bigint")).withColumn(
        "bad", bad.cast("bigint"))


ARRIVAL_SCHEMA = ("endpoint string, window_start timestamp_ntz, window_end timestamp_ntz, "
                  "bodies bigint, items bigint, bad_bodies bigint")


def arrival_windows(bodies: DataFrame) -> DataFrame:
    """Streaming hourly bodies, items and malformed bodies per endpoint."""
    b = bodies.withColumn("t", utc_instant("received_at")).withWatermark("t", ARRIVAL_LATENESS)
    b = b.dropDuplicates(["body_id", "t"])
    shaped = body_shape(b)
    agg = shaped.groupBy("endpoint", F.window("t", ARRIVAL_WINDOW)).agg(
        F.count(F.lit(1)).alias("bodies"), F.sum("items").alias("items"), F.sum("bad").alias("bad_bodies"))
    return agg.select(
        "endpoint", utc_wall_clock(F.col("window.start")).alias("window_start"),
        utc_wall_clock(F.col("window.end")).alias("window_end"), "bodies", "items", "bad_bodies")


def sync_arrivals_hourly(spark: SparkSession, data_dir: str, work_dir: str, source: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    bodies = Tables(spark, data_dir).sync_bodies
    reader = spark.readStream.schema(bodies.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = arrival_windows(reader.parquet(source or stream_source(data_dir, "sync_bodies")))
    return _run_windowed(spark, stream, work_dir, ["endpoint", "window_start"], ARRIVAL_SCHEMA)


def failed_login_bursts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed-login bursts from the event stream, kept in an alerts table."""
    return failed_login_bursts(spark, data_dir, new_run_dir(spark, "failed_login_bursts"))


def sync_arrivals_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly arrivals per endpoint from the body stream, kept in a metrics table."""
    return sync_arrivals_hourly(spark, data_dir, new_run_dir(spark, "sync_arrivals_hourly"))
