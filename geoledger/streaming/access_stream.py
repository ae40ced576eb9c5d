"""Account and session state maintained from the event log as a stream.

Every piece of state merges with a new micro-batch by an order-free rule, so
events may arrive late or out of order and micro-batches may split the log
anywhere:

* latest successful login per account: maximum of (time, id);
* failures after that login: the failures kept so far plus the batch's, pruned
  to those after the (possibly newer) latest success, each event id once;
* per session: earliest login, latest event, earliest logout.

A micro-batch reads and writes only the buckets of the accounts and sessions in it and
publishes them under its batch id, so a restarted stream resumes from its checkpoint
and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger.operators.access import SESSION_DAYS, STATE_COLUMNS, unique_events
from geoledger.session import at_once, materialize, new_run_dir
from geoledger.sources.tables import Tables
from geoledger.states import Change, TableStates
from geoledger.streaming.sync_stream import stream_source

TS = "timestamp_ntz"
EMPTY = {
    "last_ok": f"account_id string, ok_at {TS}, ok_id string",
    "failures": f"account_id string, created_at {TS}, id string",
    "accounts": "account_id string",
    "sessions": f"session_id string, started_at {TS}, last_seen_at {TS}, revoked_at {TS}",
}

KEYS = {"last_ok": ["account_id"], "failures": ["account_id"], "accounts": ["account_id"], "sessions": ["session_id"]}


def merge_batch(tables: dict[str, DataFrame], batch: DataFrame) -> dict[str, DataFrame]:
    """New account and session states after folding in one batch of events."""
    ev = unique_events(batch)
    acc = ev.where(F.col("account_id").isNotNull())
    ok_new = acc.where(F.col("event_type") == "login_succeeded").select(
        "account_id", F.col("created_at").alias("ok_at"), F.col("id").alias("ok_id"))
    last_ok = tables["last_ok"].unionByName(ok_new).groupBy("account_id").agg(
        F.max_by(F.struct("ok_at", "ok_id"), F.struct("ok_at", "ok_id")).alias("ok")).select(
        "account_id", "ok.ok_at", "ok.ok_id")
    fails = tables["failures"].unionByName(
        acc.where(F.col("event_type") == "login_failed").select("account_id", "created_at", "id"))
    fails = fails.join(last_ok, "account_id", "left").where(
        F.col("ok_at").isNull() | (F.struct("created_at", "id") > F.struct("ok_at", "ok_id"))).select(
        "account_id", "created_at", "id").dropDuplicates(["id"])
    accounts = tables["accounts"].unionByName(acc.select("account_id")).distinct()
    ses = ev.where(F.col("session_id").isNotNull()).select(
        "session_id",
        F.when(F.col("event_type") == "login_succeeded", F.col("created_at")).alias("started_at"),
        F.col("created_at").alias("last_seen_at"),
        F.when(F.col("event_type") == "logout", F.col("created_at")).alias("revoked_at"))
    sessions = tables["sessions"].unionByName(ses).groupBy("session_id").agg(
        F.min("started_at").alias("started_at"), F.max("last_seen_at").alias("last_seen_at"),
        F.min("revoked_at").alias("revoked_at"))
    return {"last_ok": last_ok, "failures": fails, "accounts": accounts, "sessions": sessions}


def state_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """The account and session state in the access-state layout."""
    f = tables["failures"].groupBy("account_id").agg(
        F.count(F.lit(1)).alias("failed_count"), F.max("created_at").alias("last_failed_at"))
    a = tables["accounts"].join(tables["last_ok"], "account_id", "left").join(f, "account_id", "left")
    null_ts = F.lit(None).cast(TS)
    accounts = a.select(
        F.lit("account").alias("kind"), F.col("account_id").alias("subject"),
        F.col("ok_at").alias("last_login_at"),
        F.coalesce("failed_count", F.lit(0)).cast("bigint").alias("failed_count"), "last_failed_at",
        null_ts.alias("started_at"), null_ts.alias("expires_at"), null_ts.alias("last_seen_at"),
        null_ts.alias("revoked_at"))
    sessions = tables["sessions"].select(
        F.lit("session").alias("kind"), F.col("session_id").alias("subject"),
        null_ts.alias("last_login_at"), F.lit(None).cast("bigint").alias("failed_count"),
        null_ts.alias("last_failed_at"), "started_at",
        (F.col("started_at") + F.expr(f"INTERVAL {SESSION_DAYS} DAYS")).alias("expires_at"),
        "last_seen_at", "revoked_at")
    return accounts.unionByName(sessions).select(*STATE_COLUMNS)


def streaming_access_state(spark: SparkSession, data_dir: str, work_dir: str,
                           source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the event stream over its current input; return the account and session state."""
    events = Tables(spark, data_dir).auth_events
    tables = TableStates(spark, f"{work_dir}/state", {k: spark.createDataFrame([], v) for k, v in EMPTY.items()}, KEYS)
    reader = spark.readStream.schema(events.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source or stream_source(data_dir, "auth_events"))

    def each(batch: DataFrame, batch_id: int) -> None:
        if batch_id in tables.versions:
            return
        batch = materialize(batch)
        touched = {name: tables.buckets_of(name, batch) for name in ("accounts", "sessions")}
        touched |= dict.fromkeys(("last_ok", "failures"), touched["accounts"])
        merged = merge_batch({name: tables.read(name, touched[name]) for name in KEYS}, batch)
        change = Change(tables, batch_id)
        at_once(lambda new: change.replace(*new, touched[new[0]]), list(merged.items()))
        change.publish()

    query = (stream.writeStream.foreachBatch(each)
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return state_rows({name: tables.read(name) for name in KEYS})


def streaming_access_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account and session state kept up to date from the event stream."""
    return streaming_access_state(spark, data_dir, new_run_dir(spark, "streaming_access_state"))
