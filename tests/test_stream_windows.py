"""Windowed streams equal the same windows computed in one batch."""

from __future__ import annotations

from pyspark.sql import functions as F

from geoledger.sources.tables import read_table
from geoledger.streaming.windows import body_shape, failed_login_bursts, sync_arrivals_hourly


def rows(df, cols):
    return sorted(tuple("" if v is None else v for v in r) for r in df.select(*cols).collect())


def test_bursts_match_batch_windows(spark, sf001, scratch):
    events = read_table(spark, sf001, "auth_events")
    src = f"{scratch}/events"
    # Files arrive in time order, as the log does; the watermark allows one hour of lateness.
    seconds = F.unix_micros(F.col("created_at").cast("timestamp"))
    lo, hi = events.select(F.percentile_approx(seconds, [1 / 3, 2 / 3], 10_000).alias("q")).first()["q"]
    events.where(seconds <= lo).write.parquet(f"{src}/part=0")
    events.where((seconds > lo) & (seconds <= hi)).write.parquet(f"{src}/part=1")
    events.where(seconds > hi).write.parquet(f"{src}/part=2")
    got = failed_login_bursts(spark, sf001, f"{scratch}/work", source=f"{src}/part=*", max_files_per_trigger=1)
    failed = events.where(F.col("event_type") == "login_failed").select(
        F.coalesce(F.lower(F.trim("login_identifier")), F.lit("")).alias("identifier"), "account_id",
        "created_at")
    quarter = F.date_trunc("hour", "created_at") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.floor(F.minute("created_at") / 15) * 15, F.lit(0))
    want = failed.groupBy("identifier", quarter.alias("w")).agg(
        F.count(F.lit(1)).alias("failures"), F.countDistinct("account_id").alias("accounts")).where("failures >= 5")
    cols = ["identifier", "window_start", "failures", "accounts"]
    assert rows(got, cols) == rows(want.withColumnRenamed("w", "window_start"), cols)


def test_arrivals_match_batch_windows(spark, sf001, scratch):
    got = sync_arrivals_hourly(spark, sf001, f"{scratch}/work")
    b = body_shape(read_table(spark, sf001, "sync_bodies").dropDuplicates(["body_id"]))
    want = b.groupBy("endpoint", F.date_trunc("hour", "received_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("bodies"), F.sum("items").alias("items"), F.sum("bad").alias("bad_bodies"))
    cols = ["endpoint", "window_start", "bodies", "items", "bad_bodies"]
    assert rows(got, cols) == rows(want, cols)


def test_seed_items_are_projects_and_points(spark):
    # Bodies made up for the test.
    rows = [("seed", '{"projects": [1, 2], "points": {"A": [1, 2, 3], "B": [], "C": 5}}'), ("seed", '{"projects": [1]}'),
            ("seed", '{"projects": [], "points": {}}'), ("points", '{"points": [1]}'), ("records", " "), ("records", "[]")]
    found = body_shape(spark.createDataFrame(rows, "endpoint string, body string")).select("items", "bad").collect()
    assert [tuple(r) for r in found] == [(5, 0), (0, 1), (0, 0), (1, 0), (0, 0), (0, 1)]
