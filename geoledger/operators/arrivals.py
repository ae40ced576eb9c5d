"""Arrival audits of the body log: late bodies and re-sent copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger.operators.positions import max_before
from geoledger.sources.tables import Tables


def late_body_report(bodies: DataFrame) -> DataFrame:
    """Bodies received earlier than some body with a lower arrival number."""
    b = bodies.dropDuplicates(["body_id"]).select("body_id", "endpoint", "device_id", "received_at")
    prior = max_before(b, "body_id", "received_at", "prior_max")
    late = prior.where(F.col("prior_max") > F.col("received_at"))
    return late.select(
        "body_id", "endpoint", "device_id", "received_at",
        F.timestamp_diff("SECOND", F.col("received_at"), F.col("prior_max")).cast("bigint").alias("lag_s"))


def duplicate_body_detection(bodies: DataFrame) -> DataFrame:
    """Groups of bodies re-sent with byte-identical content under other arrival numbers."""
    # A digest and the length stand for the text, which is then never shuffled.
    b = bodies.where(F.col("body") != "").select(
        "body_id", "endpoint", "device_id", "received_at",
        F.sha2("body", 256).alias("digest"), F.octet_length("body").alias("size"))
    groups = b.dropDuplicates(["body_id"]).groupBy("endpoint", "digest", "size").agg(
        F.min("body_id").alias("first_body_id"),
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("device_id").alias("devices"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"))
    return groups.where(F.col("copies") >= 2).drop("digest", "size")


def late_body_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bodies that arrived out of order and how far behind they were."""
    return late_body_report(Tables(spark, data_dir).sync_bodies)


def duplicate_body_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-sent body copies grouped for replay audits."""
    return duplicate_body_detection(Tables(spark, data_dir).sync_bodies)
