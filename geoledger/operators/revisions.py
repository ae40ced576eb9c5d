"""Edit history of field records, rebuilt from the body log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger.functions.text import shortest_decimal
from geoledger.operators.cleanse import admitted_items
from geoledger.operators.merge import LEDGER_KEY
from geoledger.operators.positions import ranged, scan_preceding
from geoledger.session import materialize
from geoledger.sources.bodies import body_items, unique_bodies
from geoledger.sources.tables import Tables

# A JSON string, which stays as it is, or the last digit of a whole number written with ".0".
WHOLE_NUMBER = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(\d)\.0(?![\dE])'


def comparable(json: Column) -> Column:
    """JSON text of a variant in a form that is equal for equal values: 1, 1.0 and 1e0 are all 1.

    Members of objects are in order already. Numbers inside objects and arrays that need an
    exponent (from 1e7, or below 1e-3) are equal only to numbers written with one.
    """
    exact = json.try_cast("decimal(38,12)")
    with_exponent = json.rlike(r"^-?[\d.]+E") & (exact.cast("double") == json.try_cast("double"))
    return F.when(with_exponent, shortest_decimal(exact)).otherwise(F.regexp_replace(json, WHOLE_NUMBER, "$1$2"))


def record_revisions(bodies: DataFrame) -> DataFrame:
    """One row per version of each admitted record, with its sender and the members that changed.

    An item that repeats the record before it, as when a body is sent again, is no new version.
    Versions follow the arrival order of the items. ``changed`` is null for the first version,
    ``replaced_by`` for the latest.
    """
    # In two steps, since a lambda writes a value as text anew wherever it uses the text.
    texts = F.transform_values(F.try_variant_get("rec", "$", "map<string,variant>"), lambda _, value: F.to_json(value))
    members = F.transform_values(texts, lambda _, text: comparable(text))
    # Stored before it is ranged: range bounds come from a first pass over the rows, which would parse all bodies too.
    items = materialize(admitted_items(body_items(bodies.where(F.col("endpoint") == "records"))).select(
        *LEDGER_KEY, "body_id", "position", members.alias("members")))
    order = [F.col("body_id").asc(), F.col("position").asc()]
    items = scan_preceding(ranged(items, LEDGER_KEY, order), LEDGER_KEY, order, [("before", "prev", "members", False)])
    before, now = F.col("before"), F.col("members")
    names = F.array_union(F.map_keys(before), F.map_keys(now))
    changed = F.array_sort(F.filter(names, lambda name: ~before[name].eqNullSafe(now[name])))
    versions = items.withColumn("changed", changed).where(before.isNull() | (F.size("changed") > 0)).select(
        *LEDGER_KEY, "body_id", "position", "_rg_part", F.array_join("changed", ",").alias("changed"), F.lit(1).alias("one"))
    versions = scan_preceding(versions, LEDGER_KEY, order, [("revision", "sum", "one", True)])
    following = versions.select(
        *LEDGER_KEY, (F.col("revision") - 1).alias("revision"), F.col("body_id").alias("replaced_by"))
    senders = unique_bodies(bodies, ["records"]).select("body_id", "device_id", "received_at")
    return versions.join(following, [*LEDGER_KEY, "revision"], "left").join(senders, "body_id").select(
        *LEDGER_KEY, F.col("revision").cast("int").alias("revision"), "body_id", "position", "device_id",
        "received_at", "changed", "replaced_by")


def record_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every field record in the body log."""
    return record_revisions(Tables(spark, data_dir).sync_bodies)
