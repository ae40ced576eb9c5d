"""Unpack the raw body log into ordered items.

Tablets post JSON bodies: ``{"records": [...]}`` for depth records,
``{"points": [...]}`` for boreholes and ``{"projects": [...], "points": {...}}``
seed documents. A body is parsed once into a ``VARIANT``; members are then read
by exact-case path, so keys that differ only in case stay apart. Items keep
their array position, because a later item of a body overrides an earlier one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger.functions.text import is_blank, loose_json
from geoledger.session import materialize, new_run_dir
from geoledger.sources.tables import Tables

ITEM_ENDPOINTS = {"records": "$.records", "points": "$.points"}


def unique_bodies(bodies: DataFrame, endpoints: list[str]) -> DataFrame:
    """Bodies of the given endpoints, each body_id once (repeats are copies).

    The deduplication shuffle is hash-partitioned by body id into the session's
    shuffle partition count, and parsing runs on that partitioning: JSON parsing
    is the costly step, so it is spread over all partitions rather than over
    however few a size-based coalescing of a small body log would leave.
    """
    n = int(bodies.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return bodies.where(F.col("endpoint").isin(*endpoints)).repartition(n, "body_id").dropDuplicates(["body_id"])


def is_object(v: Column) -> Column:
    """Whether a variant is a JSON object (an empty-struct cast succeeds only then)."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def _array_of(v: Column, endpoint: Column) -> Column:
    return (
        F.when(endpoint == "records", F.try_variant_get(v, "$.records", "array<variant>"))
        .when(endpoint == "points", F.try_variant_get(v, "$.points", "array<variant>"))
    )


def parsed_bodies(bodies: DataFrame) -> DataFrame:
    """Record and point bodies with their item array and a reject reason.

    Columns: body_id, endpoint, received_at, device_id, items (array<variant>),
    n_items, blank, reason (null for good or blank bodies).
    """
    b = unique_bodies(bodies, list(ITEM_ENDPOINTS))
    # Parse once into a column; later expressions read the column, not the text.
    b = b.withColumn("_v", F.when(~is_blank("body"), loose_json("body")))
    b = b.withColumn("_arr", _array_of(F.col("_v"), F.col("endpoint")))
    blank = is_blank("body")
    v = F.col("_v")
    reason = (
        F.when(blank, F.lit(None))
        .when(v.isNull(), F.lit("not_json"))
        .when(~is_object(v), F.lit("not_object"))
        .when(F.col("_arr").isNull(), F.lit("missing_array"))
    )
    return b.select(
        "body_id", "endpoint", "received_at", "device_id",
        F.col("_arr").alias("items"),
        blank.alias("blank"),
        reason.alias("reason"),
    ).withColumn("n_items", F.coalesce(F.size("items"), F.lit(0)))


def items_of(parsed: DataFrame) -> DataFrame:
    """One row per array element of a good body.

    Columns: body_id, position (0-based), endpoint, record_type, rec (variant of
    the record object, or null when the element or its record is not an object).
    """
    p = parsed.where(F.col("reason").isNull() & ~F.col("blank"))
    e = p.select("body_id", "endpoint", F.posexplode("items").alias("position", "e"))
    records = F.col("endpoint") == "records"
    e = e.withColumn("_obj", is_object(F.col("e"))).withColumn(
        "_rec", F.when(records & F.col("_obj"), F.try_variant_get("e", "$.record", "variant")))
    rec = F.when(records, F.when(is_object(F.col("_rec")), F.col("_rec"))).otherwise(
        F.when(F.col("_obj"), F.col("e")))
    typed = records & F.col("_obj")
    return e.select(
        "body_id",
        F.col("position").cast("int").alias("position"),
        "endpoint",
        F.when(typed, F.try_variant_get("e", "$.record_type", "string")).alias("record_type"),
        F.when(typed, F.to_json(F.try_variant_get("e", "$.record_type", "variant"))).alias("record_type_json"),
        rec.alias("rec"),
    )


def rejects_of(parsed: DataFrame) -> DataFrame:
    """Malformed record and point bodies with the reason they were refused."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "body_id", "endpoint", "device_id", "received_at", "reason"
    )


def body_items(bodies: DataFrame) -> DataFrame:
    """Items of record and point bodies that nothing else of the log is needed with."""
    return items_of(parsed_bodies(bodies))


def body_rejects(bodies: DataFrame) -> DataFrame:
    return rejects_of(parsed_bodies(bodies))


def items_as_text(items: DataFrame) -> DataFrame:
    """Items with their record as compact JSON text."""
    return items.select("body_id", "position", "endpoint", "record_type", F.to_json("rec").alias("item"))


def sync_batch_scan(bodies: DataFrame) -> DataFrame:
    """Items of record and point bodies as compact JSON text."""
    return items_as_text(body_items(bodies))


def sync_batch_scan_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unpack record and point bodies; malformed bodies go to a rejects table.

    The log is read and parsed once, for both.
    """
    parsed = materialize(parsed_bodies(Tables(spark, data_dir).sync_bodies))
    folder = out_dir or new_run_dir(spark, "sync_batch_scan")
    rejects_of(parsed).write.mode("errorifexists").parquet(f"{folder}/body_rejects")
    return items_as_text(items_of(parsed))


# ---------------------------------------------------------------- seed documents

def _number_only(v: Column, path: str) -> Column:
    """A member that is a JSON number, as a double; text and others give null."""
    raw = F.to_json(F.try_variant_get(v, path, "variant"))
    return F.when(raw.rlike(r"^-?[0-9]"), F.try_variant_get(v, path, "double"))


def seed_documents(bodies: DataFrame) -> DataFrame:
    """Seed bodies that parse with a projects array and a points object."""
    v = loose_json("body")
    docs = unique_bodies(bodies, ["seed"]).select(
        "body_id",
        F.try_variant_get(v, "$.projects", "array<variant>").alias("projects"),
        F.try_variant_get(v, "$.points", "map<string,variant>").alias("points"),
    )
    return docs.where(F.col("projects").isNotNull() & F.col("points").isNotNull())


def seed_document_scan(bodies: DataFrame) -> DataFrame:
    """Flat project and point rows of seed documents, text as given."""
    docs = seed_documents(bodies)

    def s(v: str, key: str) -> Column:
        return F.try_variant_get(v, f"$.{key}", "string")

    projects = docs.select("body_id", F.posexplode("projects").alias("position", "p")).select(
        F.lit("project").alias("kind"),
        "body_id",
        F.col("position").cast("int").alias("position"),
        s("p", "PROJ_ID").alias("proj_id"),
        F.lit(None).cast("string").alias("point_id"),
        s("p", "PROJ_NAME").alias("name"),
        F.lit(None).cast("string").alias("type"),
        F.lit(None).cast("double").alias("hole_depth"),
        s("p", "Location").alias("location"),
        s("p", "Client").alias("client"),
        s("p", "Engineer").alias("engineer"),
    )
    per_project = docs.select("body_id", F.explode("points").alias("proj_id", "arr"))
    points = per_project.select(
        "body_id", "proj_id",
        F.posexplode(F.try_variant_get("arr", "$", "array<variant>")).alias("position", "q"),
    ).select(
        F.lit("point").alias("kind"),
        "body_id",
        F.col("position").cast("int").alias("position"),
        "proj_id",
        s("q", "POINT_ID").alias("point_id"),
        F.lit(None).cast("string").alias("name"),
        s("q", "Type").alias("type"),
        _number_only(F.col("q"), "$.HoleDepth").alias("hole_depth"),
        s("q", "Location").alias("location"),
        F.lit(None).cast("string").alias("client"),
        F.lit(None).cast("string").alias("engineer"),
    )
    return projects.unionByName(points)


def seed_document_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed documents of the body log as flat project and point rows."""
    return seed_document_scan(Tables(spark, data_dir).sync_bodies)
