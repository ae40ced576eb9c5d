"""Admission, routing and cleansing of body items.

Record items must carry a type, an id, a project and a point; geology, SPT and
core items go on to the master writers, other types stay in the ledger only.
Cleansing turns a record object into typed columns: text trimmed with blanks as
null, numbers from JSON numbers or numeric text, and upper- and lower-case key
aliases resolved on the raw value before cleansing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger.functions.text import (
    alias_value,
    clean_text,
    loose_number,
    parse_iso_utc,
    strip_edges,
)
from geoledger.sources.bodies import body_items
from geoledger.sources.tables import Tables

MASTER_ROUTES = ("geology", "spt", "core")

# A JSON number equal to zero, in any notation.
JSON_ZERO = r"^-?0+(\.0*)?([eE][+-]?\d+)?$"


def present(raw_json: Column) -> Column:
    """True unless the member is absent, null, the empty string or the number 0."""
    return (
        raw_json.isNotNull()
        & (raw_json != "null")
        & (raw_json != '""')
        & ~raw_json.rlike(JSON_ZERO)
    )


def member_json(v: Column | str, key: str) -> Column:
    return F.to_json(F.try_variant_get(v, f"$.{key}", "variant"))


def member_text(v: Column | str, key: str) -> Column:
    return F.try_variant_get(v, f"$.{key}", "string")


def admitted_items(items: DataFrame) -> DataFrame:
    """Record items that carry type, id, project and point, with their route.

    Keeps the record variant ``rec`` for cleansing; ids are trimmed text.
    """
    rec = F.col("rec")
    ok = (
        present(F.col("record_type_json"))
        & rec.isNotNull()
        & present(member_json(rec, "id"))
        & present(member_json(rec, "PROJ_ID"))
        & present(member_json(rec, "POINT_ID"))
    )
    rt = F.col("record_type")
    route = F.when(rt.isin(*MASTER_ROUTES), rt).otherwise(F.lit("ledger"))
    return items.where((F.col("endpoint") == "records") & ok).select(
        "body_id",
        "position",
        "record_type",
        strip_edges(member_text(rec, "id")).alias("record_id"),
        strip_edges(member_text(rec, "PROJ_ID")).alias("proj_id"),
        strip_edges(member_text(rec, "POINT_ID")).alias("point_id"),
        route.alias("route"),
        "rec",
    )


def admit_and_route(items: DataFrame) -> DataFrame:
    return admitted_items(items).drop("rec")


def cleanse_points(items: DataFrame) -> DataFrame:
    """Typed point rows from point items."""
    rec = F.col("rec")
    return items.where(F.col("endpoint") == "points").select(
        "body_id",
        "position",
        clean_text(member_text(rec, "PROJ_ID")).alias("proj_id"),
        clean_text(member_text(rec, "POINT_ID")).alias("point_id"),
        clean_text(member_text(rec, "Type")).alias("type"),
        loose_number(member_text(rec, "HoleDepth")).alias("hole_depth"),
        clean_text(member_text(rec, "Location")).alias("location"),
        clean_text(member_text(rec, "Remarks")).alias("remarks"),
        clean_text(member_text(rec, "Status")).alias("status"),
        clean_text(member_text(rec, "Rig")).alias("rig"),
        clean_text(member_text(rec, "DrillerLookup")).alias("driller_lookup"),
        clean_text(member_text(rec, "Grid")).alias("grid"),
    )


def _ids(rec: Column) -> list[Column]:
    return [
        clean_text(member_text(rec, "id")).alias("record_id"),
        clean_text(member_text(rec, "PROJ_ID")).alias("proj_id"),
        clean_text(member_text(rec, "POINT_ID")).alias("point_id"),
    ]


def cleanse_geology(admitted: DataFrame) -> DataFrame:
    rec = F.col("rec")
    return admitted.where(F.col("route") == "geology").select(
        "body_id",
        "position",
        *_ids(rec),
        loose_number(alias_value(rec, "TOP", "top")).alias("top"),
        loose_number(alias_value(rec, "BASE", "base")).alias("base"),
        clean_text(alias_value(rec, "Description", "description")).alias("description"),
        clean_text(alias_value(rec, "Remarks", "remarks")).alias("remarks"),
        clean_text(alias_value(rec, "MoistureCondition", "moisture_condition")).alias("moisture_text"),
        clean_text(member_text(rec, "Type")).alias("type"),
        F.coalesce(clean_text(member_text(rec, "mode")), F.lit("soil")).alias("mode"),
        clean_text(member_text(rec, "material")).alias("material"),
        clean_text(member_text(rec, "created_at")).alias("created_at"),
    )


def cleanse_spt(admitted: DataFrame) -> DataFrame:
    rec = F.col("rec")
    return admitted.where(F.col("route") == "spt").select(
        "body_id",
        "position",
        *_ids(rec),
        loose_number(alias_value(rec, "TOP", "top")).alias("top"),
        loose_number(alias_value(rec, "Base", "base")).alias("base"),
        loose_number(alias_value(rec, "NValue", "nValue")).alias("n_value"),
        *[loose_number(member_text(rec, f"Blow{i}")).alias(f"blow{i}") for i in range(1, 7)],
        *[loose_number(member_text(rec, f"Incr{i}")).alias(f"incr{i}") for i in range(1, 7)],
        loose_number(member_text(rec, "TotalBlowCount")).alias("total_blow_count"),
        loose_number(member_text(rec, "TotalPenetration")).alias("total_penetration"),
        clean_text(member_text(rec, "Standard")).alias("standard"),
        clean_text(alias_value(rec, "Remarks", "remarks")).alias("remarks"),
        clean_text(member_text(rec, "Type")).alias("type"),
    )


def cleanse_core(admitted: DataFrame) -> DataFrame:
    rec = F.col("rec")
    top = loose_number(alias_value(rec, "TOP", "top"))
    base = loose_number(alias_value(rec, "BASE", "base"))
    thickness = F.coalesce(loose_number(member_text(rec, "Thickness")), F.round(base - top, 2))
    return admitted.where(F.col("route") == "core").select(
        "body_id",
        "position",
        *_ids(rec),
        top.alias("top"),
        base.alias("base"),
        loose_number(member_text(rec, "TCR")).alias("tcr"),
        loose_number(member_text(rec, "SCR")).alias("scr"),
        loose_number(member_text(rec, "RQD")).alias("rqd"),
        clean_text(alias_value(rec, "Remarks", "remarks")).alias("remarks"),
        loose_number(member_text(rec, "Diameter")).alias("diameter"),
        loose_number(member_text(rec, "Drivability")).alias("drivability"),
        parse_iso_utc(clean_text(member_text(rec, "DrillTime"))).alias("drill_time"),
        thickness.alias("thickness"),
        loose_number(alias_value(rec, "TCRCalc", "TCR")).alias("tcr_calc"),
        loose_number(member_text(rec, "TCRLength")).alias("tcr_length"),
        loose_number(member_text(rec, "SCRLength")).alias("scr_length"),
        loose_number(member_text(rec, "RQDLength")).alias("rqd_length"),
    )


def moisture_keys(lookups: DataFrame) -> DataFrame:
    """Moisture match keys (type id, code or description) with the winning type id.

    Keys are trimmed and lower-cased; where several lookup rows share a key the
    lowest lookup row id wins, ties by type id.
    """
    m = lookups.where(F.col("lut_name") == "LUT_MoistureType")
    keys = m.select(
        F.explode(
            F.array(
                F.lower(strip_edges("type_id")),
                F.lower(strip_edges("code")),
                F.lower(strip_edges("description")),
            )
        ).alias("match_key"),
        "lut_row_id",
        strip_edges("type_id").alias("type_id"),
    ).where(F.col("match_key").isNotNull())
    return keys.groupBy("match_key").agg(
        F.min_by("type_id", F.struct("lut_row_id", "type_id")).alias("type_id")
    )


def moisture_match_key(text: Column) -> Column:
    return F.lower(F.regexp_replace(text, r"[\s\p{Z}\x{FEFF}]+", " "))


def with_moisture(geology: DataFrame, lookups: DataFrame) -> DataFrame:
    """Cleansed geology rows with ``type_id``, the moisture type their text names."""
    g = geology.withColumn("_match_key", moisture_match_key(F.col("moisture_text")))
    keys = moisture_keys(lookups).withColumnRenamed("match_key", "_match_key")
    return g.join(keys, "_match_key", "left").drop("_match_key")


def resolve_moisture(geology: DataFrame, lookups: DataFrame) -> DataFrame:
    """Moisture type id per cleansed geology row, or null when nothing matches."""
    return with_moisture(geology.select("body_id", "position", "moisture_text"), lookups).select(
        "body_id", "position", "moisture_text", "type_id")


# ---------------------------------------------------------------- jobs

def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return body_items(Tables(spark, data_dir).sync_bodies)


def admit_and_route_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admitted record items and the writer each is routed to."""
    return admit_and_route(_items(spark, data_dir))


def cleanse_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed point rows from the point bodies of the log."""
    return cleanse_points(_items(spark, data_dir))


def cleanse_geology_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed geology rows from admitted record items."""
    return cleanse_geology(admitted_items(_items(spark, data_dir)))


def cleanse_spt_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed SPT rows from admitted record items."""
    return cleanse_spt(admitted_items(_items(spark, data_dir)))


def cleanse_core_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed core rows from admitted record items."""
    return cleanse_core(admitted_items(_items(spark, data_dir)))


def resolve_moisture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moisture type ids for the free moisture text of geology items."""
    t = Tables(spark, data_dir)
    geo = cleanse_geology(admitted_items(body_items(t.sync_bodies)))
    return resolve_moisture(geo, t.lookup_entries)
