"""Keyed merges of validated items into master tables.

One primitive serves every entity: reduce the source to its last row per key
(``max_by`` over the arrival order, which Spark aggregates partially on the map
side), full-outer-join it to the target, take the owned columns from the source
with nulls included, keep every other column, and tag each row ``insert``,
``update`` or ``unchanged``. An update means the key matched, whether or not a
value changed. Target rows repeated under one key are copies and count once.

State tables may carry ``_body_id`` and ``_position``: the arrival order of the
item that last wrote the row. A source row older than that is ignored, so
bodies applied out of order settle conflicts by body order, never by arrival.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoledger.functions.text import clean_text, parse_iso_utc

ORDER = ["_body_id", "_position"]

POINT_KEY = ["clnt_id", "proj_id", "point_id"]
POINT_OWNED = ["hole_depth", "location", "remarks", "type", "status", "rig", "driller_lookup", "grid"]
GEOLOGY_KEY = POINT_KEY + ["top", "base"]
GEOLOGY_OWNED = ["description", "remarks", "moisture_condition"]
SPT_KEY = POINT_KEY + ["top"]
SPT_OWNED = (
    ["type", "n_value"] + [f"blow{i}" for i in range(1, 7)] + [f"incr{i}" for i in range(1, 7)]
    + ["standard", "remarks"]
)
CORE_KEY = GEOLOGY_KEY
CORE_OWNED = [
    "tcr", "scr", "rqd", "remarks", "diameter", "drivability", "drill_time", "thickness",
    "tcr_length", "scr_length", "rqd_length", "tcr_calc",
]
PROJECT_KEY = ["clnt_id", "proj_id"]
PROJECT_OWNED = ["proj_name", "location", "client", "engineer"]
LEDGER_KEY = ["record_type", "record_id"]
LEDGER_OWNED = ["proj_id", "point_id", "job_key", "created_at", "updated_at", "payload"]


def last_per_key(source: DataFrame, key: list[str], cols: list[str]) -> DataFrame:
    """The source row with the greatest (_body_id, _position) per key."""
    carried = cols + ORDER
    return source.groupBy(*key).agg(
        F.max_by(F.struct(*carried), F.struct(*ORDER)).alias("_last")
    ).select(*key, *[F.col(f"_last.{c}").alias(c) for c in carried])


def with_order(target: DataFrame) -> DataFrame:
    for c in ORDER:
        if c not in target.columns:
            target = target.withColumn(c, F.lit(None).cast("bigint" if c == "_body_id" else "int"))
    return target


def upsert(target: DataFrame, source: DataFrame, key: list[str], owned: list[str],
           scope: dict[str, str] | None = None) -> DataFrame:
    """New state of ``target`` after merging ``source``, with an ``action`` column.

    ``source`` holds the key, the owned columns (already in the target's types)
    and ``_body_id``/``_position``. The result has the target's columns, the two
    order columns and ``action``.

    ``scope`` fixes key columns to one value (a tenant): only target rows in
    scope are shuffled and joined, on the remaining key columns; rows outside
    the scope pass through unchanged without a shuffle.
    """
    scope = scope or {}
    target = with_order(target)
    jkey = [k for k in key if k not in scope]
    if scope:
        in_scope = F.coalesce(reduce(lambda a, b: a & b, [F.col(k) == v for k, v in scope.items()]), F.lit(False))
        inside, outside = target.where(in_scope), target.where(~in_scope)
    else:
        inside, outside = target, None
    last = last_per_key(source.drop(*scope), jkey, owned).withColumn("_in_s", F.lit(True))
    current = inside.dropDuplicates(jkey).withColumn("_in_t", F.lit(True))
    t, s = current.alias("t"), last.alias("s")
    joined = t.join(s, jkey, "full_outer")
    newer = F.col("s._in_s") & (
        F.col("t._in_t").isNull()
        | F.col("t._body_id").isNull()
        | (F.struct(F.col("s._body_id"), F.col("s._position"))
           > F.struct(F.col("t._body_id"), F.col("t._position")))
    )
    out = []
    for c in target.columns:
        if c in scope:
            out.append(F.lit(scope[c]).cast(target.schema[c].dataType).alias(c))
        elif c in jkey:
            out.append(F.col(c))
        elif c in owned or c in ORDER:
            out.append(F.when(newer, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    action = (
        F.when(F.col("t._in_t").isNull(), F.lit("insert"))
        .when(F.col("s._in_s").isNull(), F.lit("unchanged"))
        .otherwise(F.lit("update"))
    )
    merged = joined.select(*out, action.alias("action"))
    if outside is None:
        return merged
    return merged.unionByName(outside.withColumn("action", F.lit("unchanged")))


def order_of(df: DataFrame) -> list[Column]:
    return [F.col("body_id").cast("bigint").alias("_body_id"), F.col("position").cast("int").alias("_position")]


def _int(c: str, t: str = "int") -> Column:
    return F.round(F.col(c), 0).try_cast(t).alias(c)


def _dec(c: str, t: str) -> Column:
    return F.col(c).try_cast(t).alias(c)


def point_source(valid_points: DataFrame, tenant: str) -> DataFrame:
    """Valid cleansed point items in the master point layout."""
    return valid_points.select(
        F.lit(tenant).alias("clnt_id"), "proj_id", "point_id",
        _dec("hole_depth", "decimal(6,2)"),
        "location", "remarks", "type", "status", "rig", "driller_lookup", "grid",
        *order_of(valid_points),
    )


def geology_source(valid_geology: DataFrame, tenant: str) -> DataFrame:
    """Valid geology items keyed by rounded depths, moisture resolved to a type id."""
    return valid_geology.select(
        F.lit(tenant).alias("clnt_id"), "proj_id", "point_id",
        _dec("top", "decimal(5,2)"), _dec("base", "decimal(5,2)"),
        "description", "remarks", F.col("type_id").alias("moisture_condition"),
        *order_of(valid_geology),
    )


def spt_source(valid_spt: DataFrame, tenant: str) -> DataFrame:
    return valid_spt.select(
        F.lit(tenant).alias("clnt_id"), "proj_id", "point_id",
        _dec("top", "decimal(5,2)"),
        "type", _int("n_value"),
        *[_int(f"blow{i}") for i in range(1, 7)],
        *[_dec(f"incr{i}", "decimal(3,0)") for i in range(1, 7)],
        "standard", "remarks",
        *order_of(valid_spt),
    )


def core_source(valid_core: DataFrame, tenant: str) -> DataFrame:
    return valid_core.select(
        F.lit(tenant).alias("clnt_id"), "proj_id", "point_id",
        _dec("top", "decimal(5,2)"), _dec("base", "decimal(5,2)"),
        _int("tcr", "smallint"), _int("scr", "smallint"), _int("rqd", "smallint"),
        "remarks", _int("diameter"), _int("drivability"), "drill_time",
        _dec("thickness", "decimal(6,2)"),
        _dec("tcr_length", "decimal(6,2)"), _dec("scr_length", "decimal(6,2)"),
        _dec("rqd_length", "decimal(6,2)"), _dec("tcr_calc", "decimal(19,9)"),
        *order_of(valid_core),
    )


def timestamp_literal(now: dt.datetime | None) -> Column:
    """A UTC wall-clock timestamp_ntz literal; the current time when not given."""
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if now.tzinfo is not None:
        now = now.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")


def synced_payload(rec: Column) -> Column:
    """The record object as JSON text with member sync_status set to 'synced'."""
    members = F.try_variant_get(rec, "$", "map<string,variant>")
    kept = F.map_filter(members, lambda k, _: k != "sync_status")
    marked = F.map_concat(kept, F.create_map(F.lit("sync_status"), F.parse_json(F.lit('"synced"'))))
    return F.to_json(F.to_variant_object(marked))


def ledger_source(admitted: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Admitted items of every route in the ledger layout."""
    rec = F.col("rec")
    job_key = F.coalesce(
        clean_text(F.try_variant_get(rec, "$.job_key", "string")),
        F.concat_ws("_", "proj_id", "point_id"),
    )
    return admitted.select(
        "record_type", "record_id", "proj_id", "point_id",
        job_key.alias("job_key"),
        parse_iso_utc(clean_text(F.try_variant_get(rec, "$.created_at", "string"))).alias("created_at"),
        timestamp_literal(now).alias("updated_at"),
        synced_payload(rec).alias("payload"),
        *order_of(admitted),
    )


def project_source(seed_projects: DataFrame, clients: DataFrame, tenant: str) -> DataFrame:
    """Seed project rows with clients unknown to the tenant nulled."""
    known = clients.select(F.col("value").alias("_client"), F.lit(True).alias("_client_ok")).distinct()
    p = seed_projects.join(known, seed_projects["client"] == known["_client"], "left")
    return p.select(
        F.lit(tenant).alias("clnt_id"), "proj_id", F.col("name").alias("proj_name"), "location",
        F.when(F.col("_client_ok"), F.col("client")).alias("client"), "engineer",
        *order_of(p),
    )
