"""Dimension reads: project and point lists, code lookups and table samples.

Lookups are small reference tables (hole types, statuses, rigs, drillers,
grids, clients and the like) kept together in ``lookup_entries`` and scoped to a
tenant where the lookup is per tenant. Lists number their rows in display order;
the master project and point lists are numbered with the skew-safe ranged
numbering because a tenant or project can be very large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoledger.functions.text import null_sort
from geoledger.operators.positions import number_rows
from geoledger.operators.readback import DEFAULT_TENANT
from geoledger.sources.tables import Tables

# Lookups whose rows belong to one tenant.
TENANT_LOOKUPS = ("Rig", "DrillerLookup", "Grids", "Clients")
# Lookups a point form needs, with the field name the form uses.
POINT_FORM_LOOKUPS = [
    ("holeTypes", "LUT_HoleType"),
    ("statuses", "LUT_HoleStatus"),
    ("rigs", "Rig"),
    ("drillers", "DrillerLookup"),
    ("grids", "Grids"),
]
# Point columns checked against lookups: column, lookup, per tenant.
POINT_FIELD_LOOKUPS = [
    ("type", "LUT_HoleType", False),
    ("status", "LUT_HoleStatus", False),
    ("rig", "Rig", True),
    ("driller_lookup", "DrillerLookup", True),
    ("grid", "Grids", True),
]
DEFAULT_K, MAX_K = 200, 1000
MAX_SAMPLE = 100
# Natural key of each table, used to make samples repeatable.
TABLE_KEYS = {
    "lookup_entries": ["entry_id"],
    "site_projects": ["clnt_id", "proj_id"],
    "boreholes": ["clnt_id", "proj_id", "point_id"],
    "geology_intervals": ["clnt_id", "proj_id", "point_id", "top", "base"],
    "spt_tests": ["clnt_id", "proj_id", "point_id", "top"],
    "core_runs": ["clnt_id", "proj_id", "point_id", "top", "base"],
    "cached_points": ["proj_id", "point_id"],
    "job_records": ["record_type", "record_id"],
    "sync_bodies": ["body_id"],
    "app_users": ["id"],
    "auth_accounts": ["id"],
    "auth_events": ["id"],
}


def list_projects(projects: DataFrame, tenant: str = DEFAULT_TENANT) -> DataFrame:
    rows = projects.where(F.col("clnt_id") == tenant).select(
        "proj_id", "proj_name", "location", "client", "engineer")
    return number_rows(rows, [], [F.col("proj_id").asc()]).select(
        "position", "proj_id", "proj_name", "location", "client", "engineer")


def list_points(boreholes: DataFrame, tenant: str = DEFAULT_TENANT, proj_id: str | None = None) -> DataFrame:
    rows = boreholes.where(F.col("clnt_id") == tenant)
    if proj_id is not None:
        rows = rows.where(F.col("proj_id") == proj_id)
    rows = rows.withColumn("_sort", null_sort("sort"))
    out = number_rows(rows, ["proj_id"], [F.col("_sort").asc(), F.col("point_id").asc()])
    return out.select(
        "proj_id", "point_id", "position", "type", "hole_depth", "location", "remarks", "start_date",
        "end_date", "logged_by", "driller", "driller_lookup", "rig", "grid", "status")


def hole_types(lookups: DataFrame) -> DataFrame:
    rows = lookups.where(
        (F.col("lut_name") == "LUT_HoleType") & F.col("value").isNotNull() & (F.trim("value") != ""))
    w = Window.partitionBy("lut_name").orderBy(null_sort("sort"), "value", "entry_id")
    return rows.select(F.row_number().over(w).cast("int").alias("position"), "value", "description")


# Codes and descriptions of the hole types that forms offer where no lookup names any.
BUILT_IN_HOLE_TYPES = [
    ("RC", "Rotary cored"),
    ("RO", "Rotary open hole"),
    ("CP", "Cable percussion (shell and auger)"),
    ("SCP", "Static cone penetrometer"),
    ("TP", "Trial pit/trench"),
    ("WS", "Window sampler"),
]


def offered_hole_types(lookups: DataFrame) -> DataFrame:
    """The hole types of the lookup, or the built-in ones where it has none."""
    found = hole_types(lookups)
    if not found.isEmpty():
        return found
    rows = [(place, *row) for place, row in enumerate(BUILT_IN_HOLE_TYPES, 1)]
    return lookups.sparkSession.createDataFrame(rows, "position int, value string, description string")


def effective_k(k) -> int:
    """Lookup size: 1 to 1000; larger means 1000; missing or invalid means 200."""
    try:
        n = int(k) if not isinstance(k, bool) and float(k) == int(k) else None
    except (TypeError, ValueError):
        n = None
    if n is None or n < 1:
        return DEFAULT_K
    return min(n, MAX_K)


def lookup_values(lookups: DataFrame, tenant: str = DEFAULT_TENANT, k=DEFAULT_K,
                  names: list[str] | None = None) -> DataFrame:
    """First k entries of each code lookup, tenant-scoped where per tenant."""
    k = effective_k(k)
    rows = lookups.where((F.col("lut_name") != "LUT_MoistureType") & F.col("value").isNotNull())
    if names is not None:
        rows = rows.where(F.col("lut_name").isin(*names))
    rows = rows.where(~F.col("lut_name").isin(*TENANT_LOOKUPS) | (F.col("clnt_id") == tenant))
    w = Window.partitionBy("lut_name").orderBy(null_sort("sort"), "value", "entry_id")
    ranked = rows.select(
        "lut_name", F.row_number().over(w).cast("int").alias("position"), "value",
        F.coalesce("description", "label").alias("description"), "sort")
    return ranked.where(F.col("position") <= k)


def point_field_lookups(lookups: DataFrame, tenant: str = DEFAULT_TENANT) -> DataFrame:
    """The five lookups a point form needs, tagged by form field, 200 rows each."""
    field = F.create_map(*[x for f, lut in POINT_FORM_LOOKUPS for x in (F.lit(lut), F.lit(f))])
    vals = lookup_values(lookups, tenant, DEFAULT_K, [lut for _, lut in POINT_FORM_LOOKUPS])
    return vals.select(field[F.col("lut_name")].alias("field"), "position", "value", "description", "sort")


def sample_size(n) -> int:
    try:
        v = int(n) if not isinstance(n, bool) and float(n) == int(n) else 0
    except (TypeError, ValueError):
        v = 0
    return max(0, min(v, MAX_SAMPLE))


def table_sample(df: DataFrame, keys: list[str], n=0) -> DataFrame:
    """The first n rows by key, at most 100; none by default."""
    return df.orderBy(*keys).limit(sample_size(n))


def lookup_usage(boreholes: DataFrame, lookups: DataFrame) -> DataFrame:
    """Uses of each point lookup value by master points, known or not."""
    fields = F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c, _, _ in POINT_FIELD_LOOKUPS]))
    used = boreholes.select("clnt_id", fields.alias("f")).select("clnt_id", "f.field", "f.value")
    counts = used.where(F.col("value").isNotNull()).groupBy("clnt_id", "field", "value").agg(
        F.count(F.lit(1)).alias("uses"))
    lut_field = F.create_map(*[x for c, lut, _ in POINT_FIELD_LOOKUPS for x in (F.lit(lut), F.lit(c))])
    per_tenant = F.col("lut_name").isin(*[lut for _, lut, t in POINT_FIELD_LOOKUPS if t])
    codes = lookups.where(F.col("value").isNotNull()).select(
        lut_field[F.col("lut_name")].alias("field"),
        F.when(per_tenant, F.col("clnt_id")).alias("scope"),
        per_tenant.alias("per_tenant"),
        F.col("value"),
    ).where(F.col("field").isNotNull()).distinct().withColumn("known", F.lit(True)).alias("k")
    c = counts.alias("c")
    cond = (
        (F.col("c.field") == F.col("k.field")) & (F.col("c.value") == F.col("k.value"))
        & (~F.col("k.per_tenant") | (F.col("k.scope") == F.col("c.clnt_id")))
    )
    j = c.join(codes, cond, "left")
    return j.select("c.clnt_id", "c.field", "c.value", "c.uses",
                    F.coalesce(F.col("k.known"), F.lit(False)).alias("known"))


def lookup_discovery(lookups: DataFrame) -> DataFrame:
    """Per lookup: which of value, description, label, sort and tenant it uses."""
    agg = lookups.groupBy("lut_name").agg(
        F.bool_or(F.col("value").isNotNull()).alias("has_value"),
        F.bool_or(F.col("description").isNotNull()).alias("has_description"),
        F.bool_or(F.col("label").isNotNull()).alias("has_label"),
        F.bool_or(F.col("sort").isNotNull()).alias("has_sort"),
        F.bool_or(F.col("clnt_id").isNotNull()).alias("has_tenant"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.select(
        "lut_name", (F.col("lut_name").startswith("LUT_") | F.col("has_value")).alias("is_lookup"),
        "has_value", "has_description", "has_label", "has_sort", "has_tenant", "rows")


# ---------------------------------------------------------------- scans

POINT_API_COLUMNS = [
    ("proj_id", "PROJ_ID"), ("point_id", "POINT_ID"), ("type", "Type"), ("hole_depth", "HoleDepth"),
    ("location", "Location"), ("remarks", "Remarks"), ("status", "Status"), ("rig", "Rig"),
    ("driller_lookup", "DrillerLookup"), ("grid", "Grid"),
]


def relational_scan(boreholes: DataFrame, cache: DataFrame, source: str = "master",
                    tenant: str = DEFAULT_TENANT) -> DataFrame:
    """The tenant's points from the master, or the point cache, under API names."""
    if source not in ("master", "cache"):
        raise ValueError("source must be 'master' or 'cache'")
    rows = boreholes.where(F.col("clnt_id") == tenant) if source == "master" else cache
    return rows.select(*[
        (F.col(c).cast("double") if c == "hole_depth" else F.col(c)).alias(api) for c, api in POINT_API_COLUMNS])


# ---------------------------------------------------------------- jobs

def list_projects_job(spark: SparkSession, data_dir: str, tenant: str = DEFAULT_TENANT) -> DataFrame:
    """A tenant's master projects in project id order."""
    return list_projects(Tables(spark, data_dir).site_projects, tenant)


def list_points_job(spark: SparkSession, data_dir: str, tenant: str = DEFAULT_TENANT,
                    proj_id: str | None = None) -> DataFrame:
    """The master points of every project, or of one, in sort order."""
    return list_points(Tables(spark, data_dir).boreholes, tenant, proj_id)


def hole_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable hole-type codes in display order."""
    return hole_types(Tables(spark, data_dir).lookup_entries)


def lookup_values_job(spark: SparkSession, data_dir: str, tenant: str = DEFAULT_TENANT, k=DEFAULT_K) -> DataFrame:
    """First k entries of every code lookup."""
    return lookup_values(Tables(spark, data_dir).lookup_entries, tenant, k)


def point_field_lookups_job(spark: SparkSession, data_dir: str, tenant: str = DEFAULT_TENANT) -> DataFrame:
    """The five point-form lookups as one tagged list."""
    return point_field_lookups(Tables(spark, data_dir).lookup_entries, tenant)


def table_sample_job(spark: SparkSession, data_dir: str, table: str = "boreholes", n=0) -> DataFrame:
    """Up to n rows of a table in key order; none by default."""
    return table_sample(Tables(spark, data_dir).__getattr__(table), TABLE_KEYS[table], n)


def lookup_usage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each point lookup value is used, and whether the lookup knows it."""
    t = Tables(spark, data_dir)
    return lookup_usage(t.boreholes, t.lookup_entries)


def lookup_discovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code lookups and the fields each one uses."""
    return lookup_discovery(Tables(spark, data_dir).lookup_entries)


def relational_scan_job(spark: SparkSession, data_dir: str, source: str = "master",
                        tenant: str = DEFAULT_TENANT) -> DataFrame:
    """The tenant's points from the chosen store under the application's names."""
    t = Tables(spark, data_dir)
    return relational_scan(t.boreholes, t.cached_points, source, tenant)
