"""Validation of cleansed items against parents and lookups.

Each validator returns one row per input row with ``error``: the first rule the
row breaks, in a fixed order, or null. Parent and lookup checks are left joins
to distinct key sets, so the item side is never shuffled for a small lookup and
Adaptive Query Execution broadcasts whichever key set turns out small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger.operators.cleanse import (
    admitted_items,
    cleanse_core,
    cleanse_geology,
    cleanse_points,
    cleanse_spt,
)
from geoledger.operators.readback import DEFAULT_TENANT
from geoledger.sources.bodies import body_items
from geoledger.sources.tables import Tables

# Absolute depth from which a value no longer fits decimal(5,2).
DEPTH_LIMIT = 1000

# Point lookups: field of the point row, lookup name, whether it is per tenant.
POINT_LOOKUPS = [
    ("type", "LUT_HoleType", False, "type_unknown"),
    ("status", "LUT_HoleStatus", False, "status_unknown"),
    ("rig", "Rig", True, "rig_unknown"),
    ("driller_lookup", "DrillerLookup", True, "driller_unknown"),
    ("grid", "Grids", True, "grid_unknown"),
]


def lookup_codes(lookups: DataFrame, lut_name: str, tenant: str | None = None) -> DataFrame:
    """Distinct non-null values of one lookup, optionally of one tenant."""
    rows = lookups.where((F.col("lut_name") == lut_name) & F.col("value").isNotNull())
    if tenant is not None:
        rows = rows.where(F.col("clnt_id") == tenant)
    return rows.select("value").distinct()


def with_flag(df: DataFrame, keys: DataFrame, on: list[tuple[Column, str]], flag: str) -> DataFrame:
    """Add boolean ``flag``: whether the row's values occur in ``keys``.

    ``on`` pairs an expression over ``df`` with a column of ``keys``.
    """
    names = [f"_{flag}_{i}" for i in range(len(on))]
    k = keys.select(*[F.col(c).alias(n) for (_, c), n in zip(on, names)]).distinct()
    k = k.withColumn(flag, F.lit(True))
    cond = reduce(lambda a, b: a & b, [expr == F.col(n) for (expr, _), n in zip(on, names)])
    out = df.join(k, cond, "left").drop(*names)
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def tenant_points(boreholes: DataFrame, tenant: str) -> DataFrame:
    return boreholes.where(F.col("clnt_id") == tenant).select("proj_id", "point_id")


def tenant_projects(projects: DataFrame, tenant: str) -> DataFrame:
    return projects.where(F.col("clnt_id") == tenant).select("proj_id")


def first_error(rules: list[tuple[Column, str]]) -> Column:
    """The name of the first rule whose failure condition holds, else null."""
    expr = None
    for failed, name in rules:
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def out_of_range(*depths: str) -> Column:
    return reduce(
        lambda a, b: a | b, [F.abs(F.round(F.col(d), 2)) >= DEPTH_LIMIT for d in depths]
    )


def point_checks(points: DataFrame, projects: DataFrame, lookups: DataFrame, tenant: str) -> DataFrame:
    """Cleansed points with the flags of every point rule."""
    df = with_flag(points, tenant_projects(projects, tenant), [(F.col("proj_id"), "proj_id")], "_project_ok")
    for field, lut, per_tenant, _ in POINT_LOOKUPS:
        codes = lookup_codes(lookups, lut, tenant if per_tenant else None)
        df = with_flag(df, codes, [(F.col(field), "value")], f"_{field}_ok")
    return df


def point_error(df: DataFrame) -> Column:
    rules = [
        (F.col("proj_id").isNull() | F.col("point_id").isNull(), "ids_missing"),
        (~F.col("_project_ok"), "project_not_found"),
    ] + [
        (F.col(field).isNotNull() & ~F.col(f"_{field}_ok"), err)
        for field, _, _, err in POINT_LOOKUPS
    ]
    return first_error(rules)


def validate_points(points: DataFrame, projects: DataFrame, lookups: DataFrame,
                    tenant: str = DEFAULT_TENANT) -> DataFrame:
    checked = point_checks(points, projects, lookups, tenant)
    return checked.select("body_id", "position", "proj_id", "point_id", point_error(checked).alias("error"))


def _point_flag(df: DataFrame, boreholes: DataFrame, tenant: str) -> DataFrame:
    return with_flag(
        df,
        tenant_points(boreholes, tenant),
        [(F.col("proj_id"), "proj_id"), (F.col("point_id"), "point_id")],
        "_point_ok",
    )


def geology_error() -> Column:
    return first_error([
        (F.col("proj_id").isNull() | F.col("point_id").isNull(), "ids_missing"),
        (F.col("top").isNull() | F.col("base").isNull(), "depths_missing"),
        (F.col("base") <= F.col("top"), "base_not_above_top"),
        (~F.col("_point_ok"), "point_not_found"),
        (out_of_range("top", "base"), "depth_out_of_range"),
    ])


def with_geology_error(geology: DataFrame, boreholes: DataFrame, tenant: str = DEFAULT_TENANT) -> DataFrame:
    return _point_flag(geology, boreholes, tenant).withColumn("error", geology_error()).drop("_point_ok")


def validate_geology(geology: DataFrame, boreholes: DataFrame, tenant: str = DEFAULT_TENANT) -> DataFrame:
    return with_geology_error(geology, boreholes, tenant).select("body_id", "position", "error")


def with_spt_error(spt: DataFrame, boreholes: DataFrame, lookups: DataFrame,
                   tenant: str = DEFAULT_TENANT) -> DataFrame:
    df = _point_flag(spt, boreholes, tenant)
    df = with_flag(df, lookup_codes(lookups, "LUT_SptType"), [(F.col("type"), "value")], "_type_ok")
    err = first_error([
        (F.col("proj_id").isNull() | F.col("point_id").isNull(), "ids_missing"),
        (F.col("top").isNull(), "top_missing"),
        (~F.col("_point_ok"), "point_not_found"),
        (F.col("type").isNotNull() & ~F.col("_type_ok"), "spt_type_unknown"),
        (out_of_range("top"), "depth_out_of_range"),
    ])
    return df.withColumn("error", err).drop("_point_ok", "_type_ok")


def validate_spt(spt: DataFrame, boreholes: DataFrame, lookups: DataFrame,
                 tenant: str = DEFAULT_TENANT) -> DataFrame:
    return with_spt_error(spt, boreholes, lookups, tenant).select("body_id", "position", "error")


def with_core_error(core: DataFrame, boreholes: DataFrame, lookups: DataFrame,
                    tenant: str = DEFAULT_TENANT) -> DataFrame:
    df = _point_flag(core, boreholes, tenant)
    codes = lookup_codes(lookups, "LUT_CoreDrivability").select(
        F.col("value").try_cast("double").alias("code")
    ).where(F.col("code").isNotNull())
    df = with_flag(df, codes, [(F.col("drivability"), "code")], "_drive_ok")
    err = first_error([
        (F.col("proj_id").isNull() | F.col("point_id").isNull(), "ids_missing"),
        (F.col("top").isNull() | F.col("base").isNull(), "depths_missing"),
        (F.col("base") <= F.col("top"), "base_not_above_top"),
        (~F.col("_point_ok"), "point_not_found"),
        (F.col("drivability").isNotNull() & ~F.col("_drive_ok"), "drivability_unknown"),
        (out_of_range("top", "base"), "depth_out_of_range"),
    ])
    return df.withColumn("error", err).drop("_point_ok", "_drive_ok")


def validate_core(core: DataFrame, boreholes: DataFrame, lookups: DataFrame,
                  tenant: str = DEFAULT_TENANT) -> DataFrame:
    return with_core_error(core, boreholes, lookups, tenant).select("body_id", "position", "error")


# ---------------------------------------------------------------- jobs

def validate_points_job(spark: SparkSession, data_dir: str, tenant: str = DEFAULT_TENANT) -> DataFrame:
    """First broken rule of each point item against projects and point lookups."""
    t = Tables(spark, data_dir)
    return validate_points(cleanse_points(body_items(t.sync_bodies)), t.site_projects, t.lookup_entries, tenant)


def validate_geology_job(spark: SparkSession, data_dir: str, tenant: str = DEFAULT_TENANT) -> DataFrame:
    """First broken rule of each geology item."""
    t = Tables(spark, data_dir)
    geo = cleanse_geology(admitted_items(body_items(t.sync_bodies)))
    return validate_geology(geo, t.boreholes, tenant)


def validate_spt_job(spark: SparkSession, data_dir: str, tenant: str = DEFAULT_TENANT) -> DataFrame:
    """First broken rule of each SPT item, sampler type included."""
    t = Tables(spark, data_dir)
    spt = cleanse_spt(admitted_items(body_items(t.sync_bodies)))
    return validate_spt(spt, t.boreholes, t.lookup_entries, tenant)


def validate_core_job(spark: SparkSession, data_dir: str, tenant: str = DEFAULT_TENANT) -> DataFrame:
    """First broken rule of each core item, drivability included."""
    t = Tables(spark, data_dir)
    core = cleanse_core(admitted_items(body_items(t.sync_bodies)))
    return validate_core(core, t.boreholes, t.lookup_entries, tenant)
