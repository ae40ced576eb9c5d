"""Master depth records presented as application records.

The field app shows geology intervals, SPT tests and core runs of the master
tables in the same shape as records it synced itself: a synthetic record id
built from the natural key, depths as numbers, text trimmed with blanks as null,
and a position per point in depth order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger.functions.recovery import recovery_mm, recovery_pct
from geoledger.functions.text import clean_text, iso_utc_millis, shortest_decimal
from geoledger.operators.positions import number_rows
from geoledger.sources.tables import Tables

DEFAULT_TENANT = "TN001"
# Penetration of one SPT increment when none is recorded, in millimetres.
DEFAULT_INCREMENT_MM = 75


def of_point(df: DataFrame, point: tuple[str, str] | None) -> DataFrame:
    """Rows of one (proj_id, point_id), or all rows without one."""
    if point is None:
        return df
    return df.where((F.col("proj_id") == point[0]) & (F.col("point_id") == point[1]))


def tenant_rows(df: DataFrame, tenant: str, point: tuple[str, str] | None = None) -> DataFrame:
    """Rows of one tenant, optionally of one (proj_id, point_id)."""
    return of_point(df.where(F.col("clnt_id") == tenant), point)


def record_id(prefix: str, *depths: str) -> Column:
    parts = [F.col("proj_id"), F.col("point_id")] + [shortest_decimal(d) for d in depths]
    return F.concat(F.lit(prefix), F.concat_ws("_", *parts))


def geology_records(geology: DataFrame) -> DataFrame:
    """Unnumbered geology records; the caller filters and orders them."""
    return geology.select(
        "proj_id",
        "point_id",
        record_id("geo_", "top", "base").alias("record_id"),
        F.col("top").cast("double").alias("top"),
        F.col("base").cast("double").alias("base"),
        clean_text("description").alias("description"),
        clean_text("remarks").alias("remarks"),
        clean_text("moisture_condition").alias("moisture_condition"),
        clean_text("legend").alias("material"),
        F.lit("soil").alias("mode"),
    )


def geology_readback(geology: DataFrame, tenant: str = DEFAULT_TENANT, point=None) -> DataFrame:
    rows = geology_records(tenant_rows(geology, tenant, point))
    return number_rows(rows, ["proj_id", "point_id"], [F.col("top").asc(), F.col("base").asc()]).select(
        "proj_id", "point_id", "position", "record_id", "top", "base", "description",
        "remarks", "moisture_condition", "material", "mode",
    )


def penetration(incr: str) -> Column:
    value = F.col(incr).cast("int")
    return F.when(value.isNull() | (value == 0), F.lit(DEFAULT_INCREMENT_MM)).otherwise(value)


def spt_records(spt: DataFrame) -> DataFrame:
    return spt.select(
        "proj_id",
        "point_id",
        record_id("spt_", "top").alias("record_id"),
        F.col("top").cast("double").alias("top"),
        F.col("base").cast("double").alias("base"),
        clean_text("type").alias("type"),
        F.col("n_value"),
        F.when(F.col("n_value").isNull(), 1).otherwise(0).cast("int").alias("refusal"),
        F.array(*[F.col(f"blow{i}").cast("int") for i in range(1, 7)]).alias("blows"),
        F.array(*[penetration(f"incr{i}") for i in range(1, 7)]).alias("penetration"),
        clean_text("standard").alias("standard"),
        clean_text("remarks").alias("remarks"),
        recovery_mm(F.col("remarks")).alias("recovery_mm"),
        recovery_pct(F.col("remarks")).alias("recovery_pct"),
    )


def spt_readback(spt: DataFrame, tenant: str = DEFAULT_TENANT, point=None) -> DataFrame:
    rows = spt_records(tenant_rows(spt, tenant, point))
    return number_rows(rows, ["proj_id", "point_id"], [F.col("top").asc()]).select(
        "proj_id", "point_id", "position", "record_id", "top", "base", "type", "n_value",
        "refusal", "blows", "penetration", "standard", "remarks", "recovery_mm", "recovery_pct",
    )


def core_records(core: DataFrame) -> DataFrame:
    return core.select(
        "proj_id",
        "point_id",
        record_id("core_", "top", "base").alias("record_id"),
        F.concat_ws("_", "proj_id", "point_id").alias("job_key"),
        F.col("top").cast("double").alias("top"),
        F.col("base").cast("double").alias("base"),
        "tcr",
        "scr",
        "rqd",
        clean_text("remarks").alias("remarks"),
        "diameter",
        iso_utc_millis("drill_time").alias("drill_time"),
        "drivability",
        F.col("thickness").cast("double").alias("thickness"),
        F.col("tcr_calc").cast("double").alias("tcr_calc"),
        F.col("tcr_length").cast("double").alias("tcr_length"),
        F.col("scr_length").cast("double").alias("scr_length"),
        F.col("rqd_length").cast("double").alias("rqd_length"),
        F.lit(None).cast("string").alias("method"),
    )


def core_readback(core: DataFrame, tenant: str = DEFAULT_TENANT, point=None) -> DataFrame:
    rows = core_records(tenant_rows(core, tenant, point))
    return number_rows(rows, ["proj_id", "point_id"], [F.col("top").asc(), F.col("base").asc()]).select(
        "proj_id", "point_id", "position", "record_id", "job_key", "top", "base", "tcr", "scr",
        "rqd", "remarks", "diameter", "drill_time", "drivability", "thickness", "tcr_calc",
        "tcr_length", "scr_length", "rqd_length", "method",
    )


def geology_readback_job(spark: SparkSession, data_dir: str, tenant: str = DEFAULT_TENANT,
                         point: tuple[str, str] | None = None) -> DataFrame:
    """Master geology intervals of a tenant, or of one of its points, as application records."""
    return geology_readback(Tables(spark, data_dir).geology_intervals, tenant, point)


def spt_readback_job(spark: SparkSession, data_dir: str, tenant: str = DEFAULT_TENANT,
                     point: tuple[str, str] | None = None) -> DataFrame:
    """Master SPT tests of a tenant or point with blow and penetration arrays and recovery."""
    return spt_readback(Tables(spark, data_dir).spt_tests, tenant, point)


def core_readback_job(spark: SparkSession, data_dir: str, tenant: str = DEFAULT_TENANT,
                      point: tuple[str, str] | None = None) -> DataFrame:
    """Master core runs of a tenant, or of one of its points, as application records."""
    return core_readback(Tables(spark, data_dir).core_runs, tenant, point)


def extract_sample_recovery(spt: DataFrame) -> DataFrame:
    """Stated sample recovery of every SPT test (all tenants)."""
    return spt.select(
        "clnt_id", "proj_id", "point_id", "top",
        recovery_mm(F.col("remarks")).alias("recovery_mm"),
        recovery_pct(F.col("remarks")).alias("recovery_pct"))


def extract_sample_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample recovery length and percentage read from SPT remarks."""
    return extract_sample_recovery(Tables(spark, data_dir).spt_tests)
