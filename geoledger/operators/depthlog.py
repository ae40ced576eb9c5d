"""Logs of one hole lined up by depth: composite logs, water strikes and open holes.

What lies at a depth is found by equi-joins on point and depth bin, and neighbours along
a hole by running scans over range partitions, so a hole with a very long log spreads
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger.functions.text import alias_value, loose_json, loose_number
from geoledger.operators.positions import ranged, scan_preceding
from geoledger.operators.quality import DEPTH_BIN_M, POINT, depth_bins
from geoledger.operators.readback import DEFAULT_TENANT
from geoledger.sources.tables import Tables

HOLE = ["proj_id", "point_id"]
FINISHED = ("complete", "abandoned")


def with_bins(intervals: DataFrame) -> DataFrame:
    """Intervals that have a thickness, once for each depth bin that they touch."""
    return intervals.where(F.col("base") > F.col("top")).withColumn(
        "bin", F.explode(depth_bins(F.col("top"), F.col("base"), DEPTH_BIN_M)))


def bin_of(depth: str) -> Column:
    return F.floor(F.col(depth) / DEPTH_BIN_M).cast("bigint")


def innermost() -> Column:
    """Sorts the interval that counts, of several at one depth, last: the greatest top, then the smallest base."""
    return F.struct(F.col("top"), (-F.col("base")).alias("up"))


def composite_log(geology: DataFrame, core: DataFrame, spt: DataFrame) -> DataFrame:
    """One row per depth slice of a point between neighbouring tops and bases of its strata and core runs.

    Slices that neither covers give no row. Penetration tests count in the slice that their top
    lies in. A point that has only such tests gives no rows. Strata and runs without thickness are ignored.
    """
    intervals = [*POINT, "top", "base"]
    strata = geology.dropDuplicates(intervals).select(
        *intervals, F.lit(True).alias("is_soil"), F.struct("legend", "description").alias("soil"))
    runs = core.dropDuplicates(intervals).select(
        *intervals, F.lit(False).alias("is_soil"), F.struct("tcr", "scr", "rqd").alias("rock"))
    logged = strata.unionByName(runs, allowMissingColumns=True).where(F.col("base") > F.col("top"))

    # Cuts and tests in order of depth: the cut before a cut starts its slice, the one before a test holds the test.
    cuts = logged.select(*POINT, F.explode(F.array("top", "base")).alias("cut")).distinct()
    tests = spt.dropDuplicates([*POINT, "top"]).select(*POINT, F.col("top").alias("depth"), "n_value")
    marks = cuts.withColumn("depth", F.col("cut")).unionByName(tests, allowMissingColumns=True)
    order = [F.col("depth").asc(), F.col("cut").asc_nulls_last()]
    marks = scan_preceding(ranged(marks, POINT, order), POINT, order, [("slice_top", "max", "cut", False)])
    marks = marks.where(F.col("slice_top").isNotNull())
    slices = marks.where(F.col("cut").isNotNull()).select(*POINT, "slice_top", F.col("cut").alias("slice_base"))
    counted = marks.where(F.col("cut").isNull()).groupBy(*POINT, "slice_top").agg(
        F.count(F.lit(1)).alias("spt_count"), F.max("n_value").alias("max_n"))

    covers = (F.col("top") <= F.col("slice_top")) & (F.col("base") > F.col("slice_top"))
    covered = slices.withColumn("bin", bin_of("slice_top")).join(with_bins(logged), [*POINT, "bin"]).where(covers)
    is_soil = F.col("is_soil")
    log = covered.groupBy(*POINT, "slice_top", "slice_base").agg(
        F.count_if(is_soil).alias("layers"),
        F.max_by("soil", F.when(is_soil, innermost())).alias("soil"),
        F.max_by("rock", F.when(~is_soil, innermost())).alias("rock"))
    return log.join(counted, [*POINT, "slice_top"], "left").select(
        *POINT, "slice_top", "slice_base", "layers", "soil.legend", "soil.description", "rock.tcr", "rock.scr",
        "rock.rqd", F.coalesce("spt_count", F.lit(0)).cast("bigint").alias("spt_count"), "max_n")


def groundwater_strikes(ledger: DataFrame, geology: DataFrame, tenant: str = DEFAULT_TENANT) -> DataFrame:
    """Groundwater strikes of the ledger with the rise of the water and the stratum that was struck.

    Strikes without a readable depth, or at points without strata there, have no legend or description.
    """
    v = F.col("v")
    water = ledger.where(F.col("record_type") == "water").dropDuplicates(["record_id"])
    strikes = water.withColumn("v", loose_json("payload")).select(
        "record_id", F.trim("proj_id").alias("proj_id"), F.trim("point_id").alias("point_id"),
        F.round(loose_number(alias_value(v, "strike_depth")), 2).alias("strike_m"),
        F.round(loose_number(alias_value(v, "rose_to")), 2).alias("rose_to_m"),
        loose_number(alias_value(v, "minutes")).alias("minutes"))
    strata = with_bins(geology.where(F.col("clnt_id") == tenant).select(*HOLE, "top", "base", "legend", "description"))
    struck = F.col("strike_m").between(F.col("top"), F.col("base")) & (F.col("strike_m") < F.col("base"))
    found = strikes.select("record_id", *HOLE, "strike_m", bin_of("strike_m").alias("bin")).join(
        strata, [*HOLE, "bin"]).where(struck)
    soil = found.groupBy("record_id").agg(F.max_by(F.struct("legend", "description"), innermost()).alias("soil"))
    return strikes.join(soil, "record_id", "left").select(
        "record_id", *HOLE, "strike_m", "rose_to_m",
        F.round(F.col("strike_m") - F.col("rose_to_m"), 2).alias("rise_m"), "minutes", "soil.legend", "soil.description")


def unsealed_holes(boreholes: DataFrame, ledger: DataFrame, tenant: str = DEFAULT_TENANT) -> DataFrame:
    """Depth ranges of complete and abandoned holes that no backfill record covers.

    Backfill that lacks a depth, or has no thickness, covers nothing. Holes without a depth are ignored.
    """
    finished = F.lower(F.trim("status")).isin(*FINISHED) & (F.col("hole_depth") > 0)
    holes = boreholes.where((F.col("clnt_id") == tenant) & finished).dropDuplicates(HOLE).select(*HOLE, "hole_depth")
    v = F.col("v")
    backfill = ledger.where(F.col("record_type") == "backfill").withColumn("v", loose_json("payload")).select(
        F.trim("proj_id").alias("proj_id"), F.trim("point_id").alias("point_id"),
        F.round(loose_number(alias_value(v, "TOP", "top")), 2).alias("top"),
        F.round(loose_number(alias_value(v, "BASE", "base")), 2).alias("base")).where(F.col("base") > F.col("top"))
    depth = "decimal(6,2)"
    inside = backfill.join(holes, HOLE).where((F.col("base") > 0) & (F.col("top") < F.col("hole_depth"))).select(
        *HOLE, F.greatest("top", F.lit(0.0)).cast(depth).alias("top"),
        F.least("base", F.col("hole_depth").cast("double")).cast(depth).alias("base"))
    # The mouth and the end of each hole close the first and the last gap.
    ends = holes.select(*HOLE, F.explode(F.array(F.lit(0).cast(depth), F.col("hole_depth").cast(depth))).alias("top"))
    sealed = inside.unionByName(ends.withColumn("base", F.col("top"))).distinct()
    order = [F.col("top").asc(), F.col("base").asc()]
    scanned = scan_preceding(ranged(sealed, HOLE, order), HOLE, order, [("sealed_to", "max", "base", False)])
    return scanned.where(F.col("top") > F.col("sealed_to")).select(
        *HOLE, F.col("sealed_to").alias("top"), F.col("top").alias("base"),
        (F.col("top") - F.col("sealed_to")).cast(depth).alias("open_m"))


def composite_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strata, core runs and penetration tests of every point in one log by depth."""
    t = Tables(spark, data_dir)
    return composite_log(t.geology_intervals, t.core_runs, t.spt_tests)


def groundwater_strikes_job(spark: SparkSession, data_dir: str, tenant: str = DEFAULT_TENANT) -> DataFrame:
    """Groundwater strikes logged in the field and the strata that they came from."""
    t = Tables(spark, data_dir)
    return groundwater_strikes(t.job_records, t.geology_intervals, tenant)


def unsealed_holes_job(spark: SparkSession, data_dir: str, tenant: str = DEFAULT_TENANT) -> DataFrame:
    """Parts of finished holes that are still open."""
    t = Tables(spark, data_dir)
    return unsealed_holes(t.boreholes, t.job_records, tenant)
