"""Log quality checks and per-point, per-project summaries of the master tables.

Interval pairs are found with a depth-binned equi-join instead of a per-point
self-join: each interval is listed under the fixed-size depth bins it touches,
candidates meet only within a bin, and a pair is emitted once, in the bin where
its overlap starts. A deep borehole with many intervals is thus split by depth
over many tasks. Summaries aggregate each fact table per key first (partial,
map-side aggregation) and join the small results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger.functions.text import alias_value, clean_text, loose_json, loose_number
from geoledger.operators.positions import number_rows, ranged, scan_preceding
from geoledger.operators.readback import DEFAULT_TENANT
from geoledger.sources.tables import Tables

POINT = ["clnt_id", "proj_id", "point_id"]
# Depth bin of the interval join, in metres.
DEPTH_BIN_M = 1.0
# Assumed SPT drive length below the test top when no base is recorded, in metres.
SPT_DRIVE_M = 0.45


def depth_bins(lo: Column, hi: Column, bin_m: float) -> Column:
    return F.sequence(F.floor(lo / bin_m).cast("bigint"), F.floor(hi / bin_m).cast("bigint"))


def interval_overlaps(geology: DataFrame, bin_m: float = DEPTH_BIN_M) -> DataFrame:
    """Pairs of distinct intervals of one point whose depth ranges overlap."""
    iv = geology.select(*POINT, "top", "base").dropDuplicates()
    lo = F.least("top", "base")
    hi = F.greatest("top", "base")
    binned = iv.withColumn("bin", F.explode(depth_bins(lo, hi, bin_m)))
    a = binned.alias("a")
    b = binned.alias("b")
    ta, ba, tb, bb = (F.col("a.top"), F.col("a.base"), F.col("b.top"), F.col("b.base"))
    start = F.greatest(F.least(ta, ba), F.least(tb, bb))
    cond = (
        (F.col("a.clnt_id") == F.col("b.clnt_id"))
        & (F.col("a.proj_id") == F.col("b.proj_id"))
        & (F.col("a.point_id") == F.col("b.point_id"))
        & (F.col("a.bin") == F.col("b.bin"))
        & ((ta < tb) | ((ta == tb) & (ba < bb)))
        & (ta < bb) & (tb < ba)
        & (F.col("a.bin") == F.floor(start / bin_m))
    )
    pairs = a.join(b, cond, "inner")
    return pairs.select(
        F.col("a.clnt_id").alias("clnt_id"), F.col("a.proj_id").alias("proj_id"),
        F.col("a.point_id").alias("point_id"),
        ta.alias("top_a"), ba.alias("base_a"), tb.alias("top_b"), bb.alias("base_b"),
        (F.least(ba, bb) - F.greatest(ta, tb)).cast("decimal(6,2)").alias("overlap_m"),
    )


def geology_gaps(geology: DataFrame) -> DataFrame:
    """Unlogged ranges between consecutive intervals of each point.

    The deepest base above each interval is a running maximum computed with the
    skew-safe ranged scan, so a point with a very long log spreads over tasks.
    """
    order = [F.col("top").asc(), F.col("base").asc()]
    iv = ranged(geology.select(*POINT, "top", "base").dropDuplicates(), POINT, order)
    deepest = scan_preceding(iv, POINT, order, [("prev_base", "max", "base", False)])
    gaps = deepest.where(F.col("top") > F.col("prev_base"))
    return gaps.select(
        *POINT, F.col("prev_base").alias("gap_top"), F.col("top").alias("gap_base"),
        (F.col("top") - F.col("prev_base")).cast("decimal(6,2)").alias("gap_m"),
    )


def stratum_sequence_merge(geology: DataFrame) -> DataFrame:
    """Consecutive intervals of one legend merged into continuous strata.

    An interval continues the current stratum when its legend equals the
    previous interval's legend (both non-null) and its top is not below the
    deepest base of the stratum so far; otherwise it starts a new stratum.
    Within a run of one legend the stratum's base is the run's running maximum,
    so the strata follow from four running scans: the previous legend, the run
    number, the deepest base earlier in the run and the stratum number.
    """
    order = [F.col("top").asc(), F.col("base").asc()]
    iv = geology.select(*POINT, "top", "base", "legend").dropDuplicates([*POINT, "top", "base"])
    runs = scan_preceding(ranged(iv, POINT, order), POINT, order, [("_prev_legend", "prev", "legend", False)])
    new_run = F.col("legend").isNull() | F.col("_prev_legend").isNull() | (F.col("legend") != F.col("_prev_legend"))
    runs = runs.withColumn("_new_run", F.when(new_run, 1).otherwise(0))
    runs = scan_preceding(runs, POINT, order, [("_run", "sum", "_new_run", True)])
    in_run = [*POINT, "_run"]
    runs = scan_preceding(runs, in_run, order, [("_run_base", "max", "base", False)])
    starts = F.col("_run_base").isNull() | (F.col("top") > F.col("_run_base"))
    runs = runs.withColumn("_start", F.when(starts, 1).otherwise(0))
    strata = scan_preceding(runs, in_run, order, [("_stratum", "sum", "_start", True)])
    return strata.groupBy(*POINT, "_run", "_stratum").agg(
        F.min("top").alias("top"), F.max("base").alias("base"), F.first("legend").alias("legend"),
        F.count(F.lit(1)).alias("intervals"),
    ).select(*POINT, "top", "base", "legend", "intervals")


def _unique_points(boreholes: DataFrame) -> DataFrame:
    return boreholes.dropDuplicates(POINT)


def depth_beyond_hole(boreholes: DataFrame, geology: DataFrame, spt: DataFrame, core: DataFrame) -> DataFrame:
    """Master depth records that reach below their point's hole depth."""
    holes = _unique_points(boreholes).where(F.col("hole_depth").isNotNull()).select(*POINT, "hole_depth")
    recs = (
        geology.select(F.lit("geology").alias("record_type"), *POINT, "top", F.col("base").cast("decimal(6,2)").alias("lowest"))
        .unionByName(spt.select(
            F.lit("spt").alias("record_type"), *POINT, "top",
            F.coalesce(F.col("base"), F.col("top") + F.lit(SPT_DRIVE_M)).cast("decimal(6,2)").alias("lowest")))
        .unionByName(core.select(F.lit("core").alias("record_type"), *POINT, "top", F.col("base").cast("decimal(6,2)").alias("lowest")))
    )
    j = recs.join(holes, POINT)
    return j.where(F.col("lowest") > F.col("hole_depth")).select(
        "record_type", *POINT, "top", "lowest", "hole_depth",
        (F.col("lowest") - F.col("hole_depth")).cast("decimal(6,2)").alias("excess_m"))


def borehole_log_summary(boreholes: DataFrame, geology: DataFrame, spt: DataFrame, core: DataFrame) -> DataFrame:
    """Per master point: record counts, logged thickness, mean N and recovery."""
    g = geology.groupBy(*POINT).agg(
        F.count(F.lit(1)).alias("geology_n"),
        F.sum(F.when(F.col("base") > F.col("top"), F.col("base") - F.col("top"))).alias("_logged"),
        F.max("base").alias("_g_max"))
    s = spt.groupBy(*POINT).agg(
        F.count(F.lit(1)).alias("spt_n"), F.avg("n_value").alias("mean_n"),
        F.count_if(F.col("n_value").isNull()).alias("refusals"), F.max("top").alias("_s_max"))
    c = core.groupBy(*POINT).agg(
        F.count(F.lit(1)).alias("core_n"), F.avg("tcr").alias("mean_tcr"), F.avg("rqd").alias("mean_rqd"),
        F.max("base").alias("_c_max"))
    j = boreholes.select(*POINT).join(g, POINT, "left").join(s, POINT, "left").join(c, POINT, "left")
    return j.select(
        *POINT,
        F.coalesce("geology_n", F.lit(0)).cast("bigint").alias("geology_n"),
        F.coalesce("spt_n", F.lit(0)).cast("bigint").alias("spt_n"),
        F.coalesce("core_n", F.lit(0)).cast("bigint").alias("core_n"),
        F.coalesce(F.col("_logged"), F.lit(0)).cast("decimal(16,2)").alias("logged_m"),
        "mean_n",
        F.coalesce("refusals", F.lit(0)).cast("bigint").alias("refusals"),
        "mean_tcr", "mean_rqd",
        F.greatest("_g_max", "_s_max", "_c_max").cast("decimal(5,2)").alias("max_depth"),
    )


def project_progress(projects: DataFrame, boreholes: DataFrame, ledger: DataFrame,
                     tenant: str = DEFAULT_TENANT) -> DataFrame:
    """Per project of a tenant: points, completed points, drilled metres, ledger activity."""
    p = projects.where(F.col("clnt_id") == tenant).select("clnt_id", "proj_id", "proj_name")
    pts = boreholes.where(F.col("clnt_id") == tenant).groupBy("clnt_id", "proj_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.count_if(F.lower(F.trim("status")) == "complete").alias("complete"),
        F.sum("hole_depth").alias("_drilled"))
    led = ledger.groupBy(F.trim("proj_id").alias("proj_id")).agg(
        F.count(F.lit(1)).alias("ledger_records"), F.max("updated_at").alias("last_synced_at"))
    j = p.join(pts, ["clnt_id", "proj_id"], "left").join(led, "proj_id", "left")
    return j.select(
        "proj_id", "proj_name",
        F.coalesce("points", F.lit(0)).cast("bigint").alias("points"),
        F.coalesce("complete", F.lit(0)).cast("bigint").alias("complete"),
        F.coalesce(F.col("_drilled"), F.lit(0)).cast("decimal(16,2)").alias("drilled_m"),
        F.coalesce("ledger_records", F.lit(0)).cast("bigint").alias("ledger_records"),
        "last_synced_at")


def spt_depth_profile(spt: DataFrame) -> DataFrame:
    """Per project and 5 m band: tests, refusals, mean and maximum N-value."""
    band = (F.floor(F.col("top") / 5) * 5).cast("int")
    return spt.groupBy("clnt_id", "proj_id", band.alias("band_top")).agg(
        F.count(F.lit(1)).alias("tests"),
        F.count_if(F.col("n_value").isNull()).alias("refusals"),
        F.avg("n_value").alias("mean_n"),
        F.max("n_value").alias("max_n"))


def core_quality_by_point(core: DataFrame) -> DataFrame:
    """Per point: runs, cored metres and length-weighted TCR, SCR and RQD."""
    length = F.col("base") - F.col("top")
    pos = length > 0

    def weighted(c: str) -> Column:
        ok = pos & F.col(c).isNotNull()
        return (F.sum(F.when(ok, F.col(c) * length)) / F.sum(F.when(ok, length))).cast("double").alias(f"w_{c}")

    return core.groupBy(*POINT).agg(
        F.count(F.lit(1)).alias("runs"),
        F.coalesce(F.sum(F.when(pos, length)), F.lit(0)).cast("decimal(16,2)").alias("cored_m"),
        weighted("tcr"), weighted("scr"), weighted("rqd"))


# ---------------------------------------------------------------- ledger versus master

# Payload keys of each depth record type: top aliases, base aliases.
DEPTH_ALIASES = {
    "geology": (("TOP", "top"), ("BASE", "base")),
    "spt": (("TOP", "top"), ("Base", "base")),
    "core": (("TOP", "top"), ("BASE", "base")),
}


def ledger_depth_records(ledger: DataFrame) -> DataFrame:
    """Ledger geology, SPT and core rows with cleansed ids and depths."""
    v = F.col("_v")
    rt = F.col("record_type")

    def pick(i: int) -> Column:
        expr = None
        for name, aliases in DEPTH_ALIASES.items():
            val = loose_number(alias_value(v, *aliases[i]))
            expr = F.when(rt == name, val) if expr is None else expr.when(rt == name, val)
        return expr

    parsed = ledger.where(rt.isin(*DEPTH_ALIASES)).withColumn("_v", loose_json("payload"))
    return parsed.select(
        "record_type", "record_id", "updated_at",
        clean_text("proj_id").alias("proj_id"), clean_text("point_id").alias("point_id"),
        pick(0).alias("top"), pick(1).alias("base"),
        clean_text(alias_value(v, "Description", "description")).alias("description"),
        clean_text(alias_value(v, "Remarks", "remarks")).alias("remarks"),
    )


def unsynced_ledger_records(ledger: DataFrame, geology: DataFrame, spt: DataFrame, core: DataFrame,
                            tenant: str = DEFAULT_TENANT) -> DataFrame:
    """Ledger depth records marked synced with no matching master row."""
    recs = ledger_depth_records(ledger).withColumn(
        "_top", F.round("top", 2).try_cast("decimal(5,2)")).withColumn(
        "_base", F.when(F.col("record_type") != "spt", F.round("base", 2).try_cast("decimal(5,2)")))
    keys = (
        geology.select(F.lit("geology").alias("record_type"), "clnt_id", "proj_id", "point_id", "top", "base")
        .unionByName(spt.select(F.lit("spt").alias("record_type"), "clnt_id", "proj_id", "point_id", "top",
                                F.lit(None).cast("decimal(5,2)").alias("base")))
        .unionByName(core.select(F.lit("core").alias("record_type"), "clnt_id", "proj_id", "point_id", "top", "base"))
    ).where(F.col("clnt_id") == tenant).drop("clnt_id").distinct()
    k = keys.alias("k")
    r = recs.alias("r")
    cond = (
        (F.col("r.record_type") == F.col("k.record_type")) & (F.col("r.proj_id") == F.col("k.proj_id"))
        & (F.col("r.point_id") == F.col("k.point_id")) & (F.col("r._top") == F.col("k.top"))
        & F.col("r._base").eqNullSafe(F.col("k.base"))
    )
    unmatched = r.join(k, cond, "left_anti")
    missing = F.col("top").isNull() | ((F.col("record_type") != "spt") & F.col("base").isNull())
    return unmatched.select(
        "record_type", "record_id", "proj_id", "point_id", "top", "base",
        F.when(missing, F.lit("depth_missing")).otherwise(F.lit("no_master_row")).alias("reason"))


def orphan_ledger_records(ledger: DataFrame, cache: DataFrame, boreholes: DataFrame,
                          tenant: str = DEFAULT_TENANT) -> DataFrame:
    """Ledger records whose point is in neither the point cache nor the master."""
    led = ledger.select("record_type", "record_id", "proj_id", "point_id",
                        F.trim("proj_id").alias("_tp"), F.trim("point_id").alias("_tq"))
    cached = cache.select(F.col("proj_id").alias("_cp"), F.col("point_id").alias("_cq")).distinct()
    master = boreholes.where(F.col("clnt_id") == tenant).select(
        F.col("proj_id").alias("_mp"), F.col("point_id").alias("_mq")).distinct()
    known_pairs = cached.select(F.col("_cp").alias("_kp"), F.col("_cq").alias("_kq")).unionByName(
        master.select(F.col("_mp").alias("_kp"), F.col("_mq").alias("_kq"))).distinct()
    step1 = led.join(cached, (F.col("proj_id") == F.col("_cp")) & (F.col("point_id") == F.col("_cq")), "left_anti")
    step2 = step1.join(known_pairs, (F.col("_tp") == F.col("_kp")) & (F.col("_tq") == F.col("_kq")), "left_anti")
    projs = master.select(F.col("_mp").alias("_kproj")).distinct().withColumn("project_known", F.lit(True))
    j = step2.join(projs, F.col("_tp") == F.col("_kproj"), "left")
    return j.select("record_type", "record_id", "proj_id", "point_id",
                    F.coalesce("project_known", F.lit(False)).alias("project_known"))


def ledger_master_drift(ledger: DataFrame, geology: DataFrame, tenant: str = DEFAULT_TENANT) -> DataFrame:
    """Owned geology fields where the latest ledger record differs from the master."""
    led = ledger_depth_records(ledger.where(F.col("record_type") == "geology")).select(
        "proj_id", "point_id",
        F.round("top", 2).try_cast("decimal(5,2)").alias("top"),
        F.round("base", 2).try_cast("decimal(5,2)").alias("base"),
        "updated_at", "record_id", "description", "remarks")
    key = ["proj_id", "point_id", "top", "base"]
    latest = led.where(F.col("top").isNotNull() & F.col("base").isNotNull()).groupBy(*key).agg(
        F.max_by(F.struct("description", "remarks"), F.struct("updated_at", "record_id")).alias("_l"))
    master = geology.where(F.col("clnt_id") == tenant).dropDuplicates(POINT + ["top", "base"]).select(
        *key, F.col("description").alias("_md"), F.col("remarks").alias("_mr"))
    j = latest.join(master, key)
    fields = F.explode(F.array(
        F.struct(F.lit("description").alias("field"), F.col("_l.description").alias("ledger_value"),
                 F.col("_md").alias("master_value")),
        F.struct(F.lit("remarks").alias("field"), F.col("_l.remarks").alias("ledger_value"),
                 F.col("_mr").alias("master_value"))))
    out = j.select(*key, fields.alias("f")).select(*key, "f.field", "f.ledger_value", "f.master_value")
    return out.where(~F.col("ledger_value").eqNullSafe(F.col("master_value")))


# ---------------------------------------------------------------- jobs

def interval_overlaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping pairs of master geology intervals within each point."""
    return interval_overlaps(Tables(spark, data_dir).geology_intervals)


def geology_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlogged depth ranges between consecutive geology intervals."""
    return geology_gaps(Tables(spark, data_dir).geology_intervals)


def stratum_sequence_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geology intervals merged into continuous strata of one legend."""
    return stratum_sequence_merge(Tables(spark, data_dir).geology_intervals)


def depth_beyond_hole_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth records below their point's recorded hole depth."""
    t = Tables(spark, data_dir)
    return depth_beyond_hole(t.boreholes, t.geology_intervals, t.spt_tests, t.core_runs)


def borehole_log_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per master point: counts, logged thickness, mean N-value and recovery."""
    t = Tables(spark, data_dir)
    return borehole_log_summary(t.boreholes, t.geology_intervals, t.spt_tests, t.core_runs)


def project_progress_job(spark: SparkSession, data_dir: str, tenant: str = DEFAULT_TENANT) -> DataFrame:
    """Per project: points by status, drilled metres and ledger activity."""
    t = Tables(spark, data_dir)
    return project_progress(t.site_projects, t.boreholes, t.job_records, tenant)


def spt_depth_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """SPT counts, refusals and N-values per project and 5 m depth band."""
    return spt_depth_profile(Tables(spark, data_dir).spt_tests)


def core_quality_by_point_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length-weighted core recovery and rock quality per point."""
    return core_quality_by_point(Tables(spark, data_dir).core_runs)


def unsynced_ledger_records_job(spark: SparkSession, data_dir: str, tenant: str = DEFAULT_TENANT) -> DataFrame:
    """Synced ledger depth records without a matching master row."""
    t = Tables(spark, data_dir)
    return unsynced_ledger_records(t.job_records, t.geology_intervals, t.spt_tests, t.core_runs, tenant)


def orphan_ledger_records_job(spark: SparkSession, data_dir: str, tenant: str = DEFAULT_TENANT) -> DataFrame:
    """Ledger records whose point is unknown to the cache and the master."""
    t = Tables(spark, data_dir)
    return orphan_ledger_records(t.job_records, t.cached_points, t.boreholes, tenant)


def ledger_master_drift_job(spark: SparkSession, data_dir: str, tenant: str = DEFAULT_TENANT) -> DataFrame:
    """Geology description and remarks that differ between ledger and master."""
    t = Tables(spark, data_dir)
    return ledger_master_drift(t.job_records, t.geology_intervals, tenant)


def spt_blow_check(spt: DataFrame) -> DataFrame:
    """SPT tests whose N-value differs from the blows of the 300 mm test drive.

    N is the blow count of the last four 75 mm increments (blows 3 to 6). Tests
    with all four blows recorded and a recorded N-value that differs are listed.
    """
    drive = F.col("blow3") + F.col("blow4") + F.col("blow5") + F.col("blow6")
    return spt.where(F.col("n_value").isNotNull() & drive.isNotNull() & (drive != F.col("n_value"))).select(
        *POINT, "top", "n_value", drive.cast("int").alias("drive_blows"),
        (F.col("n_value") - drive).cast("int").alias("difference"))


def core_recovery_order(core: DataFrame) -> DataFrame:
    """Core runs whose recoveries break TCR >= SCR >= RQD or exceed 100 %."""
    checks = F.array(
        F.when(F.col("scr") > F.col("tcr"), F.lit("scr_above_tcr")),
        F.when(F.col("rqd") > F.col("scr"), F.lit("rqd_above_scr")),
        F.when((F.col("tcr") > 100) | (F.col("scr") > 100) | (F.col("rqd") > 100), F.lit("above_100")))
    problems = F.filter(checks, lambda x: x.isNotNull())
    return core.select(*POINT, "top", "base", "tcr", "scr", "rqd", F.array_join(problems, ",").alias("problems")).where(
        F.col("problems") != "")


def spt_blow_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """SPT N-values that disagree with their recorded test-drive blows."""
    return spt_blow_check(Tables(spark, data_dir).spt_tests)


def core_recovery_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core runs with inconsistent total, solid and quality recoveries."""
    return core_recovery_order(Tables(spark, data_dir).core_runs)


def point_depth_consistency(boreholes: DataFrame, geology: DataFrame, spt: DataFrame, core: DataFrame) -> DataFrame:
    """Hole depth of each point against its deepest geology, SPT and core record.

    ``difference_m`` is positive when records reach below the hole and negative when
    they stop short of its end. Every point keeps its row, with nulls where it has no
    records or no hole depth.
    """
    depth = "decimal(6,2)"
    spt_end = F.coalesce(F.col("base"), F.col("top") + F.lit(SPT_DRIVE_M))
    ends = (
        geology.select(*POINT, F.col("base").cast(depth).alias("geology_m"))
        .unionByName(spt.select(*POINT, spt_end.cast(depth).alias("spt_m")), allowMissingColumns=True)
        .unionByName(core.select(*POINT, F.col("base").cast(depth).alias("core_m")), allowMissingColumns=True)
    )
    kinds = ["geology_m", "spt_m", "core_m"]
    deepest = ends.groupBy(*POINT).agg(*[F.max(k).alias(k) for k in kinds])
    return boreholes.select(*POINT, "hole_depth").join(deepest, POINT, "left").select(
        *POINT, "hole_depth", *kinds, F.greatest(*kinds).alias("deepest_m"),
        (F.greatest(*kinds) - F.col("hole_depth")).cast("decimal(7,2)").alias("difference_m"))


def stratum_thickness_by_legend(geology: DataFrame) -> DataFrame:
    """Number, total and mean thickness of the merged strata of each project and legend.

    Strata without a legend form one group per project; strata without thickness are ignored.
    """
    thickness = F.col("base") - F.col("top")
    return stratum_sequence_merge(geology).where(F.col("base") > F.col("top")).groupBy("clnt_id", "proj_id", "legend").agg(
        F.count(F.lit(1)).alias("strata"), F.countDistinct("point_id").alias("points"),
        F.sum(thickness).cast("decimal(16,2)").alias("total_m"),
        (F.sum(thickness).cast("double") / F.count(F.lit(1))).alias("mean_m"))


def sync_latency(ledger: DataFrame, uploads: DataFrame) -> DataFrame:
    """Delay between the creation of field records and their last sync, per device and day.

    A record's device is that of its last upload. Medians come from row positions, so
    a device with very many records does not gather in one task.
    """
    record = ["record_type", "record_id"]
    last = uploads.groupBy(*record).agg(F.max(F.struct("upload_id", "device_id")).alias("last"))
    delay = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("updated_at"))
    rows = ledger.join(last, record, "left").select(
        F.col("last.device_id").alias("device_id"), F.to_date("updated_at").alias("day"),
        F.col("created_at").isNull().alias("undated"), delay.alias("delay"))
    group = ["device_id", "day"]
    numbered = number_rows(rows, group, [F.col("delay").asc_nulls_last()])
    totals = numbered.groupBy(*group).agg(
        F.count(F.lit(1)).alias("records"), F.count_if("undated").alias("undated"), F.count("delay").alias("dated"),
        F.avg("delay").alias("mean"), F.max("delay").alias("most"))
    t, n = totals.alias("t"), numbered.select(*group, "position", "delay").alias("n")
    middle = F.col("n.position").between(F.floor((F.col("t.dated") + 1) / 2), F.floor(F.col("t.dated") / 2) + 1)
    same = F.col("t.device_id").eqNullSafe(F.col("n.device_id")) & F.col("t.day").eqNullSafe(F.col("n.day"))
    # At most two rows per group are left here.
    medians = n.join(t, same & middle).groupBy("n.device_id", "n.day").agg(F.avg("n.delay").alias("median")).alias("m")
    same = F.col("t.device_id").eqNullSafe(F.col("m.device_id")) & F.col("t.day").eqNullSafe(F.col("m.day"))
    return t.join(medians, same, "left").select(
        "t.device_id", "t.day", "t.records", "t.undated", (F.col("t.mean") / 1e6).alias("mean_delay_s"),
        (F.col("m.median") / 1e6).alias("median_delay_s"), (F.col("t.most") / 1e6).alias("max_delay_s"))


def point_depth_consistency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortfall or excess of each point's deepest record against its hole depth."""
    t = Tables(spark, data_dir)
    return point_depth_consistency(t.boreholes, t.geology_intervals, t.spt_tests, t.core_runs)


def stratum_thickness_by_legend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged thickness of each legend per project."""
    return stratum_thickness_by_legend(Tables(spark, data_dir).geology_intervals)


def sync_latency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long field records took to reach the ledger, per device and day."""
    t = Tables(spark, data_dir)
    return sync_latency(t.job_records, t.record_uploads)
