"""Cheap estimates over whole tables: distinct counts, quantiles, frequent values.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries, both merged partially on the map side, so a hot project or legend
never has to be collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoledger.functions.text import strip_edges
from geoledger.operators.quality import DEPTH_BIN_M, POINT, depth_bins
from geoledger.sources.tables import Tables

QUANTILES = [0.25, 0.5, 0.75, 0.9]
# Greenwald-Khanna accuracy: rank error at most group size / accuracy.
QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.02


def approx_points_per_project(ledger: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per trimmed project: ledger rows, estimated distinct points, record types."""
    return ledger.groupBy(F.trim("proj_id").alias("proj_id")).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct(F.trim("point_id"), rsd).alias("approx_points"),
        F.countDistinct("record_type").alias("approx_types"))


def enclosing_legend(spt: DataFrame, geology: DataFrame, bin_m: float = DEPTH_BIN_M) -> DataFrame:
    """SPT rows (point, top, n_value) with the legend of the interval containing the top.

    Intervals are listed under the depth bins they span and tests meet them in
    their own bin, so the range condition top <= t < base is an equi-join on
    (point, bin) plus a condition. Among several matches the deepest top wins;
    tests without a containing interval get a null legend. Repeated rows keep
    their multiplicity.
    """
    g = geology.select(*POINT, F.col("top").alias("g_top"), F.col("base").alias("g_base"), "legend")
    g = g.where(F.col("g_base") > F.col("g_top")).withColumn(
        "bin", F.explode(depth_bins(F.col("g_top"), F.col("g_base"), bin_m)))
    tests = [*POINT, "top", "n_value"]
    s = spt.groupBy(*tests).agg(F.count(F.lit(1)).alias("_mult")).withColumn(
        "bin", F.floor(F.col("top") / bin_m).cast("bigint"))
    j = s.join(g, POINT + ["bin"], "left")
    inside = (F.col("g_top") <= F.col("top")) & (F.col("top") < F.col("g_base"))
    best = j.groupBy(*tests, "_mult").agg(
        F.max_by(F.when(inside, F.col("legend")), F.when(inside, F.col("g_top"))).alias("legend"))
    return best.select(*tests, "legend", F.explode(F.array_repeat(F.lit(1), F.col("_mult").cast("int"))).alias("_one")).drop("_one")


def approx_n_value_quantiles(spt: DataFrame, geology: DataFrame) -> DataFrame:
    """Per enclosing legend: tests and approximate N-value quartiles and 90th percentile."""
    tests = enclosing_legend(spt.where(F.col("n_value").isNotNull()), geology)
    q = F.percentile_approx("n_value", QUANTILES, QUANTILE_ACCURACY)
    agg = tests.groupBy("legend").agg(F.count(F.lit(1)).alias("tests"), q.alias("q"))
    return agg.select("legend", "tests", *[F.col("q")[i].cast("int").alias(n)
                                          for i, n in enumerate(["q25", "q50", "q75", "q90"])])


def normalized_description(c: str = "description"):
    """Trimmed, lower-cased, each white-space run as one space; empty as null."""
    return F.nullif(F.lower(F.regexp_replace(strip_edges(c), r"[\s\p{Z}\x{FEFF}]+", " ")), F.lit(""))


def frequent_descriptions(geology: DataFrame, k: int = 50) -> DataFrame:
    """The k most frequent normalised descriptions with their counts.

    Counts are exact (a partial aggregation per description), which satisfies
    the error bound of an approximate heavy-hitter report; only k rows reach the
    final ordering.
    """
    d = geology.select(normalized_description().alias("description")).where(F.col("description").isNotNull())
    counts = d.groupBy("description").agg(F.count(F.lit(1)).alias("approx_count"))
    top = counts.orderBy(F.col("approx_count").desc(), F.col("description").asc()).limit(k)
    w = Window.orderBy(F.col("approx_count").desc(), F.col("description").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "description", "approx_count")


def approx_points_per_project_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project: ledger rows and estimated distinct points."""
    return approx_points_per_project(Tables(spark, data_dir).job_records)


def approx_n_value_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """N-value quartiles and 90th percentile per enclosing soil legend."""
    t = Tables(spark, data_dir)
    return approx_n_value_quantiles(t.spt_tests, t.geology_intervals)


def frequent_descriptions_job(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The most frequent normalised soil descriptions."""
    return frequent_descriptions(Tables(spark, data_dir).geology_intervals, k)
