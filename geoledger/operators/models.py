"""Two small learned models over the master log, trained and scored with Spark SQL.

Refusal risk: the chance that an SPT test meets refusal (no N-value), from the
hole type, the legend of the enclosing geology interval and the 5 m depth band.
Rates are counted per cell on the training points and shrunk towards the
coarser cell (band -> type and legend -> legend -> all), a hierarchical
Beta-binomial estimate that needs only grouped counts and joins.

Legend from description: a naive Bayes text classifier. Token counts per legend
are grouped once; a description is scored only against legends that share a
token with it, with the shared-token terms added to each legend's baseline.

Both hold out a fixed hash-chosen share of the data for evaluation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger.functions.text import strip_edges
from geoledger.operators.approx import enclosing_legend
from geoledger.operators.quality import POINT
from geoledger.session import materialize
from geoledger.sources.tables import Tables

# Share of points (refusal model) or rows (legend model) held out for testing, in fifths.
HOLDOUT_BUCKETS = 5
# Laplace smoothing of token counts.
ALPHA = 1.0
BAND_M = 5


def held_out(*cols: Column) -> Column:
    """True for the fifth of keys whose hash falls in bucket 0."""
    return F.pmod(F.xxhash64(*cols), F.lit(HOLDOUT_BUCKETS)) == 0


# Refinement levels of the refusal model, coarse to fine.
REFUSAL_LEVELS = [["legend_key"], ["hole_type", "legend_key"], ["hole_type", "legend_key", "band"]]


def refusal_risk_model(spt: DataFrame, geology: DataFrame, boreholes: DataFrame) -> DataFrame:
    """Every SPT test with its split and the estimated chance of refusal.

    Each level of finer cells starts from its parent's rate and moves away from it as
    far as the cell's own tests support. How strongly the parent holds is estimated
    from how much the training cells differ, so a feature without signal adds little noise.
    """
    tests = enclosing_legend(spt, geology)
    types = boreholes.dropDuplicates(POINT).select(*POINT, F.upper(F.trim("type")).alias("hole_type"))
    t = tests.join(types, POINT, "left").select(
        *POINT, "top",
        F.coalesce("hole_type", F.lit("")).alias("hole_type"),
        F.coalesce("legend", F.lit("")).alias("legend_key"),
        F.floor(F.col("top") / BAND_M).cast("int").alias("band"),
        F.col("n_value").isNull().cast("int").alias("refused"),
        F.when(held_out(*[F.col(c) for c in POINT]), F.lit("test")).otherwise(F.lit("train")).alias("split"))
    t = materialize(t)
    train = t.where(F.col("split") == "train")
    g = train.agg(F.coalesce(F.avg("refused"), F.lit(0.0)).alias("g")).first()["g"]
    parent_keys: list[str] = []
    parent: DataFrame | None = None
    for keys in REFUSAL_LEVELS:
        cells = train.groupBy(*keys).agg(F.sum("refused").alias("r"), F.count(F.lit(1)).alias("n"))
        cells = cells.join(parent, parent_keys, "left") if parent is not None else cells
        pp = F.coalesce(F.col("_p"), F.lit(g)) if parent is not None else F.lit(g)
        cells = cells.withColumn("_pp", pp)
        noise = F.col("_pp") * (1 - F.col("_pp"))
        gap = F.col("r") / F.col("n") - F.col("_pp")
        stat = cells.agg(
            F.sum(F.col("n") * gap * gap).alias("seen"), F.sum(noise).alias("chance"),
            F.sqrt(F.sum(2 * noise * noise)).alias("error"), F.sum("n").alias("tests"),
        ).first()
        # How much cells differ beyond chance decides how far each one leaves its parent. The
        # estimate is a cautious one, two standard errors below the mean, and never negative.
        beyond = (stat["seen"] or 0.0) - (stat["chance"] or 0.0) - 2 * (stat["error"] or 0.0)
        spread = max(beyond / (stat["tests"] or 1), 0.0)
        pull = spread * F.col("n") / (spread * F.col("n") + F.greatest(noise, F.lit(1e-9)))
        rate = F.col("_pp") + pull * gap
        parent = cells.select(*keys, rate.alias("_p"))
        parent_keys = keys
    scored = t.join(parent, parent_keys, "left")
    return scored.select(*POINT, "top", "split", F.coalesce("_p", F.lit(g)).cast("double").alias("p_refusal"))


def description_tokens(text: Column) -> Column:
    """Distinct letter-or-digit tokens of a lower-cased description."""
    return F.array_distinct(F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda x: x != ""))


def legend_from_description(geology: DataFrame) -> DataFrame:
    """A suggested legend and confidence for every geology interval with a description.

    A blank description gives no hint, so it gets the most frequent legend with confidence 0.
    """
    key = [*POINT, "top", "base"]
    docs = geology.select(*key, "legend", F.lower(strip_edges("description")).alias("text")).where(
        F.col("text").isNotNull())
    split = (F.when(F.col("legend").isNull(), F.lit("score"))
             .when(held_out(*[F.col(c) for c in key]), F.lit("test")).otherwise(F.lit("train")))
    docs = materialize(docs.withColumn("split", split).withColumn("tokens", description_tokens(F.col("text"))))
    train = docs.where(F.col("split") == "train")
    tok = train.select("legend", F.explode("tokens").alias("token"))
    c_tl = tok.groupBy("token", "legend").agg(F.count(F.lit(1)).alias("c"))
    n_l = tok.groupBy("legend").agg(F.count(F.lit(1)).alias("n_tokens"))
    d_l = train.groupBy("legend").agg(F.count(F.lit(1)).alias("docs"))
    total_docs = train.count()
    vocab = c_tl.select("token").distinct().count()
    fallback = d_l.orderBy(F.col("docs").desc(), F.col("legend").asc()).first()
    legends = d_l.join(n_l, "legend").select(
        "legend",
        (F.log(F.col("docs")) - math.log(max(total_docs, 1))).alias("log_prior"),
        (F.lit(math.log(ALPHA)) - F.log(F.col("n_tokens") + ALPHA * vocab)).alias("log_base"))
    bonus = c_tl.select("token", "legend", (F.log(F.col("c") + ALPHA) - math.log(ALPHA)).alias("bonus"))
    doc_tok = docs.select(*key, F.size("tokens").alias("n_tok"), F.explode("tokens").alias("token"))
    cand = doc_tok.join(bonus, "token").groupBy(*key, "n_tok", "legend").agg(F.sum("bonus").alias("b"))
    cand = cand.join(legends, "legend").select(
        *key, "legend", (F.col("log_prior") + F.col("n_tok") * F.col("log_base") + F.col("b")).alias("score"))
    best = cand.groupBy(*key).agg(
        F.max_by("legend", F.struct("score", F.col("legend"))).alias("predicted"),
        F.max("score").alias("_top"),
        F.collect_list("score").alias("_scores"))
    lse = F.col("_top") + F.log(F.aggregate("_scores", F.lit(0.0), lambda acc, s: acc + F.exp(s - F.col("_top"))))
    scored = best.select(*key, "predicted", F.exp(F.col("_top") - lse).alias("confidence"))
    out = docs.select(*key, "split").join(scored, key, "left")
    fb = fallback["legend"] if fallback is not None else None
    return out.select(
        *key, "split",
        F.coalesce("predicted", F.lit(fb)).alias("predicted"),
        F.coalesce("confidence", F.lit(0.0)).cast("double").alias("confidence"))


def refusal_risk_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of SPT refusal per test, learned on held-in points."""
    t = Tables(spark, data_dir)
    return refusal_risk_model(t.spt_tests, t.geology_intervals, t.boreholes)


def legend_from_description_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested legend codes for geology descriptions."""
    return legend_from_description(Tables(spark, data_dir).geology_intervals)
