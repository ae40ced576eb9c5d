"""Sketch estimates against exact answers; learned models on held-out data."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from geoledger.functions.text import first_forwarded_address
from geoledger.operators.access import shared_ip_accounts
from geoledger.operators.approx import (
    approx_n_value_quantiles,
    approx_points_per_project,
    enclosing_legend,
    frequent_descriptions,
    normalized_description,
)
from geoledger.operators.models import legend_from_description, refusal_risk_model
from geoledger.sources.tables import Tables


def test_distinct_estimates_within_five_percent(spark, sf001):
    t = Tables(spark, sf001)
    est = {r.proj_id: r.approx_points for r in approx_points_per_project(t.job_records).collect()}
    exact = {r.p: r.n for r in t.job_records.groupBy(F.trim("proj_id").alias("p")).agg(
        F.countDistinct(F.trim("point_id")).alias("n")).collect()}
    close = sum(abs(est[p] - n) <= 0.05 * n for p, n in exact.items())
    assert close >= 0.95 * len(exact)
    ev = t.auth_events
    ip = {r.address: r.approx_accounts for r in shared_ip_accounts(ev).collect()}
    exact_ip = {r.a: r.n for r in ev.select(first_forwarded_address("ip_address").alias("a"), "account_id")
                .where(F.col("a").isNotNull() & F.col("account_id").isNotNull())
                .groupBy("a").agg(F.countDistinct("account_id").alias("n")).collect()}
    assert all(ip[a] == n for a, n in exact_ip.items() if n <= 2)
    assert sum(abs(ip[a] - n) <= 0.05 * n for a, n in exact_ip.items()) >= 0.95 * len(exact_ip)


def test_quantile_ranks_within_one_percent(spark, sf001):
    t = Tables(spark, sf001)
    got = {r.legend: r for r in approx_n_value_quantiles(t.spt_tests, t.geology_intervals).collect()}
    tests = enclosing_legend(t.spt_tests.where(F.col("n_value").isNotNull()), t.geology_intervals)
    groups: dict = {}
    for r in tests.collect():
        groups.setdefault(r.legend, []).append(r.n_value)
    for legend, values in groups.items():
        values.sort()
        n = len(values)
        row = got[legend]
        assert row.tests == n
        for q, v in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75), (0.9, row.q90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_frequent_descriptions_are_exact_top_k(spark, sf001):
    geo = Tables(spark, sf001).geology_intervals
    got = frequent_descriptions(geo, k=10).collect()
    exact = (geo.select(normalized_description().alias("d")).where(F.col("d").isNotNull())
             .groupBy("d").count().orderBy(F.col("count").desc(), F.col("d")).limit(10).collect())
    assert [(r.rank, r.description, r.approx_count) for r in got] == [
        (i + 1, r.d, r["count"]) for i, r in enumerate(exact)]


def auc(pairs):
    pos = [p for p, y in pairs if y]
    neg = [p for p, y in pairs if not y]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_refusal_model_on_held_out_points(spark, sf001):
    t = Tables(spark, sf001)
    scored = refusal_risk_model(t.spt_tests, t.geology_intervals, t.boreholes).join(
        t.spt_tests.select("clnt_id", "proj_id", "point_id", "top", F.col("n_value").isNull().alias("y")),
        ["clnt_id", "proj_id", "point_id", "top"])
    rows = scored.collect()
    test = [(r.p_refusal, r.y) for r in rows if r.split == "test"]
    train_rate = sum(r.y for r in rows if r.split == "train") / sum(r.split == "train" for r in rows)
    assert all(0 <= r.p_refusal <= 1 for r in rows)
    assert auc(test) >= 0.5
    assert abs(sum(p for p, _ in test) / len(test) - train_rate) <= 0.02


def test_legend_model_beats_majority_by_a_margin(spark, sf001):
    geo = Tables(spark, sf001).geology_intervals
    out = legend_from_description(geo).join(
        geo.select("clnt_id", "proj_id", "point_id", "top", "base", "legend"),
        ["clnt_id", "proj_id", "point_id", "top", "base"]).collect()
    train = [r.legend for r in out if r.split == "train"]
    majority = max(set(train), key=train.count)
    test = [r for r in out if r.split == "test"]
    acc = sum(r.predicted == r.legend for r in test) / len(test)
    base = sum(r.legend == majority for r in test) / len(test)
    assert acc >= base + 0.2
    assert all(0 <= r.confidence <= 1 for r in out)
    assert {r.split for r in out if r.legend is None} <= {"score"}
