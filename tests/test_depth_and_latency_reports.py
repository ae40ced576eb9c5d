"""Reports on depths, strata and sync delays, with rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from geoledger.operators import quality

KEY = "clnt_id string, proj_id string, point_id string"


def test_depths_are_compared_per_point(spark):
    holes = spark.createDataFrame(
        [("T", "P", "A", D("10")), ("T", "P", "B", None), ("T", "P", "C", D("5")), (None, "P", "A", D("3"))],
        f"{KEY}, hole_depth decimal(6,2)")
    layers = f"{KEY}, top decimal(5,2), base decimal(5,2)"
    geology = spark.createDataFrame([("T", "P", "A", D("0"), D("9")), (None, "P", "A", D("0"), D("2"))], layers)
    spt = spark.createDataFrame([("T", "P", "A", D("10"), None), ("T", "P", "B", D("1"), D("1.3"))], layers)
    core = spark.createDataFrame([("T", "P", "X", D("0"), D("9"))], layers)
    found = {(r[0], r[2]): tuple(r[3:]) for r in quality.point_depth_consistency(holes, geology, spt, core).collect()}
    assert found == {
        ("T", "A"): (D("10"), D("9"), D("10.45"), None, D("10.45"), D("0.45")),
        ("T", "B"): (None, None, D("1.3"), None, D("1.3"), None),
        ("T", "C"): (D("5"), None, None, None, None, None),
        (None, "A"): (D("3"), None, None, None, None, None),
    }


def test_strata_add_up_per_legend(spark):
    rows = [("A", 0, 1, "CLAY"), ("A", 1, 3, "CLAY"), ("A", 3, 4, None), ("A", 4, 4, "SAND"), ("B", 0, 2, "CLAY")]
    geology = spark.createDataFrame(
        [("T", "P", p, D(a), D(b), x) for p, a, b, x in rows],
        f"{KEY}, top decimal(5,2), base decimal(5,2), legend string")
    found = {r.legend: tuple(r[3:]) for r in quality.stratum_thickness_by_legend(geology).collect()}
    assert found == {"CLAY": (2, 2, D("5"), 2.5), None: (1, 1, D("1"), 1.0)}


def test_delays_follow_the_last_upload(spark):
    start = dt.datetime(2025, 3, 1)

    def after(seconds: float) -> dt.datetime:
        return start + dt.timedelta(seconds=seconds)

    ledger = spark.createDataFrame(
        [("spt", "a", start, after(10)), ("spt", "b", start, after(20.5)), ("spt", "c", None, after(5)),
         ("spt", "d", after(9), after(5)), ("core", "a", None, after(5))],
        "record_type string, record_id string, created_at timestamp_ntz, updated_at timestamp_ntz")
    uploads = spark.createDataFrame(
        [(1, "spt", "a", "old"), (2, "spt", "a", "new"), (3, "spt", "b", "new"), (4, "spt", "c", "new"),
         (5, "spt", "d", "new"), (6, "spt", "d", None)],
        "upload_id bigint, record_type string, record_id string, device_id string")
    found = {r.device_id: tuple(r[1:]) for r in quality.sync_latency(ledger, uploads).collect()}
    day = start.date()
    assert found == {"new": (day, 3, 1, 15.25, 15.25, 20.5), None: (day, 2, 1, -4.0, -4.0, -4.0)}
