"""Composite logs, water strikes and open holes, with rows made up for the tests."""

from __future__ import annotations

import json
from decimal import Decimal as D

from geoledger.operators.depthlog import composite_log, groundwater_strikes, unsealed_holes

KEY = "clnt_id string, proj_id string, point_id string"
LAYERS = f"{KEY}, top decimal(5,2), base decimal(5,2)"
LEDGER = "record_type string, record_id string, proj_id string, point_id string, payload string"


def test_logs_are_cut_at_every_top_and_base(spark):
    geology = [("A", 0, 4, "CL", "clay"), ("A", 1, 2, None, "lens"), ("A", 3, 3, "GR", "no thickness"), ("A", 6, 7, "SA", None)]
    core = [("A", 3, 5, 90, 80, None), ("A", 3, 4, 70, 60, 50)]
    spt = [("A", 1, 10), ("A", 1.5, None), ("A", 5, 9), ("A", 7, 30), ("B", 1, 5)]
    point = ("T", "P")
    found = composite_log(
        spark.createDataFrame([(*point, p, D(a), D(b), x, y) for p, a, b, x, y in geology * 2], f"{LAYERS}, legend string, description string"),
        spark.createDataFrame([(*point, p, D(a), D(b), *x) for p, a, b, *x in core], f"{LAYERS}, tcr smallint, scr smallint, rqd smallint"),
        spark.createDataFrame([(*point, p, D(str(a)), n) for p, a, n in spt], f"{KEY}, top decimal(5,2), n_value int"))
    assert sorted(tuple(r[2:]) for r in found.collect()) == [
        ("A", 0, 1, 1, "CL", "clay", None, None, None, 0, None),
        ("A", 1, 2, 2, None, "lens", None, None, None, 2, 10),
        ("A", 2, 3, 1, "CL", "clay", None, None, None, 0, None),
        ("A", 3, 4, 1, "CL", "clay", 70, 60, 50, 0, None),
        ("A", 4, 5, 0, None, None, 90, 80, None, 0, None),
        ("A", 6, 7, 1, "SA", None, None, None, None, 0, None),
    ]


def test_strikes_name_the_stratum_they_came_from(spark):
    geology = spark.createDataFrame(
        [("TN001", "P", "A", D(0), D(5), "CL", "clay"), ("TN001", "P", "A", D(2), D(3), "SA", "sand"), ("TN002", "P", "B", D(0), D(9), "GR", "x")],
        f"{LAYERS}, legend string, description string")
    water = [("w1", " P ", "A", {"strike_depth": " 2.005 ", "rose_to": 3, "minutes": "20"}), ("w2", "P", "A", {"strike_depth": 3}),
             ("w3", "P", "A", {"strike_depth": 5.0, "rose_to": "dry"}), ("w4", "P", "B", {"strike_depth": 1}), ("w5", "P", "A", {})]
    rows = [("water", i, p, q, json.dumps(v)) for i, p, q, v in water] + [("Water", "w6", "P", "A", "{}")]
    found = groundwater_strikes(spark.createDataFrame(rows, LEDGER), geology).collect()
    assert sorted(tuple(r) for r in found) == [
        ("w1", "P", "A", 2.01, 3.0, -0.99, 20.0, "SA", "sand"),
        ("w2", "P", "A", 3.0, None, None, None, "CL", "clay"),
        ("w3", "P", "A", 5.0, None, None, None, None, None),
        ("w4", "P", "B", 1.0, None, None, None, None, None),
        ("w5", "P", "A", None, None, None, None, None, None),
    ]


def test_open_ranges_are_what_backfill_leaves(spark):
    holes = [("A", 10, " Complete"), ("B", 5, "abandoned"), ("C", 5, "planned"), ("D", 4, "complete"), ("E", None, "complete")]
    fill = [("A", -1, 2), ("A", 2, "3.5"), ("A", 3, 3.2), ("A", 6, 7), ("A", 6, 7), ("A", 9, 99), ("D", 0, 4), ("B", 3, 3), ("B", None, 4)]
    ledger = [("backfill", str(i), "P ", p, json.dumps({"TOP": a, "base": b})) for i, (p, a, b) in enumerate(fill)]
    found = unsealed_holes(
        spark.createDataFrame([("TN001", "P", p, None if d is None else D(d), s) for p, d, s in holes],
                              f"{KEY}, hole_depth decimal(6,2), status string"),
        spark.createDataFrame(ledger, LEDGER))
    assert sorted(tuple(r[1:]) for r in found.collect()) == [("A", D("3.5"), 6, D("2.5")), ("A", 7, 9, 2), ("B", 0, 5, 5)]
