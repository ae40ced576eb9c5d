"""Body scanning, admission, cleansing, validation and keyed merges.

All bodies, records and ids below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

from pyspark.sql import functions as F

from geoledger.operators import merge
from geoledger.operators.cleanse import admit_and_route, admitted_items, cleanse_core, cleanse_geology
from geoledger.operators.validate import validate_geology
from geoledger.sources.bodies import body_items, body_rejects, sync_batch_scan

T0 = dt.datetime(2025, 1, 1)
BODY_DDL = "body_id bigint, received_at timestamp_ntz, endpoint string, device_id string, body string"


def bodies(spark, rows):
    return spark.createDataFrame([(i, T0, ep, "dev", b) for i, ep, b in rows], BODY_DDL)


def rec(rtype, **fields):
    return {"record_type": rtype, "record": fields}


def records_body(*items):
    return json.dumps({"records": list(items)})


def test_scan_rejects_malformed_and_keeps_order(spark):
    df = bodies(spark, [
        (1, "records", records_body(rec("geology", id="g1", PROJ_ID="P", POINT_ID="B"), "not an object")),
        (2, "records", "   "),
        (3, "records", '{"records": [1, '),
        (4, "records", "null"),
        (5, "points", '{"points": {"a": 1}}'),
        (6, "points", '{"points": [{"PROJ_ID": "P", "POINT_ID": "B"}]}'),
        (6, "points", '{"points": [{"PROJ_ID": "P", "POINT_ID": "B"}]}'),
    ])
    items = sorted(sync_batch_scan(df).collect(), key=lambda r: (r.body_id, r.position))
    assert [(r.body_id, r.position, r.record_type) for r in items] == [(1, 0, "geology"), (1, 1, None), (6, 0, None)]
    assert items[1].item is None
    assert json.loads(items[0].item)["id"] == "g1"
    rejects = {r.body_id: r.reason for r in body_rejects(df).collect()}
    assert rejects == {3: "not_json", 4: "not_object", 5: "missing_array"}


def test_admission_rules(spark):
    df = bodies(spark, [(1, "records", records_body(
        rec("geology", id="g1", PROJ_ID=" P ", POINT_ID="B"),
        rec("geology", id="", PROJ_ID="P", POINT_ID="B"),
        rec("geology", id=0, PROJ_ID="P", POINT_ID="B"),
        rec("geology", id="g4", PROJ_ID="P"),
        rec("Geology", id="g5", PROJ_ID="P", POINT_ID="B"),
        rec("photo", id="p6", PROJ_ID="P", POINT_ID="  "),
        {"record": {"id": "x", "PROJ_ID": "P", "POINT_ID": "B"}},
    ))])
    rows = sorted(admit_and_route(body_items(df)).collect(), key=lambda r: r.position)
    assert [(r.position, r.record_id, r.proj_id, r.point_id, r.route) for r in rows] == [
        (0, "g1", "P", "B", "geology"), (4, "g5", "P", "B", "ledger"), (5, "p6", "P", "", "ledger")]


def test_alias_resolution_happens_before_cleansing(spark):
    df = bodies(spark, [(1, "records", records_body(
        rec("geology", id="a", PROJ_ID="P", POINT_ID="B", TOP="", top=1, BASE=None, base="2.5"),
        rec("geology", id="b", PROJ_ID="P", POINT_ID="B", TOP=None, top=1, base=0x10),
        rec("geology", id="c", PROJ_ID="P", POINT_ID="B", top="0x10", base=True, description="  soft CLAY "),
    ))])
    rows = sorted(cleanse_geology(admitted_items(body_items(df))).collect(), key=lambda r: r.position)
    assert [(r.top, r.base) for r in rows] == [(None, 2.5), (1.0, 16.0), (None, None)]
    assert rows[2].description == "soft CLAY" and rows[0].mode == "soil"


def test_core_defaults(spark):
    df = bodies(spark, [(1, "records", records_body(
        rec("core", id="c1", PROJ_ID="P", POINT_ID="B", top=1.2, base=2.35, TCR=80, DrillTime="2025-02-30"),
        rec("core", id="c2", PROJ_ID="P", POINT_ID="B", top=1, base=2, Thickness=0, TCR=70, TCRCalc=71.5,
            DrillTime="2025-03-04T10:00:00Z"),
    ))])
    rows = sorted(cleanse_core(admitted_items(body_items(df))).collect(), key=lambda r: r.position)
    assert (rows[0].thickness, rows[0].tcr_calc, rows[0].drill_time) == (1.15, 80.0, None)
    assert (rows[1].thickness, rows[1].tcr_calc, rows[1].drill_time) == (0.0, 71.5, dt.datetime(2025, 3, 4, 10))


def test_geology_rule_order(spark):
    geo = spark.createDataFrame(
        [(1, 0, None, "B", 1.0, 2.0), (1, 1, "P", "B", None, 2.0), (1, 2, "P", "B", 3.0, 2.0),
         (1, 3, "P", "X", 1.0, 2.0), (1, 4, "P", "B", 999.0, 1000.0), (1, 5, "P", "B", 1.0, 2.0)],
        "body_id bigint, position int, proj_id string, point_id string, top double, base double")
    holes = spark.createDataFrame([("TN001", "P", "B"), ("TN002", "P", "X")], "clnt_id string, proj_id string, point_id string")
    got = {r.position: r.error for r in validate_geology(geo, holes).collect()}
    assert got == {0: "ids_missing", 1: "depths_missing", 2: "base_not_above_top", 3: "point_not_found",
                   4: "depth_out_of_range", 5: None}


def upsert_inputs(spark):
    target = spark.createDataFrame(
        [("TN001", "P", "B", D("1.00"), D("2.00"), "old", "keep me", "MT01", "CL"),
         ("TN001", "P", "B", D("1.00"), D("2.00"), "old", "keep me", "MT01", "CL"),
         ("TN001", "P", "B", D("5.00"), D("6.00"), "other", None, None, "SA")],
        "clnt_id string, proj_id string, point_id string, top decimal(5,2), base decimal(5,2), "
        "description string, remarks string, moisture_condition string, legend string")
    source = spark.createDataFrame(
        [("TN001", "P", "B", D("1.00"), D("2.00"), "first", "r1", None, 2, 0),
         ("TN001", "P", "B", D("1.00"), D("2.00"), "last", None, None, 3, 1),
         ("TN001", "P", "B", D("1.00"), D("2.00"), "middle", "r2", "MT02", 3, 0),
         ("TN001", "P", "C", D("0.00"), D("1.00"), "new", None, "MT03", 1, 0)],
        "clnt_id string, proj_id string, point_id string, top decimal(5,2), base decimal(5,2), "
        "description string, remarks string, moisture_condition string, _body_id bigint, _position int")
    return target, source


def test_upsert_last_item_wins_and_nulls_overwrite(spark):
    target, source = upsert_inputs(spark)
    out = {(r.point_id, float(r.top)): r for r in
           merge.upsert(target, source, merge.GEOLOGY_KEY, merge.GEOLOGY_OWNED).collect()}
    assert len(out) == 3
    hit = out[("B", 1.0)]
    assert (hit.description, hit.remarks, hit.moisture_condition, hit.legend, hit.action) == (
        "last", None, None, "CL", "update")
    assert out[("B", 5.0)].action == "unchanged" and out[("B", 5.0)].description == "other"
    new = out[("C", 0.0)]
    assert (new.action, new.legend, new.moisture_condition) == ("insert", None, "MT03")


def test_upsert_is_idempotent_and_ignores_older_items(spark):
    target, source = upsert_inputs(spark)
    once = merge.upsert(target, source, merge.GEOLOGY_KEY, merge.GEOLOGY_OWNED).drop("action")
    twice = merge.upsert(once, source, merge.GEOLOGY_KEY, merge.GEOLOGY_OWNED).drop("action")
    cols = ["point_id", "top", "description", "remarks", "moisture_condition", "legend"]
    assert sorted(once.select(*cols).collect()) == sorted(twice.select(*cols).collect())
    older = source.where(F.col("_body_id") == 2)
    after = merge.upsert(once, older, merge.GEOLOGY_KEY, merge.GEOLOGY_OWNED)
    assert after.where(F.col("top") == 1).first().description == "last"


def test_fail_mode_keeps_masters_of_failing_and_later_entities(spark, sf0001, scratch):
    from geoledger.plans.sync import FieldState, apply_records
    from geoledger.sources.tables import read_table

    state = FieldState.from_dir(spark, sf0001)
    recs = read_table(spark, sf0001, "sync_bodies").where(F.col("endpoint") == "records")
    quarantine = apply_records(recs, state, on_error="quarantine")
    failing = quarantine.quarantine.select("entity").distinct().collect()
    assert failing, "the sample bodies hold invalid items"
    fail = apply_records(recs, state, on_error="fail")
    order = ["geology", "spt", "core"]
    first = min(order.index(r.entity) for r in failing)
    tables = {"geology": "geology_intervals", "spt": "spt_tests", "core": "core_runs"}
    for entity in order[first:]:
        assert tables[entity] not in fail.states
    outcomes = {r.outcome for r in fail.report.where(F.col("record_type").isin(*order[first:])).collect()}
    assert outcomes == {"not_applied"}
    assert "job_records" in fail.states


def test_scoped_upsert_leaves_other_tenants_alone(spark):
    target = spark.createDataFrame(
        [("TN001", "P", "B", "old"), ("TN002", "P", "B", "theirs"), (None, "P", "B", "no tenant")],
        "clnt_id string, proj_id string, point_id string, type string")
    source = spark.createDataFrame([("TN001", "P", "B", "new", 1, 0), ("TN001", "P", "C", "added", 1, 1)],
                                   "clnt_id string, proj_id string, point_id string, type string, "
                                   "_body_id bigint, _position int")
    out = {(r.clnt_id, r.point_id): (r.type, r.action) for r in
           merge.upsert(target, source, merge.POINT_KEY, ["type"], {"clnt_id": "TN001"}).collect()}
    assert out == {("TN001", "B"): ("new", "update"), ("TN001", "C"): ("added", "insert"),
                   ("TN002", "B"): ("theirs", "unchanged"), (None, "B"): ("no tenant", "unchanged")}


def test_new_states_keep_keys_unique(spark, sf001, scratch):
    from geoledger.plans.sync import upsert_geology_job, upsert_ledger_job, upsert_points_job

    cases = [
        (upsert_geology_job(spark, sf001, out_dir=f"{scratch}/g"), merge.GEOLOGY_KEY),
        (upsert_points_job(spark, sf001, out_dir=f"{scratch}/p"), merge.POINT_KEY),
        (upsert_ledger_job(spark, sf001, out_dir=f"{scratch}/l", now=T0), merge.LEDGER_KEY),
    ]
    for state, key in cases:
        assert state.count() == state.select(*key).distinct().count()
        assert set(r.action for r in state.select("action").distinct().collect()) <= {"insert", "update", "unchanged"}
