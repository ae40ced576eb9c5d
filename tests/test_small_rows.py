"""Jobs without reference SQL, checked on small made-up rows.

Every id, name, address and body below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

from pyspark.sql import functions as F

from geoledger.operators import access, merge
from geoledger.operators.cleanse import admitted_items, resolve_moisture
from geoledger.operators.lookups import point_field_lookups, table_sample
from geoledger.plans.preview import seed_load, sync_preview
from geoledger.plans.sync import FieldState, backfill_parents
from geoledger.sources.bodies import body_items, seed_document_scan

T0 = dt.datetime(2025, 1, 1)
BODY_DDL = "body_id bigint, received_at timestamp_ntz, endpoint string, device_id string, body string"
LOOKUP_DDL = ("entry_id int, lut_name string, clnt_id string, value string, description string, label string, "
              "sort int, type_id string, code string, lut_row_id int")


def bodies(spark, rows):
    return spark.createDataFrame([(i, T0, ep, "dev", b) for i, ep, b in rows], BODY_DDL)


def test_ledger_source_marks_synced_and_defaults_job_key(spark):
    b = bodies(spark, [(1, "records", json.dumps({"records": [
        {"record_type": "photo", "record": {"id": "p1", "PROJ_ID": " P ", "POINT_ID": "B", "sync_status": "pending",
                                            "created_at": "2025-02-01T10:00:00Z", "n": None}},
        {"record_type": "photo", "record": {"id": "p2", "PROJ_ID": "P", "POINT_ID": "B", "job_key": "J",
                                            "created_at": "not a date"}},
    ]}))])
    src = {r.record_id: r for r in merge.ledger_source(admitted_items(body_items(b)), T0).collect()}
    p1 = src["p1"]
    assert (p1.proj_id, p1.job_key, p1.created_at, p1.updated_at) == ("P", "P_B", dt.datetime(2025, 2, 1, 10), T0)
    assert json.loads(p1.payload) == {"id": "p1", "PROJ_ID": " P ", "POINT_ID": "B", "sync_status": "synced",
                                      "created_at": "2025-02-01T10:00:00Z", "n": None}
    assert (src["p2"].job_key, src["p2"].created_at) == ("J", None)


def test_backfill_parents_outcomes(spark):
    admitted = spark.createDataFrame(
        [("P", "B1"), ("P", "B2"), ("P", "B3"), ("Q", "B1"), ("P", "B1")], "proj_id string, point_id string")
    cache = spark.createDataFrame([("P", "B1")], "proj_id string, point_id string")
    projects = spark.createDataFrame([("TN001", "P"), ("TN002", "Q")], "clnt_id string, proj_id string")
    holes = spark.createDataFrame(
        [("TN001", "P", "B2", D("12.50"), "BH", "loc", None, "Complete", None, None, None)],
        "clnt_id string, proj_id string, point_id string, hole_depth decimal(6,2), type string, location string, "
        "remarks string, status string, rig string, driller_lookup string, grid string")
    got = {(r.proj_id, r.point_id): r for r in backfill_parents(admitted, cache, projects, holes).collect()}
    assert {k: v.outcome for k, v in got.items()} == {
        ("P", "B2"): "copied", ("P", "B3"): "stub", ("Q", "B1"): "project_not_found"}
    assert (got[("P", "B2")].hole_depth, got[("P", "B2")].type) == (12.5, "BH")
    assert got[("P", "B3")].type is None


def test_seed_scan_and_load(spark):
    doc = {"projects": [{"PROJ_ID": "S1", "PROJ_NAME": "", "Location": "", "Client": "C1"},
                        {"PROJ_ID": "E1", "PROJ_NAME": "New name", "Location": "There"}],
           "points": {"S1": [{"POINT_ID": "BH1", "Type": "BH", "HoleDepth": 0, "Location": ""},
                             {"POINT_ID": "BH2", "Type": "", "HoleDepth": "12", "Location": "x"}]}}
    b = bodies(spark, [(1, "seed", json.dumps(doc)), (2, "seed", '{"projects": []}'), (1, "seed", json.dumps(doc))])
    rows = sorted(seed_document_scan(b).collect(), key=lambda r: (r.kind, r.position))
    assert [(r.kind, r.proj_id, r.point_id, r.name, r.hole_depth, r.location) for r in rows] == [
        ("point", "S1", "BH1", None, 0.0, ""), ("point", "S1", "BH2", None, None, "x"),
        ("project", "S1", None, "", None, ""), ("project", "E1", None, "New name", None, "There")]
    projects = spark.createDataFrame([("TN001", "E1", "Old", "Here", None, "Eng")],
                                     "clnt_id string, proj_id string, proj_name string, location string, client string, engineer string")
    holes = spark.createDataFrame([("TN001", "S1", "BH2", D("5.00"), "TP", None, "keep", 7)],
                                  "clnt_id string, proj_id string, point_id string, hole_depth decimal(6,2), type string, "
                                  "location string, remarks string, sort int")
    state = FieldState({"site_projects": projects, "boreholes": holes}, None)
    new_projects, new_points = seed_load(b, state)
    p = {r.proj_id: r for r in new_projects.collect()}
    assert (p["S1"].proj_name, p["S1"].location, p["S1"].client, p["S1"].action) == ("S1", None, "C1", "insert")
    assert (p["E1"].proj_name, p["E1"].engineer, p["E1"].action) == ("New name", None, "update")
    q = {r.point_id: r for r in new_points.collect()}
    assert (q["BH1"].hole_depth, q["BH1"].location, q["BH1"].action) == (D("0.00"), None, "insert")
    assert (q["BH2"].type, q["BH2"].hole_depth, q["BH2"].remarks, q["BH2"].sort, q["BH2"].action) == (
        None, None, "keep", 7, "update")


def test_moisture_resolution_prefers_lowest_row_id(spark):
    lookups = spark.createDataFrame([
        (1, "LUT_MoistureType", None, None, "Wet ", None, None, "MT11", "W2", 0),
        (2, "LUT_MoistureType", None, None, "Wet", None, None, "MT05", "W", 5),
        (3, "LUT_MoistureType", None, None, "Dry to moist", None, None, "MT10", "DM", 8),
        (4, "LUT_MoistureType", None, None, None, None, None, " MT01 ", None, 1),
    ], LOOKUP_DDL)
    geo = spark.createDataFrame([(1, 0, "WET"), (1, 1, "dry  to\tmoist"), (1, 2, "mt01"), (1, 3, "damp"), (1, 4, None)],
                                "body_id bigint, position int, moisture_text string")
    got = {r.position: r.type_id for r in resolve_moisture(geo, lookups).collect()}
    assert got == {0: "MT11", 1: "MT10", 2: "MT01", 3: None, 4: None}


def test_lookup_lists(spark):
    rows = [(i, "Rig", "TN001", f"R{i:03d}", None, f"Rig {i}", None, None, None, None) for i in range(250)]
    rows += [(900, "Rig", "TN002", "OTHER", None, None, None, None, None, None),
             (901, "LUT_HoleType", None, "BH", "Borehole", None, 2, None, None, None),
             (902, "LUT_HoleType", None, "TP", "Trial pit", None, None, None, None, None),
             (903, "LUT_HoleType", None, "CP", "Cable percussion", None, 1, None, None, None)]
    lk = spark.createDataFrame(rows, LOOKUP_DDL)
    out = point_field_lookups(lk).collect()
    rigs = sorted((r.position, r.value, r.description) for r in out if r.field == "rigs")
    assert len(rigs) == 200 and rigs[0] == (1, "R000", "Rig 0")
    holes = sorted((r.position, r.value) for r in out if r.field == "holeTypes")
    assert holes == [(1, "CP"), (2, "BH"), (3, "TP")]


def test_table_sample_is_repeatable_and_capped(spark):
    df = spark.createDataFrame([(f"k{i:03d}", i) for i in range(300)], "k string, v int").repartition(7)
    assert [r.k for r in table_sample(df, ["k"], 3).collect()] == ["k000", "k001", "k002"]
    assert table_sample(df, ["k"]).count() == 0
    assert table_sample(df, ["k"], 500).count() == 100
    assert table_sample(df, ["k"], "x").count() == 0


def test_sync_preview_counts(spark):
    cache = spark.createDataFrame([("P", "B1", "BH"), ("P", "B2", " XX "), ("N", "B1", "")],
                                  "proj_id string, point_id string, type string")
    projects = spark.createDataFrame([("TN001", "P", "C9")], "clnt_id string, proj_id string, client string")
    holes = spark.createDataFrame([("TN001", "P", "B1")], "clnt_id string, proj_id string, point_id string")
    lk = spark.createDataFrame([(1, "LUT_HoleType", None, "BH", None, None, None, None, None, None),
                                (2, "Clients", "TN001", "C1", None, None, None, None, None, None)], LOOKUP_DDL)
    got = {r.entity: r for r in sync_preview(cache, projects, holes, lk).collect()}
    p, q = got["project"], got["point"]
    assert (p.total, p.inserts, p.updates, p.client_unmatched) == (2, 1, 1, 1)
    assert (q.total, q.inserts, q.updates, q.type_unmatched, q.project_missing) == (3, 2, 1, 1, 0)


def test_constraint_violations_and_cascade(spark):
    users = spark.createDataFrame([
        ("u1", "E1", "amy", "a@x.org", "FieldUser", True), ("u2", "E1", "AMY", "b@x.org", "Admin", True),
        ("u3", "E3", "cat", None, None, False)],
        "id string, employee_code string, login_username string, email string, app_role string, is_active boolean")
    for c in ["full_name", "initials", "role_title", "metadata"]:
        users = users.withColumn(c, F.lit("x"))
    users = users.withColumn("created_at", F.lit(T0)).withColumn("updated_at", F.lit(T0))
    accounts = spark.createDataFrame([("k1", "u1", "a@x.org"), ("k2", "u9", "a@x.org")],
                                     "id string, user_id string, login_email string")
    ledger = spark.createDataFrame([("photo", "r1", "P"), ("photo", "r1", "P"), ("photo", "r2", "Z")],
                                   "record_type string, record_id string, proj_id string")
    cache = spark.createDataFrame([("P", "B1")], "proj_id string, point_id string")
    got = {(r.rule, r.row_key) for r in access.constraint_violations(users, accounts, ledger, cache).collect()}
    assert got == {
        ("app_users.employee_code unique", "u1"), ("app_users.employee_code unique", "u2"),
        ("app_users.lower(login_username) unique", "u1"), ("app_users.lower(login_username) unique", "u2"),
        ("app_users.app_role check", "u2"), ("app_users.app_role not null", "u3"),
        ("auth_accounts.login_email unique", "k1"), ("auth_accounts.login_email unique", "k2"),
        ("auth_accounts.user_id references app_users.id", "k2"),
        ("job_records.(record_type, record_id) primary key", "photo:r1"),
        ("job_records.proj_id references cached_points.proj_id", "photo:r2"),
    }
    events = spark.createDataFrame([("e1", "k1", "u1"), ("e2", "k2", "u9"), ("e3", None, "u3")],
                                   "id string, account_id string, user_id string")
    pcache = spark.createDataFrame([("P", "B1"), ("Q", "B1")], "proj_id string, point_id string")
    pledger = spark.createDataFrame([("photo", "r1", "P"), ("photo", "r2", "Q")],
                                    "record_type string, record_id string, proj_id string")
    c2, l2, a2, e2, affected = access.cascade_delete(
        pcache, pledger, accounts, events, spark.createDataFrame([("P",)], "proj_id string"),
        spark.createDataFrame([("u1",), ("u3",)], "user_id string"))
    assert {(r.table_name, r.row_key, r.effect) for r in affected.collect()} == {
        ("cached_points", "P:B1", "deleted"), ("job_records", "photo:r1", "deleted"),
        ("auth_accounts", "k1", "deleted"), ("auth_events", "e1", "nulled"), ("auth_events", "e3", "nulled")}
    ev = {r.id: (r.account_id, r.user_id) for r in e2.collect()}
    assert ev == {"e1": (None, None), "e2": ("k2", "u9"), "e3": (None, None)}
    assert c2.count() == 1 and l2.count() == 1 and a2.count() == 1


def test_lookup_size_and_sample_size_rules():
    from geoledger.operators.lookups import effective_k, sample_size

    assert [effective_k(k) for k in (None, 0, -3, "x", 2.5, True, 1, 200, 999, 1000, 5000)] == [
        200, 200, 200, 200, 200, 200, 1, 200, 999, 1000, 1000]
    assert [sample_size(n) for n in (None, -1, "7", 7, 100, 101, 3.5)] == [0, 0, 7, 7, 100, 100, 0]
