"""States that several tables share change together, and only where a change touches them.

All bodies, records and ids below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from geoledger.plans import preview
from geoledger.plans.sync import STATE_TABLES, FieldState, apply_bodies, sync_records_job, synced_tables
from geoledger.sources.tables import Tables, read_table
from geoledger.states import Change, TableStates

T0 = dt.datetime(2025, 1, 1)


def states(spark, root):
    initial = {"a": spark.range(100).withColumn("v", F.lit("old")), "b": spark.range(100).withColumn("v", F.lit("old")),
               "log": spark.createDataFrame([], "n int")}
    return TableStates(spark, root, initial, {"a": ["id"], "b": ["id"]})


def values(tables, name):
    return {r.id: r.v for r in tables.read(name).collect()}


def test_a_change_is_seen_whole_or_not_at_all(spark, scratch):
    tables = states(spark, scratch)
    new = spark.createDataFrame([(5, "new"), (1000, "new")], "id bigint, v string")
    touched = tables.buckets_of("a", new)
    rows = tables.read("a", touched).where("id != 5").unionByName(new)
    stopped = Change(tables, 0)
    stopped.replace("a", rows, touched)
    stopped.add("log", spark.createDataFrame([(1,)], "n int"))
    # The run ends here, before its marker: another one finds everything as it was.
    for seen in (tables, states(spark, scratch)):
        assert set(values(seen, "a").values()) == {"old"} and seen.read("log").isEmpty()
    again = Change(tables, 0)
    for name in ("a", "b"):
        again.replace(name, rows, touched)
    again.add("log", spark.createDataFrame([(1,)], "n int"))
    again.publish()
    for seen in (tables, states(spark, scratch)):
        assert values(seen, "a") == values(seen, "b") == {**dict.fromkeys(range(100), "old"), 5: "new", 1000: "new"}
        assert seen.read("log").count() == 1 and seen.next_version() == 1


def test_an_emptied_bucket_stays_empty(spark, scratch):
    tables = states(spark, scratch)
    gone = {0, 3}
    change = Change(tables, 0)
    change.replace("a", tables.read("a", gone).limit(0), gone)
    change.publish()
    left = {r.id for r in states(spark, scratch).read("a").collect()}
    assert left == {r.id for r in tables.initial["a"].where(~tables.bucket("a").isin(0, 3)).collect()}


def body(number, *records):
    items = [{"record_type": kind, "record": {"PROJ_ID": "P", "POINT_ID": "B1", **record}} for kind, record in records]
    return number, T0, "records", "tablet", json.dumps({"records": items})


def field_folder(spark, folder, sample):
    """The sample's lookups and column types with one project, one point and one record body of its own."""
    source = Tables(spark, sample)
    filled = {
        "site_projects": [{"clnt_id": "TN001", "proj_id": "P", "proj_name": "Made up"}],
        "boreholes": [{"clnt_id": "TN001", "proj_id": "P", "point_id": f"B{i}", "hole_depth": D("20")} for i in range(40)],
        "geology_intervals": [{"clnt_id": "TN001", "proj_id": "P", "point_id": f"B{i}", "top": D("0"), "base": D("1"),
                               "legend": "CL"} for i in range(40)],
    }
    for name in (*STATE_TABLES, "lookup_entries", "sync_bodies"):
        schema = getattr(source, name).schema
        rows = [tuple(r.get(c) for c in schema.names) for r in filled.get(name, [])]
        if name == "sync_bodies":
            rows = [dict(zip(("body_id", "received_at", "endpoint", "device_id", "body"), b, strict=True)) for b in [
                body(1, ("geology", {"id": "g1", "top": 0, "base": 1, "description": "soft"}))]]
            rows = [tuple(r[c] for c in schema.names) for r in rows]
        df = source.lookup_entries if name == "lookup_entries" else spark.createDataFrame(rows, schema)
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_one_point_leaves_the_files_of_others_alone(spark, sf0001, scratch):
    data = field_folder(spark, f"{scratch}/data", sf0001)
    tables = synced_tables(spark, data, f"{scratch}/state")
    tables.settle()
    before = {name: dict(parts) for name, parts in tables.parts.items()}
    apply_bodies(tables, 0, read_table(spark, data, "sync_bodies"), read_table(spark, data, "lookup_entries"), "TN001")
    changed = {name: sum(path != before[name].get(p) for p, path in parts.items()) for name, parts in tables.parts.items()}
    assert changed["geology_intervals"] == changed["job_records"] == 1
    assert max(changed[name] for name in STATE_TABLES) == 1
    rows = {r.point_id: (r.description, r.legend) for r in tables.read("geology_intervals").collect()}
    assert len(rows) == 40 and rows["B1"] == ("soft", "CL") and rows["B2"] == (None, "CL")


def test_running_again_applies_only_new_bodies(spark, sf0001, scratch):
    data, out = field_folder(spark, f"{scratch}/data", sf0001), f"{scratch}/out"
    first = sync_records_job(spark, data, out_dir=out, now=T0).collect()
    assert [(r.record_type, r.record_id, r.outcome) for r in first] == [("geology", "g1", "applied")]
    parts = synced_tables(spark, data, out).parts
    assert sync_records_job(spark, data, out_dir=out, now=T0 + dt.timedelta(days=1)).collect() == first
    assert synced_tables(spark, data, out).parts == parts
    more = spark.createDataFrame([body(2, ("geology", {"id": "g2", "top": 3, "base": 2}), ("photo", {"id": "f1"}))],
                                 read_table(spark, data, "sync_bodies").select(
                                     "body_id", "received_at", "endpoint", "device_id", "body").schema)
    more.select(*read_table(spark, data, "sync_bodies").columns).write.mode("append").parquet(f"{data}/sync_bodies.parquet")
    found = {(r.record_type, r.record_id): r.outcome for r in sync_records_job(spark, data, out_dir=out, now=T0).collect()}
    assert found == {("geology", "g1"): "applied", ("geology", "g2"): "rejected", ("photo", "f1"): "ledger"}
    tables = synced_tables(spark, data, out)
    assert [r.error for r in tables.read("quarantine").collect()] == ["base_not_above_top"]
    assert sorted(r.body_id for r in tables.read("applied_bodies").collect()) == [1, 2]


def test_bulk_sync_writes_both_tables_or_none(spark, sf0001, scratch, monkeypatch):
    data = field_folder(spark, f"{scratch}/data", sf0001)
    state = FieldState.from_dir(spark, data)
    columns = state["cached_points"].schema
    cached = [{"proj_id": "P", "point_id": "B1"}, {"proj_id": "N", "point_id": "B1", "hole_depth": 3.0}]
    state.tables["cached_points"] = spark.createDataFrame([tuple(r.get(c) for c in columns.names) for r in cached], columns)
    dry = {r.entity: tuple(r[1:]) for r in preview.bulk_sync(spark, state, dry_run=True).collect()}
    assert dry == {"project": (2, 1, 1, 0, False), "point": (2, 1, 1, 0, False)}

    def current():
        tables = synced_tables(spark, data, f"{scratch}/bulk")
        return tables.read("site_projects").count(), tables.read("boreholes").count()

    def stop(self):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(Change, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            preview.bulk_sync(spark, state, dry_run=False, out_dir=f"{scratch}/bulk")
    assert current() == (1, 40)
    done = {r.entity: r.written for r in preview.bulk_sync(spark, state, dry_run=False, out_dir=f"{scratch}/bulk").collect()}
    assert done == {"project": True, "point": True} and current() == (2, 41)
    bad = state["cached_points"].withColumn("type", F.lit("no such type"))
    state.tables["cached_points"] = bad
    found = preview.bulk_sync(spark, state, dry_run=False, out_dir=f"{scratch}/bad").collect()
    assert {(r.entity, r.invalid, r.written) for r in found} == {("project", 0, False), ("point", 2, False)}


def test_tenant_setup_loads_seeds_once(spark, sf0001, scratch):
    data = field_folder(spark, f"{scratch}/data", sf0001)
    seed = {"projects": [{"PROJ_ID": "S", "PROJ_NAME": "Seeded"}], "points": {"S": [{"POINT_ID": "B", "Type": "TP"}]}}
    schema = read_table(spark, data, "sync_bodies").schema
    row = {"body_id": 9, "received_at": T0, "endpoint": "seed", "device_id": "d", "body": json.dumps(seed)}
    spark.createDataFrame([tuple(row[c] for c in schema.names)], schema).write.mode("append").parquet(f"{data}/sync_bodies.parquet")

    def run(tenant="TN100"):
        found = preview.tenant_setup_job(spark, data, tenant, f"{scratch}/out").collect()
        holes = [r for r in found if r.kind == "hole_type"]
        assert [r.position for r in sorted(holes, key=lambda r: r.position)] == list(range(1, len(holes) + 1))
        return sorted((r.kind, r.proj_id, r.point_id or "", r.type or r.name) for r in found if r.kind != "hole_type")

    assert run("TN001") == []
    assert run() == [("point", "S", "B", "TP"), ("project", "S", "", "Seeded")]
    assert run() == []


def test_built_in_hole_types_fill_in_for_an_empty_lookup(spark, sf0001):
    from geoledger.operators.lookups import BUILT_IN_HOLE_TYPES, hole_types, offered_hole_types

    lookups = read_table(spark, sf0001, "lookup_entries")
    assert offered_hole_types(lookups).collect() == hole_types(lookups).collect()
    found = offered_hole_types(lookups.where("lut_name = 'Rig'")).collect()
    assert [(r.value, r.description) for r in found] == BUILT_IN_HOLE_TYPES


def test_reject_report_counts_items_by_first_failed_rule(spark, sf0001, scratch):
    data = field_folder(spark, f"{scratch}/data", sf0001)
    log = read_table(spark, data, "sync_bodies")
    records = body(2, ("geology", {"id": "a", "top": 2, "base": 1}), ("geology", {"id": "b", "top": 2, "base": 1}),
                   ("spt", {"id": "c", "POINT_ID": "none", "top": 1}), ("core", {"top": 1}), ("photo", {"id": "d"}))
    points = {"points": [{"PROJ_ID": " P ", "POINT_ID": "B1", "Type": "no such type"}, {"PROJ_ID": "P"},
                         {"PROJ_ID": "Q", "POINT_ID": "B1"}]}
    rows = [records, (3, T0, "points", "tablet", json.dumps(points)), (4, T0, "records", "tablet", "{")]
    names = ("body_id", "received_at", "endpoint", "device_id", "body")
    rows = [tuple(dict(zip(names, r, strict=True))[c] for c in log.columns) for r in rows]
    bodies = spark.createDataFrame(rows, log.schema)
    found = {tuple(r) for r in preview.sync_reject_report(bodies, FieldState.from_dir(spark, data)).collect()}
    assert found == {
        ("geology", "P", "base_not_above_top", 2), ("spt", "P", "point_not_found", 1), ("core", "P", "not admitted", 1),
        ("point", "P", "type_unknown", 1), ("point", "P", "not admitted", 1), ("point", "Q", "project_not_found", 1),
        ("body", None, "malformed body", 1)}
