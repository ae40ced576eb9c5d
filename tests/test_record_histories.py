"""Versions of records, overwritten and replayed ledger rows, packages and pseudonyms.

Every id, name, address and secret below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import json
from decimal import Decimal as D
from pathlib import Path

from pyspark.sql import functions as F

from geoledger.operators.revisions import comparable, record_revisions
from geoledger.plans.replay import MASTER_TABLES, ledger_replay, overwritten_records
from geoledger.plans.sharing import shareable_access_log
from geoledger.plans.sync import STATE_KEYS, FieldState
from geoledger.states import TableStates

T0 = dt.datetime(2025, 1, 1)
LOOKUPS = "lut_name string, clnt_id string, value string, type_id string, code string, description string, lut_row_id int"


def test_numbers_are_compared_by_value(spark):
    texts = ["1", "1.0", "1e0", "1.50", "1.5", "1e8", "100000000", '"1.0"', '{"b":2.0,"a":"\\"3.0"}', '{"a":"\\"3.0","b":2}', "null"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = [r[0] for r in rows.select(comparable(F.to_json(F.parse_json("t")))).collect()]
    assert found == ["1", "1", "1", "1.5", "1.5", "100000000", "100000000", '"1.0"', '{"a":"\\"3.0","b":2}', '{"a":"\\"3.0","b":2}', "null"]


def test_versions_skip_what_is_sent_again(spark):
    def body(number, *records):
        items = [{"record_type": "photo", "record": {"id": i, "PROJ_ID": "P", "POINT_ID": "B", **v}} for i, v in records]
        return number, T0 + dt.timedelta(hours=number), "records", f"tab{number}", json.dumps({"records": items})

    rows = [body(1, ("a", {"x": 1}), ("b", {})), body(2, ("a", {"x": 1.0})), body(3, ("a", {"x": None, "é": 1}), ("a", {"é": 1, "Z": 2})),
            body(4, ("a", {"x": 1}))]
    bodies = spark.createDataFrame(rows + rows[:1], "body_id bigint, received_at timestamp_ntz, endpoint string, device_id string, body string")
    found = sorted(tuple(r) for r in record_revisions(bodies).collect())
    assert [(r[1], *r[2:6], *r[7:]) for r in found] == [
        ("a", 1, 1, 0, "tab1", None, 3), ("a", 2, 3, 0, "tab3", "x,é", 3), ("a", 3, 3, 1, "tab3", "Z,x", 4),
        ("a", 4, 4, 0, "tab4", "Z,x,é", None), ("b", 1, 1, 1, "tab1", None, None)]
    assert found[0][6] == T0 + dt.timedelta(hours=1)


def test_bodies_are_parsed_once(spark):
    # A body and a record made up for the test.
    text = '{"records": [{"record_type": "photo", "record": {"id": "a", "PROJ_ID": "P", "POINT_ID": "B"}}]}'
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def read(number):
        seen.add(1)
        return text

    bodies = spark.range(5).select(F.col("id").alias("body_id"), F.lit(T0).alias("received_at"), F.lit("records").alias("endpoint"),
                                   F.lit("tab").alias("device_id"), read.asNondeterministic()("id").alias("body"))
    assert record_revisions(bodies).count() == 1 and seen.value == 5


def ledger_of(spark, rows):
    made = [(kind, i, p, q, T0 + dt.timedelta(hours=hour), json.dumps({"id": i, "PROJ_ID": "P", "POINT_ID": "B", **v}))
            for kind, i, p, q, hour, v in rows]
    return spark.createDataFrame(
        made, "record_type string, record_id string, proj_id string, point_id string, updated_at timestamp_ntz, payload string")


def test_later_records_overwrite_earlier_ones(spark):
    holes = spark.createDataFrame([("TN001", "P", "B")], "clnt_id string, proj_id string, point_id string")
    ledger = ledger_of(spark, [
        ("geology", "a", "P", "B", 1, {"top": 1, "base": 2, "description": "clay"}),
        ("geology", "b", "P", "B", 2, {"top": "1.001", "base": 2, "description": " clay "}),
        ("geology", "c", "P", "B", 0, {"top": 1, "base": 2, "description": "sand"}),
        ("geology", "d", "P", "B", 9, {"top": 2, "base": 1}), ("spt", "e", "P", "B", 3, {"top": 1, "nValue": 5}),
        ("spt", "f", "P", "B", 3, {"top": 1, "nValue": 6}), ("photo", "g", "P", "B", 3, {"top": 1})])
    found = overwritten_records(ledger, holes, spark.createDataFrame([], LOOKUPS)).collect()
    assert sorted((r.record_id, r.top, r.base, r.winner_id, r.lost) for r in found) == [
        ("a", 1, 2, "b", False), ("c", 1, 2, "b", True), ("e", 1, None, "f", True)]


def test_replayed_records_reach_the_master(spark, sf0001, scratch):
    point = {"clnt_id": F.lit("TN001"), "proj_id": F.lit("P"), "point_id": F.lit("B")}
    masters = {name: spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0) for name in MASTER_TABLES}
    holes = spark.range(1).select(*[v.alias(c) for c, v in point.items()])
    state = FieldState({"boreholes": holes, **masters}, spark.createDataFrame([], LOOKUPS))
    ledger = ledger_of(spark, [
        ("geology", "a", " P", "B", 1, {"PROJ_ID": "other", "top": 1, "base": 2, "description": "clay"}),
        ("geology", "b", "P", "B", 2, {"top": 1, "base": 2, "description": "sand"}),
        ("core", "c", "P", "X", 1, {"top": 1, "base": 2}), ("spt", "d", "P", "B", 1, {"top": 3, "nValue": "7"})])
    found = {r.record_id: (r.outcome, r.error) for r in ledger_replay(ledger, state, f"{scratch}/first").collect()}
    assert found == {"a": ("replaced", None), "b": ("synced", None), "c": ("failed", "point_not_found"), "d": ("synced", None)}
    stored = TableStates(spark, f"{scratch}/first", masters, STATE_KEYS)
    after = FieldState({"boreholes": holes, **{name: stored.read(name) for name in MASTER_TABLES}}, state.lookups)
    assert [(r.top, r.description) for r in after["geology_intervals"].collect()] == [(D(1), "sand")]
    assert [(r.top, r.n_value) for r in after["spt_tests"].collect()] == [(D(3), 7)] and after["core_runs"].count() == 0
    again = {r.record_id: r.outcome for r in ledger_replay(ledger, after, f"{scratch}/second").collect()}
    assert again == {"c": "failed"}


def test_pseudonyms_match_between_tables(spark, scratch):
    users = spark.createDataFrame(
        [("u1", "E1", "Amy ", "Amy Lee", "AL", " ", "a@x.example", "Driller", "{}")],
        "id string, employee_code string, login_username string, full_name string, initials string, phone string,"
        " email string, role_title string, metadata string")
    accounts = spark.createDataFrame([("k1", "u1", "A@x.example", "h")], "id string, user_id string, login_email string, password_hash string")
    events = spark.createDataFrame(
        [("e1", "k1", "u1", "s1", " amy", "10.0.0.1 , 10.0.0.2", "agent", "{}"), ("e2", None, None, "", "", None, None, None)],
        "id string, account_id string, user_id string, session_id string, login_identifier string, ip_address string,"
        " user_agent string, metadata string")
    secret = "s" * 70
    copy = shareable_access_log({"app_users": users, "auth_accounts": accounts, "auth_events": events}, scratch, secret)

    def name(value):
        return hmac.new(secret.encode(), value.encode(), hashlib.sha256).hexdigest()

    found = {r.id: tuple(r[1:]) for r in copy.collect()}
    assert found == {"e1": tuple(map(name, ("k1", "u1", "s1", "amy", "10.0.0.1"))), "e2": (None,) * 5}
    user = spark.read.parquet(f"{scratch}/app_users").first().asDict()
    assert (user["id"], user["login_username"], user["phone"], user["role_title"]) == (name("u1"), name("amy"), None, "Driller")
    account = spark.read.parquet(f"{scratch}/auth_accounts").first().asDict()
    assert account == {"id": name("k1"), "user_id": name("u1"), "login_email": user["email"]}
