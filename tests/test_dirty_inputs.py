"""Dirty rows keep their meaning: repeated members, blanks, odd dates, emptied history.

All rows are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from geoledger.functions.text import loose_json, loose_number, parse_iso_utc
from geoledger.operators.arrivals import duplicate_body_detection
from geoledger.operators.lookups import lookup_usage
from geoledger.operators.models import legend_from_description, refusal_risk_model
from geoledger.sources.bodies import body_items


def test_last_of_repeated_json_members_counts(spark):
    rows = spark.createDataFrame([('{"id":"a","id":"b"}',), ("{",)], "body string")
    found = rows.select(F.try_variant_get(loose_json("body"), "$.id", "string").alias("id")).collect()
    assert [r.id for r in found] == ["b", None]
    body = '{"records":[{"record_type":"spt","record":{"id":"a","id":"b"}},{"record_type":"spt","record":{}}]}'
    when = dt.datetime(2025, 1, 1)
    bodies = spark.createDataFrame(
        [(1, when, "records", "d", body)],
        "body_id bigint, received_at timestamp_ntz, endpoint string, device_id string, body string",
    )
    assert body_items(bodies).count() == 2


def test_numbers_and_dates(spark):
    values = ["1e999", "1e3", "-.5"]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(loose_number("v").alias("n"))
    assert [r.n for r in rows.collect()] == [None, 1000.0, -0.5]
    dates = {
        "2025-03-04T10:00:00+05": dt.datetime(2025, 3, 4, 5),
        "2025-03-04T10:00:00-0530": dt.datetime(2025, 3, 4, 15, 30),
        "2025-03-04": dt.datetime(2025, 3, 4),
        "2025-3-4": None,
    }
    rows = spark.createDataFrame([(v,) for v in dates], "v string").select(parse_iso_utc("v").alias("t"))
    assert [r.t for r in rows.collect()] == list(dates.values())


def test_bodies_of_white_space_are_copies_too(spark):
    when = dt.datetime(2025, 1, 1)
    rows = [(1, when, "records", "a", " "), (2, when, "records", "b", " "), (3, when, "records", "a", "")]
    bodies = spark.createDataFrame(
        rows, "body_id bigint, received_at timestamp_ntz, endpoint string, device_id string, body string"
    )
    (found,) = duplicate_body_detection(bodies).collect()
    assert (found.first_body_id, found.copies, found.devices) == (1, 2, 2)


def test_per_tenant_lookup_without_tenant_is_not_global(spark):
    boreholes = spark.createDataFrame(
        [("T1", "type A", None, "R1", None, None), ("T2", None, None, "R1", None, None)],
        "clnt_id string, type string, status string, rig string, driller_lookup string, grid string",
    )
    lookups = spark.createDataFrame(
        [("Rig", None, "R1"), ("Rig", "T2", "R1"), ("LUT_HoleType", None, "type A")],
        "lut_name string, clnt_id string, value string",
    )
    found = {(r.clnt_id, r.value): r.known for r in lookup_usage(boreholes, lookups).collect()}
    assert found == {("T1", "type A"): True, ("T1", "R1"): False, ("T2", "R1"): True}


GEOLOGY = (
    "clnt_id string, proj_id string, point_id string, top decimal(5,2), base decimal(5,2),"
    " description string, legend string"
)


def test_blank_description_gets_the_most_frequent_legend(spark):
    from decimal import Decimal as D

    rows = [("T", "P", f"B{i}", D(0), D(1), "stiff clay", "CL") for i in range(20)]
    found = legend_from_description(
        spark.createDataFrame([*rows, ("T", "P", "X", D(0), D(1), " ", None), ("T", "P", "Y", D(0), D(1), None, None)], GEOLOGY)
    ).collect()
    by_point = {r.point_id: (r.predicted, r.confidence) for r in found}
    assert len(found) == 21 and by_point["X"] == ("CL", 0.0)


def test_refusal_follows_hole_type_on_few_tests(spark):
    from decimal import Decimal as D

    kinds = [("R", None), ("S", 10)]
    points = [(f"{kind}{i}", kind, n) for kind, n in kinds for i in range(15)]
    spt = spark.createDataFrame(
        [("T", "P", p, D(1), n) for p, _, n in points],
        "clnt_id string, proj_id string, point_id string, top decimal(5,2), n_value int",
    )
    holes = spark.createDataFrame(
        [("T", "P", p, kind) for p, kind, _ in points],
        "clnt_id string, proj_id string, point_id string, type string",
    )
    found = refusal_risk_model(spt, spark.createDataFrame([], GEOLOGY), holes).collect()
    rock = [r.p_refusal for r in found if r.point_id.startswith("R")]
    soil = [r.p_refusal for r in found if r.point_id.startswith("S")]
    assert min(rock) > 0.7 > 0.3 > max(soil)
