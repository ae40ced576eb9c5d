"""AGS 4 files of small projects made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
from decimal import Decimal as D
from pathlib import Path

from geoledger.plans.ags import ags_export

KEY = "clnt_id string, proj_id string"


def test_files_hold_all_groups_in_order(spark, scratch):
    points = [("T", "P", f"B{i:03d}", "BH", D(i)) for i in range(300)] + [("T", "Q", "A", None, None), ("U", "P", "X", None, None)]
    layers = [("T", "P", "B001", D(2), D(3), 'so-called "clay"\r\nwith\nsand', None), ("T", "P", "B001", D(0), D(2), None, "CL"),
              ("T", "P", "lost", D(0), D(1), None, None)]
    tables = {
        "site_projects": spark.createDataFrame([("T", "P", "Pier", None, "C", "E"), ("T", "Q", None, None, None, None)],
                                               f"{KEY}, proj_name string, location string, client string, engineer string"),
        "boreholes": spark.createDataFrame(points, f"{KEY}, point_id string, type string, hole_depth decimal(6,2)"),
        "geology_intervals": spark.createDataFrame(
            layers, f"{KEY}, point_id string, top decimal(5,2), base decimal(5,2), description string, legend string"),
        "spt_tests": spark.createDataFrame([("T", "P", "B002", D(1), None, 7)],
                                           f"{KEY}, point_id string, top decimal(5,2), base decimal(5,2), n_value int"),
        "core_runs": spark.createDataFrame(
            [], f"{KEY}, point_id string, top decimal(5,2), base decimal(5,2), tcr smallint, scr smallint, rqd smallint"),
    }
    found = {(r.proj_id, r.group_name, r.position): r.line
             for r in ags_export(tables, scratch, "T", dt.date(2025, 1, 2)).collect()}
    assert len(found) == 2 + 301 + 2 + 1
    assert found["P", "PROJ", 1] == '"DATA","P","Pier","","C","E"'
    assert found["P", "LOCA", 13] == '"DATA","B012","BH","12.00"'
    assert found["P", "GEOL", 2] == '"DATA","B001","2.00","3.00","so-called ""clay"" with sand",""'
    (file,) = Path(f"{scratch}/files/project=P").glob("*.txt")
    text = file.read_bytes().decode()
    rows = list(csv.reader(text.split("\r\n")))
    assert [r[1] for r in rows if r[:1] == ["GROUP"]] == ["PROJ", "TRAN", "TYPE", "UNIT", "LOCA", "GEOL", "ISPT"]
    start = rows.index(["GROUP", "LOCA"])
    assert [r[0] for r in rows[start : start + 5]] == ["GROUP", "HEADING", "UNIT", "TYPE", "DATA"] and rows[start - 1] == []
    assert [r[1] for r in rows[start + 4 : start + 304]] == [p[2] for p in points[:300]]
    assert [r.point_id for r in spark.read.parquet(f"{scratch}/set_aside/geology_intervals").collect()] == ["lost"]
