"""Projects as AGS 4 files, the exchange format for ground investigation data.

A file is made of groups of lines: names, headings, units and types of the columns, then the data.
All data lines are numbered at once over range partitions, whatever the size of a project; only
the writing of its file, which is the format, is up to one task, line by line.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger.operators.positions import number_rows
from geoledger.operators.readback import DEFAULT_TENANT
from geoledger.plans.sync import write_table
from geoledger.session import new_run_dir
from geoledger.sources.tables import Tables

POINT = ["proj_id", "point_id"]
# Groups of field data: table, and per column its heading, unit, AGS data type and source column.
GROUPS = {
    "PROJ": ("site_projects", [
        ("PROJ_ID", "", "ID", "proj_id"), ("PROJ_NAME", "", "X", "proj_name"), ("PROJ_LOC", "", "X", "location"),
        ("PROJ_CLNT", "", "X", "client"), ("PROJ_ENG", "", "X", "engineer")]),
    "LOCA": ("boreholes", [("LOCA_ID", "", "ID", "point_id"), ("LOCA_TYPE", "", "X", "type"), ("LOCA_FDEP", "m", "2DP", "hole_depth")]),
    "GEOL": ("geology_intervals", [
        ("LOCA_ID", "", "ID", "point_id"), ("GEOL_TOP", "m", "2DP", "top"), ("GEOL_BASE", "m", "2DP", "base"),
        ("GEOL_DESC", "", "X", "description"), ("GEOL_LEG", "", "X", "legend")]),
    "ISPT": ("spt_tests", [("LOCA_ID", "", "ID", "point_id"), ("ISPT_TOP", "m", "2DP", "top"), ("ISPT_NVAL", "", "0DP", "n_value")]),
    "CORE": ("core_runs", [
        ("LOCA_ID", "", "ID", "point_id"), ("CORE_TOP", "m", "2DP", "top"), ("CORE_BASE", "m", "2DP", "base"),
        ("CORE_PREC", "%", "0DP", "tcr"), ("CORE_SREC", "%", "0DP", "scr"), ("CORE_RQD", "%", "0DP", "rqd")]),
}
DEPTH_TABLES = {"geology_intervals": ["top", "base"], "spt_tests": ["top"], "core_runs": ["top", "base"]}
TYPES = {"ID": "Unique identifier", "X": "Text", "2DP": "Value with 2 decimal places", "0DP": "Value with 0 decimal places",
         "DT": "Date"}
UNITS = {"m": "metre", "%": "percentage", "yyyy-mm-dd": "year month day"}


def quoted_line(*values: str) -> str:
    return ",".join('"' + v.replace('"', '""') + '"' for v in values)


def data_line(columns: list[str]) -> Column:
    """A DATA line: quotes are doubled, line breaks become spaces, and null is empty."""
    texts = [F.regexp_replace(F.coalesce(F.col(c).cast("string"), F.lit("")), r"\r\n|\r|\n", " ") for c in columns]
    return F.concat_ws(",", F.lit('"DATA"'), *[F.concat(F.lit('"'), F.replace(t, F.lit('"'), F.lit('""')), F.lit('"')) for t in texts])


def fixed_lines(issued: dt.date) -> list[tuple[str, int, int, str]]:
    """Lines that are the same in every file: group, its place, place of the line before the data, line."""
    tran = [("TRAN_ISNO", "", "X", "1"), ("TRAN_DATE", "yyyy-mm-dd", "DT", issued.isoformat()), ("TRAN_PROD", "", "X", ""),
            ("TRAN_STAT", "", "X", "Final"), ("TRAN_DESC", "", "X", "Master records of the project"), ("TRAN_AGS", "", "X", "4.1"),
            ("TRAN_RECV", "", "X", ""), ("TRAN_DLIM", "", "X", "|"), ("TRAN_RCON", "", "X", "+")]
    heads = {
        "PROJ": (GROUPS["PROJ"][1], []), "TRAN": (tran, [[t[3] for t in tran]]),
        "TYPE": ([("TYPE_TYPE", "", "X"), ("TYPE_DESC", "", "X")], TYPES.items()),
        "UNIT": ([("UNIT_UNIT", "", "X"), ("UNIT_DESC", "", "X")], UNITS.items()),
    } | {name: (columns, []) for name, (_, columns) in GROUPS.items() if name != "PROJ"}
    lines = []
    for place, (name, (columns, rows)) in enumerate(heads.items()):
        group = [quoted_line("GROUP", name), *[quoted_line(kind, *[c[i] for c in columns]) for i, kind in enumerate(("HEADING", "UNIT", "TYPE"))]]
        group += [quoted_line("DATA", *row) for row in rows]
        if place:
            group.insert(0, "")  # an empty line parts groups
        lines += [(name, place, number - len(group), line) for number, line in enumerate(group)]
    return lines


def ags_export(tables: dict[str, DataFrame], folder: str, tenant: str = DEFAULT_TENANT,
               issued: dt.date | None = None) -> DataFrame:
    """Write one AGS 4 file per project of the tenant; return the data lines of its groups.

    Files are in ``files/project=<project>``. Depth records whose point is unknown are written to
    ``set_aside/<table>`` instead. A group without data is left out, as the format asks.
    """
    own = {name: tables[name].where(F.col("clnt_id") == tenant) for name, _ in GROUPS.values()}
    projects = own["site_projects"].dropDuplicates(["proj_id"])
    own |= {"site_projects": projects, "boreholes": own["boreholes"].dropDuplicates(POINT)}
    points = own["boreholes"].select(*POINT)
    for name, depths in DEPTH_TABLES.items():
        rows = own[name].dropDuplicates([*POINT, *depths])
        write_table(rows.join(points, POINT, "left_anti"), f"{folder}/set_aside/{name}")
        own[name] = rows.join(points, POINT, "left_semi")

    data = []
    for group, (name, columns) in GROUPS.items():
        order = [F.col(c) if c in own[name].columns else F.lit(None) for c in ("point_id", "top", "base")]
        types = ("string", "decimal(5,2)", "decimal(5,2)")
        keys = [c.cast(t).alias(f"by_{i}") for i, (c, t) in enumerate(zip(order, types, strict=True))]
        data.append(own[name].join(projects.select("proj_id"), "proj_id", "left_semi").select(
            "proj_id", F.lit(group).alias("group_name"), *keys, data_line([c[3] for c in columns]).alias("line")))
    in_order = [F.col(f"by_{i}").asc_nulls_first() for i in range(3)]
    lines = number_rows(reduce(DataFrame.unionByName, data), ["proj_id", "group_name"], in_order)
    lines = write_table(lines.select("proj_id", "group_name", "position", "line"), f"{folder}/lines")

    fixed = tables["site_projects"].sparkSession.createDataFrame(
        fixed_lines(issued or dt.datetime.now(dt.timezone.utc).date()), "group_name string, place int, position int, line string")
    always = F.explode(F.array(*[F.lit(name) for name in ("TRAN", "TYPE", "UNIT")])).alias("group_name")
    present = lines.select("proj_id", "group_name").distinct().unionByName(projects.select("proj_id", always))
    places = fixed.select("group_name", "place").distinct()
    whole = present.join(fixed, "group_name").unionByName(lines.join(places, "group_name"))
    whole = whole.withColumnRenamed("proj_id", "project").repartition("project")
    whole.sortWithinPartitions("project", "place", "position").select("project", "line").write.partitionBy(
        "project").option("lineSep", "\r\n").text(f"{folder}/files")
    return lines


def ags_export_job(spark: SparkSession, data_dir: str, tenant: str = DEFAULT_TENANT,
                   out_dir: str | None = None) -> DataFrame:
    """Write every project as an AGS 4 file and return the data lines."""
    t = Tables(spark, data_dir)
    tables = {name: getattr(t, name) for name, _ in GROUPS.values()}
    return ags_export(tables, out_dir or new_run_dir(spark, "ags_export"), tenant)
