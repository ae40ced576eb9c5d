"""Applying the body log to the ledger, the point cache and the master tables.

Record bodies: admit items, backfill missing parents into the point cache,
store every admitted item in the ledger, then cleanse, validate and merge
geology, SPT and core items into their master tables. Point bodies: upsert the
point cache, then cleanse, validate and merge points into the master. Invalid
items are quarantined with their first broken rule instead of failing a batch.

Every job computes new table states with joins and aggregations and never overwrites
a path that it reads. The syncs keep their states, the ids of applied bodies and the
outcomes in one folder (``synced_tables``): they read and write only the buckets that the
new bodies touch, and a run with the same folder applies only bodies it has not seen.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger.functions.text import blank_to_null, clean_text, loose_number, strip_edges
from geoledger.operators import merge
from geoledger.operators.cleanse import (
    admitted_items,
    cleanse_core,
    cleanse_geology,
    cleanse_points,
    cleanse_spt,
    member_json,
    member_text,
    present,
    with_moisture,
)
from geoledger.operators.readback import DEFAULT_TENANT
from geoledger.operators.validate import (
    point_checks,
    point_error,
    with_core_error,
    with_geology_error,
    with_spt_error,
)
from geoledger.session import at_once, materialize, new_run_dir, shared_dir
from geoledger.sources.bodies import body_items, items_of, parsed_bodies, rejects_of, seed_document_scan
from geoledger.sources.tables import Tables
from geoledger.states import Change, TableStates

STATE_TABLES = (
    "site_projects", "boreholes", "geology_intervals", "spt_tests", "core_runs",
    "cached_points", "job_records",
)
CACHE_COLUMNS = [
    "proj_id", "point_id", "type", "hole_depth", "location", "remarks", "status", "rig",
    "driller_lookup", "grid",
]


@dataclass
class FieldState:
    """Current states of the mutable tables, plus the fixed lookups."""

    tables: dict[str, DataFrame]
    lookups: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "FieldState":
        t = Tables(spark, data_dir)
        return cls({n: getattr(t, n) for n in STATE_TABLES}, t.lookup_entries)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


@dataclass
class SyncResult:
    """New table states (with ``action``), the report and quarantined items."""

    states: dict[str, DataFrame] = field(default_factory=dict)
    report: DataFrame | None = None
    quarantine: DataFrame | None = None


# ---------------------------------------------------------------- parents

def backfill_parents(admitted: DataFrame, cache: DataFrame, projects: DataFrame,
                     boreholes: DataFrame, tenant: str = DEFAULT_TENANT) -> DataFrame:
    """Parents that admitted records need and the point cache lacks.

    Pairs already cached (exact match) yield nothing. Otherwise the project must
    exist for the tenant; a point known to the master is copied, others stubbed.
    """
    pairs = admitted.select("proj_id", "point_id").distinct()
    missing = pairs.join(cache.select("proj_id", "point_id").distinct(), ["proj_id", "point_id"], "left_anti")
    proj = projects.where(F.col("clnt_id") == tenant).select("proj_id").distinct().withColumn("_proj", F.lit(True))
    master = boreholes.where(F.col("clnt_id") == tenant).dropDuplicates(["proj_id", "point_id"]).select(
        "proj_id", "point_id", "type", F.col("hole_depth").cast("double").alias("hole_depth"), "location",
        "remarks", "status", "rig", "driller_lookup", "grid", F.lit(True).alias("_pt"),
    )
    j = missing.join(proj, "proj_id", "left").join(master, ["proj_id", "point_id"], "left")
    outcome = (
        F.when(F.col("_proj").isNull(), F.lit("project_not_found"))
        .when(F.col("_pt"), F.lit("copied"))
        .otherwise(F.lit("stub"))
    )
    copied = F.col("_pt") & F.col("_proj").isNotNull()
    return j.select(
        "proj_id", "point_id", outcome.alias("outcome"),
        *[F.when(copied, F.col(c)).alias(c) for c in CACHE_COLUMNS[2:]],
    )


def cache_with_parents(cache: DataFrame, parents: DataFrame) -> DataFrame:
    """Point cache with copied and stub parents appended; cached rows unchanged."""
    added = parents.where(F.col("outcome") != "project_not_found").select(*CACHE_COLUMNS)
    return cache.unionByName(added, allowMissingColumns=True)


# ---------------------------------------------------------------- records

@dataclass(frozen=True)
class Entity:
    """How items of one record type are checked and merged into their master table."""

    table: str
    checked: Callable[[DataFrame, FieldState, str], DataFrame]
    source: Callable[[DataFrame, str], DataFrame]
    key: list[str]
    owned: list[str]

    def merged(self, items: DataFrame, state: FieldState, tenant: str) -> DataFrame:
        """New master state after merging the valid ones of checked items."""
        valid = items.where(F.col("error").isNull())
        return merge.upsert(state[self.table], self.source(valid, tenant), self.key, self.owned, {"clnt_id": tenant})


def checked_geology(admitted: DataFrame, state: FieldState, tenant: str) -> DataFrame:
    geology = with_moisture(cleanse_geology(admitted), state.lookups)
    return with_geology_error(geology, state["boreholes"], tenant)


def checked_spt(admitted: DataFrame, state: FieldState, tenant: str) -> DataFrame:
    return with_spt_error(cleanse_spt(admitted), state["boreholes"], state.lookups, tenant)


def checked_core(admitted: DataFrame, state: FieldState, tenant: str) -> DataFrame:
    return with_core_error(cleanse_core(admitted), state["boreholes"], state.lookups, tenant)


# In the order in which they are applied.
ENTITIES = {
    "geology": Entity("geology_intervals", checked_geology, merge.geology_source, merge.GEOLOGY_KEY, merge.GEOLOGY_OWNED),
    "spt": Entity("spt_tests", checked_spt, merge.spt_source, merge.SPT_KEY, merge.SPT_OWNED),
    "core": Entity("core_runs", checked_core, merge.core_source, merge.CORE_KEY, merge.CORE_OWNED),
}


def record_errors(admitted: DataFrame, state: FieldState, tenant: str):
    """Cleansed geology, SPT and core items with their first error."""
    return tuple(entity.checked(admitted, state, tenant) for entity in ENTITIES.values())


ON_ERROR = ("quarantine", "fail")


def failing_entities(errors: DataFrame) -> set[str]:
    """Entities (geology, spt, core) with at least one invalid item."""
    rows = errors.where(F.col("error").isNotNull()).groupBy("entity").agg(F.count(F.lit(1)).alias("n")).collect()
    return {r["entity"] for r in rows}


def apply_records(bodies: DataFrame, state: FieldState, tenant: str = DEFAULT_TENANT,
                  now: dt.datetime | None = None, on_error: str = "quarantine") -> SyncResult:
    """New states after applying record bodies; see :func:`apply_record_items`."""
    return apply_record_items(materialize(admitted_items(body_items(bodies))), state, tenant, now, on_error)


def apply_record_items(admitted: DataFrame, state: FieldState, tenant: str = DEFAULT_TENANT,
                       now: dt.datetime | None = None, on_error: str = "quarantine") -> SyncResult:
    """New ledger, cache and master states after applying admitted record items.

    ``on_error='quarantine'`` applies every valid item and reports the rest.
    ``on_error='fail'`` keeps all-or-nothing writes per entity in the order
    geology, SPT, core: the first entity with an invalid item, and every entity
    after it, keeps its current master state; the ledger is written regardless.
    Items of such entities are reported as 'not_applied'.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    parents = backfill_parents(admitted, state["cached_points"], state["site_projects"], state["boreholes"], tenant)
    ledger = merge.upsert(state["job_records"], merge.ledger_source(admitted, now), merge.LEDGER_KEY, merge.LEDGER_OWNED)
    shared_dir(admitted.sparkSession)
    found = at_once(lambda entity: materialize(entity.checked(admitted, state, tenant)), list(ENTITIES.values()))
    checked = dict(zip(ENTITIES, found, strict=True))
    result = SyncResult()
    result.states["cached_points"] = cache_with_parents(state["cached_points"], parents)
    result.states["job_records"] = ledger
    errors = reduce(DataFrame.unionByName, [
        items.select("body_id", "position", "error", F.lit(name).alias("entity")) for name, items in checked.items()])
    skipped: list[str] = []
    if on_error == "fail":
        failing = failing_entities(errors)
        order = list(ENTITIES)
        first = next((i for i, name in enumerate(order) if name in failing), len(order))
        skipped = order[first:]
    for name, entity in ENTITIES.items():
        if name not in skipped:
            result.states[entity.table] = entity.merged(checked[name], state, tenant)
    result.quarantine = errors.where(F.col("error").isNotNull()).join(
        admitted.select("body_id", "position", "record_type", "record_id", "proj_id", "point_id"),
        ["body_id", "position"],
    )
    last = merge.last_per_key(
        admitted.select("record_type", "record_id", "proj_id", "point_id", "route", *merge.order_of(admitted)),
        merge.LEDGER_KEY, ["proj_id", "point_id", "route"],
    )
    e = errors.select(F.col("body_id").alias("_body_id"), F.col("position").alias("_position"), "error")
    rep = last.join(e, merge.ORDER, "left")
    outcome = F.when(F.col("route") == "ledger", F.lit("ledger"))
    if skipped:
        outcome = outcome.when(F.col("route").isin(*skipped), F.lit("not_applied"))
    outcome = outcome.when(F.col("error").isNull(), F.lit("applied")).otherwise(F.lit("rejected"))
    result.report = rep.select(
        "record_type", "record_id", "proj_id", "point_id", outcome.alias("outcome"), "error", *merge.ORDER)
    return result


# ---------------------------------------------------------------- points

def admitted_points(items: DataFrame) -> DataFrame:
    """Point items with both ids present (null, '' and 0 missing), ids trimmed."""
    rec = F.col("rec")
    ok = rec.isNotNull() & present(member_json(rec, "PROJ_ID")) & present(member_json(rec, "POINT_ID"))
    return items.where((F.col("endpoint") == "points") & ok).select(
        "body_id", "position", "endpoint", "rec",
        strip_edges(member_text(rec, "PROJ_ID")).alias("proj_id"),
        strip_edges(member_text(rec, "POINT_ID")).alias("point_id"),
    )


def cache_source(points: DataFrame) -> DataFrame:
    """Point items in the cache layout: '' becomes null, text untrimmed."""
    rec = F.col("rec")

    def text(k: str):
        return blank_to_null(member_text(rec, k))

    return points.select(
        "proj_id", "point_id",
        text("Type").alias("type"),
        loose_number(member_text(rec, "HoleDepth")).alias("hole_depth"),
        text("Location").alias("location"), text("Remarks").alias("remarks"),
        text("Status").alias("status"), text("Rig").alias("rig"),
        text("DrillerLookup").alias("driller_lookup"), text("Grid").alias("grid"),
        *merge.order_of(points),
    )


def apply_points(bodies: DataFrame, state: FieldState, tenant: str = DEFAULT_TENANT) -> SyncResult:
    """New point cache and master point states after applying point bodies."""
    return apply_point_items(materialize(admitted_points(body_items(bodies))), state, tenant)


def apply_point_items(items: DataFrame, state: FieldState, tenant: str = DEFAULT_TENANT) -> SyncResult:
    """New point cache and master point states after applying admitted point items."""
    clean = cleanse_points(items)
    checked = point_checks(clean, state["site_projects"], state.lookups, tenant)
    checked = materialize(checked.withColumn("error", point_error(checked)))
    known_project = items.join(
        state["site_projects"].where(F.col("clnt_id") == tenant).select("proj_id").distinct(), "proj_id", "left_semi"
    )
    result = SyncResult()
    result.states["cached_points"] = merge.upsert(
        state["cached_points"], cache_source(known_project), ["proj_id", "point_id"], CACHE_COLUMNS[2:])
    valid = checked.where(F.col("error").isNull())
    result.states["boreholes"] = merge.upsert(
        state["boreholes"], merge.point_source(valid, tenant), merge.POINT_KEY, merge.POINT_OWNED, {"clnt_id": tenant})
    result.quarantine = checked.where(F.col("error").isNotNull()).select(
        "body_id", "position", "proj_id", "point_id", "error", F.lit("point").alias("entity"))
    last = merge.last_per_key(items.select("proj_id", "point_id", *merge.order_of(items)), ["proj_id", "point_id"], [])
    e = checked.select(F.col("body_id").alias("_body_id"), F.col("position").alias("_position"), "error")
    rep = last.join(e, merge.ORDER, "left")
    outcome = F.when(F.col("error").isNull(), F.lit("applied")).otherwise(F.lit("rejected"))
    result.report = rep.select("proj_id", "point_id", outcome.alias("outcome"), "error", *merge.ORDER)
    return result


# ---------------------------------------------------------------- writing

def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write one state or report and read it back, cutting the lineage."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def strip_order(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in merge.ORDER if c in df.columns])


# ---------------------------------------------------------------- syncs that go on

POINT = ["proj_id", "point_id"]
STATE_KEYS = {name: POINT for name in STATE_TABLES} | {
    "site_projects": ["proj_id"], "job_records": merge.LEDGER_KEY, "outcomes": ["key_a", "key_b"]}
OUTCOME_KEY = ["kind", "key_a", "key_b"]
# Tables that the syncs keep beside the field tables; all but the outcomes only grow.
SYNC_TABLES = {
    "outcomes": "kind string, key_a string, key_b string, proj_id string, point_id string, outcome string,"
                " error string, _body_id bigint, _position int",
    "applied_bodies": "body_id bigint",
    "body_rejects": "body_id bigint, endpoint string, device_id string, received_at timestamp_ntz, reason string",
    "quarantine": "body_id bigint, position int, entity string, record_type string, record_id string,"
                  " proj_id string, point_id string, error string",
}


def synced_tables(spark: SparkSession, data_dir: str, folder: str) -> TableStates:
    """The field tables of ``data_dir`` with all that syncs have changed in ``folder``.

    Beside them are ``outcomes`` (one row per saved point or record), ``applied_bodies``,
    ``body_rejects`` and ``quarantine`` (invalid items with their first error).
    """
    t = Tables(spark, data_dir)
    initial = {name: merge.with_order(getattr(t, name)) for name in STATE_TABLES}
    initial |= {name: spark.createDataFrame([], schema) for name, schema in SYNC_TABLES.items()}
    return TableStates(spark, folder, initial, STATE_KEYS)


def publish_together(spark: SparkSession, folder: str, state: FieldState, changed: dict[str, DataFrame]) -> TableStates:
    """Write new states of several tables to ``folder`` and make them current at the same moment."""
    initial = {name: merge.with_order(state[name]) for name in changed}
    tables = TableStates(spark, folder, initial, STATE_KEYS)
    change = Change(tables, tables.next_version())
    at_once(lambda new: change.replace(*new, set(tables.buckets)), list(changed.items()))
    change.publish()
    return tables


def apply_bodies(tables: TableStates, version: int, bodies: DataFrame, lookups: DataFrame, tenant: str,
                 now: dt.datetime | None = None, on_error: str = "quarantine") -> None:
    """Apply point bodies, then record bodies, that were not applied before; publish all changes together."""
    fresh = bodies.join(tables.read("applied_bodies"), "body_id", "left_anti")
    parsed = materialize(parsed_bodies(fresh))
    endpoints = {r.endpoint for r in parsed.select("endpoint").distinct().collect()}
    if not endpoints:
        return
    change, outcomes = Change(tables, version), []
    items, invalid = items_of(parsed), []
    points, records = at_once(materialize, [admitted_points(items), admitted_items(items)])
    by_point = tables.buckets_of("boreholes", points.select(*POINT).unionByName(records.select(*POINT)))
    by_record = tables.buckets_of("job_records", records)
    touched = {name: by_point for name in STATE_TABLES} | {"job_records": by_record, "site_projects": None}
    state = FieldState({name: tables.read(name, touched[name]) for name in STATE_TABLES}, lookups)

    def keep(result: SyncResult, kind: str, keys: list[str]) -> None:
        written = at_once(lambda new: change.replace(*new, touched[new[0]]), list(result.states.items()))
        # Later steps read what this one wrote: records are checked against new points.
        state.tables.update(zip(result.states, written, strict=True))
        outcomes.append(result.report.select(
            F.lit(kind).alias("kind"), *[F.col(k).alias(c) for k, c in zip(keys, OUTCOME_KEY[1:], strict=True)],
            *POINT, "outcome", "error", *merge.ORDER))
        invalid.append(result.quarantine)

    if "points" in endpoints:
        keep(apply_point_items(points, state, tenant), "point", POINT)
    if "records" in endpoints:
        keep(apply_record_items(records, state, tenant, now, on_error), "record", merge.LEDGER_KEY)
    both = by_point | by_record
    rows = reduce(DataFrame.unionByName, [tables.read("outcomes", both), *outcomes])
    values = [c for c in rows.columns if c not in OUTCOME_KEY + merge.ORDER]
    quarantine = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), invalid, tables.initial["quarantine"])
    added = {"quarantine": quarantine, "body_rejects": rejects_of(parsed), "applied_bodies": parsed.select("body_id")}
    at_once(lambda write: write(), [
        lambda: change.replace("outcomes", merge.last_per_key(rows, OUTCOME_KEY, values), both),
        *[partial(change.add, name, new) for name, new in added.items()]])
    change.publish()


def _sync_job(spark: SparkSession, data_dir: str, endpoint: str, tenant: str, out_dir: str | None, **how) -> DataFrame:
    tables = synced_tables(spark, data_dir, out_dir or new_run_dir(spark, f"sync_{endpoint}"))
    t = Tables(spark, data_dir)
    bodies = t.sync_bodies.where(F.col("endpoint") == endpoint)
    apply_bodies(tables, tables.next_version(), bodies, t.lookup_entries, tenant, **how)
    return tables.read("outcomes")


def sync_records_job(spark: SparkSession, data_dir: str, tenant: str = DEFAULT_TENANT,
                     out_dir: str | None = None, now: dt.datetime | None = None,
                     on_error: str = "quarantine") -> DataFrame:
    """Apply every record body; one outcome row per saved record key.

    ``out_dir`` keeps the new states (see :func:`synced_tables`). Running again with the same
    folder applies only bodies that are new since then.
    """
    found = _sync_job(spark, data_dir, "records", tenant, out_dir, now=now, on_error=on_error)
    return found.where(F.col("kind") == "record").select(
        F.col("key_a").alias("record_type"), F.col("key_b").alias("record_id"), *POINT, "outcome")


def sync_points_job(spark: SparkSession, data_dir: str, tenant: str = DEFAULT_TENANT,
                    out_dir: str | None = None) -> DataFrame:
    """Apply every point body; one outcome row per saved point key. ``out_dir`` is as for records."""
    found = _sync_job(spark, data_dir, "points", tenant, out_dir)
    return found.where(F.col("kind") == "point").select(*POINT, "outcome", "error")


def backfill_parents_job(spark: SparkSession, data_dir: str, tenant: str = DEFAULT_TENANT,
                         out_dir: str | None = None) -> DataFrame:
    """Parents the admitted records need; copied and stub rows join the cache."""
    out_dir = out_dir or new_run_dir(spark, "backfill_parents")
    t = Tables(spark, data_dir)
    admitted = admitted_items(body_items(t.sync_bodies))
    parents = write_table(
        backfill_parents(admitted, t.cached_points, t.site_projects, t.boreholes, tenant), f"{out_dir}/parents")
    write_table(cache_with_parents(t.cached_points, parents), f"{out_dir}/cached_points")
    return parents


def _upsert_job(spark, data_dir, tenant, out_dir, name, build):
    out_dir = out_dir or new_run_dir(spark, f"upsert_{name}")
    state = FieldState.from_dir(spark, data_dir)
    bodies = Tables(spark, data_dir).sync_bodies
    new_state, quarantine = build(bodies, state)
    written = write_table(new_state, f"{out_dir}/{name}")
    if quarantine is not None:
        write_table(quarantine, f"{out_dir}/quarantine")
    return strip_order(written)


def upsert_points_job(spark: SparkSession, data_dir: str, tenant: str = DEFAULT_TENANT,
                      out_dir: str | None = None) -> DataFrame:
    """New master point state after merging every valid point item."""
    def build(bodies, state):
        r = apply_points(bodies.where(F.col("endpoint") == "points"), state, tenant)
        return r.states["boreholes"], r.quarantine
    return _upsert_job(spark, data_dir, tenant, out_dir, "boreholes", build)


def _record_upsert(name: str, tenant: str):
    entity = ENTITIES[name]

    def build(bodies, state):
        admitted = admitted_items(body_items(bodies.where(F.col("endpoint") == "records")))
        checked = materialize(entity.checked(admitted, state, tenant))
        invalid = checked.where(F.col("error").isNotNull()).select(
            "body_id", "position", "record_id", "proj_id", "point_id", "error", F.lit(name).alias("entity"))
        return entity.merged(checked, state, tenant), invalid
    return build


def upsert_geology_job(spark: SparkSession, data_dir: str, tenant: str = DEFAULT_TENANT,
                       out_dir: str | None = None) -> DataFrame:
    """New master geology state after merging every valid geology item."""
    return _upsert_job(spark, data_dir, tenant, out_dir, "geology_intervals", _record_upsert("geology", tenant))


def upsert_spt_job(spark: SparkSession, data_dir: str, tenant: str = DEFAULT_TENANT,
                   out_dir: str | None = None) -> DataFrame:
    """New master SPT state after merging every valid SPT item."""
    return _upsert_job(spark, data_dir, tenant, out_dir, "spt_tests", _record_upsert("spt", tenant))


def upsert_core_job(spark: SparkSession, data_dir: str, tenant: str = DEFAULT_TENANT,
                    out_dir: str | None = None) -> DataFrame:
    """New master core state after merging every valid core item."""
    return _upsert_job(spark, data_dir, tenant, out_dir, "core_runs", _record_upsert("core", tenant))


def upsert_ledger_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      now: dt.datetime | None = None) -> DataFrame:
    """New ledger state after storing every admitted record, marked synced."""
    out_dir = out_dir or new_run_dir(spark, "upsert_ledger")
    t = Tables(spark, data_dir)
    admitted = admitted_items(body_items(t.sync_bodies))
    state = merge.upsert(t.job_records, merge.ledger_source(admitted, now), merge.LEDGER_KEY, merge.LEDGER_OWNED)
    return strip_order(write_table(state, f"{out_dir}/job_records"))


def upsert_projects_job(spark: SparkSession, data_dir: str, tenant: str = DEFAULT_TENANT,
                        out_dir: str | None = None) -> DataFrame:
    """New master project state after merging the seed documents' projects that have an id and a name."""
    out_dir = out_dir or new_run_dir(spark, "upsert_projects")
    t = Tables(spark, data_dir)
    seeds = seed_document_scan(t.sync_bodies).where(F.col("kind") == "project").select(
        "body_id", "position", *[clean_text(c).alias(c) for c in ("proj_id", "name", "location", "client", "engineer")])
    seeds = seeds.where(F.col("proj_id").isNotNull() & F.col("name").isNotNull())
    clients = t.lookup_entries.where((F.col("lut_name") == "Clients") & (F.col("clnt_id") == tenant))
    source = merge.project_source(seeds, clients, tenant)
    state = merge.upsert(t.site_projects, source, merge.PROJECT_KEY, merge.PROJECT_OWNED, {"clnt_id": tenant})
    return strip_order(write_table(state, f"{out_dir}/site_projects"))
