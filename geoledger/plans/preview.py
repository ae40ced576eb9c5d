"""Counts and dry runs over the body log and the point cache, plus seed loading.

These jobs answer "what would a sync do?" without writing (summary, reject
report, preview), push the whole point cache to the master all-or-nothing
(bulk sync), and load seed documents into the master tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger.functions.text import blank_to_null, clean_text, strip_edges
from geoledger.operators import merge
from geoledger.operators.cleanse import (
    MASTER_ROUTES,
    admitted_items,
    cleanse_points,
    member_text,
)
from geoledger.operators.lookups import offered_hole_types
from geoledger.operators.readback import DEFAULT_TENANT
from geoledger.operators.validate import point_checks, point_error, with_flag
from geoledger.plans.sync import (
    FieldState,
    admitted_points,
    publish_together,
    record_errors,
    synced_tables,
)
from geoledger.session import at_once, materialize, new_run_dir
from geoledger.sources.bodies import body_items, parsed_bodies, seed_document_scan
from geoledger.sources.tables import Tables
from geoledger.states import Change

ENTITY_KEYS = {
    "geology": ["proj_id", "point_id", "top", "base"],
    "spt": ["proj_id", "point_id", "top"],
    "core": ["proj_id", "point_id", "top", "base"],
}
MASTER_TABLE = {"geology": "geology_intervals", "spt": "spt_tests", "core": "core_runs"}


def _rounded_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    cols = [F.col(k).try_cast("decimal(5,2)").alias(k) if k in ("top", "base") else F.col(k) for k in keys]
    return df.select(*cols)


def _insert_counts(entity: str, valid_keys: DataFrame, master: DataFrame, keys: list[str], tenant: str) -> DataFrame:
    per_key = valid_keys.groupBy(*keys).count()
    known = master.where(F.col("clnt_id") == tenant).select(*keys).distinct().withColumn("_known", F.lit(True))
    j = per_key.join(known, keys, "left")
    return j.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total"),
        F.count_if(F.col("_known").isNull()).cast("bigint").alias("inserts"),
    ).select(F.lit(entity).alias("entity"), "total", "inserts", (F.col("total") - F.col("inserts")).alias("updates"))


def sync_summary(bodies: DataFrame, state: FieldState, tenant: str = DEFAULT_TENANT) -> DataFrame:
    """Valid items per entity and how many insert a new master key or update one."""
    items = materialize(body_items(bodies))
    pts = cleanse_points(admitted_points(items))
    checked = point_checks(pts, state["site_projects"], state.lookups, tenant)
    valid_pts = checked.where(point_error(checked).isNull())
    out = _insert_counts("points", valid_pts.select("proj_id", "point_id"), state["boreholes"],
                         ["proj_id", "point_id"], tenant)
    geo, spt, core = record_errors(admitted_items(items), state, tenant)
    for entity, df in (("geology", geo), ("spt", spt), ("core", core)):
        keys = ENTITY_KEYS[entity]
        valid = _rounded_keys(df.where(F.col("error").isNull()), keys)
        out = out.unionByName(_insert_counts(entity, valid, state[MASTER_TABLE[entity]], keys, tenant))
    return out


def sync_summary_job(spark: SparkSession, data_dir: str, tenant: str = DEFAULT_TENANT) -> DataFrame:
    """Per entity: valid items, new master keys they insert and updates."""
    return sync_summary(Tables(spark, data_dir).sync_bodies, FieldState.from_dir(spark, data_dir), tenant)


def sync_reject_report(bodies: DataFrame, state: FieldState, tenant: str = DEFAULT_TENANT) -> DataFrame:
    """Quarantined items per entity, trimmed project and first failed rule."""
    malformed = parsed_bodies(bodies).where(F.col("reason").isNotNull()).select(
        F.lit("body").alias("entity"), F.lit(None).cast("string").alias("proj_id"),
        F.lit("malformed body").alias("reason"))
    items = materialize(body_items(bodies))
    admitted = admitted_items(items)
    rec_keys = ["body_id", "position"]
    not_admitted_records = items.where(
        (F.col("endpoint") == "records") & F.col("record_type").isin(*MASTER_ROUTES)
    ).join(admitted.select(*rec_keys), rec_keys, "left_anti").select(
        F.col("record_type").alias("entity"),
        strip_edges(member_text(F.col("rec"), "PROJ_ID")).alias("proj_id"),
        F.lit("not admitted").alias("reason"))
    pts = admitted_points(items)
    not_admitted_points = items.where(F.col("endpoint") == "points").join(
        pts.select(*rec_keys), rec_keys, "left_anti").select(
        F.lit("point").alias("entity"),
        strip_edges(member_text(F.col("rec"), "PROJ_ID")).alias("proj_id"),
        F.lit("not admitted").alias("reason"))
    checked = point_checks(cleanse_points(pts), state["site_projects"], state.lookups, tenant)
    point_rejects = checked.select(*rec_keys, point_error(checked).alias("reason")).where(
        F.col("reason").isNotNull()).join(pts.select(*rec_keys, "proj_id"), rec_keys).select(
        F.lit("point").alias("entity"), "proj_id", "reason")
    geo, spt, core = record_errors(admitted, state, tenant)
    rec_rejects = None
    for entity, df in (("geology", geo), ("spt", spt), ("core", core)):
        r = df.where(F.col("error").isNotNull()).select(*rec_keys, F.col("error").alias("reason")).join(
            admitted.select(*rec_keys, "proj_id"), rec_keys).select(F.lit(entity).alias("entity"), "proj_id", "reason")
        rec_rejects = r if rec_rejects is None else rec_rejects.unionByName(r)
    all_rejects = (malformed.unionByName(not_admitted_records).unionByName(not_admitted_points)
                   .unionByName(point_rejects).unionByName(rec_rejects))
    return all_rejects.groupBy("entity", "proj_id", "reason").agg(F.count(F.lit(1)).alias("items"))


def sync_reject_report_job(spark: SparkSession, data_dir: str, tenant: str = DEFAULT_TENANT) -> DataFrame:
    """Counts of quarantined body items by entity, project and first failed rule."""
    return sync_reject_report(Tables(spark, data_dir).sync_bodies, FieldState.from_dir(spark, data_dir), tenant)


# ---------------------------------------------------------------- cache to master

def cache_source_projects(cache: DataFrame, projects: DataFrame, tenant: str) -> DataFrame:
    """Distinct cached project ids, each with its master row when one exists."""
    ids = cache.select("proj_id").distinct()
    rows = projects.where(F.col("clnt_id") == tenant).dropDuplicates(["proj_id"]).drop("clnt_id")
    return ids.join(rows.withColumn("_in_master", F.lit(True)), "proj_id", "left")


def _counts(entity: str, total: Column, inserts: Column, updates: Column, extra: dict[str, Column]):
    return [F.lit(entity).alias("entity"), total.cast("bigint").alias("total"),
            inserts.cast("bigint").alias("inserts"), updates.cast("bigint").alias("updates")] + [
        v.cast("bigint").alias(k) for k, v in extra.items()]


def sync_preview(cache: DataFrame, projects: DataFrame, boreholes: DataFrame, lookups: DataFrame,
                 tenant: str = DEFAULT_TENANT) -> DataFrame:
    """Dry-run counts of pushing cached projects and points to the master."""
    src = cache_source_projects(cache, projects, tenant)
    clients = lookups.where((F.col("lut_name") == "Clients") & (F.col("clnt_id") == tenant)).select("value")
    src = with_flag(src, clients, [(F.col("client"), "value")], "_client_ok")
    proj = src.agg(*_counts(
        "project", F.count(F.lit(1)), F.count_if(F.col("_in_master").isNull()), F.count_if(F.col("_in_master")),
        {"client_unmatched": F.count_if(F.col("client").isNotNull() & ~F.col("_client_ok")),
         "type_unmatched": F.lit(0), "project_missing": F.lit(0)}))
    pts = with_flag(cache, boreholes.where(F.col("clnt_id") == tenant).select("proj_id", "point_id"),
                    [(F.col("proj_id"), "proj_id"), (F.col("point_id"), "point_id")], "_in_master")
    hole_types = lookups.where((F.col("lut_name") == "LUT_HoleType") & F.col("value").isNotNull()).select("value")
    pts = pts.withColumn("_type", clean_text("type"))
    pts = with_flag(pts, hole_types, [(F.col("_type"), "value")], "_type_ok")
    known_projects = projects.where(F.col("clnt_id") == tenant).select("proj_id").unionByName(
        src.select("proj_id"))
    pts = with_flag(pts, known_projects, [(F.col("proj_id"), "proj_id")], "_proj_ok")
    point = pts.agg(*_counts(
        "point", F.count(F.lit(1)), F.count_if(~F.col("_in_master")), F.count_if(F.col("_in_master")),
        {"client_unmatched": F.lit(0),
         "type_unmatched": F.count_if(F.col("_type").isNotNull() & ~F.col("_type_ok")),
         "project_missing": F.count_if(~F.col("_proj_ok"))}))
    return proj.unionByName(point)


def sync_preview_job(spark: SparkSession, data_dir: str, tenant: str = DEFAULT_TENANT) -> DataFrame:
    """What pushing the point cache to the master would insert, update or fail."""
    t = Tables(spark, data_dir)
    return sync_preview(t.cached_points, t.site_projects, t.boreholes, t.lookup_entries, tenant)


TEXT_POINT_COLUMNS = ["proj_id", "point_id", "type", "location", "remarks", "status", "rig", "driller_lookup", "grid"]


def cleansed_cache(cache: DataFrame) -> DataFrame:
    """Cached points with every text column trimmed, blanks as null."""
    return cache.select(*[clean_text(c).alias(c) if c in TEXT_POINT_COLUMNS else F.col(c) for c in cache.columns])


def bulk_sync(spark: SparkSession, state: FieldState, tenant: str = DEFAULT_TENANT,
              dry_run: bool = True, out_dir: str | None = None) -> DataFrame:
    """Validate every cached point, then write projects and points together or not at all."""
    cache = state["cached_points"]
    src = cache_source_projects(cache, state["site_projects"], tenant)
    pts = cleansed_cache(cache).withColumn("body_id", F.lit(0).cast("bigint")).withColumn(
        "position", F.lit(0))
    known = state["site_projects"].where(F.col("clnt_id") == tenant).select("proj_id", "clnt_id").unionByName(
        src.select("proj_id", F.lit(tenant).alias("clnt_id")))
    checked = point_checks(pts, known, state.lookups, tenant)
    checked = checked.withColumn("error", point_error(checked))
    master_keys = state["boreholes"].where(F.col("clnt_id") == tenant).select("proj_id", "point_id")
    checked = with_flag(checked, master_keys, [(F.col("proj_id"), "proj_id"), (F.col("point_id"), "point_id")],
                        "_in_master")
    point_counts = checked.agg(
        F.count(F.lit(1)).alias("total"), F.count_if(~F.col("_in_master")).alias("inserts"),
        F.count_if(F.col("_in_master")).alias("updates"), F.count_if(F.col("error").isNotNull()).alias("invalid"),
    ).first()
    proj_counts = src.agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("_in_master").isNull()).alias("inserts"),
        F.count_if(F.col("_in_master")).alias("updates")).first()
    written = False
    if not dry_run and point_counts["invalid"] == 0:
        # A client that the tenant does not know is written as null.
        clients = state.lookups.where((F.col("lut_name") == "Clients") & (F.col("clnt_id") == tenant)).select("value")
        src = with_flag(src, clients, [(F.col("client"), "value")], "_client_ok").withColumn(
            "client", F.when(F.col("_client_ok"), F.col("client")))
        p_source = src.select(F.lit(tenant).alias("clnt_id"), "proj_id", *[clean_text(c).alias(c) for c in merge.PROJECT_OWNED],
                              F.lit(0).cast("bigint").alias("_body_id"), F.lit(0).alias("_position"))
        pt_source = checked.select(
            F.lit(tenant).alias("clnt_id"), "proj_id", "point_id",
            F.col("hole_depth").try_cast("decimal(6,2)").alias("hole_depth"),
            *[c for c in merge.POINT_OWNED if c != "hole_depth"],
            F.lit(0).cast("bigint").alias("_body_id"), F.lit(0).alias("_position"))
        scope = {"clnt_id": tenant}
        new_projects = merge.upsert(state["site_projects"], p_source, merge.PROJECT_KEY, merge.PROJECT_OWNED, scope)
        new_points = merge.upsert(state["boreholes"], pt_source, merge.POINT_KEY, merge.POINT_OWNED, scope)
        publish_together(spark, out_dir or new_run_dir(spark, "bulk_sync"), state,
                         {"site_projects": new_projects, "boreholes": new_points})
        written = True
    rows = [
        ("project", proj_counts["total"], proj_counts["inserts"], proj_counts["updates"], 0, written),
        ("point", point_counts["total"], point_counts["inserts"], point_counts["updates"], point_counts["invalid"], written),
    ]
    return spark.createDataFrame(
        rows, "entity string, total bigint, inserts bigint, updates bigint, invalid bigint, written boolean")


def bulk_sync_job(spark: SparkSession, data_dir: str, tenant: str = DEFAULT_TENANT, dry_run: bool = True) -> DataFrame:
    """Push cached projects and points to the master; a dry run by default."""
    return bulk_sync(spark, FieldState.from_dir(spark, data_dir), tenant, dry_run)


# ---------------------------------------------------------------- seed documents

def seed_load(bodies: DataFrame, state: FieldState, tenant: str = DEFAULT_TENANT):
    """New project and point states from seed documents, and the touched keys."""
    seeds = seed_document_scan(bodies)
    order = merge.order_of(seeds)
    projects = seeds.where((F.col("kind") == "project") & F.col("proj_id").isNotNull()).select(
        F.lit(tenant).alias("clnt_id"), "proj_id",
        F.coalesce(blank_to_null("name"), F.col("proj_id")).alias("proj_name"),
        blank_to_null("location").alias("location"), blank_to_null("client").alias("client"),
        blank_to_null("engineer").alias("engineer"), *order)
    points = seeds.where((F.col("kind") == "point") & F.col("point_id").isNotNull()).select(
        F.lit(tenant).alias("clnt_id"), "proj_id", "point_id",
        blank_to_null("type").alias("type"),
        F.round("hole_depth", 2).try_cast("decimal(6,2)").alias("hole_depth"),
        blank_to_null("location").alias("location"), *order)
    scope = {"clnt_id": tenant}
    new_projects = merge.upsert(state["site_projects"], projects, merge.PROJECT_KEY, merge.PROJECT_OWNED, scope)
    new_points = merge.upsert(state["boreholes"], points, merge.POINT_KEY, ["type", "hole_depth", "location"], scope)
    return new_projects, new_points


def seed_load_job(spark: SparkSession, data_dir: str, tenant: str = DEFAULT_TENANT,
                  out_dir: str | None = None) -> DataFrame:
    """Load seed documents into the tenant's master projects and points."""
    out_dir = out_dir or new_run_dir(spark, "seed_load")
    state = FieldState.from_dir(spark, data_dir)
    new_projects, new_points = map(materialize, seed_load(Tables(spark, data_dir).sync_bodies, state, tenant))
    publish_together(spark, out_dir, state, {"site_projects": new_projects, "boreholes": new_points})
    no_point = F.lit(None).cast("string").alias("point_id")
    touched = F.col("action") != "unchanged"
    return new_projects.where(touched).select(F.lit("project").alias("entity"), "proj_id", no_point, "action").unionByName(
        new_points.where(touched).select(F.lit("point").alias("entity"), "proj_id", "point_id", "action"))


def tenant_setup(spark: SparkSession, data_dir: str, tenant: str, folder: str) -> DataFrame:
    """Load the seed documents for a tenant that has no projects yet, and list its forms' hole types.

    ``folder`` keeps the new states, projects and points together (see ``synced_tables``). A tenant with
    projects, also ones that an earlier run left there, is left as it is. Rows have kind 'project',
    'point' or 'hole_type'.
    """
    tables, lookups = synced_tables(spark, data_dir, folder), Tables(spark, data_dir).lookup_entries
    mine = F.col("clnt_id") == tenant
    names = ["proj_id", "point_id", "position", "type", "name"]

    def rows(kind: str, df: DataFrame, **columns: str) -> DataFrame:
        kinds = {"position": "int"}
        return df.select(F.lit(kind).alias("kind"), *[
            (F.col(columns[n]) if n in columns else F.lit(None)).cast(kinds.get(n, "string")).alias(n) for n in names])

    result = rows("hole_type", offered_hole_types(lookups), position="position", type="value", name="description")
    if not tables.read("site_projects").where(mine).isEmpty():
        return result
    state = FieldState({name: tables.read(name) for name in ("site_projects", "boreholes")}, lookups)
    new_projects, new_points = seed_load(Tables(spark, data_dir).sync_bodies, state, tenant)
    change = Change(tables, tables.next_version())
    written = at_once(lambda new: change.replace(*new, set(tables.buckets)),
                      [("site_projects", new_projects), ("boreholes", new_points)])
    change.publish()
    projects, points = (df.where(mine) for df in written)
    return (rows("project", projects, proj_id="proj_id", name="proj_name")
            .unionByName(rows("point", points, proj_id="proj_id", point_id="point_id", type="type")).unionByName(result))


def tenant_setup_job(spark: SparkSession, data_dir: str, tenant: str = "TN100", out_dir: str | None = None) -> DataFrame:
    """Projects and points loaded for a new tenant, and the hole types that its forms offer."""
    return tenant_setup(spark, data_dir, tenant, out_dir or new_run_dir(spark, "tenant_setup"))


def flatten_project_points(cache: DataFrame, projects: DataFrame, tenant: str = DEFAULT_TENANT) -> DataFrame:
    """Every cached point of a tenant project, cleansed, with its cleansed project.

    A project without an id or a name is dropped, but its points stay with null
    project fields; points without usable ids are dropped.
    """
    p = projects.where(F.col("clnt_id") == tenant).dropDuplicates(["proj_id"]).select(
        F.col("proj_id").alias("_stored"),
        *[clean_text(c).alias(f"_p_{c}") for c in ["proj_id", "proj_name", "location", "client", "engineer"]])
    kept = F.col("_p_proj_id").isNotNull() & F.col("_p_proj_name").isNotNull()
    pts = cache.join(p, cache["proj_id"] == p["_stored"], "inner")
    out = pts.select(
        clean_text("proj_id").alias("proj_id"), clean_text("point_id").alias("point_id"),
        *[F.when(kept, F.col(f"_p_{c}")).alias(c) for c in ["proj_name", "location", "client", "engineer"]],
        clean_text("type").alias("type"), F.col("hole_depth"),
        clean_text("location").alias("point_location"),
        *[clean_text(c).alias(c) for c in ["remarks", "status", "rig", "driller_lookup", "grid"]])
    return out.where(F.col("proj_id").isNotNull() & F.col("point_id").isNotNull())


def flatten_project_points_job(spark: SparkSession, data_dir: str, tenant: str = DEFAULT_TENANT) -> DataFrame:
    """Cached points paired with their master project, both cleansed."""
    t = Tables(spark, data_dir)
    return flatten_project_points(t.cached_points, t.site_projects, tenant)
