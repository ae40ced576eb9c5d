"""Ledger records held against the master tables: which were overwritten, and a second try for the lost ones.

Ledger rows are put in the shape of admitted body items, so that they are cleansed, validated
and converted by the same code as bodies that arrive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger.functions.text import clean_text, loose_json
from geoledger.operators import merge
from geoledger.operators.cleanse import MASTER_ROUTES
from geoledger.operators.quality import unsynced_ledger_records
from geoledger.operators.readback import DEFAULT_TENANT
from geoledger.plans.sync import ENTITIES, Entity, FieldState, publish_together, write_table
from geoledger.session import materialize, new_run_dir
from geoledger.sources.tables import Tables

MASTER_TABLES = tuple(entity.table for entity in ENTITIES.values())
# The later record counts; of two from the same moment, the one with the greater id.
LATEST = ["updated_at", "record_id"]


def ledger_items(ledger: DataFrame, own_ids: bool = False) -> DataFrame:
    """Geology, SPT and core rows of the ledger as items, numbered in ``body_id``.

    With ``own_ids`` the project and point of the ledger row replace those in its payload.
    """
    rows = ledger.where(F.col("record_type").isin(*MASTER_ROUTES)).dropDuplicates(merge.LEDGER_KEY)
    rec = F.col("rec")
    if own_ids:
        ids = {"PROJ_ID": "proj_id", "POINT_ID": "point_id"}
        others = F.map_filter(F.try_variant_get(rec, "$", "map<string,variant>"), lambda key, _: ~key.isin(*ids))
        added = F.create_map(*[x for key, c in ids.items() for x in (F.lit(key), clean_text(c).cast("variant"))])
        rec = F.to_variant_object(F.map_concat(others, added))
    return materialize(rows.withColumn("rec", loose_json("payload")).select(
        *merge.LEDGER_KEY, "updated_at", F.col("record_type").alias("route"), clean_text("proj_id").alias("proj_id"),
        clean_text("point_id").alias("point_id"), F.monotonically_increasing_id().alias("body_id"),
        F.lit(0).alias("position"), rec.alias("rec")))


def master_key(entity: Entity) -> list[str]:
    return [c for c in entity.key if c != "clnt_id"]


def master_rows(entity: Entity, checked: DataFrame, items: DataFrame, tenant: str) -> DataFrame:
    """Valid items in the layout of their master table, with the id and time of their ledger rows."""
    source = entity.source(checked.where(F.col("error").isNull()), tenant)
    return source.join(items.select(F.col("body_id").alias("_body_id"), "record_id", "updated_at"), "_body_id")


def overwritten_records(ledger: DataFrame, boreholes: DataFrame, lookups: DataFrame,
                        tenant: str = DEFAULT_TENANT) -> DataFrame:
    """Valid ledger records that share their master key with a later one, which the master holds instead.

    ``lost`` tells whether any value that a merge would take differs from the later record's.
    """
    items, state, found = ledger_items(ledger), FieldState({"boreholes": boreholes}, lookups), []
    for name, entity in ENTITIES.items():
        key = master_key(entity)
        rows = materialize(master_rows(entity, entity.checked(items, state, tenant), items, tenant).select(
            *key, *LATEST, F.struct(*entity.owned).alias("values")))
        latest = rows.groupBy(*key).agg(F.max_by(F.struct(*LATEST, "values"), F.struct(*LATEST)).alias("winner"))
        lost = rows.join(latest, key).where(F.col("record_id") != F.col("winner.record_id"))
        base = F.col("base") if "base" in key else F.lit(None).cast("decimal(5,2)")
        found.append(lost.select(
            F.lit(name).alias("record_type"), "record_id", "proj_id", "point_id", "top", base.alias("base"), "updated_at",
            F.col("winner.record_id").alias("winner_id"), F.col("winner.updated_at").alias("winner_updated_at"),
            (~F.col("values").eqNullSafe(F.col("winner.values"))).alias("lost")))
    return reduce(DataFrame.unionByName, found)


def ledger_replay(ledger: DataFrame, state: FieldState, folder: str, tenant: str = DEFAULT_TENANT) -> DataFrame:
    """Merge ledger records that have no master row into the master; return what became of each.

    ``folder`` gets the new master states, which become visible together, and ``quarantine``, the
    invalid records with their first error. Rows that the master has already stay as they are.
    """
    missing = unsynced_ledger_records(ledger, *[state[table] for table in MASTER_TABLES], tenant)
    items = ledger_items(ledger.join(missing.select(*merge.LEDGER_KEY).distinct(), merge.LEDGER_KEY, "left_semi"), True)
    changed, outcomes = {}, []
    for entity in ENTITIES.values():
        checked = materialize(entity.checked(items, state, tenant))
        key, rows = master_key(entity), master_rows(entity, checked, items, tenant)
        columns = [c for c in rows.columns if c not in key]
        latest = rows.groupBy(*key).agg(F.max_by(F.struct(*columns), F.struct(*LATEST)).alias("row"))
        written = materialize(latest.select(*key, "row.*"))
        new = written.drop(*LATEST).withColumns({c: F.lit(None).cast(t) for c, t in zip(merge.ORDER, ("bigint", "int"), strict=True)})
        changed[entity.table] = merge.with_order(state[entity.table]).unionByName(new, allowMissingColumns=True)
        done = written.select(F.col("_body_id").alias("body_id"), F.lit(True).alias("written"))
        outcomes.append(checked.select("body_id", "error").join(done, "body_id", "left"))
    publish_together(ledger.sparkSession, folder, state, changed)
    outcome = (F.when(F.col("error").isNotNull(), F.lit("failed"))
               .when(F.col("written"), F.lit("synced")).otherwise(F.lit("replaced")))
    report = items.join(reduce(DataFrame.unionByName, outcomes), "body_id").select(
        *merge.LEDGER_KEY, "proj_id", "point_id", outcome.alias("outcome"), "error")
    report = write_table(report, f"{folder}/report")
    write_table(report.where(F.col("outcome") == "failed").drop("outcome"), f"{folder}/quarantine")
    return report


def overwritten_records_job(spark: SparkSession, data_dir: str, tenant: str = DEFAULT_TENANT) -> DataFrame:
    """Synced field records whose values a later record with the same master key replaced."""
    t = Tables(spark, data_dir)
    return overwritten_records(t.job_records, t.boreholes, t.lookup_entries, tenant)


def ledger_replay_job(spark: SparkSession, data_dir: str, tenant: str = DEFAULT_TENANT,
                      out_dir: str | None = None) -> DataFrame:
    """Bring field records that never reached the master into it, as far as they are valid."""
    t = Tables(spark, data_dir)
    state = FieldState({name: getattr(t, name) for name in ("boreholes", *MASTER_TABLES)}, t.lookup_entries)
    return ledger_replay(t.job_records, state, out_dir or new_run_dir(spark, "ledger_replay"), tenant)
