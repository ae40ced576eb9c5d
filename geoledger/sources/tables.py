"""Parquet table access by name under a data folder.

Every job takes the folder that holds the data set's tables and reads only the
tables it needs; Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of the field-data set, one Parquet file or folder each.
FIELD_TABLES = (
    "lookup_entries",
    "site_projects",
    "boreholes",
    "geology_intervals",
    "spt_tests",
    "core_runs",
    "cached_points",
    "job_records",
    "sync_bodies",
    "app_users",
    "auth_accounts",
    "auth_events",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the data set."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, d).boreholes`` reads ``boreholes``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
