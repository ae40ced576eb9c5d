"""Point-cache files written under older and newer layouts, read as one table.

The point cache gained five columns (remarks, status, rig, driller lookup and
grid) after files had been written. Parquet schema merging reads both layouts
together; the older files' rows get nulls in the added columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The point cache's current layout.
POINT_CACHE_COLUMNS = [
    ("proj_id", "string"), ("point_id", "string"), ("type", "string"), ("hole_depth", "double"),
    ("location", "string"), ("remarks", "string"), ("status", "string"), ("rig", "string"),
    ("driller_lookup", "string"), ("grid", "string"),
]


def read_point_cache(spark: SparkSession, *paths: str) -> DataFrame:
    """All point-cache files under ``paths`` in the current layout."""
    df = spark.read.option("mergeSchema", "true").parquet(*paths)
    return df.select(*[
        (F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in POINT_CACHE_COLUMNS])
