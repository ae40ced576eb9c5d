"""Table states that change bucket by bucket and become visible together.

The rows of a keyed table are dealt to buckets by a hash of the key. A change writes new files
for the buckets that it touches, of one or several tables, and nothing else; then a
single marker file makes all of them current at once. A run that stops before its
marker leaves the former states in place, and its files are never read. Tables
without a key only grow: each change adds rows.
"""

from __future__ import annotations

import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 16
MARKER = "version bigint, table string, part string, path string"


class TableStates:
    """Current rows of the tables under ``root``; ``initial`` holds what no change has replaced.

    One process at a time may change a folder. ``keys`` names the columns that place the
    rows of a table. More ``buckets`` suit larger tables; their number stays as it is at first.
    """

    def __init__(self, spark: SparkSession, root: str, initial: dict[str, DataFrame],
                 keys: dict[str, list[str]], buckets: int = BUCKETS):
        self.spark, self.root, self.initial, self.keys = spark, root.rstrip("/"), initial, keys
        self.buckets = range(buckets)
        self.versions: set[int] = set()
        # Per table, the path of each part; an emptied bucket has none.
        self.parts: dict[str, dict[str, str | None]] = {name: {} for name in initial}
        try:
            markers = spark.read.schema(MARKER).parquet(f"{self.root}/markers")
        except AnalysisException:
            return
        self.versions = {r.version for r in markers.select("version").distinct().collect()}
        latest = markers.groupBy("table", "part").agg(F.max_by(F.struct("path"), "version").alias("last"))
        for row in latest.collect():
            self.parts[row["table"]][row.part] = row["last"].path

    def bucket(self, name: str):
        return F.pmod(F.xxhash64(*self.keys[name]), F.lit(len(self.buckets))).cast("int")

    def buckets_of(self, name: str, rows: DataFrame) -> set[int]:
        """Buckets of table ``name`` that hold, or would hold, rows with the keys of ``rows``."""
        return {r[0] for r in rows.select(self.bucket(name)).distinct().collect()}

    def read(self, name: str, buckets: set[int] | None = None) -> DataFrame:
        """The table's current rows, or those of some buckets, of which alone files are read."""
        parts, start = self.parts[name], self.initial[name]
        if name in self.keys:
            wanted = set(self.buckets if buckets is None else buckets)
            parts = {p: path for p, path in parts.items() if int(p) in wanted}
            left = sorted(wanted - {int(p) for p in parts})
            if len(left) < len(self.buckets):
                start = start.where(self.bucket(name).isin(left)) if left else None
        paths = [path for path in parts.values() if path]
        if not paths:
            return self.initial[name].limit(0) if start is None else start
        changed = self.spark.read.schema(self.initial[name].schema).parquet(*paths)
        return changed if start is None else start.unionByName(changed)

    def next_version(self) -> int:
        return max(self.versions, default=-1) + 1

    def settle(self) -> None:
        """Deal all keyed tables to buckets once, so that later changes read only what they touch."""
        change = Change(self, -1)
        for name in self.keys:
            missing = {b for b in self.buckets if str(b) not in self.parts[name]}
            if missing:
                change.replace(name, self.read(name, missing), missing)
        if change.parts:
            change.publish()


class Change:
    """New buckets and rows of several tables, which nobody sees before ``publish``."""

    def __init__(self, states: TableStates, version: int):
        self.states, self.version = states, version
        self.folder = f"{states.root}/changes/{version}-{uuid.uuid4().hex}"
        self.parts: dict[str, dict[str, str | None]] = {}

    def _write(self, name: str, rows: DataFrame, *by: str) -> str:
        path = f"{self.folder}/{name}-{uuid.uuid4().hex[:8]}"
        rows.write.partitionBy(*by).parquet(path)
        return path

    def replace(self, name: str, rows: DataFrame, buckets: set[int]) -> DataFrame:
        """Put ``rows`` in place of what the given buckets hold; returns them as written."""
        states, columns = self.states, self.states.initial[name].columns
        tasks = int(states.spark.conf.get("spark.sql.shuffle.partitions"))
        spread = F.pmod(F.xxhash64(*columns), F.lit(max(1, tasks // len(states.buckets))))
        dealt = rows.select(*columns, states.bucket(name).alias("bucket")).repartition(tasks, "bucket", spread)
        path = self._write(name, dealt, "bucket")
        schema = states.initial[name].schema
        written = states.spark.read.schema(schema).parquet(path)
        filled = {int(b) for b in re.findall(r"/bucket=(\d+)/", "\n".join(written.inputFiles()))}
        self.parts[name] = {str(b): f"{path}/bucket={b}" if b in filled else None for b in buckets}
        return written

    def add(self, name: str, rows: DataFrame) -> None:
        """Add rows to a table without a key."""
        path = self._write(name, rows.select(*self.states.initial[name].columns))
        self.parts[name] = {str(self.version): path}

    def publish(self) -> None:
        """Make everything written by this change current, by one marker file."""
        rows = [(self.version, name, part, path) for name, parts in self.parts.items() for part, path in parts.items()]
        self.states.spark.createDataFrame(rows, MARKER).coalesce(1).write.mode("append").parquet(
            f"{self.states.root}/markers")
        for name, parts in self.parts.items():
            self.states.parts[name].update(parts)
        self.states.versions.add(self.version)
