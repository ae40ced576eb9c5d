"""Helpers to carry columns of a DataFrame through Arrow batches."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def free_name(columns: Iterable[str], base: str) -> str:
    """``base``, with underscores added until no column has that name in any case."""
    taken = {c.lower() for c in columns}
    while base.lower() in taken:
        base += "_"
    return base


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def binary_text(docs: DataFrame, column: str):
    """The UTF-8 bytes of a text column."""
    return F.col(quoted(column)).cast("string").cast("binary")


def appended(df: DataFrame, keep: list[str], name: str, kind: str) -> StructType:
    """Schema of the columns ``keep`` of ``df``, followed by one more of the SQL type ``kind``."""
    added = StructType.fromDDL(f"added {kind}")["added"].dataType
    return StructType([df.schema[c] for c in keep] + [StructField(name, added)])


def give_memory_back() -> None:
    """Return freed memory to the system, which a Python worker would else keep while it waits for more tasks."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Cut batches into smaller ones, so that a task holds few Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
        give_memory_back()


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the calling job made itself in this run and needs no more."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def groups_of_batches(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.Table]:
    """Deal rows into tables whose column holds about ``max_bytes``, or 1,000 rows if that is more."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in slices(batches):
        held.append(batch)
        size += batch.column(column).nbytes
        if size >= max_bytes:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)
