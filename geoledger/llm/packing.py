"""Pack token sequences into training sequences of several permitted lengths.

Sequences are placed longest first, each into the open bin that it fills best. If
none has room, a new bin opens with the capacity that promises the least cost per
token, judged by how well the sequences still waiting would fill it. At the end each bin
shrinks to the smallest capacity that holds its contents. Every task packs its own share
of the sequences, so no more than a few bins per task stay part-empty.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger.llm.columns import free_name, quoted
from geoledger.session import new_run_dir
from geoledger.sources.tables import read_table

CAPACITIES = (2048, 4096, 8192)
# Sequence length at which attention costs as much as the rest of a model does, in tokens.
ATTENTION_LENGTH = 24_576
# A byte that no UTF-8 text holds marks the end of a document.
END_MARK = b"\xff"


class Waiting:
    """How many sequences of each length are still to be placed."""

    def __init__(self, lengths: np.ndarray, largest: int):
        self.counts = np.bincount(lengths, minlength=largest + 1).tolist()
        self.next = list(range(largest + 1))

    def longest(self, room: int) -> int:
        """The greatest waiting length up to ``room``, or 0."""
        at = room
        while at and not self.counts[at]:
            below = self.next[at]
            at = below if below < at else at - 1
        # Emptied lengths stay empty, so later searches from here can skip them.
        self.next[room] = at
        return at

    def would_fill(self, room: int) -> int:
        """Tokens that find place in ``room`` when the longest that fits goes in, again and again."""
        left, length = room, self.longest(room)
        while length:
            left -= length * min(self.counts[length], left // length)
            length = self.longest(min(left, length - 1))
        return room - left


def pack_lengths(
    lengths: np.ndarray, capacities: tuple[int, ...], overhead: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each sequence, and the capacity of each bin.

    A bin costs its capacity plus ``overhead``, in tokens, and for attention a share that
    grows with the square of its capacity. Sequences of equal length are placed in the order given.
    """
    capacities = tuple(sorted(capacities))
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    waiting = Waiting(lengths, capacities[-1])
    rooms: list[int] = []  # distinct free sizes of open bins, in order
    open_bins: dict[int, list[int]] = {}
    used: list[int] = []
    opened: list[int] = []

    def cost(capacity: int, length: int) -> float:
        whole = capacity + overhead + capacity * capacity / ATTENTION_LENGTH
        return whole / (length + waiting.would_fill(capacity - length))

    for at in order.tolist():
        length = int(lengths[at])
        waiting.counts[length] -= 1
        fit = bisect_left(rooms, length)
        if fit < len(rooms):
            room = rooms[fit]
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                del open_bins[room], rooms[fit]
        else:
            size = min((c for c in capacities if c >= length), key=lambda c: cost(c, length))
            chosen, room = len(used), size
            used.append(0)
            opened.append(size)
        bins[at], offsets[at] = chosen, used[chosen]
        used[chosen] += length
        left = room - length
        if left not in open_bins:
            open_bins[left] = []
            insort(rooms, left)
        open_bins[left].append(chosen)
    held = np.array(used, np.int64)
    return bins, offsets, np.array(capacities, np.int64)[np.searchsorted(capacities, held)]


def pack_sequences(
    docs: DataFrame,
    length: Column,
    *,
    capacities: tuple[int, ...] = CAPACITIES,
    overhead: float = 64.0,
    id_column: str = "doc_id",
) -> DataFrame:
    """Place every document, cut to the largest capacity, in a bin.

    Returns one row per piece: the id, ``piece`` (number in the document, from 0),
    ``start`` (first token of the piece in the document), ``length``, ``bin_id``,
    ``bin_offset`` and ``bin_capacity``. Pieces of a bin never overlap and fit its
    capacity. ``bin_id`` is unique over the whole result.

    Documents with a null length or without tokens take no room and get no row.
    Repeated ids are packed as often as they occur. Columns other than the id are
    not read, whatever their names.
    """
    largest = max(capacities)
    size = free_name([id_column], "size")
    part = free_name([id_column, size], "part")
    rows = docs.select(quoted(id_column), length.cast("bigint").alias(size)).where(F.col(size) > 0)
    pieces = rows.select(
        quoted(id_column),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col(size) - 1) / largest))).alias(part),
        size,
    ).select(
        F.col(quoted(id_column)).alias("id"),
        F.col(part).alias("piece"),
        (F.col(part) * largest).alias("start"),
        F.least(F.lit(largest), F.col(size) - F.col(part) * largest).cast("bigint").alias("length"),
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        base = TaskContext.get().partitionId() << 33
        for table in share(batches):
            # A repeated task gets its rows in another order, but packs them alike.
            table = table.sort_by([(c, "ascending") for c in ("id", "piece", "length")])
            lengths = table.column("length").to_numpy()
            bins, offsets, sizes = pack_lengths(lengths, capacities, overhead)
            table = table.append_column("bin_id", pa.array(bins + base))
            table = table.append_column("bin_offset", pa.array(offsets))
            table = table.append_column("bin_capacity", pa.array(sizes[bins]))
            base += len(sizes)
            yield from table.combine_chunks().to_batches()

    schema = (
        pieces.schema.add("bin_id", "long").add("bin_offset", "long").add("bin_capacity", "long")
    )
    packed = pieces.repartition("id", "piece").mapInArrow(pack, schema)
    return packed.withColumnRenamed("id", id_column)


def share(batches: Iterator[pa.RecordBatch], rows: int = 500_000) -> Iterator[pa.Table]:
    """Join a task's batches into tables of about ``rows`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if any(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def byte_tokens(text: str = "text") -> Column:
    """Tokens of a byte-level vocabulary: one for each UTF-8 byte and one for the end."""
    return F.octet_length(F.col(quoted(text)).cast("string")) + F.lit(1)


def training_sequences(docs: DataFrame, placed: DataFrame, *, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """The byte tokens of each bin, from documents with distinct ids and their places by :func:`pack_sequences`.

    Returns one row per bin: ``bin_id``, ``bin_capacity``, ``n_tokens``, ``tokens`` (one byte each; 0xFF ends
    a document), and for each piece in order its id in ``doc_ids`` and its first token in ``starts``.
    """
    body = F.concat(F.encode(F.col(quoted(text)).cast("string"), "UTF-8"), F.lit(END_MARK))
    bodies = docs.select(F.col(quoted(id_column)).alias("id"), body.alias("body")).where("body is not null")
    places = placed.withColumnRenamed(id_column, "id")
    piece = F.substring("body", F.col("start").cast("int") + 1, F.col("length").cast("int"))
    pieces = places.join(bodies, "id").select("bin_id", "bin_capacity", "bin_offset", "id", piece.alias("tokens"))
    # A bin holds no more tokens than its capacity.
    bins = pieces.groupBy("bin_id", "bin_capacity").agg(
        F.sort_array(F.collect_list(F.struct("bin_offset", "id", "tokens"))).alias("pieces"))
    tokens = F.aggregate("pieces", F.lit(b""), lambda held, p: F.concat(held, p["tokens"]))
    return bins.select(
        "bin_id", "bin_capacity", tokens.alias("tokens"), F.col("pieces.id").alias("doc_ids"),
        F.col("pieces.bin_offset").alias("starts")).withColumn("n_tokens", F.octet_length("tokens").cast("bigint"))


def packed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as byte tokens, packed into training sequences of 2,048 to 8,192 tokens."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_run_dir(spark, "places")
    pack_sequences(docs, byte_tokens()).write.parquet(folder)
    return training_sequences(docs, spark.read.parquet(folder))
