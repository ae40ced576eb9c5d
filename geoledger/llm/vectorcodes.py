"""Compress vectors to short codes by product quantisation in exact integers.

A vector's components become integers, and its equal consecutive parts are each
replaced by the number of the nearest entry of a codebook for that place. Codebooks
come from a fixed number of rounds of assigning parts and averaging them.

Vectors are stored once as blocks with a dictionary of the distinct integers of every
dimension. A round then tabulates the squared difference of each distinct integer to
all entries; the distance of a part is a sum of looked-up table rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger.llm.columns import quoted, remove_folder
from geoledger.session import new_run_dir
from geoledger.sources.tables import read_table

# Components of larger size than this many steps count as this large; sums then stay exact.
LARGEST = 1 << 26


def whole_numbers(vectors: pa.Array, scale: int) -> np.ndarray:
    """Vectors of equal length as rows of integers floor(scale * component)."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    steps = np.floor(np.clip(flat * scale, -LARGEST, LARGEST)).astype(np.int64)
    return steps.reshape(len(vectors), len(steps) // max(len(vectors), 1))


class Block:
    """Vectors with each component replaced by its place in the dimension's dictionary."""

    def __init__(self, numbers: np.ndarray):
        self.rows = len(numbers)
        self.values, self.places = [], []
        for column in numbers.T:
            values, places = np.unique(column, return_inverse=True)
            self.values.append(values)
            self.places.append(places.astype(np.uint16))

    def stored(self) -> dict[str, bytes | list[int]]:
        return {
            "sizes": [len(v) for v in self.values],
            "values": np.concatenate(self.values).astype(np.int32).tobytes(),
            "places": np.concatenate(self.places).tobytes(),
        }

    @classmethod
    def loaded(cls, row: dict) -> Block:
        block = cls.__new__(cls)
        block.values = np.split(
            np.frombuffer(row["values"], np.int32).astype(np.int64), np.cumsum(row["sizes"])[:-1]
        )
        places = np.frombuffer(row["places"], np.uint16)
        block.places = np.split(places, len(row["sizes"]))
        block.rows = len(places) // len(row["sizes"])
        return block

    def nearest(self, part: range, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest entry for one part, and its squared distance; ties go to the first."""
        distance = np.zeros((self.rows, len(codebook)), np.int64)
        for place, dimension in enumerate(part):
            table = (self.values[dimension][:, None] - codebook[:, place]) ** 2
            distance += table[self.places[dimension]]
        best = distance.argmin(axis=1)
        return best, distance[np.arange(self.rows), best]

    def sums(self, part: range, chosen: np.ndarray, entries: int) -> np.ndarray:
        """Per entry, how many vectors chose it and the sum of each of their components."""
        columns = [np.bincount(chosen, minlength=entries)]
        for dimension in part:
            found = self.values[dimension][self.places[dimension]]
            columns.append(np.bincount(chosen, found, minlength=entries))
        return np.stack(columns, axis=1).astype(np.int64)


def part_ranges(dimensions: int, parts: int) -> list[range]:
    """Consecutive parts of equal length, or differing by one if the length does not divide."""
    ends = [dimensions * i // parts for i in range(parts + 1)]
    return [range(a, b) for a, b in zip(ends, ends[1:], strict=False)]


def encoded_blocks(vectors: DataFrame, scale: int, path: str, rows: int = 8192) -> DataFrame:
    """Write (id, label, vector) rows as dictionary-encoded blocks of up to ``rows`` vectors."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                held = {
                    name: pa.ListArray.from_arrays([0, part.num_rows], part.column(name))
                    for name in ("id", "label")
                }
                block = Block(whole_numbers(part.column("vector"), scale)).stored()
                held["sizes"] = pa.array([block["sizes"]], pa.list_(pa.int32()))
                held["values"] = pa.array([block["values"]], pa.binary())
                held["places"] = pa.array([block["places"]], pa.binary())
                yield pa.RecordBatch.from_pydict(held)

    kinds = {c: vectors.schema[c].dataType.simpleString() for c in ("id", "label")}
    schema = (
        f"id array<{kinds['id']}>, label array<{kinds['label']}>,"
        " sizes array<int>, values binary, places binary"
    )
    vectors.mapInArrow(encode, schema).write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def improved(blocks: DataFrame, parts: list[range], codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Codebooks after one round: each entry becomes the floored mean of the parts nearest to it."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(b), len(p) + 1), np.int64) for p, b in zip(parts, codebooks, strict=True)]
        for batch in batches:
            for row in batch.to_pylist():
                block = Block.loaded(row)
                for total, part, codebook in zip(totals, parts, codebooks, strict=True):
                    total += block.sums(part, block.nearest(part, codebook)[0], len(codebook))
        flat = np.concatenate([t.ravel() for t in totals])
        yield pa.RecordBatch.from_pydict({"cell": np.arange(len(flat)), "total": flat})

    sums = blocks.select("sizes", "values", "places").mapInArrow(add_up, "cell bigint, total bigint")
    flat = np.zeros(sum(len(b) * (len(p) + 1) for p, b in zip(parts, codebooks, strict=True)), np.int64)
    for row in sums.groupBy("cell").agg(F.sum("total").alias("total")).collect():
        flat[row.cell] = row.total
    result, start = [], 0
    for part, codebook in zip(parts, codebooks, strict=True):
        size = len(codebook) * (len(part) + 1)
        total = flat[start : start + size].reshape(len(codebook), len(part) + 1)
        start += size
        count = total[:, :1]
        result.append(np.where(count > 0, total[:, 1:] // np.maximum(count, 1), codebook))
    return result


def compress_vectors(
    vectors: DataFrame,
    *,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "embedding",
) -> tuple[DataFrame, list[np.ndarray]]:
    """Give every vector a code of two hex digits for each part.

    Returns one row per vector and the codebooks: for each part a matrix with an entry
    in every row. The rows hold the id, ``code``, ``error`` (squared distance between
    the vector in steps of 1/``scale`` and what its code stands for) and ``label_error``
    (the errors of all vectors with the same label, nulls being one label, added up).
    Codebooks start from the ``entries`` smallest ids and are fitted to all vectors.

    Vectors that are null or empty or hold null, infinite or undefined components get
    no row, nor do those whose length differs from that of the smallest id's vector.
    Fewer vectors than ``entries`` make smaller codebooks. Equal ids are ordered by
    their vectors, and null ids come last; repeated rows each get a code. A component
    too large for ``LARGEST`` steps counts as that large. An empty table gives an empty
    result. Other columns are not read, whatever their names.
    """
    if not 1 <= entries <= 256:
        raise ValueError("two hex digits hold codebooks of 1 to 256 entries")
    spark = vectors.sparkSession
    vector = F.col(quoted(vector_column)).cast("array<double>")
    usable = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(usable).select(
        F.col(quoted(id_column)).alias("id"),
        F.col(quoted(label_column)).alias("label"),
        F.col(quoted(vector_column)).alias("vector"),
    )
    smallest = rows.select("id", "vector").orderBy(F.col("id").asc_nulls_last(), "vector")
    start = smallest.limit(entries).collect()
    length = len(start[0].vector) if start else parts
    if any(len(row.vector) != length for row in start):
        start = smallest.where(F.size("vector") == length).limit(entries).collect()
    start = whole_numbers(pa.array([r.vector for r in start], pa.list_(pa.float64())), scale)
    cuts = part_ranges(length, parts)
    codebooks = [start.reshape(len(start), length)[:, part.start : part.stop] for part in cuts]
    folder = new_run_dir(spark, "vector_codes")
    blocks = encoded_blocks(rows.where(F.size("vector") == length), scale, f"{folder}/blocks")
    for _ in range(rounds):
        better = improved(blocks, cuts, codebooks)
        settled = all(map(np.array_equal, better, codebooks))
        codebooks = better
        if settled:
            break
    coded = final_codes(blocks, cuts, codebooks, f"{folder}/codes")
    remove_folder(spark, f"{folder}/blocks")
    errors = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    # Read back from a file, the totals have a known size, by which Spark picks the join.
    errors.write.parquet(f"{folder}/label_errors")
    errors = spark.read.parquet(f"{folder}/label_errors").withColumnRenamed("label", "same")
    coded = coded.join(errors, F.col("label").eqNullSafe(F.col("same")))
    return coded.select(F.col("id").alias(id_column), "code", "error", "label_error"), codebooks


def final_codes(blocks: DataFrame, parts: list[range], codebooks: list[np.ndarray], path: str) -> DataFrame:
    """Write the code and the error of every vector."""
    digits = np.array([f"{i:02x}" for i in range(256)])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, row in enumerate(batch.select(["sizes", "values", "places"]).to_pylist()):
                block = Block.loaded(row)
                found = [block.nearest(p, b) for p, b in zip(parts, codebooks, strict=True)]
                code = np.stack([digits[chosen] for chosen, _ in found], axis=1)
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": batch.column("id")[at].values,
                        "label": batch.column("label")[at].values,
                        "code": pa.array(code.view(f"U{2 * len(parts)}")[:, 0], pa.string()),
                        "error": sum(distance for _, distance in found),
                    }
                )

    kinds = {c: blocks.schema[c].dataType.elementType.simpleString() for c in ("id", "label")}
    schema = f"id {kinds['id']}, label {kinds['label']}, code string, error bigint"
    blocks.mapInArrow(assign, schema).write.parquet(path)
    return blocks.sparkSession.read.parquet(path)


def codebooks_digest(codebooks: list[np.ndarray]) -> str:
    """Hex SHA-256 of all entries' components, comma-joined in the order of parts and entries."""
    numbers = [str(n) for codebook in codebooks for n in codebook.ravel().tolist()]
    return sha256(",".join(numbers).encode()).hexdigest()


def vector_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings as codes of eight bytes, with the error that compression brings."""
    codes, codebooks = compress_vectors(read_table(spark, data_dir, "embeddings"))
    return codes.withColumn("codebooks_sha256", F.lit(codebooks_digest(codebooks)))
