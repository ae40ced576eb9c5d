"""Near-duplicate embeddings through an inverted multi-index.

Vectors are cut in two halves, each with its own codebook; pairs of codewords
are the cells of a grid. Every vector lies in one cell and visits the nearest cells,
in order of distance, until the target recall is reached. Within a cell, vectors
of the same label are compared exactly, in blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger.llm.components import EDGES, connected_components, forest
from geoledger.session import materialize
from geoledger.sources.tables import read_table


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Rows of a list column in double precision, scaled to length one."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors = values.reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def codebook(points: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Centres of ``points`` by k-means."""
    rng = np.random.default_rng(seed)
    centres = points[rng.choice(len(points), min(size, len(points)), replace=False)]
    for _ in range(10):
        near = ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)
        for k in range(len(centres)):
            if (near == k).any():
                centres[k] = points[near == k].mean(0)
    return np.unique(centres, axis=0)


def border_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """How far each point is from the border between its own codeword's region and each other's."""
    squares = (points**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * points @ centres.T
    near = squares.argmin(1)
    gaps = np.linalg.norm(centres[:, None] - centres[None], axis=2)[near]
    gaps[np.arange(len(points)), near] = 1.0
    return np.maximum(squares - squares.min(1, keepdims=True), 0) / (2 * gaps)


def nearest_cells(first: np.ndarray, second: np.ndarray, reach: float) -> list[tuple[int, int]]:
    """Cells of the product grid in order of distance, up to ``reach``.

    Both codebooks are sorted by distance; a heap holds the frontier of the grid.
    """
    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, seen, cells = [(first[rows[0]] ** 2 + second[columns[0]] ** 2, 0, 0)], {(0, 0)}, []
    while heap:
        distance, i, j = heapq.heappop(heap)
        if distance > reach * reach:
            break
        cells.append((int(rows[i]), int(columns[j])))
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(rows) and b < len(columns) and (a, b) not in seen:
                seen.add((a, b))
                heapq.heappush(heap, (first[rows[a]] ** 2 + second[columns[b]] ** 2, a, b))
    return cells


def near_duplicates(
    vectors: DataFrame,
    *,
    threshold: float = 0.98,
    target_recall: float = 0.999,
    cell_vectors: int = 500,
    sample_rows: int = 20_000,
    block: int = 256,
    seed: int = 11,
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    Takes ``vec_id``, ``embedding`` and ``label``; returns one row per input row:
    ``vec_id``, ``n_links`` (other vectors linked to it), ``component_id`` (smallest
    ``vec_id`` reachable by links, itself included) and ``kept`` (is it that one).

    Codebooks are fitted on about ``sample_rows`` vectors; every vector is indexed.
    A vector visits each cell whose border lies within the distance at which, for a
    difference of random direction, a partner is missed less often than
    ``target_recall`` allows. Links are always verified in double precision.

    Vectors that are null, of zero length, or hold null or non-finite components, and
    vectors without a label or an id, link with nothing. Vectors of another length than most
    are compared only with their like. Equal vectors under different ids are linked.
    Repeated ids count as one vector. An empty table gives an empty result. Other
    columns are ignored.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (
        rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
        .withColumn("size", F.size("vector"))
        .dropDuplicates(["vec_id"])
    )
    links = [
        linked_blocks(usable.where(F.col("size") == r["size"]), r["size"], r["count"],
                      threshold, target_recall, cell_vectors, sample_rows, block, seed)
        for r in usable.groupBy("size").count().collect()
    ]
    ids = vectors.select("vec_id")
    if not links:
        return ids.select(
            "vec_id", F.lit(0).cast("bigint").alias("n_links"),
            F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"),
        )
    found = links[0]
    for more in links[1:]:
        found = found.unionByName(more)
    found = materialize(found)
    counts = found.where("links > 0").groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.where("lower < node").select("node", "lower"))
    component = F.coalesce("component", "vec_id")
    return (
        ids.join(counts.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
            component.alias("component_id"),
            (component == F.col("vec_id")).alias("kept"),
        )
    )


def linked_blocks(
    rows: DataFrame, size: int, count: int, threshold: float, target_recall: float,
    cell_vectors: int, sample_rows: int, block: int, seed: int,
) -> DataFrame:
    """Link counts and forest edges of vectors of one length."""
    draw = F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(1_000_000)) / 1_000_000
    sample = rows.where(draw < max(sample_rows, 1) / count).select("vector").toArrow()
    if not len(sample):
        sample = rows.select("vector").limit(1).toArrow()
    points = unit_vectors(sample.column(0).combine_chunks())
    half = size // 2
    cells = max(1, min(256, int((count / cell_vectors) ** 0.5)))
    books = codebook(points[:, :half], cells, seed), codebook(points[:, half:], cells, seed)
    # Components of a random difference of the largest allowed length are about normal.
    spread = (2 - 2 * threshold) ** 0.5 / size**0.5
    reach = NormalDist().inv_cdf(1 - (1 - min(target_recall, 0.999999)) / 2) * spread

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = unit_vectors(batch.column("vector"))
            first = border_distances(vectors[:, :half], books[0])
            second = border_distances(vectors[:, half:], books[1])
            at, cell, home = [], [], []
            for row in range(len(vectors)):
                visited = nearest_cells(first[row], second[row], reach)
                at += [row] * len(visited)
                cell += [i * len(books[1]) + j for i, j in visited]
                home += [True] + [False] * (len(visited) - 1)
            taken = batch.select(["vec_id", "label", "vector"]).take(pa.array(at))
            arrays = [*taken.columns, pa.array(cell, pa.int64()), pa.array(home)]
            yield pa.record_batch(arrays, ["vec_id", "label", "vector", "cell", "home"])

    label = rows.schema["label"].dataType.simpleString()
    placed = rows.select("vec_id", "label", "vector").mapInArrow(
        place, f"vec_id bigint, label {label}, vector array<double>, cell bigint, home boolean"
    )
    placed = materialize(placed)
    # A full cell is cut into blocks; each block of visitors meets each block of residents.
    sizes = placed.groupBy("label", "cell").agg(F.ceil(F.count("*") / block).alias("blocks"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    others = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    cut = placed.join(sizes, ["label", "cell"]).select("*", own.alias("own"), others.alias("other"))
    keys = ["label", "cell", "visitors", "residents"]
    visitors = cut.select(
        "*", F.col("own").alias("visitors"), F.col("other").alias("residents"), F.lit(False).alias("resident")
    )
    residents = cut.where("home").select(
        "*", F.col("other").alias("visitors"), F.col("own").alias("residents"), F.lit(True).alias("resident")
    )

    def compare(table: pa.Table) -> pa.Table:
        resident = table.column("resident").to_numpy()
        ids = table.column("vec_id").to_numpy()
        vectors = unit_vectors(table.column("vector").combine_chunks())
        one, two = ids[~resident], ids[resident]
        near = vectors[~resident] @ vectors[resident].T >= threshold
        near &= one[:, None] != two[None]
        counts = near.sum(1)
        some = np.flatnonzero(counts)
        edges = forest(near, one, two)
        return pa.table(
            {
                "node": np.concatenate([one[some], edges[:, 0]]),
                "lower": np.concatenate([one[some], edges[:, 1]]),
                "links": np.concatenate([counts[some], np.zeros(len(edges), np.int64)]),
            }
        )

    wanted = [*keys, "vec_id", "vector", "resident"]
    return (
        visitors.select(wanted)
        .unionByName(residents.select(wanted))
        .groupBy(*keys)
        .applyInArrow(compare, f"{EDGES}, links bigint")
    )


def near_duplicate_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of at least 0.98."""
    return near_duplicates(read_table(spark, data_dir, "embeddings"))
